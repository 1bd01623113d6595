import datetime as dt
import decimal
import os

import pytest

from entwine.sources import delimited


def test_round_trip_keeps_null_empty_and_special_text(spark, tmp_path):
    # Made-up rows for the test: quotes, tabs, newlines, backslashes and blanks.
    rows = [
        (1, None, "", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), True, decimal.Decimal("1.2345")),
        (2, 'say "hi"', "a\tb", dt.datetime(2024, 1, 2), False, decimal.Decimal("-0.0001")),
        (3, "two\nlines", "back\\slash ", None, None, None),
        (4, "  padded  ", "Köln Łódź 東京", dt.datetime(1999, 12, 31, 23, 59, 59), True, decimal.Decimal("0")),
    ]
    schema = "id bigint, a string, b string, ts timestamp_ntz, flag boolean, amount decimal(19,4)"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    delimited.write_delimited(df, path)
    back = delimited.load_delimited(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_latin1_bytes_decode(spark, tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    (path / "part.tsv").write_bytes(b"1\t\x4b\xf6\x6c\x6e\n")
    df = delimited.load_encoded(spark, str(path), spark.createDataFrame([], "id bigint, city string").schema)
    assert [tuple(r) for r in df.collect()] == [(1, "Köln")]


def test_bad_value_fails_the_load(spark, tmp_path):
    # A made-up file whose second row is deliberately corrupt.
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.tsv").write_text("1\t2020-01-01 00:00:00\nx\t2020-01-02 00:00:00\n")
    df = delimited.load_delimited(spark, str(path),
                                  spark.createDataFrame([], "id bigint, ts timestamp_ntz").schema)
    with pytest.raises(Exception):
        df.collect()


def test_wrong_field_count_fails_the_load(spark, tmp_path):
    # A made-up file whose second row deliberately lacks a field.
    path = tmp_path / "short"
    path.mkdir()
    (path / "part.tsv").write_text("1\ta\n2\n")
    df = delimited.load_delimited(spark, str(path), spark.createDataFrame([], "id bigint, s string").schema)
    with pytest.raises(Exception):
        df.collect()
    assert os.path.isdir(str(path))


def test_line_ends_inside_text_stay_as_they_are(spark, tmp_path):
    # Made-up texts with every kind of line end, in the first record too.
    df = spark.createDataFrame([(1, "a\rb"), (2, "a\r\nb"), (3, "a\nb")], "id bigint, a string").coalesce(1)
    delimited.write_delimited(df, str(tmp_path / "out"))
    back = delimited.load_delimited(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == [(1, "a\rb"), (2, "a\r\nb"), (3, "a\nb")]


def test_fields_with_special_characters_are_quoted(spark, tmp_path):
    # Made-up texts; the last column of the second row is NULL.
    df = spark.createDataFrame([(1, "a\\b", 'say "é"'), (2, "", None)], "id bigint, a string, b string").coalesce(1)
    for encoding in ("UTF-8", "ISO-8859-1"):
        path = tmp_path / encoding
        delimited.write_delimited(df, str(path), encoding=encoding)
        written = b"".join(p.read_bytes() for p in sorted(path.glob("part-*")))
        assert written == '1\t"a\\b"\t"say ""é"""\n2\t""\t\n'.encode(encoding)
        assert delimited.load_delimited(spark, str(path), df.schema, encoding=encoding).collect() == df.collect()
