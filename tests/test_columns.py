import datetime as dt

from entwine.operators import columns


def test_snake_case_names():
    assert columns.snake_case("BusinessEntityID") == "business_entity_id"
    assert columns.snake_case("AddressLine1") == "address_line_1"
    assert columns.snake_case("rowguid") == "rowguid"


def test_defaults_fill_only_absent_columns(spark):
    now = dt.datetime(2025, 1, 1, 12)
    df = spark.createDataFrame([(1, None)], "id long, name_style boolean")
    out = columns.apply_defaults(df, {"name_style": False, "email_promotion": 0,
                                      "modified_date": columns.LOAD_TIME}, now)
    r = out.collect()[0]
    assert r.name_style is None and r.email_promotion == 0 and r.modified_date == now


def test_conform_types(spark):
    df = spark.createDataFrame([(True, 5, dt.date(2020, 1, 2))], "flag boolean, status short, d date")
    r = columns.conform_types(df, {"flag": "STRING", "status": "STRING", "d": "START_TIMESTAMP"}).collect()[0]
    assert (r.flag, r.status, r.d) == ("true", "5", dt.datetime(2020, 1, 2))


def test_identifier_index_flags_shared_numbers(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("B", 3), (None, 4)], "num string, id long")
    got = sorted(tuple(r) for r in columns.identifier_index(df, "num", "id").collect())
    assert got == [("A", 1, 2, 1, False), ("A", 2, 2, 1, False), ("B", 3, 1, 1, True)]


def test_lifecycle_rows_skip_nulls(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), None)], "k long, start timestamp_ntz, stop timestamp_ntz")
    assert [tuple(r) for r in columns.lifecycle_timestamps(df, "k", ["start"], ["stop"]).collect()] == [
        (1, "start", "start", dt.datetime(2020, 1, 1))]
