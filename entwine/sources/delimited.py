"""Headerless tab-delimited extracts with CSV quoting, read by position.

An unquoted empty field is NULL and a quoted empty field ``""`` is the empty
string; fields holding a tab, line end, quote or backslash are quoted with inner
quotes doubled. Reading takes every field as text and casts it to the declared type;
one field that does not cast, or one row with the wrong number of fields, fails
the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A character no extract holds, so only an unquoted empty field reads as NULL.
_NULL_MARK = "\u0000"

_NEEDS_QUOTES = r"[\t\r\n\"\\]"

_COMMON = {
    "sep": "\t", "quote": '"', "escape": '"', "header": "false",
    # Blanks are data: never trim them.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _as_field(value: Column) -> Column:
    """A value as it stands in the file: NULL is nothing at all, an empty text a pair of quotes."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def write_delimited(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless tab-delimited text in column order.

    Spark's own CSV writer leaves a field unquoted whose only special character is a backslash, which loaders that
    take backslashes for escapes misread; so the lines are put together here.
    """
    line = F.concat_ws("\t", *[_as_field(F.col(f"`{c}`")) for c in df.columns])
    if encoding.upper() != "UTF-8":
        # The text writer puts out a string's bytes as they are.
        line = F.encode(line, encoding).cast("string")
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def _checked_cast(text: Column, name: str, data_type) -> Column:
    """Cast text to the declared type; a value that does not cast fails the job."""
    if isinstance(data_type, StringType):
        return text
    cast = text.try_cast(data_type)
    bad = text.isNotNull() & cast.isNull()
    message = F.concat(F.lit(f"cannot read column {name} as {data_type.simpleString()}: '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(cast)


def load_delimited(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
                   multiline: bool = True) -> DataFrame:
    """Read delimited files by position into the declared ``schema``.

    ``multiline`` allows quoted newlines; it keeps each file in one split, so
    large extracts should be delivered as many files.
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .options(**_COMMON)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multiline).lower())
        .option("nullValue", _NULL_MARK)
        # Without it, the reader takes the first line end it meets, also one inside a text, for all of them.
        .option("lineSep", "\n")
        .option("encoding", encoding)
        .csv(path)
    )
    return raw.select(*[_checked_cast(F.col(f"`{f.name}`"), f.name, f.dataType).alias(f.name)
                        for f in schema.fields])


def load_encoded(spark: SparkSession, path: str, schema: StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    """``load_delimited`` for extracts in a single-byte encoding such as Latin-1."""
    return load_delimited(spark, path, schema, encoding=encoding)


def latin1_representable(df: DataFrame) -> Column:
    """True when every text column of the row encodes in Latin-1 (code points up to U+00FF)."""
    checks = [
        F.coalesce(~F.col(f"`{f.name}`").rlike("[^\\x{0000}-\\x{00FF}]"), F.lit(True))
        for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def append_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Add literal rows (for example texts with quotes and newlines) to a loaded table."""
    extra = df.sparkSession.createDataFrame(rows, df.schema)
    return df.unionByName(extra)
