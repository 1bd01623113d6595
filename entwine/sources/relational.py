"""Reading whole tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_source(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole named table.

    Without ``url`` the table comes from the session catalog. With a JDBC
    ``url``, a numeric ``partition_column`` and its bounds split the read into
    ``num_partitions`` parallel range queries, so a large table is not pulled
    through one connection. Column names and declared types (decimal precision
    and scale, zone-less timestamps via ``preferTimestampNTZ``) are kept.
    """
    if url is None:
        return spark.table(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
