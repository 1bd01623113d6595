"""Consecutive numbering of a large table without a global window.

Rows are range-partitioned and sorted on the ordering columns and written once
to the shared checkpoint folder, which fixes partition contents and order.
Each partition's row count gives it an offset (a running sum over one row per
partition, a size bounded by the partition count, broadcast), and each row adds
its position inside its partition. No step gathers the table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entwine.session import shared_dir


def assign_serial(df: DataFrame, order_by: Sequence[str], col: str = "serial", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order_by``; ties in any order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    with_pos = ranged.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        # The low 33 bits of the generated id are the row's position within its partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__pos"),
    )
    sizes = with_pos.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
    )
    out = with_pos.join(F.broadcast(offsets), "__pid")
    return out.select(
        (F.col("__off") + F.col("__pos") + F.lit(start)).alias(col),
        *[F.col(c) for c in df.columns],
    )
