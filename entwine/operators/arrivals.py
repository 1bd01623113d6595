"""Rows that a load batch brings too late: an earlier batch already held something newer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_rows(deliveries: DataFrame, key: str, batch: str, ts: str) -> DataFrame:
    """Delivered rows with a time before the newest that earlier batches brought for their key, as ``newest_loaded``.

    Batches load in ascending order. Rows of one batch never make each other late, equal times are not late, and a row that is
    delivered again is judged again. Exact copies count once. Each key is first reduced to its newest time per batch, so
    only batches, not rows, of a key are put in order.
    """
    rows = deliveries.distinct()
    earlier = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy(key, batch).agg(F.max(ts).alias("newest")).select(
        key, batch, F.max("newest").over(earlier).alias("newest_loaded"))
    return rows.join(newest, [key, batch]).where(F.col(ts) < F.col("newest_loaded"))
