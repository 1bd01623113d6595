"""Audits: load summaries, business-time mismatches, entity and relationship checks.

Each audit is a handful of global or grouped aggregates. Anything shown row by
row is a bounded top-k, never a collected column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.operators import history


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_summary(tables: dict[str, DataFrame], ts: str = "modified_date") -> DataFrame:
    """``(table_name, rows, min_<ts>, max_<ts>)`` per table, sorted by table name."""
    parts = [
        df.agg(F.count("*").alias("rows"), F.min(ts).alias(f"min_{ts}"), F.max(ts).alias(f"max_{ts}"))
        .select(F.lit(name).alias("table_name"), "rows", f"min_{ts}", f"max_{ts}")
        for name, df in tables.items()
    ]
    return union_all(parts).orderBy("table_name")


def mismatch_summary(df: DataFrame, actual: str, expected: Column, key: str, show: int = 5) -> DataFrame:
    """One row: all rows, rows where ``actual`` differs from ``expected`` (NULL-safe), and the
    ``show`` smallest distinct keys among them, ascending."""
    mismatch = ~F.col(actual).eqNullSafe(expected)
    counts = df.agg(F.count("*").alias("rows"), F.count_if(mismatch).alias("mismatches"))
    first = (
        df.where(mismatch).where(F.col(key).isNotNull()).select(key).distinct()
        .orderBy(key).limit(show)
        .agg(F.sort_array(F.collect_list(key)).alias("first_ids"))
    )
    return counts.crossJoin(first)


def metrics_long(row: DataFrame) -> DataFrame:
    """A one-row DataFrame of long counts as ``(metric, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"`{c}`").cast("long").alias("value"))
                      for c in row.columns])
    return row.select(F.explode(pairs).alias("m")).select("m.metric", "m.value")


def observation_metrics(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Missing and repeated keys and per-column fill counts of a source table."""
    others = [c for c in df.columns if c != key]
    main = df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("keys"),
        *[F.count(F.col(c)).alias(f"filled:{c}") for c in others],
    )
    conflicts = (
        df.distinct().groupBy(key, ts).agg(F.count("*").alias("n")).where("n > 1")
        .agg(F.count("*").alias("conflicting_key_times"))
    )
    return metrics_long(main.crossJoin(conflicts))


def edge_audit(name: str, edges: DataFrame, target: DataFrame, target_key: str, ts: str = "modified_date") -> DataFrame:
    """One row: edges, dangling targets, edges older than their target, and sources with
    two edge versions valid at one instant."""
    first_seen = target.where(F.col(target_key).isNotNull()).groupBy(F.col(target_key).alias("__t")).agg(
        F.min(ts).alias("__first"), F.lit(True).alias("__found"))
    joined = edges.join(first_seen, edges["target_key"] == first_seen["__t"], "left")
    counts = joined.agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("__found").isNull()).alias("dangling"),
        F.count_if(F.col("__found").isNotNull() & (F.col("valid_from") < F.col("__first"))).alias("before_target"),
    )
    overlaps = history.overlapping_keys(edges, "source_key").agg(F.count("*").alias("overlapping"))
    return counts.crossJoin(overlaps).select(F.lit(name).alias("relationship"), "edges", "dangling",
                                             "before_target", "overlapping")
