"""Business-time backfill: replace each row's ``modified_date`` with a business date.

Every rule keeps the row count: a row that finds no source date keeps its own. A
rule that takes a date from related rows first reduces them to one row per join
key (the earliest date), so the join never multiplies rows and the reduction runs
as a partial (map-side) aggregation: a key holding a large share of the related
rows is combined before it is shuffled. The reduced side is then left-joined on
the key; the optimizer broadcasts it when it is small and otherwise shuffles both
sides on the key, and AQE splits a skewed key of the larger side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "modified_date"


def _as_ts(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def _minus_days(c: Column, days: int | None) -> Column:
    # Cast first: a date minus a day interval stays a date.
    c = _as_ts(c)
    return c if not days else c - F.make_dt_interval(F.lit(days))


def stamp_own(df: DataFrame, col: str, days_before: int | None = None, ts: str = TS) -> DataFrame:
    """The row's own business date, optionally less a lead time in days."""
    return df.withColumn(ts, _minus_days(F.col(col), days_before))


def earliest_by(other: DataFrame, key: str, col: str, days_before: int | None = None) -> DataFrame:
    """One row per non-NULL key of ``other`` with its earliest non-NULL date (less a lead time)."""
    return (
        other.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__k"))
        .agg(F.min(_as_ts(F.col(col))).alias("__d"))
        .select("__k", _minus_days(F.col("__d"), days_before).alias("__d"))
    )


def stamp_from(
    df: DataFrame,
    other: DataFrame,
    df_key: str,
    other_key: str,
    col: str,
    days_before: int | None = None,
    ts: str = TS,
) -> DataFrame:
    """Take the earliest ``col`` among ``other`` rows whose ``other_key`` equals ``df_key``.

    Covers a parent's date (order line from its header), the first child's date
    (customer from its first order) and a lead time on either. Unmatched rows,
    and rows whose matches hold only NULL dates, keep their own date.
    """
    reduced = earliest_by(other, other_key, col, days_before)
    joined = df.join(reduced, df[df_key] == reduced["__k"], "left")
    return joined.select(
        *[F.coalesce(F.col("__d"), df[c]).alias(c) if c == ts else df[c] for c in df.columns]
    )


def stamp_rollup(levels: list[tuple[DataFrame, str, str]], col: str, days_before: int,
                 ts: str = TS) -> list[DataFrame]:
    """Chain ``stamp_from`` up a hierarchy, each level taking its earliest child's date less a lead time.

    ``levels`` runs from the bottom up: the first entry is the already dated child table
    with the column naming its parent, each later entry a parent table with its own key
    and the column naming its parent in turn (ignored at the top). Returns the dated
    parents, bottom up. Rows without children keep their own date and still count
    toward their own parent.
    """
    child, parent_ref, _ = levels[0]
    out = []
    for table, key, next_ref in levels[1:]:
        dated = stamp_from(table, child, key, parent_ref, col, days_before, ts)
        out.append(dated)
        child, parent_ref = dated, next_ref
    return out


def stamp_if_earlier(
    df: DataFrame,
    other: DataFrame,
    df_key: str,
    other_key: str,
    col: str,
    ts: str = TS,
) -> DataFrame:
    """Replace the date only with a strictly earlier one; NULL never replaces and is never replaced."""
    reduced = earliest_by(other, other_key, col)
    joined = df.join(reduced, df[df_key] == reduced["__k"], "left")
    cur = df[ts]
    new = F.when(cur.isNotNull() & F.col("__d").isNotNull() & (F.col("__d") < cur), F.col("__d")).otherwise(cur)
    return joined.select(*[new.alias(c) if c == ts else df[c] for c in df.columns])


def stamp_via_bridge(
    df: DataFrame,
    bridge: DataFrame,
    far: DataFrame,
    df_key: str,
    bridge_near: str,
    bridge_far: str,
    far_key: str,
    ts: str = TS,
) -> DataFrame:
    """Earliest date reachable through a many-to-many bridge table.

    The far side is reduced to one date per key first, so the bridge join never
    fans out more than the bridge itself.
    """
    far_dates = earliest_by(far, far_key, ts)
    reach = bridge.join(far_dates, bridge[bridge_far] == far_dates["__k"], "inner").select(
        bridge[bridge_near].alias("__near"), F.col("__d").alias("__reach")
    )
    return stamp_from(df, reach, df_key, "__near", "__reach", ts=ts)


def stamp_epoch(df: DataFrame, facts: DataFrame, col: str, ts: str = TS) -> DataFrame:
    """Every row takes the global earliest ``col`` of ``facts`` (NULL when there are none).

    The epoch is a single-row global aggregate, so broadcasting it is bounded by
    construction; no row of ``df`` moves.
    """
    epoch = facts.agg(F.min(_as_ts(F.col(col))).alias("__epoch"))
    joined = df.crossJoin(F.broadcast(epoch))
    return joined.select(*[F.col("__epoch").alias(c) if c == ts else df[c] for c in df.columns])
