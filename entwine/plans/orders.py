"""Jobs over the sales order change feed: observations, histories and point-in-time reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import arrivals, history
from entwine.operators.columns import lifecycle_timestamps
from entwine.operators.latest import latest_per_key
from entwine.plans import model
from entwine.sources.extracts import read_extract

# Columns the source computes from others; observations leave them out.
COMPUTED = ("sales_order_number", "total_due")

# The moment sales_orders_as_of reads at unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2023, 6, 30)

# The period sales_order_changes_between compares unless told otherwise.
DEFAULT_CHANGE_PERIOD = (dt.datetime(2023, 6, 30), dt.datetime(2023, 12, 31))

# Tracked order attributes compared by sales_order_changes_between.
COMPARED = ("sales_order_status", "sales_order_online_order_flag", "sales_order_sub_total", "sales_order_tax_amt",
            "sales_order_freight", "sales_order_comment")


def observe_orders(header: DataFrame) -> DataFrame:
    """One observation per (sales_order_id, modified_date); the highest revision wins.

    A NULL order id fails the job: a key is required to place a row in history.
    """
    cols = ["sales_order_id", "modified_date"] + [
        c for c in header.columns if c not in ("sales_order_id", "modified_date") + COMPUTED
    ]
    checked = header.select(
        F.when(F.col("sales_order_id").isNull(), F.raise_error(F.lit("sales_order_id is NULL")))
        .otherwise(F.col("sales_order_id")).alias("sales_order_id"),
        *[F.col(c) for c in cols[1:]],
    )
    return history.observe_grouped(checked, "sales_order_id", "modified_date", "revision_number")


def observe_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the order change feed into observations: one row per order and change time."""
    return observe_orders(read_extract(spark, source_dir, "sales_order_header"))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's status alone as effective-dated intervals."""
    header = read_extract(spark, source_dir, "sales_order_header")
    statuses = header.select("sales_order_id", "modified_date", "revision_number",
                             F.col("status").cast("string").alias("status"))
    v = history.track(statuses, "sales_order_id", "modified_date", ["status"], winner="revision_number")
    return v.select("sales_order_id", "status", "valid_from", "valid_to")


def current_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present state of every sales order: its open version."""
    v = model.build_entity(model.SALES_ORDER, read_extract(spark, source_dir, "sales_order_header"))
    return history.current(v)


def sales_orders_as_of(spark: SparkSession, source_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every sales order as it stood at moment ``t``."""
    v = model.build_entity(model.SALES_ORDER, read_extract(spark, source_dir, "sales_order_header"))
    return history.as_of(v, t)


def _latest_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    header = read_extract(spark, source_dir, "sales_order_header")
    obs = history.observe_grouped(
        header.select("sales_order_id", "modified_date", "revision_number", "purchase_order_number",
                      "account_number", "order_date", "due_date", "ship_date"),
        "sales_order_id", "modified_date", "revision_number",
    )
    return latest_per_key(obs, "sales_order_id", [F.col("modified_date").desc_nulls_last()])


def order_untracked_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest value per order of the attributes kept without history."""
    return _latest_observation(spark, source_dir).select(
        "sales_order_id", "purchase_order_number", "account_number", "order_date", "due_date", "ship_date"
    )


def order_lifecycle_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's start and end milestones as long rows (attribute, kind, ts)."""
    latest = _latest_observation(spark, source_dir)
    return lifecycle_timestamps(latest, "sales_order_id", ["order_date"], ["due_date", "ship_date"])


def sales_order_changes_between(spark: SparkSession, source_dir: str,
                                period: tuple[dt.datetime, dt.datetime] = DEFAULT_CHANGE_PERIOD) -> DataFrame:
    """Orders whose tracked state at the end of ``period`` differs from its start, before and after.

    Both states are as-of reads of one version table; a full outer join on the
    order key pairs them. ``change`` is ``'new'`` for an order first seen inside
    the period and ``'changed'`` when any compared attribute differs (NULLs equal).
    """
    start, end = period
    v = model.build_entity(model.SALES_ORDER, read_extract(spark, source_dir, "sales_order_header"))
    before = history.as_of(v, start).select(
        "sales_order_key", F.lit(True).alias("__seen"), *[F.col(c).alias(f"{c}_before") for c in COMPARED])
    after = history.as_of(v, end).select("sales_order_key", *[F.col(c).alias(f"{c}_after") for c in COMPARED])
    both = after.join(before, "sales_order_key", "left")
    differs = None
    for c in COMPARED:
        d = ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
        differs = d if differs is None else differs | d
    change = F.when(F.col("__seen").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return both.select("sales_order_key", change.alias("change"),
                       *[F.col(f"{c}_{side}") for c in COMPARED for side in ("before", "after")]).where(
        F.col("change").isNotNull())


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order feed rows that came after an earlier load batch had brought a newer row of their order."""
    log = read_extract(spark, source_dir, "sales_order_delivery")
    return arrivals.late_rows(log, "sales_order_id", "batch_id", "modified_date").select(
        "batch_id", "sales_order_id", "revision_number", "modified_date", "newest_loaded")
