"""Loads of the sales order feed into an observation store, and versions derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.plans import model
from entwine.plans.orders import observe_orders
from entwine.session import run_dir
from entwine.sources.extracts import read_extract
from entwine.streaming import ingest

ORDER_KEY = ["sales_order_id"]
ORDER_TS = "modified_date"

# Window bounds of the yearly incremental load: (start, end] in order.
YEARLY_BOUNDS = (dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))


def load_order_snapshot(spark: SparkSession, snapshot: DataFrame, store: str, batch_id: int) -> None:
    """Full-snapshot load of order header rows as batch ``batch_id``."""
    ingest.ingest_snapshot(spark, snapshot, observe_orders, store, batch_id, ORDER_KEY, ORDER_TS)


def load_order_windows(spark: SparkSession, source: DataFrame, store: str,
                       bounds=YEARLY_BOUNDS, first_batch: int = 1) -> None:
    """Windowed loads: batch 1 up to and including the first bound, then one per interval."""
    edges = [None, *bounds, None]
    for i, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        ingest.ingest_window(spark, source, observe_orders, store, first_batch + i, ORDER_KEY, ORDER_TS,
                             start=start, end=end)


def stored_observations(spark: SparkSession, store: str) -> DataFrame:
    """Every stored order observation with its batch, in observation column order."""
    df = ingest.read_store(spark, store)
    return df


def order_versions_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Sales order versions derived from everything in the store."""
    return model.build_entity(model.SALES_ORDER, ingest.read_store(spark, store))


def ingest_window_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly windowed loads of the order feed into an empty store; returns what it holds."""
    store = run_dir(spark, "order-store")
    header = read_extract(spark, source_dir, "sales_order_header")
    load_order_windows(spark, header, store)
    return stored_observations(spark, store).select(
        *[c for c in observe_orders(header).columns], F.col("batch_id").cast("long"))
