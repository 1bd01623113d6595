"""Folding source history tables into an entity's timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import backfill, enrich
from entwine.plans import model
from entwine.plans.backfills import PRODUCT_LEAD_DAYS
from entwine.plans.reports import price_timeline
from entwine.sources.extracts import read_extract


def price_change_points(timeline: DataFrame) -> DataFrame:
    """``(product_id, modified_date, list_price)`` at every interval start, and a NULL price where
    an interval ends without the next one starting."""
    starts = timeline.select("product_id", F.col("valid_from").alias("modified_date"), "list_price")
    ends = timeline.where(F.col("valid_to").isNotNull()).select(
        "product_id", F.col("valid_to").alias("modified_date"))
    gaps = ends.join(starts.select("product_id", "modified_date"), ["product_id", "modified_date"], "left_anti")
    return starts.unionByName(gaps.withColumn("list_price", F.lit(None).cast(timeline.schema["list_price"].dataType)))


def merge_source_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with the list price history folded in as one more tracked source.

    Products count from their business date, a lead time before they go on sale.
    """
    spec = model.PRODUCT
    products = backfill.stamp_own(read_extract(spark, source_dir, "product"), "sell_start_date", PRODUCT_LEAD_DAYS)
    obs = model.observations(spec, products)
    attrs = [n for n, _ in spec.tracked]
    prices = price_change_points(price_timeline(read_extract(spark, source_dir, "product_list_price_history")))
    v = enrich.fold_histories(
        obs.select("product_id", "modified_date", *attrs), "product_id", "modified_date", attrs,
        {"price_history": (prices, ["list_price"])},
    )
    return v.withColumnRenamed("product_id", "product_key")
