"""Values summed up a bill of materials, from bought parts to finished goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.session import run_dir


def roll_up_costs(bill: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost and height of every assembly: ``assembly, levels, cost``.

    ``bill (assembly, component, quantity)`` says what one unit of an assembly takes; every row counts, repeated ones too.
    ``costs (component, cost)``, one row for each component, prices those that are no assemblies. ``levels`` is the longest
    way down to a bought part. A cost is NULL when one below it is missing. An assembly that contains itself, and every one
    that contains such an assembly, has neither cost nor levels; others are not affected.

    Each step finishes the assemblies whose components are all known and fills them in where they are components
    themselves, so steps grow with the height of the bill and rows that are done leave it. Each step's results are written to
    the shared folder, from which the next one knows their true size.
    """
    spark, path = bill.sparkSession, run_dir(bill.sparkSession, "costs")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    made = bill.select(F.col("assembly").alias("component"), F.lit(True).alias("made")).distinct()
    step = 0
    parts = written(bill.join(made, "component", "left").join(costs, "component", "left").select(
        "assembly", "component", F.col("quantity").cast("double").alias("quantity"),
        F.when(F.col("made").isNull(), F.col("cost").cast("double")).alias("cost"),
        F.when(F.col("made").isNull(), 0).alias("levels")), "parts-0")
    while True:
        known = parts.groupBy("assembly").agg(
            F.count_if(F.col("levels").isNull()).alias("open"), (F.max("levels") + 1).alias("levels"),
            F.when(F.count_if(F.col("cost").isNull()) == 0, F.sum(F.col("quantity") * F.col("cost"))).alias("cost"))
        done = written(known.where("open = 0").select("assembly", "levels", "cost"), f"finished/step={step}")
        if done.isEmpty():
            break
        step += 1
        filled = done.select(F.col("assembly").alias("component"), F.col("levels").alias("up"), F.col("cost").alias("sum"))
        parts = written(parts.join(done.select("assembly"), "assembly", "left_anti").join(filled, "component", "left").select(
            "assembly", "component", "quantity", F.coalesce("cost", "sum").alias("cost"),
            F.coalesce("levels", "up").alias("levels")), f"parts-{step}")
    circular = parts.select("assembly", F.lit(None).cast("int").alias("levels"), F.lit(None).cast("double").alias("cost"))
    finished = spark.read.parquet(f"{path}/finished").select("assembly", "levels", "cost")
    return finished.union(circular.distinct())
