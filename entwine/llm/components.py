"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges (src, dst)``: columns ``node`` and ``component``, its smallest node.

    Each round replaces a node's label by its label's label or that of a neighbour, if smaller, and passes the smallest
    one seen on to the node that was its label. So whole groups join their neighbours at once, and rounds grow with the
    logarithm of the longest path, however its nodes are numbered. Labels stay in tables: only
    one count per round reaches the driver. Rounds are written to files in the session's shared folder and read back:
    a checkpoint would keep the size estimated for its joins, which multiplies each round until planning the next one
    fills the driver's memory.
    """
    spark, base = edges.sparkSession, run_dir(edges.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    both = written(edges.select("src", "dst").union(edges.select("dst", "src")).where("src <> dst"), "edges")
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
    labels = written(labels.select("node", F.least("node", "near").alias("component")), "0")
    for number in count(1):
        # A label is itself a node; its own label is at most as large.
        heads = labels.select(F.col("node").alias("component"), F.col("component").alias("head"))
        known = labels.join(heads, "component")
        around = both.join(known.select(F.col("node").alias("dst"), "head"), "dst") \
            .groupBy(F.col("src").alias("node")).agg(F.min("head").alias("near"))
        lower = known.join(around, "node").select("node", "component", F.least("head", "near").alias("low"))
        own = F.struct("node", F.col("component").alias("was"), "low")
        passed_on = F.struct(F.col("component").alias("node"), F.lit(None).cast("long").alias("was"), "low")
        stepped = written(lower.select(F.inline(F.array(own, passed_on))).groupBy("node").agg(
            F.max("was").alias("was"), F.min("low").alias("component")), str(number))
        labels = stepped.select("node", "component")
        if stepped.where("component <> was").isEmpty():
            return labels
