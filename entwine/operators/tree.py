"""Tree paths such as ``/1/2.1/3/``: ancestors, subtree counts and nearest held ancestors.

A path's ancestors are its proper prefixes that end at a level boundary (a
``/``), down to the root ``/``. Expanding each row into its ancestors costs the
tree depth, not the tree size, and lets every question below be answered with
an equi-join or a grouped aggregate; the root, an ancestor of everyone, is
combined map-side like any other hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.operators.joins import broadcast_if_small


def depth(path: Column) -> Column:
    """Number of levels below the root (``/`` is 0, ``/1/2/`` is 2)."""
    slashes = F.length(path) - F.length(F.regexp_replace(path, "/", ""))
    return (slashes - 1 + F.when(path.endswith("/"), 0).otherwise(1)).cast("int")


def ancestors(path: Column) -> Column:
    """Array of the proper ancestor paths of ``path``, nearest last (empty for the root)."""
    # Every '/' except a final one ends an ancestor prefix.
    n = F.length(path)
    positions = F.filter(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (F.substring(path, i, 1) == "/") & (i < n),
    )
    return F.transform(positions, lambda i: F.substring(path, 1, i))


def subtree_counts(df: DataFrame, path_col: str, nodes: DataFrame | None = None) -> DataFrame:
    """``(path, headcount)``: rows at or below each node. ``nodes`` defaults to the distinct paths."""
    selfs = df.select(F.col(path_col).alias("node"))
    ups = df.select(F.explode(ancestors(F.col(path_col))).alias("node"))
    counts = selfs.unionByName(ups).groupBy("node").agg(F.count("*").alias("headcount"))
    nodes = nodes if nodes is not None else df.select(F.col(path_col).alias("node")).distinct()
    return nodes.join(counts, "node", "inner").select(F.col("node").alias(path_col), "headcount")


def nearest_held_ancestor(df: DataFrame, key: str, path_col: str) -> DataFrame:
    """For each row, the nearest proper ancestor some row holds: ``(key, path, holder, levels_up)``.

    The holder is the smallest key holding that path; ``levels_up`` counts levels
    dropped. NULL when no ancestor is held.
    """
    holders = df.where(F.col(path_col).isNotNull()).groupBy(F.col(path_col).alias("anc")).agg(
        F.min(key).alias("holder"))
    holders = broadcast_if_small(holders)
    ups = df.select(
        F.col(key).alias("__k"), F.col(path_col).alias("__p"),
        F.explode_outer(ancestors(F.col(path_col))).alias("anc"),
    ).withColumn("levels_up", depth(F.col("__p")) - depth(F.col("anc")))
    found = ups.join(holders, "anc", "left")
    best = found.groupBy("__k", "__p").agg(
        F.min_by(F.struct("holder", "levels_up"),
                 F.when(F.col("holder").isNotNull(), F.col("levels_up"))).alias("m"))
    return best.select(
        F.col("__k").alias(key), F.col("__p").alias(path_col),
        F.col("m.holder").alias("manager_id"),
        F.when(F.col("m.holder").isNotNull(), F.col("m.levels_up")).cast("int").alias("levels_up"),
    )
