"""Organisation tree jobs over the employee extract's hierarchy ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.hierarchy import decode_hierarchy
from entwine.operators import tree
from entwine.sources.extracts import read_extract


def employee_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    emp = read_extract(spark, source_dir, "employee")
    return emp.select("business_entity_id", "org", decode_hierarchy(F.col("org")).alias("organizationnode"))


def decode_org_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's hex organisation id decoded into a readable tree path."""
    return employee_paths(spark, source_dir)


def org_subtree_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount at or below every occupied position of the organisation tree."""
    return tree.subtree_counts(employee_paths(spark, source_dir), "organizationnode")


def org_manager_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's manager: the holder of the nearest occupied ancestor position."""
    return tree.nearest_held_ancestor(employee_paths(spark, source_dir), "business_entity_id", "organizationnode")
