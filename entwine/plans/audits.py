"""Audit jobs: the load, business dates, order observations and relationship edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import audit
from entwine.plans import model
from entwine.sources.extracts import EXTRACTS, read_extract

# Relationships audited, with the target table and key their edges point at.
AUDITED_RELATIONSHIPS = (
    ("rel_order_customer", "sales_customer", "customer_id"),
    ("rel_detail_order", "sales_order_header", "sales_order_id"),
    ("rel_detail_product", "product", "product_id"),
    ("rel_detail_offer", "special_offer", "special_offer_id"),
    ("rel_customer_person", "person", "business_entity_id"),
    ("rel_customer_store", "store", "business_entity_id"),
)


def audit_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and business-time range of every extract, sorted by table name."""
    return audit.load_summary({t: read_extract(spark, source_dir, t) for t in EXTRACTS})


def audit_business_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header rows whose modified_date differs from the order date, with the first few ids."""
    header = read_extract(spark, source_dir, "sales_order_header")
    return audit.mismatch_summary(header, "modified_date", F.col("order_date"), "sales_order_id")


def audit_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and repeated keys and per-column fill counts of the order observations' source."""
    header = read_extract(spark, source_dir, "sales_order_header")
    return audit.observation_metrics(header, "sales_order_id", "modified_date")


def audit_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling targets, targets dated after the edge and overlapping versions, per relationship."""
    parts = []
    for name, target_table, target_key in AUDITED_RELATIONSHIPS:
        spec = model.RELATIONSHIPS[name]
        edges = model.build_relationship(spec, read_extract(spark, source_dir, spec.table))
        target = read_extract(spark, source_dir, target_table).select(target_key, "modified_date")
        parts.append(audit.edge_audit(name, edges, target, target_key))
    return audit.union_all(parts)
