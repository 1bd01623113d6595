"""Building and writing the warehouse: every entity and relationship table.

Each output is an independent job (an edge never needs its target to exist), so
the tables are written concurrently from a few driver threads; Spark schedules
their stages side by side on the same executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators.constraints import mark_violations
from entwine.plans import entities, model
from entwine.plans.backfills import backfill_tables, dating_sources
from entwine.plans.checks import DEFAULT_NOW, all_rules
from entwine.plans.staging import STAGING_NAMESPACE, prepare, stage
from entwine.sources.extracts import EXTRACTS, read_extract
from entwine.sources.tables import create_namespace, default_root, read_written, write_table

DEFAULT_NAMESPACE = "warehouse"
DATED_NAMESPACE = "warehouse_dated"

# Entity and relationship jobs over the extracts, by output table name.
OUTPUTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "entity_person": entities.entity_person,
    "entity_address": entities.entity_address,
    "entity_employee": entities.entity_employee,
    "entity_product": entities.entity_product,
    "entity_customer": entities.entity_customer,
    "entity_store": entities.entity_store,
    "entity_sales_person": entities.entity_sales_person,
    "entity_sales_territory": entities.entity_sales_territory,
    "entity_sales_order": entities.entity_sales_order,
    "entity_sales_order_detail": entities.entity_sales_order_detail,
    "entity_special_offer": entities.entity_special_offer,
    "rel_employee_person": entities.rel_employee_person,
    "rel_sales_person_employee": entities.rel_sales_person_employee,
    "rel_order_customer": entities.rel_order_customer,
    "rel_order_sales_person": entities.rel_order_sales_person,
    "rel_order_territory": entities.rel_order_territory,
    "rel_order_bill_address": entities.rel_order_bill_address,
    "rel_order_ship_address": entities.rel_order_ship_address,
    "rel_detail_order": entities.rel_detail_order,
    "rel_detail_product": entities.rel_detail_product,
    "rel_detail_offer": entities.rel_detail_offer,
    "rel_customer_person": entities.rel_customer_person,
    "rel_customer_store": entities.rel_customer_store,
    "rel_customer_territory": entities.rel_customer_territory,
    "rel_store_sales_person": entities.rel_store_sales_person,
    "rel_sales_person_territory": entities.rel_sales_person_territory,
}


def write_all(spark: SparkSession, tables: dict[str, DataFrame], root: str, namespace: str,
              threads: int = 4) -> DataFrame:
    """Write each table, replacing earlier versions; returns ``(table_name, rows)`` read back."""
    def one(item):
        name, df = item
        write_table(df, root, namespace, name)
        return name, read_written(spark, root, namespace, name).count()

    with ThreadPoolExecutor(max_workers=threads) as pool:
        rows = list(pool.map(one, tables.items()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def write_warehouse(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE,
                    root: str | None = None) -> DataFrame:
    """Create the namespace if missing and write every entity and relationship table into it."""
    root = root or default_root(spark, "warehouse")
    tables = {name: job(spark, source_dir) for name, job in OUTPUTS.items()}
    return write_all(spark, tables, root, namespace)


# The extract that each entity and relationship is built from.
SOURCES = ({f"entity_{spec.name}": spec.table for spec in model.ENTITIES.values()}
           | {name: spec.table for name, spec in model.RELATIONSHIPS.items()})


def dated_model(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Entities and relationships built from staged, backfilled extracts."""
    out = {}
    for spec in model.ENTITIES.values():
        if spec.table in tables:
            out[f"entity_{spec.name}"] = model.build_entity(spec, tables[spec.table])
    for name, spec in model.RELATIONSHIPS.items():
        if spec.table in tables:
            out[name] = model.build_relationship(spec, tables[spec.table])
    return out


def build_warehouse(spark: SparkSession, source_dir: str, namespace: str = DATED_NAMESPACE,
                    root: str | None = None, now: dt.datetime = DEFAULT_NOW, whole_tables: bool = False) -> DataFrame:
    """Validate the extracts, date them by business dates, and build and write the model from what is valid.

    Rows that break a rule take no part in the model; table ``rejected_rows`` holds them as JSON, with their extract
    and the rules they break. With ``whole_tables`` one such row refuses its whole extract; then every entity and
    relationship is absent that is built from a refused extract or takes its dates from one.

    One row per table: ``table_name``, ``rows``, and for an absent table no rows but the refused extracts in
    ``refused``.
    """
    root = root or default_root(spark, "warehouse")
    create_namespace(spark, root, namespace)
    extracts = {t: read_extract(spark, source_dir, t) for t in (*EXTRACTS, "business_entity_address")}
    rejected = []
    if whole_tables:
        written = stage(spark, source_dir, list(extracts), now=now, root=root, each_alone=True)[1]
        staged = {t: read_written(spark, root, STAGING_NAMESPACE, name) for t, name in written.items()}
    else:
        staged = {}
        for t, df in extracts.items():
            marked = mark_violations(df, all_rules(t, now))
            staged[t] = prepare(t, marked.where(F.size("broken_rules") == 0).drop("broken_rules"))
            rejected.append(marked.where(F.size("broken_rules") > 0).select(
                F.lit(t).alias("table_name"), "broken_rules", F.to_json(F.struct(*df.columns)).alias("row")))
    refused = {t: sorted(dating_sources(t) - set(staged)) for t in extracts}

    def written_once(table: str, df: DataFrame) -> DataFrame:
        if refused[table]:
            return df
        write_table(df, root, f"{namespace}_extracts", table)
        return read_written(spark, root, f"{namespace}_extracts", table)

    # A refused extract stands in the cascade without rows; nothing that reads it is kept.
    empty = {t: prepare(t, df).where(F.lit(False)) for t, df in extracts.items() if t not in staged}
    dated = backfill_tables(staged | empty, written_once)
    valid = {t: df for t, df in dated.items() if not refused[t]}
    aside = {"rejected_rows": reduce(DataFrame.union, rejected)} if rejected else {}
    report = write_all(spark, dated_model(valid) | aside, root, namespace)
    absent = [(name, None, ", ".join(refused[t])) for name, t in SOURCES.items() if refused.get(t)]
    for name, *_ in absent:
        # An earlier run may have found the extract valid.
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    return report.withColumn("refused", F.lit(None).cast("string")).union(
        spark.createDataFrame(absent, "table_name string, rows bigint, refused string"))
