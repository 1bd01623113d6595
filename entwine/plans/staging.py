"""Staging runs: load extracts, validate every rule, decode, drop computed columns, write.

A staging run evaluates all rules of a table in one aggregate before anything
is written. If any rule has violations the table is refused and nothing is
written; otherwise computed columns are dropped (and the organisation id is
decoded into a path) and the table is written under its staged name
``<system>__<domain>__<name>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.hierarchy import decode_hierarchy
from entwine.operators import constraints as C
from entwine.operators.columns import apply_defaults, drop_computed
from entwine.plans.checks import DEFAULT_NOW, all_rules
from entwine.session import run_dir
from entwine.sources.extracts import ABSENT_COLUMNS, COMPUTED_COLUMNS, EXTRACTS, read_extract
from entwine.sources.tables import read_written, stage_tables, staged_name, write_table

DEFAULT_SYSTEM = "src"
STAGING_NAMESPACE = "staging"


def prepare(table: str, df: DataFrame) -> DataFrame:
    """The staged shape of an extract: computed columns dropped, hierarchy ids decoded."""
    if table == "employee":
        df = df.withColumn("organizationnode", decode_hierarchy(F.col("org"))).drop("org")
    return drop_computed(df, COMPUTED_COLUMNS.get(table, ()))


def complete(table: str, df: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """An extract with the columns that only the source has, at their declared defaults."""
    return apply_defaults(df, {c: F.lit(value).cast(kind) for c, (kind, value) in ABSENT_COLUMNS.get(table, {}).items()}, now)


def stage(spark: SparkSession, source_dir: str, tables: list[str], system: str = DEFAULT_SYSTEM,
          now: dt.datetime = DEFAULT_NOW, root: str | None = None,
          sizes: dict[str, int] | None = None, each_alone: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """Validate and stage ``tables``; returns per-rule counts and the staged names written.

    Every rule of every table is evaluated before anything is written. One broken rule refuses the whole run, or
    with ``each_alone`` only its own table.

    One aggregate per table yields every rule count and the row count. The counts
    are small (one row per rule), so they are brought to the driver to decide
    whether to write; each table's data never is. ``sizes``, when given, receives
    each table's row count.
    """
    root = root or run_dir(spark, "staging")
    rows = []
    clean = {}
    for t in tables:
        df = complete(t, read_extract(spark, source_dir, t), now)
        rules = all_rules(t, now)
        found = C.count_violations(df, rules, with_rows=True).collect()
        if sizes is not None:
            sizes[t] = int(found[0]["rows"])
        counts = [(t, r["rule"], int(r["violations"])) for r in found if r["rule"] is not None]
        rows += counts
        if all(v == 0 for _, _, v in counts):
            clean[t] = df
    written = {}
    if each_alone or len(clean) == len(tables):
        for t, df in clean.items():
            written[t] = staged_name(system, t)
            write_table(prepare(t, df), root, STAGING_NAMESPACE, written[t])
    result = spark.createDataFrame(rows, "table_name string, rule string, violations bigint")
    return result, written


def stage_sales_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and stage the order header extract, or refuse it."""
    return stage(spark, source_dir, ["sales_order_header"])[0]


def stage_sales_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and stage the order line extract, or refuse it."""
    return stage(spark, source_dir, ["sales_order_detail"])[0]


def stage_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and stage the product extract, or refuse it."""
    return stage(spark, source_dir, ["product"])[0]


def stage_employee(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Validate, decode the organisation id and stage the employee extract, or refuse it."""
    return stage(spark, source_dir, ["employee"], now=now)[0]


def stage_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and stage the person extract, or refuse it."""
    return stage(spark, source_dir, ["person"])[0]


def stage_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate addresses and stage addresses, customers and stores."""
    return stage(spark, source_dir, ["address", "sales_customer", "store"])[0]


def stage_reference_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and stage offers, list price history, sales people and territories."""
    return stage(spark, source_dir, ["special_offer", "product_list_price_history", "sales_person",
                                     "sales_territory"])[0]


def stage_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill in the freight that purchase orders lack, then validate and stage them and the bills of materials."""
    return stage(spark, source_dir, ["purchase_order_header", "bill_of_materials"])[0]


def seed_staging(spark: SparkSession, source_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Stage all twelve extracts, refusing each table that breaks a rule.

    One row per extract: staged name, rows, total violations and whether it was written.
    """
    sizes: dict[str, int] = {}
    counts, written = stage(spark, source_dir, list(EXTRACTS), system=system, sizes=sizes, each_alone=True)
    per_table = counts.groupBy("table_name").agg(F.sum("violations").alias("violations"))
    size_df = spark.createDataFrame([(t, staged_name(system, t), sizes[t]) for t in EXTRACTS],
                                    "table_name string, staged_table string, rows bigint")
    return size_df.join(per_table, "table_name", "left").select(
        "table_name", "staged_table", "rows",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        F.col("table_name").isin(list(written)).alias("written"),
    )


def stage_table_names(spark: SparkSession, source_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Land every extract under its prefixed staged name; report rows read back."""
    root = run_dir(spark, "landing")
    written = stage_tables({t: read_extract(spark, source_dir, t) for t in EXTRACTS}, root, system,
                           STAGING_NAMESPACE)
    rows = [(t, name, read_written(spark, root, STAGING_NAMESPACE, name).count()) for t, name in written.items()]
    return spark.createDataFrame(rows, "source_table string, staged_table string, rows bigint")
