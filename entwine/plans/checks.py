"""Declared rules of the extracts, and the jobs that find the rows breaking them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import constraints as C
from entwine.sources.extracts import read_extract

# The clock the two moving employee rules read unless told otherwise.
DEFAULT_NOW = dt.datetime(2025, 1, 1)

# Columns each source declares NOT NULL.
REQUIRED = {
    "sales_order_header": (
        "sales_order_id", "revision_number", "order_date", "due_date", "status", "online_order_flag",
        "customer_id", "bill_to_address_id", "ship_to_address_id", "ship_method_id", "sub_total", "tax_amt",
        "freight", "rowguid", "modified_date",
    ),
    "sales_order_detail": (
        "sales_order_id", "sales_order_detail_id", "order_qty", "product_id", "special_offer_id", "unit_price",
        "unit_price_discount", "rowguid", "modified_date",
    ),
    "address": ("address_id", "address_line_1", "city", "state_province_id", "postal_code", "rowguid",
                "modified_date"),
}
# Those of the supply extracts, which are checked when they are staged.
SUPPLY_REQUIRED = {
    "purchase_order_header": (
        "purchase_order_id", "revision_number", "status", "employee_id", "vendor_id", "ship_method_id", "order_date",
        "sub_total", "tax_amt", "freight", "modified_date",
    ),
    "bill_of_materials": (
        "bill_of_materials_id", "component_id", "start_date", "unit_measure_code", "bom_level", "per_assembly_qty",
        "modified_date",
    ),
}

# Declared maximum text lengths, in characters.
TEXT_LIMITS = {
    "sales_order_header": {"purchase_order_number": 25, "account_number": 15, "credit_card_approval_code": 15,
                           "comment": 128},
    "person": {"title": 8, "first_name": 50, "middle_name": 50, "last_name": 50, "suffix": 10},
    "address": {"address_line_1": 60, "address_line_2": 60, "city": 30, "postal_code": 15, "spatial_location": 44},
}
SUPPLY_TEXT_LIMITS = {"bill_of_materials": {"unit_measure_code": 3}}


def value_rules(table: str, now: dt.datetime = DEFAULT_NOW) -> list[C.Rule]:
    """The declared value rules of one extract."""
    if table == "product":
        return [
            C.lower_bound("safety_stock_level", 0, strict=True),
            C.lower_bound("reorder_point", 0, strict=True),
            C.lower_bound("standard_cost", 0, strict=False),
            C.lower_bound("list_price", 0, strict=False),
            C.lower_bound("weight", 0, strict=True),
            C.lower_bound("days_to_manufacture", 0, strict=False),
            C.in_domain("product_line", ["S", "T", "M", "R"]),
            C.in_domain("class", ["L", "M", "H"]),
            C.in_domain("style", ["W", "M", "U"]),
            C.date_order("sell_start_date", "sell_end_date"),
        ]
    if table == "sales_order_header":
        return [
            C.in_range("status", 0, 8),
            C.date_order("order_date", "due_date"),
            C.date_order("order_date", "ship_date"),
            C.lower_bound("sub_total", 0, strict=False),
            C.lower_bound("tax_amt", 0, strict=False),
            C.lower_bound("freight", 0, strict=False),
        ]
    if table == "sales_order_detail":
        return [
            C.lower_bound("order_qty", 0, strict=True),
            C.lower_bound("unit_price", 0, strict=False),
            C.lower_bound("unit_price_discount", 0, strict=False),
        ]
    if table == "employee":
        now_sql = f"TIMESTAMP_NTZ'{now:%Y-%m-%d %H:%M:%S}'"
        return [
            C.check("birth_date", f"CAST(birth_date AS TIMESTAMP_NTZ) BETWEEN TIMESTAMP_NTZ'1930-01-01 00:00:00' "
                                  f"AND {now_sql} - INTERVAL 18 YEARS"),
            C.in_domain("marital_status", ["M", "S"]),
            C.check("hire_date", f"CAST(hire_date AS TIMESTAMP_NTZ) BETWEEN TIMESTAMP_NTZ'1996-07-01 00:00:00' "
                                 f"AND {now_sql} + INTERVAL 1 DAY"),
            C.in_domain("gender", ["M", "F"]),
            C.in_range("vacation_hours", -40, 240),
            C.in_range("sick_leave_hours", 0, 120),
        ]
    if table == "person":
        return [
            C.in_range("email_promotion", 0, 2),
            C.in_domain("person_type", ["SC", "VC", "IN", "EM", "SP", "GC"]),
        ]
    if table == "special_offer":
        return [
            C.date_order("start_date", "end_date"),
            C.lower_bound("discount_pct", 0, strict=False),
            C.lower_bound("min_qty", 0, strict=False),
            C.lower_bound("max_qty", 0, strict=False),
        ]
    if table == "product_list_price_history":
        return [C.date_order("start_date", "end_date"), C.lower_bound("list_price", 0, strict=True)]
    if table == "sales_person":
        return [C.lower_bound("sales_quota", 0, strict=True)] + [
            C.lower_bound(c, 0, strict=False) for c in ("bonus", "commission_pct", "sales_ytd", "sales_last_year")
        ]
    if table == "sales_territory":
        return [C.lower_bound(c, 0, strict=False) for c in ("sales_ytd", "sales_last_year", "cost_ytd",
                                                            "cost_last_year")]
    if table == "purchase_order_header":
        return [
            C.in_range("status", 1, 4),
            C.date_order("order_date", "ship_date"),
            C.lower_bound("sub_total", 0, strict=False),
            C.lower_bound("tax_amt", 0, strict=False),
        ]
    if table == "bill_of_materials":
        return [
            C.date_order("start_date", "end_date", strict=True),
            C.check("product_assembly_id", "product_assembly_id <> component_id"),
            C.lower_bound("per_assembly_qty", 1, strict=False),
            # A top assembly stands for itself; this rule alone fails on a missing value.
            C.check("bom_level", "coalesce(if(product_assembly_id IS NULL, bom_level = 0 AND per_assembly_qty = 1, "
                                 "bom_level >= 1), false)"),
        ]
    return []


def all_rules(table: str, now: dt.datetime = DEFAULT_NOW) -> list[C.Rule]:
    """Value rules, required columns and length limits of one extract."""
    # A column that the extract lacks is filled in before it is checked.
    absent = [C.lower_bound("freight", 0, strict=False)] if table == "purchase_order_header" else []
    return (value_rules(table, now) + absent + C.not_null(*(REQUIRED | SUPPLY_REQUIRED).get(table, ()))
            + C.text_fit((TEXT_LIMITS | SUPPLY_TEXT_LIMITS).get(table, {})))


def _long_findings(df: DataFrame, table: str, rules: list[C.Rule], label: str) -> DataFrame:
    key = df.columns[0]
    return C.find_violations(df, [F.lit(table).alias("table_name"), F.col(key).alias("row_key")], rules, label)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in declared-required columns of order headers, order lines and addresses."""
    parts = [
        _long_findings(read_extract(spark, source_dir, t), t, C.not_null(*cols), "column_name")
        for t, cols in REQUIRED.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_text_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared length in order headers, people and addresses, with its length."""
    parts = []
    for t, limits in TEXT_LIMITS.items():
        df = read_extract(spark, source_dir, t)
        key = df.columns[0]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"),
                     F.lit(n).alias("limit")) for c, n in limits.items()
        ])).alias("cell")
        long = df.select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"), cells)
        parts.append(long.where(F.col("cell.length") > F.col("cell.limit")).select(
            "table_name", "row_key", "cell.column_name", F.col("cell.length").cast("int").alias("length")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_product_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that break the catalogue's value rules."""
    return C.find_violations(read_extract(spark, source_dir, "product"), ["product_id"], value_rules("product"))


def check_order_header_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header rows that break the order rules."""
    return C.find_violations(read_extract(spark, source_dir, "sales_order_header"),
                             ["sales_order_id", "revision_number", "modified_date"],
                             value_rules("sales_order_header"))


def check_order_detail_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that break the line rules."""
    return C.find_violations(read_extract(spark, source_dir, "sales_order_detail"), ["sales_order_detail_id"],
                             value_rules("sales_order_detail"))


def check_employee_rules(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Employees that break the staff rules, two of which move with the clock ``now``."""
    return C.find_violations(read_extract(spark, source_dir, "employee"), ["business_entity_id"],
                             value_rules("employee", now))


def check_person_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person rows that break the type and e-mail preference rules."""
    return C.find_violations(read_extract(spark, source_dir, "person"), ["business_entity_id", "modified_date"],
                             value_rules("person"))


def check_reference_table_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers, price history rows, sales people and territories that break their value rules."""
    parts = []
    for t in ("special_offer", "product_list_price_history", "sales_person", "sales_territory"):
        df = read_extract(spark, source_dir, t)
        parts.append(C.find_violations(df, [F.lit(t).alias("table_name"), F.col(df.columns[0]).alias("row_key")],
                                       value_rules(t)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_supply_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills of materials and purchase orders that break their value rules."""
    parts = [_long_findings(read_extract(spark, source_dir, t), t, value_rules(t), "rule")
             for t in ("bill_of_materials", "purchase_order_header")]
    return parts[0].unionByName(parts[1])


def check_unique_rowguid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row identifiers held by more than one order line row."""
    return C.check_unique(read_extract(spark, source_dir, "sales_order_detail").select("rowguid"), ["rowguid"])
