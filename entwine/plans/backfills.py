"""Business-time backfill jobs: each table's modified_date becomes a business date.

The rules run in a fixed order and later rules read earlier results: headers take
their order date; lines their header's; customers their first order's; stores
their earliest customer's; people their employee hire date, then an earlier
customer date; staff their hire date; the catalogue its sale and start dates;
territories the first sales order overall (the epoch). Row counts never change.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import backfill
from entwine.sources.extracts import EXTRACTS, read_extract

# Days a product is dated before it goes on sale.
PRODUCT_LEAD_DAYS = 30
# Days each level of the catalogue is dated before the earliest of the level below.
LEVEL_LEAD_DAYS = 7

# The tables that a table's dates are taken from, beside its own columns.
DATED_FROM = {
    "sales_order_detail": ("sales_order_header",),
    "sales_customer": ("sales_order_header",),
    "sales_territory": ("sales_order_header",),
    "store": ("sales_customer",),
    "sales_person": ("employee",),
    "person": ("employee", "sales_customer"),
    "business_entity_address": ("person",),
    "address": ("business_entity_address",),
}


def dating_sources(table: str) -> set[str]:
    """``table`` and all tables that its business dates come from, directly or through others."""
    return {table}.union(*map(dating_sources, DATED_FROM.get(table, ())))


def backfill_tables(tables: dict[str, DataFrame],
                    keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> dict[str, DataFrame]:
    """Run the whole cascade over a dict of extracts; returns the re-dated tables.

    Addresses are dated through the address bridge where it is given, and keep their loaded dates without it.
    ``keep`` receives each dated table that others take dates from and returns what they read, for example the same
    rows once written.
    """
    header = tables["sales_order_header"]
    out = dict(tables)
    out["sales_order_header"] = backfill.stamp_own(header, "order_date")
    out["sales_order_detail"] = backfill.stamp_from(
        tables["sales_order_detail"], header, "sales_order_id", "sales_order_id", "order_date")
    out["product_list_price_history"] = backfill.stamp_own(tables["product_list_price_history"], "start_date")
    out["product"] = backfill.stamp_own(tables["product"], "sell_start_date", PRODUCT_LEAD_DAYS)
    out["special_offer"] = backfill.stamp_own(tables["special_offer"], "start_date")
    out["employee"] = backfill.stamp_own(tables["employee"], "hire_date")
    out["sales_person"] = backfill.stamp_from(
        tables["sales_person"], tables["employee"], "business_entity_id", "business_entity_id", "hire_date")
    customers = keep("sales_customer", backfill.stamp_from(
        tables["sales_customer"], header, "customer_id", "customer_id", "order_date"))
    out["sales_customer"] = customers
    out["store"] = backfill.stamp_from(tables["store"], customers, "business_entity_id", "store_id", "modified_date")
    people = backfill.stamp_from(
        tables["person"], tables["employee"], "business_entity_id", "business_entity_id", "hire_date")
    out["person"] = keep("person", backfill.stamp_if_earlier(
        people, customers, "business_entity_id", "person_id", "modified_date"))
    if "business_entity_address" in tables:
        out["business_entity_address"], out["address"] = date_addresses(
            tables["business_entity_address"], tables["address"], out["person"])
    out["sales_territory"] = backfill.stamp_epoch(tables["sales_territory"], header, "order_date")
    return out


def _read(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_extract(spark, source_dir, n) for n in names}


def backfill_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date each order header row by its own order date."""
    t = _read(spark, source_dir, "sales_order_header")
    return backfill.stamp_own(t["sales_order_header"], "order_date").select(
        "sales_order_id", "revision_number", "modified_date")


def backfill_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date each order line by its order's (earliest) order date."""
    t = _read(spark, source_dir, "sales_order_detail", "sales_order_header")
    out = backfill.stamp_from(t["sales_order_detail"], t["sales_order_header"], "sales_order_id", "sales_order_id",
                              "order_date")
    return out.select("sales_order_detail_id", "sales_order_id", "modified_date")


def dated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _read(spark, source_dir, "sales_customer", "sales_order_header")
    return backfill.stamp_from(t["sales_customer"], t["sales_order_header"], "customer_id", "customer_id",
                               "order_date")


def backfill_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date each customer by its first order."""
    return dated_customers(spark, source_dir).select("customer_id", "modified_date")


def backfill_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date each store by its earliest customer, after customers are dated by their first orders."""
    store = read_extract(spark, source_dir, "store")
    out = backfill.stamp_from(store, dated_customers(spark, source_dir), "business_entity_id", "store_id",
                              "modified_date")
    return out.select("business_entity_id", "modified_date")


def dated_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """People dated by hire date, then by an earlier customer date if one exists."""
    t = _read(spark, source_dir, "person", "employee")
    people = backfill.stamp_from(t["person"], t["employee"], "business_entity_id", "business_entity_id",
                                 "hire_date")
    return backfill.stamp_if_earlier(people, dated_customers(spark, source_dir), "business_entity_id", "person_id",
                                     "modified_date")


def backfill_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date each person by hire date, then by an earlier customer date if one exists."""
    return dated_people(spark, source_dir).select("business_entity_id", "modified_date")


def long_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables as ``table_name, row_key, modified_date``; the key is each table's first column."""
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_key"), "modified_date")
        for name, df in tables.items()))


def date_addresses(bridge: DataFrame, address: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bridge rows dated by their person, and addresses by their earliest bridge row."""
    bridge = backfill.stamp_from(bridge, people, "business_entity_id", "business_entity_id", "modified_date")
    return bridge, backfill.stamp_from(address, bridge, "address_id", "address_id", "modified_date")


def backfill_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date addresses by the earliest business date of the people linked to them, through the address bridge.

    A bridge row of an entity that is no person keeps its loaded date, which still counts for its address.
    """
    t = _read(spark, source_dir, "business_entity_address", "address")
    bridge, address = date_addresses(t["business_entity_address"], t["address"], dated_people(spark, source_dir))
    return long_dates({"address": address, "business_entity_address": bridge})


def date_catalogue_levels(product: DataFrame, model: DataFrame, subcategory: DataFrame,
                          category: DataFrame) -> dict[str, DataFrame]:
    """Date models, subcategories and categories a week before the earliest of what they hold.

    Products count from ``PRODUCT_LEAD_DAYS`` before they go on sale.
    """
    dated = backfill.stamp_own(product, "sell_start_date", PRODUCT_LEAD_DAYS)
    models, = backfill.stamp_rollup(
        [(dated, "product_model_id", ""), (model, "product_model_id", "")], "modified_date", LEVEL_LEAD_DAYS)
    subcategories, categories = backfill.stamp_rollup(
        [(dated, "product_subcategory_id", ""), (subcategory, "product_subcategory_id", "product_category_id"),
         (category, "product_category_id", "")], "modified_date", LEVEL_LEAD_DAYS)
    return {"product_model": models, "product_subcategory": subcategories, "product_category": categories}


def date_supply(orders: DataFrame, bill: DataFrame, vendor: DataFrame) -> dict[str, DataFrame]:
    """Date purchase orders and bills of materials by their own dates, and vendors by their first order."""
    return {
        "purchase_order_header": backfill.stamp_own(orders, "order_date"),
        "bill_of_materials": backfill.stamp_own(bill, "start_date"),
        "vendor": backfill.stamp_from(vendor, orders, "vendor_id", "vendor_id", "order_date"),
    }


def backfill_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date employees by hire date and sales people by their employee's hire date."""
    t = _read(spark, source_dir, "employee", "sales_person")
    emp = backfill.stamp_own(t["employee"], "hire_date")
    sp = backfill.stamp_from(t["sales_person"], t["employee"], "business_entity_id", "business_entity_id",
                             "hire_date")
    return emp.select(F.lit("employee").alias("table_name"), "business_entity_id", "modified_date").unionByName(
        sp.select(F.lit("sales_person").alias("table_name"), "business_entity_id", "modified_date"))


def backfill_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date products 30 days before sale, and price history rows and offers by their start dates."""
    t = _read(spark, source_dir, "product", "product_list_price_history", "special_offer")
    p = backfill.stamp_own(t["product"], "sell_start_date", PRODUCT_LEAD_DAYS)
    h = backfill.stamp_own(t["product_list_price_history"], "start_date")
    o = backfill.stamp_own(t["special_offer"], "start_date")
    return (
        p.select(F.lit("product").alias("table_name"), F.col("product_id").alias("row_key"), "modified_date")
        .unionByName(h.select(F.lit("product_list_price_history").alias("table_name"),
                              F.col("product_id").alias("row_key"), "modified_date"))
        .unionByName(o.select(F.lit("special_offer").alias("table_name"),
                              F.col("special_offer_id").alias("row_key"), "modified_date"))
    )


def backfill_epoch_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date the territory lookup by the first sales order overall (the epoch)."""
    t = _read(spark, source_dir, "sales_territory", "sales_order_header")
    return backfill.stamp_epoch(t["sales_territory"], t["sales_order_header"], "order_date").select(
        "territory_id", "modified_date")


def backfill_business_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract re-dated by the cascade, as long rows (table_name, row_key, modified_date)."""
    return long_dates(backfill_tables(_read(spark, source_dir, *EXTRACTS)))
