"""Identifier and cost jobs of the catalogue: account numbers, product numbers, serial ids, row GUIDs, assembly costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.identifiers import account_number, stable_guid
from entwine.operators import history, rollup
from entwine.operators.columns import identifier_index
from entwine.operators.serial import assign_serial
from entwine.sources.extracts import read_extract

# The moment whose bill of materials assembly_cost_rollup reads unless told otherwise.
DEFAULT_BILL_TIME = dt.datetime(2024, 12, 31)


def customer_account_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's derived account number, and how many customers share it."""
    ids = read_extract(spark, source_dir, "sales_customer").select("customer_id").distinct()
    numbered = ids.select("customer_id", account_number(F.col("customer_id")).alias("account_number"))
    shared = numbered.groupBy("account_number").agg(F.count("*").alias("keys_per_number"))
    return numbered.join(shared, "account_number").select("customer_id", "account_number", "keys_per_number")


def product_identifier_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers mapped to product ids, flagging numbers or ids that are not one-to-one."""
    idx = identifier_index(read_extract(spark, source_dir, "product"), "product_number", "product_id")
    return idx.select(
        "product_number", "product_id",
        F.col("keys_per_identifier").alias("ids_per_number"),
        F.col("identifiers_per_key").alias("numbers_per_id"),
        "one_to_one",
    )


def assign_serial_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number order lines 1..N by (sales_order_id, modified_date, rowguid), as if they had no id."""
    lines = read_extract(spark, source_dir, "sales_order_detail").select("sales_order_id", "modified_date",
                                                                          "rowguid")
    return assign_serial(lines, ["sales_order_id", "modified_date", "rowguid"]).select("serial", "rowguid")


def assign_row_guids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A rerun-stable row GUID per person id, as if person had no rowguid."""
    ids = read_extract(spark, source_dir, "person").select("business_entity_id").distinct()
    return ids.select("business_entity_id", stable_guid(F.col("business_entity_id")).alias("rowguid"))


def assembly_cost_rollup(spark: SparkSession, source_dir: str, t: dt.datetime = DEFAULT_BILL_TIME) -> DataFrame:
    """Cost of every assembly from its bought parts through all levels, beside its recorded cost, by the bill valid at ``t``."""
    bill = history.as_of(read_extract(spark, source_dir, "bill_of_materials"), t, "start_date", "end_date")
    bill = bill.where("product_assembly_id is not null").select(
        F.col("product_assembly_id").alias("assembly"), F.col("component_id").alias("component"),
        F.col("per_assembly_qty").alias("quantity"))
    costs = read_extract(spark, source_dir, "product").groupBy(F.col("product_id").alias("component")).agg(
        F.max("standard_cost").alias("cost"))
    rolled = rollup.roll_up_costs(bill, costs)
    return rolled.join(costs.select(F.col("component").alias("assembly"), F.col("cost").alias("standard_cost")),
                       "assembly", "left").select(
        F.col("assembly").alias("product_id"), "levels", F.col("cost").alias("rolled_up_cost"), "standard_cost")
