"""The operational extracts: declared schemas, domains and readers.

Each extract is one Parquet file (or folder) named after the table in a source
folder. The declared schema is the column order and types of the extract as it
arrives, before staging drops computed columns; delimited loads use it to read
columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column order and types of each extract, as delivered.
EXTRACT_DDL: dict[str, str] = {
    "sales_territory": (
        "territory_id BIGINT, name STRING, country_region_code STRING, `group` STRING, "
        "sales_ytd DECIMAL(19,4), sales_last_year DECIMAL(19,4), cost_ytd DECIMAL(19,4), "
        "cost_last_year DECIMAL(19,4), rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "special_offer": (
        "special_offer_id BIGINT, description STRING, discount_pct DECIMAL(19,4), type STRING, "
        "category STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, min_qty INT, max_qty INT, "
        "rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "product": (
        "product_id BIGINT, name STRING, product_number STRING, make_flag BOOLEAN, "
        "finished_goods_flag BOOLEAN, color STRING, safety_stock_level SMALLINT, reorder_point SMALLINT, "
        "standard_cost DECIMAL(19,4), list_price DECIMAL(19,4), size STRING, size_unit_measure_code STRING, "
        "weight_unit_measure_code STRING, weight DECIMAL(8,2), days_to_manufacture INT, product_line STRING, "
        "class STRING, style STRING, product_subcategory_id BIGINT, product_model_id BIGINT, "
        "sell_start_date TIMESTAMP_NTZ, sell_end_date TIMESTAMP_NTZ, discontinued_date TIMESTAMP_NTZ, "
        "rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "product_list_price_history": (
        "product_id BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, list_price DECIMAL(19,4), "
        "modified_date TIMESTAMP_NTZ"
    ),
    "person": (
        "business_entity_id BIGINT, person_type STRING, name_style BOOLEAN, title STRING, first_name STRING, "
        "middle_name STRING, last_name STRING, suffix STRING, email_promotion INT, "
        "additional_contact_info STRING, demographics STRING, rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "address": (
        "address_id BIGINT, address_line_1 STRING, address_line_2 STRING, city STRING, "
        "state_province_id BIGINT, postal_code STRING, spatial_location STRING, rowguid STRING, "
        "modified_date TIMESTAMP_NTZ"
    ),
    "employee": (
        "business_entity_id BIGINT, national_id_number STRING, login_id STRING, org STRING, "
        "organization_level SMALLINT, job_title STRING, birth_date DATE, marital_status STRING, "
        "gender STRING, hire_date DATE, salaried_flag BOOLEAN, vacation_hours SMALLINT, "
        "sick_leave_hours SMALLINT, current_flag BOOLEAN, rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "sales_person": (
        "business_entity_id BIGINT, territory_id BIGINT, sales_quota DECIMAL(19,4), bonus DECIMAL(19,4), "
        "commission_pct DECIMAL(19,4), sales_ytd DECIMAL(19,4), sales_last_year DECIMAL(19,4), "
        "rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "store": (
        "business_entity_id BIGINT, name STRING, sales_person_id BIGINT, demographics STRING, "
        "rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "sales_customer": (
        "customer_id BIGINT, person_id BIGINT, store_id BIGINT, territory_id BIGINT, account_number STRING, "
        "rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "sales_order_header": (
        "sales_order_id BIGINT, revision_number SMALLINT, order_date TIMESTAMP_NTZ, due_date TIMESTAMP_NTZ, "
        "ship_date TIMESTAMP_NTZ, status SMALLINT, online_order_flag BOOLEAN, sales_order_number STRING, "
        "purchase_order_number STRING, account_number STRING, customer_id BIGINT, sales_person_id BIGINT, "
        "territory_id BIGINT, bill_to_address_id BIGINT, ship_to_address_id BIGINT, ship_method_id INT, "
        "credit_card_id BIGINT, credit_card_approval_code STRING, currency_rate_id BIGINT, "
        "sub_total DECIMAL(19,4), tax_amt DECIMAL(19,4), freight DECIMAL(19,4), total_due DECIMAL(19,4), "
        "comment STRING, rowguid STRING, modified_date TIMESTAMP_NTZ"
    ),
    "sales_order_detail": (
        "sales_order_id BIGINT, sales_order_detail_id BIGINT, carrier_tracking_number STRING, "
        "order_qty SMALLINT, product_id BIGINT, special_offer_id BIGINT, unit_price DECIMAL(19,4), "
        "unit_price_discount DECIMAL(19,4), line_total DECIMAL(38,6), rowguid STRING, "
        "modified_date TIMESTAMP_NTZ"
    ),
    "purchase_order_header": (
        "purchase_order_id BIGINT, revision_number SMALLINT, status SMALLINT, employee_id BIGINT, "
        "vendor_id BIGINT, ship_method_id INT, order_date TIMESTAMP_NTZ, ship_date TIMESTAMP_NTZ, "
        "sub_total DECIMAL(19,4), tax_amt DECIMAL(19,4), total_due DECIMAL(19,4), modified_date TIMESTAMP_NTZ"
    ),
    "bill_of_materials": (
        "bill_of_materials_id BIGINT, product_assembly_id BIGINT, component_id BIGINT, start_date TIMESTAMP_NTZ, "
        "end_date TIMESTAMP_NTZ, unit_measure_code STRING, bom_level SMALLINT, per_assembly_qty DECIMAL(8,2), "
        "modified_date TIMESTAMP_NTZ"
    ),
    "business_entity_address": (
        "business_entity_id BIGINT, address_id BIGINT, address_type_id BIGINT, rowguid STRING, "
        "modified_date TIMESTAMP_NTZ"
    ),
    "sales_order_delivery": (
        "sales_order_id BIGINT, revision_number SMALLINT, batch_id BIGINT, modified_date TIMESTAMP_NTZ"
    ),
}

# Business domain of each extract; the staged name is <system>__<domain>__<name>.
EXTRACT_DOMAIN: dict[str, str] = {
    "person": "person",
    "address": "person",
    "business_entity_address": "person",
    "employee": "human_resources",
    "product": "production",
    "product_list_price_history": "production",
    "bill_of_materials": "production",
    "purchase_order_header": "purchasing",
    "sales_territory": "sales",
    "special_offer": "sales",
    "sales_person": "sales",
    "store": "sales",
    "sales_customer": "sales",
    "sales_order_header": "sales",
    "sales_order_detail": "sales",
}

# Staged table name where it differs from the extract's.
STAGED_NAME: dict[str, str] = {"sales_customer": "customer"}

# Columns the source computes; staging drops them (employee's org is replaced by its path).
COMPUTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_order_header": ("sales_order_number", "total_due"),
    "sales_order_detail": ("line_total",),
    "purchase_order_header": ("total_due",),
    "sales_customer": ("account_number",),
    "employee": ("organization_level",),
}

# Columns that the source has and the extract lacks, with their type and declared default.
ABSENT_COLUMNS: dict[str, dict[str, tuple[str, str]]] = {
    "purchase_order_header": {"freight": ("DECIMAL(19,4)", "0.00")},
}

# Extracts that are staged by jobs of their own or only read.
SEPARATE = ("purchase_order_header", "bill_of_materials", "business_entity_address", "sales_order_delivery")
EXTRACTS: tuple[str, ...] = tuple(t for t in EXTRACT_DDL if t not in SEPARATE)


def extract_columns(name: str) -> list[str]:
    """Column names of an extract in declared order (no session needed)."""
    return [part.split(" ", 1)[0].strip("`") for part in EXTRACT_DDL[name].split(", ")]


def extract_schema(name: str) -> StructType:
    return StructType.fromDDL(EXTRACT_DDL[name])


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder as it is stored."""
    return spark.read.parquet(extract_path(source_dir, name))


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract, conformed to its declared column order and types."""
    df = read_table(spark, source_dir, name)
    schema = extract_schema(name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
