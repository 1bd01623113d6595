"""The warehouse model: fifteen entities and nineteen relationships.

Each entity reads one staged table, evaluates one expression per attribute, turns
rows into observations (one per key and effective time) and builds versions.
Tracked attributes open a new version when they change; untracked ones take the
key's latest observation. Relationships are effective-dated many-to-one edges
taken from a foreign-key column of the source entity's own table; the target is
never looked up, so building an edge does not require its target to exist.

Attribute expressions conform types: booleans become ``'true'``/``'false'``,
status codes their decimal digits, dates midnight timestamps, and fixed-width
``char`` codes lose their trailing blanks. Other text is kept exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.operators import history


@dataclass(frozen=True)
class EntitySpec:
    """An entity: source table, key, and ``(attribute, SQL expression)`` pairs."""

    name: str
    table: str
    key: str
    tracked: tuple[tuple[str, str], ...]
    untracked: tuple[tuple[str, str], ...] = ()
    winner: str | None = None
    ts: str = "modified_date"

    @property
    def key_name(self) -> str:
        return f"{self.name}_key"

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.tracked + self.untracked)


@dataclass(frozen=True)
class RelationshipSpec:
    """A many-to-one edge from the source entity's table through a foreign-key expression."""

    name: str
    table: str
    source_key: str
    target_key: str
    winner: str | None = None
    ts: str = "modified_date"


def _flag(c: str) -> str:
    return f"CAST({c} AS STRING)"


def _code(c: str) -> str:
    return f"rtrim({c})"


def _midnight(c: str) -> str:
    return f"CAST({c} AS TIMESTAMP_NTZ)"


def _account_number(key: str, prefix: str = "AW", width: int = 8) -> str:
    # lpad both pads and cuts to the width, so long keys can collide.
    return f"concat('{prefix}', lpad(CAST({key} AS STRING), {width}, '0'))"


PERSON = EntitySpec(
    "person", "person", "business_entity_id",
    tracked=(
        ("person_type", _code("person_type")),
        ("person_title", "title"),
        ("person_first_name", "first_name"),
        ("person_middle_name", "middle_name"),
        ("person_last_name", "last_name"),
        ("person_suffix", "suffix"),
        ("person_email_promotion", "email_promotion"),
    ),
)

ADDRESS = EntitySpec(
    "address", "address", "address_id",
    tracked=(
        ("address_line_1", "address_line_1"),
        ("address_line_2", "address_line_2"),
        ("address_city", "city"),
        ("address_postal_code", "postal_code"),
    ),
)

EMPLOYEE = EntitySpec(
    "employee", "employee", "business_entity_id",
    tracked=(
        ("employee_login_id", "login_id"),
        ("employee_job_title", "job_title"),
        ("employee_marital_status", _code("marital_status")),
        ("employee_gender", _code("gender")),
        ("employee_salaried_flag", _flag("salaried_flag")),
        ("employee_vacation_hours", "vacation_hours"),
        ("employee_sick_leave_hours", "sick_leave_hours"),
        ("employee_current_flag", _flag("current_flag")),
    ),
    untracked=(
        ("employee_national_id_number", "national_id_number"),
        ("employee_birth_date", _midnight("birth_date")),
        ("employee_hire_date", _midnight("hire_date")),
    ),
)

DEPARTMENT = EntitySpec(
    "department", "department", "department_id",
    tracked=(("department_name", "name"), ("department_group_name", "group_name")),
)

PRODUCT = EntitySpec(
    "product", "product", "product_id",
    tracked=(
        ("product_name", "name"),
        ("product_make_flag", _flag("make_flag")),
        ("product_finished_goods_flag", _flag("finished_goods_flag")),
        ("product_color", "color"),
        ("product_safety_stock_level", "safety_stock_level"),
        ("product_reorder_point", "reorder_point"),
        ("product_standard_cost", "standard_cost"),
        ("product_list_price", "list_price"),
        ("product_size", "size"),
        ("product_weight", "weight"),
        ("product_days_to_manufacture", "days_to_manufacture"),
        ("product_line", _code("product_line")),
        ("product_class", _code("class")),
        ("product_style", _code("style")),
    ),
    untracked=(
        ("product_number", "product_number"),
        ("product_sell_start_date", "sell_start_date"),
        ("product_sell_end_date", "sell_end_date"),
        ("product_discontinued_date", "discontinued_date"),
    ),
)

WORK_ORDER = EntitySpec(
    "work_order", "work_order", "work_order_id",
    tracked=(("work_order_order_qty", "order_qty"), ("work_order_scrapped_qty", "scrapped_qty")),
    untracked=(
        ("work_order_start_date", "start_date"),
        ("work_order_end_date", "end_date"),
        ("work_order_due_date", "due_date"),
    ),
)

VENDOR = EntitySpec(
    "vendor", "vendor", "business_entity_id",
    tracked=(
        ("vendor_name", "name"),
        ("vendor_credit_rating", "credit_rating"),
        ("vendor_preferred_status", _flag("preferred_vendor_status")),
        ("vendor_active_flag", _flag("active_flag")),
    ),
    untracked=(("vendor_account_number", "account_number"),),
)

PURCHASE_ORDER = EntitySpec(
    "purchase_order", "purchase_order_header", "purchase_order_id",
    tracked=(
        ("purchase_order_status", _flag("status")),
        ("purchase_order_revision_number", "revision_number"),
        ("purchase_order_sub_total", "sub_total"),
        ("purchase_order_tax_amt", "tax_amt"),
        ("purchase_order_freight", "freight"),
    ),
    untracked=(
        ("purchase_order_order_date", "order_date"),
        ("purchase_order_ship_date", "ship_date"),
    ),
    winner="revision_number",
)

CUSTOMER = EntitySpec(
    "customer", "sales_customer", "customer_id",
    tracked=(),
    untracked=(("customer_account_number", _account_number("customer_id")),),
)

STORE = EntitySpec("store", "store", "business_entity_id", tracked=(("store_name", "name"),))

SALES_PERSON = EntitySpec(
    "sales_person", "sales_person", "business_entity_id",
    tracked=(
        ("sales_person_sales_quota", "sales_quota"),
        ("sales_person_bonus", "bonus"),
        ("sales_person_commission_pct", "commission_pct"),
        ("sales_person_sales_ytd", "sales_ytd"),
        ("sales_person_sales_last_year", "sales_last_year"),
    ),
)

SALES_TERRITORY = EntitySpec(
    "sales_territory", "sales_territory", "territory_id",
    tracked=(
        ("sales_territory_name", "name"),
        ("sales_territory_country_region_code", "country_region_code"),
        # The column is literally named `group`, a reserved word.
        ("sales_territory_group", "`group`"),
    ),
)

SALES_ORDER = EntitySpec(
    "sales_order", "sales_order_header", "sales_order_id",
    tracked=(
        ("sales_order_status", _flag("status")),
        ("sales_order_online_order_flag", _flag("online_order_flag")),
        ("sales_order_sub_total", "sub_total"),
        ("sales_order_tax_amt", "tax_amt"),
        ("sales_order_freight", "freight"),
        ("sales_order_comment", "comment"),
    ),
    untracked=(
        ("sales_order_purchase_order_number", "purchase_order_number"),
        ("sales_order_account_number", "account_number"),
        ("sales_order_order_date", "order_date"),
        ("sales_order_due_date", "due_date"),
        ("sales_order_ship_date", "ship_date"),
    ),
    winner="revision_number",
)

SALES_ORDER_DETAIL = EntitySpec(
    "sales_order_detail", "sales_order_detail", "sales_order_detail_id",
    tracked=(
        ("sales_order_detail_order_qty", "order_qty"),
        ("sales_order_detail_unit_price", "unit_price"),
        ("sales_order_detail_unit_price_discount", "unit_price_discount"),
    ),
    untracked=(("sales_order_detail_carrier_tracking_number", "carrier_tracking_number"),),
)

SPECIAL_OFFER = EntitySpec(
    "special_offer", "special_offer", "special_offer_id",
    tracked=(
        ("special_offer_description", "description"),
        ("special_offer_discount_pct", "discount_pct"),
        ("special_offer_type", "type"),
        ("special_offer_category", "category"),
        ("special_offer_min_qty", "min_qty"),
        ("special_offer_max_qty", "max_qty"),
    ),
    untracked=(
        ("special_offer_start_date", "start_date"),
        ("special_offer_end_date", "end_date"),
    ),
)

ENTITIES: dict[str, EntitySpec] = {
    s.name: s
    for s in (
        PERSON, ADDRESS, EMPLOYEE, DEPARTMENT, PRODUCT, WORK_ORDER, VENDOR, PURCHASE_ORDER,
        CUSTOMER, STORE, SALES_PERSON, SALES_TERRITORY, SALES_ORDER, SALES_ORDER_DETAIL, SPECIAL_OFFER,
    )
}

_H = "sales_order_header"
RELATIONSHIPS: dict[str, RelationshipSpec] = {
    r.name: r
    for r in (
        RelationshipSpec("rel_employee_person", "employee", "business_entity_id", "business_entity_id"),
        RelationshipSpec("rel_sales_person_employee", "sales_person", "business_entity_id", "business_entity_id"),
        RelationshipSpec("rel_vendor_person", "vendor", "business_entity_id", "business_entity_id"),
        RelationshipSpec("rel_work_order_product", "work_order", "work_order_id", "product_id"),
        RelationshipSpec("rel_purchase_order_vendor", "purchase_order_header", "purchase_order_id", "vendor_id",
                         winner="revision_number"),
        RelationshipSpec("rel_purchase_order_employee", "purchase_order_header", "purchase_order_id", "employee_id",
                         winner="revision_number"),
        RelationshipSpec("rel_order_customer", _H, "sales_order_id", "customer_id", winner="revision_number"),
        RelationshipSpec("rel_order_sales_person", _H, "sales_order_id", "sales_person_id", winner="revision_number"),
        RelationshipSpec("rel_order_territory", _H, "sales_order_id", "territory_id", winner="revision_number"),
        RelationshipSpec("rel_order_bill_address", _H, "sales_order_id", "bill_to_address_id",
                         winner="revision_number"),
        RelationshipSpec("rel_order_ship_address", _H, "sales_order_id", "ship_to_address_id",
                         winner="revision_number"),
        RelationshipSpec("rel_detail_order", "sales_order_detail", "sales_order_detail_id", "sales_order_id"),
        RelationshipSpec("rel_detail_product", "sales_order_detail", "sales_order_detail_id", "product_id"),
        RelationshipSpec("rel_detail_offer", "sales_order_detail", "sales_order_detail_id", "special_offer_id"),
        RelationshipSpec("rel_customer_person", "sales_customer", "customer_id", "person_id"),
        RelationshipSpec("rel_customer_store", "sales_customer", "customer_id", "store_id"),
        RelationshipSpec("rel_customer_territory", "sales_customer", "customer_id", "territory_id"),
        RelationshipSpec("rel_store_sales_person", "store", "business_entity_id", "sales_person_id"),
        RelationshipSpec("rel_sales_person_territory", "sales_person", "business_entity_id", "territory_id"),
    )
}


def observations(spec: EntitySpec, df: DataFrame) -> DataFrame:
    """Project a source table onto the entity's attributes, one row per key and time."""
    attrs = [(spec.key, spec.key), (spec.ts, spec.ts)]
    if spec.winner:
        attrs.append((spec.winner, spec.winner))
    attrs += list(spec.tracked) + list(spec.untracked)
    projected = history.project(df, attrs)
    return history.observe_grouped(projected, spec.key, spec.ts, spec.winner)


def build_entity(spec: EntitySpec, df: DataFrame) -> DataFrame:
    """Versions of one entity from its source table."""
    attrs = [(spec.key, spec.key), (spec.ts, spec.ts)]
    if spec.winner:
        attrs.append((spec.winner, spec.winner))
    projected = history.project(df, attrs + list(spec.tracked) + list(spec.untracked))
    v = history.track(
        projected, spec.key, spec.ts,
        tracked=[n for n, _ in spec.tracked],
        untracked=[n for n, _ in spec.untracked],
        winner=spec.winner,
    )
    return v.select(
        F.col(spec.key).alias(spec.key_name), "valid_from", "valid_to", *spec.attributes
    )


def build_relationship(spec: RelationshipSpec, df: DataFrame) -> DataFrame:
    """Edges ``(source_key, target_key, valid_from, valid_to)`` of one relationship."""
    return history.track_edges(df, spec.source_key, spec.ts, spec.target_key, spec.winner)
