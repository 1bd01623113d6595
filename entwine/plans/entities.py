"""Entity and relationship jobs over the extracts of a source folder.

Every job reads one extract and builds versions (entities) or effective-dated
edges (relationships) as declared in ``entwine.plans.model``. Each costs one
shuffle of its table on the entity key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entwine.plans import model
from entwine.sources.extracts import read_extract


def _entity(spark: SparkSession, source_dir: str, spec: model.EntitySpec) -> DataFrame:
    return model.build_entity(spec, read_extract(spark, source_dir, spec.table))


def _relationship(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = model.RELATIONSHIPS[name]
    return model.build_relationship(spec, read_extract(spark, source_dir, spec.table))


def entity_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person versions: type, names and e-mail preference."""
    return _entity(spark, source_dir, model.PERSON)


def entity_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal address versions."""
    return _entity(spark, source_dir, model.ADDRESS)


def entity_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee versions with national id, birth and hire milestones."""
    return _entity(spark, source_dir, model.EMPLOYEE)


def entity_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with the product number and sale milestones."""
    return _entity(spark, source_dir, model.PRODUCT)


def entity_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One version per customer carrying the derived account number."""
    return _entity(spark, source_dir, model.CUSTOMER)


def entity_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store (reseller) versions."""
    return _entity(spark, source_dir, model.STORE)


def entity_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales person versions: quota, bonus, commission and sales figures."""
    return _entity(spark, source_dir, model.SALES_PERSON)


def entity_sales_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales territory versions."""
    return _entity(spark, source_dir, model.SALES_TERRITORY)


def entity_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales order versions from the order change feed, with order, due and ship milestones."""
    return _entity(spark, source_dir, model.SALES_ORDER)


def entity_sales_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line versions: quantity, price and discount."""
    return _entity(spark, source_dir, model.SALES_ORDER_DETAIL)


def entity_special_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Special offer versions with validity milestones."""
    return _entity(spark, source_dir, model.SPECIAL_OFFER)


def rel_employee_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """An employee is a person."""
    return _relationship(spark, source_dir, "rel_employee_person")


def rel_sales_person_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales person is an employee."""
    return _relationship(spark, source_dir, "rel_sales_person_employee")


def rel_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales order is placed by a customer."""
    return _relationship(spark, source_dir, "rel_order_customer")


def rel_order_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales order is taken by a sales person (online orders have none)."""
    return _relationship(spark, source_dir, "rel_order_sales_person")


def rel_order_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales order belongs to a territory."""
    return _relationship(spark, source_dir, "rel_order_territory")


def rel_order_bill_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales order is billed to an address."""
    return _relationship(spark, source_dir, "rel_order_bill_address")


def rel_order_ship_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales order is shipped to an address."""
    return _relationship(spark, source_dir, "rel_order_ship_address")


def rel_detail_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """An order line belongs to a sales order."""
    return _relationship(spark, source_dir, "rel_detail_order")


def rel_detail_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """An order line sells a product."""
    return _relationship(spark, source_dir, "rel_detail_product")


def rel_detail_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """An order line uses a special offer."""
    return _relationship(spark, source_dir, "rel_detail_offer")


def rel_customer_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """A customer refers to a person."""
    return _relationship(spark, source_dir, "rel_customer_person")


def rel_customer_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """A customer refers to a store."""
    return _relationship(spark, source_dir, "rel_customer_store")


def rel_customer_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """A customer belongs to a territory."""
    return _relationship(spark, source_dir, "rel_customer_territory")


def rel_store_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """A store is managed by a sales person."""
    return _relationship(spark, source_dir, "rel_store_sales_person")


def rel_sales_person_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sales person is assigned to a territory."""
    return _relationship(spark, source_dir, "rel_sales_person_territory")
