"""The warehouse built from validated extracts."""

import json

import pytest

from entwine.plans import warehouse
from entwine.plans.backfills import dating_sources
from entwine.sources.extracts import read_extract


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    report = warehouse.build_warehouse(spark, sf0001, "valid_rows", str(tmp_path_factory.mktemp("valid")))
    return {r.table_name: r.rows for r in report.collect()}


def test_every_table_is_written(spark, built):
    assert {t.name for t in spark.catalog.listTables("valid_rows")} == set(built)
    assert set(built) >= set(warehouse.OUTPUTS)


def test_rows_that_break_a_rule_stay_out_of_the_model(spark, sf0001, built):
    address = read_extract(spark, sf0001, "address")
    incomplete = {r[0] for r in address.where("postal_code IS NULL").select("address_id").collect()}
    rejected = spark.table("valid_rows.rejected_rows").where("table_name = 'address'").collect()
    assert incomplete and incomplete <= {json.loads(r.row)["address_id"] for r in rejected}
    assert all(r.broken_rules for r in rejected)
    keys = {r[0] for r in spark.table("valid_rows.entity_address").select("address_key").distinct().collect()}
    assert not keys & incomplete
    assert len(keys) + len(rejected) == address.count()


def test_orders_are_dated_by_their_order_date(spark, sf0001, built):
    own = {r[0] for r in read_extract(spark, sf0001, "sales_order_header").select("order_date").collect()}
    starts = {r[0] for r in spark.table("valid_rows.entity_sales_order").select("valid_from").collect()}
    assert starts and starts <= own


def test_a_refused_extract_takes_out_what_depends_on_it(spark, sf0001, built, tmp_path):
    report = warehouse.build_warehouse(spark, sf0001, "valid_rows", str(tmp_path), whole_tables=True).collect()
    rows = {r.table_name: r.rows for r in report}
    refused = {r.table_name: r.refused.split(", ") for r in report if r.refused}
    assert "address" in refused["entity_address"] and rows["entity_address"] is None
    bad = {t for names in refused.values() for t in names}
    for name, table in warehouse.SOURCES.items():
        if name in rows:
            assert (name in refused) == bool(dating_sources(table) & bad)
    # The second run replaces the tables of the first, and drops those it refuses.
    left = {t.name for t in spark.catalog.listTables("valid_rows")}
    assert left - {"rejected_rows"} == set(rows) - set(refused)
