"""Purchase orders, bills of materials, address dates and late deliveries, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from entwine.operators import arrivals, rollup
from entwine.plans import backfills, catalogue, checks, staging
from entwine.sources.extracts import EXTRACT_DDL
from entwine.sources.tables import read_written


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def extract(spark, folder, name, rows):
    """Write an extract from rows that name only some of its columns."""
    columns = [part.split(" ", 1)[0].strip("`") for part in EXTRACT_DDL[name].split(", ")]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], EXTRACT_DDL[name]).write.parquet(
        f"{folder}/{name}.parquet")


def order(**changed):
    return dict(purchase_order_id=1, revision_number=1, status=1, employee_id=1, vendor_id=7, ship_method_id=1, order_date=day(5),
                ship_date=day(6), sub_total=Decimal(1), tax_amt=Decimal(0), total_due=Decimal(1), modified_date=day(9)) | changed


def part(**changed):
    return dict(bill_of_materials_id=1, product_assembly_id=10, component_id=11, start_date=day(3), end_date=None,
                unit_measure_code="EA ", bom_level=1, per_assembly_qty=Decimal(2), modified_date=day(9)) | changed


def costs(spark, bill, prices):
    rows = rollup.roll_up_costs(spark.createDataFrame(bill, "assembly long, component long, quantity decimal(8,2)"),
                                spark.createDataFrame(prices, "component long, cost decimal(19,4)"))
    found = rows.collect()
    assert len({r.assembly for r in found}) == len(found)
    return {r.assembly: (r.levels, r.cost) for r in found}


def test_costs_of_sound_circular_and_unpriced_assemblies(spark):
    d = Decimal
    bill = [(1, 2, d(2)), (1, 3, d("1.5")), (2, 3, d(4)), (2, 3, d(1)), (4, 9, d(1)), (4, 3, d(1)), (5, 4, d(1)),  # 9 has no price
            (6, 7, d(1)), (7, 6, d(1)), (7, 3, d(1)), (8, 6, d(1)), (8, 3, d(1)), (20, 20, d(1))]  # 6 and 7 hold each other
    assert costs(spark, bill, [(3, d(10)), (1, d(999))]) == {
        1: (2, 115.0), 2: (1, 50.0), 4: (1, None), 5: (2, None), 6: (None, None), 7: (None, None), 8: (None, None), 20: (None, None)}
    assert costs(spark, [], []) == {}


def test_costs_through_a_hundred_levels(spark):
    bill = [(n, n + 1, Decimal(1)) for n in range(100)] + [(n, 500, Decimal(1)) for n in range(100)]
    found = costs(spark, bill, [(100, Decimal(3)), (500, Decimal(1))])
    assert found == {n: (100 - n, 103.0 - n) for n in range(100)}


def test_bill_of_the_asked_moment(spark, tmp_path):
    extract(spark, tmp_path, "bill_of_materials", [
        part(), part(bill_of_materials_id=2, component_id=12, end_date=day(10)), part(bill_of_materials_id=3, product_assembly_id=None)])
    extract(spark, tmp_path, "product", [dict(product_id=p, standard_cost=Decimal(p)) for p in (10, 11, 12)])
    found = lambda t: [tuple(r) for r in catalogue.assembly_cost_rollup(spark, str(tmp_path), t).collect()]
    assert found(day(9)) == [(10, 1, 46.0, Decimal(10))] and found(day(10)) == [(10, 1, 22.0, Decimal(10))]
    assert found(day(2)) == []


def test_late_rows(spark):
    rows = [(1, 1, 1, day(5)), (1, 2, 1, day(9)), (1, 2, 2, day(5)), (1, 3, 3, day(4)), (1, 3, 3, day(4)), (1, 3, 4, day(9)),
            (1, 5, 3, day(4)), (2, 5, 1, day(1)), (None, 1, 1, day(5)), (3, 7, 1, day(5)), (3, 7, 2, day(4))]
    found = arrivals.late_rows(spark.createDataFrame(rows, "key long, batch long, revision int, at timestamp_ntz"), "key", "batch", "at")
    assert sorted((r.batch, r.revision, r["at"], r.newest_loaded) for r in found.collect()) == [
        (3, 3, day(4), day(9)), (5, 3, day(4), day(9))]


def test_supply_rules(spark, tmp_path):
    extract(spark, tmp_path, "purchase_order_header", [order(), order(purchase_order_id=2, status=5, ship_date=day(4)),
                                                       order(purchase_order_id=3, ship_date=None, tax_amt=Decimal(-1))])
    extract(spark, tmp_path, "bill_of_materials", [
        part(), part(bill_of_materials_id=2, end_date=day(3)), part(bill_of_materials_id=3, component_id=10, bom_level=0),
        part(bill_of_materials_id=4, product_assembly_id=None, bom_level=0, per_assembly_qty=Decimal(1)),
        part(bill_of_materials_id=5, product_assembly_id=None, bom_level=0), part(bill_of_materials_id=6, bom_level=None)])
    assert sorted(tuple(r) for r in checks.check_supply_rules(spark, str(tmp_path)).collect()) == [
        ("bill_of_materials", 2, "end_date"), ("bill_of_materials", 3, "bom_level"),
        ("bill_of_materials", 3, "product_assembly_id"), ("bill_of_materials", 5, "bom_level"), ("bill_of_materials", 6, "bom_level"),
        ("purchase_order_header", 2, "ship_date"), ("purchase_order_header", 2, "status"), ("purchase_order_header", 3, "tax_amt")]


@pytest.mark.parametrize("sound", [True, False])
def test_supply_is_staged_whole_or_not_at_all(spark, tmp_path, sound):
    extract(spark, tmp_path, "purchase_order_header", [order(), order(vendor_id=7 if sound else None)])
    extract(spark, tmp_path, "bill_of_materials", [part()])
    counts, written = staging.stage(spark, str(tmp_path), ["purchase_order_header", "bill_of_materials"], root=str(tmp_path))
    found = {(r.table_name, r.rule): r.violations for r in counts.collect()}
    assert len(found) == 5 + 11 + 4 + 7 + 1
    assert {k: v for k, v in found.items() if v} == ({} if sound else {("purchase_order_header", "not_null:vendor_id"): 1})
    assert written == ({"purchase_order_header": "src__purchasing__purchase_order_header",
                        "bill_of_materials": "src__production__bill_of_materials"} if sound else {})
    if sound:
        staged = read_written(spark, str(tmp_path), staging.STAGING_NAMESPACE, written["purchase_order_header"])
        assert "total_due" not in staged.columns and dict(staged.dtypes)["freight"] == "decimal(19,4)"
        assert [r.freight for r in staged.collect()] == [Decimal(0)] * 2


def test_addresses_take_the_first_date_of_their_people(spark, tmp_path):
    extract(spark, tmp_path, "person", [dict(business_entity_id=n, modified_date=day(50)) for n in (1, 2, 3)])
    extract(spark, tmp_path, "employee", [dict(business_entity_id=1, hire_date=dt.date(2024, 1, 11))])
    extract(spark, tmp_path, "sales_customer", [dict(customer_id=5, person_id=2, modified_date=day(90))])
    extract(spark, tmp_path, "sales_order_header", [dict(customer_id=5, order_date=day(20)), dict(customer_id=5, order_date=day(30))])
    extract(spark, tmp_path, "address", [dict(address_id=n, modified_date=day(1)) for n in (100, 101, 102, 103)])
    extract(spark, tmp_path, "business_entity_address", [
        dict(business_entity_id=b, address_id=a, modified_date=day(70)) for b, a in
        ((1, 100), (2, 100), (2, 101), (2, 101), (3, 102), (9, 102), (9, 999))])  # 9 is no person
    found = sorted(tuple(r) for r in backfills.backfill_addresses(spark, str(tmp_path)).collect())
    assert found == sorted([("address", 100, day(10)), ("address", 101, day(20)), ("address", 102, day(50)), ("address", 103, day(1))] + [
        ("business_entity_address", b, day(n)) for b, n in ((1, 10), (2, 20), (2, 20), (2, 20), (3, 50), (9, 70), (9, 70))])


def test_catalogue_levels_and_vendors_follow_their_parts(spark):
    product = spark.createDataFrame([(1, 5, 8, day(100)), (2, 5, 9, day(90)), (3, None, 8, day(80)), (4, 6, None, day(10))],
                                    "product_id long, product_model_id long, product_subcategory_id long, sell_start_date timestamp_ntz")
    product = product.selectExpr("*", "sell_start_date modified_date")
    table = lambda rows, ddl: spark.createDataFrame(rows, ddl).selectExpr("*", "timestamp_ntz'2030-01-01' modified_date")
    levels = backfills.date_catalogue_levels(
        product, table([(5,), (6,)], "product_model_id long"),
        table([(8, 1), (9, 1)], "product_subcategory_id long, product_category_id long"), table([(1,), (2,)], "product_category_id long"))
    assert sorted(tuple(r) for r in backfills.long_dates(levels).collect()) == [
        ("product_category", 1, day(80 - 44)), ("product_category", 2, dt.datetime(2030, 1, 1)), ("product_model", 5, day(90 - 37)),
        ("product_model", 6, day(10 - 37)), ("product_subcategory", 8, day(80 - 37)), ("product_subcategory", 9, day(90 - 37))]
    orders = spark.createDataFrame([(1, 7, day(9)), (2, 7, day(3)), (3, None, day(1))], "id long, vendor_id long, order_date timestamp_ntz")
    orders = orders.selectExpr("*", "order_date modified_date")
    bill = spark.createDataFrame([(1, day(2), day(4))], "id long, start_date timestamp_ntz, modified_date timestamp_ntz")
    dated = backfills.date_supply(orders, bill, table([(7,)], "vendor_id long"))
    assert dated["vendor"].first().modified_date == day(3) and dated["bill_of_materials"].first().modified_date == day(2)
