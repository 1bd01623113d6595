import datetime as dt

from entwine.operators import backfill

D = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_line_without_header_keeps_its_date_and_two_headers_give_the_earliest(spark):
    lines = spark.createDataFrame([(1, 10, D(2019, 1, 1)), (2, 99, D(2019, 1, 2))],
                                  "id long, order_id long, modified_date timestamp_ntz")
    headers = spark.createDataFrame([(10, D(2020, 5, 1)), (10, D(2020, 2, 1))],
                                    "order_id long, order_date timestamp_ntz")
    out = backfill.stamp_from(lines, headers, "order_id", "order_id", "order_date")
    assert rows(out, "id", "modified_date") == [(1, D(2020, 2, 1)), (2, D(2019, 1, 2))]


def test_first_order_even_when_later_than_loaded(spark):
    cust = spark.createDataFrame([(7, D(2019, 1, 1))], "customer_id long, modified_date timestamp_ntz")
    orders = spark.createDataFrame([(7, D(2020, 2, 1)), (7, D(2020, 5, 1))], "customer_id long, order_date timestamp_ntz")
    out = backfill.stamp_from(cust, orders, "customer_id", "customer_id", "order_date")
    assert rows(out, "customer_id", "modified_date") == [(7, D(2020, 2, 1))]


def test_lead_time_on_a_nullable_parent_key(spark):
    cand = spark.createDataFrame([(1, 5, D(2021, 1, 1)), (2, None, D(2021, 1, 1))],
                                 "id long, emp long, modified_date timestamp_ntz")
    emp = spark.createDataFrame([(5, dt.date(2020, 3, 1))], "id long, hire_date date")
    out = backfill.stamp_from(cand, emp, "emp", "id", "hire_date", days_before=60)
    assert rows(out, "id", "modified_date") == [(1, D(2020, 1, 1)), (2, D(2021, 1, 1))]


def test_rollup_chain_with_lead_times(spark):
    product = spark.createDataFrame([(1, 10, D(2021, 3, 31))], "id long, sub long, sell_start timestamp_ntz")
    p = backfill.stamp_own(product.withColumn("modified_date", product.sell_start), "sell_start", 30)
    assert rows(p, "modified_date") == [(D(2021, 3, 1),)]
    sub = spark.createDataFrame([(10, 100, D(2010, 1, 8)), (11, 100, D(2010, 1, 8))],
                                "id long, cat long, modified_date timestamp_ntz")
    s = backfill.stamp_from(sub, p, "id", "sub", "modified_date", days_before=7)
    assert rows(s, "id", "modified_date") == [(10, D(2021, 2, 22)), (11, D(2010, 1, 8))]
    cat = spark.createDataFrame([(100, D(2000, 1, 1))], "id long, modified_date timestamp_ntz")
    c = backfill.stamp_from(cat, s, "id", "cat", "modified_date", days_before=7)
    assert rows(c, "modified_date") == [(D(2010, 1, 1),)]


def test_if_earlier_only_replaces_with_earlier_and_never_with_null(spark):
    people = spark.createDataFrame([(1, D(2020, 6, 1)), (2, D(2020, 6, 1)), (3, None), (4, D(2020, 6, 1))],
                                   "id long, modified_date timestamp_ntz")
    cust = spark.createDataFrame([(1, D(2020, 2, 1)), (2, D(2020, 9, 1)), (3, D(2020, 1, 1)), (4, None)],
                                 "person_id long, d timestamp_ntz")
    out = backfill.stamp_if_earlier(people, cust, "id", "person_id", "d")
    assert rows(out, "id", "modified_date") == [(1, D(2020, 2, 1)), (2, D(2020, 6, 1)), (3, None), (4, D(2020, 6, 1))]


def test_epoch_is_first_fact_and_null_without_facts(spark):
    lookups = spark.createDataFrame([(1, D(2000, 1, 1)), (2, D(2000, 1, 1))], "id long, modified_date timestamp_ntz")
    facts = spark.createDataFrame([(D(2021, 1, 5),), (D(2021, 1, 1),)], "order_date timestamp_ntz")
    assert rows(backfill.stamp_epoch(lookups, facts, "order_date"), "modified_date") == [(D(2021, 1, 1),)] * 2
    empty = facts.where("false")
    assert rows(backfill.stamp_epoch(lookups, empty, "order_date"), "modified_date") == [(None,)] * 2


def test_bridge_reaches_earliest_far_date(spark):
    photos = spark.createDataFrame([(1, D(2022, 1, 1)), (2, D(2022, 1, 1))], "photo_id long, modified_date timestamp_ntz")
    bridge = spark.createDataFrame([(10, 1), (11, 1)], "product_id long, photo_id long")
    products = spark.createDataFrame([(10, D(2020, 1, 1)), (11, D(2019, 1, 1))], "product_id long, modified_date timestamp_ntz")
    out = backfill.stamp_via_bridge(photos, bridge, products, "photo_id", "photo_id", "product_id", "product_id")
    assert rows(out, "photo_id", "modified_date") == [(1, D(2019, 1, 1)), (2, D(2022, 1, 1))]


def test_row_count_never_changes_with_copies(spark):
    lines = spark.createDataFrame([(1, 10, D(2019, 1, 1))] * 3, "id long, order_id long, modified_date timestamp_ntz")
    headers = spark.createDataFrame([(10, D(2020, 1, 1))] * 2, "order_id long, order_date timestamp_ntz")
    assert backfill.stamp_from(lines, headers, "order_id", "order_id", "order_date").count() == 3


def test_rollup_chain_helper(spark):
    product = spark.createDataFrame([(1, 10, D(2021, 3, 1))], "id long, sub long, modified_date timestamp_ntz")
    sub = spark.createDataFrame([(10, 100, D(2010, 1, 8)), (11, 100, D(2010, 1, 8))],
                                "id long, cat long, modified_date timestamp_ntz")
    cat = spark.createDataFrame([(100, D(2000, 1, 1))], "id long, modified_date timestamp_ntz")
    s, c = backfill.stamp_rollup([(product, "sub", None), (sub, "id", "cat"), (cat, "id", None)], "modified_date", 7)
    assert rows(s, "id", "modified_date") == [(10, D(2021, 2, 22)), (11, D(2010, 1, 8))]
    assert rows(c, "modified_date") == [(D(2010, 1, 1),)]
