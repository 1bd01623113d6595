from entwine.plans import staging


def test_one_broken_table_refuses_the_whole_run(spark, sf0001):
    # Some addresses lack a city; customers and stores break no rule.
    tables = ["address", "sales_customer", "store"]
    counts, written = staging.stage(spark, sf0001, tables)
    assert counts.where("violations > 0").select("table_name").distinct().count() == 1
    assert written == {}
    assert set(staging.stage(spark, sf0001, tables[1:])[1]) == {"sales_customer", "store"}
    assert set(staging.stage(spark, sf0001, tables, each_alone=True)[1]) == {"sales_customer", "store"}
