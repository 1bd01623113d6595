import datetime as dt

from entwine.operators import constraints as C
from entwine.plans.checks import value_rules


def failed(spark, rows, schema, rules, key="id"):
    df = spark.createDataFrame(rows, schema)
    return sorted(tuple(r) for r in C.find_violations(df, [key], rules).collect())


def test_lower_bound_null_passes_zero_fails(spark):
    assert failed(spark, [(1, None), (2, 0.0), (3, 1.5)], "id int, weight double",
                  [C.lower_bound("weight", 0, strict=True)]) == [(2, "weight")]


def test_range_is_inclusive(spark):
    assert failed(spark, [(1, -40), (2, 240), (3, 241)], "id int, vacation_hours int",
                  [C.in_range("vacation_hours", -40, 240)]) == [(3, "vacation_hours")]


def test_domain_ignores_case_and_trailing_blanks(spark):
    assert failed(spark, [(1, "r "), (2, None), (3, "X")], "id int, product_line string",
                  [C.in_domain("product_line", ["S", "T", "M", "R"])]) == [(3, "product_line")]


def test_date_order_strict_and_not(spark):
    d = dt.datetime(2020, 1, 1)
    rows = [(1, d, d), (2, d, None)]
    schema = "id int, start_date timestamp_ntz, end_date timestamp_ntz"
    assert failed(spark, rows, schema, [C.date_order("start_date", "end_date")]) == []
    assert failed(spark, rows, schema, [C.date_order("start_date", "end_date", strict=True)]) == [(1, "end_date")]


def test_row_rule_root_level_and_quantity(spark):
    rule = C.check("bom_level", "(product_assembly_id IS NULL AND bom_level = 0 AND per_assembly_qty = 1) OR "
                                "(product_assembly_id IS NOT NULL AND bom_level >= 1)")
    assert failed(spark, [(1, None, 0, 2.0), (2, None, 0, 1.0), (3, 5, 1, 3.0)],
                  "id int, product_assembly_id int, bom_level int, per_assembly_qty double", [rule]) == [(1, "bom_level")]


def test_counts_include_zero_rules(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "id int, city string")
    got = {r.rule: r.violations for r in C.count_violations(df, C.not_null("id", "city")).collect()}
    assert got == {"not_null:id": 0, "not_null:city": 2}


def test_text_fit_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([(1, "é" * 30), (2, "é" * 31)], "id int, city string")
    assert sorted(r.id for r in C.find_violations(df, ["id"], C.text_fit({"city": 30})).collect()) == [2]


def test_employee_rules_move_with_the_clock(spark):
    rows = [(1, dt.date(2007, 1, 2), dt.date(2020, 1, 1), "m ", "F", 10, 10)]
    schema = ("business_entity_id long, birth_date date, hire_date date, marital_status string, gender string, "
              "vacation_hours int, sick_leave_hours int")
    df = spark.createDataFrame(rows, schema)
    early = C.find_violations(df, ["business_entity_id"], value_rules("employee", dt.datetime(2025, 1, 1)))
    late = C.find_violations(df, ["business_entity_id"], value_rules("employee", dt.datetime(2026, 1, 1)))
    assert [r.rule for r in early.collect()] == ["birth_date"]
    assert late.count() == 0


def test_unique_counts_repeats_and_ignores_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "rowguid string")
    assert sorted(tuple(r) for r in C.check_unique(df, ["rowguid"]).collect()) == [("a", 2)]


def test_type_fit_flags_unparsable_text_and_overflow(spark):
    df = spark.createDataFrame([(1, "12.5", "7"), (2, "abc", "123456789.1"), (3, None, "1")],
                               "id int, amount string, weight string")
    rules = C.type_fit({"amount": "decimal(8,2)", "weight": "decimal(8,2)"})
    assert sorted(tuple(r) for r in C.find_violations(df, ["id"], rules).collect()) == [(2, "amount"), (2, "weight")]
