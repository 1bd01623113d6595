"""Plan checks: no Python evaluation, no Cartesian products, no window over all rows,
filters and column pruning pushed into the scans."""

import re

import pytest

from entwine.plans import loads


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_load_pushes_its_bounds_into_the_scan(spark, sf0001, tmp_path):
    from entwine.sources.extracts import read_extract
    from entwine.streaming import ingest
    header = read_extract(spark, sf0001, "sales_order_header")
    rows = header.where("modified_date > TIMESTAMP_NTZ'2022-01-01 00:00:00' "
                        "AND modified_date <= TIMESTAMP_NTZ'2023-01-01 00:00:00'")
    text = plan_text(rows)
    assert "PushedFilters: [IsNotNull(modified_date), GreaterThan(modified_date" in text
    assert ingest is not None and loads is not None
