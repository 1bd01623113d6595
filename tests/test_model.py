"""The model's entities and relationships equal plain windows over each key, and building them runs nothing."""

import pytest
from pyspark.sql import functions as F

from entwine.operators import history
from entwine.plans import model
from entwine.sources.extracts import EXTRACTS, read_extract


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["person", "sales_order", "product", "customer", "employee"])
def test_entity_equals_plain_windows(spark, odd, name):
    spec = model.ENTITIES[name]
    df = read_extract(spark, odd, spec.table)
    tracked, untracked = [n for n, _ in spec.tracked], [n for n, _ in spec.untracked]
    plain = history.versions(model.observations(spec, df), spec.key, spec.ts, tracked, untracked)
    built = model.build_entity(spec, df)
    assert same_rows(built, plain.select(F.col(spec.key).alias(spec.key_name), *built.columns[1:]))


@pytest.mark.parametrize("name", ["rel_order_customer", "rel_customer_store", "rel_detail_product"])
def test_relationship_equals_plain_windows(spark, odd, name):
    spec = model.RELATIONSHIPS[name]
    df = read_extract(spark, odd, spec.table)
    columns = list(dict.fromkeys([spec.source_key, spec.ts, spec.target_key] + ([spec.winner] if spec.winner else [])))
    seen = history.observe(df, spec.source_key, spec.ts, spec.winner, columns)
    assert same_rows(model.build_relationship(spec, df), history.edges(seen, spec.source_key, spec.ts, spec.target_key))


def test_building_the_model_starts_no_job(spark, sf0001):
    extracts = {name: read_extract(spark, sf0001, name) for name in EXTRACTS}
    spark.sparkContext.setJobGroup("model", "build only")
    try:
        for spec in model.ENTITIES.values():
            if spec.table in extracts:
                built = model.build_entity(spec, extracts[spec.table])
                assert built.columns[:3] == [spec.key_name, "valid_from", "valid_to"]
        for spec in model.RELATIONSHIPS.values():
            if spec.table in extracts:
                model.build_relationship(spec, extracts[spec.table])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("model")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
