import pytest
from pyspark.sql import functions as F

from entwine.functions.hierarchy import decode_hierarchy

VECTORS = [
    (None, "/"),
    ("48", "/0/"), ("58", "/1/"), ("78", "/3/"),
    ("84", "/4/"), ("9C", "/7/"),
    ("A2", "/8/"), ("BE", "/15/"),
    ("C110", "/16/"), ("DBF0", "/79/"),
    ("E00440", "/80/"), ("EEEFC0", "/1103/"),
    ("5AC0", "/1/1/"), ("5ac0", "/1/1/"),
    ("5AD6B5AD6B5AD6B5AD6B", "/1/1/1/1/1/1/1/1/1/1/1/1/1/1/1/1/"),
    ("62C0", "/2.1/"),
    ("00", "/"), ("F8", "/"), ("5F80", "/1/"),
    ("40", "/0/"), ("60", "/2/"),
]


def test_decode_vectors(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(VECTORS)], "id int, hex string")
    got = {r.id: r.path for r in df.select("id", decode_hierarchy(F.col("hex")).alias("path")).collect()}
    assert [got[i] for i in range(len(VECTORS))] == [p for _, p in VECTORS]


@pytest.mark.parametrize("bad", ["", "5AC", "ZZ"])
def test_invalid_hex_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "hex string")
    with pytest.raises(Exception):
        df.select(decode_hierarchy(F.col("hex"))).collect()


def test_decode_is_one_projection(spark):
    df = spark.createDataFrame([("5AC0",)], "hex string").select(decode_hierarchy(F.col("hex")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
