import datetime as dt
import re
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entwine.functions.identifiers import account_number, stable_guid
from entwine.operators.serial import assign_serial

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 1, 1)


def brute_force_timeline(rows):
    """Day-by-day evaluation of the covering row with the latest start (then higher price)."""
    rows = set(rows)
    out = []
    for k in sorted({r[0] for r in rows}):
        rs = [r for r in rows if r[0] == k]
        pts = sorted({r[1] for r in rs} | {r[2] + DAY for r in rs if r[2] is not None})
        vals = []
        for b in pts:
            cov = [r for r in rs if r[1] <= b and (r[2] is None or b < r[2] + DAY)]
            vals.append(max(cov, key=lambda r: (r[1], r[3]))[3] if cov else None)
        i = 0
        while i < len(pts):
            if vals[i] is None:
                i += 1
                continue
            j = i
            while j + 1 < len(pts) and vals[j + 1] == vals[i]:
                j += 1
            out.append((k, pts[i], pts[j + 1] if j + 1 < len(pts) else None, vals[i]))
            i = j + 1
    return sorted(out)


price_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 40)), st.integers(1, 4)),
    min_size=1, max_size=25,
)


def test_serial_is_consecutive_in_order(spark):
    rows = [(k % 7, k % 3, f"g{k:03d}") for k in range(200)] + [(1, 1, "dup")] * 3
    df = spark.createDataFrame(rows, "a long, b long, c string")
    out = assign_serial(df, ["a", "b", "c"], partitions=5).collect()
    serials = sorted(r.serial for r in out)
    assert serials == list(range(1, len(rows) + 1))
    ordered = [(r.a, r.b, r.c) for r in sorted(out, key=lambda r: r.serial)]
    assert ordered == sorted(rows)


def test_account_numbers_pad_and_cut(spark):
    df = spark.createDataFrame([(42,), (123456789,)], "k long")
    got = [r.a for r in df.select(account_number(F.col("k")).alias("a")).collect()]
    assert got == ["AW00000042", "AW12345678"]


def test_stable_guid_format_and_distinct(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"))
    guids = [r.g for r in df.select(stable_guid(F.col("k")).alias("g")).collect()]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", g) for g in guids)
    assert len(set(guids)) == len(guids)
    again = [r.g for r in df.select(stable_guid(F.col("k")).alias("g")).collect()]
    assert again == guids


def test_assign_guid_is_keyed(spark):
    from entwine.functions.identifiers import assign_guid
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    out = assign_guid(df, "rowguid", ["k", "v"]).collect()
    assert out[0].rowguid == out[1].rowguid != out[2].rowguid
