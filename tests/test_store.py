import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entwine.operators import history
from entwine.session import run_dir
from entwine.sources.tables import read_written, write_table
from entwine.streaming import ingest


def t(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def observe(df):
    return df


def rows(df):
    return sorted(tuple(r) for r in df.select("key", "ts", "v", "batch_id").collect())


def test_replay_adds_nothing_and_rerun_replaces(spark):
    store = run_dir(spark, "store-test")
    snap = spark.createDataFrame([(1, t(1), "A"), (2, t(1), "B")], "key long, ts timestamp_ntz, v string")
    ingest.ingest_snapshot(spark, snap, observe, store, 1, ["key"], "ts")
    ingest.ingest_snapshot(spark, snap, observe, store, 2, ["key"], "ts")
    assert rows(ingest.read_store(spark, store)) == [(1, t(1), "A", 1), (2, t(1), "B", 1)]
    # A correction at the same time is kept; rerunning batch 3 supersedes its first attempt.
    fix = spark.createDataFrame([(1, t(1), "C")], "key long, ts timestamp_ntz, v string")
    ingest.ingest_snapshot(spark, fix, observe, store, 3, ["key"], "ts")
    ingest.ingest_snapshot(spark, fix, observe, store, 3, ["key"], "ts")
    assert rows(ingest.read_store(spark, store)) == [(1, t(1), "A", 1), (1, t(1), "C", 3), (2, t(1), "B", 1)]


def test_window_bounds_are_start_exclusive_end_inclusive(spark):
    store = run_dir(spark, "window-test")
    src = spark.createDataFrame([(1, t(1), "a"), (1, t(2), "b"), (1, t(3), "c")], "key long, ts timestamp_ntz, v string")
    ingest.ingest_window(spark, src, observe, store, 1, ["key"], "ts", start=t(1), end=t(3))
    assert [r.ts for r in ingest.read_store(spark, store).orderBy("ts").collect()] == [t(2), t(3)]


def test_rewriting_a_table_leaves_one_copy(spark):
    root = run_dir(spark, "tables-test")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_table(df, root, "twice", "numbers")
    write_table(df, root, "twice", "numbers")
    assert read_written(spark, root, "twice", "numbers").count() == 5


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.sampled_from(["A", "B", None])),
                min_size=1, max_size=25),
       st.integers(1, 4), st.randoms(use_true_random=False))
def test_any_batch_split_and_order_gives_the_same_history(spark, raw, n_batches, rnd):
    seen, rows = set(), []
    for k, d, v in raw:
        if (k, d) not in seen:
            seen.add((k, d))
            rows.append((k, t(d), v))
    rnd.shuffle(rows)
    schema = "key long, ts timestamp_ntz, v string"
    store = run_dir(spark, "split-test")
    for b in range(n_batches):
        part = rows[b::n_batches]
        if part:
            ingest.ingest_snapshot(spark, spark.createDataFrame(part, schema), observe, store, b + 1, ["key"], "ts")
    stored = ingest.read_store(spark, store)
    from_store = history.versions(history.observe(stored.drop("batch_id"), "key", "ts"), "key", "ts", ["v"])
    whole = spark.createDataFrame(rows, schema)
    direct = history.versions(history.observe(whole, "key", "ts"), "key", "ts", ["v"])
    assert sorted(map(tuple, from_store.collect())) == sorted(map(tuple, direct.collect()))


def test_unfinished_rerun_leaves_earlier_rows(spark):
    store = run_dir(spark, "unfinished-test")
    snap = spark.createDataFrame([(1, t(1), "A")], "key long, ts timestamp_ntz, v string")
    ingest.ingest_snapshot(spark, snap, observe, store, 1, ["key"], "ts")
    # A rerun that stopped half way leaves a folder with an empty part file and no success mark.
    stopped = snap.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    stopped.parquet(ingest.batch_path(store, 1))
    assert rows(ingest.read_store(spark, store)) == [(1, t(1), "A", 1)]
