import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from entwine.operators import history


def t(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def versions_of(spark, rows, **kw):
    df = spark.createDataFrame([(k, t(ts), v) for k, ts, v in rows], "key long, ts timestamp_ntz, value string")
    obs = history.observe(df, "key", "ts")
    v = history.versions(obs, "key", "ts", ["value"], **kw)
    return sorted((r.key, r.valid_from, r.valid_to, r.value) for r in v.collect())


def test_repeat_does_not_open_a_version(spark):
    assert versions_of(spark, [(1, 1, "A"), (1, 2, "A"), (1, 3, "B")]) == [
        (1, t(1), t(3), "A"), (1, t(3), None, "B")]


def test_change_to_and_from_null(spark):
    assert versions_of(spark, [(1, 1, "A"), (1, 2, None), (1, 3, "A")]) == [
        (1, t(1), t(2), "A"), (1, t(2), t(3), None), (1, t(3), None, "A")]


def test_null_first(spark):
    assert versions_of(spark, [(1, 1, None), (1, 2, "A")]) == [(1, t(1), t(2), None), (1, t(2), None, "A")]


def test_late_row_falls_into_place(spark):
    assert versions_of(spark, [(1, 1, "A"), (1, 3, "A"), (1, 2, "B")]) == [
        (1, t(1), t(2), "A"), (1, t(2), t(3), "B"), (1, t(3), None, "A")]


def test_edge_null_closes_and_leaves_gap(spark):
    df = spark.createDataFrame([(1, t(1), 10), (1, t(2), None), (1, t(3), 10)],
                               "src long, ts timestamp_ntz, tgt long")
    e = history.edges(history.observe(df, "src", "ts"), "src", "ts", "tgt")
    assert sorted(tuple(r) for r in e.collect()) == [(1, 10, t(1), t(2)), (1, 10, t(3), None)]


def test_as_of_reads(spark):
    df = spark.createDataFrame([(1, t(1), "A"), (1, t(3), "B")], "key long, ts timestamp_ntz, value string")
    v = history.versions(history.observe(df, "key", "ts"), "key", "ts", ["value"])
    assert history.as_of(v, t(0)).count() == 0
    assert [r.value for r in history.as_of(v, t(1)).collect()] == ["A"]
    assert [r.value for r in history.as_of(v, t(3)).collect()] == ["B"]


def test_winner_takes_highest_revision(spark):
    df = spark.createDataFrame([(1, t(1), 0, "A"), (1, t(1), 2, "B"), (1, t(1), 1, "C"), (1, t(1), 2, "B")],
                               "key long, ts timestamp_ntz, rev int, value string")
    obs = history.observe(df, "key", "ts", "rev")
    assert [(r.rev, r.value) for r in obs.collect()] == [(2, "B")]


def test_untracked_take_latest_observation(spark):
    df = spark.createDataFrame([(1, t(1), "A", "x"), (1, t(2), "B", None)],
                               "key long, ts timestamp_ntz, value string, note string")
    v = history.versions(history.observe(df, "key", "ts"), "key", "ts", ["value"], ["note"])
    assert sorted((r.value, r.note) for r in v.collect()) == [("A", None), ("B", None)]


histories = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 400), st.sampled_from(["A", "B", None])),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_bucketed_versions_equal_plain(spark, rows):
    # One row per (key, time): later duplicates are dropped before comparing.
    seen, uniq = set(), []
    for k, ts, v in rows:
        if (k, ts) not in seen:
            seen.add((k, ts))
            uniq.append((k, ts, v))
    assert versions_of(spark, uniq) == versions_of(spark, uniq, buckets="30 days")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_versions_never_overlap_and_cover_from_first_observation(spark, rows):
    seen, uniq = set(), []
    for k, ts, v in rows:
        if (k, ts) not in seen:
            seen.add((k, ts))
            uniq.append((k, ts, v))
    vs = versions_of(spark, uniq)
    by_key = {}
    for k, f, to, _ in vs:
        by_key.setdefault(k, []).append((f, to))
    for k, spans in by_key.items():
        assert spans[0][0] == t(min(ts for kk, ts, _ in uniq if kk == k))
        for (f1, to1), (f2, _) in zip(spans, spans[1:]):
            assert to1 == f2
        assert spans[-1][1] is None


def test_lookup_as_of_keeps_unmatched_rows(spark):
    left = spark.createDataFrame([(1, 1, t(5)), (2, 9, t(5)), (3, 1, t(0))], "id long, k long, at timestamp_ntz")
    v = spark.createDataFrame([(1, t(1), t(6), "x")], "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, v string")
    out = history.lookup_as_of(left, "k", "at", v, "k", [("v", "v")])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "x"), (2, None), (3, None)]


feeds = st.lists(
    st.tuples(st.sampled_from([0, 1, None]), st.one_of(st.none(), st.integers(0, 30)), st.integers(0, 2), st.sampled_from(["A", "B", None]),
              st.sampled_from(["x", "y", None])),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_track_equals_plain_windows(spark, rows):
    df = spark.createDataFrame([(k, None if ts is None else t(ts / 3), rev, v, n) for k, ts, rev, v, n in rows],
                               "key long, ts timestamp_ntz, rev int, value string, note string")
    tracked = history.track(df, "key", "ts", ["value"], ["note"], winner="rev", long_history=8)
    plain = history.versions(history.observe(df, "key", "ts", "rev"), "key", "ts", ["value"], ["note"])
    assert Counter(map(tuple, tracked.collect())) == Counter(map(tuple, plain.select(tracked.columns).collect()))


def test_one_key_with_most_rows(spark):
    rows = [(1, t(i / 10), "AB"[(i // 37) % 2]) for i in range(3000)] + [(2, t(1), "A"), (3, t(2), "B")]
    df = spark.createDataFrame(rows, "key long, ts timestamp_ntz, value string")
    tracked = history.track(df, "key", "ts", ["value"], long_history=100)
    plain = history.versions(history.observe(df, "key", "ts"), "key", "ts", ["value"])
    assert sorted(map(tuple, tracked.collect())) == sorted(map(tuple, plain.collect()))


def test_missing_time_sorts_first_and_closes_at_the_next_change(spark):
    df = spark.createDataFrame([(1, None, "A"), (1, t(1), "A"), (1, t(2), "B")],
                               "key long, ts timestamp_ntz, value string")
    for longest in (0, history.LONG_HISTORY):
        assert Counter(map(tuple, history.track(df, "key", "ts", ["value"], long_history=longest).collect())) == Counter(
            [(1, None, t(2), "A"), (1, t(2), None, "B")])


def test_carry_forward_matches_running_last(spark):
    rows = [(1, i, None if i % 3 else f"v{i}") for i in range(0, 200, 7)] + [(2, 5, None), (2, 90, "z")]
    df = spark.createDataFrame([(k, t(d), v) for k, d, v in rows], "key long, ts timestamp_ntz, v string")
    got = sorted(tuple(r) for r in history.carry_forward(df, "key", "ts", ["v"], bucket_width="10 days").collect())
    expected, last = [], {}
    for k, d, v in sorted(rows):
        last[k] = v if v is not None else last.get(k)
        expected.append((k, t(d), last[k]))
    assert got == sorted(expected)


def test_overlapping_keys(spark):
    rows = [(1, 1, 10), (1, 2, 3), (1, 40, None),   # 1 overlaps (2 starts inside 1..10)
            (2, 1, 5), (2, 5, 9), (2, 100, None),   # 2 touches only
            (3, 1, None), (3, 80, 90)]              # 3: an open interval overlaps a later one
    df = spark.createDataFrame([(k, t(s), None if e is None else t(e)) for k, s, e in rows],
                               "source_key long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(r.source_key for r in history.overlapping_keys(df, "source_key", bucket_width="7 days").collect())
    assert got == [1, 3]


def test_next_time_across_buckets(spark):
    rows = [(1, d) for d in (0, 3, 40, 41, 200)] + [(2, 7)]
    df = spark.createDataFrame([(k, t(d)) for k, d in rows], "key long, ts timestamp_ntz")
    got = sorted(tuple(r) for r in history.next_time(df, "key", "ts", bucket_width="10 days").collect())
    assert got == [(1, t(0), t(3)), (1, t(3), t(40)), (1, t(40), t(41)), (1, t(41), t(200)), (1, t(200), None),
                   (2, t(7), None)]


as_of_cases = st.tuples(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(0, 300))), max_size=25),
    st.lists(st.tuples(st.integers(1, 3), st.integers(0, 300), st.one_of(st.none(), st.integers(1, 9))), max_size=25))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(as_of_cases)
def test_lookup_as_of_matches_brute_force(spark, case):
    left, changes = case
    # One change per key and time; a change to None leaves a gap.
    at = {(k, n): v for k, n, v in changes}
    versions = []
    for (k, n), v in sorted(at.items(), key=lambda c: c[0]):
        later = [m for j, m in at if j == k and m > n]
        if v is not None:
            versions.append((k, t(n), t(min(later)) if later else None, v))
    expected = Counter()
    for k, n in left:
        held = [v for j, a, b, v in versions if j == k and n is not None and a <= t(n) and (b is None or t(n) < b)]
        expected[k, None if n is None else t(n), held[0] if held else None] += 1
    rows = spark.createDataFrame([(k, None if n is None else t(n)) for k, n in left], "k long, at timestamp_ntz")
    table = spark.createDataFrame(versions, "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, v long")
    assert Counter(tuple(r) for r in history.lookup_as_of(rows, "k", "at", table, "k", [("v", "v")]).collect()) == expected


def test_lookup_as_of_one_key_with_very_many_rows_and_versions(spark):
    moment = "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, int(id) * {}, {})"
    rows = spark.range(100_000).selectExpr("1L k", moment.format(10, 30) + " at", "id")
    versions = spark.range(100_000).selectExpr(
        "1L k", moment.format(10, 0) + " valid_from", moment.format(10, 40) + " valid_to", "id v")
    out = history.lookup_as_of(rows, "k", "at", versions, "k", [("v", "v")])
    assert out.where("v = id").count() == 100_000


def test_long_and_short_histories_give_the_same_versions(spark):
    rows = [(k, t % 90_000 * 40, t // 3 % 4, t % 5, t % 2) for k, n in ((1, 40), (2, 3), (None, 12), (3, 1)) for t in range(n)]
    df = spark.createDataFrame(rows + rows[:9] + [(1, None, 7, 7, 7)], "k long, h int, a int, b int, rev int").selectExpr(
        "k", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, h div 8) AS ts", "a", "b", "rev")
    found = [history.track(df, "k", "ts", ["a"], ["b"], "rev", long_history=n) for n in (0, 5, 1000)]
    first, *others = [sorted(map(tuple, d.collect()), key=str) for d in found]
    assert len(first) > 20 and all(o == first for o in others)


def test_short_histories_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id % 300 AS k", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(id) AS ts",
                                      "id % 7 AS a", "id % 5 AS b")
    found = history.track(df, "k", "ts", ["a"], ["b"])
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # With no long history found, what is left of the plan moves the rows by key and no more.
    assert final.count("Exchange hashpartitioning") == 1, final


def test_keys_are_not_counted_singly_where_no_history_is_long(spark):
    written = lambda keys, longest: (found := history._long_keys(keys, longest), found.collect(), found._jdf.queryExecution()
                                     .executedPlan().toString().split("== Initial Plan ==")[0])[1:]
    keys = spark.range(3000).selectExpr("IF(id < 500, NULL, IF(id < 900, -1, id)) AS __k")
    rows, plan = written(keys, 1000)
    assert rows == [] and "hashpartitioning(__k" not in plan, plan
    assert [r[0] for r in written(keys, 400)[0]] == [None]
    assert {r[0] for r in written(keys, 399)[0]} == {None, -1}
