"""Change tracking: observations, effective-dated versions, edges and as-of reads.

An *observation* is what a source said about one key at one effective time. A
*version* opens at the first observation of a key and at every observation whose
tracked values differ from the previous observation's; it is valid over
``[valid_from, valid_to)``, with ``valid_to`` NULL for the open, latest version.

``observe`` and ``versions`` are windows over the entity key ordered by effective
time and share one shuffle; they suit keys with short histories. ``track``, which
the model uses, takes them for such keys and also holds when one key has a large
share of all rows: there copies are combined before the shuffle and the key's
timeline is cut into time buckets that separate tasks work on. ``carry_forward``, ``next_time`` and ``overlapping_keys``
cut timelines in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entwine.functions.timecols import ntz_literal, time_bucket

# Time span of one key that one task looks at. Extracts timed to the second have at most 86,400 observations in it.
BUCKET_WIDTH = "1 day"

# Rows of one key that one task may sort; the timelines of keys with more are cut into buckets.
LONG_HISTORY = 100_000

# Groups of keys whose rows are counted together to find long histories. Only keys of groups with many rows are counted singly.
KEY_GROUPS = 1 << 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expr(c) -> Column:
    """A column from a name, a SQL expression or a Column."""
    if isinstance(c, Column):
        return c
    return F.expr(c)


def project(df: DataFrame, attributes: Sequence[tuple[str, object]]) -> DataFrame:
    """Evaluate one expression per output attribute (names or SQL text or Columns)."""
    return df.select(*[_expr(e).alias(name) for name, e in attributes])


def observe(
    df: DataFrame,
    key: str,
    ts: str,
    winner: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One observation per (key, ts).

    Exact copies collapse. Among different rows sharing a key and time, the row
    with the highest ``winner`` value is kept; any remaining tie is broken by the
    full row so reruns agree. The window is partitioned on ``key`` alone so the
    version builder that usually follows reuses the same shuffle.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in cols if c not in (key, ts, winner)]
    order = [F.col(ts).asc_nulls_first()]
    if winner is not None:
        order.append(F.col(winner).desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(key).orderBy(*order)
    first_of_time = F.row_number().over(w).eqNullSafe(1) | ~F.col(ts).eqNullSafe(F.lag(ts).over(w))
    return df.select(*cols, first_of_time.alias("__first")).where("__first").drop("__first")


def observe_grouped(
    df: DataFrame,
    key: str,
    ts: str,
    winner: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``observe`` as a grouped aggregate, for observations wanted on their own.

    Grouping on (key, ts) with a max over the ranked row combines copies and
    losing revisions map-side, so neither a key with many observations nor a
    pile of copies lands whole in one task. Same result as ``observe``.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in cols if c not in (key, ts, winner)]
    out = _observe_grouped(df.select(*cols), [key], ts, winner, rest)
    return out.select(*cols)


def _version_window(key: str, ts: str) -> Window:
    return Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_first())


def versions(
    obs: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    buckets: str | None = None,
) -> DataFrame:
    """Effective-dated versions from observations (one per key and time).

    A change to or from NULL counts; an unchanged value does not, so A, B, A over
    time gives three versions. ``untracked`` columns take the key's latest
    observation and repeat on every version. With no tracked columns each key
    has one version opened at its first observation.

    ``buckets``: optional interval such as ``'30 days'``; see ``versions_bucketed``.
    """
    if buckets is not None:
        return versions_bucketed(obs, key, ts, tracked, untracked, valid_from, valid_to, buckets)
    w = _version_window(key, ts)
    cur = F.struct(*[F.col(c) for c in tracked]) if tracked else F.lit(True)
    prev = F.lag(cur).over(w)
    # lag of a struct is NULL only on a key's first row: a struct value is never NULL.
    opens = prev.isNull() | ~cur.eqNullSafe(prev)
    cols = [F.col(key), F.col(ts)] + [F.col(c) for c in tracked]
    if untracked:
        latest = F.last(F.struct(*[F.col(c) for c in untracked])).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        cols.append(latest.alias("__latest"))
    marked = obs.select(*cols, opens.alias("__opens")).where("__opens")
    out = marked.select(
        F.col(key),
        F.col(ts).alias(valid_from),
        F.lead(ts).over(w).alias(valid_to),
        *[F.col(c) for c in tracked],
        *[F.col("__latest")[c].alias(c) for c in untracked],
    )
    return out


def versions_bucketed(
    obs: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bucket_width: str = BUCKET_WIDTH,
) -> DataFrame:
    """``versions`` for keys that may hold a large share of all rows; same result.

    Changes are first found inside each (key, time bucket), so one key's rows spread over many
    tasks. Only the first and last change of a bucket depend on other buckets: these, at most two
    per bucket, meet in a second window on the key, which drops a first row that repeats the
    bucket before and closes the last version. All other changes are final and stay apart.
    """
    width = _interval_seconds(bucket_width) * 1_000_000
    by_bucket = Window.partitionBy(key, "__b").orderBy(F.col(ts).asc_nulls_first())
    cur = F.struct(*[F.col(c) for c in tracked]) if tracked else F.lit(True)
    changes = (
        obs.select(key, ts, *tracked, time_bucket(F.col(ts), width).alias("__b"))
        .select("*", F.lag(cur).over(by_bucket).alias("__prev"))
        # A struct is never NULL, so a missing one marks the first row of the bucket.
        .select("*", F.col("__prev").isNull().alias("__first"))
        .where(F.col("__first") | ~cur.eqNullSafe(F.col("__prev")))
        .select(key, ts, *tracked, "__b", "__first", F.lead(ts).over(by_bucket).alias("__next"))
    )
    final = ~F.col("__first") & F.col("__next").isNotNull()
    across = Window.partitionBy(key, "__part").orderBy(F.col(ts).asc_nulls_first())
    before = F.lag(cur).over(across)
    opened = changes.withColumn("__part", F.when(final, F.col("__b"))).withColumn(
        "__opens", ~F.col("__first") | before.isNull() | ~cur.eqNullSafe(before))
    # A bucket whose first row opens nothing still tells the version before it where its next change is.
    start = F.when(F.col("__opens"), F.col(ts)).otherwise(F.col("__next"))
    closed = (
        opened.where(F.col("__opens") | F.col("__next").isNotNull())
        .withColumn("__start", start)
        .withColumn("__later", F.lead("__start").over(across))
        .where("__opens")
    )
    out = closed.select(F.col(key), F.col(ts).alias(valid_from), F.coalesce("__next", "__later").alias(valid_to),
                        *tracked)
    if not untracked:
        return out
    latest = obs.groupBy(F.col(key).alias("__k")).agg(F.max(F.struct(ts, *untracked)).alias("__latest"))
    return out.join(latest, F.col(key).eqNullSafe(F.col("__k")), "left").select(
        key, valid_from, valid_to, *tracked, *[F.col("__latest")[c].alias(c) for c in untracked])


def _observe_grouped(df: DataFrame, group: Sequence[str], ts: str, winner: str | None,
                     rest: Sequence[str]) -> DataFrame:
    """One row per (group, ts) by a grouped max: exact copies and losing rows are combined
    map-side before the shuffle, so even a group of copies holding many rows stays cheap."""
    order = ([winner] if winner else []) + list(rest)
    if not order:
        return df.select(*group, ts).distinct()
    if len(order) == 1:
        return df.groupBy(*group, ts).agg(F.max(order[0]).alias(order[0]))
    best = df.groupBy(*group, ts).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__best"))
    return best.select(*group, ts, *[F.col(f"__best.{c}").alias(c) for c in order])


def _long_keys(keys: DataFrame, long_history: int) -> DataFrame:
    """Values of column ``__k`` that more than ``long_history`` rows hold.

    A group of keys has at least as many rows as each of its keys, and there are few groups. So where no history is
    long, next to nothing is shuffled to find that out.
    """
    many = F.col("__n") > long_history
    grouped = keys.withColumn("__g", F.pmod(F.xxhash64("__k"), F.lit(KEY_GROUPS)))
    full = grouped.groupBy("__g").agg(F.count("*").alias("__n")).where(many).select("__g")
    return grouped.join(F.broadcast(full), "__g", "left_semi").groupBy("__k").agg(F.count("*").alias("__n")).where(
        many).select("__k")


def track(
    df: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    untracked: Sequence[str] = (),
    winner: str | None = None,
    long_history: int = LONG_HISTORY,
) -> DataFrame:
    """Observations and versions in one step, safe when a few keys hold most rows.

    Keys with more than ``long_history`` rows are found first. All others are shuffled once and
    each is handled whole. For the long ones, so few that their list is broadcast, copies and losing
    revisions are combined before the first shuffle, then versions are found per (key, time bucket).
    Nothing runs before the result is asked for.
    """
    cols = list(dict.fromkeys([key, ts] + ([winner] if winner else []) + [*tracked, *untracked]))
    long = F.broadcast(_long_keys(df.select(F.col(key).alias("__k")), long_history))
    same_key = F.col(key).eqNullSafe(F.col("__k"))
    short = observe(df.join(long, same_key, "left_anti"), key, ts, winner, cols)
    cut = observe_grouped(df.join(long, same_key, "left_semi"), key, ts, winner, cols)
    return versions(short, key, ts, tracked, untracked).unionByName(versions_bucketed(cut, key, ts, tracked, untracked))


def track_edges(
    df: DataFrame,
    source_key: str,
    ts: str,
    target_key: str,
    winner: str | None = None,
) -> DataFrame:
    """``edges`` from raw rows through ``track``: versions of the target key, NULL targets removed."""
    cols = [F.col(source_key).alias("__source"), F.col(ts)] + ([F.col(winner)] if winner else [])
    base = df.select(*cols, F.col(target_key).alias("__target"))
    v = track(base, "__source", ts, ["__target"], winner=winner)
    return v.where(F.col("__target").isNotNull()).select(
        F.col("__source").alias("source_key"), F.col("__target").alias("target_key"), "valid_from", "valid_to")


def carry_forward(df: DataFrame, key: str, ts: str, cols: Sequence[str], bucket_width: str = "30 days") -> DataFrame:
    """Replace each of ``cols`` by its latest non-NULL value so far, per key in ``ts`` order.

    Windows run per (key, time bucket); a one-row-per-(key, bucket) summary carries
    each column's last value into later buckets, so a key with very many rows is
    spread over many tasks.
    """
    width = _interval_seconds(bucket_width) * 1_000_000
    base = df.withColumn("__b", time_bucket(F.col(ts), width))
    wb = Window.partitionBy(key, "__b").orderBy(F.col(ts).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = base.select(*[F.col(c) for c in df.columns], "__b",
                         *[F.last(c, ignorenulls=True).over(wb).alias(f"__in_{i}") for i, c in enumerate(cols)])
    last_in_bucket = inside.groupBy(key, "__b").agg(
        *[F.max_by(f"__in_{i}", F.coalesce(F.col(ts), F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")))
          .alias(f"__s_{i}") for i in range(len(cols))])
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(
        key, "__b", *[F.last(f"__s_{i}", ignorenulls=True).over(earlier).alias(f"__c_{i}") for i in range(len(cols))])
    joined = inside.join(carried, [key, "__b"], "left")
    filled = {c: F.coalesce(F.col(f"__in_{i}"), F.col(f"__c_{i}")) for i, c in enumerate(cols)}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def next_time(df: DataFrame, key: str, ts: str, out: str = "next_ts", bucket_width: str = "30 days") -> DataFrame:
    """Add the key's next greater-or-equal ``ts`` in order (NULL for the last row): a ``lead``
    computed per (key, time bucket), with the first time of the next non-empty bucket
    carried back through a one-row-per-(key, bucket) summary."""
    width = _interval_seconds(bucket_width) * 1_000_000
    base = df.withColumn("__b", time_bucket(F.col(ts), width))
    wb = Window.partitionBy(key, "__b").orderBy(F.col(ts).asc_nulls_first())
    inside = base.withColumn("__n", F.lead(ts).over(wb))
    firsts = base.groupBy(key, "__b").agg(F.min(ts).alias("__f"))
    later = Window.partitionBy(key).orderBy("__b").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select(key, "__b", F.first("__f", ignorenulls=True).over(later).alias("__nf"))
    joined = inside.join(following, [key, "__b"], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("__n", "__nf").alias(out))


def overlapping_keys(edges: DataFrame, key: str, start: str = "valid_from", end: str = "valid_to",
                     bucket_width: str = "30 days") -> DataFrame:
    """Keys with two intervals valid at one instant (an open end counts as never ending).

    An interval overlaps an earlier-starting one when it starts before the latest end
    seen so far; that running maximum is taken per (key, time bucket) and carried
    across buckets through a one-row-per-(key, bucket) summary.
    """
    far = F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'")
    width = _interval_seconds(bucket_width) * 1_000_000
    e = edges.select(F.col(key).alias("__k"), F.col(start).alias("__s"),
                     F.coalesce(F.col(end), far).alias("__e"), time_bucket(F.col(start), width).alias("__b"))
    wb = Window.partitionBy("__k", "__b").orderBy("__s", "__e").rowsBetween(Window.unboundedPreceding, -1)
    inside = e.select("*", F.max("__e").over(wb).alias("__m"))
    per_bucket = e.groupBy("__k", "__b").agg(F.max("__e").alias("__bm"))
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("__k", "__b", F.max("__bm").over(earlier).alias("__cm"))
    j = inside.join(carried, ["__k", "__b"], "left")
    latest_end = F.greatest(F.col("__m"), F.col("__cm"))
    return j.where(F.col("__s") < latest_end).select(F.col("__k").alias(key)).distinct()


def _interval_seconds(text: str) -> int:
    n, unit = text.split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(n) * scale


def edges(
    obs: DataFrame,
    source_key: str,
    ts: str,
    target_key: str,
    buckets: str | None = None,
) -> DataFrame:
    """Effective-dated many-to-one edges ``(source_key, target_key, valid_from, valid_to)``.

    Versions are built on the target key alone, then versions whose target is
    NULL are removed, so a NULL closes the edge and leaves a gap. Targets are not
    looked up: dangling edges are kept (the audits report them).
    """
    tgt = "__target"
    src = "__source"
    base = obs.select(F.col(source_key).alias(src), F.col(ts), F.col(target_key).alias(tgt))
    v = versions(base, src, ts, [tgt], buckets=buckets)
    return v.where(F.col(tgt).isNotNull()).select(
        F.col(src).alias("source_key"),
        F.col(tgt).alias("target_key"),
        "valid_from",
        "valid_to",
    )


def current(v: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The present state: versions still open."""
    return v.where(F.col(valid_to).isNull()).drop(valid_to)


def valid_at(t, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """True when a version ``[valid_from, valid_to)`` covers time ``t`` (open end allowed)."""
    tcol = _col(t) if isinstance(t, (str, Column)) else ntz_literal(t)
    return (F.col(valid_from) <= tcol) & (F.col(valid_to).isNull() | (tcol < F.col(valid_to)))


def as_of(v: DataFrame, t, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions valid at a fixed moment ``t``: at most one per key."""
    if not isinstance(t, Column):
        t = ntz_literal(t)
    return v.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to))))


def lookup_as_of(
    left: DataFrame,
    left_key: str,
    left_ts: str,
    versions_df: DataFrame,
    right_key: str,
    take: Iterable[tuple[str, str]],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    small: bool = False,
    bucket_width: str = "30 days",
) -> DataFrame:
    """Attach, to every left row, columns of the version valid at the row's own time.

    Each left row keeps its place and gets NULLs when no version covers its time, or when its key or time is NULL.
    Versions of one key never overlap, so at most one matches.

    Both sides are merged by time: a row takes the last version before it if that is still valid, so rows are never paired
    with all versions of their key. Every (key, time bucket) is merged by itself, beginning with the version that the
    buckets before it leave. With ``small``, for versions whose number is known to be bounded, they are broadcast instead, and
    no row of ``left`` moves.
    """
    take = list(take)
    if small:
        return _lookup_small(left, left_key, left_ts, versions_df, right_key, take, valid_from, valid_to)
    width = _interval_seconds(bucket_width) * 1_000_000
    # Rows that cannot match are spread, since their key is the same NULL.
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(1000))
    nowhere = F.col(left_key).isNull() | F.col(left_ts).isNull()
    rows = left.select(
        F.when(~nowhere, F.col(left_key)).alias("__k"), F.col(left_ts).alias("__t"),
        F.when(nowhere, spread).otherwise(time_bucket(F.col(left_ts), width)).alias("__b"),
        F.struct(*left.columns).alias("__row"))
    version = F.struct(F.col(valid_from).alias("since"), F.col(valid_to).alias("until"),
                       *[F.col(src).alias(f"take_{dst}") for src, dst in take])
    vers = versions_df.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias("__k"), F.col(valid_from).alias("__t"), time_bucket(F.col(valid_from), width).alias("__b"),
        version.alias("__v"))
    # One row per key and bucket: the version that each bucket leaves to those after it.
    left_over = vers.groupBy("__k", "__b").agg(F.max_by("__v", "__t").alias("__v")).unionByName(
        rows.where("__k is not null").select("__k", "__b").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("__k").orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    carried = left_over.select("__k", "__b", F.last("__v", ignorenulls=True).over(earlier).alias("__v")).where(
        "__v is not null").distinct().select("__k", F.col("__v.since").alias("__t"), "__b", "__v")
    merged = rows.unionByName(vers.unionByName(carried), allowMissingColumns=True)
    # A version counts from its own first moment on, so it comes before rows of the same time.
    in_bucket = Window.partitionBy("__k", "__b").orderBy("__t", F.col("__row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("__v", F.last("__v", ignorenulls=True).over(in_bucket)).where("__row is not null")
    valid = F.col("__v.until").isNull() | (F.col("__t") < F.col("__v.until"))
    return found.select(*[F.col("__row")[c].alias(c) for c in left.columns],
                        *[F.when(valid, F.col("__v")[f"take_{dst}"]).alias(dst) for _, dst in take])


def _lookup_small(left: DataFrame, left_key: str, left_ts: str, versions_df: DataFrame, right_key: str,
                  take: Sequence[tuple[str, str]], valid_from: str, valid_to: str) -> DataFrame:
    """``lookup_as_of`` with one broadcast row per key, which holds its versions in order and is searched by halves."""
    version = F.struct(F.col(valid_from).alias("since"), F.col(valid_to).alias("until"),
                       *[F.col(src).alias(f"take_{dst}") for src, dst in take])
    packed = versions_df.groupBy(F.col(right_key).alias("__rk")).agg(
        F.sort_array(F.collect_list(version)).alias("__all"))
    t, every = F.col(left_ts), F.col("__all")
    halves = F.sequence(F.length(F.bin(F.size(every))), F.lit(1), F.lit(-1))
    last = F.aggregate(halves, F.lit(0), lambda at, n: F.when(
        F.get(every, at + F.pow(F.lit(2), n - 1).cast("int") - 1)["since"] <= t,
        at + F.pow(F.lit(2), n - 1).cast("int")).otherwise(at))
    found = left.join(F.broadcast(packed), F.col(left_key) == F.col("__rk"), "left").withColumn("__v", F.get(every, last - 1))
    valid = F.col("__v.until").isNull() | (t < F.col("__v.until"))
    return found.select(*[F.col(c) for c in left.columns], *[
        F.when(valid, F.col("__v")[f"take_{dst}"]).alias(dst) for _, dst in take])
