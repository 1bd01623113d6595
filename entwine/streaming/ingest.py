"""Loading a change feed into an observation store: full snapshots, time windows, streams.

The store keeps observations, not versions: one Parquet folder per batch
attempt, ``<store>/batch_id=<n>/attempt=<token>``; readers take each batch's
latest attempt. A load forms observations from its input (one per key
and time) and appends those that no stored observation of an earlier batch
matches exactly (same key, time and values, NULLs equal). A repeated snapshot
therefore adds nothing, a correction is kept, and a late row simply becomes
one more observation: history is derived from the whole store afterwards, so
no watermark or state store is needed and nothing is discarded for being late.

Rerunning a batch writes a new attempt that supersedes the earlier one and
compares only with earlier batches, so retries never duplicate rows and nothing
already written is deleted. The comparison is an
anti-join on (key, time) with the remaining columns as a null-safe filter;
both sides are shuffled on the key, and a window load first restricts the
stored side to its own time range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from entwine.functions.timecols import ntz_literal
from entwine.session import list_subdirs, new_token, path_exists

BATCH = "batch_id"
ATTEMPT = "attempt"


def batch_path(store: str, batch_id: int) -> str:
    """A new attempt folder for ``batch_id``."""
    return f"{store.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={new_token()}"


def latest_attempts(spark: SparkSession, store: str, before_batch: int | None = None) -> list[str]:
    """Folders of each batch's latest attempt (optionally only batches before ``before_batch``).

    Found by listing folder names, one per batch and attempt, so no data is read. Attempts that did not finish lack
    the writer's success mark and are passed over, so a failed rerun leaves the earlier rows in place.
    """
    paths = []
    for b in list_subdirs(spark, store):
        if not b.startswith(f"{BATCH}="):
            continue
        batch = int(b.split("=", 1)[1])
        if before_batch is not None and batch >= before_batch:
            continue
        folder = f"{store.rstrip('/')}/{b}"
        attempts = sorted((a for a in list_subdirs(spark, folder) if a.startswith(f"{ATTEMPT}=")), reverse=True)
        done = next((a for a in attempts if path_exists(spark, f"{folder}/{a}/_SUCCESS")), None)
        if done:
            paths.append(f"{folder}/{done}")
    return paths


def read_store(spark: SparkSession, store: str, before_batch: int | None = None) -> DataFrame | None:
    """All stored observations with their ``batch_id`` (optionally only earlier batches)."""
    paths = latest_attempts(spark, store, before_batch)
    if not paths:
        return None
    df = spark.read.option("basePath", store).parquet(*paths)
    return df.drop(ATTEMPT).withColumn(BATCH, F.col(BATCH).cast("long"))


def _same_row(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def ingest_batch(
    spark: SparkSession,
    obs: DataFrame,
    store: str,
    batch_id: int,
    key: Sequence[str],
    ts: str,
    stored_filter: Column | None = None,
) -> None:
    """Append to ``store`` the observations of ``obs`` no earlier batch holds exactly.

    ``stored_filter`` narrows the stored side (for example to a time window) before
    the comparison.
    """
    cols = list(obs.columns)
    stored = read_store(spark, store, before_batch=batch_id)
    if stored is not None:
        stored = stored.select(*cols)
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        keys = [obs[k] == stored[k] for k in key] + [obs[ts] == stored[ts]]
        cond = keys[0]
        for k in keys[1:]:
            cond = cond & k
        rest = [c for c in cols if c not in list(key) + [ts]]
        if rest:
            cond = cond & _same_row(obs, stored, rest)
        new = obs.join(stored, cond, "left_anti")
    else:
        new = obs
    new.write.mode("errorifexists").parquet(batch_path(store, batch_id))


def ingest_snapshot(spark: SparkSession, snapshot: DataFrame, observe: Callable[[DataFrame], DataFrame],
                    store: str, batch_id: int, key: Sequence[str], ts: str) -> None:
    """Full load: the whole snapshot is compared with everything stored before this batch."""
    ingest_batch(spark, observe(snapshot), store, batch_id, key, ts)


def ingest_window(spark: SparkSession, source: DataFrame, observe: Callable[[DataFrame], DataFrame], store: str,
                  batch_id: int, key: Sequence[str], ts: str, start=None, end=None) -> None:
    """Incremental load of rows with ``start < ts <= end`` (an open bound when None).

    Adjacent windows neither overlap nor leave gaps. The window predicate is a
    plain comparison on the source column, so it is pushed into the scan.
    """
    def in_window(c: Column) -> Column:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c > ntz_literal(start))
        if end is not None:
            cond = cond & (c <= ntz_literal(end))
        return cond

    rows = source.where(in_window(F.col(ts)))
    ingest_batch(spark, observe(rows), store, batch_id, key, ts, stored_filter=in_window(F.col(ts)))


def ingest_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    observe: Callable[[DataFrame], DataFrame],
    store: str,
    checkpoint: str,
    key: Sequence[str],
    ts: str,
    files_per_batch: int = 4,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Load arriving files batch by batch until all present files are consumed.

    The checkpoint keeps the stream position durable: a stopped job restarts
    where it left off, and a micro-batch retried after a failure reuses its
    epoch number as its batch id, so it rewrites, never duplicates, its folder.
    """
    def load(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(batch.sparkSession, observe(batch), store, int(epoch_id), key, ts)

    stream = (
        spark.readStream.schema(schema).format(file_format)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(input_dir)
    )
    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
