"""Benchmark passages inside documents, exact or lightly edited.

A passage with few edits keeps many of its character q-grams, and those lie on nearly the same diagonal: their
place in the document minus their place in the passage hardly varies. Shared q-grams are therefore counted in
overlapping bands of diagonals. Bands with as many as the edit budget must leave are verified by an alignment that
stays within the band. Text is compared by its letters and digits, without case, punctuation or spacing.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from entwine.session import run_dir
from entwine.sources.extracts import read_table

Q = 12
# Edits allowed per character of a passage.
EDIT_SHARE = 0.05
# Benchmark text searched for at a time: each block of passages is one more scan of the documents.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22

_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4)]
_TABLE: list[np.ndarray] = []


def _folding() -> np.ndarray:
    """For every 16-bit code point its lower case, or a blank where it is no letter or digit."""
    if not _TABLE:
        lower = (c.lower() if len((c := chr(i)).lower()) == 1 else c for i in range(1 << 16))
        _TABLE.append(np.fromiter((ord(c) if c.isalnum() else 32 for c in lower), np.uint32, 1 << 16))
    return _TABLE[0]


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points to compare, with single blanks between words, and the place of each in the text."""
    codes = np.frombuffer(text.encode(f"utf-32-{sys.byteorder[0]}e", "surrogatepass"), np.uint32)
    table = _folding()
    codes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    blank = codes == 32
    kept = np.flatnonzero(~blank | ~np.concatenate([[True], blank[:-1]]))
    return codes[kept], kept


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of every q-gram."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    c, (p, p2, p4) = codes.astype(np.uint64), _POWERS
    two = c[:-1] * p + c[1:]
    four = two[:-2] * p2 + two[2:]
    eight = four[:-4] * p4 + four[4:]
    return (eight[:-4] * p4 + four[8:]) * p  # 8 + 4 characters


def edits_within(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn a stretch of ``text`` into ``passage``, with its borders; None beyond ``budget``.

    ``text`` starts at most ``budget`` characters before the stretch, so row i only needs columns i to i + 2 budgets.
    """
    exact = text.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % text.itemsize == 0:
        return 0, exact // text.itemsize, exact // text.itemsize + len(passage)
    width = 3 * budget + 1
    far = budget + 1
    steps = np.arange(width)
    cost, begin = np.zeros(width, np.int64), steps.copy()
    padded = np.concatenate([text, np.full(len(passage) + width, np.iinfo(np.uint32).max, np.uint32)])
    for i, code in enumerate(passage):
        # Column j of row i stands for text position i + j: same column is a match or change, next one a deletion.
        change = cost + (padded[i:i + width] != code)
        drop = np.append(cost[1:] + 1, far)
        take = drop < change
        cost, begin = np.where(take, drop, change), np.where(take, np.append(begin[1:], 0), begin)
        best = np.minimum.accumulate((cost - steps) * width + steps)
        source = best % width
        cost, begin = cost[source] + steps - source, begin[source]
        if cost.min() > budget:
            return None
    ends = len(passage) + steps
    cost = np.where(ends <= len(text), cost, far)
    at = int(cost.argmin())
    return (int(cost[at]), int(begin[at]), int(ends[at])) if cost[at] <= budget else None


@dataclass
class Passages:
    """Q-gram index of one block of passages."""

    ids: list
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.minimum(sizes * EDIT_SHARE, (sizes - Q) // Q).astype(np.int64)
        self.needed = sizes + 1 - Q - Q * self.budget
        hashes = [grams(t) for t in self.texts]
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[every >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Passages in a text: (number, start, end, edits), with borders in characters of the text."""
        codes, origin = folded(text)
        found = grams(codes)
        at = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, found[at], "left")
        count = np.searchsorted(self.hashes, found[at], "right") - low
        if not count.any():
            return []
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        item, diagonal = self.item[entry], np.repeat(at, count) - self.place[entry]
        # Bands overlap by the budget, so that the diagonals of one occurrence all lie in one of them.
        step = self.budget[item] + 1
        band = diagonal // step
        again = diagonal - (band - 1) * step <= step + self.budget[item]
        item, band = np.concatenate([item, item[again]]), np.concatenate([band, band[again] - 1])
        offset, bands = -int(band.min()), int(band.max() - band.min()) + 1
        keys, shared = np.unique(item * bands + band + offset, return_counts=True)
        results: dict[int, list[tuple[int, int, int]]] = {}
        for key in keys[shared >= self.needed[keys // bands]].tolist():
            i, b = key // bands, key % bands - offset
            passage, budget = self.texts[i], int(self.budget[i])
            first = max(0, b * (budget + 1) - budget)
            aligned = edits_within(passage, codes[first:first + len(passage) + 4 * budget + 2], budget)
            if aligned:
                edits, start, end = aligned
                results.setdefault(i, []).append((edits, first + start, first + end))
        matches = []
        for i, spans in results.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(spans):  # of overlapping ones the closest
                if all(end <= a or start >= z for a, z in taken):
                    taken.append((start, end))
                    matches.append((i, int(origin[start]), int(origin[end - 1]) + 1, edits))
        return sorted(matches, key=lambda m: (m[1], m[0]))


def _blocks(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The benchmark's rows, in blocks whose text is within ``BLOCK_CHARS`` unless one row alone exceeds it."""
    rows = benchmark.select(item, text).where(F.length(text) >= Q)
    chars = rows.agg(F.sum(F.length(text))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    part = F.pmod(F.xxhash64(text), F.lit(n))
    return [rows.where(part == i) for i in range(n)]


def _search(shared: Broadcast, entry: pa.DataType):
    """The search for one block of passages, as a function of a batch of texts."""
    def search(texts: pa.Array) -> pa.Array:
        index = shared.value
        return pa.array([[{"item_id": index.ids[i], "start": a, "end": b, "edits": e}
                          for i, a, b, e in index.find(t.as_py() or "")] for t in texts], pa.list_(entry))

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                  passage: str = "text") -> DataFrame:
    """Add ``passages`` to every row: ``array<struct<item_id, start, end, edits>>``, empty where nothing is found.

    Borders are characters of the text, ``end`` exclusive. Passages of fewer than ``Q`` letters are too short to
    tell and are left out, like NULL ones; repeated passages are each reported. NULL and empty texts hold none. An
    existing column ``passages`` is replaced; rows, repeated or not, and all other columns stay as they are.
    """
    spark = docs.sparkSession
    kind = benchmark.schema[item].dataType
    entry = pa.struct([("item_id", to_arrow_type(kind)), ("start", pa.int32()), ("end", pa.int32()),
                       ("edits", pa.int32())])
    ddl = f"array<struct<item_id:{kind.simpleString()},start:int,end:int,edits:int>>"
    none = F.array().cast(ddl)

    def searched(block: DataFrame) -> tuple[Broadcast, Column]:
        folds = [(r[0], folded(r[1])[0]) for r in block.collect()]
        folds = [(i, codes[:-1] if codes[-1:] == 32 else codes) for i, codes in folds]  # no blank at the end
        folds = [(i, codes) for i, codes in folds if len(codes) >= Q]
        shared = spark.sparkContext.broadcast(Passages([i for i, _ in folds], [c for _, c in folds]))
        # Filters on the result would otherwise search once more.
        return shared, F.arrow_udf(_search(shared, entry), ddl).asNondeterministic()(F.col(text))

    blocks = _blocks(benchmark, item, passage)
    if len(blocks) < 2:
        return docs.withColumn("passages", searched(blocks[0])[1] if blocks else none)
    # Only one block is in memory at a time: its matches are written before the next is read. Rows are numbered and
    # written first, since a second reading of the documents may number them differently.
    path = run_dir(spark, "passages")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    for n, block in enumerate(blocks):
        shared, found = searched(block)
        rows.select("__row", F.lit(n).alias("block"), found.alias("found")).where(F.size("found") > 0) \
            .write.parquet(f"{path}/found-{n}")
        shared.destroy()
    matches = spark.read.parquet(*(f"{path}/found-{n}" for n in range(len(blocks)))).groupBy("__row").agg(
        F.sort_array(F.collect_list(F.struct("block", "found"))).alias("__found"))
    every = F.flatten(F.transform("__found", lambda b: b["found"]))
    return rows.join(matches, "__row", "left").withColumn("passages", F.coalesce(every, none)).drop("__row", "__found")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each benchmark passage in a document: where it stands and in how many characters it differs."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")
