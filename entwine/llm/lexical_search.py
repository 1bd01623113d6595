"""Ranked search of a corpus for many short texts at once, without an index of the corpus.

The terms of all searched items make one Aho-Corasick automaton, each guarded by a blank on both sides, and the
automaton runs over every document. Its outputs are term numbers, which lead to the items that hold the term. A first
scan counts in how many documents each term occurs, a second one scores; between them only those counts, one number for
each term of the items, pass through the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from entwine.session import run_dir
from entwine.sources.extracts import read_table

TOP = 20
# Characters of item text whose terms are searched in one pass over the documents.
BLOCK_CHARS = 2_000_000
# Digits, ASCII letters in lower case, and all bytes of other characters make terms; everything else parts them.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
# Numbers of the two totals among the counts of terms.
DOCUMENTS, LENGTH = -1, -2


def folded(text: str | None) -> bytes:
    """A text's terms in lower case, with at least one blank before, between and after them."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(FOLD) + b" "


class TermIndex:
    """The terms of one block of items, and which items hold each of them how often."""

    def __init__(self, texts: list[str | None]):
        held = [Counter(folded(t).split()) for t in texts]
        self.terms = sorted(set().union(*held))
        number = {term: i for i, term in enumerate(self.terms)}
        entries = sorted((number[term], item, times) for item, terms in enumerate(held) for term, times in terms.items())
        term, self.item, self.times = np.array(entries, np.int64).reshape(-1, 3).T
        self.size = np.bincount(term, minlength=len(self.terms))
        self.start = np.cumsum(self.size) - self.size
        self.items = len(texts)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built where it is used, so that only the terms are sent."""
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", i)
        automaton.make_automaton()
        return automaton

    def found(self, document: bytes) -> Iterator[int]:
        """The number of every term of the items that occurs in a folded document, once for each occurrence."""
        if not self.terms:
            return iter(())
        return map(itemgetter(1), self.automaton.iter(document.decode("latin-1")))

    def scores(self, document: bytes, mean: Callable[[int], int], weights: np.ndarray) -> np.ndarray:
        """Score of the document for each item, in whole numbers."""
        scores = np.zeros(self.items, np.int64)
        counts = Counter(self.found(document))
        if counts:
            term, tf = np.fromiter(counts, np.int64), np.fromiter(counts.values(), np.int64)
            part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * mean(len(document.split()))))
            size = self.size[term]
            entry = np.repeat(self.start[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
            np.add.at(scores, self.item[entry], np.repeat(part, size) * self.times[entry])
        return scores


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    for batch in batches:
        for key, text in zip(*batch.columns):
            yield key.as_py(), folded(text.as_py())


def _counter(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, for one partition, the documents that hold each term, all documents with terms, and their length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, holders, documents, length = shared.value, Counter(), 0, 0
        for _, document in _texts(batches):
            terms = len(document.split())
            documents, length = documents + (terms > 0), length + terms
            holders.update(set(index.found(document)))
        holders.update({DOCUMENTS: documents, LENGTH: length})
        yield pa.RecordBatch.from_pydict({"term": pa.array(holders.keys(), pa.int64()),
                                          "n": pa.array(holders.values(), pa.int64())})

    return count


def _order(entry: tuple[int, object]) -> tuple:
    score, key = entry
    return -score, key is None, key if key is not None else 0


def _ranker(shared, top: int, item: pa.DataType, kind: pa.DataType) -> Callable:
    """Finds the best documents of one partition for each item."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids, documents, length, weights = shared.value
        best: list[list[tuple[int, object]]] = [[] for _ in ids]
        least = np.ones(len(ids), np.int64)  # a lower score cannot be among the best any more
        for key, document in _texts(batches):
            scores = index.scores(document, lambda n: 75 + 25 * n * documents // length, weights)
            for i in np.flatnonzero(scores >= least).tolist():
                best[i].append((int(scores[i]), key))
                if len(best[i]) >= 2 * top:
                    best[i] = sorted(best[i], key=_order)[:top]
                    least[i] = best[i][-1][0]
        rows = [(i, ids[i], key, score) for i, entries in enumerate(best) for score, key in sorted(entries, key=_order)[:top]]
        columns = zip(*rows) if rows else [()] * 4
        types = {"number": pa.int32(), "item_id": item, "key": kind, "score": pa.int64()}
        yield pa.RecordBatch.from_pydict({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns)})

    return rank


def _blocks(items: DataFrame) -> Iterator[list]:
    """All different items, in lists whose text is within ``BLOCK_CHARS`` unless one item alone exceeds it."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // BLOCK_CHARS))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()


def _search(texts: DataFrame, items: list, item_type: DataType, top: int) -> DataFrame:
    """The best documents for one block of items."""
    context, key_type = texts.sparkSession.sparkContext, texts.schema["key"].dataType
    index = TermIndex([text for _, text in items])
    counts = texts.mapInArrow(_counter(context.broadcast(index)), "term long, n long").groupBy("term").agg(F.sum("n"))
    held = dict(counts.collect())
    documents = held.get(DOCUMENTS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(index.terms))], np.int64)
    shared = context.broadcast((index, [i for i, _ in items], documents, held.get(LENGTH, 0), weights))
    found = texts.mapInArrow(
        _ranker(shared, top, to_arrow_type(item_type), to_arrow_type(key_type)),
        f"number int, item_id {item_type.simpleString()}, key {key_type.simpleString()}, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents for every item: ``item_id, rank, doc_id, score``, the latter two as of the best first.

    Scores are whole numbers, so they are the same however the documents are partitioned. Equal scores go by ascending
    key, NULL last. Documents that share no term with an item are not listed for it; NULL and empty texts share none.
    Rows of ``docs`` are ranked one by one, repeated ones too. Items that repeat both id and text count once; an id with
    several texts is ranked for each. An item's whole text must fit into memory, a document's as well.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text"))
    blocks = (_search(texts, block, wanted.schema["item_id"].dataType, top) for block in _blocks(wanted))
    path = run_dir(docs.sparkSession, "ranked")
    for block in blocks:
        block.write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path).select("item_id", "rank", F.col("key").alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, source_dir, "benchmark"))
