"""Toxic passages in documents, and a toxicity score for each document.

Every word has a score: by how much it is likelier in toxic than in clean text, learned from labelled documents. A
passage is toxic when its scores add up to more than chance would bring together. All such passages of a text are
found in one scan, and the strength of the best of them is set against what clean documents of that length reach.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.session import shared_dir
from entwine.sources.extracts import read_table

# Labelled documents the model is fitted on, at most. One half teaches the words, the other the calibration.
SAMPLE_DOCS = 30_000
# Pseudo-count of each word in either class (a symmetric Dirichlet prior), and the standard errors taken off a
# word's log-odds, so that a word seen a few times by chance weighs little.
PRIOR = 0.5
STANDARD_ERRORS = 2.0
# Neutral words that wear down one average toxic word: toxic words further apart belong to separate passages.
GAP_WORDS = 50
THRESHOLD = 0.7

# A word also counts by its first letters, so that inflected and compound forms speak for each other.
STEMS = (4, 6)
# Word scores kept while one batch of texts is read.
CACHED_WORDS = 500_000

PASSAGES = "array<struct<start:int,end:int,strength:double>>"
_WORD = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    """Scores of toxic words and stems, the cost of a neutral word, and the scale of chance results.

    A whole word is stored with a mark at its end, a stem without.
    """

    words: dict[str, float] = field(default_factory=dict)
    gap: float = 1.0
    rate: float = 1.0
    # Log-odds of a toxic document: offset, and weights of passage strength and of log length.
    weights: tuple[float, float, float] = (-4.0, 1.0, 0.0)

    def score(self, word: str) -> float:
        """The highest score that a word has by itself or by a stem; 0 for a neutral one."""
        get = self.words.get
        return max(get(word + "$", 0.0), *(get(word[:n], 0.0) for n in STEMS if len(word) > n), 0.0)

    def passages(self, text: str, known: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all maximal passages as (first word, last word, strength).

        ``known`` keeps the scores of words met before.
        """
        words = _WORD.findall(text.lower())
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.score(word)
        hits = [(i, score) for i, score in enumerate(map(known.__getitem__, words)) if score]
        return len(words), [(a, b, s * self.rate) for a, b, s in maximal_segments(hits, self.gap)]

    def probability(self, n_words: int, strengths: list[float]) -> float:
        z = self.weights[0] + self.weights[1] * total_strength(strengths) + self.weights[2] * math.log(n_words + 1)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def maximal_segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence in which every position outside ``hits`` costs ``gap``.

    ``hits`` are (position, positive score) in order. A segment is maximal when it scores more than each of its
    parts and no longer segment does. Linear in the number of hits: each finished segment remembers the last one
    before it that began at a lower running total.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before and after, first and last position, link
    total, last = 0.0, -1
    for position, score in hits:
        total -= gap * (position - last - 1)
        low, high, first = total, total + score, position
        total, last = high, position
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][0] >= low:
                at = found[at][4]
            if at < 0 or found[at][1] >= high:
                found.append((low, high, first, position, at))
                break
            low, first = found[at][0], found[at][2]
            del found[at:]
    return [(first, end, high - low) for low, high, first, end, _ in found]


def total_strength(strengths: list[float]) -> float:
    """Joint strength of separate passages: 0 for none, that of the best where one stands out."""
    if not strengths:
        return 0.0
    top = max(strengths)
    return top + math.log(sum(math.exp(s - top) for s in strengths))


def held_out(key: str = "doc_id"):
    """Whether a row is kept out of all learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def _chance_rate(words: dict[str, float], clean_share: dict[str, float], gap: float) -> float:
    """Rate at which chance results thin out with their score in clean text.

    It is the positive root of: mean over words of exp(rate * score) = 1, as for all maxima of random sums.
    """
    scores = np.array([words[w] for w in words] + [-gap])
    share = np.array([clean_share[w] for w in words])
    share = np.append(share, max(0.0, 1 - share.sum()))
    low, high = 0.0, 1.0
    excess = lambda rate: float(share @ np.exp(rate * scores)) - 1
    while excess(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression with a light ridge penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 1e-2, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _stems(words: Column, letters: int) -> Column:
    """The first letters of all longer words."""
    return F.transform(F.filter(words, lambda w: F.length(w) > letters), lambda w: F.substring(w, 1, letters))


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model on at most ``sample_docs`` labelled documents that are not held out, chosen by a hash of the id.

    ``labels`` has (doc_id, toxic). Rows with a NULL id or label, or whose document is missing, teach nothing.
    Without toxic or without clean examples the model knows no toxic word and scores every text low.
    """
    shared_dir(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id").limit(sample_docs)
    )
    # At most sample_docs rows of three numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    teaching = F.pmod(F.shiftright("draw", 7), F.lit(2)) == 0

    # Copied passages count once, and speak for toxicity only if no clean document holds them.
    lines = (
        sample.where(teaching).select("toxic", F.explode(F.split("text", "\n")).alias("line"))
        .groupBy("line").agg(F.min("toxic").alias("toxic"))
    )
    whole = F.filter(F.split(F.lower("line"), r"[^\p{L}\p{N}_]+"), lambda w: w != "")
    units = F.array_distinct(F.concat(F.transform(whole, lambda w: F.concat(w, F.lit("$"))),
                                      *(_stems(whole, n) for n in STEMS)))
    words = lines.select("toxic", F.explode(units).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = counts.checkpoint()
    sums = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not sums[0] or not sums[1]:
        return ToxicityModel()
    n_toxic, n_clean = sums[0] + PRIOR * sums[2], sums[1] + PRIOR * sums[2]
    toxic, clean = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(toxic / (n_toxic - toxic)) - F.log(clean / (n_clean - clean))
    score = odds - STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean)
    # Words of the sample that are surely likelier in toxic text: the sample bounds their number.
    rows = counts.select("word", score.alias("score"), (clean / n_clean).alias("share")).where("score > 0").collect()
    if not rows:
        return ToxicityModel()
    model = ToxicityModel({r.word: r.score for r in rows})
    model.gap = float(np.median([s for s in model.words.values()])) / GAP_WORDS
    model.rate = _chance_rate(model.words, {r.word: r.share for r in rows}, model.gap)

    calibration = sample.where(~teaching).select("toxic", found_passages(model)("text").alias("found"))
    seen = calibration.select("toxic", "found.n_words", "found.passages.strength").collect()
    truth = np.array([r.toxic for r in seen], float)
    if 0 < truth.sum() < len(truth):
        features = np.array([(total_strength(r.strength), math.log(r.n_words + 1)) for r in seen])
        model.weights = _logistic(features, truth)
    return model


def found_passages(model: ToxicityModel):
    """A column function from text to its word count, toxicity and toxic passages, given by their word numbers."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<n_words:int,score:double,passages:{PASSAGES}>")
    def find(texts: pa.Array) -> pa.Array:
        model, known, rows = shared.value, {}, []
        for text in texts:
            n, passages = model.passages(text.as_py() or "", known)
            rows.append({"n_words": n, "score": model.probability(n, [s for _, _, s in passages]),
                         "passages": [{"start": a, "end": b, "strength": s} for a, b, s in passages]})
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("strength", pa.float64())])
        return pa.array(rows, pa.struct([("n_words", pa.int32()), ("score", pa.float64()),
                                         ("passages", pa.list_(passage))]))

    return find


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row; columns of these names are replaced.

    A passage has its first and last word, counted from 0, and its strength. NULL and empty texts are scored as
    texts without toxic words. Rows, repeated or not, and all other columns stay as they are.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_passages")]
    found = docs.select(*kept, found_passages(model)(F.col(text)).alias("__found"))
    return found.select(*kept, F.col("__found.score").alias("toxicity"),
                        F.col("__found.passages").alias("toxic_passages"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled rows that were never learned from marked as held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, source_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
