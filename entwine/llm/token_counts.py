"""Token counts of documents, kept in a cache keyed by content.

A count depends only on the text and the tokenizer. The cache is a Parquet table of (text digest, tokenizer
digest, count); a run joins its texts to it, encodes each missing text once however often it occurs, and appends
the new counts. Later runs over grown or overlapping inputs encode only what is new.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.session import path_exists, run_dir
from entwine.sources.extracts import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CACHE_DDL = "text_digest BINARY, tokenizer_digest STRING, n_tokens BIGINT"

# Counts of single words kept per worker process; a full store is emptied.
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64


class PieceCounter:
    """Counts the pieces a SentencePiece model gives, without begin or end marks.

    Where no vocabulary entry continues past a blank, a text's count is the sum over its words, and most words of
    a corpus have been met before. A model with entries across blanks, or one that rewrites text before encoding,
    is applied to whole texts.
    """

    BLANK = "▁"
    # A model that encodes these as the sum of their words neither trims, folds nor joins anything.
    PROBES = ("a  b", " a", "a\n b\t c", "\ufb01 \u00bd \u00a0 x", "\u00e9 \u3000 A", "x \u200b y")

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        entries = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        self._words: dict[str, int] = {}
        self._by_word = not any(self.BLANK in e.lstrip(self.BLANK) for e in entries) and all(
            self._whole(p) == self._sum(p) for p in self.PROBES)

    def _whole(self, text: str) -> int:
        return len(self._model.encode(text, num_threads=1))

    def _sum(self, text: str) -> int:
        # The model puts one blank before every text, which stands for the blank that split() took. Blanks at the
        # end of a text have no word to belong to; count() leaves such texts whole.
        total, run = 0, ""
        for word in text.split(" "):
            if not word:
                run += " "  # a run of blanks belongs to the word after it
                continue
            word, run = run + word, ""
            count = self._words.get(word)
            if count is None:
                count = self._whole(word)
                if len(word) <= CACHED_WORD_CHARS:
                    if len(self._words) >= CACHED_WORDS:
                        self._words.clear()
                    self._words[word] = count
            total += count
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self._by_word or self.BLANK in text or text[-1] == " ":
            return self._whole(text)
        return self._sum(text)


class FileCounter:
    """Counts the tokens of a JSON tokenizer file, without added special tokens, truncation or padding."""

    def __init__(self, data: bytes):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(data.decode("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)


_COUNTERS: dict[str, PieceCounter | FileCounter] = {}


def token_counter(spark: SparkSession, path: str):
    """A column function from text to its token count, and the digest of the tokenizer file at ``path``."""
    with open(path, "rb") as f:
        data = f.read()
    kind = FileCounter if path.endswith(".json") else PieceCounter
    shared, key = spark.sparkContext.broadcast(data), hashlib.sha256(data).hexdigest()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = kind(shared.value)
        counter = _COUNTERS[key]
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count, key


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row, through the count cache at ``cache_path``, which is created or appended to.

    NULL texts count as empty and have 0 tokens. Repeated texts are encoded once. All rows and columns are kept;
    an existing ``n_tokens`` column is replaced. A run that stops half way leaves at most complete counts behind,
    so the next one carries on; counts stored twice by runs at the same time are equal and read once.
    """
    spark = docs.sparkSession
    count, tokenizer = token_counter(spark, tokenizer_path)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))

    def stored() -> DataFrame:
        if not path_exists(spark, cache_path):
            return spark.createDataFrame([], CACHE_DDL)
        cache = spark.read.schema(CACHE_DDL).parquet(cache_path)
        return cache.where(F.col("tokenizer_digest") == tokenizer).dropDuplicates(["text_digest"])

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("text_digest"))
    missing = texts.join(stored(), "text_digest", "left_anti").dropDuplicates(["text_digest"])
    missing.select("text_digest", F.lit(tokenizer).alias("tokenizer_digest"), count("text").alias("n_tokens")) \
        .write.mode("append").parquet(cache_path)

    kept = [c for c in docs.columns if c != "n_tokens"]
    counts = stored().select(F.col("text_digest").alias("__digest"), "n_tokens")
    return docs.select(*kept, digest.alias("__digest")).join(counts, "__digest").select(*kept, "n_tokens")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens.

    ``cache_path`` names a lasting cache to share between runs; without it the run starts an empty one.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path, cache_path or run_dir(spark, "token-counts")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
