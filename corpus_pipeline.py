"""The corpus pipeline: from raw documents to token ids, each stage working on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from entwine.session import run_dir
from entwine.sources.extracts import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_documents(docs, model)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that occur earlier in the corpus, and documents of which nothing but blank lines is left.

    Documents that had no text before are kept as they are. ``n_chars`` follows the new text.
    """
    cleaned = line_dedup.remove_repeated_lines(docs)
    kept = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash links, the one with the smallest id.

    Documents without an id come last. Of several rows with the smallest id, one is kept.
    """
    # Ids may be missing or repeated, so rows get numbers of their own; written down, since a second reading of the
    # documents may number them differently.
    path = run_dir(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    rank = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "__row")
    found = simhash.near_duplicates(rows.select(rank.alias("rank"), "text"), "rank")
    first = found.where(F.col("rank.__row") == F.col("component_id.__row")).select("rank.__row")
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "n_tokens", "token_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder; each result is written before the next stage reads it."""
    docs, base = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
