"""Near-duplicate documents by SimHash fingerprints, found exactly with a covering code.

Two fingerprints are linked when they differ in at most two bits. The anchors are the codewords of the Hamming
code over 63 of the 64 bits: every bit pattern lies within one bit of exactly one codeword, so the code's covering
radius is one. Two linked fingerprints have a pattern between them that is at most one bit from either, and that
pattern's codeword is then at most two bits from either. Each fingerprint is therefore copied to all codewords
within two bits, 32 at most, and fingerprints are compared only where they share a codeword. No link is missed, and
no anchor ever receives more than the 4,034 fingerprints that lie within two bits of it, whatever the data.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.components import connected_components
from entwine.session import shared_dir
from entwine.sources.extracts import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles counted at a time, which bounds memory for very long texts.
BLOCK = 1 << 16

# Bits 0..62 carry the numbers 1..63 in the code; bit 63 is left out of it.
CODE_BITS = (1 << 63) - 1


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words than a shingle
    is one shingle; one without words has fingerprint zero. A bit is set when over half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), BLOCK):
        block = b"".join(map(xxhash.xxh64_digest, shingles[start:start + BLOCK], repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(shingles)).view(">i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A column function from text to its fingerprint."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed


def anchored(fingerprints: DataFrame) -> DataFrame:
    """One row for each fingerprint (column ``fp``) and codeword within two bits of it (``anchor``)."""
    # The XOR of the numbers of all set bits is zero for codewords, and names the bit to flip for all others.
    masks = [sum(1 << (n - 1) for n in range(1, 64) if n >> j & 1) for j in range(6)]
    syndrome = F.lit(0)
    for j, mask in enumerate(masks):
        parity = F.bit_count(F.col("fp").bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        syndrome = syndrome.bitwiseOR(F.shiftleft(parity, j))
    # Flipping bits a and b leads to a codeword when a XOR b is the syndrome. Number 0 stands for no flip: it is
    # the one bit outside the code, which the mask takes off.
    bit = lambda number: F.call_function("shiftleft", F.lit(1).cast("long"), number - 1)
    n, other = F.col("n"), F.col("n").bitwiseXOR(F.col("syndrome"))
    anchor = F.col("fp").bitwiseXOR(bit(n)).bitwiseXOR(bit(other)).bitwiseAND(F.lit(CODE_BITS))
    return (
        fingerprints.withColumn("syndrome", syndrome)
        .withColumn("n", F.explode(F.array(*map(F.lit, range(64)))))
        .where((n < other) | ((n == 0) & (F.col("syndrome") == 0)))
        .select("fp", anchor.alias("anchor"))
    )


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints, in column ``fp``, that differ in 1 or 2 bits; src < dst."""
    copies = anchored(fingerprints)
    # Spark judges the copies by the size of the fingerprints they are made from, and would send them all to the driver to
    # broadcast them.
    a, b = copies.alias("a"), copies.hint("merge").alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS
    pairs = a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.fp") < F.col("b.fp")) & near)
    return pairs.select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every row: columns ``key``, ``fp`` and ``component_id``.

    A component holds all rows reachable over links and carries the smallest key among them. Equal texts always
    share one. Rows are kept one to one: repeated rows come back repeated; NULL and empty texts have fingerprint
    zero and are linked like any other; a NULL key counts as larger than all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    # Texts are read once; everything after works on these two numbers per row.
    hashed = docs.select(F.col(key).alias("key"), fingerprint(shingle_words)(F.col(text)).alias("fp")).checkpoint()
    smallest = hashed.groupBy("fp").agg(F.min("key").alias("key"))
    classes = connected_components(links(smallest.select("fp")))
    grouped = smallest.join(classes.withColumnRenamed("node", "fp"), "fp", "left")
    component = F.coalesce("component", "fp")
    owner = grouped.groupBy(component.alias("component")).agg(F.min("key").alias("component_id"))
    labels = grouped.select("fp", component.alias("component")).join(owner, "component").select("fp", "component_id")
    return hashed.join(labels, "fp").select(F.col("key").alias(key), "fp", "component_id")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id it is linked to, directly or over others."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
