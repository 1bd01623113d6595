"""Document fingerprints from a hash tree over sections, paragraphs and phrases.

A paragraph's digest covers its text, a section's the digests of its paragraphs, and the root those of the
sections. Two texts are equal when their roots are; where roots differ, the branches that differ lead to the edited
paragraphs. The leaves are hashes of phrases of a few words. Which words end a phrase depends on the words alone, so
an inserted or deleted word changes the phrase around it and no other. The fingerprint holds the whole tree, and the
likeness of two documents is the share of all their phrases that they have in common.
Everything is made of built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.binding import bind
from entwine.operators.serial import assign_serial
from entwine.sources.extracts import read_table

# One word in so many ends a phrase, picked by its hash; a power of two.
PHRASE_WORDS = 4
# Where words end: after white space, and after each letter of scripts that are written without it.
WORD_END = r"(?<=[\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
DIGEST_DIGITS = 32
# Documents per stretch when each is set beside its successor; more once there would be too many stretches.
STRETCH_ROWS = 5_000
STRETCHES = 50_000

SECTION_BREAK, PARAGRAPH_BREAK = "\n\n", "\n"


def _digest(value: Column) -> Column:
    return F.substring(F.sha2(value.cast("binary"), 256), 1, DIGEST_DIGITS)


def phrases(paragraph: Column) -> Column:
    """Hashes of the phrases of a paragraph, in order."""
    # A paragraph holds no line break, so one can mark the ends of phrases.
    ends = lambda word: F.xxhash64(word).bitwiseAND(F.lit(PHRASE_WORDS - 1)) == 0
    marked = F.transform(F.split(paragraph, WORD_END), lambda word: F.when(
        ends(word), F.concat(word, F.lit(PARAGRAPH_BREAK))).otherwise(word))
    found = F.filter(F.split(F.array_join(marked, ""), PARAGRAPH_BREAK), lambda phrase: phrase != "")
    return F.transform(found, lambda phrase: F.xxhash64(phrase))


def sections(text: Column) -> Column:
    """The tree below the root: ``array<struct<digest, paragraphs: array<struct<digest, phrases>>>>``.

    NULL counts as empty.
    """
    parts = F.split(F.coalesce(text, F.lit("")), SECTION_BREAK)
    paragraphs = F.transform(parts, lambda s: F.transform(F.split(s, PARAGRAPH_BREAK), lambda p: F.struct(
        _digest(p).alias("digest"), phrases(p).alias("phrases"))))
    return F.transform(paragraphs, lambda p: F.struct(_digest(_joined(p)).alias("digest"), p.alias("paragraphs")))


def _joined(branches: Column) -> Column:
    return F.array_join(F.transform(branches, lambda b: b["digest"]), "")


def fingerprint(text: Column) -> Column:
    """The whole tree: ``struct<root, sections>``. NULL counts as empty text."""
    return bind(sections(text), lambda s: F.struct(_digest(_joined(s)).alias("root"), s.alias("sections")))


def _differing(a: Column, b: Column) -> Column:
    """Paragraphs that differ between two trees from ``sections``: ``array<struct<section, paragraph, a, b>>``.

    Branches are compared place by place, and those with equal digests passed over whole.
    """
    places = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda pair, s: F.when(
        ~pair["a"]["digest"].eqNullSafe(pair["b"]["digest"]),
        F.filter(F.transform(
            F.arrays_zip(F.coalesce(pair["a"]["paragraphs"], F.array()).alias("a"),
                         F.coalesce(pair["b"]["paragraphs"], F.array()).alias("b")),
            lambda p, i: F.when(~p["a"]["digest"].eqNullSafe(p["b"]["digest"]), F.struct(
                s.alias("section"), i.alias("paragraph"), p["a"].alias("a"), p["b"].alias("b")))),
            lambda p: p.isNotNull())))
    return F.flatten(F.filter(places, lambda p: p.isNotNull()))


def _numbered(hashes: Column) -> Column:
    """The hashes with repeats told apart by their number, so that set functions count each of them."""
    def runs(s: Column) -> Column:
        return F.filter(F.transform(s, lambda h, i: F.when(~h.eqNullSafe(F.get(s, i - 1)), i)), lambda i: i.isNotNull())

    def number(s: Column, starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda start, n: F.transform(
            F.sequence(start, F.coalesce(F.get(starts, n + 1), F.size(s)) - 1),
            lambda i: F.xxhash64(F.get(s, start), i - start))))

    return bind(F.sort_array(hashes), lambda s: bind(runs(s), lambda starts: number(s, starts)))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprinted documents have in common, wherever they stand.

    1 for equal texts, 0 for nothing in common. Repeated phrases count as often as both documents have them.
    """
    def count(tree: Column) -> Column:
        return F.aggregate(tree["sections"], F.lit(0), lambda n, s: n + F.aggregate(
            s["paragraphs"], F.lit(0), lambda m, p: m + F.size(p["phrases"])))

    def changed(places: Column, side: str) -> Column:
        return F.flatten(F.transform(places, lambda p: F.coalesce(p[side]["phrases"], F.array())))

    def share(c: Column) -> Column:
        # Equal branches have all their phrases in common.
        common = c["n_a"] - F.size(c["a"]) + F.size(F.array_intersect(_numbered(c["a"]), _numbered(c["b"])))
        return F.when(c["n_a"] + c["n_b"] == 0, 0.0).otherwise(2.0 * common / (c["n_a"] + c["n_b"]))

    compared = bind(_differing(a["sections"], b["sections"]), lambda places: bind(F.struct(
        count(a).alias("n_a"), count(b).alias("n_b"),
        changed(places, "a").alias("a"), changed(places, "b").alias("b")), share))
    return F.when(a["root"] == b["root"], 1.0).otherwise(compared)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where two trees from ``sections`` differ: ``array<struct<section, paragraph>>``, counted from 0.

    Sections with equal digests are passed over whole. A paragraph that only one side has counts as changed.
    """
    return F.transform(_differing(a, b), lambda p: F.struct(
        p["section"].alias("section"), p["paragraph"].alias("paragraph")))


def with_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row; a column of that name is replaced. All rows and other columns stay."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text)))


def _place(key: Column, value: Column) -> Column:
    """Text that sorts like the key, NULL last, and like a hash of the value where keys are equal."""
    digits = lambda number: F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    rank = F.when(key.isNull(), "~").otherwise(digits(key.cast("long")))
    return F.concat(rank, digits(F.xxhash64(value)))


def stretch_starts(places: DataFrame) -> list[str]:
    """The smallest value of column ``place`` in each of many stretches of about equal row count, in ascending order."""
    numbered = assign_serial(places.select("place"), ["place"], "number", start=0)
    rows = max(STRETCH_ROWS, -(-numbered.count() // STRETCHES))
    return sorted({r.place for r in numbered.where(F.col("number") % rows == 0).select("place").collect()})


def _texts(values: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(values)), ",")


def stretch_of(place: Column, starts: Sequence[str]) -> Column:
    """Number of the stretch that holds a place, by binary search."""
    steps = [1 << n for n in reversed(range(len(starts).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(_texts(starts), at + step) <= place, at + step).otherwise(at))


def beside_next(docs: DataFrame, key: str, value: str, columns: Sequence[str],
                prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger integer ``key``; the last row is followed by the first.

    Rows with a NULL key come last. Rows of equal key follow one another in the order of a hash of column ``value``.
    ``prepare`` may add columns to the rows before they are set side by side, which computes each only once.

    Rows are cut into stretches of about equal row count; each stretch is ordered by itself and gets a copy of the next
    stretch's first row, so rows are shuffled once and never meet in one task.
    """
    placed = docs.withColumn("__place", _place(F.col(key), F.col(value)))
    starts = stretch_starts(placed.select(F.col("__place").alias("place")))
    if not starts:
        return prepare(docs).select(key, *columns, *(F.col(c).alias(f"next_{c}") for c in columns))
    # The first row of a stretch is also the guest of the one before.
    home = lambda stretch, guest: F.struct(stretch.cast("int").alias("__stretch"), F.lit(guest).alias("__guest"))
    homes = bind(stretch_of(F.col("__place"), starts), lambda n: F.when(
        F.get(_texts(starts), n) == F.col("__place"),
        F.array(home(n, False), home(F.pmod(n - 1, F.lit(len(starts))), True))).otherwise(F.array(home(n, False))))
    rows = prepare(placed.select("*", F.inline(homes)))
    order = Window.partitionBy("__stretch").orderBy("__guest", "__place")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return rows.select(key, *columns, "__guest", *following).where(~F.col("__guest")).drop("__guest")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version, whose last half is taken from the next document.

    Fingerprints are hash trees written as JSON text. NULL texts count as empty, and documents that repeat an id or have none
    are all kept. The likeness of a document to its edited version and to its successor shows what the fingerprint can tell.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = beside_next(docs, "doc_id", "text", ["text", "fingerprint"], with_fingerprint)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = pairs.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half)))
    edited = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.to_json("fingerprint").alias("fingerprint"),
        F.to_json("edited_fingerprint").alias("edited_fingerprint"),
        likeness(edited["fingerprint"], edited["edited_fingerprint"]).alias("near_edited"),
        likeness(edited["fingerprint"], edited["next_fingerprint"]).alias("near_next"),
    )
