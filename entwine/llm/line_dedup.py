"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are sets of word shingles. Two lines match when their Jaccard similarity reaches four fifths. Lines that
similar share one of the first few tokens of any common order. A first pass, in order of hashes, leaves the few lines
that share such a token at all. Each is compared with the earliest line it meets, which settles nearly all copies. Where
many lines share a token and some are not settled, their tokens are counted and ordered again, rare ones first, so that
lines that differ in a few words no longer meet over what they have in common. The sizes of two lines, and where in them
the shared token stands, rule out most other pairs before lines are paired at all. Everything is made of built-in
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.binding import bind
from entwine.session import run_dir
from entwine.sources.extracts import read_table

SHINGLE_WORDS = 5
# Similarity at least 4/5, kept as whole numbers so that no rounding decides.
PART, WHOLE = 4, 5
# Lines that may meet over one token before they are compared in order of rarity instead; both ways find every pair.
MEETING_LINES = 20
# Tables that take no more memory are joined by broadcast, so that the text beside them is not shuffled.
BROADCAST_BYTES = 64_000_000
# With this setting Spark removes the shuffle files of a query when it ends, not some time later.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def line_words(line: Column) -> Column:
    """Hashes of a line's words in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(line), " "), ""), lambda w: F.xxhash64(w))


def shingles(words: str) -> Column:
    """Distinct shingles of a column of word hashes, in one order for all lines; none for fewer words than one has."""
    # Sorting stays outside of functions that run for each element, so that Spark compiles it.
    length = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(F.slice(words, 1, length), lambda first, at: F.xxhash64(
        first, *(F.get(words, at + n) for n in range(1, SHINGLE_WORDS))))))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line: its place in the corpus, and the line.

    Rows that repeat both key and text are the same document.
    """
    # Hashed and split first, so that the text is not carried along with each of its lines.
    split = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))
    rows = split.select("key", "version", F.posexplode("lines").alias("line_no", "line"))
    return rows.select(F.struct(F.col("key").isNull().alias("last"), "key", "version", "line_no").alias("place"), "line")


def _words(lines: DataFrame) -> DataFrame:
    """Place, hash and word hashes of each line. A blank line is only equal to itself."""
    rows = lines.select("place", line_words(F.col("line")).alias("words"))
    blank = F.xxhash64("place.key", "place.version", "place.line_no", F.lit("blank"))
    return rows.select("place", F.when(F.size("words") == 0, blank).otherwise(F.xxhash64("words")).alias("hash"), "words")


def _saved(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder, so that Spark knows its size when it plans a join.

    What was shuffled for it is of no more use then and goes at once, so that the disk never holds the shuffles of all steps.
    """
    spark, path = table.sparkSession, run_dir(table.sparkSession, "lines")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def _small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """The table, to be broadcast if its rows together are small enough."""
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _prefix(tokens: Column) -> Column:
    """The first tokens of an ordered set, one of which every similar set has among its own."""
    return F.slice(tokens, 1, F.size(tokens) - F.ceil(F.size(tokens) * PART / WHOLE).cast("int") + 1)


def _enough(common: Column, sizes: Column) -> Column:
    """Whether two sets of together ``sizes`` tokens are similar with ``common`` tokens shared."""
    return common * (PART + WHOLE) >= sizes * PART


def _sharing(known: DataFrame, firsts: DataFrame) -> DataFrame:
    """Prefix tokens that different lines share: ``hash, token, size, at, place``, once for each different line."""
    # These are most of what is ever shuffled, so the shared ones are found and kept in one go.
    tokens, lines = known.select("hash", "size", F.posexplode("prefix").alias("at", "token")), Window.partitionBy("token")
    shared = tokens.select("*", (F.min("hash").over(lines) != F.max("hash").over(lines)).alias("shared")).where("shared")
    kept = shared.groupBy("hash", "token").agg(F.first("size").alias("size"), F.first("at").alias("at"))
    return _saved(kept.join(firsts, "hash"))


def _by_rarity(sets: DataFrame) -> DataFrame:
    """Prefix tokens of the given lines, in order of how many of them hold each token."""
    each = sets.select("hash", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(counts, "token", "left").groupBy("hash").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "token"))).alias("ranked"))
    prefix = ranked.select("hash", F.posexplode(_prefix(F.col("ranked"))).alias("at", "t")).where("t.n > 1")
    return prefix.select("hash", "t.token", "at").join(
        sets.select("hash", "place", F.size("tokens").alias("size")), "hash")


def _pairs(late: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of ``late`` with the earlier lines that may be similar: ``later, earlier``.

    Size and place of the shared token decide whether two lines can be similar. That is settled between kinds of lines, not
    lines, so that many lines that share a token and nothing else are never paired.
    """
    kind = lambda table, side: table.select(
        "token", F.col("size").alias(f"{side}_size"), F.col("at").alias(f"{side}_at"))
    x, y = F.col("x_size"), F.col("y_size")
    kinds = kind(late, "x").distinct().join(kind(rows, "y").distinct(), "token").where(
        (x * WHOLE >= y * PART) & (y * WHOLE >= x * PART) & _enough(F.least(x - F.col("x_at"), y - F.col("y_at")), x + y))
    side = lambda table, side, line: table.select(
        "token", F.col("size").alias(f"{side}_size"), F.col("at").alias(f"{side}_at"),
        F.col("hash").alias(line), F.col("place").alias(f"{side}_place"))
    return (
        side(late, "x", "later").join(kinds, ["token", "x_size", "x_at"])
        .join(side(rows, "y", "earlier"), ["token", "y_size", "y_at"])
        .where("y_place < x_place").select("later", "earlier").distinct())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Hashes of the later lines of all similar pairs (later, earlier)."""
    # Pairs take far less room than sets: they go to the sets, and only sets that are in a pair move.
    pairs = _saved(pairs)
    tokens = lambda name: sets.select(F.col("hash").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    later = tokens("later").join(_small(pairs, F.lit(24)), "later")
    earlier = tokens("earlier").join(_small(pairs.select("earlier").distinct(), F.lit(16)), "earlier", "left_semi")
    return later.join(earlier, "earlier").where(_enough(
        F.size(F.array_intersect("later_tokens", "earlier_tokens")),
        F.size("later_tokens") + F.size("earlier_tokens"))).select(F.col("later").alias("hash")).distinct()


def near_repeats(known: DataFrame, firsts: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of all lines with a similar line of other words at an earlier place."""
    rows = _sharing(known, firsts)
    # Only now are all shingles of a line needed, and only of lines that share one, at their first place. A hash of the
    # place finds them before they are cut into words; should another place have the same one, its line is only compared
    # in vain.
    spot = F.xxhash64("place").alias("spot")
    spots = _saved(rows.select(spot).distinct())
    found = lines.select("*", spot).join(_small(spots, F.lit(24)), "spot", "left_semi")
    sets = _saved(_words(found).select("hash", "place", shingles("words").alias("tokens")))

    # The earliest line that a line meets settles it in most cases, also in large groups of similar lines.
    groups = rows.groupBy("token").agg(F.min(F.struct("place", "hash")).alias("first"), F.count("*").alias("lines"))
    met = rows.join(groups, "token")
    leaders = met.groupBy(F.col("hash").alias("later")).agg(F.min("first").alias("first")).select(
        "later", F.col("first.hash").alias("earlier"))
    settled = _saved(_verified(leaders.where("later <> earlier"), sets))

    late = _saved(met.where("hash <> first.hash").join(settled, "hash", "left_anti"))
    few = late.where(F.col("lines") <= MEETING_LINES)
    pairs = _pairs(few, rows.join(few.select("token").distinct(), "token", "left_semi"))
    crowds = late.where(F.col("lines") > MEETING_LINES)
    # Their sets are read several times to be ranked, so they stay in place and the hashes go to them.
    crowded = _saved(rows.join(crowds.select("token").distinct(), "token", "left_semi").select("hash").distinct())
    ranked = _saved(_by_rarity(sets.join(_small(crowded, F.lit(16)), "hash", "left_semi")))
    pairs = pairs.union(_pairs(ranked.join(crowds.select("hash").distinct(), "hash", "left_semi"), ranked)).distinct()
    return settled.union(_verified(pairs, sets))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every line that matches an earlier one; ``removed_lines`` counts them.

    Earlier means a smaller key, or the same document further up; NULL keys come last. Blank lines stay. A text
    whose lines are all removed becomes empty; NULL stays NULL, and empty stays empty. All rows stay, repeated ones
    alike, with their other columns; an existing ``removed_lines`` is replaced.
    """
    lines = _lines(docs, key, text)
    tokens = _words(lines).select("hash", "place", shingles("words").alias("tokens"))
    known = _saved(tokens.select("hash", "place", F.size("tokens").alias("size"), _prefix(F.col("tokens")).alias("prefix")))
    firsts = _saved(known.groupBy("hash").agg(F.min("place").alias("place")))
    kept = _saved(
        firsts.join(near_repeats(known, firsts, lines), "hash", "left_anti")
        .groupBy(F.col("place.key").alias("__key"), F.col("place.version").alias("__version"))
        .agg(F.sort_array(F.collect_list("place.line_no")).alias("__kept")))
    columns = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.select(*columns, F.xxhash64(text).alias("__hash")).join(
        _small(kept, F.lit(64) + 4 * F.size("__kept")), F.col(key).eqNullSafe(F.col("__key")) & (F.col("__hash") == F.col("__version")), "left")
    numbers = F.coalesce("__kept", F.array().cast("array<int>"))
    left = bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(numbers, lambda i: lines[i]), "\n"))
    removed = F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(numbers))
    return joined.select(
        *(F.when(F.col(text).isNotNull(), left).alias(c) if c == text else F.col(c) for c in columns),
        removed.cast("int").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
