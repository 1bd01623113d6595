"""The tree of shared beginnings of branching conversations.

A conversation may begin with the first turns of another one. Its text is never put together: every turn is kept once,
under a digest that refers to it, and a sequence of turns is known by a fingerprint that can be composed. A fingerprint
is the value of a polynomial whose coefficients are the turns, so that of two sequences in a row follows from theirs, and
that of a suffix from the whole and the part before it. Equal fingerprints at equal depth make one node of the tree.

The smallest conversation of a node stands for it, and from the depth where a conversation first stands for a node it
does so all the way down. One depth for each conversation is therefore enough to tell children, leaves and savings of
every subtree with sums over its members: no step goes through the tree level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from entwine.session import shared_dir

# Fingerprints are as many polynomials at once, each modulo a prime whose square fits into 64 bits.
LANES = 3
PRIME = (1 << 31) - 1
# Conversations whose ids lie so close together are written into one piece of a node's list of ids.
IDS = 10_000


class Fingerprints:
    """Fingerprints for one choice of the points at which the polynomials are evaluated."""

    def __init__(self, attempt: int):
        digests = [hashlib.sha256(f"{attempt} {lane}".encode()).digest() for lane in range(LANES)]
        self.points = [int.from_bytes(d[:8], "big") % (PRIME - 2) + 2 for d in digests]

    @staticmethod
    def _power(point: int, exponent: Column) -> Column:
        bits = F.split(F.bin(exponent), "")
        return F.aggregate(bits, F.lit(1).cast("long"), lambda power, bit: (
            power * power % PRIME * F.when(bit == "1", point).otherwise(1) % PRIME))

    def _lanes(self, value: Callable[[int, int], Column]) -> Column:
        return F.array(*(value(lane, point) for lane, point in enumerate(self.points)))

    def turn(self, before: Column, ref: Column) -> Column:
        """What a turn adds to a sequence of ``before`` turns."""
        return self._lanes(lambda k, point: F.pmod(F.xxhash64(ref, F.lit(k)), F.lit(PRIME)) * self._power(point, before) % PRIME)

    def product(self, length: Column, head: Column, tail: Column) -> Column:
        """Fingerprint of a head of ``length`` turns and a tail in a row."""
        return self._lanes(lambda k, point: (head[k] + tail[k] * self._power(point, length)) % PRIME)

    def quotient(self, length: Column, head: Column, whole: Column) -> Column:
        """Fingerprint of what follows a head of ``length`` turns in the whole."""
        return self._lanes(lambda k, point: F.pmod(whole[k] - head[k], F.lit(PRIME))
                           * self._power(pow(point, -1, PRIME), length) % PRIME)

    def total(self, values: Column, window: WindowSpec | None = None) -> Column:
        sums = (F.sum(values[k]) for k in range(LANES))
        return F.array(*((s if window is None else s.over(window)) % PRIME for s in sums))

    def prefixes(self, turns: DataFrame) -> DataFrame:
        """For every turn the prefix that ends with it: ``conv_id, depth, ref, before, end, value``.

        ``before`` and ``end`` count characters. ``turns`` are cut into blocks; a long conversation may span several,
        whose fingerprints are then multiplied.
        """
        up_to = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "ref").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        rows = turns.withColumn("depth", F.row_number().over(up_to).cast("long"))
        rows = rows.withColumn("value", self.turn(F.col("depth") - 1, F.col("ref")))
        blocks = rows.groupBy("conv_id", "block").agg(
            F.count("*").alias("n"), F.sum("chars").alias("chars"), self.total(F.col("value")).alias("value"))
        earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        none = F.array(*[F.lit(0).cast("long")] * LANES)
        starts = blocks.withColumns({"start": F.sum("n").over(earlier), "start_chars": F.sum("chars").over(earlier)})
        starts = starts.withColumn("value", self.product(F.coalesce("start", F.lit(0)), none, F.col("value")))
        starts = starts.withColumn("start_value", self.total(F.col("value"), earlier)).where("start > 0")
        rows = rows.withColumns({"value": self.total(F.col("value"), up_to), "end": F.sum("chars").over(up_to)})
        # At most one conversation crosses each border between blocks.
        rows = rows.join(F.broadcast(starts.drop("n", "chars", "value")), ["conv_id", "block"], "left")
        start, end = F.coalesce("start", F.lit(0)), F.coalesce("start_chars", F.lit(0)) + F.col("end")
        value = F.when(F.col("start").isNull(), F.col("value")).otherwise(
            self.product(start, F.col("start_value"), F.col("value")))
        return rows.select("conv_id", (start + F.col("depth")).alias("depth"), "ref", (end - F.col("chars")).alias("before"),
                           end.alias("end"), value.alias("value"))

    def rebuilt(self, turns: DataFrame, branches: DataFrame) -> DataFrame:
        """All prefixes of all conversations as they read with the turns they begin with, the empty one included."""
        own = self.prefixes(turns).checkpoint()
        none = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("end"),
                        F.array(*[F.lit(0).cast("long")] * LANES).alias("value"))
        to_here = F.struct("depth", "end", "value")
        base = own.withColumnRenamed("conv_id", "base_id")
        heads = base.join(branches, "base_id").where(F.col("depth") <= F.col("head")).select(*own.columns)
        joints = heads.groupBy("conv_id").agg(F.max(to_here).alias("joint"))
        replaced = own.join(branches, "conv_id").where(F.col("depth") == F.col("head")).select(
            "conv_id", to_here.alias("replaced"))
        plans = branches.join(joints, "conv_id", "left").join(replaced, "conv_id", "left")
        tails = own.join(plans, "conv_id", "left").withColumns({
            "head": F.coalesce("head", F.lit(0)), "joint": F.coalesce("joint", none),
            "replaced": F.coalesce("replaced", none)}).where(F.col("depth") > F.col("head"))
        moved = F.col("joint.end") - F.col("replaced.end")
        tail = self.quotient(F.col("head"), F.col("replaced.value"), F.col("value"))
        tails = tails.select(
            "conv_id", (F.col("joint.depth") + F.col("depth") - F.col("head")).alias("depth"), "ref",
            (F.col("before") + moved).alias("before"), (F.col("end") + moved).alias("end"),
            self.product(F.col("joint.depth"), F.col("joint.value"), tail).alias("value"))
        roots = own.select("conv_id").union(branches.select("conv_id")).distinct().select(
            "conv_id", "*").withColumn("none", none).select(
            "conv_id", "none.depth", F.lit(b"").alias("ref"), F.col("none.end").alias("before"), "none.end", "none.value")
        return roots.union(heads).union(tails).checkpoint()


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, whose pieces follow one another."""
    node, digest = None, None

    def done(nodes: list) -> pa.RecordBatch:
        depth, value, digests = zip(*nodes) if nodes else ((), (), ())
        return pa.RecordBatch.from_pydict({"depth": pa.array(depth, pa.int64()),
                                           "value": pa.array(value, pa.list_(pa.int64())), "ends": pa.array(digests, pa.string())})

    for batch in batches:
        finished = []
        for depth, value, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (depth, value):
                digest.update(b",")
            else:
                if node:
                    finished.append((*node, digest.hexdigest()))
                node, digest = (depth, value), hashlib.sha256()
            digest.update(ids.encode())
        yield done(finished)
    if node:
        yield done([(*node, digest.hexdigest())])


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The tree of all beginnings of the conversations in ``turns (conv_id, turn, role, text)``.

    ``branches (conv_id, base_id, head)``, at most one row for each conversation, names those that begin with the first
    ``head`` turns of conversation ``base_id``, as far as it has them, in place of as many of their own. A conversation
    may consist of a branch alone. Turns go by number, NULL first, equal numbers by role and then by a digest of the text;
    NULL roles and texts count as empty. Rows that repeat are turns of their own. Rows without ``conv_id`` belong to no
    conversation. Other columns are ignored; without any conversation there is no node.

    One row for each different sequence of turns with which a conversation begins, from the empty one: ``conv_id``, the
    smallest conversation that begins so; ``depth``, its turns; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of the subtree, the latter being the characters that a cache shared by all
    conversations saves; ``ends_sha256``, a digest of the ids of the conversations that end here.
    """
    shared_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    blocks = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("ref"),
    ).repartitionByRange("conv_id", "turn", "role", "ref").withColumn("block", F.spark_partition_id()).checkpoint()
    branches = branches.where("conv_id is not null").select("conv_id", "base_id", F.col("head").cast("long"))

    for attempt in count():
        prints = Fingerprints(attempt)
        prefixes = prints.rebuilt(blocks, branches)
        last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "end", "value")).alias("last"))
        prefixes = prefixes.join(last, "conv_id")
        nodes = prefixes.groupBy("depth", "value").agg(
            F.min(F.struct("conv_id", "before")).alias("first"), F.max("last.depth").alias("deepest"),
            F.min("ref").alias("ref"), F.max("ref").alias("other")).checkpoint()
        # Sequences of equal fingerprint must end with the same turn, at every depth; then they are the same.
        if nodes.where("ref <> other").isEmpty():
            break

    firsts = nodes.groupBy("first.conv_id").agg(
        F.min(F.struct("depth", "first.before", "value", "ref")).alias("since"),
        F.max(F.col("deepest") == F.col("depth")).cast("long").alias("leaf"))
    added = prints.turn(F.col("since.depth") - 1, F.col("since.ref"))
    above = F.array(*(F.pmod(F.col("since.value")[k] - F.col("added")[k], F.lit(PRIME)) for k in range(LANES)))
    inner = firsts.where("since.depth > 0").withColumn("added", added).select(
        "conv_id", (F.col("since.depth") - 1).alias("depth"), above.alias("value"))
    parents = inner.join(nodes.select("depth", "value", F.col("first.conv_id").alias("parent")), ["depth", "value"])
    firsts = firsts.join(parents.select("conv_id", "parent"), "conv_id", "left")

    depth, since = F.col("depth"), F.col("since.depth")
    members = prefixes.join(firsts, "conv_id", "left")
    subtree = members.groupBy("depth", "value").agg(
        F.min(F.struct("conv_id", since.alias("since"), "parent")).alias("first"),
        F.count("*").alias("n_convs"),
        F.count(F.when((since <= depth + 1) & (F.col("last.depth") > depth), 1)).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("since.before", "last.end"), "before") - F.col("before")).alias("saved_tokens"))

    piece = F.floor(F.col("conv_id") / IDS)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ends = last.groupBy("last.depth", "last.value", piece.alias("piece")).agg(ids.alias("ids"))
    ends = ends.repartition("depth", "value").sortWithinPartitions("depth", "value", "piece").select(
        "depth", "value", "ids").mapInArrow(_list_digests, "depth long, value array<long>, ends string")
    return subtree.join(ends, ["depth", "value"], "left").select(
        "first.conv_id", "depth",
        F.when(depth > F.col("first.since"), F.col("first.conv_id")).otherwise(F.col("first.parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
