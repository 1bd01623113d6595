"""The tree of shared beginnings compared with one built from the written-out conversations, all made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from entwine.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
BRANCHES = "conv_id long, base_id long, head long"


def expected(turns, branches):
    """All nodes, from every conversation written out in full."""
    own = defaultdict(list)
    for conversation, turn, role, text in turns:
        if conversation is not None:
            role, text = role or "", text or ""
            ref = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            own[conversation].append(((turn is not None, turn or 0, role, ref), (role, text)))
    own = {c: [t for _, t in sorted(rows)] for c, rows in own.items()}
    full = dict(own) | {c: own.get(base, [])[:head] + own.get(c, [])[head:] for c, base, head in branches}
    members, children = defaultdict(list), defaultdict(set)
    for c, sequence in full.items():
        for n in range(len(sequence) + 1):
            members[tuple(sequence[:n])].append(c)
            if n:
                children[tuple(sequence[:n - 1])].add(tuple(sequence[:n]))
    below, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(full[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, turns, branches):
    rows = spark.createDataFrame(turns, TURNS).selectExpr("*", "1 depth", "'x' value", "2 block")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(rows, spark.createDataFrame(branches, BRANCHES)).collect()), key=str)


@pytest.fixture
def many_blocks(spark):
    """Conversations then cross the borders of many small blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def conversations():
    draw = random.Random(5)
    turns = [(c, n, draw.choice(["user", "assistant"]), draw.choice(["a", "bb", ""])) for c in range(40) for n in range(draw.randint(1, 5))]
    turns += [(50, n, "user", str(n % 3)) for n in range(60)]  # one long conversation
    turns += [(60, None, None, None), (60, 1, "user", "a"), (60, 1, "user", "a"), (60, 1, "user", "b"), (None, 1, "user", "a")]
    branches = [(c, c - c % 10, draw.randint(0, 6)) for c in range(40)]
    return turns, branches + [(51, 50, 30), (52, 50, 99), (53, 999, 2), (20_000, 50, 60)]


def test_tree_equals_one_of_whole_conversations(spark, many_blocks):
    turns, branches = conversations()
    assert found(spark, turns, branches) == expected(turns, branches)


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    turns, branches = [(1, 1, "user", "a"), (2, 1, "user", "b")], []
    turn, tried = prefix_trie.Fingerprints.turn, []

    def clash(self, before, ref):
        tried.append(self.points)
        return turn(self, before, prefix_trie.F.lit(b"") if self.points == tried[0] else ref)

    monkeypatch.setattr(prefix_trie.Fingerprints, "turn", clash)
    assert found(spark, turns, branches) == expected(turns, branches)
    assert tried[-1] != tried[0]


def test_no_conversations(spark):
    assert found(spark, [], []) == []
