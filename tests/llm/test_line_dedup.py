"""Line removal compared with all pairs of lines, on texts made up for the test."""

import random
import time
from pathlib import Path

import pytest

from entwine.llm import line_dedup


def shingle_set(line):
    words = [w for w in line.lower().split(" ") if w.strip()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}, words


def expected(docs):
    """Texts without the lines that an earlier one equals or resembles."""
    seen, out = [], []
    for key, text in docs:
        kept = []
        for line in text.split("\n"):
            tokens, words = shingle_set(line)
            again = any(words == w or tokens and t and 5 * len(tokens & t) >= 4 * len(tokens | t) for t, w in seen)
            if not (words and again):
                kept.append(line)
            seen.append((tokens, words))
        out.append((key, "\n".join(kept)))
    return out


@pytest.mark.parametrize("meeting", [0, 20])
def test_equals_comparison_of_all_lines(spark, monkeypatch, meeting):
    monkeypatch.setattr(line_dedup, "MEETING_LINES", meeting)
    draw = random.Random(4)
    stems = [[f"w{draw.randrange(300)}" for _ in range(draw.randint(3, 45))] for _ in range(12)]

    def line():
        words = list(draw.choice(stems))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10_000)}"
        return " ".join(words[draw.choice([0, 0, 1, 3]):])

    docs = [(n, "\n".join(line() if draw.random() < 0.95 else "" for _ in range(draw.randint(1, 8)))) for n in range(90)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(table).collect()) == expected(docs)


def test_many_lines_that_share_most_words_are_not_paired(spark):
    # Each line has one word of its own in the middle, which leaves too few shingles in common.
    head, tail = " ".join(f"a{n}" for n in range(20)), " ".join(f"b{n}" for n in range(20))
    table = spark.range(20_000).selectExpr("id doc_id", f"concat('{head} own', id, ' {tail}') text")
    assert line_dedup.remove_repeated_lines(table).where("removed_lines > 0").isEmpty()


def test_a_saved_table_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}
    setting, before = spark.conf.get(line_dedup.SHUFFLE_CLEANUP), files()
    saved = line_dedup._saved(spark.range(2_000).repartition(4, "id"))
    # Executors remove their files a moment after the query ends.
    for _ in range(100):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert saved.count() == 2_000
    assert spark.conf.get(line_dedup.SHUFFLE_CLEANUP) == setting


def test_sets_stay_in_place_when_they_are_ranked(spark, monkeypatch):
    plans, by_rarity = [], line_dedup._by_rarity

    def watched(sets):
        plans.append(sets._jdf.queryExecution().executedPlan().toString())
        return by_rarity(sets)

    monkeypatch.setattr(line_dedup, "_by_rarity", watched)
    docs = [(n, f"one two three four five six seven {n}") for n in range(30)]
    line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert plans and "hashpartitioning" not in plans[0]
