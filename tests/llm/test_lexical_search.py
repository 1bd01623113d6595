"""Ranked search compared with scores worked out one document at a time; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

from entwine.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, top):
    held = [(key, terms(text)) for key, text in docs]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for key, c in held:
            mean = 75 + 25 * sum(c.values()) * n // max(length, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * mean)) for t, times in terms(text).items() if c[t])
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out += [(item, rank + 1, key, -s) for rank, (s, _, _, key) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


def corpus():
    draw = random.Random(3)
    words = ["sun", "Sun", "SUNS", "river", "Éa", "éa", "a1", "日本", "x", "the"]
    texts = [draw.choice(" .,\n-_[@`{").join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    docs = list(enumerate(texts)) + [(100, None), (101, ""), (102, "..."), (None, "river sun"), (3, texts[3]), (3, texts[3])]
    return docs + [(200 + i, "river the river") for i in range(15)] + [(300, "the " * 50_000)]


def test_ranks_equal_scores_of_each_document(spark, monkeypatch):
    items = [(1, "The river, the SUN!"), (1, "The river, the SUN!"), (2, None), (3, "nowhere"), (None, "éa a1"), (5, "x_x x")]
    docs = spark.createDataFrame(corpus(), "doc_id long, text string").repartition(5).selectExpr("*", "1 score", "2 item", "3 key")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted((tuple(r) for r in lexical_search.rank_documents(docs, wanted, top=6).collect()), key=str)
    assert found() == expected(corpus(), items, 6)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 10)  # several passes over the documents
    assert found() == expected(corpus(), items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string")
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.rank_documents(docs, items.limit(0)).isEmpty()
