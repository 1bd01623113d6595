"""Corpus operators on small rows made up for the tests, odd ones included."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import functions as F

import corpus_pipeline
from entwine.llm import (
    byte_bpe, components, decontamination, language, licenses, line_dedup, main_text, merkle, simhash, token_counts,
    toxicity,
)
from entwine.session import run_dir

# Invented texts: NULL, empty, blank, repeated, very long and non-Latin ones.
ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one two three"), (4, "one two three"), (None, "one two three"),
       (5, "word " * 30_000), (6, "日本語 🙂 \x00 é"), (7, "a\r\nb")]


@pytest.fixture(scope="module")
def docs(spark):
    # Column names that operators might use inside.
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns(
        {"hash": F.lit("h"), "key": F.lit(1), "token": F.lit(2), "place": F.lit(3)})


def test_bpe_gives_the_ids_of_the_merges_and_decodes_exactly():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks())
    codec = byte_bpe.BytePairCodec(ranks)
    merges = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab cdeéß  \n\t'slre123.,日本🙂 THE") for _ in range(40)) for _ in range(2000)]
    for text in [t or "" for _, t in ODD] + texts:
        ids = codec.encode(text)
        assert ids == merges.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_columns_keep_rows(spark, docs):
    rows = byte_bpe.encode_documents(docs, byte_bpe.read_ranks()).collect()
    assert len(rows) == len(ODD) and all(r.n_tokens == 0 for r in rows if not r.text)
    assert byte_bpe.encode_documents(docs.limit(0), byte_bpe.read_ranks()).count() == 0


def test_token_ids_are_checked_against_the_text(spark, docs, monkeypatch):
    assert all(r.decodes_exactly for r in corpus_pipeline.tokenize(spark, docs, "").collect())
    encode = byte_bpe.encode_documents
    monkeypatch.setattr(byte_bpe, "encode_documents", lambda rows, ranks: encode(rows, ranks).withColumn(
        "decoded", F.expr("substring(decoded, 2)")))
    assert all(r.decodes_exactly == (r.n_tokens == 0) for r in corpus_pipeline.tokenize(spark, docs, "").collect())


def test_token_counts_equal_the_library_and_are_cached(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    model, cache = sentencepiece.SentencePieceProcessor(model_file=path), run_dir(spark, "counts")
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, cache).collect()
        assert len(rows) == len(ODD)
        assert all(r.n_tokens == len(model.encode(r.text or "")) for r in rows)
        # The second run finds every text in the cache.
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in ODD})


def test_fingerprint_links_equal_brute_force(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(63) for _ in range(60)]
    prints = {x ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 3))) for x in base for _ in range(5)}
    prints |= {0, -1, 1, -(1 << 63)}
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(x,) for x in prints], "fp long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_copies_of_fingerprints_are_not_broadcast(spark):
    found = simhash.links(spark.range(2000).select(F.xxhash64("id").alias("fp")))
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_group_equal_and_wordless_texts(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ODD)
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[None] == 4


def test_one_row_of_each_group_of_near_duplicates_is_kept(spark):
    rows = [(None, "a text that no other row has"), (None, "no id here"), (7, "no id here"), (3, "the same row twice"),
            (3, "the same row twice"), (3, "another text under an id that is taken"), (None, "twice without an id"),
            (None, "twice without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted({r for r in rows if r != (None, "no id here")}, key=str)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src long, dst long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_components_of_a_long_path_in_any_order_keep_size_estimates_small(spark):
    node = lambda i: i * 7919 % 1009
    edges = spark.createDataFrame([(node(i), node(i + 1)) for i in range(1, 1000)], "src long, dst long")
    found = components.connected_components(edges)
    smallest = min(map(node, range(1, 1001)))
    assert {(r.node, r.component) for r in found.collect()} == {(node(i), smallest) for i in range(1, 1001)}
    # What the planner believes about the result must not multiply with every round.
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10 ** 6


def test_repeated_lines_are_removed_after_their_first_place(spark):
    words = [f"w{i}" for i in range(60)]
    near = words[:59] + ["other"]
    half = words[:30] + [f"v{i}" for i in range(30)]
    rows = [(1, " ".join(words) + "\n\nshort"), (2, "own\n" + " ".join(near)), (3, " ".join(half)), (4, "Short"),
            (5, None), (6, "")]
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("own", 1), 3: (rows[2][1], 0), 4: ("", 1), 5: (None, 0), 6: ("", 0)}


def test_repeated_lines_on_odd_rows(spark, docs):
    assert line_dedup.remove_repeated_lines(docs).count() == len(ODD)
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_edited_benchmark_passages_are_found_in_place(spark, docs):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a strong potion at dawn."
    edited = passage.replace("quietly", "quitely").upper()
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10, f"before  {passage} after"), (11, f"x {edited}"), (12, passage[:40])], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "short")], "item_id long, text string")
    found = {r.doc_id: r.passages for r in decontamination.find_passages(rows, benchmark).collect() if r.passages}
    assert set(found) == {10, 11}
    assert found[10][0].edits == 0 and found[11][0].edits > 0
    assert found[10][0].start == 8 and found[10][0].item_id == 1
    assert decontamination.find_passages(rows, benchmark.limit(0)).where("size(passages) > 0").count() == 0


def test_benchmark_blocks_are_searched_and_released_one_by_one(spark, docs, monkeypatch):
    passages = [" ".join(f"{word}{n}" for n in range(12)) for word in ("apple", "river", "stone", "cloud", "tiger")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10, " and ".join(passages)), (11, passages[3]), (11, passages[3])], "doc_id long, text string"))
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    find = lambda: sorted((str(r.doc_id), r.text or "", sorted(r.passages)) for r in decontamination.find_passages(
        rows, benchmark).collect())
    whole, log = find(), []
    search, destroy = decontamination._search, Broadcast.destroy
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    monkeypatch.setattr(decontamination, "_search", lambda *a: log.append("sent") or search(*a))
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: log.append("released") or destroy(self, *a))
    assert find() == whole and sum(len(p) for *_, p in whole) == 7
    assert len(log) > 2 and log == ["sent", "released"] * (len(log) // 2)


def test_licence_notices_are_found_anywhere(spark, docs):
    filler = " ".join(f"w{i}" for i in range(500))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10, f"{filler} Released under the MIT License. {filler}"), (11, "under the MIT"),
         (12, licenses.NOTICES["BSD-3-Clause"][0])], "doc_id long, text string"))
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(rows).collect() if r.licenses}
    assert found == {10: ["MIT"], 12: ["BSD-3-Clause"]}


def test_fingerprints_show_equality_likeness_and_place_of_edits(spark, docs):
    text = "\n".join(f"line {i} has some words of its own {i * 7}" for i in range(40))
    table = spark.createDataFrame([(text, text.replace("line 5 has", "line 5 had")), (text, text), ("", None)],
                                  "a string, b string")
    a, b = F.col("a"), F.col("b")
    rows = table.select(merkle.likeness(merkle.fingerprint(a), merkle.fingerprint(b)).alias("near"),
                        merkle.changed_paragraphs(merkle.sections(a), merkle.sections(b)).alias("changed")).collect()
    assert 0.8 < rows[0].near < 1 and [tuple(c) for c in rows[0].changed] == [(0, 5)]
    assert rows[1].near == rows[2].near == 1 and not rows[1].changed
    assert merkle.with_fingerprint(docs).count() == len(ODD)


def test_likeness_counts_every_phrase_and_survives_shifted_words(spark):
    draw = random.Random(7)
    words = [f"w{draw.randrange(5000)}" for _ in range(20_000)]
    other = [f"v{n}" for n in range(20_000)]
    long, shared = " ".join(words), " ".join(other[:10_000] + words[:100] + other[10_000:])
    rows = [(long, " ".join(words[:9_000] + ["edited"] + words[9_001:])), (long, shared),
            (" ".join(words[:400]), " ".join(["new"] + words[:400])), ("a b\n" * 50, "a b\n" * 100),
            ("東京は日本の首都です。" * 9 + "山", "東京は日本の首都です。" * 9 + "川")]
    near = merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))
    one_word, passage, shifted, repeated, unspaced = (
        r[0] for r in spark.createDataFrame(rows, "a string, b string").select(near).collect())
    assert 0.999 < one_word < 1 and 0.002 < passage < 0.01
    assert 0.95 < shifted < 1 and repeated == pytest.approx(2 / 3) and 0.8 < unspaced < 1


def test_next_row_crosses_stretches_and_wraps_around(spark, monkeypatch):
    monkeypatch.setattr(merkle, "STRETCH_ROWS", 5)
    ids = [i * i for i in range(50)]
    table = spark.createDataFrame([(i, hashlib.md5(str(i).encode()).hexdigest()) for i in ids], "id long, v string")
    value = {r.id: r.v for r in table.collect()}
    got = {r.id: r.next_v for r in merkle.beside_next(table, "id", "v", ["v"]).collect()}
    assert got == {i: value[j] for i, j in zip(ids, ids[1:] + ids[:1])}


def test_stretches_hold_equally_many_rows_beside_an_outlying_key(spark, monkeypatch):
    monkeypatch.setattr(merkle, "STRETCH_ROWS", 5)
    ids = [-7, *range(23), 10**15]
    table = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string")
    places = table.select(merkle._place(F.col("id"), F.col("v")).alias("place"))
    stretches = places.groupBy(merkle.stretch_of(F.col("place"), merkle.stretch_starts(places)).alias("stretch"))
    assert {r.stretch: r["count"] for r in stretches.count().collect()} == dict.fromkeys(range(5), 5)
    got = {r.id: r.next_v for r in merkle.beside_next(table, "id", "v", ["v"]).collect()}
    assert got == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])}


def test_next_row_of_missing_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(merkle, "STRETCH_ROWS", 3)
    rows = [(n % 4, f"v{n}") for n in range(20)] + [(None, "x"), (None, "y"), (None, None), (-5, "first")] + [(9, "same")] * 8
    table = spark.createDataFrame(rows, "id long, v string").selectExpr("*", "1 stretch", "2 guest", "3 place")
    got = [tuple(r) for r in merkle.beside_next(table, "id", "v", ["v", "id"]).selectExpr("id", "v", "next_id", "next_v").collect()]
    assert sorted((r[:2] for r in got), key=str) == sorted(rows, key=str)
    assert sorted((r[2:] for r in got), key=str) == sorted(rows, key=str)  # every row follows exactly one
    last = [r for r in got if r[2] == -5]
    assert len(last) == 1 and last[0][0] is None
    assert all(r[2] is None or r[0] is not None and r[2] >= r[0] for r in got if r not in last)


def test_fingerprints_of_documents_are_text(spark, tmp_path):
    rows = [(1, "one two\nthree"), (1, "one two\nthree"), (2, None), (None, "four five six"), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = merkle.document_fingerprints(spark, str(tmp_path))
    assert out.dtypes == [("doc_id", "bigint"), ("n_chars", "bigint"), ("edited_sha256", "string"), ("fingerprint", "string"),
                          ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")]
    found = out.collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 13), (1, 13), (1, 13), (2, 0), (3, 0)]
    assert len({r.fingerprint for r in found}) == 3


def test_main_text_leaves_out_everything_but_the_article(spark):
    # Made-up pages of one host; the bar at the top says nothing about itself but never changes.
    page = lambda n: (
        f"<html><head><title>t</title></head><body><div>Our shop since 1990</div><nav>menu {n}</nav><div class='x'>"
        f"<p>Story {n} &amp; more<br>text<p>Second   part {n}</div><section id='comments'><p>Nice {n}</p></section>"
        f"<form>mail</form><script>var a='</p>';</script><footer>f</footer></body></html>")
    rows = [(n, f"http://a.example/{n}", page(n)) for n in range(6)] + [(10, None, None), (11, "http://b.example", "")]
    out = {r.page_id: r.main_text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{n: f"Story {n} & more text Second part {n}" for n in range(6)}, 10: "", 11: ""}


def test_each_layout_of_a_host_has_its_own_template(spark):
    # Made-up pages without a declared article, in two layouts, beside empty ones.
    shop = lambda n: f"<body><div>Our shop since 1990</div><div><p>Story {n}</p></div><div>Open all week</div></body>"
    list_ = lambda n: (
        f"<body><table><tr><td>Price list</td></tr></table><ul><li>Item {n}</li></ul><p>Taxes apply</p></body>")
    rows = [(n, shop(n)) for n in range(6)] + [(n, list_(n)) for n in range(10, 15)] + [(20, ""), (21, None), (22, " ")]
    out = {r.page_id: r.main_text for r in main_text.extract_main_text(spark.createDataFrame(
        rows, "page_id long, html string").withColumn("url", F.lit("http://a.example/"))).collect()}
    assert out == {**{n: f"Story {n}" for n in range(6)}, **{n: f"Item {n}" for n in range(10, 15)},
                   **dict.fromkeys((20, 21, 22), "")}


def test_maximal_segments_equal_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        scores = [draw.choice([-1.0, -1.0, 2.0, 3.5]) for _ in range(12)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]

        def split(lo, hi):
            """The best segment, then the same to its left and right."""
            spans = [(sum(scores[a:b]), b - a, -a) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
            best = max(spans, default=(0,), key=lambda s: (s[0], -s[1] if s[0] else 0, s[2:]))
            if best[0] <= 0:
                return []
            a, b = -best[2], -best[2] + best[1]
            return split(lo, a) + [(a, b - 1, best[0])] + split(b, hi)

        got = toxicity.maximal_segments(hits, 1.0)
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in split(0, 12)))
        assert max(s for *_, s in got or [(0, 0, 0)]) == pytest.approx(max(s for *_, s in split(0, 12) or [(0, 0, 0)]))


def test_toxicity_on_held_out_rows(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in scored) / len(scored) > 0.9


def test_toxicity_without_labels(spark, docs):
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity < 0.1 for r in toxicity.score_documents(docs, model).collect()] == [True] * len(ODD)


def test_page_languages_match_declarations(spark, sf001):
    rows = language.page_languages(spark, sf001).collect()
    declared = {r.page_id: r.html.split('lang="')[1][:2] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert sum(r.language == declared[r.page_id] for r in rows) / len(rows) > 0.95
