"""Language of web pages from all that speaks for it: the text, the declared language, the address and the host.

The text gives a likelihood for each language from letter triples. How often pages in a language declare which
language is counted over all pages, and so is the mix of languages of each host. Counts of a small host are filled
up from its domain, those of a domain from its address suffix, and those from all pages. Bayes' rule puts the
evidence together.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.binding import bind
from entwine.llm.html_tree import parse
from entwine.llm.main_text import content_blocks, host_of
from entwine.session import shared_dir
from entwine.sources.extracts import read_table

# Labelled documents that teach the letter triples, at most, and the most frequent triples kept of each language.
SAMPLE_DOCS = 5_000
KEPT_TRIPLES = 5_000
# Neighbouring triples repeat each other's evidence; each counts for this part of one.
TRIPLE_WEIGHT = 0.2
# Pages that the next wider group weighs beside a host's or domain's own.
SMOOTHING = 5.0

_WORD = re.compile(r"[^\W\d_]+")
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-zA-Z]{2,3})", re.I)


def triples(word: str) -> list[str]:
    """Letter triples of a word with its borders."""
    word = f" {word} "
    return [word[i:i + 3] for i in range(len(word) - 2)]


class TripleModel:
    """Log-likelihood of letter triples in each language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        sizes = [sum(counts[lang].values()) for lang in self.languages]
        every = {t for c in counts.values() for t in c}
        self.unknown = np.array([math.log(0.5 / (n + 1)) for n in sizes])
        self.known = {t: np.array([math.log((counts[lang].get(t, 0) + 0.5) / (n + 1))
                                   for lang, n in zip(self.languages, sizes)]) for t in every}

    def scores(self, text: str) -> list[float]:
        """Weighted log-likelihoods, the best one 0. A text without letters speaks for no language."""
        total = np.zeros(len(self.languages))
        for word, n in Counter(_WORD.findall(text.lower())).items():
            for t in triples(word):
                total += n * self.known.get(t, self.unknown)
        return ((total - total.max()) * TRIPLE_WEIGHT).tolist()


def learn_triples(docs: DataFrame) -> TripleModel:
    """Fit the triple model on at most ``SAMPLE_DOCS`` documents with a language, chosen by a hash of their text."""
    sample = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("draw")).orderBy("draw").limit(SAMPLE_DOCS)

    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = Counter(_WORD.findall(text.as_py().lower()))
            found: Counter[str] = Counter()
            for word, n in words.items():
                for t in triples(word):
                    found[t] += n
            rows.append([{"t": t, "n": n} for t, n in found.items()])
        return pa.array(rows, pa.list_(pa.struct([("t", pa.string()), ("n", pa.int64())])))

    found = sample.select("lang", F.explode(F.arrow_udf(counted, "array<struct<t:string,n:bigint>>")("text")).alias("c"))
    sums = found.groupBy("lang", "c.t").agg(F.sum("c.n").alias("n"))
    # A bounded number of triples for each language of the sample.
    best = sums.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "t")), False), 1, KEPT_TRIPLES))
    return TripleModel({lang: {r["t"]: r["n"] for r in rows} for lang, rows in best.collect()})


def _shares(counts: Column, wider: Column) -> Column:
    """Shares of a list of counts, filled up with the shares of a wider group."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, n: a + n)
    return bind(total, lambda n: F.zip_with(counts, wider, lambda own, w: (own + SMOOTHING * w) / (n + SMOOTHING)))


def _language_mix(seen: DataFrame, languages: int) -> DataFrame:
    """Shares of the languages on each ``host``, as its pages' texts tell."""
    def counted(table: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(F.col("counts")[i]) for i in range(languages)]
        return table.groupBy(*keys).agg(F.array(*sums).alias("counts"))

    votes = F.array(*(F.when(F.col("told") == i, 1).otherwise(0) for i in range(languages)))
    hosts = counted(seen.select("host", votes.alias("counts")), "host")
    names = F.split("host", r"\.")
    hosts = hosts.withColumn("suffix", F.element_at(names, -1)).withColumn(
        "domain", F.array_join(F.slice(names, F.greatest(F.size(names) - 1, F.lit(1)), 2), ".")).checkpoint()
    even = F.array(*[F.lit(1.0 / languages)] * languages)
    overall = counted(hosts.select("counts"))
    overall = overall.select(_shares(F.col("counts"), even).alias("mix")).first()
    everywhere = F.array(*map(F.lit, overall["mix"] or [1.0 / languages] * languages))
    suffixes = counted(hosts, "suffix").select("suffix", _shares(F.col("counts"), everywhere).alias("wider"))
    domains = counted(hosts, "domain", "suffix").join(suffixes, "suffix").select(
        "domain", _shares(F.col("counts"), F.col("wider")).alias("wider"))
    return hosts.join(domains, "domain").select("host", _shares(F.col("counts"), F.col("wider")).alias("mix"))


def _declarations(seen: DataFrame, languages: int) -> DataFrame:
    """For each declared code, how likely pages of each language are to declare it: three letters bound their number."""
    told = seen.where("told >= 0").groupBy("declared", "told").agg(F.count("*").alias("n"))
    codes = told.groupBy("declared").agg(
        F.sum("n").alias("all"), *(F.sum(F.when(F.col("told") == i, F.col("n")).otherwise(0)).alias(f"n{i}")
                                   for i in range(languages)))
    totals = codes.agg(F.sum("all"), *(F.sum(f"n{i}") for i in range(languages))).first()
    every = totals[0] or 1
    return codes.select("declared", F.array(*(
        (F.col(f"n{i}") + SMOOTHING * F.col("all") / every) / ((totals[i + 1] or 0) + SMOOTHING)
        for i in range(languages))).alias("declares"))


def identify_languages(pages: DataFrame, model: TripleModel, html: str = "html", url: str = "url") -> DataFrame:
    """Every page with ``language`` and ``language_probability``, and without its source.

    NULL and empty pages are judged by their address alone, pages without an address by the mix of all such pages.
    Without any language to choose from both columns are NULL. Rows, repeated or not, and all columns but the source
    stay; existing columns of the two names are replaced.
    """
    shared_dir(pages.sparkSession)
    kept = [c for c in pages.columns if c not in ("language", "language_probability", html)]
    languages = len(model.languages)
    if not languages:
        return pages.select(*kept, F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("language_probability"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def evidence(sources: pa.Array) -> pa.Array:
        rows = []
        for source in sources:
            source = source.as_py() or ""
            declared = _DECLARED.search(source)
            text = " ".join(b.text for b in content_blocks(parse(source)[1], set(), set()))
            scores = shared.value.scores(text)
            told = scores.index(0.0) if any(scores) else -1
            rows.append({"declared": declared[1].lower() if declared else "", "text": scores, "told": told})
        return pa.array(rows, pa.struct([("declared", pa.string()), ("text", pa.list_(pa.float64())),
                                         ("told", pa.int32())]))

    found = F.arrow_udf(evidence, "struct<declared:string,text:array<double>,told:int>")(F.col(html))
    page = F.struct(*kept).alias("page") if kept else F.lit(None).alias("page")
    seen = pages.select(page, host_of(F.col(url)).alias("host"), found.alias("found"))
    # Sources are read once; what follows works on a few numbers per page.
    seen = seen.select("page", "host", "found.*").checkpoint()
    judged = seen.join(_language_mix(seen, languages), "host").join(
        F.broadcast(_declarations(seen, languages)), "declared", "left")
    spoken = F.coalesce("declares", F.array(*[F.lit(1.0)] * languages))
    odds = F.zip_with(F.zip_with("mix", spoken, lambda m, d: F.log(m) + F.log(d)), "text", lambda a, b: a + b)
    names = F.array(*map(F.lit, model.languages))
    best = bind(odds, lambda o: bind(F.array_max(o), lambda top: F.struct(
        names[F.array_position(o, top).cast("int") - 1].alias("language"),
        (1 / F.aggregate(o, F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("language_probability"))))
    return judged.select("page", best.alias("best")).select("page.*", "best.*")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page, and how sure it is."""
    model = learn_triples(read_table(spark, source_dir, "documents"))
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return identify_languages(pages, model)
