"""Licence notices inside documents.

A document is read in overlapping windows of words, short and long ones. Each window and each licence text is summed
up by minima of several hash functions over its word shingles; a window that shares a minimum with a licence text
retrieves it. A window that holds a whole notice shares each minimum with a chance of a quarter or more, so 40 of
them miss it less than once in 90,000 cases. What is retrieved is then verified on the shingles themselves. Everything
is made of built-in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.binding import bind
from entwine.sources.extracts import read_table

# Usual notices by licence, as projects state them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Each hash function is a band of one row.
BANDS = 40


def notice_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column) -> Column:
    """Hashes of all word shingles in text order; a text of fewer words has none."""
    return bind(notice_words(text), lambda w: F.when(
        F.size(w) < SHINGLE_WORDS, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))))


def minima(tokens: Column) -> Column:
    """The smallest value of each hash function over a list of shingle hashes."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(
        F.transform(tokens, lambda t: F.xxhash64(t, band))))


def _templates(spark: SparkSession, notices: Mapping[str, list[str]]) -> list[tuple[str, list[int], list[int]]]:
    """Licence, distinct shingles and minima of each notice: a list as long as ``notices``."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    table = spark.createDataFrame(rows, "license string, text string")
    tokens = F.array_distinct(shingles(F.col("text")))
    return [tuple(r) for r in table.select("license", tokens.alias("t")).select("license", "t", minima(F.col("t")))
            .collect() if r[1]]


def _windows(tokens: Column, size: int) -> Column:
    """Overlapping stretches of a shingle list, half a window apart: ``array<struct<start, tokens>>``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size // 2 - 1, F.lit(0)), F.lit(size // 2))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(tokens, s + 1, size).alias("tokens")))


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, text: str = "text") -> DataFrame:
    """Add ``licenses`` to every row: ``array<struct<license, containment, word>>``, ordered by licence.

    A licence is listed once, where its best notice stands: the share of the notice's shingles found there, at least
    ``CONTAINMENT``, and the first word of the window. NULL and empty texts, and all others without a notice, have an
    empty list. Notices of fewer than ``SHINGLE_WORDS`` words are not looked for. Rows, repeated or not, and all
    other columns stay; an existing ``licenses`` is replaced.
    """
    templates = _templates(docs.sparkSession, notices)
    kind = "array<struct<license:string,containment:double,word:int>>"
    if not templates:
        return docs.withColumn("licenses", F.array().cast(kind))
    # Twice a notice's length always holds it whole, wherever it starts; powers of two serve all notices.
    sizes = sorted({1 << (2 * len(tokens) - 1).bit_length() for _, tokens, _ in templates})
    known = F.array(*(F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, tokens)).alias("tokens"),
                               F.array(*map(F.lit, low)).alias("minima")) for name, tokens, low in templates))
    every = F.array(*map(F.lit, sorted({t for _, tokens, _ in templates for t in tokens})))

    def verified(window: Column) -> Column:
        """Licences that share a minimum with a window and are contained in it."""
        near = lambda low: F.filter(known, lambda k: F.exists(
            F.zip_with(k["minima"], low, lambda a, b: a == b), lambda same: same))
        return F.filter(F.transform(bind(minima(window["tokens"]), near), lambda k: F.struct(
            k["license"].alias("license"),
            (F.size(F.array_intersect(k["tokens"], window["tokens"])) / F.size(k["tokens"])).alias("containment"),
            (-window["start"]).alias("back"))), lambda found: found["containment"] >= CONTAINMENT)

    def best(found: Column) -> Column:
        names = F.array_sort(F.array_distinct(F.transform(found, lambda f: f["license"])))
        return F.transform(names, lambda name: bind(
            F.array_max(F.filter(found, lambda f: f["license"] == name)),
            lambda f: F.struct(f["license"].alias("license"), f["containment"].alias("containment"),
                               (-f["back"]).alias("word"))))

    # A window without any shingle of any notice shares no minimum, so its minima are never worked out.
    found = bind(shingles(F.col(text)), lambda tokens: F.when(F.arrays_overlap(tokens, every), bind(
        F.flatten(F.transform(F.filter(F.concat(*(_windows(tokens, n) for n in sizes)), lambda w: F.arrays_overlap(w["tokens"], every)),
                              verified)), best)))
    return docs.withColumn("licenses", F.coalesce(found.cast(kind), F.array().cast(kind)))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each licence stated in a document."""
    found = find_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("l")).select("doc_id", "l.*")
