"""Licence scan: licence files and notices in files, matched by TF-IDF, and inherited down the folders.

Whole licence files and whole notices, such as the header of a source file, are
compared with full licence texts and standard headers by the cosine of TF-IDF
vectors. Where none is close, single sentences that mention a licence are
compared with short notices. Equal texts are compared once, however many files
hold them. A file without a notice takes the licence of the nearest folder
above it that has a licence file. All of it is DataFrame expressions.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import keep_only_result, materialize

#: Short notices: SPDX identifier and wording. ``licence_texts.jsonl`` has full licence texts and headers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]

_MENTION = r"(?i)licen[cs]e|copyright|redistribut|permission is|public domain"
_LEGAL = _MENTION + r"|warrant|neither the name|anyone is free"
_COMMENT = r"[^\S\n]*(?:#|//|\*|--|;|%)"
_SENTENCE = r"\n|(?<=[.;!?])\s+"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def known_texts() -> list[tuple[str, str]]:
    """Full licence texts, standard headers and short notices, each with its SPDX identifier."""
    lines = resources.files(__package__).joinpath("licence_texts.jsonl").read_text("utf-8").splitlines()
    return [*((row["licence"], row["notice"]) for row in map(json.loads, lines)), *NOTICES]


def _notices(text: Column) -> Column:
    """Runs of neighbouring paragraphs that speak of a licence, without comment marks; a comment's end ends a paragraph."""
    apart = F.regexp_replace(text, rf"(?m)^({_COMMENT}.*)\n(?!{_COMMENT})", "$1\n\n")
    plain = F.regexp_replace(apart, r"(?m)^[^\p{L}\p{N}\n]+", "")
    runs = F.transform(F.split(plain, r"\n\n"), lambda p: F.when(F.btrim(p) == "", "").when(
        p.rlike(_LEGAL), F.concat(p, F.lit("\n"))).otherwise("\0"))
    return F.filter(F.split(F.array_join(runs, ""), r"\x00"), lambda n: n != "")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.+-]+"), lambda t: F.rtrim(t, F.lit(".")) != "")


def _folder(path: Column) -> Column:
    """The folder that holds ``path``; the top folder is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _term_counts(texts: DataFrame, key: Column, text: str) -> DataFrame:
    """(key, term, n): how often each text has each term. Texts are dealt out whole, which takes less room than their terms."""
    terms = F.transform(_terms(F.col(text)), lambda t: F.rtrim(t, F.lit(".")))
    dealt = texts.select(key.alias("key"), text).repartition("key")
    return dealt.select("key", F.explode(terms).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("n"))


def match_notices(sentences: DataFrame, notices: DataFrame, least: float, key: str = "sentence") -> DataFrame:
    """(key, licence, similarity) for each distinct sentence or longer text that is close enough to a known notice.

    A term's rarity comes from all distinct sentences; equal similarities go to the lower licence name.
    """
    n = sentences.count()
    # Written once: rarities, norms and products all read them.
    counts = materialize(_term_counts(sentences, F.col(key), "sentence"), "term-counts")
    known = materialize(_term_counts(notices, F.struct("licence", F.sha2("notice", 256).alias("notice")), "notice"), "notice-terms")
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = (df.join(known.select("term").distinct(), "term", "full")
              .select("term", (F.log((F.lit(n) + 1.0) / (F.coalesce("df", F.lit(0)) + 1)) + 1).alias("rarity")))
    weigh = lambda c: c.join(rarity, "term").select("key", "term", (F.col("n") * F.col("rarity")).alias("w"))
    norm = lambda w, name: w.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(name))
    # Dealt by text first, so that products are summed where they are made.
    own, theirs = materialize(weigh(counts), "term-weights").repartition("key"), materialize(weigh(known), "notice-weights")
    theirs = theirs.join(norm(theirs, "their_norm"), "key").select(
        F.col("key.licence").alias("licence"), F.col("key.notice").alias("notice"), "term", F.col("w").alias("their_w"), "their_norm")
    products = (own.join(F.broadcast(theirs), "term")  # as many rows as the notices have terms
                .groupBy("key", "licence", "notice", "their_norm").agg(F.sum(F.col("w") * F.col("their_w")).alias("product")))
    close = products.join(norm(own, "own_norm"), "key").select(
        F.col("key").alias(key), "licence", (F.col("product") / (F.col("own_norm") * F.col("their_norm"))).alias("similarity"))
    best = close.where(F.col("similarity") >= least).groupBy(key).agg(
        F.min(F.struct((-F.round("similarity", 9)).alias("far"), "licence")).alias("best"))
    return best.select(key, F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("similarity"))


@keep_only_result("scanned-licences")
def scan_licences(files: DataFrame, path: str = "path", text: str = "text", notices: list[tuple[str, str]] | None = None,
                  least: float = 0.6) -> DataFrame:
    """One row for each file: ``path``, ``licence``, ``similarity``, ``origin`` and ``licence_path``.

    ``origin`` is ``notice`` if the file says so itself, ``folder`` if the
    licence comes from the nearest folder above with a licence file, else NULL
    like the rest. A licence file's whole text counts before the notices in it,
    and whole notices before single sentences; of several, the closest. A
    licence file that is like no known text has the licence ``unknown``, and so
    have the files below it. Of several licence files in a folder, the first
    known one by path counts. A NULL or empty text has no notice. A NULL path is in the top folder. Repeated rows are kept,
    and different texts under one path, or under none, are different files.
    """
    known = files.sparkSession.createDataFrame(notices or known_texts(), "licence string, notice string")
    is_licence = F.coalesce(F.col(path).rlike(_LICENCE_FILE), F.lit(False))
    ranked = lambda texts, rank: F.transform(texts, lambda t: F.struct(F.lit(rank).alias("rank"), t.alias("sentence")))
    none = F.array().cast("array<string>")
    mentions = F.col(text).rlike(_LEGAL)
    file = F.sha2(F.concat_ws("\0", F.coalesce(F.col(path), F.lit("")), F.coalesce(F.col(text), F.lit(""))), 256).alias("file")
    parts = F.concat(
        ranked(F.when(is_licence & F.col(text).isNotNull(), F.array(text)).otherwise(none), 0),
        ranked(F.when(mentions, _notices(F.col(text))).otherwise(none), 1),
        ranked(F.when(mentions, F.filter(F.split(text, _SENTENCE), lambda s: s.rlike(_MENTION))).otherwise(none), 2))
    said = files.select(F.col(path).alias("path"), file, F.inline(F.array_distinct(parts)))
    said = materialize(said.withColumn("id", F.sha2("sentence", 256)), "licence-mentions")
    # Every term of a text carries the text's key, so the key is a number there, not a digest.
    texts = said.select("id", "sentence").dropDuplicates(["id"]).withColumn("number", F.monotonically_increasing_id())
    texts = materialize(texts, "licence-texts")
    matched = match_notices(texts, known, least, "number").join(texts.select("number", "id"), "number").drop("number")
    matched = materialize(matched, "matched-texts")
    # A sentence names a version of a GNU licence only if the number is in it.
    version = F.regexp_extract("licence", r"GPL-(\d)", 1)
    own = said.join(matched, "id").where((F.col("rank") < 2) | F.contains("sentence", version)).groupBy("file").agg(
        F.min("path").alias("path"), F.min(F.struct("rank", (-F.col("similarity")).alias("far"), "licence")).alias("own"))
    unknown = files.where(is_licence).select(file, F.col(path).alias("path")).distinct().join(own, "file", "left_anti").select(
        "file", "path", F.struct(F.lit(3).alias("rank"), F.lit(None).cast("double").alias("far"), F.lit("unknown").alias("licence")).alias("own"))
    own = materialize(own.unionByName(unknown), "own-licences")
    rows = files.select(F.col(path).alias("path"), file).join(own.select("file", "own"), "file", "left")
    rows = rows.withColumn("folder", F.coalesce(_folder(F.col("path")), F.lit("")))
    licensed = (own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
                .agg(F.min(F.struct((F.col("own.licence") == "unknown").alias("unknown"), "path", "own.licence", "own.far")).alias("given")))
    # Folders, not files, look for their licence: one row for each folder and each folder above it.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (rows.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(licensed, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "given")).alias("nearest")))
    found = rows.join(nearest, "folder", "left")
    given = F.col("nearest.given")
    return found.select(
        F.col("path").alias(path), F.coalesce("own.licence", given.licence).alias("licence"),
        (-F.coalesce("own.far", given.far)).alias("similarity"),
        F.when(F.col("own").isNotNull(), "notice").when(given.isNotNull(), "folder").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(given.path).alias("licence_path"))
