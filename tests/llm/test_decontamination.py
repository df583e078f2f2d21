"""Decontamination against a direct search of every phrase in every document."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from matchlake.llm import decontamination
from matchlake.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(name))
    return len(own), len(hit), found


def rows():
    """Made-up texts over few words, so that passages meet, overlap and repeat."""
    rng = random.Random(3)
    pick = lambda n: " ".join(rng.choice(["a", "B", "çé", "d4", "e"]) for _ in range(n))
    items = [(1, pick(7)), (2, pick(3)), (3, None), (4, ""), (5, "a\nB, çé!"), (5, "?!"), (5, "B çé")]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[0][1].upper().replace("ÇÉ", "çé") + "\tend"), (4, "x " * 5000 + items[0][1])]
    docs += [(i, pick(rng.randrange(60))) for i in range(5, 40)]
    return docs + docs[-2:], items


@pytest.mark.parametrize("block_words", [2_000_000, 4])
def test_equals_direct_search(spark, monkeypatch, block_words):
    docs, items = rows()
    blocks = decontamination.phrase_blocks
    monkeypatch.setattr(decontamination, "phrase_blocks", lambda *a: blocks(*a, block_words=block_words))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, found string")
    found = decontamination.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = found.select("doc_id", "text", "found.n_words", decontamination.hit_words().alias("hit"), "found.items")
    assert got.count() == len(docs)
    for row in got.collect():
        assert (row.n_words, row.hit, set(row["items"])) == expected(row.text, items, 4)
        assert len(row["items"]) == len(set(row["items"]))


def test_cut_removes_whole_passages_and_nothing_else(spark):
    docs = spark.createDataFrame([(1, "Ä one two three, four ö one two three."), (2, "one two"), (3, None)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, "one TWO three")], "item_id long, text string"))
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(found).collect()}
    assert cut == {1: "Ä , four ö .", 2: "one two", 3: None}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decontamination.find_passages(docs, spark.createDataFrame([(1, "one")], "item_id long, text string")).count() == 0


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).first().found
    assert (found.n_words, found.hits, found["items"]) == (2, [], [])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 500)
    phrases = rng.integers(1, 4, (60, 4))
    lengths = rng.integers(1, 5, 60)
    phrase, position = FMIndex(text, 4).find(phrases, lengths)
    direct = {(i, j) for i, (p, n) in enumerate(zip(phrases, lengths, strict=True))
              for j in range(500 - n + 1) if (text[j:j + n] == p[4 - n:]).all()}
    assert set(zip(phrase.tolist(), position.tolist(), strict=True)) == direct and len(phrase) == len(direct)
