"""Repeated passages against a direct count of every stretch."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import suffix_dedup
from matchlake.llm.suffix_sort import Suffixes


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(r), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def texts(seed):
    """Made-up texts that share, repeat and alter passages, and odd ones."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [fresh(90) for _ in range(4)]
    out = [None, "", "a" * 300, "ab" * 100, fresh(49), "x" * 50, "x" * 50, "y" * 50]
    for _ in range(50):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(shared)[rng.randrange(40):][:rng.randrange(10, 90)] if rng.random() < 0.6 else fresh(rng.randrange(60))
            if rng.random() < 0.4 and part:
                at = rng.randrange(len(part))
                part = part[:at] + "#" + part[at + 1:]
            parts.append(part)
        out.append("".join(parts))
    return [*out, out[-1], fresh(30_000) + shared[0]]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_direct_count(spark, seed):
    rows = texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    cut = suffix_dedup.cut_spans(docs, suffix_dedup.repeated_spans(docs, length=50))
    got = {r.doc_id: (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept)) for r in cut.collect()}
    for i, want in enumerate(expected(rows, 50)):
        assert got[i] == want, (i, rows[i])


def test_a_passage_of_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    sort, most = suffix_dedup._edges, 20

    def watched(batches, length):
        seen = Counter()
        for batch in sort((seen.update(b.column("anchor").to_pylist()) or b for b in batches), length):
            yield batch
        assert max(seen.values(), default=0) <= most

    monkeypatch.setattr(suffix_dedup, "_SORTED_PIECES", most, raising=False)
    monkeypatch.setattr(suffix_dedup, "_edges", watched)
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, phrase, ends = fresh(80), fresh(40), [fresh(30) for _ in range(40)]
    # Made-up texts: surroundings differ, but some go on alike for a few bytes.
    rows = [fresh(60) + rng.choice(ends) + rng.choice([passage, phrase]) + rng.choice(ends) + fresh(60) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    cut = suffix_dedup.cut_spans(docs, suffix_dedup.repeated_spans(docs, length=50))
    got = {r.doc_id: (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept)) for r in cut.collect()}
    assert [got[i] for i in range(len(rows))] == expected(rows, 50)


def test_repeated_rows_null_keys_and_whole_characters(spark):
    passage = "é" * 3 + "".join(chr(97 + i * i % 26) for i in range(60))
    rows = [(1, passage), (1, passage), (None, "é" + passage[1:] + "zü"), (2, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = suffix_dedup.cut_spans(docs, suffix_dedup.repeated_spans(docs, length=50), whole_characters=True)
    assert sorted((r.doc_id or 0, bytes(r.cut.kept).decode()) for r in cut.collect()) == [(0, "zü"), (1, ""), (1, ""), (2, "only here")]
    assert suffix_dedup.repeated_spans(docs.limit(0)).count() == 0


def test_suffixes_sort_like_bytes():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 3, 400).astype(np.uint8)
    start = rng.integers(0, 380, 100)
    end, group = np.minimum(start + rng.integers(0, 60, 100), 400), rng.integers(0, 4, 100)
    order, shared = Suffixes(data, start, end, group).sort()
    keys = [(group[i], data[start[i]:end[i]].tobytes()) for i in order]
    assert keys == sorted(keys)
    for (g, a), (h, b), n in zip(keys, keys[1:], shared[1:]):
        assert n == (-1 if g != h else next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))
