"""Shares and moves of rendezvous shards; packing against every choice of buckets."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import numbering, packing, sharding


def test_a_new_shard_only_takes(spark):
    rows = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"),
        sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new"))
    assert rows.filter("old != new and new != 3").count() == 0
    shares = {r.old: r["count"] / 20_000 for r in rows.groupBy("old").count().collect()}
    assert abs(shares[0] - 0.25) < 0.02 and abs(shares[2] - 0.5) < 0.02


def test_slots_have_no_gaps_even_for_equal_rows(spark):
    rows = [(1, "a")] * 500 + [(None, "b")] * 3 + [(i, "a") for i in range(50)]
    df = spark.createDataFrame(rows, "k long, g string").repartition(7)
    got = {}
    for r in numbering.number_within(df, "g", ["k"], "slot").collect():
        got.setdefault(r.g, []).append(r.slot)
    assert {g: sorted(s) for g, s in got.items()} == {"a": list(range(550)), "b": [0, 1, 2]}


def test_boundaries_pad_the_least():
    rng = np.random.default_rng(2)
    for n, k in ((1, 3), (7, 2), (9, 3)):
        lengths, counts = np.sort(rng.choice(60, n, replace=False)) + 1, rng.integers(1, 9, n)
        padding = lambda ends: sum((min(e for e in ends if e >= x) - x) * c for x, c in zip(lengths, counts, strict=True))
        best = min(padding([*some, lengths[-1]]) for i in range(k) for some in combinations(lengths[:-1], i))
        ends = packing.best_boundaries(lengths, counts, k)
        assert len(ends) <= k and padding(ends) == best


def test_one_very_long_document_pads_no_other(spark):
    lengths = np.arange(1, 400)
    docs = spark.createDataFrame([(int(n), int(n)) for n in [*lengths, 4_000_000]], "doc_id long, n long")
    rows = packing.pack(docs, text="n", buckets=9, length=F.col("n")).collect()
    ends = np.array(packing.best_boundaries(lengths, np.ones_like(lengths), 8))
    assert sum(r.padded_to for r in rows) == ends[np.searchsorted(ends, lengths)].sum() + 4_000_000


def test_long_lengths_share_narrow_cells(spark):
    given = [0, 1, 4095, 4096, 4097, 4112, 4113, 8192, 8193, 8224, 8225, 2**40, 2**40 + 1]
    lengths, counts = packing.length_histogram(spark.createDataFrame([(n,) for n in given], "n long"), "n")
    assert lengths.tolist() == [1, 4095, 4096, 4112, 4113, 8192, 8224, 8225, 2**40, 2**40 + 1]
    assert counts.tolist() == [2, 1, 1, 2, 1, 1, 2, 1, 1, 1]


def test_every_document_is_packed_within_the_budget(spark):
    texts = ["a " * n for n in range(0, 90, 3)] + [None, "", " \n", "x " * 5000, "a b", "a b"]
    docs = spark.createDataFrame([(i % 30, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, batch string")
    rows = packing.pack(docs, buckets=4, budget=200).collect()
    assert len(rows) == len(texts) and sum(r.n_tokens for r in rows) == sum(len((t or "").split()) for t in texts)
    batches = {}
    for r in rows:
        assert r.padded_to >= r.n_tokens
        batches.setdefault((r.batch, r.padded_to), []).append(r.place)
    assert all(sorted(p) == list(range(len(p))) and (len(p) == 1 or len(p) * end <= 200) for (_, end), p in batches.items())
    assert len({b for b, _ in batches}) == len(batches)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
