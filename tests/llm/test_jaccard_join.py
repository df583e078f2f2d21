"""Similar groups against all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import jaccard_join
from matchlake.llm.components import connected_components
from matchlake.llm.large_regions import deal
from matchlake.llm.metric_join import Region
from matchlake.llm.parity_filter import may_have_partner, parities

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(sets, num=4, den=5):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and den * common >= num * (len(a) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def texts():
    """Made-up texts: copies, chains of near copies, passages in common, and odd ones."""
    rng = random.Random(11)
    fresh = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnopé") for _ in range(n)]
    base, passage, out = [fresh(rng.randrange(30, 90)) for _ in range(6)], fresh(25), []
    for _ in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["zz", "Ak", "yy"])
        out.append(" ".join(words + (passage if rng.random() < 0.3 else [])))
    chain = fresh(60)
    for i in range(0, 50, 2):
        out.append(" ".join(chain[i:] + [f"n{j}" for j in range(i)]))
    return [None, "", " \n", "a b", "A  b", "a b c", "a b c d e", *out, out[0].upper().replace("É", "é"), "w " * 30_000, "w " * 31_000]


@pytest.mark.parametrize("most", [1000, 12])
def test_equals_all_pairs(spark, most):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, component string")
    sets = [shingles(t) for t in rows]
    got = {r.doc_id: r for r in jaccard_join.similar_groups(docs, most=most).collect()}
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert [got[i].component for i in range(len(rows))] == all_pairs(sets)


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (0, "a b"), (None, None)], "doc_id long, text string")
    rows = jaccard_join.similar_groups(docs).collect()
    assert sorted((r.doc_id, r.component) for r in rows if r.doc_id is not None) == [(0, 0), (1, 0), (1, 0)]
    assert [r.component for r in rows if r.doc_id is None] == [None, None]
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_no_task_holds_a_large_region(spark):
    """Clusters of near copies in one region: all links are found, and every block is small."""
    rng = np.random.default_rng(4)
    sets = []
    for size in (200, 60, 40, 1):
        centre = rng.choice(5000, 60, replace=False).astype(np.uint64) << np.uint64(16)
        for _ in range(size):
            sets.append(np.unique(np.r_[centre[rng.random(60) > 0.08], rng.choice(5000, 3).astype(np.uint64) << np.uint64(16)]))
    rows = [(i, bytearray(jaccard_join._packed(s)), 0) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "doc long, shingles binary, pivot long")
    links, blocks = deal(members, 4, 5, 30, jaccard_join._unpacked)
    edges, held = [(r.a, r.b) for r in links.collect()], defaultdict(set)
    for r in blocks.collect():
        held[r.pivot].add(r.doc)
    assert max(map(len, held.values())) <= 90
    for block in held.values():
        docs = sorted(block)
        edges += [(docs[i], docs[r]) for i, r in enumerate(all_pairs([set(sets[d].tolist()) for d in docs]))]
    root = list(range(len(sets)))
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert root == all_pairs([set(s.tolist()) for s in sets])


@pytest.mark.parametrize("seed", range(6))
def test_regions_are_exact(seed):
    """Clusters at all distances, so that pivots split the region and borders matter."""
    rng = np.random.default_rng(seed)
    sets = []
    for _ in range(12):
        centre = rng.choice(2000, rng.integers(10, 60), replace=False)
        for _ in range(rng.integers(5, 40)):
            own = centre[rng.random(len(centre)) > rng.choice([0.02, 0.1, 0.2])]
            sets.append(np.unique(np.r_[own, rng.choice(2000, rng.integers(1, 6))]).astype(np.uint64))
    assert Region(sets, 4, 5).components().tolist() == all_pairs([set(s.tolist()) for s in sets])


@pytest.mark.parametrize("most", [2, 512])
def test_parities_lose_no_partner(most):
    """Sizes on both sides of a power of two, so that parities of both widths meet."""
    rng = np.random.default_rng(5)
    fresh = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    sets = [fresh(n) for n in rng.integers(1, 400, 60)]
    for own in [*sets[:30], fresh(130), fresh(70)]:
        sets.append(np.unique(np.r_[own[len(own) // 9:], fresh(len(own) // 12)]))
    near = may_have_partner(np.array([len(s) for s in sets]), [parities(s) for s in sets], 4, 5, most)
    plain = [set(s.tolist()) for s in sets]
    for i, a in enumerate(plain):
        if any(5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(plain) if i != j):
            assert near[i]
    assert most == 2 or not near.all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(60, 80)] + [(5, 5), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 60 for i in [*range(60, 80), 100]} | {200: 200, 201: 200}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_frequent_values_are_those_counted_often():
    values = np.random.default_rng(3).integers(0, 60, 200).astype(np.uint64)
    want = {v: n for v, n in Counter(values.tolist()).items() if n >= 4}
    found, counts = jaccard_join._often([values[:90], values[90:]], 4)
    assert dict(zip(found.tolist(), counts.tolist())) == want
    assert not len(jaccard_join._often([], 4)[0]) and not len(jaccard_join._often([values[:2]], 4)[0])


def test_memory_for_frequent_shingles_does_not_grow_with_the_batch():
    # Made-up texts of random words: nearly all shingles differ.
    words = np.random.default_rng(5).integers(0, 1 << 20, (3000, 1500))
    batch = pa.record_batch({"text": [" ".join(map("{:x}".format, row)) for row in words.tolist()]})
    peaks = []
    for some in (batch.slice(0, 1500), batch):
        tracemalloc.start()
        for _ in jaccard_join._report_frequent(iter([some]), "text", 5):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]
