"""Weights, noise and draws against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from conftest import data_dir
from matchlake.llm import importance_resampling, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(docs, target, buckets, longest, min_words, percent=10):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    of_doc = [(key, *features(text)) for key, text in docs]
    source = Counter(b for _, _, found in of_doc for b in found)
    wanted = Counter(b for _, text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets)
                                       / ((source[b] + 1) * (wanted.total() + buckets)))) for b in range(buckets)]
    rows = []
    for key, words, found in of_doc:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        rows.append((key, words, len(found), weight, score))
    long = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(long[:len(long) * percent // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_small_rows_equal_plain_python(spark, longest):
    texts = [None, "", " .,; ", "Cat dog", "cat dog cat dog cat", "Ünï Ÿ cat", "zebra " * 40, "cat dog zebra bird"]
    docs = [(i, texts[i % len(texts)]) for i in range(60)]
    target = [(0, "The cat and the dog"), (1, None), (2, "bird, bird")]
    frames = [spark.createDataFrame(rows, "doc_id long, text string").repartition(3) for rows in (docs, target)]
    got = importance_resampling.resample(*frames, buckets=50, longest=longest, min_words=2, percent=30)
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, target, 50, longest, 2, 30)


def test_long_texts_are_read_in_parts_without_losing_pairs():
    text = b"one Two three, four " * 50
    whole = importance_resampling.WORD.findall(text.lower())
    parts = list(importance_resampling.words_in_parts(text, 37))
    assert len(parts) > 5 and [w for part in parts for w in part] == whole


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance_resampling.resample(none, some).count() == 0
    row = importance_resampling.resample(some, none, min_words=1, percent=100).first()
    assert (row["doc_id"], row["n_words"], row["rank"]) == (1, 3, 1)


def test_repeated_and_missing_keys_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    got = importance_resampling.resample(docs, docs, min_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]


def test_features_of_three_words_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        importance_resampling.weigh(docs, docs, longest=3)


def test_job_equals_plain_python(spark):
    folder = data_dir("odd")
    rows = {name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    got = jobs.resampled_documents(spark, folder).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows["documents"], rows["benchmark"], 10_000, 1, 20)
