"""Groups, links and counts against a plain walk over both libraries' tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from conftest import data_dir
from matchlake.llm import jobs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair():
    return token_alignment.TokenPair(token_alignment.ByteTokens(BYTES), token_alignment.PieceTokens(PIECES))


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(BYTES)
    found.encode_special_tokens = True
    return found


def _expected(texts: dict, pair, library) -> dict:
    pieces, links, out = SentencePieceProcessor(model_file=PIECES), {}, {}
    for key, text in texts.items():
        text = text or ""
        left, right = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        spelled = [[side.spelling[i] for i in ids] for side, ids in ((pair.left, left), (pair.right, right))]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            links[key], out[key] = [], (0, 0, 0, "")
            continue
        ends = {int(end): i for i, end in enumerate(np.cumsum([len(s) for s in spelled[0]]))}
        groups, a, b, links[key] = [], 0, 0, []
        for j, end in enumerate(np.cumsum([len(s) for s in spelled[1]])):
            if end in ends:
                i = ends[end]
                links[key].append((left[i], right[j]))
                groups.append(",".join(map(str, left[a:i + 1])) + "|" + ",".join(map(str, right[b:j + 1])))
                a, b = i + 1, j + 1
        out[key] = len(left), len(right), len(groups), ";".join(groups)
    counts = Counter(link for found in links.values() for link in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return {key: (*row, len(links[key]), sum(counts[x] == highest[x[1]] for x in links[key]),
                  sum(counts[x] for x in links[key])) for key, row in out.items()}


def test_odd_texts_equal_a_plain_walk(spark, pair, library):
    # Made-up texts with control strings, rare characters and long runs.
    texts = [None, "", " ", "Hello <|endoftext|> <s> <0x41>", "▁ is no space", "naïve 日本 🙂", "x" * 3000,
             "same words", "same words", "a\r\n\n  b\x00", "word " * 2000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, aligned int")
    known = spark.sparkContext.broadcast(pair)
    aligned = token_alignment.align(docs, known, keep=["doc_id"]).select("doc_id", "aligned.*")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.rate_links(aligned, known).collect()}
    assert got == _expected(dict(enumerate(texts)), pair, library)


def test_empty_table(spark, pair):
    known = spark.sparkContext.broadcast(pair)
    aligned = token_alignment.align(spark.createDataFrame([], "text string"), known).select("aligned.*")
    assert token_alignment.rate_links(aligned, known).count() == 0


@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30)), st.integers(31, 40)), max_size=6),
       st.integers(1, 5))
@settings(deadline=None)
def test_pointers_meet_at_common_ends_for_any_lane(texts, lane):
    left, right, starts, offset = [], [], [0], 0
    for a, b, size in texts:
        left += sorted(offset + x for x in a | {size})
        right += sorted(offset + x for x in b | {size})
        starts.append(len(left))
        offset += size
    got = token_alignment.merge_ends(np.array(left, np.int64), np.array(right, np.int64), np.array(starts), lane)
    assert got.tolist() == [right.index(x) if x in right else -1 for x in left]


@pytest.mark.parametrize("text", [" " * 1_100_000 + "b", "\n" * 210_000 + "b c", "a" * 300_000, " " * 210_000])
def test_very_long_runs_encode_like_the_library(pair, library, text):
    assert pair.left.encode([text])[0] == library.encode(" " + text, add_special_tokens=False).ids


def test_job_equals_a_plain_walk(spark, pair, library):
    folder = data_dir("odd")
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for row in jobs.aligned_documents(spark, folder).collect():
        texts[row["doc_id"]] = texts[row["doc_id"]], tuple(row)[1:]
    expected = _expected({key: text for key, (text, _) in texts.items()}, pair, library)
    for key, (_, got) in texts.items():
        *counts, groups, links, best, total = expected[key]
        assert got == (*counts, links, best, total, sha256(groups.encode()).hexdigest() if groups else "")
