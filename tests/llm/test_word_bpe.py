"""Token ids and decoded texts against the tokenizers library, and the automaton against a dictionary."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conftest import data_dir
from matchlake.llm import jobs, word_bpe
from matchlake.llm.word_automaton import WordAutomaton, compile_words, map_blob, to_blob

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(PATH)
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def vocabulary():
    return word_bpe.WordVocabulary.read(PATH)


@given(st.sets(st.text("abcé", max_size=6), max_size=40), st.lists(st.text("abcé", max_size=7), max_size=20))
@settings(deadline=None)
def test_automaton_finds_exactly_its_words(words, others):
    words = sorted(w.encode() for w in words if w)
    automaton = WordAutomaton(compile_words(words, [[i, i + 1] for i in range(len(words))]))
    asked = words + [w.encode() for w in others]
    ends = np.cumsum([len(w) for w in asked]).astype(np.int64)
    got = automaton.places(np.frombuffer(b"".join(asked), np.uint8), np.r_[0, ends[:-1]].astype(np.int64)[:len(ends)], ends)
    assert got.tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_common_ends_share_states():
    def states(words):
        return len(compile_words(sorted(words), [[0]] * len(words))[2])
    assert states([a + b"ing" for a in (b"a", b"b", b"c", b"d")]) == states([b"aing"])


def test_file_gives_the_arrays_back(tmp_path):
    arrays = compile_words([b"a", b"ab"], [[1], [2, 3]])
    path = tmp_path / "words"
    path.write_bytes(to_blob(arrays))
    assert [x.tolist() for x in map_blob(str(path))] == [x.tolist() for x in arrays]


@given(st.text(st.characters(exclude_categories=("Cs", "Cn")), max_size=60) | st.text("aeinrst'LM 19!\n<|>Σσ", max_size=60))
@settings(deadline=None, max_examples=300)
def test_merging_equals_the_library(vocabulary, library, text):
    ids = [i for word in vocabulary.words(text) for i in vocabulary.merge(word)]
    assert ids == library.encode(text, add_special_tokens=False).ids


def _assert_like_library(docs, vocabulary, library):
    got = word_bpe.decode(word_bpe.encode(docs, vocabulary), vocabulary).collect()
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    return got


def test_odd_texts_equal_the_library(spark, vocabulary, library):
    # Made-up texts with control strings, rare characters and long runs.
    texts = [None, "", " \n ", "Hi <|endoftext|>There<|startoftext|>", "ΑΣ Σας İ ẞ ﬁ", "x" * 5000, "?!" * 900,
             "a\x1cb\x00\x85c​d", "same", "same", "word " * 3000]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    assert len(_assert_like_library(docs, vocabulary, library)) == len(texts)


def test_empty_table(spark, vocabulary, library):
    assert _assert_like_library(spark.createDataFrame([], "text string"), vocabulary, library) == []


def test_parts_of_a_long_text_keep_its_words():
    text = "one two\nthree " * 30
    parts = list(word_bpe._parts(text, 25))
    assert len(parts) > 5 and "".join(parts) == text and all(p.split()[0] in ("one", "two", "three") for p in parts if p.strip())


def test_each_distinct_piece_is_split_and_merged_once(spark, vocabulary, library, monkeypatch):
    seen = []
    split = word_bpe.WordVocabulary.words_of_pieces
    monkeypatch.setattr(word_bpe.WordVocabulary, "words_of_pieces", lambda self, pieces: seen.extend(pieces.to_pylist()) or split(self, pieces))
    found = word_bpe._count_words(pa.array(["It's big, BIG  big,\tcafé", None, "big, café"]), vocabulary)
    assert sorted(seen) == ["BIG", "It's", "big,", "café"]
    assert found == {b"big": 4, b",": 3, "café".encode(): 2, b"it": 1, b"'s": 1}


@given(st.lists(st.text("abcdeé'1!", min_size=1, max_size=40), min_size=1, max_size=30))
@settings(deadline=None)
def test_words_merged_together_have_the_ids_of_each_alone(vocabulary, texts):
    words = [word for text in [*texts, "<|endoftext|>"] for word in vocabulary.words(text)]
    ids, start, size = vocabulary.merge_all(pa.array(words, pa.large_string()))
    assert [ids[a:a + n].tolist() for a, n in zip(start, size)] == [vocabulary.merge(word) for word in words]


def test_job_digests_equal_the_library(spark, library):
    folder = data_dir("odd")
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for row in jobs.encoded_documents(spark, folder).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                  sha256(decoded.encode()).hexdigest())
