"""Align the tokens of two tokenizers over the same bytes.

Byte offsets where a token of either side ends cut a text into the smallest
groups that both sides spell alike. Two tokens that end together are linked.
The shorter one's bytes then end the longer one, so all pairs that can ever be
linked follow from the vocabularies. Their counts fit every task, whatever the
size of the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.text_arrays import Texts, add_text_column, lists, slices
from matchlake.llm.word_bpe import byte_letters

#: How byte-level vocabularies of this kind split a text before merging. Runs give nothing back, so they can be long.
BYTE_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Runs of white space. The last character of one belongs to what follows, so a text can be cut before it.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]++")
_LONG_RUN = 200_000

ALIGNED = T.StructType([
    T.StructField("n_left", T.LongType()), T.StructField("n_right", T.LongType()),
    T.StructField("n_groups", T.LongType()), T.StructField("groups", T.StringType()),
    T.StructField("links", T.ArrayType(T.IntegerType()))])


class ByteTokens:
    """A byte-level vocabulary, from its tokenizer's JSON file. Control strings are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        if told["pre_tokenizer"]["type"] != "ByteLevel" or told["normalizer"] or told["model"]["type"] != "BPE":
            raise ValueError(f"{path} is no byte-level vocabulary")
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ids = {bytes(map(byte.__getitem__, name)): i for name, i in told["model"]["vocab"].items()}
        self.spelling = [b""] * (1 + max(ids.values()))
        for spelled, i in ids.items():
            self.spelling[i] = spelled

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of each text with a space before it."""
        encoding, found = _byte_encoding(self), []
        for text in texts:
            text = " " + text
            # The library fails on a million spaces before a word.
            runs = _SPACES.finditer(text) if len(text) > _LONG_RUN else ()
            cuts = [0, *(x.end() - 1 for x in runs if _LONG_RUN < x.end() - x.start() and x.end() < len(text)), len(text)]
            parts = [encoding.encode_ordinary(text[a:b]) for a, b in zip(cuts, cuts[1:])]
            found.append(parts[0] if len(parts) == 1 else [i for part in parts for i in part])
        return found


class PieceTokens:
    """A vocabulary of pieces with bytes for rare characters, from its model file. It adds a space to each text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        pieces = _piece_model(self)
        self.spelling = [
            bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(pieces.id_to_piece, range(len(pieces))))]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return _piece_model(self).encode(list(texts), num_threads=1)


@lru_cache(4)
def _byte_encoding(tokens: ByteTokens) -> tiktoken.Encoding:
    # Ids follow the order of the merges, so they serve as ranks.
    ranks = {spelled: i for i, spelled in enumerate(tokens.spelling) if spelled}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(4)
def _piece_model(tokens: PieceTokens) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=tokens.model)


class TokenPair:
    """Two vocabularies and every pair of their tokens that can end together, numbered."""

    def __init__(self, left, right):
        self.left, self.right = left, right
        self.pairs = _possible_pairs(left.spelling, right.spelling)
        self.sizes = [np.array([len(s) for s in side.spelling], np.int64) for side in (left, right)]

    def number(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.pairs, left.astype(np.int64) * len(self.right.spelling) + right)

    def right_ids(self) -> np.ndarray:
        """The right token of each pair."""
        return self.pairs % len(self.right.spelling)

    @cached_property
    def words(self) -> list[np.ndarray]:
        """Ids as text, each with the mark behind it: inside a group and at the end of one, left and right."""
        return [np.array([f"{i}{mark}" for i in range(len(side.spelling))], object)
                for side, marks in ((self.left, ",|"), (self.right, ",;")) for mark in marks]


def _possible_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Pairs where one token's bytes end the other's: at most one for each byte of each token, and twins."""
    def by_spelling(side: list[bytes]) -> dict[bytes, list[int]]:
        found = {}
        for i, spelled in enumerate(side):
            if spelled:
                found.setdefault(spelled, []).append(i)
        return found

    lefts, rights = by_spelling(left), by_spelling(right)
    keys = {a * len(right) + b for spelled, ids in lefts.items() for cut in range(len(spelled))
            for b in rights.get(spelled[cut:], ()) for a in ids}
    keys |= {a * len(right) + b for spelled, ids in rights.items() for cut in range(1, len(spelled))
             for a in lefts.get(spelled[cut:], ()) for b in ids}
    return np.sort(np.fromiter(keys, np.int64, len(keys)))


def merge_ends(left: np.ndarray, right: np.ndarray, starts: np.ndarray, lane: int = 512) -> np.ndarray:
    """For each left token, the right token that ends with it, or -1.

    ``left`` and ``right`` are end offsets, rising through all texts; text i has
    the left tokens from ``starts[i]`` to ``starts[i + 1]``, and both sides end
    with it. Every text walks its two pointers at the same time: a step moves
    the pointer whose token ends first, or both, and finished texts drop out. A
    long text walks in several lanes of ``lane`` left tokens, so that it does not
    keep the others waiting.
    """
    partner = np.full(len(left), -1, np.int64)
    counts = -(-np.diff(starts) // lane)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    a = starts[text] + within * lane
    stop = np.minimum(a + lane, starts[text + 1])
    b = np.searchsorted(right, np.r_[0, left][a], "right")
    while len(a):
        end_a, end_b = left[a], right[b]
        both = end_a == end_b
        partner[a[both]] = b[both]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return partner


def _align(texts: Texts, known: TokenPair) -> pa.Array:
    data = texts.data.tobytes()
    raw = [data[start:end] for start, end in zip(texts.offsets, texts.offsets[1:])]
    ids = []
    for side in (known.left, known.right):
        spelling = side.spelling
        ids.append([i if text and b"".join(map(spelling.__getitem__, i)) == b" " + text else None
                    for i, text in zip(side.encode([t.decode() for t in raw]), raw)])
    kept = np.array([a is not None and b is not None for a, b in zip(*ids)], bool)
    n_left, n_right = (np.array([len(i) if ok else 0 for i, ok in zip(side, kept)], np.int64) for side in ids)
    left, right = (np.array([i for tokens, ok in zip(side, kept) if ok for i in tokens], np.int64) for side in ids)
    starts = np.r_[0, np.cumsum(n_left)]
    partner = merge_ends(np.cumsum(known.sizes[0][left]), np.cumsum(known.sizes[1][right]), starts)
    cut = np.flatnonzero(partner >= 0)
    before = np.searchsorted(cut, starts)
    return pa.StructArray.from_arrays(
        [pa.array(n_left), pa.array(n_right), pa.array(np.diff(before)),
         pa.array(_spell_groups(left, right, cut, partner[cut], starts + np.r_[0, np.cumsum(n_right)], known)),
         lists(known.number(left[cut], right[partner[cut]]).astype(np.int32), np.diff(before), pa.int32())],
        names=ALIGNED.names)


def _spell_groups(left: np.ndarray, right: np.ndarray, last_left: np.ndarray, last_right: np.ndarray,
                  starts: np.ndarray, known: TokenPair) -> list[str]:
    """Groups as text, ``1,2|3;4|5,6``: left ids, right ids. ``starts`` counts the tokens of both sides."""
    inner_left, end_left, inner_right, end_right = known.words
    out = np.empty(len(left) + len(right), object)
    group = np.searchsorted(last_left, np.arange(len(left)))
    at = np.arange(len(left)) + np.r_[0, last_right + 1][group]
    out[at] = inner_left[left]
    out[at[last_left]] = end_left[left[last_left]]
    group = np.searchsorted(last_right, np.arange(len(right)))
    at = np.arange(len(right)) + (last_left + 1)[group]
    out[at] = inner_right[right]
    out[at[last_right]] = end_right[right[last_right]]
    words = out.tolist()
    return ["".join(words[a:b])[:-1] for a, b in zip(starts, starts[1:])]


def align(docs: DataFrame, pair, text: str = "text", into: str = "aligned", keep: list[str] | None = None) -> DataFrame:
    """Add ``into``: how many tokens and groups each whole text has, the groups, and its links.

    ``pair`` is a broadcast :class:`TokenPair`. ``groups`` lists left and right ids, ``1,2|3;4|5,6``;
    ``links`` holds the numbers of the linked pairs, in text order. NULL and
    empty texts have no tokens, and neither have those that one side cannot
    spell out again. Repeated rows are aligned each.
    """
    return add_text_column(docs, text, into, ALIGNED, lambda texts: _align(texts, pair.value), keep=keep)


def link_counts(aligned: DataFrame, pair, links: str = "links") -> np.ndarray:
    """How often each pair of tokens is linked in all documents.

    Tasks add up their own links, so the shuffle and the result hold at most
    one row per task and possible pair.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(pair.value.pairs), np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["pair", "n"])

    rows = aligned.select(links).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(pair.value.pairs), np.int64)
    found = rows.toPandas()
    counts[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def rate_links(aligned: DataFrame, pair, links: str = "links") -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``, from counts over all of ``aligned``.

    A link's count is how often its two tokens are linked in all documents. It
    is a best one if no other left token is linked with its right token more often.
    ``aligned`` is read twice, so it should be a written table.
    """
    counts = link_counts(aligned, pair, links)
    right = pair.value.right_ids()
    highest = np.zeros(len(pair.value.right.spelling), np.int64)
    np.maximum.at(highest, right, counts)
    known = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[right]))
    kept = [c for c in aligned.columns if c != links]
    new = ["n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in batches:
            for part in slices(batch, links):
                found = part.column(links)
                number, ends = found.flatten().to_numpy(), found.offsets.to_numpy() - found.offsets[0].as_py()
                sums = [np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (best[number], counts[number])]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *map(pa.array, [np.diff(ends).astype(np.int64), *sums])], [*kept, *new])

    schema = T.StructType([aligned.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in new])
    return aligned.mapInArrow(run, schema)
