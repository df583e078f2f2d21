"""Benchmark decontamination: find and cut passages of test items in training documents.

Each slice of the documents is a training shard with its own FM-index, in which
all test phrases are searched at once. Only words that can take part in a match
are indexed: runs of words known from the test items, as long as the shortest
phrase. The job has no shuffle unless the test set needs several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.fm_index import FMIndex
from matchlake.llm.text_arrays import Texts, add_text_column, word_hashes, word_spans

#: Letters and digits after A-Z are lower-cased, and every byte of a character beyond ASCII.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 0x80 for b in range(128)] + [True] * 128)

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()),
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


@dataclass
class Phrases:
    """Windows of test items as rows of word numbers, aligned right, with the items that hold each."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    items: list[str]


def phrase_blocks(benchmark: DataFrame, item_id: str, text: str, window: int,
                  block_words: int = 2_000_000) -> Iterator[Phrases]:
    """Read the test items in blocks of at most ``block_words`` words (or one longer item).

    The driver and the tasks hold one block at a time, however large the test set is.
    """
    items, words, size = [], [], 0
    for name, content in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        texts = Texts(pa.array([content], pa.string()))
        starts, ends, _ = word_spans(texts, WORD_BYTES)
        if not len(starts):
            continue
        if items and size + len(starts) > block_words:
            yield _phrases(items, words, window)
            items, words, size = [], [], 0
        items.append(name or "")
        words.append(word_hashes(texts, starts, ends))
        size += len(starts)
    if items:
        yield _phrases(items, words, window)


def _phrases(items: list[str], words: list[np.ndarray], window: int) -> Phrases:
    vocabulary = np.unique(np.concatenate(words))
    rows, owner = [], []
    for i, hashes in enumerate(words):
        numbers = np.searchsorted(vocabulary, hashes) + 1
        windows = np.lib.stride_tricks.sliding_window_view(numbers, min(window, len(numbers)))
        rows.append(np.pad(windows, ((0, 0), (window - windows.shape[1], 0))))
        owner.append(np.full(len(windows), i))
    rows = np.concatenate(rows).astype(np.int32)
    names, number = np.unique(np.array(items, object), return_inverse=True)
    return Phrases(vocabulary, rows, (rows > 0).sum(1), number[np.concatenate(owner)], names.tolist())


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, into: str = "found",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Add to each document the passages that test items share with it.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item; ASCII case and all ASCII characters but letters and digits are
    ignored. ``into`` holds ``n_words``, ``hits`` (merged spans of words, and of
    UTF-8 bytes) and ``items`` (distinct ids, unsorted). A NULL or empty text
    has no words, a NULL or empty item no passages; with no items nothing is
    found. Equal items are all reported; items that share an id are reported once.
    """
    found = None
    for block in phrase_blocks(benchmark, item_id, item_text, window):
        phrases = docs.sparkSession.sparkContext.broadcast(block)
        if found is None:
            found = add_text_column(docs, text, into, FOUND, lambda x, p=phrases: _search(x, p.value),
                                    keep=None if keep is None else [*keep, text])
        else:
            more = add_text_column(found, text, "_more", FOUND, lambda x, p=phrases: _search(x, p.value))
            found = more.withColumn(into, F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                _merged(F.concat(f"{into}.hits", "_more.hits")).alias("hits"),
                F.array_union(f"{into}.items", "_more.items").alias("items"))).drop("_more")
    if found is None:
        found = add_text_column(docs, text, into, FOUND, lambda x: _search(x, None),
                                keep=None if keep is None else [*keep, text])
    return found if keep is None else found.select(*keep, into)


def _merged(hits):
    """Join spans that touch or overlap."""
    last = lambda done: F.element_at(done, -1)
    join = lambda done, x: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end_word >= x.first_word),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done).first_word.alias("first_word"), F.greatest(last(done).end_word, x.end_word).alias("end_word"),
            last(done).start.alias("start"), F.greatest(last(done).end, x.end).alias("end"))))
    ).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(hits), F.slice(hits, 1, 0), join)


def _search(texts: Texts, phrases: Phrases | None) -> pa.Array:
    starts, ends, first = word_spans(texts, WORD_BYTES)
    found = np.zeros((0, 2), np.int64)
    covered = np.zeros(len(starts) + 1, np.int64)
    if phrases is not None and len(starts):
        phrase, position = _occurrences(word_hashes(texts, starts, ends), first, phrases)
        np.add.at(covered, position, 1)
        np.add.at(covered, position + phrases.lengths[phrase], -1)
        doc = np.searchsorted(first, position, "right") - 1
        found = np.unique(np.column_stack([doc, phrases.owner[phrase]]), axis=0)
    hit = np.cumsum(covered[:-1]) > 0
    before, after = np.r_[False, hit[:-1]], np.r_[hit[1:], False]
    cut = np.zeros(len(starts) + 1, bool)
    cut[first] = True
    opens, closes = np.flatnonzero(hit & (~before | cut[:-1])), np.flatnonzero(hit & (~after | cut[1:]))
    doc = np.searchsorted(first, opens, "right") - 1
    numbers = lambda x: pa.array(x.astype(np.int32))
    spans = pa.StructArray.from_arrays(
        [numbers(opens - first[doc]), numbers(closes + 1 - first[doc]),
         numbers(starts[opens] - texts.offsets[doc]), numbers(ends[closes] - texts.offsets[doc])],
        fields=[pa.field(f.name, pa.int32()) for f in FOUND["hits"].dataType.elementType])
    of = lambda docs: pa.array(np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32))
    names = pa.array([phrases.items[i] for i in found[:, 1]] if phrases else [], pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.ListArray.from_arrays(of(doc), spans),
         pa.ListArray.from_arrays(of(found[:, 0]), names)], names=FOUND.names)


def _occurrences(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All (phrase, word position) at which a phrase occurs within one text."""
    shortest, n = int(phrases.lengths.min()), len(words)
    low_bits = np.zeros(1 << 16, bool)
    low_bits[phrases.vocabulary & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(low_bits[words & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(phrases.vocabulary, words[maybe]), len(phrases.vocabulary) - 1)
    symbols = np.zeros(n, np.int64)
    symbols[maybe] = np.where(phrases.vocabulary[at] == words[maybe], at + 1, 0)
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    edge[1:] |= symbols == 0
    edge[:-1] |= symbols == 0
    cuts = np.flatnonzero(edge)
    keep = (np.diff(cuts) >= shortest) & (symbols[cuts[:-1]] > 0)
    runs, sizes = cuts[:-1][keep], np.diff(cuts)[keep]
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Runs stand one after another, each with a 0 behind it.
    places = np.cumsum(sizes + 1) - sizes - 1
    indexed = np.zeros(int((sizes + 1).sum()), np.int64)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    indexed[np.repeat(places, sizes) + within] = symbols[np.repeat(runs, sizes) + within]
    index = FMIndex(indexed, len(phrases.vocabulary) + 1)
    phrase, position = index.find(phrases.rows, phrases.lengths)
    run = np.searchsorted(places, position, "right") - 1
    return phrase, runs[run] + position - places[run]


def cut_passages(found: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """``found`` with each text less its shared passages; other text stays as it is."""
    raw = F.encode(text, "UTF-8")
    after = F.element_at(f"{into}.hits", -1).end
    pieces = F.transform(f"{into}.hits", lambda x, i: F.substring(
        raw, F.when(i == 0, 0).otherwise(F.get(f"{into}.hits", i - 1).end) + 1,
        x.start - F.when(i == 0, 0).otherwise(F.get(f"{into}.hits", i - 1).end)))
    rest = F.substring(raw, after + 1, F.octet_length(raw))
    joined = F.concat(F.aggregate(pieces, F.lit(b""), lambda done, x: F.concat(done, x)), rest)
    return found.withColumn(text, F.when(F.size(f"{into}.hits") > 0, F.decode(joined, "UTF-8")).otherwise(F.col(text)))


def hit_words(into: str = "found") -> Column:
    """Words of the document that lie in a shared passage."""
    return F.aggregate(f"{into}.hits", F.lit(0).cast("long"), lambda n, x: n + x.end_word - x.first_word)


def is_contaminated(into: str = "found", one_in: int = 20) -> Column:
    """Whether shared passages hold at least one word in ``one_in``."""
    return (hit_words(into) > 0) & (one_in * hit_words(into) >= F.col(f"{into}.n_words"))
