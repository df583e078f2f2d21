"""Encode texts with a byte-pair vocabulary of words, and decode them again.

Texts are cut at white space, and each distinct piece is split into words once
for a few megabytes of text. Frequent words are compiled with their ids into an
automaton, which tasks memory-map; only other words are merged pair by pair.
Both give the same ids.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlake.llm.frequent_terms import frequent_terms
from matchlake.llm.text_arrays import SLICE_BYTES, SPACE_BYTES, Texts, add_text_column, lists, slices, word_spans
from matchlake.llm.word_automaton import WordAutomaton, compile_words, map_blob, to_blob
from matchlake.session import scratch_path

WORD_END = "</w>"
_ID = (1 << 32) - 1
_NO_MERGE = 1 << 62
#: What the supported vocabularies do to a text before merging: these steps, and words by this pattern.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0D a-z0-9]+|\n")
_IN_PIECE = ~np.isin(np.arange(256), SPACE_BYTES)
_PIECES_AT_ONCE = 1 << 17


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@dataclass
class WordVocabulary:
    """A vocabulary file: tokens, merges in order, and the control strings that are tokens of their own."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], int]  # place among the merges, then the new id in the low 32 bits
    controls: dict[str, int]
    names: list[str] = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "WordVocabulary":
        """Read a tokenizer's JSON file; one that treats texts in another way is refused."""
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, steps = told["model"], told["normalizer"]["normalizers"]
        split = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if [s["type"] for s in steps] != NORMALIZERS or split != WORD_PATTERN or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} prepares or ends words in a way that is not supported")
        ids = model["vocab"]
        merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(model["merges"])}
        controls = {t["content"]: t["id"] for t in told["added_tokens"]}
        names = [""] * (1 + max(*ids.values(), *controls.values()))
        for name, i in [*ids.items(), *controls.items()]:
            names[i] = name
        return cls(ids, merges, controls, names)

    def words(self, text: str) -> list[str]:
        """The words of a text, in lower case. A control string comes with a space before it, as no word has."""
        return [word for word in self._words_and_breaks(text) if word != "\n"]

    def words_of_pieces(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all ``pieces``, which have no white space, and how many each has."""
        text = "\n".join([*pieces.to_pylist(), ""])
        found = pa.concat_arrays([pa.array(self._words_and_breaks(part), pa.large_string()) for part in _parts(text)])
        is_break = pc.equal(found, "\n").to_numpy(zero_copy_only=False)
        return found.filter(pa.array(~is_break)), np.diff(np.flatnonzero(is_break), prepend=-1) - 1

    def _words_and_breaks(self, text: str) -> list[str]:
        found = []
        for i, part in enumerate(self._controls.split(text)):
            if i % 2:
                found.append(" " + part)
            elif part.isascii():
                found.extend(_ASCII_WORDS.findall(part.lower()))
            else:
                # Every sigma becomes the same letter, also at a word's end, where Python writes another.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(_words().findall(part))
        return found

    @cached_property
    def _controls(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.controls, key=len, reverse=True))) + ")")

    def merge(self, word: str) -> list[int]:
        """The ids of one word: the pair that comes first in the merges joins first, from the left among equals."""
        if word[:1] == " ":
            return [self.controls[word[1:]]]
        inner, last = self._byte_ids
        spelled = word.encode()
        ids = [inner[b] for b in spelled]
        ids[-1] = last[spelled[-1]]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        # An entry names the pair that it was made for; one that has changed since is passed over.
        waiting = [(self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            merge, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merge & _ID, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (pair := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(waiting, (self.merges[pair], left, *pair))
        return [i for i in ids if i >= 0]

    def merge_all(self, words: pa.Array, longest: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of many words: all ids, and where those of each word start and how many they are.

        Words of up to ``longest`` bytes are rows of arrays and merge together, those of like length in one array.
        """
        texts = Texts(words)
        size, begin = np.diff(texts.offsets), texts.offsets[:-1]
        alone = (size > longest) | (texts.data[begin] == 32)
        ids, order = [np.zeros(0, np.int32)], [np.flatnonzero(alone)]
        n_ids = np.zeros(len(words), np.int64)
        for i in order[0].tolist():
            ids.append(np.array(self.merge(words[i].as_py()), np.int32))
            n_ids[i] = len(ids[-1])
        short = np.flatnonzero(~alone)
        short = short[np.argsort(size[short], kind="stable")]
        for some in (short[i:i + 4096] for i in range(0, len(short), 4096)):
            column = np.arange(max(2, size[some[-1]]))
            codes = texts.data[np.minimum(begin[some, None] + column, len(texts.data) - 1)]
            merged, n_ids[some] = self._merge_rows(codes, size[some])
            ids.append(merged[column < n_ids[some, None]].astype(np.int32))
            order.append(some)
        start, order = np.zeros(len(words), np.int64), np.concatenate(order)
        start[order] = np.cumsum(n_ids[order]) - n_ids[order]
        return np.concatenate(ids), start, n_ids

    def _merge_rows(self, codes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ids and how many count, for rows of bytes. A round joins the first pair of every row that has one."""
        inner, last = map(np.array, self._byte_ids)
        row, column, width = np.arange(len(size)), np.arange(codes.shape[1]), codes.shape[1]
        ids = np.where(column < size[:, None], inner[codes], -1)
        ids[row, size - 1] = last[codes[row, size - 1]]
        found = self._find(ids[:, :-1], ids[:, 1:])
        done, n_done = np.empty_like(ids), np.empty_like(size)
        while len(row):
            i = found.argmin(1)
            best = found[np.arange(len(row)), i]
            over = best == _NO_MERGE
            if over.any():
                done[row[over]], n_done[row[over]] = ids[over], size[over]
                row, size, ids, found, i, best = (x[~over] for x in (row, size, ids, found, i, best))
            at = np.arange(len(row))
            moved = np.minimum(column + (column > i[:, None]), width - 1)
            ids, found = np.take_along_axis(ids, moved, 1), np.take_along_axis(found, np.minimum(moved, width - 2)[:, :-1], 1)
            size = size - 1
            ids[at, i] = best & _ID
            ids[at, size] = -1
            found[at, np.minimum(size - 1, width - 2)] = _NO_MERGE
            for left in (np.maximum(i - 1, 0), np.minimum(i, width - 2)):
                found[at, left] = self._find(ids[at, left], ids[at, left + 1])
        return done, n_done

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair; a high number where there is none."""
        keys, merges = self._sorted_merges
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (right >= 0), merges[at], _NO_MERGE)

    @cached_property
    def _sorted_merges(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = keys.argsort()
        return keys[order], np.array(list(self.merges.values()), np.int64)[order]

    @cached_property
    def _byte_ids(self) -> tuple[list[int], list[int]]:
        """The id of each byte, inside a word and as its last."""
        return [self.ids[x] for x in _LETTERS], [self.ids[x + WORD_END] for x in _LETTERS]


_LETTERS = byte_letters()


@lru_cache(1)
def _words() -> re.Pattern:
    """:data:`WORD_PATTERN` with letters and digits as Python's Unicode tables have them, or a line break."""
    def ranges(category: str) -> str:
        # No letter or digit lies beyond the third supplementary plane.
        codes = [c for c in range(0x40000) if unicodedata.category(chr(c))[0] == category]
        starts = [c for before, c in zip([-1, *codes], codes) if c != before + 1]
        ends = [c for c, after in zip(codes, [*codes[1:], -1]) if after != c + 1]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))

    spaces = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(WORD_PATTERN.replace(r"\p{L}", ranges("L")).replace(r"\p{N}", ranges("N")).replace(r"\s", spaces) + r"|\n")


_SPACE = re.compile(r"[\t-\r ]")


def _parts(text: str, part: int = 1 << 20) -> Iterator[str]:
    """A text cut at white space, which no word holds, into parts of about ``part`` characters."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + part)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def _pieces(texts: Texts) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Texts cut at white space, which no word holds.

    Returns the number of the piece at each place, the distinct pieces, those in
    ASCII first, and the first place of each text.
    """
    starts, ends, first = word_spans(texts, _IN_PIECE)
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    found = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(texts.data[_IN_PIECE[texts.data]])).dictionary_encode()
    order = np.argsort(~pc.string_is_ascii(found.dictionary).to_numpy(zero_copy_only=False), kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return number[found.indices.to_numpy()], found.dictionary.take(pa.array(order)), first


def _blocks(pieces: pa.Array) -> Iterator[pa.Array]:
    """Runs of ``pieces`` that are all in ASCII or all after those, of bounded length."""
    n_ascii = pc.sum(pc.string_is_ascii(pieces)).as_py() or 0
    for some in (pieces[:n_ascii], pieces[n_ascii:]):
        for start in range(0, len(some), _PIECES_AT_ONCE):
            yield some[start:start + _PIECES_AT_ONCE]


def _count_words(column: pa.Array, vocabulary: WordVocabulary) -> Counter[bytes]:
    place, pieces, _ = _pieces(Texts(column))
    times, found = np.bincount(place, minlength=len(pieces)), Counter()
    for block in _blocks(pieces):
        words, n_words = vocabulary.words_of_pieces(block)
        words = words.cast(pa.large_binary()).dictionary_encode()
        counts = np.bincount(words.indices.to_numpy(), np.repeat(times[:len(block)], n_words), len(words.dictionary))
        found.update(dict(zip(words.dictionary.to_pylist(), counts.astype(np.int64).tolist(), strict=True)))
        times = times[len(block):]
    return found


def share_lexicon(docs: DataFrame, text: str, vocabulary: WordVocabulary) -> str:
    """Compile the frequent words of ``docs`` with their ids; every executor gets the file by the name returned.

    The file has at most 50,000 words, whatever the corpus size. It is written
    to the checkpoint folder, from where an executor that joins later fetches it too.
    """
    words = frequent_terms(docs, text, lambda column: _count_words(column, vocabulary), slice_bytes=4 * SLICE_BYTES)
    blob = to_blob(compile_words(words, [vocabulary.merge(w.decode()) for w in words]))
    spark = docs.sparkSession
    path = scratch_path(spark, "word-lexicon")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(blob)
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


@lru_cache(2)
def _lexicon(name: str) -> WordAutomaton:
    return WordAutomaton(map_blob(SparkFiles.get(name)))


def _rows(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The next ``size`` values from each ``start`` on, one row after another."""
    return values[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _look_up(words: pa.Array, lexicon: WordAutomaton, vocabulary: WordVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has."""
    texts = Texts(words)
    place = lexicon.places(texts.data, texts.offsets[:-1], texts.offsets[1:])
    unseen = np.flatnonzero(place < 0)
    rest = words.take(pa.array(unseen)).dictionary_encode()
    merged, start, n_ids = vocabulary.merge_all(rest.dictionary)
    which = rest.indices.to_numpy()
    sizes = np.diff(lexicon.first)[place].astype(np.int64) if len(lexicon) else np.zeros(len(words), np.int64)
    sizes[unseen] = n_ids[which]
    first = lexicon.first[place].astype(np.int64)
    first[unseen] = len(lexicon.values) + start[which]
    return _rows(np.concatenate([lexicon.values, merged]), first, sizes), sizes


def encode(docs: DataFrame, vocabulary: WordVocabulary, text: str = "text", into: str = "ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``into``, the token ids of each whole text; none for NULL, empty and blank texts.

    Control strings inside a text become their own ids. Repeated rows are encoded each.
    A letter newer than Python's Unicode tables counts as a sign.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = share_lexicon(docs, text, vocabulary)

    def compute(texts: Texts) -> pa.Array:
        place, pieces, first = _pieces(texts)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in _blocks(pieces):
            words, n_words = known.value.words_of_pieces(block)
            found, n_ids = _look_up(words, _lexicon(name), known.value)
            ids.append(found)
            sizes.append(np.diff(np.r_[0, np.cumsum(n_ids)][np.r_[0, np.cumsum(n_words)]]))
        size = np.concatenate(sizes)
        start = np.cumsum(size) - size
        n_ids = np.diff(np.r_[0, np.cumsum(size[place])][first])
        return lists(_rows(np.concatenate(ids), start[place], size[place]), n_ids, pa.int32())

    return add_text_column(docs, text, into, T.ArrayType(T.IntegerType()), compute, keep=keep, slice_bytes=4 * SLICE_BYTES)


def decode(encoded: DataFrame, vocabulary: WordVocabulary, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the tokens of ``ids`` with spaces between them; empty without ids.

    The vocabulary drops white space and case, so this is the prepared text, not the one encoded.
    """
    known = encoded.sparkSession.sparkContext.broadcast(vocabulary.names)
    kept = [c for c in encoded.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(known.value, pa.large_string())
        for batch in batches:
            for part in slices(batch, ids):
                found = part.column(ids)
                tokens = pa.LargeListArray.from_arrays(
                    found.offsets.cast(pa.int64()), names.take(found.values))
                joined = pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), joined], [*kept, into])

    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField(into, T.StringType())])
    return encoded.select(*kept).mapInArrow(run, schema)
