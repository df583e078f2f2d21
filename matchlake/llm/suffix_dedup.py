"""Removes long passages that occur more than once in a corpus, however they are aligned.

Comparing every suffix of every text is not needed. The lowest-hashed short
string of a passage, its anchor, is the same wherever the passage occurs. So
neighbouring passages that share an anchor form a run, only runs whose anchor
recurs can repeat, and whole equal runs are found by a count. What is left are
the edges of repeats: there, the pieces around an anchor meet in one task and
their suffixes are sorted. An anchor with too many pieces for that, such as one
in a passage that a large part of the corpus shares, has its stretches counted
by digest instead, in as many tasks as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.suffix_sort import repeated_windows
from matchlake.llm.text_arrays import PrefixHash, Texts, add_text_column, byte_codes, mix
from matchlake.session import keep_only_result, materialize

_ANCHOR_BYTES = 32
#: The most pieces around one anchor that are sorted together; a piece is shorter than two stretches.
_SORTED_PIECES = 4096
_RUN = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("run", T.LongType()),
                     T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType()),
                     T.StructField("at", T.IntegerType())])
_PLACE_BITS = np.uint64(28)


def runs(texts: Texts, length: int) -> pa.Array:
    """The runs of each text: neighbouring starts of ``length``-byte stretches with the same anchor.

    ``run`` is a hash of all bytes that the run's stretches cover; ``at`` tells
    how far behind the run's start the anchor lies.
    """
    n, width = len(texts.data), length - min(_ANCHOR_BYTES, length) + 1
    size = length - width + 1
    ends = texts.offsets[1:]
    owner_starts = np.zeros(max(0, n - length + 1) + 1, np.int32)
    long_enough = np.flatnonzero(ends - texts.offsets[:-1] >= length)
    np.add.at(owner_starts, texts.offsets[:-1][long_enough], 1)
    np.add.at(owner_starts, ends[long_enough] - length + 1, -1)
    valid = np.cumsum(owner_starts)[:-1] > 0
    if not valid.any():
        return _as_runs(np.zeros(len(texts), np.int64), *[np.zeros(0, np.int64)] * 5)
    hashes = PrefixHash(byte_codes(fold_case=False)[texts.data])
    place = np.arange(n - size + 1)
    strings = mix(hashes.of(place, place + size))
    # Hash above place: the least one in a window is its anchor, the first of equal ones.
    ranked = np.full(-(-len(strings) // width) * width + width, np.iinfo(np.uint64).max)
    ranked[:len(strings)] = (strings >> _PLACE_BITS << _PLACE_BITS) | (place.astype(np.uint64) & ((1 << int(_PLACE_BITS)) - 1))
    blocks = ranked.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(from_here[:len(valid)], to_here[width - 1:width - 1 + len(valid)])
    changes = np.r_[True, (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])]
    changes[texts.offsets[:-1][long_enough]] = True
    first = np.flatnonzero(changes)
    last = np.r_[first[1:], len(valid)]
    first, last = first[valid[first]], last[valid[first]]
    low = (least[first] & ((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    at = (low - first) & ((1 << int(_PLACE_BITS)) - 1)
    owner = np.searchsorted(texts.offsets, first, "right") - 1
    return _as_runs(np.bincount(owner, minlength=len(texts)), strings[first + at], mix(hashes.of(first, last + length - 1)),
                    first - texts.offsets[owner], last - first, at)


def _as_runs(counts: np.ndarray, *columns: np.ndarray) -> pa.Array:
    values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(k) for c, k in zip(
        columns, [pa.int64()] * 2 + [pa.int32()] * 3, strict=True)]
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, names=_RUN.names))


@keep_only_result("repeated-spans")
def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """(key, spans): the merged byte spans of each document that a repeated stretch of ``length`` bytes covers.

    A stretch repeats if it also starts at another place, in the same document
    or another; stretches do not cross documents. Documents without repeats
    have no row. ``key`` tells texts apart; a row that is there twice repeats
    itself. NULL keys are one document.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = add_text_column(docs, "text", "runs", T.ArrayType(_RUN), lambda x: runs(x, length), ["key"], slice_bytes=1 << 19)
    found = found.select("key", F.inline("runs"))
    # Written first: Spark splits a skewed join only where both sides are plain shuffles.
    recurring = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor-counts")
    found = materialize(found.join(recurring, "anchor", "left_semi"), "recurring-anchors")

    # One place stands for all copies of a run.
    places = [F.first(c).alias(c) for c in ("key", "start", "windows", "at")]
    counted = materialize(found.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("copies"), *places), "distinct-runs")
    whole = found.join(counted.where("copies > 1").select("anchor", "run"), ["anchor", "run"], "left_semi").select(
        "key", F.array(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("spans"))

    mixed = materialize(counted.groupBy("anchor").count().where("count > 1").select(
        "anchor", (F.col("count") > _SORTED_PIECES).alias("common")), "mixed-anchors")
    pieces = counted.join(mixed, "anchor").groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("anchor", "common", "start", "windows", "at")).alias("pieces"))
    around = (docs.join(pieces, F.col("key").eqNullSafe(F.col("_key")))
              .select("key", F.encode("text", "UTF-8").alias("raw"), F.inline("pieces"))
              .select("key", "anchor", "common", "start", "windows", "at",
                      F.substring("raw", F.col("start") + 1, F.col("windows") + length - 1).alias("piece")))
    if not mixed.where("common").isEmpty():
        around = materialize(around, "pieces")
        whole = whole.unionByName(_counted_spans(around.where("common"), length))
    edges = around.where("NOT common").drop("common").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _edges(batches, length), T.StructType([docs.schema["key"], whole.schema["spans"]]))
    return whole.unionByName(edges).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")).withColumnRenamed("key", key)


def _counted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """(key, spans) for each stretch of ``pieces`` that occurs in more than one of them, by 128 bits of its SHA-256."""
    digest = lambda k: F.substring(F.unhex(F.sha2(F.substring("piece", k + 1, F.lit(length)), 256)), 1, 16)
    stretches = pieces.select("key", "start", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.col("windows") - 1), digest)).alias("k", "stretch"))
    recurring = materialize(stretches.groupBy("stretch").count().where("count > 1").select("stretch"), "recurring-stretches")
    start = F.col("start") + F.col("k")
    return stretches.join(recurring, "stretch", "left_semi").select(
        "key", F.array(F.struct(start.alias("start"), (start + length).alias("end"))).alias("spans"))


def _edges(batches: Iterator[pa.RecordBatch], length: int, rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """Spans of repeats within each anchor's pieces; whole groups of pieces, about ``rows`` at once."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
            if whole:
                yield _edge_spans(table.slice(0, whole), length)
            waiting = table.slice(whole).to_batches()
    if waiting:
        yield _edge_spans(pa.Table.from_batches(waiting), length)


def _edge_spans(pieces: pa.Table, length: int) -> pa.RecordBatch:
    at, windows, start = (pieces[c].to_numpy() for c in ("at", "windows", "start"))
    found = repeated_windows(pieces["piece"].to_pylist(), at, pieces["anchor"].to_numpy(), windows, length)
    # Neighbouring repeats, from the earliest start on, make one span.
    edge = np.diff(np.pad(found[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    shift = start[row] + at[row] - (found.shape[1] - 1)
    spans = pa.StructArray.from_arrays([pa.array((shift + first).astype(np.int32)), pa.array((shift + last - 1 + length).astype(np.int32))],
                                       names=["start", "end"])
    offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=len(at)))].astype(np.int32)
    return pa.RecordBatch.from_arrays([pieces["key"].combine_chunks(), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["key", "spans"])


CUT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                    T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def cut_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text", into: str = "cut",
              whole_characters: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Add ``into`` to the columns ``keep`` (default: all): sizes in bytes, maximal removed spans, and the bytes that stay.

    ``spans`` is what ``repeated_spans`` returns. With ``whole_characters``, a
    character goes if any of its bytes does, so that what stays is text.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    given = spans.select(F.col(key).alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.select(*dict.fromkeys([*kept, key, text])).join(given, F.col(key).eqNullSafe(F.col("_key")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [_cut(t, s, whole_characters) for t, s in zip(
                batch.column(text).cast(pa.binary()), batch.column("_spans"), strict=True)]
            columns = [pa.array(c, k) for c, k in zip(zip(*cuts, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.StructArray.from_arrays(columns, names=CUT.names)],
                                             [*kept, into])

    return joined.mapInArrow(run, T.StructType([docs.schema[c] for c in kept] + [T.StructField(into, CUT)]))


def _cut(text: pa.Scalar, spans: pa.Scalar, whole_characters: bool) -> tuple[int, int, int, bytes]:
    raw = text.as_py() or b""
    if not spans.is_valid or not len(spans.values):
        return len(raw), 0, 0, raw
    data = np.frombuffer(raw, np.uint8)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, spans.values.field("start").to_numpy(), 1)
    np.add.at(change, spans.values.field("end").to_numpy(), -1)
    gone = np.cumsum(change)[:-1] > 0
    if whole_characters:
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        gone = (np.bincount(character, weights=gone) > 0)[character]
    return len(raw), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), data[~gone].tobytes()
