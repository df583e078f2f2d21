"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Documents with equal shingle sets are joined first. Of the rest, two that are
similar enough share one of their rarest shingles. Each such shingle names the
lowest document that has it as pivot, and all documents with it enter that
pivot's region. Parities of the sets then tell which members of a region
can have a partner there; only those send their whole sets. Within a region, distances to pivots decide which documents can be close;
a region with more members than a task should hold is dealt to many tasks by such distances first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.components import connected_components
from matchlake.llm.large_regions import deal
from matchlake.llm.metric_join import Region
from matchlake.llm.parity_filter import may_have_partner, parities
from matchlake.llm.text_arrays import SLICE_BYTES, SPACE_BYTES, Texts, add_text_column, lists, mix, slices, word_hashes, word_spans
from matchlake.session import keep_only_result, materialize

_IS_WORD = ~np.isin(np.arange(256), SPACE_BYTES)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = lambda values: values.view(np.int64)

_SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("same", T.ArrayType(T.LongType())),
                        T.StructField("parities", T.BinaryType()), T.StructField("rarest", T.ArrayType(T.LongType()))])


def _joined(hashes: np.ndarray, words: int) -> np.ndarray:
    """The shingle that starts at each word; the last ones of a text reach into the next and mean nothing."""
    joined, padded = np.zeros(len(hashes), np.uint64), np.r_[hashes, np.zeros(words, np.uint64)]
    for k in range(words):
        joined = joined * _STEP + padded[k:k + len(hashes)]
    return mix(joined)


class Frequent:
    """Frequent words and shingles with their counts; all others count as 1."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        order = np.argsort(values)
        self.values, self.logs = values[order], np.log2(counts[order] + 1.0)

    def log_count(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.values):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        return np.where(self.values[at] == hashes, self.logs[at], 0.0)


def text_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text."""
    starts, ends, first = word_spans(texts, _IS_WORD)
    return word_hashes(texts, starts, ends), first


def shingle_sets(hashes: np.ndarray, first: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle."""
    joined = _joined(hashes, words)
    sets = []
    for start, end in zip(first, first[1:]):
        if 0 < end - start < words:
            whole = np.uint64(end - start)
            for value in hashes[start:end]:
                whole = (mix(np.array([whole ^ value])) * _STEP)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.unique(joined[start:max(start, end - words + 1)]))
    return sets


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to tell the shingles of two documents apart."""
    return shingles.byteswap().view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view(np.uint64).ravel().byteswap()


def _often(hashes: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur ``least`` times or more, and how often. Empties ``hashes``, so that one copy is held at a time."""
    found = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    hashes.clear()
    found.sort()
    again = found[least - 1:]
    values = np.unique(again[again == found[:len(again)]])
    return values, np.searchsorted(found, values, "right") - np.searchsorted(found, values)


def _report_frequent(batches: Iterator[pa.RecordBatch], text: str, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in slices(batch, text, 4 * SLICE_BYTES):
            found: tuple[list, list] = ([], [])
            for part in slices(some, text, SLICE_BYTES // 4):
                hashes, first = text_words(Texts(part.column(text)))
                found[0].append(hashes)
                found[1].extend(shingle_sets(hashes, first, words))
            for is_word, hashes in zip((True, False), found, strict=True):
                values, counts = _often(hashes, max(4, some.num_rows // 1000))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), is_word)), pa.array(_SIGNED(values)), pa.array(counts)], ["word", "hash", "n"])


def frequent_words_and_shingles(docs: DataFrame, text: str, words: int, most: int = 1 << 16) -> tuple[Frequent, Frequent]:
    """At most ``most`` words and ``most`` shingles that occur most.

    They only set the order in which shingles are looked at: results do not
    depend on it. So tasks report what is frequent among their own rows, a few
    megabytes of text at a time.
    """
    counted = docs.select(text).mapInArrow(
        lambda batches: _report_frequent(batches, text, words), "word boolean, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "frequent-shingles")
    top = [counted.where(F.col("word") == w).orderBy(F.desc("n"), "hash").limit(most).toPandas() for w in (True, False)]
    return tuple(Frequent(rows["hash"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float)) for rows in top)


def _sketch(texts: Texts, words: int, frequent: tuple[Frequent, Frequent], num: int, den: int) -> pa.Array:
    """Set sizes, a 128-bit hash of each set, its parities, and the rarest shingles, one of which any close partner has too.

    Frequent shingles come last. The others go by the product of their words'
    counts, so that chance rarely gives two documents the same rare one.
    """
    hashes, first = text_words(texts)
    sets, joined = shingle_sets(hashes, first, words), _joined(hashes, words)
    summed = np.r_[0, np.cumsum(np.round(frequent[0].log_count(hashes) * 1024).astype(np.int64)), np.zeros(words, np.int64)]
    weight = summed[words:words + len(hashes)] - summed[:len(hashes)]
    sizes, same, rarest = [], [], []
    for own, start, end in zip(sets, first, first[1:], strict=False):
        sizes.append(len(own))
        same.append([np.bitwise_xor.reduce(own), np.add.reduce(mix(own + _STEP))] if len(own) else [0, 0])
        if len(own) > 1:
            places = np.unique(joined[start:end - words + 1], return_index=True)[1]
            own = own[np.lexsort((own, weight[start + places], frequent[1].log_count(own)))]
        rarest.append(own[:len(own) - -(-len(own) * num // den) + 1] if len(own) else own)
    flat = lambda values: _SIGNED(np.concatenate([*values, np.zeros(0, np.uint64)]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), lists(_SIGNED(np.array(same, np.uint64).reshape(-1)), np.full(len(sizes), 2), pa.int64()),
         pa.array([parities(own) for own in sets], pa.binary()),
         lists(flat(rarest), np.array([len(r) for r in rarest], np.int64), pa.int64())], names=_SKETCH.names)


@keep_only_result("similar-groups")
def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                   similar: tuple[int, int] = (4, 5), most: int = 1000) -> DataFrame:
    """(key, n_shingles, component): the lowest key that a chain of similar documents leads to, for every row.

    Two documents are similar if their sets of ``words``-word shingles (ASCII
    case ignored) have at least ``similar`` (a fraction) of their union in
    common. NULL, empty and blank texts have no shingles and are similar to
    nothing; so are rows with a NULL key. ``key`` tells texts apart, and
    repeated rows are returned each. Regions of more than ``most`` documents are
    dealt out, so that no task holds more than about twice as many sets.
    """
    num, den = similar
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words_and_shingles(docs, "text", words))
    sketches = materialize(add_text_column(docs, "text", "sketch", _SKETCH, lambda x: _sketch(x, words, frequent.value, num, den),
                                           ["doc"], slice_bytes=1 << 19).select("doc", "sketch.*"), "shingle-sketches")
    usable = sketches.where("n_shingles > 0 and doc is not null")
    first = materialize(usable.groupBy("same").agg(F.min("doc").alias("first")), "equal-sets")

    # Two similar sets have num / (num + den) of their summed sizes in common. At most num / den of the
    # larger one lies behind its rarest shingles, so the rest is among the rarest of both. The fewest
    # are needed with the largest or the smallest partner; a document that shares fewer has none.
    block, size = Window.partitionBy("shingle"), F.col("n_shingles")
    scale = 1_000_000  # sizes within a ratio lie within a range of logarithms
    reach = math.ceil(scale * math.log(den / num)) + 1
    by_size = block.orderBy(F.floor(scale * F.log("n_shingles")))
    needed = lambda other: F.lit(num / (num + den)) * (size + other) - F.lit(num / den) * F.greatest(size, other) - 1e-6
    regions = (usable.join(first.select(F.col("first").alias("doc")), "doc", "left_semi")
               .select("doc", "n_shingles", F.explode("rarest").alias("shingle"))
               .select("doc", "n_shingles", F.min("doc").over(block).alias("pivot"),
                       F.max("n_shingles").over(by_size.rangeBetween(0, reach)).alias("largest"),
                       F.min("n_shingles").over(by_size.rangeBetween(-reach, 0)).alias("smallest"),
                       F.count(F.lit(1)).over(by_size.rangeBetween(-reach, reach)).alias("near"))
               .where("near > 1").groupBy("doc").agg(
                   F.collect_set("pivot").alias("pivots"), F.count(F.lit(1)).alias("shared"),
                   F.min(F.least(needed(F.col("largest")), needed(F.col("smallest")))).alias("needed"))
               .where("shared >= needed").select("doc", F.explode("pivots").alias("pivot")))
    regions = materialize(regions, "shared-shingles")
    large = materialize(regions.groupBy("pivot").count().where(F.col("count") > most).select("pivot"), "large-regions")
    kind = docs.schema["doc"].dataType
    paired = (usable.select("doc", "n_shingles", "parities").join(regions.join(large, "pivot", "left_anti"), "doc").repartition("pivot")
              .sortWithinPartitions("pivot", "doc").mapInArrow(
                  lambda batches: _paired(batches, num, den), T.StructType([T.StructField("doc", kind), T.StructField("pivot", kind)])))
    paired = paired.select("doc", "pivot", F.lit(False).alias("large")).unionByName(
        regions.join(large, "pivot", "left_semi").select("doc", "pivot", F.lit(True).alias("large")))
    regions = materialize(paired.groupBy("doc").agg(F.collect_set(F.struct("pivot", "large")).alias("pivots")), "regions")
    sets = add_text_column(docs.join(regions, "doc"), "text", "shingles", T.BinaryType(),
                           lambda x: pa.array([_packed(s) for s in shingle_sets(*text_words(x), words)], pa.binary()), ["doc", "pivots"])
    within = lambda members: members.repartition("pivot").sortWithinPartitions("pivot", "doc").mapInArrow(
        lambda batches: _links(batches, num, den), T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    if large.isEmpty():
        links = within(sets.select("doc", "shingles", F.explode("pivots.pivot").alias("pivot")))
    else:
        members = materialize(sets.select("doc", "shingles", F.inline("pivots")), "region-members")
        known, blocks = deal(members.where("large").drop("large"), num, den, most, _unpacked)
        links = within(members.where("NOT large").drop("large")).unionByName(known).unionByName(within(blocks))
    groups = connected_components(links)
    named = first.join(groups, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("component"))
    return sketches.join(named, "same", "left").select(
        F.col("doc").alias(key), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc")).alias("component"))


def _by_region(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[Iterator[tuple]]:
    """The rows of each pivot, which follow one another: the pivot, then ``columns``."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("pivot", *columns)), strict=True))
    return (region for _, region in groupby(rows, lambda row: row[0]))


def _paired(batches: Iterator[pa.RecordBatch], num: int, den: int) -> Iterator[pa.RecordBatch]:
    """The members of each region that may have a partner there; the first of them is the new pivot.

    Regions of the same near copies, met by different shingles, thus become one.
    """
    for region in _by_region(batches, "doc", "n_shingles", "parities"):
        members = {doc: (size, bits) for _, doc, size, bits in region}
        if len(members) > 1:
            sizes, bits = zip(*members.values(), strict=True)
            kept = [doc for doc, near in zip(members, may_have_partner(np.array(sizes), bits, num, den), strict=True) if near]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array([kept[0]] * len(kept))], ["doc", "pivot"])


def _links(batches: Iterator[pa.RecordBatch], num: int, den: int) -> Iterator[pa.RecordBatch]:
    """For each region, an edge from every linked document to the first one of its component there."""
    for region in _by_region(batches, "doc", "shingles"):
        members = {doc: _unpacked(s) for _, doc, s in region}
        if len(members) > 1:
            names = list(members)
            root = Region(list(members.values()), num, den).components()
            edges = [(names[i], names[r]) for i, r in enumerate(root.tolist()) if i != r]
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*edges, strict=True)], ["a", "b"])
