"""Length buckets with the least padding, and batches of a fixed token budget within them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.numbering import number_within
from matchlake.session import materialize


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def length_histogram(docs: DataFrame, length: str) -> tuple[np.ndarray, np.ndarray]:
    """Ascending lengths and how many documents have each, over all documents.

    Lengths up to 4096 are exact. Above, each doubling has 256 cells of equal
    width, each counted at the longest length in it. So a cell's lengths differ
    by less than one in 256, however long the longest document is, and the
    driver gets a few thousand rows.
    """
    size = F.greatest(F.col(length), F.lit(1))
    doubling = F.length(F.bin(size - 1))  # the least n with size <= 2^n
    width = F.when(size <= 4096, 1).otherwise(F.pow(F.lit(2), doubling - 9).cast("long"))
    rows = docs.groupBy((size + F.pmod(-size, width)).alias("cell")).agg(
        F.max(size).cast("long").alias("length"), F.count(F.lit(1)).alias("count")).orderBy("length").collect()
    return np.array([r["length"] for r in rows], np.int64), np.array([r["count"] for r in rows], np.int64)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that pad the least, by dynamic programming.

    ``cost[i]`` is the least padding of the first i lengths; the last bucket's
    start is tried at every place.
    """
    n = len(lengths)
    rows, tokens = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * lengths)]
    cost, starts = np.where(np.arange(n + 1) == 0, 0, np.iinfo(np.int64).max // 4), []
    for _ in range(min(buckets, n)):
        start, better = np.zeros(n + 1, np.int64), cost.copy()
        for end in range(1, n + 1):
            padded = cost[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            start[end] = padded.argmin()
            better[end] = padded[start[end]]
        cost = better
        starts.append(start)
    ends, end = [], n
    for start in reversed(starts):
        if end:
            ends.append(int(lengths[end - 1]))
            end = start[end]
    return ends[::-1]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = 16,
         budget: int = 32_768, length: Column | None = None) -> DataFrame:
    """Put every document into a batch: ``key``, ``n_tokens``, ``padded_to``, ``batch``, ``place``.

    A batch holds documents of one bucket, padded to its upper end, as many as
    ``budget`` tokens allow; a longer document is a batch of its own. ``length``
    counts a document's tokens (default: its words). NULL and empty texts have
    none and are padded like one token. Repeated rows are packed each.
    """
    sized = docs.select(F.col(key), (word_count(F.col(text)) if length is None else length).alias("n_tokens"))
    # Written once: the histogram and the numbering then read lengths, not texts.
    sized = materialize(sized.withColumn("_mixed", F.xxhash64(key)), "document-lengths")
    lengths, counts = length_histogram(sized, "n_tokens")
    ends = best_boundaries(lengths, counts, buckets) or [1]
    padded = F.coalesce(*[F.when(F.col("n_tokens") <= end, F.lit(end)) for end in ends]).cast("long")
    placed = number_within(sized.withColumn("padded_to", padded), "padded_to", ["_mixed"], "_slot")
    rows = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_to")))
    return placed.select(
        key, "n_tokens", "padded_to",
        F.concat_ws("-", "padded_to", F.floor(F.col("_slot") / rows)).alias("batch"), (F.col("_slot") % rows).alias("place"))
