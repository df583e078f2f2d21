"""Frequent terms of a corpus, for lookups that tasks can hold whatever the corpus size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.text_arrays import SLICE_BYTES, slices


def in_each_text(terms: Callable[[bytes], Iterable[list[bytes]]]) -> Callable[[pa.Array], Counter[bytes]]:
    """Counts the terms of texts one by one; ``terms`` gives those of a text in lists of bounded length."""
    def count(column: pa.Array) -> Counter[bytes]:
        found = Counter()
        for content in column.cast(pa.binary()).to_pylist():
            for some in terms(content or b""):
                found.update(some)
        return found
    return count


def frequent_terms(docs: DataFrame, text: str, count_terms: Callable[[pa.Array], Counter[bytes]],
                   one_in: int = 50_000, slice_bytes: int = SLICE_BYTES) -> list[bytes]:
    """Terms that make up at least one in ``one_in`` of all terms, in byte order.

    ``count_terms`` counts the terms in a column of texts. Each slice of the
    documents reports only terms with that share in the slice; a term with that
    share of the corpus has it in some slice. So the shuffle stays small, at
    most ``one_in`` terms come back, and only a term near the limit can be
    missed, where other slices hold the rest of it. NULL texts have no terms;
    without terms the list is empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                found = count_terms(part.column(text))
                total = found.total()
                often = [(term, n) for term, n in found.items() if n * one_in >= total]
                # The row without a term carries the total.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *(t for t, _ in often)], pa.binary()),
                     pa.array([total, *(n for _, n in often)], pa.int64())], ["term", "n"])

    counts = docs.select(text).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = counts.cache()
    try:
        total = counts.where("term IS NULL").select("n").first()
        if not total or not total["n"]:
            return []
        return sorted(bytes(r["term"]) for r in counts.where(
            F.col("term").isNotNull() & (F.col("n") * one_in >= total["n"])).select("term").collect())
    finally:
        counts.unpersist()
