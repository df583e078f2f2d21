"""NumPy views of Arrow text columns, for operators that scan whole texts inside tasks.

``add_text_column`` runs a function over slices of a text column and adds the
column that it returns. A slice holds a few megabytes of text (or one longer
text), so a task's memory does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

#: The bytes that separate words: space and the controls 09 to 0D.
SPACE_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


class Texts:
    """A few texts as one byte array; text i spans ``offsets[i]`` to ``offsets[i + 1]``. NULL is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (or list items), one row at least."""
    column = batch.column(text)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def add_text_column(docs: DataFrame, text: str, name: str, kind: T.DataType,
                    compute: Callable[[Texts], pa.Array], keep: Sequence[str] | None = None,
                    slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs``, and ``name``, which ``compute`` makes from the texts.

    A column of ``docs`` that is called ``name`` already gives way to the new one.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != name]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                column = compute(Texts(part.column(text)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), column], [*kept, name])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def powers(n: int, base: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, ``n`` of them; a longer run made before is cut."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), np.uint64(base & _MASK))
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Polynomial hashes of every stretch of a sequence, each in constant time, from one running sum.

    ``codes`` are random 64-bit codes of the sequence's items.
    """

    base = 0xC2B2AE3D27D4EB4F
    inverse = pow(base, -1, 1 << 64)

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(len(codes), self.base), dtype=np.uint64, out=self.sums[1:])
        self.shift = powers(len(codes) + 1, self.inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal stretches have equal hashes wherever they start."""
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def byte_codes(fold_case: bool, seed: int = 1) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold_case``, A-Z have the codes of a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * seed)) * _BASE)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def word_spans(texts: Texts, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of bytes flagged in ``is_word``), and the first word of each text.

    Words do not cross texts. The last array has one entry more than there are texts.
    """
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = is_word[texts.data]
    edge = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    cuts = texts.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(texts.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash for each word."""
    return mix(PrefixHash(byte_codes(fold_case)[texts.data]).of(starts, ends))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column: row i takes the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
