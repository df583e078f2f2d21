"""Draw the documents that look most like a target corpus, by hashed words and word pairs.

Every feature (a word, or a run of two) falls in a bucket by its CRC-32. A
bucket's gain is the log of its share in the target over its share in the
documents; a document's weight is the mean gain of its features. Adding Gumbel
noise to the weights and taking the highest is a weighted draw without
replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.frequent_terms import frequent_terms, in_each_text
from matchlake.llm.text_arrays import Texts, add_text_column, slices
from matchlake.operators.relational import number_rows
from matchlake.session import materialize

#: Letters and digits, and every byte of a character beyond ASCII; A-Z are lower-cased before.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

WEIGHED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_features", T.LongType()),
                        T.StructField("weight", T.LongType())])


def words_in_parts(text: bytes, part: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, in lists of about ``part`` bytes, so a long text is never held as words at once."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + part)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text[start:end].lower())
        start = end


def _words_and_pairs(text: bytes) -> Iterator[list[bytes]]:
    last = []
    for words in words_in_parts(text):
        yield words
        joined = last + words
        yield [b" ".join(pair) for pair in zip(joined, joined[1:])]
        last = joined[-1:]


class _States(dict):
    """CRC-32 of frequent words; that of any other word is computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Vocabulary:
    """CRC-32 states of frequent words and buckets of frequent pairs; the tail is hashed when met.

    Both ways give the same bucket, so what counts as frequent changes only the speed.
    """

    states: _States
    pairs: dict[tuple[bytes, bytes], int]
    buckets: int
    longest: int

    @classmethod
    def of(cls, docs: DataFrame, text: str, buckets: int, longest: int) -> "Vocabulary":
        terms = frequent_terms(docs, text, in_each_text(words_in_parts if longest == 1 else _words_and_pairs))
        return cls(_States({t: crc32(t) for t in terms if b" " not in t}),
                   {tuple(t.split(b" ")): crc32(t) % buckets for t in terms if b" " in t}, buckets, longest)

    def __reduce__(self):
        return _restore, (dict(self.states), self.pairs, self.buckets, self.longest)

    def features(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """How many words each part of a text has, and the buckets of its features."""
        states, pairs, buckets, last = self.states, self.pairs, self.buckets, []
        for words in words_in_parts(text):
            found = np.fromiter(map(states.__getitem__, words), np.int64, len(words)) % buckets
            if self.longest == 2:
                joined = last + words
                # A pair that is not frequent goes on from the state of its first word.
                two = [pairs[p] if p in pairs else crc32(b" " + p[1], states[p[0]]) % buckets
                       for p in zip(joined, joined[1:])]
                found = np.concatenate([found, np.array(two, np.int64)])
                last = joined[-1:]
            yield len(words), found


def _restore(states, pairs, buckets, longest) -> Vocabulary:
    return Vocabulary(_States(states), pairs, buckets, longest)


def bucket_totals(docs: DataFrame, text: str, vocabulary) -> np.ndarray:
    """Features in each bucket over all documents; ``vocabulary`` is a broadcast one.

    Each task adds up its own buckets, so the shuffle holds at most one row per task and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        totals = np.zeros(known.buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                for content in part.column(text).cast(pa.binary()).to_pylist():
                    for _, found in known.features(content or b""):
                        np.add.at(totals, found, 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    out = np.zeros(vocabulary.value.buckets, np.int64)
    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # no more rows than buckets
        out[row["bucket"]] = row["n"]
    return out


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the source, rounded down.

    Every bucket counts one feature more than it has, so an empty one is no division by zero.
    """
    n = len(target)
    return np.floor(1000 * np.log(
        (target + 1.0) * float(source.sum() + n) / ((source + 1.0) * float(target.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
          buckets: int = 10_000, longest: int = 1, into: str = "weighed", keep: list[str] | None = None) -> DataFrame:
    """Add ``into``: a document's words, its features, and the mean gain of these, rounded down.

    ``longest`` is 1 for words or 2 for words and pairs of consecutive words.
    Repeated features and repeated rows count each time. A NULL or empty text
    has no features and weight 0. With an empty target, or empty documents,
    shares come from the one feature that each bucket is given.
    """
    if longest not in (1, 2):
        raise ValueError("features are runs of one word, or of one and two")
    context = docs.sparkSession.sparkContext
    known = context.broadcast(Vocabulary.of(docs, text, buckets, longest))
    gain = context.broadcast(gains(bucket_totals(target, target_text, known), bucket_totals(docs, text, known)))

    def compute(texts: Texts) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        data, vocabulary, of_bucket = texts.data.tobytes(), known.value, gain.value
        for i, (start, end) in enumerate(zip(texts.offsets, texts.offsets[1:])):
            for n, found in vocabulary.features(data[start:end]):
                words[i] += n
                features[i] += len(found)
                total[i] += of_bucket[found].sum()
        return pa.StructArray.from_arrays(
            [pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))], names=WEIGHED.names)

    return add_text_column(docs, text, into, WEIGHED, compute, keep=keep)


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable, rounded down, from SHA-256 of the seed and the key."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
             min_words: int = 20, seed: int = 2024, **features) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words: ``key``, the weights, ``score``, ``rank``.

    Every row of ``docs`` comes back; ``rank`` counts the drawn ones from the
    highest score and is NULL for the others. Ties go to the lower key, NULL
    first; rows that repeat a key have the same noise and are drawn one by one.
    ``features`` are settings of :func:`weigh`.
    """
    weighed = weigh(docs, target, text, keep=[key], **features)
    scored = weighed.select(key, "weighed.*").withColumn("score", F.col("weight") + gumbel(F.col(key), seed))
    # Numbering reads its input twice; the texts are read once.
    scored = materialize(scored.withColumn("_short", F.col("n_words") < min_words).withColumn("_down", -F.col("score")),
                         "document-weights")
    drawn = scored.where(~F.col("_short")).count() * percent // 100
    ranked = number_rows(scored, ["_short", "_down", key], "_number")
    return ranked.select(key, "n_words", "n_features", "weight", "score",
                         F.when(F.col("_number") <= drawn, F.col("_number")).alias("rank"))
