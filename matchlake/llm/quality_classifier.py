"""Quality classifier learnt from trusted good texts and unlabelled web text.

No text is labelled bad. The unlabelled text mixes good and bad in an unknown
share, which is estimated first; then the non-negative unbiased risk is
minimised, which treats unlabelled text as bad but takes the share of good text
among it off again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.text_arrays import Texts, add_text_column, lists, word_hashes, word_spans
from matchlake.llm.text_arrays import SPACE_BYTES

_IS_WORD = ~np.isin(np.arange(256), SPACE_BYTES)
_CLASSES = {
    "upper": [*range(65, 91)], "lower": [*range(97, 123)], "digit": [*range(48, 58)], "symbol": [*b"#*$%&|<>@^~=_\\{}[]+"],
    "ending": [*b".?"], "pause": [*b",;:"], "shout": [*b"!"], "space": [*SPACE_BYTES], "line": [10], "other": [*range(128, 256)]}
N_FEATURES = 6 + len(_CLASSES)
_CLASS_OF = np.array([[b in members for b in range(256)] for members in _CLASSES.values()])


def _features(texts: Texts) -> pa.Array:
    """Shares of character kinds and of repeated words, word length and text length: none depends on the language."""
    n, sizes = len(texts), np.diff(texts.offsets)
    total = np.maximum(sizes, 1)
    starts, ends, first = word_spans(texts, _IS_WORD)
    words, per_text = word_hashes(texts, starts, ends), np.diff(first)
    count = np.maximum(per_text, 1)
    owner = np.repeat(np.arange(n), per_text)
    share = lambda flags, of: np.bincount(of[flags], minlength=n) / count
    # The text's number above 44 bits of the word's hash: equal words of a text stand together.
    ordered = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)))
    again = ordered[1:] == ordered[:-1]
    next_same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    last = texts.data[ends - 1] if len(ends) else texts.data[:0]
    rows = [np.log1p(sizes), np.log1p(per_text), sizes / count / 10, share(_CLASS_OF[3][last], owner),
            share(again, (ordered[1:] >> np.uint64(44)).astype(np.int64)), share(next_same, owner[1:])]
    bytes_of = np.stack([np.bincount(texts.data[a:b], minlength=256) for a, b in zip(texts.offsets, texts.offsets[1:])])
    rows.extend(_CLASS_OF @ bytes_of.T / total)
    return lists(np.stack(rows, 1).ravel().astype(np.float32), np.full(n, len(rows)), pa.float32())


def text_features(docs: DataFrame, text: str = "text", into: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Add the features of each whole text. NULL counts as empty; every text has finite features."""
    return add_text_column(docs, text, into, T.ArrayType(T.FloatType()), _features, keep)


@dataclass
class Model:
    """A network with one hidden layer over scaled features."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _forward(_scaled(features, self.center, self.scale), self.hidden, self.out)[1]


def _scaled(x: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((x - center) / scale, -5, 5), np.ones(len(x))])


def _forward(x: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.column_stack([np.tanh(x @ hidden), np.ones(len(x))])
    return inner, 1 / (1 + np.exp(-np.clip(inner @ out, -30, 30)))


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray, least: float = 0.5) -> float:
    """The share of good texts among the unlabelled, from scores that tell the two sets apart.

    Where only good texts are, the unlabelled set is as dense as its good share
    times the trusted set. So the lowest ratio of their counts above any score
    is an estimate; ``least`` of the trusted texts must lie above that score.
    It is taken a standard error low: too high a share would hide bad texts.
    """
    cuts = np.quantile(trusted, np.linspace(0, 1 - least, 40))
    above = np.array([(unlabelled >= c).mean() for c in cuts])
    error = np.sqrt(above * (1 - above) / len(unlabelled))
    ratios = (above - error) / np.array([(trusted >= c).mean() for c in cuts])
    return float(np.clip(min(ratios), 0.05, 0.95))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, units: int = 16,
        steps: int = 1500, batch: int = 1024, seed: int = 0) -> Model:
    """Minimise the non-negative risk by stochastic gradient steps (Adam); ``prior`` is estimated if not given.

    Without trusted or unlabelled texts the model gives every text 0.5.
    """
    if min(len(trusted), len(unlabelled)) < 2:
        width = trusted.shape[1]
        return Model(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), np.zeros(units + 1), prior or 0.5)
    if prior is None:
        # Scores that tell trusted from unlabelled texts; each half is scored by what the other half taught.
        scores: tuple[list, list] = ([], [])
        for half in (0, 1):
            apart = _train(trusted[half::2], unlabelled[half::2], None, 8, steps // 3, batch, seed)
            scores[0].append(apart.score(trusted[1 - half::2]))
            scores[1].append(apart.score(unlabelled[1 - half::2]))
        prior = class_prior(*map(np.concatenate, scores))
    return _train(trusted, unlabelled, prior, units, steps, batch, seed)


def _train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None, units: int, steps: int,
           batch: int, seed: int) -> Model:
    rng = np.random.default_rng(seed)
    center, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, mixed = _scaled(trusted, center, scale), _scaled(unlabelled, center, scale)
    hidden = rng.normal(0, good.shape[1] ** -0.5, (good.shape[1], units))
    weights = [hidden, np.zeros(units + 1)]
    weights[1][:-1] = rng.normal(0, units ** -0.5, units)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(0, len(good), batch)], mixed[rng.integers(0, len(mixed), batch)]])
        inner, p = _forward(x, *weights)
        push = np.zeros(len(p))
        if prior is None:  # logistic loss, to tell the two sets apart
            push[:batch], push[batch:] = (p[:batch] - 1) / batch, p[batch:] / batch
        else:
            # The loss is the probability given to the wrong side, whose slope fades for sure mistakes.
            slope = p * (1 - p) / batch
            if p[batch:].mean() >= prior * p[:batch].mean():
                push[:batch], push[batch:] = -2 * prior * slope[:batch], slope[batch:]
            else:  # The estimated risk of bad texts has gone below what any risk can be: step back from it.
                push[:batch], push[batch:] = prior * slope[:batch], -slope[batch:]
        back = np.outer(push, weights[1][:-1]) * (1 - inner[:, :-1] ** 2)
        for i, gradient in enumerate((x.T @ back + 1e-3 * weights[0], inner.T @ push + 1e-3 * weights[1])):
            first, second = moments[i]
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            weights[i] = weights[i] - 0.01 * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(center, scale, *weights, prior or 0.5)


def fit_on(features: DataFrame, trusted: Column, usable: Column, key: str = "doc_id", into: str = "features",
           sample_rows: int = 20_000) -> Model:
    """Fit on rows that are ``usable``: those that are ``trusted`` to be good, and all as unlabelled text.

    At most ``sample_rows`` of each kind are read, chosen by a hash of ``key``.
    """
    def sample(rows: DataFrame) -> np.ndarray:
        found = rows.select(into, F.xxhash64(key).alias("_order")).orderBy("_order").limit(sample_rows).toPandas()[into]
        return np.array(found.tolist(), float).reshape(len(found), N_FEATURES)

    return fit(sample(features.where(usable & trusted)), sample(features.where(usable)))


def score(features: DataFrame, model: Model, into: str = "features", name: str = "score") -> DataFrame:
    """Add each text's probability to be good in place of its features."""
    shared = features.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in features.columns if c not in (into, name)]

    def run(batches):
        for batch in batches:
            x = batch.column(into).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(shared.value.score(x))], [*kept, name])

    return features.mapInArrow(run, T.StructType([features.schema[c] for c in kept] + [T.StructField(name, T.DoubleType())]))
