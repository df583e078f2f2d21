"""Held-out accuracy on made-up classes, the estimated share of good texts, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import quality_classifier as quality


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_learns_without_bad_examples(share):
    rng = np.random.default_rng(4)
    good = lambda n: rng.normal(0, 1, (n, 3))
    bad = lambda n: rng.normal([3, -3, 0], 1, (n, 3))
    model = quality.fit(good(2000), np.concatenate([good(int(4000 * share)), bad(int(4000 * (1 - share)))]))
    assert abs(model.prior - share) < 0.1
    assert (model.score(good(1000)) > 0.5).mean() > 0.95 and (model.score(bad(1000)) < 0.5).mean() > 0.95


def test_odd_texts_are_scored(spark):
    texts = [None, "", " ", "a", "é" * 3, "x y " * 300_000, "a b c", "a b c"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    features = quality.text_features(docs)
    rows = [r.features for r in features.orderBy("doc_id").collect()]
    assert np.isfinite(rows).all() and rows[0] == rows[1] and rows[-1] == rows[-2]
    model = quality.fit_on(features, F.col("doc_id") > 2, F.lit(True))
    scores = [r.score for r in quality.score(features, model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    features = quality.text_features(docs)
    for trusted in (False, True):
        model = quality.fit_on(features, F.lit(trusted), F.lit(False))
        assert quality.score(features, model).first().score == 0.5
    assert quality.score(features.limit(0), model).count() == 0
