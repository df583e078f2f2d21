"""A shot's goal probability from where and how it was taken.

Some feeds lack an expected-goal value for a shot. This model learns the
probability of a goal from the shot's location, body part, situation and
match minute, never from the feed's xg, xgot or outcome columns, so it can
score exactly those shots. Training is Spark ML's logistic regression
(distributed gradient aggregation); the features are built with built-in
column expressions inside the same pipeline.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.football import is_goal

# Goal-line centre and post positions on the 0..100 pitch (y across, x depth).
GOAL_CENTRE_Y = 50.0
POST_HALF_WIDTH = 5.0

NUMERIC = ["coord_x", "coord_y", "distance", "angle", "centrality", "inv_distance", "minute", "added"]
CATEGORICAL = ["body_part", "situation"]


def shot_features(shots: DataFrame) -> DataFrame:
    """Model inputs of each shot: location geometry, minute, body part, situation."""
    x = F.coalesce(F.col("coord_x"), F.lit(0.0))
    y = F.coalesce(F.col("coord_y"), F.lit(GOAL_CENTRE_Y))
    dy = y - F.lit(GOAL_CENTRE_Y)
    distance = F.sqrt(x * x + dy * dy)
    # Angle subtended by the goal mouth seen from the shot location.
    angle = F.abs(F.atan2(dy + F.lit(POST_HALF_WIDTH), x) - F.atan2(dy - F.lit(POST_HALF_WIDTH), x))
    return shots.select(
        "*",
        distance.alias("distance"),
        angle.alias("angle"),
        F.abs(dy).alias("centrality"),
        (F.lit(1.0) / (distance + F.lit(1.0))).alias("inv_distance"),
        F.coalesce(F.col("shot_minute"), F.lit(45)).cast("double").alias("minute"),
        F.coalesce(F.col("added_time"), F.lit(0)).cast("double").alias("added"),
        F.coalesce(F.col("body_part"), F.lit("unknown")).alias("_body_part"),
        F.coalesce(F.col("situation"), F.lit("unknown")).alias("_situation"),
    )


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=[f"_{c}" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _prepared(shots: DataFrame) -> DataFrame:
    feats = shot_features(shots.withColumn("coord_x", F.coalesce(F.col("coord_x"), F.lit(0.0)))
                          .withColumn("coord_y", F.coalesce(F.col("coord_y"), F.lit(GOAL_CENTRE_Y))))
    return feats.withColumn("label", is_goal().cast("double"))


def fit(shots: DataFrame) -> PipelineModel | None:
    """Fit the goal-probability model on shots with a known outcome (shot_type); without shots there is no model.

    The prepared rows are persisted for the fit: the indexer, the feature
    summary and every optimiser pass read them, and without it each pass
    would rebuild them from the raw tables. A lost executor's blocks are
    recomputed from lineage.
    """
    prepared = _prepared(shots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return None if prepared.isEmpty() else _pipeline().fit(prepared)
    finally:
        prepared.unpersist()


def goal_probability(model: PipelineModel) -> Column:
    return vector_to_array(F.col("probability"))[1]


def score(model: PipelineModel | None, shots: DataFrame) -> DataFrame:
    """The input shots with p_goal, the model's probability of a goal; NULL without a model."""
    if model is None:
        return shots.withColumn("p_goal", F.lit(None).cast("double"))
    scored = model.transform(_prepared(shots))
    return scored.select(*shots.columns, goal_probability(model).alias("p_goal"))
