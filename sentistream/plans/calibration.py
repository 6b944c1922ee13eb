"""Probabilities of positive sentiment for the test records of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.operators import bayes
from sentistream.operators.calibration import fit_staircase
from sentistream.plans.ingest import holdout_flags
from sentistream.plans.inputs import Inputs
from sentistream.plans.models import PRED_KEYS, fit_multinomial, materialized


def calibrated_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each test record is positive.

    The multinomial model learns from 67% of each training batch; the held-out
    33% show how often a margin is right.
    """
    vectors = Inputs(spark, root).record_vectors(carry=("label", "mode"))
    return calibrated(vectors.where("mode = 'train'"), vectors.where("mode = 'test'"))


def calibrated(train: DataFrame, test: DataFrame) -> DataFrame:
    """``run_id, batch_id, row_id, label, probability`` of the test vectors; null if the model has one class or none."""
    train = materialized(holdout_flags(train))
    model = materialized(fit_multinomial(train.where("not is_test")))

    def margins(vectors: DataFrame) -> DataFrame:
        scored = bayes.multinomial_predict(bayes.multinomial_inputs(vectors), PRED_KEYS, model)
        return scored.select(*PRED_KEYS, F.round("margin", 6).alias("score"))

    curve = fit_staircase(margins(train.where("is_test")).withColumn("truth", (F.col("label") == 4).cast("double")))
    if not len(curve.scores):
        return test.select(*PRED_KEYS, F.lit(None).cast("double").alias("probability"))
    return margins(test).select(*PRED_KEYS, curve(F.col("score")).alias("probability"))
