"""Turn scores into probabilities by isotonic regression.

The curve is the non-decreasing function of the score that comes closest to the
truth in squared difference. It is a staircase: a score between two known ones
has the value of the lower one, and a score below all has the lowest value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Staircase:
    """A non-decreasing step function, given by the scores where its steps begin or end and its values there."""

    def __init__(self, scores: np.ndarray, values: np.ndarray):
        self.scores, self.values = scores, values

    def __call__(self, score: Column) -> Column:
        """The curve's value at a score; null where the score is null or the curve is empty."""
        scores, values = self.scores, self.values
        if not len(scores):
            return F.lit(None).cast("double")

        @F.pandas_udf("double")
        def at(score: pd.Series) -> pd.Series:
            step = np.searchsorted(scores, score.to_numpy(dtype=float, na_value=np.nan), side="right") - 1
            return pd.Series(values[np.maximum(step, 0)])

        return F.when(score.isNotNull(), at(score))


def fit_staircase(scored: DataFrame) -> Staircase:
    """Fit the curve to rows with ``score`` and ``truth`` (0.0 or 1.0); null scores take no part.

    Equal scores are averaged first, so rows meet as sums. What comes to Spark's
    driver are the steps, where runs of scores with one value count as one.
    """
    points = scored.where("score is not null").groupBy("score").agg(F.avg("truth").alias("truth"), F.count("*").cast("double").alias("n"))
    if points.isEmpty():
        return Staircase(np.empty(0), np.empty(0))
    model = IsotonicRegression(featuresCol="score", labelCol="truth", weightCol="n").fit(points)
    return Staircase(model.boundaries.toArray(), model.predictions.toArray())
