"""Linear scoring by one join and one sum per record.

Every model here scores a record as a sum over its (bucket, value) rows of
``value * weight``: naive Bayes log-probabilities, logistic weights and
k-means distance terms alike. Per-record constants (log priors, defaults for
buckets a class never saw, norms) live under negative pseudo-buckets that each
record also carries, so a record with no tokens still gets a score.

The weights table is keyed by bucket, so its size is bounded by the feature
width, not by the data; it is broadcast behind that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.operators.sizing import broadcast_if_bounded

PRIOR = -1
DEFAULT = -2


def linear_scores(rows: DataFrame, keys: list[str], weights: DataFrame, weight_cols: list[str],
                  row_bound: int, on: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """``sum(value * w)`` per record for every weight column.

    ``rows`` has ``keys``, ``on`` columns and ``value``. Rows whose bucket has
    no weight add nothing. A null weight (a class the model lacks) makes that
    score null.
    """
    w = broadcast_if_bounded(weights.select(*on, *weight_cols), row_bound)
    joined = rows.join(w, list(on), "inner")
    return joined.groupBy(*keys).agg(
        *[
            F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.sum(F.col("value") * F.col(c))).alias(c)
            for c in weight_cols
        ]
    )


def two_class_decision(s_neg: str, s_pos: str, neg: int = 0, pos: int = 4, places: int = 9):
    """Prediction and margin from two class scores.

    The higher score wins; scores equal to ``places`` decimals go to ``neg``.
    With only one class scored, that class wins and the margin is null.
    """
    a, b = F.col(s_neg), F.col(s_pos)
    prediction = (
        F.when(a.isNull() & b.isNotNull(), F.lit(pos))
        .when(b.isNull(), F.lit(neg))
        .when(F.round(b, places) > F.round(a, places), F.lit(pos))
        .otherwise(F.lit(neg))
    )
    margin = b - a
    return prediction.cast("int"), margin
