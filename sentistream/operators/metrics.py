"""Per-batch classification metrics as single aggregations.

Counts come from ``count_if`` inside one ``groupBy``, and the 2x2 confusion
grid is produced by unpivoting those counts, so zero cells need no join with
a label grid. Precision and recall treat ``positive`` (label 0 by default, as
the trainers report) as the positive class and are 0.0 when undefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(preds: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction",
                           positive: int = 0) -> DataFrame:
    """``by..., n_rows, accuracy, precision, recall`` per group."""
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == positive) & (p == positive))
    fp = F.count_if((y != positive) & (p == positive))
    fn = F.count_if((y == positive) & (p != positive))
    return preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def confusion_counts(preds: DataFrame, by: list[str], labels: tuple[int, int] = (0, 4), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``by..., label, prediction, n_rows`` for every cell of the label grid."""
    y, p = F.col(label), F.col(prediction)
    cells = [(a, b) for a in labels for b in labels]
    wide = preds.groupBy(*by).agg(
        *[F.count_if((y == a) & (p == b)).alias(f"c_{a}_{b}") for a, b in cells]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c_{a}_{b}").alias("n_rows"))
                  for a, b in cells])
    ).alias("cell")
    return wide.select(*by, stacked).select(
        *by,
        F.col("cell.label").cast("int").alias("label"),
        F.col("cell.prediction").cast("int").alias("prediction"),
        F.col("cell.n_rows").cast("bigint").alias("n_rows"),
    )


def label_counts(records: DataFrame, by: list[str], labels: tuple[int, ...] = (0, 4), label: str = "label") -> DataFrame:
    """``by..., label, n_rows`` with a row for every label, zero counts kept."""
    wide = records.groupBy(*by).agg(*[F.count_if(F.col(label) == v).alias(f"n_{v}") for v in labels])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(v).alias("label"), F.col(f"n_{v}").alias("n_rows")) for v in labels])
    ).alias("cell")
    return wide.select(*by, stacked).select(
        *by, F.col("cell.label").cast("int").alias("label"), F.col("cell.n_rows").cast("bigint").alias("n_rows")
    )


def cluster_agreement(assigned: DataFrame, by: list[str], cluster: str = "cluster",
                      cluster_label: str = "cluster_label") -> DataFrame:
    """Raw and best-aligned agreement of cluster ids with 0/1 labels per group."""
    m = classification_metrics(assigned, by, label=cluster_label, prediction=cluster, positive=0)
    return m.select(
        *by,
        "n_rows",
        F.col("accuracy").alias("accuracy_raw"),
        F.greatest(F.col("accuracy"), 1 - F.col("accuracy")).alias("accuracy_aligned"),
        "precision",
        "recall",
    )
