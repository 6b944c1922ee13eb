"""Naive Bayes as aggregation, scoring as a join.

Statistics are additive: a long table ``(label, bucket, total)`` where
``bucket = -1`` holds the class's record count ``n_c`` and each bucket ``j``
holds ``N_cj`` (the sum of unit-scaled term counts for the multinomial model,
the number of records where ``j`` is present for the Bernoulli model). Any
batching of the same records, merged by summing, gives the same statistics,
so incremental training is ``unionByName`` plus ``groupBy().sum()``.

Multinomial (McCallum and Nigam 1998):
``theta_cj = (N_cj + a) / (M_c + a D)``, ``M_c = sum_j N_cj``,
``score_c = ln(n_c / n) + sum_j x_j ln theta_cj``.

Bernoulli: ``p_cj = (N_cj + a) / (n_c + 2a)``,
``score_c = ln(n_c / n) + sum_all_j ln(1 - p_cj) + sum_{j in row} ln(p_cj / (1 - p_cj))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.functions.hashing import DEFAULT_WIDTH
from sentistream.operators.features import binarized, explode_vector, unit_scaled, with_bias_rows
from sentistream.operators.scoring import DEFAULT, PRIOR, linear_scores, two_class_decision

CLASSES = (0, 4)
N_CLASSES_BOUND = 16


def multinomial_inputs(vectors: DataFrame) -> DataFrame:
    """Unit-scaled unsigned term counts (the multinomial model's input)."""
    return vectors.withColumn("x", unit_scaled(F.col("unsigned")))


def bernoulli_inputs(vectors: DataFrame) -> DataFrame:
    """Presence indicators of the unsigned counts (the Bernoulli model's input)."""
    return vectors.withColumn("x", binarized(F.col("unsigned")))


def nb_rows(inputs: DataFrame, label: str = "label") -> DataFrame:
    """Unaggregated statistics rows: one ``(label, -1, 1.0)`` per record plus its ``x`` entries."""
    x = with_bias_rows(F.col("x"), (PRIOR, F.lit(1.0)))
    return explode_vector(inputs.select(F.col(label).alias("label"), x.alias("x")), ["label"], "x").select(
        "label", "bucket", F.col("value").alias("total")
    )


def nb_stats(inputs: DataFrame, label: str = "label") -> DataFrame:
    """Additive statistics ``(label, bucket, total)`` of records with an ``x`` vector.

    One map-side combined aggregation; every record counts once under bucket
    -1, with or without tokens.
    """
    return merge_stats(nb_rows(inputs, label))


def merge_stats(*stats: DataFrame) -> DataFrame:
    """Sum statistics tables (state + batch)."""
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out.groupBy("label", "bucket").agg(F.sum("total").alias("total"))


def _class_table(stats: DataFrame) -> DataFrame:
    """Per class: n_c, n (all classes), mass M_c and the number of seen buckets."""
    per_class = stats.groupBy("label").agg(
        F.sum(F.when(F.col("bucket") == PRIOR, F.col("total"))).alias("n_c"),
        F.coalesce(F.sum(F.when(F.col("bucket") >= 0, F.col("total"))), F.lit(0.0)).alias("mass"),
        F.count(F.when(F.col("bucket") >= 0, F.lit(1))).alias("n_seen"),
    ).where(F.col("n_c") > 0)
    # At most one row per class label: a window over the whole table is fine.
    return per_class.withColumn("n", F.sum("n_c").over(Window.partitionBy()))


def multinomial_model(stats: DataFrame, width: int = DEFAULT_WIDTH, alpha: float = 1.0) -> DataFrame:
    """Model rows ``(label, bucket, total, log_prob)``; bucket -1 is the log prior."""
    cls = F.broadcast(_class_table(stats))
    return stats.join(cls, "label").select(
        "label",
        "bucket",
        "total",
        F.when(F.col("bucket") == PRIOR, F.ln(F.col("n_c") / F.col("n")))
        .otherwise(F.ln((F.col("total") + alpha) / (F.col("mass") + alpha * width)))
        .alias("log_prob"),
    )


def bernoulli_model(stats: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Model rows ``(label, bucket, total, log_prob)``; log_prob is ``ln p_cj``."""
    cls = F.broadcast(_class_table(stats))
    return stats.join(cls, "label").select(
        "label",
        "bucket",
        "total",
        F.when(F.col("bucket") == PRIOR, F.ln(F.col("n_c") / F.col("n")))
        .otherwise(F.ln((F.col("total") + alpha) / (F.col("n_c") + 2 * alpha)))
        .alias("log_prob"),
    )


def _wide(weights_long: DataFrame) -> DataFrame:
    """Pivot ``(label, bucket, w)`` to ``(bucket, w0, w4)``; absent buckets weigh 0."""
    wide = weights_long.groupBy("bucket").pivot("label", list(CLASSES)).agg(F.first("w"))
    cols = {str(c): f"w{c}" for c in CLASSES}
    for old, new in cols.items():
        wide = wide.withColumnRenamed(old, new)
    return wide.select(
        "bucket",
        *[
            F.when(F.col("bucket") >= 0, F.coalesce(F.col(f"w{c}"), F.lit(0.0))).otherwise(F.col(f"w{c}")).alias(f"w{c}")
            for c in CLASSES
        ],
    )


def multinomial_weights(model: DataFrame, width: int = DEFAULT_WIDTH, alpha: float = 1.0) -> DataFrame:
    """Scoring table: prior, absent-bucket default and per-bucket excess over it."""
    mass = model.where(F.col("bucket") >= 0).groupBy("label").agg(F.sum("total").alias("mass"))
    cls = model.where(F.col("bucket") == PRIOR).select("label", F.col("log_prob").alias("prior")).join(
        mass, "label", "left"
    ).select("label", "prior", F.ln(alpha / (F.coalesce(F.col("mass"), F.lit(0.0)) + alpha * width)).alias("d"))
    cls = F.broadcast(cls)
    rows = model.where(F.col("bucket") >= 0).join(cls, "label").select(
        "label", "bucket", (F.col("log_prob") - F.col("d")).alias("w")
    )
    heads = cls.select("label", F.lit(PRIOR).alias("bucket"), F.col("prior").alias("w")).unionByName(
        cls.select("label", F.lit(DEFAULT).alias("bucket"), F.col("d").alias("w"))
    )
    return _wide(rows.unionByName(heads))


def bernoulli_weights(model: DataFrame, width: int = DEFAULT_WIDTH, alpha: float = 1.0) -> DataFrame:
    """Scoring table of a Bernoulli model over all ``width`` buckets."""
    seen = model.where(F.col("bucket") >= 0).withColumn("p", F.exp("log_prob"))
    per_class = seen.groupBy("label").agg(
        F.sum(F.log1p(-F.col("p"))).alias("seen_neg"), F.count(F.lit(1)).alias("n_seen")
    )
    cls = (
        model.where(F.col("bucket") == PRIOR)
        .select("label", F.col("log_prob").alias("prior"), F.col("total").alias("n_c"))
        .join(per_class, "label", "left")
        .select(
            "label",
            "prior",
            F.coalesce("seen_neg", F.lit(0.0)).alias("seen_neg"),
            F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
            (F.lit(alpha) / (F.col("n_c") + 2 * alpha)).alias("p0"),
        )
        .select(
            "label",
            (F.col("prior") + F.col("seen_neg") + (F.lit(width) - F.col("n_seen")) * F.log1p(-F.col("p0"))).alias("c"),
            (F.ln(F.col("p0")) - F.log1p(-F.col("p0"))).alias("r"),
        )
    )
    cls = F.broadcast(cls)
    rows = seen.join(cls, "label").select(
        "label", "bucket", (F.col("log_prob") - F.log1p(-F.col("p")) - F.col("r")).alias("w")
    )
    heads = cls.select("label", F.lit(PRIOR).alias("bucket"), F.col("c").alias("w")).unionByName(
        cls.select("label", F.lit(DEFAULT).alias("bucket"), F.col("r").alias("w"))
    )
    return _wide(rows.unionByName(heads))


def _predict(inputs: DataFrame, keys: list[str], weights: DataFrame, width: int, default_x) -> DataFrame:
    rows_vec = with_bias_rows(F.col("x"), (PRIOR, F.lit(1.0)), (DEFAULT, default_x))
    rows = explode_vector(inputs.withColumn("x", rows_vec), keys, "x")
    scores = linear_scores(rows, keys, weights, [f"w{c}" for c in CLASSES], width + 2)
    prediction, margin = two_class_decision("w0", "w4")
    return scores.select(*keys, prediction.alias("prediction"), margin.alias("margin"))


def multinomial_predict(inputs: DataFrame, keys: list[str], model: DataFrame,
                        width: int = DEFAULT_WIDTH, alpha: float = 1.0) -> DataFrame:
    """``(keys..., prediction, margin)`` for records with a unit-scaled ``x``."""
    total = F.aggregate(F.col("x"), F.lit(0.0), lambda a, e: a + e["value"])
    return _predict(inputs, keys, multinomial_weights(model, width, alpha), width, total)


def bernoulli_predict(inputs: DataFrame, keys: list[str], model: DataFrame,
                      width: int = DEFAULT_WIDTH, alpha: float = 1.0) -> DataFrame:
    """``(keys..., prediction, margin)`` for records with a binarized ``x``."""
    return _predict(inputs, keys, bernoulli_weights(model, width, alpha), width, F.size("x"))


def top_class_buckets(model: DataFrame, width: int = DEFAULT_WIDTH, alpha: float = 1.0, k: int = 20) -> DataFrame:
    """Per class, the ``k`` buckets with the largest ``ln theta_c - ln theta_other``.

    The other class's smoothed default stands in for buckets it never saw. A
    model with one class has no other class and yields no rows.
    """
    mass = model.where(F.col("bucket") >= 0).groupBy("label").agg(F.sum("total").alias("mass"))
    defaults = F.broadcast(
        model.where(F.col("bucket") == PRIOR)
        .select("label")
        .join(mass, "label", "left")
        .select(
            F.col("label").alias("other"),
            F.ln(alpha / (F.coalesce(F.col("mass"), F.lit(0.0)) + alpha * width)).alias("d_other"),
        )
    )
    present = model.where(F.col("bucket") >= 0).select("label", "bucket", "log_prob")
    other_of = F.when(F.col("label") == CLASSES[0], F.lit(CLASSES[1])).otherwise(F.lit(CLASSES[0]))
    other_rows = present.select(F.col("label").alias("other"), "bucket", F.col("log_prob").alias("lp_other"))
    ratio = (
        present.withColumn("other", other_of)
        .join(defaults, "other")
        .join(other_rows, ["other", "bucket"], "left")
        .select(
            "label",
            "bucket",
            (F.col("log_prob") - F.coalesce(F.col("lp_other"), F.col("d_other"))).alias("log_ratio"),
        )
    )
    order = Window.partitionBy("label").orderBy(F.col("log_ratio").desc(), F.col("bucket").asc())
    return ratio.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int").alias("rank"), "bucket", "log_ratio"
    )
