"""Models fitted on all training records of the stream, scored on its test records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.functions.hashing import DEFAULT_WIDTH
from sentistream.operators import bayes, linear
from sentistream.operators.features import unit_scaled
from sentistream.operators.metrics import classification_metrics, confusion_counts
from sentistream.plans.inputs import RECORD_KEY, Inputs
from sentistream.session import materialize

PRED_KEYS = RECORD_KEY + ["label"]
PRED_COLS = RECORD_KEY + ["label", "prediction", "margin"]
LOGISTIC_ETA = 10.0


def materialized(df: DataFrame) -> DataFrame:
    """Compute a result once and cut its lineage (a table under the checkpoint root)."""
    return materialize(df, "step")


# --- multinomial ---------------------------------------------------------
def fit_multinomial(train_vectors: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    return bayes.multinomial_model(bayes.nb_stats(bayes.multinomial_inputs(train_vectors)), width)


def multinomial_nb_fit(spark: SparkSession, root: str) -> DataFrame:
    return fit_multinomial(Inputs(spark, root).record_vectors(mode="train"))


def multinomial_predictions(inp: Inputs, width: int = DEFAULT_WIDTH) -> DataFrame:
    model = materialized(fit_multinomial(inp.record_vectors(mode="train", width=width), width))
    test = bayes.multinomial_inputs(inp.record_vectors(mode="test", width=width))
    return bayes.multinomial_predict(test, PRED_KEYS, model, width).select(*PRED_COLS)


def multinomial_nb_predict(spark: SparkSession, root: str) -> DataFrame:
    return multinomial_predictions(Inputs(spark, root))


# --- Bernoulli -----------------------------------------------------------
def fit_bernoulli(train_vectors: DataFrame) -> DataFrame:
    return bayes.bernoulli_model(bayes.nb_stats(bayes.bernoulli_inputs(train_vectors)))


def bernoulli_nb_fit(spark: SparkSession, root: str) -> DataFrame:
    return fit_bernoulli(Inputs(spark, root).record_vectors(mode="train"))


def bernoulli_predictions(inp: Inputs, width: int = DEFAULT_WIDTH) -> DataFrame:
    model = materialized(fit_bernoulli(inp.record_vectors(mode="train", width=width)))
    test = bayes.bernoulli_inputs(inp.record_vectors(mode="test", width=width))
    return bayes.bernoulli_predict(test, PRED_KEYS, model, width).select(*PRED_COLS)


def bernoulli_nb_predict(spark: SparkSession, root: str) -> DataFrame:
    return bernoulli_predictions(Inputs(spark, root))


# --- logistic ------------------------------------------------------------
def signed_inputs(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("x", unit_scaled(F.col("signed")))


def fit_logistic_step(train_vectors: DataFrame, eta: float = LOGISTIC_ETA) -> DataFrame:
    inputs = signed_inputs(train_vectors)
    m = inputs.select(F.count(F.lit(1))).scalar()
    return linear.first_step_from_zero(inputs, eta, m)


def logistic_gradient_step(spark: SparkSession, root: str) -> DataFrame:
    return fit_logistic_step(Inputs(spark, root).record_vectors(mode="train"))


def logistic_predictions(inp: Inputs) -> DataFrame:
    weights = materialized(fit_logistic_step(inp.record_vectors(mode="train")))
    test = signed_inputs(inp.record_vectors(mode="test"))
    return linear.predict(test, PRED_KEYS, weights).select(*PRED_COLS)


def logistic_predict(spark: SparkSession, root: str) -> DataFrame:
    return logistic_predictions(Inputs(spark, root))


# --- reports -------------------------------------------------------------
def batch_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    preds = multinomial_predictions(Inputs(spark, root))
    return classification_metrics(preds, ["run_id", "batch_id"])


def batch_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    preds = multinomial_predictions(Inputs(spark, root))
    return confusion_counts(preds, ["run_id", "batch_id"])


def top_class_buckets(spark: SparkSession, root: str) -> DataFrame:
    return bayes.top_class_buckets(multinomial_nb_fit(spark, root))


def confident_errors(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` misclassified test records with the largest absolute margin.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task ever sorts the whole set.
    """
    inp = Inputs(spark, root)
    preds = multinomial_predictions(inp)
    wrong = preds.where((F.col("prediction") != F.col("label")) & F.col("margin").isNotNull())
    order = [F.abs("margin").desc(), F.col("run_id").asc(), F.col("batch_id").asc(), F.col("row_id").asc()]
    top = wrong.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    texts = inp.records().select(*RECORD_KEY, "text")
    return F.broadcast(ranked).join(texts, RECORD_KEY).select(
        "rank", *RECORD_KEY, "label", "prediction", "margin", "text"
    )


def model_comparison_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Per test batch: accuracy of multinomial, Bernoulli and logistic models side by side."""
    inp = Inputs(spark, root)
    by = ["run_id", "batch_id"]
    acc = {}
    for name, preds in (
        ("mnb", multinomial_predictions(inp)),
        ("bnb", bernoulli_predictions(inp)),
        ("sgd", logistic_predictions(inp)),
    ):
        m = classification_metrics(preds, by)
        acc[name] = m.select(*by, "n_rows", F.col("accuracy").alias(name))
    out = acc["mnb"].join(acc["bnb"].drop("n_rows"), by, "full_outer").join(acc["sgd"].drop("n_rows"), by, "full_outer")
    return out.select(*by, "n_rows", "mnb", "bnb", "sgd")
