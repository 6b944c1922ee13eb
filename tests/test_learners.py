"""Learners on a hand-worked example with width 4 (buckets given directly)."""

import math

import pytest
from pyspark.sql import functions as F

from sentistream.operators import bayes
from sentistream.operators.features import VECTOR_TYPE

WIDTH = 4
KEYS = ["run_id", "batch_id", "row_id"]


@pytest.fixture()
def rows(spark):
    data = [
        (1, 0, 0, 0, [(0, 1.0)]),
        (1, 0, 1, 0, [(0, 0.6), (1, 0.8)]),
        (1, 0, 2, 4, [(2, 1.0)]),
    ]
    df = spark.createDataFrame(data, f"run_id long, batch_id long, row_id long, label int, x {VECTOR_TYPE}")
    return df


@pytest.fixture()
def query(spark):
    return spark.createDataFrame([(1, 0, 9, 0, [(2, 1.0)])], f"run_id long, batch_id long, row_id long, label int, x {VECTOR_TYPE}")


def test_multinomial_fit_and_predict(rows, query):
    model = bayes.multinomial_model(bayes.nb_stats(rows), WIDTH)
    got = {(r.label, r.bucket): r.log_prob for r in model.collect()}
    assert got[(0, -1)] == pytest.approx(math.log(2 / 3))
    assert got[(0, 0)] == pytest.approx(math.log(2.6 / 6.4))
    assert got[(4, 2)] == pytest.approx(math.log(2 / 5))
    pred = bayes.multinomial_predict(query, KEYS + ["label"], model, WIDTH).first()
    assert pred.prediction == 4
    assert pred.margin == pytest.approx(math.log(2 / 15) - math.log(5 / 48))


def test_bernoulli_fit_and_predict(rows, query):
    binary = rows.withColumn("x", F.transform("x", lambda e: F.struct(e["bucket"].alias("bucket"), F.lit(1.0).alias("value"))))
    model = bayes.bernoulli_model(bayes.nb_stats(binary))
    got = {(r.label, r.bucket): r.log_prob for r in model.collect()}
    assert got[(0, 0)] == pytest.approx(math.log(3 / 4))
    assert got[(4, 2)] == pytest.approx(math.log(2 / 3))
    pred = bayes.bernoulli_predict(query, KEYS + ["label"], model, WIDTH).first()
    assert pred.prediction == 4
    assert pred.margin == pytest.approx(math.log(16 / 243) - math.log(1 / 64))


def test_bernoulli_one_class_has_no_margin(rows, query):
    only0 = rows.where("label = 0")
    model = bayes.bernoulli_model(bayes.nb_stats(only0))
    pred = bayes.bernoulli_predict(query, KEYS + ["label"], model, WIDTH).first()
    assert pred.prediction == 0 and pred.margin is None


def test_empty_vector_gets_the_prior(spark, rows):
    empty = spark.createDataFrame([(1, 0, 7, 0, [])], f"run_id long, batch_id long, row_id long, label int, x {VECTOR_TYPE}")
    model = bayes.multinomial_model(bayes.nb_stats(rows), WIDTH)
    pred = bayes.multinomial_predict(empty, KEYS + ["label"], model, WIDTH).first()
    assert pred.prediction == 0
    assert pred.margin == pytest.approx(math.log(1 / 3) - math.log(2 / 3))
