"""Saved models scored on the test stream."""

import pytest
from pyspark.sql import functions as F

from sentistream.plans import models, streams
from sentistream.plans.inputs import Inputs


def _test_labels(spark, folder):
    test = Inputs(spark, folder).records().where("mode = 'test'")
    rows = test.groupBy("run_id", "batch_id").agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 4)).collect()
    return {(r[0], r[1]): (r[2], r[3]) for r in rows}


def test_logistic_model_on_the_test_stream(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = streams.evaluate_logistic_test_stream(spark, folder).collect()
    assert {(r.run_id, r.batch_id): (r.tp + r.fn, r.fp + r.tn) for r in got} == _test_labels(spark, folder)
    right, n = sum(r.tp + r.tn for r in got), sum(r.n_rows for r in got)
    bayes = models.multinomial_nb_predict(spark, folder).agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
    majority = max(sum(r.tp + r.fn for r in got), sum(r.fp + r.tn for r in got)) / n
    assert right / n >= 0.85 * bayes and right / n > majority + 0.05


def test_shared_centres_on_the_test_stream(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = streams.evaluate_kmeans_test_stream(spark, folder).collect()
    assert {(r.run_id, r.batch_id): (r.tp + r.fn, r.fp + r.tn) for r in got} == _test_labels(spark, folder)
    assert all(r.accuracy_raw == pytest.approx((r.tp + r.tn) / r.n_rows) for r in got)


def test_multinomial_stream_equals_static_metrics(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    streamed = streams.evaluate_multinomial_test_stream(spark, folder)
    static = models.batch_classification_metrics(spark, folder).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(static.collect())
