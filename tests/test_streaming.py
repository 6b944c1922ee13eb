"""Streams over lines split into several files equal the static jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from sentistream.plans import models, streams
from sentistream.plans.inputs import Inputs
from sentistream.streaming.models import ModelNotFound, ModelStore, WrongModelKind
from sentistream.streaming.source import run_until_caught_up, tweet_stream


@pytest.fixture(scope="module")
def split_dir(data_dir):
    """A copy of the sf0.001 tables with stream lines cut into three files in arrival order."""
    src = f"{data_dir}/sf0.001"
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name != "stream_lines.parquet":
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    t = pq.read_table(f"{src}/stream_lines.parquet").sort_by("received_at")
    n = t.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        path = f"{dst}/stream_lines_{i}.parquet"
        pq.write_table(t.slice(a, b - a), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return dst


def _model(df):
    return {(r.label, r.bucket): (round(r.total, 9), round(r.log_prob, 9)) for r in df.collect()}


def test_ingest_stream_equals_static_records(spark, data_dir, split_dir):
    job = streams.StreamJob(spark, split_dir, "ingest", file_glob="stream_lines_*.parquet", max_files_per_trigger=1)
    sink = job.ingest()
    job.run(sink)
    static = Inputs(spark, f"{data_dir}/sf0.001").records()
    assert sorted(sink.records().collect()) == sorted(static.collect())


def test_streams_read_tables_of_several_part_files(spark, data_dir):
    src, dst = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name not in ("stream_lines.parquet", "tweets.parquet"):
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    for name in ("stream_lines", "tweets"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{dst}/{name}.parquet")
    counts = sorted(streams.running_class_counts(spark, dst).collect())
    assert counts and counts == sorted(streams.running_class_counts(spark, src).collect())
    seen = []
    run_until_caught_up(tweet_stream(spark, dst), lambda df, epoch: seen.append(df.count()), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sum(seen) == pq.read_metadata(f"{src}/tweets.parquet").num_rows


def test_partial_version_is_never_loaded(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "m"))
    with pytest.raises(ModelNotFound):
        store.load("multinomial")
    rows = spark.createDataFrame([(0, -1, 1.0, 0.0)], "label int, bucket int, total double, log_prob double")
    store.save(1, rows, dict(run_id=1, batch_id=0, kind="multinomial", width=4, signed=False, normalized=True, n_rows=1))
    rows.write.parquet(str(tmp_path / "m" / "versions" / "v=2" / "rows"))
    got, meta = store.load("multinomial")
    assert meta["version"] == 1 and got.count() == 1
    with pytest.raises(WrongModelKind):
        store.load("bernoulli")


def test_a_stopped_training_goes_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = _model(models.multinomial_nb_fit(spark, folder))
    assert _model(streams.resume_multinomial_after_stop(spark, folder)) == whole
    last = {}
    for r in sorted(streams.model_version_changes(spark, folder).collect()):
        last[r.label, r.bucket] = round(r.total, 9)
    assert last == {key: total for key, (total, _) in whole.items()}
    state = streams.model_state_upsert(spark, folder).orderBy("version").collect()[-2:]
    assert {r.label: r.n_rows for r in state} == {label: last[label, -1] for label in (0, 4)}
    assert all(r.mass == pytest.approx(sum(t for (label, b), t in last.items() if label == r.label and b >= 0)) for r in state)
