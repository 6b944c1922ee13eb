"""Streams whose lines are read in another order than they were received."""

import os
import random
import tempfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from bayesref import Model

from sentistream.plans import ingest, streams
from sentistream.plans.inputs import Inputs
from sentistream.sources.json_lines import decode


@pytest.fixture(scope="module")
def shuffled(data_dir):
    """The sf0.001 tables, with the lines in one file and also dealt at random over five, which are read one by one.

    Times of arrival are made up for the test, and some batches get another, made-up copy that was received before the others.
    """
    src, dst, rng = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(4)
    for name in os.listdir(src):
        if name != "stream_lines.parquet":
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    lines = pq.read_table(f"{src}/stream_lines.parquet")
    rows = [r | {"received_at": r["received_at"] + timedelta(days=rng.randrange(80))} for r in lines.to_pylist()]
    good = [r for r in rows if r["seq"] is not None and decode(r["value"])]
    copies = [r | {"line_id": 10**15 + i, "received_at": r["received_at"] - timedelta(days=30 * i), "value": other["value"]}
              for i, (r, other) in enumerate(zip(rng.sample(good, 6), rng.sample(good, 6), strict=True))]
    rng.shuffle(rows)
    rows = rows[:-4] + copies + rows[-4:]
    pq.write_table(pa.Table.from_pylist(rows, lines.schema), f"{dst}/stream_lines.parquet")
    size = -(-len(rows) // 5)
    for i in range(5):
        path = f"{dst}/stream_lines_{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[i * size : (i + 1) * size], lines.schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return dst


PIECES = {"file_glob": "stream_lines_*.parquet", "max_files_per_trigger": 1}


def test_earliest_copies_count_and_batches_run_in_order(spark, shuffled):
    seen = []
    job = streams.StreamJob(spark, shuffled, "order", **PIECES)
    sink = job.ingest(lambda batch, run_id, batch_id, mode, n_rows: seen.append((run_id, batch_id, n_rows)))
    job.run(sink)
    records = ingest.payload_records(spark, shuffled)
    assert sorted(sink.records().collect()) == sorted(records.collect())
    assert sorted(sink.rejects().collect(), key=str) == sorted(ingest.payload_rejects(spark, shuffled).select(sink.rejects().columns).collect(), key=str)
    assert seen == [tuple(r) for r in records.groupBy("run_id", "batch_id").count().orderBy("run_id", "batch_id").collect()]
    job.run(sink)
    assert len(seen) == len(set(seen)) and not sink.pending()


def test_live_evaluation_knows_only_what_had_arrived(spark, shuffled):
    arrived = {}
    for r in pq.read_table(f"{shuffled}/stream_lines.parquet").to_pylist():
        if r["seq"] is not None and decode(r["value"]) is not None:
            key = r["run_id"], r["seq"]
            arrived[key] = min(arrived.get(key, r["received_at"]), r["received_at"])
    batches = {}
    for r in Inputs(spark, shuffled).record_vectors(carry=("label", "mode")).collect():
        batches.setdefault((r["mode"], r.run_id, r.batch_id), []).append((0, r.label, 0, 0, [tuple(e) for e in r.unsigned]))
    expected = {}
    for mode, *key in batches:
        if mode == "test":
            rows, model = batches[mode, *key], Model("mnb", 1.0)
            for (other, *train), seen in batches.items():
                if other == "train" and arrived[tuple(train)] < arrived[tuple(key)]:
                    model.add(seen)
            n = sum(model.n.values())
            right = sum(model.predict(x[4]) == x[1] for x in rows) / len(rows) if n else None
            expected[tuple(key)] = n, len(rows), right and pytest.approx(right)
    assert len(expected) > 3 and len({e[0] for e in expected.values()}) > 2
    for options in ({}, PIECES):
        job, sink = streams.live_evaluation(spark, shuffled, **options)
        job.run(sink)
        assert {(r.run_id, r.batch_id): (r.n_model, r.n_rows, r.accuracy) for r in sink.metrics().collect()} == expected


def test_live_evaluation_resumes(spark, shuffled, monkeypatch):
    job, sink = streams.live_evaluation(spark, shuffled, **PIECES)
    score, epochs = sink._score, []

    def fails_once(epoch, replaced):
        epochs.append(epoch)
        if epochs == [0, 1, 2]:
            raise OSError("made up for the test")
        score(epoch, replaced)

    monkeypatch.setattr(sink, "_score", fails_once)
    with pytest.raises(Exception, match="made up for the test"):
        job.run(sink)
    job.run(sink)
    assert epochs == [0, 1, 2, 2, 3, 4]
    whole, at_once = streams.live_evaluation(spark, shuffled)
    whole.run(at_once)
    rounded = lambda rows: sorted(tuple(v if v is None else round(v, 9) for v in r) for r in rows)
    assert rounded(sink.metrics().collect()) == rounded(at_once.metrics().collect())
