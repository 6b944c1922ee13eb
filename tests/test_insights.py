"""Calibration, language drift, hashtag trends and the cleaning study, against plain calculations on made-up rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import bayesref
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import textref
from sentistream.operators.calibration import fit_staircase
from sentistream.plans import calibration, streams
from sentistream.sources.tables import TWEETS_SCHEMA
from sentistream.streaming.drift import drift
from sentistream.streaming.hashtags import HashtagSentiment, hashtags, trend


def test_the_curve_is_the_closest_non_decreasing_one(spark):
    rng = random.Random(4)
    rows = [(round(rng.uniform(-2, 2), 1), float(rng.random() < 0.5 + i % 3 / 6)) for i in range(120)] + [(None, 1.0)]
    curve = fit_staircase(spark.createDataFrame(rows, "score double, truth double").repartition(5))
    by_score = defaultdict(list)
    for score, truth in rows[:-1]:
        by_score[score].append(truth)
    known = sorted(by_score)
    mean = lambda a, b: sum(sum(by_score[s]) for s in known[a : b + 1]) / sum(len(by_score[s]) for s in known[a : b + 1])
    best = [max(min(mean(a, b) for b in range(i, len(known))) for a in range(i + 1)) for i in range(len(known))]
    asked = [*known, *(s + 0.05 for s in known), -9.0, None]
    want = [*best, *best, best[0], None]
    table = spark.createDataFrame(list(enumerate(asked)), "i int, score double")
    got = {r.i: r.p for r in table.select("i", curve(table.score).alias("p")).collect()}
    assert [got[i] for i in range(len(asked))] == [w if w is None else pytest.approx(w) for w in want]


def test_without_scores_nothing_is_known(spark):
    none = spark.createDataFrame([(None, 1.0)], "score double, truth double")
    assert none.select(fit_staircase(none)(none.score).alias("p")).first().p is None


VECTORS = "run_id long, batch_id long, row_id long, label int, unsigned array<struct<bucket:int,value:double>>"


def test_calibrated_records(spark):
    rng = random.Random(2)
    rows = [(1, i // 50, i, label, [(b, 1.0) for b in sorted({rng.randrange(9), 10 + label + rng.randrange(6)})] if i % 10 else [])
            for i in range(200) for label in [rng.choice((0, 4))]]
    train, test = spark.createDataFrame(rows[:150], VECTORS), spark.createDataFrame(rows[150:], VECTORS)
    got = {r.row_id: r.probability for r in calibration.calibrated(train, test).collect()}
    assert set(got) == {r[2] for r in rows[150:]}
    assert all(0 <= p <= 1 for p in got.values()) and len(set(got.values())) > 1
    one_class = calibration.calibrated(train.where("label = 4"), test).collect()
    assert len(one_class) == 50 and {r.probability for r in one_class} == {None}


def test_drift_against_all_other_training_batches(spark):
    batches = {(1, 0, "train"): "a a b c", (1, 1, "train"): "a b b d d", (2, 0, "test"): "a d x x", (2, 1, "test"): "", (3, 0, None): "b"}
    rows = [(*key, t, n) for key, text in batches.items() for t, n in (Counter(text.split()) or {None: 0}).items()]
    df = spark.createDataFrame(rows, "run_id long, batch_id long, mode string, token string, n long").repartition(3)
    got = {(r.run_id, r.batch_id, r.mode): r for r in drift(df).collect()}
    assert set(got) == set(batches)
    for key, text in batches.items():
        others = Counter(t for k, x in batches.items() if k[2] == "train" and k != key for t in x.split())
        k, v, tokens = sum(others.values()), len(others), text.split()
        assert got[key].n_tokens == len(tokens)
        if tokens:
            assert got[key].unseen_share == pytest.approx(sum(t not in others for t in tokens) / len(tokens))
            assert got[key].surprise == pytest.approx(sum(-math.log2((others[t] + 1) / (k + v + 1)) for t in tokens) / len(tokens))
        else:
            assert (got[key].unseen_share, got[key].surprise) == (None, None)
    alone = drift(df.where("run_id = 1 and batch_id = 0")).first()  # nothing to compare with
    assert (alone.n_tokens, alone.unseen_share, alone.surprise) == (4, None, None)


def test_hashtags_of_odd_texts(spark):
    texts = {"#Good day #good ##Bad_1 a#b": ["good", "bad_1", "b"], "# no #! #": [], "#ÉTÉ２ #ΟΔΟΣ": ["été２", "οδος"], None: []}
    df = spark.createDataFrame([(t,) for t in texts], "tweet string")
    assert {r.tweet: r.tags for r in df.select("tweet", hashtags(df.tweet).alias("tags")).collect()} == texts


def test_a_week_before(spark):
    rng = random.Random(3)
    start = date(2026, 4, 6)
    rows = [(i, start + timedelta(rng.randrange(25)), rng.sample(["x", "y", "z"], rng.randrange(1, 4)), rng.choice((0, 4))) for i in range(60)]
    got = trend(spark.createDataFrame(rows, "tweet_id long, day date, hashtags array<string>, prediction int")).collect()
    assert len(got) == len({(h, r[1]) for r in rows for h in r[2]})
    for r in got:
        here = [x[3] == 4 for x in rows if r.hashtag in x[2] and x[1] == r.day]
        before = [x[3] == 4 for x in rows if r.hashtag in x[2] and 1 <= (r.day - x[1]).days <= 7]
        assert (r.n_tweets, r.n_before) == (len(here), len(before))
        assert r.share_positive == pytest.approx(sum(here) / len(here))
        assert r.share_before == (pytest.approx(sum(before) / len(before)) if before else None)


def test_hashtag_stream_goes_on_after_a_stop(spark, data_dir, tmp_path):
    folder, work = f"{data_dir}/sf0.001", str(tmp_path)
    streams.save_corpus_model(spark, folder, f"{work}/model")
    at = datetime(2026, 5, 1, 23, 59, 59, tzinfo=timezone.utc)
    rows = [(1, None, at, "q", "u", "love #One #two", "train"), (2, 2, at + timedelta(seconds=1), "q", "u", "#one", "test"),
            (3, 0, None, "q", "u", "#one", "train"), (4, 0, at, "q", "u", None, "train"), (1, None, at, "q", "u", "love #One #two", "train")]
    lexicon = streams.Inputs(spark, folder).lexicon
    names = [field.split()[0] for field in TWEETS_SCHEMA.split(", ")]
    for i, part in enumerate((rows[1:4], rows[:1] + rows[4:], rows[:2])):  # the older tweets come late, and once more
        (tmp_path / "in").mkdir(exist_ok=True)
        types = pq.read_schema(f"{folder}/tweets.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(names, r, strict=True)) for r in part], types), f"{work}/in/tweets{i}.parquet")
        sink = HashtagSentiment(spark, f"{work}/model", f"{work}/scored", lexicon)
        got = streams.follow_hashtags(spark, f"{work}/in", sink, f"{work}/checkpoint", "tweets*.parquet")
    assert {(r.hashtag, r.day.day, r.n_tweets, r.n_before) for r in got.collect()} == {("one", 1, 1, 0), ("two", 1, 1, 0), ("one", 2, 1, 1)}


class Unscaled(bayesref.Model):
    def values(self, vector):
        return dict(vector)


def test_drift_of_a_folder(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    first = sorted(streams.language_drift_watch(spark, folder, f"{tmp_path}/w").collect())
    assert first and sorted(streams.language_drift_watch(spark, folder, f"{tmp_path}/w").collect()) == first
    assert all(r.surprise > 0 and 0 <= r.unseen_share <= 1 for r in first if r.n_tokens)
