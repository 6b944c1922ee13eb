"""Streaming jobs over the producer lines and tweets of a data folder.

Each job reads its table as a file stream with a fixed schema, runs
until it has caught up, and returns the table it maintains. State lives in a
fresh folder under the session's checkpoint root, so a stopped job restarted
with the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.functions.hashing import DEFAULT_WIDTH
from sentistream.plans.clusters import fit_shared_centres
from sentistream.plans.corpus import VALID
from sentistream.plans.inputs import TWEET_KEY, Inputs, vectors_of
from sentistream.plans.models import fit_bernoulli, fit_multinomial
from sentistream.session import new_work_dir
from sentistream.streaming import counts as running
from sentistream.streaming import jobs
from sentistream.streaming.drift import TokenCounts, drift
from sentistream.streaming.hashtags import HashtagSentiment
from sentistream.streaming.ingest import StreamIngest
from sentistream.streaming.live import LiveEvaluation
from sentistream.streaming.models import ModelStore
from sentistream.streaming.source import line_stream, run_until_caught_up, tweet_stream
from sentistream.streaming.store import write_part
from sentistream.streaming.versions import VersionStore, VersionTrainer

LINE_FILE = "stream_lines.parquet"
TWEET_FILE = "tweets.parquet"


class StreamJob:
    """One streaming job: its folder, its ingest sink and its handler."""

    def __init__(self, spark: SparkSession, root: str, name: str, work: str | None = None,
                 file_glob: str = LINE_FILE, max_files_per_trigger: int | None = None):
        self.spark, self.root = spark, root
        self.inp = Inputs(spark, root)
        self.work = work or new_work_dir(spark, name)
        self.file_glob, self.max_files = file_glob, max_files_per_trigger

    def ingest(self, handler=None) -> StreamIngest:
        return StreamIngest(self.spark, f"{self.work}/ingest", self.inp.tables.producer_runs, self.inp.n_runs, handler)

    def run(self, sink) -> None:
        """Catch up with the stream. Batches are dispatched once all lines are in, so that they run in order."""
        stream = line_stream(self.spark, self.root, self.file_glob, self.max_files)
        ingests = isinstance(sink, StreamIngest)
        run_until_caught_up(stream, sink.ingest if ingests else sink, f"{self.work}/checkpoint")
        if ingests:
            sink.dispatch()


def ingest_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, root, "ingest")
    sink = job.ingest()
    job.run(sink)
    return sink.records()


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, root, "ingest")
    sink = job.ingest()
    job.run(sink)
    return sink.rejects()


def dispatch_log(sink: StreamIngest) -> DataFrame:
    d = sink.dispatched().where(F.col("n_rows") > 0)
    pos = F.row_number().over(Window.partitionBy("run_id").orderBy("batch_id")).cast("bigint")
    return d.select("run_id", "batch_id", "n_rows", pos.alias("position"))


def micro_batch_dispatch(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, root, "dispatch")
    sink = job.ingest(lambda *args: None)
    job.run(sink)
    return dispatch_log(sink)


def train_multinomial(spark: SparkSession, root: str, work: str | None = None, **kw) -> StreamJob:
    job = StreamJob(spark, root, "multinomial", work, **kw)
    job.run(job.ingest(VersionTrainer(spark, f"{job.work}/model", job.inp.lexicon)))
    return job


def _trained_versions(spark: SparkSession, root: str) -> VersionStore:
    return VersionStore(spark, f"{train_multinomial(spark, root).work}/model")


def train_multinomial_stream(spark: SparkSession, root: str) -> DataFrame:
    return _trained_versions(spark, root).load("multinomial")[0]


def save_model_versions(spark: SparkSession, root: str) -> DataFrame:
    return _trained_versions(spark, root).catalogue()


def model_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each saved version holds: the new totals of the buckets that its batch touched."""
    store = _trained_versions(spark, root)
    return store.changes().join(store.catalogue(), "version").select("version", "run_id", "batch_id", "label", "bucket", "total")


class Stopped(RuntimeError):
    """Training was stopped on purpose."""


def resume_multinomial_after_stop(spark: SparkSession, root: str, stop_after: int = 3) -> DataFrame:
    """The model of a training that stops after some batches and is started again on the same folders."""
    work = new_work_dir(spark, "resume")
    job = StreamJob(spark, root, "resume", work)
    trainer = VersionTrainer(spark, f"{work}/model", job.inp.lexicon, batches_at_once=stop_after)
    left = iter((True,))

    class StopsPartWay:
        batches_at_once = stop_after

        def learn(self, *group) -> None:
            if not next(left, False):
                raise Stopped
            trainer.learn(*group)

    try:
        job.run(job.ingest(StopsPartWay()))
    except Stopped:
        pass
    train_multinomial(spark, root, work)
    return VersionStore(spark, f"{work}/model").load("multinomial")[0]


def load_latest_model(spark: SparkSession, root: str) -> DataFrame:
    return _trained_versions(spark, root).load("multinomial")[0]


def model_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per saved version and class: records merged and unit-scaled mass."""
    store = _trained_versions(spark, root)
    added = store.changes().groupBy("version", "label").agg(
        F.sum(F.when(F.col("bucket") == -1, F.col("added"))).alias("n_rows"), F.sum(F.when(F.col("bucket") >= 0, F.col("added"))).alias("mass"))
    grid = store.catalogue().select("version", "run_id", "batch_id", F.explode(F.array(F.lit(0), F.lit(4))).alias("label"))
    so_far = Window.partitionBy("label").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0.0))
    return grid.join(added, ["version", "label"], "left").select(
        "version", "run_id", "batch_id", "label", F.round(total("n_rows")).cast("bigint").alias("n_rows"), total("mass").alias("mass"))


def _train_logistic(spark: SparkSession, root: str) -> StreamJob:
    job = StreamJob(spark, root, "logistic")
    trainer = jobs.LogisticTrainer(spark, f"{job.work}/model", job.inp.lexicon)
    job.run(job.ingest(trainer))
    return job


def train_logistic_stream(spark: SparkSession, root: str) -> DataFrame:
    return ModelStore(spark, f"{_train_logistic(spark, root).work}/model").load("logistic")[0]


def _bernoulli_holdout(spark: SparkSession, root: str) -> StreamJob:
    job = StreamJob(spark, root, "bernoulli-holdout")
    trainer = jobs.BernoulliHoldoutTrainer(spark, f"{job.work}/model", f"{job.work}/out", job.inp.lexicon,
                                           job.inp.tables.producer_runs)
    job.run(job.ingest(trainer))
    return job


def train_bernoulli_holdout_stream(spark: SparkSession, root: str) -> DataFrame:
    job = _bernoulli_holdout(spark, root)
    return spark.read.parquet(f"{job.work}/out/summary/*")


def write_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    job = _bernoulli_holdout(spark, root)
    return spark.read.parquet(f"{job.work}/out/metrics").select(
        "model", F.col("batch_size").cast("int"), F.col("run_id").cast("bigint"), F.col("batch_id").cast("bigint"),
        "n_rows", "accuracy", "precision", "recall",
    )


def _train_mlp(spark: SparkSession, root: str) -> StreamJob:
    job = StreamJob(spark, root, "mlp-holdout")
    trainer = jobs.MLPHoldoutTrainer(spark, f"{job.work}/model", f"{job.work}/out", job.inp.lexicon)
    job.run(job.ingest(trainer))
    return job


def train_mlp_holdout_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{_train_mlp(spark, root).work}/out/summary/*")


def cluster_kmeans_stream(spark: SparkSession, root: str) -> DataFrame:
    job = StreamJob(spark, root, "kmeans")
    handler = jobs.KMeansStream(spark, f"{job.work}/out", job.inp.lexicon)
    job.run(job.ingest(handler))
    return spark.read.parquet(f"{job.work}/out/metrics/*")


def _saved_static_model(spark: SparkSession, root: str, kind: str, work: str) -> str:
    """Fit on all training records and save it as version 1 of a model folder."""
    inp = Inputs(spark, root)
    train = inp.record_vectors(mode="train")
    model = fit_multinomial(train) if kind == "multinomial" else fit_bernoulli(train)
    n = inp.records().where("mode = 'train'").count()
    path = f"{work}/model"
    ModelStore(spark, path).save(1, model, dict(run_id=None, batch_id=None, kind=kind, width=DEFAULT_WIDTH,
                                                signed=False, normalized=kind == "multinomial", n_rows=n))
    return path


def _evaluate(spark: SparkSession, root: str, kind: str, sink_cls=jobs.Evaluator, model_dir: str | None = None) -> StreamJob:
    job = StreamJob(spark, root, f"evaluate-{kind}")
    model_dir = model_dir or _saved_static_model(spark, root, kind, job.work)
    handler = sink_cls(spark, model_dir, f"{job.work}/out", job.inp.lexicon, kind)
    job.run(job.ingest(handler))
    return job


def _metrics_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("run_id").cast("bigint"), F.col("batch_id").cast("bigint"), "n_rows", "accuracy", "precision", "recall"
    )


def evaluate_multinomial_test_stream(spark: SparkSession, root: str) -> DataFrame:
    job = _evaluate(spark, root, "multinomial")
    return _metrics_table(spark, f"{job.work}/out/metrics")


def evaluate_bernoulli_test_stream(spark: SparkSession, root: str) -> DataFrame:
    job = _evaluate(spark, root, "bernoulli")
    return _metrics_table(spark, f"{job.work}/out/metrics")


def _with_confusion(spark: SparkSession, out: str) -> DataFrame:
    """Metrics and the four confusion counts per batch, label 0 as the positive class."""
    def cell(label: int, prediction: int):
        return F.sum(F.when((F.col("label") == label) & (F.col("prediction") == prediction), F.col("n_rows")))

    cells = spark.read.parquet(f"{out}/confusion").groupBy(F.col("run_id").cast("bigint"), F.col("batch_id").cast("bigint")).agg(
        cell(0, 0).alias("tp"), cell(0, 4).alias("fn"), cell(4, 0).alias("fp"), cell(4, 4).alias("tn"))
    return _metrics_table(spark, f"{out}/metrics").join(cells.toDF("run_id", "batch_id", "tp", "fn", "fp", "tn"), ["run_id", "batch_id"])


def evaluate_logistic_test_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per test batch: how the logistic model does that the training stream leaves."""
    model = f"{_train_logistic(spark, root).work}/model"
    return _with_confusion(spark, f"{_evaluate(spark, root, 'logistic', model_dir=model).work}/out")


def evaluate_mlp_test_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per test batch: how the perceptron does that the training stream leaves."""
    model = f"{_train_mlp(spark, root).work}/model"
    return _with_confusion(spark, f"{_evaluate(spark, root, 'mlp', model_dir=model).work}/out")


def evaluate_kmeans_test_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per test batch: agreement of labels with two centres carried through all training batches."""
    model = f"{new_work_dir(spark, 'shared-centres')}/model"
    centres = fit_shared_centres(Inputs(spark, root))
    if centres is not None:
        ModelStore(spark, model).save(1, centres, dict(run_id=None, batch_id=None, kind="kmeans", width=DEFAULT_WIDTH,
                                                       signed=True, normalized=True, n_rows=None))
    m = _with_confusion(spark, f"{_evaluate(spark, root, 'kmeans', model_dir=model).work}/out")
    return m.select("run_id", "batch_id", "n_rows", F.col("accuracy").alias("accuracy_raw"),
                    F.greatest("accuracy", 1 - F.col("accuracy")).alias("accuracy_aligned"), "precision", "recall", "tp", "fn", "fp", "tn")


def live_evaluation(spark: SparkSession, root: str, work: str | None = None, **kw) -> tuple[StreamJob, LiveEvaluation]:
    job = StreamJob(spark, root, "live-evaluation", work, **kw)
    return job, LiveEvaluation(spark, f"{job.work}/live", job.inp.tables.producer_runs, job.inp.lexicon, job.inp.n_runs)


def evaluate_live_model_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per test batch: how the multinomial model does that training had reached when the batch arrived."""
    job, sink = live_evaluation(spark, root)
    job.run(sink)
    return sink.metrics()


def stream_predictions_sink(spark: SparkSession, root: str) -> DataFrame:
    job = _evaluate(spark, root, "multinomial", jobs.PredictionSink)
    return spark.read.parquet(f"{job.work}/out/predictions").select(
        F.col("run_id").cast("bigint"), F.col("batch_id").cast("bigint"), "row_id", "label", "prediction", "margin"
    )


def running_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running label totals kept in the stream's state store, snapshotted per trigger."""
    work = new_work_dir(spark, "class-counts")
    out = f"{work}/totals"

    def sink(df: DataFrame, epoch_id: int) -> None:
        running.running_totals(df).write.mode("overwrite").parquet(out)

    stream = running.batch_counts(line_stream(spark, root, LINE_FILE))
    (stream.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out)


def language_drift_watch(spark: SparkSession, root: str, work: str | None = None, **kw) -> DataFrame:
    """Per batch: how many of its words the training data lacks, and how surprising its wording is."""
    job = StreamJob(spark, root, "language-drift", work, **kw)
    counts = TokenCounts(spark, f"{job.work}/token-counts", job.inp.lexicon)
    job.run(job.ingest(counts))
    report = f"{job.work}/drift"
    write_part(drift(counts.read()), report)
    return spark.read.parquet(report)


def save_corpus_model(spark: SparkSession, root: str, path: str) -> None:
    """Fit the multinomial model on the labelled training tweets and save it as version 1 of a model folder."""
    inp = Inputs(spark, root)
    train = inp.tweets().where((F.col("split") == "train") & F.col("score").isin(*VALID))
    train = train.select("tweet_id", F.col("score").cast("int").alias("label"), F.col("tweet").alias("text"))
    ModelStore(spark, path).save(1, fit_multinomial(vectors_of(train, TWEET_KEY, inp.lexicon, partitioned=True)), dict(
        run_id=None, batch_id=None, kind="multinomial", width=DEFAULT_WIDTH, signed=False, normalized=True, n_rows=train.count()))


def follow_hashtags(spark: SparkSession, folder: str, sink: HashtagSentiment, checkpoint: str, file_glob: str = TWEET_FILE,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the tweets that have come since the last call with the same checkpoint; returns the whole trend."""
    run_until_caught_up(tweet_stream(spark, folder, file_glob, max_files_per_trigger), sink, checkpoint)
    return sink.trend()


def hashtag_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag and day: how positive its tweets are, against the week before."""
    work = new_work_dir(spark, "hashtags")
    save_corpus_model(spark, root, f"{work}/model")
    sink = HashtagSentiment(spark, f"{work}/model", f"{work}/scored", Inputs(spark, root).lexicon)
    return follow_hashtags(spark, root, sink, f"{work}/checkpoint")
