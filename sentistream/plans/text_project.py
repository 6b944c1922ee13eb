"""The whole project on plain text files: train, evaluate, log, and chart the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.operators import bayes
from sentistream.operators.metrics import classification_metrics
from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.plans.inputs import RECORD_KEY, Inputs, vectors_of
from sentistream.plans.models import fit_bernoulli, fit_multinomial
from sentistream.session import materialize, new_work_dir
from sentistream.sources import payload, text_files
from sentistream.streaming.source import run_until_caught_up
from sentistream.streaming.store import write_part

MEASURES = ("accuracy", "precision", "recall")


def text_records(lines: DataFrame, runs: DataFrame, n_runs_bound: int) -> DataFrame:
    """Records of payload lines in text files ``run_id=<id>/...``; a line's place is its batch.

    A line that equals an earlier one of its file is a replay.
    """
    copies = Window.partitionBy("file_path", "digest").orderBy("place")
    placed = materialize(text_files.placed(lines).where("value != ''"), "payload-lines")
    first = placed.select("file_path", "place", F.sha2("value", 256).alias("digest")).withColumn("copy", F.row_number().over(copies))
    again = materialize(first.where("copy > 1").select("file_path", "place"), "replays")
    once = placed.join(broadcast_if_bounded(again, again.count()), ["file_path", "place"], "left_anti")
    numbered = once.select(text_files.from_path("run_id").cast("bigint").alias("run_id"), F.col("place").alias("seq"), "value")
    return payload.entry_records(payload.explode_entries(payload.parse_lines(numbered), "run_id", "seq"), runs, n_runs_bound)


def write_metric_logs(metrics: DataFrame, folder: str) -> None:
    """Write a text log for each run and model: accuracy, precision and recall in turn, one number per line."""
    numbers = F.posexplode(F.array(*(F.col(m).cast("string") for m in MEASURES))).alias("measure", "value")
    text_files.write_ordered_text(metrics.select("run_id", "model", "batch_id", numbers), folder, ["run_id", "model"], ["batch_id", "measure"])


def logged_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of both models for each batch in the logs of a folder: run_id, position, mnb, bnb."""
    lines = text_files.placed(text_files.text_lines(spark, folder)).where(F.col("place") % len(MEASURES) == 0)
    rows = lines.select(text_files.from_path("run_id").cast("bigint").alias("run_id"), text_files.from_path("model").alias("model"),
                        F.floor(F.col("place") / len(MEASURES)).alias("position"), F.col("value").cast("double").alias("accuracy"))
    return rows.groupBy("run_id", "position").pivot("model", ["mnb", "bnb"]).agg(F.first("accuracy"))


def chart_from_text(spark: SparkSession, root: str, lines_folder: str) -> DataFrame:
    """Accuracy of both naive Bayes models by samples seen, from payload lines in text files.

    The lines are read as a stream. ``root`` holds the tables of runs and words.
    """
    inp, work = Inputs(spark, root), new_work_dir(spark, "text-project")

    def ingest(lines: DataFrame, epoch: int) -> None:
        write_part(text_records(lines, inp.tables.producer_runs, inp.n_runs), f"{work}/records/epoch={epoch}")

    run_until_caught_up(text_files.text_line_stream(spark, lines_folder), ingest, f"{work}/checkpoint")
    records = spark.read.parquet(f"{work}/records").drop("epoch")
    vectors = materialize(vectors_of(records, RECORD_KEY, inp.lexicon, carry=("label", "mode")), "record-vectors")
    train, test = vectors.where("mode = 'train'"), vectors.where("mode = 'test'")
    keys = [*RECORD_KEY, "label"]
    mnb = bayes.multinomial_predict(bayes.multinomial_inputs(test), keys, fit_multinomial(train)).withColumn("model", F.lit("mnb"))
    bnb = bayes.bernoulli_predict(bayes.bernoulli_inputs(test), keys, fit_bernoulli(train)).withColumn("model", F.lit("bnb"))
    write_metric_logs(classification_metrics(mnb.unionByName(bnb), ["run_id", "model", "batch_id"]), f"{work}/logs")
    sizes = broadcast_if_bounded(inp.tables.producer_runs.select("run_id", "batch_size"), inp.n_runs)
    return logged_accuracy(spark, f"{work}/logs").join(sizes, "run_id").select("run_id", "position", (F.col("position") * F.col("batch_size")).alias("sample_offset"), "mnb", "bnb")
