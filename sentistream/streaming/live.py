"""Score each test batch with the multinomial model as it stood when the batch arrived.

``LiveEvaluation`` is a ``foreachBatch`` function over producer lines. Only the
arrival times in the data decide which training batches a model holds. A line
that is read late therefore changes the results of all test batches that
arrived after it, and these are scored again. Of several copies of a line the
earliest received counts, whenever it is read; it takes the place of a later
one, whose records no longer count.

All state lies in folders named by epoch, which a repeated epoch rewrites, and
an epoch reads only those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.operators import snapshots
from sentistream.operators.lexicon import Lexicon
from sentistream.operators.metrics import classification_metrics
from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.plans.inputs import vectors_of
from sentistream.sources import payload
from sentistream.streaming.store import read_or_empty, write_part

LINES = "line_id bigint, run_id bigint, seq bigint, mode string, arrived bigint, epoch int"
COUNTS = "bucket int, k0 bigint, m0 double, k4 bigint, m4 double, epoch int"
METRICS = "line_id bigint, run_id bigint, seq bigint, n_model bigint, n_rows bigint, accuracy double, precision double, recall double, epoch int"
TEST_ROW = ["line_id", "row_id", "label"]


class LiveEvaluation:
    def __init__(self, spark: SparkSession, store: str, runs: DataFrame, lexicon: Lexicon, n_runs_bound: int):
        self.spark, self.store = spark, store.rstrip("/")
        self.runs, self.lexicon = runs.select("run_id", "mode"), lexicon
        self.n_runs_bound = n_runs_bound

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        table = read_or_empty(self.spark, f"{self.store}/{name}", schema)
        return table if before is None else table.where(F.col("epoch") < before)

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        write_part(df, f"{self.store}/{name}/epoch={epoch}")

    def counted(self, before: int | None = None) -> DataFrame:
        """The earliest received copy of each line: its metadata, one row per logical batch."""
        copies = Window.partitionBy("run_id", "seq").orderBy("arrived", "line_id")
        return self._read("lines", LINES, before).withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")

    def metrics(self) -> DataFrame:
        """The newest result of each test batch: run_id, batch_id, n_model, n_rows, accuracy, precision, recall."""
        newest = Window.partitionBy("line_id").orderBy(F.col("epoch").desc())
        scored = self._read("metrics", METRICS).withColumn("age", F.row_number().over(newest)).where("age = 1")
        return scored.join(self.counted().select("line_id"), "line_id", "left_semi").select(
            "run_id", F.col("seq").alias("batch_id"), "n_model", "n_rows", "accuracy", "precision", "recall")

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        lines = payload.spread(lines).persist()
        try:
            replaced = self._add_lines(lines, epoch)
            self._add_rows(lines, epoch)
        finally:
            lines.unpersist()
        self._score(epoch, replaced)

    def _add_lines(self, lines: DataFrame, epoch: int) -> bool:
        """Note the lines that count for now; says whether any takes the place of a known one."""
        modes = broadcast_if_bounded(self.runs, self.n_runs_bound)
        new = payload.line_status(lines).where("counted").join(modes, "run_id", "left").select(
            "line_id", "run_id", "seq", "mode", F.unix_micros("received_at").alias("arrived"))
        known = self.counted(epoch).select("run_id", "seq", F.struct("arrived", "line_id").alias("known"))
        first = new.join(known, ["run_id", "seq"], "left").where(F.col("known").isNull() | (F.struct("arrived", "line_id") < F.col("known")))
        self._write(first.withColumn("replaces", F.col("known").isNotNull()).drop("known"), "lines", epoch)
        return not self.spark.read.parquet(f"{self.store}/lines/epoch={epoch}").where("replaces").isEmpty()

    def _add_rows(self, lines: DataFrame, epoch: int) -> None:
        """Keep the bucket counts of each new training batch, and the bucket rows of each new test record."""
        new = self.spark.read.parquet(f"{self.store}/lines/epoch={epoch}").select("line_id", "mode")
        new = broadcast_if_bounded(new, new.count())
        entries = payload.explode_entries(payload.parse_lines(lines.join(new, "line_id", "left_semi")), "line_id")
        records = entries.withColumn("label", payload.parse_label(F.col("label_raw"))).where(payload.entry_reason().isNull())
        records = records.select("line_id", payload.row_id().alias("row_id"), "label", "text").join(new, "line_id")
        rows = snapshots.bucket_rows(vectors_of(records, ["line_id", "row_id"], self.lexicon, carry=("label", "mode")), *TEST_ROW, "mode").persist()
        self._write(snapshots.count_rows(rows.where("mode = 'train'"), "line_id"), "counts", epoch)
        self._write(rows.where("mode = 'test'").drop("mode"), "tests", epoch)
        rows.unpersist()

    def _score(self, epoch: int, replaced: bool) -> None:
        """Score the test batches whose model this epoch completes or changes, and keep the model of all batches so far."""
        counted = self.counted(epoch + 1).persist()
        train, new = F.col("mode") == "train", F.col("epoch") == epoch
        seen = counted.agg(F.max(F.when(train & ~new, F.col("arrived"))).alias("newest_before"), F.min(F.when(new, F.col("arrived"))).alias("first_new"),
                           F.min(F.when(train & new, F.col("arrived"))).alias("changed_from"), F.max(F.when(train, F.col("arrived"))).alias("newest")).first()
        counts = self._read("counts", f"line_id bigint, {COUNTS}", epoch + 1).drop("epoch")
        columns = ["step", "bucket", *snapshots.COUNTS]
        batches = counted.where(train).select("line_id", F.col("arrived").alias("step"), "epoch")
        if not replaced and seen.newest_before is not None and seen.first_new is not None and seen.newest_before < seen.first_new:
            # all is in order: what came before this epoch is one model, no larger than the number of buckets
            model = self._read("model", COUNTS).where(F.col("epoch") == epoch - 1).withColumn("step", F.lit(seen.newest_before)).select(columns)
            steps = model.unionByName(counts.join(batches.where(new), "line_id").select(columns))
        else:
            steps = counts.join(batches, "line_id").select(columns)
        self._write(steps.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in snapshots.COUNTS)), "model", epoch)
        changed = F.lit(False) if seen.changed_from is None else F.col("arrived") > seen.changed_from
        due = counted.where((F.col("mode") == "test") & (new | changed)).select("line_id", "run_id", "seq", (F.col("arrived") - 1).alias("at"))
        tests = self._read("tests", "line_id bigint, row_id bigint, label int, bucket int, value double, epoch int", epoch + 1).drop("epoch")
        tests = tests.join(broadcast_if_bounded(due, due.count()), "line_id")
        batch = ["line_id", "run_id", "seq"]
        history = snapshots.running_history(steps, tests, [])
        scored = snapshots.predictions(tests, snapshots.counts_asked_for(history), ["at"], [*batch, "row_id", "label"], [snapshots.Rule("mnb")])
        metrics = classification_metrics(scored, [*batch, "n_model"])
        known = [F.when(F.col("n_model") > 0, F.col(c)).alias(c) for c in ("accuracy", "precision", "recall")]
        self._write(metrics.select(*batch, "n_model", "n_rows", *known), "metrics", epoch)
        counted.unpersist()
