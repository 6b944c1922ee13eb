"""Exactly-once ingest of producer lines and in-order dispatch of logical batches.

``StreamIngest.ingest`` is a ``foreachBatch`` function. For each micro-batch
(epoch) it decides which lines count for now (seq known, payload well formed, no
earlier received copy of the same run_id and seq known) and writes their
metadata, their records and the rejects under folders keyed by the epoch. A
replayed epoch rewrites the same folders. When an earlier received copy is read
later, it takes the place of the one that counted until then: tables are read
through the list of lines that count.

``dispatch`` hands every logical batch not yet dispatched to the per-batch
handler, in order of run_id then batch_id, and records it only after the handler
has finished, so a restart resumes with the first unfinished batch. A stream
that catches up and stops ingests everything first, so that batches run in
order however their lines were spread over epochs. A stream that keeps running
calls the object itself, which dispatches after each epoch what has come so far.

Stream progress (which files were read) lives in the query's checkpoint;
everything else lives under ``store``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.sources import payload
from sentistream.session import materialize
from sentistream.streaming.store import read_or_empty, read_or_none, write_part

BatchHandler = Callable[[DataFrame, int, int, str, int], None]

LINES_SCHEMA = "line_id bigint, run_id bigint, seq bigint, received_at timestamp, epoch int"
DISPATCHED_SCHEMA = "run_id bigint, batch_id bigint, mode string, n_rows bigint"


class StreamIngest:
    def __init__(self, spark: SparkSession, store: str, runs: DataFrame, n_runs_bound: int,
                 handler: BatchHandler | None = None):
        self.spark = spark
        self.store = store.rstrip("/")
        self.runs = runs.select("run_id", "mode")
        self.n_runs_bound = n_runs_bound
        self.handler = handler

    # --- tables ------------------------------------------------------------
    @property
    def records_path(self) -> str:
        return f"{self.store}/records"

    @property
    def rejects_path(self) -> str:
        return f"{self.store}/rejects"

    @property
    def dispatched_path(self) -> str:
        return f"{self.store}/dispatched"

    def lines(self, before: int | None = None) -> DataFrame:
        """Lines that counted when they were read, and whether they still do: one row per copy of a logical batch."""
        known = read_or_empty(self.spark, f"{self.store}/lines", LINES_SCHEMA)
        copies = Window.partitionBy("run_id", "seq").orderBy("received_at", "line_id")
        known = known if before is None else known.where(F.col("epoch") < before)
        return known.withColumn("counts", F.row_number().over(copies) == 1)

    def counted_lines(self, before: int | None = None) -> DataFrame:
        return self.lines(before).where("counts").drop("counts")

    def _replaced(self) -> DataFrame:
        """Lines that an earlier received copy has replaced; seldom any."""
        replaced = materialize(self.lines().where("not counts").select("line_id", "run_id", "seq"), "replaced")
        return broadcast_if_bounded(replaced, replaced.count())

    def records(self, epochs: set[int] | None = None) -> DataFrame:
        """Records of the lines that count, of some epochs or all."""
        df = read_or_none(self.spark, self.records_path)
        if df is None:
            return self.spark.createDataFrame([], "run_id bigint, batch_id bigint, row_id bigint, mode string, label int, text string")
        df = df if epochs is None else df.where(F.col("epoch").isin(*epochs))
        return df.join(self._replaced().select("line_id"), "line_id", "left_anti").drop("line_id", "epoch")

    def rejects(self) -> DataFrame:
        df = read_or_none(self.spark, self.rejects_path)
        if df is None:
            return self.spark.createDataFrame([], "line_id bigint, run_id bigint, seq bigint, row_key string, reason string")
        replaced = self._replaced()
        late = replaced.select("*", F.lit(None).cast("string").alias("row_key"), F.lit("replay").alias("reason"))
        return df.drop("epoch").join(replaced.select("line_id"), "line_id", "left_anti").unionByName(late)

    def dispatched(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.dispatched_path}/*", DISPATCHED_SCHEMA)

    # --- one micro-batch -----------------------------------------------------
    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        self.ingest(lines, epoch_id)
        self.dispatch()

    def ingest(self, lines: DataFrame, epoch_id: int) -> None:
        lines = payload.spread(lines).persist()
        try:
            self._ingest(lines, epoch_id)
        finally:
            lines.unpersist()

    def _ingest(self, lines: DataFrame, epoch_id: int) -> None:
        copy = F.struct("received_at", "line_id")
        earlier = self.counted_lines(epoch_id).select("run_id", "seq", copy.alias("known"))
        status = payload.line_status(lines)
        fresh = status.where("counted").join(earlier, ["run_id", "seq"], "left").where(F.col("known").isNull() | (copy < F.col("known")))
        path = f"{self.store}/lines/epoch={epoch_id}"
        write_part(fresh.select("line_id", "run_id", "seq", "received_at"), path)
        counted = self.spark.read.parquet(path).select("line_id")
        counted = broadcast_if_bounded(counted, counted.count())

        parsed = payload.parse_lines(lines.join(counted, "line_id", "left_semi"))
        entries = payload.explode_entries(parsed, "line_id", "run_id", "seq").withColumn(
            "label", payload.parse_label(F.col("label_raw"))
        ).persist()
        modes = broadcast_if_bounded(self.runs, self.n_runs_bound)
        records = entries.where(payload.entry_reason().isNull()).join(modes, "run_id", "left").select(
            "line_id", "run_id", F.col("seq").alias("batch_id"), payload.row_id().alias("row_id"),
            "mode", "label", "text",
        )
        write_part(records, f"{self.records_path}/epoch={epoch_id}")

        line_rejects = status.join(counted, "line_id", "left_anti").select(
            "line_id", "run_id", "seq", F.lit(None).cast("string").alias("row_key"),
            F.when(F.col("seq").isNull(), "null_seq").when(~F.col("ok"), "bad_payload").otherwise("replay").alias("reason"),
        )
        entry_rejects = entries.select("line_id", "run_id", "seq", "row_key", payload.entry_reason().alias("reason")).where("reason is not null")
        write_part(line_rejects.unionByName(entry_rejects), f"{self.rejects_path}/epoch={epoch_id}")
        entries.unpersist()

    # --- dispatch ------------------------------------------------------------
    def pending(self) -> list[tuple[int, int, str, int]]:
        """Counted batches not yet dispatched, in order: (run_id, seq, mode, epoch).

        One entry per logical batch: this is batch metadata, never records.
        """
        done = self.dispatched().select("run_id", F.col("batch_id").alias("seq"))
        todo = self.counted_lines().join(done, ["run_id", "seq"], "left_anti")
        todo = todo.join(broadcast_if_bounded(self.runs, self.n_runs_bound), "run_id", "left")
        return [(r.run_id, r.seq, r.mode, r.epoch) for r in todo.orderBy("run_id", "seq").collect()]

    def dispatch(self) -> None:
        """Run the handler on every pending batch in order, and record each as dispatched when it is done.

        Records are read from the epoch folder that holds the batch, so a batch
        costs a scan of its own epoch, not of everything ingested so far. A
        handler with a ``prepare`` method turns an epoch's records into its
        per-record input (features, holdout flags) once, for all the epoch's
        batches; each batch then only filters the prepared table.
        Handlers skip batches whose output already exists, so a dispatch
        replayed after a failure repeats no work. Batches without records are
        recorded but never handed over. A handler with an ``evaluate`` method, for which
        batches don't depend on each other, gets an epoch's pending records at once.
        One with a ``learn`` method gets the records of ``batches_at_once`` batches and their order.
        A batch stays as it was dispatched if an earlier copy of its line is read afterwards.
        """
        todo = self.pending() if self.handler is not None else []
        if not todo:
            return
        sizes = self._record_empty(todo)
        todo = [t for t in todo if t[:2] in sizes]
        if hasattr(self.handler, "evaluate"):
            self._dispatch_together(todo)
            return
        if hasattr(self.handler, "learn"):
            for i in range(0, len(todo), self.handler.batches_at_once):
                group = todo[i : i + self.handler.batches_at_once]
                batches = [(*t[:3], sizes[t[:2]]) for t in group]
                self.handler.learn(self.records({t[3] for t in group}), batches)
                self._record(batches, f"to={group[-1][0]}_{group[-1][1]}")
            return
        epochs: dict[int, DataFrame] = {}
        try:
            for run_id, batch_id, mode, epoch in todo:
                if epoch not in epochs:
                    recs = self._epoch_records(epoch)
                    prepare = getattr(self.handler, "prepare", None)
                    epochs[epoch] = materialize(prepare(recs), "prepared") if prepare else recs.persist()
                batch = epochs[epoch].where((F.col("run_id") == run_id) & (F.col("batch_id") == batch_id))
                n_rows = sizes[run_id, batch_id]
                self.handler(batch, run_id, batch_id, mode, n_rows)
                self._record([(run_id, batch_id, mode, n_rows)], f"b={run_id}_{batch_id}")
        finally:
            for df in epochs.values():
                df.unpersist()

    def _epoch_records(self, epoch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.records_path}/epoch={epoch}").drop("line_id")

    def _record(self, rows: list[tuple[int, int, str, int]], part: str) -> None:
        write_part(self.spark.createDataFrame(rows, DISPATCHED_SCHEMA), f"{self.dispatched_path}/{part}")

    def _record_empty(self, todo: list[tuple[int, int, str, int]]) -> dict[tuple[int, int], int]:
        """Record the batches without records, and give the size of all others."""
        sizes = {}
        for epoch in sorted({t[3] for t in todo}):
            here = [t for t in todo if t[3] == epoch]
            found = {(r.run_id, r.batch_id): r["count"] for r in self._epoch_records(epoch).groupBy("run_id", "batch_id").count().collect()}
            sizes |= {t[:2]: found[t[:2]] for t in here if t[:2] in found}
            empty = [(*t[:3], 0) for t in here if t[:2] not in found]
            if empty:
                self._record(empty, f"empty={epoch}")
        return sizes

    def _dispatch_together(self, todo: list[tuple[int, int, str, int]]) -> None:
        for epoch in sorted({t[3] for t in todo}):
            batches = self.spark.createDataFrame([t[:2] for t in todo if t[3] == epoch], "run_id bigint, batch_id bigint")
            recs = self._epoch_records(epoch).join(broadcast_if_bounded(batches, len(todo)), ["run_id", "batch_id"], "left_semi")
            self.handler.evaluate(recs)
            sizes = recs.groupBy("run_id", "batch_id", "mode").agg(F.count("*").alias("n_rows"))
            write_part(sizes, f"{self.dispatched_path}/epoch={epoch}")
