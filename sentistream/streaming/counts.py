"""Running per-label record totals per producer run, as Structured Streaming state.

Each line is reduced, without a shuffle, to its label counts. A streaming
aggregation keyed by (run_id, seq) keeps, in the query's checkpointed state
store, the counts of the earliest received copy of each batch, so replays and
late lines never change totals. The sink turns the aggregated state (one row
per batch) into running totals per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.sources import payload


def line_label_counts(lines: DataFrame) -> DataFrame:
    """Per usable line: run_id, seq, received_at, line_id and its counts of labels 0 and 4."""
    parsed = payload.parse_lines(lines).where(F.col("ok") & F.col("seq").isNotNull())

    def count(label: int):
        return F.size(F.filter("entries", lambda e: payload.parse_label(e["label_raw"]) == label)).cast("bigint")

    return parsed.select("run_id", "seq", "received_at", "line_id", count(0).alias("n0"), count(4).alias("n4"))


def batch_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the earliest copy's label counts per (run_id, seq)."""
    first = F.min(F.struct("received_at", "line_id", "n0", "n4")).alias("first")
    return line_label_counts(lines).groupBy("run_id", "seq").agg(first).select(
        "run_id", F.col("seq").alias("batch_id"), F.col("first.n0").alias("n0"), F.col("first.n4").alias("n4")
    )


def running_totals(batches: DataFrame) -> DataFrame:
    """Cumulative counts through each run's batches (one row per batch in)."""
    upto = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return batches.where((F.col("n0") + F.col("n4")) > 0).select(
        "run_id", "batch_id",
        F.sum("n0").over(upto).alias("n_label0"),
        F.sum("n4").over(upto).alias("n_label4"),
    )
