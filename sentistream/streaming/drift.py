"""How unusual the wording of each batch is for the training data.

Batches leave their token counts in a table as they arrive, one partition per
batch, which a repeated dispatch rewrites. The report compares each batch with
the training tokens of all other batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.operators.lexicon import Lexicon
from sentistream.plans.inputs import RECORD_KEY, tokens_of
from sentistream.streaming.jobs import write_metrics
from sentistream.streaming.store import read_or_empty

BATCH = ["run_id", "batch_id"]
COUNTS = "mode string, token string, n bigint, run_id bigint, batch_id bigint"


class TokenCounts:
    """Keeps how often each batch uses each feature token."""

    def __init__(self, spark: SparkSession, path: str, lexicon: Lexicon):
        self.spark, self.path, self.lexicon = spark, path, lexicon

    def evaluate(self, records: DataFrame) -> None:
        tokens = tokens_of(records, RECORD_KEY, self.lexicon, carry=("mode",))
        counts = tokens.groupBy(*BATCH, "mode", "token").agg(F.count("token").alias("n"))  # no token at all: one row with 0
        write_metrics(counts.repartition(*BATCH), self.path, BATCH)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, COUNTS).withColumns({c: F.col(c).cast("bigint") for c in BATCH})


def drift(counts: DataFrame) -> DataFrame:
    """``run_id, batch_id, mode, n_tokens, unseen_share, surprise`` from each batch's token counts.

    ``surprise`` is the mean number of bits of a token under the add-one
    smoothed counts of the training tokens of all other batches. It and
    ``unseen_share`` are null where either side has no tokens.
    """
    train = counts.where("mode = 'train' and n > 0")
    totals = train.groupBy("token").agg(F.sum("n").alias("total"))
    everything = totals.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("all_tokens"), F.count("*").alias("all_distinct"))
    own = F.when(F.col("mode") == "train", F.col("n")).otherwise(0)
    known = counts.join(totals, "token", "left").withColumn("own", own).withColumn("others", F.coalesce("total", F.lit(0)) - own)
    batches = known.groupBy(*BATCH, "mode").agg(
        F.sum("n").alias("n_tokens"), F.sum("own").alias("own"), F.count_if((F.col("own") > 0) & (F.col("others") == 0)).alias("own_distinct"),
        F.sum(F.when(F.col("others") == 0, F.col("n")).otherwise(0)).alias("unseen"), F.sum(F.col("n") * F.log2(F.col("others") + 1)).alias("bits"))
    k, v = F.col("all_tokens") - F.col("own"), F.col("all_distinct") - F.col("own_distinct")
    comparable = (F.col("n_tokens") > 0) & (k > 0)
    return batches.crossJoin(F.broadcast(everything)).select(  # a single row
        *BATCH, "mode", "n_tokens", F.when(comparable, F.col("unseen") / F.col("n_tokens")).alias("unseen_share"),
        F.when(comparable, F.log2(k + v + 1) - F.col("bits") / F.col("n_tokens")).alias("surprise"))
