"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
only declare the scan; column pruning and filter pushdown are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEETS = "tweets"
PRODUCER_RUNS = "producer_runs"
STREAM_LINES = "stream_lines"
METRIC_LINES = "metric_lines"
NOUN_LEMMAS = "noun_lemmas"
LEMMA_EXCEPTIONS = "lemma_exceptions"
STOP_WORDS = "stop_words"

STREAM_LINES_SCHEMA = (
    "line_id bigint, run_id bigint, seq bigint, received_at timestamp, value string"
)
TWEETS_SCHEMA = (
    "tweet_id bigint, score int, posted_at timestamp, query_flag string, user_name string, tweet string, split string"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def count(self, name: str) -> int:
        """Row count of an input table (answered from Parquet footers)."""
        return read_table(self.spark, self.root, name).count()
