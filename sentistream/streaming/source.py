"""The streams of producer lines and tweets, and the loop that runs their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sentistream.sources.tables import STREAM_LINES_SCHEMA, TWEETS_SCHEMA

LINE_FILES = "stream_lines*.parquet"
TWEET_FILES = "tweets*.parquet"


def _file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream of the tables in ``folder`` that ``file_glob`` names, each a Parquet file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # in braces a plain name is a pattern too: Spark takes any other path for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def line_stream(spark: SparkSession, folder: str, file_glob: str = LINE_FILES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of producer lines from Parquet files in ``folder``, with a fixed schema."""
    return _file_stream(spark, folder, STREAM_LINES_SCHEMA, file_glob, max_files_per_trigger)


def tweet_stream(spark: SparkSession, folder: str, file_glob: str = TWEET_FILES,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of tweets from Parquet files in ``folder``, with a fixed schema."""
    return _file_stream(spark, folder, TWEETS_SCHEMA, file_glob, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger_seconds: float | None = None) -> None:
    """Run ``fn`` on every micro-batch; process what is there now, then stop.

    With ``trigger_seconds`` the query keeps running on a processing-time
    trigger instead (the service mode) until it is stopped.
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime=f"{trigger_seconds} seconds").start().awaitTermination()
