"""Plain text files as tables: which file a line is from, and its place in it.

A file may be cut into blocks that several tasks read. A line's place is its
place in its block plus the number of lines in the blocks before, so only line
counts are ever put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.session import materialize

COLUMNS = ["value", "_metadata.file_path", "_metadata.file_block_start"]


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files in a folder and the folders in it, for ``placed``."""
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(*COLUMNS)


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same as a stream; a file is read as a whole in one micro-batch."""
    return spark.readStream.option("recursiveFileLookup", "true").text(folder).select(*COLUMNS)


def placed(lines: DataFrame) -> DataFrame:
    """``file_path``, ``place`` (from 0) and ``value`` of each line; empty lines have their place too."""
    table = materialize(lines.withColumn("id", F.monotonically_increasing_id()), "text-lines")
    block = ["file_path", "file_block_start"]
    blocks = table.groupBy(*block).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("file_block_start")) - F.col("n")
    blocks = materialize(blocks.select(*block, (before - F.col("first")).alias("shift")), "text-blocks")
    return table.join(broadcast_if_bounded(blocks, blocks.count()), block).select("file_path", (F.col("id") + F.col("shift")).alias("place"), "value")


def from_path(name: str) -> Column:
    """The value of a folder named ``name=value`` on the way to the file."""
    return F.regexp_extract("file_path", f"/{name}=([^/]+)/", 1)


def write_ordered_text(rows: DataFrame, folder: str, by: list[str], order: list[str]) -> None:
    """Write ``value`` to one text file for each combination of ``by``, its lines in the given order."""
    rows.repartition(*by).sortWithinPartitions(*by, *order).select(*by, "value").write.partitionBy(*by).text(folder)
