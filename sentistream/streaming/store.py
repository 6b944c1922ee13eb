"""Folder-backed tables used by the streaming jobs.

Every write goes to its own folder named by a key (an epoch, a version, a
batch) and overwrites only that folder, so a replayed epoch rewrites the same
files instead of adding copies. Readers treat a missing table as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = read_or_none(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)


def write_part(df: DataFrame, path: str) -> None:
    """Write (or rewrite) one keyed folder of a table."""
    df.write.mode("overwrite").parquet(path)
