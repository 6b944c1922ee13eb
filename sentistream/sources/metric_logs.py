"""Trainer metric logs: one float per line, cycling accuracy, precision, recall.

Files are named ``<model><batch size>.txt`` (any case) under a run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME = r"^([A-Za-z]+)([0-9]+)\.[tT][xX][tT]$"
#: Plain or exponent form; a cast alone would also read suffixes such as ``0.5f``.
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
TRIM = " \t\r"


def metric_log_values(metric_lines: DataFrame) -> DataFrame:
    """``run_dir, model, batch_size, pos, value``: one numeric value per non-empty line.

    ``pos`` ranks lines within their file; a file is bounded in length, so the
    per-file window never holds more than one log.
    """
    path = F.col("file_path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    run_dir = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    trimmed = F.trim(F.col("line"), F.lit(TRIM))
    lines = (
        metric_lines.select(
            "file_path", "line_no", run_dir.alias("run_dir"), name.alias("file_name"), trimmed.alias("t"),
        )
        .where(F.col("file_name").rlike(NAME) & (F.col("t") != ""))
        .withColumn("model", F.lower(F.regexp_extract("file_name", NAME, 1)))
        .withColumn("batch_size", F.regexp_extract("file_name", NAME, 2).try_cast("int"))
    )
    parsed = F.when(F.col("t").rlike(NUMBER), F.col("t").try_cast("double"))
    value = F.when(~F.isnan(parsed), parsed)
    in_file = Window.partitionBy("file_path").orderBy("line_no")
    return lines.select(
        "run_dir", "model", "batch_size",
        (F.row_number().over(in_file) - 1).cast("bigint").alias("pos"),
        value.alias("value"),
    )
