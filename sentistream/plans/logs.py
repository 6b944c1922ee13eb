"""Metric-log reports: the tables behind the accuracy-versus-samples comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.sources.metric_logs import metric_log_values as parse_logs
from sentistream.sources.tables import Tables

METRICS = ("accuracy", "precision", "recall")
ALL_MODELS = ("sgd", "bnb", "mnb", "kmc", "mlp")
CHART_MODELS = ("sgd", "bnb", "mnb", "kmc")
SERIES = ["run_dir", "model", "batch_size"]


def metric_log_values(spark: SparkSession, root: str) -> DataFrame:
    return parse_logs(Tables(spark, root).metric_lines)


def deinterleave(values: DataFrame) -> DataFrame:
    """Split each flat series into accuracy, precision and recall per batch."""
    batch = (F.col("pos") / 3).cast("bigint")
    return values.withColumn("batch_id", batch).groupBy(*SERIES, "batch_id").agg(
        F.lit(None).cast("bigint").alias("n_rows"),
        *[F.max(F.when(F.col("pos") % 3 == i, F.col("value"))).alias(m) for i, m in enumerate(METRICS)],
    )


def deinterleave_metric_logs(spark: SparkSession, root: str) -> DataFrame:
    return deinterleave(metric_log_values(spark, root))


def with_offsets(metrics: DataFrame) -> DataFrame:
    """``sample_offset = batch_id * batch_size``: samples seen before the batch."""
    return metrics.select(
        *SERIES, "batch_id", (F.col("batch_id") * F.col("batch_size")).cast("bigint").alias("sample_offset"), *METRICS
    )


def metric_sample_offsets(spark: SparkSession, root: str) -> DataFrame:
    return with_offsets(deinterleave_metric_logs(spark, root))


def compare(offsets: DataFrame, models: tuple[str, ...], metrics: tuple[str, ...]) -> DataFrame:
    """One column per model, aligned by run, batch size and sample offset, per metric."""
    long = offsets.where(F.col("model").isin(*models)).select(
        "run_dir", "model", "batch_size", "sample_offset",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])).alias("mv"),
    ).select("mv.metric", "run_dir", "batch_size", "sample_offset", "model", "mv.v")
    return long.groupBy("metric", "run_dir", "batch_size", "sample_offset").pivot("model", list(models)).agg(F.max("v"))


def accuracy_comparison_wide(spark: SparkSession, root: str) -> DataFrame:
    return compare(metric_sample_offsets(spark, root), ALL_MODELS, METRICS)


def metric_logs_compare_report(spark: SparkSession, root: str) -> DataFrame:
    return compare(metric_sample_offsets(spark, root), CHART_MODELS, ("accuracy",)).drop("metric")


def accuracy_moving_average(spark: SparkSession, root: str, span: int = 5) -> DataFrame:
    """Trailing mean of non-null accuracy over batches ``batch_id - span + 1 .. batch_id``."""
    m = deinterleave_metric_logs(spark, root)
    w = Window.partitionBy(*SERIES).orderBy("batch_id").rangeBetween(-(span - 1), 0)
    return m.select(
        *SERIES, "batch_id",
        F.avg("accuracy").over(w).alias("avg_accuracy"),
        F.count("accuracy").over(w).cast("int").alias("n_used"),
    )


# SQL (DuckDB) stating what the log jobs return, for tests.
_LOG_VALUES_CTE = r"""
WITH f AS (
  SELECT file_path, line_no,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS run_dir,
         regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         trim(line, ' ' || chr(9) || chr(13)) AS t
  FROM metric_lines
), g AS (
  SELECT *, lower(regexp_extract(file_name, '^([A-Za-z]+)([0-9]+)\.[tT][xX][tT]$', 1)) AS model,
         CAST(regexp_extract(file_name, '^([A-Za-z]+)([0-9]+)\.[tT][xX][tT]$', 2) AS INTEGER) AS batch_size
  FROM f
  WHERE regexp_full_match(file_name, '[A-Za-z]+[0-9]+\.[tT][xX][tT]') AND t <> ''
), v AS (
  SELECT run_dir, model, batch_size,
         CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS BIGINT) AS pos,
         CASE WHEN isnan(TRY_CAST(t AS DOUBLE)) THEN NULL ELSE TRY_CAST(t AS DOUBLE) END AS value
  FROM g
), d AS (
  SELECT run_dir, model, batch_size, CAST(pos // 3 AS BIGINT) AS batch_id, CAST(NULL AS BIGINT) AS n_rows,
         max(value) FILTER (WHERE pos % 3 = 0) AS accuracy,
         max(value) FILTER (WHERE pos % 3 = 1) AS precision,
         max(value) FILTER (WHERE pos % 3 = 2) AS recall
  FROM v GROUP BY ALL
), o AS (
  SELECT run_dir, model, batch_size, batch_id, CAST(batch_id * batch_size AS BIGINT) AS sample_offset,
         accuracy, precision, recall
  FROM d
)
"""

METRIC_LOG_VALUES_SQL = _LOG_VALUES_CTE + "SELECT * FROM v"
DEINTERLEAVE_METRIC_LOGS_SQL = _LOG_VALUES_CTE + "SELECT * FROM d"
METRIC_SAMPLE_OFFSETS_SQL = _LOG_VALUES_CTE + "SELECT * FROM o"
ACCURACY_MOVING_AVERAGE_SQL = _LOG_VALUES_CTE + """
SELECT run_dir, model, batch_size, batch_id,
       avg(accuracy) OVER w AS avg_accuracy, CAST(count(accuracy) OVER w AS INTEGER) AS n_used
FROM d WINDOW w AS (PARTITION BY run_dir, model, batch_size ORDER BY batch_id RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
METRIC_LOGS_COMPARE_REPORT_SQL = _LOG_VALUES_CTE + """
SELECT run_dir, batch_size, sample_offset,
       max(accuracy) FILTER (WHERE model = 'sgd') AS sgd, max(accuracy) FILTER (WHERE model = 'bnb') AS bnb,
       max(accuracy) FILTER (WHERE model = 'mnb') AS mnb, max(accuracy) FILTER (WHERE model = 'kmc') AS kmc
FROM o WHERE model IN ('sgd', 'bnb', 'mnb', 'kmc') GROUP BY ALL
"""
