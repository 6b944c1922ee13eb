"""Producer lines to labelled records, with quarantine and batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.functions.hashing import seeded_uint32
from sentistream.operators.metrics import label_counts
from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.sources import payload
from sentistream.plans.inputs import RECORD_KEY, Inputs

HOLDOUT_SEED = 42
HOLDOUT_PERCENT = 33


def decode_payload_lines(spark: SparkSession, root: str) -> DataFrame:
    return payload.decode_payload_lines(Inputs(spark, root).lines)


def unnest_payload_entries(spark: SparkSession, root: str) -> DataFrame:
    return payload.unnest_payload_entries(Inputs(spark, root).lines)


def payload_records(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).records()


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return payload.payload_rejects(inp.lines, inp.n_lines)


def recover_truncated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records of batches that only arrived cut off, as far as their lines go."""
    inp = Inputs(spark, root)
    return payload.recovered_records(inp.lines, inp.tables.producer_runs, inp.n_lines, inp.n_runs)


def batch_size_check(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    sizes = broadcast_if_bounded(inp.tables.producer_runs.select("run_id", "batch_size"), inp.n_runs)
    counts = inp.records().groupBy("run_id", "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(sizes, "run_id", "left").select(
        "run_id", "batch_id", "n_rows", "batch_size",
        F.coalesce(F.col("n_rows") == F.col("batch_size"), F.lit(False)).alias("ok"),
    )


def holdout_flags(records: DataFrame, seed: int = HOLDOUT_SEED, percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Add ``is_test``: the first ceil(percent * n / 100) records of each batch by seeded draw.

    A batch is bounded by its producer's batch size, so ordering within it is
    a bounded per-batch sort.
    """
    batch = Window.partitionBy("run_id", "batch_id")
    ordered = batch.orderBy("u", "row_id")
    return (
        records.withColumn("u", seeded_uint32(seed, "run_id", "batch_id", "row_id"))
        .withColumn("rank", F.row_number().over(ordered))
        .withColumn("n", F.count(F.lit(1)).over(batch))
        .withColumn("is_test", F.col("rank") <= F.ceil(F.col("n") * percent / 100))
        .drop("u", "rank", "n")
    )


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    recs = Inputs(spark, root).records().select(*RECORD_KEY)
    return holdout_flags(recs).select(*RECORD_KEY, "is_test")


def cluster_labels(records: DataFrame) -> DataFrame:
    """Sentiment labels as cluster labels: 4 becomes 1, 0 stays 0."""
    return records.withColumn("cluster_label", F.when(F.col("label") == 4, 1).otherwise(F.col("label")).cast("int"))


def remap_cluster_labels(spark: SparkSession, root: str) -> DataFrame:
    return cluster_labels(Inputs(spark, root).records()).select(*RECORD_KEY, "cluster_label")


def replayed_and_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Replays of an earlier copy, and lines that arrived after a later batch of their run.

    Only thin line metadata is used; ``value`` is never read.
    """
    lines = Inputs(spark, root).lines.select("line_id", "run_id", "seq", "received_at").where(F.col("seq").isNotNull())
    copies = Window.partitionBy("run_id", "seq")
    first = copies.orderBy("received_at", "line_id")
    # Earliest arrival among lines of a larger seq: per-seq minima, then a suffix minimum per run.
    per_seq = lines.groupBy("run_id", "seq").agg(F.min("received_at").alias("first_at"))
    later = Window.partitionBy("run_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_seq.withColumn("min_later_at", F.min("first_at").over(later)).select("run_id", "seq", "first_at", "min_later_at")
    flagged = (
        lines.withColumn("copy_rank", F.row_number().over(first))
        .join(suffix, ["run_id", "seq"])
        .select(
            "line_id", "run_id", "seq",
            (F.col("copy_rank") > 1).alias("is_replay"),
            F.coalesce(F.col("min_later_at") < F.col("received_at"), F.lit(False)).alias("is_late"),
            ((F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("first_at"))).cast("double") / 1e6)
            .alias("lag_seconds"),
        )
    )
    return flagged.where(F.col("is_replay") | F.col("is_late"))


def class_balance_per_batch(spark: SparkSession, root: str) -> DataFrame:
    recs = Inputs(spark, root).records()
    return label_counts(recs, ["run_id", "batch_id", "mode"]).select("run_id", "batch_id", "mode", "label", "n_rows")


# SQL (DuckDB) stating the expected result for the replay and lateness report, for tests.
REPLAYED_AND_LATE_LINES_SQL = """
WITH l AS (SELECT line_id, run_id, seq, received_at FROM stream_lines WHERE seq IS NOT NULL),
r AS (
  SELECT l.*,
         row_number() OVER (PARTITION BY run_id, seq ORDER BY received_at, line_id) AS copy_rank,
         min(received_at) OVER (PARTITION BY run_id, seq) AS first_at,
         EXISTS (SELECT 1 FROM l AS o WHERE o.run_id = l.run_id AND o.seq > l.seq AND o.received_at < l.received_at) AS is_late
  FROM l
)
SELECT line_id, run_id, seq, copy_rank > 1 AS is_replay, is_late,
       CAST(epoch_us(received_at) - epoch_us(first_at) AS DOUBLE) / 1e6 AS lag_seconds
FROM r WHERE copy_rank > 1 OR is_late
"""


# SQL (DuckDB) stating which lines are well-formed batches, for tests.
DECODE_PAYLOAD_LINES_SQL = r"""
WITH p AS (
  SELECT line_id, run_id, seq, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN json_keys(value::JSON) END AS keys
  FROM stream_lines
)
SELECT line_id, run_id, seq,
       coalesce(keys IS NOT NULL AND len(keys) = len(list_distinct(keys))
         AND list_bool_and(list_transform(keys, lambda k: regexp_full_match(k, '[0-9]+'))) IS NOT FALSE
         AND (len(keys) = 0 OR list_bool_and(list_transform(keys, lambda k: json_type(json_extract(value::JSON, '$."' || k || '"')) = 'OBJECT'))), false) AS ok,
       CASE WHEN coalesce(keys IS NOT NULL AND len(keys) = len(list_distinct(keys))
         AND list_bool_and(list_transform(keys, lambda k: regexp_full_match(k, '[0-9]+'))) IS NOT FALSE
         AND (len(keys) = 0 OR list_bool_and(list_transform(keys, lambda k: json_type(json_extract(value::JSON, '$."' || k || '"')) = 'OBJECT'))), false)
            THEN CAST(len(keys) AS INTEGER) END AS n_entries
FROM p
"""


# SQL (DuckDB) stating the replay-free typed records and the jobs built on them, for tests.
_RECORDS_CTE = "WITH d AS (" + DECODE_PAYLOAD_LINES_SQL + "),\n" + r"""l AS (SELECT s.line_id, s.run_id, s.seq, s.received_at, s.value FROM stream_lines s JOIN d USING (line_id) WHERE d.ok AND s.seq IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, seq ORDER BY received_at, line_id) AS rn FROM l) WHERE rn = 1),
e AS (SELECT w.run_id, w.seq, t.k AS row_key, json_extract(w.value::JSON, '$."' || t.k || '"') AS m
      FROM w, unnest(json_keys(w.value::JSON)) AS t(k)),
r AS (
  SELECT run_id, seq, row_key, json_extract(m, '$.feature0') AS lab, json_extract(m, '$.feature1') AS txt FROM e
),
p AS (
  SELECT run_id, seq, row_key,
         CASE
           WHEN json_type(lab) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(lab::VARCHAR AS BIGINT)
           WHEN json_type(lab) = 'DOUBLE' AND TRY_CAST(lab::VARCHAR AS DOUBLE) = floor(TRY_CAST(lab::VARCHAR AS DOUBLE)) THEN TRY_CAST(TRY_CAST(lab::VARCHAR AS DOUBLE) AS BIGINT)
           WHEN json_type(lab) = 'VARCHAR' AND regexp_full_match(json_extract_string(lab, '$'), '[0-9]+') THEN TRY_CAST(json_extract_string(lab, '$') AS BIGINT)
         END AS label,
         CASE WHEN json_type(txt) = 'VARCHAR' THEN json_extract_string(txt, '$') END AS text
  FROM r
),
recs AS (
SELECT p.run_id, p.seq AS batch_id, CAST(p.row_key AS BIGINT) AS row_id, pr.mode, CAST(p.label AS INTEGER) AS label, p.text
FROM p LEFT JOIN producer_runs pr USING (run_id)
WHERE p.label IN (0, 4))
"""

PAYLOAD_RECORDS_SQL = _RECORDS_CTE + "SELECT * FROM recs"

BATCH_SIZE_CHECK_SQL = _RECORDS_CTE + """
SELECT r.run_id, r.batch_id, r.n_rows, pr.batch_size, coalesce(r.n_rows = pr.batch_size, false) AS ok
FROM (SELECT run_id, batch_id, count(*)::BIGINT AS n_rows FROM recs GROUP BY ALL) r
LEFT JOIN producer_runs pr USING (run_id)
"""

CLASS_BALANCE_PER_BATCH_SQL = _RECORDS_CTE + """
SELECT b.run_id, b.batch_id, b.mode, l.label,
       (SELECT count(*) FROM recs x WHERE x.run_id = b.run_id AND x.batch_id = b.batch_id AND x.label = l.label)::BIGINT AS n_rows
FROM (SELECT DISTINCT run_id, batch_id, mode FROM recs) b, (SELECT 0 AS label UNION ALL SELECT 4) l
"""

REMAP_CLUSTER_LABELS_SQL = _RECORDS_CTE + """
SELECT run_id, batch_id, row_id, CAST(CASE WHEN label = 4 THEN 1 ELSE 0 END AS INTEGER) AS cluster_label FROM recs
"""

HOLDOUT_SPLIT_SQL = _RECORDS_CTE + """
SELECT run_id, batch_id, row_id,
       row_number() OVER (PARTITION BY run_id, batch_id ORDER BY u, row_id) <= ceil(33 * count(*) OVER (PARTITION BY run_id, batch_id) / 100) AS is_test
FROM (SELECT *, ('0x' || substr(md5('42:' || run_id || ':' || batch_id || ':' || row_id), 1, 8))::BIGINT AS u FROM recs)
"""
