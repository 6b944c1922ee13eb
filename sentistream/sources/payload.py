"""Decoding producer lines into labelled records.

A good line is a JSON object whose members are objects, keyed by decimal row
positions: ``{"0": {"feature0": 4, "feature1": "text"}, ...}``. ``feature0`` is
the label and ``feature1`` the text. ``json_lines`` decodes a line; here its
entries become rows.

Replays (the same run and seq arriving again) are resolved on thin line
metadata, and only lines that have copies are decoded for it; the heavy
``value`` column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentistream.operators.sizing import broadcast_if_bounded
from sentistream.sources.json_lines import Entry, close_cut_line, decode

VALID_LABELS = (0, 4)
DECODED = "ok boolean, n_entries int, entries array<struct<row_key:string,label_raw:string,text:string>>"
#: Characters of lines whose entries are handed back to Spark together.
MOST_CHARS = 4 << 20


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster's task slots when the scan yields fewer partitions.

    A line holds a whole batch, so a few large files can leave all parsing to
    one task. Inputs that already span the cluster are left as they are and
    pay no shuffle.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < slots:
        return lines.repartition(slots)
    return lines


def _entry_lists(decoded: list[list[Entry] | None]) -> pa.Array:
    starts, flat = [0], []
    for entries in decoded:
        flat += entries or ()
        starts.append(len(flat))
    columns = zip(*flat, strict=True) if flat else ((), (), ())
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], list(Entry._fields)))


def parse_lines(lines: DataFrame, cut: bool = False) -> DataFrame:
    """The columns of each line but ``value``, with ``ok``, ``n_entries`` and its ``entries``.

    With ``cut``, a line that was cut off stands for its complete members, and
    all other lines are left out.
    """
    keep = [f for f in lines.schema.fields if f.name != "value"]
    schema = T.StructType([*keep, *T.StructType.fromDDL(DECODED).fields])

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
        start = size = 0
        values: list[str | None] = []
        for i, value in enumerate(batch["value"]):
            values.append(value.as_py())
            size += len(values[-1] or "")
            if size >= MOST_CHARS or i == batch.num_rows - 1:
                yield batch.slice(start, len(values)), values
                start, size, values = i + 1, 0, []

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in parts(batch):
                if cut:
                    values = [close_cut_line(v) for v in values]
                    part, values = part.filter(pa.array([v is not None for v in values])), [v for v in values if v is not None]
                decoded = [decode(v) for v in values]
                sizes = [None if d is None else len(d) for d in decoded]
                yield pa.RecordBatch.from_arrays(
                    [*(part[f.name] for f in keep), pa.array([d is not None for d in decoded], pa.bool_()), pa.array(sizes, pa.int32()), _entry_lists(decoded)],
                    names=schema.names)

    return lines.select(*(f.name for f in keep), "value").mapInArrow(read, schema)


def decode_payload_lines(lines: DataFrame) -> DataFrame:
    """One row per line: whether it is a well-formed batch, and its size."""
    return parse_lines(lines).select("line_id", "run_id", "seq", "ok", "n_entries")


def explode_entries(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per entry of each ok line: row_key, label_raw, text."""
    return parsed.where("ok").select(*keep, F.inline("entries"))


def unnest_payload_entries(lines: DataFrame) -> DataFrame:
    """Entries of every ok line (replays included), label and text kept raw."""
    return explode_entries(parse_lines(lines), "line_id")


def parse_label(label_raw: Column) -> Column:
    """Integer label from a JSON integer number or a string of decimal digits, else null."""
    digits = F.regexp_extract(label_raw, r'^"([0-9]+)"$', 1)
    from_string = F.when(digits != "", digits.try_cast("bigint"))
    number = F.when(label_raw.rlike(r"^-?[0-9]"), label_raw.try_cast("double"))
    from_number = F.when(number == F.floor(number), number.try_cast("bigint"))
    value = F.coalesce(from_string, from_number)
    return F.when(value.between(-(2**31), 2**31 - 1), value.cast("int"))


def row_id() -> Column:
    """Row position that an entry's name gives; null for a number too large to be one."""
    return F.col("row_key").try_cast("bigint")


def entry_reason() -> Column:
    """Why an entry with its parsed ``label`` can't become a record; null if it can."""
    good = F.coalesce(F.col("label").isin(*VALID_LABELS), F.lit(False))
    return F.when(~good, "bad_label").when(row_id().isNull(), "bad_row_key")


def line_status(lines: DataFrame) -> DataFrame:
    """Thin per-line metadata with the replay decision.

    ``counted`` is true for the one copy of each (run_id, seq) among used lines
    (seq not null, payload ok) with the earliest received_at, ties to the
    smallest line_id. A window group is the copies of one line; every
    unusable line is a group of its own (its line_id joins the key), so no
    group grows with the number of bad lines.
    """
    thin = parse_lines(lines).select("line_id", "run_id", "seq", "received_at", "ok", "n_entries")
    used = F.col("seq").isNotNull() & F.col("ok")
    group = ["run_id", "seq", "used", F.when(~F.col("used"), F.col("line_id")).alias("own")]
    first = Window.partitionBy(*group).orderBy("received_at", "line_id")
    return (
        thin.withColumn("used", used)
        .withColumn("counted", F.col("used") & (F.row_number().over(first) == 1))
    )


def replays(lines: DataFrame, n_lines_bound: int) -> DataFrame:
    """``line_id`` of well-formed lines that repeat an earlier one. Only lines with copies are decoded."""
    copies = lines.where("seq is not null").groupBy("run_id", "seq").agg(F.count("*").alias("n")).where("n > 1")
    copies = broadcast_if_bounded(copies, n_lines_bound)
    return line_status(lines.join(copies, ["run_id", "seq"], "left_semi")).where("ok and not counted").select("line_id")


def counted_entries(lines: DataFrame, n_lines_bound: int) -> DataFrame:
    """Entries of counted lines only, keyed by run_id, seq and row_key."""
    repeated = broadcast_if_bounded(replays(lines, n_lines_bound), n_lines_bound)
    once = lines.where("seq is not null").join(repeated, "line_id", "left_anti")
    return explode_entries(parse_lines(once), "line_id", "run_id", "seq")


def entry_records(entries: DataFrame, runs: DataFrame, n_runs_bound: int) -> DataFrame:
    """Typed records of those entries that can become one: run_id, batch_id, row_id, mode, label, text."""
    modes = broadcast_if_bounded(runs.select("run_id", "mode"), n_runs_bound)
    good = entries.withColumn("label", parse_label(F.col("label_raw"))).where(entry_reason().isNull())
    return good.join(modes, "run_id", "left").select("run_id", F.col("seq").alias("batch_id"), row_id().alias("row_id"), "mode", "label", "text")


def payload_records(lines: DataFrame, runs: DataFrame, n_lines_bound: int, n_runs_bound: int) -> DataFrame:
    """Typed, replay-free records: run_id, batch_id, row_id, mode, label, text."""
    return entry_records(counted_entries(lines, n_lines_bound), runs, n_runs_bound)


def recovered_records(lines: DataFrame, runs: DataFrame, n_lines_bound: int, n_runs_bound: int) -> DataFrame:
    """Records of batches whose lines were all cut off, from the members that had ended before the cut.

    A batch with a well-formed line needs no recovery. Of several lines that
    were cut off, the longest counts, then the earliest received, then the
    smallest ``line_id``; if it isn't well formed up to the cut, the batch gives
    nothing.
    """
    sized = lines.where("seq is not null").withColumn("size", F.char_length("value"))
    bad = parse_lines(sized).select("line_id", "run_id", "seq", "ok")
    whole = bad.where("ok").select("run_id", "seq").distinct()
    lost = broadcast_if_bounded(bad.where("not ok").join(whole, ["run_id", "seq"], "left_anti").select("line_id"), n_lines_bound)
    # what is left are bad lines, few and mostly cut off
    cut = parse_lines(sized.join(lost, "line_id", "left_semi"), cut=True)
    longest = Window.partitionBy("run_id", "seq").orderBy(F.col("size").desc(), "received_at", "line_id")
    best = cut.withColumn("place", F.row_number().over(longest)).where("place = 1")
    return entry_records(explode_entries(best, "run_id", "seq"), runs, n_runs_bound)


def payload_rejects(lines: DataFrame, n_lines_bound: int) -> DataFrame:
    """Line-level and entry-level rejects, each with one reason."""
    status = line_status(lines)
    line_rows = status.where(~F.col("counted")).select(
        "line_id",
        "run_id",
        "seq",
        F.lit(None).cast("string").alias("row_key"),
        F.when(F.col("seq").isNull(), "null_seq")
        .when(~F.col("ok"), "bad_payload")
        .otherwise("replay")
        .alias("reason"),
    )
    entries = counted_entries(lines, n_lines_bound)
    entry_rows = entries.withColumn("label", parse_label(F.col("label_raw"))).select(
        "line_id", "run_id", "seq", "row_key", entry_reason().alias("reason")
    ).where("reason is not null")
    return line_rows.unionByName(entry_rows)
