"""Text files as tables, and the project on them."""

import json
from collections import Counter

from sentistream.plans import text_project
from sentistream.sources import text_files


def test_places_in_files_cut_into_blocks(spark, tmp_path):
    texts = {"a": [f"line {i} {'x' * (i % 50)}" for i in range(3000)], "b": ["", "one", "", ""], "c": []}
    for name, lines in texts.items():
        (tmp_path / f"run_id={name}").mkdir()
        (tmp_path / f"run_id={name}" / "part.txt").write_text("".join(f"{x}\n" for x in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = text_files.text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 8
        rows = text_files.placed(lines).select(text_files.from_path("run_id"), "place", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert Counter(map(tuple, rows)) == Counter((name, i, x) for name, lines in texts.items() for i, x in enumerate(lines))


def test_metric_logs_lose_no_digits(spark, tmp_path):
    rows = [(run, model, batch, 1 / (batch + 3), 0.1 + 0.2, 1e-17) for run in (1, 2) for model in ("mnb", "bnb") for batch in (0, 4, 12)]
    text_project.write_metric_logs(spark.createDataFrame(rows, "run_id long, model string, batch_id long, accuracy double, precision double, recall double"), str(tmp_path / "logs"))
    got = sorted(tuple(r) for r in text_project.logged_accuracy(spark, str(tmp_path / "logs")).collect())
    assert got == [(run, i, 1 / (batch + 3), 1 / (batch + 3)) for run in (1, 2) for i, batch in enumerate((0, 4, 12))]


def test_records_of_text_lines(spark, tmp_path):
    line = lambda text: json.dumps({"0": {"feature0": 4, "feature1": text}})  # made up for the test
    (tmp_path / "run_id=7").mkdir()
    (tmp_path / "run_id=7" / "part.txt").write_text("\n".join(["", line("a"), "{", line("b"), line("a"), line("c")]) + "\n")
    runs = spark.createDataFrame([(7, "train")], "run_id long, mode string")
    got = text_project.text_records(text_files.text_lines(spark, str(tmp_path)), runs, 1).collect()
    assert sorted((r.run_id, r.batch_id, r.row_id, r["mode"], r.text) for r in got) == [(7, 1, 0, "train", "a"), (7, 3, 0, "train", "b"), (7, 5, 0, "train", "c")]
