"""Decoding of producer lines. The lines below are made up for the test."""

import json

import pytest

from sentistream.sources import payload
from sentistream.sources.json_lines import close_cut_line, decode

SCHEMA = "line_id long, run_id long, seq long, received_at string, value string"

LINES = [
    (1, 10, 0, "2026-05-01 00:00:01", '{"0": {"feature0": 4, "feature1": "caf\\u00e9"}, "10": {"feature1": "x", "feature0": "0"}}'),
    (2, 10, 1, "2026-05-01 00:00:02", '{"0": {"feature0": 0, "feature1": "a"}, "0": {"feature0": 4, "feature1": "b"}}'),
    (3, 10, 2, "2026-05-01 00:00:03", '{"0": "oops"}'),
    (4, 10, 3, "2026-05-01 00:00:04", "[1, 2]"),
    (5, 10, 4, "2026-05-01 00:00:05", "{}"),
    (6, 10, 5, "2026-05-01 00:00:06", '{"0": {"feature0": "four", "feature1": "t"}, "1": {"feature0": 2}, "2": {"feature0": 4}, "3": {"feature0": null, "feature1": "u"}}'),
    (7, 10, None, "2026-05-01 00:00:07", '{"0": {"feature0": 4, "feature1": "v"}}'),
    (8, 10, 0, "2026-05-01 00:09:00", '{"0": {"feature0": 4, "feature1": "caf\\u00e9"}, "10": {"feature1": "x", "feature0": "0"}}'),
    (9, 10, 6, "2026-05-01 00:00:09", '{"0": {"feature0": 4, "feature1": "trunc'),
    (10, 10, 7, "2026-05-01 00:00:10", None),
    (11, 10, 8, "2026-05-01 00:00:11", '{"a": {"feature0": 4}}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, run_id long, seq long, received_at string, value string").selectExpr(
        "line_id", "run_id", "seq", "cast(received_at as timestamp) as received_at", "value"
    )


def test_decode_flags(spark):
    got = {r.line_id: (r.ok, r.n_entries) for r in payload.decode_payload_lines(_lines(spark)).collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None), 4: (False, None), 5: (True, 0),
                   6: (True, 4), 7: (True, 1), 8: (True, 2), 9: (False, None), 10: (False, None), 11: (False, None)}


def test_unnest_keeps_raw_labels(spark):
    got = {(r.line_id, r.row_key): (r.label_raw, r.text) for r in payload.unnest_payload_entries(_lines(spark)).collect()}
    assert got[(1, "0")] == ("4", "café")
    assert got[(1, "10")] == ('"0"', "x")
    assert got[(6, "0")] == ('"four"', "t")
    assert got[(6, "2")] == ("4", None)
    assert got[(6, "3")] == ("null", "u")
    assert got[(6, "1")] == ("2", None)


def test_records_and_rejects(spark):
    runs = spark.createDataFrame([(10, "train")], "run_id long, mode string")
    recs = {(r.batch_id, r.row_id): (r.label, r.text) for r in payload.payload_records(_lines(spark), runs, 100, 10).collect()}
    assert recs == {(0, 0): (4, "café"), (0, 10): (0, "x"), (5, 2): (4, None)}
    rej = {(r.line_id, r.row_key): r.reason for r in payload.payload_rejects(_lines(spark), 100).collect()}
    assert rej[(8, None)] == "replay"
    assert rej[(7, None)] == "null_seq"
    assert rej[(2, None)] == "bad_payload"
    assert rej[(10, None)] == "bad_payload"
    assert rej[(6, "0")] == rej[(6, "1")] == rej[(6, "3")] == "bad_label"
    assert (6, "2") not in rej and (1, None) not in rej


def test_only_whole_lines_with_decimal_names_count(spark):
    good = '{"0": {"feature0": 4, "feature1": "a"}}'
    values = [good, f" {good}\n", f"{good} trailing", good + good, f"{good},{good}", '{"0\\n": {"feature0": 4}}', '{}],[{}', '{},"x":1} y']
    lines = spark.createDataFrame([(i, 1, i, "2026-05-01 00:00:00", v) for i, v in enumerate(values)],
                                  "line_id long, run_id long, seq long, received_at string, value string")
    got = {r.line_id: r.ok for r in payload.decode_payload_lines(lines).collect()}
    assert got == {i: i < 2 for i in range(len(values))}


def test_an_oversized_row_name_is_one_reject(spark):
    value = '{"0": {"feature0": 4, "feature1": "a"}, "99999999999999999999": {"feature0": 4, "feature1": "b"}}'
    lines = spark.createDataFrame([(1, 1, 0, "2026-05-01 00:00:00", value)], "line_id long, run_id long, seq long, received_at string, value string")
    runs = spark.createDataFrame([(1, "train")], "run_id long, mode string")
    assert [r.text for r in payload.payload_records(lines, runs, 1, 1).collect()] == ["a"]
    assert [(r.row_key, r.reason) for r in payload.payload_rejects(lines, 1).collect()] == [("99999999999999999999", "bad_row_key")]


def test_entries_keep_their_json_text():
    assert decode('{"0":{"feature0": 4.0, "feature1":"a"},"1":{"feature0":{"b": 1.50, "a":[2, "\\u00e9", null]}}}') == [
        ("0", "4.0", "a"), ("1", '{"b":1.50,"a":[2,"é",null]}', None)]
    assert decode('{"0":{"feature0":0,"feature0":4,"feature1":4}}') == [("0", "4", None)]
    assert decode('{"0":{"feature1":"\\ud83d\\ude00 \\ud83d"}}') == [("0", None, "\U0001f600 ?")]


@pytest.mark.parametrize("line", ['{"0":{}},"x":{}', '{"0":{},"0":{}}', '{"0":{"a":NaN}}', '{"-1":{}}', '{"٣":{}}', '{"0":{}}{}', '{"0":null}', "4", "", None])
def test_other_lines_have_no_entries(line):
    assert decode(line) is None


FULL = ' {"0": {"feature0": -4.5e+10, "feature1": "a\\"}\\u00e9 b"}, "12":{"x":[{"y":null},true,[]],"feature1":{"z":{}}} ,"3": 17, "4":"s","5":[1,2] , "6":{}, "7": null}'
#: Length up to which each member has surely ended; the number needs what follows it.
ENDS = [FULL.index(after) + len(after) for after in ('b"}', '{"z":{}}}', "17,", '"s"', "[1,2]", '"6":{}', "null}")]


def test_every_cut_keeps_the_members_that_ended():
    members = list(json.loads(FULL).items())
    for cut in range(1, len(FULL)):
        closed = json.loads(close_cut_line(FULL[:cut]))
        assert list(closed.items()) == members[: sum(end <= cut for end in ENDS[:6]) + (cut >= FULL.rindex("null") + 4)]
    assert close_cut_line(FULL) is None


@pytest.mark.parametrize("line", ['{"0":{"a" "b"', '{"0":{}} x', "[1", '"a', '{"0":01', "{,", '{"0":{},}', '{"0":{}}', "tru", '{"0":{"a":tx', '{"0":1.x', '{"0" 1', "{1", '{"0":nulll', "", None])
def test_lines_that_no_text_could_complete(line):
    assert close_cut_line(line) is None


@pytest.mark.parametrize("line", [" ", "{", '{"', '{"0":1.', '{"0":1e', '{"0":-', '{"0":12', '{"0":nul', '{"0":"\\u00', '{"0":{"a":[1,{"b":"\\'])
def test_cuts_inside_the_first_member(line):
    assert close_cut_line(line) == "{}"


def test_recovered_records_equal_those_of_the_whole_line(spark):
    whole = json.dumps({str(i): {"feature0": [4, 0, 2, "4"][i % 4], "feature1": f"text {i} {{"} for i in range(40)})
    short, other = whole[: len(whole) // 3], '{"0": {"feature0": 4, "feature1": "other"}, "1": {'
    rows = [
        (1, 1, 0, "2026-05-01 00:00:03", short), (2, 1, 0, "2026-05-01 00:00:02", whole[:-1]), (3, 1, 0, "2026-05-01 00:00:01", whole[: len(whole) // 2]),
        (4, 1, 1, "2026-05-01 00:00:00", short), (5, 1, 1, "2026-05-01 00:00:09", "{}"),  # a whole line came later
        (6, 1, 2, "2026-05-01 00:00:02", other), (7, 1, 2, "2026-05-01 00:00:01", other.replace("other", "first")), (8, 1, None, "2026-05-01 00:00:01", short),
        (9, 1, 3, "2026-05-01 00:00:01", '{"0": {"feature0": 4}, "x": {}, "1'), (10, 1, 3, "2026-05-01 00:00:01", '{"0": {"feature0": 4}, "1'),
        (11, 1, 4, "2026-05-01 00:00:01", f"{whole}]"), (12, 1, 4, "2026-05-01 00:00:01", None), (13, 2, 0, "2026-05-01 00:00:01", '{"5": {"feature0": 0}, '),
    ]
    lines = spark.createDataFrame(rows, SCHEMA).repartition(3)
    runs = spark.createDataFrame([(1, "train")], "run_id long, mode string")
    expected = payload.payload_records(spark.createDataFrame([(1, 1, 0, "", whole)], SCHEMA), runs, 1, 1).collect()
    got = payload.recovered_records(lines, runs, 13, 1).collect()
    assert sorted(r for r in got if r.batch_id == 0 and r.run_id == 1) == sorted(expected) and len(expected) == 30
    assert [(r.run_id, r.batch_id, r.row_id, r["mode"], r.text) for r in sorted(got) if (r.run_id, r.batch_id) != (1, 0)] == [(1, 2, 0, "train", "first"), (2, 0, 5, None, None)]
