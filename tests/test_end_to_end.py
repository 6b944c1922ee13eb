"""Payload records, features and models against a plain-Python computation over sf0.001."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sentistream.plans import ingest, models
from textref import load_lexicon, token_hash, tokens

D = 1 << 20


def _decode(value):
    """(ok, members) by the payload rules: an object of objects with distinct decimal names."""
    if value is None:
        return False, None
    dup = []

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(items)

    try:
        obj = json.loads(value, object_pairs_hook=pairs)
    except ValueError:
        return False, None
    if dup or not isinstance(obj, dict):
        return False, None
    if not all(k.isascii() and k.isdigit() and isinstance(v, dict) for k, v in obj.items()):
        return False, None
    return True, obj


def _label(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


@pytest.fixture(scope="module")
def brute(data_dir):
    root = f"{data_dir}/sf0.001"
    lines = pq.read_table(f"{root}/stream_lines.parquet").to_pylist()
    modes = {r["run_id"]: r["mode"] for r in pq.read_table(f"{root}/producer_runs.parquet").to_pylist()}
    best = {}
    for ln in lines:
        ok, members = _decode(ln["value"])
        if ln["seq"] is None or not ok:
            continue
        k = (ln["run_id"], ln["seq"])
        if k not in best or (ln["received_at"], ln["line_id"]) < best[k][0]:
            best[k] = ((ln["received_at"], ln["line_id"]), members)
    records = {}
    for (run, seq), (_, members) in best.items():
        for key, m in members.items():
            lab = _label(m.get("feature0"))
            if lab in (0, 4):
                text = m.get("feature1") if isinstance(m.get("feature1"), str) else None
                records[(run, seq, int(key))] = (modes[run], lab, text)
    nouns, exc, stop = load_lexicon(root)
    vec = {}
    for k, (_, _, text) in records.items():
        counts = defaultdict(float)
        for t in tokens(text, nouns, exc, stop):
            counts[token_hash(t) % D] += 1.0
        norm = math.sqrt(sum(v * v for v in counts.values()))
        vec[k] = {b: v / norm for b, v in counts.items()}
    return root, records, vec


def test_payload_records(spark, brute):
    root, records, _ = brute
    got = {(r.run_id, r.batch_id, r.row_id): (r.mode, r.label, r.text) for r in ingest.payload_records(spark, root).collect()}
    assert got == records


def test_multinomial_fit_and_predict(spark, brute):
    root, records, vec = brute
    n = defaultdict(int)
    sums = defaultdict(float)
    for k, (mode, lab, _) in records.items():
        if mode == "train":
            n[lab] += 1
            for b, v in vec[k].items():
                sums[(lab, b)] += v
    mass = {c: sum(v for (cc, _), v in sums.items() if cc == c) for c in n}
    total = sum(n.values())
    model = {(r.label, r.bucket): (r.total, r.log_prob) for r in models.multinomial_nb_fit(spark, root).collect()}
    assert len(model) == len(n) + len(sums)
    for c in n:
        assert model[(c, -1)][1] == pytest.approx(math.log(n[c] / total))
    for (c, b), v in sums.items():
        assert model[(c, b)][0] == pytest.approx(v)
        assert model[(c, b)][1] == pytest.approx(math.log((v + 1) / (mass[c] + D)))

    def score(c, x):
        s = math.log(n[c] / total)
        for b, v in x.items():
            s += v * math.log((sums.get((c, b), 0.0) + 1) / (mass[c] + D))
        return s

    preds = {(r.run_id, r.batch_id, r.row_id): (r.prediction, r.margin) for r in models.multinomial_nb_predict(spark, root).collect()}
    test_keys = [k for k, (m, _, _) in records.items() if m == "test"]
    assert set(preds) == set(test_keys)
    for k in test_keys:
        s0, s4 = score(0, vec[k]), score(4, vec[k])
        expected = 4 if round(s4, 9) > round(s0, 9) else 0
        assert preds[k][0] == expected
        assert preds[k][1] == pytest.approx(s4 - s0, abs=1e-9)


def _signed(records, data_dir):
    root = f"{data_dir}/sf0.001"
    nouns, exc, stop = load_lexicon(root)
    out = {}
    for k, (_, _, text) in records.items():
        s = defaultdict(float)
        for t in tokens(text, nouns, exc, stop):
            h = token_hash(t)
            s[h % D] += 1.0 if h < 2**31 else -1.0
        s = {b: v for b, v in s.items() if v != 0}
        norm = math.sqrt(sum(v * v for v in s.values()))
        out[k] = {b: v / norm for b, v in s.items()}
    return out


def test_bernoulli_predict(spark, brute):
    root, records, vec = brute
    n = defaultdict(int)
    seen = defaultdict(int)
    for k, (mode, lab, _) in records.items():
        if mode == "train":
            n[lab] += 1
            for b in vec[k]:
                seen[(lab, b)] += 1
    total = sum(n.values())

    def p(c, b):
        return (seen.get((c, b), 0) + 1) / (n[c] + 2)

    def score(c, present):
        s = math.log(n[c] / total)
        buckets = [b for (cc, b) in seen if cc == c]
        s += sum(math.log(1 - p(c, b)) for b in buckets) + (D - len(buckets)) * math.log(1 - 1 / (n[c] + 2))
        return s + sum(math.log(p(c, b) / (1 - p(c, b))) for b in present)

    preds = {(r.run_id, r.batch_id, r.row_id): (r.prediction, r.margin) for r in models.bernoulli_nb_predict(spark, root).collect()}
    for k, (mode, _, _) in records.items():
        if mode != "test":
            continue
        s0, s4 = score(0, vec[k]), score(4, vec[k])
        assert preds[k][0] == (4 if round(s4, 9) > round(s0, 9) else 0)
        assert preds[k][1] == pytest.approx(s4 - s0, abs=1e-6)


def test_logistic_gradient_step(spark, brute, data_dir):
    root, records, _ = brute
    signed = _signed(records, data_dir)
    train = [k for k, (m, _, _) in records.items() if m == "train"]
    g = defaultdict(float)
    for k in train:
        c = 0.5 - (1.0 if records[k][1] == 4 else 0.0)
        g[-1] += c
        for b, v in signed[k].items():
            g[b] += c * v
    m = len(train)
    expected = {b: (-0.1 if b == -1 else -10.0) * v / m for b, v in g.items()}
    expected = {b: w for b, w in expected.items() if b == -1 or w != 0}
    got = {r.bucket: r.weight for r in models.logistic_gradient_step(spark, root).collect()}
    assert set(got) == set(expected)
    for b, w in expected.items():
        assert got[b] == pytest.approx(w, abs=1e-12)
