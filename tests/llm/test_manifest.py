"""Merkle manifests against a plain recursive calculation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sentistream.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def folded(nodes, fanout):
    """The root over some digests, and the siblings of each on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at // fanout * fanout
            path += nodes[first:at] + nodes[at + 1 : first + fanout]
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


def made_up_documents(n=90):
    rng = random.Random(n)
    sizes = {None: 1, "": 3, "a": 16, "é": 17, "z": n - 40, "one": 1}
    rows = [(i, s, rng.choice(["en", None]), rng.choice([5, None]), rng.choice(["Text é", "", None, "Long " * 999]), "clash", "clash") for i, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    rows += [rows[9], (9, *rows[9][1:4], "Other", "", ""), (None, "a", None, None, None, "", "")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("fanout", [16, 2])
def test_proofs_match_a_plain_tree(spark, fanout):
    rows = made_up_documents()
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    expected, subroots = [], []
    for source in sources:
        leaves = sorted(((-1 if r[0] is None else r[0]), leaf(r)) for r in rows if r[1] == source)
        subroot, paths = folded([d for _, d in leaves], fanout)
        subroots.append(subroot)
        expected.append([(i, d, p) for (i, d), p in zip(leaves, paths, strict=True)])
    root, tops = folded(subroots, fanout)
    wanted = sorted((i, d, subroot, root, sha(*p, *top)) for entries, subroot, top in zip(expected, subroots, tops, strict=True) for i, d, p in entries)
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout)
    got = manifest.proofs(built).select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path"))).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == wanted
    assert all(r.verified and r.folded_root == root for r in manifest.verify(built, spark.createDataFrame(rows, SCHEMA)).collect())


def test_changed_and_missing_rows_fail(spark):
    rows = made_up_documents()
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    copy = [r[:4] + ("Changed", "", "") if r[0] == 20 else r for r in rows if r[0] != 30]
    checked = manifest.verify(built, spark.createDataFrame(copy, SCHEMA)).collect()
    assert len(checked) == len(rows)
    assert {r.doc_id: r.folded_root is None for r in checked if not r.verified} == {20: False, 30: True}


def test_empty_table_and_single_row(spark):
    assert manifest.proofs(manifest.build_manifest(spark.createDataFrame([], SCHEMA))).count() == 0
    row = (1, None, None, None, "x", "", "")
    built = manifest.proofs(manifest.build_manifest(spark.createDataFrame([row], SCHEMA))).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in built] == [(leaf(row),) * 3 + ([],)]
