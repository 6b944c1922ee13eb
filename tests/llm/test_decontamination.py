"""Benchmark passages in documents, against a plain search for every window."""

import random
import re

import numpy as np
import pytest

from sentistream.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def made_up_tables(seed=3):
    """Random items, and documents that hold parts of some of them; made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x1", "日本", "The"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i % 23, text(rng.choice([1, 3, 9, 10, 11, 40]) if i > 2 else 40)) for i in range(25)] + [(40, None), (41, "?!"), (None, text(12)), (5, text(15))]
    docs = [(i, text(rng.randint(1, 400)), "clash") for i in range(40)]
    for i in range(40, 70):
        words = (items[rng.randrange(25)][1] or "").split()
        cut = rng.randrange(len(words)) if words else 0
        docs.append((i, f"{text(20)} {' '.join(words[cut:])}, {text(5)} {' '.join(words).upper()}", "clash"))
    docs += [(70, docs[45][1], "clash"), (70, docs[45][1], "clash"), (71, "", "clash"), (72, None, "clash"), (None, docs[50][1], "clash"), (73, " ".join([docs[50][1]] * 300), "clash")]
    return docs, items


def expected(docs, items, window):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add("" if item is None else str(item))
    out = []
    for doc_id, text, _ in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for n in range(1, window + 1):
                held = windows.get(tuple(words[i : i + n])) if i + n <= len(words) else None
                if held:
                    hit.update(range(i, i + n))
                    found |= held
        spans = [at for i in sorted(hit) for at in ([i] if i - 1 not in hit else []) + ([i + 1] if i + 1 not in hit else [])]
        out.append((doc_id, len(words), spans, sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 1 << 24), (10, 900), (4, 1 << 24)])
def test_passages_match_a_plain_search(spark, window, block_bytes):
    docs, items = made_up_tables()
    rows = decontamination.find_benchmark(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), window, block_bytes).collect()
    assert sorted([(r.doc_id, r.n_words, r.spans, sorted(r["items"])) for r in rows], key=str) == expected(docs, items, window)


def test_long_items_only(spark):
    docs, items = made_up_tables(8)
    items = [i for i in items if len(words_of(i[1])) > 9]
    rows = decontamination.find_benchmark(spark.createDataFrame(docs, "doc_id long, text string, text_key string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, r.spans, sorted(r["items"])) for r in rows], key=str) == expected(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_benchmark(docs, none).collect()] == [(1, 2, [], [])]
    assert decontamination.find_benchmark(docs.limit(0), none).count() == 0


def test_index_locates_every_match():
    rng = np.random.default_rng(2)
    pieces = [rng.integers(1, 4, n) for n in (30, 7, 30, 50)]
    pieces[2] = pieces[0]
    text = np.concatenate([np.append(p, 0) for p in pieces])
    index = decontamination.PhraseIndex(text, np.concatenate([np.arange(len(p) + 1) for p in pieces]))
    phrase = np.array([[0, 2, 1, 3], [0, 0, 0, 2]])
    which, low, high = index.search(phrase, np.array([3, 1]))
    for w, a, b in zip(which, low, high, strict=True):
        wanted = [p for p in phrase[w] if p]
        assert sorted(index.locate(np.arange(a, b))) == [i for i in range(len(text)) if text[i : i + len(wanted)].tolist() == wanted]
