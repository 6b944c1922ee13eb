"""The cleaning chain against a plain-Python statement of each step."""

import re

import pyarrow.parquet as pq
import pytest

from sentistream.plans import text_chain as tc
from textref import RULES, _lemma, _runs, _strip

@pytest.fixture(scope="module")
def corpus(data_dir):
    root = f"{data_dir}/sf0.001"
    raw = {r["tweet_id"]: r["tweet"] for r in pq.read_table(f"{root}/tweets.parquet").to_pylist()}
    nouns = set(pq.read_table(f"{root}/noun_lemmas.parquet").column("lemma").to_pylist())
    exc = {}
    t = pq.read_table(f"{root}/lemma_exceptions.parquet").to_pylist()
    for r in t:
        exc.setdefault(r["form"], set()).add(r["lemma"])
    stop = {w.strip().lower() for w in pq.read_table(f"{root}/stop_words.parquet").column("word").to_pylist()}
    return root, raw, nouns, exc, stop


def _expected(t, nouns, exc, stop):
    s = re.sub(r"\s+", " ", re.sub(r"\s+[a-zA-Z]\s+", " ", _strip(t)))
    low = s.lower()
    words = low.split()
    lem = [_lemma(w, nouns, exc) for w in words]
    toks = [x for x in _runs(" ".join(lem)) if x not in stop]
    return {
        "strip_nonword_chars": (_strip(t),),
        "squeeze_whitespace": (s,),
        "lowercase_text": (low,),
        "split_words": (words,),
        "lemmatize_words": (lem,),
        "normalized_text": (" ".join(lem),),
        "drop_stop_words": ([w for w in lem if w not in stop],),
        "feature_tokens": (toks, len(toks)),
        "drop_caret_letter": (re.sub(r"\^[a-zA-Z]\s+", " ", t or ""),),
        "drop_bytes_prefix": (re.sub(r"^b\s+", "", t or ""),),
    }


@pytest.mark.parametrize("name", ["strip_nonword_chars", "squeeze_whitespace", "lowercase_text", "split_words",
                                  "lemmatize_words", "normalized_text", "drop_stop_words", "feature_tokens",
                                  "drop_caret_letter", "drop_bytes_prefix"])
def test_step_matches_python(spark, corpus, name):
    root, raw, nouns, exc, stop = corpus
    got = {r[0]: tuple(list(x) if isinstance(x, list) else x for x in r[1:]) for r in getattr(tc, name)(spark, root).collect()}
    assert set(got) == set(raw)
    bad = [tid for tid, t in raw.items() if got[tid] != _expected(t, nouns, exc, stop)[name]]
    assert not bad, (name, bad[:3])


def test_lemma_map_matches_rules(spark, corpus):
    root, _, nouns, exc, _ = corpus
    got = {r.form: r.lemma for r in tc.lemma_map_build(spark, root).collect()}
    forms = set(exc)
    for n in nouns:
        for a, b in RULES:
            if n.endswith(b):
                forms.add(n[: len(n) - len(b)] + a)
    expected = {f: _lemma(f, nouns, exc) for f in forms}
    assert got == {f: l for f, l in expected.items() if l != f}


def test_all_stop_word_documents_are_kept(spark):
    from sentistream.operators import lexicon as lx

    # Made-up documents and a made-up lexicon.
    docs = spark.createDataFrame([(1, "the THE the"), (2, None), (3, "geese and cats")], "id long, text string")
    nouns = spark.createDataFrame([("goose",), ("cat",)], "lemma string")
    exc = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    stop = spark.createDataFrame([(" The ",), ("and",)], "word string")
    lex = lx.build_lexicon(nouns, exc, stop, 2, 1, 2)
    rows = lx.token_rows(lx.lemma_rows(lx.word_rows(docs, ["id"], "text"), lex), lex)
    out = rows.groupBy("id").agg(lx.ordered_array("token", ["pos", "sub"]).alias("t"))
    assert {r.id: r.t for r in out.collect()} == {1: [], 2: [], 3: ["goose", "cat"]}


def test_feature_split_gives_the_same_tokens(spark, corpus):
    from sentistream.operators import lexicon as lx
    from sentistream.plans.inputs import tokens_of
    from sentistream.plans.text_chain import _lemma_rows

    inp, rows = _lemma_rows(spark, corpus[0])

    def per_tweet(df):
        out = df.groupBy("tweet_id").agg(lx.ordered_array("token", ["pos", "sub"]).alias("t"))
        return {r.tweet_id: r.t for r in out.collect()}

    exact = per_tweet(lx.token_rows(rows, inp.lexicon))
    fast = per_tweet(tokens_of(inp.tweets(), ["tweet_id"], inp.lexicon, "tweet"))
    assert fast == exact
