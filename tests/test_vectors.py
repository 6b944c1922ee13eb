"""Hashed vectors made from texts, against the rows of their tokens."""

from sentistream.operators import lexicon as lx
from sentistream.operators.features import record_vectors
from sentistream.plans.inputs import tokens_of, vectors_of

KEYS = ["a", "b"]


def _lexicon(spark):
    nouns = spark.createDataFrame([("man",), ("bus",), ("well-being",)], "lemma string")
    exceptions = spark.createDataFrame([("wellbeings", "well-being")], "form string, lemma string")
    stop = spark.createDataFrame([("the",), (None,)], "word string")
    return lx.build_lexicon(nouns, exceptions, stop, 3, 1, 2)


def test_vectors_of_texts_equal_those_of_token_rows(spark):
    docs = spark.createDataFrame([
        (1, 1, 0, "The men and the buses, the buses"), (1, 1, 0, "men again ΟΔΟΣ"), (1, 1, 4, "other label"), (1, None, 0, "no key"),
        (None, None, None, "wellbeings İstanbul aİa b"), (2, 1, 0, None), (2, 2, 0, ""), (2, 3, 4, "the"),
    ], "a long, b long, label int, text string")
    lexicon = _lexicon(spark)
    new = vectors_of(docs, KEYS, lexicon, 64)
    old = record_vectors(tokens_of(docs, KEYS, lexicon, carry=("label",)), KEYS, ("label",), 64)
    assert new.dtypes == old.dtypes
    assert new.count() == 7
    assert new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty()


def test_vectors_need_no_row_for_each_token(spark):
    """A task's memory would grow with the tokens of its partition."""
    docs = spark.createDataFrame([(1, 1, 0, "some text")], "a long, b long, label int, text string")
    plan = vectors_of(docs, KEYS, _lexicon(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
