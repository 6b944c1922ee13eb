"""The tweet cleaning chain, step by step, over the distinct corpus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.functions import text as T
from sentistream.operators import lexicon as lx
from sentistream.plans.inputs import TWEET_KEY, Inputs, tokens_of


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).tweets().select("tweet_id", "tweet")


def strip_nonword_chars(spark: SparkSession, root: str) -> DataFrame:
    return _tweets(spark, root).select("tweet_id", T.strip_nonword(F.col("tweet")).alias("stripped"))


def drop_single_letters(spark: SparkSession, root: str) -> DataFrame:
    stripped = T.strip_nonword(F.col("tweet"))
    return _tweets(spark, root).select("tweet_id", T.drop_single_letters(stripped).alias("text_out"))


def drop_caret_letter(spark: SparkSession, root: str) -> DataFrame:
    return _tweets(spark, root).select("tweet_id", T.drop_caret_letter(T.as_text(F.col("tweet"))).alias("text_out"))


def drop_bytes_prefix(spark: SparkSession, root: str) -> DataFrame:
    return _tweets(spark, root).select("tweet_id", T.drop_bytes_prefix(T.as_text(F.col("tweet"))).alias("text_out"))


def squeeze_whitespace(spark: SparkSession, root: str) -> DataFrame:
    c = T.squeeze_whitespace(T.drop_single_letters(T.strip_nonword(F.col("tweet"))))
    return _tweets(spark, root).select("tweet_id", c.alias("squeezed"))


def lowercase_text(spark: SparkSession, root: str) -> DataFrame:
    return _tweets(spark, root).select("tweet_id", T.cleaned(F.col("tweet")).alias("lowered"))


def split_words(spark: SparkSession, root: str) -> DataFrame:
    return _tweets(spark, root).select("tweet_id", T.words(F.col("tweet")).alias("words"))


def lemma_map_build(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).lexicon.lemmas


def _lemma_rows(spark: SparkSession, root: str):
    inp = Inputs(spark, root)
    words = lx.word_rows(inp.tweets(), TWEET_KEY, "tweet")
    return inp, lx.lemma_rows(words, inp.lexicon)


def lemmatize_words(spark: SparkSession, root: str) -> DataFrame:
    _, rows = _lemma_rows(spark, root)
    return rows.groupBy("tweet_id").agg(lx.ordered_array("lemma", ["pos"]).alias("lemmas"))


def normalized_text(spark: SparkSession, root: str) -> DataFrame:
    return lemmatize_words(spark, root).select("tweet_id", F.array_join("lemmas", " ").alias("normalized"))


def drop_stop_words(spark: SparkSession, root: str) -> DataFrame:
    inp, rows = _lemma_rows(spark, root)
    kept = lx.drop_stop(rows, "lemma", inp.lexicon)
    return kept.groupBy("tweet_id").agg(lx.ordered_array("lemma", ["pos"]).alias("kept"))


def feature_tokens(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    toks = tokens_of(inp.tweets(), TWEET_KEY, inp.lexicon, "tweet")
    out = toks.groupBy("tweet_id").agg(lx.ordered_array("token", ["pos", "sub"]).alias("tokens"))
    return out.select("tweet_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


# SQL (DuckDB) stating the expected result for the steps that work on raw text, for tests.
STRIP_NONWORD_CHARS_SQL = r"""
SELECT DISTINCT tweet_id, regexp_replace(' ' || coalesce(tweet, '') || ' ', '[^\p{L}\p{N}_]', ' ', 'g') AS stripped
FROM tweets
"""

DROP_BYTES_PREFIX_SQL = r"""
SELECT DISTINCT tweet_id,
       regexp_replace(coalesce(tweet, ''), '^b[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', '') AS text_out
FROM tweets
"""
