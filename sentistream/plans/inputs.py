"""Shared derived datasets of one data folder.

``Inputs`` builds the lexicon, the replay-free payload records and the
per-record hashed vectors once per job, with broadcast bounds taken from cheap
counts of the source tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.functions.hashing import DEFAULT_WIDTH
from sentistream.operators import lexicon as lx
from sentistream.operators.features import record_vectors, text_vectors
from sentistream.sources import payload
from sentistream.session import materialize
from sentistream.sources.tables import Tables

RECORD_KEY = ["run_id", "batch_id", "row_id"]

# Materialized lexicons by (application, data folder).
_LEXICONS: dict[tuple[str, str], lx.Lexicon] = {}
TWEET_KEY = ["tweet_id"]


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._vectors: dict[int, DataFrame] = {}

    # --- sizes -----------------------------------------------------------
    @cached_property
    def n_lines(self) -> int:
        return self.tables.count("stream_lines")

    @cached_property
    def n_runs(self) -> int:
        return self.tables.count("producer_runs")

    # --- lexicon ---------------------------------------------------------
    @cached_property
    def lexicon(self) -> lx.Lexicon:
        """Lemma map and stop set, computed once per session and folder, and checkpointed.

        Both are lexicon-sized, so materializing them costs little and every
        later join reads a short plan instead of rebuilding the map.
        """
        key = (self.spark.sparkContext.applicationId, self.root)
        if key not in _LEXICONS:
            _LEXICONS[key] = self._build_lexicon()
        return _LEXICONS[key]

    def _build_lexicon(self) -> lx.Lexicon:
        t = self.tables
        lex = lx.build_lexicon(
            t.noun_lemmas, t.lemma_exceptions, t.stop_words,
            t.count("noun_lemmas"), t.count("lemma_exceptions"), t.count("stop_words"),
        )
        lex.lemmas = materialize(lex.lemmas, "lemma-map")
        lex.stop = materialize(lex.stop, "stop-set")
        return lex

    # --- stream payloads -------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return payload.spread(self.tables.stream_lines)

    def records(self) -> DataFrame:
        return payload.payload_records(self.lines, self.tables.producer_runs, self.n_lines, self.n_runs)

    def record_vectors(self, mode: str | None = None, width: int = DEFAULT_WIDTH,
                       carry: tuple[str, ...] = ("label",)) -> DataFrame:
        """Hashed vectors of payload records (optionally of one mode)."""
        vec = self._all_vectors(width)
        if mode is not None:
            vec = vec.where(F.col("mode") == mode)
        return vec.select(*RECORD_KEY, *carry, "unsigned", "signed")

    def _all_vectors(self, width: int) -> DataFrame:
        """Vectors of every record at one width, computed once per job and checkpointed.

        Train and test jobs, and every model of a comparison, then read this
        feature table instead of decoding and hashing the payloads again.
        """
        if width not in self._vectors:
            vec = vectors_of(self.records(), RECORD_KEY, self.lexicon, width, ("label", "mode"))
            self._vectors[width] = materialize(vec, "record-vectors")
        return self._vectors[width]

    # --- corpus ----------------------------------------------------------
    def tweets(self) -> DataFrame:
        """Distinct tweet_id rows (repeats are identical copies)."""
        return self.tables.tweets.dropDuplicates(TWEET_KEY)


def tokens_of(docs: DataFrame, keys: list[str], lex: lx.Lexicon, text_col: str = "text",
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Feature-token rows of each document (one null row when it has none)."""
    words = lx.word_rows(docs, keys, text_col, carry, for_features=True)
    return lx.token_rows(lx.lemma_rows(words, lex), lex)


def vectors_of(docs: DataFrame, keys: list[str], lex: lx.Lexicon, width: int = DEFAULT_WIDTH,
               carry: tuple[str, ...] = ("label",), text_col: str = "text", partitioned: bool = False) -> DataFrame:
    """Per-document ``unsigned`` and ``signed`` hashed vectors.

    Documents are hash-partitioned by key once (``partitioned`` says the
    caller's plan already did, e.g. by deduplicating on the key), and their
    vectors are made in place. Only a lexicon too large for every executor
    needs a row for each word.
    """
    parted = docs.select(*keys, *carry, text_col)
    if not partitioned:
        parted = parted.repartition(*keys)
    if lex.is_bounded():
        return text_vectors(parted, keys, text_col, lex, carry, width)
    return record_vectors(tokens_of(parted, keys, lex, text_col, carry), keys, carry, width)
