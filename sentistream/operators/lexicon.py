"""Noun lemmas and stop words as joins.

``lemma(w)``: if ``w`` is an exception form, its candidates are ``w`` and its
listed lemmas; otherwise ``w`` and the results of the noun suffix rules that
apply to its ending. Candidates not in the noun table are dropped; with none
left the word is unchanged, else the shortest wins (ties to ``w`` itself, then
the smallest in code-point order).

The map is built once from the lexicon: every form that is an exception or is
reachable from a noun by reversing one rule, with its lemma when that differs
from the form. Its size depends on the lexicon, never on the corpus, so it is
broadcast to the word rows behind a bound computed from the lexicon's counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentistream.functions import text as T
from sentistream.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_bounded

# Noun suffix rules (ending -> replacement), as WordNet's morphology applies them.
NOUN_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def _drop_suffix(c: Column, n: int) -> Column:
    """``c`` without its last ``n`` code points."""
    return F.substring(c, F.lit(1), F.char_length(c) - F.lit(n))


def lemma_map(nouns: DataFrame, exceptions: DataFrame, n_nouns: int, n_exceptions: int) -> DataFrame:
    """Table ``(form, lemma)`` of every form whose noun lemma differs from it."""
    noun = nouns.select(F.col("lemma").alias("noun")).distinct()
    exc = exceptions.select("form", F.col("lemma").alias("candidate")).distinct()
    exc_forms = broadcast_if_bounded(
        exc.select("form").distinct().withColumn("is_exception", F.lit(True)), n_exceptions
    )

    n = F.col("noun")
    reversed_rules = [
        F.when(n.endswith(replacement), F.concat(_drop_suffix(n, len(replacement)), F.lit(ending)))
        for ending, replacement in NOUN_RULES
    ]
    reachable = noun.select(F.explode(F.array(*reversed_rules)).alias("form"))
    forms = (
        reachable.unionByName(exc.select("form"))
        .where(F.col("form").isNotNull())
        .distinct()
        .join(exc_forms, "form", "left")
        .withColumn("is_exception", F.coalesce("is_exception", F.lit(False)))
    )

    w = F.col("form")
    by_rule = [
        F.when(~F.col("is_exception") & w.endswith(ending), F.concat(_drop_suffix(w, len(ending)), F.lit(replacement)))
        for ending, replacement in NOUN_RULES
    ]
    own = forms.select("form", F.explode(F.array(w, *by_rule)).alias("candidate"))
    listed = exc.join(exc_forms.select("form"), "form", "left_semi")
    candidates = own.unionByName(listed).where(F.col("candidate").isNotNull())
    known = candidates.join(
        broadcast_if_bounded(noun, n_nouns), candidates.candidate == F.col("noun"), "left_semi"
    )
    best = known.groupBy("form").agg(
        F.min(
            F.struct(
                F.char_length("candidate").alias("n"),
                (F.col("candidate") != F.col("form")).alias("other"),
                F.col("candidate").alias("lemma"),
            )
        ).alias("best")
    )
    return best.select("form", F.col("best.lemma").alias("lemma")).where(F.col("lemma") != F.col("form"))


def stop_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, surrounding white space removed and lower-cased."""
    trimmed = F.regexp_replace(F.col("word"), "^" + T.WS + "+|" + T.WS + "+$", "")
    return stop_words.select(F.lower(trimmed).alias("stop")).distinct()


@dataclass
class Lexicon:
    """Lemma map and stop set, with proven upper bounds on their sizes."""

    lemmas: DataFrame
    stop: DataFrame
    lemma_bound: int
    stop_bound: int

    def broadcast_lemmas(self) -> DataFrame:
        return broadcast_if_bounded(self.lemmas, self.lemma_bound)

    def broadcast_stop(self) -> DataFrame:
        return broadcast_if_bounded(self.stop, self.stop_bound)

    def is_bounded(self) -> bool:
        """Whether both tables are small enough for every executor."""
        return max(self.lemma_bound, self.stop_bound) <= BROADCAST_ROW_LIMIT

    def feature_tokens(self) -> dict[str, list[str]]:
        """Tokens of each word that has a lemma of its own, stop words included; only for a bounded lexicon."""
        found = self.lemmas.select("form", T.token_runs(F.col("lemma")).alias("tokens")).toArrow()
        return dict(zip(found["form"].to_pylist(), found["tokens"].to_pylist(), strict=True))

    def stop_words(self) -> set[str]:
        """The stop words; only for a bounded lexicon."""
        return set(self.stop.toArrow()["stop"].to_pylist())


def build_lexicon(nouns: DataFrame, exceptions: DataFrame, stop_words: DataFrame,
                  n_nouns: int, n_exceptions: int, n_stop: int) -> Lexicon:
    return Lexicon(
        lemmas=lemma_map(nouns, exceptions, n_nouns, n_exceptions),
        stop=stop_set(stop_words),
        lemma_bound=n_nouns * len(NOUN_RULES) + n_exceptions,
        stop_bound=n_stop,
    )


def word_rows(docs: DataFrame, keys: list[str], text_col: str = "text", carry: tuple[str, ...] = (),
              for_features: bool = False) -> DataFrame:
    """One row per word (``pos``, ``word``); a document without words keeps one null row.

    ``for_features`` uses the faster split that yields the same feature tokens.
    """
    split = T.feature_words if for_features else T.words
    return docs.select(*keys, *carry, F.posexplode_outer(split(F.col(text_col))).alias("pos", "word"))


def lemma_rows(words: DataFrame, lex: Lexicon) -> DataFrame:
    """Replace ``word`` by its lemma (``lemma`` column), keeping order and null rows."""
    lm = lex.broadcast_lemmas().select(F.col("form"), F.col("lemma").alias("mapped"))
    joined = words.join(lm, words.word == lm.form, "left")
    kept = [c for c in words.columns if c != "word"]
    return joined.select(*kept, F.coalesce(F.col("mapped"), F.col("word")).alias("lemma"))


def drop_stop(rows: DataFrame, col: str, lex: Lexicon) -> DataFrame:
    """Null out ``col`` where it is a stop word.

    The row itself stays, so a document whose words are all stop words keeps
    a (null) row and is never lost from later per-document results.
    """
    stop = lex.broadcast_stop().withColumn("is_stop", F.lit(True))
    joined = rows.join(stop, rows[col] == stop.stop, "left")
    kept = F.when(F.col("is_stop").isNull(), rows[col])
    return joined.select(*[kept.alias(c) if c == col else F.col(c) for c in rows.columns])


def run_rows(lemmas: DataFrame) -> DataFrame:
    """Runs of 2+ word characters in each lemma: ``sub`` (position inside the lemma) and ``token``.

    Documents without any keep a null row so they are never lost downstream.
    """
    return lemmas.select(
        *[c for c in lemmas.columns if c != "lemma"],
        F.posexplode_outer(T.token_runs(F.col("lemma"))).alias("sub", "token"),
    )


def token_rows(lemmas: DataFrame, lex: Lexicon) -> DataFrame:
    """Feature tokens: the runs of each lemma (see ``run_rows``), with stop words nulled out."""
    return drop_stop(run_rows(lemmas), "token", lex)


def ordered_array(value_col: str, order_cols: list[str]) -> Column:
    """Aggregate expression: values in order of ``order_cols``, nulls skipped."""
    first = order_cols[0]
    item = F.when(F.col(first).isNotNull() & F.col(value_col).isNotNull(),
                  F.struct(*[F.col(c) for c in order_cols], F.col(value_col).alias("v")))
    return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"])
