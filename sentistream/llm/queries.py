"""Corpus jobs over a folder of input tables: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.llm import decontamination, language_model, mixing, packing, page_text, quality_model, quality_rules, substring_dedup, surrogates, vector_search

#: From this score on, a document counts as good.
GOOD_FROM = 0.3
SURROGATE_KEY = "spark.sentistream.surrogateKey"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(doc_id: Column, parts: int) -> Column:
    """Deals documents into equal parts that never change."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five best inner products for every fiftieth vector, against all others."""
    rows = table(spark, folder, "embeddings").where(vector_search.finite(F.col("embedding")))
    vectors = rows.select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    best = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return best.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, divergence from the language and verdict of each document."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"))


def trained_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality_model.QualityModel:
    """Model of the labelled documents, four fifths of them; the rest stays unseen for tests."""
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    return quality_model.train_quality_model(labels.where(remainder(F.col("doc_id"), 5) != 0), texts=docs.select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated quality score of each document."""
    docs = table(spark, folder, "documents")
    scores = quality_model.score_quality(docs, trained_quality_model(spark, docs, folder))
    return scores.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier ones, as counts and a digest."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a model of nine tenths of them."""
    held_out = remainder(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that the sources meet their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def surrogate_key(spark: SparkSession) -> str:
    """The key for surrogates from the session's settings, else a new random one that nobody can turn back."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), surrogate_key(spark))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_main_text(table(spark, folder, "pages"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item, and a digest of these items."""
    found = decontamination.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, at: at - total).cast("long")
    items = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
