"""Hashed feature tables of payload records, and sketches over their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.functions.hashing import DEFAULT_WIDTH, sign_of, token_hash
from sentistream.operators.features import binarized, explode_vector, unit_scaled
from sentistream.plans.inputs import RECORD_KEY, Inputs, tokens_of

COLLISION_WIDTHS = (DEFAULT_WIDTH, 4096)


def signed_hash_features(spark: SparkSession, root: str) -> DataFrame:
    return explode_vector(Inputs(spark, root).record_vectors(carry=()), RECORD_KEY, "signed")


def unsigned_hash_features(spark: SparkSession, root: str) -> DataFrame:
    return explode_vector(Inputs(spark, root).record_vectors(carry=()), RECORD_KEY, "unsigned")


def l2_normalized_features(spark: SparkSession, root: str) -> DataFrame:
    vec = Inputs(spark, root).record_vectors(carry=())
    both = F.array(
        F.struct(F.lit("signed").alias("kind"), unit_scaled(F.col("signed")).alias("x")),
        F.struct(F.lit("unsigned").alias("kind"), unit_scaled(F.col("unsigned")).alias("x")),
    )
    kinds = vec.select(*RECORD_KEY, F.explode(both).alias("k")).select(*RECORD_KEY, "k.kind", "k.x")
    return explode_vector(kinds, RECORD_KEY, "x", ("kind",))


def binarized_features(spark: SparkSession, root: str) -> DataFrame:
    vec = Inputs(spark, root).record_vectors(carry=())
    return explode_vector(vec.select(*RECORD_KEY, binarized(F.col("unsigned")).alias("x")), RECORD_KEY, "x")


def record_tokens(inp: Inputs, mode: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Non-null feature-token rows of payload records."""
    recs = inp.records()
    if mode is not None:
        recs = recs.where(F.col("mode") == mode)
    return tokens_of(recs, RECORD_KEY, inp.lexicon, carry=carry).where(F.col("token").isNotNull())


def hash_bucket_collisions(spark: SparkSession, root: str, widths: tuple[int, ...] = COLLISION_WIDTHS) -> DataFrame:
    """Buckets shared by two or more distinct tokens, for each feature width."""
    distinct = record_tokens(Inputs(spark, root)).select("token").distinct()
    h = token_hash(F.col("token"))
    per_width = F.explode(F.array(*[F.lit(w) for w in widths])).alias("width")
    rows = distinct.select(per_width, h.alias("h"))
    return (
        rows.select("width", (F.col("h") % F.col("width")).cast("int").alias("bucket"), sign_of(F.col("h")).alias("sign"))
        .groupBy("width", "bucket")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.count_if(F.col("sign") < 0).alias("n_mixed_sign"))
        .where(F.col("n_tokens") >= 2)
        .select(F.col("width").cast("int"), "bucket", "n_tokens", "n_mixed_sign")
    )


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per run (relative error ~1%)."""
    inp = Inputs(spark, root)
    toks = tokens_of(inp.records(), RECORD_KEY, inp.lexicon)
    return toks.groupBy("run_id").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
        F.count("token").alias("n_tokens"),
    )


def approx_heavy_tokens(spark: SparkSession, root: str, min_share: float = 0.0045) -> DataFrame:
    """Tokens holding at least ``min_share`` of all training token occurrences.

    Counting is a map-side combined aggregation, so a hot token costs one
    partial count per task, never a skewed shuffle partition. The total is a
    scalar subquery.
    """
    toks = record_tokens(Inputs(spark, root), mode="train")
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = toks.select(F.count(F.lit(1))).scalar()
    shares = counts.select("token", (F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)
