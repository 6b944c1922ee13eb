"""Mix document sources to target weights, counted in words.

Every document gets a hash-random key. Within its source, documents are sorted
by key range, a distributed prefix sum of their sizes is taken, and the source
is cut at its exact word budget; a budget above the source's size first repeats
the whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.llm.words import WORD, word_count
from sentistream.session import materialize

#: Key ranges of one source: prefix sums run over ranges first, then inside each range.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``most_repeats`` times its own size.

    ``weights`` repeat over the sources in code point order, null last. What a
    capped source can't take is shared again by weight among the others. Each
    source's cap divided by its weight says in which order sources fill up, so
    one pass over the sorted sources finds all that are capped.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0))
    cycle = F.array(*map(F.lit, weights))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", (F.col("total") - before("cap")) / (F.col("all_weights") - before("weight")))
        .withColumn("capped", F.col("fills_at") <= F.col("level"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0)).over(everything))
        .withColumn("open", F.sum(F.when(F.col("capped"), 0).otherwise(F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double"))
                    .otherwise(F.col("weight") * F.col("left") / F.nullif("open", F.lit(0))))
        .select("source", "source_size", "target", F.round("target").cast("long").alias("budget"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Words to take from every document: doc_id, size, source_size, target, taken.

    ``docs`` needs doc_id, text and source. A null or empty text has size 0 and
    gives nothing; null is a source like any other; repeated rows are documents
    of their own; an empty table gives an empty result. Only the document at a
    source's cut gives a part of its words. Other columns are ignored, and the
    same table and seed always give the same mix.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
        .withColumn("range", F.shiftright("key", 64 - RANGE_BITS)),
        "source-sizes",
    )
    targets = source_targets(sizes, weights, most_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sizes.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
        .select("source", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before_range"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumnsRenamed({"source": "of", "range": "of_range"})
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    repeats = F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0))
    start = F.col("before_range") + F.coalesce(F.col("before"), F.lit(0))
    rest = F.greatest(F.least(F.col("budget") - repeats * F.col("source_size") - start, F.col("size")), F.lit(0))
    return (
        sizes.withColumn("before", F.sum("size").over(inside))
        .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
        .select("doc_id", "size", "source_size", "target", (repeats * F.col("size") + rest).cast("long").alias("taken"))
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    The document at a source's cut ends with its first words, joined by single
    spaces. Documents of which nothing is taken, empty ones included, are left
    out. ``doc_id`` must be unique in ``docs``.
    """
    plan = mix.where("taken > 0").select(
        F.col("doc_id").alias("_taken_id"),
        F.expr("transform(sequence(0, (taken - 1) div greatest(size, 1)), i -> least(size, taken - i * size))").alias("_parts"),
        F.col("size").alias("_size"),
    )
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), 1, F.col("_part").cast("int")), " ")
    text = F.when(F.col("_part") == F.col("_size"), F.col("text")).otherwise(part)
    taken = docs.join(plan, docs["doc_id"] == F.col("_taken_id")).withColumn("_part", F.explode("_parts")).withColumn("text", text)
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)
