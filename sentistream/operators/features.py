"""Hashed sparse features.

A record's vector is kept as an array of ``struct<bucket int, value double>``
sorted by bucket, one row per record, so records without tokens keep an empty
vector instead of vanishing. Signed and unsigned vectors share one bucket
function and are built by one aggregation. The long ``(key, bucket, value)``
tables are the exploded arrays.

Partitioning: token rows are produced from records that are hash-partitioned
by their key, so the per-(record, bucket) aggregation, the per-record
collection and later per-record sums need no further exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentistream.functions.hashing import DEFAULT_WIDTH, TWO_31, bucket_of, sign_of, token_hash
from sentistream.functions.text import feature_words
from sentistream.operators.lexicon import Lexicon

VECTOR_TYPE = "array<struct<bucket:int,value:double>>"
#: Words whose token hashes a task keeps at hand.
MOST_WORDS = 1 << 19


def record_vectors(tokens: DataFrame, keys: list[str], carry: tuple[str, ...] = (),
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per record: ``unsigned`` term counts and ``signed`` sums by bucket.

    ``tokens`` has one row per token (or one null-token row for a record with
    none). Zero signed sums are dropped, as sparse vectors store no zeros.
    """
    h = token_hash(F.col("token"))
    rows = tokens.select(*keys, *carry, F.when(F.col("token").isNotNull(), bucket_of(h, width)).alias("bucket"),
                         F.when(F.col("token").isNotNull(), sign_of(h)).alias("sign"))
    by_bucket = rows.groupBy(*keys, *carry, "bucket").agg(
        F.count("sign").cast("double").alias("n"), F.sum("sign").alias("s")
    )
    def entry(v: Column) -> Column:
        return F.when(F.col("bucket").isNotNull() & (v != 0), F.struct(F.col("bucket"), v.alias("value")))

    return by_bucket.groupBy(*keys, *carry).agg(
        F.array_sort(F.collect_list(entry(F.col("n")))).cast(VECTOR_TYPE).alias("unsigned"),
        F.array_sort(F.collect_list(entry(F.col("s")))).cast(VECTOR_TYPE).alias("signed"),
    )


def _hashed(records: np.ndarray, hashes: np.ndarray, n_records: int, width: int) -> list[pa.Array]:
    """The ``unsigned`` and ``signed`` vectors of records 0 to ``n_records - 1``, from each token's record and hash."""
    cells, cell = np.unique(records * width + hashes % width, return_inverse=True)
    vectors = []
    for signs in (None, np.where(hashes < TWO_31, 1.0, -1.0)):
        values = np.bincount(cell, signs, len(cells)).astype(float)
        kept = values != 0
        entries = pa.StructArray.from_arrays([pa.array((cells[kept] % width).astype(np.int32)), pa.array(values[kept])], ["bucket", "value"])
        starts = np.searchsorted(cells[kept], np.arange(n_records + 1) * width)
        vectors.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), entries))
    return vectors


def text_vectors(docs: DataFrame, keys: list[str], text_col: str, lex: Lexicon, carry: tuple[str, ...] = (),
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """What ``record_vectors`` gives for the feature tokens of texts, for a lexicon that fits on every executor.

    A record's vector is made from its text alone, so a task holds the words of
    one batch of records at a time, never a row for each token of its partition.
    Records that share key and carried columns are one, as their texts together.
    """
    whole = docs.groupBy(*keys, *carry).agg(F.concat_ws(" ", F.collect_list(text_col)).alias("text"))
    words = whole.select(*keys, *carry, feature_words(F.col("text")).alias("words"))
    kept = words.schema.fields[:-1]
    lemmas, stop = docs.sparkSession.sparkContext.broadcast(lex.feature_tokens()), docs.sparkSession.sparkContext.broadcast(lex.stop_words())

    def token_hashes(word: str) -> list[int]:
        # lower-casing a dotted capital I leaves a combining dot, which no token holds
        tokens = lemmas.value.get(word) if word in lemmas.value else [t for t in word.split("\u0307") if len(t) > 1]
        return [int.from_bytes(md5(t.encode()).digest()[:4]) for t in tokens if t not in stop.value]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            if len(known) > MOST_WORDS:
                known.clear()
            lists = batch["words"]
            flat = lists.flatten().dictionary_encode()
            distinct = flat.dictionary.to_pylist()
            for word in distinct:
                if word not in known:
                    known[word] = token_hashes(word)
            each = [known[word] for word in distinct]
            sizes = np.array([len(h) for h in each], np.int64)
            place = flat.indices.to_numpy()
            n = sizes[place]  # tokens of each word in the batch
            first = (np.cumsum(sizes) - sizes)[place] - (np.cumsum(n) - n)
            hashes = np.fromiter(chain.from_iterable(each), np.int64)[np.repeat(first, n) + np.arange(n.sum())]
            records = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *_hashed(np.repeat(records, n), hashes, batch.num_rows, width)], names=[*batch.schema.names[:-1], "unsigned", "signed"])

    schema = T.StructType([*kept, *T.StructType.fromDDL(f"unsigned {VECTOR_TYPE}, signed {VECTOR_TYPE}").fields])
    return words.mapInArrow(vectors, schema)


def squared_norm(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"])


def unit_scaled(vec: Column) -> Column:
    """The vector divided by its Euclidean norm; empty stays empty.

    The norm is computed once per record (in ``aggregate``'s finish step), so
    scaling stays linear in the vector's length.
    """
    def scale(sq: Column) -> Column:
        norm = F.sqrt(sq)
        return F.transform(vec, lambda e: F.struct(e["bucket"].alias("bucket"), (e["value"] / norm).alias("value")))

    return F.aggregate(vec, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"], scale)


def binarized(vec: Column) -> Column:
    """Presence indicators: 1.0 for every bucket with a positive value."""
    kept = F.filter(vec, lambda e: e["value"] > 0)
    return F.transform(kept, lambda e: F.struct(e["bucket"].alias("bucket"), F.lit(1.0).alias("value")))


def explode_vector(df: DataFrame, keys: list[str], vec: str | Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Long table ``(keys..., extra..., bucket, value)`` of a vector column."""
    col = F.col(vec) if isinstance(vec, str) else vec
    return df.select(*keys, *extra, F.explode(col).alias("e")).select(
        *keys, *extra, F.col("e.bucket").alias("bucket"), F.col("e.value").alias("value")
    )


def with_bias_rows(vec: Column, *extra: tuple[int, Column]) -> Column:
    """Prepend pseudo-buckets (negative ids) carrying per-record constants.

    Linear scoring tables store per-class constants under these ids, so that
    priors, defaults for absent buckets and norms are all plain rows of one
    broadcast join instead of cross joins with scalars.
    """
    heads = [F.struct(F.lit(b).cast("int").alias("bucket"), v.cast("double").alias("value")) for b, v in extra]
    return F.concat(F.array(*heads).cast(VECTOR_TYPE), vec)
