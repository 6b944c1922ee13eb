"""Exact search for the vectors with the largest inner product, by segment statistics.

Each vector is cut into segments, first few and long, then many and short. The
mean and deviation of every segment give a lower bound on the distance of two
vectors, and so, with their lengths, an upper bound on their inner product:

    distance^2 >= sum over segments of n * ((m - m')^2 + (s - s')^2)
    product     = (|q|^2 + |x|^2 - distance^2) / 2

Candidates that the coarse bound can't rule out meet the finer one, and only
survivors are multiplied out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector that is there and holds only finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length; the product of two rows bounds theirs."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = [x[:, a:b].astype(float) for a, b in zip(edges, edges[1:], strict=False)]
    roots = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack([p.mean(1) * r for p, r in zip(parts, roots, strict=True)] + [p.std(1) * r for p, r in zip(parts, roots, strict=True)])


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, levels: Sequence[int]) -> pd.DataFrame:
    """The k best rows of one block for each query of another."""
    width = max(1, *(len(v) for v in queries["vector"]), *(len(v) for v in rows["vector"]))
    q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    ids = rows["vec_id"].to_numpy()
    bounds = [(segment_statistics(q, n), segment_statistics(x, n)) for n in levels]
    slack = 1e-9 * (1 + np.abs(q).sum(1) * float(np.abs(x).max(initial=0)))
    found = []
    for i, own in enumerate(queries["vec_id"].to_numpy()):
        left = np.flatnonzero(ids != own)
        least = -np.inf
        for of_query, of_rows in bounds:
            bound = of_rows[left] @ of_query[i]
            if least == -np.inf and len(left) > 8 * k:
                first = left[np.argpartition(-bound, 4 * k)[: 4 * k]]
                least = np.partition(x[first] @ q[i], -k)[-k]
            left = left[bound >= least - slack[i]]
        score = x[left] @ q[i]
        best = np.lexsort((ids[left], -score))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[left][best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 16384, levels: Sequence[int] = (4, 16)) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product: query_id, rank, vec_id, score.

    Both tables hold vec_id and an integer array ``vector``. Rows with the
    query's own vec_id take no part, ties go to the smaller vec_id, a query
    given twice counts once, and shorter vectors count as padded with zeros.
    Fewer than ``k`` candidates give fewer rows, an empty table none. Blocks of
    queries meet blocks of vectors, so a task's memory doesn't grow with either
    table; products must fit into 64 bits.
    """
    asked = queries.select("vec_id", "vector").distinct()
    n_rows = -(-vectors.count() // block_rows) or 1
    n_queries = -(-asked.count() // block_rows) or 1
    place = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "vector", place(n_queries).alias("query_block"), every(n_rows).alias("row_block"))
    right = vectors.select("vec_id", "vector", place(n_rows).alias("row_block"), every(n_queries).alias("query_block"))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(a, b, k, levels)

    pairs = left.groupBy("query_block", "row_block").cogroup(right.groupBy("query_block", "row_block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
