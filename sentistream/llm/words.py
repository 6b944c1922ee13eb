"""Words of whole texts and their hashes, for operators that work on Arrow batches of documents.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is exactly what ``bytes.split()`` cuts at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes (null: empty), and the named columns."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), *columns)


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of splitmix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def shingles(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, in order; the whole text as one when it is shorter."""
    n = min(n, len(word_hashes))
    if n == 0:
        return np.empty(0, np.uint64)
    count = len(word_hashes) - n + 1
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + word_hashes[i : i + count])
    return out


def blocks(batches: Iterable[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of text, or a single longer one."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        start = used = 0
        for i, n in enumerate(lengths):
            if used and used + n > most_bytes:
                yield batch.slice(start, i - start)
                start, used = i, 0
            used += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch of exactly these types."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays into one value."""
    head = np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64).tobytes()
    return zstandard.compress(head + b"".join(a.tobytes() for a in arrays), 1)


def unpack(value: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays that ``pack`` compressed, given their types."""
    raw = zstandard.decompress(value)
    sizes = np.frombuffer(raw, np.int64, len(kinds), 8)
    out, at = [], 8 * (len(kinds) + 1)
    for kind, size in zip(kinds, sizes, strict=True):
        out.append(np.frombuffer(raw, kind, int(size) // np.dtype(kind).itemsize, at))
        at += int(size)
    return out
