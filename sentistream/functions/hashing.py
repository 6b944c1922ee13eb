"""Feature hashing and seeded per-row hashes.

A token ``t`` hashes to ``h(t)``: the first 8 hex digits of the MD5 of its UTF-8
bytes, read as an unsigned 32-bit integer. Its bucket is ``h mod D`` and its
sign is +1 when ``h < 2^31``, else -1. The same MD5 prefix, over a seeded key
string, gives reproducible uniform draws for the holdout split and k-means
seeding, independent of partitioning and arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20
TWO_31 = 1 << 31
TWO_32 = 1 << 32


def md5_prefix_uint32(c: Column) -> Column:
    """First 8 hex digits of md5(c) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")


def token_hash(token: Column) -> Column:
    return md5_prefix_uint32(token)


def bucket_of(h: Column, width: int) -> Column:
    return (h % F.lit(width)).cast("int")


def sign_of(h: Column) -> Column:
    return F.when(h < F.lit(TWO_31), F.lit(1.0)).otherwise(F.lit(-1.0))


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """The string ``'<seed>:' || c1 || ':' || c2 ...`` with decimal numbers."""
    parts: list[Column] = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.cast("string"))
    return F.concat(F.lit(f"{seed}:"), F.concat_ws(":", *parts))


def seeded_uint32(seed: int, *cols: str | Column) -> Column:
    """Unsigned 32-bit MD5 draw of the seeded key; for orderings."""
    return md5_prefix_uint32(seeded_key(seed, *cols))


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """Uniform draw in (0, 1): ``(h + 0.5) / 2^32``."""
    return (seeded_uint32(seed, *cols).cast("double") + F.lit(0.5)) / F.lit(float(TWO_32))
