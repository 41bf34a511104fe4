"""Portable seeded hashing: the same draw in Spark SQL and in DuckDB.

The text ``seed|key...`` is hashed with md5; its first 8 hex digits, read as an
unsigned 32-bit integer, divided by 2^32 give a uniform draw in [0, 1).  A draw
depends only on the row's key, so it is identical on reruns and under any
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(*parts) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(*parts) -> Column:
    """A seeded uniform draw in [0, 1) from the given key parts."""
    return hash32(*parts) / F.lit(TWO_POW_32)
