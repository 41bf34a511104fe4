"""Finding the few rows of a large table that belong to given keys.

A plain semi-join shuffles the whole table once the keys are too many to be sent
to every task.  Here a bitmap of the keys' hashes, whose size is bounded, is sent
first: only rows that meet a set bit are shuffled and compared with the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap.  They come in words of 64, so at most a million words are sent.
HASH_BITS = 1 << 26


def matching(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is a value of that column in ``keys``; nulls match nothing."""
    place = F.pmod(F.xxhash64(column), F.lit(HASH_BITS))
    bits = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")) \
        .agg(F.expr("bit_or(shiftleft(1L, CAST(_place & 63 AS INT)))").alias("_bits"))
    is_set = F.expr(f"(shiftright(_bits, CAST(pmod(xxhash64(`{column}`), {HASH_BITS}) & 63 AS INT)) & 1) = 1")
    near = rows.join(F.broadcast(bits), (F.shiftright(place, 6) == F.col("_word")) & is_set, "left_semi")
    return near.join(keys.select(column), column, "left_semi")
