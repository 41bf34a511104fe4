"""Seeded train/test splits and repeated k-fold assignment.

Rows are ordered by a seeded md5 draw of their key (ties by the key), then
dealt round-robin: position mod 4 == 0 goes to test, and within a repeat the
position mod k is the fold.  Sizes are therefore exact (they differ by at most
one row), and the assignment depends only on the keys and the seed, never on
partitioning, row order or the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import hash32
from cartlens.operators.ordering import row_number_within

SPLIT_SEED = 40
TEST_EVERY = 4


def train_test_split(rows: DataFrame, keys: Sequence[str] = ("user_session", "product_id"),
                     seed: int = SPLIT_SEED, test_every: int = TEST_EVERY) -> DataFrame:
    """Add ``split``: 'test' for one row in ``test_every`` (25% by default), else 'train'."""
    keys = list(keys)
    staged = rows.withColumn("_h", hash32(F.lit(str(seed)), *keys))
    ranked = row_number_within(staged, [], ["_h", *keys], "_rn")
    split = F.when(F.pmod(F.col("_rn") - 1, F.lit(test_every)) == 0, "test").otherwise("train")
    return ranked.select(*rows.columns, split.alias("split"))


def repeated_kfold(rows: DataFrame, keys: Sequence[str] = ("user_session", "product_id"),
                   n_folds: int = 4, n_repeats: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per (key, repeat) with ``fold`` in 0..n_folds-1; repeats are independent draws."""
    keys = list(keys)
    per_repeat = rows.select(*keys).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))).alias("repeat"))
    staged = per_repeat.withColumn("_h", hash32(F.lit(f"{seed}-fold"), F.col("repeat"), *keys))
    ranked = row_number_within(staged, ["repeat"], ["_h", *keys], "_rn")
    return ranked.select(*keys, F.col("repeat").cast("int"),
                         F.pmod(F.col("_rn") - 1, F.lit(n_folds)).cast("int").alias("fold"))


def fold_columns(rows: DataFrame, keys: Sequence[str] = ("user_session", "product_id"),
                 n_folds: int = 4, n_repeats: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """The rows with one fold column per repeat (``fold_0``, ``fold_1``, ...)."""
    folds = repeated_kfold(rows, keys, n_folds, n_repeats, seed)
    wide = folds.groupBy(*keys).pivot("repeat", list(range(n_repeats))).agg(F.first("fold"))
    wide = wide.select(*keys, *[F.col(str(r)).alias(f"fold_{r}") for r in range(n_repeats)])
    return rows.join(wide, list(keys), "inner")
