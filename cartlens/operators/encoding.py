"""Filling, label-encoding and assembling the categorical training columns.

The vocabulary of each column is its distinct values sorted by Unicode code
points (Spark compares strings as UTF-8 bytes, which is the same order); a
value's code is its 0-based rank there.  The vocabulary is a small table kept
beside the model, so later rows encode the same way; unseen values get null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import row_number_within

CATEGORICAL_COLUMNS = ("brand", "category", "sub_category")
UNKNOWN = "unknown"

# Model features in vector order: the training table's columns without the keys,
# the user and the label.
FEATURE_COLUMNS = ("product_id", "brand", "price", "num_views_session", "num_views_product", "category",
                   "sub_category", "hour", "minute", "weekday", "duration", "num_prev_sessions",
                   "num_prev_product_views")


def fill_unknown(rows: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls in ``columns`` by ``value``; every other value is kept exactly."""
    return rows.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in columns else F.col(c)
                         for c in rows.columns])


def category_vocabulary(filled: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """One row per (column_name, value) with its 0-based code and training-row count."""
    long = filled.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = row_number_within(counts, ["column_name"], ["value"], "_rn")
    return ranked.select("column_name", "value", (F.col("_rn") - 1).cast("int").alias("code"), "n_rows")


def apply_vocabulary(rows: DataFrame, vocabulary: DataFrame,
                     columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Replace each categorical column by its code from ``vocabulary``.

    The joins are on small, key-unique vocabulary tables; adaptive execution
    broadcasts them when their measured size allows.
    """
    out = rows
    for c in columns:
        codes = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(codes, out[c] == codes[f"_v_{c}"], "left")
    return out.select(*[F.col(f"_code_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns])


def label_encode(filled: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Codes for the categorical columns, fitted on the rows themselves."""
    return apply_vocabulary(filled, category_vocabulary(filled, columns), columns)


def assemble_features(encoded: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                      label: str = "purchased") -> DataFrame:
    """Features as one array of doubles (null becomes NaN) next to label and keys."""
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features])
    return encoded.select("user_session", "product_id", "user_id", "split", vec.alias("features"),
                          F.col(label).cast("int").alias("label"))
