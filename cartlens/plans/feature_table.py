"""The encoded and split training table.

From the training table: null categories and brands become 'unknown', the three
categorical columns become vocabulary codes, and every row is assigned to the
train or test part.  The job stores the full table partitioned by split (so a
reader of one part prunes the other), the features apart from the label for
each part, and the vocabulary behind the codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlens.operators import encoding as enc
from cartlens.operators.splitting import train_test_split

ENCODED_COLUMNS = ["user_session", "product_id", "user_id", "price", "brand", "category", "sub_category",
                   "purchased", "num_views_session", "num_views_product", "hour", "minute", "weekday",
                   "duration", "num_prev_sessions", "num_prev_product_views", "split"]


def encoded_split(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(encoded table with ``split``, vocabulary) from the training table."""
    filled = enc.fill_unknown(training)
    vocabulary = enc.category_vocabulary(filled)
    encoded = enc.apply_vocabulary(filled, vocabulary)
    split = train_test_split(encoded)
    return split.select(*ENCODED_COLUMNS), vocabulary


def stored_builders(training_builder) -> dict:
    """Builders of the stored tables, in writing order: the full table first, then
    features and labels read back from it, then the vocabulary."""
    keys = ["user_session", "product_id"]
    state: dict = {}

    def encoded(_written):
        state["encoded"], state["vocabulary"] = encoded_split(training_builder())
        return state["encoded"]

    return {
        "encoded": encoded,
        "features": lambda w: w["encoded"].drop("purchased"),
        "labels": lambda w: w["encoded"].select(*keys, "split", "purchased"),
        "vocabulary": lambda _w: state["vocabulary"],
    }


PARTITIONS = {"encoded": ["split"], "features": ["split"], "labels": ["split"]}
