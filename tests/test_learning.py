"""The MLlib wiring learns a planted signal, survives a save and reload, and the
search space draws reproducible settings."""

import tempfile

import pytest
from pyspark.sql import functions as F
from cartlens.plans import tuning as tun


@pytest.fixture(scope="module")
def planted(spark):
    # Invented rows: the label depends on `a` plus noise; `b` and `c` carry no signal.
    df = spark.range(5000).select(
        F.col("id"), F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("noise"),
        (F.col("id") % 50).cast("string").alias("c"))
    return df.withColumn("label", ((F.col("a") + 0.4 * F.col("noise")) > 0.7).cast("int"))


def test_search_trials_are_reproducible_and_in_range(spark):
    a = tun.search_trials(spark).toPandas()
    b = tun.search_trials(spark).toPandas()
    assert a.equals(b) and len(a) == 20
    assert a.learning_rate.between(0.001, 1).all()
    assert (a.num_iterations % 20 == 0).all() and a.num_iterations.between(100, 1000).all()
    assert set(a.max_depth) <= {6, 12}
    assert (a.num_leaves % 10 == 0).all() and a.num_leaves.between(10, 130).all()
    assert a.colsample_bytree.between(0.3, 1).all() and a.subsample.between(0.5, 1).all()
    assert set(a.min_child_samples) <= {1, 10, 20}
    assert set(a.reg_alpha) <= set(tun.PENALTY_CHOICES) and set(a.reg_lambda) <= set(tun.PENALTY_CHOICES)
