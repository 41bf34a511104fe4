"""Searches and backtests over rows made up for the tests: they resume, take any classifier and never look ahead."""

import datetime
import json
import uuid

import pytest
from pyspark.sql import functions as F
from cartlens.plans import promotion as pm

KEY = uuid.uuid4().hex  # stored results outlive a test run


def test_the_better_model_is_put_into_use_and_can_be_undone(spark):
    rows = [(f"s{i}", i, i % 2, 0.9, 0.9 if i % 2 else 0.1) for i in range(10)]
    scores = spark.createDataFrame(rows, "user_session string, product_id long, label int, stored double, retrained double")
    got = {r.metric: r for r in pm.compare_models(scores).collect()}
    assert (got["f1"].stored, got["f1"].retrained, got["f1"].promoted) == (pytest.approx(2 / 3), 1.0, "retrained")
    assert (got["auc"].stored, got["auc"].retrained, got["auc"].n_rows, got["auc"].n_positive) == (0.5, 1.0, 10, 5)
    assert {r.promoted for r in pm.compare_models(scores.withColumn("retrained", F.col("stored"))).collect()} == {"stored"}
    assert pm.compare_models(scores.limit(0)).first().n_rows == 0
    assert pm.model_in_use(spark, KEY) is None
    for model, path in (("gbt_tuned", None), ("retrained", "/models/1"), ("gbt_tuned", None)):
        pm.promote(spark, KEY, model, path)
        assert pm.model_in_use(spark, KEY) == (model, path)
