"""Physical-plan properties: JVM-only execution outside the Shapley job, pruned
scans, and hash aggregation of the event table."""

import pytest

from cartlens import jobs
from cartlens.operators.matching import matching
from cartlens.plans.training_table import carted_products, purchase_dataset, session_totals
from cartlens.sources.tables import read_shop_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = ["session_bounds", "multi_event_sessions", "dedup_first_event", "long_session_event_share",
            "threshold_sweep", "pr_curve", "roc_auc", "calibration_curve", "score_class_stats",
            "conversion_funnel", "sessions_by_hour_of_week", "model_drift_by_day", "csv_ingest_quarantine"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_runs_without_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_training_table_scans_only_needed_columns(spark, sf0001):
    df = purchase_dataset(read_shop_events(spark, sf0001))
    text = df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in text.split("\n") if "FileScan parquet" in line]
    assert scans and all("category_id" not in line for line in scans)
    assert not any(node in plan_text(df) for node in PYTHON_NODES)


def test_event_table_is_hash_aggregated(spark, sf0001):
    for totals in (session_totals, carted_products):
        text = plan_text(totals(read_shop_events(spark, sf0001)))
        assert "HashAggregate" in text and "SortAggregate" not in text and text.count("Exchange") == 1


def test_chosen_sessions_are_looked_up_in_the_event_table_once(spark, sf0001):
    events = read_shop_events(spark, sf0001)
    sessions = events.select("user_session").distinct().where("user_session < '4'")
    built = purchase_dataset(events, sessions=sessions)
    assert "FileScan" not in plan_text(built)
    full = purchase_dataset(events).where("user_session < '4'")
    assert sorted(map(str, built.collect())) == sorted(map(str, full.collect()))


def test_matching_keeps_exactly_the_rows_of_the_keys(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 7 = 0, NULL, CAST(id % 500 AS STRING)) AS k")
    keys = spark.createDataFrame([(str(k),) for k in (0, 1, 63, 64, 499, 499, 9999)] + [(None,)], "k string")
    expected = sorted(i for i in range(3000) if i % 7 and i % 500 in (0, 1, 63, 64, 499))
    assert sorted(r.id for r in matching(rows, keys, "k").collect()) == expected
    assert matching(rows, keys.where("k = 'none'"), "k").count() == 0
