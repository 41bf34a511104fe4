"""Hand-derived answers on tiny inputs built in the tests."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators import funnel as fn
from cartlens.operators import metrics as mt
from cartlens.operators import sessions as ss
from cartlens.operators.encoding import category_vocabulary, fill_unknown
from cartlens.plans.training_table import purchase_dataset
from cartlens.sources.tables import SHOP_EVENTS_SCHEMA

# A small invented clickstream: two shoppers, five sessions, one row without a session.
GOLDEN_EVENTS = [
    ("2019-10-01 10:00:00 UTC", "view", 1, 7, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 10:01:00 UTC", "view", 1, 7, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 10:02:00 UTC", "cart", 1, 7, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-10-01 10:03:00 UTC", "cart", 1, 7, "electronics.smartphone", "acme", 99.0, 1, "s1"),
    ("2019-10-01 10:05:00 UTC", "purchase", 1, 7, "electronics.smartphone", "acme", 98.0, 1, "s1"),
    ("2019-10-01 10:06:00 UTC", "view", 2, 8, None, None, 20.0, 1, "s1"),
    ("2019-10-01 10:10:00 UTC", "cart", 2, 8, None, None, 20.0, 1, "s1"),
    ("2019-10-02 09:00:00 UTC", "view", 1, 7, "electronics.smartphone", "acme", 100.0, 1, "s2"),
    ("2019-10-03 08:00:00 UTC", "cart", 1, 7, "electronics.smartphone", "acme", 90.0, 1, "s3"),
    ("2019-10-04 09:00:00 UTC", "view", 1, 7, "electronics.smartphone", "acme", 90.0, 1, "s3"),
    ("2019-10-06 23:00:00 UTC", "purchase", 3, 9, "appliances.kitchen.oven", "zeta", 300.0, 2, "s4"),
    ("2019-10-07 00:00:00 UTC", "view", 4, 10, "toys", "bolt", 5.0, 2, "s4"),
    ("2019-10-07 12:00:00 UTC", "cart", 4, 10, "toys", "bolt", 5.0, 2, None),
    ("2019-10-07 13:30:00 UTC", "cart", 4, 10, "toys", "bolt", 5.0, 2, "s5"),
]

EXPECTED_TRAINING = [
    ("s1", 1, 1, 100.0, "acme", "electronics", "smartphone", 1, 3, 2, 10, 2, 1, 600, 0, 0),
    ("s1", 2, 1, 20.0, None, None, None, 0, 3, 1, 10, 10, 1, 600, 0, 0),
    ("s3", 1, 1, 90.0, "acme", "electronics", "smartphone", 0, 1, 1, 8, 0, 3, 3600, 1, 1),
    ("s4", 3, 2, 300.0, "zeta", "appliances", "kitchen", 1, 1, 0, 23, 0, 6, 3600, 0, 0),
    ("s5", 4, 2, 5.0, "bolt", "toys", None, 0, 0, 0, 13, 30, 0, 0, 1, 0),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_EVENTS, SHOP_EVENTS_SCHEMA)


def test_training_table(golden):
    rows = [tuple(r) for r in purchase_dataset(golden).orderBy("user_session", "product_id").collect()]
    assert rows == EXPECTED_TRAINING


def test_exploration(golden):
    multi = {r.user_session: r.span_seconds for r in ss.multi_event_sessions(golden).collect()}
    assert set(multi) == {"s1", "s3", "s4"}
    mean = ss.mean_session_duration(golden).first()
    assert mean.n_sessions == 3 and mean.mean_span_seconds == pytest.approx(31400.0)
    bands = {r.user_session: (r.within_hour, r.under_hour, r.over_hour)
             for r in ss.session_duration_bands(golden).collect()}
    assert bands == {"s1": (True, True, False), "s3": (False, False, True), "s4": (True, False, False)}
    hist = {r.bin: r.n_sessions for r in ss.session_duration_histogram(golden).collect()}
    assert len(hist) == 12 and hist[0] == 1 and hist[11] == 1 and sum(hist.values()) == 2
    share = {r.event_type: r.share for r in ss.long_session_event_share(golden).collect()}
    assert share == {"cart": 0.5, "view": 0.5}


def test_brand_vocabulary(golden):
    vocab = category_vocabulary(fill_unknown(purchase_dataset(golden)))
    brands = {r.value: r.code for r in vocab.where(F.col("column_name") == "brand").collect()}
    assert brands == {"acme": 0, "bolt": 1, "unknown": 2, "zeta": 3}


def test_sessions_by_hour_of_week(golden):
    # 2019-10-01 is a Tuesday (1); s4 spans Sunday 23h and Monday 0h and counts in both;
    # the row without a session is left out.
    got = {(r.weekday, r.hour): (r.n_events, r.n_active_sessions, r.n_carting_sessions, r.n_buying_sessions,
                                 r.purchase_rate)
           for r in fn.sessions_by_hour_of_week(golden).collect()}
    assert got == {(1, 10): (7, 1, 1, 1, 1.0), (2, 9): (1, 1, 0, 0, 0.0), (3, 8): (1, 1, 1, 0, 0.0),
                   (4, 9): (1, 1, 0, 0, 0.0), (6, 23): (1, 1, 0, 1, 0.0), (0, 0): (1, 1, 0, 0, 0.0),
                   (0, 13): (1, 1, 1, 0, 0.0)}


# Invented scores with ties and values on bin edges.
GOLDEN_SCORES = [(1, 0.9), (1, 0.8), (1, 0.6), (1, 0.3), (0, 0.8), (0, 0.7), (0, 0.5), (0, 0.1), (0, 0.05), (0, 0.0)]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("m", i, "test", label, s) for i, (label, s) in enumerate(GOLDEN_SCORES)]
    return spark.createDataFrame(rows, "model_id string, row_id bigint, split string, label int, score double")


def test_classification_counts(scores):
    prf = mt.precision_recall_f1(scores).first()
    assert (prf.precision, prf.recall) == (pytest.approx(0.6), pytest.approx(0.75))
    assert prf.f1 == pytest.approx(2 / 3)
    cc = mt.confusion_counts(scores).first()
    assert (cc.tp, cc.fp, cc.fn, cc.tn) == (3, 3, 1, 3)


def test_curves(scores):
    assert mt.threshold_sweep(scores).count() == 450
    points = {r.threshold: (r.tp, r.fp) for r in mt.pr_curve(scores).collect()}
    assert points == {0.9: (1, 0), 0.8: (2, 1), 0.7: (2, 2), 0.6: (3, 2), 0.5: (3, 3), 0.3: (4, 3), 0.1: (4, 4),
                      0.05: (4, 5), 0.0: (4, 6), None: (0, 0)}
    assert mt.roc_auc(scores).first().auc == pytest.approx(18.5 / 24)
    assert mt.roc_auc_binned(scores).first().auc == pytest.approx(18.5 / 24, rel=0.01)


def test_calibration_bins(spark, scores):
    binned = scores.select(mt.calibration_bin(F.col("score")).alias("b")).orderBy(F.col("b").desc())
    assert [r.b for r in binned.collect()] == [17, 15, 15, 13, 11, 9, 5, 1, 0, 0]


def test_class_stats(scores):
    stats = {r.label: (r.mean_score, r.median_score) for r in mt.score_class_stats(scores).collect()}
    assert stats[0] == (pytest.approx(0.358333, abs=1e-6), pytest.approx(0.3))
    assert stats[1] == (pytest.approx(0.65), pytest.approx(0.7))
