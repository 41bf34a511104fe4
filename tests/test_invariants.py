"""Properties that must hold whatever the data: exact splits, skew-safe ranks,
approximation bounds, ingest laws, stored-table reuse and streaming restarts."""

import itertools
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators import metrics as mt
from cartlens.operators.ordering import row_number_within, running_totals, totals_as_of
from cartlens.operators.splitting import repeated_kfold, train_test_split
from cartlens.streaming import jobs as sj


def test_running_totals_match_window_with_hot_group(spark):
    # One group holds most rows, as a crawler session would.
    rows = [("hot" if i % 10 else f"g{i % 7}", i * 37 % 1001, i % 5) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_totals(df, ["g"], ["k", "v"], {"s": F.col("v"), "n": F.lit(1)}, num_partitions=16).toPandas()
    w = Window.partitionBy("g").orderBy("k", "v").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n")).toPandas()
    key = ["g", "k", "v", "s", "n"]
    got = got.sort_values(key).reset_index(drop=True)[key]
    exp = exp.sort_values(key).reset_index(drop=True)[key]
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


@pytest.mark.parametrize("inclusive", [False, True])
def test_totals_as_of_a_time_shuffle_the_rows_once(spark, inclusive):
    def at(step):
        return F.timestamp_seconds(F.col("id") * step % 20_000)

    # Made-up marks over six hours, most of them in one group; rows also ask in hours without marks.
    marks = spark.range(900).select(F.when(F.col("id") % 9 > 0, 0).when(F.col("id") % 2 > 0, F.col("id") % 4).alias("g"), at(700).alias("t"), (F.col("id") % 5).alias("n"))
    rows = spark.range(400).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 5).alias("g"), at(50).alias("t"))
    got = totals_as_of(rows, marks, ["g"], "t", ["n"], inclusive)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Join" not in plan
    known = [(m.g, m.t, m.n) for m in marks.collect()]
    expected = {r.id: None if r.g is None else sum(n for g, t, n in known if g == r.g and (t < r.t or inclusive and t == r.t)) for r in rows.collect()}
    assert {r.id: r.n for r in got.collect()} == expected


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(3000).select((F.col("id") * 7919 % 3001).alias("k"))
    got = row_number_within(df, [], ["k"], "rn", num_partitions=8).toPandas().sort_values("k")
    assert got["rn"].tolist() == list(range(1, 3001))


@pytest.fixture(scope="module")
def training(spark, sf001):
    return jobs.training_table(spark, sf001)


def test_training_table_unique_on_key(training):
    assert training.count() == training.select("user_session", "product_id").distinct().count()


def test_split_is_exact_and_stable(training):
    a = train_test_split(training).toPandas().set_index(["user_session", "product_id"])["split"].sort_index()
    b = train_test_split(training.repartition(13).orderBy(F.rand(3))).toPandas() \
        .set_index(["user_session", "product_id"])["split"].sort_index()
    assert (a == b).all()
    n = len(a)
    assert (a == "test").sum() == math.ceil(n / 4)


def test_folds_partition_rows(training):
    folds = repeated_kfold(training).toPandas()
    n = training.count()
    assert len(folds) == 3 * n
    for _, rep in folds.groupby("repeat"):
        sizes = rep["fold"].value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3] and sizes.max() - sizes.min() <= 1
    pivot = folds.pivot_table(index=["user_session", "product_id"], columns="repeat", values="fold")
    assert (pivot[0] != pivot[1]).mean() > 0.5


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r.model_id, r.split): r.auc for r in jobs.roc_auc(spark, sf001).collect()}
    approx = {(r.model_id, r.split): r.auc for r in jobs.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert approx[k] == pytest.approx(v, rel=0.01)


def test_approximate_quartiles_within_rank_tolerance(spark, sf001):
    approx = jobs.score_quantiles_approx(spark, sf001).toPandas()
    scores = mt.clean_scores(spark.read.parquet(f"{sf001}/model_scores.parquet")).toPandas()
    for _, r in approx.iterrows():
        s = np.sort(scores[(scores.model_id == r.model_id) & (scores.split == r.split)
                           & (scores.label == r.label)].score.to_numpy())
        assert len(s) == r.n_rows
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * len(s))
            lo = np.searchsorted(s, v, "left") + 1
            hi = np.searchsorted(s, v, "right")
            assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def test_every_csv_line_has_exactly_one_fate(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_csv_lines.parquet")
    valid = jobs.csv_event_ingest(spark, sf001).count()
    bad = jobs.csv_ingest_quarantine(spark, sf001).count()
    headers = lines.where("line_no = 1").count()
    empty = lines.where("line_no > 1 AND regexp_replace(line, '\\r$', '') = ''").count()
    assert valid + bad + headers + empty == lines.count()


def test_materialize_reuses_and_refreshes(spark, sf0001):
    first = jobs.training_table(spark, sf0001)
    again = jobs.materialize_or_load(spark, sf0001)
    assert first.inputFiles() == again.inputFiles()
    fresh = jobs.purchase_dataset(spark, sf0001)
    assert fresh.inputFiles() != again.inputFiles()
    assert sorted(map(tuple, fresh.collect())) == sorted(map(tuple, again.collect()))


def test_stream_restart_neither_loses_nor_doubles(spark, sf001):
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    src = tempfile.mkdtemp(prefix="cartlens-src-")
    work = tempfile.mkdtemp(prefix="cartlens-stream-")
    table = os.path.join(src, "shop_events.parquet")
    parts = events.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(table)
    sj.streaming_session_summary(spark, src, work)
    parts[1].write.mode("append").parquet(table)
    out = sj.streaming_session_summary(spark, src, work)
    expected = events.where("user_session IS NOT NULL").groupBy("user_session").count()
    joined = out.join(expected, "user_session", "full_outer")
    assert joined.where("n_events IS NULL OR count IS NULL OR n_events <> count").count() == 0
    again = sj.streaming_session_summary(spark, src, work)
    assert again.agg(F.sum("n_events")).first()[0] == events.where("user_session IS NOT NULL").count()


def test_explanations_add_up(spark, sf001):
    recon = jobs.shap_reconstruct(spark, sf001)
    scored = jobs.stored_model_score(spark, sf001).select(
        "model_id", "user_session", "product_id", F.col("log_odds").alias("walked"))
    diff = recon.join(scored, ["model_id", "user_session", "product_id"]) \
        .select(F.max(F.abs(F.col("log_odds") - F.col("walked"))).alias("d")).first().d
    assert diff < 1e-9


def test_explain_rows_labels_and_ranks(spark, sf001):
    out = jobs.explain_rows(spark, sf001).toPandas()
    assert len(out) > 0
    assert out.groupby(["user_session", "product_id"])["rank"].apply(lambda r: sorted(r) == list(range(1, 14))).all()
    assert out["label"].str.match(r"^[a-z_]+ \((nan|-?[0-9.]+(E-?[0-9]+)?)\)$").all()
    first = out.sort_values("rank").groupby(["user_session", "product_id"]).first()
    top = out.groupby(["user_session", "product_id"])["phi"].max()
    assert (first["phi"] == top).all()
    assert out.groupby(["user_session", "product_id"])["probability"].nunique().max() == 1


def test_summary_keeps_at_most_twenty(spark, sf001):
    summary = jobs.shap_summary(spark, sf001).toPandas()
    assert summary.groupby("model_id")["rank"].max().max() <= 20
    for _, g in summary.groupby("model_id"):
        assert g.sort_values("rank")["mean_abs_phi"].is_monotonic_decreasing


def test_csv_stream_takes_each_line_once_across_restarts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_csv_lines.parquet")
    src = tempfile.mkdtemp(prefix="cartlens-csv-src-")
    work = tempfile.mkdtemp(prefix="cartlens-csv-stream-")
    table = os.path.join(src, "event_csv_lines.parquet")
    first = F.col("line_no") <= 3000
    lines.where(first).write.parquet(table)
    sj.streaming_csv_ingest(spark, src, work)
    lines.where(~first).write.mode("append").parquet(table)
    sj.streaming_csv_ingest(spark, src, work)
    out = sj.streaming_csv_ingest(spark, src, work)
    batch = jobs.csv_event_ingest(spark, sf001)
    assert out.count() == batch.count()
    assert out.select("file_name", "line_no").distinct().count() == out.count()
    assert out.exceptAll(batch).count() == 0
    assert sj.read_quarantine(spark, work).count() == jobs.csv_ingest_quarantine(spark, sf001).count()


def test_validation_report_has_every_section(spark, sf0001):
    report = jobs.validate_model_report(spark, sf0001).toPandas()
    assert set(report["section"]) == {"calibration", "score_density", "roc", "precision_recall", "auc",
                                      "shap_summary", "dependence"}
    auc = report[report.section == "auc"]["value"].iloc[0]
    assert 0.0 <= auc <= 1.0
    test_rows = jobs.encoded_split_dataset(spark, sf0001).where("split = 'test'").count()
    assert report[report.section == "calibration"]["n"].sum() == test_rows


def test_explained_rows_are_not_shuffled(spark, sf001):
    plan = jobs.explain_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("MapInPandas")]
    assert "Window" not in above and "SortMergeJoin" not in above


def test_explain_rows_filters_before_explaining(spark, sf001):
    plan = jobs.explain_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    explained = plan[plan.index("MapInPandas"):]
    assert plan.count("MapInPandas") == 1
    assert "= test" in explained[:explained.index("Relation")]
