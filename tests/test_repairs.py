"""Cases that once went wrong: long and odd CSV fields, empty histograms, rates above one, skewed scores."""

import uuid

import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.functions import events as ev
from cartlens.operators import funnel as fn
from cartlens.operators import metrics as mt
from cartlens.operators import sessions as ss
from cartlens.sources.csv_lines import parse_lines
from cartlens.sources.tables import SHOP_EVENTS_SCHEMA


def _parsed(spark, *brands):
    # Made-up lines: only the brand field differs.
    lines = [("a.csv", 2 + i, f"2023-04-01 10:00:00 UTC,view,1,2,x.y,{b},1.5,3,s") for i, b in enumerate(brands)]
    return [(r.kind, r.brand) for r in
            parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).orderBy("line_no").collect()]


def test_csv_fields_come_back_unchanged(spark):
    long = "x, " * 40_000
    assert _parsed(spark, f'"{long}"', "a\u001fb", '"say ""hi"", ok"', "", 'a"b,c"d', f'"{long}', "a,b") == [
        ("valid", long), ("valid", "a\u001fb"), ("valid", 'say "hi", ok'), ("valid", None), ("valid", 'a"b,c"d'),
        ("invalid", None), ("invalid", None)]


def _events(spark, *rows):
    return spark.createDataFrame([(f"2023-03-0{day} 10:{minute:02d}:00 UTC", kind, 1, 1, "toys.cars", "b", 1.0, 1, session)
                                  for day, minute, kind, session in rows], SHOP_EVENTS_SCHEMA)


def test_histogram_of_no_session_has_no_rows(spark):
    assert ss.session_duration_histogram(_events(spark, (1, 0, "view", "s"))).count() == 0


def test_rates_count_only_sessions_that_did_both(spark):
    # Of the three buyers only one carted that day; of the two that carted one viewed.
    events = _events(spark, (1, 0, "cart", "a"), (1, 1, "purchase", "a"), (1, 2, "purchase", "b"), (1, 3, "purchase", "c"),
                     (1, 4, "view", "d"), (1, 5, "cart", "d"), (1, 6, "view", "e"))
    day = fn.conversion_funnel(events).first()
    assert (day.n_viewing_sessions, day.n_carting_sessions, day.n_buying_sessions) == (2, 2, 3)
    assert (day.cart_rate, day.purchase_rate) == (0.5, 0.5)
    assert fn.sessions_by_hour_of_week(events).first().purchase_rate == 0.5


def test_binned_auc_holds_for_scores_in_one_corner(spark):
    rows = [("m", i, "test", int(i % 7 == 0), (i * 37 % 2000) / 1e6 + (i % 7 == 0) * 3e-4) for i in range(2000)] + [("m", 9999, "test", 0, 1.0)]
    scores = spark.createDataFrame(rows, "model_id string, row_id long, split string, label int, score double")
    assert mt.roc_auc_binned(scores).first().auc == pytest.approx(mt.roc_auc(scores).first().auc, rel=0.01)


@pytest.mark.parametrize("shift", [-0.6, -0.4, -0.2, 0.3, 1.2])
def test_binned_auc_holds_for_areas_near_zero_and_one(spark, shift):
    # Positives lie lower or higher than the negatives by a shift, and overlap less and less.
    rows = [("m", i, "test", int(i % 3 == 0), round((i * 7919 % 6007) / 6007 + (shift if i % 3 == 0 else 0) + (0.7 if i == 3 else 0), 5)) for i in range(6000)]
    scores = spark.createDataFrame(rows, "model_id string, row_id long, split string, label int, score double")
    exact = mt.roc_auc(scores).first()
    got = mt.roc_auc_binned(scores).first()
    assert (got.n_pos, got.n_neg) == (exact.n_pos, exact.n_neg) and got.auc == pytest.approx(exact.auc, rel=0.01, abs=0)


def test_stream_folder_stays_when_a_file_arrives(spark, tmp_path):
    table = str(tmp_path / "shop_events.parquet")
    _events(spark, (1, 0, "view", "a"), (1, 5, "cart", "a")).write.parquet(table)
    first = {r.user_session: r.n_events for r in jobs.streaming_session_summary(spark, str(tmp_path)).collect()}
    work = jobs.stream_work_dir(spark, str(tmp_path), "session_summary", "shop_events", jobs.sj)
    _events(spark, (1, 9, "purchase", "a"), (2, 0, "view", "b")).write.mode("append").parquet(table)
    assert jobs.stream_work_dir(spark, str(tmp_path), "session_summary", "shop_events", jobs.sj) == work
    second = {r.user_session: r.n_events for r in jobs.streaming_session_summary(spark, str(tmp_path)).collect()}
    assert (first, second) == ({"a": 2}, {"a": 3, "b": 1})


def test_a_stream_takes_small_files_together(spark, tmp_path):
    for k in range(5):
        _events(spark, (1, k, "view", "a"), (2, k, None, f"b{k}")).coalesce(1).write.mode("append").parquet(str(tmp_path / "shop_events.parquet"))
    counts = jobs.sj.streaming_hourly_type_counts(spark, str(tmp_path), str(tmp_path / "hours"))
    assert sorted((r.event_type or "", r.n_events) for r in counts.collect()) == [("", 5), ("view", 5)]
    assert len(list((tmp_path / "hours/updates").glob("epoch=*"))) == 1
    sessions = jobs.sj.streaming_session_summary(spark, str(tmp_path), str(tmp_path / "sessions"))
    assert {r.user_session: r.n_events for r in sessions.collect()} == {"a": 5} | {f"b{k}": 1 for k in range(5)}
    assert len(list((tmp_path / "sessions/updates").glob("epoch=*"))) == 1


def test_a_batch_of_a_stream_stores_its_own_totals_only(spark, tmp_path):
    table = str(tmp_path / "shop_events.parquet")
    for rows in ([(1, 5, "cart", "a"), (2, 0, "view", "b")], [(1, 0, "view", "a"), (1, 9, "purchase", "a")]):
        _events(spark, *rows).write.mode("append").parquet(table)
        found = {r.user_session: (r.n_events, r.n_carts, r.span_seconds)
                 for r in jobs.sj.streaming_session_summary(spark, str(tmp_path), str(tmp_path / "work")).collect()}
    stored = spark.read.parquet(str(tmp_path / "work/updates/epoch=000000000001/*"))
    assert [(r.user_session, r.n_events, r.n_carts) for r in stored.collect()] == [("a", 2, 0)]
    assert found["a"][:2] == (3, 1) and found["a"][2] > 0 and found["b"] == (1, 0, 0)


def test_event_times_are_read_as_utc_and_nothing_else_passes(spark):
    # Made-up times, some of them impossible.
    texts = ["2020-02-29 23:59:59 UTC", "2020-02-30 00:00:00 UTC", "2020-01-05 24:00:00 UTC", "2020-01-05 00:00:00 UTC\n", "2020-01-05 00:00:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(ev.try_parse_event_time("t")).alias("s"))
    assert [r.s for r in rows.collect()] == [1583020799, None, None, None, None, None]
