"""Deliveries, carts and point-in-time counts on small clickstreams made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.plans import deliveries as dl
from cartlens.plans.training_table import purchase_dataset
from cartlens.sources.csv_lines import CSV_HEADER
from cartlens.sources.tables import SHOP_EVENTS_SCHEMA


def event(day, minute, kind, session, product=1, user=1, price=1.0):
    return (f"2023-03-{day:02d} 10:{minute:02d}:00 UTC", kind, product, 1, "toys.cars", "b", price, user, session)


def table(spark, rows):
    return spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA)


def random_events(n, seed):
    rng = random.Random(seed)
    return [event(rng.randint(1, 9), rng.randint(0, 59), rng.choice(["view", "cart", "purchase", None]), rng.choice(["a", "b", "c", "d", "e", None]),
                  rng.choice([1, 2, 3, None]), rng.choice([1, 2, None]), rng.choice([1.0, 2.0])) for _ in range(n)]


@pytest.mark.parametrize("last, still", [(event(3, 0, "purchase", "t"), False), (event(3, 0, "remove_from_cart", "t"), False),
                                         (event(2, 5, "purchase", "s"), False), (event(2, 4, "purchase", "s"), True), (event(3, 0, "view", "s"), True)])
def test_a_later_purchase_or_removal_closes_the_cart(spark, last, still):
    carts = [event(2, 5, "cart", "s", price=2.0), event(2, 5, "cart", "s", price=1.0), event(2, 5, "cart", "z", price=0.5)]
    got = dl.open_carts(table(spark, [*carts, last])).collect()
    assert [(r.user_session, r.price) for r in got] == ([("s", 1.0)] if still else [])


def test_refreshed_table_equals_a_full_rebuild(spark):
    for seed in range(3):
        known, new = random_events(60, seed), random_events(12, seed + 50)
        current = purchase_dataset(table(spark, known)).cache()
        got = dl.refreshed_training_table(current, table(spark, known), table(spark, new))
        full = purchase_dataset(table(spark, known + new))
        assert sorted(map(str, got.collect())) == sorted(map(str, full.select(*got.columns).collect()))


def _deliver(spark, folder, files):
    lines = [(name, i + 1, line) for name, rows in files.items() for i, line in enumerate([CSV_HEADER, *rows])]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/event_csv_lines.parquet")


def test_files_are_taken_once_in_any_order(spark, tmp_path):
    def line(row):
        return ",".join("" if v is None else str(v) for v in row)

    files = {f"{n}.csv": [line(r) for r in random_events(8, n)] + ["broken,line"] for n in range(3)}
    known, results = random_events(40, 9), []
    for order in (None, ["2.csv", "0.csv", "1.csv"], ["0.csv", "1.csv", "0.csv", "2.csv"]):
        folder = tmp_path / str(len(results))
        table(spark, known).write.parquet(f"{folder}/shop_events.parquet")
        _deliver(spark, folder, files)
        for name in order or [None]:
            jobs.refresh_training_table(spark, str(folder), name and [name])
        results.append(sorted(map(str, jobs.refresh_training_table(spark, str(folder)).collect())))
    everything = known + [r for n in range(3) for r in random_events(8, n)]
    full = purchase_dataset(table(spark, everything)).select(*jobs.training_table(spark, str(tmp_path / "0")).columns)
    assert results[0] == results[1] == results[2] == sorted(map(str, full.collect()))


def test_delivered_carts_are_scored_with_the_stored_encoding(spark, sf0001):
    scored = jobs.score_deliveries(spark, sf0001)
    carts = jobs.csv_event_ingest(spark, sf0001).where("event_type in ('cart', 'purchase') and product_id is not null and user_session is not null")
    missing = carts.select("user_session", "product_id").distinct().join(scored, ["user_session", "product_id"], "left_anti")
    assert missing.count() == 0 and scored.groupBy("user_session", "product_id").count().where("count > 1").count() == 0
    rows = spark.createDataFrame([("s", 1, 1, "seen", "unseen", None, 0)], "user_session string, product_id long, user_id long, brand string, category string, sub_category string, purchased int")
    vocabulary = spark.createDataFrame([("brand", "seen", 4), ("sub_category", "unknown", 2)], "column_name string, value string, code int")
    nodes = {0: dl.tr.Node(0, "category", 0.5, True, 1, 2, 2.0, None), 1: dl.tr.Node(1, None, None, None, None, None, 1.0, -3.0), 2: dl.tr.Node(2, None, None, None, None, None, 1.0, 3.0)}
    got = dl.score_training_rows(rows, vocabulary, {"m": dl.tr.Ensemble("m", 0.0, ["category"], {0: nodes})}).first()
    assert (got.log_odds, got.predicted) == (-3.0, 0)
    assert scored.where(F.col("score").isNull()).count() == 0


def test_drift_is_zero_for_equal_rows_and_one_for_disjoint_ones(spark):
    old = purchase_dataset(table(spark, [event(1, m, "cart", f"s{m}", product=m % 2, price=float(m)) for m in range(4)]))
    same = {r.feature: r for r in dl.delivery_drift(old, old).collect()}
    assert len(same) == 14 and all(r.distance in (0.0, None) and r.unseen in (0.0, None) for r in same.values())
    new = old.withColumns({"brand": F.lit("other"), "price": F.col("price") + 2, "category": F.lit(None).cast("string")})
    moved = {r.feature: r for r in dl.delivery_drift(old, new).collect()}
    assert (moved["brand"].distance, moved["brand"].unseen) == (1.0, 1.0)
    assert (moved["price"].distance, moved["price"].unseen, moved["price"].n_new) == (0.5, 0.5, 4)
    assert (moved["category"].null_old, moved["category"].null_new, moved["category"].distance, moved["category"].unseen) == (0.0, 1.0, None, None)
    empty = {r.feature: r for r in dl.delivery_drift(old, old.limit(0)).collect()}
    assert empty["brand"].n_new == 0 and empty["brand"].null_new is None and empty["brand"].distance is None
