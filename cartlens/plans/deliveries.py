"""Newly delivered events: bring the training table up to date, and score what was carted.

A delivery may add to sessions and shoppers that are already known, or be earlier
than what is known.  So the sessions it touches are rebuilt whole, with the
history of their shoppers, and so are all sessions whose history counts it moves;
every other row stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import events as ev
from cartlens.functions.scores import exceeds
from cartlens.operators import encoding as enc
from cartlens.operators import trees as tr
from cartlens.operators.clickstream import cart_purchase_events
from cartlens.operators.matching import matching
from cartlens.operators.ordering import running_totals
from cartlens.plans.training_table import TRAINING_COLUMNS, purchase_dataset
from cartlens.session import ensure_checkpoint_dir
from cartlens.sources.tables import EVENT_COLUMNS


def clickstream_rows(delivered: DataFrame) -> DataFrame:
    """Typed delivered events as rows of the clickstream, whose times are text in UTC."""
    clock = F.format_string("%02d:%02d:%02d", ev.utc_hour("event_time"), ev.utc_minute("event_time"), F.pmod(ev.epoch_seconds("event_time"), F.lit(60)))
    text = F.concat_ws(" ", ev.utc_date("event_time").cast("string"), clock, F.lit("UTC"))
    return delivered.withColumn("event_time", text).select(*EVENT_COLUMNS)


def touched_sessions(events: DataFrame, new: DataFrame) -> DataFrame:
    """Sessions whose training rows ``new`` can change: its own, and all in which its shoppers carted or bought."""
    def carts(rows: DataFrame) -> DataFrame:
        return cart_purchase_events(rows).where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())

    shoppers = carts(new).select("user_id").distinct()
    moved = matching(carts(events), shoppers, "user_id").select("user_session")
    return new.select("user_session").where(F.col("user_session").isNotNull()).union(moved).distinct()


def refreshed_training_table(current: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
    """The training table of the events ``known`` and ``new`` together, from ``current``, the one of ``known`` alone."""
    events = known.unionByName(new)
    ensure_checkpoint_dir(events.sparkSession)
    sessions = touched_sessions(events, new).checkpoint()
    columns = [c for c, _ in TRAINING_COLUMNS]
    return current.select(*columns).join(sessions, "user_session", "left_anti") \
        .unionByName(purchase_dataset(events, sessions=sessions).select(*columns))


def delivered_training_rows(events: DataFrame, delivered: DataFrame) -> DataFrame:
    """The training rows of the sessions with a delivered row, their shoppers' history from both sources."""
    sessions = delivered.select("user_session").where(F.col("user_session").isNotNull()).distinct()
    return purchase_dataset(events.unionByName(delivered), sessions=sessions)


def score_training_rows(rows: DataFrame, vocabulary: DataFrame, models: dict) -> DataFrame:
    """Log-odds, score and class of training rows, encoded by a stored vocabulary; values it lacks become null."""
    encoded = enc.apply_vocabulary(enc.fill_unknown(rows), vocabulary)
    return tr.score_rows(encoded, models, keys=("user_session", "product_id", "user_id")).select(
        "user_session", "product_id", "user_id", F.col("label").alias("purchased"), "log_odds", "score",
        exceeds("score", 0.5).alias("predicted"))


#: Training columns whose values are names rather than amounts.
NAMES = ("product_id", "brand", "category", "sub_category")


def delivery_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far each feature and the label of ``new`` training rows have moved from ``old`` ones, one row per column.

    ``distance`` is half the summed difference of the values' shares for names, and
    the largest difference of the shares up to any value for amounts: 0 for equal
    distributions, 1 for disjoint ones.  ``unseen`` is the share of new values that
    no old row has.  Both leave nulls out; shares of nothing are null.
    """
    columns = [c for c, _ in TRAINING_COLUMNS if c not in ("user_session", "user_id")]

    def long(rows: DataFrame, is_new: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), (F.col(c).cast("string") if c in NAMES else F.lit(None).cast("string")).alias("name"),
                          (F.lit(None) if c in NAMES else F.col(c)).cast("double").alias("amount")) for c in columns]
        return rows.select(F.explode(F.array(*cells)).alias("c")).select("c.*", F.lit(is_new).alias("is_new"))

    value = F.col("name").isNotNull() | F.col("amount").isNotNull()
    counts = long(old, 0).union(long(new, 1)).groupBy("feature", "name", "amount").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new")).checkpoint()
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), F.sum(F.when(value, F.col("old")).otherwise(0)).alias("_old"),
        F.sum(F.when(value, F.col("new")).otherwise(0)).alias("_new"), F.sum(F.when(value & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("_unseen"))
    # Amounts are summed up in order; names just need an order for the same pass.
    run = running_totals(counts.where(value), ["feature"], ["amount", "name"], {"_up_old": F.col("old"), "_up_new": F.col("new")})

    def share(n, of):
        return F.try_divide(F.col(n).cast("double"), F.col(of).cast("double"))

    moved = run.join(totals, "feature").groupBy("feature").agg(
        F.sum(F.abs(share("old", "_old") - share("new", "_new"))).alias("_names"), F.max(F.abs(share("_up_old", "_old") - share("_up_new", "_new"))).alias("_amounts"))
    return totals.join(moved, "feature", "left").select(
        "feature", "n_old", "n_new", (1 - share("_old", "n_old")).alias("null_old"), (1 - share("_new", "n_new")).alias("null_new"),
        share("_unseen", "_new").alias("unseen"), F.when(F.col("feature").isin(*NAMES), F.col("_names") / 2).otherwise(F.col("_amounts")).alias("distance"))


#: At equal times a purchase counts as last, then a removal, then a cart.
LAST = {"purchase": 2, "remove_from_cart": 1, "cart": 0}


def open_carts(events: DataFrame) -> DataFrame:
    """Products still in each shopper's cart: those whose last cart, removal or purchase in any session is a cart.

    Of equal last carts the one of the smallest session, then price, is given.  One
    aggregation, so a busy shopper's rows collapse before they are shuffled.
    """
    rank = F.lit(None).cast("int")
    for kind, place in LAST.items():
        rank = F.when(F.col("event_type") == kind, place).otherwise(rank)
    rows = events.where(F.col("event_type").isin(*LAST) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("user_session").isNotNull())
    newest = F.struct((-ev.epoch_seconds(ev.parse_event_time("event_time"))).alias("ago"), (-rank).alias("rank"), "user_session", "price")
    last = rows.groupBy("user_id", "product_id").agg(F.min(newest).alias("_last")).where(F.col("_last.rank") == 0)
    return last.select("user_id", "product_id", "_last.user_session", F.timestamp_seconds(-F.col("_last.ago")).alias("cart_time"), "_last.price")
