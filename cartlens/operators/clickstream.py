"""Event-level operators over the clickstream.

Every function takes the raw event DataFrame (nine columns, ``event_time`` as
text) and returns a DataFrame.  Per-session and per-product quantities are
computed as grouped aggregations, which Spark pre-aggregates map-side, rather
than as windows: a crawler session with millions of rows then never has to fit
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import events as ev
from cartlens.operators.ordering import row_number_within
from cartlens.sources.tables import EVENT_COLUMNS

CART_TYPES = ("cart", "purchase")


def events_with_session(events: DataFrame) -> DataFrame:
    """Rows that belong to a session (non-null ``user_session``); repeats kept."""
    return events.where(F.col("user_session").isNotNull())


def event_type_flags(events: DataFrame) -> DataFrame:
    """Session rows with 0/1 ``is_purchase`` and ``is_view`` flags (exact type match)."""
    return events_with_session(events).select(
        *EVENT_COLUMNS,
        ev.type_flag("event_type", "purchase").alias("is_purchase"),
        ev.type_flag("event_type", "view").alias("is_view"))


def cart_purchase_events(events: DataFrame, types=CART_TYPES) -> DataFrame:
    """Session rows whose type is exactly one of ``types``."""
    return events_with_session(events).where(F.col("event_type").isin(*types))


def purchase_label(events: DataFrame) -> DataFrame:
    """1 per (session, product) when the product was bought at any time in the session."""
    return (events_with_session(events).where(F.col("product_id").isNotNull())
            .groupBy("user_session", "product_id")
            .agg(F.max(ev.type_flag("event_type", "purchase")).cast("int").alias("purchased")))


def session_view_count(events: DataFrame) -> DataFrame:
    """View events per session, repeats and null products included."""
    return (events_with_session(events).groupBy("user_session")
            .agg(F.sum(ev.type_flag("event_type", "view")).cast("bigint").alias("num_views_session")))


def product_view_count(events: DataFrame) -> DataFrame:
    """View events of each product within each session; 0 when only carted or bought."""
    return (events_with_session(events).where(F.col("product_id").isNotNull())
            .groupBy("user_session", "product_id")
            .agg(F.sum(ev.type_flag("event_type", "view")).cast("bigint").alias("num_views_product")))


def category_levels(events: DataFrame) -> DataFrame:
    """Distinct category codes with their first two dotted levels."""
    return (events.select("category_code").distinct()
            .select("category_code",
                    ev.category_level("category_code", 0).alias("category"),
                    ev.category_level("category_code", 1).alias("sub_category")))


def parsed_event_times(events: DataFrame) -> DataFrame:
    """Distinct event time texts with the UTC instant they name."""
    return (events.select(F.col("event_time").alias("event_time_text")).distinct()
            .select("event_time_text", ev.parse_event_time("event_time_text").alias("event_time")))


def calendar_features(events: DataFrame) -> DataFrame:
    """Distinct parsed event times with UTC day of month, hour, minute and weekday."""
    times = events.select(ev.parse_event_time("event_time").alias("event_time")).distinct()
    return times.select("event_time",
                        ev.utc_day("event_time").alias("day"),
                        ev.utc_hour("event_time").alias("hour"),
                        ev.utc_minute("event_time").alias("minute"),
                        ev.utc_weekday("event_time").alias("weekday"))


def _nulls_last(col: str):
    return [F.col(col).isNull(), F.col(col)]


def dedup_first_event(events: DataFrame) -> DataFrame:
    """The earliest row per (event_type, product_id, user_id, user_session).

    Ties on time go to the smaller price, then brand, category_code and
    category_id ascending with nulls last.  Computed as a ``min`` over a struct
    whose leading fields are the ordering keys, so it pre-aggregates map-side.
    """
    keys = ["event_type", "product_id", "user_id", "user_session"]
    order = F.struct(
        ev.parse_event_time("event_time").alias("ts"), F.col("price"),
        *[c.alias(f"k{i}") for i, c in enumerate(
            _nulls_last("brand") + _nulls_last("category_code") + _nulls_last("category_id"))],
        F.col("event_time"), F.col("brand"), F.col("category_code"), F.col("category_id"))
    best = events_with_session(events).groupBy(*keys).agg(F.min(order).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) if c not in keys else F.col(c)
                         for c in EVENT_COLUMNS])


def dedup_session_product(events: DataFrame) -> DataFrame:
    """One cart or purchase row per (session, product): the earliest.

    Input rows are those of :func:`dedup_first_event`; equal times go to cart
    before purchase, then the smaller user_id (nulls last), then the smaller price.
    """
    first = dedup_first_event(events).where(
        F.col("event_type").isin(*CART_TYPES) & F.col("product_id").isNotNull())
    order = F.struct(
        ev.parse_event_time("event_time").alias("ts"),
        F.when(F.col("event_type") == "cart", 0).otherwise(1).alias("type_rank"),
        F.col("user_id").isNull().alias("user_null"), F.col("user_id").alias("uid"),
        F.col("price").alias("p"), *[F.col(c) for c in EVENT_COLUMNS])
    best = first.groupBy("user_session", "product_id").agg(F.min(order).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in EVENT_COLUMNS])


def _carts_with_user(events: DataFrame) -> DataFrame:
    return (cart_purchase_events(events)
            .where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
            .withColumn("ts", ev.parse_event_time("event_time")))


def user_session_first_event(events: DataFrame) -> DataFrame:
    """Earliest cart or purchase time of each (user, session)."""
    return (_carts_with_user(events).groupBy("user_id", "user_session")
            .agg(F.min("ts").alias("first_time")))


def user_product_first_event(events: DataFrame) -> DataFrame:
    """Earliest cart or purchase time of each (user, session, product)."""
    return (_carts_with_user(events).groupBy("user_id", "user_session", "product_id")
            .agg(F.min("ts").alias("first_time")))


def prev_session_count(first_events: DataFrame) -> DataFrame:
    """Number of the user's sessions whose first cart came earlier (ties by session id).

    ``first_events`` has one row per (user_id, user_session) with ``first_time``.
    """
    ranked = row_number_within(first_events, ["user_id"], ["first_time", "user_session"], "_rn")
    return ranked.select("user_id", "user_session", "first_time",
                         (F.col("_rn") - 1).cast("bigint").alias("num_prev_sessions"))


def prev_product_count(first_events: DataFrame) -> DataFrame:
    """Number of the user's earlier sessions with a cart of the same product.

    ``first_events`` has one row per (user_id, user_session, product_id).
    """
    ranked = row_number_within(first_events, ["user_id", "product_id"], ["first_time", "user_session"], "_rn")
    return ranked.select("user_id", "user_session", "product_id", "first_time",
                         (F.col("_rn") - 1).cast("bigint").alias("num_prev_product_views"))
