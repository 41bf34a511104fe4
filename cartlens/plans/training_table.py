"""The purchase training table: one row per session and carted or bought product.

Plan shape:

1. Session totals (views, first and last time) and product totals within each
   session (views, label) are two aggregations of the events, collapsed map-side
   before they are shuffled; this absorbs crawler sessions and hot products.  Cart
   and purchase rows alone are grouped by (session, product) for the source row,
   the only aggregate that carries text.
2. First cart times per (user, session) and (user, session, product) come from
   the cart rows and are ranked with a skew-safe running count.
3. The pieces are joined on their keys; every right side is unique on its key,
   so no join fans out.

Features are retrospective: view counts and duration include events after the
purchase, and a purchase without a cart still makes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import events as ev
from cartlens.operators.clickstream import CART_TYPES, prev_product_count, prev_session_count
from cartlens.operators.matching import matching
from cartlens.session import ensure_checkpoint_dir

TRAINING_COLUMNS = [
    ("user_session", "string"), ("product_id", "bigint"), ("user_id", "bigint"), ("price", "double"),
    ("brand", "string"), ("category", "string"), ("sub_category", "string"), ("purchased", "int"),
    ("num_views_session", "bigint"), ("num_views_product", "bigint"), ("hour", "int"), ("minute", "int"),
    ("weekday", "int"), ("duration", "bigint"), ("num_prev_sessions", "bigint"),
    ("num_prev_product_views", "bigint"),
]
TRAINING_KEY = ["user_session", "product_id"]


def _events(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_session").isNotNull())
            .select("user_session", "product_id", "user_id", "event_type", "price", "brand", "category_code",
                    ev.parse_event_time("event_time").alias("ts")))


def _is_cart(cart_types=CART_TYPES):
    return F.col("event_type").isin(*cart_types) & F.col("product_id").isNotNull()


def session_totals(events: DataFrame, wrap_days: bool = True) -> DataFrame:
    """Views and duration of every session, over rows of every type."""
    view = ev.type_flag("event_type", "view")
    span = ev.span_seconds("first_time", "last_time")
    return (_events(events).groupBy("user_session")
            .agg(F.sum(view).cast("bigint").alias("num_views_session"), F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
            .select("user_session", "num_views_session",
                    (F.pmod(span, F.lit(86400)) if wrap_days else span).cast("bigint").alias("duration")))


def carted_products(events: DataFrame, cart_types=CART_TYPES) -> DataFrame:
    """Views and purchase label of every product that was carted or bought in a session."""
    is_cart = F.col("event_type").isin(*cart_types)
    return (_events(events).where(F.col("product_id").isNotNull()).groupBy("user_session", "product_id")
            .agg(F.max(is_cart).alias("_carted"),
                 F.max(F.when(is_cart, ev.type_flag("event_type", "purchase")).otherwise(0)).cast("int").alias("purchased"),
                 F.sum(ev.type_flag("event_type", "view")).cast("bigint").alias("num_views_product"))
            .where("_carted").drop("_carted"))


def first_carts(events: DataFrame, cart_types=CART_TYPES) -> DataFrame:
    """The source row of each (session, product): its earliest cart or purchase;
    ties go to cart, then the smaller user (nulls last), then the smaller price,
    then brand and category code (nulls last).  Runs over cart rows only."""
    e = _events(events).where(_is_cart(cart_types))
    source = F.struct(F.col("ts"),
                      F.when(F.col("event_type") == "cart", 0).otherwise(1).alias("type_rank"),
                      F.col("user_id").isNull().alias("user_null"), F.col("user_id"),
                      F.col("price"),
                      F.col("brand").isNull().alias("brand_null"), F.col("brand"),
                      F.col("category_code").isNull().alias("code_null"), F.col("category_code"))
    return e.groupBy("user_session", "product_id").agg(F.min(source).alias("src"))


def first_cart_days(events: DataFrame, cart_types=CART_TYPES) -> DataFrame:
    """The UTC day of each (session, product)'s earliest cart or purchase row: the
    day its training row describes.  One row per key, from the cart rows only."""
    e = _events(events).where(_is_cart(cart_types))
    return (e.groupBy("user_session", "product_id").agg(F.min("ts").alias("_first"))
            .select("user_session", "product_id", ev.utc_date("_first").alias("day")))


def purchase_dataset(events: DataFrame, wrap_days: bool = True, cart_types=CART_TYPES,
                     sessions: DataFrame | None = None) -> DataFrame:
    """Build the training table from raw events (see the module docstring).

    With ``sessions`` (distinct values of ``user_session``) only the rows of those
    sessions are built; the history of their shoppers still comes from all events.
    The events of those sessions are stored once, as four aggregations read them.
    """
    built = events
    if sessions is not None:
        ensure_checkpoint_dir(events.sparkSession)
        built = matching(events, sessions, "user_session").checkpoint()
    pairs = carted_products(built, cart_types).join(first_carts(built, cart_types), ["user_session", "product_id"])

    # First cart times come from the (filtered) cart rows alone.
    carts = _events(events).where(_is_cart(cart_types) & F.col("user_id").isNotNull())
    if sessions is not None:
        shoppers = _events(built).where(_is_cart(cart_types)).select("user_id").distinct()
        carts = matching(carts, shoppers, "user_id")
    carts = carts.groupBy("user_id", "user_session", "product_id").agg(F.min("ts").alias("first_time"))
    prev_sessions = prev_session_count(
        carts.groupBy("user_id", "user_session").agg(F.min("first_time").alias("first_time"))
    ).select("user_id", "user_session", "num_prev_sessions")
    prev_products = prev_product_count(carts).select(
        "user_id", "user_session", "product_id", "num_prev_product_views")

    rows = pairs.select("user_session", "product_id", "purchased", "num_views_product",
                        F.col("src.user_id").alias("user_id"), F.col("src.price").alias("price"),
                        F.col("src.brand").alias("brand"), F.col("src.category_code").alias("category_code"),
                        F.col("src.ts").alias("ts"))
    joined = (rows.join(session_totals(built, wrap_days), "user_session", "left")
              .join(prev_sessions, ["user_id", "user_session"], "left")
              .join(prev_products, ["user_id", "user_session", "product_id"], "left"))
    return joined.select(
        "user_session", "product_id", "user_id", "price", "brand",
        ev.category_level("category_code", 0).alias("category"),
        ev.category_level("category_code", 1).alias("sub_category"),
        "purchased", "num_views_session", "num_views_product",
        ev.utc_hour("ts").alias("hour"), ev.utc_minute("ts").alias("minute"),
        ev.utc_weekday("ts").alias("weekday"), "duration", "num_prev_sessions", "num_prev_product_views")
