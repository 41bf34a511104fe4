"""Shop-level reports over the clickstream: the conversion funnel and brand spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import events as ev
from cartlens.functions.scores import safe_ratio
from cartlens.operators.clickstream import events_with_session


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Sessions that viewed, carted and bought a product per UTC day and top-level
    category (a missing category is 'unknown').  The cart rate is the share of
    viewing sessions that carted, the purchase rate that of carting sessions that bought.

    Sessions are first reduced to one row per (day, category, session) with three
    flags, so a very active session adds one row to the second aggregation.
    """
    e = events_with_session(events).where(F.col("product_id").isNotNull())
    e = e.select(ev.utc_date(ev.parse_event_time("event_time")).alias("day"),
                 F.coalesce(ev.category_level("category_code", 0), F.lit("unknown")).alias("category"),
                 "user_session", "event_type")
    per_session = e.groupBy("day", "category", "user_session").agg(
        F.max(ev.type_flag("event_type", "view")).alias("viewed"),
        F.max(ev.type_flag("event_type", "cart")).alias("carted"),
        F.max(ev.type_flag("event_type", "purchase")).alias("bought"))
    out = per_session.groupBy("day", "category").agg(
        F.sum("viewed").cast("bigint").alias("n_viewing_sessions"),
        F.sum("carted").cast("bigint").alias("n_carting_sessions"),
        F.sum("bought").cast("bigint").alias("n_buying_sessions"),
        F.sum(F.col("viewed") * F.col("carted")).alias("_viewed_carted"),
        F.sum(F.col("carted") * F.col("bought")).alias("_carted_bought"))
    return out.select("day", "category", "n_viewing_sessions", "n_carting_sessions", "n_buying_sessions",
                      safe_ratio("_viewed_carted", "n_viewing_sessions").alias("cart_rate"),
                      safe_ratio("_carted_bought", "n_carting_sessions").alias("purchase_rate"))


def brand_variants(events: DataFrame) -> DataFrame:
    """Brand spellings that differ only by case or surrounding spaces.

    One row per raw spelling whose key (lower case, trimmed) has more than one
    spelling, with the rows and products carrying it.
    """
    spellings = (events.where(F.col("brand").isNotNull())
                 .groupBy("brand").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.countDistinct("product_id").alias("n_products")))
    keyed = spellings.withColumn("brand_key", F.lower(F.trim(F.col("brand"))))
    shared = keyed.groupBy("brand_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(shared, "brand_key", "left_semi").select("brand_key", "brand", "n_rows", "n_products")


def sessions_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Active, carting and buying sessions per UTC weekday (Monday 0) and hour,
    with the share of carting sessions that bought, to size campaigns by time of
    week.  A session counts once in every slot where it has an event of the kind.

    As in the funnel, rows are first reduced to one per (slot, session), so a hot
    session adds at most 168 rows to the final 168-group aggregation.
    """
    ts = ev.parse_event_time("event_time")
    e = (events_with_session(events).where(F.col("event_time").isNotNull())
         .select(ev.utc_weekday(ts).alias("weekday"), ev.utc_hour(ts).alias("hour"), "user_session", "event_type"))
    per_session = e.groupBy("weekday", "hour", "user_session").agg(
        F.count(F.lit(1)).alias("_events"),
        F.max(ev.type_flag("event_type", "cart")).alias("carted"),
        F.max(ev.type_flag("event_type", "purchase")).alias("bought"))
    out = per_session.groupBy("weekday", "hour").agg(
        F.sum("_events").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).alias("n_active_sessions"),
        F.sum("carted").cast("bigint").alias("n_carting_sessions"),
        F.sum("bought").cast("bigint").alias("n_buying_sessions"),
        F.sum(F.col("carted") * F.col("bought")).alias("_carted_bought"))
    return out.select("weekday", "hour", "n_events", "n_active_sessions", "n_carting_sessions",
                      "n_buying_sessions",
                      safe_ratio("_carted_bought", "n_carting_sessions").alias("purchase_rate"))
