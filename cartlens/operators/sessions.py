"""Session statistics: bounds, counts, spans, duration bands and histograms.

A session is a non-null ``user_session`` value, never a time-gap rule.  All
per-session numbers are grouped aggregations (partial aggregation absorbs very
large sessions); event rows of chosen sessions are found with a left-semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import events as ev
from cartlens.operators.clickstream import dedup_first_event, events_with_session, CART_TYPES
from cartlens.operators.ordering import row_number_within
from cartlens.sources.tables import EVENT_COLUMNS

HOUR = 3600
DAY = 86400


def session_bounds(events: DataFrame) -> DataFrame:
    """First and last parsed event time of every session, over rows of every type."""
    return (events_with_session(events).withColumn("ts", ev.parse_event_time("event_time"))
            .groupBy("user_session")
            .agg(F.min("ts").alias("first_time"), F.max("ts").alias("last_time")))


def session_event_counts(events: DataFrame) -> DataFrame:
    """Rows per session, repeats counted."""
    return events_with_session(events).groupBy("user_session").agg(F.count(F.lit(1)).alias("n_events"))


def session_duration(events: DataFrame) -> DataFrame:
    """Span of every session in seconds and minutes, and the span modulo one day."""
    b = session_bounds(events)
    span = ev.span_seconds("first_time", "last_time")
    return b.select("user_session", span.alias("span_seconds"),
                    (span / F.lit(60.0)).alias("span_minutes"),
                    F.pmod(span, F.lit(DAY)).cast("bigint").alias("wrapped_seconds"))


def multi_event_sessions(events: DataFrame) -> DataFrame:
    """Sessions with more than one row, with bounds and the full (unwrapped) span."""
    agg = (events_with_session(events).withColumn("ts", ev.parse_event_time("event_time"))
           .groupBy("user_session")
           .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_time"),
                F.max("ts").alias("last_time")))
    return (agg.where(F.col("n_events") > 1)
            .select("user_session", "n_events", "first_time", "last_time",
                    ev.span_seconds("first_time", "last_time").alias("span_seconds")))


def session_duration_bands(events: DataFrame, limit_seconds: int = HOUR) -> DataFrame:
    """Flags a multi-event session as lasting at most, under or over the limit."""
    s = multi_event_sessions(events)
    span = F.col("span_seconds")
    return s.select("user_session", "span_seconds",
                    (span <= limit_seconds).alias("within_hour"),
                    (span < limit_seconds).alias("under_hour"),
                    (span > limit_seconds).alias("over_hour"))


def mean_session_duration(events: DataFrame) -> DataFrame:
    """Number of multi-event sessions and the mean of their full spans."""
    return multi_event_sessions(events).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg(F.col("span_seconds").cast("double")).alias("mean_span_seconds"))


def session_duration_histogram(events: DataFrame, bins: int = 12, limit_seconds: int = HOUR) -> DataFrame:
    """Equal-width histogram of the minutes of multi-event sessions within the limit.

    Bin i covers [lo + i*w, lo + (i+1)*w), the last bin also holds hi; lo and hi
    are the observed extremes (widened by 0.5 when equal).  All bins are returned.
    """
    minutes = (multi_event_sessions(events).where(F.col("span_seconds") <= limit_seconds)
               .select((F.col("span_seconds") / F.lit(60.0)).alias("m")))
    return equal_width_histogram(minutes, "m", [], bins, "n_sessions")


def equal_width_histogram(df: DataFrame, value: str, group_cols: list[str], bins: int,
                          count_name: str = "n_rows") -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins per group, every bin present.

    The range per group comes from one aggregation; the bin of a value is
    floor((v - lo) / w), corrected against the exact edges lo + i*w so that a
    value on an edge lands in the bin that starts there.
    """
    stats = df.groupBy(*group_cols).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0")) \
        .where(F.col("_lo0").isNotNull())
    stats = stats.select(*group_cols,
                         F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                         F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One stats row per group: small by construction, so it is broadcast.
    keys = group_cols or ["_all"]
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        stats = stats.withColumn("_all", F.lit(0))
    joined = df.join(F.broadcast(stats), keys, "inner")
    v, lo, w = F.col(value), F.col("_lo"), F.col("_w")
    k0 = F.floor((v - lo) / w).cast("int")
    k1 = (F.when((k0 + 1 < bins) & (v >= lo + (k0 + 1).cast("double") * w), k0 + 1)
          .when((k0 > 0) & (v < lo + k0.cast("double") * w), k0 - 1)
          .otherwise(k0))
    k = F.greatest(F.lit(0), F.least(F.lit(bins - 1), k1))
    counts = joined.groupBy(*group_cols, k.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = stats.select(*group_cols, "_lo", "_w",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*group_cols, "bin"], "left")
    return out.select(*group_cols, F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("bin_start"),
                      (F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_w")).alias("bin_end"),
                      F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def events_in_long_sessions(events: DataFrame, limit_seconds: int = HOUR) -> DataFrame:
    """Every row of sessions whose full span exceeds the limit (left-semi join)."""
    long_ids = multi_event_sessions(events).where(F.col("span_seconds") > limit_seconds).select("user_session")
    return events.join(long_ids, "user_session", "left_semi").select(*EVENT_COLUMNS)


def long_session_event_share(events: DataFrame, limit_seconds: int = HOUR) -> DataFrame:
    """Share of each event type among the non-null-typed rows of long sessions."""
    rows = events_in_long_sessions(events, limit_seconds).where(F.col("event_type").isNotNull())
    counts = rows.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_events"))
    total = counts.agg(F.sum("n_events").alias("_total")).withColumn("_all", F.lit(0))
    return (counts.withColumn("_all", F.lit(0)).join(F.broadcast(total), "_all")
            .select("event_type", "n_events",
                    (F.col("n_events") / F.col("_total").cast("double")).alias("share")))


def ordered_events(events: DataFrame) -> DataFrame:
    """Every row with its 1-based position in ascending time order.

    Ties are broken by the remaining columns ascending with nulls last.  The
    position is a global running count over range partitions, so no single task
    holds the whole table.
    """
    staged = events.withColumn("_ts", ev.parse_event_time("event_time"))
    order = [F.col("_ts")]
    for c in ["user_session", "event_type", "product_id", "user_id", "price", "brand",
              "category_code", "category_id"]:
        order.append(F.col(c).asc_nulls_last())
    numbered = row_number_within(staged, [], order, "position")
    return numbered.select(F.col("position").cast("bigint"), *EVENT_COLUMNS)


def attach_session_duration(events: DataFrame) -> DataFrame:
    """First cart and purchase rows per (type, product, user, session) with the
    session's within-day duration, from all of its events."""
    first = dedup_first_event(events).where(F.col("event_type").isin(*CART_TYPES))
    dur = session_duration(events).select("user_session", F.col("wrapped_seconds").alias("duration"))
    return first.join(dur, "user_session", "left").select(*EVENT_COLUMNS, "duration")
