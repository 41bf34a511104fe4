"""Streaming jobs: session summaries, hourly type counts and CSV ingest.

Each job processes everything available (``trigger(availableNow=True)``) from
its checkpoint and returns the job's result read back from its sink.  Running
a job again continues from the checkpoint: rows already counted are not
counted again, new files are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions import events as ev
from cartlens.sources import csv_lines as cl
from cartlens.sources.tables import EVENT_CSV_LINES_SCHEMA, SHOP_EVENTS_SCHEMA
from cartlens.streaming.io import epoch_writer, read_stream, run_to_end, totals_per_key

SESSION_SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_session", T.StringType()), T.StructField("n_events", T.LongType()),
    T.StructField("n_views", T.LongType()), T.StructField("n_carts", T.LongType()),
    T.StructField("n_purchases", T.LongType()), T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("n_events", T.LongType()),
])

#: How the partial totals of several batches become one.
SESSION_MERGE = {"n_events": F.sum, "n_views": F.sum, "n_carts": F.sum, "n_purchases": F.sum, "first_time": F.min, "last_time": F.max}
HOURLY_MERGE = {"n_events": F.sum}


def session_summary_updates(events: DataFrame) -> DataFrame:
    """Per-session counts and time bounds of one batch."""
    e = events.where(F.col("user_session").isNotNull()).withColumn("ts", ev.parse_event_time("event_time"))
    return e.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "cart").alias("n_carts"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))


def hour_start(ts) -> F.Column:
    """The UTC hour a timestamp falls in (independent of the session time zone)."""
    secs = ev.epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def hourly_type_count_updates(events: DataFrame) -> DataFrame:
    """Event counts of one batch per UTC hour and event type (null type is its own group)."""
    e = events.withColumn("window_start", hour_start(ev.parse_event_time("event_time")))
    return e.groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n_events"))


def _keep_totals(events: DataFrame, totals, out: str, checkpoint: str, name: str) -> None:
    q = (events.writeStream.foreachBatch(epoch_writer(out, totals))
         .option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start())
    run_to_end(q)


def streaming_session_summary(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Stream the clickstream into per-session summaries kept under ``work``."""
    events = read_stream(spark, data_dir, "shop_events", SHOP_EVENTS_SCHEMA)
    _keep_totals(events, session_summary_updates, f"{work}/updates", f"{work}/checkpoint", "session_summary")
    sessions = totals_per_key(spark, f"{work}/updates", ["user_session"], SESSION_SUMMARY_SCHEMA, SESSION_MERGE)
    return sessions.select("*", ev.span_seconds("first_time", "last_time").alias("span_seconds"))


def streaming_hourly_type_counts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Stream the clickstream into event counts per UTC hour and type kept under ``work``."""
    events = read_stream(spark, data_dir, "shop_events", SHOP_EVENTS_SCHEMA)
    _keep_totals(events, hourly_type_count_updates, f"{work}/updates", f"{work}/checkpoint", "hourly_type_counts")
    return totals_per_key(spark, f"{work}/updates", ["window_start", "event_type"], HOURLY_SCHEMA, HOURLY_MERGE)


def streaming_csv_ingest(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Stream delivered CSV lines into stored parsed lines, partitioned by kind.

    One exactly-once file sink holds every line with its kind, so a restart takes
    each line once and readers see only committed files; the valid events and
    the quarantine are its ``kind=valid`` and ``kind=invalid`` partitions.
    """
    lines = read_stream(spark, data_dir, "event_csv_lines", EVENT_CSV_LINES_SCHEMA)
    parsed = cl.parse_lines(lines).select(*cl.PARSED_COLUMNS)
    q = (parsed.writeStream.format("parquet").outputMode("append").partitionBy("kind")
         .option("checkpointLocation", f"{work}/lines-checkpoint").queryName("csv_lines")
         .trigger(availableNow=True).start(f"{work}/lines"))
    run_to_end(q)
    return cl.valid_events(spark.read.parquet(f"{work}/lines"))


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return cl.quarantined_lines(spark.read.parquet(f"{work}/lines"))
