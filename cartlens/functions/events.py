"""Scalar functions over clickstream columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Calendar fields are computed from epoch seconds, which makes them
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of logged event times: 'YYYY-MM-DD HH:MM:SS UTC', 23 characters.
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
EVENT_TIME_LENGTH = 23


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_parse_event_time(col) -> Column:
    """Event time text to a timestamp, null when the text is not a real UTC time.

    Once the layout is known to fit, a cast reads the same instant as a pattern would, many times faster.
    """
    text = _c(col)
    return F.when((F.length(text) == EVENT_TIME_LENGTH) & text.rlike(EVENT_TIME_REGEX), text.try_cast("timestamp"))


def parse_event_time(col) -> Column:
    """Event time text to a timestamp; text of any other form fails the job."""
    text = _c(col)
    return F.coalesce(try_parse_event_time(text),
                      F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("unparseable event_time: "), text))))


def category_level(col, level: int) -> Column:
    """Piece ``level`` of a dotted category path; null when absent, '' stays ''."""
    return F.get(F.split(_c(col), "[.]", -1), level)


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_c(ts))


def utc_date(ts) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_day(ts) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_hour(ts) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_minute(ts) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(3600)) / 60).cast("int")


def utc_weekday(ts) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(ts))


def type_flag(col, value: str) -> Column:
    """1 when the event type is exactly ``value`` (case and spaces matter), else 0."""
    return F.when(_c(col) == F.lit(value), 1).otherwise(0)


def span_seconds(first, last) -> Column:
    return (epoch_seconds(last) - epoch_seconds(first)).cast("bigint")
