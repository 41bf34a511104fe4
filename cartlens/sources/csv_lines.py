"""Delivered CSV event files, one row per text line, parsed and validated.

A delivery is a set of files whose first line is the header
``event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session``.
Cleaning removes one leading U+FEFF from line 1 and one trailing carriage
return from every line.  A data line is valid when it splits into exactly nine
fields at the commas outside double quotes, its quotes are paired, its event_time is a real
'YYYY-MM-DD HH:MM:SS UTC' time, its price is a decimal number and its ids are
empty or 64-bit integers.  Everything is a per-line projection, so the job
scales with the number of lines and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import try_parse_event_time

CSV_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
CSV_FIELDS = CSV_HEADER.split(",")
# Text without commas, save between quotes.  The quantifiers never give anything
# back, so a field of any length is matched in one pass and without recursion.
_FIELD = r'(?:[^,"]++|"[^"]*+")*+'
LINE_PATTERN = "^" + ",".join([_FIELD] * len(CSV_FIELDS)) + "$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
ID_FIELDS = ("product_id", "category_id", "user_id")

VALID_COLUMNS = ["file_name", "line_no", "event_time", "event_type", "product_id", "category_id",
                 "category_code", "brand", "price", "user_id", "user_session"]


BOM = "\ufeff"


def _unquoted(field: Column) -> Column:
    """A field without its outer quotes (inner doubled quotes made single); '' is null."""
    inner = F.replace(F.substring(field, 2, 1 << 30), F.lit('""'), F.lit('"'))
    inner = F.regexp_replace(inner, '"$', "")
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(text == "", F.lit(None)).otherwise(text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned text, kind ('header', 'empty', 'valid', 'invalid')
    and the typed event fields (null unless valid).

    A line must match the nine-field pattern.  Each step is a single built-in
    expression evaluated once per line.
    """
    text = F.regexp_replace(F.when((F.col("line_no") == 1) & F.col("line").startswith(BOM),
                                   F.expr("substring(line, 2)")).otherwise(F.col("line")), "\r$", "")
    cleaned = lines.select("file_name", "line_no", text.alias("text"))
    # Unconditional expressions, so the optimizer evaluates each once per line.
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(f",({_FIELD})"), F.lit(1))
    shaped = F.col("text").rlike(LINE_PATTERN)
    split = cleaned.select("file_name", "line_no", "text", shaped.alias("_shaped"), parts.alias("_parts"))
    fields = split.select("file_name", "line_no", "text", "_shaped",
                          *[_unquoted(F.get(F.col("_parts"), i)).alias(f"_r_{name}")
                            for i, name in enumerate(CSV_FIELDS)])

    def raw(name):
        return F.col(f"_r_{name}")

    ids_ok = F.lit(True)
    for c in ID_FIELDS:
        ids_ok = ids_ok & (raw(c).isNull() | (raw(c).rlike(INTEGER_PATTERN) & raw(c).try_cast("bigint").isNotNull()))
    valid = (F.col("_shaped") & try_parse_event_time(raw("event_time")).isNotNull()
             & raw("price").rlike(DECIMAL_PATTERN) & raw("price").try_cast("double").isNotNull() & ids_ok)
    checked = fields.select("*", valid.alias("_valid"))
    ok = F.col("_valid")
    kind = (F.when(F.col("line_no") == 1, "header").when(F.col("text") == "", "empty")
            .when(ok, "valid").otherwise("invalid"))
    return checked.select(
        "file_name", "line_no", "text", kind.alias("kind"),
        F.when(ok, try_parse_event_time(raw("event_time"))).alias("event_time"),
        F.when(ok, raw("event_type")).alias("event_type"),
        *[F.when(ok, raw(c).try_cast("bigint")).alias(c) for c in ("product_id", "category_id")],
        F.when(ok, raw("category_code")).alias("category_code"), F.when(ok, raw("brand")).alias("brand"),
        F.when(ok, raw("price").try_cast("double")).alias("price"),
        F.when(ok, raw("user_id").try_cast("bigint")).alias("user_id"),
        F.when(ok, raw("user_session")).alias("user_session"))


PARSED_COLUMNS = ["file_name", "line_no", "text", "kind", "event_time", "event_type", "product_id",
                  "category_id", "category_code", "brand", "price", "user_id", "user_session"]


def valid_events(parsed: DataFrame) -> DataFrame:
    """Typed event rows of the valid lines, with their file and line number.

    ``parsed`` should be stored parsed lines (partitioned by ``kind``): a filter
    on the computed kind of an unstored parse would be pushed into the parsing
    expressions and repeat them.
    """
    return parsed.where(F.col("kind") == "valid").select(*VALID_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that fail validation, as cleaned text."""
    return parsed.where(F.col("kind") == "invalid").select("file_name", "line_no", F.col("text").alias("line"))
