"""Running totals and row numbers within groups, without one task per group.

A window ``partitionBy(group).orderBy(key)`` sends a whole group to one task; a
group holding a third of the rows would then stall the job.  Here rows are
range-partitioned on (group, key), so a large group is cut into key ranges that
live in different tasks.  Each task computes running totals of its own slice;
the totals of earlier slices of the same group are then added as offsets from a
small table with one row per (slice, group).

The range cut is checkpointed to the shared folder before both passes read it:
Spark seeds range sampling per shuffle, so two independent range shuffles of
the same rows could cut them differently.  Reading one stored cut keeps slice
numbers consistent, and cuts lineage so a lost executor recomputes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import ensure_checkpoint_dir

_PART = "_rt_part"



def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                   values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add one column per entry of ``values``: its inclusive running sum within the
    group, rows taken in ``order_cols`` order.

    ``order_cols`` should make the order total within a group (rows that tie on
    every order column still get consecutive, but arbitrary, running values).
    Pass ``{"n": F.lit(1)}`` for a 1-based row number.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    names = list(values)
    staged = df.select("*", *[values[k].alias("_rt_v_" + k) for k in names])
    ensure_checkpoint_dir(spark)
    ranged = staged.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders) \
        .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(_PART, *group_cols).orderBy(*orders) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum("_rt_v_" + k).over(local_w).alias("_rt_l_" + k) for k in names])
    slices = ranged.groupBy(_PART, *group_cols).agg(*[F.sum("_rt_v_" + k).alias("_rt_s_" + k) for k in names])
    before_w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
        .orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(_PART, *group_cols,
                            *[F.coalesce(F.sum("_rt_s_" + k).over(before_w), F.lit(0)).alias("_rt_o_" + k)
                              for k in names])
    offsets = offsets.select(*[F.col(c).alias("_rt_k_" + c) for c in [_PART, *group_cols]],
                             *["_rt_o_" + k for k in names])
    cond = local[_PART] == offsets["_rt_k_" + _PART]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets["_rt_k_" + g])
    joined = local.join(offsets, cond, "inner")
    out_cols = [c for c in df.columns]
    return joined.select(*[local[c] for c in out_cols],
                         *[(F.col("_rt_l_" + k) + F.col("_rt_o_" + k)).alias(k) for k in names])


def row_number(df: DataFrame, order_cols: Sequence[Column | str], name: str, num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row of a table in ``order_cols`` order, with one shuffle.

    Range partitions are sorted where they are; a row's place in its partition is the
    low part of its monotonically increasing id.  The counts of earlier partitions,
    one row per partition and so small enough to broadcast, are added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *orders).sortWithinPartitions(*orders) \
        .withColumn("_rt_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, place = F.shiftright("_rt_id", 33), F.col("_rt_id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.partitionBy(F.lit(0)).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rt_n")) \
        .select(_PART, F.coalesce(F.sum("_rt_n").over(before), F.lit(0)).alias("_rt_before"))
    return ranged.join(F.broadcast(offsets), part == F.col(_PART)).select(*df.columns, (place + F.col("_rt_before") + 1).alias(name))


def row_number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                      name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """1-based row number within each group, in ``order_cols`` order (skew-safe)."""
    if not group_cols:
        return row_number(df, order_cols, name, num_partitions)
    return running_totals(df, group_cols, order_cols, {name: F.lit(1).cast("bigint")}, num_partitions)


#: Seconds of one slice of a group: a group is cut by the clock, so that no task holds a large one whole.
SLICE_SECONDS = 3600


def totals_as_of(rows: DataFrame, marks: DataFrame, group_cols: Sequence[str], time_col: str, totals: Sequence[str],
                 inclusive: bool = False) -> DataFrame:
    """Add to each row the sums of ``marks`` in its group up to the row's time (skew-safe).

    ``marks`` holds the group columns, the time and one number per name in
    ``totals``.  Marks at the row's own time count only when ``inclusive``.  A row
    with a null in a group column gets nulls.

    Each group is cut into hours.  What its earlier hours add up to comes first in
    every hour that rows ask about, so the rows are shuffled once and joined to nothing.
    """
    group, cut = [f"_g_{g}" for g in group_cols], F.floor(F.unix_seconds(F.col(time_col)) / SLICE_SECONDS).alias("_slice")
    known = F.lit(True)
    for g in group_cols:
        known = known & F.col(g).isNotNull()
    keys, names = [F.col(g).alias(k) for g, k in zip(group_cols, group)], [f"_n_{t}" for t in totals]
    none = [F.lit(0).cast("bigint").alias(n) for n in names]
    marked = marks.where(known).select(*keys, cut, F.col(time_col).alias("_time"), *[F.col(t).cast("bigint").alias(n) for t, n in zip(totals, names)])
    asked = rows.select(*keys, cut, F.col(time_col).alias("_time"), *none, F.struct(*rows.columns).alias("_row"))
    # One row per group and hour, with its own sum; the sums before it are carried over where rows ask.
    hours = marked.select(*group, "_slice", *names, F.lit(False).alias("_asked")).union(
        rows.where(known).select(*keys, cut, *none, F.lit(True).alias("_asked")))
    hours = hours.groupBy(*group, "_slice").agg(*[F.sum(n).alias(n) for n in names], F.max("_asked").alias("_asked"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*group, "_slice", "_asked", *[F.sum(n).over(earlier).alias(n) for n in names]) \
        .where(F.col("_asked") & F.col(names[0]).isNotNull()).drop("_asked")
    no_row = F.lit(None).cast(asked.schema["_row"].dataType).alias("_row")
    # At equal times marks come before the rows that count them, and after the others.
    columns = [*group, "_slice", "_time", "_last", *names, "_row"]
    stream = marked.select("*", no_row, F.lit(not inclusive).alias("_last")).select(*columns) \
        .union(asked.withColumn("_last", F.lit(inclusive)).select(*columns)) \
        .union(carried.select("*", F.lit(None).cast("timestamp").alias("_time"), F.lit(False).alias("_last"), no_row).select(*columns))
    so_far = Window.partitionBy(*group, "_slice").orderBy(F.col("_time").asc_nulls_first(), "_last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stream.select("_row", *[F.sum(n).over(so_far).alias(n) for n in names]).where(F.col("_row").isNotNull())
    return found.select("_row.*", *names).select(*rows.columns, *[F.when(known, F.col(n)).alias(t) for t, n in zip(totals, names)])
