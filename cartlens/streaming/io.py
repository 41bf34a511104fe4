"""Streaming sources and restart-safe sinks.

Sources read a Parquet table as a stream in micro-batches of bounded size; many
small files are taken together, so the fixed cost of a batch does not come once per file.

Totals per key (no watermark, because late rows must still count) are kept as one
table of partial totals per micro-batch, written with ``foreachBatch`` into
``epoch=<n>/attempt=<id>``.  So a batch costs what its own rows cost, however many
keys are known.  A batch that is replayed after a stop writes a second, identical
attempt; readers take one complete attempt per epoch and add the totals up.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlens.sources import store


#: Stored bytes of new files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    fs, p = store._fs(spark, path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def epoch_writer(base: str, totals: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing the totals of each batch to a fresh attempt folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        totals(batch).write.mode("errorifexists").parquet(f"{base}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex}")
    return write


def complete_attempts(spark: SparkSession, base: str) -> list[str]:
    """One complete attempt folder per epoch (the last by name)."""
    chosen = []
    for epoch in store.list_dirs(spark, base):
        done = [a for a in store.list_dirs(spark, epoch) if store.path_exists(spark, f"{a}/{store.MARKER}")]
        if done:
            chosen.append(done[-1])
    return chosen


def totals_per_key(spark: SparkSession, base: str, keys: list[str], schema: T.StructType, merge: dict[str, Callable]) -> DataFrame:
    """One row per key over all completed epochs; ``merge`` names the aggregate that joins each column's partial totals."""
    paths = complete_attempts(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    totals = spark.read.schema(schema).parquet(*paths).groupBy(*keys).agg(*[how(c).alias(c) for c, how in merge.items()])
    return totals.select(*schema.fieldNames())


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
