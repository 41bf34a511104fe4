"""Stored tables with completion markers, in the shared work folder.

A table is written to a fresh run folder under ``<root>/<name>/<fingerprint>/``.
Spark's committer writes ``_SUCCESS`` only after every task has committed, so a
run folder with that marker is complete and one without it is ignored.  A rerun
or a restart after a stop therefore either reuses the newest complete copy or
writes a new one; it never reads a mix of old and new rows and never deletes
anything.  The fingerprint names the input (its files), so different inputs
never share a copy.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cartlens.session import shared_dir

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def input_fingerprint(df: DataFrame, *extra: str) -> str:
    """Fingerprint of the files a DataFrame reads (path, size and modification
    time, so a table rewritten in place gets a new one), plus any extra text.

    Each folder is listed once, however many files it holds.
    """
    files, parts = set(df.inputFiles()), []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        fs, p = _fs(df.sparkSession, folder)
        for status in fs.listStatus(p):
            path = status.getPath().toUri().toString()
            parts.append(f"{path}|{status.getLen()}|{status.getModificationTime()}")
    return fingerprint(*sorted(parts), *extra)


def table_root(spark: SparkSession, name: str, key: str) -> str:
    return f"{shared_dir(spark)}/cartlens/{name}/{key}"


def latest_complete(spark: SparkSession, root: str) -> str | None:
    done = [d for d in list_dirs(spark, root) if path_exists(spark, f"{d}/{MARKER}")]
    return done[-1] if done else None


def new_run_dir(root: str) -> str:
    return f"{root}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a fresh run folder under ``root``; return its path."""
    path = new_run_dir(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, build, name: str, key: str, refresh: bool = False,
                partition_by: list[str] | None = None) -> DataFrame:
    """Return the newest complete stored copy of table ``name``/``key``, or build,
    store and return a new one (always when ``refresh`` is true).

    ``build`` is a zero-argument callable returning the DataFrame to store.
    """
    root = table_root(spark, name, key)
    path = None if refresh else latest_complete(spark, root)
    if path is None:
        path = write_new(build(), root, partition_by)
    return spark.read.parquet(path)


def materialize_each(spark: SparkSession, builds: dict, name: str, key: str, parallelism: int = 8) -> DataFrame:
    """Store the small result of each entry of ``builds`` as soon as it is there; return all of them as one table.

    For long searches of many independent fits: a run that is stopped keeps what it
    has finished, and the next run builds only what is missing.  ``builds`` maps a
    name, part of the result's path, to a function that returns a DataFrame.
    """
    root = table_root(spark, name, key)

    def stored(entry: str) -> str:
        return latest_complete(spark, f"{root}/{entry}") or write_new(builds[entry]().coalesce(1), f"{root}/{entry}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return spark.read.parquet(*pool.map(stored, builds))


def complete_sets(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Run folders in which every named sub-table carries its marker, oldest first."""
    return [d for d in list_dirs(spark, root) if all(path_exists(spark, f"{d}/{n}/{MARKER}") for n in names)]


def materialize_set(spark: SparkSession, builds: dict, name: str, key: str, refresh: bool = False,
                    partition_by: dict | None = None) -> dict:
    """Like :func:`materialize` for several tables written together.

    ``builds`` maps a sub-table name to a callable taking the dict of sub-tables
    already written in this run (read back from storage), so later tables can be
    derived from stored earlier ones.  A run folder counts only when all of its
    sub-tables are complete.  Returns the tables read back from storage, by name.
    """
    root = table_root(spark, name, key)
    names = list(builds)
    run = None if refresh else next(iter(complete_sets(spark, root, names)[-1:]), None)
    if run is None:
        run = new_run_dir(root)
        written: dict = {}
        for sub, build in builds.items():
            writer = build(written).write.mode("errorifexists")
            parts = (partition_by or {}).get(sub)
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(f"{run}/{sub}")
            written[sub] = spark.read.parquet(f"{run}/{sub}")
    return {sub: spark.read.parquet(f"{run}/{sub}") for sub in names}
