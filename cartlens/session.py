"""Spark session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cartlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Time zone is pinned to UTC only as a convenience for display; every operator
    computes calendar fields from epoch seconds, so results do not depend on it.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    Stored tables, models, stream checkpoints and MLlib checkpoints all live under
    it, so a lost executor or a restarted job finds them again.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder (MLlib uses it)."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base + "/rdd-checkpoints")
    return base
