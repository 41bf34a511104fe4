"""Compare a retrained model with the stored one on new sessions, and put the better one into use.

Which model is in use is a small table of its own: each promotion adds a version
and nothing is taken away, so the change can be undone by promoting the other
model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import metrics as mt
from cartlens.sources import store

METRICS = ("f1", "precision", "recall", "auc")


def compare_models(scores: DataFrame) -> DataFrame:
    """One row per metric for ``scores`` (keys, label, stored, retrained): both models' values and which one to use.

    Scores are rounded to 9 decimals and count as positive above one half.  The
    retrained model is promoted only if its F1 is higher.
    """
    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model_id"), F.round(m, 9).alias("score")) for m in ("stored", "retrained")]))
    long = scores.select("user_session", "product_id", "label", F.lit("new").alias("split"), models.alias("m")) \
        .select("m.model_id", "user_session", "product_id", "split", "label", "m.score").checkpoint()
    found = {r.model_id: r.asDict() for r in mt.precision_recall_f1(long).join(mt.roc_auc(long), ["model_id", "split"]).collect()}
    old, new = found.get("stored", dict.fromkeys(METRICS, 0.0) | {"auc": None}), found.get("retrained", dict.fromkeys(METRICS, 0.0) | {"auc": None})
    n_pos, n_neg = old.get("n_pos", 0), old.get("n_neg", 0)
    promoted = "retrained" if new["f1"] > old["f1"] else "stored"
    return scores.sparkSession.createDataFrame(
        [(m, old[m], new[m], n_pos + n_neg, n_pos, promoted) for m in METRICS],
        "metric string, stored double, retrained double, n_rows bigint, n_positive bigint, promoted string")


def promote(spark: SparkSession, key: str, model: str, path: str | None) -> None:
    """Record the model in use for the data that ``key`` names; a stored tree model has no path."""
    if model_in_use(spark, key) != (model, path):
        store.write_new(spark.createDataFrame([(model, path)], "model string, path string"), store.table_root(spark, "models/in_use", key))


def model_in_use(spark: SparkSession, key: str) -> tuple[str, str | None] | None:
    """(model, path) promoted last, for scoring jobs to look up; None before the first promotion."""
    newest = store.latest_complete(spark, store.table_root(spark, "models/in_use", key))
    return tuple(spark.read.parquet(newest).first()) if newest else None
