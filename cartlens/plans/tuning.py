"""Hyperparameter search and refit.

Trials are seeded random draws from the search space, computed as a small
Spark table (one row per trial) from hashes of (seed, trial, dimension), so
they are identical on every run.  The train rows are cut once into 4 folds
shared by all trials; every (trial, fold) model is fitted concurrently and
scored on its fold, and stored at once.  The best trial has the highest mean F1 (ties to the
smaller trial) and is refitted on all train rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.hashing import uniform
from cartlens.operators import learning as ln
from cartlens.operators.metrics import precision_recall_f1_from_counts
from cartlens.plans.comparison import fold_counts

SEARCH_SEED = 40
# Allowed values of the leaf-weight penalties.
PENALTY_CHOICES = [0.0, 0.1, 1.0, 2.0, 5.0, 10.0]

TRIAL_COLUMNS = ["trial", "learning_rate", "num_iterations", "max_depth", "num_leaves", "colsample_bytree",
                 "subsample", "min_child_samples", "reg_alpha", "reg_lambda"]


def search_trials(spark: SparkSession, n_trials: int = 20, seed: int = SEARCH_SEED) -> DataFrame:
    """One row per trial with its drawn settings."""
    def u(dim):
        return uniform(F.lit(str(seed)), F.col("trial"), F.lit(dim))

    def span(dim, lo, hi):
        return F.lit(lo) + u(dim) * F.lit(hi - lo)

    def quantised(dim, lo, hi, q):
        return (F.bround(span(dim, lo, hi) / q, 0) * q).cast("int")

    def choice(dim, options):
        idx = F.least(F.floor(u(dim) * len(options)), F.lit(len(options) - 1)).cast("int")
        return F.element_at(F.array(*[F.lit(float(o)) for o in options]), idx + 1)

    trials = spark.range(n_trials).select(F.col("id").cast("int").alias("trial"))
    return trials.select(
        "trial",
        span("learning_rate", 0.001, 1.0).alias("learning_rate"),
        quantised("num_iterations", 100.0, 1000.0, 20).alias("num_iterations"),
        quantised("max_depth", 4.0, 12.0, 6).alias("max_depth"),
        quantised("num_leaves", 8.0, 128.0, 10).alias("num_leaves"),
        span("colsample_bytree", 0.3, 1.0).alias("colsample_bytree"),
        span("subsample", 0.5, 1.0).alias("subsample"),
        F.greatest(quantised("min_child_samples", 1.0, 20.0, 10), F.lit(1)).alias("min_child_samples"),
        choice("reg_alpha", PENALTY_CHOICES).alias("reg_alpha"),
        choice("reg_lambda", PENALTY_CHOICES).alias("reg_lambda"))


def trial_params(row) -> ln.BoostParams:
    return ln.BoostParams(num_iterations=int(row["num_iterations"]), max_depth=int(row["max_depth"]),
                          min_child_samples=int(row["min_child_samples"]),
                          learning_rate=float(row["learning_rate"]), num_leaves=int(row["num_leaves"]),
                          colsample_bytree=float(row["colsample_bytree"]), subsample=float(row["subsample"]),
                          reg_alpha=float(row["reg_alpha"]), reg_lambda=float(row["reg_lambda"]))


def hyperparameter_search(encoded: DataFrame, trials: DataFrame, key: str, n_folds: int = 4,
                          parallelism: int = 8) -> DataFrame:
    """F1 of every (trial, fold) model on its fold; each is stored under ``key`` when it is done."""
    candidates = {f"trial-{r['trial']}": trial_params(r) for r in trials.collect()}
    counts = fold_counts(encoded, candidates, key, n_folds, parallelism)
    return precision_recall_f1_from_counts(counts, ["candidate", "fold"]).select(
        F.substring_index("candidate", "-", -1).cast("int").alias("trial"), "fold", "f1")


def rank_trials(trials: DataFrame, results: DataFrame) -> DataFrame:
    """Trials with mean F1 over folds and ``is_best`` (highest mean, ties to the smaller trial)."""
    means = results.groupBy("trial").agg(F.avg("f1").alias("mean_f1"))
    joined = trials.join(means, "trial", "left")
    best = joined.orderBy(F.col("mean_f1").desc_nulls_last(), "trial").select("trial").limit(1) \
        .withColumn("is_best", F.lit(True))
    return (joined.join(best, "trial", "left")
            .select(*TRIAL_COLUMNS, "mean_f1", F.coalesce(F.col("is_best"), F.lit(False)).alias("is_best")))
