"""Evaluation of (label, score) tables, per group (by default model and split).

Every metric starts from distinct rows with a score (exact repeats count once,
failed scorings are left out).  Curves aggregate to one row per distinct score
first and take running totals over that smaller table with the skew-safe
helper, so no group, however large, has to sit in one task.  The threshold
sweep and the binned AUC work on at most 500 and 1,000 rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.scores import exceeds, safe_ratio, threshold_predict as predict_at
from cartlens.operators.ordering import running_totals
from cartlens.operators.sessions import equal_width_histogram

GROUPS = ("model_id", "split")


def clean_scores(scores: DataFrame) -> DataFrame:
    """Distinct rows with a non-null score."""
    return scores.distinct().where(F.col("score").isNotNull())


def threshold_predict(scores: DataFrame, t: float = 0.5) -> DataFrame:
    """Each scored row with ``prediction`` = 1 when score >= t."""
    s = clean_scores(scores)
    return s.select("model_id", "row_id", "split", "label", "score", predict_at("score", t).alias("prediction"))


def _counts(pred, label):
    pos = F.col(label) == 1
    return [F.count_if((pred == 1) & pos).alias("tp"), F.count_if((pred == 1) & ~pos).alias("fp"),
            F.count_if((pred == 0) & pos).alias("fn"), F.count_if((pred == 0) & ~pos).alias("tn")]


def confusion_counts(scores: DataFrame, t: float = 0.5, groups: Sequence[str] = GROUPS,
                     label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group with a row predicted positive when score >= t."""
    s = clean_scores(scores)
    return s.groupBy(*groups).agg(*_counts(predict_at("score", t), label))


def precision_recall_f1_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(*groups, safe_ratio(tp, tp + fp).alias("precision"),
                         safe_ratio(tp, tp + fn).alias("recall"),
                         safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def precision_recall_f1(scores: DataFrame, t: float = 0.5, groups: Sequence[str] = GROUPS,
                        label: str = "label") -> DataFrame:
    """Positive-class precision, recall and F1 per group; positive when score > t."""
    s = clean_scores(scores)
    counts = s.groupBy(*groups).agg(*_counts(exceeds("score", t), label))
    return precision_recall_f1_from_counts(counts, groups)


def _class_totals(s: DataFrame, groups: Sequence[str], label: str = "label") -> DataFrame:
    return s.groupBy(*groups).agg(F.count_if(F.col(label) == 1).alias("n_pos"),
                                  F.count_if(F.col(label) != 1).alias("n_neg"))


def _per_score(s: DataFrame, groups: Sequence[str], label: str = "label") -> DataFrame:
    return s.groupBy(*groups, "score").agg(F.count_if(F.col(label) == 1).alias("pos"),
                                           F.count_if(F.col(label) != 1).alias("neg"))


def _descending_totals(s: DataFrame, groups: Sequence[str], label: str = "label") -> tuple[DataFrame, DataFrame]:
    """(per score, per group): one row per group and distinct score with pos, neg and the
    running tp, fp of all rows scoring at least that much, plus the group's n_pos and
    n_neg; and these two alone.  The class totals come from the running counts, so the
    score table is read and deduplicated once."""
    per = _per_score(s, groups, label)
    run = running_totals(per, list(groups), [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}).checkpoint()
    totals = run.groupBy(*groups).agg(F.max("tp").alias("n_pos"), F.max("fp").alias("n_neg"))
    return run.join(totals, list(groups), "inner"), totals


def sweep_grid(n: int = 500):
    """Index of the largest threshold ``t_i <= score`` on the grid t_i = i * (1/(n-1)),
    with the last threshold exactly 1.0; -1 when the score is below 0."""
    step = F.lit(1.0) / F.lit(float(n - 1))

    def t(i):
        return F.when(i >= n - 1, F.lit(1.0)).otherwise(i.cast("double") * step)

    def index(score):
        k0 = F.least(F.greatest(F.floor(score * F.lit(float(n - 1))), F.lit(0)), F.lit(n - 1)).cast("int")
        return (F.when((k0 + 1 <= n - 1) & (t(k0 + 1) <= score), k0 + 1)
                .when(t(k0) <= score, k0).otherwise(k0 - 1))
    return t, index


def threshold_sweep(scores: DataFrame, n: int = 500, groups: Sequence[str] = GROUPS,
                    label: str = "label") -> DataFrame:
    """Precision and recall at ``n`` evenly spaced thresholds in [0, 1] (positive when
    score >= t_i), in one pass: each row is counted at the largest threshold it
    reaches, then counts are summed from the top threshold down."""
    groups = list(groups)
    t, index = sweep_grid(n)
    s = clean_scores(scores)
    buckets = s.groupBy(*groups, index(F.col("score")).alias("threshold_index")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = _class_totals(s, groups, label)
    grid = totals.select(*groups, "n_pos", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("threshold_index"))
    w = Window.partitionBy(*groups).orderBy(F.col("threshold_index").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (grid.join(buckets, [*groups, "threshold_index"], "left")
           .select(*groups, "n_pos", "threshold_index",
                   F.sum(F.coalesce(F.col("pos"), F.lit(0))).over(w).alias("tp"),
                   F.sum(F.coalesce(F.col("neg"), F.lit(0))).over(w).alias("fp")))
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    return (cum.where(tp + fp > 0)
            .select(*groups, F.col("threshold_index").cast("int"), t(F.col("threshold_index")).alias("threshold"),
                    tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"),
                    (tp / (tp + fp).cast("double")).alias("precision"),
                    F.when(F.col("n_pos") > 0, tp / F.col("n_pos").cast("double")).alias("recall")))


def pr_curve(scores: DataFrame, groups: Sequence[str] = GROUPS, label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    groups = list(groups)
    s = clean_scores(scores)
    d, totals = _descending_totals(s, groups, label)
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("n_pos")
    points = d.select(*groups, F.col("score").alias("threshold"), tp.cast("bigint").alias("tp"),
                      fp.cast("bigint").alias("fp"), (tp / (tp + fp).cast("double")).alias("precision"),
                      F.when(P > 0, tp / P.cast("double")).otherwise(F.lit(1.0)).alias("recall"))
    ends = totals.select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def roc_curve(scores: DataFrame, groups: Sequence[str] = GROUPS, label: str = "label") -> DataFrame:
    """False and true positive rates at every distinct score, plus the start point (0, 0)."""
    groups = list(groups)
    s = clean_scores(scores)
    d, totals = _descending_totals(s, groups, label)
    points = d.select(*groups, F.col("score").alias("threshold"),
                      F.when(F.col("n_neg") > 0, F.col("fp") / F.col("n_neg").cast("double")).alias("fpr"),
                      F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos").cast("double")).alias("tpr"))
    starts = totals.select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(starts)


def _auc_from_totals(d: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Area from per-score (or per-bin) pos, neg and running tp: each negative
    wins against positives scoring higher and ties half with equal ones."""
    part = d.groupBy(*groups, "n_pos", "n_neg").agg(
        F.sum(F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / 2.0)).alias("_wins"))
    P, N = F.col("n_pos"), F.col("n_neg")
    return part.select(*groups, P.cast("bigint").alias("n_pos"), N.cast("bigint").alias("n_neg"),
                       F.when((P > 0) & (N > 0), F.col("_wins") / (P.cast("double") * N.cast("double")))
                       .alias("auc"))


def roc_auc(scores: DataFrame, groups: Sequence[str] = GROUPS, label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group (ties count one half)."""
    s = clean_scores(scores)
    return _auc_from_totals(_descending_totals(s, list(groups), label)[0], list(groups))


def roc_auc_binned(scores: DataFrame, groups: Sequence[str] = GROUPS, label: str = "label", tolerance: float = 0.01) -> DataFrame:
    """Approximate AUC, at most ``tolerance`` off relative to the area, from scores cut at 255 quantiles of each group's negatives.

    A bin between two cuts holds about 1/256 of the negatives, however the scores
    are spread, and a score equal to a cut has a bin of its own, so frequent scores
    stay exact.  Within a bin half of the pairs count as won, which is at most half
    of them off.  Where that could matter, because the area is small, the few bins
    concerned are counted score by score.
    """
    groups, n = list(groups), 256
    s = clean_scores(scores)
    cuts = s.where(F.col(label) != 1).groupBy(*groups).agg(
        F.percentile_approx("score", [i / n for i in range(1, n)], 100_000).alias("_cuts"))
    placed = s.join(cuts, groups, "left").withColumn("_below", F.lit(0))  # cuts below the score, by binary search
    step = n // 2
    while step:
        placed = placed.withColumn("_below", F.col("_below") + F.when(
            F.get("_cuts", F.col("_below") + (step - 1)) < F.col("score"), step).otherwise(0))
        step //= 2
    on_cut = F.coalesce(F.get("_cuts", F.col("_below")) == F.col("score"), F.lit(False)).cast("int")
    placed = placed.withColumn("bin", F.col("_below") * 2 + on_cut)
    group, pairs = Window.partitionBy(*groups), F.col("pos").cast("double") * F.col("neg") / 2
    above = group.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    binned = placed.groupBy(*groups, "bin").agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")) \
        .withColumn("_sure", F.coalesce(F.sum("pos").over(above), F.lit(0)).cast("double") * F.col("neg")) \
        .withColumn("_open", (F.col("bin") % 2 == 0) & (pairs > F.sum("_sure").over(group) * (tolerance / (2 * n))))
    rows = placed.join(binned.where("_open").select(*groups, "bin"), [*groups, "bin"], "left_semi")
    within = running_totals(_per_score(rows, [*groups, "bin"], label), [*groups, "bin"], [F.col("score").desc()], {"tp": F.col("pos")}) \
        .groupBy(*groups, "bin").agg(F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2)).alias("_counted"))
    P, N = F.sum("pos"), F.sum("neg")
    return binned.join(within, [*groups, "bin"], "left").groupBy(*groups).agg(
        P.cast("bigint").alias("n_pos"), N.cast("bigint").alias("n_neg"),
        F.when((P > 0) & (N > 0), F.sum(F.col("_sure") + F.coalesce("_counted", pairs)) / (P.cast("double") * N)).alias("auc"))


def calibration_bin(score, bins: int = 20):
    """Bin b holds scores in (b/bins, (b+1)/bins] by exact decimal comparison; 0 is in bin 0."""
    exact = score.cast("decimal(38,18)")
    return F.least(F.greatest(F.ceil(exact * F.lit(bins)) - 1, F.lit(0)), F.lit(bins - 1)).cast("int")


def calibration_curve(scores: DataFrame, bins: int = 20, groups: Sequence[str] = GROUPS,
                      label: str = "label") -> DataFrame:
    """Rows, mean score and share of positives in each non-empty score bin."""
    s = clean_scores(scores)
    return s.groupBy(*groups, calibration_bin(F.col("score"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("positive_rate"))


def score_histogram(scores: DataFrame, bins: int = 20, groups: Sequence[str] = GROUPS,
                    label: str = "label") -> DataFrame:
    """Equal-width score histogram per group and true class, every bin present."""
    s = clean_scores(scores)
    return equal_width_histogram(s, "score", [*groups, label], bins, "n_rows")


def score_class_stats(scores: DataFrame, groups: Sequence[str] = GROUPS, label: str = "label") -> DataFrame:
    """Rows, mean and exact median score per group and true class.

    The median is found from running counts over distinct scores: the score at
    the middle position, or the mean of the two middle ones.
    """
    keys = [*groups, label]
    s = clean_scores(scores)
    stats = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"))
    per = s.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("cnt"))
    run = running_totals(per, keys, ["score"], {"cum": F.col("cnt")})
    n = F.col("n_rows")
    lo_pos, hi_pos = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    start = F.col("cum") - F.col("cnt")
    picked = run.join(stats.select(*keys, "n_rows"), keys).groupBy(*keys).agg(
        F.min(F.when((start < lo_pos) & (lo_pos <= F.col("cum")), F.col("score"))).alias("_lo"),
        F.min(F.when((start < hi_pos) & (hi_pos <= F.col("cum")), F.col("score"))).alias("_hi"))
    return stats.join(picked, keys).select(*keys, "n_rows", "mean_score",
                                           ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_score"))


def score_quantiles_approx(scores: DataFrame, accuracy: int = 10000, groups: Sequence[str] = GROUPS,
                           label: str = "label") -> DataFrame:
    """Approximate quartiles per group and true class from a mergeable quantile sketch."""
    s = clean_scores(scores)
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        *groups, label, "n_rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def daily_score_rates(scores: DataFrame, days: DataFrame) -> DataFrame:
    """Per model and day: rows, positive labels, label rate, mean score and their
    gap (mean score minus label rate), to watch a stored model's calibration
    drift over time.

    ``scores`` holds one row per (model, user_session, product_id) and ``days``
    one row per (user_session, product_id), so the join does not fan out; the
    (model, day) groups are few and aggregate map-side first.
    """
    s = scores.where(F.col("score").isNotNull()).join(days, ["user_session", "product_id"])
    out = s.groupBy("model_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("label").cast("bigint").alias("n_positive"),
        F.avg("score").alias("mean_score"))
    return out.select("model_id", "day", "n_rows", "n_positive",
                      safe_ratio("n_positive", "n_rows").alias("label_rate"), "mean_score",
                      (F.col("mean_score") - safe_ratio("n_positive", "n_rows")).alias("score_gap"))
