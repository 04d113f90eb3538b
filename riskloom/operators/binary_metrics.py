"""Evaluation of binary classifiers from a table of (group keys, label, score).

All groups are evaluated together by grouped aggregation: thresholds become per-row comparisons,
ROC statistics come from per-distinct-score counts with distributed running sums, and nothing is
collected to the driver. Rows with a null score take part in no metric, but their group still appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.running import running_sums
from riskloom.session import reuse

DEFAULT_THRESHOLD = 0.5
GRID_START, GRID_STOP, GRID_STEPS = 0.2, 0.8, 30


def threshold_grid(start: float = GRID_START, stop: float = GRID_STOP, steps: int = GRID_STEPS) -> list[float]:
    """Evenly spaced thresholds k * ((stop - start) / steps) + start, k = 0..steps, in double arithmetic."""
    step = (stop - start) / steps
    return [k * step + start for k in range(steps + 1)]


def _div(num: Column, den: Column) -> Column:
    """num / den with 0 for 0 / 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def score_with_threshold(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, score: str = "score",
                         out: str = "predicted") -> DataFrame:
    """Class 1 when the score reaches the threshold (equality counts), null when the score is null."""
    return scores.withColumn(out, F.when(F.col(score).isNotNull(),
                                         (F.col(score) >= F.lit(threshold)).cast("int")))


def confusion_matrix(scores: DataFrame, groups: Sequence[str], threshold: float | str = DEFAULT_THRESHOLD,
                     label: str = "label", score: str = "score") -> DataFrame:
    """tp, fp, fn, tn per group; ``threshold`` is a number or the name of a per-row threshold column."""
    groups = list(groups)
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold)
    pred = F.col(score) >= t
    scored = F.col(score).isNotNull()
    pos = F.col(label) == 1
    neg = F.col(label) == 0
    return scores.groupBy(*groups).agg(
        F.count_if(scored & pos & pred).alias("tp"), F.count_if(scored & neg & pred).alias("fp"),
        F.count_if(scored & pos & ~pred).alias("fn"), F.count_if(scored & neg & ~pred).alias("tn"))


def metrics_from_confusion(conf: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1 and macro F1 from the four counts (0/0 is 0)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    p, n = tp + fn, tn + fp
    rec1, rec0 = _div(tp, p), _div(tn, n)
    present_true = (p > 0).cast("int") + (n > 0).cast("int")
    balanced = _div(F.when(p > 0, rec1).otherwise(0.0) + F.when(n > 0, rec0).otherwise(0.0), present_true)
    f1_1 = _div(2 * tp, 2 * tp + fp + fn)
    f1_0 = _div(2 * tn, 2 * tn + fn + fp)
    has1 = (p > 0) | ((tp + fp) > 0)
    has0 = (n > 0) | ((tn + fn) > 0)
    macro = _div(F.when(has1, f1_1).otherwise(0.0) + F.when(has0, f1_0).otherwise(0.0),
                 has1.cast("int") + has0.cast("int"))
    return conf.select("*", _div(tp + tn, rows).alias("accuracy"), balanced.alias("balanced_accuracy"),
                       _div(tp, tp + fp).alias("precision"), rec1.alias("recall"), f1_1.alias("f1"),
                       macro.alias("macro_f1"))


METRIC_COLUMNS = ["accuracy", "balanced_accuracy", "precision", "recall", "f1", "macro_f1"]


def classification_metrics(scores: DataFrame, groups: Sequence[str], threshold: float | str = DEFAULT_THRESHOLD,
                           label: str = "label", score: str = "score") -> DataFrame:
    conf = confusion_matrix(scores, groups, threshold, label, score)
    return metrics_from_confusion(conf).select(*groups, *METRIC_COLUMNS)


def _score_counts(scores: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score (ties collapsed before any ordering).

    The only pass over the scored rows; a null score forms its own row so that groups without scores
    are still known. The result (one row per distinct score) is kept for reuse, since the running sums
    read it several times.
    """
    return reuse(scores.groupBy(*groups, score)
                       .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def roc_auc(scores: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N); null without both classes."""
    groups = list(groups)
    all_counts = _score_counts(scores, groups, label, score)
    counts = running_sums(all_counts.filter(F.col(score).isNotNull()), groups, score, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = counts.groupBy(*groups).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                      F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_area"))
    all_groups = all_counts.select(*groups).distinct()
    out = all_groups.join(agg, groups, "left").select(
        *groups, F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), "_area")
    return out.select(*groups, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_area") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def roc_curve(scores: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct score by descending threshold, after a (0, 0) point; one-class groups skipped."""
    groups = list(groups)
    counts = (_score_counts(scores, groups, label, score).filter(F.col(score).isNotNull())
              .withColumn("_one", F.lit(1)))
    cum = running_sums(counts, groups, score, ["pos", "neg", "_one"], descending=True)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    both = totals.filter((F.col("_P") > 0) & (F.col("_N") > 0))
    pts = cum.join(both, groups, "inner").select(
        *groups, F.col("cum__one").cast("int").alias("point"), F.col(score).alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"), (F.col("cum_pos") / F.col("_P")).alias("tpr"))
    origin = both.select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                         F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def best_f1_threshold(scores: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score",
                      grid: Sequence[float] | None = None, fallback: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The grid threshold with the highest positive-class F1 per group (ties to the lowest).

    Each row is placed by how many grid thresholds it reaches, so the work is one aggregate of
    ``groups x (grid + 1)`` counts; a group with one true class or no scored rows gets ``fallback``.
    """
    groups = list(groups)
    grid = list(grid) if grid is not None else threshold_grid()
    reached = sum((F.col(score) >= F.lit(t)).cast("int") for t in grid)
    # One pass over the scored rows; null scores keep their group known but count nowhere.
    all_counts = reuse(scores.withColumn("_reached", reached).groupBy(*groups, "_reached")
                             .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                  F.count_if(F.col(label) == 0).alias("_neg")))
    counts = all_counts.filter(F.col("_reached").isNotNull())
    grid_rows = F.array(*[F.struct(F.lit(k).alias("_k"), F.lit(float(t)).alias("threshold"))
                          for k, t in enumerate(grid)])
    totals = counts.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    per_t = (counts.select("*", F.inline(grid_rows))
             .groupBy(*groups, "_k", "threshold")
             .agg(F.sum(F.when(F.col("_reached") > F.col("_k"), F.col("_pos")).otherwise(0)).alias("_tp"),
                  F.sum(F.when(F.col("_reached") > F.col("_k"), F.col("_neg")).otherwise(0)).alias("_fp"))
             .join(totals, groups, "inner"))
    f1 = _div(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + (F.col("_P") - F.col("_tp")))
    best = per_t.withColumn("_f1", f1).groupBy(*groups).agg(
        F.max_by(F.struct("threshold", "_f1"), F.struct(F.col("_f1"), -F.col("_k"))).alias("_best"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    all_groups = all_counts.select(*groups).distinct()
    return all_groups.join(best, groups, "left").select(
        *groups, F.when(ok, F.col("_best.threshold")).otherwise(F.lit(fallback)).alias("threshold"),
        F.when(ok, F.col("_best._f1")).alias("f1"))


def evaluate_at_thresholds(scores: DataFrame, thresholds: DataFrame, groups: Sequence[str], join_on: Sequence[str],
                           label: str = "label", score: str = "score") -> DataFrame:
    """Classification metrics and AUC per group, each group scored at the threshold joined on ``join_on``."""
    groups = list(groups)
    with_t = scores.join(F.broadcast(thresholds.select(*join_on, F.col("threshold").alias("_t"))), list(join_on),
                         "inner")
    conf = confusion_matrix(with_t, groups + ["_t"], "_t", label, score)
    mets = metrics_from_confusion(conf).withColumnRenamed("_t", "threshold")
    auc = roc_auc(scores, groups, label, score).select(*groups, "auc")
    return mets.join(auc, groups, "left")


def calibration(scores: DataFrame, groups: Sequence[str], bins: int = 10, label: str = "label",
                score: str = "score") -> DataFrame:
    """Mean score against observed positive rate in each score quantile bin; equal scores share a bin.

    A row's bin is ``1 + floor(bins * rows with a lower score / rows)`` of its group. Null scores are left out.
    """
    groups = list(groups)
    counts = scores.filter(F.col(score).isNotNull()).groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 1).alias("_pos"))
    totals = counts.groupBy(*groups).agg(F.sum("_rows").alias("_all"))
    placed = running_sums(counts, groups, score, ["_rows"]).join(F.broadcast(totals), groups)
    place = F.floor(bins * (F.col("cum__rows") - F.col("_rows")) / F.col("_all")) + 1
    return (placed.groupBy(*groups, place.cast("int").alias("decile"))
            .agg(F.sum("_rows").alias("rows"), F.min(score).alias("min_score"), F.max(score).alias("max_score"),
                 (F.sum(F.col(score) * F.col("_rows")) / F.sum("_rows")).alias("mean_score"),
                 F.sum("_pos").alias("positives"), (F.sum("_pos") / F.sum("_rows")).alias("positive_rate")))
