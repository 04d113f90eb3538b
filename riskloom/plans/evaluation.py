"""Classifier evaluation jobs over ``model_scores`` (row_id, model, split, label, score).

Groups are ``(model, split)``; DS1 is the earlier period and DS2 the later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import binary_metrics as bm
from riskloom.sources.tables import read_table

GROUPS = ["model", "split"]
BASELINE_MODELS = ["decision_tree", "kernel_svm", "mlp"]
LEADERBOARD_SPLITS = ["DS1_Train", "DS1_Test", "DS2_Test"]
TUNING_SPLIT = "DS1_Test"
# Adapted model -> the baseline it was adapted from.
ADAPTED_FROM = {"tree_replay": "decision_tree", "mlp_warm_start": "mlp"}


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def score_with_threshold(spark: SparkSession, data_dir: str, threshold: float = bm.DEFAULT_THRESHOLD) -> DataFrame:
    """Predicted class per scored row."""
    return bm.score_with_threshold(_scores(spark, data_dir), threshold).select(
        "row_id", "model", "split", "label", "score", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = bm.DEFAULT_THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn per model and split."""
    return bm.confusion_matrix(_scores(spark, data_dir), GROUPS, threshold)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = bm.DEFAULT_THRESHOLD) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1, macro F1 per model and split."""
    return bm.classification_metrics(_scores(spark, data_dir), GROUPS, threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model and split, ties counting half."""
    return bm.roc_auc(_scores(spark, data_dir), GROUPS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model and split."""
    return bm.roc_curve(_scores(spark, data_dir), GROUPS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising grid threshold per model and split."""
    return bm.best_f1_threshold(_scores(spark, data_dir), GROUPS)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed positive rate in each score decile per model and split."""
    return bm.calibration(_scores(spark, data_dir), GROUPS)


def leaderboard(scores: DataFrame, models=BASELINE_MODELS, splits=LEADERBOARD_SPLITS,
                tuning_split: str = TUNING_SPLIT) -> DataFrame:
    """Metrics of each model on each split at the threshold tuned on ``tuning_split``; AUC rank there.

    The rank is a window over at most one row per model (the tuning split's AUCs), never over scores.
    """
    scores = scores.filter(F.col("model").isin(list(models)))
    tuned = bm.best_f1_threshold(scores.filter(F.col("split") == tuning_split), ["model"]).select(
        "model", "threshold")
    evaluated = bm.evaluate_at_thresholds(scores.filter(F.col("split").isin(list(splits))), tuned, GROUPS,
                                          ["model"])
    ranks = (evaluated.filter(F.col("split") == tuning_split)
             .select("model", F.rank().over(Window.orderBy(F.desc_nulls_last("auc"), "model"))
                     .cast("int").alias("auc_rank")))
    out = evaluated.join(ranks, "model", "left").withColumn(
        "auc_rank", F.when(F.col("split") == tuning_split, F.col("auc_rank")))
    return out.select("model", "split", "threshold", *bm.METRIC_COLUMNS, "auc", "auc_rank")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline models on DS1_Train, DS1_Test and DS2_Test at DS1_Test-tuned thresholds."""
    return leaderboard(_scores(spark, data_dir))


def gap_from_leaderboard(board: DataFrame) -> DataFrame:
    """Train minus test accuracy and F1 per model, picked by split name."""
    train = board.filter(F.col("split") == "DS1_Train").select(
        "model", F.col("accuracy").alias("train_accuracy"), F.col("f1").alias("train_f1"))
    test = board.filter(F.col("split") == "DS1_Test").select(
        "model", F.col("accuracy").alias("test_accuracy"), F.col("f1").alias("test_f1"))
    j = train.join(test, "model", "inner")
    return j.select("model", "train_accuracy", "test_accuracy",
                    (F.col("train_accuracy") - F.col("test_accuracy")).alias("accuracy_gap"),
                    "train_f1", "test_f1", (F.col("train_f1") - F.col("test_f1")).alias("f1_gap"))


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overfitting per baseline model: DS1 train minus test accuracy and F1."""
    return gap_from_leaderboard(model_leaderboard(spark, data_dir))


def auc_shift(scores: DataFrame, models=BASELINE_MODELS) -> DataFrame:
    auc = bm.roc_auc(scores.filter(F.col("model").isin(list(models))
                                   & F.col("split").isin("DS1_Test", "DS2_Test")), GROUPS)
    wide = auc.groupBy("model").agg(F.max(F.when(F.col("split") == "DS1_Test", F.col("auc"))).alias("auc_ds1"),
                                    F.max(F.when(F.col("split") == "DS2_Test", F.col("auc"))).alias("auc_ds2"))
    return wide.select("model", "auc_ds1", "auc_ds2", (F.col("auc_ds2") - F.col("auc_ds1")).alias("change"))


def temporal_auc_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline's AUC on earlier-period against later-period test rows."""
    return auc_shift(_scores(spark, data_dir))


def adaptation_compare(scores: DataFrame, adapted_from: dict[str, str] | None = None,
                       baseline_tuning: str = "DS1_Test", adapted_tuning: str = "DS2_Train",
                       test_split: str = "DS2_Test") -> DataFrame:
    """Baselines and their adapted versions on ``test_split`` with AUC before and after adaptation.

    Baselines keep their thresholds tuned on ``baseline_tuning``; adapted models tune on their own
    ``adapted_tuning`` rows.
    """
    adapted_from = adapted_from or ADAPTED_FROM
    spark = scores.sparkSession
    pairs = spark.createDataFrame([(m, m) for m in sorted(set(adapted_from.values()))]
                                  + sorted(adapted_from.items()), "model STRING, baseline STRING")
    tune = scores.join(F.broadcast(pairs), "model", "inner").filter(
        ((F.col("model") == F.col("baseline")) & (F.col("split") == baseline_tuning))
        | ((F.col("model") != F.col("baseline")) & (F.col("split") == adapted_tuning)))
    tuned = bm.best_f1_threshold(tune, ["model"]).select("model", "threshold")
    test = scores.filter(F.col("split") == test_split).join(F.broadcast(pairs.select("model")), "model", "inner")
    ev = bm.evaluate_at_thresholds(test, tuned, ["model"], ["model"])
    before = ev.select(F.col("model").alias("baseline"), F.col("auc").alias("auc_before"))
    out = ev.join(F.broadcast(pairs), "model", "inner").join(before, "baseline", "left")
    return out.select("model", "threshold", "accuracy", "precision", "recall", "f1", "auc", "auc_before")


def continual_learning_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline tree and network against their adapted versions on DS2_Test."""
    return adaptation_compare(_scores(spark, data_dir))
