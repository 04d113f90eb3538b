"""Modelling jobs: splits, rebalancing, preprocessing fits, the three classifiers, adaptation to the later
period and model interpretation. Each job takes a session and the folder of health-record tables.

Rows are the patient-period datasets (DS1 earlier, DS2 later). DS1 is split 80/20 by a seeded stratified
rule, DS2 by holding out its latest fifth. Training rows get extra copies of positives; preprocessing is
fitted on them; thresholds are tuned on DS1_Test, where they are also reported (by definition).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassificationModel, MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clinical import DEFAULT_TARGET
from riskloom.operators import binary_metrics as bm
from riskloom.operators import features as fops
from riskloom.operators import models as mops
from riskloom.operators import permutation
from riskloom.operators import profiling as pops
from riskloom.operators import sampling as sops
from riskloom.plans import ehr
from riskloom.plans.evaluation import adaptation_compare, leaderboard
from riskloom.plans.saved_runs import latest_run, record_run, run_of
from riskloom.session import cut_lineage, new_run_dir, side_by_side, use_utc
from riskloom.sources.tables import read_table

KEYS = ["PATIENT", "dataset"]
BASELINES = ("decision_tree", "kernel_svm", "mlp")
DRIFT_TOP = 6


@dataclass
class ModellingData:
    rows: DataFrame                      # period datasets + split + one-hot columns (safe names)
    one_hot: list[str]                   # safe one-hot column names
    display: dict[str, str] = field(default_factory=dict)   # safe name -> feature name
    levels: list[tuple[str, str, str]] = field(default_factory=list)   # column, level, safe name

    def part(self, dataset: str, split: str) -> DataFrame:
        return self.rows.filter((F.col("dataset") == dataset) & (F.col("split") == split))


def _datasets(spark: SparkSession, data_dir: str, target: str, output_dir: str | None = None,
              features: DataFrame | None = None) -> DataFrame:
    """The period datasets, read from the feature table that is written to ``output_dir`` first.

    A feature table that was made for another target is taken as it is, with new labels.
    """
    use_utc(spark)
    if features is not None:
        labels = fops.patient_label(read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "conditions"), target)
        return fops.period_datasets(features.drop("label").join(labels, "PATIENT"))
    path = f"{output_dir or new_run_dir(spark, 'features')}/feature_table"
    ehr.feature_table(spark, data_dir, target).write.mode("overwrite").parquet(path)
    return fops.period_datasets(spark.read.parquet(path))


def ds1_split(ds: DataFrame) -> DataFrame:
    return sops.stratified_split(ds.filter(F.col("dataset") == "DS1"), KEYS).withColumn("method", F.lit("stratified"))


def ds2_split(ds: DataFrame) -> DataFrame:
    return sops.chronological_holdout(ds.filter(F.col("dataset") == "DS2"), KEYS)


def splits(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, output_dir: str | None = None,
           features: DataFrame | None = None) -> DataFrame:
    """DS1 with the stratified split and DS2 with the chronological holdout, materialised."""
    ds = _datasets(spark, data_dir, target, output_dir, features)
    ds = cut_lineage(ds) if features is not None else ds
    return cut_lineage(ds1_split(ds).unionByName(ds2_split(ds)))


def modelling_data(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, output_dir: str | None = None,
                   features: DataFrame | None = None) -> ModellingData:
    patients = read_table(spark, data_dir, "patients")
    levels = fops.one_hot_levels(patients)
    safe = [(col, lvl, f"onehot_{i}") for i, (col, lvl, _) in enumerate(levels)]
    display = {s: name for (_, _, s), (_, _, name) in zip(safe, levels)}
    rows = splits(spark, data_dir, target, output_dir, features).join(fops.one_hot_wide(patients, safe), "PATIENT", "left")
    return ModellingData(cut_lineage(rows), [s for _, _, s in safe], display, safe)


def training_rows(data: ModellingData, dataset: str = "DS1") -> DataFrame:
    return sops.oversample_positives(data.part(dataset, "train"))


@dataclass
class Baselines:
    prep: mops.Preprocessing
    tree: object
    svm: mops.KernelSVM
    mlp: object
    names: list[str]
    levels: list[tuple[str, str, str]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, model: str, df: DataFrame) -> DataFrame:
        return self.score_prepared(model, self.prep.transform(df).select(*df.columns, "features"))

    def score_prepared(self, model: str, x: DataFrame) -> DataFrame:
        """Scores rows that have a ``features`` vector, which is dropped."""
        if model == "kernel_svm":
            return self.svm.score(x)
        fitted = self.tree if model == "decision_tree" else self.mlp
        return mops.probability_of_one(fitted.transform(x)).select(*[c for c in x.columns if c != "features"], "score")


def fit_preprocessing(data: ModellingData, train: DataFrame) -> mops.Preprocessing:
    return mops.fit_preprocessing(train, fops.MODEL_FEATURES, data.one_hot)


def fit_baselines(data: ModellingData, models=BASELINES) -> Baselines:
    train = cut_lineage(training_rows(data, "DS1"))
    prep = fit_preprocessing(data, train)
    x = cut_lineage(prep.transform(train).select("PATIENT", "label", "copy", "features"))
    d = len(prep.feature_names)

    def kernel_svm():
        z = prep.pipeline().transform(train)
        gamma = mops.rbf_gamma(z, [f"z__{f}" for f in prep.feature_names])
        return mops.train_kernel_svm(sops.counted_copies(x), d, gamma)

    trainers = {"decision_tree": lambda: mops.train_tree(x), "kernel_svm": kernel_svm,
                "mlp": lambda: mops.train_mlp(sops.counted_copies(x), d)}
    fitted = dict(zip(models, side_by_side(train.sparkSession, [trainers[model] for model in models])))
    names = [data.display.get(f, f) for f in prep.feature_names]
    return Baselines(prep, *[fitted.get(model) for model in BASELINES], names, data.levels)


def save_baselines(fitted: Baselines, thresholds: dict[str, float], out: str) -> None:
    """Each model under ``out/<model>`` with its preprocessing and threshold."""
    spark = SparkSession.active()
    models = {"decision_tree": fitted.tree, "kernel_svm": fitted.svm, "mlp": fitted.mlp}

    def save(model: str) -> None:
        obj = models[model]
        fitted.prep.save(f"{out}/{model}/preprocessing")
        if model == "kernel_svm":
            obj.save(f"{out}/{model}/classifier")
        else:
            obj.write().overwrite().save(f"{out}/{model}/classifier")
        meta = json.dumps({"threshold": thresholds.get(model), "features": fitted.names, "levels": fitted.levels})
        spark.createDataFrame([(meta,)], "meta STRING").coalesce(1).write.mode("overwrite").json(f"{out}/{model}/meta")

    side_by_side(spark, [partial(save, model) for model in BASELINES if models[model] is not None])


def load_baselines(spark: SparkSession, out: str) -> Baselines:
    """The three models that ``save_baselines`` wrote, with their preprocessing, thresholds and category levels."""
    meta = {model: json.loads(spark.read.json(f"{out}/{model}/meta").first()["meta"]) for model in BASELINES}
    any_meta = meta["mlp"]
    return Baselines(
        mops.load_preprocessing(spark, f"{out}/mlp/preprocessing"),
        DecisionTreeClassificationModel.load(f"{out}/decision_tree/classifier"),
        mops.load_kernel_svm(spark, f"{out}/kernel_svm/classifier"),
        MultilayerPerceptronClassificationModel.load(f"{out}/mlp/classifier"), any_meta["features"],
        [tuple(level) for level in any_meta["levels"]], {model: m["threshold"] for model, m in meta.items()})


def _test_rows(data: ModellingData) -> DataFrame:
    t1 = data.part("DS1", "test").withColumn("split", F.lit("DS1_Test"))
    t2 = data.part("DS2", "test").withColumn("split", F.lit("DS2_Test"))
    return t1.unionByName(t2)


SCORE_COLUMNS = ["PATIENT", "dataset", "split", "label", "score"]


def _train_and_score(spark: SparkSession, data_dir: str, model: str, target: str) -> DataFrame:
    data = modelling_data(spark, data_dir, target)
    fitted = fit_baselines(data, (model,))
    out = new_run_dir(spark, f"train_{model}")
    save_baselines(fitted, {}, out)
    return fitted.score(model, _test_rows(data)).select(*SCORE_COLUMNS)


# -------------------------------------------------------------------------------------- split jobs

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded class-preserving 80/20 split of DS1."""
    return ds1_split(_datasets(spark, data_dir, DEFAULT_TARGET)).select("PATIENT", "dataset", "label", "split")


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """DS2 split with its latest fifth held out (or the stratified fallback)."""
    return ds2_split(_datasets(spark, data_dir, DEFAULT_TARGET)).select(
        "PATIENT", "dataset", "label", "anchor_date", "split", "method")


def _ds1(spark, data_dir):
    return cut_lineage(ehr.period_datasets(spark, data_dir).filter(F.col("dataset") == "DS1"))


def oversample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """DS1 rows with extra copies of positive rows."""
    return sops.oversample_positives(_ds1(spark, data_dir)).select("PATIENT", "dataset", "label", "copy")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of the numeric features (oversampled DS1 by default)."""
    return mops.fit_medians(sops.oversample_positives(_ds1(spark, data_dir)), fops.MODEL_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation of each kept, imputed feature."""
    train = cut_lineage(sops.oversample_positives(_ds1(spark, data_dir)))
    med = {r["feature"]: r["median"] for r in mops.fit_medians(train, fops.MODEL_FEATURES).collect() if r["kept"]}
    return mops.fit_scaling(mops.impute(train, med), list(med))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return mops.class_weights(sops.oversample_positives(_ds1(spark, data_dir)))


# ------------------------------------------------------------------------------------------ models

def train_decision_tree(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Class-balanced depth-6 tree on DS1; scores of DS1 and DS2 test rows."""
    return _train_and_score(spark, data_dir, "decision_tree", target)


def train_kernel_svm(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Class-balanced radial-kernel SVM with calibrated probabilities; scores of the test rows."""
    return _train_and_score(spark, data_dir, "kernel_svm", target)


def train_mlp(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Two-hidden-layer network on DS1; scores of the test rows."""
    return _train_and_score(spark, data_dir, "mlp", target)


def _tuned_thresholds(scored: DataFrame, split: str) -> DataFrame:
    return bm.best_f1_threshold(scored.filter(F.col("split") == split), ["model"]).select("model", "threshold")


def chronic_risk_model_training(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                target: str = DEFAULT_TARGET) -> DataFrame:
    """Train the three baselines on DS1 to predict ``target`` and report metrics per model and split.

    Writes under ``output_dir``: the feature table, every fitted model with its preprocessing and
    threshold, and the scored DS1_Test and DS2_Test rows.
    """
    out = output_dir or new_run_dir(spark, "chronic_risk_model_training")
    return _train_and_report(spark, data_dir, modelling_data(spark, data_dir, target, out), out, target)


def _train_and_report(spark: SparkSession, data_dir: str, data: ModellingData, out: str, target: str) -> DataFrame:
    fitted = fit_baselines(data)
    evaluated = _score_splits(data, fitted)
    evaluated.write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    report = leaderboard_with_counts(scored)
    thresholds = {r["model"]: r["threshold"] for r in
                  report.filter(F.col("split") == "DS1_Test").select("model", "threshold").collect()}
    save_baselines(fitted, thresholds, f"{out}/models")
    record_run(spark, "chronic_risk_model_training", data_dir, target, out)
    return report


def _trained(spark: SparkSession, data_dir: str, target: str) -> tuple[str, ModellingData | None]:
    """Folder of the last training run. Where there is none, one is made, and the data that it was made from comes with it."""
    run = latest_run(spark, "chronic_risk_model_training", data_dir, target)
    if run:
        return run, None
    run = new_run_dir(spark, "chronic_risk_model_training")
    data = modelling_data(spark, data_dir, target, run)
    _train_and_report(spark, data_dir, data, run, target)
    return run, data


DISEASES = ("has_hypertension", "has_diabetes", "has_obesity")
DISEASE_COLUMNS = ["target", "model", "split", "n_rows", "positives", "threshold", *bm.METRIC_COLUMNS, "auc", "auc_rank"]


def disease_risk_models(spark: SparkSession, data_dir: str, targets: Sequence[str] = DISEASES,
                        output_dir: str | None = None) -> DataFrame:
    """The whole training job for each disease, from features that are built once; one report for all.

    Models, preprocessing, thresholds and scored rows of each target lie in a folder of its name under ``output_dir``. A
    target whose DS1 training rows hold one class is left out.
    """
    out = output_dir or new_run_dir(spark, "disease_risk_models")
    ehr.feature_table(spark, data_dir).write.mode("overwrite").parquet(f"{out}/feature_table")
    features = spark.read.parquet(f"{out}/feature_table")

    def train(target: str) -> str | None:
        data = modelling_data(spark, data_dir, target, features=features)
        if data.part("DS1", "train").select("label").distinct().count() < 2:
            return None
        report = _train_and_report(spark, data_dir, data, f"{out}/{target}", target)
        positives = spark.read.parquet(f"{out}/{target}/scored").groupBy("model", "split").agg(
            F.count_if(F.col("label") == 1).alias("positives"))
        report.join(positives, ["model", "split"]).withColumn("target", F.lit(target)).select(*DISEASE_COLUMNS).write.mode(
            "overwrite").parquet(f"{out}/{target}/report")
        return f"{out}/{target}/report"

    reports = [path for path in side_by_side(spark, [partial(train, target) for target in dict.fromkeys(targets)]) if path]
    if reports:
        return spark.read.parquet(*reports)
    kinds = dict.fromkeys(DISEASE_COLUMNS, "double") | dict.fromkeys(("target", "model", "split"), "string") | {
        "n_rows": "long", "positives": "long", "auc_rank": "int"}
    return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def scores_of_all(fitted: Baselines, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``model, score, threshold, predicted`` by each saved model, beside the columns to keep."""
    scored = None
    for model in BASELINES:
        threshold = F.lit(fitted.thresholds[model])
        part = fitted.score(model, rows).select(*keep, F.lit(model).alias("model"), "score", threshold.alias("threshold"),
                                                (F.col("score") >= threshold).cast("int").alias("predicted"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def saved_model_scoring(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                        output_dir: str | None = None) -> DataFrame:
    """Scores and predicted classes of all later-period patients by the models of the last training run.

    Nothing is fitted: missing features take the saved medians, and a race or ethnicity that the models don't know sets
    none of their flags. Only where no run was saved, one is made first. The rows are also written to ``output_dir``.
    """
    run, data = _trained(spark, data_dir, target)
    fitted = load_baselines(spark, f"{run}/models")
    if data:
        rows = data.rows.filter(F.col("dataset") == "DS2")
    else:
        rows = ehr.period_datasets(spark, data_dir, target).filter(F.col("dataset") == "DS2").drop("label")
        flags = fops.one_hot_wide(read_table(spark, data_dir, "patients"), fitted.levels)
        rows = cut_lineage(rows.join(flags, "PATIENT", "left"))
    scored = scores_of_all(fitted, rows, ["PATIENT"]).select(
        "PATIENT", "model", "score", "threshold", "predicted")
    path = f"{output_dir or new_run_dir(spark, 'saved_model_scoring')}/scored"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fitted_model_evaluation(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                            output_dir: str | None = None) -> DataFrame:
    """Confusion counts and AUC of the saved baseline and adapted models, each at its own threshold.

    Everything comes from the scores and thresholds that the last training and adaptation runs wrote. ROC points of the
    baselines on DS1_Test and of all five models on DS2_Test go to ``roc_points`` under ``output_dir``.
    """
    # Adaptation trains the baselines where none are saved, from the features that it needs anyway.
    adapted = run_of(continual_learning_adaptation, spark, data_dir, target)
    trained = run_of(chronic_risk_model_training, spark, data_dir, target)
    name = F.create_map(*[F.lit(x) for pair in VARIANTS.items() for x in pair])[F.col("model")]
    after = spark.read.parquet(f"{adapted}/scored").filter(
        F.col("model").isin(*ADAPTED) & (F.col("split") == "DS2_Test")).withColumn("model", name)
    before = spark.read.parquet(f"{trained}/scored").filter(F.col("split").isin("DS1_Train", "DS1_Test", "DS2_Test"))
    scored = cut_lineage(before.unionByName(after))
    thresholds = list(load_baselines(spark, f"{trained}/models").thresholds.items())
    thresholds += [(row["variant"], row["threshold"]) for row in spark.read.parquet(f"{adapted}/report").collect()
                   if row["variant"] in [VARIANTS[model] for model in ADAPTED]]
    own = F.create_map(*[F.lit(x) for pair in thresholds for x in pair])[F.col("model")]
    groups = ["model", "split"]
    out = output_dir or new_run_dir(spark, "fitted_model_evaluation")
    charted = scored.filter((F.col("split") == "DS2_Test") | (F.col("split") == "DS1_Test"))
    bm.roc_curve(charted, groups).write.mode("overwrite").parquet(f"{out}/roc_points")
    counts = bm.confusion_matrix(scored.withColumn("threshold", own), [*groups, "threshold"], "threshold")
    return counts.join(bm.roc_auc(scored, groups), groups).select(
        *groups, "positives", "negatives", "threshold", "tp", "fp", "fn", "tn", "auc")


def _score_splits(data: ModellingData, fitted: Baselines, models=BASELINES) -> DataFrame:
    """Every model's scores on DS1 / DS2 train and test rows: one scoring pass per model."""
    name = (F.concat(F.col("dataset"), F.lit("_"), F.when(F.col("split") == "train", F.lit("Train"))
                     .otherwise(F.lit("Test"))))
    tagged = data.rows.withColumn("split", name)
    rows = None
    for model in models:
        s = fitted.score(model, tagged).select(F.lit(model).alias("model"), *SCORE_COLUMNS)
        rows = s if rows is None else rows.unionByName(s)
    return rows


def leaderboard_with_counts(scored: DataFrame, splits_=("DS1_Train", "DS1_Test", "DS2_Test"),
                            tuning: str = "DS1_Test") -> DataFrame:
    board = leaderboard(scored, models=list(BASELINES), splits=list(splits_), tuning_split=tuning)
    counts = scored.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n_rows"))
    return board.join(counts, ["model", "split"], "left").select(
        "model", "split", F.col("n_rows").cast("long"), "threshold", *bm.METRIC_COLUMNS, "auc", "auc_rank")


# ------------------------------------------------------------------------------------ ageing of models

TRAIN_UNTIL = (2015, 2018, 2021)
# One patient in so many is never trained on.
HELD_OUT = 5


def yearly_features(spark: SparkSession, data_dir: str, levels: list[tuple[str, str, str]],
                    target: str = DEFAULT_TARGET) -> DataFrame:
    """One row per patient and calendar year (UTC) with readings: that year's vitals, what is known of the patient, and ``held_out``."""
    patients = read_table(spark, data_dir, "patients")
    readings = fops.classify_measurements(read_table(spark, data_dir, "observations")).withColumn("period", F.year("ts"))
    people = (fops.demographic_features(patients).join(fops.one_hot_wide(patients, levels), "PATIENT")
              .join(fops.patient_label(patients, read_table(spark, data_dir, "conditions"), target), "PATIENT"))
    held_out = F.pmod(F.xxhash64(F.lit(mops.SEED), "PATIENT"), F.lit(HELD_OUT)) == 0
    return fops.measurement_features_wide(readings).withColumnRenamed("period", "year").join(people, "PATIENT").withColumn(
        "held_out", held_out)


def risk_model_backtest(spark: SparkSession, data_dir: str, train_until: Sequence[int] = TRAIN_UNTIL,
                        target: str = DEFAULT_TARGET, output_dir: str | None = None) -> DataFrame:
    """AUC of models that know the years up to a date, in that year and each later one, on patients they never saw.

    Writes ``yearly_features`` and the held-out rows with their scores as ``scored/<train_until>`` under ``output_dir`` (a fresh
    folder below the checkpoint root by default). Dates up to which the training rows hold one class are left out.
    """
    use_utc(spark)
    out = output_dir or new_run_dir(spark, "risk_model_backtest")
    levels = [(column, level, f"onehot_{i}") for i, (column, level, _) in enumerate(
        fops.one_hot_levels(read_table(spark, data_dir, "patients")))]
    yearly_features(spark, data_dir, levels, target).write.mode("overwrite").parquet(f"{out}/yearly_features")
    rows = spark.read.parquet(f"{out}/yearly_features")
    flags = [flag for _, _, flag in levels]

    def test(until: int) -> str | None:
        known = rows.where(~F.col("held_out") & (F.col("year") <= until))
        if known.select("label").distinct().count() < 2:
            return None
        fitted = fit_baselines(ModellingData(known.withColumns({"dataset": F.lit("DS1"), "split": F.lit("train")}), flags))
        later = rows.where(F.col("held_out") & (F.col("year") >= until))
        scored = [fitted.score(model, later).select(
            F.lit(until).alias("train_until"), F.lit(model).alias("model"), F.col("year").alias("test_year"), "PATIENT", "label",
            "score") for model in BASELINES]
        reduce(DataFrame.unionByName, scored).write.mode("overwrite").parquet(f"{out}/scored/{until}")
        return f"{out}/scored/{until}"

    written = [path for path in side_by_side(spark, [partial(test, until) for until in dict.fromkeys(train_until)]) if path]
    if not written:
        return spark.createDataFrame([], "train_until int, model string, test_year int, n_rows long, positives long, auc double")
    groups = ["train_until", "model", "test_year"]
    return bm.roc_auc(spark.read.parquet(*written), groups).select(
        *groups, (F.col("positives") + F.col("negatives")).alias("n_rows"), "positives", "auc")


# ------------------------------------------------------------------------------------ adaptation

# Names of the models in the comparison of adapted models with their baselines.
VARIANTS = {"decision_tree": "baseline_tree", "tree_replay": "replay_tree", "mlp": "baseline_mlp",
            "mlp_warm_start": "warm_start_mlp"}
ADAPTED = ("tree_replay", "mlp_warm_start")


def _adapt(spark: SparkSession, data_dir: str, out: str, warm_start: bool = True, replay: bool = True,
           target: str = DEFAULT_TARGET):
    """Fit the requested adaptations; each saves its model and preprocessing under ``out``.

    The baselines to start from are those of the last training run.
    """
    run, data = _trained(spark, data_dir, target) if warm_start else (None, None)
    data = data or modelling_data(spark, data_dir, target)
    fitted = load_baselines(spark, f"{run}/models") if warm_start else None
    ds2_train = cut_lineage(training_rows(data, "DS2"))

    def continued():
        # DS1 preprocessing frozen; a new network starts from a copy of the DS1 weights.
        warm_x = cut_lineage(fitted.prep.transform(sops.counted_copies(ds2_train)).select("label", "copies", "features"))
        warm = mops.train_mlp(warm_x, len(fitted.prep.feature_names), mops.WARM_START_ITERATIONS,
                              initial_weights=fitted.mlp.weights)
        warm.write().overwrite().save(f"{out}/mlp_warm_start/classifier")
        fitted.prep.save(f"{out}/mlp_warm_start/preprocessing")
        return warm

    def replayed():
        # Oversampled DS1 train plus two copies of oversampled DS2 train; preprocessing refitted.
        both = ds2_train.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("replica")).drop("replica")
        training_rows(data, "DS1").unionByName(both).write.mode("overwrite").parquet(f"{out}/replay_training_set")
        replay_set = spark.read.parquet(f"{out}/replay_training_set")
        replay_prep = fit_preprocessing(data, replay_set)
        tree = mops.train_tree(replay_prep.transform(replay_set).select("PATIENT", "label", "features"))
        tree.write().overwrite().save(f"{out}/tree_replay/classifier")
        replay_prep.save(f"{out}/tree_replay/preprocessing")
        return replay_prep, tree

    warm, (replay_prep, tree) = side_by_side(spark, [continued if warm_start else lambda: None,
                                                     replayed if replay else lambda: (None, None)])
    return data, fitted, warm, replay_prep, tree


def _adapted_scores(data, fitted, warm, replay_prep, tree, parts) -> DataFrame:
    rows = None
    for name, df in parts.items():
        tagged = df.withColumn("split", F.lit(name))
        cols = tagged.columns
        w = mops.probability_of_one(warm.transform(fitted.prep.transform(tagged))).select(*cols, "score")
        t = mops.probability_of_one(tree.transform(replay_prep.transform(tagged))).select(*cols, "score")
        for model, s in (("mlp_warm_start", w), ("tree_replay", t)):
            s = s.select(F.lit(model).alias("model"), *SCORE_COLUMNS)
            rows = s if rows is None else rows.unionByName(s)
    return rows


def warm_start_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DS1 network continued on oversampled DS2 training rows; scores of DS2 test rows."""
    out = new_run_dir(spark, "warm_start_mlp")
    data, fitted, warm, _, _ = _adapt(spark, data_dir, out, warm_start=True, replay=False)
    test = data.part("DS2", "test")
    return mops.probability_of_one(warm.transform(fitted.prep.transform(test))).select(
        "PATIENT", "dataset", "label", "score")


def replay_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh tree on replayed DS1 plus doubled DS2 training rows; scores of DS2 test rows."""
    out = new_run_dir(spark, "replay_retrain")
    data, _, _, replay_prep, tree = _adapt(spark, data_dir, out, warm_start=False, replay=True)
    test = data.part("DS2", "test")
    return mops.probability_of_one(tree.transform(replay_prep.transform(test))).select(
        "PATIENT", "dataset", "label", "score")


def continual_learning_adaptation(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                  target: str = DEFAULT_TARGET) -> DataFrame:
    """Baselines of the last training run against their DS2-adapted versions on DS2_Test."""
    out = output_dir or new_run_dir(spark, "continual_learning_adaptation")
    data, fitted, warm, replay_prep, tree = _adapt(spark, data_dir, out, target=target)
    parts = {"DS1_Test": data.part("DS1", "test"), "DS2_Train": data.part("DS2", "train"),
             "DS2_Test": data.part("DS2", "test")}
    base = None
    for name, df in parts.items():
        tagged = df.withColumn("split", F.lit(name))
        for model in ("decision_tree", "mlp"):
            s = fitted.score(model, tagged).select(F.lit(model).alias("model"), *SCORE_COLUMNS)
            base = s if base is None else base.unionByName(s)
    scored = base.unionByName(_adapted_scores(data, fitted, warm, replay_prep, tree, parts))
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    cmp = adaptation_compare(spark.read.parquet(f"{out}/scored"))
    variant = F.create_map(*[F.lit(x) for pair in VARIANTS.items() for x in pair])
    cmp.select(variant[F.col("model")].alias("variant"), "threshold", "accuracy", "precision", "recall", "f1",
               "auc", "auc_before").write.mode("overwrite").parquet(f"{out}/report")
    record_run(spark, "continual_learning_adaptation", data_dir, target, out)
    return spark.read.parquet(f"{out}/report")


# -------------------------------------------------------------------------------- interpretation

def _tree_and_names(spark, data_dir):
    data = modelling_data(spark, data_dir)
    fitted = fit_baselines(data, ("decision_tree",))
    return data, fitted


def feature_importance(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` features of the DS1 tree by impurity importance."""
    _, fitted = _tree_and_names(spark, data_dir)
    return mops.top_importances(spark, fitted.tree, fitted.names, n)


def permutation_importance(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                           rounds: int = permutation.ROUNDS, seed: int = permutation.SEED) -> DataFrame:
    """How much the DS1_Test AUC of each saved model drops when a feature's values are exchanged among the rows.

    The models are those of the last training run; one is made only where none was saved. All flags of a race or
    ethnicity are exchanged together.
    """
    run, data = _trained(spark, data_dir, target)
    fitted = load_baselines(spark, f"{run}/models")
    if data:
        rows = data.part("DS1", "test")
    else:
        test = splits(spark, data_dir, target).filter((F.col("dataset") == "DS1") & (F.col("split") == "test"))
        rows = test.join(fops.one_hot_wide(read_table(spark, data_dir, "patients"), fitted.levels), "PATIENT", "left")
    place = {name: i for i, name in enumerate(fitted.prep.feature_names)}
    features = {name: [place[name]] if name in place else [] for name in fops.MODEL_FEATURES}
    features |= {column: [place[flag] for of, _, flag in fitted.levels if of == column] for column in ("RACE", "ETHNICITY")}
    return permutation.permutation_importance(
        fitted.prep.transform(rows), features, {model: partial(fitted.score_prepared, model) for model in BASELINES},
        rounds=rounds, seed=seed)


def tree_rules(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """The DS1 tree's nodes down to ``max_depth``."""
    _, fitted = _tree_and_names(spark, data_dir)
    path = f"{new_run_dir(spark, 'tree_rules')}/decision_tree"
    fitted.tree.write().overwrite().save(path)
    return mops.tree_nodes(spark, path, fitted.names, max_depth)


def top_feature_drift(spark: SparkSession, data_dir: str, top: int = DRIFT_TOP) -> DataFrame:
    """Density histograms of the tree's most important features, DS1 against DS2, auto-binned."""
    data, fitted = _tree_and_names(spark, data_dir)
    ranked = sorted(mops.importances(fitted.tree, fitted.prep.feature_names), key=lambda t: (-t[1], t[0]))[:top]
    chosen = [f for f, _ in ranked]
    hist = pops.auto_bin_histogram(data.rows, chosen)
    label = F.create_map(*[x for f in chosen for x in (F.lit(f), F.lit(data.display.get(f, f)))])
    return hist.withColumn("feature", label[F.col("feature")])
