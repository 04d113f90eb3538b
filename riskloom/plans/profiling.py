"""Profiling jobs over the health-record tables and the DS1 / DS2 modelling datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as fops
from riskloom.operators import profiling as ops
from riskloom.plans import ehr
from riskloom.session import cut_lineage, new_run_dir
from riskloom.sources.tables import EHR_TABLES, read_table, read_tables

# Mean vitals charted per class and period.
HISTOGRAM_FEATURES = ["mean_weight", "mean_height", "mean_bmi", "mean_dbp", "mean_sbp", "mean_heart_rate"]
# Mean vitals compared between the periods.
DRIFT_FEATURES = ["mean_bmi", "mean_sbp", "mean_dbp", "mean_heart_rate"]
CORRELATION_FEATURES = fops.MODEL_FEATURES


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, EHR_TABLES)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and key-like column names of each health-record table."""
    return ops.table_inventory(_tables(spark, data_dir))


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value overlap of every shared key-like column between table pairs."""
    return ops.join_key_discovery(_tables(spark, data_dir))


def ehr_relational_map(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Best shared key and its overlap for every table pair.

    Writes ``table_inventory``, ``join_key_discovery`` and ``strongest_join_paths`` under ``output_dir``
    (a fresh folder below the checkpoint root by default).
    """
    out = output_dir or new_run_dir(spark, "ehr_relational_map")
    tables = _tables(spark, data_dir)
    ops.table_inventory(tables).write.mode("overwrite").parquet(f"{out}/table_inventory")
    ops.join_key_discovery(tables).write.mode("overwrite").parquet(f"{out}/join_key_discovery")
    edges = ops.best_join_keys(spark.read.parquet(f"{out}/join_key_discovery"))
    ops.strongest_join_paths(edges).write.mode("overwrite").parquet(f"{out}/strongest_join_paths")
    return edges


def strongest_join_paths(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The strongest table-to-table join paths by key overlap."""
    return ops.strongest_join_paths(ops.best_join_keys(join_key_discovery(spark, data_dir)), top)


def join_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled table-by-table overlap of the best shared key."""
    return ops.join_overlap_matrix(ops.best_join_keys(join_key_discovery(spark, data_dir)), EHR_TABLES)


def approx_join_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best key and overlap per table pair estimated from theta sketches."""
    return ops.approx_join_key_overlap(_tables(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every column of the patient table."""
    return ops.describe_columns(read_table(spark, data_dir, "patients"))


def _datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """DS1 and DS2 rows, materialised once because each profile reads them several times."""
    return cut_lineage(ehr.period_datasets(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positive rate and per-label counts in DS1 and DS2."""
    return ops.class_balance(_datasets(spark, data_dir))


def missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve most-missing columns of DS1 and DS2."""
    return ops.missing_ratios(_datasets(spark, data_dir))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-bin histograms of six mean vitals by label and period."""
    return ops.histogram_by_class(_datasets(spark, data_dir), HISTOGRAM_FEATURES)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel densities of six mean vitals by label and period."""
    return ops.kernel_density(_datasets(spark, data_dir), HISTOGRAM_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the numeric DS1 features."""
    ds1 = _datasets(spark, data_dir).filter(F.col("dataset") == "DS1")
    return ops.correlation_matrix(ds1, CORRELATION_FEATURES)


def drift_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of four mean vitals, DS1 against DS2."""
    return ops.drift_box_stats(_datasets(spark, data_dir), DRIFT_FEATURES)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every model feature between DS1 and DS2."""
    datasets = _datasets(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    levels = [F.struct(F.concat(F.lit(prefix), F.coalesce(column, F.lit("Unknown"))).alias("feature"))
              for column, prefix in fops.ONE_HOT]
    flags = patients.select(F.col("Id").alias("PATIENT"), F.inline(F.array(*levels)))
    flags = flags.join(datasets.select("PATIENT", "dataset"), "PATIENT", "left").groupBy("feature", "dataset").agg(
        F.count("dataset").alias("rows"))
    numeric = [f for f in fops.MODEL_FEATURES if f != "gender_bin"]
    return ops.population_stability(datasets, numeric, ["gender_bin"], flags)
