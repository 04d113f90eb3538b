"""Data profiling: table inventory, join-key discovery, class balance, missing values, summaries,
histograms, kernel densities and correlations, all as grouped aggregates over long (unpivoted) rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.box_stats import BOX_COLUMNS, box_stats
from riskloom.operators.order_stats import exact_quantiles
from riskloom.session import cut_lineage, ship_package

# Column names that look like join keys; matched case-sensitively.
KEY_COLUMNS = ["Id", "PATIENT", "ENCOUNTER", "PAYER", "PROVIDER", "ORGANIZATION", "CLAIMID"]
# Theta sketch size (log2 of nominal entries) for approximate overlaps: about 0.4% relative error.
THETA_LG_ENTRIES = 16


# ------------------------------------------------------------------------------------------ inventory

def key_columns_of(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> list[str]:
    return sorted(c for c in df.columns if c in keys)


def table_inventory(tables: dict[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows, columns and comma-joined key-like column names (or -) per table."""
    parts = []
    for name, df in tables.items():
        found = key_columns_of(df, keys)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"),
                            F.lit(",".join(found) if found else "-").alias("key_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _candidate_pairs(tables: dict[str, DataFrame], keys: Sequence[str]) -> list[tuple[str, str, str]]:
    """(table_a, table_b, key) for every unordered table pair sharing a key-like name; from schemas only."""
    cols = {name: set(key_columns_of(df, keys)) for name, df in tables.items()}
    out = []
    for a, b in combinations(sorted(tables), 2):
        for key in sorted(cols[a] & cols[b]):
            out.append((a, b, key))
    return out


def _stacked_keys(tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """(table_name, key, value) for every non-null key-like cell; one scan per table."""
    parts = []
    for name, df in tables.items():
        found = key_columns_of(df, keys)
        if not found:
            continue
        cells = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in found])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull())


def join_key_discovery(tables: dict[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Distinct and shared value counts for every table pair and shared key-like name; best key marked.

    One shuffle on (key, value) gathers the tables holding each value (at most the number of tables), so
    shared counts for all pairs come from one pass; candidate pairs come from the schemas, so pairs
    without shared values are kept with zero overlap.
    """
    spark = next(iter(tables.values())).sparkSession
    # The single large shuffle: which tables hold each (key, value). Map-side partial sets absorb repeats.
    holders = (_stacked_keys(tables, keys).groupBy("key", "value")
               .agg(F.array_sort(F.collect_set("table_name")).alias("ts")))
    counts = (holders.select("key", F.explode("ts").alias("table_name"))
              .groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("n")))
    pairs = holders.filter(F.size("ts") > 1).select("key", F.expr(
        "inline(flatten(transform(ts, x -> transform(filter(ts, y -> y > x), "
        "y -> named_struct('table_a', x, 'table_b', y)))))"))
    shared = pairs.groupBy("table_a", "table_b", "key").agg(F.count(F.lit(1)).alias("shared"))
    cand = spark.createDataFrame(_candidate_pairs(tables, keys), "table_a STRING, table_b STRING, key STRING")
    ca = counts.select(F.col("table_name").alias("table_a"), "key", F.col("n").alias("distinct_a"))
    cb = counts.select(F.col("table_name").alias("table_b"), "key", F.col("n").alias("distinct_b"))
    j = (cand.join(ca, ["table_a", "key"], "left").join(cb, ["table_b", "key"], "left")
         .join(shared, ["table_a", "table_b", "key"], "left"))
    da, db = F.coalesce("distinct_a", F.lit(0)), F.coalesce("distinct_b", F.lit(0))
    smaller = F.least(da, db)
    out = j.select("table_a", "table_b", "key", da.cast("long").alias("distinct_a"),
                   db.cast("long").alias("distinct_b"), F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
                   F.when(smaller > 0, F.coalesce("shared", F.lit(0)) / smaller).otherwise(F.lit(0.0)).alias("overlap"))
    # Window over the candidate table only: one row per table pair and shared name.
    w = Window.partitionBy("table_a", "table_b").orderBy(F.desc("overlap"), "key")
    return out.withColumn("is_best", F.row_number().over(w) == 1)


def best_join_keys(discovery: DataFrame) -> DataFrame:
    return discovery.filter("is_best").select("table_a", "table_b", "key", "overlap")


def strongest_join_paths(edges: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` strongest edges by overlap (then table names); an empty edge set gives no rows."""
    w = Window.orderBy(F.desc("overlap"), "table_a", "table_b")
    return (edges.orderBy(F.desc("overlap"), "table_a", "table_b").limit(top)
            .select(F.row_number().over(w).cast("int").alias("rank"), "table_a", "table_b", "key", "overlap"))


def join_overlap_matrix(edges: DataFrame, tables: Sequence[str]) -> DataFrame:
    """From x To overlap of the best key for every ordered pair of tables, 0 where no key is shared.

    Long form (one row per cell) so the shape does not depend on the data; the diagonal is 0.
    """
    spark = edges.sparkSession
    names = sorted(tables)
    grid = spark.createDataFrame([(a, b) for a in names for b in names], "table_from STRING, table_to STRING")
    both = edges.select(F.col("table_a").alias("table_from"), F.col("table_b").alias("table_to"), "overlap").unionByName(
        edges.select(F.col("table_b").alias("table_from"), F.col("table_a").alias("table_to"), "overlap"))
    return grid.join(both, ["table_from", "table_to"], "left").select(
        "table_from", "table_to", F.coalesce("overlap", F.lit(0.0)).alias("overlap"))


def approx_join_key_overlap(tables: dict[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS,
                            lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Best key and overlap per table pair estimated from theta sketches of each key column.

    Each (table, key) is reduced to one fixed-size sketch in a single aggregate; pair overlaps are
    sketch intersections, so no value-level shuffle is needed at all.
    """
    spark = next(iter(tables.values())).sparkSession
    sk = _stacked_keys(tables, keys).groupBy("table_name", "key").agg(
        F.theta_sketch_agg("value", lg_entries).alias("sk"))
    cand = spark.createDataFrame(_candidate_pairs(tables, keys), "table_a STRING, table_b STRING, key STRING")
    a = sk.select(F.col("table_name").alias("table_a"), "key", F.col("sk").alias("sa"))
    b = sk.select(F.col("table_name").alias("table_b"), "key", F.col("sk").alias("sb"))
    j = cand.join(a, ["table_a", "key"], "left").join(b, ["table_b", "key"], "left")
    inter = F.theta_sketch_estimate(F.theta_intersection("sa", "sb"))
    smaller = F.least(F.theta_sketch_estimate("sa"), F.theta_sketch_estimate("sb"))
    est = j.select("table_a", "table_b", "key", F.when(F.col("sa").isNotNull() & F.col("sb").isNotNull() & (smaller > 0),
                                                       F.least(F.lit(1.0), inter / smaller)).otherwise(F.lit(0.0))
                   .alias("overlap"))
    w = Window.partitionBy("table_a", "table_b").orderBy(F.desc("overlap"), "key")
    return est.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("table_a", "table_b", "key",
                                                                                "overlap")


# ------------------------------------------------------------------------------------ dataset profiles

def class_balance(datasets: DataFrame, dataset: str = "dataset", label: str = "label") -> DataFrame:
    agg = datasets.groupBy(dataset).agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col(label) == 1).alias("_pos"),
                                        F.count_if(F.col(label) == 0).alias("_neg"))
    rows = F.array(F.struct(F.lit(0).alias("label"), F.col("_neg").alias("count")),
                   F.struct(F.lit(1).alias("label"), F.col("_pos").alias("count")))
    return agg.select(dataset, "rows", "_pos", F.inline(rows)).select(
        dataset, F.col("label").cast("int"), F.col("rows").cast("long"), F.col("count").cast("long"),
        (100.0 * F.col("count") / F.col("rows")).alias("percent"), (F.col("_pos") / F.col("rows")).alias("positive_rate"))


def missing_ratios(datasets: DataFrame, dataset: str = "dataset", top: int = 12) -> DataFrame:
    """The ``top`` columns with the largest share of nulls per dataset, one aggregate for all columns."""
    cols = datasets.columns
    agg = datasets.groupBy(dataset).agg(F.count(F.lit(1)).alias("_rows"),
                                        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    long = agg.select(dataset, "_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                                     F.col(f"_m{i}").alias("_m"))
                                                            for i, c in enumerate(cols)])))
    ratio = long.withColumn("missing_ratio", F.col("_m") / F.col("_rows"))
    # At most (datasets x columns) rows reach this window.
    w = Window.partitionBy(dataset).orderBy(F.desc("missing_ratio"), "column_name")
    return (ratio.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select(dataset, "rank", "column_name", "missing_ratio"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Per column: counts, moments and quartiles for double columns; distinct, top and freq for the rest."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    text = [f.name for f in df.schema.fields if f.name not in numeric]
    spark = df.sparkSession
    parts = []
    if numeric:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                            for c in numeric])))
        mom = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                             F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                             F.max("v").alias("max"))
        q = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], names=["q25", "q50", "q75"]).drop("n")
        names = spark.createDataFrame([(c,) for c in numeric], "column_name STRING")
        num = (names.join(mom, "column_name", "left").join(q, "column_name", "left")
               .select("column_name", F.lit("numeric").alias("kind"), F.coalesce("count", F.lit(0)).alias("count"),
                       "mean", "std", "min", "q25", "q50", "q75", "max", F.lit(None).cast("long").alias("unique"),
                       F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq")))
        parts.append(num)
    if text:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                            for c in text]))).filter(F.col("v").isNotNull())
        freq = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
        stats = freq.groupBy("column_name").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
                                                F.max("c").alias("freq"))
        top = (freq.join(stats.select("column_name", "freq"), "column_name").filter(F.col("c") == F.col("freq"))
               .groupBy("column_name").agg(F.min("v").alias("top")))
        names = spark.createDataFrame([(c,) for c in text], "column_name STRING")
        none_d = F.lit(None).cast("double")
        txt = (names.join(stats, "column_name", "left").join(top, "column_name", "left")
               .select("column_name", F.lit("text").alias("kind"), F.coalesce("count", F.lit(0)).alias("count"),
                       none_d.alias("mean"), none_d.alias("std"), none_d.alias("min"), none_d.alias("q25"),
                       none_d.alias("q50"), none_d.alias("q75"), none_d.alias("max"),
                       F.when(F.col("count") > 0, F.col("unique")).cast("long").alias("unique"), "top",
                       F.when(F.col("count") > 0, F.col("freq")).cast("long").alias("freq")))
        parts.append(txt)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("count", F.col("count").cast("long"))


def unpivot_features(datasets: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Long (keep..., feature, value) rows with non-null values."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return datasets.select(*keep, F.inline(rows)).filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _bin_of(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin index, corrected so that bin i holds exactly [lo + i w, lo + (i + 1) w)."""
    raw = F.floor((v - lo) / width).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    raw = F.when((raw > 0) & (v < lo + raw * width), raw - 1).otherwise(raw)
    return F.when((raw < bins - 1) & (v >= lo + (raw + 1) * width), raw + 1).otherwise(raw)


def histogram_by_class(datasets: DataFrame, features: Sequence[str], bins: int = 25, dataset: str = "dataset",
                       label: str = "label") -> DataFrame:
    """Counts per dataset, feature, bin and label over bins shared by both labels; zero-filled."""
    long = unpivot_features(datasets, features, [dataset, label])
    bounds = long.groupBy(dataset, "feature").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(dataset, "feature", F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                           F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per dataset and feature: bounded by the feature list, so it is broadcast.
    counted = (long.join(F.broadcast(bounds), [dataset, "feature"])
               .withColumn("bin", _bin_of(F.col("value"), F.col("_lo"), F.col("_w"), bins))
               .groupBy(dataset, "feature", "bin", label).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(dataset, "feature", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(label))
    out = grid.join(counted, [dataset, "feature", "bin", label], "left")
    return out.select(dataset, "feature", F.col("bin").cast("int"), F.col(label).cast("int"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def kernel_density(datasets: DataFrame, features: Sequence[str], points: int = 200, dataset: str = "dataset",
                   label: str = "label") -> DataFrame:
    """Gaussian KDE per dataset, feature and label (n >= 2, positive deviation) on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5). Each task adds its values' kernels up to one vector per group, and these are summed,
    so no group is gathered in one place and no value becomes a row per grid point.
    """
    keys = [dataset, "feature", label]
    long = unpivot_features(datasets, features, [dataset, label])
    st = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"),
                                 F.min("value").alias("_min"), F.max("value").alias("_max"))
    st = st.filter((F.col("_n") >= 2) & (F.col("_min") < F.col("_max"))).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    st = st.withColumn("_x0", F.col("_min") - 3 * F.col("_h")).withColumn(
        "_dx", ((F.col("_max") + 3 * F.col("_h")) - F.col("_x0")) / (points - 1))
    # One row per dataset, feature and label: bounded by the feature list. Tasks sum a whole grid per group at a time.
    ship_package(datasets.sparkSession)
    sums = long.join(F.broadcast(st), keys).select(*keys, "value", "_h", "_x0", "_dx").mapInArrow(
        lambda batches: _kernel_sums(batches, keys, points),
        f"{dataset} string, feature string, {label} int, point int, kernels double")
    dens = sums.groupBy(*keys, "point").agg(F.sum("kernels").alias("_sum")).join(F.broadcast(st), keys)
    return dens.select(dataset, "feature", F.col(label).cast("int"), "point",
                       (F.col("_x0") + F.col("point") * F.col("_dx")).alias("x"),
                       (F.col("_sum") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))


def _kernel_sums(batches: Iterable[pa.RecordBatch], keys: list[str], points: int) -> Iterator[pa.RecordBatch]:
    """One task's sum of kernels at every grid point of every group."""
    totals: dict[tuple, np.ndarray] = {}
    grid = np.arange(points)
    for batch in batches:
        for key, rows in batch.to_pandas().groupby(keys):
            bandwidth, start, step = rows[["_h", "_x0", "_dx"]].iloc[0]
            values, times = np.unique(rows["value"].to_numpy(), return_counts=True)
            distance = (start + grid * step - values[:, None]) / bandwidth
            totals[key] = totals.get(key, 0.0) + times @ np.exp(-0.5 * distance**2)
    for key, kernels in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * points, pa.string()), pa.array([key[1]] * points, pa.string()),
             pa.array([int(key[2])] * points, pa.int32()), pa.array(grid, pa.int32()), pa.array(kernels)],
            names=[*keys, "point", "kernels"])


def _co_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and pair of columns: rows with both values, their means, centred products and extremes.

    Sums for pairs are matrix products of the values and of their presence, around the batch's column means.
    """
    for batch in filter(len, batches):
        values = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.float64) for column in batch.columns])
        there = ~np.isnan(values)
        seen = there.astype(np.float64)
        counts = seen.sum(axis=0)
        centre = np.where(there, values, 0.0).sum(axis=0) / np.maximum(counts, 1)
        moved = np.where(there, values - centre, 0.0)
        n = seen.T @ seen
        sums = moved.T @ seen                       # of column i over rows that have column j too
        squares = (moved**2).T @ seen
        mean = sums / np.maximum(n, 1)
        first, second = np.nonzero(np.triu(n))
        # Extremes show exactly whether a column is constant among the rows that count for a pair.
        low, high = np.empty_like(n), np.empty_like(n)
        for column in range(len(centre)):
            with_column = np.where(there & there[:, [column]], values, np.nan)
            some = n[column] > 0
            low[some, column] = np.nanmin(with_column[:, some], axis=0)
            high[some, column] = np.nanmax(with_column[:, some], axis=0)
        parts = {"a": first, "b": second, "n": n, "mean_a": mean + centre[:, None], "mean_b": (mean + centre[:, None]).T,
                 "sxx": squares - n * mean**2, "syy": (squares - n * mean**2).T, "sxy": moved.T @ moved - n * mean * mean.T,
                 "low_a": low, "high_a": high, "low_b": low.T, "high_b": high.T}
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32) if name in "ab" else part[first, second]) for name, part in parts.items()],
            names=list(parts))


_MOMENTS = ("n", "mean_a", "mean_b", "sxx", "syy", "sxy", "low_a", "high_a", "low_b", "high_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair; undefined (n < 2, constant) is 0.

    Each batch of rows becomes one row per pair of columns, with moments around its own means. Moments of different
    batches add up exactly once the distance between their means is counted in, so nothing depends on the rows' number.
    """
    ship_package(df.sparkSession)
    cols = list(columns)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = cut_lineage(values.mapInArrow(_co_moments, "a int, b int, " + ", ".join(f"{name} double" for name in _MOMENTS)))
    # A few hundred rows: where all batches together have their means.
    means = parts.groupBy("a", "b").agg(
        F.sum("n").alias("_n"), *[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"_{m}") for m in ("mean_a", "mean_b")],
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("_vary"))
    off_a, off_b = F.col("mean_a") - F.col("_mean_a"), F.col("mean_b") - F.col("_mean_b")
    agg = parts.join(F.broadcast(means), ["a", "b"]).groupBy("a", "b", "_n", "_vary").agg(
        F.sum(F.col("sxx") + F.col("n") * off_a * off_a).alias("_sxx"),
        F.sum(F.col("syy") + F.col("n") * off_b * off_b).alias("_syy"),
        F.sum(F.col("sxy") + F.col("n") * off_a * off_b).alias("_sxy"))
    corr = F.when((F.col("_n") >= 2) & F.col("_vary"),
                  F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).otherwise(F.lit(0.0))
    corr = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr))
    grid = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j],
                                           "a INT, b INT, col_a STRING, col_b STRING")
    upper = grid.join(agg, ["a", "b"], "left").select("col_a", "col_b", F.coalesce(corr, F.lit(0.0)).alias("corr"))
    lower = upper.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return upper.unionByName(lower)


def drift_box_stats(datasets: DataFrame, features: Sequence[str], dataset: str = "dataset") -> DataFrame:
    long = unpivot_features(datasets, features, [dataset])
    return box_stats(long, ["feature", dataset], "value").select("feature", dataset, *BOX_COLUMNS)


LEAST_SHARE = 0.0001


def population_stability(datasets: DataFrame, numeric: Sequence[str], binary: Sequence[str], flags: DataFrame,
                         before: str = "DS1", after: str = "DS2", deciles: int = 10) -> DataFrame:
    """``feature, psi, null_share_ds1, null_share_ds2``: how far each feature's distribution moved between two datasets.

    Numeric features are cut at the earlier dataset's deciles, all in one pass; equal edges count once. ``binary`` columns
    have a bin for each value, and missing values are a bin of their own. ``flags`` holds further 0/1 features as
    ``feature, dataset, rows``: the rows of each dataset that have the flag, null for both where a feature occurs in
    neither. Shares below ``LEAST_SHARE`` are raised to it.
    """
    totals = {row["dataset"]: row["count"] for row in datasets.groupBy("dataset").count().collect()}
    rounded = datasets.select("dataset", *[F.round(F.col(f).cast("double"), 9).alias(f) for f in numeric])
    long = unpivot_features(rounded, numeric, ["dataset"])
    names = [f"e{k}" for k in range(1, deciles)]
    edges = exact_quantiles(long.filter(F.col("dataset") == before), ["feature"], "value",
                            [k / deciles for k in range(1, deciles)], names, interpolate=False)
    edges = edges.select("feature", F.array_distinct(F.array(*names)).alias("_edges"))
    # One row per feature is broadcast.
    place = F.coalesce(F.size(F.filter("_edges", lambda edge: edge < F.col("value"))), F.lit(0))
    binned = long.join(F.broadcast(edges), "feature", "left").select("feature", "dataset", place.alias("bin"))
    values = unpivot_features(datasets, binary, ["dataset"]).select("feature", "dataset", F.col("value").cast("int")
                                                                    .alias("bin"))
    counts = binned.unionByName(values).groupBy("feature", "bin").agg(
        F.count_if(F.col("dataset") == before).alias("_p"), F.count_if(F.col("dataset") == after).alias("_q"))
    flagged = flags.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(F.col("dataset") == name, F.col("rows"))), F.lit(0)).alias(column)
          for name, column in ((before, "_p"), (after, "_q"))])
    all_p, all_q = (F.lit(totals.get(name, 0)) for name in (before, after))
    counts = counts.unionByName(flagged.select("feature", F.inline(F.array(
        F.struct(F.lit(1).alias("bin"), "_p", "_q"),
        F.struct(F.lit(0).alias("bin"), (all_p - F.col("_p")).alias("_p"), (all_q - F.col("_q")).alias("_q"))))))
    known = counts.groupBy("feature").agg(F.sum("_p").alias("_p"), F.sum("_q").alias("_q"))
    every = datasets.sparkSession.createDataFrame([(f,) for f in (*numeric, *binary)], "feature STRING").unionByName(
        flagged.select("feature"))
    missing = every.join(known, "feature", "left").select(
        "feature", F.lit(-1).alias("bin"), (all_p - F.coalesce("_p", F.lit(0))).alias("_p"),
        (all_q - F.coalesce("_q", F.lit(0))).alias("_q"))

    def share(column: str, total: Column) -> Column:
        return F.greatest(F.lit(LEAST_SHARE), F.col(column) / F.greatest(total, F.lit(1)))

    p, q = share("_p", all_p), share("_q", all_q)
    nulls = [F.max(F.when(F.col("bin") == -1, F.col(column) / F.greatest(total, F.lit(1)))).alias(name)
             for column, total, name in (("_p", all_p, "null_share_ds1"), ("_q", all_q, "null_share_ds2"))]
    return counts.unionByName(missing).groupBy("feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"), *nulls)


def auto_bin_histogram(datasets: DataFrame, features: Sequence[str], dataset: str = "dataset") -> DataFrame:
    """Density histograms per feature and dataset, each binned by the automatic width rule.

    Width = min(Sturges width, max(Freedman-Diaconis width, half the square-root-rule width)); the bin
    count is ceil(range / width). Density = count / (n * width), so each histogram integrates to 1.
    """
    long = unpivot_features(datasets, features, [dataset])
    q = exact_quantiles(long, ["feature", dataset], "value", [0.25, 0.75], names=["_q1", "_q3"])
    rng = long.groupBy("feature", dataset).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    st = q.join(rng, ["feature", dataset])
    span = F.col("_hi") - F.col("_lo")
    sturges = span / (F.log2(F.col("n")) + 1)
    fd = 2 * (F.col("_q3") - F.col("_q1")) * F.pow(F.col("n"), -1.0 / 3)
    sqrt_rule = span / F.sqrt(F.col("n"))
    width = F.least(sturges, F.greatest(fd, sqrt_rule / 2))
    st = st.withColumn("_bins", F.when(span > 0, F.greatest(F.lit(1), F.ceil(span / width))).otherwise(F.lit(1))
                       .cast("int"))
    st = st.withColumn("_lo2", F.when(span > 0, F.col("_lo")).otherwise(F.col("_lo") - 0.5)).withColumn(
        "_w", F.when(span > 0, span / F.col("_bins")).otherwise(F.lit(1.0)))
    keys = ["feature", dataset]
    # One row per feature and dataset.
    counted = (long.join(F.broadcast(st.select(*keys, "_lo2", "_w", "_bins")), keys)
               .withColumn("bin", _bin_of(F.col("value"), F.col("_lo2"), F.col("_w"), 1 << 30))
               .withColumn("bin", F.least(F.col("bin"), F.col("_bins") - 1))
               .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = st.select(*keys, "n", "_lo2", "_w", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counted, keys + ["bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select("feature", dataset, F.col("bin").cast("int"),
                      (F.col("_lo2") + F.col("bin") * F.col("_w")).alias("bin_low"),
                      (F.col("_lo2") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"), "count",
                      (F.col("count") / (F.col("n") * F.col("_w"))).alias("density"))
