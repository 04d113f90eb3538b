"""Train / test splits and oversampling for the modelling datasets.

Splits choose "the k smallest rows of a group by some order" without ranking whole groups in one task:
the k-th value is found with running counts over value ranges, rows below it are taken, and only rows tied
with it are ranked (by key) to fill the exact count.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.running import running_sums
from riskloom.session import cut_lineage

SEED = 42
TEST_SHARE = 0.2
OVERSAMPLE_RATIO = 5
MIN_TRAIN_ROWS = 20
HASH_BITS = 52  # doubles hold 52-bit integers exactly, so hash order survives the numeric bucketing


def seeded_order(seed: int, keys: Sequence[str]) -> Column:
    """A pseudo-random but reproducible order key from the seed and the row key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.abs(h % F.lit(1 << HASH_BITS)).cast("double")


def flag_smallest(df: DataFrame, groups: Sequence[str], order: str, counts: DataFrame, tie_break: Sequence[Column],
                  out: str = "_selected") -> DataFrame:
    """Marks, per group, the ``_k`` rows (``counts`` has the groups and ``_k``) first by (order, tie_break)."""
    groups = list(groups)
    sizes = df.groupBy(*groups, order).agg(F.count(F.lit(1)).alias("_rows"))
    reached = running_sums(sizes, groups, order, ["_rows"]).join(F.broadcast(counts.select(*groups, "_k")), groups)
    below = F.col("cum__rows") - F.col("_rows")
    # One row per group that takes rows: the k-th value and how many rows lie before it.
    kth = reached.filter((below < F.col("_k")) & (F.col("cum__rows") >= F.col("_k"))).select(
        *groups, "_k", F.col(order).alias("_kth"), below.alias("_below"))
    with_k = df.join(F.broadcast(kth), groups, "left")
    # Only rows tied with the k-th value are ranked; ties are rare with a 52-bit order key.
    w = Window.partitionBy(*groups).orderBy(*tie_break)
    tied = with_k.filter(F.col(order) == F.col("_kth")).withColumn("_tie_rank", F.row_number().over(w))
    rest = with_k.filter(F.col("_kth").isNull() | (F.col(order) != F.col("_kth"))).withColumn(
        "_tie_rank", F.lit(None).cast("int"))
    marked = rest.unionByName(tied)
    needed = F.col("_k") - F.col("_below")
    chosen = F.col("_kth").isNotNull() & ((F.col(order) < F.col("_kth"))
                                          | ((F.col(order) == F.col("_kth")) & (F.col("_tie_rank") <= needed)))
    return marked.withColumn(out, F.coalesce(chosen, F.lit(False))).drop("_kth", "_below", "_k", "_tie_rank")


def stratified_quotas(df: DataFrame, label: str = "label", test_share: float = TEST_SHARE) -> DataFrame:
    """Test rows per class: ceil(share * n) in total, shared by largest remainder when both classes have
    at least two rows (remainder ties to label 0); otherwise one pool ignoring classes (label -1)."""
    total = df.agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col(label) == 0).alias("_n0"),
                   F.count_if(F.col(label) == 1).alias("_n1"))
    share = Fraction(str(test_share))
    part, whole = F.lit(share.numerator), F.lit(share.denominator)
    t = total.select("*", F.ceil(F.col("_all") * part / whole).alias("_test"),
                     ((F.col("_n0") >= 2) & (F.col("_n1") >= 2)).alias("_strat"))
    q0, q1 = F.col("_n0") * part, F.col("_n1") * part
    f0, f1 = F.floor(q0 / whole), F.floor(q1 / whole)
    left = F.col("_test") - f0 - f1
    r0, r1 = q0 % whole, q1 % whole
    # With two classes at most one extra row is needed per class; the larger remainder goes first.
    extra0 = F.when(left >= 2, 1).when(left == 1, F.when(r0 >= r1, 1).otherwise(0)).otherwise(0)
    extra1 = F.when(left >= 2, 1).when(left == 1, F.when(r0 >= r1, 0).otherwise(1)).otherwise(0)
    quotas = t.select("_strat", "_test", (f0 + extra0).alias("_k0"), (f1 + extra1).alias("_k1"))
    return quotas.select(F.inline(F.array(
        F.struct(F.when(F.col("_strat"), F.lit(0)).otherwise(F.lit(-1)).alias("_stratum"),
                 F.when(F.col("_strat"), F.col("_k0")).otherwise(F.col("_test")).cast("long").alias("_k")),
        F.struct(F.lit(1).alias("_stratum"), F.when(F.col("_strat"), F.col("_k1")).otherwise(F.lit(0)).cast("long")
                 .alias("_k")))))


def stratified_split(df: DataFrame, keys: Sequence[str], label: str = "label", seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``split`` (train / test): a seeded 80/20 split that keeps class shares where it can."""
    keys = list(keys)
    quotas = stratified_quotas(df, label, test_share)
    is_strat = df.agg((F.count_if(F.col(label) == 0) >= 2) & (F.count_if(F.col(label) == 1) >= 2)).scalar()
    base = df.withColumn("_order", seeded_order(seed, keys)).withColumn(
        "_stratum", F.when(is_strat, F.col(label)).otherwise(F.lit(-1)))
    marked = flag_smallest(base, ["_stratum"], "_order", quotas, [F.col(k) for k in keys])
    return marked.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")).drop(
        "_order", "_stratum", "_selected")


def chronological_holdout(df: DataFrame, keys: Sequence[str], time_col: str = "anchor_date", label: str = "label",
                          test_share: float = TEST_SHARE, min_train: int = MIN_TRAIN_ROWS,
                          seed: int = SEED) -> DataFrame:
    """Adds ``split`` and ``method``: the latest max(1, floor(share * n)) rows by (time, keys) are test.

    Falls back to the stratified split when the test rows hold one class or fewer than ``min_train``
    training rows remain. Only a two-number summary reaches the driver to make that choice.
    """
    keys = list(keys)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = n.select(F.lit(0).alias("_g"), F.greatest(F.lit(1), F.floor(F.col("_n") * test_share)).cast("long")
                      .alias("_k"))
    base = (df.withColumn("_g", F.lit(0))
            .withColumn("_order", -F.unix_micros(F.col(time_col).cast("timestamp")).cast("double")))
    marked = flag_smallest(base, ["_g"], "_order", counts, [F.desc(k) for k in keys]).drop("_g", "_order")
    chrono = marked.withColumn("_chrono", F.when(F.col("_selected"), "test").otherwise("train")).drop("_selected")
    chrono = cut_lineage(chrono)
    check = chrono.agg(F.count_if(F.col("_chrono") == "train").alias("_train"),
                       F.countDistinct(F.when(F.col("_chrono") == "test", F.col(label))).alias("_classes")).first()
    # One summary row decides; the fallback split is only computed when it is needed.
    if check["_train"] >= min_train and check["_classes"] >= 2:
        return chrono.select(*df.columns, F.col("_chrono").alias("split"), F.lit("chronological").alias("method"))
    strat = stratified_split(df, keys, label, seed, test_share)
    return strat.withColumn("method", F.lit("stratified"))


def oversample_positives(df: DataFrame, label: str = "label", ratio: int = OVERSAMPLE_RATIO) -> DataFrame:
    """Every row once with copy 0; every label-1 row also with copies 1..ratio."""
    copies = F.sequence(F.lit(0), F.when(F.col(label) == 1, F.lit(ratio)).otherwise(F.lit(0)))
    return df.select("*", F.explode(copies).alias("copy"))


def counted_copies(oversampled: DataFrame, label: str = "label", ratio: int = OVERSAMPLE_RATIO) -> DataFrame:
    """The rows of ``oversample_positives`` once each, with the number of ``copies`` that they stand for."""
    return oversampled.where("copy = 0").withColumn("copies", F.when(F.col(label) == 1, ratio + 1).otherwise(1)).drop("copy")
