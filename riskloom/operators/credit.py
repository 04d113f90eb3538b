"""Rating migration, default probability, expected loss and stress tests on a yearly rating book.

The book arrives wide: one row per borrower record with ten yearly blocks of numeric code, letter rating,
amount, LGD (percent) and EAD. Every statistic here is a count or sum over rows at a small grain
(period x rating x rating), so the heavy work is a single scan with map-side combined aggregation; the
results (at most periods x 8 x 8 rows) are joined to one another freely.

Conventions kept on purpose:
- PD of the move ``t-1 -> t`` is applied to ratings held at ``t``; ``D`` is not absorbing.
- Base expected loss forces PD(D) to 1; portfolio PD and both stress tests use the observed D -> D rate.
- Base EL is mean LGD x total EAD per rating; migration stress EL sums each borrower's own product.
- Cumulative PD holds the rating fixed (a product of yearly survivals, not a matrix power).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.ratings import (DEFAULT_RATING, SCALE, code_to_rating, normalize_rating, on_scale_code,
                                        rating_code)
from riskloom.operators.box_stats import BOX_COLUMNS, box_stats

PERIODS = 10
DEFAULT_SCENARIO = 11


# ---------------------------------------------------------------------------------------------- shaping

def wide_to_panel(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Long borrower-by-period panel: ten rows per input row, letter ratings normalised, nulls kept."""
    rows = [F.struct(F.lit(t).alias("period"), F.col(f"rating_code_{t}").alias("rating_code"),
                     normalize_rating(F.col(f"rating_{t}")).alias("rating"), F.col(f"amount_{t}").alias("amount"),
                     F.col(f"lgd_pct_{t}").alias("lgd_pct"), F.col(f"ead_{t}").alias("ead"))
            for t in range(1, periods + 1)]
    return wide.select("borrower_number", F.inline(F.array(*rows)))


def normalize_ratings(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Every distinct raw letter-block text with its normalised letter, scale code and cell count."""
    cells = wide.select(F.explode(F.array(*[F.col(f"rating_{t}") for t in range(1, periods + 1)])).alias("raw"))
    counted = cells.filter(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("cells"))
    rating = normalize_rating(F.col("raw"))
    return counted.select("raw", rating.alias("rating"), rating_code(rating).alias("rating_code"), "cells")


def period_grid(spark: SparkSession, first: int, last: int, with_to: bool = False) -> DataFrame:
    """The (period, rating[, to_rating]) grid of the scale; a fixed, data-independent size."""
    df = spark.range(first, last + 1).select(F.col("id").cast("int").alias("period"))
    df = df.select("period", F.explode(F.array(*[F.lit(r) for r in SCALE])).alias("rating"))
    if with_to:
        df = df.select("period", "rating", F.explode(F.array(*[F.lit(r) for r in SCALE])).alias("to_rating"))
    return df


# ------------------------------------------------------------------------------- the two small aggregates

def letter_moves(wide: DataFrame, periods: int = PERIODS, with_values: bool = True) -> DataFrame:
    """Per period, previous letter and current letter: rows and LGD / EAD sums at the period.

    The previous letter is taken from the same input row (the wide blocks are adjacent years), so no
    window or shuffle by borrower is needed. The output has at most periods x (letters + 1)^2 rows.
    Without ``with_values`` only the rating columns are read (transition counts alone).
    """
    rows = []
    for t in range(1, periods + 1):
        prev = normalize_rating(F.col(f"rating_{t - 1}")) if t > 1 else F.lit(None).cast("string")
        fields = [F.lit(t).alias("period"), prev.alias("prev_rating"),
                  normalize_rating(F.col(f"rating_{t}")).alias("rating")]
        if with_values:
            fields += [F.col(f"lgd_pct_{t}").alias("lgd"), F.col(f"ead_{t}").alias("ead")]
        rows.append(F.struct(*fields))
    exploded = wide.select(F.inline(F.array(*rows)))
    if not with_values:
        return exploded.groupBy("period", "prev_rating", "rating").agg(F.count(F.lit(1)).alias("rows"))
    return (exploded.groupBy("period", "prev_rating", "rating")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("lgd").alias("n_lgd"), F.sum("lgd").alias("sum_lgd"),
                 F.count("ead").alias("n_ead"), F.sum("ead").alias("sum_ead")))


def code_moves(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Per period, previous numeric code and current code (raw, off-scale kept): row counts."""
    rows = [F.struct(F.lit(t).alias("period"),
                     (F.col(f"rating_code_{t - 1}") if t > 1 else F.lit(None).cast("int")).alias("prev_code"),
                     F.col(f"rating_code_{t}").alias("code"))
            for t in range(1, periods + 1)]
    return (wide.select(F.inline(F.array(*rows))).groupBy("period", "prev_code", "code")
            .agg(F.count(F.lit(1)).alias("rows")))


def rated_lgds(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Non-null LGD values of scale-rated rows: (period, rating, lgd)."""
    rows = [F.struct(F.lit(t).alias("period"), normalize_rating(F.col(f"rating_{t}")).alias("rating"),
                     F.col(f"lgd_pct_{t}").alias("lgd")) for t in range(1, periods + 1)]
    return wide.select(F.inline(F.array(*rows))).filter(F.col("lgd").isNotNull() & F.col("rating").isin(SCALE))


def lgd_values(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """The same values collapsed to (period, rating, lgd, count), for stress tests that repeat them by scenario."""
    return rated_lgds(wide, periods).groupBy("period", "rating", "lgd").agg(F.count(F.lit(1)).alias("cnt"))


# ------------------------------------------------------------------------------------- migration and PD

def transition_matrix(moves: DataFrame, periods: int = PERIODS) -> DataFrame:
    """P_t(a, b) = rows a -> b / rows from a with a non-null rating at t, on the 8 x 8 scale grid."""
    pairs = moves.filter((F.col("period") >= 2) & F.col("prev_rating").isin(SCALE) & F.col("rating").isNotNull())
    denom = pairs.groupBy("period", "prev_rating").agg(F.sum("rows").alias("_denom"))
    num = (pairs.filter(F.col("rating").isin(SCALE))
           .select("period", F.col("prev_rating").alias("rating"), F.col("rating").alias("to_rating"),
                   F.col("rows").alias("n")))
    grid = period_grid(moves.sparkSession, 2, periods, with_to=True)
    out = (grid.join(num, ["period", "rating", "to_rating"], "left")
           .join(denom.withColumnRenamed("prev_rating", "rating"), ["period", "rating"], "left"))
    return out.select(F.col("period").cast("int"), F.col("rating").alias("from_rating"), "to_rating",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.when(F.col("_denom") > 0, F.coalesce("n", F.lit(0)) / F.col("_denom"))
                      .otherwise(F.lit(0.0)).alias("probability"))


def pd_by_rating(matrix: DataFrame) -> DataFrame:
    """PD_t(r) = P_t(r, D); D keeps its observed D -> D rate."""
    return matrix.filter(F.col("to_rating") == DEFAULT_RATING).select(
        "period", F.col("from_rating").alias("rating"), F.col("probability").alias("pd"))


def rating_shares(moves: DataFrame) -> DataFrame:
    """w_t(r): rows rated r at t over rows with any non-null (possibly off-scale) rating at t."""
    rated = moves.filter(F.col("rating").isNotNull())
    totals = rated.groupBy("period").agg(F.sum("rows").alias("_rated"))
    held = rated.filter(F.col("rating").isin(SCALE)).groupBy("period", "rating").agg(F.sum("rows").alias("held"))
    return held.join(totals, "period").select("period", "rating", "held",
                                              (F.col("held") / F.col("_rated")).alias("share"))


def portfolio_pd(moves: DataFrame, pds: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Sum over ratings of w_t(r) * PD_t(r); 0 for a period nobody is rated in."""
    grid = moves.sparkSession.range(2, periods + 1).select(F.col("id").cast("int").alias("period"))
    weighted = (rating_shares(moves).join(pds, ["period", "rating"], "inner")
                .groupBy("period").agg(F.sum(F.col("share") * F.col("pd")).alias("portfolio_pd")))
    return grid.join(weighted, "period", "left").select(
        "period", F.coalesce("portfolio_pd", F.lit(0.0)).alias("portfolio_pd"))


def rating_exposure(moves: DataFrame, periods: int = PERIODS, first: int = 2) -> DataFrame:
    """Per period and scale rating: rows, non-null LGD count / sum, non-null EAD count / sum (zero-filled)."""
    agg = (moves.filter(F.col("rating").isin(SCALE)).groupBy("period", "rating")
           .agg(F.sum("rows").alias("rows"), F.sum("n_lgd").alias("n_lgd"), F.sum("sum_lgd").alias("sum_lgd"),
                F.sum("n_ead").alias("n_ead"), F.sum("sum_ead").alias("sum_ead")))
    grid = period_grid(moves.sparkSession, first, periods)
    return grid.join(agg, ["period", "rating"], "left").select(
        "period", "rating", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("n_lgd", F.lit(0)).alias("n_lgd"), "sum_lgd",
        F.coalesce("n_ead", F.lit(0)).alias("n_ead"), "sum_ead")


def expected_loss_by_rating(moves: DataFrame, pds: DataFrame, periods: int = PERIODS) -> DataFrame:
    """EL_t(r) = PD (1 for D) * mean LGD / 100 * total EAD of rows rated r at t."""
    exp = rating_exposure(moves, periods).join(pds, ["period", "rating"], "left")
    pd_used = F.when(F.col("rating") == DEFAULT_RATING, F.lit(1.0)).otherwise(F.coalesce("pd", F.lit(0.0)))
    mean_lgd = F.when(F.col("n_lgd") > 0, F.col("sum_lgd") / F.col("n_lgd"))
    total_ead = F.coalesce("sum_ead", F.lit(0.0))
    out = exp.select("period", "rating", pd_used.alias("pd_used"), mean_lgd.alias("mean_lgd"),
                     total_ead.alias("total_ead"))
    return out.withColumn("expected_loss", F.when(F.col("mean_lgd").isNotNull(),
                                                  F.col("pd_used") * F.col("mean_lgd") / 100 * F.col("total_ead"))
                          .otherwise(F.lit(0.0)))


def portfolio_expected_loss(el_by_rating: DataFrame) -> DataFrame:
    return el_by_rating.groupBy("period").agg(F.sum("expected_loss").alias("expected_loss"))


def cumulative_pd_by_rating(pds: DataFrame) -> DataFrame:
    """S_H(r) = prod_{t=2..H} (1 - PD_t(r)); cumulative PD = 1 - S_H(r). 72 rows, one small window."""
    w = Window.partitionBy("rating").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return pds.select(F.col("period").alias("horizon"), "rating",
                      F.product(1 - F.col("pd")).over(w).alias("survival")).withColumn(
        "cumulative_pd", 1 - F.col("survival"))


def portfolio_cumulative_pd(moves: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Sum over ratings of w_1(r) * cumulative PD_H(r), always weighted by the first period's mix."""
    first = rating_shares(moves).filter(F.col("period") == 1).select("rating", "share")
    return (cumulative.join(first, "rating", "left")
            .groupBy("horizon").agg(F.sum(F.coalesce("share", F.lit(0.0)) * F.col("cumulative_pd"))
                                    .alias("cumulative_pd")))


def cumulative_pd_matrix(matrix: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Probability of a default by each horizon when ratings migrate on the way, beside the fixed-rating version.

    With default absorbing, the chance of surviving from ``t`` on is ``s_t(a) = sum_b P_t(a, b) s_{t+1}(b)``, so
    default by horizon H follows from multiplying the yearly matrices. Each is 8 x 8: the products are joins of at
    most 64 rows per horizon. Probability that leaves the scale is lost, not rescaled.
    """
    rated = matrix.filter(F.col("from_rating") != DEFAULT_RATING)
    absorbing = rated.select("period", "from_rating", "to_rating", "probability").unionByName(
        matrix.filter(F.col("from_rating") == DEFAULT_RATING).select(
            "period", "from_rating", "to_rating",
            (F.col("to_rating") == DEFAULT_RATING).cast("double").alias("probability")))
    cells = F.map_from_entries(F.collect_list(F.struct(F.concat_ws(">", "from_rating", "to_rating"), "probability")))
    yearly = absorbing.groupBy("period").agg(cells.alias("cells")).groupBy().agg(
        F.map_from_entries(F.collect_list(F.struct("period", "cells"))).alias("years"))
    scale = F.array(*[F.lit(r) for r in SCALE])

    def step(row, period):
        """The distribution over the scale one year on."""
        year = F.col("years")[period]
        return F.transform(scale, lambda to: F.aggregate(
            F.arrays_zip(scale.alias("held"), row.alias("share")), F.lit(0.0),
            lambda total, x: total + x["share"] * year[F.concat_ws(">", x["held"], to)]))

    out = yearly.select("years", F.explode(scale).alias("rating")).withColumn(
        "_row1", F.transform(scale, lambda r: (r == F.col("rating")).cast("double")))
    for t in range(2, periods + 1):
        out = out.withColumn(f"_row{t}", step(F.col(f"_row{t - 1}"), t))
    by_horizon = F.array(*[F.struct(F.lit(t).alias("horizon"), F.element_at(f"_row{t}", -1).alias("matrix_pd"))
                           for t in range(2, periods + 1)])
    fixed = cumulative_pd_by_rating(pd_by_rating(matrix)).select("horizon", "rating",
                                                                 F.col("cumulative_pd").alias("fixed_pd"))
    return out.select("rating", F.inline(by_horizon)).join(fixed, ["horizon", "rating"], "left").select(
        "horizon", "rating", "matrix_pd", "fixed_pd")


def cohort_transitions(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Yearly transition matrices per cohort of records that first held a scale rating in the same period."""
    ratings = F.array(*[normalize_rating(F.col(f"rating_{t}")) for t in range(1, periods + 1)])
    held = wide.select(ratings.alias("_r")).withColumn("_on", F.transform("_r", lambda r: F.coalesce(
        r.isin(SCALE), F.lit(False)))).withColumn("cohort", F.array_position("_on", F.lit(True)).cast("int"))
    moves = F.array(*[F.struct(F.lit(t).alias("period"), F.col("_r")[t - 2].alias("from_rating"),
                               F.col("_r")[t - 1].alias("to_rating")) for t in range(2, periods + 1)])
    counts = (held.select("cohort", F.inline(moves)).filter(F.col("from_rating").isin(SCALE)
                                                          & F.col("to_rating").isNotNull())
              .groupBy("cohort", "period", "from_rating", "to_rating").agg(F.count(F.lit(1)).alias("n")))
    origins = counts.groupBy("cohort", "period", "from_rating").agg(F.sum("n").alias("_all"))
    grid = (period_grid(wide.sparkSession, 2, periods, with_to=True).withColumnRenamed("rating", "from_rating")
            .select(F.explode(F.sequence(F.lit(1), F.col("period") - 1)).alias("cohort"), "*"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return (grid.join(counts, ["cohort", "period", "from_rating", "to_rating"], "left")
            .join(origins, ["cohort", "period", "from_rating"], "left")
            .select("cohort", "period", (F.col("period") - F.col("cohort")).alias("age"), "from_rating", "to_rating",
                    n.alias("n"), F.when(F.col("_all") > 0, n / F.col("_all")).otherwise(0.0).alias("probability")))


# ------------------------------------------------------------------------------------- rating dynamics

def rating_distribution(codes: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Rows per period and rating from the numeric block; 80 rows, zero-filled."""
    held = (codes.withColumn("rating", code_to_rating(F.col("code"))).filter(F.col("rating").isNotNull())
            .groupBy("period", "rating").agg(F.sum("rows").alias("borrowers")))
    grid = period_grid(codes.sparkSession, 1, periods)
    return grid.join(held, ["period", "rating"], "left").select(
        "period", "rating", F.coalesce("borrowers", F.lit(0)).cast("long").alias("borrowers"))


def rating_distribution_compare(distribution: DataFrame, periods: int = PERIODS) -> DataFrame:
    return distribution.filter(F.col("period").isin(1, periods)).select(
        "rating", F.col("period").alias("year"), "borrowers")


def rating_retention(codes: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Mean over the yearly transitions of P(stay at r | r at t and any code at t+1); ranked."""
    moves = codes.filter((F.col("period") >= 2) & F.col("code").isNotNull()).withColumn(
        "rating", code_to_rating(F.col("prev_code"))).filter(F.col("rating").isNotNull())
    per_year = moves.groupBy("period", "rating").agg(
        F.sum(F.when(F.col("code") == F.col("prev_code"), F.col("rows")).otherwise(0)).alias("_stay"),
        F.sum("rows").alias("_denom"))
    grid = period_grid(codes.sparkSession, 2, periods)
    yearly = grid.join(per_year, ["period", "rating"], "left").select(
        "rating", F.when(F.col("_denom") > 0, F.col("_stay") / F.col("_denom")).otherwise(0.0).alias("r"))
    avg = yearly.groupBy("rating").agg(F.avg("r").alias("avg_retention"))
    order = F.array_position(F.array(*[F.lit(r) for r in SCALE]), F.col("rating"))
    w = Window.orderBy(F.desc("avg_retention"), order)
    return avg.select("rating", "avg_retention", F.row_number().over(w).cast("int").alias("rank"))


def downgrade_intensity(codes: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Downgrades, upgrades and (down - up) / all rows per yearly transition (numeric block)."""
    prev, cur = on_scale_code(F.col("prev_code")), on_scale_code(F.col("code"))
    agg = codes.filter(F.col("period") >= 2).groupBy("period").agg(
        F.sum(F.when(prev.isNotNull() & cur.isNotNull() & (cur > prev), F.col("rows")).otherwise(0)).alias("down"),
        F.sum(F.when(prev.isNotNull() & cur.isNotNull() & (cur < prev), F.col("rows")).otherwise(0)).alias("up"),
        F.sum("rows").alias("_all"))
    return agg.select((F.col("period") - 1).cast("int").alias("from_period"), F.col("period").cast("int").alias("to_period"),
                      F.col("down").cast("long").alias("downgrades"), F.col("up").cast("long").alias("upgrades"),
                      ((F.col("down") - F.col("up")) / F.col("_all")).alias("intensity"))


def average_rating_shift(codes: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Mean on-scale code at the start and end of each transition (each skips its own off-scale rows)."""
    cur = on_scale_code(F.col("code"))
    means = codes.groupBy("period").agg(
        (F.sum(cur * F.col("rows")) / F.sum(F.when(cur.isNotNull(), F.col("rows")))).alias("mean_code"))
    start = means.select((F.col("period") + 1).alias("period"), F.col("mean_code").alias("mean_code_start"))
    end = means.select("period", F.col("mean_code").alias("mean_code_end"))
    grid = codes.sparkSession.range(2, periods + 1).select(F.col("id").cast("int").alias("period"))
    return (grid.join(start, "period", "left").join(end, "period", "left")
            .select((F.col("period") - 1).cast("int").alias("from_period"), F.col("period").alias("to_period"),
                    "mean_code_start", "mean_code_end",
                    (F.col("mean_code_end") - F.col("mean_code_start")).alias("shift")))


def worst_risk_period(intensity: DataFrame) -> DataFrame:
    """The transition with the highest net downgrade intensity, ties to the earliest (top-1 report)."""
    return intensity.orderBy(F.desc("intensity"), "to_period").limit(1).select(
        "from_period", "to_period", "intensity")


def lgd_box_stats(lgds: DataFrame) -> DataFrame:
    """Box statistics of LGD per period and scale rating."""
    return box_stats(lgds, ["period", "rating"], "lgd").select(
        F.col("period").cast("int"), "rating", *BOX_COLUMNS)


# ---------------------------------------------------------------------------------------- stress tests

def scenario_first_rows(sheet: DataFrame) -> DataFrame:
    """The row with the lowest line number of every non-null scenario group."""
    cols = [c for c in sheet.columns if c not in ("group_no",)]
    first = (sheet.filter(F.col("group_no").isNotNull()).groupBy("group_no")
             .agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("_row")))
    return first.select(F.col("group_no").alias("scenario_id"), "_row.*")


def scenario_lgd_multipliers(sheet: DataFrame, periods: int = PERIODS) -> DataFrame:
    first = scenario_first_rows(sheet)
    rows = [F.struct(F.lit(t).alias("period"), F.col(f"year_{t}").alias("multiplier")) for t in range(1, periods + 1)]
    return first.select(F.col("scenario_id").cast("int"), F.inline(F.array(*rows)))


def scenario_rating_map(sheet: DataFrame) -> DataFrame:
    first = scenario_first_rows(sheet)
    rows = [F.struct(F.lit(r).alias("from_rating"), F.col(r.lower()).alias("to_rating")) for r in SCALE]
    return first.select(F.col("scenario_id").cast("int"), F.inline(F.array(*rows)))


def _stressed_lgd(lgds: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Per scenario, period and rating: count and sum of min(LGD * m, 100) (null m leaves LGD null)."""
    raw = F.col("lgd") * F.col("multiplier")
    stressed = F.when(raw > 100, F.lit(100.0)).otherwise(raw)
    return (lgds.join(F.broadcast(multipliers), "period", "inner")
            .groupBy("scenario_id", "period", "rating")
            .agg(F.sum(F.when(stressed.isNotNull(), F.col("cnt")).otherwise(0)).alias("n_stressed"),
                 F.sum(stressed * F.col("cnt")).alias("sum_stressed")))


def _stress_terms(moves: DataFrame, lgds: DataFrame, multipliers: DataFrame, pds: DataFrame,
                  periods: int = PERIODS) -> DataFrame:
    grid = (multipliers.select("scenario_id").distinct()
            .select("scenario_id", F.explode(F.sequence(F.lit(2), F.lit(periods))).alias("period"))
            .select("scenario_id", "period", F.explode(F.array(*[F.lit(r) for r in SCALE])).alias("rating")))
    exp = rating_exposure(moves, periods)
    terms = (grid.join(_stressed_lgd(lgds, multipliers), ["scenario_id", "period", "rating"], "left")
             .join(exp, ["period", "rating"], "left").join(pds, ["period", "rating"], "left"))
    mean_lgd = F.when(F.col("n_stressed") > 0, F.col("sum_stressed") / F.col("n_stressed"))
    mean_ead = F.when(F.col("n_ead") > 0, F.col("sum_ead") / F.col("n_ead"))
    return terms.select("scenario_id", "period", "rating", F.coalesce("pd", F.lit(0.0)).alias("pd"),
                        mean_lgd.alias("stressed_mean_lgd"), mean_ead.alias("mean_ead"),
                        F.coalesce("sum_ead", F.lit(0.0)).alias("total_ead"))


def lgd_stress_by_rating(moves: DataFrame, lgds: DataFrame, multipliers: DataFrame, pds: DataFrame,
                         periods: int = PERIODS) -> DataFrame:
    """Per-borrower stressed EL: PD * mean stressed LGD / 100 * mean EAD (0 when a mean is missing)."""
    t = _stress_terms(moves, lgds, multipliers, pds, periods)
    el = F.when(F.col("stressed_mean_lgd").isNotNull() & F.col("mean_ead").isNotNull(),
                F.col("pd") * F.col("stressed_mean_lgd") / 100 * F.col("mean_ead")).otherwise(F.lit(0.0))
    return t.select(F.col("scenario_id").cast("int"), F.col("period").cast("int"), "rating", "stressed_mean_lgd",
                    "mean_ead", el.alias("el_per_borrower"))


def lgd_stress_impact(moves: DataFrame, lgds: DataFrame, multipliers: DataFrame, pds: DataFrame,
                      base_el: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Portfolio EL under LGD stress (total EAD per rating) against the unstressed EL, per period."""
    t = _stress_terms(moves, lgds, multipliers, pds, periods)
    term = F.when(F.col("stressed_mean_lgd").isNotNull(),
                  F.col("pd") * F.col("stressed_mean_lgd") / 100 * F.col("total_ead")).otherwise(F.lit(0.0))
    stressed = t.groupBy("scenario_id", "period").agg(F.sum(term).alias("stressed_el"))
    out = stressed.join(base_el.withColumnRenamed("expected_loss", "base_el"), "period", "left")
    diff = F.col("stressed_el") - F.col("base_el")
    return out.select(F.col("scenario_id").cast("int"), F.col("period").cast("int"), "base_el", "stressed_el",
                      diff.alias("difference"),
                      F.when(F.col("base_el") > 0, 100 * diff / F.col("base_el")).otherwise(F.lit(0.0))
                      .alias("pct_change"))


def lgd_stress_summary(impact: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Mean and maximum percent change, the earliest period at the maximum, last period's stressed EL."""
    return impact.groupBy("scenario_id").agg(
        F.avg("pct_change").alias("mean_pct_change"), F.max("pct_change").alias("max_pct_change"),
        F.max_by(F.col("period"), F.struct(F.col("pct_change"), -F.col("period"))).cast("int").alias("max_period"),
        F.max(F.when(F.col("period") == periods, F.col("stressed_el"))).alias("last_stressed_el"))


def lgd_stress_skips(wide: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Records that the LGD stress test leaves out, per period and rating, by reason; zero-filled.

    Besides the eight scale letters, ``OFF_SCALE`` holds other rating texts and ``UNRATED`` nulls: the test skips
    all of both, and of the others those without LGD or EAD.
    """
    rows = []
    for t in range(2, periods + 1):
        rating = normalize_rating(F.col(f"rating_{t}"))
        rows.append(F.struct(F.lit(t).alias("period"), F.when(rating.isNull(), "UNRATED").when(
            rating.isin(SCALE), rating).otherwise("OFF_SCALE").alias("rating"),
            F.col(f"lgd_pct_{t}").isNull().alias("_lgd"), F.col(f"ead_{t}").isNull().alias("_ead")))
    counts = wide.select(F.inline(F.array(*rows))).groupBy("period", "rating").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_lgd").alias("null_lgd"), F.count_if("_ead").alias("null_ead"),
        F.count_if(F.col("_lgd") | F.col("_ead") | ~F.col("rating").isin(SCALE)).alias("skipped"))
    names = F.array(*[F.lit(r) for r in (*SCALE, "OFF_SCALE", "UNRATED")])
    grid = wide.sparkSession.range(2, periods + 1).select(F.col("id").cast("int").alias("period"),
                                                          F.explode(names).alias("rating"))
    return grid.join(counts, ["period", "rating"], "left").na.fill(0)


def apply_migration_scenario(wide: DataFrame, rating_map: DataFrame, scenario_id: int = DEFAULT_SCENARIO,
                             periods: int = PERIODS) -> DataFrame:
    """Stressed final-year rating = the scenario map applied to the previous year's normalised rating."""
    prev_col, last_col = f"rating_{periods - 1}", f"rating_{periods}"
    mapping = rating_map.filter(F.col("scenario_id") == scenario_id).select(
        F.col("from_rating").alias("_from"), F.col("to_rating").alias("stressed_rating"))
    rows = wide.select("borrower_number", normalize_rating(F.col(prev_col)).alias(prev_col),
                       normalize_rating(F.col(last_col)).alias(last_col),
                       F.col(f"lgd_pct_{periods}").alias("_lgd"), F.col(f"ead_{periods}").alias("_ead"))
    # The map has at most eight rows (one per scale letter), so broadcasting it is always safe.
    joined = rows.join(F.broadcast(mapping), F.col(prev_col) == F.col("_from"), "left")
    return joined.select("borrower_number", prev_col, last_col, "stressed_rating", "_lgd", "_ead")


def migration_stress_loss(applied: DataFrame, pds: DataFrame, scenario_id: int = DEFAULT_SCENARIO,
                          periods: int = PERIODS) -> DataFrame:
    """Sum of PD_T(stressed) * LGD_T / 100 * EAD_T by previous-year rating, with a TOTAL row."""
    prev_col = f"rating_{periods - 1}"
    last_pd = pds.filter(F.col("period") == periods).select(F.col("rating").alias("stressed_rating"), "pd")
    counted = applied.filter(F.col(prev_col).isin(SCALE) & F.col("stressed_rating").isNotNull()
                             & F.col("_lgd").isNotNull() & F.col("_ead").isNotNull())
    loss = (counted.join(F.broadcast(last_pd), "stressed_rating", "left")
            .select(prev_col, (F.coalesce("pd", F.lit(0.0)) * F.col("_lgd") / 100 * F.col("_ead")).alias("_loss")))
    by = loss.groupBy(prev_col).agg(F.count(F.lit(1)).alias("rows"), F.sum("_loss").alias("stressed_el"))
    grid = applied.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in SCALE])).alias(prev_col))
    per = grid.join(by, prev_col, "left").select(
        prev_col, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("stressed_el", F.lit(0.0)).alias("stressed_el"))
    total = per.agg(F.lit("TOTAL").alias(prev_col), F.sum("rows").cast("long").alias("rows"),
                    F.sum("stressed_el").alias("stressed_el"))
    return per.unionByName(total).select(F.lit(scenario_id).cast("int").alias("scenario_id"), prev_col, "rows",
                                         "stressed_el")


def migration_stress_skips(applied: DataFrame, periods: int = PERIODS) -> DataFrame:
    """How many rows the migration stress test leaves out, by reason (first reason that applies)."""
    prev_col = f"rating_{periods - 1}"
    reason = (F.when(F.col(prev_col).isNull(), "null_prior_rating")
              .when(~F.col(prev_col).isin(SCALE), "off_scale_prior_rating")
              .when(F.col("stressed_rating").isNull(), "unmapped_rating")
              .when(F.col("_lgd").isNull(), "null_lgd")
              .when(F.col("_ead").isNull(), "null_ead"))
    return (applied.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def migration_stress_impact(loss: DataFrame, base_el: DataFrame, periods: int = PERIODS) -> DataFrame:
    prev_col = f"rating_{periods - 1}"
    total = loss.filter(F.col(prev_col) == "TOTAL").select("scenario_id", "stressed_el")
    base = base_el.filter(F.col("period") == periods).select(F.max("expected_loss")).scalar()
    diff = F.col("stressed_el") - F.col("base_el")
    return total.withColumn("base_el", base).select(
        "scenario_id", "base_el", "stressed_el", diff.alias("difference"),
        F.when(F.col("base_el") > 0, 100 * diff / F.col("base_el")).otherwise(F.lit(0.0)).alias("pct_change"))


def migration_stress_distribution(applied: DataFrame, scenario_id: int = DEFAULT_SCENARIO,
                                  periods: int = PERIODS) -> DataFrame:
    last_col = f"rating_{periods}"
    actual = applied.groupBy(F.col(last_col).alias("rating")).agg(F.count(F.lit(1)).alias("actual"))
    stressed = applied.groupBy(F.col("stressed_rating").alias("rating")).agg(F.count(F.lit(1)).alias("stressed"))
    grid = applied.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in SCALE])).alias("rating"))
    out = grid.join(actual, "rating", "left").join(stressed, "rating", "left").select(
        "rating", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        F.coalesce("stressed", F.lit(0)).cast("long").alias("stressed"))
    return out.select(F.lit(scenario_id).cast("int").alias("scenario_id"), "rating", "actual", "stressed",
                      (F.col("stressed") - F.col("actual")).alias("change"))


def migration_stress_moves(applied: DataFrame, scenario_id: int = DEFAULT_SCENARIO,
                           periods: int = PERIODS) -> DataFrame:
    prev_code = rating_code(F.col(f"rating_{periods - 1}"))
    new_code = rating_code(F.col("stressed_rating"))
    both = prev_code.isNotNull() & new_code.isNotNull()
    agg = applied.agg(
        F.count_if(both & (new_code > prev_code)).alias("downgrades"),
        F.count_if(both & (new_code < prev_code)).alias("upgrades"),
        F.count_if(both & (new_code == prev_code)).alias("unchanged"),
        F.count(F.lit(1)).alias("_all"),
        (F.count_if(F.col("stressed_rating") == DEFAULT_RATING)
         - F.count_if(F.col(f"rating_{periods}") == DEFAULT_RATING)).alias("net_defaults"))

    def pct(c):
        return F.when(F.col("_all") > 0, 100 * F.col(c) / F.col("_all")).otherwise(F.lit(0.0))

    return agg.select(F.lit(scenario_id).cast("int").alias("scenario_id"), "downgrades", "upgrades", "unchanged",
                      pct("downgrades").alias("downgrade_pct"), pct("upgrades").alias("upgrade_pct"),
                      pct("unchanged").alias("unchanged_pct"), F.col("net_defaults").cast("long"))


def migration_stress_sweep(wide: DataFrame, rating_map: DataFrame, pds: DataFrame, base_el: DataFrame,
                           periods: int = PERIODS) -> DataFrame:
    """The migration stress test for every scenario of the sheet in one pass over the book.

    A loss depends on the scenario only through the previous year's rating, so the book is summed to one
    row per rating before it meets the scenarios.
    """
    prev_col = f"rating_{periods - 1}"
    rows = wide.select(normalize_rating(F.col(prev_col)).alias("_prev"), F.col(f"lgd_pct_{periods}").alias("_lgd"),
                       F.col(f"ead_{periods}").alias("_ead")).filter(
        F.col("_prev").isin(SCALE) & F.col("_lgd").isNotNull() & F.col("_ead").isNotNull())
    held = rows.groupBy("_prev").agg(F.count(F.lit(1)).alias("_rows"),
                                     F.sum(F.col("_lgd") / 100 * F.col("_ead")).alias("_exposed"))
    mapping = rating_map.select("scenario_id", F.col("from_rating").alias("_prev"),
                                F.col("to_rating").alias("stressed_rating"))
    last_pd = pds.filter(F.col("period") == periods).select(F.col("rating").alias("stressed_rating"), "pd")
    counted = (mapping.filter(F.col("stressed_rating").isNotNull()).join(held, "_prev")
               .join(last_pd, "stressed_rating", "left"))
    loss = counted.groupBy("scenario_id").agg(
        F.sum("_rows").alias("rows"), F.sum(F.coalesce("pd", F.lit(0.0)) * F.col("_exposed")).alias("stressed_el"))
    scenarios = rating_map.select("scenario_id").distinct()
    base = base_el.filter(F.col("period") == periods).select(F.max("expected_loss")).scalar()
    out = scenarios.join(loss, "scenario_id", "left").select(
        F.col("scenario_id").cast("int"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("stressed_el", F.lit(0.0)).alias("stressed_el")).withColumn("base_el", base)
    diff = F.col("stressed_el") - F.col("base_el")
    return out.select("scenario_id", "rows", "base_el", "stressed_el", diff.alias("difference"),
                      F.when(F.col("base_el") > 0, 100 * diff / F.col("base_el")).otherwise(F.lit(0.0))
                      .alias("pct_change"))
