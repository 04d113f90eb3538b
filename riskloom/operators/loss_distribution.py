"""How much a loan book could lose in a bad year, when defaults come together.

One common factor moves all borrowers of a year; given the factor, they default independently. Records of one default chance
whose defaults cost the same within a percent are therefore counted together: in each simulated year the number of defaults
among them is one binomial draw. A single aggregate over the book leaves a small table of such groups, whose size depends on
the range of costs and not on the number of records, and tasks share the simulated years.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ratings import SCALE, normalize_rating
from riskloom.operators.credit import PERIODS
from riskloom.session import cut_lineage, ship_package

RETURN_YEARS = (10, 20, 100, 1000)
# Share of a borrower's fortune that all have in common.
CORRELATION = 0.15
# A multiple of all return periods.
YEARS = 100_000
YEARS_PER_BLOCK = 500
# Costs within one group differ by at most this factor.
COST_STEP = 1.01
# Binomial draws that are held at once.
DRAWS = 1 << 21
SEED = 42

_NORMAL = NormalDist()


def cost_groups(book: DataFrame, pds: DataFrame, period: int = PERIODS) -> DataFrame:
    """``p, records, cost``: records with one default chance and nearly one cost of a default, and their mean cost.

    ``pds`` has a chance ``pd_used`` for each ``rating``. Records without a rating on the scale, LGD or EAD are left out.
    """
    lgd, ead = (F.nanvl(f"{name}_{period}", F.lit(None).cast("double")) for name in ("lgd_pct", "ead"))
    costs = book.select(normalize_rating(F.col(f"rating_{period}")).alias("rating"), (lgd / 100 * ead).alias("cost"))
    size = F.floor(F.log(F.abs("cost")) / float(np.log(COST_STEP)))
    grouped = costs.where(F.col("rating").isin(SCALE) & F.col("cost").isNotNull()).groupBy(
        "rating", F.signum("cost").alias("sign"), size.alias("size")).agg(
        F.count("*").alias("records"), F.avg("cost").alias("cost"))
    return grouped.join(F.broadcast(pds), "rating").select(F.col("pd_used").alias("p"), "records", "cost")


def chances_given(p: float, factor: np.ndarray, correlation: float) -> np.ndarray:
    """Chance of a default in years with the given common factors, for a chance ``p`` over all years."""
    if not 0 < p < 1:
        return np.full(len(factor), p)
    bound = (_NORMAL.inv_cdf(p) - np.sqrt(correlation) * factor) / np.sqrt(1 - correlation)
    return np.array([_NORMAL.cdf(x) for x in bound])


def simulated_losses(groups: pd.DataFrame, block: int, years: int, all_years: int, correlation: float,
                     seed: int) -> np.ndarray:
    """Losses of one block of years. Each year takes its factor from its own slice of the normal distribution."""
    random = np.random.default_rng([seed, block])
    ranks = (block * years + np.arange(years) + random.uniform(0.001, 0.999, years)) / all_years
    factor = np.array([_NORMAL.inv_cdf(rank) for rank in ranks])
    kinds, kind = np.unique(groups["p"].to_numpy(), return_inverse=True)
    chances = np.stack([chances_given(p, factor, correlation) for p in kinds.tolist()], axis=1)
    records, cost = groups["records"].to_numpy(), groups["cost"].to_numpy()
    step = max(1, DRAWS // len(groups))
    return np.concatenate([random.binomial(records, chances[first:first + step, kind]) @ cost
                           for first in range(0, years, step)])


def loss_distribution(groups: DataFrame, return_years: tuple[int, ...] = RETURN_YEARS, correlation: float = CORRELATION,
                      seed: int = SEED) -> DataFrame:
    """``return_years, expected_loss, bad_year_loss, mean_worse_loss`` from ``cost_groups``.

    ``bad_year_loss`` is exceeded in one of ``return_years`` years at most, and ``mean_worse_loss`` is the mean of the worst such
    years. A book without records loses nothing.
    """
    spark = groups.sparkSession
    ship_package(spark)
    # In a fixed order, so that equal seeds draw equal years.
    table = groups.toPandas().sort_values(["p", "cost"], ignore_index=True)
    expected = float((table["p"] * table["records"] * table["cost"]).sum())
    if table.empty:
        return spark.createDataFrame([(n, 0.0, 0.0, 0.0) for n in return_years],
                                     "return_years int, expected_loss double, bad_year_loss double, mean_worse_loss double")
    shared = spark.sparkContext.broadcast(table)

    def simulate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"].tolist():
                yield pd.DataFrame({"loss": simulated_losses(shared.value, block, YEARS_PER_BLOCK, YEARS, correlation, seed)})

    blocks = YEARS // YEARS_PER_BLOCK
    losses = cut_lineage(spark.range(0, blocks, 1, min(blocks, 4 * spark.sparkContext.defaultParallelism))
                         .mapInPandas(simulate, "loss double"))
    # The simulated years are of fixed number, so one task can rank them.
    ranked = losses.withColumn("place", F.row_number().over(Window.orderBy(F.desc("loss"))))
    worst = [F.struct(F.lit(n).alias("return_years"), F.lit(expected).alias("expected_loss"),
                      F.max(F.when(F.col("place") == YEARS // n + 1, F.col("loss"))).alias("bad_year_loss"),
                      F.avg(F.when(F.col("place") <= YEARS // n, F.col("loss"))).alias("mean_worse_loss"))
             for n in return_years]
    return ranked.agg(F.array(*worst).alias("rows")).select(F.inline("rows"))
