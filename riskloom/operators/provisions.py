"""Provisions for every loan: one year of expected loss while its rating holds, several years' once it has worsened.

Default chances come from the last yearly transition matrix, with defaults kept, and from its powers. The matrix has 64 cells, so
its powers are worked out once and every record takes its two chances from a table of eight ratings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ratings import DEFAULT_RATING, SCALE, normalize_rating, rating_code
from riskloom.operators.credit import PERIODS

# Steps down the scale since the first rating that make several years' losses due.
WORSENED_STEPS = 2
YEARS_AHEAD = 5


def default_chances(matrix: DataFrame, period: int = PERIODS, years: int = YEARS_AHEAD) -> DataFrame:
    """``rating, pd_year, pd_life``: chance of a default within one and within ``years`` years, at one period's rates."""
    chance = np.zeros((len(SCALE), len(SCALE)))
    for row in matrix.where(F.col("period") == period).collect():
        chance[SCALE.index(row["from_rating"]), SCALE.index(row["to_rating"])] = row["probability"]
    last = SCALE.index(DEFAULT_RATING)
    chance[last] = np.eye(len(SCALE))[last]
    ahead = np.linalg.matrix_power(chance, years)
    return matrix.sparkSession.createDataFrame(
        [(rating, float(chance[i, last]), float(ahead[i, last])) for i, rating in enumerate(SCALE)],
        "rating string, pd_year double, pd_life double")


def provisions(book: DataFrame, chances: DataFrame, period: int = PERIODS, steps: int = WORSENED_STEPS) -> DataFrame:
    """One row for each record that holds a rating of the scale in ``period``, with its stage and provision.

    Stage 3 are defaults, stage 2 ratings at least ``steps`` below the record's first one, stage 1 all others. The provision is
    null where LGD or EAD is missing; an LGD above 100 percent is used as it is. Repeated rows are separate records.
    """
    held = F.array(*[normalize_rating(F.col(f"rating_{t}")) for t in range(1, period + 1)])
    lgd, ead = (F.nanvl(f"{name}_{period}", F.lit(None).cast("double")) for name in ("lgd_pct", "ead"))
    rated = book.select("borrower_number", F.get(F.filter(held, lambda r: r.isin(SCALE)), 0).alias("first_rating"),
                        normalize_rating(F.col(f"rating_{period}")).alias("rating"), lgd.alias("_lgd"),
                        ead.alias("exposure"))
    fallen = rating_code(F.col("rating")) - rating_code(F.col("first_rating"))
    stage = F.when(F.col("rating") == DEFAULT_RATING, 3).when(fallen >= steps, 2).otherwise(1)
    # Eight rows; ratings off the scale find no partner.
    return rated.join(F.broadcast(chances), "rating").withColumn("stage", stage).select(
        "borrower_number", "first_rating", "rating", "stage", "pd_year", "pd_life", "exposure",
        (F.when(F.col("stage") == 1, F.col("pd_year")).otherwise(F.col("pd_life")) * F.col("_lgd") / 100 * F.col("exposure"))
        .alias("provision"))


def stage_totals(provided: DataFrame) -> DataFrame:
    """``stage, records, without_provision, exposure, provision`` for each stage that records are in."""
    return provided.groupBy("stage").agg(
        F.count("*").alias("records"), F.count_if(F.col("provision").isNull()).alias("without_provision"),
        F.sum("exposure").alias("exposure"), F.sum("provision").alias("provision"))
