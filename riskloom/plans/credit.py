"""Loan-book jobs: each takes a session and the folder holding the Parquet tables and returns a DataFrame.

Inputs are ``borrower_ratings`` (wide ten-year workbook rows) and ``stress_scenarios`` (the scenario sheet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import book_checks, loss_distribution, resampling
from riskloom.operators import provisions as provisioning
from riskloom.operators import credit as ops
from riskloom.session import cut_lineage, new_run_dir, use_utc
from riskloom.sources.tables import read_table

DEFAULT_SCENARIO = ops.DEFAULT_SCENARIO


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrower_ratings")


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stress_scenarios")


def _pds(wide: DataFrame, with_values: bool = True) -> tuple[DataFrame, DataFrame]:
    moves = ops.letter_moves(wide, with_values=with_values)
    return moves, ops.pd_by_rating(ops.transition_matrix(moves))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw letter-block texts with their normalised letter, code and frequency."""
    return ops.normalize_ratings(_book(spark, data_dir))


def wide_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long borrower-by-period panel (ten rows per workbook row)."""
    return ops.wide_to_panel(_book(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per period and rating (numeric block), zero-filled over the scale."""
    return ops.rating_distribution(ops.code_moves(_book(spark, data_dir)))


def rating_distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against last period's rating mix."""
    return ops.rating_distribution_compare(rating_distribution(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly 8 x 8 transition probabilities for periods 2..10."""
    return ops.transition_matrix(ops.letter_moves(_book(spark, data_dir), with_values=False))


def pd_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default per period and rating."""
    return _pds(_book(spark, data_dir), with_values=False)[1]


def portfolio_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-mix weighted default probability per period."""
    moves, pds = _pds(_book(spark, data_dir), with_values=False)
    return ops.portfolio_pd(moves, pds)


def expected_loss_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """PD x mean LGD x total EAD per period and rating (PD of D forced to 1)."""
    moves, pds = _pds(_book(spark, data_dir))
    return ops.expected_loss_by_rating(moves, pds)


def portfolio_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expected loss per period."""
    return ops.portfolio_expected_loss(expected_loss_by_rating(spark, data_dir))


def cumulative_pd_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative PD per horizon and rating, the rating held fixed."""
    return ops.cumulative_pd_by_rating(_pds(_book(spark, data_dir), with_values=False)[1])


def portfolio_cumulative_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative PD per horizon weighted by the first period's rating mix."""
    moves, pds = _pds(_book(spark, data_dir), with_values=False)
    return ops.portfolio_cumulative_pd(moves, ops.cumulative_pd_by_rating(pds))


def scenario_lgd_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly LGD multipliers of every scenario group's first sheet row."""
    return ops.scenario_lgd_multipliers(_sheet(spark, data_dir))


def scenario_rating_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating migration map of every scenario group's first sheet row."""
    return ops.scenario_rating_map(_sheet(spark, data_dir))


def _lgd_stress_inputs(spark, data_dir, scenario_id):
    wide = _book(spark, data_dir)
    moves, pds = _pds(wide)
    mult = ops.scenario_lgd_multipliers(_sheet(spark, data_dir))
    if scenario_id is not None:
        mult = mult.filter(F.col("scenario_id") == scenario_id)
    return wide, moves, pds, mult


def lgd_stress_by_rating(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Per-borrower stressed expected loss per period and rating under one LGD scenario."""
    wide, moves, pds, mult = _lgd_stress_inputs(spark, data_dir, scenario_id)
    return ops.lgd_stress_by_rating(moves, ops.lgd_values(wide), mult, pds)


def lgd_stress_impact(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Stressed against unstressed portfolio expected loss per period under one LGD scenario."""
    wide, moves, pds, mult = _lgd_stress_inputs(spark, data_dir, scenario_id)
    base = ops.portfolio_expected_loss(ops.expected_loss_by_rating(moves, pds))
    return ops.lgd_stress_impact(moves, ops.lgd_values(wide), mult, pds, base)


def lgd_stress_summary(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Mean / maximum percent change of the LGD stress, its period and the last stressed loss."""
    return ops.lgd_stress_summary(lgd_stress_impact(spark, data_dir, scenario_id))


def scenario_sweep_stress_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The LGD stress test for every scenario of the sheet in one job."""
    return lgd_stress_impact(spark, data_dir, scenario_id=None).select(
        "scenario_id", "period", "stressed_el", "pct_change")


def _applied(spark, data_dir, scenario_id):
    wide = _book(spark, data_dir)
    rating_map = ops.scenario_rating_map(_sheet(spark, data_dir))
    return wide, ops.apply_migration_scenario(wide, rating_map, scenario_id)


def apply_migration_scenario(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Each record's stressed final-year rating from its previous-year rating."""
    return _applied(spark, data_dir, scenario_id)[1].drop("_lgd", "_ead")


def migration_stress_loss(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO,
                          output_dir: str | None = None) -> DataFrame:
    """Final-year expected loss under the migration stress by previous-year rating and in total.

    Writes the number of skipped rows by reason to ``skipped_rows`` under ``output_dir``.
    """
    out = output_dir or new_run_dir(spark, "migration_stress_loss")
    wide, applied = _applied(spark, data_dir, scenario_id)
    ops.migration_stress_skips(applied).write.mode("overwrite").parquet(f"{out}/skipped_rows")
    return ops.migration_stress_loss(applied, _pds(wide)[1], scenario_id)


def migration_stress_skips(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Rows the migration stress test leaves out, by reason."""
    return ops.migration_stress_skips(_applied(spark, data_dir, scenario_id)[1])


def scenario_sweep_migration_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-year migration-stressed loss against the unstressed loss for every scenario group."""
    wide = _book(spark, data_dir)
    moves, pds = _pds(wide)
    base = ops.portfolio_expected_loss(ops.expected_loss_by_rating(moves, pds))
    return ops.migration_stress_sweep(wide, ops.scenario_rating_map(_sheet(spark, data_dir)), pds, base)


def migration_stress_impact(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Migration-stressed final-year loss against the unstressed final-year loss."""
    wide, applied = _applied(spark, data_dir, scenario_id)
    moves, pds = _pds(wide)
    loss = ops.migration_stress_loss(applied, pds, scenario_id)
    base = ops.portfolio_expected_loss(ops.expected_loss_by_rating(moves, pds))
    return ops.migration_stress_impact(loss, base)


def migration_stress_distribution(spark: SparkSession, data_dir: str,
                                  scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Final-year rating counts, actual against stressed."""
    return ops.migration_stress_distribution(_applied(spark, data_dir, scenario_id)[1], scenario_id)


def migration_stress_moves(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO) -> DataFrame:
    """Downgrades, upgrades and unchanged records under the migration stress; net new defaults."""
    return ops.migration_stress_moves(_applied(spark, data_dir, scenario_id)[1], scenario_id)


def stress_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the LGD stress test leaves out, per period and rating, by reason."""
    return ops.lgd_stress_skips(_book(spark, data_dir))


def cumulative_pd_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default probability with migrating ratings, beside the fixed-rating version."""
    return ops.cumulative_pd_matrix(transition_matrix(spark, data_dir))


def rating_transition_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly transition matrices per year of first rating: seasoning apart from calendar effects."""
    return ops.cohort_transitions(_book(spark, data_dir))


def rating_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings ranked by their mean yearly probability of staying put."""
    return ops.rating_retention(ops.code_moves(_book(spark, data_dir)))


def downgrade_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downgrades, upgrades and net downgrade intensity per yearly transition."""
    return ops.downgrade_intensity(ops.code_moves(_book(spark, data_dir)))


def average_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating code at the start and end of each transition."""
    return ops.average_rating_shift(ops.code_moves(_book(spark, data_dir)))


def worst_risk_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transition with the highest net downgrade intensity."""
    return ops.worst_risk_period(downgrade_intensity(spark, data_dir))


def lgd_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """LGD box statistics per period and rating."""
    return ops.lgd_box_stats(ops.rated_lgds(_book(spark, data_dir)))


def credit_risk_intervals(spark: SparkSession, data_dir: str, resamples: int = resampling.RESAMPLES,
                          seed: int = resampling.SEED) -> DataFrame:
    """Default rates and expected losses per period with 95% intervals from resampling the book's records."""
    return resampling.risk_intervals(_book(spark, data_dir), resamples=resamples, seed=seed)


def loan_loss_provisions(spark: SparkSession, data_dir: str, steps: int = provisioning.WORSENED_STEPS,
                         years: int = provisioning.YEARS_AHEAD, output_dir: str | None = None) -> DataFrame:
    """A provision for each record of the loan book that is rated in the final year.

    Writes, under ``output_dir`` (a fresh folder below the checkpoint root by default), the rows as ``provisions``, totals
    per stage as ``stages``, and as ``left_out`` how many records have no provision or no rating on the scale.
    """
    out = output_dir or new_run_dir(spark, "loan_loss_provisions")
    book = _book(spark, data_dir)
    matrix = ops.transition_matrix(ops.letter_moves(book, with_values=False))
    provisioning.provisions(book, provisioning.default_chances(matrix, years=years), steps=steps).write.mode(
        "overwrite").parquet(f"{out}/provisions")
    provided = spark.read.parquet(f"{out}/provisions")
    provisioning.stage_totals(provided).write.mode("overwrite").parquet(f"{out}/stages")
    provided.agg(F.count_if(F.col("provision").isNull()).alias("without_provision"),
                 F.lit(book.count() - provided.count()).alias("without_rating")).write.mode("overwrite").parquet(
        f"{out}/left_out")
    return provided.drop("exposure")


def credit_loss_distribution(spark: SparkSession, data_dir: str, seed: int = loss_distribution.SEED) -> DataFrame:
    """Losses of the loan book in the worst of 10, 20, 100 and 1000 years, beside the loss to expect."""
    book = _book(spark, data_dir)
    chances = ops.expected_loss_by_rating(*_pds(book)).where(F.col("period") == ops.PERIODS).select("rating", "pd_used")
    return loss_distribution.loss_distribution(loss_distribution.cost_groups(book, chances), seed=seed)


def loan_book_validate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Faulty cells per year, and repeated and conflicting records, of the loan book.

    Writes, under ``output_dir`` (a fresh folder below the checkpoint root by default), the rows that pass as
    ``kept`` and the others with their ``check`` as ``quarantine``; together they are the input's rows.
    """
    out = output_dir or new_run_dir(spark, "loan_book_validate")
    book = _book(spark, data_dir)
    split = cut_lineage(book_checks.split_records(book))
    split.where("check is null").drop("copies", "check").write.mode("overwrite").parquet(f"{out}/kept")
    book_checks.quarantined(split).write.mode("overwrite").parquet(f"{out}/quarantine")
    return book_checks.cell_faults(book).unionByName(book_checks.record_faults(split))


def credit_risk_report(spark: SparkSession, data_dir: str, scenario_id: int = DEFAULT_SCENARIO,
                       output_dir: str | None = None) -> DataFrame:
    """The whole loan-book study, one row per period 2..10.

    Writes, under ``output_dir`` (a fresh folder below the checkpoint root by default): the long panel,
    the transition matrices, PD and expected loss by rating, the migration stress result and the rows
    each stress test skipped. The small aggregates are written once and read back, so every report
    column comes from the same materialised figures.
    """
    use_utc(spark)
    out = output_dir or new_run_dir(spark, "credit_risk_report")
    wide = _book(spark, data_dir)
    ops.wide_to_panel(wide).write.mode("overwrite").parquet(f"{out}/rating_panel")
    ops.letter_moves(wide).write.mode("overwrite").parquet(f"{out}/letter_moves")
    ops.lgd_values(wide).write.mode("overwrite").parquet(f"{out}/lgd_values")
    moves = spark.read.parquet(f"{out}/letter_moves")
    lgds = spark.read.parquet(f"{out}/lgd_values")
    matrix = ops.transition_matrix(moves)
    matrix.write.mode("overwrite").parquet(f"{out}/transition_matrix")
    matrix = spark.read.parquet(f"{out}/transition_matrix")
    pds = ops.pd_by_rating(matrix)
    el = ops.expected_loss_by_rating(moves, pds).join(pds, ["period", "rating"], "left")
    el.write.mode("overwrite").parquet(f"{out}/pd_and_expected_loss_by_rating")
    el = spark.read.parquet(f"{out}/pd_and_expected_loss_by_rating")
    base = ops.portfolio_expected_loss(el)
    sheet = _sheet(spark, data_dir)
    mult = ops.scenario_lgd_multipliers(sheet).filter(F.col("scenario_id") == scenario_id)
    applied = ops.apply_migration_scenario(wide, ops.scenario_rating_map(sheet), scenario_id)
    ops.migration_stress_loss(applied, pds, scenario_id).write.mode("overwrite").parquet(
        f"{out}/migration_stress_loss")
    ops.migration_stress_skips(applied).write.mode("overwrite").parquet(f"{out}/migration_stress_skipped_rows")
    ops.lgd_stress_skips(wide).write.mode("overwrite").parquet(f"{out}/lgd_stress_skipped_rows")
    impact = ops.lgd_stress_impact(moves, lgds, mult, pds, base)
    cumulative = ops.portfolio_cumulative_pd(moves, ops.cumulative_pd_by_rating(pds))
    borrowers = ops.rating_exposure(moves).groupBy("period").agg(F.sum("rows").cast("long").alias("borrowers"))
    report = (borrowers.join(ops.portfolio_pd(moves, pds), "period", "left")
              .join(base, "period", "left")
              .join(cumulative.withColumnRenamed("horizon", "period"), "period", "left")
              .join(impact.select("period", "stressed_el", F.col("pct_change").alias("el_change_pct")), "period",
                    "left"))
    return report.select(F.col("period").cast("int"), "borrowers", "portfolio_pd", "expected_loss", "cumulative_pd",
                         "stressed_el", "el_change_pct").orderBy("period")
