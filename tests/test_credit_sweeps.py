"""Every-scenario jobs agree with the single-scenario jobs run one scenario at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.plans import credit


def test_lgd_sweep_matches_single_scenarios(spark, sf001):
    sweep = {(r["scenario_id"], r["period"]): r["stressed_el"] for r in credit.scenario_sweep_stress_loss(spark, sf001).collect()}
    for scenario in (2, 11, 15):
        one = credit.lgd_stress_impact(spark, sf001, scenario).collect()
        assert len(one) == 9
        for r in one:
            assert sweep[(scenario, r["period"])] == pytest.approx(r["stressed_el"], rel=1e-12)


def test_migration_sweep_matches_single_scenario(spark, sf001):
    sweep = credit.scenario_sweep_migration_stress(spark, sf001).filter(F.col("scenario_id") == 11).first()
    one = credit.migration_stress_impact(spark, sf001, 11).first()
    assert sweep["stressed_el"] == pytest.approx(one["stressed_el"], rel=1e-12)
    assert sweep["pct_change"] == pytest.approx(one["pct_change"], rel=1e-12)
    loss = {r["rating_9"]: r["rows"] for r in credit.migration_stress_loss(spark, sf001, 11).collect()}
    assert sweep["rows"] == loss["TOTAL"]
    skipped = sum(r["rows"] for r in credit.migration_stress_skips(spark, sf001, 11).collect())
    assert skipped + loss["TOTAL"] == credit.wide_to_panel(spark, sf001).count() // 10
