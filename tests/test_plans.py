"""Plan shape: no row-at-a-time Python, no cartesian products, scans that read only needed columns."""

from __future__ import annotations

import pytest

from riskloom.plans import credit, ehr, evaluation, profiling

JOBS = [credit.transition_matrix, credit.expected_loss_by_rating, credit.scenario_sweep_stress_loss,
        credit.migration_stress_loss, credit.rating_retention, credit.lgd_box_stats,
        evaluation.roc_auc, evaluation.roc_curve, evaluation.model_leaderboard,
        ehr.measurement_features_wide, ehr.utilization_counts, ehr.cohort_label, ehr.period_datasets,
        profiling.join_key_discovery, profiling.describe_columns, profiling.correlation_matrix]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(credit.transition_matrix(spark, sf0001))
    assert "lgd_pct_1" not in plan and "amount_1" not in plan and "rating_1" in plan
    plan = _plan(ehr.cohort_label(spark, sf0001))
    assert "DESCRIPTION" in plan and "START" not in plan
