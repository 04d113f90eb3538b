"""Small hand-worked cases: four borrowers over three periods, and six scored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import binary_metrics as bm
from riskloom.operators import credit as ops

P = 3  # periods in the small book
CODES = {"AAA": 1, "AA": 2, "A": 3, "BBB": 4, "BB": 5, "B": 6, "C": 7, "D": 8}
BOOK = [  # borrower, ratings by period, LGD %, EAD (same every period)
    (1, ["A", "A", "B"], 40.0, 100.0),
    (2, ["A", "B", "D"], 50.0, 200.0),
    (3, ["B", "D", "D"], 80.0, 300.0),
    (4, ["B", "B", "B"], 60.0, 400.0),
]


@pytest.fixture(scope="module")
def wide(spark):
    cols = (["borrower_number"] + [f"rating_code_{t}" for t in range(1, P + 1)] + [f"rating_{t}" for t in range(1, P + 1)]
            + [f"amount_{t}" for t in range(1, P + 1)] + [f"lgd_pct_{t}" for t in range(1, P + 1)]
            + [f"ead_{t}" for t in range(1, P + 1)])
    rows = [tuple([b] + [CODES[r] for r in rs] + rs + [1.0] * P + [lgd] * P + [ead] * P) for b, rs, lgd, ead in BOOK]
    return spark.createDataFrame(rows, cols)


def _map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_transition_matrix(wide):
    m = _map(ops.transition_matrix(ops.letter_moves(wide, P), P), ["period", "from_rating", "to_rating"], "probability")
    assert m[(2, "A", "A")] == m[(2, "A", "B")] == m[(2, "B", "B")] == m[(2, "B", "D")] == 0.5
    assert all(m[(2, "D", r)] == 0 for r in CODES)
    assert m[(3, "A", "B")] == 1 and m[(3, "B", "B")] == 0.5 and m[(3, "B", "D")] == 0.5 and m[(3, "D", "D")] == 1
    for t in (2, 3):
        for a in CODES:
            assert sum(m[(t, a, b)] for b in CODES) in (0, pytest.approx(1.0))


def test_portfolio_pd_and_expected_loss(wide):
    moves = ops.letter_moves(wide, P)
    pds = ops.pd_by_rating(ops.transition_matrix(moves, P))
    ppd = _map(ops.portfolio_pd(moves, pds, P), ["period"], "portfolio_pd")
    assert ppd[(2,)] == pytest.approx(0.25) and ppd[(3,)] == pytest.approx(0.75)
    el = ops.expected_loss_by_rating(moves, pds, P)
    by = _map(el, ["period", "rating"], "expected_loss")
    assert by[(2, "B")] == pytest.approx(165) and by[(2, "D")] == pytest.approx(240)
    assert by[(3, "B")] == pytest.approx(125) and by[(3, "D")] == pytest.approx(325)
    total = _map(ops.portfolio_expected_loss(el), ["period"], "expected_loss")
    assert total[(2,)] == pytest.approx(405) and total[(3,)] == pytest.approx(450)


def test_cumulative_pd(wide):
    moves = ops.letter_moves(wide, P)
    cum = ops.cumulative_pd_by_rating(ops.pd_by_rating(ops.transition_matrix(moves, P)))
    c = _map(cum, ["horizon", "rating"], "cumulative_pd")
    assert c[(3, "A")] == 0 and c[(3, "B")] == pytest.approx(0.75) and c[(3, "D")] == pytest.approx(1.0)
    for r in CODES:
        assert c[(2, r)] <= c[(3, r)] + 1e-12
    port = _map(ops.portfolio_cumulative_pd(moves, cum), ["horizon"], "cumulative_pd")
    assert port[(3,)] == pytest.approx(0.375)


def _stress(spark, wide, m):
    moves = ops.letter_moves(wide, P)
    pds = ops.pd_by_rating(ops.transition_matrix(moves, P))
    mult = spark.createDataFrame([(1, t, m) for t in range(1, P + 1)], "scenario_id INT, period INT, multiplier DOUBLE")
    base = ops.portfolio_expected_loss(ops.expected_loss_by_rating(moves, pds, P))
    lgds = ops.lgd_values(wide, P)
    return (ops.lgd_stress_by_rating(moves, lgds, mult, pds, P),
            ops.lgd_stress_impact(moves, lgds, mult, pds, base, P))


def test_lgd_stress(spark, wide):
    _, impact = _stress(spark, wide, 1.0)
    assert _map(impact, ["period"], "stressed_el")[(2,)] == pytest.approx(165)
    by, impact = _stress(spark, wide, 1.5)
    per = _map(by, ["period", "rating"], "el_per_borrower")
    assert per[(3, "B")] == pytest.approx(93.75) and per[(3, "D")] == pytest.approx(218.75)
    assert _map(impact, ["period"], "stressed_el")[(3,)] == pytest.approx(625)


def test_stress_grows_with_multiplier(spark, wide):
    values = [_map(_stress(spark, wide, m)[1], ["period"], "stressed_el") for m in (1.0, 1.2, 1.5, 2.0)]
    for t in (2, 3):
        seq = [v[(t,)] for v in values]
        assert seq == sorted(seq)


def test_migration_stress(spark, wide):
    moves = ops.letter_moves(wide, P)
    pds = ops.pd_by_rating(ops.transition_matrix(moves, P))
    rmap = spark.createDataFrame([(1, "A", "B"), (1, "B", "D"), (1, "D", "D")],
                                 "scenario_id INT, from_rating STRING, to_rating STRING")
    applied = ops.apply_migration_scenario(wide, rmap, 1, P)
    loss = _map(ops.migration_stress_loss(applied, pds, 1, P), ["rating_2"], "stressed_el")
    assert loss[("A",)] == pytest.approx(20) and loss[("B",)] == pytest.approx(340)
    assert loss[("D",)] == pytest.approx(240) and loss[("TOTAL",)] == pytest.approx(600)
    dist = {r["rating"]: (r["actual"], r["stressed"]) for r in ops.migration_stress_distribution(applied, 1, P).collect()}
    assert dist["B"] == (2, 1) and dist["D"] == (2, 3)
    mv = ops.migration_stress_moves(applied, 1, P).first()
    assert (mv["downgrades"], mv["upgrades"], mv["unchanged"], mv["net_defaults"]) == (3, 0, 1, 1)


def test_rating_dynamics(wide):
    codes = ops.code_moves(wide, P)
    ret = _map(ops.rating_retention(codes, P), ["rating"], "avg_retention")
    assert ret[("A",)] == pytest.approx(0.25) and ret[("B",)] == pytest.approx(0.5) and ret[("D",)] == pytest.approx(0.5)
    assert ret[("AAA",)] == 0
    di = ops.downgrade_intensity(codes, P)
    d = {r["to_period"]: (r["downgrades"], r["intensity"]) for r in di.collect()}
    assert d == {2: (2, 0.5), 3: (2, 0.5)}
    shift = {r["to_period"]: (r["mean_code_start"], r["shift"]) for r in ops.average_rating_shift(codes, P).collect()}
    assert shift[2] == (4.5, 1.25) and shift[3] == (5.75, 1.25)
    worst = ops.worst_risk_period(di).first()
    assert (worst["from_period"], worst["to_period"]) == (1, 2)


def test_null_lgd_is_left_out_of_stress(spark, wide):
    holed = wide.withColumn("lgd_pct_3", F.when(F.col("borrower_number") == 1, None).otherwise(F.col("lgd_pct_3")))
    moves = ops.letter_moves(holed, P)
    pds = ops.pd_by_rating(ops.transition_matrix(moves, P))
    mult = spark.createDataFrame([(1, t, 1.5) for t in range(1, P + 1)], "scenario_id INT, period INT, multiplier DOUBLE")
    by = _map(ops.lgd_stress_by_rating(moves, ops.lgd_values(holed, P), mult, pds, P), ["period", "rating"],
              "stressed_mean_lgd")
    assert by[(3, "B")] == pytest.approx(90.0)  # only borrower 4: 60 * 1.5, not (100 + 90) / 2


SCORED = [(1, 0.875), (0, 0.75), (1, 0.625), (0, 0.625), (0, 0.25), (0, 0.125)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("m", label, s) for label, s in SCORED], "model STRING, label INT, score DOUBLE")


def test_six_scored_rows(scored):
    conf = bm.confusion_matrix(scored, ["model"], 0.5).first()
    assert (conf["tp"], conf["fp"], conf["fn"], conf["tn"]) == (2, 2, 0, 2)
    m = bm.classification_metrics(scored, ["model"], 0.5).first()
    assert m["accuracy"] == pytest.approx(2 / 3) and m["balanced_accuracy"] == pytest.approx(0.75)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == 1 and m["f1"] == pytest.approx(2 / 3)
    assert m["macro_f1"] == pytest.approx(2 / 3)
    assert bm.roc_auc(scored, ["model"]).first()["auc"] == pytest.approx(6.5 / 8)
    best = bm.best_f1_threshold(scored, ["model"]).first()
    assert best["threshold"] == pytest.approx(0.26) and best["f1"] == pytest.approx(2 / 3)


def test_roc_curve_laws(scored):
    pts = sorted(bm.roc_curve(scored, ["model"]).collect(), key=lambda r: r["point"])
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and pts[0]["threshold"] is None
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))
    assert len(pts) == 1 + len({s for _, s in SCORED})


def test_one_class_groups(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.9), ("n", 0, None)], "model STRING, label INT, score DOUBLE")
    auc = {r["model"]: r["auc"] for r in bm.roc_auc(df, ["model"]).collect()}
    assert auc == {"m": None, "n": None}
    best = {r["model"]: (r["threshold"], r["f1"]) for r in bm.best_f1_threshold(df, ["model"]).collect()}
    assert best == {"m": (0.5, None), "n": (0.5, None)}
    assert bm.roc_curve(df, ["model"]).count() == 0


def test_default_with_migrating_ratings(wide):
    matrix = ops.transition_matrix(ops.letter_moves(wide, P), P)
    rows = {(r["horizon"], r["rating"]): r for r in ops.cumulative_pd_matrix(matrix, P).collect()}
    assert len(rows) == 16 and all(rows[(h, "D")]["matrix_pd"] == 1 for h in (2, 3))
    # A: half stays A, half moves to B in period 2; from B half default in period 3.
    assert rows[(2, "A")]["matrix_pd"] == 0 and rows[(3, "A")]["matrix_pd"] == pytest.approx(0.25)
    assert rows[(2, "B")]["matrix_pd"] == pytest.approx(0.5) and rows[(3, "B")]["matrix_pd"] == pytest.approx(0.75)
    assert rows[(3, "A")]["fixed_pd"] == 0


def test_transitions_by_cohort(spark, wide):
    late = wide.limit(1).withColumn("rating_1", F.lit("NR"))
    rows = ops.cohort_transitions(wide.unionByName(late), P).collect()
    assert len(rows) == 3 * 64
    n = {(r["cohort"], r["period"], r["from_rating"], r["to_rating"]): r for r in rows if r["n"]}
    assert n[(1, 3, "B", "D")]["probability"] == 0.5 and n[(1, 2, "A", "B")]["n"] == 1
    assert [r["age"] for k, r in n.items() if k[0] == 2] == [1]
