"""Exact quantiles against NumPy, on even, tiny, tied and very uneven groups."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.order_stats import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.7, 0.75, 1.0]


def _check(spark, data: dict[str, list[float]], **options):
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None), ("a", float("nan")), ("empty", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(4)
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, names, **options).collect()}
    assert set(got) == set(data)
    for g, vs in data.items():
        assert got[g]["n"] == len(vs)
        assert [got[g][name] for name in names] == pytest.approx(np.quantile(vs, PROBS), rel=1e-12, abs=1e-12)


def test_groups_of_many_sizes(spark):
    rng = np.random.default_rng(11)
    sizes = {f"n{n}": list(rng.normal(size=n)) for n in range(1, 14)}
    _check(spark, {"a": list(rng.normal(size=500)), "ties": [5.0] * 7, "few": [1.0, 1.0, 2.0, 10.0], **sizes})


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_concentrated_values(spark, accuracy):
    rng = np.random.default_rng(5)
    # Two far outliers stretch the range of a narrow bulk; a coarse sketch leaves most rows outside the brackets.
    _check(spark, {"a": [*rng.normal(0.0, 1e-6, size=20_000), -1e9, 1e9], "b": list(rng.uniform(size=3000).round(2))},
           accuracy=accuracy)
