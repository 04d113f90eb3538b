"""Running sums where most values pile up in a narrow range."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.running import running_sums


@pytest.mark.parametrize("descending", [False, True])
def test_sums_of_piled_up_values(spark, descending):
    random = np.random.default_rng(4)
    rows = [(g, float(v), int(n)) for g in ("a", None) for v, n in zip(
        np.unique(np.concatenate([random.uniform(0, 1e-9, 3000), [0.5, 1.0, -7.0]])), random.integers(1, 9, 3003))]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE, n LONG").repartition(5)
    found = {(r["g"], r["v"]): r["cum_n"] for r in running_sums(df, ["g"], "v", ["n"], descending).collect()}
    for g in ("a", None):
        own = sorted([(v, n) for h, v, n in rows if h == g], reverse=descending)
        assert [found[g, v] for v, _ in own] == np.cumsum([n for _, n in own]).tolist()
    whole = running_sums(df.filter("g = 'a'"), [], "v", ["n"]).agg(F.max("cum_n"), F.sum("n")).first()
    assert whole[0] == whole[1]
