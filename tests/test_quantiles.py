"""Exact quantiles against sorting."""

import random

import numpy as np
import pytest

from vitalcube.operators import clean
from vitalcube.operators.quantiles import exact_quantiles


def test_quantiles_equal_those_of_sorted_values(spark):
    rng = random.Random(1)
    rows = [(rng.gauss(0, 1), float(rng.choice([1, 1, 1, 2, 7])), None, float("nan") if i % 7 == 0 else rng.random() if i % 3 else 0.5) for i in range(30_000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    wanted = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    for few in (2, 50, 1_000_000):  # the smaller, the more often ranges are narrowed
        found = exact_quantiles(df, ["a", "b", "c", "d"], wanted if few > 2 else wanted[2:4], few)
        assert found["c"] is None
        for i, c in ((0, "a"), (1, "b"), (3, "d")):
            values = [r[i] for r in rows if r[i] == r[i]]
            assert found[c] == pytest.approx(np.quantile(values, wanted if few > 2 else wanted[2:4]).tolist(), abs=1e-12)
    assert {r.column: r.low for r in clean.quantile_bounds(df, ["b", "c"]).collect()} == {"b": 1.0, "c": None}
