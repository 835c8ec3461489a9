"""Exact quantiles, correlation and histogram helpers against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultcast.functions.stats import equal_width_histogram, exact_quantiles, safe_correlation


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(10, 5, n), 1)
    values[: n // 3] = 3.0  # a heavy tie
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    got = {r.prob: r.quantile for r in exact_quantiles(df, "x", probs, buckets=8).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


def test_grouped_quantiles(spark):
    rows = [("a", float(i)) for i in range(10)] + [("b", 5.0)] * 3
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "x", [0.5, 0.9], ["g"]).collect()}
    assert got[("a", 0.5)] == pytest.approx(4.5)
    assert got[("a", 0.9)] == pytest.approx(8.1)
    assert got[("b", 0.5)] == 5.0


def test_safe_correlation_constant_is_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, y double")
    assert df.agg(safe_correlation(F.col("x"), F.col("y")).alias("r")).first().r == 0.0


def test_histogram_constant_and_spread(spark):
    const = spark.createDataFrame([(2.0,)] * 4, "x double")
    assert [tuple(r) for r in equal_width_histogram(const, "x", 40).collect()] == [(1, 2.0, 2.0, 4)]
    spread = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    rows = equal_width_histogram(spread, "x", 5).collect()
    assert [r.row_count for r in rows] == [2, 2, 2, 2, 3]
