"""Exact quantiles against a brute-force numpy percentile."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fidelis.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles


def _brute(values):
    arr = np.array(values, dtype=float)
    return {n: float(np.percentile(arr, p * 100)) for n, p in QUARTILES.items()}


def test_exact_quantiles_many_small_groups(spark):
    rnd = random.Random(3)
    rows = []
    expected = {}
    for g in range(40):
        n = rnd.randint(1, 30)
        vals = [float(rnd.choice([rnd.randint(-5, 5), rnd.random() * 100])) for _ in range(n)]
        rows += [(g, v) for v in vals]
        expected[g] = _brute(vals)
    rows.append((999, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", QUARTILES, ["g"]).collect()}
    assert set(got) == set(expected)
    for g, e in expected.items():
        for name, val in e.items():
            assert got[g][name] == pytest.approx(val, abs=1e-9), (g, name)


def test_exact_quantiles_large_group_with_ties(spark):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.integers(0, 50, 30_000), rnd.exponential(20.0, 20_000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(4)
    got = exact_quantiles(df, "v", {"p10": 0.1, "p75": 0.75, "p99": 0.99}).first()
    for name, p in (("p10", 10), ("p75", 75), ("p99", 99)):
        assert got[name] == pytest.approx(float(np.percentile(vals, p)), abs=1e-9)


def test_counted_values_rank_like_rows(spark):
    df = spark.createDataFrame([(1.0, 3), (4.0, 1), (None, 5), (10.0, 2)], "v double, times bigint")
    got = exact_quantiles(df, "v", QUARTILES, count="times").first()
    assert got.asDict() == _brute([1, 1, 1, 4, 10, 10])


def test_quantiles_without_values_are_null(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, "v", QUARTILES).collect() == [(None, None, None)]
    assert approx_quantiles(empty, "v", QUARTILES).collect() == [(None, None, None)]


def test_estimates_of_small_groups_interpolate(spark):
    rnd = random.Random(4)
    groups = {n: [rnd.choice([rnd.randint(0, 9), rnd.random() * 50]) for _ in range(n)] for n in [1, 2, 3, 4, 7, 20, 49, 75, 100]}
    df = spark.createDataFrame([(n, float(v)) for n, vals in groups.items() for v in vals], "g int, v double")
    for row in approx_quantiles(df, "v", QUARTILES, ["g"]).collect():
        for name, value in _brute(groups[row["g"]]).items():
            assert row[name] == pytest.approx(value), (row["g"], name)


def test_estimates_of_a_large_group_are_near_in_rank(spark):
    n = 200_000
    got = approx_quantiles(spark.range(n), "id", QUARTILES).first()
    for name, p in QUARTILES.items():
        assert abs(got[name] - p * n) <= 0.005 * n
