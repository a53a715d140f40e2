"""Box plot, histogram and column profile against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fidelis.operators import distributions


def _gaps(spark, values):
    return spark.createDataFrame([(v,) for v in values], "gap_days int")


def _edge(k, factor, e):
    return k * factor / 10 ** (-e) if e < 0 else float(k * factor * 10**e)


def brute_bins(values, bins=20):
    lo, hi = min(values), max(values)
    if lo == hi:
        return [(lo, lo, len(values))]
    raw = (hi - lo) / bins
    e = math.floor(math.log10(raw))
    if raw / 10**e >= 10:
        e += 1
    m = raw / 10**e
    factor = 1 if m <= 1.4 else 2 if m <= 2.8 else 5 if m <= 7 else 10
    k0 = math.floor(lo / _edge(1, factor, e)) + 2
    while _edge(k0, factor, e) > lo:
        k0 -= 1
    k1 = k0
    while _edge(k1, factor, e) < hi:
        k1 += 1
    edges = [(_edge(k, factor, e), _edge(k + 1, factor, e)) for k in range(k0, k1)]
    counts = []
    for i, (a, b) in enumerate(edges):
        counts.append(sum(1 for v in values if (a < v <= b) or (i == 0 and v == a)))
    return [(a, b, c) for (a, b), c in zip(edges, counts)]


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_histogram_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    scale = 10 ** rnd.randint(-1, 3)
    values = [round(rnd.uniform(0, scale), rnd.choice([0, 1, 2])) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "mean_gap double")
    got = sorted((r["bin_low"], r["bin_high"], r["count"]) for r in distributions.gap_histogram(df).collect())
    want = brute_bins(values)
    assert got == want
    assert sum(c for _, _, c in got) == len(values)


def test_histogram_constant_input_is_one_bin(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "mean_gap double")
    assert [tuple(r) for r in distributions.gap_histogram(df).collect()] == [(4.0, 4.0, 2)]


def test_histogram_fractional_edges_are_exact_decimals(spark):
    # Span 4 gives width 0.2; 0.6 and 4.6 are edges, and 3 * 0.2 is not 0.6 in binary.
    df = spark.createDataFrame([(0.6,), (0.8,), (1.0,), (4.6,)], "mean_gap double")
    got = sorted(tuple(r) for r in distributions.gap_histogram(df).collect())
    assert len(got) == 20
    assert got[0] == (0.6, 0.8, 2) and got[1] == (0.8, 1.0, 1) and got[-1] == (4.4, 4.6, 1)


def test_histogram_edge_values_fall_in_lower_bin(spark):
    # 0 to 20 gives width 1; a value on an edge belongs to the bin it closes.
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (20.0,)], "mean_gap double")
    got = {(r["bin_low"], r["bin_high"]): r["count"] for r in distributions.gap_histogram(df).collect()}
    assert got[(0.0, 1.0)] == 2 and got[(1.0, 2.0)] == 1 and got[(19.0, 20.0)] == 1
    assert len(got) == 20


def test_boxplot_matches_numpy(spark):
    rnd = random.Random(4)
    values = [rnd.randint(0, 30) for _ in range(500)] + [200, 250, 250, -90]
    row = distributions.gap_boxplot(_gaps(spark, values + [None])).first()
    arr = np.array(values, dtype=float)
    q1, med, q3 = np.percentile(arr, [25, 50, 75])
    iqr = q3 - q1
    inside = arr[(arr >= q1 - 1.5 * iqr) & (arr <= q3 + 1.5 * iqr)]
    outside = arr[(arr < inside.min()) | (arr > inside.max())]
    assert (row["q1"], row["median"], row["q3"]) == (q1, med, q3)
    assert (row["lower_whisker"], row["upper_whisker"]) == (inside.min(), inside.max())
    assert row["outliers"] == len(outside) and row["distinct_outliers"] == len(set(outside))
    assert row["n"] == len(values)


def test_profile_counts(spark):
    import datetime as dt

    rows = [(1.0, 2, dt.date(2022, 1, 1), True), (None, 4, dt.date(2022, 1, 3), False), (3.0, None, None, None)]
    df = spark.createDataFrame(rows, "amount double, gap_days int, ticket_date date, next_month boolean")
    got = {(r["column_name"], r["statistic"]): r["value"] for r in distributions.history_profile(df).collect()}
    assert got[("amount", "nulls")] == 1 and got[("amount", "median")] == 2.0
    assert got[("gap_days", "mean")] == 3.0
    assert got[("ticket_date", "min")] == float((dt.date(2022, 1, 1) - dt.date(1970, 1, 1)).days)
    assert (got[("next_month", "true")], got[("next_month", "false")], got[("next_month", "nulls")]) == (1, 1, 1)


def test_histogram_of_nothing_has_no_bins(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert distributions.histogram(empty, "v").count() == 0
