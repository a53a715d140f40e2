"""Segmentation: planted groups are recovered and named; fixed-centre assignment is exact."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from fidelis.operators import kmeans, segments

# Made-up customers in four planted groups of (recency_days, frequency, total_spend).
GROUPS = {
    "Premium": (15.0, 40.0, 6000.0),
    "Frequent": (20.0, 25.0, 700.0),
    "Potential": (100.0, 4.0, 120.0),
    "Dormant": (800.0, 1.0, 30.0),
}


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(8)
    rows, truth = [], {}
    cid = 0
    for name, (r, f, s) in GROUPS.items():
        for _ in range(60):
            cid += 1
            rows.append((cid, int(max(0, rnd.gauss(r, r * 0.05))), int(max(1, rnd.gauss(f, f * 0.05))), rnd.gauss(s, s * 0.05), 1.0))
            truth[cid] = name
    rows.append((cid + 1, None, 3, 10.0, 1.0))  # incomplete: left out
    df = spark.createDataFrame(rows, "customer_id bigint, recency_days int, frequency bigint, total_spend double, cltv double")
    return df, truth


def test_scale_features_are_z_scores(planted):
    df, _ = planted
    z = np.array([tuple(r)[1:] for r in segments.scale_features(df).collect()], dtype=float)
    assert z.shape == (240, 3)
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(z.std(axis=0, ddof=1), 1, atol=1e-9)


def test_segmentation_recovers_planted_groups(planted):
    df, truth = planted
    out, fitted = segments.customer_segmentation(df)
    got = {r["customer_id"]: r["segment"] for r in out.collect()}
    assert len(got) == 240
    assert got == {c: truth[c] for c in got}
    assert fitted.cost > 0


def test_saved_model_scores_new_customers(planted, spark, tmp_path):
    _, fitted = segments.customer_segmentation(planted[0])
    fitted.save(f"{tmp_path}/model")
    new = spark.createDataFrame(
        [(900 + i, int(r), int(f), s) for i, (r, f, s) in enumerate(GROUPS.values())],
        "customer_id bigint, recency_days int, frequency bigint, total_spend double",
    )
    found = segments.SegmentationModel.load(spark, f"{tmp_path}/model").segments_of(new)
    assert {r["customer_id"]: r["segment"] for r in found.collect()} == {900 + i: name for i, name in enumerate(GROUPS)}


def test_assign_clusters_is_nearest_centre(planted, spark):
    df, _ = planted
    stats = segments.feature_stats(df)
    scaled = segments.scale_features(df, stats)
    centres = segments.standardised_centres(stats)
    got = {r["customer_id"]: r["cluster"] for r in segments.assign_clusters(scaled, centres).collect()}
    pts = {r["customer_id"]: np.array(tuple(r)[1:]) for r in scaled.collect()}
    cz = {r["cluster"]: np.array(tuple(r)[1:]) for r in centres.collect()}
    for cid, p in pts.items():
        d = {k: float(((p - v) ** 2).sum()) for k, v in cz.items()}
        best = min(d, key=lambda k: (d[k], k))
        assert got[cid] == best


def test_segment_sizes_share(spark):
    rows = [(i, 1 if i < 3 else 2, "A" if i < 3 else "B") for i in range(7)]
    labelled = spark.createDataFrame(rows, "customer_id bigint, cluster int, segment string")
    got = {r["segment"]: (r["customers"], r["share"]) for r in segments.segment_sizes(labelled).collect()}
    assert got == {"A": (3, 42.9), "B": (4, 57.1)}


def test_kmeans_settles_near_the_best_fit(spark):
    """Every centre is the mean of its nearest points, and the cost is that of the planted groups, ties and copies included."""
    rnd = random.Random(3)
    points = [(x + rnd.gauss(0, 0.1), y + rnd.gauss(0, 0.1)) for x, y in ((0, 0), (0, 3), (4, 0), (9, 9)) for _ in range(50)] + [(0.0, 0.0)] * 30
    found = kmeans.fit(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, x double, y double"), ["x", "y"], 4, (1, 2, 3))
    far = ((np.array(points)[:, None] - np.array(found.centres)[None]) ** 2).sum(axis=2)
    means = [np.array(points)[far.argmin(axis=1) == i].mean(axis=0) for i in range(4)]
    assert np.allclose(means, found.centres, atol=1e-9) and found.cost == pytest.approx(far.min(axis=1).sum())
    assert sorted(np.bincount(far.argmin(axis=1))) == [50, 50, 50, 80]
    few = kmeans.fit(spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double"), ["x"], 4, (1,))
    assert sorted(few.centres) == [[1.0], [2.0]] and few.cost == 0


def test_rescoring_uses_the_kept_model(planted, spark, tmp_path):
    df, truth = planted
    later = df.where("customer_id % 3 = 0").withColumn("recency_days", F.col("recency_days") + 1)
    rows = segments.rescore(df, "2022-12-31", later, "2023-05-31", f"{tmp_path}/model").collect()
    assert len(rows) == 240 + 80 and all(r.segment == truth[r.customer_id] for r in rows)
    assert {(str(r.as_of), r.customer_id % 3) for r in rows if str(r.as_of) > "2023"} == {("2023-05-31", 0)}


def test_profile_is_the_mean_of_each_segment(spark):
    rows = [(1, "A", 1, 2, 3.0, None), (2, "A", 3, 4, 5.0, 8.0), (3, "B", 9, 9, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "customer_id int, segment string, recency_days int, frequency bigint, total_spend double, cltv double")
    assert sorted(map(tuple, segments.segment_profile(df).collect())) == [("A", 2, 2.0, 3.0, 4.0, 8.0), ("B", 1, 9.0, 9.0, 9.0, 9.0)]


def test_segment_count_scan_measures_planted_groups(planted):
    df, truth = planted
    got = {r.k: r for r in segments.segment_count_scan(df, (2, 4, 5), (7, 11, 42)).collect()}
    assert set(got) == {2, 4, 5} and got[2].within > got[4].within > got[5].within
    rows = segments.scale_features(df).collect()
    points, names = np.array([tuple(r)[1:] for r in rows], float), np.array([truth[r.customer_id] for r in rows])
    means = {n: points[names == n].mean(axis=0) for n in GROUPS}
    far = np.array([[np.linalg.norm(p - means[n]) for n in sorted(GROUPS, key=lambda g: g != own)] for p, own in zip(points, names)])
    within = (far[:, 0] ** 2).sum()
    assert got[4].smallest == 60 and got[4].within == pytest.approx(within)
    assert got[4].explained == pytest.approx(1 - within / ((points - points.mean(axis=0)) ** 2).sum())
    assert got[4].separation == pytest.approx((1 - far[:, 0] / far[:, 1:].min(axis=1)).mean())


def test_segment_count_scan_of_few_customers(planted):
    few = planted[0].where("customer_id in (1, 100, 200)")
    got = segments.segment_count_scan(few.union(few), (2, 3, 4), (7, 11)).collect()
    assert [(r.k, r.smallest) for r in sorted(got)] == [(2, 2), (3, 2)] and max(got).within == pytest.approx(0)
    assert segments.segment_count_scan(few.limit(0)).count() == 0
