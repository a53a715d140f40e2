"""Vector codes against k-means by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fidelis.llm import vector_codes
from fidelis.llm.cover_tree import CoverTree, squared_distances

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def brute_force(vectors, parts, entries, rounds):
    points = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    far = lambda: np.stack([squared_distances(points[:, p], books[p]) for p in range(parts)], axis=1)
    for _ in range(rounds):
        nearest = far().argmin(axis=2)
        for p in range(parts):
            for k in set(nearest[:, p]):
                own = points[nearest[:, p] == k, p]
                books[p, k] = own.sum(axis=0) // len(own)
    return far().argmin(axis=2), far().min(axis=2).sum(axis=1), books


def test_trees_assign_as_every_point_by_itself():
    chance = np.random.default_rng(4)
    for size in (1, 2, 30, 700):
        for spread in (0, 3, 4000):
            points = chance.integers(-5, 5, (size, 1)) * 900 + chance.integers(-spread, spread + 1, (size, 6))
            entries = chance.integers(-5000, 5000, (5, 6))
            entries[3] = entries[1]  # a tie
            tree = CoverTree.build(points)
            codes, errors = tree.nearest(entries)
            far = squared_distances(points, entries)
            assert (codes == far.argmin(axis=1)).all() and (errors == far.min(axis=1)).all()
            sums, counts = tree.sums(entries)
            assert (sums == [points[codes == k].sum(axis=0) for k in range(5)]).all() and counts.sum() == size


def test_codes_equal_brute_force_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 50)
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(6, 8))
    vectors = [(centres[i % 6] + chance.normal(scale=0.1 * (i % 3), size=8)).tolist() for i in range(180)]
    rows = [(i, v, i % 4 or None, 7) for i, v in enumerate(vectors)]
    odd = [(-9, None, 1, 7), (-8, [float("nan")] * 8, 1, 7), (-7, [None] * 8, 1, 7), (-6, [float("-inf")] * 8, 1, 7), (-5, [], 1, 7), (500, [1.0] * 4, 1, 7)]
    found = vector_codes.encode_vectors(spark.createDataFrame([*odd, *rows], SCHEMA).repartition(3), parts=4, entries=5, rounds=3)
    codes, errors, books = brute_force(vectors, 4, 5, 3)
    got = vector_codes.with_group_error(found.rows).orderBy("vec_id").collect()
    assert [(r.vec_id, r.code, r.error) for r in got] == [(i, bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert (found.codebooks == books).all() and all(r.label_error == sum(e for i, e in enumerate(errors) if i % 4 == (r.label or 0)) for r in got)


def test_few_repeated_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0], 1, 7), (1, [0.5, 1.0], 1, 7), (None, [0.25, 1.0], 1, 7)], SCHEMA)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in vector_codes.encode_vectors(rows, parts=2).rows.collect()) == [(0, "0200", 0), (1, "0000", 0), (1, "0000", 0)]
    assert vector_codes.encode_vectors(rows.limit(0), parts=2).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(rows, parts=3)
