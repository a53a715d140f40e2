"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fidelis.llm import exact_dedup
from fidelis.llm import near_duplicates as near
from fidelis.llm.exact_dedup import DigestIndex, deduplicate, drop_copies

SCHEMA = "doc_id bigint, text string, digest string, component string"


def shingles(text):
    words = (text or "").encode().lower().split()  # bytes know the capitals A-Z only
    return {tuple(words)} - {()} if len(words) < 4 else set(zip(words, words[1:], words[2:], words[3:], strict=False))


def brute_force(rows):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j])) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("block", [512, 8])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    """Copies with random edits around the threshold; small blocks make a large family many tasks."""
    monkeypatch.setattr(near, "BLOCK", block)
    chance = random.Random(block)
    base = [f"w{chance.randrange(400)}" for _ in range(90)]
    texts = [None, "", " \n", "One two", "one TWO", "one", "É x y z", "é x y z", " ".join(base)]
    for _ in range(60):
        edited = list(base)
        for _ in range(chance.randint(0, 7)):
            edited[chance.randrange(len(edited))] = f"e{chance.randrange(30)}"
        texts.append(" ".join(edited))
    texts += [" ".join(f"u{chance.randrange(9999)}" for _ in range(n)) for n in (3, 4, 5, 50, 4000)]
    rows = [(7 * i + 3, t) for i, t in enumerate(texts)]
    found = near.near_duplicates(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA), width=4).collect()
    root, sizes = brute_force(rows)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (root[i], sizes[i], root[i] == i) for i, _ in rows}


def test_similarity_below_the_bands_is_refused(spark):
    with pytest.raises(ValueError, match="at least 80"):
        near.near_duplicates(spark.createDataFrame([], SCHEMA), percent=79)


def test_copies_are_dropped_by_row(spark, tmp_path):
    """A row repeated with its id stays once; an id's other text stays when one of its texts is a copy."""
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=3)
    docs = spark.createDataFrame([(1, "a", "x", "y"), (1, "b", "x", "y"), (2, "a", "x", "y"), (2, "a", "x", "y"), (None, "a", "x", "y")], SCHEMA)
    for _ in range(2):
        assert sorted((r.doc_id, r.text) for r in drop_copies(docs, index).collect()) == [(1, "b"), (2, "a")]
    later = spark.createDataFrame([(2, "a", "x", "y"), (2, "a", "x", "y"), (9, "a", "x", "y")], SCHEMA)
    assert sorted((r.doc_id, r.kept) for r in deduplicate(later, index).collect()) == [(2, False), (2, True), (9, False)]


def test_exact_duplicates_and_a_second_batch(spark, tmp_path):
    index = DigestIndex(spark, f"file://{tmp_path}/index", buckets=3)
    first = spark.createDataFrame([(1, "a", "x", "y"), (5, "a", "x", "y"), (2, None, "x", "y"), (3, "", "x", "y"), (4, "A", "x", "y")], SCHEMA)
    kept = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(first, index).collect()}
    assert kept == {1: (5, 2, False), 5: (5, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True)}
    second = spark.createDataFrame([(9, "a", "x", "y"), (8, "new", "x", "y")], SCHEMA)
    assert [r.doc_id for r in drop_copies(second, index).collect()] == [8]
    assert index.read().count() == 4 and drop_copies(first, index).count() == 3  # a repeated batch changes nothing
    assert deduplicate(first.limit(0), index).count() == 0 and near.near_duplicates(first.limit(0)).count() == 0


@pytest.mark.parametrize("marks", [8, exact_dedup.MARKS])
def test_rows_marked_by_chance_are_kept(spark, tmp_path, monkeypatch, marks):
    """With 8 bits nearly every row is marked and has to be matched, with many hardly any but the copies."""
    monkeypatch.setattr(exact_dedup, "MARKS", marks)
    rows = [(i, f"text {i % 90}", "x", "y") for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = spark.createDataFrame([(i, hashlib.sha256(f"text {i}".encode()).hexdigest()) for i in range(10)], "id bigint, digest string")
    marked = copies.select(exact_dedup._mark(F.col("id"), F.col("digest")).alias("mark"))
    bitmaps = marked.groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    found = marked.join(bitmaps, F.bitmap_bucket_number("mark") == F.col("bucket")).where(exact_dedup._is_marked("bits", F.col("mark")))
    assert found.count() == 10
    assert sorted(r.doc_id for r in drop_copies(docs, DigestIndex(spark, f"file://{tmp_path}/index", buckets=3)).collect()) == list(range(10, 100))
