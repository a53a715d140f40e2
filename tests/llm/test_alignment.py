"""Aligned tokens of two tokenizers against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from fidelis.llm import alignment
from fidelis.llm.perfect_hash import PerfectHash

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  two  spaces\n\n", "<|endoftext|> </s>", "日本語 🎉é", "a▁b", "x" * 3000, "it's 12345, isn't it?"]


def brute_force(texts):
    with open(A, encoding="utf-8") as bpe, open(B, "rb") as pieces:
        pair = alignment.TokenizerPair(bpe.read(), pieces.read())
    counts, found = Counter(), []
    for a, b in (pair.encode(t or "") for t in texts):
        spans = []
        for ids, sizes in ((a, pair.a_sizes), (b, pair.b_sizes)):
            ends = np.cumsum(sizes[ids]).tolist()
            spans.append([*zip(ids.tolist(), [0, *ends], ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in own if start <= s < end) for own in spans) for start, end in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((len(a), len(b), links, groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups)) for a, b, links, groups in found]


@pytest.mark.parametrize("small", [False, True])
def test_documents_equal_brute_force(spark, monkeypatch, small):
    """With small limits, the pairs take several shards and volumes, and the counts several levels of sums."""
    if small:
        for name, value in {"SHARD_PAIRS": 60, "VOLUME_SHARDS": 2, "BRANCH_TASKS": 1, "BRANCH_VECTORS": 2, "HELD_PAIRS": 50}.items():
            monkeypatch.setattr(alignment, name, value)
    chance = random.Random(7)
    words = ["the", "tokens", "align", "naïve", "x1", "...", "antidisestablishment", "\n", "日本"]
    texts = [*ODD, *(" ".join(chance.choices(words, k=chance.randint(1, 25))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_a string").repartition(3)
    rows = alignment.align_documents(docs, A, B).orderBy("doc_id").collect()
    assert [tuple(r[1:]) for r in rows] == brute_force(texts)
    assert sum(r.n_a == 0 for r in rows) == 3  # null, empty, and a sign that the second tokenizer turns into a space


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id int, text string"), A, B).count() == 0


def test_perfect_hash_numbers_every_key_once():
    for size in (0, 1, 65, 5000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64))
        assert sorted(PerfectHash.build(keys).numbers(keys)) == [*range(size)]
