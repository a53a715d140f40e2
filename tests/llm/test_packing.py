"""Token ids against the tokenizers library; packed sequences against their invariants and their texts."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fidelis.llm import packing
from fidelis.llm.word_tokens import WordEncoder, WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "a", "It's 1234 'S", "é x ́", "ΣΊΣΥΦΟΣ ΟΔΟΣ.", "tab\t\x1cx\x85y", "日本語 テキスト", "İ I ﬁ ½", "<|endoftext|>b<|startoftext|>", "ab" * 5000]


def test_ids_equal_the_library():
    chance, library = random.Random(6), Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    pieces = [" ", "\n", "a", "Σ", "́", "'", "s", "İ", "1", " ", "\x1c", "é", "🎉", "가", "th", "ing", "RE", "'LL", "_", "①", "<|endoftext|>"]
    for text in [*ODD, *("".join(chance.choices(pieces, k=chance.randint(1, 30))) for _ in range(2000))]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def best_fit(sizes, capacity):
    """How many sequences it takes if each piece, from the longest down, goes where it leaves the smallest gap."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        at = bisect_left(gaps, size)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        insort(gaps, gap - size)
    return len(gaps)


@pytest.mark.parametrize("capacity", [10, 64, 2048])
def test_plans_fill_sequences_without_gaps(capacity):
    chance = random.Random(capacity)
    for _ in range(40):
        counts = {min(capacity, 1 + int(chance.expovariate(5 / capacity))): chance.choice([1, 2, 50]) for _ in range(chance.randint(1, 90))}
        numbers, filled = defaultdict(int), defaultdict(list)
        runs = sorted(packing.plan(counts, capacity), key=lambda r: (r.length, r.first))
        for run, after in zip(runs, [*runs[1:], None]):
            end = after.first if after and after.length == run.length else counts[run.length]
            for n in range(end - run.first):
                filled[run.sequence + n // run.each].append((run.offset + n % run.each * run.length, run.length))
                numbers[run.length] += 1
        assert numbers == counts
        for places in filled.values():
            places.sort()
            assert [o for o, _ in places] == [sum(size for _, size in places[:i]) for i in range(len(places))] and sum(places[-1]) <= capacity
        assert sorted(filled) == [*range(len(filled))] and len(filled) <= best_fit([size for size, n in counts.items() for _ in range(n)], capacity)


def test_sequences_hold_every_document(spark, monkeypatch):
    """Most rows have one length; a slice of few rows makes their numbering span slices."""
    monkeypatch.setattr(packing, "SLICE_ROWS", 7)
    library, texts = Tokenizer.from_file(FILE), [*ODD, None, *["same text"] * 40, "word " * 99]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, offset string")
    packed = packing.pack(packing.cut_documents(docs, WordTokenizer(spark, FILE), 32), 32)
    rows = packed.collect()
    want = sorted((i // 2, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.piece, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows) == sorted((i, k // 32, ids[k : k + 32]) for i, ids in want for k in range(0, len(ids), 32))
    whole = {r.sequence_id: (r.length, r.token_ids) for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][1][4 * r.offset : 4 * (r.offset + r.length)] == r.token_ids for r in rows)
    assert sum(n for n, _ in whole.values()) == sum(r.length for r in rows) and max(n for n, _ in whole.values()) <= 32
    assert packing.pack(packing.cut_documents(docs.limit(0), WordTokenizer(spark, FILE))).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack(spark.createDataFrame([(9,)], "length int"), 8)
