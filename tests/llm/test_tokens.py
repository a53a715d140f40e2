"""BPE encoding against the tokenizers library and against merging a text in one go."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer as LibraryTokenizer

from fidelis.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "  two  spaces ", "tab\tand\nline\n\n", "it's 1234 €5,00!", "日本語 テキスト", "<|endoftext|> in <|endoftext|>", "🎉👩‍👩‍👧 é", "\x00\x1c x", "x" * 5000, "ab" * 3000, " " * 700 + "end", "-" * 999]


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, encoding="utf-8") as file:
        return bpe.Vocabulary.from_json(file.read())


def test_ids_and_texts_equal_the_library(vocabulary):
    chance, library = random.Random(5), LibraryTokenizer.from_file(FILE)
    pieces = ["the", " the", " ", "\n", "é", "ing", "'s", "12", "!!", "日", "<|endoftext|>", " "]
    texts = ODD + ["".join(chance.choices(pieces, k=chance.randint(1, 40))) for _ in range(300)] + ["word " * 30_000]
    for text, ids in zip(texts, bpe.Encoder(vocabulary).encode_all(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(vocabulary, ids, step=3) == text


def test_remembered_words_stay_few_however_many_texts_come(vocabulary, monkeypatch):
    """Texts of numbered words made up for the test."""
    monkeypatch.setattr(bpe, "REMEMBERED", 500)
    monkeypatch.setattr(bpe, "LEARNT_TOGETHER", 1000, raising=False)
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(100)]
    encoder, library = bpe.Encoder(vocabulary), LibraryTokenizer.from_file(FILE)
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) < 1000


def test_streamed_tokens_equal_those_of_the_whole_run(vocabulary):
    """Random small merge lists: what the transducer emits early is never changed by later bytes."""
    chance = random.Random(8)
    for _ in range(150):
        tokens, merges = {0: b"a", 1: b"b", 2: b"c"}, {}
        while len(merges) < 12:
            pair = (chance.choice([*tokens]), chance.choice([*tokens]))
            if pair not in merges and len(joined := tokens[pair[0]] + tokens[pair[1]]) < 12 and joined not in tokens.values():
                merges[pair] = len(merges)
                tokens[len(tokens)] = joined
        byte_ids = [0] * 256
        byte_ids[ord("b")], byte_ids[ord("c")] = 1, 2
        encoder = bpe.Encoder(bpe.Vocabulary(byte_ids, merges, list(range(3, 15)), tokens, {}))
        encoder.window = max(encoder.vocabulary.lookahead.values()) + 16
        run = bytes(chance.choices(b"abc", k=400))
        assert [i for part in encoder.stream([run[:100], run[100:]]) for i in part] == encoder._merge(run)


def test_documents_round_trip_with_nulls_and_clashing_columns(spark):
    tokens = bpe.Tokenizer(spark, FILE)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD, None])], "doc_id int, text string, token_ids int")
    rows = bpe.decode_documents(bpe.encode_documents(docs, tokens), tokens, into="decoded").collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(ODD) + 1
    assert bpe.encode_documents(docs.limit(0), tokens).count() == 0
