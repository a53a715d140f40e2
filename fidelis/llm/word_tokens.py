"""Token ids of a lower-casing BPE vocabulary with word ends, as bytes that training loaders read.

Such a tokenizer file drops white space and marks the last character of each word. Here a line end takes the
place of that mark: no word holds one. All words of a text then go to a native merge loop in one call, in
place of a call for each word, and no word needs to be remembered. The ids equal those of the ``tokenizers``
library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.bpe import byte_characters
from fidelis.llm.text import held_by_worker, send_small_batches

WORD_END = "</w>"
#: Unicode's white space, for a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ENDINGS = "'(?:s|t|re|ve|m|ll|d)"
ASCII_WORDS = re.compile(rf"[a-z]+|{ENDINGS}|[0-9]|[^ \t-\ra-z0-9]+").findall
WORDS = regex.compile(rf"{ENDINGS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+").findall
#: Token ids are unsigned 32-bit numbers, the lowest byte first.
ID = np.dtype("<u4")


class WordEncoder:
    """Encodes texts with the vocabulary of a tokenizer file's content."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        ids, to_byte = parsed["model"]["vocab"], byte_characters()
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")").split if self.specials else None

        def spelled(token: str) -> bytes:
            start, end = (token[: -len(WORD_END)], b"\n") if token.endswith(WORD_END) else (token, b"")
            return bytes(to_byte[c] for c in start) + end

        known = {spelled(token): i for token, i in ids.items() if token not in self.specials}
        merges = [spelled("".join(m.split(" ") if isinstance(m, str) else m)) for m in parsed["model"]["merges"]]
        single = [bytes([b]) for b in range(256)]  # a word end joins its character before any other merge
        order = [*single, *(c + b"\n" for c in single if c + b"\n" in known), *merges]
        ranks = {token: rank for rank, token in enumerate(order)}
        if len(ranks) < len(order):
            raise ValueError("the vocabulary has two merges that build the same token")
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ids = np.array([known.get(token, 0) for token in order], ID)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        if self.split is None or not any(s in text for s in self.specials):
            return self._plain(text)
        parts = self.split(text)
        return np.concatenate([np.array([self.specials[p]], ID) if p in self.specials else self._plain(p) for p in parts])

    def _plain(self, text: str) -> np.ndarray:
        if text.isascii():
            words = ASCII_WORDS(text.lower())
        else:  # each character is lowered by itself, also a sigma at a word's end
            words = WORDS(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        words.append("")
        return self.ids[np.array(self.merge("\n".join(words)), np.int64)]


def _encoder(shared: Broadcast) -> WordEncoder:
    return held_by_worker(shared, lambda: WordEncoder(shared.value))


class WordTokenizer:
    """A tokenizer file whose encoding is a column expression."""

    def __init__(self, spark: SparkSession, path: str):
        send_small_batches(spark)
        with open(path, encoding="utf-8") as file:
            self._content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: str | Column, end: int | None = None) -> Column:
        """Each whole text's token ids as one binary value (:data:`ID`), then the id ``end`` if given; null is empty."""
        content, last = self._content, b"" if end is None else np.array([end], ID).tobytes()

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            encode = _encoder(content).encode
            return pa.array([encode(t.as_py() or "").tobytes() + last for t in texts], pa.binary())

        return encoded.asNondeterministic()(text)
