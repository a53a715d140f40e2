"""Byte-pair encoding and decoding of whole texts in constant working memory.

The encoder is a transducer that emits a token as soon as no later text can change it. How much
later text matters follows from the merge list alone: :func:`token_lookahead` walks the merges in
order and bounds, for every token, how many bytes beyond its end decide whether it stays. A run of
text without a place to cut, however long, therefore passes through a window of fixed size.

Decoding feeds each token's bytes to an incremental UTF-8 state machine, which holds back the
bytes of a character that is not complete yet.

The results equal those of a byte-level tokenizer file read by the ``tokenizers`` library, without
added special tokens. Texts are processed in Arrow batches; the vocabulary is sent to the executors
once per job, so only the driver reads the tokenizer file.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.text import held_by_worker, send_small_batches

#: How byte-level tokenizers part a text before merging: contractions, words, numbers, other signs, white space.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of a text that are looked at together; longer texts are cut between words.
TEXT_WINDOW = 1 << 16
#: Pieces up to this many bytes are merged in one go and remembered.
SHORT_PIECE = 64
#: The rank of a pair of tokens that never merge.
NO_MERGE = 1 << 30
#: Words and pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 50_000
#: Characters of texts whose new words are learnt together.
LEARNT_TOGETHER = 1 << 20
#: Words that are merged side by side.
SIDE_BY_SIDE = 50_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with that byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_lookahead(merges: Iterable[tuple[int, int, int]], lengths: dict[int, int]) -> dict[int, int]:
    """For each token, how many bytes after its end can decide whether it is a token of the text.

    ``merges`` are (left, right, merged) tokens in merge order, ``lengths`` the tokens' lengths in
    bytes. When a merge comes up, its left token stays only if the right one doesn't follow, which
    takes the right token's bytes and its own lookahead; its right token stays only if the left one
    isn't there, which may depend on bytes beyond the right one. A merged token needs what its parts
    needed. Single bytes start at 0. The largest value is the lookahead that suffices for any text.
    """
    need = dict.fromkeys(lengths, 0)
    for left, right, merged in merges:
        of_left, of_right, length = need[left], need[right], lengths[right]
        need[merged] = max(need[merged], of_right, of_left - length)
        need[left] = max(need[left], length + of_right)
        need[right] = max(need[right], of_left - length)
    return need


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary, ready to encode and decode."""

    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    token_bytes: dict[int, bytes]
    specials: dict[str, int]
    lookahead: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        in_order = sorted(self.ranks, key=self.ranks.__getitem__)
        lengths = {i: len(b) for i, b in self.token_bytes.items()}
        self.shared = {i: i for i in lengths}  # one object for each id, however many words hold it
        self.lookahead = token_lookahead(((*pair, self.merged[self.ranks[pair]]) for pair in in_order), lengths)

    @classmethod
    def from_json(cls, content: str) -> Vocabulary:
        """From the content of a byte-level BPE tokenizer file (``tokenizer.json``)."""
        parsed = json.loads(content)
        ids, to_byte = parsed["model"]["vocab"], byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        merged = [ids[left + right] for left, right in merges]
        specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        token_bytes |= {i: token.encode() for token, i in specials.items()}
        byte_ids = [0] * 256
        for character, byte in to_byte.items():
            byte_ids[byte] = ids[character]
        return cls(byte_ids, ranks, merged, token_bytes, specials)


class Encoder:
    """Encodes texts; remembers the tokens of words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.window = 2 * max(vocabulary.lookahead.values(), default=0) + SHORT_PIECE
        self.find_pieces = regex.compile(PIECE_PATTERN).findall
        special = sorted(vocabulary.specials, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words = _Words(self)
        pairs = np.array([(left << 32) | right for left, right in vocabulary.ranks], np.int64)
        order = np.argsort(pairs)
        self.pair_keys, self.pair_ranks = pairs[order], np.array([*vocabulary.ranks.values()], np.int64)[order]
        self.byte_ids, self.merged = np.array(vocabulary.byte_ids), np.array(vocabulary.merged, np.int64)

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each whole text; new words are merged together first, which is faster.

        Texts are taken a few at a time, so what is remembered doesn't grow with their number.
        """
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= LEARNT_TOGETHER or end == len(texts):
                some, start, size = texts[start:end], end, 0
                self._learn(some)
                yield from map(self.encode, some)

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        if self.specials is None or not any(s in text for s in self.vocabulary.specials):
            return self._plain(text)
        ids: list[int] = []
        for part in self.specials.split(text):
            special = self.vocabulary.specials.get(part)
            ids.extend(self._plain(part) if special is None else [special])
        return ids

    def _plain(self, text: str) -> list[int]:
        """Tokens of a text without special tokens, window by window."""
        start, ids = 0, []
        while len(text) - start > TEXT_WINDOW:
            cut = self._cut(text, start + TEXT_WINDOW)
            ids.extend(chain.from_iterable(self._window(text[start:cut])))
            start = cut
        ids.extend(chain.from_iterable(self._window(text[start:])))
        return ids

    @staticmethod
    def _cut(text: str, at: int) -> int:
        """The next place from ``at`` on with a space between two words, where pieces always part."""
        while (at := text.find(" ", at)) >= 0:
            if not text[at - 1].isspace() and not text[at + 1 : at + 2].isspace() and at + 1 < len(text):
                return at
            at += 1
        return len(text)

    def _window(self, text: str) -> Iterable[Iterable[int]]:
        first, *words = text.split(" ")
        try:  # single spaces between words: a space and the word after it are independent of the rest
            if words and (not first or first[-1].isspace()):
                raise _Irregular
            found = list(map(self.words.__getitem__, words))
        except _Irregular:
            return map(self.piece, self.find_pieces(text))
        return chain(map(self.piece, self.find_pieces(first)), found)

    def piece(self, piece: str) -> Iterable[int]:
        """The tokens of one piece."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        content = piece.encode("utf-8", "surrogatepass")
        if len(content) > SHORT_PIECE:
            return chain.from_iterable(self.stream([content]))
        known = self.pieces[piece] = tuple(self._merge(content))
        return known

    def stream(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Tokens of one piece that arrives in chunks, each emitted once it can't change any more."""
        held = b""
        for chunk in chunks:
            for at in range(0, len(chunk), self.window):
                held += chunk[at : at + self.window]
                if len(held) >= self.window:
                    stable, held = self._stable(held)
                    yield stable
        yield self._merge(held)

    def _stable(self, held: bytes) -> tuple[list[int], bytes]:
        """The tokens up to the last one that no further text can change, and the bytes after them."""
        ids, need, sizes = self._merge(held), self.vocabulary.lookahead, self.vocabulary.token_bytes
        after = 0
        for count in range(len(ids), 0, -1):
            if after >= max(1, need[ids[count - 1]]):
                return ids[:count], held[len(held) - after :]
            after += len(sizes[ids[count - 1]])
        return [], held

    def _learn(self, texts: list[str]) -> None:
        """Remember the tokens of the words in ``texts``; odd and long ones are left for :meth:`encode`."""
        if len(self.words) > REMEMBERED or len(self.pieces) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        seen: set[str] = set()
        for text in texts:
            seen.update(text.split(" "))
            if len(seen) >= SIDE_BY_SIDE:
                self._learn_words(seen)
                seen.clear()
        self._learn_words(seen)

    def _learn_words(self, seen: set[str]) -> None:
        words = [w for w in seen - self.words.keys() if len(w) <= SHORT_PIECE // 4 and w.split() == [w]]
        if not words:
            return
        found = self.find_pieces(" " + "\n ".join(words))  # a line end is a piece of its own before a space and a word
        new = [p for p in set(found) - self.pieces.keys() if p != "\n"]
        self.pieces.update(zip(new, self._merge_all([p.encode("utf-8", "surrogatepass") for p in new]), strict=True))
        start, pieces = 0, self.pieces
        for word in words:
            end = start + 1
            while end < len(found) and found[end] != "\n":
                end += 1
            self.words[word] = pieces[found[start]] if end == start + 1 else tuple(chain.from_iterable(map(pieces.__getitem__, found[start:end])))
            start = end + 1

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def _merge_all(self, contents: list[bytes]) -> list[tuple[int, ...]]:
        """What :meth:`_merge` gives for each piece: every step makes the next merge of all pieces at once."""
        if not contents or not len(self.pair_keys):
            return [tuple(self._merge(c)) for c in contents]
        ids = self.byte_ids[np.frombuffer(b"".join(contents), np.uint8)]
        piece = np.repeat(np.arange(len(contents)), [len(c) for c in contents])
        ranks = np.full(len(ids), NO_MERGE)
        ranks[:-1] = np.where(piece[1:] == piece[:-1], self._ranks_of(ids[:-1], ids[1:]), NO_MERGE)
        done = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(ids)]))
            over = first == NO_MERGE
            done.append((piece[over], ids[over]))
            ids, piece, ranks, first = ids[~over], piece[~over], ranks[~over], first[~over]
            at = np.flatnonzero(ranks == first)
            at = at[np.r_[True, piece[at[1:]] != piece[at[:-1]]][: len(at)]]
            ids[at] = self.merged[ranks[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, piece, ranks = ids[stays], piece[stays], ranks[stays]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (piece[left] == piece[right]) & (right > left)
                ranks[left] = np.where(joined, self._ranks_of(ids[left], ids[right]), NO_MERGE)
        owner, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(contents) + 1)).tolist()
        shared, tokens = self.vocabulary.shared, tokens[order].tolist()
        return [tuple([shared[t] for t in tokens[a:b]]) for a, b in zip(ends, ends[1:], strict=False)]

    def _merge(self, content: bytes) -> list[int]:
        """Apply the merges in order, the leftmost first, until none is left."""
        ranks, merged = self.vocabulary.ranks.get, self.vocabulary.merged
        ids = [self.vocabulary.byte_ids[b] for b in content]
        pairs = [ranks(pair, NO_MERGE) for pair in zip(ids, ids[1:], strict=False)]
        while pairs and (first := min(pairs)) != NO_MERGE:
            at = pairs.index(first)
            ids[at : at + 2] = [merged[first]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(pairs):
                pairs[at] = ranks((ids[at], ids[at + 1]), NO_MERGE)
        return ids


class _Irregular(Exception):
    """A text has other white space than single spaces around a word."""


class _Words(dict):
    """Tokens of a space and the word after it, by word."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        ids = tuple(chain.from_iterable(map(self.encoder.piece, self.encoder.find_pieces(f" {word}"))))
        if len(word) <= SHORT_PIECE:
            self[word] = ids
        return ids


def decode(vocabulary: Vocabulary, ids: Iterable[int], step: int = 1 << 16) -> str:
    """The text of token ids, put together ``step`` tokens at a time; unknown ids stand for nothing."""
    machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
    parts = []
    for at in range(0, len(ids), step):
        window = ids[at : at + step]
        try:
            content = b"".join(map(vocabulary.token_bytes.__getitem__, window))
        except KeyError:
            content = b"".join(vocabulary.token_bytes.get(i, b"") for i in window)
        parts.append(machine.decode(content))
    parts.append(machine.decode(b"", final=True))
    return "".join(parts)


class Tokenizer:
    """A tokenizer file whose encoding and decoding are column expressions."""

    def __init__(self, spark: SparkSession, path: str):
        send_small_batches(spark)
        with open(path, encoding="utf-8") as file:
            self._content = spark.sparkContext.broadcast((path, file.read()))

    def encode(self, text: str | Column) -> Column:
        """Token ids (array of int) of each text; a null text has none, like an empty one."""
        content = self._content

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            encoder = _encoder(*content.value)
            ids = [np.array(x, np.int32) for x in encoder.encode_all([t or "" for t in texts.to_pylist()])]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

        # Spark would encode a second time within an expression that decodes; it doesn't repeat what may vary.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of each array of token ids; null gives an empty text."""
        content = self._content

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            vocabulary = _encoder(*content.value).vocabulary
            return pa.array([decode(vocabulary, x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())

        return decoded(ids)


def _encoder(path: str, content: str) -> Encoder:
    """One encoder for each tokenizer file and Python worker; what it remembers serves later tasks too."""
    return held_by_worker(f"{path} {hash(content)}", lambda: Encoder(Vocabulary.from_json(content)))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``into``, which replaces one of that name."""
    return docs.withColumn(into, tokenizer.encode(text))


def decode_documents(docs: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of each row's token ids in column ``into``, which replaces one of that name."""
    return docs.withColumn(into, tokenizer.decode(ids))
