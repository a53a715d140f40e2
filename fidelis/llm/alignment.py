"""Tokens of two tokenizers aligned by the bytes they cover, with corpus-wide counts of the pairs that overlap.

Where both tokenizers end a token, a text is cut into groups; within a group every token of one overlaps some
of the other. Any two neighbouring token ends, of either tokenizer, enclose bytes of exactly one token of
each, and so stand for one link between them.

1. Every text is encoded once by both tokenizers; the ids are written out, two or four bytes each.
2. A first pass aligns them and adds up the links by pair of ids, task by task.
3. The distinct pairs get numbers from minimal perfect hashes, one for each shard of pairs, and each task's
   links become a dense vector of counts in that order. The vectors are summed as a tree.
4. A second pass aligns the documents again and looks up each pair's count by its hash, where the stored pair
   tells whether it is the right one. The tables go to the executors in volumes of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.bpe import PIECE_PATTERN, byte_characters
from fidelis.llm.perfect_hash import PerfectHash
from fidelis.llm.text import fresh_name, held_by_worker, send_small_batches
from fidelis.operators.materialize import materialize

#: Distinct pairs that share a perfect hash, about.
SHARD_PAIRS = 1 << 17
#: Shards that executors look up at once: up to 70 MB of pairs, counts and hashes.
VOLUME_SHARDS = 32
#: Pairs that a task adds up before it sends them on.
HELD_PAIRS = 1 << 20
#: Tasks' counts that are made into one vector, and vectors that are summed at once.
BRANCH_TASKS, BRANCH_VECTORS = 16, 64
FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class TokenizerPair:
    """A byte-level BPE file's content (A) and a SentencePiece model (B), with the bytes of each token."""

    def __init__(self, bpe: str, pieces: bytes):
        parsed, to_byte = json.loads(bpe), byte_characters()
        added = {t["content"] for t in parsed["added_tokens"]}
        spelled = {i: bytes(to_byte[c] for c in token) for token, i in parsed["model"]["vocab"].items() if token not in added}
        ranks = {spelled[i]: rank for rank, i in enumerate(self._merge_order(parsed, spelled, to_byte))}
        self.a = tiktoken.Encoding("a", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        by_bytes = {b: i for i, b in spelled.items()}
        self.a_ids = np.array([by_bytes[b] for b in ranks])
        self.a_sizes = np.zeros(max(spelled) + 1, np.int64)
        for i, content in spelled.items():
            self.a_sizes[i] = len(content)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        self.id_type = np.dtype("<u2" if max(len(self.a_sizes), len(self.b_sizes)) <= 1 << 16 else "<u4")

    @staticmethod
    def _merge_order(parsed: dict, spelled: dict[int, bytes], to_byte: dict[str, int]) -> list[int]:
        """Ids of single bytes, then of the merges' results in merge order."""
        ids = parsed["model"]["vocab"]
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in parsed["model"]["merges"]]
        return [*(ids[c] for c in to_byte), *(ids[m] for m in merges)]

    @cached_property
    def names(self) -> list[str]:
        """Each id as text with what may follow it, by ``4 * id + sign``."""
        return [f"{i}{sign}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for sign in (",", "|", ";", "")]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a space and the text; none if the text is empty or B's bytes differ from it."""
        none = np.empty(0, self.id_type)
        if not text:
            return none, none
        b = self.model.encode_as_ids(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return none, none
        return self.a_ids[self.a(f" {text}")].astype(self.id_type), np.array(b, self.id_type)


class Aligned:
    """The links of many documents at once, from their token ids one after the other."""

    def __init__(self, pair: TokenizerPair, a: list[bytes], b: list[bytes]):
        self.pair = pair
        a_ids, b_ids = (np.frombuffer(b"".join(x), pair.id_type).astype(np.int64) for x in (a, b))
        self.n_a, self.n_b = (np.array([len(x) for x in y], np.int64) // pair.id_type.itemsize for y in (a, b))
        a_ends, b_ends = np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids])
        ends = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, np.uint8)
        ends[a_ends] |= 1
        ends[b_ends] |= 2
        at = np.flatnonzero(ends)
        self.ends_a, self.ends_b = ends[at] & 1, ends[at] >> 1
        upto_a, upto_b = np.cumsum(self.ends_a, dtype=np.int64), np.cumsum(self.ends_b, dtype=np.int64)
        self.a, self.b = a_ids[upto_a - self.ends_a], b_ids[upto_b - self.ends_b]
        #: How many links end with each document's last token.
        tokens = np.cumsum(self.n_a)
        self.upto = np.where(tokens > 0, np.searchsorted(upto_a, tokens) + 1, 0)

    @property
    def pairs(self) -> np.ndarray:
        return self.a << 32 | self.b

    def by_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per link."""
        return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][np.r_[0, self.upto]])

    def groups(self) -> list[str]:
        """Each document's groups: A's ids, a bar and B's ids, with semicolons between groups."""
        both = self.ends_a & self.ends_b
        group = np.cumsum(both, dtype=np.int64) - both
        a, b = np.flatnonzero(self.ends_a), np.flatnonzero(self.ends_b)
        codes = np.concatenate([4 * self.a[a] + both[a], 4 * self.b[b] + 2 * both[b]])
        order = np.argsort(np.concatenate([2 * group[a], 2 * group[b] + 1]), kind="stable")
        names = list(map(self.pair.names.__getitem__, codes[order].tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(names[start:end])[:-1] for start, end in zip([0, *ends], ends, strict=False)]


def _pair(shared: Broadcast) -> TokenizerPair:
    return held_by_worker(shared, lambda: TokenizerPair(*shared.value))


def align_documents(docs: DataFrame, bpe_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with :data:`FIGURES` and ``groups`` of the two tokenizers' tokens.

    A encodes a space and the text with the byte-level BPE file at ``bpe_path``, B the text with the model at
    ``pieces_path``, which adds the space; names of special tokens are plain text. ``n_groups`` counts the
    groups and ``n_links`` the overlapping pairs of tokens. The count of a pair of ids is its number of links
    in all documents: ``count_sum`` adds it up over the document's links, and ``n_best`` counts links whose
    pair is the most frequent one of its B id, ties included. A null or empty text, or one that B doesn't
    give back byte by byte, has no tokens: its figures are 0 and its groups empty. Repeated rows count each.
    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    with open(bpe_path, encoding="utf-8") as bpe, open(pieces_path, "rb") as pieces:
        shared = spark.sparkContext.broadcast((bpe.read(), pieces.read()))

    @F.arrow_udf("struct<a binary, b binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [_pair(shared).encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *FIGURES, "groups")]
    tokens = fresh_name(kept, "tokens")
    rows = materialize(docs.select(*kept, encoded(F.col(text)).alias(tokens)), "token-pairs")
    index = _counted(rows.select(f"{tokens}.a", f"{tokens}.b"), shared)
    sizes = [(r.shard, r.modulus) for r in index.select("shard", "modulus").orderBy("shard").collect()]
    best = _most_frequent(index, spark)
    names = []
    for at in range(0, max(1, len(sizes)), VOLUME_SHARDS):
        volume = index.where(F.col("shard").isin([s for s, _ in sizes[at : at + VOLUME_SHARDS]]))
        looked_up = _lookup(shared, spark.sparkContext.broadcast((PairCounts.collect(volume), best)), first=not names)
        names.append(fresh_name([*kept, tokens, *names], "figures"))
        rows = rows.withColumn(names[-1], looked_up(f"{tokens}.a", f"{tokens}.b"))
        if at + VOLUME_SHARDS < len(sizes):
            rows = materialize(rows, "aligned")
    total = [sum((F.col(f"{n}.{figure}") for n in names[1:]), F.col(f"{names[0]}.{figure}")).alias(figure) for figure in FIGURES]
    return rows.select(*kept, *total, F.col(f"{names[0]}.groups").alias("groups"))


def _lookup(shared: Broadcast, counts: Broadcast, first: bool):
    """Figures of each document from one volume of counts; only the first volume's have the groups."""

    @F.arrow_udf(f"struct<{', '.join(f'{f} bigint' for f in FIGURES)}, groups string>")
    def figures(a: pa.Array, b: pa.Array) -> pa.Array:
        table, best = counts.value
        links = Aligned(_pair(shared), a.to_pylist(), b.to_pylist())
        distinct, place = np.unique(links.pairs, return_inverse=True)
        found = table.of(distinct)
        is_best = (found > 0) & (found == best[distinct & 0xFFFFFFFF])
        once = (links.n_a, links.n_b, links.by_document(links.ends_a & links.ends_b), links.by_document(np.ones(len(place), np.int64)))
        columns = [pa.array(x if first else np.zeros(len(a), np.int64)) for x in once]
        columns += [pa.array(links.by_document(x[place])) for x in (is_best, found)]
        return pa.StructArray.from_arrays([*columns, pa.array(links.groups() if first else [None] * len(a), pa.string())], [*FIGURES, "groups"])

    return figures.asNondeterministic()


def _counted(tokens: DataFrame, shared: Broadcast) -> DataFrame:
    """The number of links of every pair of ids: shards with their hash, and pairs and counts in its order."""

    def merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        return distinct, total

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = np.unique(Aligned(_pair(shared), *(batch.column(c).to_pylist() for c in ("a", "b"))).pairs, return_counts=True)
            pairs, counts = merged([pairs, new[0]], [counts, new[1]])
            if len(pairs) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    task = F.spark_partition_id()
    partial = materialize(tokens.mapInArrow(count, "pair bigint, n bigint").withColumn("task", task), "pair-counts")
    size = partial.agg(F.count_distinct("pair"), F.max("task")).first()
    modulus = size[0] // SHARD_PAIRS | 1  # odd, so that the A id matters too
    shard = F.pmod("pair", F.lit(modulus)).cast("int").alias("shard")

    def hashed(table: pa.Table) -> pa.Table:
        pairs = table.column("pair").to_numpy()
        found = PerfectHash.build(pairs.view(np.uint64))
        ordered = np.empty_like(pairs)
        ordered[found.numbers(pairs.view(np.uint64))] = pairs
        row = {"shard": table.column("shard")[0].as_py(), "modulus": modulus, "sizes": found.sizes.tobytes(), "bits": found.bits.tobytes(), "pairs": ordered.tobytes()}
        return pa.Table.from_pylist([row], HASHED)

    hashes = materialize(partial.select("pair").distinct().select("pair", shard).groupBy("shard").applyInArrow(hashed, "shard int, modulus bigint, sizes binary, bits binary, pairs binary"), "pair-hashes")

    def dense(key: tuple, counted: pa.Table, hashes: pa.Table) -> pa.Table:
        own = {name: hashes.column(name)[0].as_py() for name in ("sizes", "bits", "pairs")}
        vector = np.zeros(len(own["pairs"]) // 8, np.int64)
        if len(counted):
            number = PerfectHash(np.frombuffer(own["sizes"], np.int64), np.frombuffer(own["bits"], np.uint64)).numbers(counted.column("pair").to_numpy().view(np.uint64))
            np.add.at(vector, number, counted.column("n").to_numpy())
        return _vector(key, vector)

    branches = (size[1] or 0) // BRANCH_TASKS + 1
    branch = lambda column, n: F.pmod(column, F.lit(n)).cast("int").alias("branch")
    counted = partial.select("pair", "n", shard, branch("task", branches))
    spread = hashes.select("*", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))).alias("branch"))
    vectors = counted.groupBy("shard", "branch").cogroup(spread.groupBy("shard", "branch")).applyInArrow(dense, VECTOR)
    while branches > 1:
        branches = (branches - 1) // BRANCH_VECTORS + 1
        vectors = vectors.select("shard", branch("branch", branches), "counts").groupBy("shard", "branch").applyInArrow(_summed, VECTOR)
    return materialize(hashes.join(vectors.drop("branch"), "shard"), "pair-index")


VECTOR = "shard int, branch int, counts binary"
HASHED = pa.schema([("shard", pa.int32()), ("modulus", pa.int64()), ("sizes", pa.binary()), ("bits", pa.binary()), ("pairs", pa.binary())])


def _vector(key: tuple, counts: np.ndarray) -> pa.Table:
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "branch": pa.array([key[1].as_py()], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})


def _summed(key: tuple, vectors: pa.Table) -> pa.Table:
    return _vector(key, np.sum([np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts")], axis=0))


def _most_frequent(index: DataFrame, spark: SparkSession) -> np.ndarray:
    """The highest count of any pair with each B id; as long as B's vocabulary at most."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts"), strict=True):
                b = np.frombuffer(pairs.as_py(), np.int64) & 0xFFFFFFFF
                most = np.zeros(b.max() + 1, np.int64)
                np.maximum.at(most, b, np.frombuffer(counts.as_py(), np.int64))
                seen = np.flatnonzero(most)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(most[seen])], ["b", "n"])

    found = index.select("pairs", "counts").mapInArrow(highest, "b bigint, n bigint").groupBy("b").agg(F.max("n")).collect()
    best = np.zeros(max((r[0] for r in found), default=0) + 1, np.int64)
    for b, n in found:
        best[b] = n
    return best


class PairCounts:
    """Counts of pairs by minimal perfect hash, shard by shard; the stored pairs verify what is found."""

    def __init__(self, modulus: int, shards: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]):
        self.modulus, self.shards = modulus, shards

    @classmethod
    def collect(cls, index: DataFrame) -> PairCounts:
        """From at most :data:`VOLUME_SHARDS` rows."""
        shards, modulus = {}, 1
        for r in index.collect():
            modulus = r.modulus
            found = PerfectHash(np.frombuffer(r.sizes, np.int64), np.frombuffer(r.bits, np.uint64))
            shards[r.shard] = found, np.frombuffer(r.pairs, np.int64), np.frombuffer(r.counts, np.int64)
        return cls(modulus, shards)

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for those of other volumes."""
        counts, shard = np.zeros(len(pairs), np.int64), pairs % self.modulus
        for number, (found, known, own) in self.shards.items():
            here = np.flatnonzero(shard == number)
            at = found.numbers(pairs[here].view(np.uint64))
            counts[here] = np.where((at >= 0) & (known[at] == pairs[here]), own[at], 0)
        return counts
