"""Vectors compressed to short codes by product quantisation, with codebooks fitted by cover-tree Lloyd rounds.

A vector's components become whole numbers and the vector is cut into equal parts. For each part position
k-means finds a small codebook; a vector's code names the nearest entry of every part.

Vectors are gathered in blocks, and each block gets one cover tree for every part position
(:mod:`fidelis.llm.cover_tree`), written once to the shared folder. A round reads the trees, adds up the parts
that belong to each entry, subtree by subtree, and sends one total per task, entry and component through a
partial aggregate. Only codebooks and these totals, whose number depends on neither rows nor tasks, reach
the driver. All sums are whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fidelis.llm.cover_tree import NODE, CoverTree
from fidelis.operators.joins import broadcast_if_small
from fidelis.operators.materialize import materialize

#: A component x counts as floor(SCALE * x).
SCALE = 4096
#: Components from this size on are refused: squared distances would overflow.
TOO_LARGE = 2.0**15
BLOCK = 4096
TREES = pa.list_(pa.struct({"points": pa.binary(), "place": pa.binary(), "nodes": pa.binary()}))


@dataclass
class VectorCodes:
    """``rows``: the given rows without their vector, with ``code`` and ``error``; ``codebooks[part, entry]``."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components and each is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    if (np.abs(vectors) >= TOO_LARGE).any():
        raise ValueError(f"components must be smaller than {TOO_LARGE:.0f}")
    return np.floor(vectors.astype(float) * SCALE).astype(np.int64)


def encode_vectors(vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6) -> VectorCodes:
    """Fit ``parts`` codebooks of ``entries`` entries on all vectors and encode every vector with them.

    Rows whose vector is null, empty or has a component that is null or not finite are left out, and so
    are vectors of another length than the one with the smallest id. That length must be a multiple of
    ``parts``. A codebook starts as that part of the vectors with the smallest ids (equal ids in the order
    of their vectors); with fewer vectors it is smaller. An entry that is nearest to no part stays. Ties go
    to the first entry. ``code`` has two hex digits per part, ``error`` is the squared distance from the
    encoded vector in whole numbers. Repeated rows count each; all other columns pass through, but for ones
    named ``code`` or ``error``, which are replaced. Without usable vectors the result is empty.
    """
    kept = vectors.where(usable(F.col(vector)))
    in_order = kept.orderBy(F.col(id_column).asc_nulls_last(), vector).select(vector)
    first = in_order.limit(entries).collect()
    length = len(first[0][0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if any(len(r[0]) != length for r in first):
        first = in_order.where(F.size(vector) == length).limit(entries).collect()
    kept = kept.where(F.size(vector) == length)
    others = [c for c in vectors.columns if c.lower() not in (vector.lower(), "code", "error")]
    codebooks = whole_numbers(np.array([r[0] for r in first], float).reshape(len(first), parts, length // parts)).transpose(1, 0, 2)
    blocks = materialize(_blocks(kept.select(*others, vector), parts), "cover-trees")
    for _ in range(rounds if first else 0):
        moved = _moved(blocks, codebooks)
        if (moved == codebooks).all():
            break
        codebooks = moved
    return VectorCodes(_encoded(blocks, codebooks), codebooks)


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows: ``kept`` holds all columns but the last, ``trees`` one cover tree per part of the last."""
    kept = StructType(rows.schema.fields[:-1])
    schema = StructType([StructField("kept", ArrayType(kept)), StructField("trees", from_arrow_type(TREES))])

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = batch.columns[:-1]
        together = pa.StructArray.from_arrays(columns, fields=list(batch.schema)[:-1])
        lists = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), together)
        points = whole_numbers(batch.column(len(columns)).flatten().to_numpy(zero_copy_only=False)).reshape(len(batch), parts, -1)
        trees = [CoverTree.build(np.ascontiguousarray(points[:, p])) for p in range(parts)]
        packed = [{"points": t.points.astype("<i4").tobytes(), "place": t.order.astype("<i4").tobytes(), "nodes": t.nodes.tobytes()} for t in trees]
        return pa.RecordBatch.from_arrays([lists, pa.array([packed], TREES)], ["kept", "trees"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while len(batch):
                part, batch = batch.slice(0, BLOCK - size), batch.slice(BLOCK - size)
                held.append(part)
                size += len(part)
                if size == BLOCK:
                    yield block(_joined(held))
                    held, size = [], 0
        if held:
            yield block(_joined(held))

    return rows.mapInArrow(blocks, schema)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _trees(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, list[CoverTree]]]:
    """The place of each block in the batch, and its trees."""
    for at in range(len(batch)):
        trees = []
        for tree in batch.column("trees")[at].as_py():
            points = np.frombuffer(tree["points"], "<i4").astype(np.int64).reshape(-1, codebooks.shape[2])
            trees.append(CoverTree(points, np.frombuffer(tree["place"], "<i4"), np.frombuffer(tree["nodes"], NODE)))
        yield at, trees


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts that are nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, trees in _trees(batch, codebooks):
                for part, tree in enumerate(trees):
                    sums, counts = tree.sums(codebooks[part])
                    total[part, :, :width] += sums
                    total[part, :, width] += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    found = blocks.select("trees").mapInArrow(add_up, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total")).collect()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, value in found:
        total[slot] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)


def _encoded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    kept = blocks.schema["kept"].dataType.elementType
    schema = StructType([*kept.fields, StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, trees in _trees(batch, codebooks):
                found = [tree.nearest(codebooks[part]) for part, tree in enumerate(trees)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8 if codebooks.shape[1] <= 256 else ">u2").tobytes().hex()
                size = len(codes) // len(found[0][0])
                rows = batch.column("kept").slice(at, 1).flatten()
                code = pa.array([codes[i : i + size] for i in range(0, len(codes), size)])
                yield pa.RecordBatch.from_arrays([*rows.flatten(), code, pa.array(np.sum([f[1] for f in found], axis=0))], schema.names)

    return blocks.mapInArrow(encode, schema)


def with_group_error(codes: DataFrame, by: str = "label", into: str = "label_error") -> DataFrame:
    """``codes`` with the sum of ``error`` over all rows of equal ``by``, nulls together, in column ``into``.

    A group may hold most rows: it is summed by partial aggregates, and rows meet their group's sum by
    broadcast where groups are few and else in a join that splits large groups.
    """
    total = codes.groupBy(F.col(by).alias("_by")).agg(F.sum("error").alias(into))
    return codes.drop(into).join(broadcast_if_small(total), F.col(by).eqNullSafe(F.col("_by"))).drop("_by")
