"""Documents packed into as few training sequences of a fixed length as can be found.

Token sequences longer than a training sequence are cut; all pieces are then packed whole. What a piece can
share a sequence with depends on its length alone, so the packing is planned on the numbers of pieces by
length, which are at most as many as a sequence has tokens, however large the corpus:

* Pieces above a third of a sequence: at most two fit together. From the longest down, each is matched with
  the longest other one that still fits.
* Shorter pieces, from the longest down, go where they leave the smallest gap; new sequences are opened only
  when no gap is left that holds them.

The plan says for runs of pieces of one length which sequences take them. Pieces are numbered within their
length in slices of the corpus, in parallel, and look up their place by that number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fidelis.llm.text import fresh_name
from fidelis.llm.word_tokens import ID, WordTokenizer
from fidelis.operators.materialize import materialize

#: Pieces are numbered in slices of about so many rows.
SLICE_ROWS = 50_000


@dataclass(frozen=True)
class Run:
    """Pieces of one length from number ``first`` on: ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where ``counts[length]`` pieces of each length go, by length and number.

    Its size depends on ``capacity`` only: sequences that are filled alike are dealt with together, and every
    time they take pieces, their gap shrinks to less than half.
    """
    left, used, runs, sequences = dict(counts), defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence and number of sequences
    open_gaps: list[int] = []

    def put(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], each, sequence, offset))
        used[length] += number
        left[length] -= number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, number))

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = bisect_left(large, capacity - length + 1)
            other = next((o for o in reversed(large[:fits]) if left[o] > (o == length)), None)
            number = left[length] if other is None else left[length] // 2 if other == length else min(left[length], left[other])
            put(length, number, 1, sequences, 0)
            if other is not None:
                put(other, number, 1, sequences, length)
            leave(capacity - length - (other or 0), sequences, number)
            sequences += number
    for length in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
            gap = open_gaps[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, left[length])
            full = min(number, left[length] // each)
            put(length, full * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, full)
            leave(gap, sequence + full, number - full)
    return runs


def cut_documents(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = 2048, text: str = "text", end: int = 0) -> DataFrame:
    """One row per piece of a document: its columns without the text, then piece, start, length and token_ids.

    A document is its text's token ids and the id ``end``, so a null or empty text has one token. Only
    documents longer than ``capacity`` are cut, and only their last piece is shorter. ``token_ids`` is binary,
    see :class:`WordTokenizer`. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "piece", "start", "length", "token_ids")]
    ids, width = fresh_name(kept, "ids"), ID.itemsize
    encoded = docs.select(*kept, tokenizer.encode(F.col(text), end).alias(ids))
    last = F.floor((F.length(ids) / width - 1) / capacity).cast("int")
    pieces = encoded.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.substring(F.col(ids), F.col("piece") * (capacity * width) + 1, F.lit(capacity * width))
    start = F.col("piece").cast("bigint") * capacity
    return pieces.select(*kept, "piece", start.alias("start"), (F.length(part) / width).cast("bigint").alias("length"), part.alias("token_ids"))


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence that each goes to and its place there, ``sequence_id`` and ``offset``.

    Lengths go from 1 to ``capacity``; other rows, also ones without a length, are an error. Each sequence is
    filled from 0 on without gaps. Rows are written once before they are packed and shuffled once, so leave
    out wide columns and join them later, or keep what is derived from them. Rows that are equal in all columns
    are packed each. Without rows the result is empty.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = materialize(pieces.select(*kept), "pieces")
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(length).cast("bigint")).agg(F.count(F.lit(1))).limit(capacity + 2).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    number, place = (fresh_name(kept, name) for name in ("number", "place"))
    numbered = _numbered(rows, length, max(1, sum(counts.values()) // SLICE_ROWS), number)
    runs = sorted(plan(counts, capacity), key=lambda r: (r.length, r.first))
    table = np.array([(r.length, r.first, r.each, r.sequence, r.offset) for r in runs], np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        runs, size, number = shared.value, lengths.to_numpy(), numbers.to_numpy()
        run = runs[np.searchsorted(runs[:, 0] << 40 | runs[:, 1], size << 40 | number, "right") - 1]
        sequence, before = np.divmod(number - run[:, 1], run[:, 2])
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + sequence), pa.array(run[:, 4] + before * size)], ["sequence_id", "offset"])

    found = numbered.withColumn(place, placed(F.col(length).cast("bigint"), number))
    return found.select(*kept, f"{place}.sequence_id", f"{place}.offset")


def _numbered(rows: DataFrame, length: str, slices: int, into: str) -> DataFrame:
    """``rows`` numbered from 0 within their length, in column ``into``, also where most have the same length.

    A hash deals the rows out to slices. Rows are counted by length and slice, which says where each slice
    starts, and numbered within it.
    """
    own, before, by = (fresh_name([*rows.columns, into], name) for name in ("slice", "before", "by"))
    dealt = rows.withColumn(own, F.pmod(F.xxhash64(*rows.columns), F.lit(slices)))
    sizes = dealt.groupBy(F.col(length).alias(by), own).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(by).orderBy(own).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(by, F.col(own).alias(f"{by}_slice"), F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(length, own).orderBy(*(c for c, kind in rows.dtypes if not kind.startswith("map")))
    ranked = dealt.withColumn(into, F.row_number().over(within) - 1)
    joined = ranked.join(starts, (F.col(length) == F.col(by)) & (F.col(own) == F.col(f"{by}_slice")))
    return joined.withColumn(into, F.col(into) + F.col(before)).select(*rows.columns, into)


def sequences(packed: DataFrame, token_ids: str = "token_ids") -> DataFrame:
    """The packed training sequences themselves: sequence_id, length and token_ids, all pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", token_ids)))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.expr(f"aggregate(parts, binary(''), (all, p) -> concat(all, p.{token_ids}))").alias("token_ids"))
    return joined.select("sequence_id", (F.length("token_ids") / ID.itemsize).cast("bigint").alias("length"), "token_ids")
