"""Near-duplicate documents by HyperMinHash, with every link confirmed on the full sets of shingles.

1. Each text becomes a set of word shingles, of which a key and compressed registers are kept. Texts
   with equal sets are one class, so exact copies cost nothing further.
2. Bands of registers are hashed. Classes that share a band fall into one family, through a link with
   the smallest class of the band. With 51 bands of 5 registers, two sets of similarity 0.8 miss each
   other with a probability of 2e-9, while unrelated ones hardly ever meet.
3. Within a family, pairs whose estimated similarity (corrected for chance collisions) could reach
   the threshold are verified on their whole sets, unless they are connected already. Large families
   are dealt out in blocks by size of set, bounded by the number of sets and by their shingles; each pair of blocks that can hold links is a task of its
   own and returns a few links that connect what it found, never all pairs.

The confirmed links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.llm.components import components
from fidelis.llm.shingles import REGISTERS, estimated_jaccard, intersections, registers, set_key, shingle_set
from fidelis.llm.text import send_small_batches
from fidelis.operators.materialize import materialize

BAND_REGISTERS = 5
BANDS = REGISTERS // BAND_REGISTERS
LEAST_PERCENT = 80
#: Sets of a family that are compared in one task: two blocks of this many, with about so many shingles at most.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Pairs are verified if their estimate is at most so many standard errors below the threshold.
STANDARD_ERRORS = 5


def _signature(text: Column, width: int) -> Column:
    @F.arrow_udf("struct<n_shingles bigint, set_key binary, registers binary>")
    def signature(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), width) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            ],
            ["n_shingles", "set_key", "registers"],
        )

    return signature(text)


def _shingles(text: Column, width: int) -> Column:
    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).tobytes() for t in texts], pa.binary())

    return shingles(text)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each row: id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``width``-word shingles, A-Z in lower case, have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the smallest id that links
    lead to; that document is kept. A text with fewer words is one shingle. Documents without words
    (null or empty texts) have no shingles and are linked with nothing. Ids are whole numbers; rows
    with the same id are one document. Other columns are ignored. The bands and classes of sizes find all
    links from :data:`LEAST_PERCENT` on, so a lower ``percent`` is refused.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}")
    send_small_batches(docs.sparkSession)
    signed = docs.select(F.col(id_column).cast("bigint").alias("id"), _signature(F.col(text), width).alias("s"))
    signed = materialize(signed.select("id", "s.*"), "shingle-registers")
    filled = signed.where("n_shingles > 0")
    classes = materialize(filled.groupBy("set_key").agg(F.min("id").alias("first"), F.min("n_shingles").alias("n"), F.min("registers").alias("registers"), F.count(F.lit(1)).alias("copies")), "shingle-classes")

    families = components(_shared_bands(classes))
    members = _tasks(classes.join(families, F.col("first") == F.col("node")).select("first", "n", "registers", "component"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("first"), F.col(text).alias("text"))
    sets = members.join(texts, "first").select("task", "first", "registers", _shingles(F.col("text"), width).alias("shingles"))
    links = sets.repartition("task").sortWithinPartitions("task").mapInArrow(_linker(percent), "a bigint, b bigint")

    found = components(links)
    same_set = classes.where("copies > 1").select("set_key", "first")
    joined = signed.join(same_set, "set_key", "left")
    return (
        joined.withColumn("first", F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id")))
        .join(found, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Links of classes with the smallest one that has the same registers in some band."""
    size = 2 * BAND_REGISTERS
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", i * size + 1, size)) for i in range(BANDS)))
    banded = classes.select(F.col("first").alias("a"), F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return banded.join(shared, "band").select("a", "b")


def _tasks(members: DataFrame) -> DataFrame:
    """Each member of a family with the tasks that compare it; a small family is one task.

    Sets whose sizes differ by more than a quarter can't be alike enough, so in a large family only
    blocks of the same or the next class of sizes (by factors of 1.25) meet.
    """
    members = materialize(members.withColumn("sizes", F.floor(F.log(F.col("n").cast("double")) / np.log(1.25))), "family-members")
    by_size = members.groupBy("component", "sizes").agg(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    families = by_size.groupBy(F.col("component").alias("family")).agg(F.sum("blocks").alias("all_blocks"), F.map_from_entries(F.collect_list(F.struct("sizes", F.ceil("blocks")))).alias("blocks"))
    own, after, before = (F.coalesce(F.try_element_at("blocks", F.col("sizes") + d), F.lit(0)) for d in (0, 1, -1))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    name = lambda *parts: F.xxhash64("component", *parts)
    block, sizes = F.col("block"), F.col("sizes")
    tasks = F.concat(
        F.transform(upto(own), lambda x: name(sizes, F.least(x, block), sizes, F.greatest(x, block))),
        F.transform(upto(after), lambda x: name(sizes, block, sizes + 1, x)),
        F.transform(upto(before), lambda x: name(sizes - 1, x, sizes, block)),
    )
    return (
        members.join(families, F.col("component") == F.col("family"))
        .withColumn("block", F.pmod(F.xxhash64("first"), own))
        .withColumn("task", F.explode(F.when(F.col("all_blocks") <= 1, F.array(name())).otherwise(tasks)))
        .select("task", "first", "registers")
    )


def _linker(percent: int):
    """Finds links within each task's sets; rows of a task come together."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("task", "first", "registers", "shingles")), strict=True):
                if row[0] != task:
                    yield from _links(rows, percent)
                    task, rows = row[0], []
                rows.append(row[1:])
        yield from _links(rows, percent)

    return link


def _links(rows: list[tuple[int, bytes, bytes]], percent: int) -> Iterator[pa.RecordBatch]:
    """Confirmed links that connect all of the rows that are connected."""
    if len(rows) < 2:
        return
    ids = [r[0] for r in rows]
    marks = np.frombuffer(b"".join(r[1] for r in rows), np.uint16).reshape(len(rows), REGISTERS)
    sets = [np.frombuffer(r[2], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(rows))
    least = percent / 100 - STANDARD_ERRORS * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    found = []
    for i in range(len(rows) - 1):
        later = np.arange(i + 1, len(rows))
        later = later[(group[later] != group[i]) & (estimated_jaccard(marks[later], marks[i]) >= least)]
        if not len(later):
            continue
        both = intersections(sets[i], [sets[j] for j in later])
        for j in later[100 * both >= percent * (sizes[i] + sizes[later] - both)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((ids[i], ids[j]))
    if found:
        a, b = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns; documents without words stay."""
    found = near_duplicates(docs, width, percent, id_column, text)
    dropped = materialize(found.where(~F.col("kept")).select(id_column), "near-copies")
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
