"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest, with the id of the
document that stands for each text. A new batch is reduced to one row per text, the texts that the
index doesn't have are found by a sort-merge anti-join on the digest, and only those are appended.
The join reads the index in its own buckets, so it never moves the index over the network. Running
a batch again adds nothing and gives the same result, so a stopped run can simply be repeated.

Texts are equal when they are identical; a null text counts as an empty one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.text import fresh_name, text_or_empty
from fidelis.operators.materialize import materialize

#: Texts with more copies than this are matched by a broadcast, of one small row for each such text:
#: there are at most (number of documents / HOT_COPIES) of them.
HOT_COPIES = 100_000
#: Bits of the bitmap that tells which rows may be copies: 2 MB.
MARKS = 1 << 24


class DigestIndex:
    """The digests seen so far, kept in the folder ``path`` that all executors reach.

    ``buckets`` is fixed when the folder is first used; later sessions pass the same number. A
    bucket should fit a task: 40 bytes for each different text.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Add the rows (digest, keep_id) whose digest isn't there yet."""
        new = texts.join(self.read().select("digest"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: id, keep_id, group_size, kept, text_sha256; the batch's new texts join the index.

    Of equal texts within a batch, the row with the largest id stays; a text that the index knows
    from an earlier batch is represented by that batch's document. ``group_size`` counts the rows
    of the batch with the text. Of rows that repeat both the id and the text of the one that stays,
    one is marked as kept. Other columns are ignored.
    """
    digests = docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"))
    digests = materialize(digests.withColumn("row", F.monotonically_increasing_id()), "digests")
    groups = digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("digest", F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size")
    index.append_new(groups)
    texts = materialize(groups.withColumnRenamed("keep_id", "last_id").join(index.read(), "digest"), "digest-groups")
    # Where an earlier batch's document stands for the text, this batch may hold it again beside larger ids.
    earlier = texts.where(~F.col("last_id").eqNullSafe(F.col("keep_id"))).select("digest", "keep_id")
    if not earlier.isEmpty():
        again = digests.join(earlier, "digest").where("id = keep_id").groupBy("digest").agg(F.max("row").alias("again"))
        texts = materialize(texts.join(again, "digest", "left").withColumn("keep_row", F.coalesce("again", "keep_row")).drop("again"), "digest-groups")
    texts = texts.drop("last_id")

    hot = F.broadcast(texts.where(F.col("group_size") > HOT_COPIES).withColumnRenamed("digest", "hot_digest"))
    of_hot = digests.join(hot, F.col("digest") == F.col("hot_digest")).drop("hot_digest")
    others = digests.join(hot.select("hot_digest"), F.col("digest") == F.col("hot_digest"), "left_anti")
    return (
        of_hot.select("id", "row", "digest", "group_size", "keep_id", "keep_row")
        .unionByName(others.join(texts.where(F.col("group_size") <= HOT_COPIES), "digest"))
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("keep_row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _mark(row_id: Column, digest: Column) -> Column:
    return F.pmod(F.xxhash64(row_id, digest), F.lit(MARKS))


def _is_marked(bits: str, mark: Column) -> Column:
    """Whether the bitmap column ``bits`` of the mark's bucket holds ``mark``; a bucket without bitmap holds none."""
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))


def drop_copies(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns.

    A bitmap of the copies, of at most :data:`MARKS` bits, is sent to all tasks. Rows without a mark there are no
    copies and stay where they are; only the others are matched with the copies, which moves their texts.
    """
    found = deduplicate(docs, index, id_column, text).where(~F.col("kept"))
    repeats = F.col(id_column).eqNullSafe(F.col("keep_id")).alias("repeats")
    copies = materialize(found.select(F.col(id_column).alias("copy_id"), F.col("text_sha256").alias("copy_digest"), repeats).distinct(), "exact-copies")
    digest = fresh_name([*docs.columns, *copies.columns], "digest")
    rows = docs.withColumn(digest, F.sha2(text_or_empty(text), 256))
    same = rows[id_column].eqNullSafe(copies["copy_id"]) & (rows[digest] == copies["copy_digest"])
    bucket, bits = (fresh_name([*rows.columns, *copies.columns], n) for n in ("bucket", "bits"))
    copied = copies.select(_mark(F.col("copy_id"), F.col("copy_digest")).alias("mark"))
    bitmaps = copied.groupBy(F.bitmap_bucket_number("mark").alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias(bits))
    mark = _mark(rows[id_column], rows[digest])
    checked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(mark) == F.col(bucket), "left")
    kept = checked.where(~_is_marked(bits, mark)).select(rows.columns)
    kept = kept.unionByName(checked.where(_is_marked(bits, mark)).join(copies, same, "left_anti").select(rows.columns))
    repeated = copies.where("repeats")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates([id_column, digest]))
    return kept.select(docs.columns)
