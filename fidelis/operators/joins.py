"""Join helpers that stay safe when one key holds a large share of the rows.

A shared walk-in card can carry a large share of all receipts. A plain
shuffle join would send every one of its rows to one task, so the many side
is salted: keys whose exact row count exceeds ``hot_key_rows`` get a salt
derived from a stable row column, and the matching rows of the other side are
replicated once per salt value. Nothing is sampled or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables passed by the caller (periods, comparisons, country rules,
# segment labels) are broadcast only while they stay under this many rows.
SMALL_TABLE_ROWS = 100_000

DEFAULT_HOT_KEY_ROWS = 1_000_000

#: Rows that one task sorts or groups, about, where a table is dealt out by :func:`dealt_by`.
ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged and the planner picks a shuffle join.
    The check counts at most ``max_rows + 1`` rows, so it stays cheap.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, hot_key_rows: int) -> DataFrame:
    """Keys of ``df`` with more than ``hot_key_rows`` rows, and the salt count for each.

    The result has at most ``rows(df) / hot_key_rows`` rows, which bounds what
    is broadcast. Counting uses map-side partial aggregation.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > hot_key_rows)
        .select(key, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast("int").alias("_salts"))
    )


def salted_inner_join(
    many: DataFrame,
    few: DataFrame,
    key: str,
    salt_source: Column | str,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    how: str = "inner",
    rows: int = 0,
) -> DataFrame:
    """Equi-join ``many`` to ``few`` on ``key``, splitting hot keys of ``many``.

    ``salt_source`` is a stable integral column of ``many`` (such as a ticket
    id) that spreads a hot key's rows over its salts; it must not be random,
    so a recomputed task yields the same rows. ``how`` is ``inner`` or
    ``left`` (rows of ``many`` kept without a match). ``rows`` is the number of
    rows of both sides, where it is known: large tables are then joined in as
    many tasks as these rows need.
    """
    hot = F.broadcast(hot_keys(many, key, hot_key_rows))
    salt_col = F.col(salt_source) if isinstance(salt_source, str) else salt_source
    many_salted = (
        many.join(hot, key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(salt_col), F.col("_salts")).cast("int")))
        .drop("_salts")
    )
    few_salted = (
        few.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    many_salted, few_salted = (dealt_if_large(side, key, "_salt", rows=rows) for side in (many_salted, few_salted))
    # Both sides are shuffled on (key, salt) and ``few`` is the hash-build
    # side. The hint keeps the planner from broadcasting ``many`` when a
    # compressed file makes its size estimate look small.
    return many_salted.join(few_salted.hint("shuffle_hash"), [key, "_salt"], how).drop("_salt")


def dealt_by(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df``, from which ``rows`` rows will be worked on, with equal ``keys`` in one partition.

    The number of partitions follows the rows, so what a task has to hold doesn't grow with the table.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)


def dealt_if_large(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df`` as :func:`dealt_by` deals it, if the session's shuffle partitions are too few for ``rows`` rows.

    Smaller tables are returned unchanged, for the planner to deal.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt_by(df, *keys, rows=rows) if rows > partitions * ROWS_PER_TASK else df
