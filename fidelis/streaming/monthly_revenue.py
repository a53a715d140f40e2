"""Monthly revenue of member purchases, kept up to date as receipt exports stream in.

Each micro-batch of raw receipts is cleaned, joined to the static clean
member table (salted, as in the batch jobs) and summed per purchase month;
the per-batch sums are committed as deltas (see :mod:`fidelis.streaming.batches`).
Deltas are regularly added up into a base table. The monthly table is the sum
of that and the later deltas, so rows exported late still count in their purchase month, and no watermark ever drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fidelis.operators.cleaning import clean_receipts
from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS
from fidelis.operators.sales import build_sales
from fidelis.sources.tables import latest_version, read_committed, write_committed
from fidelis.streaming.batches import COMPACT_EVERY, commit_batch, last_batch, read_committed_batches, receipt_stream

DELTA_SCHEMA = "month date, tickets bigint, revenue decimal(28,2)"


def monthly_deltas(raw_receipts: DataFrame, members: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Tickets and revenue per purchase month of one batch of raw receipts."""
    sales = build_sales(members, clean_receipts(raw_receipts), hot_key_rows)
    return (
        sales.filter(F.col("ticket_date").isNotNull())
        .groupBy(F.trunc("ticket_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    )


def run_monthly_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    members: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream over ``source_dir``; progress is recorded in ``checkpoint_dir``.

    ``members`` is the clean member table; it is checkpointed once so that
    micro-batches do not recompute it. With ``available_now`` the query
    processes what has arrived and stops; rerunning it resumes from the
    recorded progress. Every ``compact_every`` micro-batches, the deltas are
    added up into the base table.
    """
    static_members = members.checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(monthly_deltas(batch, static_members, hot_key_rows), output_dir, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_monthly_revenue(spark, output_dir)

    writer = (
        receipt_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _base_and_newer(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The base table, whose ``_batch_id`` is the last batch it includes, and the deltas since."""
    if latest_version(spark, output_dir, "base") is None:
        base = spark.createDataFrame([], f"{DELTA_SCHEMA}, _batch_id long")
    else:
        base = read_committed(spark, output_dir, "base")
    through = last_batch(base)
    return base, read_committed_batches(spark, output_dir, DELTA_SCHEMA, -1 if through is None else through)


def _by_month(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("month").agg(F.sum("tickets").alias("tickets"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def compact_monthly_revenue(spark: SparkSession, output_dir: str) -> None:
    """Add the deltas committed so far to the base table."""
    base, newer = _base_and_newer(spark, output_dir)
    last = last_batch(newer)
    if last is not None:
        write_committed(_by_month(base.unionByName(newer)).withColumn("_batch_id", F.lit(last).cast("long")), output_dir, "base")


def monthly_revenue_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The monthly table as of the last committed micro-batch: (month, tickets, revenue)."""
    base, newer = _base_and_newer(spark, output_dir)
    return _by_month(base.unionByName(newer)).select("month", "tickets", F.col("revenue").cast("decimal(18,2)").alias("revenue"))
