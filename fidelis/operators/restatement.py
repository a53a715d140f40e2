"""How reported monthly revenue changed as late and corrected receipts came in.

A ticket counts, at a month's end, as its newest export up to then. So each version of a ticket adds itself to
the figures at the end of the month in which it was exported, and takes itself out again when a later version
replaces it. Summing these changes gives every month end's figures without building the table as of each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fidelis.functions.parsing import parse_day_first_date, parse_decimal_comma
from fidelis.operators.cleaning import SENTINEL_ITEMS


def revenue_restatement(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Tickets and revenue per purchase month as known at each month end that changed them.

    ``receipts`` are raw exports, ``members`` clean ones. Returns (purchase_month, reported_at, tickets, revenue,
    revenue_change). Receipts without an export time were never reported and count nowhere.
    """
    counts = F.col("customer_id").isNotNull() & F.col("items").isNotNull() & ~F.col("items").isin(*SENTINEL_ITEMS)
    exported = receipts.where("exported_at is not null").select(
        "ticket_id",
        "customer_id",
        F.when(counts, F.trunc(parse_day_first_date("ticket_date"), "month")).alias("purchase_month"),
        parse_decimal_comma("amount").alias("amount"),
        "exported_at",
        F.last_day("exported_at").alias("reported_at"),
    )
    replaced_at = F.lead("reported_at").over(Window.partitionBy("ticket_id").orderBy("exported_at"))
    # A version that is replaced within its month was never reported.
    versions = exported.withColumn("replaced_at", replaced_at).where("replaced_at is null or replaced_at > reported_at")
    event = F.inline(F.array(*(F.struct(F.col(day).alias("at"), F.lit(sign).alias("sign")) for day, sign in (("reported_at", 1), ("replaced_at", -1)))))
    events = versions.where("purchase_month is not null").select("customer_id", "purchase_month", "amount", event).where("at is not null")
    # Added up by customer first, so that a card shared by many buyers is a few rows in the join.
    by_customer = events.groupBy("customer_id", "purchase_month", F.col("at").alias("reported_at")).agg(
        F.sum("sign").alias("tickets"), F.sum(F.col("amount") * F.col("sign")).alias("revenue")
    )
    of_members = by_customer.join(members.select("customer_id").distinct(), "customer_id", "left_semi")
    changes = of_members.groupBy("purchase_month", "reported_at").agg(
        F.sum("tickets").alias("tickets"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue_change")
    )
    so_far = Window.partitionBy("purchase_month").orderBy("reported_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.where("tickets <> 0 or revenue_change <> 0").select(
        "purchase_month",
        "reported_at",
        F.sum("tickets").over(so_far).alias("tickets"),
        F.sum("revenue_change").over(so_far).cast("decimal(18,2)").alias("revenue"),
        "revenue_change",
    )
