"""One wide row per buying customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.cleaning import ONLINE, STORE
from fidelis.operators.joins import dealt_if_large
from fidelis.operators.materialize import materialize
from fidelis.operators.recurrence import mean_gap_all_dates
from fidelis.operators.value import cltv_report, window_rows


def customer_360(sales: DataFrame) -> DataFrame:
    """Counts by channel, spend, purchase span, mean gap and CLTV per customer.

    Three per-customer aggregates, each one row per customer, joined on the
    customer id, in as many tasks as the customers need. The narrow sales columns
    they read are written once to the shared folder, so the sales join runs once
    for all three.
    """
    sales = materialize(
        sales.select("customer_id", "ticket_id", "ticket_date", "channel", "amount", "signup_date"), "customer-360-input"
    )
    channel = F.col("channel")
    base = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(channel == STORE).cast("long").alias("store_tickets"),
        F.count_if(channel == ONLINE).cast("long").alias("online_tickets"),
        F.sum("amount").cast("double").alias("total_spend"),
        F.min("ticket_date").alias("first_purchase"),
        F.max("ticket_date").alias("last_purchase"),
    )
    gaps = mean_gap_all_dates(sales, materialize_input=False).select("customer_id", "mean_gap")
    cltv = cltv_report(window_rows(sales)).select("customer_id", "cltv")
    customers = sales.select("customer_id").distinct().count()
    base, gaps, cltv = (dealt_if_large(df, "customer_id", rows=customers) for df in (base, gaps, cltv))
    return base.join(gaps, "customer_id", "left").join(cltv, "customer_id", "left")
