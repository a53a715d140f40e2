"""Customer lifetime value: average ticket x frequency x years since first purchase.

All per-customer metrics come from one ``groupBy('customer_id')`` whose
partial aggregation runs map-side, so a card with very many receipts costs
no single task more than its share. A year counts 364 days (52 weeks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS, salted_inner_join
from fidelis.operators.periods import date_range

AS_OF = "2023-05-31"
DAYS_PER_YEAR = 364
# Lifetime-value windows as [start, end) ranges of ticket_date.
WINDOW_2021_22 = ("2021-06-01", "2022-06-01")
WINDOW_2022_23 = ("2022-06-01", "2023-06-01")


def window_rows(sales: DataFrame, window: tuple[str, str] = WINDOW_2022_23) -> DataFrame:
    return date_range(sales, "ticket_date", window[0], window[1])


def _avg_amount() -> F.Column:
    return F.sum("amount").cast("double") / F.count("amount")


def customer_metrics(rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One aggregate per customer: avg_ticket, frequency, first/last purchase, lifetime, cltv."""
    agg = rows.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"),
        _avg_amount().alias("avg_ticket"),
        F.count(F.lit(1)).alias("frequency"),
        F.min("ticket_date").alias("first_purchase"),
        F.max("ticket_date").alias("last_purchase"),
    )
    days = F.datediff(F.lit(as_of).cast("date"), F.col("first_purchase"))
    return agg.withColumn("lifetime_days", days.cast("int")).withColumn(
        "lifetime_years", F.col("lifetime_days") / F.lit(DAYS_PER_YEAR)
    ).withColumn("cltv", F.col("avg_ticket") * F.col("frequency") * F.col("lifetime_years"))


def customer_avg_ticket(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(_avg_amount().alias("avg_ticket"))


def customer_frequency(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency"))


def customer_lifetime(rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return customer_metrics(rows, as_of).select(
        "customer_id", "first_purchase", "last_purchase", "lifetime_days", "lifetime_years"
    )


def cltv_report(rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Lifetime value per customer of ``rows`` (sales already cut to a window)."""
    return customer_metrics(rows, as_of).select(
        "customer_id",
        "signup_date",
        "avg_ticket",
        "frequency",
        "first_purchase",
        "last_purchase",
        "lifetime_years",
        "cltv",
    )


def cltv_both_windows(
    sales: DataFrame,
    first: tuple[str, str] = WINDOW_2021_22,
    second: tuple[str, str] = WINDOW_2022_23,
    as_of: str = AS_OF,
) -> DataFrame:
    """CLTV in two windows side by side, from a single aggregate over both.

    Each row is tagged with the windows containing it, so the sales are
    grouped once by (customer, window) and pivoted.
    """
    d = F.col("ticket_date")

    def inside(w: tuple[str, str]) -> F.Column:
        return (d >= F.lit(w[0]).cast("date")) & (d < F.lit(w[1]).cast("date"))

    tags = F.array(F.when(inside(first), F.lit("a")), F.when(inside(second), F.lit("b")))
    rows = sales.select("customer_id", "ticket_date", "amount", F.explode(tags).alias("_w")).filter(
        F.col("_w").isNotNull()
    )
    per = rows.groupBy("customer_id", "_w").agg(
        _avg_amount().alias("_avg"), F.count(F.lit(1)).alias("_f"), F.min("ticket_date").alias("_first")
    )
    per = per.withColumn(
        "_cltv",
        F.col("_avg") * F.col("_f") * F.datediff(F.lit(as_of).cast("date"), F.col("_first")) / F.lit(DAYS_PER_YEAR),
    )
    return per.groupBy("customer_id").agg(
        F.max(F.when(F.col("_w") == "a", F.col("_cltv"))).alias("cltv_a"),
        F.max(F.when(F.col("_w") == "b", F.col("_cltv"))).alias("cltv_b"),
    )


def cltv_per_ticket_rows(rows: DataFrame, as_of: str = AS_OF, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """CLTV attached to every (customer_id, signup_date) row of the window, without deduplication.

    A customer with f window rows appears f times. The join is salted, so a
    card with very many rows is split over several tasks.
    """
    report = cltv_report(rows, as_of).select("customer_id", "avg_ticket", "frequency", "lifetime_years", "cltv")
    fan = rows.select("customer_id", "signup_date", "ticket_id")
    joined = salted_inner_join(fan, report, "customer_id", "ticket_id", hot_key_rows, how="left")
    return joined.select("customer_id", "signup_date", "avg_ticket", "frequency", "lifetime_years", "cltv")


def rfm_features(sales: DataFrame, as_of: str = AS_OF, start: str = "2021-01-01", end_exclusive: str = "2024-01-01") -> DataFrame:
    """Recency, frequency, total spend and CLTV per customer over ``[start, end_exclusive)``."""
    rows = date_range(sales, "ticket_date", start, end_exclusive)
    ref = F.lit(as_of).cast("date")
    agg = rows.groupBy("customer_id").agg(
        F.max("ticket_date").alias("_last"),
        F.min("ticket_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("double").alias("total_spend"),
        _avg_amount().alias("_avg"),
    )
    return agg.select(
        "customer_id",
        F.datediff(ref, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "total_spend",
        (F.col("_avg") * F.col("frequency") * F.datediff(ref, F.col("_first")) / F.lit(DAYS_PER_YEAR)).alias("cltv"),
    )
