"""Purchase recurrence: days between purchases and next-month repurchase.

Per customer, purchases are ordered by date, then ticket id. A row's gap is
the days since the previous row (NULL for the first, 0 on the same day) and
its flag says whether the next row falls in the following calendar month.

One sort per customer answers both. A shared walk-in card, whose history would
be too long for one task, is cut into its purchase days. The days before and
after each of them come from a table of such cards' days, which is small: one
row per card and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS, dealt_by, hot_keys
from fidelis.operators.materialize import materialize
from fidelis.operators.periods import calendar_year, date_range
from fidelis.operators.quantiles import approx_quantiles, exact_quantiles

KEY = ["customer_id", "ticket_date", "ticket_id"]
HISTORY_COLUMNS = ["customer_id", "ticket_id", "ticket_date", "amount", "month", "gap_days", "next_month"]


def add_recurrence(rows: DataFrame, materialize_input: bool = True, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Add ``month``, ``gap_days`` and ``next_month`` to purchase rows.

    ``rows`` needs ``customer_id``, ``ticket_date`` (non-null) and
    ``ticket_id``; other columns pass through. Rows equal in customer, date
    and ticket id are interchangeable copies: the first copy takes the day's
    gap and the last copy the day's flag, as in a sequential scan. Customers
    with more than ``hot_key_rows`` rows are spread over tasks by day.

    The rows are read first to count them and to find these customers. With
    ``materialize_input`` they are written once to the shared folder, so the
    upstream join and parsing run once rather than once per read.
    """
    if materialize_input:
        rows = materialize(rows, "recurrence-input")
    extra = [F.col(c).asc_nulls_first() for c in rows.columns if c not in KEY]
    in_order = Window.partitionBy("customer_id", "_only_day").orderBy("ticket_date", "ticket_id", *extra)
    day, month = F.col("ticket_date"), F.trunc("ticket_date", "month")
    before = F.coalesce(F.lag(day).over(in_order), F.col("_day_before"))
    after = F.coalesce(F.lead(day).over(in_order), F.col("_day_after"))
    marked = rows.join(F.broadcast(_days_of_hot_customers(rows, hot_key_rows)), ["customer_id", "ticket_date"], "left")
    return (
        dealt_by(marked, "customer_id", "_only_day", rows=rows.count())
        .withColumn("_before", before)
        .withColumn("_after", after)
        .select(
            *rows.columns,
            month.alias("month"),
            F.datediff(day, "_before").alias("gap_days"),
            (F.trunc("_after", "month") == F.add_months(month, 1)).alias("next_month"),
        )
    )


def _days_of_hot_customers(rows: DataFrame, hot_key_rows: int) -> DataFrame:
    """Each purchase day of customers with more than ``hot_key_rows`` rows, with their days before and after it."""
    hot = F.broadcast(hot_keys(rows, "customer_id", hot_key_rows).select("customer_id"))
    days = rows.join(hot, "customer_id", "left_semi").select("customer_id", "ticket_date").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("ticket_date")
    return days.select(
        "customer_id",
        "ticket_date",
        F.col("ticket_date").alias("_only_day"),
        F.lag("ticket_date").over(by_customer).alias("_day_before"),
        F.lead("ticket_date").over(by_customer).alias("_day_after"),
    )


def history_rows(sales: DataFrame, start: str = "2021-01-01", end_exclusive: str = "2024-01-01") -> DataFrame:
    return date_range(sales, "ticket_date", start, end_exclusive).select("customer_id", "ticket_id", "ticket_date", "amount")


def recurrence_history(sales: DataFrame, start: str = "2021-01-01", end_exclusive: str = "2024-01-01") -> DataFrame:
    """Per-purchase history of ``[start, end_exclusive)`` with gaps and next-month flags."""
    return add_recurrence(history_rows(sales, start, end_exclusive)).select(*HISTORY_COLUMNS)


def purchase_gaps(history: DataFrame) -> DataFrame:
    return history.select("customer_id", "ticket_id", "ticket_date", "gap_days")


def next_month_flag(history: DataFrame) -> DataFrame:
    return history.select("customer_id", "ticket_id", "ticket_date", "month", "next_month")


def repurchase_rate(history: DataFrame) -> DataFrame:
    """Per month: true flags over non-null flags, per purchase; NULL when all flags are NULL."""
    return history.groupBy("month").agg(F.avg(F.col("next_month").cast("int")).alias("rate"))


def mean_gap_per_customer(history: DataFrame) -> DataFrame:
    """Mean of each customer's non-null gaps; NULL for a one-purchase customer."""
    return history.groupBy("customer_id").agg(F.avg("gap_days").alias("mean_gap"))


def mean_gap_per_customer_year(history: DataFrame) -> DataFrame:
    """Mean gap per customer and year of purchase, gaps measured before the split."""
    return history.groupBy("customer_id", F.year("ticket_date").alias("year")).agg(F.avg("gap_days").alias("mean_gap"))


def mean_gap_all_dates(sales: DataFrame, materialize_input: bool = True) -> DataFrame:
    """Per customer over every dated purchase: number of rows and mean gap."""
    rows = sales.filter(F.col("ticket_date").isNotNull()).select("customer_id", "ticket_id", "ticket_date")
    hist = add_recurrence(rows, materialize_input)
    return hist.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("gap_days").alias("mean_gap")
    )


def gap_percentile(mean_gaps: DataFrame, p: float = 0.75) -> DataFrame:
    """Exact interpolated ``p`` quantile of the customers' mean gaps; one row, NULL when empty."""
    return exact_quantiles(mean_gaps, "mean_gap", {"p75": p})


def approx_gap_percentile(mean_gaps: DataFrame, p: float = 0.75) -> DataFrame:
    """Sketch estimate of :func:`gap_percentile`."""
    return approx_quantiles(mean_gaps, "mean_gap", {"p75": p})


def recurrence_report_year(sales: DataFrame, year: int = 2022) -> DataFrame:
    """Monthly repurchase rate of one year, gaps and flags computed inside that year only."""
    rows = calendar_year(sales, "ticket_date", year).select("customer_id", "ticket_id", "ticket_date")
    return repurchase_rate(add_recurrence(rows))


def sorted_history_head(history: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` history rows by customer, date and ticket id, for inspection."""
    return history.orderBy("customer_id", F.asc_nulls_last("ticket_date"), "ticket_id").limit(n)


def repurchase_curve(sales: DataFrame, start: str = "2021-01-01", until: str = "2023-05-31") -> DataFrame:
    """The share of purchase days whose buyer isn't back after each number of days (Kaplan-Meier estimate).

    Every distinct (customer, day) between the two dates, both included, starts a wait until the customer's
    next purchase day. The last wait of a customer is still open at ``until`` and counts as long as it has
    lasted. Returns (days, waiting, returned, away) for each number of days after which someone came back.
    """
    day = F.col("ticket_date")
    days = sales.where(day.between(F.lit(start).cast("date"), F.lit(until).cast("date"))).select("customer_id", "ticket_date").distinct()
    following = F.lead("ticket_date").over(Window.partitionBy("customer_id").orderBy("ticket_date"))
    waits = days.select(F.datediff(F.coalesce(following, F.lit(until).cast("date")), day).alias("days"), following.isNotNull().alias("ended"))
    by_length = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
    # One row per length from here on: no more rows than the span has days.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = by_length.withColumn("waiting", F.sum("waits").over(longer)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("waiting")).over(shorter)
    return at_risk.select("days", "waiting", "returned", away.alias("away"))
