"""Sales by month, country, sign-up channel and purchase channel, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.operators.joins import dealt_by
from fidelis.operators.materialize import materialize

DIMENSIONS = ["month", "country", "signup_channel", "channel"]


def sales_cube(sales: DataFrame) -> DataFrame:
    """Tickets, revenue and exact distinct customers for each of the 16 subsets of :data:`DIMENSIONS`.

    ``level`` names a row's dimensions; the others are null, and a null among its own means a missing value.
    Sales are first added up by customer and all dimensions. Tickets and revenue of the subsets are sums of
    these totals. Customers are not, so each customer's totals come together once, and the customer then counts
    once in each group that they fall in.
    """
    month = F.trunc("ticket_date", "month").alias("month")
    totals = sales.groupBy(month, *DIMENSIONS[1:], "customer_id").agg(F.count(F.lit(1)).alias("tickets"), F.sum("amount").alias("revenue"))
    totals = materialize(totals, "customer-totals")
    inside = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    finest = totals.groupBy(*DIMENSIONS).agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    amounts = finest.cube(*DIMENSIONS).agg(F.concat_ws(",", *inside).alias("level"), F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    both = amounts.unionByName(_customers(totals), allowMissingColumns=True)
    return both.groupBy("level", *DIMENSIONS).agg(
        F.sum("tickets").alias("tickets"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.sum("customers").alias("customers"),
    )


def _customers(totals: DataFrame) -> DataFrame:
    """Distinct customers of each group at each level."""
    groups = totals.select("customer_id", F.struct(*DIMENSIONS).alias("group"))
    of_customer = dealt_by(groups, "customer_id", rows=totals.count()).groupBy("customer_id").agg(F.collect_list("group").alias("groups"))
    subsets = [subset for n in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, n)]
    at_levels = F.flatten(F.array(*(F.array_distinct(F.transform("groups", _at_level(subset))) for subset in subsets)))
    return of_customer.select(F.inline(at_levels)).groupBy("level", *DIMENSIONS).agg(F.count(F.lit(1)).alias("customers"))


def _at_level(subset: tuple[str, ...]):
    """A function that gives a group's values in the dimensions of ``subset``, null in the others."""

    def kept(group: Column) -> Column:
        values = (F.when(F.lit(d in subset), group[d]).alias(d) for d in DIMENSIONS)
        return F.struct(F.lit(",".join(subset)).alias("level"), *values)

    return kept
