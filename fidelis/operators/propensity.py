"""How likely each customer buys in the coming month, learnt from earlier months of the same history.

Purchases are added up by customer and month. Seen from the end of a month, a customer's past gives the
features; whether they bought in the month after is the label. The model is fitted on the months before the
cutoff, whose following month is known by then, and applied at the cutoff. Nothing after the cutoff is read.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.operators.joins import dealt_by
from fidelis.operators.materialize import materialize

#: Month ends that the model learns from.
TRAINING_MONTHS = 12
FEATURES = ["last_1", "last_3", "last_12", "all_time", "months_1", "months_3", "months_12", "recency", "tenure", "last_year", "spend"]


def monthly_activity(sales: DataFrame, until: str) -> DataFrame:
    """Purchases, spend and last day per customer and month, up to and including the day ``until``."""
    rows = sales.where(F.col("ticket_date") <= F.lit(until).cast("date"))
    return rows.groupBy("customer_id", F.trunc("ticket_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("double").alias("spend"), F.max("ticket_date").alias("last_day")
    )


def snapshots(activity: DataFrame, ends: list[str]) -> DataFrame:
    """Features of each customer at each of the month ends by which they had bought, and ``bought``: in the month after.

    Customers are dealt out before their months repeat for each of the ends, so only single months move.
    """
    days = F.explode(F.array(*(F.lit(e).cast("date") for e in ends)))
    rows = dealt_by(activity, "customer_id", rows=activity.count() * len(ends)).select("*", days.alias("end"))
    ago = F.months_between(F.trunc("end", "month"), "month").cast("int")  # -1 is the month after
    rows = rows.withColumn("ago", ago).where("ago >= -1")

    def within(months: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("ago") >= 0) & (F.col("ago") < months), value)), F.lit(0))

    n, past = F.col("purchases"), F.col("ago") >= 0
    totals = rows.groupBy("customer_id", "end").agg(
        *(F.log1p(within(m, n)).alias(name) for m, name in ((1, "last_1"), (3, "last_3"), (12, "last_12"), (9999, "all_time"))),
        *(within(m, F.lit(1)).cast("double").alias(f"months_{m}") for m in (1, 3, 12)),
        F.log1p(F.datediff("end", F.max(F.when(past, F.col("last_day"))))).alias("recency"),
        F.log1p(F.max("ago")).alias("tenure"),
        F.max((F.col("ago") == 11).cast("double")).alias("last_year"),
        F.log1p(F.greatest(within(12, F.col("spend")), F.lit(0))).alias("spend"),
        F.max((F.col("ago") == -1).cast("double")).alias("bought"),
    )
    return totals.where("recency is not null")


def next_month_propensity(sales: DataFrame, cutoff: str = "2023-04-30") -> DataFrame:
    """The chance that each customer with a purchase up to ``cutoff``, a month's last day, buys in the month after.

    It is between 0 and 1 and rounded to six places. If no earlier month end has both buyers and others to
    learn from, everyone gets the known share of buyers, or a half if there is none.
    """
    activity = materialize(monthly_activity(sales, cutoff), "monthly-activity")
    spark = sales.sparkSession
    ends = [str(r[0]) for r in spark.range(1, TRAINING_MONTHS + 1).select(F.last_day(F.add_months(F.lit(cutoff).cast("date"), -F.col("id").cast("int")))).collect()]
    known = materialize(snapshots(activity, ends), "past-snapshots")
    now = snapshots(activity, [cutoff])
    share, kinds = known.agg(F.avg("bought"), F.count_distinct("bought")).first()
    if kinds < 2:
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="bought", maxIter=100, regParam=1e-4).fit(assembler.transform(known))
    scored = model.transform(assembler.transform(now))
    return scored.select("customer_id", F.round(vector_to_array("probability")[1], 6).alias("probability"))
