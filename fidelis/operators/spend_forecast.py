"""What each customer will spend in the coming twelve months, learnt from the twelve months up to the cutoff.

Seen from the end of a month, a customer's purchases of the year before give the features, and the spend of the
year after is what the model learns. It is fitted a year before the cutoff, whose following year is known by then,
and applied at the cutoff. Nothing after the cutoff is read.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize
from fidelis.operators.propensity import monthly_activity

MONTHS = (1, 3, 6, 12)
FEATURES = [*(f"tickets_{m}" for m in MONTHS), *(f"spend_{m}" for m in MONTHS), "months", "recency"]


def year_before_and_after(activity: DataFrame, end: Column) -> DataFrame:
    """Each customer who had bought by the month end ``end``: features of the past and ``next_year``, the spend after."""
    rows = activity.withColumn("end", end).withColumn("ago", F.months_between(F.trunc("end", "month"), "month").cast("int"))

    def within(months: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ago").between(0, months - 1), value)), F.lit(0))

    last_day = F.max(F.when(F.col("ago") >= 0, F.col("last_day")))
    return (
        rows.groupBy("customer_id", "end")
        .agg(
            *(F.log1p(within(m, F.col("purchases"))).alias(f"tickets_{m}") for m in MONTHS),
            *(F.log1p(F.greatest(within(m, F.col("spend")), F.lit(0.0))).alias(f"spend_{m}") for m in MONTHS),
            within(12, F.lit(1)).cast("double").alias("months"),
            F.log1p(F.datediff("end", last_day)).alias("recency"),
            within(12, F.col("spend")).alias("last_year"),
            F.coalesce(F.sum(F.when(F.col("ago").between(-12, -1), F.col("spend"))), F.lit(0.0)).alias("next_year"),
        )
        .where("recency is not null")
    )


def next_year_spend(sales: DataFrame, cutoff: str = "2022-05-31") -> DataFrame:
    """(customer_id, predicted_spend) of customers with a purchase up to ``cutoff``, a month's last day.

    Spend is zero for many customers and very large for a few, so its mean is fitted with a logarithmic link and a
    variance that grows with the mean (a Tweedie model): one card that many buyers share can't bend it. Without
    a year after an earlier month end to learn from, the spend of the past twelve months is the prediction.
    """
    activity = materialize(monthly_activity(sales, cutoff), "monthly-activity")
    now = F.lit(cutoff).cast("date")
    known = year_before_and_after(activity, F.last_day(F.add_months(now, -12))).withColumn("label", F.greatest("next_year", F.lit(0.0)))
    known, present = materialize(known, "year-before"), year_before_and_after(activity, now)
    if known.where("label > 0").limit(len(FEATURES) + 1).count() <= len(FEATURES):
        return present.select("customer_id", F.col("last_year").alias("predicted_spend"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GeneralizedLinearRegression(family="tweedie", variancePower=1.5, linkPower=0.0, regParam=1e-3, maxIter=50)
    scored = model.fit(assembler.transform(known)).transform(assembler.transform(present))
    return scored.select("customer_id", F.round("prediction", 2).alias("predicted_spend"))
