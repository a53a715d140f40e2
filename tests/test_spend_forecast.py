"""The spend forecast against what customers then spent, and where there is nothing to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fidelis.operators import value
from fidelis.operators.spend_forecast import next_year_spend
from fidelis.plans import jobs

SHARED_CARD = 10000001


def test_forecast_beats_lifetime_value_and_last_year(spark, data_root, tmp_path):
    data_dir, sales_dir = f"{data_root}/sf0.01", f"{tmp_path}/sales"
    sales = jobs.build_sales(spark, data_dir, sales_dir)
    predicted = {r.customer_id: r.predicted_spend for r in jobs.next_year_spend(spark, data_dir, sales_dir=sales_dir).collect()}
    before = sales.where("ticket_date <= '2022-05-31'")
    assert set(predicted) == {r[0] for r in before.select("customer_id").distinct().collect()}
    assert {r.customer_id: r.predicted_spend for r in next_year_spend(before).collect()} == predicted

    def spend(start, end):
        rows = sales.where(F.col("ticket_date").between(start, end)).groupBy("customer_id").agg(F.sum("amount").cast("double"))
        return {c: s or 0.0 for c, s in rows.collect()}

    ids = sorted(set(predicted) - {SHARED_CARD})
    year = value.window_rows(sales, value.WINDOW_2021_22)
    cltv = {r.customer_id: r.cltv for r in value.cltv_report(year, "2022-05-31").collect()}
    real, last, guess, worth = (
        np.array([found.get(i) or 0.0 for i in ids]) for found in (spend("2022-06-01", "2023-05-31"), spend("2021-06-01", "2022-05-31"), predicted, cltv)
    )

    def ranked(score):
        higher = real[:, None] > real[None]
        gap = score[:, None] - score[None]
        return ((gap > 0) + (gap == 0) / 2)[higher].mean()

    assert ranked(guess) >= ranked(worth) and ((guess - real) ** 2).mean() < ((last - real) ** 2).mean()


def test_forecast_without_an_earlier_year_repeats_the_last(spark):
    # Made-up sales: a purchase with and one without an amount, one too old to count, and one after the cutoff.
    rows = spark.createDataFrame(
        [(1, "2022-05-02", 5.0), (1, "2022-05-03", None), (2, "2021-05-01", 7.0), (3, "2022-01-01", None), (4, "2022-06-01", 9.0)],
        "customer_id int, ticket_date string, amount double",
    ).withColumn("ticket_date", F.to_date("ticket_date"))
    assert sorted(tuple(r) for r in next_year_spend(rows).collect()) == [(1, 5.0), (2, 0.0), (3, 0.0)]
    assert next_year_spend(rows.limit(0)).count() == 0
