"""Retention bitmaps that merge, and the chance of a purchase next month against what then happened."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fidelis.operators import propensity, retention
from fidelis.plans import jobs
from fidelis.plans.context import Analysis
from tests.fixtures import STORE, sales_rows


def test_merged_bitmaps_equal_those_of_all_sales(spark, data_root, monkeypatch):
    monkeypatch.setattr(retention, "GROUP_MEMBERS", 3)
    a = Analysis(spark, f"{data_root}/sf0.001")
    numbered, sales = retention.cohort_members(a.members).cache(), a.sales.cache()
    halves = [retention.buyer_bitmaps(sales.where(F.col("ticket_id") % 3 < n), numbered) for n in (2, 3)]
    merged = retention.retention_table(retention.merge_bitmaps(*halves), numbered)
    whole = retention.cohort_retention(a.members, sales)
    assert sorted(merged.collect()) == sorted(whole.collect()) and whole.count() > 50


def test_propensity_beats_purchase_counts_and_the_average(spark, data_root, tmp_path):
    data_dir, sales_dir = f"{data_root}/sf0.01", f"{tmp_path}/sales"
    sales = jobs.build_sales(spark, data_dir, sales_dir)
    chance = {r.customer_id: r.probability for r in jobs.next_month_propensity(spark, data_dir, sales_dir=sales_dir).collect()}
    past = {r[0]: r[1] for r in sales.where("ticket_date <= '2023-04-30'").groupBy("customer_id").agg(F.count_if(F.col("ticket_date") > "2022-04-30")).collect()}
    bought = {r[0] for r in sales.where("ticket_date between '2023-05-01' and '2023-05-31'").select("customer_id").distinct().collect()}
    assert set(chance) == set(past)
    ids = list(chance)
    label = np.array([i in bought for i in ids])

    def ranked(score):
        x = np.array([score[i] for i in ids], float)
        gap = x[label][:, None] - x[~label][None]
        return (gap > 0).mean() + (gap == 0).mean() / 2

    p = np.array([chance[i] for i in ids])
    assert ranked(chance) >= ranked(past) and ((p - label) ** 2).mean() < label.mean() * (1 - label.mean())
    earlier = propensity.next_month_propensity(sales.where("ticket_date <= '2023-04-30'"))
    assert {r.customer_id: r.probability for r in earlier.collect()} == chance


def test_propensity_without_anything_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "2023-04-02", 5.0)], "customer_id int, ticket_date string, amount double").withColumn("ticket_date", F.to_date("ticket_date"))
    assert [tuple(r) for r in propensity.next_month_propensity(rows).collect()] == [(1, pytest.approx(0.5))]
    assert propensity.next_month_propensity(rows.limit(0)).count() == 0


def test_months_move_before_they_repeat_for_each_month_end(spark):
    rows = sales_rows(spark, [(c, "2020-01-01", c, f"2023-0{1 + c % 4}-05", STORE, "1.00", 1) for c in range(1, 9)])
    activity = propensity.monthly_activity(rows, "2023-04-30").localCheckpoint()
    seen = propensity.snapshots(activity, ["2023-03-31", "2023-02-28"])
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange")
    assert {(r.customer_id, str(r.end), r.bought) for r in seen.collect()} == {
        *((c, "2023-03-31", 0.0) for c in (1, 2, 4, 5, 6, 8)),
        *((c, "2023-02-28", 0.0) for c in (1, 4, 5, 8)),
    }
