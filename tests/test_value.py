"""Lifetime value per customer against hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest

from fidelis.operators import joins, value
from fidelis.operators.customer360 import customer_360
from tests.fixtures import STORE, sales_rows


@pytest.fixture(scope="module")
def window_sales(spark):
    return sales_rows(
        spark,
        [
            (1, "2021-05-01", 1, "2022-06-01", STORE, "10.00", 1),
            (1, "2021-05-01", 2, "2022-12-01", STORE, "20.00", 2),
            (1, "2021-05-01", 3, "2023-05-31", STORE, None, 1),  # no amount: counts in frequency only
            (2, "2022-09-01", 4, "2023-01-10", STORE, "5.50", 1),
            (3, "2020-01-01", 5, "2022-05-31", STORE, "99.00", 1),  # outside the window
            (3, "2020-01-01", 6, "2021-06-01", STORE, "1.00", 1),
        ],
    )


def test_cltv_report(window_sales):
    rows = value.window_rows(window_sales)
    got = {r["customer_id"]: r for r in value.cltv_report(rows).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one["avg_ticket"] == 15.0 and one["frequency"] == 3
    assert one["first_purchase"] == dt.date(2022, 6, 1) and one["last_purchase"] == dt.date(2023, 5, 31)
    days = (dt.date(2023, 5, 31) - dt.date(2022, 6, 1)).days
    assert one["lifetime_years"] == pytest.approx(days / 364)
    assert one["cltv"] == pytest.approx(15.0 * 3 * days / 364)
    assert got[2]["cltv"] == pytest.approx(5.5 * 1 * (dt.date(2023, 5, 31) - dt.date(2023, 1, 10)).days / 364)


def test_both_windows_side_by_side(window_sales):
    got = {r["customer_id"]: (r["cltv_a"], r["cltv_b"]) for r in value.cltv_both_windows(window_sales).collect()}
    assert got[1][0] is None and got[1][1] is not None
    a3 = (99.0 + 1.0) / 2 * 2 * (dt.date(2023, 5, 31) - dt.date(2021, 6, 1)).days / 364
    assert got[3][0] == pytest.approx(a3) and got[3][1] is None


def test_per_ticket_rows_fan_out(window_sales):
    rows = value.window_rows(window_sales)
    fan = value.cltv_per_ticket_rows(rows).collect()
    assert sorted(r["customer_id"] for r in fan) == [1, 1, 1, 2]
    salted = value.cltv_per_ticket_rows(rows, hot_key_rows=1).collect()
    assert sorted(tuple(r) for r in salted) == sorted(tuple(r) for r in fan)


def test_rfm_features(window_sales):
    got = {r["customer_id"]: r for r in value.rfm_features(window_sales).collect()}
    assert got[1]["recency_days"] == 0 and got[1]["frequency"] == 3 and got[1]["total_spend"] == 30.0
    assert got[3]["recency_days"] == (dt.date(2023, 5, 31) - dt.date(2022, 5, 31)).days


def test_customers_are_joined_in_as_many_tasks_as_they_need(spark, monkeypatch):
    rows = [(c, "2020-01-01", 2 * c + i, day, STORE, "10", 1) for c in range(100) for i, day in enumerate(("2022-07-01", "2022-07-11"))]
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    wide = customer_360(sales_rows(spark, rows))
    assert wide.rdd.getNumPartitions() == 10
    assert sorted((r.customer_id, r.tickets, r.total_spend, r.mean_gap) for r in wide.collect()) == [(c, 2, 20.0, 10.0) for c in range(100)]
