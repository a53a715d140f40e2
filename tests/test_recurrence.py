"""Purchase gaps and next-month flags against a brute-force sequential scan."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fidelis.operators import recurrence
from tests.fixtures import STORE, sales_rows


def _next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def brute_history(rows):
    """(customer, date, ticket, gap, flag) by scanning each customer's sorted purchases."""
    by_customer = defaultdict(list)
    for c, t, day in rows:
        by_customer[c].append((day, t))
    out = []
    for c, items in by_customer.items():
        items.sort()
        for i, (day, t) in enumerate(items):
            gap = (day - items[i - 1][0]).days if i else None
            flag = None
            if i + 1 < len(items):
                flag = items[i + 1][0].replace(day=1) == _next_month(day)
            out.append((c, day, t, gap, flag))
    return sorted(out, key=lambda r: (r[0], r[1], r[2], r[3] is not None, r[3] or 0, str(r[4])))


@pytest.fixture(scope="module")
def random_sales(spark):
    rnd = random.Random(11)
    rows = []
    start = dt.date(2021, 1, 1)
    ticket = 0
    for c in range(1, 30):
        # Customer 1 stands in for a busy shared card: many same-day purchases.
        n = 400 if c == 1 else rnd.randint(1, 12)
        for _ in range(n):
            ticket += 1
            day = start + dt.timedelta(days=rnd.randint(0, 60 if c == 1 else 1000))
            rows.append((c, ticket, day))
    # Exact copies of a few rows, as a repeated member row would give.
    rows += rows[5:9]
    sales = sales_rows(spark, [(c, "2020-01-01", t, day.isoformat(), STORE, "1.00", 1) for c, t, day in rows])
    return rows, sales


def test_gaps_and_flags_match_sequential_scan(random_sales):
    rows, sales = random_sales
    in_range = [r for r in rows if dt.date(2021, 1, 1) <= r[2] < dt.date(2024, 1, 1)]
    hist = recurrence.recurrence_history(sales).collect()
    got = sorted(
        ((r["customer_id"], r["ticket_date"], r["ticket_id"], r["gap_days"], r["next_month"]) for r in hist),
        key=lambda r: (r[0], r[1], r[2], r[3] is not None, r[3] or 0, str(r[4])),
    )
    assert got == brute_history(in_range)


def test_gaps_sum_to_span(random_sales):
    rows, sales = random_sales
    hist = recurrence.recurrence_history(sales)
    per = {r["customer_id"]: r for r in hist.groupBy("customer_id").agg({"gap_days": "sum", "ticket_date": "max"}).collect()}
    first = {r["customer_id"]: r["min(ticket_date)"] for r in hist.groupBy("customer_id").agg({"ticket_date": "min"}).collect()}
    for c, r in per.items():
        total = r["sum(gap_days)"] or 0
        assert total == (r["max(ticket_date)"] - first[c]).days


def test_repurchase_rate_is_per_ticket(spark):
    # Two January tickets and one in February: January's rate is 0.5.
    s = sales_rows(
        spark,
        [
            (1, "2020-01-01", 1, "2022-01-05", STORE, "1.00", 1),
            (1, "2020-01-01", 2, "2022-01-20", STORE, "1.00", 1),
            (1, "2020-01-01", 3, "2022-02-02", STORE, "1.00", 1),
            (2, "2020-01-01", 4, "2022-01-09", STORE, "1.00", 1),
        ],
    )
    hist = recurrence.recurrence_history(s)
    got = {r["month"]: r["rate"] for r in recurrence.repurchase_rate(hist).collect()}
    assert got == {dt.date(2022, 1, 1): 0.5, dt.date(2022, 2, 1): None}
    gaps = {r["customer_id"]: r["mean_gap"] for r in recurrence.mean_gap_per_customer(hist).collect()}
    assert gaps == {1: 14.0, 2: None}


def test_year_split_keeps_gaps_across_new_year(spark):
    s = sales_rows(
        spark,
        [
            (1, "2020-01-01", 1, "2021-12-30", STORE, "1.00", 1),
            (1, "2020-01-01", 2, "2022-01-02", STORE, "1.00", 1),
        ],
    )
    hist = recurrence.recurrence_history(s)
    got = {(r["customer_id"], r["year"]): r["mean_gap"] for r in recurrence.mean_gap_per_customer_year(hist).collect()}
    assert got == {(1, 2021): None, (1, 2022): 3.0}
    # Within a single year's report the January row has no previous purchase.
    report = {r["month"]: r["rate"] for r in recurrence.recurrence_report_year(s, 2022).collect()}
    assert report == {dt.date(2022, 1, 1): None}


def test_window_plan_has_no_python(spark, random_sales):
    _, sales = random_sales
    plan = recurrence.recurrence_history(sales)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("hot_key_rows", [5, 100, 1_000_000])
def test_busy_customers_are_spread_by_day_with_the_same_result(random_sales, hot_key_rows):
    rows, sales = random_sales
    hist = recurrence.add_recurrence(sales.select(*recurrence.KEY), hot_key_rows=hot_key_rows).collect()
    got = sorted(
        ((r["customer_id"], r["ticket_date"], r["ticket_id"], r["gap_days"], r["next_month"]) for r in hist),
        key=lambda r: (r[0], r[1], r[2], r[3] is not None, r[3] or 0, str(r[4])),
    )
    assert got == brute_history(rows)


def test_purchases_are_sorted_once_and_not_joined_back(random_sales):
    _, sales = random_sales
    plan = recurrence.recurrence_history(sales)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
