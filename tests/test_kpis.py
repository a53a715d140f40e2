"""Period KPIs and their year-over-year change on the hand-made fixture."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fidelis.operators import cleaning, kpis, sales
from fidelis.operators.sales_cube import sales_cube
from tests.fixtures import ONLINE, STORE, comparisons, periods, sales_rows, tables


@pytest.fixture(scope="module")
def fixture_tables(spark):
    t = tables(spark)
    members = cleaning.clean_members(t.members, t.country_rules)
    s = sales.build_sales(members, cleaning.clean_receipts(t.receipts))
    return members, s, t.periods


def test_period_kpi_table(fixture_tables):
    members, s, p = fixture_tables
    got = {r["period"]: r.asDict() for r in kpis.period_kpi_table(members, s, p).collect()}
    assert {k: v["enrolled"] for k, v in got.items()} == {"2021": 3, "2022": 2, "2023": 1, "2021_05": 1, "2022_05": 1}
    assert {k: v["active"] for k, v in got.items()} == {"2021": 1, "2022": 2, "2023": 1, "2021_05": 1, "2022_05": 1}
    # 2021: 10.00 + 20.50 - 5.00 over three known amounts; the unparsable one is skipped.
    assert got["2021"]["average_ticket"] == 8.5
    assert got["2022"]["average_ticket"] == 7.92
    assert got["2022_05"]["average_ticket"] == 3.5
    assert got["2021"]["units_per_ticket"] == 1.25
    assert got["2023"]["units_per_ticket"] == 4.0
    # Unweighted mean of customers' own means: (3.50 + 12.34) / 2.
    assert got["2022"]["spend_per_customer"] == 7.92
    assert got["2021"]["spend_online"] == 20.5
    assert got["2021"]["spend_store"] == 2.5


def test_yoy_report(fixture_tables):
    members, s, p = fixture_tables
    table = kpis.period_kpi_table(members, s, p)
    rows = kpis.yoy_kpi_report(table, comparisons(p.sparkSession)).collect()
    assert len(rows) == 15
    got = {(r["kpi"], r["base_period"], r["period"]): r for r in rows}
    at = got[("average_ticket", "2021", "2022")]
    assert (at["base_value"], at["value"], at["pct_change"]) == (8.5, 7.92, -6.82)
    assert got[("enrolled", "2021", "2022")]["pct_change"] == -33.33
    assert got[("active", "2021", "2022")]["pct_change"] == 100.0


def test_empty_period_counts_zero(spark):
    s = sales_rows(spark, [(1, "2021-02-01", 1, "2021-03-01", STORE, "5.00", 1)])
    got = {r["period"]: r["active"] for r in kpis.active_customers(s, periods(spark)).collect()}
    assert got == {"2021": 1, "2022": 0, "2023": 0, "2021_05": 1, "2022_05": 0}


def test_spend_by_channel_counts_a_customer_in_both(spark):
    s = sales_rows(
        spark,
        [
            (1, "2021-01-01", 1, "2022-01-10", STORE, "10.00", 1),
            (1, "2021-01-01", 2, "2022-01-11", ONLINE, "30.00", 1),
            (2, "2021-01-01", 3, "2022-01-12", STORE, "2.00", 1),
        ],
    )
    got = {r["scope"]: r["value"] for r in kpis.spend_report(s, 2022).collect()}
    assert got == {"all": 11.0, "store": 6.0, "online": 30.0}


def test_average_ticket_rounds_ties_to_even(spark):
    # 0.01 + 0.02 over 2 rows is 0.015, a tie at two places: goes to 0.02;
    # 0.01 + 0.04 over 2 is 0.025: goes to 0.02.
    s = sales_rows(
        spark,
        [
            (1, "2020-01-01", 1, "2021-01-10", STORE, "0.01", 1),
            (1, "2020-01-01", 2, "2021-01-11", STORE, "0.02", 1),
            (1, "2020-01-01", 3, "2022-01-11", STORE, "0.01", 1),
            (1, "2020-01-01", 4, "2022-01-12", STORE, "0.04", 1),
        ],
    )
    got = {r["period"]: r["average_ticket"] for r in kpis.average_ticket(s, periods(spark)).collect()}
    assert got["2021"] == 0.02
    assert got["2022"] == 0.02


def test_summaries_match_numpy(spark):
    import numpy as np

    amounts = ["1.00", "2.00", "3.00", "10.00", None, "-4.50", "0.00", "7.25"]
    rows = [(i % 3, "2020-01-01", i, f"2021-0{1 + i % 5}-01", STORE, a, i - 2) for i, a in enumerate(amounts)]
    s = sales_rows(spark, rows)
    got = {r["period"]: r for r in kpis.amount_summary(s, periods(spark)).collect()}
    vals = np.array([float(a) for a in amounts if a is not None])
    row = got["all"]
    assert row["min"] == vals.min() and row["max"] == vals.max()
    assert row["mean"] == pytest.approx(vals.mean())
    for name, p in (("q1", 25), ("median", 50), ("q3", 75)):
        assert row[name] == pytest.approx(np.percentile(vals, p))
    assert "2022" not in got


def test_monthly_revenue_sums_to_period_revenue(spark):
    s = sales_rows(
        spark,
        [
            (1, "2020-01-01", 1, "2021-01-10", STORE, "1.50", 1),
            (1, "2020-01-01", 2, "2021-01-20", STORE, "2.50", 1),
            (2, "2020-01-01", 3, "2021-12-01", STORE, "3.00", 1),
            (2, "2020-01-01", 4, "2021-12-01", STORE, None, 1),
        ],
    )
    got = {(r["period"], r["month"]): r["revenue"] for r in kpis.monthly_revenue(s, periods(spark)).collect()}
    assert got == {("2021", 1): Decimal("4.00"), ("2021", 12): Decimal("3.00"), ("2021_05", 1): Decimal("4.00")}


def test_cohorts(spark):
    s = sales_rows(
        spark,
        [
            (1, "2019-05-01", 1, "2021-01-10", STORE, "1.00", 1),
            (2, "2022-03-01", 2, "2022-04-20", STORE, "1.00", 1),
            (3, "2024-01-01", 3, "2024-02-01", STORE, "1.00", 1),
            (4, None, 4, "2022-02-01", STORE, "1.00", 1),
        ],
    )
    got = {r["customer_id"]: r["cohort"] for r in kpis.cohort_tickets(s).collect()}
    assert got == {1: "old", 2: "2022"}
    to_date = {r["ticket_id"] for r in kpis.cohort_to_date(s, "2022-01", "2022-05").collect()}
    assert to_date == {2}


def test_cube_counts_customers_once_without_repeating_them_for_each_subset(spark):
    rows = [(1, "2020-01-01", 1, "2022-01-05", STORE, "1.00", 1), (1, "2020-01-01", 2, "2022-01-06", ONLINE, "2.00", 1)]
    rows += [(1, "2020-01-01", 3, "2022-02-05", STORE, "4.00", 1), (2, "2020-01-01", 4, "2022-02-05", None, "8.00", 1)]
    cube = sales_cube(sales_rows(spark, rows))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "customer_id" in line]
    got = {(r.level, str(r.month), r.channel): (r.tickets, float(r.revenue), r.customers) for r in cube.collect() if r.level in ("", "month", "channel")}
    assert got == {
        ("", "None", None): (4, 15.0, 2),
        ("month", "2022-01-01", None): (2, 3.0, 1),
        ("month", "2022-02-01", None): (2, 12.0, 2),
        ("channel", "None", STORE): (2, 5.0, 1),
        ("channel", "None", ONLINE): (1, 2.0, 1),
        ("channel", "None", None): (1, 8.0, 1),
    }
