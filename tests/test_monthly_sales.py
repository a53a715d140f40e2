"""The stored sales table: what a load rewrites, what a date window opens, and that jobs read it."""

from __future__ import annotations

import pytest

from fidelis.plans import jobs
from fidelis.sources.monthly_sales import MonthlySales
from tests.compare import assert_rows_match
from tests.fixtures import STORE, sales_rows

# Made-up sales rows: customer, sign-up, ticket, day, channel, amount, items.
BEFORE = [(1, "2021-01-01", 10, "2022-01-05", STORE, "5.00", 1), (1, "2021-01-01", 11, "2022-02-01", STORE, "6.00", 1), (2, None, 12, None, STORE, None, 1)]
LATER = [(1, "2021-01-01", 13, "2022-02-28", STORE, "7.00", 1), (1, "2021-01-01", 13, "2022-02-28", STORE, "7.00", 1), (3, None, 14, "2022-04-01", STORE, "8.00", 1)]


def tickets(df):
    return sorted(r.ticket_id for r in df.collect())


def files(df, month):
    return {f for f in df.inputFiles() if f"month={month}" in f}


def test_loads_rewrite_only_their_months(spark, tmp_path, monkeypatch):
    table = MonthlySales(spark, f"{tmp_path}/sales")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(sales_rows(spark, BEFORE), "first")
    before = table.read()
    with monkeypatch.context() as stop:  # a load that ends before its commit changes nothing
        stop.setattr(MonthlySales, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError))
        with pytest.raises(RuntimeError):
            table.add(sales_rows(spark, LATER), "second")
    assert tickets(table.read()) == [10, 11, 12]
    for _ in range(2):  # the repeated load changes nothing
        table.add(sales_rows(spark, LATER), "second")
        after = table.read()
        assert tickets(after) == [10, 11, 12, 13, 13, 14] and after.columns == before.columns
        assert {str(r.month): r.loads for r in table.months().collect()} == {"None": {"first": 1}, "2022-01-01": {"first": 1}, "2022-02-01": {"first": 1, "second": 2}, "2022-04-01": {"second": 1}}
    for month in ("2022-01-01", "__HIVE"):
        assert files(before, month) == files(after, month) != set()
    assert not files(before, "2022-02-01") & files(after, "2022-02-01")
    table.replace(sales_rows(spark, LATER))
    assert tickets(table.read()) == [13, 13, 14]


def test_a_window_opens_only_its_months(spark, tmp_path):
    table = MonthlySales(spark, f"{tmp_path}/sales")
    table.replace(sales_rows(spark, BEFORE + LATER))
    window = table.read("2022-02-02", "2022-04-01")
    assert tickets(window) == [13, 13] and files(window, "2022-02-01") == set(window.inputFiles())
    assert tickets(table.read("2022-02-02")) == [13, 13, 14] and tickets(table.read(None, "2022-01-06")) == [10]
    assert tickets(table.read("2025-01-01", "2026-01-01")) == []


@pytest.mark.parametrize("name", ["yoy_kpi_report", "cltv_report", "repurchase_rate", "rfm_features", "gap_summary_year"])
def test_jobs_read_the_stored_table(spark, data_root, tmp_path, name):
    """Without receipts to join again, a job's result is that of the stored rows."""
    from fidelis.plans import reference_sql as sql

    data_dir = f"{data_root}/sf0.001"
    jobs.build_sales(spark, data_dir, f"{tmp_path}/sales")
    found = getattr(jobs, name)(spark, data_dir, sales_dir=f"{tmp_path}/sales")
    assert_rows_match(found, getattr(sql, f"{name.upper()}_SQL"), data_dir)
