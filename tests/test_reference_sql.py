"""Every job with a SQL statement of its result, compared with that SQL run in DuckDB.

Runs on the smallest table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from fidelis.plans import jobs
from fidelis.plans import reference_sql as sql
from fidelis.plans.full_run import full_analysis_run
from tests.compare import assert_rows_match

JOB_NAMES = [
    "parse_day_first_dates",
    "parse_amounts",
    "drop_sentinel_items",
    "recode_country",
    "age_fill_values",
    "missing_age_by_channel",
    "replace_age_outliers",
    "impute_age_by_channel",
    "clean_members",
    "clean_receipts",
    "cleaning_audit",
    "quarantine_bad_receipts",
    "receipt_current_state",
    "build_sales",
    "enrolled_customers",
    "active_customers",
    "average_ticket",
    "units_per_ticket",
    "spend_per_customer",
    "spend_per_customer_by_channel",
    "period_kpi_table",
    "yoy_kpi_report",
    "amount_summary",
    "items_summary",
    "amount_summary_wide",
    "monthly_revenue",
    "returns_summary",
    "walk_in_card_share",
    "spend_report",
    "cohort_tickets",
    "cohort_to_date",
    "stack_years",
    "recurrence_history",
    "purchase_gaps",
    "next_month_flag",
    "repurchase_rate",
    "mean_gap_per_customer",
    "mean_gap_per_customer_year",
    "mean_gap_all_dates",
    "gap_percentile",
    "gap_boxplot",
    "gap_histogram",
    "history_profile",
    "recurrence_report_year",
    "sorted_history_head",
    "customer_avg_ticket",
    "customer_frequency",
    "customer_lifetime",
    "cltv_report",
    "cltv_both_windows",
    "cltv_per_ticket_rows",
    "rfm_features",
    "scale_features",
    "assign_clusters",
    "label_segments",
    "segment_median_cltv",
    "segment_sizes",
    "segment_points",
    "customer_360",
    "sales_month_refresh",
    "cohort_retention",
    "repurchase_rate_by_cohort",
    "channel_switchers",
    "double_count_impact",
    "gap_summary_year",
    "sales_cube",
    "revenue_restatement",
    "repurchase_curve",
]

TABLE_SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_sql(spark, data_root, table_set, name):
    data_dir = f"{data_root}/{table_set}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_rows_match(df, getattr(sql, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_full_run_returns_the_yoy_report(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    assert_rows_match(full_analysis_run(spark, data_dir), sql.YOY_KPI_REPORT_SQL, data_dir)


def test_approximate_jobs_are_close_to_exact(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exact = {r["period"]: r["active"] for r in jobs.active_customers(spark, data_dir).collect()}
    approx = {r["period"]: r["active_estimate"] for r in jobs.approx_active_customers(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for p, n in exact.items():
        assert abs(approx[p] - n) <= max(2, 0.05 * n)
    p75 = jobs.gap_percentile(spark, data_dir).first()["p75"]
    est = jobs.approx_gap_percentile(spark, data_dir).first()["p75"]
    assert abs(est - p75) <= 0.1 * abs(p75) + 1
