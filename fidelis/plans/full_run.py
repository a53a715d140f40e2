"""The whole analysis in one run, from raw tables to every result table.

Intermediate tables of record (clean members and receipts, sales, history)
are written and read back before the next stage uses them: that cuts the
lineage, so later stages neither recompute the join nor depend on shuffle
files of earlier stages, and a lost executor costs at most one stage. Each
table is replaced atomically on rerun through a committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fidelis.operators import cleaning, kpis, recurrence, sales, segments, value
from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS
from fidelis.plans.context import default_output_dir
from fidelis.sources.tables import load_tables, new_version, write_committed

RESULT_TABLES = [
    "cleaning_audit",
    "clean_members",
    "clean_receipts",
    "sales",
    "period_kpis",
    "recurrence_history",
    "repurchase_rate",
    "cltv",
    "customer_segments",
    "yoy_kpi_report",
]


def _persist(df: DataFrame, root: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_committed(df, root, name))


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Audit the raw tables, then run cleaning, join, KPIs, recurrence, lifetime value and segmentation; return the YoY report.

    Periods, comparisons and country rules come from their tables. Results
    land under ``output_dir`` (default: inside the shared checkpoint folder)
    as the tables named in :data:`RESULT_TABLES`.
    """
    root = output_dir or f"{default_output_dir(spark)}/full_analysis"
    t = load_tables(spark, data_dir)
    write_committed(cleaning.cleaning_audit(t.members, t.receipts, t.country_rules), root, "cleaning_audit")
    members = _persist(cleaning.clean_members(t.members, t.country_rules), root, "clean_members")
    receipts = _persist(cleaning.clean_receipts(t.receipts), root, "clean_receipts")
    sales_table = _persist(sales.build_sales(members, receipts, hot_key_rows), root, "sales")
    kpi_table = _persist(kpis.period_kpi_table(members, sales_table, t.periods), root, "period_kpis")
    history = _persist(recurrence.recurrence_history(sales_table), root, "recurrence_history")
    write_committed(recurrence.repurchase_rate(history), root, "repurchase_rate")
    write_committed(value.cltv_report(value.window_rows(sales_table)), root, "cltv")
    segmented, fitted = segments.customer_segmentation(value.rfm_features(sales_table))
    fitted.save(f"{root}/models/customer_segmentation/{new_version()}")
    write_committed(segmented, root, "customer_segments")
    return _persist(kpis.yoy_kpi_report(kpi_table, t.comparisons), root, "yoy_kpi_report")
