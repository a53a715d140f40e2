"""The tables that the whole analysis writes: after a stop midway, and after running again over other inputs."""

from __future__ import annotations

import pytest

from fidelis.operators import recurrence
from fidelis.plans import reference_sql as sql
from fidelis.plans.full_run import RESULT_TABLES, full_analysis_run
from fidelis.sources.tables import read_committed
from tests.compare import assert_rows_match

TABLE_SQL = {
    "cleaning_audit": sql.CLEANING_AUDIT_SQL,
    "clean_members": sql.CLEAN_MEMBERS_SQL,
    "clean_receipts": sql.CLEAN_RECEIPTS_SQL,
    "sales": sql.BUILD_SALES_SQL,
    "period_kpis": sql.PERIOD_KPI_TABLE_SQL,
    "recurrence_history": sql.RECURRENCE_HISTORY_SQL,
    "repurchase_rate": sql.REPURCHASE_RATE_SQL,
    "cltv": sql.CLTV_REPORT_SQL,
    "yoy_kpi_report": sql.YOY_KPI_REPORT_SQL,
}
BEFORE_HISTORY = ["cleaning_audit", "clean_members", "clean_receipts", "sales", "period_kpis"]


def _stop(*args):
    raise InterruptedError


def test_tables_are_replaced_whole(spark, data_root, tmp_path, monkeypatch):
    first, second, root = f"{data_root}/sf0.001", f"{data_root}/odd", f"{tmp_path}/results"

    def written(name, data_dir):
        assert_rows_match(read_committed(spark, root, name), TABLE_SQL[name], data_dir)

    full_analysis_run(spark, first, root)
    assert set(TABLE_SQL) | {"customer_segments"} == set(RESULT_TABLES)
    with monkeypatch.context() as broken:
        broken.setattr(recurrence, "recurrence_history", _stop)
        with pytest.raises(InterruptedError):
            full_analysis_run(spark, second, root)
    for name in TABLE_SQL:
        written(name, second if name in BEFORE_HISTORY else first)
    full_analysis_run(spark, second, root)
    for name in TABLE_SQL:
        written(name, second)
    segmented = read_committed(spark, root, "customer_segments")
    assert segmented.select("segment").distinct().count() == 4 and segmented.count() == segmented.select("customer_id").distinct().count()
