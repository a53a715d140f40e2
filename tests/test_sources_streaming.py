"""Text-export readers and the two streaming jobs, on inputs the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from fidelis.operators import cleaning
from fidelis.plans import jobs
from fidelis.sources.csv_export import read_members_csv, read_receipts_csv
from fidelis.streaming import monthly_revenue_table, run_monthly_revenue_stream
from tests.fixtures import RECEIPT_SCHEMA, STORE, tables


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_members_csv_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="fidelis-csv-")
    # Made-up export rows: columns out of order, NA, blanks, a quoted ';' and an accent.
    text = (
        "Pais;Id_cliente;Genero;Edad_actual;Tienda_CaptacionCRM;Fecha_CaptacionCRM\n"
        "ESPAÑA;1;F;30;Tienda física;15/03/2021\n"
        'NA;2;;NA;Tienda online;"1/2/2022"\n'
        '"Calle 1; Madrid";x3;M;abc;;05/01/2023 0:00:00\n'
    )
    got = read_members_csv(spark, _write(folder, "members.csv", text)).collect()
    assert [tuple(r) for r in got] == [
        (1, "F", 30, "Tienda física", "15/03/2021", "ESPAÑA"),
        (2, "", None, "Tienda online", "1/2/2022", None),
        (None, "M", None, "", "05/01/2023 0:00:00", "Calle 1; Madrid"),
    ]


def test_read_receipts_csv_keeps_text_fields(spark):
    folder = tempfile.mkdtemp(prefix="fidelis-csv-")
    text = (
        "Id_tiquet;Id_cliente;Fecha_tiquet;Origen_tiquet;Importe_tiquet;Articulos_tiquet;Exportado\n"
        "10;1;05/08/2021;Tienda física;\"1.234,56\";2;2021-08-06T01:00:00Z\n"
        "11;NA;5/8/2021;Tienda online;-3,5;-1;2021-08-06T01:00:00Z\n"
    )
    got = read_receipts_csv(spark, _write(folder, "receipts.csv", text)).collect()
    assert got[0]["amount"] == "1.234,56" and got[0]["items"] == 2
    assert got[1]["customer_id"] is None and got[1]["ticket_date"] == "5/8/2021"
    assert got[0]["exported_at"] == dt.datetime(2021, 8, 6, 1, 0, 0)


def _batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, RECEIPT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_revenue_stream_counts_late_rows(spark):
    root = tempfile.mkdtemp(prefix="fidelis-stream-")
    source, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t = tables(spark)
    members = cleaning.clean_members(t.members, t.country_rules)
    day = dt.datetime(2023, 2, 1)
    jan = [(1, 1, "10/01/2023", STORE, "10,00", 1, day), (2, 2, "11/01/2023", STORE, "5,00", 1, day)]
    late = [(3, 1, "31/01/2023", STORE, "1,50", 1, dt.datetime(2023, 4, 1)), (4, 99, "01/02/2023", STORE, "7,00", 1, day)]
    _batches(spark, source, [jan])
    run_monthly_revenue_stream(spark, source, members, out, ckpt).awaitTermination()
    _batches(spark, source, [late])
    run_monthly_revenue_stream(spark, source, members, out, ckpt).awaitTermination()
    got = {r["month"]: (r["tickets"], r["revenue"]) for r in monthly_revenue_table(spark, out).collect()}
    assert got == {dt.date(2023, 1, 1): (3, Decimal("16.50"))}


def test_exports_merge_into_the_stored_state(spark, tmp_path):
    t = tables(spark)
    day = [dt.datetime(2023, 1, n) for n in (1, 2, 3)]
    exports = [
        [(1, 5, "01/01/2023", STORE, "10,00", 1, day[1]), (2, 6, "01/01/2023", STORE, "3,00", 1, day[0])],
        [(1, 5, "01/01/2023", STORE, "9,00", 1, day[0]), (2, 6, "01/01/2023", STORE, "4,00", 1, day[2])],
    ]
    for number, rows in enumerate(exports):
        folder = f"{tmp_path}/{number}"
        spark.createDataFrame(rows, RECEIPT_SCHEMA).write.parquet(f"{folder}/receipts.parquet")
        t.members.write.parquet(f"{folder}/loyalty_members.parquet")
        t.periods.write.parquet(f"{folder}/report_periods.parquet")
        t.comparisons.write.parquet(f"{folder}/period_comparisons.parquet")
        t.country_rules.write.parquet(f"{folder}/country_rules.parquet")
        state = jobs.receipt_current_state(spark, folder, f"{tmp_path}/state")
    assert sorted((r["ticket_id"], r["amount"]) for r in state.collect()) == [(1, "10,00"), (2, "4,00")]
