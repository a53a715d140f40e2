"""The sales table: clean members joined to clean receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS, salted_inner_join

SALES_COLUMNS = [
    "customer_id",
    "age",
    "signup_channel",
    "signup_date",
    "country",
    "ticket_id",
    "ticket_date",
    "channel",
    "amount",
    "items",
]


def build_sales(members: DataFrame, receipts: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Inner join of clean members and clean receipts on ``customer_id``, all pairs kept.

    A receipt repeats once per member row with its id, so repeated ids
    multiply tickets; NULL ids never match. Cards with more than
    ``hot_key_rows`` receipts (a shared walk-in card) are split over several
    tasks by salting on the ticket id. Both tables are counted first, so that
    the number of tasks follows their rows.
    """
    m = members.select("customer_id", "age", "signup_channel", "signup_date", "country")
    r = receipts.select("customer_id", "ticket_id", "ticket_date", "channel", "amount", "items")
    joined = salted_inner_join(r, m, "customer_id", "ticket_id", hot_key_rows, rows=r.count() + m.count())
    return joined.select(*SALES_COLUMNS)
