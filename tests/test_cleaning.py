"""Cleaning of members and receipts on the hand-made fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fidelis.operators import cleaning, joins, sales
from tests.fixtures import ONLINE, STORE, tables


def _by_id(rows):
    return sorted(rows, key=lambda r: (r["customer_id"], r["signup_channel"]))


def test_age_fill_values(spark):
    t = tables(spark)
    got = {r["scope"]: r["age"] for r in cleaning.age_fill_values(t.members).collect()}
    # Global mean over every non-null age, outliers included: 463 / 9 -> 51.
    # Store after replacing outliers: 178 / 5 -> 36; online: 137 / 3 -> 46.
    assert got == {"global": 51, "store": 36, "online": 46}


def test_missing_age_by_channel_counts_before_imputation(spark):
    got = {r["signup_channel"]: (r["missing_ages"], r["rows"]) for r in cleaning.missing_age_by_channel(tables(spark).members).collect()}
    assert got[STORE] == (1, 6)
    assert got[ONLINE] == (1, 4)
    assert got["Tienda Online"] == (1, 1)
    assert got[""] == (0, 1)


def test_replace_age_outliers_keeps_rows_and_nulls(spark):
    t = tables(spark)
    out = cleaning.replace_age_outliers(t.members).collect()
    assert len(out) == 12
    ages = [r["age"] for r in out]
    assert ages.count(None) == 3
    assert all(a is None or 18 <= a <= 120 for a in ages)
    assert sum(1 for a in ages if a == 51) == 2


def test_recode_country_exact_match(spark):
    t = tables(spark)
    out = {r["customer_id"]: r["country"] for r in cleaning.recode_country(t.members, t.country_rules).collect() if r["customer_id"] in (1, 2, 8, 9)}
    assert out == {1: "FR", 2: "ES", 8: "", 9: None}


def test_clean_members(spark):
    t = tables(spark)
    got = [tuple(r) for r in _by_id(cleaning.clean_members(t.members, t.country_rules).collect())]
    assert got == [
        (1, 30, STORE, dt.date(2021, 3, 15), "FR"),
        (2, 51, STORE, dt.date(2022, 2, 1), "ES"),
        (3, 46, ONLINE, dt.date(2023, 1, 5), "ES"),
        (4, 36, STORE, None, "ES"),
        (5, 51, ONLINE, None, "ES"),
        (7, None, "Tienda Online", dt.date(2021, 6, 1), "ES"),
        (10, 25, STORE, dt.date(2021, 12, 12), "ES"),
        (10, 26, ONLINE, dt.date(2022, 12, 12), "ES"),
    ]


def test_clean_and_quarantined_receipts_partition_the_input(spark):
    t = tables(spark)
    clean = cleaning.clean_receipts(t.receipts)
    bad = cleaning.quarantine_receipts(t.receipts)
    assert {r["ticket_id"]: r["reason"] for r in bad.collect()} == {107: "null_customer", 108: "sentinel_items", 109: "null_items"}
    kept = {r["ticket_id"]: r for r in clean.collect()}
    assert set(kept) == {100, 101, 102, 103, 104, 105, 106, 110, 111, 112}
    assert kept[103]["amount"] is None
    assert kept[112]["ticket_date"] is None
    assert kept[101]["amount"] == Decimal("20.50")
    assert kept[102]["amount"] == Decimal("-5.00")


def test_cleaning_audit(spark):
    t = tables(spark)
    got = {(r["table_name"], r["rule"]): r["rows"] for r in cleaning.cleaning_audit(t.members, t.receipts, t.country_rules).collect()}
    assert got[("loyalty_members", "age_replaced")] == 2
    assert got[("loyalty_members", "channel_blank")] == 1
    assert got[("loyalty_members", "age_imputed")] == 2
    assert got[("loyalty_members", "age_still_null")] == 1
    assert got[("loyalty_members", "country_blank")] == 2
    assert got[("loyalty_members", "id_null")] == 1
    assert got[("loyalty_members", "rows_kept")] == 8
    assert got[("receipts", "id_null")] == 1
    assert got[("receipts", "items_bad")] == 2
    assert got[("receipts", "date_unparsed")] == 1
    assert got[("receipts", "amount_unparsed")] == 1
    assert got[("receipts", "rows_kept")] == 10


def test_sales_join_repeats_tickets_of_repeated_members(spark):
    t = tables(spark)
    members = cleaning.clean_members(t.members, t.country_rules)
    receipts = cleaning.clean_receipts(t.receipts)
    rows = sales.build_sales(members, receipts).collect()
    ids = sorted(r["ticket_id"] for r in rows)
    assert ids == [100, 101, 102, 103, 104, 105, 106, 110, 110, 112]


def test_salted_join_equals_plain_join(spark):
    """With a tiny hot-key threshold every busy card takes the salted path."""
    t = tables(spark)
    members = cleaning.clean_members(t.members, t.country_rules)
    receipts = cleaning.clean_receipts(t.receipts)
    plain = sorted(tuple(r) for r in sales.build_sales(members, receipts).collect())
    salted = sorted(tuple(r) for r in sales.build_sales(members, receipts, hot_key_rows=1).collect())
    assert plain == salted


def test_sales_are_joined_in_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    t = tables(spark)
    members = cleaning.clean_members(t.members, t.country_rules)
    receipts = cleaning.clean_receipts(t.receipts)
    before = sorted(tuple(r) for r in sales.build_sales(members, receipts).collect())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    joined = sales.build_sales(members, receipts, hot_key_rows=1)
    assert joined.rdd.getNumPartitions() == members.count() + receipts.count() > 4
    assert sorted(tuple(r) for r in joined.collect()) == before
