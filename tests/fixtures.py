"""Small hand-made loyalty tables aimed at the edge cases of each job.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fidelis.sources.tables import LoyaltyTables

STORE = "Tienda física"
ONLINE = "Tienda online"

MEMBER_SCHEMA = "customer_id bigint, gender string, age int, signup_channel string, signup_date string, country string"
RECEIPT_SCHEMA = (
    "ticket_id bigint, customer_id bigint, ticket_date string, channel string, amount string, items bigint, "
    "exported_at timestamp"
)
SALES_SCHEMA = (
    "customer_id bigint, age int, signup_channel string, signup_date date, country string, ticket_id bigint, "
    "ticket_date date, channel string, amount decimal(18,2), items bigint"
)

# Made-up members: outliers, missing ages, blank and stray channels,
# repeated ids, junk countries and unparsable sign-up dates.
MEMBERS = [
    (1, "F", 30, STORE, "15/03/2021", "FRANCIA"),
    (2, "M", 10, STORE, "1/2/2022", "Spain"),  # outlier age
    (3, "F", None, ONLINE, "05/01/2023 0:00:00", "ES"),  # missing age, online
    (4, "M", None, STORE, "31/02/2022", "ES"),  # missing age, impossible date
    (5, None, 200, ONLINE, "2022-01-05", "ES"),  # outlier age, ISO date
    (6, "F", 40, "", "01/06/2021", "ES"),  # blank channel: dropped
    (7, "M", None, "Tienda Online", "01/06/2021", "ES"),  # stray channel keeps NULL age
    (8, "F", 50, STORE, "01/01/2022", "5"),  # junk country: dropped
    (9, "M", 60, ONLINE, "10/10/2019", None),  # NULL country: dropped
    (None, "F", 22, STORE, "01/01/2021", "ES"),  # no id: dropped
    (10, "F", 25, STORE, "12/12/2021", "ES"),
    (10, "F", 26, ONLINE, "12/12/2022", "ES"),  # repeated id
]

COUNTRY_RULES = [("FRANCIA", "FR"), ("Spain", "ES"), ("5", "")]

_T = dt.datetime(2023, 6, 1, 3, 0, 0)

# Made-up receipts: a null card, sentinels, a null item count, odd amounts.
RECEIPTS = [
    (100, 1, "10/01/2021", STORE, "10,00", 2, _T),
    (101, 1, "20/01/2021", ONLINE, "20,5", 1, _T),
    (102, 1, "05/02/2021", STORE, "-5,00", -1, _T),
    (103, 1, "05/02/2021", STORE, "1.234,56", 3, _T),  # thousands dot: NULL amount
    (104, 2, "01/03/2022", STORE, "7", 1, _T),
    (105, 2, "15/04/2022", STORE, "0,00", 0, _T),
    (106, 3, "10/01/2023", ONLINE, "33,33", 4, _T),
    (107, None, "10/01/2023", STORE, "1,00", 1, _T),  # no card
    (108, 3, "11/01/2023", ONLINE, "2,00", 14942330, _T),  # sentinel
    (109, 3, "12/01/2023", ONLINE, "2,00", None, _T),  # missing items
    (110, 10, "15/12/2022", STORE, "12,34", 2, _T),
    (111, 99, "15/12/2022", STORE, "8,00", 1, _T),  # orphan card
    (112, 4, "30/02/2022", STORE, "3,00", 1, _T),  # impossible date
]

PERIODS = [
    ("2021", dt.date(2021, 1, 1), dt.date(2022, 1, 1)),
    ("2022", dt.date(2022, 1, 1), dt.date(2023, 1, 1)),
    ("2023", dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
    ("2021_05", dt.date(2021, 1, 1), dt.date(2021, 6, 1)),
    ("2022_05", dt.date(2022, 1, 1), dt.date(2022, 6, 1)),
]
COMPARISONS = [("2021", "2022"), ("2021_05", "2022_05"), ("2022_05", "2023")]


def tables(spark: SparkSession, members=MEMBERS, receipts=RECEIPTS) -> LoyaltyTables:
    return LoyaltyTables(
        members=spark.createDataFrame(members, MEMBER_SCHEMA),
        receipts=spark.createDataFrame(receipts, RECEIPT_SCHEMA),
        periods=spark.createDataFrame(PERIODS, "period string, start_date date, end_date date"),
        comparisons=spark.createDataFrame(COMPARISONS, "base_period string, period string"),
        country_rules=spark.createDataFrame(COUNTRY_RULES, "source_name string, country_code string"),
    )


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def sales_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Sales rows from (customer_id, signup_date, ticket_id, ticket_date, channel, amount, items)."""
    from decimal import Decimal

    full = [
        (c, 30, STORE, d(sd) if sd else None, "ES", t, d(td) if td else None, ch, None if a is None else Decimal(a), i)
        for c, sd, t, td, ch, a, i in rows
    ]
    return spark.createDataFrame(full, SALES_SCHEMA)


def periods(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PERIODS, "period string, start_date date, end_date date")


def comparisons(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COMPARISONS, "base_period string, period string")
