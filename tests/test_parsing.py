"""Text parsers of the exports: day-first dates and decimal-comma amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fidelis.functions.parsing import parse_day_first_date, parse_decimal_comma
from fidelis.functions.rounding import div_round_half_even

DATES = [
    ("31/12/2022", dt.date(2022, 12, 31)),
    ("5/8/2021", dt.date(2021, 8, 5)),
    ("05/08/2021 0:00:00", dt.date(2021, 8, 5)),
    ("29/02/2024", dt.date(2024, 2, 29)),
    ("29/02/2023", None),
    ("31/02/2022", None),
    ("00/01/2022", None),
    ("01/13/2022", None),
    ("01/01/22", None),
    ("2022-01-05", None),
    ("", None),
    (None, None),
    ("ab/cd/efgh", None),
    ("1/1/20222", dt.date(2022, 1, 1)),
    ("123/1/2022", None),
]

AMOUNTS = [
    ("23,98", Decimal("23.98")),
    ("-5,00", Decimal("-5.00")),
    ("7", Decimal("7.00")),
    ("0,5", Decimal("0.50")),
    ("1.234,56", None),
    ("", None),
    (None, None),
    ("-", None),
    (",5", None),
    ("5,", None),
    ("1-2", None),
    ("abc", None),
    ("12,345", Decimal("12.35")),
]


def test_day_first_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATES], "s string")
    got = [r[0] for r in df.select(parse_day_first_date("s")).collect()]
    assert got == [e for _, e in DATES]


def test_decimal_comma_amounts(spark):
    df = spark.createDataFrame([(s,) for s, _ in AMOUNTS], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [e for _, e in AMOUNTS]


@pytest.mark.parametrize(
    "num, den, expected",
    [(5, 2, 2), (7, 2, 4), (-5, 2, -2), (-7, 2, -4), (10, 3, 3), (11, 3, 4), (-11, 3, -4), (1, 0, None), (0, 5, 0)],
)
def test_integer_rounding_half_even(spark, num, den, expected):
    got = spark.range(1).select(div_round_half_even(F.lit(num), F.lit(den))).first()[0]
    assert got == expected


def test_parsers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1/1/2022", "1,5")], "d string, a string")
    plan = df.select(parse_day_first_date("d"), parse_decimal_comma("a"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
