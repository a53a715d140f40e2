"""Reporting periods as data.

Periods are rows of (period, start_date, end_date) with an exclusive end, and
they may overlap. Tagging a table with its periods joins each row to every
period that contains its date, so each KPI groups once by ``period`` instead
of filtering one copy of the data per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.joins import broadcast_if_small


def period_bounds(periods: DataFrame) -> DataFrame:
    return periods.select(
        "period", F.col("start_date").cast("date").alias("_start"), F.col("end_date").cast("date").alias("_end")
    )


def tag_periods(df: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Rows of ``df`` once per period containing ``date_col``, with ``period``, ``_start``, ``_end``.

    The period table is broadcast after a size check; a NULL date matches
    nothing.
    """
    p = broadcast_if_small(period_bounds(periods))
    d = F.col(date_col)
    return df.join(p, (d >= F.col("_start")) & (d < F.col("_end")), "inner")


def in_period(date_col: str) -> F.Column:
    d = F.col(date_col)
    return (d >= F.col("_start")) & (d < F.col("_end"))


def date_range(df: DataFrame, date_col: str, start: str, end_exclusive: str) -> DataFrame:
    """Rows with ``start <= date_col < end_exclusive``; NULL dates are out."""
    d = F.col(date_col)
    return df.filter((d >= F.lit(start).cast("date")) & (d < F.lit(end_exclusive).cast("date")))


def calendar_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    return date_range(df, date_col, f"{year:04d}-01-01", f"{year + 1:04d}-01-01")
