"""Shared, lazily built inputs of the analysis jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fidelis.operators import cleaning, recurrence, sales, value
from fidelis.operators.joins import DEFAULT_HOT_KEY_ROWS
from fidelis.session import shared_dir
from fidelis.sources.monthly_sales import MonthlySales
from fidelis.sources.tables import load_tables


class Analysis:
    """Raw tables of ``data_dir`` and the cleaned tables derived from them.

    Everything is a lazy DataFrame; nothing is computed until a job acts. With ``sales_dir``, where
    ``build_sales`` has stored the sales table by month, sales are read from there instead of joined
    again, and analyses of a date window open only its months.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sales_dir: str | None = None, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS):
        self.spark = spark
        self.sales_dir = sales_dir
        self.data_dir = data_dir
        self.hot_key_rows = hot_key_rows
        self.tables = load_tables(spark, data_dir)

    @cached_property
    def members(self) -> DataFrame:
        return cleaning.clean_members(self.tables.members, self.tables.country_rules)

    @cached_property
    def receipts(self) -> DataFrame:
        return cleaning.clean_receipts(self.tables.receipts)

    @cached_property
    def sales(self) -> DataFrame:
        return self.sales_between(None, None)

    def sales_between(self, start: str | None, end_exclusive: str | None) -> DataFrame:
        """Sales of a date window; without a stored table all sales, for the caller to cut."""
        if self.sales_dir:
            return MonthlySales(self.spark, self.sales_dir).read(start, end_exclusive)
        return sales.build_sales(self.members, self.receipts, self.hot_key_rows)

    @cached_property
    def history(self) -> DataFrame:
        return recurrence.recurrence_history(self.sales_between("2021-01-01", "2024-01-01"))

    @cached_property
    def value_rows(self) -> DataFrame:
        return value.window_rows(self.sales_between(*value.WINDOW_2022_23))

    @cached_property
    def features(self) -> DataFrame:
        return value.rfm_features(self.sales_between("2021-01-01", "2024-01-01"))


def default_output_dir(spark: SparkSession) -> str:
    """Results folder inside the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark)}/fidelis-results"
