"""The sales table of record, kept by purchase month.

Each load writes its rows by month into a folder of its own. A list of months says which folder holds each
month's rows; committing a new list makes a load visible in one step, so a load stopped midway changes
nothing and readers of the old list are not disturbed. Months that a load doesn't touch keep their files. A
date window opens only the folders of its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.sources.tables import latest_version, new_version, read_committed, write_committed

MONTHS_SCHEMA = "month date, folder string, loads map<string,bigint>"


def _month() -> Column:
    return F.trunc("ticket_date", "month")


class MonthlySales:
    """Sales rows under ``root`` by the month of ``ticket_date``; rows without a date are a month of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def months(self) -> DataFrame:
        """One row per stored month: its folder, and how many rows each load brought."""
        if latest_version(self.spark, self.root, "months") is None:
            return self.spark.createDataFrame([], MONTHS_SCHEMA)
        return read_committed(self.spark, self.root, "months")

    def read(self, start: str | None = None, end_exclusive: str | None = None) -> DataFrame:
        """All rows, or those with ``start <= ticket_date < end_exclusive``, from these months' files only."""
        months, day = self.months(), F.col("ticket_date")
        if latest_version(self.spark, self.root, "months") is None:
            raise FileNotFoundError(f"no sales are stored under {self.root}")
        inside = F.lit(True)
        if start is not None:
            months, inside = months.where(F.add_months("month", 1) > F.lit(start).cast("date")), inside & (day >= F.lit(start).cast("date"))
        if end_exclusive is not None:
            months, inside = months.where(F.col("month") < F.lit(end_exclusive).cast("date")), inside & (day < F.lit(end_exclusive).cast("date"))
        folders = [r.folder for r in months.select("folder").collect()]  # one for each calendar month at most
        if not folders:
            return self.read().where(F.lit(False))
        rows = self.spark.read.parquet(*folders)
        return rows if start is None and end_exclusive is None else rows.where(inside)

    def replace(self, sales: DataFrame, load: str | None = None) -> None:
        """Make ``sales`` the whole content of the table."""
        self._commit(self._written(sales, load or new_version()))

    def add(self, sales: DataFrame, load: str) -> None:
        """Add the rows of ``load`` and rewrite the months that they fall in, and no others.

        A load that a month has taken before isn't added to it again.
        """
        stored = self.months()
        known = stored.select(F.col("month").alias("_month")).where(F.map_contains_key("loads", F.lit(load)))
        fresh = sales.join(F.broadcast(known), _month().eqNullSafe(F.col("_month")), "left_anti")
        new = self._written(fresh, load)
        if new.isEmpty():
            return
        old = stored.select(F.col("month").alias("_month"), F.col("folder").alias("_folder"), F.col("loads").alias("_loads"))
        both = new.join(old, F.col("month").eqNullSafe(F.col("_month")), "left")
        shared = both.where("_folder is not null").collect()
        merged = new.where(F.lit(False))
        if shared:
            rows = self.spark.read.parquet(*(f for r in shared for f in (r.folder, r._folder)))
            counts = self.spark.createDataFrame([(r.month, {**r._loads, **r.loads}) for r in shared], "month date, loads map<string,bigint>")
            folders = self._written(rows, load).select(F.col("month").alias("_month"), "folder")
            merged = counts.join(folders, F.col("month").eqNullSafe(F.col("_month"))).select("month", "folder", "loads")
        untouched = stored.join(new.select(F.col("month").alias("_month")), F.col("month").eqNullSafe(F.col("_month")), "left_anti")
        self._commit(untouched.unionByName(both.where("_folder is null").select(*new.columns)).unionByName(merged))

    def _written(self, sales: DataFrame, load: str) -> DataFrame:
        """Write rows by month to a new folder; returns the months as in :meth:`months`.

        Rows of a month come together first, so that it gets few files; large months are split.
        """
        folder = f"{self.root}/data/{new_version()}"
        sales.withColumn("month", _month()).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        written = self.spark.read.schema(f"{_ddl(sales)}, month date").parquet(folder)
        name = F.coalesce(F.col("month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        counts = written.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
        months = counts.select("month", F.concat(F.lit(f"{folder}/month="), name).alias("folder"), F.create_map(F.lit(load), "n").alias("loads"))
        return self.spark.createDataFrame(months.collect(), MONTHS_SCHEMA)

    def _commit(self, months: DataFrame) -> None:
        write_committed(months.coalesce(1), self.root, "months")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
