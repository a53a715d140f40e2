"""Reading the input tables and writing results with an atomic commit.

Inputs are parquet tables, one folder or file per table under a data folder.
Results are written as immutable versions; a version becomes visible only
when its commit marker exists, so a rerun replaces a table in one step and a
run stopped midway leaves no partly written table visible.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

MEMBERS = "loyalty_members"
RECEIPTS = "receipts"
PERIODS = "report_periods"
COMPARISONS = "period_comparisons"
COUNTRY_RULES = "country_rules"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class LoyaltyTables:
    """The raw inputs of one analysis run."""

    members: DataFrame
    receipts: DataFrame
    periods: DataFrame
    comparisons: DataFrame
    country_rules: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> LoyaltyTables:
    """Lazily open the five loyalty tables stored under ``data_dir``."""
    return LoyaltyTables(
        members=read_table(spark, data_dir, MEMBERS),
        receipts=read_table(spark, data_dir, RECEIPTS),
        periods=read_table(spark, data_dir, PERIODS),
        comparisons=read_table(spark, data_dir, COMPARISONS),
        country_rules=read_table(spark, data_dir, COUNTRY_RULES),
    )


def _commits_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/_commits"


def new_version() -> str:
    """A fresh, time-ordered version name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_committed(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``, then commit it.

    The data lands in its own version folder through Spark's output committer;
    the commit marker is a second tiny write that only succeeds afterwards.
    Readers of :func:`read_committed` see the newest committed version only.
    Returns the version folder.
    """
    version = new_version()
    path = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("errorifexists").text(
        f"{_commits_dir(root, name)}/{version}"
    )
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    try:
        rows = spark.read.text(f"{_commits_dir(root, name)}/*").agg({"value": "max"}).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0][0] if rows else None


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name`` under ``root``."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/{version}")
