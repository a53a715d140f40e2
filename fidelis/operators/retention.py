"""Which share of each monthly sign-up cohort buys in the months after signing up.

Members are numbered within their cohort, and a month's buyers are a bitmap over these numbers. Bitmaps of
later purchases merge with stored ones by a bitwise or, so distinct customers never have to be counted again
from the purchases, and buying twice or in two exports changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize

#: Members are numbered in groups of about so many, a little less than one bitmap holds.
GROUP_MEMBERS = 30_000


def cohort_members(members: DataFrame) -> DataFrame:
    """Each dated member once: customer_id, cohort (month of the earliest sign-up), part and number within it.

    Numbers start at 1. Cohorts are dealt out to parts by a hash, so a large one is numbered in parallel.
    """
    first = members.groupBy("customer_id").agg(F.trunc(F.min("signup_date"), "month").alias("cohort")).where("cohort is not null")
    sizes = first.groupBy(F.col("cohort").alias("_cohort")).agg(F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS).alias("_parts"))
    dealt = first.join(F.broadcast(sizes), F.col("cohort") == F.col("_cohort"))  # a row per calendar month
    part = F.pmod(F.xxhash64("customer_id"), F.col("_parts")).alias("part")
    number = F.row_number().over(Window.partitionBy("cohort", "part").orderBy("customer_id"))
    return dealt.select("customer_id", "cohort", part).withColumn("number", number)


def buyer_bitmaps(sales: DataFrame, numbered: DataFrame) -> DataFrame:
    """Bitmaps of the members who bought, by cohort, months since sign-up, part and bucket of numbers."""
    months = sales.select("customer_id", F.trunc("ticket_date", "month").alias("month")).where("month is not null").distinct()
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    bought = months.join(numbered, "customer_id").where("month >= cohort")
    return bought.groupBy("cohort", since, "part", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("buyers")
    )


def merge_bitmaps(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Bitmaps of everyone who is in either; both were made with the same member numbers."""
    return stored.unionByName(later).groupBy("cohort", "months_since", "part", "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))


def retention_table(bitmaps: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per cohort and months since sign-up with buyers: the cohort's members, its buyers and their share."""
    sizes = numbered.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    buyers = bitmaps.groupBy("cohort", "months_since").agg(F.sum(F.bitmap_count("buyers")).alias("buyers"))
    return buyers.join(F.broadcast(sizes), "cohort").select("cohort", "months_since", "members", "buyers", (F.col("buyers") / F.col("members")).alias("retention"))


def cohort_retention(members: DataFrame, sales: DataFrame) -> DataFrame:
    numbered = materialize(cohort_members(members), "cohort-members")
    return retention_table(buyer_bitmaps(sales, numbered), numbered)


def signup_cohorts(members: DataFrame, first_year: int = 2021, last_year: int = 2023) -> DataFrame:
    """(customer_id, cohort): the year of the earliest sign-up, or 'old' before ``first_year``; later and undated members are left out."""
    year = F.year(F.min("signup_date"))
    found = members.groupBy("customer_id").agg(F.when(year < first_year, "old").when(year <= last_year, year.cast("string")).alias("cohort"))
    return found.where("cohort is not null")


def repurchase_rate_by_cohort(history: DataFrame, members: DataFrame) -> DataFrame:
    """Per month and sign-up cohort the next-month flags that are known and the share of true ones.

    Flags are counted by customer and month first, so a shared card's purchases don't meet in one task.
    """
    flag = F.col("next_month")
    counts = history.groupBy("customer_id", "month").agg(F.count(flag).alias("flags"), F.count_if(flag).alias("true"))
    rows = counts.join(signup_cohorts(members), "customer_id").groupBy("month", "cohort").agg(F.sum("flags").alias("flags"), F.sum("true").alias("true"))
    return rows.select("month", "cohort", "flags", F.try_divide("true", "flags").alias("rate"))
