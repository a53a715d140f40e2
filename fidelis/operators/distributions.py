"""Distribution summaries behind the recurrence charts, returned as tables.

Box-plot statistics, a histogram with round bin edges and a per-column
profile. Quantiles are exact (see :mod:`fidelis.operators.quantiles`); the
few scalars each summary needs are one-row aggregates broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize
from fidelis.operators.quantiles import QUARTILES, exact_quantiles

def gap_boxplot(history: DataFrame, coef: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the non-null ``gap_days``."""
    g, times = F.col("gap_days"), F.col("_c")
    gaps = materialize(history.filter(g.isNotNull()).groupBy("gap_days").agg(F.count(F.lit(1)).alias("_c")), "gap-counts")
    q = exact_quantiles(gaps, "gap_days", QUARTILES, count="_c")
    reach = F.lit(coef) * (F.col("q3") - F.col("q1"))
    joined = gaps.crossJoin(F.broadcast(q))
    whiskers = joined.agg(
        F.coalesce(F.sum(times), F.lit(0)).alias("n"),
        F.min(F.when(g >= F.col("q1") - reach, g)).cast("int").alias("lower_whisker"),
        F.max(F.when(g <= F.col("q3") + reach, g)).cast("int").alias("upper_whisker"),
    )
    outside = gaps.crossJoin(F.broadcast(whiskers)).filter((g < F.col("lower_whisker")) | (g > F.col("upper_whisker")))
    outliers = outside.agg(
        F.coalesce(F.sum(times), F.lit(0)).alias("outliers"), F.count(F.lit(1)).alias("distinct_outliers")
    )
    return (
        q.crossJoin(whiskers)
        .crossJoin(outliers)
        .select("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers", "distinct_outliers")
    )


def bin_scale(span: F.Column, bins: int = 20) -> tuple[F.Column, F.Column]:
    """(factor, exponent) of the round bin width ``factor * 10**exponent`` for ``span``.

    ``span / bins`` is written as m * 10^e with 1 <= m < 10; the factor is 1
    (m <= 1.4), 2 (m <= 2.8), 5 (m <= 7) or 10.
    """
    raw = span / F.lit(bins)
    e = F.floor(F.log10(raw))
    m = raw / F.pow(F.lit(10.0), e)
    # Guard the mantissa against representation error at powers of ten.
    e = F.when(m >= 10, e + 1).when(m < 1, e - 1).otherwise(e)
    m = raw / F.pow(F.lit(10.0), e)
    factor = F.when(m <= 1.4, 1).when(m <= 2.8, 2).when(m <= 7, 5).otherwise(10)
    return factor.cast("long"), e.cast("int")


def edge(k: F.Column, factor: F.Column, exponent: F.Column) -> F.Column:
    """``k * factor * 10**exponent`` as the double nearest that decimal number.

    Dividing the exact integer by an exact power of ten rounds once, so an
    edge such as 3 * 0.2 is 0.6 and not 0.6000000000000001.
    """
    units = (k * factor).cast("double")
    return F.when(exponent < 0, units / F.pow(F.lit(10.0), -exponent)).otherwise(units * F.pow(F.lit(10.0), exponent))


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Right-closed bins of round width covering the values; the first bin includes its low edge.

    Edges run from the largest multiple of the width at or below the minimum
    to the smallest at or above the maximum. Empty bins are listed. Constant
    input gives one bin [v, v], input without values no bins.
    """
    v = F.col(column).cast("double")
    vals = values.filter(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    vals = materialize(vals, "histogram-input")
    rng = vals.agg(F.min("_v").alias("_min"), F.max("_v").alias("_max")).filter(F.col("_min").isNotNull())
    factor, exponent = bin_scale(F.col("_max") - F.col("_min"), bins)
    spread = F.col("_max") > F.col("_min")
    scaled = rng.select("_min", "_max", F.when(spread, factor).alias("_f"), F.when(spread, exponent).alias("_e"))
    f, e = F.col("_f"), F.col("_e")
    width = edge(F.lit(1), f, e)
    first = F.floor(F.col("_min") / width).cast("long")
    last = F.ceil(F.col("_max") / width).cast("long")
    rough = scaled.select("_min", "_max", "_f", "_e", first.alias("_k0"), last.alias("_k1"))
    k0, k1 = F.col("_k0"), F.col("_k1")
    # Move each end by one where division error put it past the exact edge.
    edges = rough.select(
        "_min",
        "_max",
        "_f",
        "_e",
        F.when(edge(k0 + 1, f, e) <= F.col("_min"), k0 + 1).when(edge(k0, f, e) > F.col("_min"), k0 - 1).otherwise(k0).alias("_k0"),
        F.when(edge(k1 - 1, f, e) >= F.col("_max"), k1 - 1).when(edge(k1, f, e) < F.col("_max"), k1 + 1).otherwise(k1).alias("_k1"),
    ).withColumn("_n", F.greatest(F.col("_k1") - F.col("_k0"), F.lit(1)))
    k0, n = F.col("_k0"), F.col("_n")
    grid = edges.select(
        "_f",
        "_e",
        "_k0",
        "_min",
        F.explode(F.when(f.isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), n - 1))).alias("_i"),
    ).select(
        "_i",
        F.when(f.isNull(), F.col("_min")).otherwise(edge(k0 + F.col("_i"), f, e)).alias("bin_low"),
        F.when(f.isNull(), F.col("_min")).otherwise(edge(k0 + F.col("_i") + 1, f, e)).alias("bin_high"),
    )
    placed = vals.crossJoin(F.broadcast(edges))
    guess = F.when(f.isNull(), F.lit(0)).otherwise(F.ceil(F.col("_v") / width).cast("long") - k0 - 1)
    placed = placed.withColumn("_g", F.least(F.greatest(guess, F.lit(0)), n - 1))
    g = F.col("_g")
    low = edge(k0 + g, f, e)
    high = edge(k0 + g + 1, f, e)
    # Correct an index that division error moved across an edge.
    idx = (
        F.when(f.isNull(), F.lit(0))
        .when((F.col("_v") <= low) & (g > 0), g - 1)
        .when((F.col("_v") > high) & (g < n - 1), g + 1)
        .otherwise(g)
    )
    counts = placed.groupBy(idx.alias("_i")).agg(F.sum("_c").alias("count"))
    return grid.join(counts, "_i", "left").select(
        "bin_low", "bin_high", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def gap_histogram(mean_gaps: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(mean_gaps, "mean_gap", bins)


def profile_columns(
    df: DataFrame, numeric: list[str], dates: list[str] = (), flags: list[str] = ()
) -> DataFrame:
    """(column_name, statistic, value): six statistics and NULL count for numbers and dates
    (dates as days since 1970-01-01), true/false/NULL counts for flags.

    Equal values of a column are counted first; every statistic is taken from these counts.
    """
    names = [*numeric, *dates]
    columns = [F.col(c).cast("double").alias(c) for c in [*numeric, *flags]] + [F.unix_date(F.col(c)).cast("double").alias(c) for c in dates]
    long = df.select(*columns).unpivot([], [*names, *flags], "column_name", "value")
    counts = materialize(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")), "profile-counts")
    value, times = F.col("value"), F.col("_c")

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, times).otherwise(0))

    numbers = counts.filter(F.col("column_name").isin(names))
    simple = numbers.groupBy("column_name").agg(
        F.min("value").alias("min"),
        F.try_divide(F.sum(value * times), rows_where(value.isNotNull())).alias("mean"),
        F.max("value").alias("max"),
        rows_where(value.isNull()).cast("double").alias("nulls"),
    )
    wide = simple.join(exact_quantiles(numbers, "value", QUARTILES, ["column_name"], count="_c"), "column_name", "left")
    out = wide.unpivot("column_name", ["min", "q1", "median", "mean", "q3", "max", "nulls"], "statistic", "value")
    if flags:
        of_flags = counts.filter(F.col("column_name").isin(list(flags))).groupBy("column_name").agg(
            rows_where(value == 1).cast("double").alias("true"),
            rows_where(value == 0).cast("double").alias("false"),
            rows_where(value.isNull()).cast("double").alias("nulls"),
        )
        out = out.unionByName(of_flags.unpivot("column_name", ["true", "false", "nulls"], "statistic", "value"))
    return out


def history_profile(history: DataFrame) -> DataFrame:
    return profile_columns(history, ["amount", "gap_days"], ["ticket_date"], ["next_month"])


def gap_summary(history: DataFrame, mean_gaps: DataFrame) -> DataFrame:
    """Statistics of the gaps between purchases and of customers' mean gaps, one row each.

    Whiskers and outliers are those of the gaps' box plot. Without values all but the counts is null.
    """
    rows = []
    for measure, values, column in (("gap_days", history, "gap_days"), ("mean_gap", mean_gaps, "mean_gap")):
        value = F.col(column).cast("double")
        counts = values.agg(F.count(value).alias("n"), F.count_if(value.isNull()).alias("nulls"), F.min(value).alias("min"), F.avg(value).alias("mean"), F.max(value).alias("max"))
        plot = ["lower_whisker", "upper_whisker", "outliers"]
        if measure == "gap_days":
            box = gap_boxplot(history).select("q1", "median", "q3", *plot)
        else:
            box = exact_quantiles(values, column, QUARTILES).select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in zip(plot, ("int", "int", "bigint"), strict=True)))
        joined = counts.crossJoin(box).withColumn("outliers", F.when(F.col("n") > 0, F.col("outliers")))
        rows.append(joined.select(F.lit(measure).alias("measure"), "n", "nulls", "min", "q1", "median", "mean", "q3", "max", *plot))
    return rows[0].unionByName(rows[1])
