"""Exact and approximate quantiles that never buffer a whole group in one task.

``F.percentile`` keeps every value of a group in memory, and a global
percentile ends in a single task. :func:`exact_quantiles` instead counts equal
values first, deals the distinct values out by range, and adds up the counts
per part; only the parts that hold a wanted rank are then ordered, each in its
own task. Quantiles follow the linear interpolation at position
``h = 1 + (n - 1) p`` of the sorted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.operators.materialize import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
#: Ranks at which a sketch is read.
GRID = 1000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: list[str] | tuple[str, ...] = (),
    count: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group with a non-null value: the ``by`` columns and
    one double column per entry of ``probs``; without ``by`` always one row.
    Where ``df`` is counted already, ``count`` names the column that says how
    often each row's value occurs.
    """
    by = list(by)
    times = F.sum(count) if count else F.count(F.lit(1))
    counted = (
        df.select(*by, F.col(value).cast("double").alias("_v"), *([count] if count else []))
        .filter(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(times.alias("_c"))
    )
    # Parts follow the order of (group, value), so the counts of earlier parts give a part's first rank.
    dealt = materialize(counted.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()), "value-counts")
    group = Window.partitionBy(*by)
    so_far = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = dealt.groupBy(*by, "_part").agg(F.sum("_c").alias("_rows")).select(
        *by, "_part", (so_far - F.col("_rows")).alias("_before"), so_far.alias("_until"), F.sum("_rows").over(group).alias("_n")
    )

    def rank(p: float) -> Column:
        return F.lit(1.0) + (F.col("_n") - 1) * F.lit(float(p))

    wanted = F.lit(False)
    for p in probs.values():
        for k in (F.floor(rank(p)), F.ceil(rank(p))):
            wanted = wanted | ((F.col("_before") < k) & (k <= F.col("_until")))
    in_part = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.join(parts.filter(wanted), [*by, "_part"]).withColumn("_last", F.col("_before") + F.sum("_c").over(in_part))

    def value_at(k: Column) -> Column:
        return F.min(F.when(F.col("_last") >= k, F.col("_v")))

    found = []
    for name, p in probs.items():
        below, above = value_at(F.floor(rank(p))), value_at(F.ceil(rank(p)))
        share = F.max(rank(p) - F.floor(rank(p)))
        found.append((below + share * (above - below)).alias(name))
    return ranked.groupBy(*by).agg(*found)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: list[str] | tuple[str, ...] = (),
    sketch_size: int = 4096,
) -> DataFrame:
    """One-pass estimates of :func:`exact_quantiles` from a mergeable KLL sketch per group.

    Each sketch gives the values at :data:`GRID` evenly spaced ranks. The two nearest to the wanted
    position are interpolated as the exact quantiles are. Results are exact in groups of fewer rows than
    the grid has ranks; beyond, ranks are off by about 0.2% of a group's rows.
    """
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(sketch_size))
    n = F.col("_n")
    grid = F.lit([(i + 0.5) / GRID for i in range(GRID)])
    sketched = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(sketch.alias("_s"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_at", F.when(n > 0, F.kll_sketch_get_quantile_double("_s", grid)))
    )

    def value_at(k: Column) -> Column:
        return F.get("_at", F.floor(F.try_divide((k - 0.5) * GRID, n)).cast("int"))

    def estimate(p: float) -> Column:
        h = F.lit(1.0) + (n - 1) * F.lit(float(p))
        below, above = value_at(F.floor(h)), value_at(F.ceil(h))
        return below + (h - F.floor(h)) * (above - below)

    return sketched.select(*by, *[estimate(p).alias(name) for name, p in probs.items()])
