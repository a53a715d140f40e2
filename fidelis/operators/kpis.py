"""Period KPIs, their year-over-year change and the summaries behind the charts.

Every KPI tags sales rows with the periods that contain them and groups by
``period`` once; partial aggregation collapses rows map-side before the
shuffle, so a hot customer or a busy period costs no single task more than
its share. Two-decimal KPIs are rounded half to even on exact integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.functions.rounding import div_round_half_even
from fidelis.operators.cleaning import CHANNEL_SCOPES
from fidelis.operators.materialize import materialize
from fidelis.operators.periods import calendar_year, in_period, tag_periods
from fidelis.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles

KPI_NAMES = ["enrolled", "active", "average_ticket", "units_per_ticket", "spend_per_customer"]
SUMMARY_STATISTICS = ["min", "q1", "median", "mean", "q3", "max"]
ALL_DATES = "all"
SCOPES = ["all", "store", "online"]


def _periods_only(periods: DataFrame) -> DataFrame:
    return periods.select("period").distinct()


def _cents(amount: str = "amount") -> F.Column:
    return (F.col(amount) * 100).cast("long")


def enrolled_customers(members: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct clean members who signed up in each period; 0 for an empty period."""
    tagged = tag_periods(members.select("customer_id", "signup_date"), periods, "signup_date")
    counts = tagged.groupBy("period").agg(F.count_distinct("customer_id").alias("enrolled"))
    return _periods_only(periods).join(counts, "period", "left").select(
        "period", F.coalesce(F.col("enrolled"), F.lit(0)).cast("long").alias("enrolled")
    )


def active_customers(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct customers who both signed up and bought in each period; 0 for an empty period."""
    tagged = tag_periods(sales.select("customer_id", "ticket_date", "signup_date"), periods, "ticket_date")
    counts = tagged.filter(in_period("signup_date")).groupBy("period").agg(
        F.count_distinct("customer_id").alias("active")
    )
    return _periods_only(periods).join(counts, "period", "left").select(
        "period", F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active")
    )


def approx_active_customers(sales: DataFrame, periods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`active_customers`; an empty period gives 0."""
    tagged = tag_periods(sales.select("customer_id", "ticket_date", "signup_date"), periods, "ticket_date")
    est = tagged.filter(in_period("signup_date")).groupBy("period").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_estimate")
    )
    return _periods_only(periods).join(est, "period", "left").select(
        "period", F.coalesce(F.col("active_estimate"), F.lit(0)).cast("double").alias("active_estimate")
    )


def period_sales_kpis(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Every sales-based KPI of every period from one pass over the sales.

    Rows are tagged with their periods and scopes (all, store, online) and
    reduced to one row per (period, scope, customer), map-side first, then
    to one row per (period, scope). Returns one row per period: active,
    average_ticket, units_per_ticket, spend_per_customer, spend_store and
    spend_online, NULL where a scope has no rows (active is then 0).
    """
    rows = sales.select("customer_id", "ticket_date", "signup_date", "channel", "amount", "items")
    scoped = _scoped(tag_periods(rows, periods, "ticket_date"))
    per_customer = scoped.groupBy("period", "scope", "customer_id").agg(
        F.sum(_cents()).alias("_cents"),
        F.sum("amount").alias("_amount"),
        F.count("amount").alias("_n_amount"),
        F.sum(F.col("items") * 100).alias("_items100"),
        F.count("items").alias("_n_items"),
        F.bool_or(in_period("signup_date")).alias("_enrolled_here"),
    )
    per_scope = per_customer.groupBy("period", "scope").agg(
        F.sum("_cents").alias("_cents"),
        F.sum("_n_amount").alias("_n_amount"),
        F.sum("_items100").alias("_items100"),
        F.sum("_n_items").alias("_n_items"),
        F.count_if(F.col("_enrolled_here")).alias("_active"),
        F.bround(F.avg(F.col("_amount").cast("double") / F.col("_n_amount")), 2).alias("_spend"),
    )

    def scope(name: str, col: str) -> F.Column:
        return F.max(F.when(F.col("scope") == name, F.col(col)))

    wide = per_scope.groupBy("period").agg(
        scope("all", "_active").alias("active"),
        (div_round_half_even(scope("all", "_cents"), scope("all", "_n_amount")) / 100).cast("double").alias("average_ticket"),
        (div_round_half_even(scope("all", "_items100"), scope("all", "_n_items")) / 100).cast("double").alias("units_per_ticket"),
        scope("all", "_spend").alias("spend_per_customer"),
        scope("store", "_spend").alias("spend_store"),
        scope("online", "_spend").alias("spend_online"),
    )
    return _periods_only(periods).join(wide, "period", "left").select(
        "period",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        "average_ticket",
        "units_per_ticket",
        "spend_per_customer",
        "spend_store",
        "spend_online",
    )


def average_ticket(sales: DataFrame, periods: DataFrame) -> DataFrame:
    return period_sales_kpis(sales, periods).select("period", "average_ticket")


def units_per_ticket(sales: DataFrame, periods: DataFrame) -> DataFrame:
    return period_sales_kpis(sales, periods).select("period", "units_per_ticket")


def _scoped(rows: DataFrame) -> DataFrame:
    """Each row once under 'all' and once more under its channel scope, if any."""
    channel = F.col("channel")
    own = F.lit(None).cast("string")
    for scope, literal in CHANNEL_SCOPES.items():
        own = F.when(channel == literal, F.lit(scope)).otherwise(own)
    scopes = F.array(F.lit("all"), own)
    return rows.withColumn("scope", F.explode(scopes)).filter(F.col("scope").isNotNull())


def _spend(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean over customers of each customer's mean amount, per ``keys``, rounded at 2 places."""
    per_customer = rows.groupBy(*keys, "customer_id").agg(
        (F.sum("amount").cast("double") / F.count("amount")).alias("_m")
    )
    return per_customer.groupBy(*keys).agg(F.bround(F.avg("_m"), 2).alias("spend_per_customer"))


def spend_per_customer_by_channel(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """(period, scope, spend_per_customer) for scopes all, store and online; NULL when empty."""
    tagged = tag_periods(sales.select("customer_id", "ticket_date", "channel", "amount"), periods, "ticket_date")
    spend = _spend(_scoped(tagged), ["period", "scope"])
    scopes = periods.sparkSession.createDataFrame([(s,) for s in SCOPES], "scope string")
    grid = _periods_only(periods).crossJoin(F.broadcast(scopes))
    return grid.join(spend, ["period", "scope"], "left")


def spend_per_customer(sales: DataFrame, periods: DataFrame) -> DataFrame:
    tagged = tag_periods(sales.select("customer_id", "ticket_date", "amount"), periods, "ticket_date")
    spend = _spend(tagged, ["period"])
    return _periods_only(periods).join(spend, "period", "left")


def spend_report(sales: DataFrame, year: int = 2022) -> DataFrame:
    """Spend per customer of one calendar year, as rows (scope, value) for all, store, online."""
    rows = calendar_year(sales.select("customer_id", "ticket_date", "channel", "amount"), "ticket_date", year)
    spend = _spend(_scoped(rows), ["scope"])
    scopes = sales.sparkSession.createDataFrame([(s,) for s in SCOPES], "scope string")
    return scopes.join(spend, "scope", "left").select("scope", F.col("spend_per_customer").alias("value"))


def period_kpi_table(members: DataFrame, sales: DataFrame, periods: DataFrame) -> DataFrame:
    """All period KPIs side by side, one row per period: one pass over members, one over sales."""
    return (
        enrolled_customers(members, periods)
        .join(period_sales_kpis(sales, periods), "period")
        .select(
            "period",
            "enrolled",
            "active",
            "average_ticket",
            "units_per_ticket",
            "spend_per_customer",
            "spend_store",
            "spend_online",
        )
    )


def pct_change(base: F.Column, value: F.Column) -> F.Column:
    """(value - base) / base * 100 rounded half to even at 2 places, exactly.

    Inputs carry at most two decimals, so they are whole cents; NULL when
    the base is 0 or NULL or the value is NULL.
    """
    b = F.round(base * 100).cast("long")
    v = F.round(value * 100).cast("long")
    sign = F.when(b < 0, F.lit(-1)).otherwise(F.lit(1))
    num = (v - b) * 10000 * sign
    return F.when((b != 0) & v.isNotNull(), div_round_half_even(num, F.abs(b)) / 100).cast("double")


def yoy_kpi_report(kpis: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Five KPIs for each compared period pair: base value, value and percentage change.

    Both periods of a pair meet the KPI table in one join, so the table is computed once.
    """
    sides = F.array(
        F.struct(F.lit(True).alias("is_base"), F.col("base_period").alias("of")),
        F.struct(F.lit(False).alias("is_base"), F.col("period").alias("of")),
    )
    pairs = comparisons.select("base_period", "period").distinct().select("base_period", "period", F.inline(sides))
    values = kpis.select(F.col("period").alias("of"), *[F.col(k).cast("double").alias(k) for k in KPI_NAMES])
    long = pairs.join(values, "of", "left").unpivot(["base_period", "period", "is_base"], KPI_NAMES, "kpi", "_v")
    compared = long.groupBy("kpi", "base_period", "period").agg(
        F.max(F.when(F.col("is_base"), F.col("_v"))).alias("base_value"),
        F.max(F.when(~F.col("is_base"), F.col("_v"))).alias("value"),
    )
    return compared.withColumn("pct_change", pct_change(F.col("base_value"), F.col("value")))


def _summary(sales: DataFrame, periods: DataFrame, column: str) -> DataFrame:
    """Equal values of a day are counted before they are tagged with their periods and ranked."""
    by_day = sales.groupBy("ticket_date", F.col(column).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(by_day, f"{column}-counts")
    tagged = tag_periods(counts, periods, "ticket_date").select("period", "_x", "_c")
    stacked = tagged.unionByName(counts.select(F.lit(ALL_DATES).alias("period"), "_x", "_c"))
    known = F.sum(F.when(F.col("_x").isNotNull(), F.col("_c")))
    simple = stacked.groupBy("period").agg(
        F.min("_x").cast("double").alias("min"),
        (F.sum(F.col("_x") * F.col("_c")).cast("double") / known).alias("mean"),
        F.max("_x").cast("double").alias("max"),
    )
    quartiles = exact_quantiles(stacked, "_x", QUARTILES, ["period"], count="_c")
    return simple.join(quartiles, "period", "left").select("period", *SUMMARY_STATISTICS)


def amount_summary(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Min, quartiles, mean and max of amount per period with rows, plus period 'all'."""
    return _summary(sales, periods, "amount")


def items_summary(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """As :func:`amount_summary`, over items."""
    return _summary(sales, periods, "items")


def approx_amount_quartiles(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Sketch quartiles of amount per period with rows."""
    tagged = tag_periods(sales.select("ticket_date", "amount"), periods, "ticket_date")
    present = tagged.select("period").distinct()
    return present.join(approx_quantiles(tagged, "amount", QUARTILES, ["period"]), "period", "left")


def summary_wide(summary: DataFrame, periods: DataFrame) -> DataFrame:
    """Statistic rows by period columns: all_dates, then p<period> for each period."""
    # Whole years first, then partial periods, each in name order.
    names = sorted((r["period"] for r in periods.select("period").distinct().collect()), key=lambda n: (len(n), n))
    order = [ALL_DATES, *names]
    long = summary.unpivot("period", SUMMARY_STATISTICS, "statistic", "value")
    stats = summary.sparkSession.createDataFrame(
        [(s, i) for i, s in enumerate(SUMMARY_STATISTICS)], "statistic string, _ord int"
    )
    wide = long.groupBy("statistic").pivot("period", order).agg(F.first("value"))
    cols = [F.col(f"`{ALL_DATES}`").alias("all_dates")] + [F.col(f"`{n}`").alias(f"p{n}") for n in names]
    return stats.join(wide, "statistic", "left").orderBy("_ord").select("statistic", *cols)


def monthly_revenue(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Revenue per period and calendar month number that has rows; months without rows are absent."""
    tagged = tag_periods(sales.select("ticket_date", "amount"), periods, "ticket_date")
    return tagged.groupBy("period", F.month("ticket_date").alias("month")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )


def _share(part: str, whole: str) -> F.Column:
    """``part`` as a percentage of ``whole``; NULL when that is 0."""
    return F.try_divide(F.col(part).cast("double") * 100, F.col(whole).cast("double"))


def returns_summary(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Tickets and revenue with negative amounts per period and scope (all, store, online).

    Rows without an amount don't count. Scopes without rows have zero counts and sums, NULL shares.
    """
    rows = tag_periods(sales.select("ticket_date", "channel", "amount").dropna(subset=["amount"]), periods, "ticket_date")
    amount = F.col("amount")
    sums = _scoped(rows).groupBy("period", "scope").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(amount < 0).alias("returns"),
        F.sum(F.greatest(amount, F.lit(0))).cast("decimal(18,2)").alias("sold"),
        F.sum(F.greatest(-amount, F.lit(0))).cast("decimal(18,2)").alias("returned"),
    )
    scopes = periods.sparkSession.createDataFrame([(s,) for s in SCOPES], "scope string")
    grid = _periods_only(periods).crossJoin(F.broadcast(scopes))
    filled = grid.join(sums, ["period", "scope"], "left").fillna(0, ["tickets", "returns", "sold", "returned"])
    return filled.select(
        "period", "scope", "tickets", "returns", _share("returns", "tickets").alias("return_share"),
        "sold", "returned", _share("returned", "sold").alias("returned_share"),
    )


def card_share(sales: DataFrame, periods: DataFrame, card: int) -> DataFrame:
    """Tickets and revenue of one card per period, and their share of all; 0 where it has none."""
    rows = tag_periods(sales.select("customer_id", "ticket_date", "amount"), periods, "ticket_date")
    own = F.col("customer_id") == card
    sums = rows.groupBy("period").agg(
        F.count_if(own).alias("tickets"),
        F.sum(F.when(own, F.col("amount"))).cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("_tickets"),
        F.sum("amount").alias("_revenue"),
    )
    filled = _periods_only(periods).join(sums, "period", "left").fillna(0, ["tickets", "revenue", "_tickets", "_revenue"])
    return filled.select(
        "period", "tickets", "revenue",
        _share("tickets", "_tickets").alias("ticket_share"), _share("revenue", "_revenue").alias("revenue_share"),
    )


def cohort_tickets(sales: DataFrame, years: tuple[int, ...] = (2021, 2022, 2023)) -> DataFrame:
    """Purchases tagged with the buyer's sign-up cohort: each year of ``years``, or 'old' before them."""
    y = F.year("signup_date")
    cohort = F.when(y < min(years), F.lit("old"))
    for year in years:
        cohort = cohort.when(y == year, F.lit(str(year)))
    return sales.select("customer_id", "ticket_id", "ticket_date", cohort.alias("cohort")).filter(
        F.col("cohort").isNotNull()
    )


def cohort_to_date(sales: DataFrame, signup_from: str = "2022-01", ticket_until: str = "2022-05") -> DataFrame:
    """Rows with a sign-up on or after month ``signup_from`` and a purchase up to month ``ticket_until``.

    The two bounds apply to different columns and there is no lower bound
    on the purchase date.
    """
    lower = F.to_date(F.lit(f"{signup_from}-01"))
    upper = F.add_months(F.to_date(F.lit(f"{ticket_until}-01")), 1)
    return sales.filter((F.col("signup_date") >= lower) & (F.col("ticket_date") < upper)).select(
        "customer_id", "ticket_id", "signup_date", "ticket_date"
    )


def stack_years(sales: DataFrame, first_year: int = 2021, last_year: int = 2023) -> DataFrame:
    """Purchases of ``first_year`` to ``last_year`` in one table, tagged with their year."""
    from fidelis.operators.periods import date_range

    rows = date_range(sales, "ticket_date", f"{first_year:04d}-01-01", f"{last_year + 1:04d}-01-01")
    return rows.select("customer_id", "ticket_id", "ticket_date", "amount", F.year("ticket_date").alias("year"))


def channel_switchers(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Customers who bought in the store and in the web shop in a period, with their tickets and average in each."""
    rows = tag_periods(sales.select("customer_id", "ticket_date", "channel", "amount"), periods, "ticket_date").where("amount is not null")
    totals = []
    for name, channel in CHANNEL_SCOPES.items():
        own = F.when(F.col("channel") == channel, F.col("amount"))
        totals += [F.count(own).alias(f"{name}_tickets"), (F.sum(own).cast("double") / F.nullif(F.count(own), F.lit(0))).alias(f"{name}_average")]
    found = rows.groupBy("period", "customer_id").agg(*totals).where("store_tickets > 0 and online_tickets > 0")
    return found.select("period", "customer_id", "store_tickets", "online_tickets", "store_average", "online_average")


def double_count_impact(sales: DataFrame, single: DataFrame, periods: DataFrame) -> DataFrame:
    """Tickets, revenue and average ticket per period as the KPIs count them, and with every ticket counted once.

    ``sales`` repeats re-sent tickets, copied rows and the tickets of repeated member records; ``single`` has
    each ticket's current version once.
    """
    result = _periods_only(periods)
    for rows, prefix in ((sales, ""), (single, "single_")):
        tagged = tag_periods(rows.select("ticket_date", "amount"), periods, "ticket_date")
        average = (div_round_half_even(F.sum(_cents()), F.count("amount")) / 100).cast("double")
        totals = tagged.groupBy("period").agg(
            F.count(F.lit(1)).alias(f"{prefix}tickets"), F.sum("amount").cast("decimal(18,2)").alias(f"{prefix}revenue"), average.alias(f"{prefix}average_ticket")
        )
        result = result.join(totals, "period", "left").fillna(0, [f"{prefix}tickets", f"{prefix}revenue"])
    return result
