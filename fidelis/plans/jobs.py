"""The analysis jobs, one per result table.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame. Jobs whose result is a table of record also write it, as a
committed version under ``output_dir`` (by default inside the cluster's
shared checkpoint folder), and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.operators import (
    cleaning,
    current_state,
    customer360,
    distributions,
    kpis,
    propensity,
    recurrence,
    restatement,
    retention,
    sales,
    sales_cube as cube,
    segments,
    spend_forecast,
    value,
)
from fidelis.operators.materialize import materialize
from fidelis.plans.context import Analysis, default_output_dir
from fidelis.sources.monthly_sales import MonthlySales
from fidelis.sources.tables import new_version, write_committed
from fidelis.sources.ticket_state import TicketState


def _write(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    root = output_dir or default_output_dir(df.sparkSession)
    return df.sparkSession.read.parquet(write_committed(df, root, name))


# Cleaning -------------------------------------------------------------------


def age_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.age_fill_values(Analysis(spark, data_dir).tables.members)


def missing_age_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_age_by_channel(Analysis(spark, data_dir).tables.members)


def replace_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_age_outliers(Analysis(spark, data_dir).tables.members.select(*cleaning.MEMBER_COLUMNS))


def impute_age_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    members = Analysis(spark, data_dir).tables.members.select(*cleaning.MEMBER_COLUMNS)
    return cleaning.impute_age_by_channel(cleaning.replace_age_outliers(members))


def recode_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Analysis(spark, data_dir).tables
    return cleaning.recode_country(t.members.select(*cleaning.MEMBER_COLUMNS), t.country_rules)


def drop_sentinel_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_sentinel_items(Analysis(spark, data_dir).tables.receipts.select(*cleaning.RECEIPT_COLUMNS))


def parse_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from fidelis.functions.parsing import parse_day_first_date

    r = Analysis(spark, data_dir).tables.receipts
    return r.select("ticket_id", "exported_at", r.ticket_date.alias("raw_text"), parse_day_first_date("ticket_date").alias("parsed"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    from fidelis.functions.parsing import parse_decimal_comma

    r = Analysis(spark, data_dir).tables.receipts
    return r.select("ticket_id", "exported_at", r.amount.alias("raw_text"), parse_decimal_comma("amount").alias("amount"))


def clean_members(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _write(Analysis(spark, data_dir).members, output_dir, "clean_members")


def clean_receipts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _write(Analysis(spark, data_dir).receipts, output_dir, "clean_receipts")


def quarantine_bad_receipts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rejected = cleaning.quarantine_receipts(Analysis(spark, data_dir).tables.receipts)
    return _write(rejected, output_dir, "quarantined_receipts")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Analysis(spark, data_dir).tables
    return cleaning.cleaning_audit(t.members, t.receipts, t.country_rules)


def receipt_current_state(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the exports in ``data_dir`` into the table of each ticket's latest export under ``state_dir``.

    Exports may arrive in any order and more than once; only the buckets that hold their tickets are written
    again. Without ``state_dir`` a new table is started.
    """
    state = TicketState(spark, state_dir or f"{default_output_dir(spark)}/receipt-state-{new_version()}")
    state.merge(Analysis(spark, data_dir).tables.receipts)
    return state.read()


def build_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the sales table by purchase month under ``output_dir``, where other jobs can read it as their ``sales_dir``."""
    stored = MonthlySales(spark, output_dir or f"{default_output_dir(spark)}/sales-{new_version()}")
    stored.replace(Analysis(spark, data_dir).sales)
    return stored.read()


def sales_month_refresh(spark: SparkSession, data_dir: str, since: str = "2023-05-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Store the sales of receipts exported before ``since`` (UTC), then add the later exports as one load.

    Returns per purchase month its rows, how many came with the later load, and its revenue. Only months with
    such rows are written again.
    """
    stored = MonthlySales(spark, output_dir or f"{default_output_dir(spark)}/sales-{new_version()}")
    a = Analysis(spark, data_dir)
    members, late = materialize(a.members, "members"), F.col("exported_at") >= F.lit(since).cast("timestamp")
    exported = lambda rows: sales.build_sales(members, cleaning.clean_receipts(rows), a.hot_key_rows)
    load = f"exports since {since}"
    if stored.months().isEmpty():
        stored.replace(exported(a.tables.receipts.where(~late)), f"exports before {since}")
    stored.add(exported(a.tables.receipts.where(late)), load)
    brought = stored.months().select(F.col("month").alias("_month"), F.coalesce(F.col("loads")[load], F.lit(0)).alias("new_rows"))
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue")
    totals = stored.read().groupBy(F.trunc("ticket_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("sales_rows"), revenue)
    return totals.join(F.broadcast(brought), F.col("month").eqNullSafe(F.col("_month"))).select("month", "sales_rows", "new_rows", "revenue")


# Period KPIs ------------------------------------------------------------------


def enrolled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Analysis(spark, data_dir)
    return kpis.enrolled_customers(a.members, a.tables.periods)


def active_customers(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.active_customers(a.sales, a.tables.periods)


def approx_active_customers(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.approx_active_customers(a.sales, a.tables.periods)


def average_ticket(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.average_ticket(a.sales, a.tables.periods)


def units_per_ticket(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.units_per_ticket(a.sales, a.tables.periods)


def spend_per_customer(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.spend_per_customer(a.sales, a.tables.periods)


def spend_per_customer_by_channel(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.spend_per_customer_by_channel(a.sales, a.tables.periods)


def period_kpi_table(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.period_kpi_table(a.members, a.sales, a.tables.periods)


def yoy_kpi_report(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    table = kpis.period_kpi_table(a.members, a.sales, a.tables.periods)
    return kpis.yoy_kpi_report(table, a.tables.comparisons)


def amount_summary(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.amount_summary(a.sales, a.tables.periods)


def items_summary(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.items_summary(a.sales, a.tables.periods)


def amount_summary_wide(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.summary_wide(kpis.amount_summary(a.sales, a.tables.periods), a.tables.periods)


def approx_amount_quartiles(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.approx_amount_quartiles(a.sales, a.tables.periods)


def monthly_revenue(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.monthly_revenue(a.sales, a.tables.periods)


def returns_summary(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.returns_summary(a.sales, a.tables.periods)


def walk_in_card_share(spark: SparkSession, data_dir: str, card: int = 10000001, sales_dir: str | None = None) -> DataFrame:
    """How much the card that stores use for customers without one weighs in each period."""
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.card_share(a.sales, a.tables.periods, card)


def spend_report(spark: SparkSession, data_dir: str, year: int = 2022, sales_dir: str | None = None) -> DataFrame:
    return kpis.spend_report(Analysis(spark, data_dir, sales_dir).sales, year)


def cohort_tickets(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return kpis.cohort_tickets(Analysis(spark, data_dir, sales_dir).sales)


def cohort_to_date(spark: SparkSession, data_dir: str, signup_from: str = "2022-01", ticket_until: str = "2022-05", sales_dir: str | None = None) -> DataFrame:
    return kpis.cohort_to_date(Analysis(spark, data_dir, sales_dir).sales, signup_from, ticket_until)


def stack_years(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return kpis.stack_years(Analysis(spark, data_dir, sales_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return retention.cohort_retention(a.members, a.sales)


def channel_switchers(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return kpis.channel_switchers(a.sales, a.tables.periods)


def double_count_impact(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    current = cleaning.clean_receipts(current_state.receipt_current_state(a.tables.receipts))
    single = current.join(a.members.select("customer_id").distinct(), "customer_id", "left_semi")
    return kpis.double_count_impact(a.sales, single, a.tables.periods)


def sales_cube(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return cube.sales_cube(Analysis(spark, data_dir, sales_dir).sales)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Analysis(spark, data_dir)
    return restatement.revenue_restatement(a.tables.receipts, a.members)


# Recurrence -------------------------------------------------------------------


def recurrence_history(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    return _write(Analysis(spark, data_dir, sales_dir).history, output_dir, "recurrence_history")


def purchase_gaps(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.purchase_gaps(Analysis(spark, data_dir, sales_dir).history)


def next_month_flag(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.next_month_flag(Analysis(spark, data_dir, sales_dir).history)


def repurchase_rate(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    return _write(recurrence.repurchase_rate(Analysis(spark, data_dir, sales_dir).history), output_dir, "repurchase_rate")


def mean_gap_per_customer(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.mean_gap_per_customer(Analysis(spark, data_dir, sales_dir).history)


def mean_gap_per_customer_year(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.mean_gap_per_customer_year(Analysis(spark, data_dir, sales_dir).history)


def mean_gap_all_dates(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.mean_gap_all_dates(Analysis(spark, data_dir, sales_dir).sales)


def gap_percentile(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.gap_percentile(recurrence.mean_gap_per_customer(Analysis(spark, data_dir, sales_dir).history))


def approx_gap_percentile(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.approx_gap_percentile(recurrence.mean_gap_per_customer(Analysis(spark, data_dir, sales_dir).history))


def gap_boxplot(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return distributions.gap_boxplot(Analysis(spark, data_dir, sales_dir).history)


def gap_histogram(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return distributions.gap_histogram(recurrence.mean_gap_per_customer(Analysis(spark, data_dir, sales_dir).history))


def history_profile(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return distributions.history_profile(Analysis(spark, data_dir, sales_dir).history)


def recurrence_report_year(spark: SparkSession, data_dir: str, year: int = 2022, sales_dir: str | None = None) -> DataFrame:
    return recurrence.recurrence_report_year(Analysis(spark, data_dir, sales_dir).sales, year)


def gap_summary_year(spark: SparkSession, data_dir: str, year: int = 2022, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    """Statistics of the gaps within one year; also writes the year's mean gap per customer and their histogram."""
    window = f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    history = materialize(recurrence.recurrence_history(Analysis(spark, data_dir, sales_dir).sales_between(*window), *window), "year-history")
    mean_gaps = _write(recurrence.mean_gap_per_customer(history), output_dir, f"mean_gap_per_customer_{year}")
    _write(distributions.gap_histogram(mean_gaps), output_dir, f"mean_gap_histogram_{year}")
    return distributions.gap_summary(history, mean_gaps)


def repurchase_rate_by_cohort(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return retention.repurchase_rate_by_cohort(a.history, a.members)


def repurchase_curve(
    spark: SparkSession, data_dir: str, start: str = "2021-01-01", until: str = "2023-05-31", sales_dir: str | None = None
) -> DataFrame:
    return recurrence.repurchase_curve(Analysis(spark, data_dir, sales_dir).sales, start, until)


def next_month_propensity(spark: SparkSession, data_dir: str, cutoff: str = "2023-04-30", sales_dir: str | None = None) -> DataFrame:
    return propensity.next_month_propensity(Analysis(spark, data_dir, sales_dir).sales, cutoff)


def sorted_history_head(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return recurrence.sorted_history_head(Analysis(spark, data_dir, sales_dir).history)


# Lifetime value -----------------------------------------------------------------


def customer_avg_ticket(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return value.customer_avg_ticket(Analysis(spark, data_dir, sales_dir).value_rows)


def customer_frequency(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return value.customer_frequency(Analysis(spark, data_dir, sales_dir).value_rows)


def customer_lifetime(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return value.customer_lifetime(Analysis(spark, data_dir, sales_dir).value_rows)


def cltv_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    return _write(value.cltv_report(Analysis(spark, data_dir, sales_dir).value_rows), output_dir, "cltv")


def cltv_both_windows(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return value.cltv_both_windows(Analysis(spark, data_dir, sales_dir).sales)


def cltv_per_ticket_rows(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    a = Analysis(spark, data_dir, sales_dir)
    return value.cltv_per_ticket_rows(a.value_rows, hot_key_rows=a.hot_key_rows)


def next_year_spend(spark: SparkSession, data_dir: str, cutoff: str = "2022-05-31", sales_dir: str | None = None) -> DataFrame:
    return spend_forecast.next_year_spend(Analysis(spark, data_dir, sales_dir).sales, cutoff)


def customer_360(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return customer360.customer_360(Analysis(spark, data_dir, sales_dir).sales)


# Segmentation ---------------------------------------------------------------------


def rfm_features(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return Analysis(spark, data_dir, sales_dir).features


def scale_features(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return segments.scale_features(Analysis(spark, data_dir, sales_dir).features)


def kmeans_centres(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    features = materialize(Analysis(spark, data_dir, sales_dir).features, "features")
    stats = segments.feature_stats(features)
    scaled = materialize(segments.scale_features(features, stats), "scaled")
    centres, cost = segments.kmeans_fit(scaled)
    root = output_dir or default_output_dir(spark)
    segments.SegmentationModel(centres, stats, cost).save(f"{root}/models/kmeans_centres/{new_version()}")
    return segments.kmeans_centres(scaled, centres)


def _segment_inputs(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Features (written once) and each customer's named segment by the fixed centres."""
    features = materialize(Analysis(spark, data_dir, sales_dir).features, "features")
    stats = segments.feature_stats(features)
    scaled = segments.scale_features(features, stats)
    clustered = segments.assign_clusters(scaled, segments.standardised_centres(stats))
    return features, segments.label_segments(clustered)


def assign_clusters(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    features = Analysis(spark, data_dir, sales_dir).features
    stats = segments.feature_stats(features)
    scaled = segments.scale_features(features, stats)
    return segments.assign_clusters(scaled, segments.standardised_centres(stats))


def label_segments(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return _segment_inputs(spark, data_dir, sales_dir)[1]


def segment_median_cltv(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    features, labelled = _segment_inputs(spark, data_dir, sales_dir)
    return segments.segment_median_cltv(labelled, features)


def approx_segment_median_cltv(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    features, labelled = _segment_inputs(spark, data_dir, sales_dir)
    return segments.approx_segment_median_cltv(labelled, features)


def segment_sizes(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return segments.segment_sizes(_segment_inputs(spark, data_dir, sales_dir)[1])


def segment_points(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1000.0, sales_dir: str | None = None) -> DataFrame:
    features, labelled = _segment_inputs(spark, data_dir, sales_dir)
    return segments.segment_points(labelled, features, lo, hi)


def customer_segmentation(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    root = output_dir or default_output_dir(spark)
    out, fitted = segments.customer_segmentation(Analysis(spark, data_dir, sales_dir).features)
    fitted.save(f"{root}/models/customer_segmentation/{new_version()}")
    return _write(out, root, "customer_segments")


def segment_profile(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return segments.segment_profile(segments.customer_segmentation(Analysis(spark, data_dir, sales_dir).features)[0])


def segment_count_scan(spark: SparkSession, data_dir: str, sales_dir: str | None = None) -> DataFrame:
    return segments.segment_count_scan(Analysis(spark, data_dir, sales_dir).features)


def rescore_segments(spark: SparkSession, data_dir: str, output_dir: str | None = None, sales_dir: str | None = None) -> DataFrame:
    """Segments at the end of 2022, and those of May 2023 by the same model, which is kept under ``output_dir``."""
    rows = Analysis(spark, data_dir, sales_dir).sales_between("2021-01-01", "2023-06-01").select("customer_id", "ticket_date", "amount")
    rows = materialize(rows, "segment-sales")
    fit_on = value.rfm_features(rows, "2022-12-31", "2021-01-01", "2023-01-01")
    later = value.rfm_features(rows, "2023-05-31", "2021-06-01", "2023-06-01")
    folder = f"{output_dir or default_output_dir(spark)}/models/rescored_segments/{new_version()}"
    return segments.rescore(fit_on, "2022-12-31", later, "2023-05-31", folder)
