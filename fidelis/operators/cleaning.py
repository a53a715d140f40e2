"""Cleaning of the member master and the receipts.

The member cleaning runs in a fixed order, because its means depend on it:
the global mean age is taken over every row, outliers included; the channel
means are taken after outliers are replaced and before rows are dropped.
Both means are single-row or few-row aggregates that are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.parsing import parse_day_first_date, parse_decimal_comma
from fidelis.operators.joins import broadcast_if_small

STORE = "Tienda física"
ONLINE = "Tienda online"
CHANNEL_SCOPES = {"store": STORE, "online": ONLINE}

AGE_MIN = 18
AGE_MAX = 120

# Item counts the point-of-sale export writes for corrupt tickets.
SENTINEL_ITEMS = (14942330, -14942330)

# Country text that means "unknown" after recoding; rows with it are dropped.
MISSING_COUNTRY = "NA"

MEMBER_COLUMNS = ["customer_id", "gender", "age", "signup_channel", "signup_date", "country"]
RECEIPT_COLUMNS = ["ticket_id", "customer_id", "ticket_date", "channel", "amount", "items", "exported_at"]
CLEAN_MEMBER_COLUMNS = ["customer_id", "age", "signup_channel", "signup_date", "country"]


def _blank(c: Column) -> Column:
    """NULL-safe test for a missing text field: NULL or the empty string."""
    return c.isNull() | (c == "")


def global_age(members: DataFrame) -> DataFrame:
    """One row, ``global_age``: mean of all non-null ages, rounded half to even."""
    return members.agg(F.bround(F.avg("age"), 0).cast("int").alias("global_age"))


def replace_age_outliers(members: DataFrame, lo: int = AGE_MIN, hi: int = AGE_MAX) -> DataFrame:
    """Ages outside ``[lo, hi]`` become the rounded global mean; NULL stays NULL."""
    g = F.broadcast(global_age(members))
    age = F.col("age")
    fixed = F.when((age < lo) | (age > hi), F.col("global_age")).otherwise(age)
    return members.crossJoin(g).withColumn("age", fixed.cast("int")).drop("global_age")


def channel_ages(members_fixed: DataFrame, channels: dict[str, str] = CHANNEL_SCOPES) -> DataFrame:
    """Rounded mean age per named sign-up channel: (scope, signup_channel, age).

    At most one row per entry of ``channels``; a channel without ages gets NULL.
    """
    scopes = members_fixed.sparkSession.createDataFrame(list(channels.items()), "scope string, signup_channel string")
    means = (
        members_fixed.filter(F.col("signup_channel").isin(list(channels.values())))
        .groupBy("signup_channel")
        .agg(F.bround(F.avg("age"), 0).cast("int").alias("age"))
    )
    return scopes.join(means, "signup_channel", "left").select("scope", "signup_channel", "age")


def age_fill_values(members: DataFrame) -> DataFrame:
    """The three fill ages: (scope, age) for 'global', 'store' and 'online'."""
    glob = global_age(members).select(F.lit("global").alias("scope"), F.col("global_age").alias("age"))
    by_channel = channel_ages(replace_age_outliers(members)).select("scope", "age")
    return glob.unionByName(by_channel)


def drop_blank_channel(members: DataFrame) -> DataFrame:
    return members.filter(~_blank(F.col("signup_channel")))


def impute_age_by_channel(members_fixed: DataFrame, channel_means: DataFrame | None = None) -> DataFrame:
    """Fill NULL ages with the mean of the member's exact sign-up channel.

    ``members_fixed`` has outliers already replaced. Only the exact store and
    online channel texts are filled; other spellings keep NULL. Rows with a
    blank channel are removed first. ``channel_means`` defaults to
    :func:`channel_ages` of the input, i.e. taken before the blank rows go.
    """
    means = channel_means if channel_means is not None else channel_ages(members_fixed)
    fill = F.broadcast(means.select("signup_channel", F.col("age").alias("_fill_age")))
    kept = drop_blank_channel(members_fixed)
    return kept.join(fill, "signup_channel", "left").withColumn(
        "age", F.coalesce(F.col("age"), F.col("_fill_age")).cast("int")
    ).drop("_fill_age").select(*members_fixed.columns)


def recode_country(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Exact-match recoding of ``country`` with (source_name, country_code) rules.

    Text without a rule passes unchanged, NULL stays NULL, no row is dropped.
    """
    table = broadcast_if_small(
        rules.select(F.col("source_name").alias("_src"), F.col("country_code").alias("_code")).dropDuplicates(["_src"])
    )
    joined = members.join(table, F.col("country") == F.col("_src"), "left")
    return joined.withColumn("country", F.when(F.col("_src").isNotNull(), F.col("_code")).otherwise(F.col("country"))).select(
        *members.columns
    )


def missing_age_by_channel(members: DataFrame) -> DataFrame:
    """Per exact sign-up channel text (NULL and blank are groups): NULL ages and rows."""
    return members.groupBy("signup_channel").agg(
        F.count_if(F.col("age").isNull()).cast("long").alias("missing_ages"),
        F.count(F.lit(1)).alias("rows"),
    )


def clean_members(members: DataFrame, rules: DataFrame) -> DataFrame:
    """The clean member table: ages fixed and imputed, dates parsed, countries recoded.

    Order: outlier ages become the global mean; channel means are taken;
    rows with a blank channel go; NULL ages get their channel mean; the
    sign-up date is parsed; countries are recoded; rows whose country is
    blank, NULL or ``NA`` go; rows without a customer id go. Repeated ids
    and exact copies stay.
    """
    fixed = replace_age_outliers(members.select(*MEMBER_COLUMNS))
    imputed = impute_age_by_channel(fixed)
    recoded = recode_country(imputed, rules)
    country = F.col("country")
    kept = recoded.filter(~_blank(country) & (country != MISSING_COUNTRY)).filter(F.col("customer_id").isNotNull())
    return kept.select(
        "customer_id",
        F.col("age").cast("int").alias("age"),
        "signup_channel",
        parse_day_first_date("signup_date").alias("signup_date"),
        "country",
    )


def drop_sentinel_items(receipts: DataFrame, sentinels: tuple[int, ...] = SENTINEL_ITEMS) -> DataFrame:
    """Receipts whose item count is present and is not a corrupt sentinel."""
    items = F.col("items")
    return receipts.filter(items.isNotNull() & ~items.isin(list(sentinels)))


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """The clean receipt table: rows with a card and a valid item count, date and amount parsed.

    One select and one filter, fused with the scan. Rows whose date or amount
    does not parse stay, with NULL there; nothing is deduplicated.
    """
    kept = drop_sentinel_items(receipts.filter(F.col("customer_id").isNotNull()))
    return kept.select(
        "ticket_id",
        "customer_id",
        parse_day_first_date("ticket_date").alias("ticket_date"),
        "channel",
        parse_decimal_comma("amount").alias("amount"),
        "items",
        "exported_at",
    )


def quarantine_receipts(receipts: DataFrame, sentinels: tuple[int, ...] = SENTINEL_ITEMS) -> DataFrame:
    """Receipts the cleaning rejects, raw columns plus a ``reason``.

    The first failing rule names the reason: ``null_customer``, then
    ``sentinel_items``, then ``null_items``. With :func:`clean_receipts` the
    rows account for every input row exactly once.
    """
    items = F.col("items")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(items.isin(list(sentinels)), F.lit("sentinel_items"))
        .when(items.isNull(), F.lit("null_items"))
    )
    return receipts.select(*RECEIPT_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def cleaning_audit(members: DataFrame, receipts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes or changes, per table: (table_name, rule, rows).

    Rules are evaluated in cleaning order and a removed row counts under the
    first rule that removes it. Each table is read once, in one aggregate.
    """
    fixed_flags = members.select(*MEMBER_COLUMNS).withColumn(
        "_age_replaced", (F.col("age") < AGE_MIN) | (F.col("age") > AGE_MAX)
    )
    means = channel_ages(replace_age_outliers(members.select(*MEMBER_COLUMNS)))
    fill = F.broadcast(means.select("signup_channel", F.col("age").alias("_fill_age")))
    table = broadcast_if_small(
        rules.select(F.col("source_name").alias("_src"), F.col("country_code").alias("_code")).dropDuplicates(["_src"])
    )
    m = fixed_flags.join(fill, "signup_channel", "left").join(table, F.col("country") == F.col("_src"), "left")
    channel_blank = _blank(F.col("signup_channel"))
    country_after = F.when(F.col("_src").isNotNull(), F.col("_code")).otherwise(F.col("country"))
    country_bad = _blank(country_after) | (country_after == MISSING_COUNTRY)
    alive1 = ~channel_blank
    alive2 = alive1 & ~country_bad
    member_counts = m.agg(
        F.count_if(F.coalesce(F.col("_age_replaced"), F.lit(False))).alias("age_replaced"),
        F.count_if(channel_blank).alias("channel_blank"),
        F.count_if(alive1 & F.col("age").isNull() & F.col("_fill_age").isNotNull()).alias("age_imputed"),
        F.count_if(alive1 & F.col("age").isNull() & F.col("_fill_age").isNull()).alias("age_still_null"),
        F.count_if(alive1 & country_bad).alias("country_blank"),
        F.count_if(alive2 & F.col("customer_id").isNull()).alias("id_null"),
        F.count_if(alive2 & F.col("customer_id").isNotNull()).alias("rows_kept"),
    )
    items = F.col("items")
    id_null = F.col("customer_id").isNull()
    items_bad = items.isNull() | items.isin(list(SENTINEL_ITEMS))
    kept = ~id_null & ~items_bad
    receipt_counts = receipts.agg(
        F.count_if(id_null).alias("id_null"),
        F.count_if(~id_null & items_bad).alias("items_bad"),
        F.count_if(kept & parse_day_first_date("ticket_date").isNull()).alias("date_unparsed"),
        F.count_if(kept & parse_decimal_comma("amount").isNull()).alias("amount_unparsed"),
        F.count_if(kept).alias("rows_kept"),
    )

    def _long(df: DataFrame, table_name: str) -> DataFrame:
        return df.unpivot([], df.columns, "rule", "rows").select(
            F.lit(table_name).alias("table_name"), "rule", F.col("rows").cast("long").alias("rows")
        )

    return _long(member_counts, "loyalty_members").unionByName(_long(receipt_counts, "receipts"))
