"""Reference SQL for the deterministic jobs, in DuckDB's dialect.

Each constant is a complete query over the raw tables registered as views
under their own names (loyalty_members, receipts, report_periods,
period_comparisons, country_rules). The tests run them in DuckDB and compare
with the Spark jobs. They state results plainly, with whole-table windows and
exact aggregates, which is fine for a test at small scale.
"""

from __future__ import annotations


def _parse_date(col: str) -> str:
    return (
        f"try_strptime(regexp_extract({col}, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), '%d/%m/%Y')::DATE"
    )


def _parse_amount(col: str) -> str:
    dotted = f"replace({col}, ',', '.')"
    return f"CASE WHEN regexp_full_match({dotted}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({dotted} AS DECIMAL(18,2)) END"


def _div_round_half_even(num: str, den: str) -> str:
    """Exact half-to-even rounding of integer num / positive integer den."""
    n = f"({num})::HUGEINT"
    d = f"({den})::HUGEINT"
    r = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {r}) // {d})"
    return (
        f"CASE WHEN {d} > 0 THEN {q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0) "
        f"THEN 1 ELSE 0 END END"
    )


CLEAN_CTES = f"""
m0 AS (SELECT customer_id, gender, age, signup_channel, signup_date, country FROM loyalty_members),
g AS (SELECT round_even(avg(age), 0)::INT AS g FROM m0),
m1 AS (
  SELECT m0.customer_id, m0.gender,
         CASE WHEN m0.age < 18 OR m0.age > 120 THEN g.g ELSE m0.age END AS age,
         m0.signup_channel, m0.signup_date, m0.country
  FROM m0, g),
ch AS (
  SELECT signup_channel, round_even(avg(age), 0)::INT AS fill
  FROM m1 WHERE signup_channel IN ('Tienda física', 'Tienda online') GROUP BY signup_channel),
m2 AS (
  SELECT m1.customer_id, m1.gender, coalesce(m1.age, ch.fill) AS age, m1.signup_channel,
         m1.signup_date, m1.country
  FROM m1 LEFT JOIN ch ON m1.signup_channel = ch.signup_channel
  WHERE m1.signup_channel IS NOT NULL AND m1.signup_channel <> ''),
m3 AS (
  SELECT m2.customer_id, m2.age, m2.signup_channel, m2.signup_date,
         CASE WHEN r.source_name IS NOT NULL THEN r.country_code ELSE m2.country END AS country
  FROM m2 LEFT JOIN country_rules r ON m2.country = r.source_name),
clean_members AS (
  SELECT customer_id, age, signup_channel, {_parse_date('signup_date')} AS signup_date, country
  FROM m3
  WHERE country IS NOT NULL AND country <> '' AND country <> 'NA' AND customer_id IS NOT NULL),
clean_receipts AS (
  SELECT ticket_id, customer_id, {_parse_date('ticket_date')} AS ticket_date, channel,
         {_parse_amount('amount')} AS amount, items, exported_at
  FROM receipts
  WHERE customer_id IS NOT NULL AND items IS NOT NULL AND items NOT IN (14942330, -14942330)),
sales AS (
  SELECT m.customer_id, m.age, m.signup_channel, m.signup_date, m.country,
         r.ticket_id, r.ticket_date, r.channel, r.amount, r.items
  FROM clean_members m JOIN clean_receipts r ON m.customer_id = r.customer_id),
tagged AS (
  SELECT p.period, p.start_date, p.end_date, s.*
  FROM sales s JOIN report_periods p ON s.ticket_date >= p.start_date AND s.ticket_date < p.end_date)
"""

HISTORY_CTES = CLEAN_CTES + """,
hist0 AS (
  SELECT customer_id, ticket_id, ticket_date, amount FROM sales
  WHERE ticket_date >= DATE '2021-01-01' AND ticket_date < DATE '2024-01-01'),
hist1 AS (
  SELECT *, date_trunc('month', ticket_date)::DATE AS month,
         lag(ticket_date) OVER w AS prev_d, lead(ticket_date) OVER w AS next_d
  FROM hist0
  WINDOW w AS (PARTITION BY customer_id ORDER BY ticket_date, ticket_id, amount NULLS FIRST)),
history AS (
  SELECT customer_id, ticket_id, ticket_date, amount, month,
         datediff('day', prev_d, ticket_date)::INT AS gap_days,
         CASE WHEN next_d IS NULL THEN NULL
              ELSE date_trunc('month', next_d)::DATE = (month + INTERVAL 1 MONTH)::DATE END AS next_month
  FROM hist1),
mean_gaps AS (SELECT customer_id, avg(gap_days) AS mean_gap FROM history GROUP BY customer_id)
"""

VALUE_CTES = CLEAN_CTES + """,
vrows AS (SELECT * FROM sales WHERE ticket_date >= DATE '2022-06-01' AND ticket_date < DATE '2023-06-01'),
cltv AS (
  SELECT customer_id, min(signup_date) AS signup_date,
         sum(amount)::DOUBLE / count(amount) AS avg_ticket,
         count(*) AS frequency, min(ticket_date) AS first_purchase, max(ticket_date) AS last_purchase,
         datediff('day', min(ticket_date), DATE '2023-05-31')::INT AS lifetime_days,
         datediff('day', min(ticket_date), DATE '2023-05-31') / 364.0 AS lifetime_years,
         sum(amount)::DOUBLE / count(amount) * count(*) * datediff('day', min(ticket_date), DATE '2023-05-31') / 364.0 AS cltv
  FROM vrows GROUP BY customer_id)
"""

SEGMENT_CTES = CLEAN_CTES + """,
feat AS (
  SELECT customer_id,
         datediff('day', max(ticket_date), DATE '2023-05-31')::INT AS recency_days,
         count(*) AS frequency,
         sum(amount)::DOUBLE AS total_spend,
         sum(amount)::DOUBLE / count(amount) * count(*) * datediff('day', min(ticket_date), DATE '2023-05-31') / 364.0 AS cltv
  FROM sales WHERE ticket_date >= DATE '2021-01-01' AND ticket_date < DATE '2024-01-01'
  GROUP BY customer_id),
complete AS (SELECT * FROM feat WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND total_spend IS NOT NULL),
st AS (
  SELECT avg(recency_days) AS mr, stddev_samp(recency_days) AS sr,
         avg(frequency) AS mf, stddev_samp(frequency) AS sf,
         avg(total_spend) AS ms, stddev_samp(total_spend) AS ss FROM complete),
scaled AS (
  SELECT c.customer_id,
         CASE WHEN sr <> 0 THEN (recency_days - mr) / sr END AS z_recency,
         CASE WHEN sf <> 0 THEN (frequency - mf) / sf END AS z_frequency,
         CASE WHEN ss <> 0 THEN (total_spend - ms) / ss END AS z_spend
  FROM complete c, st),
centres AS (
  SELECT cluster, (r - mr) / sr AS cr, (f - mf) / sf AS cf, (s - ms) / ss AS cs
  FROM (VALUES (1, 10.0, 30.0, 5000.0), (2, 30.0, 20.0, 800.0), (3, 90.0, 3.0, 150.0), (4, 700.0, 1.0, 40.0)) v(cluster, r, f, s), st),
dists AS (
  SELECT customer_id, cluster,
         (z_recency - cr) ^ 2 + (z_frequency - cf) ^ 2 + (z_spend - cs) ^ 2 AS d
  FROM scaled, centres),
assigned AS (
  SELECT customer_id, arg_min(cluster, (d, cluster)) AS cluster FROM dists GROUP BY customer_id),
labelled AS (
  SELECT customer_id, cluster,
         CASE cluster WHEN 1 THEN 'Premium' WHEN 2 THEN 'Frequent' WHEN 3 THEN 'Potential' WHEN 4 THEN 'Dormant' END AS segment
  FROM assigned)
"""

CLEAN_MEMBERS_SQL = "WITH " + CLEAN_CTES + " SELECT * FROM clean_members"
CLEAN_RECEIPTS_SQL = "WITH " + CLEAN_CTES + " SELECT * FROM clean_receipts"
BUILD_SALES_SQL = "WITH " + CLEAN_CTES + " SELECT * FROM sales"

AGE_FILL_VALUES_SQL = "WITH " + CLEAN_CTES + """
SELECT 'global' AS scope, g AS age FROM g
UNION ALL
SELECT s.scope, ch.fill AS age
FROM (VALUES ('store', 'Tienda física'), ('online', 'Tienda online')) s(scope, channel)
LEFT JOIN ch ON ch.signup_channel = s.channel
"""

MISSING_AGE_BY_CHANNEL_SQL = """
SELECT signup_channel, count(*) FILTER (WHERE age IS NULL) AS missing_ages, count(*) AS rows
FROM loyalty_members GROUP BY signup_channel
"""

REPLACE_AGE_OUTLIERS_SQL = "WITH " + CLEAN_CTES + " SELECT customer_id, gender, age, signup_channel, signup_date, country FROM m1"

IMPUTE_AGE_BY_CHANNEL_SQL = "WITH " + CLEAN_CTES + " SELECT customer_id, gender, age, signup_channel, signup_date, country FROM m2"

RECODE_COUNTRY_SQL = """
SELECT m.customer_id, m.gender, m.age, m.signup_channel, m.signup_date,
       CASE WHEN r.source_name IS NOT NULL THEN r.country_code ELSE m.country END AS country
FROM loyalty_members m LEFT JOIN country_rules r ON m.country = r.source_name
"""

DROP_SENTINEL_ITEMS_SQL = """
SELECT ticket_id, customer_id, ticket_date, channel, amount, items, exported_at FROM receipts
WHERE items IS NOT NULL AND items NOT IN (14942330, -14942330)
"""

PARSE_DAY_FIRST_DATES_SQL = f"""
SELECT ticket_id, exported_at, ticket_date AS raw_text, {_parse_date('ticket_date')} AS parsed FROM receipts
"""

PARSE_AMOUNTS_SQL = f"""
SELECT ticket_id, exported_at, amount AS raw_text, {_parse_amount('amount')} AS amount FROM receipts
"""

QUARANTINE_BAD_RECEIPTS_SQL = """
SELECT ticket_id, customer_id, ticket_date, channel, amount, items, exported_at,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN items IN (14942330, -14942330) THEN 'sentinel_items'
            ELSE 'null_items' END AS reason
FROM receipts
WHERE customer_id IS NULL OR items IS NULL OR items IN (14942330, -14942330)
"""

RECEIPT_CURRENT_STATE_SQL = """
SELECT ticket_id, customer_id, ticket_date, channel, amount, items, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM receipts)
WHERE rn = 1
"""

ENROLLED_CUSTOMERS_SQL = "WITH " + CLEAN_CTES + """
SELECT p.period, count(DISTINCT m.customer_id) AS enrolled
FROM report_periods p LEFT JOIN clean_members m
  ON m.signup_date >= p.start_date AND m.signup_date < p.end_date
GROUP BY p.period
"""

ACTIVE_CUSTOMERS_SQL = "WITH " + CLEAN_CTES + """
SELECT p.period, count(DISTINCT t.customer_id) AS active
FROM report_periods p LEFT JOIN tagged t
  ON t.period = p.period AND t.signup_date >= p.start_date AND t.signup_date < p.end_date
GROUP BY p.period
"""

_TICKET_STATS_SQL = "WITH " + CLEAN_CTES + f""",
sums AS (
  SELECT period, sum((amount * 100)::BIGINT) AS c, count(amount) AS n, sum(items * 100) AS i, count(items) AS ni
  FROM tagged GROUP BY period)
SELECT p.period,
       ({_div_round_half_even('c', 'n')})::DOUBLE / 100 AS average_ticket,
       ({_div_round_half_even('i', 'ni')})::DOUBLE / 100 AS units_per_ticket
FROM report_periods p LEFT JOIN sums USING (period)
"""

AVERAGE_TICKET_SQL = f"SELECT period, average_ticket FROM ({_TICKET_STATS_SQL})"
UNITS_PER_TICKET_SQL = f"SELECT period, units_per_ticket FROM ({_TICKET_STATS_SQL})"

SPEND_BY_CHANNEL_CTES = CLEAN_CTES + """,
scoped AS (
  SELECT period, 'all' AS scope, customer_id, amount FROM tagged
  UNION ALL
  SELECT period, CASE channel WHEN 'Tienda física' THEN 'store' ELSE 'online' END, customer_id, amount
  FROM tagged WHERE channel IN ('Tienda física', 'Tienda online')),
per_customer AS (
  SELECT period, scope, customer_id, sum(amount)::DOUBLE / count(amount) AS m
  FROM scoped GROUP BY period, scope, customer_id),
spend AS (SELECT period, scope, round_even(avg(m), 2) AS spend_per_customer FROM per_customer GROUP BY period, scope),
grid AS (SELECT p.period, s.scope FROM report_periods p, (VALUES ('all'), ('store'), ('online')) s(scope))
"""

SPEND_PER_CUSTOMER_BY_CHANNEL_SQL = "WITH " + SPEND_BY_CHANNEL_CTES + """
SELECT grid.period, grid.scope, spend.spend_per_customer FROM grid LEFT JOIN spend USING (period, scope)
"""

SPEND_PER_CUSTOMER_SQL = f"SELECT period, spend_per_customer FROM ({SPEND_PER_CUSTOMER_BY_CHANNEL_SQL}) WHERE scope = 'all'"

PERIOD_KPI_TABLE_SQL = f"""
SELECT e.period, e.enrolled, a.active, t.average_ticket, t.units_per_ticket,
       s_all.spend_per_customer AS spend_per_customer,
       s_store.spend_per_customer AS spend_store,
       s_online.spend_per_customer AS spend_online
FROM ({ENROLLED_CUSTOMERS_SQL}) e
JOIN ({ACTIVE_CUSTOMERS_SQL}) a USING (period)
JOIN ({_TICKET_STATS_SQL}) t USING (period)
LEFT JOIN ({SPEND_PER_CUSTOMER_BY_CHANNEL_SQL}) s_all ON s_all.period = e.period AND s_all.scope = 'all'
LEFT JOIN ({SPEND_PER_CUSTOMER_BY_CHANNEL_SQL}) s_store ON s_store.period = e.period AND s_store.scope = 'store'
LEFT JOIN ({SPEND_PER_CUSTOMER_BY_CHANNEL_SQL}) s_online ON s_online.period = e.period AND s_online.scope = 'online'
"""

YOY_KPI_REPORT_SQL = f"""
WITH k AS ({PERIOD_KPI_TABLE_SQL}),
long AS (
  SELECT period, 'enrolled' AS kpi, enrolled::DOUBLE AS v FROM k
  UNION ALL SELECT period, 'active', active::DOUBLE FROM k
  UNION ALL SELECT period, 'average_ticket', average_ticket FROM k
  UNION ALL SELECT period, 'units_per_ticket', units_per_ticket FROM k
  UNION ALL SELECT period, 'spend_per_customer', spend_per_customer FROM k),
pairs AS (
  SELECT c.base_period, c.period, b.kpi, b.v AS base_value, cur.v AS value,
         round(b.v * 100)::BIGINT AS bc, round(cur.v * 100)::BIGINT AS vc
  FROM (SELECT DISTINCT base_period, period FROM period_comparisons) c
  JOIN long b ON b.period = c.base_period
  LEFT JOIN long cur ON cur.period = c.period AND cur.kpi = b.kpi)
SELECT kpi, base_period, period, base_value, value,
       CASE WHEN bc <> 0 AND vc IS NOT NULL THEN
         ({_div_round_half_even('(vc - bc) * 10000 * sign(bc)', 'abs(bc)')})::DOUBLE / 100 END AS pct_change
FROM pairs
"""


def _summary_sql(column: str) -> str:
    return "WITH " + CLEAN_CTES + f""",
stacked AS (
  SELECT period, {column}::DOUBLE AS x FROM tagged
  UNION ALL SELECT 'all', {column}::DOUBLE FROM sales)
SELECT period, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM stacked GROUP BY period
"""


AMOUNT_SUMMARY_SQL = _summary_sql("amount")
ITEMS_SUMMARY_SQL = _summary_sql("items")

AMOUNT_SUMMARY_WIDE_SQL = f"""
WITH s AS ({AMOUNT_SUMMARY_SQL}),
long AS (
  SELECT period, 'min' AS statistic, min AS v FROM s
  UNION ALL SELECT period, 'q1', q1 FROM s
  UNION ALL SELECT period, 'median', median FROM s
  UNION ALL SELECT period, 'mean', mean FROM s
  UNION ALL SELECT period, 'q3', q3 FROM s
  UNION ALL SELECT period, 'max', max FROM s)
SELECT st.statistic,
       max(v) FILTER (WHERE period = 'all') AS all_dates,
       max(v) FILTER (WHERE period = '2021') AS p2021,
       max(v) FILTER (WHERE period = '2022') AS p2022,
       max(v) FILTER (WHERE period = '2023') AS p2023,
       max(v) FILTER (WHERE period = '2021_05') AS p2021_05,
       max(v) FILTER (WHERE period = '2022_05') AS p2022_05
FROM (VALUES ('min'), ('q1'), ('median'), ('mean'), ('q3'), ('max')) st(statistic)
LEFT JOIN long USING (statistic)
GROUP BY st.statistic
"""

MONTHLY_REVENUE_SQL = "WITH " + CLEAN_CTES + """
SELECT period, month(ticket_date)::INT AS month, sum(amount)::DECIMAL(18,2) AS revenue
FROM tagged GROUP BY period, month(ticket_date)
"""

RETURNS_SUMMARY_SQL = "WITH " + CLEAN_CTES + """,
scoped AS (
  SELECT period, 'all' AS scope, amount FROM tagged
  UNION ALL
  SELECT period, CASE channel WHEN 'Tienda física' THEN 'store' ELSE 'online' END, amount
  FROM tagged WHERE channel IN ('Tienda física', 'Tienda online')),
sums AS (
  SELECT p.period, s.scope, count(amount) AS tickets, count(*) FILTER (amount < 0) AS returns,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(18,2) AS sold,
    coalesce(-sum(amount) FILTER (amount < 0), 0)::DECIMAL(18,2) AS returned
  FROM report_periods p CROSS JOIN (VALUES ('all'), ('store'), ('online')) s(scope)
  LEFT JOIN scoped ON scoped.period = p.period AND scoped.scope = s.scope GROUP BY p.period, s.scope)
SELECT period, scope, tickets, returns, returns * 100.0::DOUBLE / nullif(tickets, 0) AS return_share,
  sold, returned, returned::DOUBLE * 100 / nullif(sold, 0)::DOUBLE AS returned_share FROM sums
"""

WALK_IN_CARD_SHARE_SQL = "WITH " + CLEAN_CTES + """,
sums AS (
  SELECT p.period, count(*) FILTER (t.customer_id = 10000001) AS tickets,
    coalesce(sum(amount) FILTER (t.customer_id = 10000001), 0)::DECIMAL(18,2) AS revenue,
    count(t.period) AS all_tickets, sum(amount) AS all_revenue
  FROM report_periods p LEFT JOIN tagged t ON t.period = p.period GROUP BY p.period)
SELECT period, tickets, revenue, tickets * 100.0::DOUBLE / nullif(all_tickets, 0) AS ticket_share,
  revenue::DOUBLE * 100 / nullif(all_revenue, 0)::DOUBLE AS revenue_share FROM sums
"""

SPEND_REPORT_SQL = "WITH " + CLEAN_CTES + """,
slice AS (SELECT * FROM sales WHERE ticket_date >= DATE '2022-01-01' AND ticket_date < DATE '2023-01-01'),
scoped AS (
  SELECT 'all' AS scope, customer_id, amount FROM slice
  UNION ALL
  SELECT CASE channel WHEN 'Tienda física' THEN 'store' ELSE 'online' END, customer_id, amount
  FROM slice WHERE channel IN ('Tienda física', 'Tienda online')),
per_customer AS (SELECT scope, customer_id, sum(amount)::DOUBLE / count(amount) AS m FROM scoped GROUP BY scope, customer_id),
spend AS (SELECT scope, round_even(avg(m), 2) AS value FROM per_customer GROUP BY scope)
SELECT s.scope, spend.value FROM (VALUES ('all'), ('store'), ('online')) s(scope) LEFT JOIN spend USING (scope)
"""

COHORT_TICKETS_SQL = "WITH " + CLEAN_CTES + """
SELECT customer_id, ticket_id, ticket_date,
       CASE WHEN year(signup_date) < 2021 THEN 'old' ELSE year(signup_date)::VARCHAR END AS cohort
FROM sales WHERE year(signup_date) <= 2023
"""

COHORT_TO_DATE_SQL = "WITH " + CLEAN_CTES + """
SELECT customer_id, ticket_id, signup_date, ticket_date FROM sales
WHERE signup_date >= DATE '2022-01-01' AND ticket_date < DATE '2022-06-01'
"""

STACK_YEARS_SQL = "WITH " + CLEAN_CTES + """
SELECT customer_id, ticket_id, ticket_date, amount, year(ticket_date)::INT AS year FROM sales
WHERE ticket_date >= DATE '2021-01-01' AND ticket_date < DATE '2024-01-01'
"""

RECURRENCE_HISTORY_SQL = "WITH " + HISTORY_CTES + " SELECT * FROM history"
PURCHASE_GAPS_SQL = "WITH " + HISTORY_CTES + " SELECT customer_id, ticket_id, ticket_date, gap_days FROM history"
NEXT_MONTH_FLAG_SQL = "WITH " + HISTORY_CTES + " SELECT customer_id, ticket_id, ticket_date, month, next_month FROM history"
REPURCHASE_RATE_SQL = "WITH " + HISTORY_CTES + " SELECT month, avg(next_month::INT) AS rate FROM history GROUP BY month"
MEAN_GAP_PER_CUSTOMER_SQL = "WITH " + HISTORY_CTES + " SELECT * FROM mean_gaps"
MEAN_GAP_PER_CUSTOMER_YEAR_SQL = "WITH " + HISTORY_CTES + """
SELECT customer_id, year(ticket_date)::INT AS year, avg(gap_days) AS mean_gap FROM history GROUP BY customer_id, year(ticket_date)
"""
GAP_PERCENTILE_SQL = "WITH " + HISTORY_CTES + " SELECT quantile_cont(mean_gap, 0.75) AS p75 FROM mean_gaps"
GAP_HISTOGRAM_SQL = "WITH " + HISTORY_CTES + """,
v AS (SELECT mean_gap::DOUBLE AS x FROM mean_gaps WHERE mean_gap IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 20.0 AS raw FROM v),
e0 AS (SELECT *, floor(log10(raw))::INT AS e0 FROM r WHERE hi > lo),
e1 AS (SELECT *, CASE WHEN raw / pow(10, e0) >= 10 THEN e0 + 1 WHEN raw / pow(10, e0) < 1 THEN e0 - 1 ELSE e0 END AS e FROM e0),
sc AS (
  SELECT lo, hi, e,
         CASE WHEN raw / pow(10, e) <= 1.4 THEN 1 WHEN raw / pow(10, e) <= 2.8 THEN 2
              WHEN raw / pow(10, e) <= 7 THEN 5 ELSE 10 END AS fac
  FROM e1
),
ks AS (
  SELECT sc.*, k,
         CASE WHEN e < 0 THEN (k * fac)::DOUBLE / pow(10, -e) ELSE (k * fac)::DOUBLE * pow(10, e) END AS edge
  FROM sc, range(
    (floor(lo / (CASE WHEN e < 0 THEN fac / pow(10, -e) ELSE fac * pow(10, e) END)) - 2)::BIGINT,
    (ceil(hi / (CASE WHEN e < 0 THEN fac / pow(10, -e) ELSE fac * pow(10, e) END)) + 3)::BIGINT
  ) t(k)
),
bounds AS (SELECT max(k) FILTER (WHERE edge <= lo) AS k0, min(k) FILTER (WHERE edge >= hi) AS k1 FROM ks),
bins AS (
  SELECT a.k, a.edge AS bin_low, b.edge AS bin_high, a.k = bounds.k0 AS first_bin
  FROM ks a JOIN ks b ON b.k = a.k + 1, bounds
  WHERE a.k >= bounds.k0 AND a.k < bounds.k1
)
SELECT bin_low, bin_high,
       (SELECT count(*) FROM v WHERE (x > bin_low AND x <= bin_high) OR (first_bin AND x = bin_low)) AS count
FROM bins
UNION ALL
SELECT lo, hi, n FROM r WHERE hi = lo
"""

SORTED_HISTORY_HEAD_SQL = "WITH " + HISTORY_CTES + """
SELECT * FROM history ORDER BY customer_id, ticket_date, ticket_id, amount NULLS FIRST LIMIT 6
"""

GAP_BOXPLOT_SQL = "WITH " + HISTORY_CTES + """,
gaps AS (SELECT gap_days AS g FROM history WHERE gap_days IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median, quantile_cont(g, 0.75) AS q3 FROM gaps),
w AS (
  SELECT min(g) FILTER (WHERE g >= q1 - 1.5 * (q3 - q1)) AS lw, max(g) FILTER (WHERE g <= q3 + 1.5 * (q3 - q1)) AS uw
  FROM gaps, q)
SELECT n, q1, median, q3, lw::INT AS lower_whisker, uw::INT AS upper_whisker,
       (SELECT count(*) FROM gaps, w WHERE g < lw OR g > uw) AS outliers,
       (SELECT count(DISTINCT g) FROM gaps, w WHERE g < lw OR g > uw) AS distinct_outliers
FROM q, w
"""

HISTORY_PROFILE_SQL = "WITH " + HISTORY_CTES + """,
long AS (
  SELECT 'amount' AS column_name, amount::DOUBLE AS v FROM history
  UNION ALL SELECT 'gap_days', gap_days::DOUBLE FROM history
  UNION ALL SELECT 'ticket_date', (ticket_date - DATE '1970-01-01')::DOUBLE FROM history),
s AS (
  SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
         quantile_cont(v, 0.75) AS q3, max(v) AS max, count(*) FILTER (WHERE v IS NULL)::DOUBLE AS nulls
  FROM long GROUP BY column_name)
SELECT column_name, 'min' AS statistic, min AS value FROM s
UNION ALL SELECT column_name, 'q1', q1 FROM s
UNION ALL SELECT column_name, 'median', median FROM s
UNION ALL SELECT column_name, 'mean', mean FROM s
UNION ALL SELECT column_name, 'q3', q3 FROM s
UNION ALL SELECT column_name, 'max', max FROM s
UNION ALL SELECT column_name, 'nulls', nulls FROM s
UNION ALL SELECT 'next_month', 'true', count(*) FILTER (WHERE next_month)::DOUBLE FROM history
UNION ALL SELECT 'next_month', 'false', count(*) FILTER (WHERE NOT next_month)::DOUBLE FROM history
UNION ALL SELECT 'next_month', 'nulls', count(*) FILTER (WHERE next_month IS NULL)::DOUBLE FROM history
"""

RECURRENCE_REPORT_YEAR_SQL = "WITH " + CLEAN_CTES + """,
y AS (SELECT customer_id, ticket_id, ticket_date, amount FROM sales WHERE ticket_date >= DATE '2022-01-01' AND ticket_date < DATE '2023-01-01'),
o AS (
  SELECT date_trunc('month', ticket_date)::DATE AS month,
         lead(ticket_date) OVER (PARTITION BY customer_id ORDER BY ticket_date, ticket_id) AS next_d
  FROM y)
SELECT month, avg(CASE WHEN next_d IS NULL THEN NULL
                       ELSE (date_trunc('month', next_d)::DATE = (month + INTERVAL 1 MONTH)::DATE)::INT END) AS rate
FROM o GROUP BY month
"""

MEAN_GAP_ALL_DATES_SQL = "WITH " + CLEAN_CTES + """,
o AS (
  SELECT customer_id, datediff('day', lag(ticket_date) OVER (PARTITION BY customer_id ORDER BY ticket_date, ticket_id), ticket_date) AS gap
  FROM sales WHERE ticket_date IS NOT NULL)
SELECT customer_id, count(*) AS tickets, avg(gap) AS mean_gap FROM o GROUP BY customer_id
"""

CLTV_REPORT_SQL = "WITH " + VALUE_CTES + """
SELECT customer_id, signup_date, avg_ticket, frequency, first_purchase, last_purchase, lifetime_years, cltv FROM cltv
"""
CUSTOMER_AVG_TICKET_SQL = "WITH " + VALUE_CTES + " SELECT customer_id, avg_ticket FROM cltv"
CUSTOMER_FREQUENCY_SQL = "WITH " + VALUE_CTES + " SELECT customer_id, frequency FROM cltv"
CUSTOMER_LIFETIME_SQL = "WITH " + VALUE_CTES + """
SELECT customer_id, first_purchase, last_purchase, lifetime_days, lifetime_years FROM cltv
"""
CLTV_PER_TICKET_ROWS_SQL = "WITH " + VALUE_CTES + """
SELECT v.customer_id, v.signup_date, c.avg_ticket, c.frequency, c.lifetime_years, c.cltv
FROM vrows v LEFT JOIN cltv c ON v.customer_id = c.customer_id
"""

CLTV_BOTH_WINDOWS_SQL = "WITH " + CLEAN_CTES + """,
w AS (
  SELECT customer_id, 'a' AS win, ticket_date, amount FROM sales WHERE ticket_date >= DATE '2021-06-01' AND ticket_date < DATE '2022-06-01'
  UNION ALL
  SELECT customer_id, 'b', ticket_date, amount FROM sales WHERE ticket_date >= DATE '2022-06-01' AND ticket_date < DATE '2023-06-01'),
c AS (
  SELECT customer_id, win,
         sum(amount)::DOUBLE / count(amount) * count(*) * datediff('day', min(ticket_date), DATE '2023-05-31') / 364.0 AS cltv
  FROM w GROUP BY customer_id, win)
SELECT customer_id, max(cltv) FILTER (WHERE win = 'a') AS cltv_a, max(cltv) FILTER (WHERE win = 'b') AS cltv_b
FROM c GROUP BY customer_id
"""

CUSTOMER_360_SQL = "WITH " + VALUE_CTES + """,
base AS (
  SELECT customer_id, count(*) AS tickets,
         count(*) FILTER (WHERE channel = 'Tienda física') AS store_tickets,
         count(*) FILTER (WHERE channel = 'Tienda online') AS online_tickets,
         sum(amount)::DOUBLE AS total_spend, min(ticket_date) AS first_purchase, max(ticket_date) AS last_purchase
  FROM sales GROUP BY customer_id),
o AS (
  SELECT customer_id, datediff('day', lag(ticket_date) OVER (PARTITION BY customer_id ORDER BY ticket_date, ticket_id), ticket_date) AS gap
  FROM sales WHERE ticket_date IS NOT NULL),
gm AS (SELECT customer_id, avg(gap) AS mean_gap FROM o GROUP BY customer_id)
SELECT b.*, gm.mean_gap, c.cltv FROM base b LEFT JOIN gm USING (customer_id) LEFT JOIN cltv c USING (customer_id)
"""

RFM_FEATURES_SQL = "WITH " + SEGMENT_CTES + " SELECT * FROM feat"
SCALE_FEATURES_SQL = "WITH " + SEGMENT_CTES + " SELECT * FROM scaled"
ASSIGN_CLUSTERS_SQL = "WITH " + SEGMENT_CTES + " SELECT customer_id, cluster FROM assigned"
LABEL_SEGMENTS_SQL = "WITH " + SEGMENT_CTES + " SELECT * FROM labelled"
SEGMENT_SIZES_SQL = "WITH " + SEGMENT_CTES + """
SELECT segment, count(*) AS customers, round_even(count(*) * 100.0 / (SELECT count(*) FROM labelled), 1) AS share
FROM labelled GROUP BY segment
"""
SEGMENT_MEDIAN_CLTV_SQL = "WITH " + SEGMENT_CTES + """
SELECT l.segment, median(f.cltv) AS median_cltv FROM labelled l LEFT JOIN feat f USING (customer_id) GROUP BY l.segment
"""
SEGMENT_POINTS_SQL = "WITH " + SEGMENT_CTES + """
SELECT l.customer_id, l.segment, f.recency_days, f.total_spend, ln(f.frequency) AS log_frequency
FROM labelled l JOIN feat f USING (customer_id) WHERE f.total_spend BETWEEN 0 AND 1000
"""

CLEANING_AUDIT_SQL = "WITH " + CLEAN_CTES + """,
flags AS (
  SELECT m0.*, (m0.age < 18 OR m0.age > 120) AS replaced,
         (m0.signup_channel IS NULL OR m0.signup_channel = '') AS ch_blank,
         ch.fill,
         CASE WHEN r.source_name IS NOT NULL THEN r.country_code ELSE m0.country END AS country2
  FROM m0 LEFT JOIN ch ON m0.signup_channel = ch.signup_channel
  LEFT JOIN country_rules r ON m0.country = r.source_name),
f2 AS (SELECT *, (country2 IS NULL OR country2 = '' OR country2 = 'NA') AS c_bad FROM flags),
rc AS (
  SELECT *, customer_id IS NULL AS idn, (items IS NULL OR items IN (14942330, -14942330)) AS ib FROM receipts)
SELECT 'loyalty_members' AS table_name, 'age_replaced' AS rule, count(*) FILTER (WHERE replaced) AS rows FROM f2
UNION ALL SELECT 'loyalty_members', 'channel_blank', count(*) FILTER (WHERE ch_blank) FROM f2
UNION ALL SELECT 'loyalty_members', 'age_imputed', count(*) FILTER (WHERE NOT ch_blank AND age IS NULL AND fill IS NOT NULL) FROM f2
UNION ALL SELECT 'loyalty_members', 'age_still_null', count(*) FILTER (WHERE NOT ch_blank AND age IS NULL AND fill IS NULL) FROM f2
UNION ALL SELECT 'loyalty_members', 'country_blank', count(*) FILTER (WHERE NOT ch_blank AND c_bad) FROM f2
UNION ALL SELECT 'loyalty_members', 'id_null', count(*) FILTER (WHERE NOT ch_blank AND NOT c_bad AND customer_id IS NULL) FROM f2
UNION ALL SELECT 'loyalty_members', 'rows_kept', count(*) FILTER (WHERE NOT ch_blank AND NOT c_bad AND customer_id IS NOT NULL) FROM f2
UNION ALL SELECT 'receipts', 'id_null', count(*) FILTER (WHERE idn) FROM rc
UNION ALL SELECT 'receipts', 'items_bad', count(*) FILTER (WHERE NOT idn AND ib) FROM rc
UNION ALL SELECT 'receipts', 'date_unparsed', count(*) FILTER (WHERE NOT idn AND NOT ib AND """ + _parse_date("ticket_date") + """ IS NULL) FROM rc
UNION ALL SELECT 'receipts', 'amount_unparsed', count(*) FILTER (WHERE NOT idn AND NOT ib AND """ + _parse_amount("amount") + """ IS NULL) FROM rc
UNION ALL SELECT 'receipts', 'rows_kept', count(*) FILTER (WHERE NOT idn AND NOT ib) FROM rc
"""

SALES_MONTH_REFRESH_SQL = "WITH " + CLEAN_CTES + """
SELECT date_trunc('month', r.ticket_date)::DATE AS month, count(*) AS sales_rows,
       count(*) FILTER (r.exported_at >= TIMESTAMP '2023-05-01') AS new_rows, coalesce(sum(r.amount), 0)::DECIMAL(18,2) AS revenue
FROM clean_members m JOIN clean_receipts r ON m.customer_id = r.customer_id GROUP BY 1
"""

FIRST_SIGNUP_CTES = """,
firsts AS (SELECT customer_id, min(signup_date) AS signed FROM clean_members GROUP BY customer_id HAVING min(signup_date) IS NOT NULL)
"""

COHORT_RETENTION_SQL = "WITH " + CLEAN_CTES + FIRST_SIGNUP_CTES + """,
sizes AS (SELECT date_trunc('month', signed)::DATE AS cohort, count(*) AS members FROM firsts GROUP BY 1),
bought AS (
  SELECT date_trunc('month', f.signed)::DATE AS cohort, datediff('month', f.signed, s.ticket_date)::INT AS months_since, count(DISTINCT s.customer_id) AS buyers
  FROM sales s JOIN firsts f ON s.customer_id = f.customer_id WHERE datediff('month', f.signed, s.ticket_date) >= 0 GROUP BY 1, 2)
SELECT b.cohort, months_since, members, buyers, buyers / members AS retention FROM bought b JOIN sizes z ON b.cohort = z.cohort
"""

REPURCHASE_RATE_BY_COHORT_SQL = "WITH " + HISTORY_CTES + FIRST_SIGNUP_CTES + """,
named AS (SELECT customer_id, CASE WHEN year(signed) < 2021 THEN 'old' ELSE year(signed)::VARCHAR END AS cohort FROM firsts WHERE year(signed) <= 2023)
SELECT month, cohort, count(next_month) AS flags, avg(next_month::INT) AS rate
FROM history h JOIN named n ON h.customer_id = n.customer_id GROUP BY month, cohort
"""

CHANNEL_SWITCHERS_SQL = "WITH " + CLEAN_CTES + """
SELECT period, customer_id, count(*) FILTER (channel = 'Tienda física') AS store_tickets, count(*) FILTER (channel = 'Tienda online') AS online_tickets,
       avg(amount::DOUBLE) FILTER (channel = 'Tienda física') AS store_average, avg(amount::DOUBLE) FILTER (channel = 'Tienda online') AS online_average
FROM tagged WHERE amount IS NOT NULL GROUP BY period, customer_id HAVING store_tickets > 0 AND online_tickets > 0
"""


def _counted_once(source: str, prefix: str) -> str:
    rounded = _div_round_half_even("sum((amount * 100)::BIGINT)", "count(amount)")
    return (
        f"SELECT p.period, count(s.customer_id) AS {prefix}tickets, coalesce(sum(amount), 0)::DECIMAL(18,2) AS {prefix}revenue, ({rounded}) / 100 AS {prefix}average_ticket "
        f"FROM report_periods p LEFT JOIN {source} s ON s.ticket_date >= p.start_date AND s.ticket_date < p.end_date GROUP BY p.period"
    )


DOUBLE_COUNT_IMPACT_SQL = "WITH " + CLEAN_CTES + f""",
latest AS ({RECEIPT_CURRENT_STATE_SQL}),
single AS (
  SELECT customer_id, {_parse_date('ticket_date')} AS ticket_date, {_parse_amount('amount')} AS amount FROM latest
  WHERE items IS NOT NULL AND items NOT IN (14942330, -14942330) AND customer_id IN (SELECT customer_id FROM clean_members))
SELECT * FROM ({_counted_once('sales', '')}) JOIN ({_counted_once('single', 'single_')}) USING (period)
"""

GAP_SUMMARY_YEAR_SQL = "WITH " + CLEAN_CTES + """,
h AS (
  SELECT customer_id, datediff('day', lag(ticket_date) OVER (PARTITION BY customer_id ORDER BY ticket_date, ticket_id), ticket_date) AS g
  FROM sales WHERE ticket_date >= DATE '2022-01-01' AND ticket_date < DATE '2023-01-01'),
vals AS (SELECT 'gap_days' AS measure, g::DOUBLE AS v FROM h UNION ALL SELECT 'mean_gap', avg(g) FROM h GROUP BY customer_id),
q AS (
  SELECT measure, count(v) AS n, count(*) - count(v) AS nulls, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max
  FROM vals GROUP BY measure),
w AS (SELECT min(g) FILTER (g >= q1 - 1.5 * (q3 - q1)) AS lw, max(g) FILTER (g <= q3 + 1.5 * (q3 - q1)) AS uw FROM h, q WHERE measure = 'gap_days')
SELECT q.*, CASE WHEN measure = 'gap_days' THEN lw END::INT AS lower_whisker, CASE WHEN measure = 'gap_days' THEN uw END::INT AS upper_whisker,
       CASE WHEN measure = 'gap_days' THEN (SELECT count(*) FROM h, w WHERE g < lw OR g > uw) END AS outliers
FROM q, w
"""

SALES_CUBE_SQL = "WITH " + CLEAN_CTES + """,
s AS (SELECT date_trunc('month', ticket_date)::DATE AS month, country, signup_channel, channel, amount, customer_id FROM sales)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(signup_channel) = 0 THEN 'signup_channel' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS level,
       month, country, signup_channel, channel, count(*) AS tickets, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (month, country, signup_channel, channel) HAVING count(*) > 0
"""

REVENUE_RESTATEMENT_SQL = "WITH " + CLEAN_CTES + """,
ends AS (SELECT DISTINCT last_day(exported_at::DATE) AS reported_at FROM receipts WHERE exported_at IS NOT NULL),
known AS (
  SELECT e.reported_at, r.* FROM ends e JOIN receipts r ON r.exported_at::DATE <= e.reported_at
  QUALIFY row_number() OVER (PARTITION BY e.reported_at, r.ticket_id ORDER BY r.exported_at DESC) = 1),
valid AS (
  SELECT reported_at, date_trunc('month', """ + _parse_date("ticket_date") + """)::DATE AS purchase_month, """ + _parse_amount("amount") + """ AS amount
  FROM known WHERE items IS NOT NULL AND items NOT IN (14942330, -14942330) AND customer_id IN (SELECT customer_id FROM clean_members)),
months AS (SELECT DISTINCT purchase_month FROM valid WHERE purchase_month IS NOT NULL),
figures AS (
  SELECT m.purchase_month, e.reported_at, count(v.reported_at) AS tickets, coalesce(sum(v.amount), 0)::DECIMAL(18,2) AS revenue
  FROM months m CROSS JOIN ends e LEFT JOIN valid v ON v.purchase_month = m.purchase_month AND v.reported_at = e.reported_at GROUP BY 1, 2),
steps AS (
  SELECT *, tickets - lag(tickets, 1, 0) OVER w AS more, (revenue - lag(revenue, 1, 0) OVER w)::DECIMAL(18,2) AS revenue_change
  FROM figures WINDOW w AS (PARTITION BY purchase_month ORDER BY reported_at))
SELECT purchase_month, reported_at, tickets, revenue, revenue_change FROM steps WHERE more <> 0 OR revenue_change <> 0
"""

REPURCHASE_CURVE_SQL = "WITH " + CLEAN_CTES + """,
bought AS (SELECT DISTINCT customer_id, ticket_date FROM sales WHERE ticket_date BETWEEN DATE '2021-01-01' AND DATE '2023-05-31'),
waits AS (
  SELECT lead(ticket_date) OVER w IS NOT NULL AS ended, datediff('day', ticket_date, coalesce(lead(ticket_date) OVER w, DATE '2023-05-31')) AS days
  FROM bought WINDOW w AS (PARTITION BY customer_id ORDER BY ticket_date)),
lengths AS (SELECT days, count(*) AS returned FROM waits WHERE ended GROUP BY days),
risk AS (SELECT l.days, count(*) AS waiting, any_value(l.returned) AS returned FROM lengths l JOIN waits w ON w.days >= l.days GROUP BY l.days)
SELECT days::INT AS days, waiting, returned, product(1 - returned / waiting) OVER (ORDER BY days) AS away FROM risk
"""
