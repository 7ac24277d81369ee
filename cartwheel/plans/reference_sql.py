"""Reference SQL (DuckDB dialect) stating what the marts return.

Each constant is an independent statement of one job's result over the input
tables registered as views under their own names (``event_export``,
``export_shards``, ``load_requests`` and so on). Tests run them in DuckDB and compare
with the Spark jobs. Money uses decimals; rounded divisions use integer
arithmetic, because DuckDB divides decimals in floating point.
"""

# Default ingest range of the marts.
RANGE_START = "20201101"
RANGE_END = "20210131"


def _whole_export(sql: str) -> str:
    """The same statement over all days of the export."""
    return sql.replace(f"event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'", "true")


def _money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(28,10))"


def _round2(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def _round_div(num: str, den: str) -> str:
    """round(num / den, 2) half away from zero, for a non-negative decimal num."""
    return (
        f"CASE WHEN coalesce({den}, 0) = 0 THEN NULL ELSE CAST((2 * CAST(({num}) * 10000000000 AS HUGEINT)"
        f" + CAST({den} AS HUGEINT) * 100000000) // (2 * CAST({den} AS HUGEINT) * 100000000) AS DOUBLE) / 100.0 END"
    )


def _pct(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) half away from zero for non-negative counts."""
    return (
        f"CASE WHEN coalesce({whole}, 0) = 0 THEN NULL ELSE CAST((2 * 10000 * CAST({part} AS HUGEINT)"
        f" + CAST({whole} AS HUGEINT)) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100.0 END"
    )


def _raw_events(where: str) -> str:
    """Flattened raw rows (all columns but the load time) of the export rows meeting ``where``."""
    return f"""
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
  (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id,
  (list_filter(event_params, lambda p: p.key = 'session_engaged'))[1].value.string_value AS session_engaged,
  traffic_source.source AS traffic_source, traffic_source.medium AS traffic_medium,
  ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue,
  ecommerce.refund_value AS refund_value, ecommerce.tax_value AS tax_value,
  ecommerce.shipping_value AS shipping_value, device.category AS device_category,
  device.operating_system AS operating_system, geo.country AS country
FROM event_export WHERE {where}
"""


RAW_EVENTS_SQL = _raw_events(f"event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'")
PREVIOUS_DAY_RAW_EVENTS_SQL = _raw_events("event_date = '20210115'")
REBUILT_RAW_EVENTS_SQL = _raw_events(
    "event_date IN (SELECT substr(table_name, 8) FROM export_shards WHERE regexp_matches(table_name, '^events_[0-9]{8}$'))"
)
ALL_RAW_EVENTS_SQL = _raw_events("true")

STAGED_EVENTS_SQL = f"""
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, event_timestamp, event_name,
  user_pseudo_id, session_id, coalesce(session_engaged = '1', false) AS session_engaged,
  traffic_source, traffic_medium, nullif(transaction_id, '(not set)') AS transaction_id,
  coalesce(purchase_revenue, 0) AS purchase_revenue, coalesce(refund_value, 0) AS refund_value,
  coalesce(tax_value, 0) AS tax_value, coalesce(shipping_value, 0) AS shipping_value,
  device_category, country, user_pseudo_id || '_' || CAST(event_timestamp AS VARCHAR) AS order_key
FROM ({RAW_EVENTS_SQL})
"""

STG_EVENTS_SQL = f"""
SELECT event_date, event_timestamp, event_name, user_pseudo_id, session_id, session_engaged,
  traffic_source, traffic_medium, transaction_id, purchase_revenue, refund_value, tax_value,
  shipping_value, device_category, country, order_key
FROM ({STAGED_EVENTS_SQL})
"""

DAILY_METRICS_SQL = f"""
WITH stg AS ({STAGED_EVENTS_SQL}),
p AS (SELECT * FROM stg WHERE event_name = 'purchase'),
rev AS (
  SELECT event_date, sum({_money('purchase_revenue')}) AS g, sum({_money('refund_value')}) AS r,
         count(DISTINCT order_key) AS o
  FROM p GROUP BY event_date),
firsts AS (SELECT user_pseudo_id, min(event_date) AS f FROM p WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
cust AS (
  SELECT p.event_date, count(DISTINCT p.user_pseudo_id) AS u,
         count(DISTINCT CASE WHEN p.event_date = f.f THEN p.user_pseudo_id END) AS n,
         count(DISTINCT CASE WHEN p.event_date > f.f THEN p.user_pseudo_id END) AS ret
  FROM p JOIN firsts f USING (user_pseudo_id) GROUP BY 1),
sess AS (
  SELECT event_date, count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                                THEN (user_pseudo_id, session_id) END) AS s
  FROM stg WHERE event_name = 'session_start' GROUP BY 1)
SELECT rev.event_date, {_round2('g')} AS gross_revenue, {_round2('r')} AS refund_amount,
  {_round2('g - r')} AS net_revenue, CAST(o AS BIGINT) AS total_orders,
  {_round_div('g', 'o')} AS avg_order_value, CAST(coalesce(u, 0) AS BIGINT) AS unique_customers,
  CAST(n AS BIGINT) AS new_customers, CAST(ret AS BIGINT) AS returning_customers,
  CAST(s AS BIGINT) AS total_sessions, {_pct('o', 's')} AS conversion_rate_pct
FROM rev LEFT JOIN cust USING (event_date) LEFT JOIN sess USING (event_date)
"""


def _period_sql(period: str, extra_keys: str, name: str) -> str:
    """Weekly / monthly mart: ``period`` is the period expression over event_date."""
    keys = f"{period} AS {name}" + (f", {extra_keys}" if extra_keys else "")
    key_names = name + (", year" if extra_keys else "")
    return f"""
WITH stg AS ({STAGED_EVENTS_SQL}),
agg AS (
  SELECT {keys},
    sum(CASE WHEN event_name = 'purchase' THEN {_money('purchase_revenue')} ELSE 0 END) AS g,
    sum(CASE WHEN event_name = 'purchase' THEN {_money('refund_value')} ELSE 0 END) AS r,
    count(DISTINCT CASE WHEN event_name = 'purchase' THEN order_key END) AS o,
    count(DISTINCT CASE WHEN event_name = 'session_start' AND user_pseudo_id IS NOT NULL
                         AND session_id IS NOT NULL THEN (user_pseudo_id, session_id) END) AS s
  FROM stg GROUP BY {key_names}),
bp AS (SELECT DISTINCT user_pseudo_id, {period} AS per FROM stg
       WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL),
bf AS (SELECT user_pseudo_id, min(per) AS f FROM bp GROUP BY 1),
cust AS (SELECT per AS {name}, count(*) AS u, count(*) FILTER (WHERE per = f) AS n,
           count(*) FILTER (WHERE per > f) AS ret
         FROM bp JOIN bf USING (user_pseudo_id) GROUP BY 1)
SELECT {key_names}, {_round2('g')} AS gross_revenue, {_round2('r')} AS refund_amount,
  {_round2('g - r')} AS net_revenue, CAST(o AS BIGINT) AS total_orders,
  {_round_div('round(g, 2)', 'o')} AS avg_order_value, CAST(u AS BIGINT) AS unique_customers,
  CAST(n AS BIGINT) AS new_customers, CAST(ret AS BIGINT) AS returning_customers,
  CAST(s AS BIGINT) AS total_sessions, {_pct('o', 's')} AS conversion_rate_pct
FROM agg LEFT JOIN cust USING ({name})
"""


_WEEK = "CAST(date_trunc('week', event_date) AS DATE)"

WEEKLY_METRICS_SQL = f"""
SELECT week_start_date, CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date,
  CAST(weekofyear(week_start_date) AS BIGINT) AS iso_week_number, CAST(year AS BIGINT) AS year,
  gross_revenue, refund_amount, net_revenue, total_orders, avg_order_value, unique_customers,
  new_customers, returning_customers, total_sessions, conversion_rate_pct
FROM ({_period_sql(_WEEK, "year(event_date) AS year", "week_start_date")})
"""

WEEKLY_METRICS_ISO_YEAR_SQL = f"""
SELECT week_start_date, CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date,
  CAST(weekofyear(week_start_date) AS BIGINT) AS iso_week_number,
  CAST(year(week_start_date + INTERVAL 3 DAY) AS BIGINT) AS year,
  gross_revenue, refund_amount, net_revenue, total_orders, avg_order_value, unique_customers,
  new_customers, returning_customers, total_sessions, conversion_rate_pct
FROM ({_period_sql(_WEEK, "", "week_start_date")})
"""

MONTHLY_METRICS_SQL = _period_sql("CAST(date_trunc('month', event_date) AS DATE)", "", "month")

FIRST_PURCHASE_DATE_SQL = f"""
SELECT user_pseudo_id, min(event_date) AS first_purchase_date,
  CAST(count(DISTINCT event_date) AS BIGINT) AS purchase_days
FROM ({STAGED_EVENTS_SQL}) WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL GROUP BY 1
"""

ITEM_LINES_SQL = f"""
WITH ev AS (
  SELECT event_date, event_timestamp, user_pseudo_id, ecommerce.transaction_id AS tid, items
  FROM event_export
  WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND event_name = 'purchase'),
lines AS (
  SELECT event_date, event_timestamp, user_pseudo_id, tid, i AS line_no, items[i] AS it
  FROM ev, range(1, len(items) + 1) r(i) WHERE items IS NOT NULL)
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, event_timestamp, user_pseudo_id,
  nullif(tid, '(not set)') AS transaction_id, CAST(line_no AS INTEGER) AS line_no,
  it.item_id AS item_id, it.item_name AS item_name,
  CASE WHEN it.item_category IS NULL OR it.item_category IN ('', '(not set)')
            OR lower(it.item_category) = 'uncategorized items' THEN 'Uncategorized'
       ELSE it.item_category END AS item_category,
  it.price AS price, it.quantity AS quantity, it.item_revenue AS item_revenue
FROM lines
WHERE it.item_id IS NOT NULL AND it.item_name IS NOT NULL AND it.item_name <> '(not set)'
  AND it.item_revenue > 0
"""

TOP_PRODUCTS_SQL = f"""
WITH l AS ({ITEM_LINES_SQL}),
prod AS (
  SELECT item_id, item_name, item_category,
    {_round2(f"sum({_money('item_revenue')})")} AS total_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
    CAST(count(*) AS BIGINT) AS total_transactions,
    {_round_div(f"sum({_money('price')})", "count(price)")} AS avg_price
  FROM l GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank,
  CAST(rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST) AS BIGINT) AS quantity_rank
FROM prod
"""


def _pct_places(part: str, whole: str, places: int) -> str:
    """round(100 * part / whole, places) half away from zero for non-negative counts."""
    scale = 10**places
    return (
        f"CASE WHEN coalesce({whole}, 0) = 0 THEN NULL ELSE CAST((2 * {100 * scale} * CAST({part} AS HUGEINT)"
        f" + CAST({whole} AS HUGEINT)) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / {scale}.0 END"
    )


_STG = f"({STAGED_EVENTS_SQL})"
_BUYER_ROWS = f"(SELECT * FROM {_STG} WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL)"

CUSTOMER_SUMMARY_SQL = f"""
SELECT user_pseudo_id, min(event_date) AS first_purchase_date, max(event_date) AS last_purchase_date,
  CAST(count(DISTINCT order_key) AS BIGINT) AS orders, CAST(count(DISTINCT event_date) AS BIGINT) AS purchase_days,
  {_round2(f"sum({_money('purchase_revenue')})")} AS gross_revenue,
  {_round2(f"sum({_money('refund_value')})")} AS refund_amount,
  {_round_div(f"sum({_money('purchase_revenue')})", "count(DISTINCT order_key)")} AS avg_order_value,
  count(DISTINCT event_date) > 1 AS is_repeat
FROM {_BUYER_ROWS} GROUP BY user_pseudo_id
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_pseudo_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM {_BUYER_ROWS}),
c AS (SELECT user_pseudo_id, min(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
cells AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
         count(*) AS active_buyers
  FROM m JOIN c USING (user_pseudo_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
  CAST(active_buyers AS BIGINT) AS active_buyers, {_pct('active_buyers', 'cohort_size')} AS retention_pct
FROM cells JOIN sizes USING (cohort_month)
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (SELECT user_pseudo_id, min(event_date) AS f, count(DISTINCT order_key) AS o FROM {_BUYER_ROWS} GROUP BY 1)
SELECT CAST(date_trunc('week', f) AS DATE) AS week_start_date, CAST(count(*) AS BIGINT) AS new_buyers,
  CAST(count(*) FILTER (WHERE o >= 2) AS BIGINT) AS repeat_buyers,
  {_pct('count(*) FILTER (WHERE o >= 2)', 'count(*)')} AS repeat_rate_pct
FROM b GROUP BY 1
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM {_STG} WHERE event_name = 'purchase'),
f AS (SELECT user_pseudo_id, min(month) AS fm FROM p WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
t AS (SELECT p.*, CASE WHEN p.user_pseudo_id IS NULL THEN 'unknown' WHEN p.month = f.fm THEN 'new' ELSE 'returning' END AS buyer_type
      FROM p LEFT JOIN f USING (user_pseudo_id))
SELECT month, buyer_type, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS buyers,
  CAST(count(DISTINCT order_key) AS BIGINT) AS orders, {_round2(f"sum({_money('purchase_revenue')})")} AS gross_revenue
FROM t GROUP BY 1, 2
"""

TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH d AS (
  SELECT user_pseudo_id, min(user_first_touch_timestamp) AS ft,
         min(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS fp
  FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND user_pseudo_id IS NOT NULL
  GROUP BY 1 HAVING min(user_first_touch_timestamp) IS NOT NULL)
SELECT CAST(date_trunc('week', CAST(to_timestamp(ft / 1000000) AS DATE)) AS DATE) AS week_start_date,
  CAST(count(*) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE fp >= ft AND fp - ft <= 86400000000) AS BIGINT) AS buyers_1d,
  CAST(count(*) FILTER (WHERE fp >= ft AND fp - ft <= 7 * 86400000000) AS BIGINT) AS buyers_7d,
  CAST(count(*) FILTER (WHERE fp >= ft AND fp - ft <= 30 * 86400000000) AS BIGINT) AS buyers_30d
FROM d GROUP BY 1
"""

ORDER_FACTS_SQL = f"""
SELECT order_key, min(user_pseudo_id) AS user_pseudo_id, min(event_date) AS event_date,
  CAST(count(*) AS BIGINT) AS purchase_rows, {_round2(f"sum({_money('purchase_revenue')})")} AS revenue,
  {_round2(f"sum({_money('refund_value')})")} AS refund,
  coalesce(list_sort(list(DISTINCT transaction_id) FILTER (WHERE transaction_id IS NOT NULL)), []) AS transaction_ids
FROM {_STG} WHERE event_name = 'purchase' AND order_key IS NOT NULL GROUP BY order_key
"""

_SESS = f"(SELECT * FROM {_STG} WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL)"

SESSION_SUMMARY_SQL = f"""
SELECT user_pseudo_id, session_id, min(event_date) AS first_event_date, min(event_timestamp) AS started_at_us,
  max(event_timestamp) AS ended_at_us, (max(event_timestamp) - min(event_timestamp)) / 1000000.0 AS duration_s,
  CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
  bool_or(event_name = 'session_start') AS has_session_start, bool_or(session_engaged) AS engaged,
  CAST(count(DISTINCT CASE WHEN event_name = 'purchase' THEN order_key END) AS BIGINT) AS orders,
  {_round2(f"sum(CASE WHEN event_name = 'purchase' THEN {_money('purchase_revenue')} ELSE 0 END)")} AS revenue
FROM {_SESS} GROUP BY 1, 2
"""

_FLAGS = f"""(SELECT user_pseudo_id, session_id, min(event_date) AS f,
  bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
  bool_or(event_name = 'begin_checkout') AS k, bool_or(event_name = 'purchase') AS p
  FROM {_SESS} GROUP BY 1, 2)"""

PURCHASE_FUNNEL_SQL = f"""
SELECT f AS event_date, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE v) AS BIGINT) AS viewed,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS carted, CAST(count(*) FILTER (WHERE k) AS BIGINT) AS checked_out,
  CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchased
FROM {_FLAGS} GROUP BY 1
"""

CART_ABANDONMENT_SQL = f"""
SELECT CAST(date_trunc('week', f) AS DATE) AS week_start_date, CAST(count(*) AS BIGINT) AS carting_sessions,
  CAST(count(*) FILTER (WHERE NOT p) AS BIGINT) AS abandoned_sessions,
  {_pct('count(*) FILTER (WHERE NOT p)', 'count(*)')} AS abandonment_rate_pct
FROM {_FLAGS} WHERE c GROUP BY 1
"""

ENGAGED_SESSION_RATE_SQL = f"""
WITH s AS (SELECT event_date, user_pseudo_id, session_id, bool_or(session_engaged) AS e FROM {_SESS} GROUP BY 1, 2, 3)
SELECT event_date, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE e) AS BIGINT) AS engaged_sessions,
  {_pct('count(*) FILTER (WHERE e)', 'count(*)')} AS engaged_rate_pct
FROM s GROUP BY 1
"""

ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT DISTINCT event_date, user_pseudo_id FROM {_STG} WHERE user_pseudo_id IS NOT NULL),
b AS (SELECT event_date, count(DISTINCT user_pseudo_id) AS buyers FROM {_STG}
      WHERE user_pseudo_id IS NOT NULL AND event_name = 'purchase' GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM {_STG})
SELECT d.event_date,
  CAST((SELECT count(DISTINCT user_pseudo_id) FROM u WHERE u.event_date = d.event_date) AS BIGINT) AS dau,
  CAST((SELECT count(DISTINCT user_pseudo_id) FROM u WHERE u.event_date BETWEEN d.event_date - 6 AND d.event_date) AS BIGINT) AS wau,
  CAST((SELECT count(DISTINCT user_pseudo_id) FROM u WHERE u.event_date BETWEEN d.event_date - 27 AND d.event_date) AS BIGINT) AS mau28,
  CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers
FROM days d LEFT JOIN b USING (event_date)
"""

HOURLY_TRAFFIC_SQL = f"""
WITH t AS (SELECT *, make_timestamp(event_timestamp - 8 * 3600000000) AS lt FROM {_STG})
SELECT CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
  {_round2(f"sum(CASE WHEN event_name = 'purchase' THEN {_money('purchase_revenue')} ELSE 0 END)")} AS gross_revenue
FROM t GROUP BY 1, 2
"""

USER_ACTIVITY_SQL = f"""
WITH total AS (SELECT count(*) AS n FROM {_STG})
SELECT user_pseudo_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, min(event_date) AS first_seen, max(event_date) AS last_seen,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
  CAST((2 * 100 * CAST(count(*) AS HUGEINT) + count(DISTINCT event_date)) // (2 * count(DISTINCT event_date)) AS DOUBLE) / 100.0 AS events_per_active_day,
  {_pct_places('count(*)', 'any_value(total.n)', 4)} AS event_share_pct
FROM {_STG}, total WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
"""

HEAVY_USER_DETECTION_SQL = f"""
WITH total AS (SELECT count(*) AS n FROM event_export),
d AS (SELECT user_pseudo_id, event_date, count(*) AS c, count(*) FILTER (WHERE event_name = 'purchase') AS p
      FROM event_export WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2)
SELECT user_pseudo_id, CAST(count(*) FILTER (WHERE c >= 150) AS BIGINT) AS flagged_days,
  CAST(max(c) AS BIGINT) AS max_daily_events, CAST(sum(c) AS BIGINT) AS total_events,
  {_pct_places('sum(c)', 'any_value(total.n)', 4)} AS share_pct, CAST(sum(p) AS BIGINT) AS purchases
FROM d, total GROUP BY user_pseudo_id HAVING count(*) FILTER (WHERE c >= 150) > 0
"""

EVENT_NAME_PROFILE_SQL = f"""
SELECT event_date, event_name, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL THEN (user_pseudo_id, session_id) END) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE user_pseudo_id IS NULL) AS BIGINT) AS null_user_events
FROM {_STG} GROUP BY 1, 2
"""

_PAGES = f"""(SELECT event_name, event_timestamp, user_pseudo_id,
  (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id,
  regexp_extract((list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value, '^([^?#]*)', 1) AS page,
  len(list_filter(event_params, lambda p: p.key = 'entrances' AND p.value.int_value = 1)) > 0 AS entrance
  FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'
    AND (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value IS NOT NULL)"""

PAGE_POPULARITY_SQL = f"""
SELECT page, CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL THEN (user_pseudo_id, session_id) END) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE entrance) AS BIGINT) AS entrances
FROM {_PAGES} GROUP BY page
"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT user_pseudo_id, session_id, event_timestamp, page FROM {_PAGES}
           WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL),
m AS (SELECT user_pseudo_id, session_id, page AS from_page,
        lead(page) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, page) AS to_page FROM v)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT (user_pseudo_id, session_id)) AS BIGINT) AS sessions
FROM m WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

SESSION_PATHS_SQL = f"""
WITH r AS (SELECT user_pseudo_id, session_id, event_name,
             row_number() OVER (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, event_name) AS rn
           FROM {_SESS}),
s AS (SELECT user_pseudo_id, session_id, string_agg(event_name, ' > ' ORDER BY rn) FILTER (WHERE rn <= 3) AS path,
        bool_or(event_name = 'purchase') AS bought FROM r GROUP BY 1, 2),
p AS (SELECT path, count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchasing FROM s GROUP BY 1)
SELECT path, CAST(sessions AS BIGINT) AS sessions, CAST(purchasing AS BIGINT) AS purchasing_sessions,
  {_pct('sessions', 'sum(sessions) OVER ()')} AS share_pct
FROM p
"""

SESSION_LENGTH_PERCENTILES_SQL = f"""
WITH s AS (SELECT CAST(date_trunc('week', min(event_date)) AS DATE) AS w,
             (max(event_timestamp) - min(event_timestamp)) / 1000000.0 AS d, count(*) AS e
           FROM {_SESS} GROUP BY user_pseudo_id, session_id),
r AS (SELECT w, d, e, count(*) OVER (PARTITION BY w) AS n,
        row_number() OVER (PARTITION BY w ORDER BY d) AS rd, row_number() OVER (PARTITION BY w ORDER BY e) AS re FROM s)
SELECT w AS week_start_date, CAST(any_value(n) AS BIGINT) AS sessions,
  max(d) FILTER (WHERE rd = greatest(1, ceil(50 * n / 100.0))) AS p50_duration_s,
  max(d) FILTER (WHERE rd = greatest(1, ceil(90 * n / 100.0))) AS p90_duration_s,
  max(d) FILTER (WHERE rd = greatest(1, ceil(99 * n / 100.0))) AS p99_duration_s,
  CAST(max(e) FILTER (WHERE re = greatest(1, ceil(50 * n / 100.0))) AS BIGINT) AS p50_events,
  CAST(max(e) FILTER (WHERE re = greatest(1, ceil(90 * n / 100.0))) AS BIGINT) AS p90_events,
  max(d) AS max_duration_s
FROM r GROUP BY w
"""

_PURCH = f"(SELECT * FROM {_STG} WHERE event_name = 'purchase')"

REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
SELECT event_date, traffic_source, traffic_medium, {_round2(f"sum({_money('purchase_revenue')})")} AS gross_revenue,
  {_round2(f"sum({_money('refund_value')})")} AS refund_amount, CAST(count(DISTINCT order_key) AS BIGINT) AS total_orders,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS buyers
FROM {_PURCH} GROUP BY 1, 2, 3
"""

REVENUE_BY_DEVICE_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start_date, device_category,
             sum({_money('purchase_revenue')}) AS g, count(DISTINCT order_key) AS o FROM {_PURCH} GROUP BY 1, 2)
SELECT week_start_date, device_category, {_round2('g')} AS gross_revenue, CAST(o AS BIGINT) AS total_orders,
  {_round_div('g', 'o')} AS avg_order_value,
  CASE WHEN sum(g) OVER (PARTITION BY week_start_date) = 0 THEN NULL ELSE
    CAST((2 * CAST(g * 10000000000 AS HUGEINT) * 100 * 100 + CAST(sum(g) OVER (PARTITION BY week_start_date) * 10000000000 AS HUGEINT))
      // (2 * CAST(sum(g) OVER (PARTITION BY week_start_date) * 10000000000 AS HUGEINT)) AS DOUBLE) / 100.0 END AS share_of_week_pct
FROM g
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, country,
  {_round2(f"sum({_money('purchase_revenue')})")} AS gross_revenue,
  {_round2(f"sum({_money('purchase_revenue')} - {_money('refund_value')})")} AS net_revenue,
  CAST(count(DISTINCT order_key) AS BIGINT) AS total_orders, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS buyers
FROM {_PURCH} GROUP BY 1, 2
"""

CONVERSION_BY_TRAFFIC_SOURCE_SQL = f"""
SELECT traffic_source, traffic_medium,
  CAST(count(DISTINCT CASE WHEN event_name = 'session_start' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                           THEN (user_pseudo_id, session_id) END) AS BIGINT) AS total_sessions,
  CAST(count(DISTINCT CASE WHEN event_name = 'purchase' THEN order_key END) AS BIGINT) AS total_orders,
  {_pct("count(DISTINCT CASE WHEN event_name = 'purchase' THEN order_key END)", "count(DISTINCT CASE WHEN event_name = 'session_start' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL THEN (user_pseudo_id, session_id) END)")} AS conversion_rate_pct
FROM {_STG} GROUP BY 1, 2
"""

_LINES = f"({ITEM_LINES_SQL})"

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH p AS ({TOP_PRODUCTS_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY item_category ORDER BY total_revenue DESC) AS category_rank,
        sum(CAST(total_revenue AS DECIMAL(28,10))) OVER (PARTITION BY item_category) AS cat FROM p)
SELECT item_category, item_id, item_name, total_revenue, total_quantity_sold, CAST(category_rank AS BIGINT) AS category_rank,
  {_round2('cat')} AS category_revenue
FROM r WHERE category_rank <= 5
"""

PRODUCT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT user_pseudo_id, event_timestamp, item_id FROM {_LINES} WHERE user_pseudo_id IS NOT NULL),
n AS (SELECT count(*) AS t FROM (SELECT DISTINCT user_pseudo_id, event_timestamp FROM b)),
o AS (SELECT item_id, count(*) AS c FROM b GROUP BY 1),
pr AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS together
       FROM b x JOIN b y ON x.user_pseudo_id = y.user_pseudo_id AND x.event_timestamp = y.event_timestamp
         AND x.item_id < y.item_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT item_a, item_b, CAST(together AS BIGINT) AS orders_together, CAST(oa.c AS BIGINT) AS orders_a,
  CAST(ob.c AS BIGINT) AS orders_b, together * n.t / (oa.c * ob.c) AS lift
FROM pr JOIN o oa ON oa.item_id = item_a JOIN o ob ON ob.item_id = item_b, n
"""

PRODUCT_DAILY_SALES_SQL = f"""
SELECT event_date, item_id, {_round2(f"sum({_money('item_revenue')})")} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL THEN (user_pseudo_id, event_timestamp) END) AS BIGINT) AS orders
FROM {_LINES} GROUP BY 1, 2
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, item_category,
             sum({_money('item_revenue')}) AS r, count(*) AS n FROM {_LINES} GROUP BY 1, 2)
SELECT month, item_category, {_round2('r')} AS revenue, CAST(n AS BIGINT) AS lines,
  CAST((2 * CAST(r * 10000000000 AS HUGEINT) * 10000 + CAST(sum(r) OVER (PARTITION BY month) * 10000000000 AS HUGEINT))
    // (2 * CAST(sum(r) OVER (PARTITION BY month) * 10000000000 AS HUGEINT)) AS DOUBLE) / 100.0 AS share_pct
FROM c
"""

BASKET_SIZE_SQL = f"""
WITH o AS (SELECT event_date, user_pseudo_id, event_timestamp, count(*) AS l, coalesce(sum(quantity), 0) AS u
           FROM {_LINES} WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT event_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(l) AS BIGINT) AS lines, CAST(sum(u) AS BIGINT) AS units,
  CAST((2 * 100 * CAST(sum(l) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS avg_lines_per_order,
  CAST((2 * 100 * CAST(sum(u) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS avg_units_per_order,
  CAST(max(l) AS BIGINT) AS max_lines_in_order
FROM o GROUP BY 1
"""

VIEW_TO_PURCHASE_RATE_SQL = f"""
WITH l AS (SELECT event_name, unnest(items) AS it FROM event_export
           WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND event_name IN ('view_item', 'add_to_cart', 'purchase')),
c AS (SELECT it.item_id AS item_id, count(*) FILTER (WHERE event_name = 'view_item') AS v,
        count(*) FILTER (WHERE event_name = 'add_to_cart') AS a,
        count(*) FILTER (WHERE event_name = 'purchase' AND it.item_name IS NOT NULL AND it.item_name <> '(not set)'
                               AND it.item_revenue > 0) AS p
      FROM l WHERE it.item_id IS NOT NULL GROUP BY 1)
SELECT item_id, CAST(v AS BIGINT) AS views, CAST(a AS BIGINT) AS carts, CAST(p AS BIGINT) AS purchases,
  {_pct('a', 'v')} AS view_to_cart_pct, {_pct('p', 'v')} AS view_to_purchase_pct
FROM c WHERE v > 0
"""

COUPON_USAGE_SQL = f"""
WITH l AS (SELECT user_pseudo_id, event_timestamp, unnest(items) AS it FROM event_export
           WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND event_name = 'purchase'),
v AS (SELECT * FROM l WHERE it.item_id IS NOT NULL AND it.item_name IS NOT NULL AND it.item_name <> '(not set)' AND it.item_revenue > 0)
SELECT it.coupon AS coupon, CAST(count(*) AS BIGINT) AS lines, {_round2(f"sum({_money('it.item_revenue')})")} AS revenue,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL THEN (user_pseudo_id, event_timestamp) END) AS BIGINT) AS orders,
  {_round_div(f"sum({_money('it.item_revenue')})", "count(*)")} AS avg_line_revenue
FROM v GROUP BY 1
"""

PRODUCT_IDENTITY_CHANGES_SQL = f"""
SELECT item_id, list_sort(list(DISTINCT item_name)) AS names, list_sort(list(DISTINCT item_category)) AS categories,
  min(event_date) AS first_seen, max(event_date) AS last_seen, CAST(count(*) AS BIGINT) AS lines
FROM {_LINES} GROUP BY 1 HAVING count(DISTINCT item_name) >= 2 OR count(DISTINCT item_category) >= 2
"""

_PURCH_EXPORT = f"(SELECT * FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND event_name = 'purchase')"

TRANSACTION_ID_QUALITY_SQL = f"""
WITH p AS {_PURCH_EXPORT},
s AS (SELECT ecommerce.transaction_id AS tid FROM p
      WHERE ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
      GROUP BY 1 HAVING count(DISTINCT (user_pseudo_id, event_timestamp)) >= 2),
d AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM p) GROUP BY 1),
sd AS (SELECT event_date, count(DISTINCT ecommerce.transaction_id) AS k FROM p
       WHERE ecommerce.transaction_id IN (SELECT tid FROM s) GROUP BY 1)
SELECT event_date, CAST(count(*) AS BIGINT) AS purchase_rows,
  CAST(count(*) FILTER (WHERE ecommerce.transaction_id = '(not set)') AS BIGINT) AS not_set_ids,
  CAST(count(*) FILTER (WHERE ecommerce.transaction_id IS NULL) AS BIGINT) AS null_ids,
  CAST(coalesce(any_value(sd.k), 0) AS BIGINT) AS shared_ids, CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM p LEFT JOIN sd USING (event_date) LEFT JOIN d USING (event_date) GROUP BY event_date
"""

DUPLICATE_EVENTS_REPORT_SQL = """
WITH c AS (SELECT event_date, event_name, count(*) AS k FROM event_export GROUP BY ALL)
SELECT event_date, CAST(sum(k) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(k) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(k - 1) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS repeated_purchase_rows,
  CAST(max(k) AS BIGINT) AS max_copies
FROM (SELECT event_date, event_name, count(*) AS k FROM event_export
      GROUP BY event_date, event_timestamp, event_name, event_bundle_sequence_id, event_server_timestamp_offset,
        user_pseudo_id, user_first_touch_timestamp, platform, stream_id, event_params, traffic_source, ecommerce,
        device, geo, items) GROUP BY event_date
"""

LATE_EVENTS_REPORT_SQL = """
SELECT event_date,
  CAST(date_diff('day', CAST(make_timestamp(event_timestamp - 8 * 3600000000) AS DATE), CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM event_export GROUP BY 1, 2
"""

PARAM_KEY_PROFILE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM event_export),
e AS (SELECT rid, event_name, unnest(event_params) AS p FROM r),
k AS (SELECT rid, event_name, p.key AS param_key, count(*) AS occ,
        count(p.value.string_value) AS s, count(p.value.int_value) AS i, count(p.value.double_value) AS d
      FROM e GROUP BY rid, event_name, p.key)
SELECT param_key, CAST(count(*) AS BIGINT) AS rows_with_key, CAST(sum(occ) AS BIGINT) AS occurrences,
  CAST(count(*) FILTER (WHERE occ >= 2) AS BIGINT) AS rows_with_repeats, CAST(sum(s) AS BIGINT) AS string_values,
  CAST(sum(i) AS BIGINT) AS int_values, CAST(sum(d) AS BIGINT) AS double_values,
  list_sort(list(DISTINCT event_name)) AS event_names
FROM k GROUP BY param_key
"""

REFUND_SUMMARY_SQL = f"""
WITH s AS {_STG},
pt AS (SELECT DISTINCT transaction_id FROM s WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)
SELECT event_date,
  {_round2(f"coalesce(sum({_money('refund_value')}) FILTER (WHERE event_name = 'purchase'), 0)")} AS purchase_row_refunds,
  CAST(count(*) FILTER (WHERE event_name = 'refund') AS BIGINT) AS refund_events,
  {_round2(f"coalesce(sum({_money('refund_value')}) FILTER (WHERE event_name = 'refund'), 0)")} AS refund_event_amount,
  CAST(count(*) FILTER (WHERE event_name = 'refund' AND transaction_id IN (SELECT transaction_id FROM pt)) AS BIGINT) AS matched_refund_events
FROM s WHERE event_name IN ('purchase', 'refund') GROUP BY event_date
HAVING count(*) FILTER (WHERE event_name = 'refund') > 0 OR count(*) FILTER (WHERE event_name = 'purchase' AND refund_value > 0) > 0
"""

SHARD_INVENTORY_SQL = """
WITH l AS (SELECT substr(table_name, 8) AS d, created_at, last_modified_at FROM export_shards
           WHERE regexp_matches(table_name, '^events_[0-9]{8}$')),
c AS (SELECT event_date AS d, count(*) AS n FROM event_export GROUP BY 1),
a AS (SELECT coalesce(l.d, c.d) AS shard_day, l.d IS NOT NULL AS listed, l.created_at, l.last_modified_at,
        coalesce(c.n, 0) AS event_rows FROM l FULL JOIN c ON l.d = c.d)
SELECT shard_day, listed, created_at, last_modified_at, CAST(event_rows AS BIGINT) AS event_rows,
  CASE WHEN listed THEN CAST(floor((epoch_us(created_at) - epoch_us(CAST(CAST(strptime(shard_day, '%Y%m%d') AS DATE) + 1 AS TIMESTAMP) + INTERVAL 8 HOUR)) / 3600000000.0) AS BIGINT) END AS hours_to_create,
  CASE WHEN NOT listed THEN 'missing' WHEN event_rows = 0 THEN 'empty' WHEN last_modified_at > created_at THEN 'rewritten' ELSE 'ok' END AS status
FROM a
"""

INGEST_PLAN_SQL = """
WITH d AS (SELECT strftime(CAST(unnest(generate_series(DATE '2020-12-01', DATE '2021-02-05', INTERVAL 1 DAY)) AS DATE), '%Y%m%d') AS event_date),
l AS (SELECT DISTINCT substr(table_name, 8) AS event_date FROM export_shards WHERE regexp_matches(table_name, '^events_[0-9]{8}$')),
c AS (SELECT event_date, count(*) AS n FROM event_export GROUP BY 1)
SELECT d.event_date, l.event_date IS NOT NULL AS shard_listed, CAST(coalesce(c.n, 0) AS BIGINT) AS export_rows,
  d.event_date BETWEEN '20201101' AND '20201231' AND coalesce(c.n, 0) > 0 AS already_loaded,
  CASE WHEN l.event_date IS NULL THEN 'missing_shard'
       WHEN d.event_date BETWEEN '20201101' AND '20201231' AND coalesce(c.n, 0) > 0 THEN 'skip' ELSE 'load' END AS action
FROM d LEFT JOIN l USING (event_date) LEFT JOIN c USING (event_date)
"""

_DAYS_GROSS = f"""(WITH p AS (SELECT * FROM {_STG} WHERE event_name = 'purchase'),
  days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM p),
  g AS (SELECT event_date, sum({_money('purchase_revenue')}) AS g FROM p GROUP BY 1)
  SELECT days.event_date, coalesce(g.g, 0) AS g,
    (SELECT count(DISTINCT order_key) FROM p WHERE p.event_date BETWEEN days.event_date - 6 AND days.event_date) AS o7
  FROM days LEFT JOIN g USING (event_date))"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH d AS {_DAYS_GROSS},
w AS (SELECT event_date, g, o7, sum(g) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS g7 FROM d)
SELECT event_date, {_round2('g')} AS day_gross, {_round2('g7')} AS gross_7d, CAST(o7 AS BIGINT) AS orders_7d,
  {_round_div('g7', '7')} AS avg_daily_gross_7d
FROM w
"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH w AS ({WEEKLY_METRICS_ISO_YEAR_SQL})
SELECT w.week_start_date, w.gross_revenue, p.gross_revenue AS prev_gross_revenue,
  CASE WHEN p.gross_revenue IS NULL OR p.gross_revenue = 0 THEN NULL ELSE
    CAST(round(CAST((CAST(w.gross_revenue AS DECIMAL(20,2)) - CAST(p.gross_revenue AS DECIMAL(20,2))) * 100 AS DECIMAL(38,10))
      / CAST(p.gross_revenue AS DECIMAL(20,2)), 2) AS DOUBLE) END AS gross_growth_pct,
  w.total_orders, w.total_orders - p.total_orders AS orders_change, w.total_sessions,
  w.total_sessions - p.total_sessions AS sessions_change
FROM w LEFT JOIN w p ON p.week_start_date = w.week_start_date - 7
"""

CHECK_NOT_NULL_SQL = f"""
WITH m AS ({DAILY_METRICS_SQL})
SELECT column_name, CAST(position AS INTEGER) AS position, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed
FROM (VALUES
  ('event_date', 1, (SELECT count(*) FILTER (WHERE event_date IS NULL) FROM m)),
  ('gross_revenue', 2, (SELECT count(*) FILTER (WHERE gross_revenue IS NULL) FROM m)),
  ('refund_amount', 3, (SELECT count(*) FILTER (WHERE refund_amount IS NULL) FROM m)),
  ('net_revenue', 4, (SELECT count(*) FILTER (WHERE net_revenue IS NULL) FROM m)),
  ('total_orders', 5, (SELECT count(*) FILTER (WHERE total_orders IS NULL) FROM m)),
  ('avg_order_value', 6, (SELECT count(*) FILTER (WHERE avg_order_value IS NULL) FROM m)),
  ('unique_customers', 7, (SELECT count(*) FILTER (WHERE unique_customers IS NULL) FROM m)),
  ('new_customers', 8, (SELECT count(*) FILTER (WHERE new_customers IS NULL) FROM m)),
  ('returning_customers', 9, (SELECT count(*) FILTER (WHERE returning_customers IS NULL) FROM m)),
  ('total_sessions', 10, (SELECT count(*) FILTER (WHERE total_sessions IS NULL) FROM m)),
  ('conversion_rate_pct', 11, (SELECT count(*) FILTER (WHERE conversion_rate_pct IS NULL) FROM m))
) t(column_name, position, null_count)
"""

CHECK_UNIQUE_DAYS_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS occurrences FROM ({DAILY_METRICS_SQL}) GROUP BY 1 HAVING count(*) > 1
"""

CHECK_ROW_COUNT_SQL = f"""
WITH d AS (SELECT strftime(CAST(unnest(generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY)) AS DATE), '%Y%m%d') AS event_date),
c AS (SELECT event_date, count(*) AS n FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' GROUP BY 1)
SELECT event_date, CAST(coalesce(n, 0) AS BIGINT) AS row_count, coalesce(n, 0) >= 1 AS passed FROM d LEFT JOIN c USING (event_date)
"""

RFM_SCORES_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
a AS (SELECT max(event_date) + 1 AS as_of FROM {_STG}),
b AS (SELECT user_pseudo_id, CAST(date_diff('day', last_purchase_date, as_of) AS INTEGER) AS recency_days,
        orders AS frequency, gross_revenue AS monetary FROM s, a),
n AS (SELECT count(*) AS n FROM b)
SELECT user_pseudo_id, recency_days, frequency, monetary,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.recency_days > b.recency_days)) // n.n) AS INTEGER) AS r_score,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.frequency < b.frequency)) // n.n) AS INTEGER) AS f_score,
  CAST(least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.monetary < b.monetary)) // n.n) AS INTEGER) AS m_score,
  CAST(100 * least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.recency_days > b.recency_days)) // n.n)
     + 10 * least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.frequency < b.frequency)) // n.n)
     + least(5, 1 + (5 * (SELECT count(*) FROM b x WHERE x.monetary < b.monetary)) // n.n) AS INTEGER) AS rfm
FROM b, n
"""

COHORT_REVENUE_SQL = f"""
WITH p AS (SELECT user_pseudo_id, CAST(date_trunc('week', event_date) AS DATE) AS w, {_money('purchase_revenue')} AS r FROM {_BUYER_ROWS}),
c AS (SELECT user_pseudo_id, min(w) AS cw FROM p GROUP BY 1),
sizes AS (SELECT cw, count(*) AS n FROM c GROUP BY 1),
lastw AS (SELECT max(w) AS lw FROM p),
grid AS (SELECT cw, n, unnest(range(0, CAST(date_diff('day', cw, lw) / 7 AS BIGINT) + 1)) AS k FROM sizes, lastw),
rev AS (SELECT c.cw, CAST(date_diff('day', c.cw, p.w) / 7 AS BIGINT) AS k, sum(p.r) AS r FROM p JOIN c USING (user_pseudo_id) GROUP BY 1, 2),
cum AS (SELECT grid.cw, grid.k, grid.n, sum(coalesce(rev.r, 0)) OVER (PARTITION BY grid.cw ORDER BY grid.k) AS cr
        FROM grid LEFT JOIN rev ON rev.cw = grid.cw AND rev.k = grid.k)
SELECT cw AS cohort_week, CAST(k AS INTEGER) AS weeks_since, CAST(n AS BIGINT) AS cohort_size, {_round2('cr')} AS cumulative_revenue,
  {_round_div('cr', 'n')} AS revenue_per_buyer
FROM cum
"""

_LISTED = """(SELECT substr(table_name, 8) AS d, created_at, last_modified_at FROM export_shards
  WHERE regexp_matches(table_name, '^events_[0-9]{8}$'))"""

_REPLAY_ACTIONS = f"""(
WITH r AS (SELECT request_id, requested_at, start_day, end_day FROM load_requests),
days AS (SELECT request_id, requested_at,
           strftime(unnest(generate_series(strptime(start_day, '%Y%m%d'), strptime(end_day, '%Y%m%d'), INTERVAL 1 DAY)), '%Y%m%d') AS d
         FROM r WHERE start_day <= end_day),
st AS (SELECT days.request_id, bool_and(coalesce(l.created_at <= days.requested_at, false)) AS ok
       FROM days LEFT JOIN {_LISTED} l USING (d) GROUP BY 1),
cnt AS (SELECT event_date AS d, count(*) AS n FROM event_export GROUP BY 1),
dd AS (SELECT days.*, st.ok, coalesce(cnt.n, 0) AS n FROM days JOIN st USING (request_id) LEFT JOIN cnt USING (d)),
f AS (SELECT d, min(request_id) FILTER (WHERE ok) AS first_ok FROM dd GROUP BY d)
SELECT dd.*, CASE WHEN NOT ok THEN 'none' WHEN n = 0 OR request_id = f.first_ok THEN 'load' ELSE 'skip' END AS action
FROM dd JOIN f USING (d))"""

REPLAY_LOAD_REQUESTS_SQL = f"""
WITH a AS {_REPLAY_ACTIONS},
per AS (SELECT request_id, bool_and(ok) AS ok, count(*) FILTER (WHERE action = 'load') AS l,
          count(*) FILTER (WHERE action = 'skip') AS s, sum(CASE WHEN action = 'load' THEN n ELSE 0 END) AS w
        FROM a GROUP BY 1)
SELECT r.request_id, CASE WHEN coalesce(per.ok, true) THEN 'ok' ELSE 'failed' END AS status,
  CAST(CASE WHEN start_day <= end_day THEN date_diff('day', strptime(start_day, '%Y%m%d'), strptime(end_day, '%Y%m%d')) + 1 ELSE 0 END AS BIGINT) AS days_requested,
  CAST(CASE WHEN coalesce(per.ok, true) THEN coalesce(l, 0) ELSE 0 END AS BIGINT) AS days_loaded,
  CAST(CASE WHEN coalesce(per.ok, true) THEN coalesce(s, 0) ELSE 0 END AS BIGINT) AS days_skipped,
  CAST(coalesce(w, 0) AS BIGINT) AS rows_written,
  CAST(sum(coalesce(w, 0)) OVER (ORDER BY r.request_id) AS BIGINT) AS raw_rows_after
FROM load_requests r LEFT JOIN per USING (request_id)
"""

RELOAD_CHANGED_DAYS_SQL = f"""
WITH a AS {_REPLAY_ACTIONS}
SELECT a.d AS event_date, a.request_id AS loaded_by_request_id, a.requested_at AS loaded_at,
  l.last_modified_at AS shard_modified_at, CAST(a.n AS BIGINT) AS rows_reloaded
FROM a JOIN {_LISTED} l USING (d)
WHERE a.action = 'load' AND a.n > 0 AND l.last_modified_at > a.requested_at
"""

VALIDATE_EXPORT_SQL = f"""
WITH c AS (
  SELECT event_date, [
    CASE WHEN NOT regexp_matches(event_date, '^[0-9]{{8}}$') OR try_strptime(event_date, '%Y%m%d') IS NULL THEN 'bad_event_date' END,
    CASE WHEN regexp_matches(event_date, '^[0-9]{{8}}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
              AND event_date NOT IN (SELECT d FROM {_LISTED}) THEN 'unlisted_shard' END,
    CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) > 1 THEN 'repeated_session_id_key' END,
    CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) > 0
              AND (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value IS NULL THEN 'session_id_not_int' END,
    CASE WHEN user_pseudo_id IS NULL THEN 'null_user' END,
    CASE WHEN event_name = 'purchase' AND ecommerce IS NULL THEN 'null_ecommerce_on_purchase' END] AS checks
  FROM event_export)
SELECT event_date, check_name, CAST(count(*) AS BIGINT) AS violating_rows
FROM (SELECT event_date, unnest(checks) AS check_name FROM c) WHERE check_name IS NOT NULL GROUP BY 1, 2
"""

REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT event_date, CAST(g AS DOUBLE) AS day_gross FROM {_DAYS_GROSS}),
w AS (SELECT event_date, day_gross,
        count(day_gross) OVER (ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS k,
        avg(day_gross) OVER (ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
        stddev_pop(day_gross) OVER (ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_sd FROM d),
z AS (SELECT *, CASE WHEN baseline_sd <> 0 THEN (day_gross - baseline_mean) / baseline_sd END AS z FROM w WHERE k = 28)
SELECT event_date, day_gross, baseline_mean, baseline_sd, z, CASE WHEN z > 0 THEN 'high' ELSE 'low' END AS direction
FROM z WHERE abs(z) > 3
"""

IDENTITY_STITCHING_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ecommerce.transaction_id AS t, user_pseudo_id AS u FROM event_export
  WHERE event_name IN ('purchase', 'refund') AND user_pseudo_id IS NOT NULL
    AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'),
adj AS (SELECT DISTINCT a.u AS x, b.u AS y FROM e a JOIN e b USING (t)),
reach(x, y) AS (SELECT x, y FROM adj UNION SELECT reach.x, adj.y FROM reach JOIN adj ON reach.y = adj.x),
comp AS (SELECT x AS u, min(y) AS person_id, count(DISTINCT y) AS size FROM reach GROUP BY x),
shared AS (SELECT t FROM e GROUP BY t HAVING count(*) >= 2),
st AS (SELECT u, count(*) AS k FROM e WHERE t IN (SELECT t FROM shared) GROUP BY u)
SELECT comp.u AS user_pseudo_id, person_id, CAST(size AS BIGINT) AS component_size,
  CAST(coalesce(st.k, 0) AS BIGINT) AS shared_transactions
FROM comp LEFT JOIN st USING (u) WHERE size >= 2
"""

STREAMING_DAILY_REVENUE_SQL = f"""
SELECT event_date, {_round2(f"sum(coalesce({_money('ecommerce.purchase_revenue')}, 0))")} AS gross_revenue,
  {_round2(f"sum(coalesce({_money('ecommerce.refund_value')}, 0))")} AS refund_amount,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL THEN (user_pseudo_id, event_timestamp) END) AS BIGINT) AS total_orders,
  CAST(count(*) AS BIGINT) AS purchase_rows
FROM event_export WHERE event_name = 'purchase' GROUP BY 1
"""

STREAMING_SESSION_COUNTS_SQL = """
WITH s AS (SELECT event_date, user_pseudo_id,
             (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid
           FROM event_export WHERE event_name = 'session_start')
SELECT event_date,
  CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS BIGINT) AS sessions,
  CAST(count(*) AS BIGINT) AS session_start_rows, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM s GROUP BY 1
"""

STREAMING_HEAVY_USER_ALERTS_SQL = """
SELECT user_pseudo_id, event_date, CAST(count(*) AS BIGINT) AS events FROM event_export
WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 150
"""

LANDING_PAGES_SQL = _whole_export(f"""
WITH v AS (SELECT user_pseudo_id, session_id, event_timestamp, page FROM {_PAGES}
           WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL),
s AS (SELECT user_pseudo_id, session_id, arg_min(page, (event_timestamp, page)) AS landing_page, count(*) AS views
      FROM v GROUP BY 1, 2),
b AS (SELECT DISTINCT user_pseudo_id,
        (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS session_id
      FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' AND event_name = 'purchase'
        AND user_pseudo_id IS NOT NULL),
j AS (SELECT s.*, b.user_pseudo_id IS NOT NULL AS bought FROM s LEFT JOIN b USING (user_pseudo_id, session_id))
SELECT landing_page, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE views = 1) AS BIGINT) AS bounced_sessions,
  CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS purchasing_sessions,
  {_pct('count(*) FILTER (WHERE views = 1)', 'count(*)')} AS bounce_rate_pct,
  {_pct('count(*) FILTER (WHERE bought)', 'count(*)')} AS purchase_rate_pct
FROM j GROUP BY 1
""")


def _report_field(col: str, kind: str) -> str:
    if kind == "date":
        return f"coalesce(strftime({col}, '%Y-%m-%d'), '')"
    if kind == "money":
        return f"coalesce(CAST(CAST({col} AS DECIMAL(38,2)) AS VARCHAR), '')"
    if kind == "int":
        return f"coalesce(CAST({col} AS VARCHAR), '')"
    return (
        f"CASE WHEN {col} IS NULL THEN '' WHEN regexp_matches({col}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END"
    )


def _report_sql(report: str, mart_sql: str, cols: list[tuple[str, str]]) -> str:
    line = " || ',' || ".join(_report_field(c, k) for c, k in cols)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in cols)
    return f"""SELECT '{report}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS line_no,
  {line} AS line FROM ({mart_sql})"""


_MONEY_COLS = ["gross_revenue", "refund_amount", "net_revenue"]
_DAILY_REPORT = [("event_date", "date"), *[(c, "money") for c in _MONEY_COLS], ("total_orders", "int"),
                 ("avg_order_value", "money"), ("unique_customers", "int"), ("new_customers", "int"),
                 ("returning_customers", "int"), ("total_sessions", "int"), ("conversion_rate_pct", "money")]
_WEEKLY_REPORT = [("week_start_date", "date"), ("week_end_date", "date"), ("iso_week_number", "int"), ("year", "int"),
                  *_DAILY_REPORT[1:]]
_PRODUCT_REPORT = [("item_id", "text"), ("item_name", "text"), ("item_category", "text"), ("total_revenue", "money"),
                   ("total_quantity_sold", "int"), ("total_transactions", "int"), ("avg_price", "money"),
                   ("revenue_rank", "int"), ("quantity_rank", "int")]

EXPORT_REPORTS_SQL = (
    _report_sql("Daily Metrics", DAILY_METRICS_SQL, _DAILY_REPORT)
    + "\nUNION ALL\n"
    + _report_sql("Weekly Metrics", WEEKLY_METRICS_SQL, _WEEKLY_REPORT)
    + "\nUNION ALL\n"
    + _report_sql("Top Products", TOP_PRODUCTS_SQL, _PRODUCT_REPORT)
)

END_TO_END_RUN_SQL = f"""
SELECT stage, CAST(stage_no AS INTEGER) AS stage_no, status, CAST(rows_written AS BIGINT) AS rows_written FROM (VALUES
  ('ingest', 1, 'ok', (SELECT count(*) FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}')),
  ('daily_metrics', 2, 'ok', (SELECT count(*) FROM ({DAILY_METRICS_SQL}))),
  ('weekly_metrics', 3, 'ok', (SELECT count(*) FROM ({WEEKLY_METRICS_SQL}))),
  ('top_products', 4, 'ok', (SELECT count(*) FROM ({TOP_PRODUCTS_SQL}))),
  ('export', 5, 'ok', (SELECT count(*) FROM ({EXPORT_REPORTS_SQL})))
) t(stage, stage_no, status, rows_written)
"""

PROMOTION_PERFORMANCE_SQL = _whole_export(f"""
WITH s AS (SELECT user_pseudo_id, session_id, min(event_date) AS f, bool_or(event_name = 'view_promotion') AS v,
             bool_or(event_name = 'select_promotion') AS sel, bool_or(event_name = 'purchase') AS p,
             sum(CASE WHEN event_name = 'purchase' THEN {_money('purchase_revenue')} ELSE 0 END) AS r
           FROM {_SESS} GROUP BY 1, 2)
SELECT f AS event_date, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE v) AS BIGINT) AS promo_viewed_sessions,
  CAST(count(*) FILTER (WHERE sel) AS BIGINT) AS promo_selected_sessions,
  CAST(count(*) FILTER (WHERE sel AND p) AS BIGINT) AS selected_purchasing_sessions,
  {_round2('coalesce(sum(r) FILTER (WHERE sel), 0)')} AS selected_revenue,
  {_pct('count(*) FILTER (WHERE sel)', 'count(*) FILTER (WHERE v)')} AS selection_rate_pct,
  {_pct('count(*) FILTER (WHERE sel AND p)', 'count(*) FILTER (WHERE sel)')} AS selected_purchase_rate_pct,
  {_pct('count(*) FILTER (WHERE NOT sel AND p)', 'count(*) FILTER (WHERE NOT sel)')} AS other_purchase_rate_pct
FROM s GROUP BY 1
""")

PAGE_ENGAGEMENT_SQL = _whole_export(f"""
WITH e AS (
  SELECT regexp_extract((list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value, '^([^?#]*)', 1) AS page,
    (list_filter(event_params, lambda p: p.key = 'engagement_time_msec'))[1].value.int_value AS ms, user_pseudo_id
  FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'
    AND (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value IS NOT NULL)
SELECT page, CAST(count(*) AS BIGINT) AS engagement_events, CAST(sum(ms) / 1000.0 AS DOUBLE) AS total_engagement_s,
  CAST((2 * CAST(sum(ms) AS HUGEINT) + 10 * count(*)) // (20 * count(*)) AS DOUBLE) / 100.0 AS avg_engagement_s,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS engaged_users
FROM e WHERE ms IS NOT NULL GROUP BY page
""")


def _param(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


_AMOUNT = _money("coalesce(ecommerce.purchase_revenue, 0)")

REFERRER_SOURCES_SQL = f"""
WITH e AS (
  SELECT user_pseudo_id AS u, {_param("ga_session_id", "int_value")} AS s, event_timestamp AS t,
         event_name = 'purchase' AS p, {_AMOUNT} AS a,
         lower(regexp_extract({_param("page_referrer", "string_value")}, '://([^/?#]*)', 1)) AS h
  FROM event_export),
s AS (
  SELECT (list(h ORDER BY t, h) FILTER (WHERE h NOT IN ('', 'shop.example')))[1] AS referrer_host,
         bool_or(p) AS p, coalesce(sum(a) FILTER (WHERE p), 0) AS a
  FROM e WHERE u IS NOT NULL AND s IS NOT NULL GROUP BY u, s)
SELECT referrer_host, count(*) AS sessions, count(*) FILTER (WHERE p) AS purchasing_sessions, {_round2("sum(a)")} AS revenue
FROM s GROUP BY 1
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name = 'purchase' AS p, {_AMOUNT} AS a,
         nullif(regexp_extract(regexp_extract({_param("page_location", "string_value")}, '^[^?]*[?]([^#]*)', 1),
                               '(?:^|&)utm_campaign=([^&]*)', 1), '') AS c
  FROM event_export),
b AS (
  SELECT u, t, a, (SELECT arg_max(k.c, k.t) FROM (SELECT u, t, min(c) AS c FROM e WHERE c IS NOT NULL GROUP BY 1, 2) k
                   WHERE k.u = e.u AND k.t <= e.t) AS campaign
  FROM e WHERE p)
SELECT campaign, count(DISTINCT (u, t)) FILTER (WHERE u IS NOT NULL) AS orders, count(DISTINCT u) AS buyers,
       {_round2("sum(a)")} AS revenue
FROM b GROUP BY 1
"""

DAILY_METRICS_BY_PLATFORM_SQL = f"""
WITH e AS (
  SELECT *, {_param("ga_session_id", "int_value")} AS s
  FROM (SELECT * FROM event_export UNION ALL BY NAME SELECT * FROM other_stream_export)
  WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}')
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, platform, stream_id,
       {_round2(f"coalesce(sum({_AMOUNT}) FILTER (WHERE event_name = 'purchase'), 0)")} AS gross_revenue,
       count(DISTINCT (user_pseudo_id, event_timestamp))
         FILTER (WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL) AS total_orders,
       count(DISTINCT (user_pseudo_id, s))
         FILTER (WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL AND s IS NOT NULL) AS total_sessions
FROM e GROUP BY 1, 2, 3
"""


def _pct_of(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) half away from zero, in whole numbers, for a positive whole."""
    units = lambda x: f"CAST(({x}) * 10000000000 AS HUGEINT)"
    return (
        f"CASE WHEN {whole} = 0 THEN NULL ELSE sign({part}) * CAST((20000 * abs({units(part)}) + {units(whole)})"
        f" // (2 * {units(whole)}) AS DOUBLE) / 100 END"
    )


PRODUCT_MARGINS_SQL = f"""
WITH l AS (
  SELECT i.*, (SELECT arg_max(p, (p.valid_from, p.price_id)) FROM product_prices p
               WHERE p.item_id = i.item_id AND p.valid_from <= i.event_date) AS p
  FROM ({ITEM_LINES_SQL}) i),
v AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, item_id, {_money("item_revenue")} AS r,
         quantity * CAST(p.list_price AS DECIMAL(18,6)) AS lv, quantity * CAST(p.unit_cost AS DECIMAL(18,6)) AS c
  FROM l),
s AS (
  SELECT month, item_id,
         CAST(coalesce(sum(r) FILTER (WHERE lv IS NOT NULL AND c IS NOT NULL), 0) AS DECIMAL(28,10)) AS r,
         CAST(coalesce(sum(lv) FILTER (WHERE lv IS NOT NULL AND c IS NOT NULL), 0) AS DECIMAL(28,10)) AS lv,
         CAST(coalesce(sum(c) FILTER (WHERE lv IS NOT NULL AND c IS NOT NULL), 0) AS DECIMAL(28,10)) AS c,
         coalesce(sum(r) FILTER (WHERE lv IS NULL OR c IS NULL), 0) AS u
  FROM v GROUP BY 1, 2)
SELECT month, item_id, {_round2("r")} AS revenue, {_round2("lv")} AS list_value, {_round2("c")} AS cost,
       {_pct_of("lv - r", "lv")} AS discount_pct, {_pct_of("r - c", "r")} AS margin_pct, {_round2("u")} AS unpriced_revenue
FROM s
"""

ABANDONED_CARTS_SQL = f"""
WITH b AS (SELECT user_pseudo_id AS u, max(event_timestamp) AS t FROM event_export WHERE event_name = 'purchase' GROUP BY 1),
a AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, unnest(items) AS i
  FROM event_export WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL),
o AS (
  SELECT a.u, a.i.item_id AS item_id, a.t, coalesce(a.i.price, 0) AS price,
         row_number() OVER (PARTITION BY a.u, a.i.item_id ORDER BY a.t DESC, coalesce(a.i.price, 0) DESC) AS n
  FROM a LEFT JOIN b USING (u) WHERE a.i.item_id IS NOT NULL AND (b.t IS NULL OR b.t < a.t))
SELECT u AS user_pseudo_id, max(t) AS last_added_us, list(item_id ORDER BY item_id) AS item_ids,
       {_round2(f"sum({_money('price')})")} AS cart_value
FROM o WHERE n = 1 GROUP BY 1
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date, {_AMOUNT} AS o, ecommerce.purchase_revenue IS NULL AS missing,
         [{_money("i.item_revenue")} FOR i IN items
          IF i.item_id IS NOT NULL AND i.item_name IS NOT NULL AND i.item_name <> '(not set)' AND i.item_revenue > 0] AS l
  FROM event_export WHERE event_name = 'purchase' AND event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'),
g AS (
  SELECT event_date, o, coalesce(list_sum(l), 0) AS i,
         CASE WHEN coalesce(len(l), 0) = 0 THEN 'no_items' WHEN missing THEN 'no_amount' ELSE 'other' END AS cause
  FROM p)
SELECT event_date, {_round2("sum(o)")} AS order_revenue, {_round2("sum(i)")} AS item_revenue, {_round2("sum(o - i)")} AS difference,
       {_round2("coalesce(sum(o - i) FILTER (WHERE cause = 'no_items'), 0)")} AS no_items,
       {_round2("coalesce(sum(o - i) FILTER (WHERE cause = 'no_amount'), 0)")} AS no_amount,
       {_round2("coalesce(sum(o - i) FILTER (WHERE cause = 'other'), 0)")} AS other
FROM g GROUP BY 1
"""

# Rows that each day of the default range loses with the monitoring agent's device.
ERASED_DEVICES_SQL = f"""
SELECT event_date, count(*) AS rows_before,
  count(*) FILTER (WHERE user_pseudo_id = '1803359247.1603929600') AS rows_removed,
  count(*) FILTER (WHERE user_pseudo_id IS DISTINCT FROM '1803359247.1603929600') AS rows_left
FROM event_export WHERE event_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'
GROUP BY event_date HAVING rows_removed > 0
"""

# Rows per day and loader, if days from 20210125 on stream in and a batch loads the earlier ones.
STREAM_AND_BATCH_SQL = f"""
WITH days AS (
  SELECT strftime(CAST(day AS DATE), '%Y%m%d') AS event_date
  FROM generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY) AS s(day)
)
SELECT event_date, 'batch' AS loader, event_date >= '20210125' AS skipped,
  CASE WHEN event_date < '20210125' THEN count(e.event_name) ELSE 0 END AS rows_loaded
FROM days LEFT JOIN event_export e USING (event_date) GROUP BY event_date
UNION ALL
SELECT event_date, 'stream', false, count(*) FROM event_export WHERE event_date >= '20210125' GROUP BY event_date
"""

# The export against an earlier version without late rows and without the traffic source of purchases.
SHARD_CHANGES_SQL = f"""
WITH earlier AS (
  SELECT * REPLACE (
    CASE WHEN event_name = 'purchase' THEN NULL ELSE traffic_source END AS traffic_source,
    CASE WHEN event_name = 'purchase' THEN NULL ELSE traffic_medium END AS traffic_medium
  )
  FROM ({ALL_RAW_EVENTS_SQL})
  WHERE strftime(make_timestamp(event_timestamp) - INTERVAL 8 HOUR, '%Y%m%d') = event_date
),
signed AS (SELECT *, 1 AS sign FROM ({ALL_RAW_EVENTS_SQL}) UNION ALL SELECT *, -1 FROM earlier)
SELECT * EXCLUDE (sign), CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change,
  CAST(abs(sum(sign)) AS BIGINT) AS copies
FROM signed GROUP BY ALL HAVING sum(sign) <> 0
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH l AS ({ITEM_LINES_SQL}),
p AS (SELECT item_id, valid_from, arg_max(list_price, price_id) AS price FROM product_prices GROUP BY 1, 2),
q AS (SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY valid_from) AS last FROM p),
c AS (
  SELECT item_id, valid_from AS changed_on, price AS new_price, lag(price) OVER w AS old_price,
         greatest(lag(valid_from) OVER w, DATE '2020-11-01') AS a, least(valid_from, DATE '2021-02-01') AS b,
         greatest(valid_from, DATE '2020-11-01') AS c, least(coalesce(lead(valid_from) OVER w, DATE '2021-02-01'), DATE '2021-02-01') AS d,
         lag(valid_from) OVER w IS NOT NULL AS changed
  FROM q WHERE last IS NULL OR last <> price WINDOW w AS (PARTITION BY item_id ORDER BY valid_from))
SELECT c.item_id, changed_on, old_price, new_price, b - a AS days_before, d - c AS days_after,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_date < changed_on), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_date >= changed_on), 0) AS BIGINT) AS units_after,
       {_round2(f"coalesce(sum({_money('item_revenue')}) FILTER (WHERE event_date < changed_on), 0)")} AS revenue_before,
       {_round2(f"coalesce(sum({_money('item_revenue')}) FILTER (WHERE event_date >= changed_on), 0)")} AS revenue_after
FROM c LEFT JOIN l ON l.item_id = c.item_id AND event_date >= a AND event_date < d
WHERE changed AND b > a AND d > c GROUP BY ALL
"""

PARAMETER_BREAKDOWN_SQL = f"""
WITH r AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name = 'purchase' AS bought, {_AMOUNT} AS amount,
         (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS s,
         unnest(list_distinct([{{'k': p.key, 's': p.value.string_value, 'i': p.value.int_value, 'd': p.value.double_value}}
           FOR p IN event_params IF p.key IN ('page_title', 'ga_session_number', 'percent_scrolled', 'session_engaged')])) AS v
  FROM event_export)
SELECT v.k AS param_key, v.s AS string_value, v.i AS int_value, v.d AS double_value, count(*) AS events,
       count(DISTINCT u) AS users, count(DISTINCT (u, s)) FILTER (WHERE u IS NOT NULL AND s IS NOT NULL) AS sessions,
       count(DISTINCT (u, t)) FILTER (WHERE u IS NOT NULL AND bought) AS orders,
       {_round2("coalesce(sum(amount) FILTER (WHERE bought), 0)")} AS gross_revenue
FROM r GROUP BY ALL
"""

EXPIRED_EVENTS_SQL = f"""
WITH d AS (SELECT strftime(unnest(generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY)), '%Y%m%d') AS event_date),
n AS (SELECT event_date, count(*) AS n FROM event_export GROUP BY 1),
m AS (SELECT strftime(event_date, '%Y%m%d') AS event_date, new_customers, returning_customers FROM ({DAILY_METRICS_SQL}))
SELECT event_date, CASE WHEN event_date < '20201201' THEN coalesce(n, 0) ELSE 0 END AS rows_removed,
       CASE WHEN event_date < '20201201' THEN 0 ELSE coalesce(n, 0) END AS rows_left, new_customers, returning_customers
FROM d LEFT JOIN n USING (event_date) LEFT JOIN m USING (event_date)
"""


def _mart_changes(mart: str, keys: list[str], sql: str) -> str:
    """Rows of a mart that differ once the days before and after the first load are in it."""
    first, full = (sql.replace(f"'{RANGE_START}' AND '{RANGE_END}'", days) for days in (
        "'20201101' AND '20210130'", "'20201025' AND '20210131'"))
    texts = [f"CAST(b.{key} AS VARCHAR)" for key in keys] + ["NULL"] * (3 - len(keys))
    return f"""
SELECT '{mart}' AS mart, {', '.join(f'{text} AS key_{i}' for i, text in enumerate(texts, start=1))},
       CASE WHEN a.{keys[0]} IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM ({full}) b LEFT JOIN ({first}) a ON {' AND '.join(f'a.{key} = b.{key}' for key in keys)}
WHERE a.{keys[0]} IS NULL OR a IS DISTINCT FROM b
"""


MART_CHANGES_SQL = " UNION ALL ".join([
    _mart_changes("daily_metrics", ["event_date"], DAILY_METRICS_SQL),
    _mart_changes("weekly_metrics", ["week_start_date", "year"], WEEKLY_METRICS_SQL),
    _mart_changes("top_products", ["item_id", "item_name", "item_category"], TOP_PRODUCTS_SQL),
])
