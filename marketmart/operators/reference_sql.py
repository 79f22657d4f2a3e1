"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each constant computes one query over views named like the stored tables (buyers, shop_orders,
order_items, order_payments, order_reviews).  They are written independently of the Spark code and
in the plain, unfused form: separate per-topic aggregates joined back on their keys, and the
ranking window before the cut.  Tests run them with DuckDB and compare with the Spark results.

Exact rounding is done in integer units: for n >= 0 units and d > 0, round(n / d) is
(2 n + d) // (2 d).
"""

from __future__ import annotations

DELIVERED = "'Доставлено'"
CANCELED = "'Отменено'"
PROMO = "'промокод'"
TRANSFER = "'денежный перевод'"
MONTHS = ("['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', "
          "'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь']")


def _round2(units: str, count: str, scale_units: int = 100) -> str:
    """SQL for units / count rounded to 2 places, where ``units`` are in 1/scale_units."""
    s = scale_units
    return (f"CAST(CAST(((2 * 100 * CAST({units} AS HUGEINT) + {s} * CAST({count} AS HUGEINT)) "
            f"// NULLIF(2 * {s} * CAST({count} AS HUGEINT), 0)) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(18,2))")


def _cents(money: str) -> str:
    return f"CAST({money} * 100 AS HUGEINT)"


def _micro_units(x: str) -> str:
    """A double in units of 1e-12, as the Spark side carries it (decimal(32,12))."""
    return f"CAST(round({x} * 1e12) AS HUGEINT)"


BASE = f"""
ou AS (
  SELECT o.order_id, o.buyer_id, o.order_status, o.order_purchase_ts, b.user_id, b.region
  FROM shop_orders o LEFT JOIN buyers b ON o.buyer_id = b.buyer_id
),
elig AS (SELECT * FROM ou WHERE order_status IN ({DELIVERED}, {CANCELED})),
region_counts AS (SELECT region, count(*) AS order_count FROM elig GROUP BY region),
top AS (
  SELECT region, order_count FROM region_counts
  ORDER BY order_count DESC, region ASC NULLS LAST LIMIT 3
),
scoped AS (SELECT * FROM elig WHERE region IN (SELECT region FROM top WHERE region IS NOT NULL)),
repaired AS (
  SELECT review_id, order_id,
         CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END AS review_score,
         review_creation_date, review_answer_timestamp
  FROM order_reviews
),
ratings AS (
  SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS order_rating
  FROM repaired GROUP BY order_id
),
costs AS (
  SELECT order_id, CAST(sum(price) + sum(delivery_cost) AS DECIMAL(28,2)) AS order_cost
  FROM order_items GROUP BY order_id
),
pay_flags AS (
  SELECT order_id,
         CAST(max(CASE WHEN payment_installments > 1 THEN 1 ELSE 0 END) AS INTEGER)
           AS installment_orders,
         CAST(max(CASE WHEN payment_type = {PROMO} THEN 1 ELSE 0 END) AS INTEGER) AS promo_orders
  FROM order_payments GROUP BY order_id
),
first_pay AS (
  SELECT order_id, payment_type AS first_payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY payment_sequential ASC NULLS LAST,
                                       payment_type ASC NULLS LAST) AS rn
    FROM order_payments)
  WHERE rn = 1
)"""


def _features(scope: str) -> str:
    """Activity, spend and flag aggregates over ``scope``, joined back on the keys."""
    return f"""
act AS (
  SELECT m.user_id, m.region,
         min(m.order_purchase_ts) AS first_order_ts,
         max(m.order_purchase_ts) AS last_order_ts,
         max(m.order_purchase_ts) - min(m.order_purchase_ts) AS lifetime,
         count(*) AS total_orders,
         avg(r.order_rating) AS avg_order_rating,
         count(r.order_rating) AS num_orders_with_rating,
         count(*) FILTER (WHERE m.order_status = {CANCELED}) AS num_canceled_orders,
         CAST(100 * count(*) FILTER (WHERE m.order_status = {CANCELED}) AS DOUBLE)
           / count(*) AS canceled_orders_ratio
  FROM {scope} m LEFT JOIN ratings r ON m.order_id = r.order_id
  GROUP BY m.user_id, m.region
),
spend AS (
  SELECT m.user_id, m.region,
         CAST(sum(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END) AS DECIMAL(28,2))
           AS total_order_costs,
         {_round2(_cents(f"sum(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END)"),
                  f"count(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END)")}
           AS avg_order_cost,
         sum(f.installment_orders) AS num_installment_orders,
         sum(f.promo_orders) AS num_orders_with_promo
  FROM {scope} m LEFT JOIN costs c ON m.order_id = c.order_id
                 LEFT JOIN pay_flags f ON m.order_id = f.order_id
  GROUP BY m.user_id, m.region
),
flags AS (
  SELECT m.user_id, m.region,
         CAST(max(CASE WHEN p.first_payment_type = {TRANSFER} THEN 1 ELSE 0 END) AS INTEGER)
           AS used_money_transfer,
         CAST(max(f.installment_orders) AS INTEGER) AS used_installments,
         CAST(max(CASE WHEN m.order_status = {CANCELED} THEN 1 ELSE 0 END) AS INTEGER)
           AS used_cancel
  FROM {scope} m LEFT JOIN first_pay p ON m.order_id = p.order_id
                 LEFT JOIN pay_flags f ON m.order_id = f.order_id
  GROUP BY m.user_id, m.region
),
mart AS (
  SELECT a.user_id, a.region, a.first_order_ts, a.last_order_ts, a.lifetime, a.total_orders,
         a.avg_order_rating, a.num_orders_with_rating, a.num_canceled_orders,
         a.canceled_orders_ratio, s.total_order_costs, s.avg_order_cost,
         s.num_installment_orders, s.num_orders_with_promo, f.used_money_transfer,
         f.used_installments, f.used_cancel
  FROM act a
  LEFT JOIN spend s ON a.user_id = s.user_id AND a.region = s.region
  LEFT JOIN flags f ON a.user_id = f.user_id AND a.region = f.region
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


MART = _with(BASE, _features("scoped"))
ALL_REGION_MART = _with(BASE, _features("elig"))

ORDERS_WITH_USERS_SQL = _with(BASE) + "\nSELECT * FROM ou"
STATUS_FILTERED_ORDERS_SQL = _with(BASE) + "\nSELECT * FROM elig"
TOP_REGIONS_SQL = _with(BASE) + "\nSELECT region, order_count FROM top"
ELIGIBLE_ORDERS_BY_REGION_SQL = _with(BASE) + """
SELECT region, order_count,
       CAST(row_number() OVER (ORDER BY order_count DESC, region ASC NULLS LAST) AS INTEGER)
         AS region_rank
FROM region_counts"""
SCOPED_ORDERS_SQL = _with(BASE) + "\nSELECT * FROM scoped"
SCOPED_ORDER_ITEMS_SQL = _with(BASE) + """
SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM scoped)"""
SCOPED_ORDER_PAYMENTS_SQL = _with(BASE) + """
SELECT * FROM order_payments WHERE order_id IN (SELECT order_id FROM scoped)"""
ORDERS_WITHOUT_BUYER_SQL = """
SELECT o.order_id, o.buyer_id, o.order_status, o.order_purchase_ts
FROM shop_orders o
WHERE o.buyer_id IS NULL OR o.buyer_id NOT IN (
  SELECT buyer_id FROM buyers WHERE buyer_id IS NOT NULL)"""

REPAIRED_REVIEW_SCORES_SQL = _with(BASE) + "\nSELECT * FROM repaired"
ORDER_RATINGS_SQL = _with(BASE) + "\nSELECT * FROM ratings"
ORDER_COSTS_SQL = _with(BASE) + "\nSELECT * FROM costs"
ORDER_PAYMENT_FLAGS_SQL = _with(BASE) + "\nSELECT * FROM pay_flags"
FIRST_PAYMENT_TYPES_SQL = _with(BASE) + "\nSELECT * FROM first_pay"
AMBIGUOUS_FIRST_PAYMENTS_SQL = """
WITH ranked AS (
  SELECT order_id, payment_type,
         rank() OVER (PARTITION BY order_id ORDER BY payment_sequential ASC NULLS LAST) AS rk
  FROM order_payments
)
SELECT order_id, count(*) AS tied_rows,
       count(DISTINCT payment_type) + max(CASE WHEN payment_type IS NULL THEN 1 ELSE 0 END)
         AS tied_types
FROM ranked WHERE rk = 1
GROUP BY order_id
HAVING count(DISTINCT payment_type) + max(CASE WHEN payment_type IS NULL THEN 1 ELSE 0 END) >= 2"""

USER_ACTIVITY_SQL = MART + "\nSELECT * FROM act"
USER_SPEND_SQL = MART + "\nSELECT * FROM spend"
USER_PAYMENT_FLAGS_SQL = MART + "\nSELECT * FROM flags"
USER_FEATURES_MART_SQL = MART + "\nSELECT * FROM mart"
ALL_REGION_USER_FEATURES_SQL = ALL_REGION_MART + "\nSELECT * FROM mart"

_TOTALS = """,
totals AS (
  SELECT user_id, sum(total_orders) AS u_total_orders,
         CAST(sum(total_order_costs) AS DECIMAL(28,2)) AS u_total_order_costs
  FROM mart GROUP BY user_id
)"""


def _segments(eleven_plus_from: int) -> str:
    return f""",
segmented AS (
  SELECT *, CASE
      WHEN u_total_orders = 1 THEN '1 заказ'
      WHEN u_total_orders BETWEEN 2 AND 5 THEN '2 — 5 заказов'
      WHEN u_total_orders BETWEEN 6 AND 10 THEN '6 — 10 заказов'
      WHEN u_total_orders >= {eleven_plus_from} THEN '11 и более заказов'
      ELSE 'Неизвестно' END AS segment
  FROM totals
)"""


def _segment_report(eleven_plus_from: int) -> str:
    return MART + _TOTALS + _segments(eleven_plus_from) + f"""
SELECT segment, count(user_id) AS count_users,
       {_round2("sum(u_total_orders) * 100", "count(*)")} AS avg_orders,
       {_round2(_cents("sum(u_total_order_costs)"), "sum(u_total_orders)")} AS avg_cost
FROM segmented GROUP BY segment
ORDER BY count_users DESC, segment"""


USER_TOTALS_SQL = MART + _TOTALS + "\nSELECT * FROM totals"
USER_SEGMENTS_SQL = MART + _TOTALS + _segments(12) + "\nSELECT * FROM segmented"
ORDER_COUNT_SEGMENTS_SQL = _segment_report(12)
ORDER_COUNT_SEGMENTS_CORRECTED_SQL = _segment_report(11)

_MART_COLUMNS = ("user_id, region, first_order_ts, last_order_ts, lifetime, total_orders, "
                 "avg_order_rating, num_orders_with_rating, num_canceled_orders, "
                 "canceled_orders_ratio, total_order_costs, avg_order_cost, "
                 "num_installment_orders, num_orders_with_promo, used_money_transfer, "
                 "used_installments, used_cancel")


def _top(nulls: str) -> str:
    return MART + f"""
SELECT {_MART_COLUMNS}, order_cost_rank FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY avg_order_cost DESC NULLS {nulls}) AS INTEGER)
           AS order_cost_rank
  FROM mart WHERE total_orders >= 3
)
ORDER BY order_cost_rank, user_id ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 15"""


TOP_REPEAT_CUSTOMERS_SQL = _top("FIRST")
TOP_REPEAT_CUSTOMERS_NULLS_LAST_SQL = _top("LAST")


def _pct(units: str, count: str) -> str:
    return f"CAST({_round2(units, count)} AS VARCHAR) || '%'"


def _region_report(mart_sql: str) -> str:
    return mart_sql + f"""
SELECT region, count(user_id) AS count_users, sum(total_orders) AS sum_orders,
       {_round2(_cents("sum(avg_order_cost)"), "count(avg_order_cost)")} AS avg_cost,
       {_pct("sum(num_installment_orders) * 100 * 100", "sum(total_orders)")}
         AS part_installments,
       {_pct("sum(num_orders_with_promo) * 100 * 100", "sum(total_orders)")} AS part_promo,
       {_pct("sum(used_cancel) * 100 * 100", "count(used_cancel)")} AS part_cancel
FROM mart GROUP BY region"""


REGION_STATISTICS_SQL = _region_report(MART)
REGION_STATISTICS_ALL_REGIONS_SQL = _region_report(ALL_REGION_MART)

_COHORT_COLUMNS = f"""count(user_id) AS count_user, sum(total_orders) AS sum_orders,
       {_round2(_cents("sum(avg_order_cost)"), "count(avg_order_cost)")} AS avg_cost,
       {_round2(f"sum({_micro_units('avg_order_rating')})", "count(avg_order_rating)",
                10 ** 12)} AS avg_rating,
       {_round2("sum(used_money_transfer) * 100 * 100", "count(user_id)")}
         AS part_money_transfer,
       to_minutes(CAST(sum(datediff('microsecond', first_order_ts, last_order_ts))
                       // (CAST(count(lifetime) AS HUGEINT) * 60000000) AS BIGINT))
         AS avg_lifetime"""

FIRST_ORDER_MONTH_COHORTS_SQL = MART + f"""
SELECT list_extract({MONTHS}, month(first_order_ts)) AS month, {_COHORT_COLUMNS}
FROM mart WHERE year(first_order_ts) = 2023
GROUP BY month(first_order_ts)
ORDER BY month(first_order_ts)"""

FIRST_ORDER_MONTH_COHORTS_ALL_YEARS_SQL = MART + f"""
SELECT CAST(date_trunc('month', first_order_ts) AS DATE) AS cohort_month,
       list_extract({MONTHS}, month(first_order_ts)) AS month, {_COHORT_COLUMNS}
FROM mart WHERE first_order_ts IS NOT NULL
GROUP BY date_trunc('month', first_order_ts), month(first_order_ts)
ORDER BY cohort_month"""

MULTI_REGION_PERSONS_SQL = MART + """
SELECT user_id, count(DISTINCT region) AS region_count, sum(total_orders) AS u_total_orders
FROM mart WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT region) >= 2"""

REGION_MEAN_DELIVERED_ORDER_COST_SQL = _with(BASE) + f"""
SELECT m.region,
       count(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END) AS delivered_orders,
       CAST(sum(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END) AS DECIMAL(28,2))
         AS total_cost,
       {_round2(_cents(f"sum(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END)"),
                f"count(CASE WHEN m.order_status = {DELIVERED} THEN c.order_cost END)")}
         AS avg_delivered_order_cost
FROM scoped m LEFT JOIN costs c ON m.order_id = c.order_id
GROUP BY m.region"""


def _profile(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
FROM {table}"""


INPUT_TABLE_PROFILE_SQL = "\nUNION ALL".join([
    _profile("buyers", "buyer_id"), _profile("shop_orders", "order_id"),
    _profile("order_items", "order_id"), _profile("order_payments", "order_id"),
    _profile("order_reviews", "review_id"),
])

SOURCE_CHECKPOINTS_SQL = MART + f"""
SELECT 'orders' AS "check", (SELECT count(*) FROM shop_orders) AS value
UNION ALL SELECT 'order_ids', (SELECT count(DISTINCT order_id) FROM shop_orders)
UNION ALL SELECT 'scoped_orders', (SELECT count(*) FROM scoped)
UNION ALL SELECT 'scoped_order_ids', (SELECT count(DISTINCT order_id) FROM scoped)
UNION ALL SELECT 'reviews', (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'review_ids', (SELECT count(DISTINCT review_id) FROM order_reviews)
UNION ALL SELECT 'reviewed_orders', (SELECT count(DISTINCT order_id) FROM order_reviews)
UNION ALL SELECT 'zero_installment_payments',
  (SELECT count(*) FROM order_payments WHERE payment_installments = 0)
UNION ALL SELECT 'scores_above_five', (SELECT count(*) FROM order_reviews WHERE review_score > 5)
UNION ALL SELECT 'orders_without_buyer', (SELECT count(*) FROM shop_orders o WHERE o.buyer_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id))
UNION ALL SELECT 'multi_region_persons', (SELECT count(*) FROM (
  SELECT user_id FROM mart WHERE user_id IS NOT NULL
  GROUP BY user_id HAVING count(DISTINCT region) >= 2))"""

def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


MART_AND_REPORTS_RUN_SQL = f"""
SELECT 'product_user_features' AS output, {_count_of(USER_FEATURES_MART_SQL)} AS row_count
UNION ALL SELECT 'order_count_segments', {_count_of(ORDER_COUNT_SEGMENTS_SQL)}
UNION ALL SELECT 'top_repeat_customers', {_count_of(TOP_REPEAT_CUSTOMERS_SQL)}
UNION ALL SELECT 'region_statistics', {_count_of(REGION_STATISTICS_SQL)}
UNION ALL SELECT 'first_order_month_cohorts', {_count_of(FIRST_ORDER_MONTH_COHORTS_SQL)}"""

REGION_ORDER_COUNTS_SQL = _with(BASE) + "\nSELECT region, order_count FROM region_counts"

RUNNING_USER_ACTIVITY_SQL = _with(BASE) + f"""
SELECT user_id, region, min(order_purchase_ts) AS first_order_ts,
       max(order_purchase_ts) AS last_order_ts, count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = {CANCELED}) AS num_canceled_orders
FROM elig GROUP BY user_id, region"""

REPEAT_PURCHASE_INTERVALS_SQL = _with(BASE) + f""",
gaps AS (
  SELECT user_id, region, order_purchase_ts,
         datediff('microsecond',
                  lag(order_purchase_ts) OVER (PARTITION BY user_id, region
                                               ORDER BY order_purchase_ts),
                  order_purchase_ts) AS gap_us
  FROM scoped WHERE order_status = {DELIVERED} AND order_purchase_ts IS NOT NULL
    AND user_id IS NOT NULL
)
SELECT user_id, region, count(*) AS delivered_orders,
       min(order_purchase_ts) AS first_delivered_ts, max(order_purchase_ts) AS last_delivered_ts,
       {_round2("sum(gap_us)", "count(gap_us) * 86400", 1000000)} AS mean_days_between
FROM gaps GROUP BY user_id, region"""

PAYMENT_TYPE_MIX_BY_REGION_SQL = _with(BASE) + """,
per_type AS (
  SELECT s.region, CAST(date_trunc('month', s.order_purchase_ts) AS DATE) AS order_month,
         p.first_payment_type, count(*) AS orders
  FROM scoped s JOIN first_pay p ON s.order_id = p.order_id
  WHERE s.order_purchase_ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT region, order_month, first_payment_type, orders,
       """ + _round2("orders * 100 * 100", "sum(orders) OVER (PARTITION BY region, order_month)") + """
         AS share_pct
FROM per_type"""

SELLER_CONCENTRATION_SQL = f"""
WITH sold AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, price, delivery_cost
  FROM order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = {DELIVERED})
),
per_seller AS (
  SELECT seller_id, count(DISTINCT order_id) AS delivered_orders, count(*) AS items,
         sum(price) AS goods_value, sum(delivery_cost) AS delivery_value
  FROM sold GROUP BY seller_id
)
SELECT seller_id, delivered_orders, items, goods_value, delivery_value,
       {_round2("items * 100 * 100", "sum(items) OVER ()")} AS item_share_pct,
       {_round2(_cents("goods_value") + " * 100 * 100", _cents("sum(goods_value) OVER ()"))}
         AS goods_share_pct
FROM per_seller"""

REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT b.region, v.review_creation_date AS asked, v.review_answer_timestamp AS answered_at,
         datediff('microsecond', v.review_creation_date, v.review_answer_timestamp) AS us
  FROM order_reviews v
  LEFT JOIN shop_orders o ON v.order_id = o.order_id
  LEFT JOIN buyers b ON o.buyer_id = b.buyer_id
)
SELECT region, count(*) AS reviews,
       count(*) FILTER (WHERE answered_at IS NULL) AS unanswered,
       count(*) FILTER (WHERE answered_at < asked) AS answered_before_request,
       count(*) FILTER (WHERE answered_at >= asked) AS answered,
       {_round2("sum(us) FILTER (WHERE answered_at >= asked)",
                "count(*) FILTER (WHERE answered_at >= asked) * 3600", 1000000)}
         AS mean_response_hours,
       {_round2("max(us) FILTER (WHERE answered_at >= asked)", "3600", 1000000)}
         AS max_response_hours,
       {_round2("count(*) FILTER (WHERE answered_at >= asked AND us <= 86400000000) * 100 * 100",
                "count(*) FILTER (WHERE answered_at >= asked)")} AS answered_within_day_pct
FROM r GROUP BY region"""

COHORT_RETENTION_SQL = _with(BASE) + f""",
act AS (
  SELECT DISTINCT user_id, region, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS m
  FROM scoped WHERE order_purchase_ts IS NOT NULL AND user_id IS NOT NULL
),
firsts AS (SELECT user_id, region, min(m) AS cohort_month FROM act GROUP BY user_id, region),
per_month AS (
  SELECT f.cohort_month,
         (year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month)
           AS months_since_first,
         count(*) AS active_customers
  FROM act a JOIN firsts f ON a.user_id = f.user_id AND a.region = f.region
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_first, a.active_customers,
       c.active_customers AS cohort_customers,
       {_round2("a.active_customers * 100 * 100", "c.active_customers")} AS retention_pct
FROM per_month a JOIN per_month c
  ON a.cohort_month = c.cohort_month AND c.months_since_first = 0"""

REVIEW_SCORE_DISTRIBUTION_SQL = _with(BASE) + """
SELECT e.region, count(*) AS reviews,
       count(*) FILTER (r.review_score = 1) AS score_1, count(*) FILTER (r.review_score = 2) AS score_2,
       count(*) FILTER (r.review_score = 3) AS score_3, count(*) FILTER (r.review_score = 4) AS score_4,
       count(*) FILTER (r.review_score = 5) AS score_5,
       count(*) FILTER (r.review_score < 1 OR r.review_score > 5) AS out_of_range,
       count(*) FILTER (r.review_score IS NULL) AS no_score
FROM repaired r JOIN elig e ON r.order_id = e.order_id GROUP BY e.region"""

DELIVERY_CHARGE_SHARE_BY_REGION_SQL = _with(BASE) + f""",
charges AS (SELECT order_id, sum(price) AS p, sum(delivery_cost) AS d FROM order_items GROUP BY 1),
months AS (
  SELECT e.region, CAST(date_trunc('month', e.order_purchase_ts) AS DATE) AS order_month,
         count(*) AS delivered_orders, sum(c.d) AS d, sum(c.p + c.d) AS t
  FROM elig e JOIN charges c ON e.order_id = c.order_id
  WHERE e.order_status = {DELIVERED} AND c.p + c.d IS NOT NULL GROUP BY 1, 2
)
SELECT region, order_month, delivered_orders, CAST(d AS DECIMAL(28,2)) AS delivery_charges,
       CAST(t AS DECIMAL(28,2)) AS total_cost,
       {_round2("d * 10000", "t * 100", 1)} AS delivery_share
FROM months"""

SELLER_SERVICE_QUALITY_SQL = _with(BASE) + f""",
sold AS (SELECT DISTINCT i.seller_id, o.order_id, o.order_status
         FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
         WHERE o.order_status IN ({DELIVERED}, {CANCELED}))
SELECT s.seller_id, count(*) AS orders, count(*) FILTER (s.order_status = {CANCELED}) AS canceled_orders,
       {_round2(f"count(*) FILTER (s.order_status = {CANCELED}) * 10000", "count(*)")} AS canceled_share,
       count(r.order_rating) AS rated_orders, avg(r.order_rating) AS avg_order_rating
FROM sold s LEFT JOIN ratings r ON s.order_id = r.order_id GROUP BY s.seller_id"""

PROMO_FIRST_ORDER_RETURNS_SQL = _with(BASE) + f""",
timed AS (SELECT * FROM elig WHERE user_id IS NOT NULL AND order_purchase_ts IS NOT NULL),
spans AS (SELECT user_id, min(order_purchase_ts) AS a, max(order_purchase_ts) AS b FROM timed GROUP BY 1),
people AS (
  SELECT s.user_id, s.a, s.b, max(coalesce(p.promo_orders, 0)) AS promo
  FROM spans s JOIN timed t ON s.user_id = t.user_id AND s.a = t.order_purchase_ts
  LEFT JOIN pay_flags p ON t.order_id = p.order_id GROUP BY ALL
)
SELECT CAST(date_trunc('month', a) AS DATE) AS first_month, promo AS first_order_promo, count(*) AS customers,
       count(*) FILTER (b > a) AS returned_customers,
       {_round2("count(*) FILTER (b > a) * 10000", "count(*)")} AS return_share
FROM people GROUP BY 1, 2"""

DAILY_REVENUE_SQL = _with(BASE) + f"""
SELECT CAST(o.order_purchase_ts AS DATE) AS order_date, count(*) AS delivered_orders,
       CAST(sum(c.order_cost) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o JOIN costs c ON o.order_id = c.order_id
WHERE o.order_status = {DELIVERED} AND c.order_cost IS NOT NULL GROUP BY 1"""
