"""Independent SQL statements (DuckDB dialect) of what the models return.

Each constant is a complete query over the raw `order_log` table, written from
the model definitions rather than from the Spark code, so tests can compare
the two. `created_at` is the load time and is not comparable.
"""

from __future__ import annotations

# The clean order table as a common table expression.
_CLEAN = """
clean_orders AS (
  SELECT
    index_id,
    order_id,
    CAST(substr(date, 1, 10) AS DATE) AS order_date,
    customer_id,
    zone,
    cuisine,
    store_name,
    branch_name,
    md5(store_name || branch_name) AS partner_id,
    promo_id,
    promo_name AS campaign_name,
    CASE WHEN cashback_expiration_date = '0' THEN NULL
         ELSE CAST(cashback_expiration_date AS DATE) END AS cashback_expiration_date,
    gmv AS order_total,
    CAST(cashback_gained AS DECIMAL(10,2)) AS cashback_gained,
    CAST(cashback_remaining_snapshot AS DECIMAL(10,2)) AS cashback_remaining,
    CAST(cashback_redeemed AS DECIMAL(10,2)) AS cashback_redeemed,
    CAST(discount AS DECIMAL(10,2)) AS discount,
    CASE WHEN gmv > 0 THEN CAST(discount AS DOUBLE) * 100.0 / CAST(gmv AS DOUBLE)
         ELSE 0.0 END AS discount_percentage,
    CAST(platform_commission AS DECIMAL(10,2)) AS platform_commission,
    CAST(platform_discount_share AS DECIMAL(10,2)) AS platform_discount_share,
    CAST(merchant_discount_share AS DECIMAL(10,2)) AS merchant_discount_share,
    CAST(platform_cashback_share AS DECIMAL(10,2)) AS platform_cashback_share,
    CAST(merchant_cashback_share AS DECIMAL(10,2)) AS merchant_cashback_share
  FROM order_log
)"""

# Customer ledger rows, ordered per customer by date (NULL last), order id, index id.
_LEDGER_OF = """
{name} AS (
  SELECT
    customer_id,
    order_date,
    CAST(sum(order_total) OVER w AS DECIMAL(28,4)) AS running_gross_revenue,
    CAST(sum(cashback_gained) OVER w AS DECIMAL(20,2)) AS running_cashback_earned,
    CAST(sum(discount) OVER w AS DECIMAL(20,2)) AS running_discount_applied,
    CAST(sum(platform_commission) OVER w AS DECIMAL(20,2)) AS running_cltv,
    CAST(sum(cashback_redeemed) OVER w AS DECIMAL(20,2)) AS running_cashback_redeemed,
    CAST(sum(platform_discount_share) OVER w AS DECIMAL(20,2)) AS running_platform_discount_share,
    CAST(sum(merchant_discount_share) OVER w AS DECIMAL(20,2)) AS running_merchant_discount_share,
    CAST(sum(platform_cashback_share) OVER w AS DECIMAL(20,2)) AS running_platform_cashback_share,
    CAST(sum(merchant_cashback_share) OVER w AS DECIMAL(20,2)) AS running_merchant_cashback_share,
    CAST(count(*) OVER w AS BIGINT) AS running_total_orders,
    first_value(campaign_name) OVER (PARTITION BY customer_id
        ORDER BY order_date ASC NULLS LAST, order_id, index_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS acquisition_campaign,
    last_value(campaign_name) OVER (PARTITION BY customer_id, order_date ORDER BY order_id, index_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_campaign_engaged,
    order_id AS last_order_id,
    partner_id AS last_partner_id,
    min(order_date) OVER (PARTITION BY customer_id) AS first_order_date,
    max(order_date) OVER (PARTITION BY customer_id) AS last_order_date,
    CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id
        ORDER BY order_date ASC NULLS LAST, order_id, index_id) AS INTEGER) AS days_since_last_order,
    CASE WHEN cashback_gained IS NULL THEN 'No Cashback'
         WHEN cashback_remaining < cashback_gained THEN 'Used The Promo'
         ELSE 'Not Used' END AS cashback_promo_status
  FROM {src}
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id, index_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""
_LEDGER = _LEDGER_OF.format(name="ledger", src="clean_orders")

_SNAPSHOT_OF = """
{name} AS (
  SELECT
    customer_id,
    running_gross_revenue AS total_gross_revenue,
    running_cashback_earned AS total_cashback_earned,
    running_cashback_redeemed AS total_cashback_redeemed,
    running_discount_applied AS total_discount_applied,
    running_cltv AS total_cltv,
    running_total_orders AS total_orders,
    acquisition_campaign,
    last_campaign_engaged,
    order_date AS last_order_date,
    last_order_id,
    last_partner_id,
    first_order_date,
    days_since_last_order,
    cashback_promo_status
  FROM {src}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY running_total_orders DESC) = 1
)"""
_SNAPSHOT = _SNAPSHOT_OF.format(name="snapshot", src="ledger")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CLEAN_ORDERS_SQL = _with(_CLEAN) + "SELECT *, CAST(current_timestamp AS TIMESTAMP) AS created_at FROM clean_orders"

ORDER_FACTS_SQL = _with(_CLEAN) + """
SELECT order_id, order_date, order_total, customer_id, partner_id, zone, cuisine, campaign_name,
       discount, discount_percentage, cashback_gained, cashback_remaining, cashback_redeemed,
       platform_commission, platform_discount_share, merchant_discount_share,
       platform_cashback_share, merchant_cashback_share
FROM clean_orders"""

CUSTOMER_LEDGER_SQL = _with(_CLEAN, _LEDGER) + (
    "SELECT *, CAST(current_timestamp AS TIMESTAMP) AS created_at FROM ledger"
)

CUSTOMER_SNAPSHOT_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT) + (
    "SELECT *, CAST(current_timestamp AS TIMESTAMP) AS created_at FROM snapshot"
)

PARTNER_LEDGER_SQL = _with(_CLEAN) + """
SELECT
  partner_id,
  order_date,
  CAST(sum(order_total) OVER w AS DECIMAL(28,4)) AS running_gross_revenue,
  CAST(sum(order_total - platform_commission) OVER w AS DECIMAL(29,4)) AS running_partner_net_revenue,
  CAST(sum(platform_commission) OVER w AS DECIMAL(20,2)) AS running_platform_revenue,
  CAST(sum(cashback_redeemed) OVER w AS DECIMAL(20,2)) AS running_cashback_redeemed,
  CAST(sum(discount) OVER w AS DECIMAL(20,2)) AS running_total_discounts,
  CAST(count(*) OVER w AS BIGINT) AS running_total_orders,
  CAST(sum(platform_discount_share) OVER w AS DECIMAL(20,2)) AS running_platform_discount_cost,
  CAST(sum(merchant_discount_share) OVER w AS DECIMAL(20,2)) AS running_partner_discount_cost,
  CAST(sum(platform_cashback_share) OVER w AS DECIMAL(20,2)) AS running_platform_cashback_cost,
  CAST(sum(merchant_cashback_share) OVER w AS DECIMAL(20,2)) AS running_partner_cashback_cost
FROM clean_orders
WINDOW w AS (PARTITION BY partner_id ORDER BY order_date ASC NULLS LAST, order_id, index_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CAMPAIGN_LEDGER_SQL = _with(_CLEAN) + """,
daily AS (
  SELECT campaign_name, order_date,
         count(order_id) AS c, sum(order_total) AS r, sum(platform_commission) AS p,
         sum(discount) AS s, sum(cashback_gained) AS i, sum(discount + cashback_gained) AS k
  FROM clean_orders
  WHERE campaign_name IS NOT NULL AND campaign_name <> 'NO PROMO'
  GROUP BY campaign_name, order_date
)
SELECT
  campaign_name,
  order_date,
  CAST(sum(c) OVER w AS BIGINT) AS running_total_conversions,
  CAST(sum(r) OVER w AS DECIMAL(28,4)) AS running_total_revenue,
  CAST(sum(p) OVER w AS DECIMAL(20,2)) AS running_total_ad_profit,
  CAST(sum(s) OVER w AS DECIMAL(20,2)) AS running_total_ad_spend,
  CAST(sum(i) OVER w AS DECIMAL(20,2)) AS running_total_incentives,
  CAST(sum(k) OVER w AS DECIMAL(21,2)) AS running_total_campaign_cost
FROM daily
WINDOW w AS (PARTITION BY campaign_name ORDER BY order_date ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MONTHLY_GROWTH_SQL = _with(_CLEAN) + """,
firsts AS (
  SELECT customer_id, CAST(min(date_trunc('month', order_date)) AS DATE) AS first_month
  FROM clean_orders GROUP BY customer_id
),
newc AS (
  SELECT first_month AS month, count(customer_id) AS new_customers FROM firsts GROUP BY first_month
),
tot AS (
  SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    count(DISTINCT customer_id) AS active_customers,
    count(order_id) AS total_orders,
    sum(order_total) AS total_revenue,
    sum(platform_discount_share + platform_cashback_share) AS total_platform_spend,
    sum(merchant_discount_share + merchant_cashback_share) AS total_merchant_spend,
    sum(platform_commission) AS platform_gross_revenue,
    avg(order_total) AS mean_order,
    CAST(sum(platform_commission) AS DOUBLE) / count(platform_commission) AS average_sale_profit
  FROM clean_orders GROUP BY 1
)
SELECT
  t.month,
  CAST(active_customers AS BIGINT) AS active_customers,
  CAST(coalesce(n.new_customers, 0) AS BIGINT) AS new_customers,
  CAST(total_orders AS BIGINT) AS total_orders,
  CAST(total_revenue AS DECIMAL(28,4)) AS total_revenue,
  CAST(total_platform_spend AS DECIMAL(21,2)) AS total_platform_spend,
  CAST(total_merchant_spend AS DECIMAL(21,2)) AS total_merchant_spend,
  CAST(platform_gross_revenue AS DECIMAL(20,2)) AS platform_gross_revenue,
  CAST(round(mean_order) AS INTEGER) AS average_order_value,
  CAST(platform_gross_revenue - total_platform_spend AS DECIMAL(22,2)) AS platform_net_revenue,
  average_sale_profit
FROM tot t LEFT JOIN newc n ON t.month = n.month"""

_RANKS = """
ranked AS (
  SELECT customer_id, acquisition_campaign, last_order_date, total_orders AS order_count,
         total_gross_revenue,
         CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE
           CAST((rank() OVER (ORDER BY last_order_date ASC NULLS LAST) - 1) AS DOUBLE)
           / (count(*) OVER () - 1) END AS r,
         CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE
           CAST((rank() OVER (ORDER BY total_orders ASC NULLS LAST) - 1) AS DOUBLE)
           / (count(*) OVER () - 1) END AS f,
         CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE
           CAST((rank() OVER (ORDER BY total_gross_revenue ASC NULLS LAST) - 1) AS DOUBLE)
           / (count(*) OVER () - 1) END AS m
  FROM snapshot
)"""

CUSTOMER_PERCENT_RANKS_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT, _RANKS) + """
SELECT customer_id, r AS recency_rank, f AS frequency_rank, m AS monetary_rank FROM ranked"""

RFM_TIERS_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT, _RANKS) + """
SELECT customer_id, acquisition_campaign, last_order_date, order_count, total_gross_revenue,
  CASE WHEN r >= 0.7 THEN 'Active' WHEN r >= 0.3 THEN 'Dormant' ELSE 'Churned' END AS activity_status,
  CASE WHEN f >= 0.7 THEN 'Power Buyers' WHEN f >= 0.3 THEN 'Regular Buyers'
       ELSE 'One-Time Buyers' END AS frequency_segment,
  CASE WHEN m >= 0.7 THEN 'High-Value Customers' WHEN m >= 0.3 THEN 'Mid-Tier Customers'
       ELSE 'Bargain Shoppers' END AS monetary_segment
FROM ranked"""

_PARTNER_LEDGER = """
partner_ledger AS (
  SELECT
    partner_id,
    order_date,
    CAST(sum(order_total) OVER w AS DECIMAL(28,4)) AS running_gross_revenue,
    CAST(sum(order_total - platform_commission) OVER w AS DECIMAL(29,4)) AS running_partner_net_revenue,
    CAST(sum(platform_commission) OVER w AS DECIMAL(20,2)) AS running_platform_revenue,
    CAST(sum(cashback_redeemed) OVER w AS DECIMAL(20,2)) AS running_cashback_redeemed,
    CAST(sum(discount) OVER w AS DECIMAL(20,2)) AS running_total_discounts,
    CAST(count(*) OVER w AS BIGINT) AS running_total_orders,
    CAST(sum(platform_discount_share) OVER w AS DECIMAL(20,2)) AS running_platform_discount_cost,
    CAST(sum(merchant_discount_share) OVER w AS DECIMAL(20,2)) AS running_partner_discount_cost,
    CAST(sum(platform_cashback_share) OVER w AS DECIMAL(20,2)) AS running_platform_cashback_cost,
    CAST(sum(merchant_cashback_share) OVER w AS DECIMAL(20,2)) AS running_partner_cashback_cost
  FROM clean_orders
  WINDOW w AS (PARTITION BY partner_id ORDER BY order_date ASC NULLS LAST, order_id, index_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

# Distinct (customer, month) activity of dated orders of known customers.
_ACTIVITY = """
activity AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM activity GROUP BY customer_id)"""

LOAD_RAW_ORDERS_SQL = """
SELECT index_id, order_id, date, customer_id, zone, cuisine, store_name, branch_name, promo_id,
       promo_name, cashback_expiration_date, gmv, platform_commission, cashback_gained,
       cashback_remaining_snapshot, discount, platform_discount_share, merchant_discount_share,
       cashback_redeemed, platform_cashback_share, merchant_cashback_share
FROM order_log"""

FIRST_ORDER_MONTH_SQL = _with(_CLEAN) + """
SELECT customer_id, CAST(min(date_trunc('month', order_date)) AS DATE) AS first_order_month
FROM clean_orders GROUP BY customer_id"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with(_CLEAN) + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM clean_orders GROUP BY 1"""

NEW_CUSTOMERS_PER_MONTH_SQL = _with(_CLEAN) + """,
f AS (SELECT customer_id, CAST(min(date_trunc('month', order_date)) AS DATE) AS m
      FROM clean_orders GROUP BY customer_id)
SELECT m AS month, CAST(count(customer_id) AS BIGINT) AS new_customers FROM f GROUP BY m"""

GROWTH_ACCOUNTING_STATES_SQL = _with(_CLEAN, _ACTIVITY) + """,
calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM activity
),
flags AS (
  SELECT c.month,
    count(*) FILTER (WHERE a.customer_id IS NOT NULL AND f.first_month = c.month) AS new_customers,
    count(*) FILTER (WHERE a.customer_id IS NOT NULL AND p.customer_id IS NOT NULL) AS retained,
    count(*) FILTER (WHERE a.customer_id IS NOT NULL AND p.customer_id IS NULL
                     AND f.first_month < c.month) AS resurrected
  FROM calendar c
  LEFT JOIN activity a ON a.month = c.month
  LEFT JOIN firsts f ON f.customer_id = a.customer_id
  LEFT JOIN activity p ON p.customer_id = a.customer_id
                      AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY c.month
),
churn AS (
  SELECT CAST(prev.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS churned
  FROM activity prev
  LEFT JOIN activity nxt ON nxt.customer_id = prev.customer_id
                        AND nxt.month = CAST(prev.month + INTERVAL 1 MONTH AS DATE)
  WHERE nxt.customer_id IS NULL
  GROUP BY 1
)
SELECT f.month,
  CAST(new_customers + retained + resurrected AS BIGINT) AS active_customers,
  CAST(new_customers AS BIGINT) AS new_customers,
  CAST(retained AS BIGINT) AS retained,
  CAST(resurrected AS BIGINT) AS resurrected,
  CAST(coalesce(churned, 0) AS BIGINT) AS churned
FROM flags f LEFT JOIN churn ch ON ch.month = f.month"""

COHORT_RETENTION_SQL = _with(_CLEAN, _ACTIVITY) + """,
sizes AS (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month)
SELECT f.first_month AS cohort_month,
  CAST(date_diff('month', f.first_month, a.month) AS INTEGER) AS month_offset,
  CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(count(*) AS BIGINT) AS active_customers,
  CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM activity a JOIN firsts f USING (customer_id) JOIN sizes s ON s.first_month = f.first_month
GROUP BY f.first_month, date_diff('month', f.first_month, a.month), s.cohort_size"""

NEW_VS_RETURNING_REVENUE_SQL = _with(_CLEAN) + """,
dated AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, order_total
  FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
tagged AS (
  SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM dated
)
SELECT month,
  CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_orders,
  CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_orders,
  CAST(sum(order_total) FILTER (WHERE is_new) AS DECIMAL(28,4)) AS new_revenue,
  CAST(sum(order_total) FILTER (WHERE NOT is_new) AS DECIMAL(28,4)) AS returning_revenue
FROM tagged GROUP BY month"""

PARTNER_TOTALS_SQL = _with(_CLEAN) + """
SELECT partner_id,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS gross_revenue,
  CAST(sum(order_total - platform_commission) AS DECIMAL(29,4)) AS partner_net_revenue,
  CAST(sum(platform_commission) AS DECIMAL(20,2)) AS platform_revenue,
  CAST(sum(cashback_redeemed) AS DECIMAL(20,2)) AS cashback_redeemed,
  CAST(sum(discount) AS DECIMAL(20,2)) AS total_discounts,
  CAST(sum(platform_discount_share) AS DECIMAL(20,2)) AS platform_discount_cost,
  CAST(sum(merchant_discount_share) AS DECIMAL(20,2)) AS partner_discount_cost,
  CAST(sum(platform_cashback_share) AS DECIMAL(20,2)) AS platform_cashback_cost,
  CAST(sum(merchant_cashback_share) AS DECIMAL(20,2)) AS partner_cashback_cost,
  min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM clean_orders GROUP BY partner_id"""

CUSTOMER_STATE_AS_OF_SQL = _with(
    _CLEAN,
    "\nupto AS (SELECT * FROM clean_orders WHERE order_date IS NOT NULL AND order_date <= DATE '2024-12-31')",
    _LEDGER_OF.format(name="ledger", src="upto"),
    _SNAPSHOT,
) + "SELECT * FROM snapshot"

TOP_CUSTOMERS_BY_CLTV_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT) + """
SELECT CAST(row_number() OVER (ORDER BY total_cltv DESC NULLS LAST, customer_id) AS INTEGER) AS position,
  customer_id, total_cltv, total_orders, total_gross_revenue
FROM snapshot WHERE customer_id IS NOT NULL
ORDER BY total_cltv DESC NULLS LAST, customer_id LIMIT 100"""

INACTIVE_CUSTOMERS_SQL = _with(_CLEAN) + """,
latest AS (SELECT max(order_date) AS d FROM clean_orders),
per AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders,
         sum(platform_commission) AS total_cltv
  FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_order_date, CAST(latest.d - last_order_date AS INTEGER) AS days_inactive,
  CAST(total_orders AS BIGINT) AS total_orders, CAST(total_cltv AS DECIMAL(20,2)) AS total_cltv
FROM per, latest WHERE latest.d - last_order_date > 90"""

RFM_SEGMENT_COUNTS_SQL = (
    "WITH tiers AS (" + RFM_TIERS_SQL + ")\n"
    + """SELECT activity_status, frequency_segment, monetary_segment,
  CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(total_gross_revenue) AS DECIMAL(38,4)) AS total_gross_revenue,
  CAST(sum(order_count) AS BIGINT) AS orders
FROM tiers GROUP BY 1, 2, 3"""
)

ACQUISITION_CAMPAIGN_VALUE_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT) + """
SELECT acquisition_campaign,
  CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(total_cltv) AS DECIMAL(30,2)) AS total_cltv,
  CAST(sum(total_gross_revenue) AS DECIMAL(38,4)) AS total_gross_revenue,
  CAST(sum(total_orders) AS BIGINT) AS orders,
  CAST(sum(total_orders) AS DOUBLE) / count(*) AS orders_per_customer
FROM snapshot GROUP BY acquisition_campaign"""

CASHBACK_STATUS_BY_CAMPAIGN_SQL = _with(_CLEAN) + """
SELECT campaign_name,
  CASE WHEN cashback_gained IS NULL THEN 'No Cashback'
       WHEN cashback_remaining < cashback_gained THEN 'Used The Promo'
       ELSE 'Not Used' END AS cashback_promo_status,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean_orders GROUP BY 1, 2"""

ORDER_GAP_DISTRIBUTION_SQL = _with(_CLEAN, _LEDGER) + """
SELECT days_since_last_order AS gap_days, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM ledger WHERE days_since_last_order IS NOT NULL GROUP BY 1"""

DISCOUNT_DEPTH_BY_CAMPAIGN_SQL = _with(_CLEAN) + """
SELECT campaign_name, CAST(floor(discount_percentage / 10) * 10 AS INTEGER) AS band,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(discount) AS DECIMAL(20,2)) AS discount,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS revenue
FROM clean_orders
WHERE campaign_name IS NOT NULL AND campaign_name <> 'NO PROMO' AND discount_percentage IS NOT NULL
GROUP BY 1, 2"""

CUSTOMER_MONTH_END_BALANCES_SQL = _with(_CLEAN, _LEDGER) + """
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
  running_gross_revenue, running_cashback_earned, running_cashback_redeemed, running_cltv,
  running_total_orders
FROM ledger
QUALIFY row_number() OVER (PARTITION BY customer_id, date_trunc('month', order_date)
                           ORDER BY running_total_orders DESC) = 1"""

PARTNER_MONTH_END_BALANCES_SQL = _with(_CLEAN, _PARTNER_LEDGER) + """
SELECT partner_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
  running_gross_revenue, running_partner_net_revenue, running_platform_revenue,
  running_total_discounts, running_total_orders, running_platform_discount_cost,
  running_partner_discount_cost, running_platform_cashback_cost, running_partner_cashback_cost
FROM partner_ledger
QUALIFY row_number() OVER (PARTITION BY partner_id, date_trunc('month', order_date)
                           ORDER BY running_total_orders DESC) = 1"""

ZONE_CUISINE_MONTHLY_SQL = _with(_CLEAN) + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, zone, cuisine,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS revenue,
  CAST(sum(platform_commission) AS DECIMAL(20,2)) AS commission
FROM clean_orders GROUP BY 1, 2, 3"""

PARTNER_MONTHLY_REVENUE_SQL = _with(_CLEAN) + """
SELECT partner_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS gross_revenue,
  CAST(sum(order_total - platform_commission) AS DECIMAL(29,4)) AS partner_net_revenue,
  CAST(sum(platform_commission) AS DECIMAL(20,2)) AS commission,
  CAST(sum(platform_discount_share) AS DECIMAL(20,2)) AS platform_discount_cost,
  CAST(sum(merchant_discount_share) AS DECIMAL(20,2)) AS partner_discount_cost,
  CAST(sum(platform_cashback_share) AS DECIMAL(20,2)) AS platform_cashback_cost,
  CAST(sum(merchant_cashback_share) AS DECIMAL(20,2)) AS partner_cashback_cost
FROM clean_orders GROUP BY 1, 2"""

CAMPAIGN_TOTALS_SQL = _with(_CLEAN) + """
SELECT campaign_name,
  CAST(count(order_id) AS BIGINT) AS conversions,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS revenue,
  CAST(sum(platform_commission) AS DECIMAL(20,2)) AS ad_profit,
  CAST(sum(discount) AS DECIMAL(20,2)) AS ad_spend,
  CAST(sum(cashback_gained) AS DECIMAL(20,2)) AS incentives,
  CAST(sum(discount + cashback_gained) AS DECIMAL(21,2)) AS campaign_cost,
  min(order_date) AS first_day, max(order_date) AS last_day
FROM clean_orders WHERE campaign_name IS NOT NULL AND campaign_name <> 'NO PROMO'
GROUP BY campaign_name"""

DAILY_ORDER_TOTALS_SQL = _with(_CLEAN) + """
SELECT order_date,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(sum(order_total) AS DECIMAL(28,4)) AS revenue,
  CAST(sum(platform_commission) AS DECIMAL(20,2)) AS commission,
  CAST(sum(discount) AS DECIMAL(20,2)) AS discount,
  CAST(sum(cashback_gained) AS DECIMAL(20,2)) AS cashback_earned,
  CAST(sum(cashback_redeemed) AS DECIMAL(20,2)) AS cashback_redeemed
FROM clean_orders GROUP BY order_date"""

PARTNER_KEY_MAP_SQL = _with(_CLEAN) + """
SELECT store_name, branch_name, md5(store_name || branch_name) AS partner_id,
  CAST(count(*) AS BIGINT) AS orders, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM clean_orders GROUP BY store_name, branch_name"""

CHECK_UNIQUE_KEYS_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT) + """
SELECT 'customer_snapshot' AS model, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM snapshot WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'clean_orders', order_id, CAST(count(*) AS BIGINT)
FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

_SNAPSHOT_NULLS = """
snapshot_nulls AS (
  SELECT 'customer_snapshot' AS model, c AS column_name, CAST(n AS BIGINT) AS null_rows,
         CAST(t AS BIGINT) AS total_rows
  FROM (SELECT count(*) AS t,
          count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
          count(*) FILTER (WHERE total_gross_revenue IS NULL) AS total_gross_revenue,
          count(*) FILTER (WHERE total_cashback_earned IS NULL) AS total_cashback_earned,
          count(*) FILTER (WHERE total_cashback_redeemed IS NULL) AS total_cashback_redeemed,
          count(*) FILTER (WHERE total_discount_applied IS NULL) AS total_discount_applied,
          count(*) FILTER (WHERE total_cltv IS NULL) AS total_cltv,
          count(*) FILTER (WHERE total_orders IS NULL) AS total_orders,
          count(*) FILTER (WHERE last_order_date IS NULL) AS last_order_date,
          count(*) FILTER (WHERE last_order_id IS NULL) AS last_order_id
        FROM snapshot)
  UNPIVOT (n FOR c IN (customer_id, total_gross_revenue, total_cashback_earned,
      total_cashback_redeemed, total_discount_applied, total_cltv, total_orders,
      last_order_date, last_order_id))
)"""

CHECK_NOT_NULL_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT, _SNAPSHOT_NULLS) + """
SELECT * FROM snapshot_nulls
UNION ALL
SELECT 'clean_orders', c, CAST(n AS BIGINT), CAST(t AS BIGINT)
FROM (SELECT count(*) AS t,
        count(*) FILTER (WHERE order_id IS NULL) AS order_id,
        count(*) FILTER (WHERE order_date IS NULL) AS order_date,
        count(*) FILTER (WHERE customer_id IS NULL) AS customer_id
      FROM clean_orders)
UNPIVOT (n FOR c IN (order_id, order_date, customer_id))"""

RUN_SNAPSHOT_TESTS_SQL = _with(_CLEAN, _LEDGER, _SNAPSHOT, _SNAPSHOT_NULLS) + """,
tests AS (
  SELECT 'unique' AS test, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT customer_id FROM snapshot WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'not_null', column_name, null_rows FROM snapshot_nulls
)
SELECT test, column_name, failures, failures = 0 AS passed FROM tests"""

DUPLICATE_ORDERS_REPORT_SQL = """
WITH records AS (
  SELECT index_id, order_id, date, customer_id, zone, cuisine, store_name, branch_name, promo_id,
         promo_name, cashback_expiration_date, gmv, platform_commission, cashback_gained,
         cashback_remaining_snapshot, discount, platform_discount_share, merchant_discount_share,
         cashback_redeemed, platform_cashback_share, merchant_cashback_share, count(*) AS n
  FROM order_log GROUP BY ALL
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_records,
  list_sort(list(DISTINCT index_id)) AS index_ids, count(*) > 1 AS conflicting
FROM records GROUP BY order_id HAVING sum(n) > 1"""

PARTNER_KEY_COLLISIONS_SQL = _with(_CLEAN) + """
SELECT partner_id, CAST(count(DISTINCT (store_name, branch_name)) AS BIGINT) AS pairs,
  CAST(count(*) AS BIGINT) AS orders
FROM clean_orders WHERE partner_id IS NOT NULL
GROUP BY partner_id HAVING count(DISTINCT (store_name, branch_name)) >= 2"""

CAMPAIGN_NAME_VARIANTS_SQL = """
WITH names AS (
  SELECT promo_name,
         lower(regexp_replace(regexp_replace(promo_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normal_name,
         count(*) AS n
  FROM order_log WHERE promo_name IS NOT NULL GROUP BY promo_name
)
SELECT normal_name, list_sort(list(promo_name)) AS spellings, CAST(sum(n) AS BIGINT) AS orders
FROM names GROUP BY normal_name HAVING count(*) >= 2"""

SHARE_CONSISTENCY_CHECK_SQL = """
SELECT 'discount_split' AS rule,
  CAST(count(*) FILTER (WHERE platform_discount_share + merchant_discount_share <> discount) AS BIGINT) AS failing_rows,
  CAST(count(*) AS BIGINT) AS checked_rows
FROM order_log
WHERE discount IS NOT NULL AND platform_discount_share IS NOT NULL AND merchant_discount_share IS NOT NULL
UNION ALL
SELECT 'cashback_split',
  CAST(count(*) FILTER (WHERE platform_cashback_share + merchant_cashback_share <> cashback_gained) AS BIGINT),
  CAST(count(*) AS BIGINT)
FROM order_log
WHERE cashback_gained IS NOT NULL AND platform_cashback_share IS NOT NULL AND merchant_cashback_share IS NOT NULL"""

NULL_PARTNER_ORDERS_SQL = """
SELECT CASE WHEN store_name IS NULL AND branch_name IS NULL THEN 'both'
            WHEN store_name IS NULL THEN 'store' ELSE 'branch' END AS missing_part,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(gmv) AS DECIMAL(28,4)) AS revenue,
  CAST(count(DISTINCT store_name) AS BIGINT) AS stores
FROM order_log WHERE store_name IS NULL OR branch_name IS NULL GROUP BY 1"""

RECONCILE_MODELS_SQL = (
    "WITH tiers AS (" + RFM_TIERS_SQL + "),\n"
    + _CLEAN + "," + _LEDGER + "," + _SNAPSHOT + "," + _PARTNER_LEDGER + """,
growth AS (""" + MONTHLY_GROWTH_SQL + """),
campaigns AS (""" + CAMPAIGN_LEDGER_SQL + """),
orders AS (SELECT CAST(count(order_id) AS DECIMAL(38,4)) AS v FROM clean_orders),
revenue AS (SELECT CAST(sum(order_total) AS DECIMAL(38,4)) AS v FROM clean_orders),
checks AS (
  SELECT 'snapshot_orders' AS "check", (SELECT CAST(sum(total_orders) AS DECIMAL(38,4)) FROM snapshot) AS l,
         (SELECT v FROM orders) AS r
  UNION ALL SELECT 'growth_orders', (SELECT CAST(sum(total_orders) AS DECIMAL(38,4)) FROM growth),
         (SELECT v FROM orders)
  UNION ALL SELECT 'growth_revenue', (SELECT CAST(sum(total_revenue) AS DECIMAL(38,4)) FROM growth),
         (SELECT v FROM revenue)
  UNION ALL SELECT 'snapshot_revenue', (SELECT CAST(sum(total_gross_revenue) AS DECIMAL(38,4)) FROM snapshot),
         (SELECT v FROM revenue)
  UNION ALL SELECT 'partner_orders',
         (SELECT CAST(sum(m) AS DECIMAL(38,4)) FROM (SELECT max(running_total_orders) AS m
                                                     FROM partner_ledger GROUP BY partner_id)),
         (SELECT v FROM orders)
  UNION ALL SELECT 'campaign_conversions',
         (SELECT CAST(sum(c) AS DECIMAL(38,4)) FROM (
            SELECT running_total_conversions AS c FROM campaigns
            QUALIFY row_number() OVER (PARTITION BY campaign_name
                                       ORDER BY order_date DESC NULLS FIRST) = 1)),
         (SELECT CAST(count(order_id) AS DECIMAL(38,4)) FROM clean_orders
          WHERE campaign_name IS NOT NULL AND campaign_name <> 'NO PROMO')
  UNION ALL SELECT 'rfm_customers', (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM tiers),
         (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM snapshot)
)
SELECT "check", l AS left_value, r AS right_value, l IS NOT DISTINCT FROM r AS matches FROM checks"""
)

CASHBACK_LIABILITY_SQL = _with(_CLEAN) + """,
per AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         cashback_remaining AS bal
  FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND cashback_remaining IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, date_trunc('month', order_date)
                             ORDER BY order_date DESC, order_id DESC, index_id DESC) = 1
),
calendar AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM clean_orders WHERE customer_id IS NOT NULL
),
latest AS (
  SELECT c.month, p.customer_id, arg_max(p.bal, p.month) AS bal
  FROM calendar c LEFT JOIN per p ON p.month <= c.month
  GROUP BY c.month, p.customer_id
),
totals AS (
  SELECT month, coalesce(sum(bal), 0) AS outstanding, count(*) FILTER (WHERE bal > 0) AS holders FROM latest GROUP BY month
)
SELECT month,
  CAST(outstanding AS DECIMAL(20,2)) AS outstanding_cashback,
  CAST(holders AS BIGINT) AS customers_with_balance,
  CAST(outstanding - coalesce(lag(outstanding) OVER (ORDER BY month), 0) AS DECIMAL(20,2)) AS balance_change
FROM totals"""

PARTNER_COHORT_RETENTION_SQL = _with(_CLEAN) + """,
dated AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (
  SELECT DISTINCT customer_id,
    first_value(partner_id) OVER w AS partner_id, first_value(month) OVER w AS first_month
  FROM dated WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id, index_id)
),
possible AS (
  SELECT partner_id, customer_id, CAST(n AS INTEGER) AS month_offset,
    CAST(first_month + to_months(CAST(n AS INTEGER)) AS DATE) AS month
  FROM firsts, generate_series(0, 2000) s(n)
  WHERE first_month + to_months(CAST(n AS INTEGER)) <= (SELECT max(month) FROM dated)
)
SELECT partner_id, month_offset, count(*) AS eligible_customers, count(a.month) AS active_customers,
  CAST(count(a.month) AS DOUBLE) / count(*) AS retention
FROM possible p LEFT JOIN (SELECT DISTINCT customer_id, month FROM dated) a
  ON a.customer_id = p.customer_id AND a.month = p.month
GROUP BY partner_id, month_offset"""

CAMPAIGN_INCREMENTALITY_SQL = _with(_CLEAN) + """,
dated AS (
  SELECT customer_id, order_date, order_total, nullif(campaign_name, 'NO PROMO') AS campaign_name
  FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
starts AS (
  SELECT campaign_name, customer_id, min(order_date) AS start
  FROM dated WHERE campaign_name IS NOT NULL GROUP BY ALL
),
periods AS (
  SELECT s.campaign_name, s.customer_id, o.order_total,
    CASE WHEN o.campaign_name = s.campaign_name THEN 'campaign'
         WHEN o.campaign_name IS NULL AND o.order_date >= s.start THEN 'unpromoted'
         WHEN o.campaign_name IS NULL THEN 'baseline' END AS period
  FROM starts s JOIN dated o ON o.customer_id = s.customer_id
    AND o.order_date >= s.start - 28 AND o.order_date < s.start + 28
),
sums AS (
  SELECT campaign_name, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (period = 'campaign') AS campaign_orders,
    coalesce(sum(order_total) FILTER (period = 'campaign'), 0) AS campaign_revenue,
    count(*) FILTER (period = 'unpromoted') AS unpromoted_orders,
    coalesce(sum(order_total) FILTER (period = 'unpromoted'), 0) AS unpromoted_revenue,
    count(*) FILTER (period = 'baseline') AS baseline_orders,
    coalesce(sum(order_total) FILTER (period = 'baseline'), 0) AS baseline_revenue
  FROM periods GROUP BY campaign_name
)
SELECT *, campaign_orders + unpromoted_orders - baseline_orders AS incremental_orders,
  campaign_revenue + unpromoted_revenue - baseline_revenue AS incremental_revenue
FROM sums"""
