"""Reference SQL for the customer analytics jobs, in DuckDB."""

from __future__ import annotations

from tributary.plans.sql_parts import SOURCE_DATE, columns, half_up_div, md5_uniform, norm

_PARSED_VALUE = (
    "CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\\.[0-9]+)?') "
    "THEN round(TRY_CAST(payment_value AS DECIMAL(38,18)), 2) END"
)

ORDER_VALUE_SQL = f"""
WITH p AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value, payment_id
  FROM erp_payments
)
SELECT order_id, count(*) AS payments, CAST(sum({_PARSED_VALUE}) AS DECIMAL(18,2)) AS order_value,
       count(*) FILTER (WHERE ({_PARSED_VALUE}) IS NULL) AS unparsed_values
FROM p GROUP BY order_id
"""

_PURCHASE_TIME = (
    "coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(order_purchase_timestamp, '%Y-%m-%dT%H:%M:%S.%f'))"
)

CUSTOMER_METRICS_SQL = f"""
WITH cur AS (
  SELECT order_id, {norm('erp_customer_id')} AS erp_customer_id, {_PURCHASE_TIME} AS purchased_at
  FROM erp_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file) = 1
), v AS ({ORDER_VALUE_SQL}),
j AS (
  SELECT cur.*, v.order_value FROM cur LEFT JOIN v USING (order_id)
  WHERE erp_customer_id IS NOT NULL AND erp_customer_id <> ''
)
SELECT erp_customer_id, count(*) AS total_orders,
       CAST(min(purchased_at) AS TIMESTAMPTZ) AS first_purchase, CAST(max(purchased_at) AS TIMESTAMPTZ) AS last_purchase,
       CAST(sum(order_value) AS DECIMAL(18,2)) AS total_spent,
       {half_up_div('sum(order_value)', 'count(order_value)')} AS average_ticket
FROM j GROUP BY erp_customer_id
"""

CUSTOMER_ENRICH_SQL = f"""
WITH base AS (
  SELECT {norm('erp_customer_id')} AS erp_customer_id, customer_name, customer_group, total_orders AS source_total_orders
  FROM erp_customers
  QUALIFY row_number() OVER (PARTITION BY {norm('erp_customer_id')} ORDER BY landed_at DESC, landing_file) = 1
), m AS ({CUSTOMER_METRICS_SQL})
SELECT base.erp_customer_id, customer_name, customer_group, source_total_orders,
       m.total_orders, m.first_purchase, m.last_purchase, m.total_spent, m.average_ticket
FROM base LEFT JOIN m USING (erp_customer_id)
"""

_GROUP = (
    "CASE WHEN total_spent IS NULL THEN 'Prospect' WHEN total_spent < 1000 THEN 'Retail' "
    "WHEN total_spent < 5000 THEN 'Silver' WHEN total_spent < 15000 THEN 'Gold' ELSE 'Corporate' END"
)
_TERMS = (
    "CASE WHEN total_spent IS NULL THEN 'PREPAID' WHEN total_spent < 1000 THEN 'NET15' "
    "WHEN total_spent < 5000 THEN 'NET30' WHEN total_spent < 15000 THEN 'NET45' ELSE 'NET60' END"
)
_PICK = "(CAST(('0x' || substr(md5('42|' || erp_customer_id), 1, 8)) AS UBIGINT) % 2)"
_MANAGER = f"{_GROUP} || CASE WHEN {_PICK} = 0 THEN ' desk A' ELSE ' desk B' END"

CUSTOMER_SEGMENT_SQL = f"""
SELECT erp_customer_id, total_spent, {_GROUP} AS customer_group, {_TERMS} AS payment_terms, {_MANAGER} AS account_manager
FROM ({CUSTOMER_ENRICH_SQL})
"""

_CREDIT = (
    "CAST(least(round(greatest(3000, coalesce(total_spent, 0) * 3.0) * "
    "CASE WHEN coalesce(total_orders, 0) > 20 THEN 1.5 ELSE 1 END, 2), 250000) AS DECIMAL(18,2))"
)

CREDIT_LIMIT_SQL = f"""
SELECT erp_customer_id, total_spent, total_orders, {_CREDIT} AS credit_limit
FROM ({CUSTOMER_ENRICH_SQL})
"""

_POINTS = "coalesce(CAST(trunc(total_spent * 10) AS BIGINT), 0)"
_TIER = "CASE WHEN p < 1000 THEN 'Bronze' WHEN p < 5000 THEN 'Silver' WHEN p < 15000 THEN 'Gold' ELSE 'Platinum' END"

LOYALTY_ACCRUAL_SQL = f"""
WITH e AS (SELECT erp_customer_id, {_POINTS} AS p FROM ({CUSTOMER_ENRICH_SQL}))
SELECT erp_customer_id, p AS points, CAST(trunc(p * 0.4) AS BIGINT) AS redeemed_points,
       greatest(p - CAST(trunc(p * 0.4) AS BIGINT), 0) AS available_points, {_TIER} AS tier,
       CAST(p * 0.01 AS DECIMAL(18,2)) AS wallet_balance
FROM e
"""

INITIAL_CUSTOMER_METRICS_SQL = f"""
WITH e AS (SELECT *, {_POINTS} AS p FROM ({CUSTOMER_ENRICH_SQL}))
SELECT erp_customer_id, total_orders, first_purchase, last_purchase, total_spent, average_ticket,
       {_GROUP} AS customer_group, {_TERMS} AS payment_terms, {_CREDIT} AS credit_limit,
       p AS points, {_TIER} AS tier, CAST(p * 0.01 AS DECIMAL(18,2)) AS wallet_balance
FROM e
"""

FAVORITE_CATEGORY_SQL = f"""
WITH cur AS (
  SELECT order_id, {norm('erp_customer_id')} AS erp_customer_id FROM erp_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file) = 1
), cat AS (
  SELECT product_id, product_category_name AS category FROM ecommerce_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, landing_file) = 1
), counted AS (
  SELECT cur.erp_customer_id, cat.category, count(*) AS items
  FROM order_items i JOIN cur USING (order_id) JOIN cat USING (product_id)
  WHERE cur.erp_customer_id IS NOT NULL AND cur.erp_customer_id <> ''
  GROUP BY ALL
)
SELECT erp_customer_id, category AS favorite_category, items FROM counted
QUALIFY row_number() OVER (PARTITION BY erp_customer_id ORDER BY items DESC, category ASC NULLS LAST) = 1
"""

_CRM = columns("crm_customers")

MASTER_DEDUP_SQL = f"""
SELECT {norm('crm_customer_id')} AS crm_customer_id, {', '.join(_CRM[1:])}, landing_file, landed_at
FROM crm_customers
QUALIFY row_number() OVER (PARTITION BY {norm('crm_customer_id')}
                           ORDER BY landed_at DESC, {SOURCE_DATE} DESC NULLS LAST, landing_file) = 1
"""

__all__ = [name for name in dir() if name.endswith("_SQL")] + ["md5_uniform"]
