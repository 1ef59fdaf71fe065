"""Reference SQL for the daily run, in DuckDB."""

from __future__ import annotations

from tributary.plans.change_sql import _EVENTS, _state
from tributary.plans.identity_sql import LINKED_ACCOUNTS_SQL
from tributary.plans.sql_parts import SOURCE_DATE, norm

DAILY_CHANGE_APPLY_SQL = f"""
WITH {_EVENTS.replace("last_name", "last_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day", 1)},
{_state('crm_customers', 'crm_customer_id', 's_crm')},
{_state('erp_customers', 'erp_customer_id', 's_erp')},
{_state('ecommerce_customers', 'ecommerce_customer_id', 's_web')},
{_state('loyalty_customers', 'loyalty_customer_id', 's_loy')},
known AS (
  SELECT 'crm' AS sys, crm_customer_id AS id FROM s_crm
  UNION ALL SELECT 'erp', erp_customer_id FROM s_erp
  UNION ALL SELECT 'ecommerce', ecommerce_customer_id FROM s_web
  UNION ALL SELECT 'loyalty', loyalty_customer_id FROM s_loy
),
touched AS (
  SELECT ev.day, ev.source_system AS sys, count(DISTINCT ev.customer_id) AS n
  FROM ev JOIN known ON ev.source_system = known.sys AND ev.customer_id = known.id GROUP BY ALL
),
arr AS (SELECT day, count(*) AS n FROM ev WHERE event_type = 'signup' GROUP BY day),
ord AS (
  SELECT ev.day, count(*) AS n FROM ev JOIN known ON known.sys = 'erp' AND ev.source_system = 'erp' AND ev.customer_id = known.id
  WHERE event_type = 'purchase' GROUP BY ev.day
),
days AS (SELECT CAST(d AS DATE) AS run_date FROM range(TIMESTAMP '2026-03-03', TIMESTAMP '2026-03-17', INTERVAL 1 DAY) t(d))
SELECT run_date,
  coalesce((SELECT n FROM touched WHERE day = run_date AND sys = 'crm'), 0) + coalesce((SELECT n FROM arr WHERE day = run_date), 0) AS crm_changed,
  coalesce((SELECT n FROM touched WHERE day = run_date AND sys = 'erp'), 0) + coalesce((SELECT n FROM arr WHERE day = run_date), 0) AS erp_changed,
  coalesce((SELECT n FROM touched WHERE day = run_date AND sys = 'ecommerce'), 0) + coalesce((SELECT n FROM arr WHERE day = run_date), 0) AS web_changed,
  coalesce((SELECT n FROM touched WHERE day = run_date AND sys = 'loyalty'), 0) + coalesce((SELECT n FROM arr WHERE day = run_date), 0) AS loyalty_changed,
  coalesce((SELECT n FROM arr WHERE day = run_date), 0) AS new_customers,
  coalesce((SELECT n FROM ord WHERE day = run_date), 0) AS new_orders
FROM days
"""

_DATED_EVENTS = _EVENTS.replace("last_name", "last_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS run_date", 1)
_IN_RUN = "run_date BETWEEN DATE '2026-03-03' AND DATE '2026-03-16'"

#: All columns but ``payment_id``, whose value is free.
DAILY_ORDERS_PUBLISH_SQL = f"""
WITH {_DATED_EVENTS}, {_state('erp_customers', 'erp_customer_id')}
SELECT run_date, order_id, customer_id AS erp_customer_id, 'delivered' AS order_status,
       event_time AS order_purchase_timestamp, CAST(amount AS DECIMAL(18, 2)) AS payment_value
FROM ev WHERE source_system = 'erp' AND event_type = 'purchase' AND {_IN_RUN}
  AND customer_id IN (SELECT erp_customer_id FROM st)
"""


def _first(table: str, columns: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table} WHERE {SOURCE_DATE} = (SELECT min({SOURCE_DATE}) FROM {table})))"


DAILY_LOAD_SUMMARY_SQL = f"""
WITH changed AS ({DAILY_CHANGE_APPLY_SQL}),
{_DATED_EVENTS}, {_state('erp_customers', 'erp_customer_id', 'accounts')}, {_state('loyalty_customers', 'loyalty_customer_id', 'members')},
links AS ({LINKED_ACCOUNTS_SQL}),
active AS (
  SELECT run_date, customer_id AS member FROM ev
  WHERE source_system = 'loyalty' AND event_type = 'redemption' AND customer_id IN (SELECT loyalty_customer_id FROM members)
  UNION
  SELECT run_date, member FROM ev JOIN links ON ev.customer_id = links.account
  WHERE source_system = 'erp' AND event_type = 'purchase' AND account IN (SELECT erp_customer_id FROM accounts)
    AND member IN (SELECT loyalty_customer_id FROM members)
),
points AS (SELECT run_date, count(*) AS n FROM active GROUP BY run_date),
rows_of AS (
  SELECT run_date, 'crm/customers' AS dataset, crm_changed AS published, new_customers AS gained, {_first('crm_customers', norm('crm_customer_id'))} AS opening FROM changed
  UNION ALL SELECT run_date, 'erp/customers', erp_changed, new_customers, {_first('erp_customers', norm('erp_customer_id'))} FROM changed
  UNION ALL SELECT run_date, 'ecommerce/customers', web_changed, new_customers, {_first('ecommerce_customers', norm('ecommerce_customer_id'))} FROM changed
  UNION ALL SELECT run_date, 'loyalty/customers', coalesce(n, 0) + new_customers, new_customers, {_first('loyalty_customers', norm('loyalty_customer_id'))}
    FROM changed LEFT JOIN points USING (run_date)
  UNION ALL SELECT run_date, 'erp/orders', new_orders, new_orders, {_first('erp_orders', 'order_id')} FROM changed
  UNION ALL SELECT run_date, 'erp/payments', new_orders, new_orders,
    {_first('erp_payments', 'order_id, payment_sequential, payment_type, payment_installments, payment_value, payment_id')} FROM changed
)
SELECT run_date, CAST(run_date + 1 AS DATE) AS next_date, dataset, published AS published_rows,
       CAST(opening + sum(gained) OVER (PARTITION BY dataset ORDER BY run_date) AS BIGINT) AS state_rows
FROM rows_of
"""
