"""Reference SQL for the change-feed jobs, in DuckDB."""

from __future__ import annotations

from tributary.plans.sql_parts import SOURCE_DATE, half_up_div, norm

_EVENTS = f"""ev AS (
  SELECT event_id, event_time, lower(trim(event_type)) AS event_type, source_system,
         {norm('customer_id')} AS customer_id, phone, email, street, city, state, browser, device,
         order_id, amount, points_requested, first_name, middle_name, last_name
  FROM change_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""


def _state(table: str, key: str, name: str = "st") -> str:
    return f"""{name} AS (
  SELECT * REPLACE ({norm(key)} AS {key}) FROM {table}
  WHERE {SOURCE_DATE} = (SELECT min({SOURCE_DATE}) FROM {table})
  QUALIFY row_number() OVER (PARTITION BY {norm(key)} ORDER BY landing_file) = 1
)"""


def _used(system: str, types: list[str], key: str, state: str = "st") -> str:
    kinds = ", ".join(f"'{t}'" for t in types)
    return f"""used AS (
  SELECT ev.* FROM ev JOIN (SELECT {key} AS k FROM {state}) known ON ev.customer_id = known.k
  WHERE source_system = '{system}' AND event_type IN ({kinds})
)"""


def _latest(name: str, cols: str, where: str) -> str:
    return f"""{name} AS (
  SELECT customer_id, {cols} FROM used WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) = 1
)"""


CHANGE_EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn), deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS deliveries
  FROM change_events
) WHERE rn = 1
"""

APPLY_CONTACT_CHANGES_SQL = f"""
WITH {_EVENTS}, {_state('crm_customers', 'crm_customer_id')},
{_used('crm', ['phone_change', 'email_change', 'address_change'], 'crm_customer_id')},
{_latest('ph', 'phone', "event_type = 'phone_change' AND phone IS NOT NULL")},
{_latest('em', 'email', "event_type = 'email_change' AND email IS NOT NULL")},
{_latest('ad', 'street, city, state', "event_type = 'address_change' AND street IS NOT NULL")},
n AS (SELECT customer_id, count(*) AS c FROM used GROUP BY customer_id)
SELECT st.crm_customer_id, coalesce(ph.phone, st.phone) AS phone, coalesce(em.email, st.email) AS email,
       CASE WHEN ad.customer_id IS NOT NULL THEN ad.street ELSE st.street END AS street,
       CASE WHEN ad.customer_id IS NOT NULL THEN ad.city ELSE st.city END AS city,
       CASE WHEN ad.customer_id IS NOT NULL THEN ad.state ELSE st.state END AS state,
       coalesce(n.c, 0) AS applied_events
FROM st
LEFT JOIN ph ON ph.customer_id = st.crm_customer_id
LEFT JOIN em ON em.customer_id = st.crm_customer_id
LEFT JOIN ad ON ad.customer_id = st.crm_customer_id
LEFT JOIN n ON n.customer_id = st.crm_customer_id
"""

APPLY_LOGINS_SQL = f"""
WITH {_EVENTS}, {_state('ecommerce_customers', 'ecommerce_customer_id')},
{_used('ecommerce', ['login'], 'ecommerce_customer_id')},
{_latest('br', 'browser', 'browser IS NOT NULL')},
{_latest('dv', 'device', 'device IS NOT NULL')},
n AS (SELECT customer_id, count(*) AS c, max(event_time) AS last FROM used GROUP BY customer_id)
SELECT st.ecommerce_customer_id, greatest(st.last_login, n.last) AS last_login,
       coalesce(br.browser, st.browser) AS browser, coalesce(dv.device, st.device) AS device,
       coalesce(n.c, 0) AS logins
FROM st
LEFT JOIN br ON br.customer_id = st.ecommerce_customer_id
LEFT JOIN dv ON dv.customer_id = st.ecommerce_customer_id
LEFT JOIN n ON n.customer_id = st.ecommerce_customer_id
"""

ACCUMULATE_ORDERS_SQL = f"""
WITH {_EVENTS}, {_state('erp_customers', 'erp_customer_id')},
{_used('erp', ['purchase'], 'erp_customer_id')},
n AS (SELECT customer_id, count(*) AS c, sum(coalesce(amount, 0)) AS a FROM used GROUP BY customer_id)
SELECT st.erp_customer_id, coalesce(n.c, 0) AS new_orders, CAST(coalesce(n.a, 0) AS DECIMAL(18,2)) AS new_amount,
       coalesce(st.total_orders, 0) + coalesce(n.c, 0) AS total_orders,
       CAST(coalesce(st.total_spent, 0) + coalesce(n.a, 0) AS DECIMAL(18,2)) AS total_spent,
       st.last_purchase
FROM st LEFT JOIN n ON n.customer_id = st.erp_customer_id
"""

RECOMPUTE_CHANGED_SQL = f"""
SELECT erp_customer_id, total_orders, total_spent,
       coalesce({half_up_div('total_spent', 'total_orders')}, CAST(0 AS DECIMAL(18,2))) AS average_ticket,
       CASE WHEN total_spent IS NULL THEN 'Prospect' WHEN total_spent < 1000 THEN 'Retail'
            WHEN total_spent < 5000 THEN 'Silver' WHEN total_spent < 15000 THEN 'Gold' ELSE 'Corporate' END AS customer_group,
       CASE WHEN total_spent IS NULL THEN 'PREPAID' WHEN total_spent < 1000 THEN 'NET15'
            WHEN total_spent < 5000 THEN 'NET30' WHEN total_spent < 15000 THEN 'NET45' ELSE 'NET60' END AS payment_terms,
       CAST(least(round(greatest(3000, coalesce(total_spent, 0) * 3.0) *
            CASE WHEN coalesce(total_orders, 0) > 20 THEN 1.5 ELSE 1 END, 2), 250000) AS DECIMAL(18,2)) AS credit_limit
FROM ({ACCUMULATE_ORDERS_SQL}) WHERE new_orders > 0
"""

REDEEM_POINTS_SQL = f"""
WITH {_EVENTS}, {_state('loyalty_customers', 'loyalty_customer_id')},
{_used('loyalty', ['redemption'], 'loyalty_customer_id')},
n AS (SELECT customer_id, sum(coalesce(points_requested, 0)) AS r FROM used GROUP BY customer_id),
m AS (
  SELECT st.*, CAST(coalesce(n.r, 0) AS BIGINT) AS requested,
         least(coalesce(st.available_points, 0), coalesce(n.r, 0)) AS moved
  FROM st LEFT JOIN n ON n.customer_id = st.loyalty_customer_id
)
SELECT loyalty_customer_id, requested, points, CAST(coalesce(redeemed_points, 0) + moved AS BIGINT) AS redeemed_points,
       CAST(available_points - moved AS BIGINT) AS available_points
FROM m
"""

CHANGED_ROWS_SQL = f"""
WITH {_EVENTS},
{_state('crm_customers', 'crm_customer_id', 's_crm')},
{_state('erp_customers', 'erp_customer_id', 's_erp')},
{_state('ecommerce_customers', 'ecommerce_customer_id', 's_web')},
{_state('loyalty_customers', 'loyalty_customer_id', 's_loy')},
known AS (
  SELECT 'crm' AS source_system, crm_customer_id AS customer_id FROM s_crm
  UNION ALL SELECT 'erp', erp_customer_id FROM s_erp
  UNION ALL SELECT 'ecommerce', ecommerce_customer_id FROM s_web
  UNION ALL SELECT 'loyalty', loyalty_customer_id FROM s_loy
)
SELECT ev.source_system, ev.customer_id, count(*) AS events
FROM ev JOIN known ON ev.source_system = known.source_system AND ev.customer_id = known.customer_id
GROUP BY ALL
"""


def _max_number(table: str, key: str, prefix: str) -> str:
    n = norm(key)
    return (
        f"(SELECT coalesce(max(CAST(substr({n}, {len(prefix) + 1}) AS HUGEINT)), 0) FROM {table} "
        f"WHERE regexp_full_match({n}, '{prefix}[0-9]+'))"
    )


def _padded(prefix: str, number: str) -> str:
    text = f"CAST({number} AS VARCHAR)"
    return f"'{prefix}' || CASE WHEN length({text}) >= 8 THEN {text} ELSE lpad({text}, 8, '0') END"


_ARRIVALS = f"""arr AS (
  SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS seq FROM ev WHERE event_type = 'signup'
)"""

SEQUENTIAL_IDS_SQL = f"""
WITH {_EVENTS}, {_ARRIVALS}
SELECT event_id, seq, {_padded('CRM', _max_number('crm_customers', 'crm_customer_id', 'CRM') + ' + seq')} AS new_crm_customer_id
FROM arr
"""

ONBOARD_CUSTOMERS_SQL = f"""
WITH {_EVENTS}, {_ARRIVALS}
SELECT event_id,
       {_padded('CRM', _max_number('crm_customers', 'crm_customer_id', 'CRM') + ' + seq')} AS crm_customer_id,
       {_padded('ERP', _max_number('erp_customers', 'erp_customer_id', 'ERP') + ' + seq')} AS erp_customer_id,
       {_padded('WEB', _max_number('ecommerce_customers', 'ecommerce_customer_id', 'WEB') + ' + seq')} AS ecommerce_customer_id,
       {_padded('LOY', _max_number('loyalty_customers', 'loyalty_customer_id', 'LOY') + ' + seq')} AS loyalty_customer_id,
       nullif(concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')), '') AS full_name,
       email, phone, city, 'ACTIVE' AS status, 'Retail' AS customer_group, 'NET15' AS payment_terms,
       CAST(3000 AS DECIMAL(18,2)) AS credit_limit, 0 AS total_orders, 'Bronze' AS tier, 0 AS points,
       true AS active_member
FROM arr
"""

REMAP_KEY_SQL = f"""
WITH f AS (
  SELECT * FROM erp_orders WHERE {SOURCE_DATE} = (SELECT min({SOURCE_DATE}) FROM erp_orders)
), rows AS (SELECT DISTINCT order_id, customer_id FROM f),
lookup AS (
  SELECT DISTINCT customer_id, {norm('erp_customer_id')} AS erp_customer_id FROM f
  WHERE customer_id IS NOT NULL AND {norm('erp_customer_id')} IS NOT NULL AND {norm('erp_customer_id')} <> ''
)
SELECT rows.order_id, rows.customer_id, lookup.erp_customer_id
FROM rows LEFT JOIN lookup ON rows.customer_id = lookup.customer_id
"""
