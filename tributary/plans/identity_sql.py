"""Reference SQL for the read-side vault jobs, in DuckDB."""

from __future__ import annotations

from tributary.plans.customer_sql import CUSTOMER_METRICS_SQL
from tributary.plans.sql_parts import h, norm
from tributary.plans.vault_sql import (
    HUB_CUSTOMER_SQL,
    HUB_ORDER_SQL,
    LINK_CUSTOMER_ORDER_SQL,
    SAME_AS_CUSTOMER_SQL,
    SAT_CUSTOMER_CRM_SQL,
    SAT_CUSTOMER_ECOMMERCE_SQL,
    SAT_CUSTOMER_ERP_SQL,
    SAT_CUSTOMER_LOYALTY_SQL,
)

HUB_LOOKUP_SQL = f"""
SELECT * FROM ({HUB_CUSTOMER_SQL})
WHERE customer_bk IN ('CRM0000001', 'ERP0000001', 'WEB0000001', 'LOY0000001', 'CRM0000002', 'NO-SUCH-KEY')
"""

SATELLITE_HISTORY_SQL = f"""
WITH hub AS ({HUB_CUSTOMER_SQL}), sat AS ({SAT_CUSTOMER_CRM_SQL})
SELECT customer_hk, hb.customer_bk, CAST(row_number() OVER w AS INTEGER) AS version_no, load_datetime, _source_date,
       lead(load_datetime) OVER w AS next_load_datetime, record_source, email, phone, street, city, state, hashdiff
FROM sat JOIN (SELECT customer_hk, customer_bk FROM hub) hb USING (customer_hk)
WINDOW w AS (PARTITION BY customer_hk ORDER BY load_datetime, _source_date NULLS FIRST)
"""

SATELLITE_CURRENT_SQL = f"""
WITH hub AS ({HUB_CUSTOMER_SQL}), sat AS ({SAT_CUSTOMER_CRM_SQL})
SELECT customer_hk, hb.customer_bk, load_datetime, _source_date, count(*) OVER (PARTITION BY customer_hk) AS versions,
       email, phone, street, city, state, status, hashdiff
FROM sat JOIN (SELECT customer_hk, customer_bk FROM hub) hb USING (customer_hk)
QUALIFY row_number() OVER (PARTITION BY customer_hk ORDER BY load_datetime DESC, _source_date DESC NULLS LAST) = 1
"""

SAME_AS_NEIGHBOURS_SQL = f"""
WITH e AS ({SAME_AS_CUSTOMER_SQL}),
q AS (
  SELECT {norm('c')} AS query_context, {norm('k')} AS query_bk, {h('c', 'k')} AS hk
  FROM (VALUES ('CRM', 'CRM0000001'), ('ERP', 'ERP0000001'), ('ECOMMERCE', 'WEB0000001'), ('CRM', 'CRM0000002')) v(c, k)
)
SELECT query_context, query_bk, customer_hk_right AS neighbour_hk, context_right AS neighbour_context, match_rule, match_value
FROM e JOIN q ON e.customer_hk_left = q.hk
UNION ALL
SELECT query_context, query_bk, customer_hk_left AS neighbour_hk, context_left AS neighbour_context, match_rule, match_value
FROM e JOIN q ON e.customer_hk_right = q.hk
"""

ORDER_IDENTITIES_SQL = f"""
WITH lnk AS ({LINK_CUSTOMER_ORDER_SQL}), ho AS ({HUB_ORDER_SQL}), hc AS ({HUB_CUSTOMER_SQL}), e AS ({SAME_AS_CUSTOMER_SQL}),
u AS (SELECT customer_hk_left AS src, customer_hk_right AS dst FROM e UNION SELECT customer_hk_right, customer_hk_left FROM e),
h0 AS (SELECT DISTINCT order_hk, customer_hk, 0 AS hop FROM lnk),
h1 AS (SELECT DISTINCT h0.order_hk, u.dst AS customer_hk, 1 AS hop FROM h0 JOIN u ON h0.customer_hk = u.src),
h2 AS (SELECT DISTINCT h1.order_hk, u.dst AS customer_hk, 2 AS hop FROM h1 JOIN u ON h1.customer_hk = u.src),
a AS (
  SELECT order_hk, customer_hk, CAST(min(hop) AS INTEGER) AS hop
  FROM (SELECT * FROM h0 UNION ALL SELECT * FROM h1 UNION ALL SELECT * FROM h2) GROUP BY ALL
)
SELECT a.order_hk, ho.order_bk, a.customer_hk, hc.business_key_context, a.hop
FROM a LEFT JOIN ho USING (order_hk) LEFT JOIN hc USING (customer_hk)
"""

CUSTOMER_POINT_IN_TIME_SQL = f"""
WITH hub AS ({HUB_CUSTOMER_SQL}),
versions AS (
  SELECT customer_hk, load_datetime, _source_date, hashdiff FROM ({SAT_CUSTOMER_CRM_SQL})
  UNION ALL SELECT customer_hk, load_datetime, _source_date, hashdiff FROM ({SAT_CUSTOMER_ERP_SQL})
  UNION ALL SELECT customer_hk, load_datetime, _source_date, hashdiff FROM ({SAT_CUSTOMER_ECOMMERCE_SQL})
  UNION ALL SELECT customer_hk, load_datetime, _source_date, hashdiff FROM ({SAT_CUSTOMER_LOYALTY_SQL})
),
days AS (SELECT CAST(d AS DATE) AS snapshot_date FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-17', INTERVAL 1 DAY) t(d))
SELECT snapshot_date, hub.customer_hk, customer_bk, business_key_context,
       v.load_datetime AS version_load_datetime, v._source_date AS version_source_date, v.hashdiff
FROM days JOIN hub ON epoch(hub.load_datetime) < epoch(CAST(snapshot_date + 1 AS TIMESTAMP))
LEFT JOIN versions v ON v.customer_hk = hub.customer_hk AND epoch(v.load_datetime) < epoch(CAST(snapshot_date + 1 AS TIMESTAMP))
QUALIFY row_number() OVER (
  PARTITION BY snapshot_date, hub.customer_hk ORDER BY v.load_datetime DESC NULLS LAST, v._source_date DESC NULLS LAST
) = 1
"""

#: Needs the table ``labels`` with the smallest key of the person that each hub key belongs to.
CUSTOMER_360_SQL = f"""
WITH hub AS ({HUB_CUSTOMER_SQL}), metrics AS ({CUSTOMER_METRICS_SQL}),
crm AS ({SATELLITE_CURRENT_SQL}),
loy AS (
  SELECT customer_hk, points FROM ({SAT_CUSTOMER_LOYALTY_SQL})
  QUALIFY row_number() OVER (PARTITION BY customer_hk ORDER BY load_datetime DESC, _source_date DESC NULLS LAST) = 1
),
members AS (SELECT label, hub.customer_hk, business_key_context, customer_bk FROM labels JOIN hub USING (customer_hk)),
contact AS (
  SELECT label, email, phone, city FROM members JOIN crm USING (customer_hk)
  QUALIFY row_number() OVER (PARTITION BY label ORDER BY load_datetime DESC, _source_date DESC NULLS LAST, customer_hk) = 1
)
SELECT label AS person_hk, count(*) AS identities, list_sort(list(DISTINCT business_key_context)) AS systems,
       any_value(email) AS email, any_value(phone) AS phone, any_value(city) AS city,
       CAST(coalesce(sum(m.total_orders), 0) AS BIGINT) AS orders, CAST(sum(m.total_spent) AS DECIMAL(18, 2)) AS total_spent,
       max(m.last_purchase) AS last_purchase, CAST(sum(points) AS BIGINT) AS loyalty_points
FROM members LEFT JOIN contact USING (label)
LEFT JOIN metrics m ON business_key_context = 'ERP' AND m.erp_customer_id = customer_bk
LEFT JOIN loy ON loy.customer_hk = members.customer_hk
GROUP BY label
"""

LINKED_ACCOUNTS_SQL = f"""
SELECT member, account FROM (
  SELECT {norm('loyalty_customer_id')} AS member, {norm('erp_customer_id')} AS account FROM loyalty_links
  QUALIFY row_number() OVER (PARTITION BY {norm('loyalty_customer_id')} ORDER BY linked_at DESC, link_id DESC) = 1
) WHERE account IS NOT NULL
"""
