"""Reference SQL for the key profiling jobs, in DuckDB."""

from __future__ import annotations

from tributary.plans.sql_parts import SOURCE_DATE

_KEYS = {
    "crm_customers": ["crm_customer_id"],
    "erp_customers": ["erp_customer_id"],
    "erp_orders": ["order_id"],
    "erp_payments": ["order_id", "payment_sequential"],
    "ecommerce_customers": ["ecommerce_customer_id"],
    "ecommerce_products": ["product_id"],
    "ecommerce_sellers": ["seller_id"],
    "loyalty_customers": ["loyalty_customer_id"],
}


def _stability(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""SELECT '{table}' AS table_name, d AS snapshot_date, count(*) AS row_count,
       count(DISTINCT ({cols})) + max(CASE WHEN ({cols}) IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) FILTER (WHERE {nulls}) AS null_rows
FROM (SELECT *, {SOURCE_DATE} AS d FROM {table}) WHERE d IS NOT NULL GROUP BY d"""


SNAPSHOT_STABILITY_SQL = f"""
WITH s AS (
{chr(10).join(('UNION ALL ' if i else '') + _stability(t, k) for i, (t, k) in enumerate(_KEYS.items()))}
)
SELECT *, null_rows = 0 AND distinct_values / row_count >= 0.999 AS valid FROM s
"""

DUPLICATE_KEYS_SQL = """
SELECT order_id, payment_sequential, count(*) AS occurrences FROM erp_payments
GROUP BY order_id, payment_sequential HAVING count(*) > 1
"""
