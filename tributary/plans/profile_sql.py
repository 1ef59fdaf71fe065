"""Reference SQL for the profiling reports, in DuckDB."""

from __future__ import annotations

from tributary.plans.sql_parts import LANDING_COLUMNS, SOURCE_DATE, columns, norm

# Source columns of the tables that are not landing extracts.
OTHER_COLUMNS = {
    "change_events": [
        "event_id", "event_time", "received_at", "event_type", "source_system", "customer_id", "phone", "email",
        "street", "city", "state", "browser", "device", "order_id", "amount", "points_requested", "first_name",
        "middle_name", "last_name", "birth_date",
    ],
    "key_decisions": ["decision_id", "table_name", "key_columns", "decision", "decided_by", "decided_at", "note"],
    "key_reviews": ["review_id", "analysis_id", "table_name", "reviewed_at", "reviewer", "reply", "error"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "shipping_limit_date"],
}
# Boolean columns, which cannot be keys.
BOOLEAN_COLUMNS = {"newsletter_optin", "is_active", "premium_partner", "active_member"}

_SUMMARY_TABLES = sorted([*LANDING_COLUMNS, *OTHER_COLUMNS])


def _column_count(table: str) -> int:
    if table in LANDING_COLUMNS:
        return len(LANDING_COLUMNS[table]) + 2
    return len(OTHER_COLUMNS[table])


TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {_column_count(t)} AS column_count FROM {t}"
    for t in _SUMMARY_TABLES
)

_ID_COLUMNS = [
    ("crm_customers", "crm_customer_id"), ("erp_customers", "erp_customer_id"), ("erp_orders", "order_id"),
    ("erp_payments", "order_id"), ("ecommerce_customers", "ecommerce_customer_id"), ("ecommerce_products", "product_id"),
    ("ecommerce_sellers", "seller_id"), ("loyalty_customers", "loyalty_customer_id"), ("order_items", "order_id"),
    ("change_events", "event_id"),
]

DISTINCT_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count(DISTINCT {c}) AS distinct_values, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in _ID_COLUMNS
)


def _eligible(table: str) -> list[str]:
    return [c for c in columns(table) if c not in BOOLEAN_COLUMNS]


KEY_PROFILE_EXACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / count(*) AS uniqueness_ratio FROM {t}"
    for t in LANDING_COLUMNS
    for c in _eligible(t)
)


def _repeated(table: str) -> str:
    cols = ", ".join(columns(table))
    return f"""SELECT '{table}' AS table_name, a.d AS source_date, a.files, a.row_count, b.distinct_rows FROM (
  SELECT {SOURCE_DATE} AS d, count(DISTINCT landing_file) AS files, count(*) AS row_count FROM {table}
  WHERE {SOURCE_DATE} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT landing_file) > 1
) a JOIN (
  SELECT d, count(*) AS distinct_rows FROM (SELECT DISTINCT {SOURCE_DATE} AS d, {cols} FROM {table}) WHERE d IS NOT NULL GROUP BY d
) b ON a.d = b.d"""


REPEATED_DROPS_SQL = "\nUNION ALL\n".join(_repeated(t) for t in LANDING_COLUMNS)

_FILES = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, landing_file, landed_at, {SOURCE_DATE} AS source_date FROM {t}"
    for t in LANDING_COLUMNS
)

LATE_DROPS_SQL = f"""
WITH f AS (SELECT * FROM ({_FILES}) WHERE source_date IS NOT NULL)
SELECT a.table_name, a.landing_file, a.source_date, a.landed_at, count(*) AS overtaken_by
FROM f a JOIN f b ON a.table_name = b.table_name AND b.source_date > a.source_date AND b.landed_at < a.landed_at
GROUP BY ALL
"""


def _drift(table: str) -> str:
    cols = columns(table)
    present = ", ".join(f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in cols)
    absent = ", ".join(f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, landing_file, {SOURCE_DATE} AS source_date, count(*) AS row_count, "
        f"list_sort(list_distinct([{present}])) AS present, list_sort(list_distinct([{absent}])) AS absent "
        f"FROM {table} GROUP BY landing_file"
    )


SCHEMA_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(_drift(t) for t in LANDING_COLUMNS)


def _first_seen(table: str, values: str, where: str) -> str:
    return f"SELECT {values}, min({SOURCE_DATE}) AS f FROM {table} WHERE {SOURCE_DATE} IS NOT NULL AND {where} GROUP BY ALL"


LOAD_CONTROL_SQL = f"""
WITH days AS (SELECT DISTINCT source_date AS d FROM ({_FILES}) WHERE source_date IS NOT NULL),
crm AS ({_first_seen('crm_customers', norm('crm_customer_id') + ' AS v', norm('crm_customer_id') + ' IS NOT NULL')}),
erp AS ({_first_seen('erp_customers', norm('erp_customer_id') + ' AS v', norm('erp_customer_id') + ' IS NOT NULL')}),
web AS ({_first_seen('ecommerce_customers', norm('ecommerce_customer_id') + ' AS v', norm('ecommerce_customer_id') + ' IS NOT NULL')}),
loy AS ({_first_seen('loyalty_customers', norm('loyalty_customer_id') + ' AS v', norm('loyalty_customer_id') + ' IS NOT NULL')}),
ord AS ({_first_seen('erp_orders', 'order_id', 'order_id IS NOT NULL')}),
pay AS ({_first_seen('erp_payments', ', '.join(columns('erp_payments')), 'true')})
SELECT CAST(d AS TIMESTAMP) AS last_execution, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS next_execution,
       (SELECT count(*) FROM crm WHERE f <= d) AS crm_records,
       (SELECT count(*) FROM erp WHERE f <= d) AS erp_records,
       (SELECT count(*) FROM web WHERE f <= d) AS web_records,
       (SELECT count(*) FROM loy WHERE f <= d) AS loyalty_records,
       (SELECT count(*) FROM ord WHERE f <= d) AS orders,
       (SELECT count(*) FROM pay WHERE f <= d) AS payments
FROM days
"""
