"""Reference SQL for the vault loads, stating in DuckDB what each load stores."""

from __future__ import annotations

from tributary.plans.sql_parts import LANDING_COLUMNS, RECORD_SOURCE, SOURCE_DATE, blank, columns, h, norm, text_of


def _hub_sql(prefix: str, sources: list[tuple[str, str, str]]) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT '{ctx}' AS ctx, {norm(col)} AS bk, landed_at, {RECORD_SOURCE} AS rs FROM {table}"
        for table, col, ctx in sources
    )
    return f"""
WITH src AS (
{parts}
)
SELECT {h('ctx', 'bk')} AS {prefix}_hk, bk AS {prefix}_bk, ctx AS business_key_context,
       min(landed_at) AS load_datetime, min(rs) AS record_source
FROM src
WHERE bk IS NOT NULL AND bk <> ''
GROUP BY ctx, bk
"""


def _satellite_sql(table: str, parent: str, parent_hash: str, key_parts: list[str], exclude: list[str]) -> str:
    attrs = [c for c in LANDING_COLUMNS[table] if c.split(":")[0] not in exclude]
    names = [c.split(":")[0] for c in attrs]
    hashdiff = h(*[text_of(c) for c in attrs])
    not_blank = " AND ".join(f"NOT {blank(k)}" for k in key_parts)
    return f"""
WITH r AS (
  SELECT {parent_hash} AS {parent}, landed_at AS load_datetime, {RECORD_SOURCE} AS record_source,
         {', '.join(names)}, {hashdiff} AS hashdiff, {SOURCE_DATE} AS _source_date
  FROM {table}
  WHERE {not_blank}
), v AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY {parent}, load_datetime, _source_date ORDER BY hashdiff) = 1
), c AS (
  SELECT *, lag(hashdiff) OVER (PARTITION BY {parent} ORDER BY load_datetime, _source_date NULLS FIRST) AS prev_hashdiff
  FROM v
)
SELECT {parent}, load_datetime, record_source, {', '.join(names)}, hashdiff, _source_date
FROM c
WHERE prev_hashdiff IS NULL OR prev_hashdiff <> hashdiff
"""


def _same_as_sql(evidence: list[tuple[str, str, str, str, str]]) -> str:
    """Evidence rows are (table, id column, context, rule, value expression)."""
    parts = "\nUNION ALL\n".join(
        f"SELECT {h(repr(ctx), idc)} AS hk, '{ctx}' AS ctx, '{rule}' AS rule, {value} AS value, "
        f"landed_at AS t, {RECORD_SOURCE} AS s FROM {table} WHERE NOT {blank(idc)}"
        for table, idc, ctx, rule, value in evidence
    )
    return f"""
WITH raw AS (
{parts}
), ev AS (
  SELECT rule, value, hk, ctx, t, s FROM raw
  WHERE value IS NOT NULL AND value <> ''
  QUALIFY row_number() OVER (PARTITION BY rule, value, hk, ctx ORDER BY t, s) = 1
), pairs AS (
  SELECT l.hk AS customer_hk_left, r.hk AS customer_hk_right, l.ctx AS context_left, r.ctx AS context_right,
         l.rule AS match_rule, l.value AS match_value, greatest(l.t, r.t) AS load_datetime,
         l.s || '+' || r.s AS record_source
  FROM ev l JOIN ev r ON l.rule = r.rule AND l.value = r.value AND l.ctx <> r.ctx AND l.hk < r.hk
)
SELECT customer_hk_left, customer_hk_right, context_left, context_right, match_rule, match_value,
       CAST(1.0 AS DOUBLE) AS match_score, 'AUTO_MATCHED' AS match_status, load_datetime, record_source,
       {h('customer_hk_left', 'customer_hk_right', 'match_rule')} AS same_as_customer_hk
FROM pairs
QUALIFY row_number() OVER (PARTITION BY customer_hk_left, customer_hk_right, match_rule
                           ORDER BY load_datetime, match_value, record_source) = 1
"""


def _phone_tail(col: str) -> str:
    d = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) >= 11 THEN right({d}, 11) END"


HUB_CUSTOMER_SQL = _hub_sql(
    "customer",
    [
        ("crm_customers", "crm_customer_id", "CRM"),
        ("erp_customers", "erp_customer_id", "ERP"),
        ("ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE"),
        ("loyalty_customers", "loyalty_customer_id", "LOYALTY"),
        ("erp_orders", "erp_customer_id", "ERP"),
        ("erp_orders", "customer_id", "ECOMMERCE"),
    ],
)
HUB_ORDER_SQL = _hub_sql("order", [("erp_orders", "order_id", "ERP"), ("erp_payments", "order_id", "ERP")])
HUB_PRODUCT_SQL = _hub_sql("product", [("ecommerce_products", "product_id", "ECOMMERCE")])
HUB_SELLER_SQL = _hub_sql("seller", [("ecommerce_sellers", "seller_id", "ECOMMERCE")])

LINK_CUSTOMER_ORDER_SQL = f"""
WITH roles AS (
  SELECT 'ERP' AS ctx, erp_customer_id AS id, order_id, landed_at, {RECORD_SOURCE} AS rs FROM erp_orders
  UNION ALL
  SELECT 'ECOMMERCE' AS ctx, customer_id AS id, order_id, landed_at, {RECORD_SOURCE} AS rs FROM erp_orders
), k AS (
  SELECT {h('ctx', 'id')} AS customer_hk, {h("'ERP'", 'order_id')} AS order_hk, landed_at, rs
  FROM roles WHERE NOT {blank('id')} AND NOT {blank('order_id')}
)
SELECT customer_hk, order_hk, landed_at AS load_datetime, rs AS record_source,
       {h('customer_hk', 'order_hk')} AS customer_order_hk
FROM k
QUALIFY row_number() OVER (PARTITION BY customer_hk, order_hk ORDER BY landed_at, rs) = 1
"""

LINK_ORDER_PAYMENT_SQL = f"""
WITH k AS (
  SELECT {h("'ERP'", 'order_id')} AS order_hk, {norm('payment_sequential')} AS payment_sequence_bk,
         landed_at, {RECORD_SOURCE} AS rs
  FROM erp_payments WHERE NOT {blank('order_id')} AND NOT {blank('payment_sequential')}
)
SELECT order_hk, payment_sequence_bk, landed_at AS load_datetime, rs AS record_source,
       {h('order_hk', 'payment_sequence_bk')} AS order_payment_hk
FROM k
QUALIFY row_number() OVER (PARTITION BY order_hk, payment_sequence_bk ORDER BY landed_at, rs) = 1
"""

SAT_CUSTOMER_CRM_SQL = _satellite_sql(
    "crm_customers", "customer_hk", h("'CRM'", "crm_customer_id"), ["crm_customer_id"], ["crm_customer_id"]
)
SAT_CUSTOMER_ERP_SQL = _satellite_sql(
    "erp_customers", "customer_hk", h("'ERP'", "erp_customer_id"), ["erp_customer_id"], ["erp_customer_id"]
)
SAT_CUSTOMER_ECOMMERCE_SQL = _satellite_sql(
    "ecommerce_customers",
    "customer_hk",
    h("'ECOMMERCE'", "ecommerce_customer_id"),
    ["ecommerce_customer_id"],
    ["ecommerce_customer_id"],
)
SAT_CUSTOMER_LOYALTY_SQL = _satellite_sql(
    "loyalty_customers",
    "customer_hk",
    h("'LOYALTY'", "loyalty_customer_id"),
    ["loyalty_customer_id"],
    ["loyalty_customer_id"],
)
SAT_ORDER_ERP_SQL = _satellite_sql(
    "erp_orders", "order_hk", h("'ERP'", "order_id"), ["order_id"], ["order_id", "customer_id", "erp_customer_id"]
)
SAT_ORDER_PAYMENT_ERP_SQL = _satellite_sql(
    "erp_payments",
    "order_payment_hk",
    h(h("'ERP'", "order_id"), "payment_sequential"),
    ["order_id", "payment_sequential"],
    ["payment_sequential", "order_id", "payment_id"],
)
SAT_PRODUCT_ECOMMERCE_SQL = _satellite_sql(
    "ecommerce_products", "product_hk", h("'ECOMMERCE'", "product_id"), ["product_id"], ["product_id"]
)
SAT_SELLER_ECOMMERCE_SQL = _satellite_sql(
    "ecommerce_sellers", "seller_hk", h("'ECOMMERCE'", "seller_id"), ["seller_id"], ["seller_id"]
)

SAME_AS_CUSTOMER_SQL = _same_as_sql(
    [
        ("crm_customers", "crm_customer_id", "CRM", "EXACT_CPF", norm("cpf")),
        ("erp_customers", "erp_customer_id", "ERP", "EXACT_CPF", norm("cpf")),
        ("crm_customers", "crm_customer_id", "CRM", "EXACT_EMAIL", norm("email")),
        ("ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE", "EXACT_EMAIL", norm("email_address")),
        ("erp_customers", "erp_customer_id", "ERP", "EXACT_EMAIL", norm("invoice_email")),
    ]
)
SAME_AS_PHONE_SQL = _same_as_sql(
    [
        ("crm_customers", "crm_customer_id", "CRM", "EXACT_PHONE", _phone_tail("phone")),
        ("ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE", "EXACT_PHONE", _phone_tail("phone_number")),
    ]
)

__all__ = [name for name in dir() if name.endswith("_SQL")] + ["columns"]

# Load times and record sources of order items are those of the run, so they are left out.
LINK_ORDER_ITEM_SQL = f"""
WITH i AS (
  SELECT {h("'ERP'", 'order_id')} AS order_hk, {h("'ECOMMERCE'", 'product_id')} AS product_hk,
         {h("'ECOMMERCE'", 'seller_id')} AS seller_hk, {norm('order_item_id')} AS item_sequence_bk
  FROM order_items
  WHERE NOT ({blank('order_id')} OR {blank('product_id')} OR {blank('seller_id')} OR {blank('order_item_id')})
)
SELECT {h('order_hk', 'item_sequence_bk')} AS order_item_hk, order_hk, product_hk, seller_hk, item_sequence_bk
FROM i
QUALIFY row_number() OVER (PARTITION BY order_hk, item_sequence_bk ORDER BY product_hk, seller_hk) = 1
"""
