"""Shared pieces of the reference SQL that states what some jobs return.

The reference SQL is plain DuckDB over the landing extracts, registered as
views under their table names.  These helpers spell out the key rules once:
normalise, hash, record source and source date.
"""

from __future__ import annotations

# Source columns of the landing extracts, in table order, with a kind that
# decides how the value is rendered as text for hashing ("ts": UTC timestamp).
LANDING_COLUMNS = {
    "crm_customers": [
        "crm_customer_id", "first_name", "middle_name", "last_name", "full_name", "cpf", "birth_date",
        "gender", "marital_status", "profession", "annual_income", "email", "phone", "street", "city",
        "state", "status", "risk_score", "created_at", "updated_at",
    ],
    "erp_customers": [
        "erp_customer_id", "customer_name", "cpf", "tax_category", "customer_group", "payment_terms",
        "credit_limit", "account_manager", "invoice_email", "total_orders", "first_purchase:ts",
        "last_purchase:ts", "total_spent", "average_ticket",
    ],
    "erp_orders": [
        "order_id", "customer_id", "erp_customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "erp_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "payment_id",
    ],
    "ecommerce_customers": [
        "ecommerce_customer_id", "username", "display_name", "email_address", "phone_number", "browser",
        "operating_system", "device", "marketing_source", "preferred_language", "newsletter_optin",
        "preferred_category", "wishlist_items", "abandoned_carts", "account_created", "last_login:ts",
    ],
    "ecommerce_products": [
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", "brand", "supplier_code", "is_active", "launch_year",
    ],
    "ecommerce_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "seller_rating",
        "premium_partner", "account_manager",
    ],
    "loyalty_customers": [
        "loyalty_customer_id", "member_name", "join_date", "points", "redeemed_points", "available_points",
        "tier", "wallet_balance", "preferred_store", "last_campaign", "active_member",
    ],
}

RECORD_SOURCE = "regexp_extract(landing_file, '(?:^|/)landing/([^/]+)/', 1)"
SOURCE_DATE = (
    "CAST(try_strptime(nullif(regexp_extract(landing_file, '/(\\d{4}/\\d{2}/\\d{2})/', 1), ''), '%Y/%m/%d') AS DATE)"
)


def columns(table: str) -> list[str]:
    return [c.split(":")[0] for c in LANDING_COLUMNS[table]]


def text_of(column: str) -> str:
    name, _, kind = column.partition(":")
    if kind == "ts":
        return f"CAST({name} AT TIME ZONE 'UTC' AS VARCHAR)"
    return f"CAST({name} AS VARCHAR)"


def norm(expr: str) -> str:
    return f"upper(trim(CAST({expr} AS VARCHAR)))"


def blank(expr: str) -> str:
    return f"({norm(expr)} IS NULL OR {norm(expr)} = '')"


def h(*parts: str) -> str:
    inner = ", ".join(f"coalesce({norm(p)}, '^^')" for p in parts)
    return f"sha256(concat_ws('||', {inner}))"


def md5_uniform(text_expr: str) -> str:
    """First 8 hex digits of MD5 as an unsigned integer over 2^32."""
    return f"(CAST(('0x' || substr(md5({text_expr}), 1, 8)) AS UBIGINT) / 4294967296.0)"


def half_up_div(total: str, count: str) -> str:
    """``total / count`` rounded half-up to cents, in exact integer cents.

    DuckDB divides decimals in floating point, so the division is done on
    whole cents instead.
    """
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    n = f"CAST(nullif({count}, 0) AS HUGEINT)"
    return f"CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + {n}) // (2 * {n})) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"
