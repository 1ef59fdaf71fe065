"""The data dictionary of the landing datasets, and the gate that applies it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.quality_gate import (
    Checks,
    Reference,
    not_a_time,
    not_an_amount,
    not_an_email,
    not_eleven_digits,
    outside,
    run_gate,
)
from tributary.plans.sql_parts import columns, norm
from tributary.sources.landing import read_table
from tributary.sources.storage import run_folder

DICTIONARY = {
    "crm_customers": Checks(
        (
            ("TAX_ID", "cpf", not_eleven_digits),
            ("EMAIL", "email", not_an_email),
            ("RANGE", "risk_score", outside("0", "100")),
            ("RANGE", "annual_income", outside("25000", "350000")),
        )
    ),
    "erp_customers": Checks((("TAX_ID", "cpf", not_eleven_digits), ("EMAIL", "invoice_email", not_an_email))),
    "erp_orders": Checks(
        (("TIME", "order_purchase_timestamp", not_a_time),), Reference("erp_customer_id", "erp_customers", "erp_customer_id")
    ),
    "erp_payments": Checks((("AMOUNT", "payment_value", not_an_amount),), Reference("order_id", "erp_orders", "order_id")),
    "ecommerce_customers": Checks((("EMAIL", "email_address", not_an_email),)),
    "ecommerce_products": Checks(),
    "ecommerce_sellers": Checks((("RANGE", "seller_rating", outside("3.5", "5")),)),
    "loyalty_customers": Checks(),
}


def landing_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check all landed rows, keep accepted and quarantined ones apart, and report failures per file and rule."""
    tables = {name: read_table(spark, base_dir, name) for name in DICTIONARY}
    return run_gate(spark, tables, DICTIONARY, run_folder(spark, "quality"))


_NO_EMAIL = "NOT regexp_full_match(trim({0}), '[^@\\s]+@[^@\\s]+')"
_NO_TAX_ID = "length(regexp_replace(cpf, '[^0-9]', '', 'g')) <> 11"
_NO_TIME = (
    "order_purchase_timestamp IS NOT NULL AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL "
    "AND try_strptime(order_purchase_timestamp, '%Y-%m-%dT%H:%M:%S.%f') IS NULL"
)
_NO_AMOUNT = "payment_value IS NOT NULL AND NOT regexp_full_match(payment_value, '-?[0-9]+(\\.[0-9]+)?')"


def _orphan(column: str, table: str) -> str:
    known = f"SELECT {norm(column)} FROM {table} WHERE {norm(column)} <> ''"
    return f"coalesce({norm(column)}, '') NOT IN ({known})"


_BROKEN = {
    "crm_customers": {
        "TAX_ID": _NO_TAX_ID,
        "EMAIL": _NO_EMAIL.format("email"),
        "RANGE": "risk_score NOT BETWEEN 0 AND 100 OR annual_income NOT BETWEEN 25000 AND 350000",
    },
    "erp_customers": {"TAX_ID": _NO_TAX_ID, "EMAIL": _NO_EMAIL.format("invoice_email")},
    "erp_orders": {"TIME": _NO_TIME, "ORPHAN": _orphan("erp_customer_id", "erp_customers")},
    "erp_payments": {"AMOUNT": _NO_AMOUNT, "ORPHAN": _orphan("order_id", "erp_orders")},
    "ecommerce_customers": {"EMAIL": _NO_EMAIL.format("email_address")},
    "ecommerce_products": {},
    "ecommerce_sellers": {"RANGE": "seller_rating NOT BETWEEN 3.5 AND 5"},
    "loyalty_customers": {},
}


def _table_sql(table: str, broken: dict[str, str]) -> str:
    every = ", ".join([*columns(table), "landing_file", "landed_at"])
    broken = {**broken, "REPEAT": f"row_number() OVER (PARTITION BY {every}) > 1"}
    flags = ", ".join(f"coalesce({test}, false) AS {rule}" for rule, test in broken.items())
    rules = " UNION ALL ".join(
        f"SELECT landing_file, '{rule}' AS rule, count(*) FILTER (WHERE {test}) AS failed_rows, count(*) AS file_rows "
        "FROM f GROUP BY landing_file"
        for rule, test in [*[(r, r) for r in broken], ("ANY", " OR ".join(broken))]
    )
    return f"""SELECT '{table}' AS table_name, * FROM (
  WITH f AS (SELECT landing_file, {flags} FROM {table}) {rules}
) WHERE failed_rows > 0 OR rule = 'ANY'"""


LANDING_QUALITY_SQL = "\nUNION ALL\n".join(_table_sql(table, broken) for table, broken in _BROKEN.items())
