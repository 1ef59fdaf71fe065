"""Profiling reports over the landing extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import norm
from tributary.operators import profiling as ops
from tributary.sources.landing import LANDING_TABLES, read_table

# Every table of the extract folder that the summaries cover.
SUMMARY_TABLES = (
    "change_events",
    "crm_customers",
    "ecommerce_customers",
    "ecommerce_products",
    "ecommerce_sellers",
    "erp_customers",
    "erp_orders",
    "erp_payments",
    "key_decisions",
    "key_reviews",
    "loyalty_customers",
    "order_items",
)

# The id column of each table.
ID_COLUMNS = (
    ("crm_customers", "crm_customer_id"),
    ("erp_customers", "erp_customer_id"),
    ("erp_orders", "order_id"),
    ("erp_payments", "order_id"),
    ("ecommerce_customers", "ecommerce_customer_id"),
    ("ecommerce_products", "product_id"),
    ("ecommerce_sellers", "seller_id"),
    ("loyalty_customers", "loyalty_customer_id"),
    ("order_items", "order_id"),
    ("change_events", "event_id"),
)

SCREEN_RSD = 0.01


def _landing(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    return [(name, read_table(spark, base_dir, name)) for name in LANDING_TABLES]


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.table_summary([(name, read_table(spark, base_dir, name)) for name in SUMMARY_TABLES])


def distinct_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_stats([(t, read_table(spark, base_dir, t), c) for t, c in ID_COLUMNS])


def distinct_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_stats([(t, read_table(spark, base_dir, t), c) for t, c in ID_COLUMNS], rsd=SCREEN_RSD)


def key_profile_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.column_profile(_landing(spark, base_dir))


def key_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.column_profile(_landing(spark, base_dir), rsd=SCREEN_RSD)


def repeated_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.repeated_drops(_landing(spark, base_dir))


def late_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.late_drops(_landing(spark, base_dir))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.schema_drift(_landing(spark, base_dir))


def load_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing date: state sizes and cumulative orders and payments up to that date."""
    tables = dict(_landing(spark, base_dir))
    days = ops.delivered_files(list(tables.items())).select(F.col("source_date").alias("day")).filter("day IS NOT NULL")
    payment_columns = [F.col(c) for c in ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "payment_id")]
    metrics = [
        ("crm_records", tables["crm_customers"], [norm("crm_customer_id")], True),
        ("erp_records", tables["erp_customers"], [norm("erp_customer_id")], True),
        ("web_records", tables["ecommerce_customers"], [norm("ecommerce_customer_id")], True),
        ("loyalty_records", tables["loyalty_customers"], [norm("loyalty_customer_id")], True),
        ("orders", tables["erp_orders"], [F.col("order_id")], True),
        ("payments", tables["erp_payments"], payment_columns, False),
    ]
    return ops.load_control(days, metrics)
