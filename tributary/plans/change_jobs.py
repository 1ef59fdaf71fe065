"""Jobs that apply the change feed to the first-drop state of each system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import is_blank, norm
from tributary.functions.paths import path_date
from tributary.functions.times import utc_date
from tributary.operators import changes as ops
from tributary.plans.daily_jobs import DAY, arrival_rows, publish_orders
from tributary.plans.daily_jobs import SYSTEMS as STATES
from tributary.sources.landing import read_table
from tributary.sources.storage import run_folder

SIGNUP_COLUMNS = ("first_name", "middle_name", "last_name", "email", "phone", "city")

# (system of the change feed, customer table, id column, id prefix)
SYSTEMS = (
    ("crm", "crm_customers", "crm_customer_id", "CRM"),
    ("erp", "erp_customers", "erp_customer_id", "ERP"),
    ("ecommerce", "ecommerce_customers", "ecommerce_customer_id", "WEB"),
    ("loyalty", "loyalty_customers", "loyalty_customer_id", "LOY"),
)


def _events(
    spark: SparkSession, base_dir: str, system: str | None = None, types: tuple[str, ...] = (), payload: tuple[str, ...] | None = None
) -> DataFrame:
    return ops.clean_events(read_table(spark, base_dir, "change_events"), system, types, payload)


def _state(spark: SparkSession, base_dir: str, table: str, key: str, columns: tuple[str, ...] = ()) -> DataFrame:
    return ops.first_drop(read_table(spark, base_dir, table), key, columns=columns)


def change_event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event: its earliest delivery and the number of deliveries."""
    return ops.dedupe_events(read_table(spark, base_dir, "change_events"))


def apply_contact_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    state = _state(spark, base_dir, "crm_customers", "crm_customer_id", ("phone", "email", "street", "city", "state"))
    events = _events(spark, base_dir, "crm", ("phone_change", "email_change", "address_change"), ("phone", "email", "street", "city", "state"))
    return ops.apply_contact_changes(state, events)


def apply_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    state = _state(spark, base_dir, "ecommerce_customers", "ecommerce_customer_id", ("last_login", "browser", "device"))
    events = _events(spark, base_dir, "ecommerce", ("login",), ("browser", "device"))
    return ops.apply_logins(state, events)


def _purchases(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """ERP totals before the purchases, and the purchase events."""
    state = _state(spark, base_dir, "erp_customers", "erp_customer_id", ("total_orders", "total_spent", "last_purchase"))
    return state, _events(spark, base_dir, "erp", ("purchase",), ("order_id", "amount"))


def accumulate_orders(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """New totals of every ERP customer; the order and payment rows go to the folders of their day below ``root``."""
    state, events = _purchases(spark, base_dir)
    bought = ops.events_for(events, state, "erp_customer_id", "erp", ("purchase",))
    publish_orders(bought.withColumn(DAY, utc_date("event_time")), root or run_folder(spark, "orders"))
    return ops.accumulate_orders(state, events)


def recompute_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.recompute_changed(ops.accumulate_orders(*_purchases(spark, base_dir)))


def redeem_points(spark: SparkSession, base_dir: str) -> DataFrame:
    state = _state(
        spark, base_dir, "loyalty_customers", "loyalty_customer_id", ("points", "redeemed_points", "available_points")
    )
    events = _events(spark, base_dir, "loyalty", ("redemption",), ("points_requested",))
    return ops.redeem_points(state, events)


def changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    states = [(system, _state(spark, base_dir, table, key), key) for system, table, key, _ in SYSTEMS]
    return ops.changed_rows(states, _events(spark, base_dir, payload=()))


def sequential_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free CRM ids for arriving customers, continuing the existing sequence."""
    arrived = ops.arrivals(_events(spark, base_dir, payload=()))
    return ops.sequential_ids(arrived, read_table(spark, base_dir, "crm_customers"), "crm_customer_id", "CRM")


def onboard_customers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """New ids for each arriving customer, whose default record joins the state of all four systems below ``root``."""
    root = root or run_folder(spark, "onboarding")
    arrived = ops.arrivals(_events(spark, base_dir, payload=SIGNUP_COLUMNS))
    ops.onboard(arrived, [(s.prefix, read_table(spark, base_dir, s.table), s.key, s.key) for s in STATES]).write.parquet(f"{root}/arrivals")
    onboarded = spark.read.parquet(f"{root}/arrivals")
    for system in STATES:
        state = ops.first_drop(read_table(spark, base_dir, system.table), system.key)
        ops.append_rows(state, arrival_rows(system, onboarded)).select(*state.columns).write.parquet(f"{root}/state/{system.name}")
    return onboarded


def remap_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web-side order customer keys swapped for the ERP key of the first order drop."""
    orders = read_table(spark, base_dir, "erp_orders")
    dated = orders.withColumn("_day", path_date("landing_file"))
    first = dated.agg(F.min("_day").alias("_first"))
    first_file = dated.join(F.broadcast(first), F.col("_day") == F.col("_first"))
    rows = first_file.select("order_id", "customer_id").distinct()
    lookup = (
        first_file.filter(F.col("customer_id").isNotNull() & ~is_blank("erp_customer_id"))
        .select("customer_id", norm("erp_customer_id").alias("erp_customer_id"))
        .distinct()
    )
    return ops.remap_key(rows, lookup, "customer_id", "erp_customer_id")
