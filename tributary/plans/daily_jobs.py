"""The daily run: each day's events applied to every system's state and published as that day's drops.

The changes of all days asked for are worked out in one pass per dataset: events are added up for each
customer and day, running values give the state after each day, and one write replaces exactly the folders of
those days.  A system's state is a base plus the published changes since; ``compact_state`` folds them
into a new base now and then.  So a run costs what changed, not what the states hold, and a run may cover one
day or many with the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.keys import norm
from tributary.functions.paths import path_date
from tributary.functions.rules import MONEY, average, credit_limit, customer_group, payment_terms
from tributary.functions.times import utc_date
from tributary.operators import changes as ops
from tributary.operators.customers import PAYMENT_COLUMNS
from tributary.operators.identity import linked_accounts
from tributary.operators.loyalty import MEMBER_VALUES, points_by_day
from tributary.operators.selection import latest_date_first, pick_one
from tributary.sources.landing import LANDED_AT, LANDING_FILE, read_table
from tributary.sources.sinks import read_if_exists
from tributary.sources.storage import run_folder

FIRST_DAY = dt.date(2026, 3, 3)
LAST_DAY = dt.date(2026, 3, 16)


@dataclass(frozen=True)
class System:
    name: str
    table: str
    entity: str
    key: str
    prefix: str
    output: str


SYSTEMS = (
    System("crm", "crm_customers", "customers", "crm_customer_id", "CRM", "crm_changed"),
    System("erp", "erp_customers", "customers", "erp_customer_id", "ERP", "erp_changed"),
    System("ecommerce", "ecommerce_customers", "customers", "ecommerce_customer_id", "WEB", "web_changed"),
    System("loyalty", "loyalty_customers", "customers", "loyalty_customer_id", "LOY", "loyalty_changed"),
)

DAY = "run_date"
# Stands for the date of a state that no daily run has made.
BEFORE_ALL = dt.date(1900, 1, 1)


def arrival_rows(system: System, arrivals: DataFrame) -> DataFrame:
    """The default record an arriving customer gets in one system."""
    key = F.col(system.key).alias(system.key)
    if system.name == "crm":
        return arrivals.select(key, "full_name", "email", "phone", "city", F.lit("ACTIVE").alias("status"))
    if system.name == "erp":
        return arrivals.select(
            key,
            F.col("full_name").alias("customer_name"),
            F.lit("Retail").alias("customer_group"),
            F.lit("NET15").alias("payment_terms"),
            F.lit(Decimal("3000.00")).cast(MONEY).alias("credit_limit"),
            F.lit(0).cast("int").alias("total_orders"),
            F.lit(Decimal("0.00")).cast(MONEY).alias("total_spent"),
        )
    if system.name == "ecommerce":
        return arrivals.select(
            key, F.col("full_name").alias("display_name"), F.col("email").alias("email_address"),
            F.lit(0).cast("int").alias("wishlist_items"), F.lit(0).cast("int").alias("abandoned_carts"),
        )
    return arrivals.select(
        key, F.col("full_name").alias("member_name"), F.lit(0).cast("int").alias("points"),
        F.lit(0).cast("int").alias("redeemed_points"), F.lit(0).cast("int").alias("available_points"),
        F.lit("Bronze").alias("tier"), F.lit(True).alias("active_member"),
    )


def write_days(rows: DataFrame, folder: str) -> None:
    """Write rows below a folder for each ``run_date``, replacing only the days that the rows have."""
    spread = rows.hint("rebalance", DAY)  # a large day takes several tasks, small ones one file each
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(folder)


def dataset_folder(root: str, system: str, entity: str) -> str:
    return f"{root}/landing/{system}/{entity}"


def state_before(spark: SparkSession, root: str, system: System, day: dt.date) -> DataFrame:
    """A system's state at the start of a day: the base with the newest change of each customer since."""
    base = spark.read.parquet(f"{root}/state/{system.name}")
    changes = read_if_exists(spark, dataset_folder(root, system.name, system.entity))
    if changes is None:
        return base.drop("_as_of")
    as_of = F.coalesce(base.agg(F.max("_as_of")).scalar(), F.lit(BEFORE_ALL))
    since = changes.filter((F.col(DAY) < F.lit(day)) & (F.col(DAY) > as_of)).withColumnRenamed(DAY, "_as_of")
    newest = pick_one(base.unionByName(since), [system.key], [latest_date_first(F.coalesce("_as_of", F.lit(BEFORE_ALL)))])
    return newest.drop("_as_of")


def compact_state(spark: SparkSession, root: str, day: dt.date, folder: str) -> None:
    """Write every system's state after a day as a new base below another root's ``folder``."""
    for system in SYSTEMS:
        state = state_before(spark, root, system, day + dt.timedelta(days=1))
        state.withColumn("_as_of", F.lit(day)).write.parquet(f"{folder}/state/{system.name}")


def _running(days: DataFrame, *columns: str) -> DataFrame:
    """The newest value so far of columns that are set only on some of a customer's days."""
    so_far = Window.partitionBy("customer_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})


def _contacts(days: Callable[..., DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
    found = {}
    for name, columns in (("phone", ("phone",)), ("email", ("email",)), ("address", ("street", "city", "state"))):
        used = (F.col("event_type") == f"{name}_change") & F.col(columns[0]).isNotNull()
        found[f"_{name}"] = ops.latest_event(used, *columns)
    moved = F.col("_address").isNotNull()
    return _running(days(**found), *found), {
        "phone": F.coalesce("_phone.phone", "phone"),
        "email": F.coalesce("_email.email", "email"),
        **{c: F.when(moved, F.col(f"_address.{c}")).otherwise(F.col(c)) for c in ("street", "city", "state")},
    }


def _logins(days: Callable[..., DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
    login = F.col("event_type") == "login"
    found = {f"_{c}": ops.latest_event(login & F.col(c).isNotNull(), c) for c in ("browser", "device")}
    found["_last"] = F.max(F.when(login, F.col("event_time")))
    return _running(days(**found), *found), {
        "last_login": F.greatest("last_login", "_last"),
        "browser": F.coalesce("_browser.browser", "browser"),
        "device": F.coalesce("_device.device", "device"),
    }


def _purchases(days: Callable[..., DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
    bought = F.col("event_type") == "purchase"
    daily = days(_orders=F.count_if(bought), _amount=F.sum(F.when(bought, F.coalesce("amount", F.lit(0)))))
    so_far = Window.partitionBy("customer_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumns({c: F.sum(c).over(so_far) for c in ("_orders", "_amount")})
    orders = F.coalesce(F.col("total_orders").cast("bigint"), F.lit(0)) + F.col("_orders")
    spent = (F.coalesce("total_spent", F.lit(0)) + F.coalesce("_amount", F.lit(0))).cast(MONEY)
    derived = {
        "total_orders": orders,
        "total_spent": spent,
        "average_ticket": F.coalesce(average(spent, orders), F.lit(0).cast(MONEY)),
        "customer_group": customer_group(spent),
        "payment_terms": payment_terms(spent),
        "credit_limit": credit_limit(spent, orders),
    }
    return daily, {c: F.when(F.col("_orders") > 0, value).otherwise(F.col(c)) for c, value in derived.items()}


DAILY_VALUES = {"crm": _contacts, "ecommerce": _logins, "erp": _purchases}


def changed_customers(system: System, state: DataFrame, events: DataFrame) -> DataFrame:
    """The state rows, as they are after each day, of customers with an event of the system on that day."""
    own = ops.events_of(events, system.name, None)
    daily, values = DAILY_VALUES[system.name](lambda **found: own.groupBy("customer_id", DAY).agg(*[v.alias(c) for c, v in found.items()]))
    joined = daily.join(state, F.col("customer_id") == F.col(system.key))
    return joined.select(DAY, *[values.get(c, F.col(c)).cast(state.schema[c].dataType).alias(c) for c in state.columns])


def changed_members(state: DataFrame, points: DataFrame, first_days: DataFrame) -> DataFrame:
    """Loyalty state rows after each day on which a member's points were worked out or it arrived."""
    names = [part.split()[0] for part in MEMBER_VALUES.split(", ")]
    known = state.drop(*names).join(points.select(DAY, "loyalty_customer_id", *names), "loyalty_customer_id")
    new = state.join(first_days, "loyalty_customer_id").join(known, [DAY, "loyalty_customer_id"], "left_anti")
    both = known.unionByName(new)
    return both.select(DAY, *[F.col(c).cast(state.schema[c].dataType).alias(c) for c in state.columns])


def _dated(events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return events.withColumn(DAY, utc_date("event_time")).filter(F.col(DAY).between(F.lit(first_day), F.lit(last_day)))


def known_purchases(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Dated purchase events of known ERP customers."""
    return ops.events_for(events, accounts, "erp_customer_id", "erp", ("purchase",))


def publish_orders(purchases: DataFrame, root: str) -> None:
    """One order row and one payment row per purchase in the folders of its day."""
    write_days(ops.purchase_orders(purchases, DAY), dataset_folder(root, "erp", "orders"))
    write_days(ops.purchase_payments(purchases, DAY), dataset_folder(root, "erp", "payments"))


@dataclass(frozen=True)
class DailyRun:
    """Where a run keeps its drops, and the day's events that it read."""

    root: str
    events: DataFrame
    arrivals: DataFrame


def run_days(
    spark: SparkSession, base_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY, root: str | None = None
) -> DailyRun:
    """Apply the events of the given days and publish all six datasets; repeating a day changes nothing.

    The first run below a ``root`` starts from the first drop of every system, a later one from what the days before left.
    """
    root = root or run_folder(spark, "daily")
    work = run_folder(spark, "daily-work")
    every = ops.clean_events(read_table(spark, base_dir, "change_events"))
    every.withColumn(DAY, utc_date("event_time")).write.partitionBy(DAY).parquet(f"{work}/events")
    every = spark.read.parquet(f"{work}/events")
    events = every.filter(F.col(DAY).between(F.lit(first_day), F.lit(last_day)))
    arrived = ops.arrivals(every.filter("event_type = 'signup'"))
    existing = [(s.prefix, read_table(spark, base_dir, s.table), s.key, s.key) for s in SYSTEMS]
    ops.onboard(arrived, existing).join(arrived.select("event_id", DAY), "event_id").write.partitionBy(DAY).parquet(f"{work}/arrivals")
    arrivals = spark.read.parquet(f"{work}/arrivals").filter(F.col(DAY).between(F.lit(first_day), F.lit(last_day)))

    def opening(system: System) -> DataFrame:
        if read_if_exists(spark, f"{root}/state/{system.name}") is None:
            state = ops.first_drop(read_table(spark, base_dir, system.table), system.key).drop(LANDING_FILE, LANDED_AT)
            state.withColumn("_as_of", F.lit(None).cast("date")).write.parquet(f"{root}/state/{system.name}")
        before = state_before(spark, root, system, first_day)
        with_new = ops.append_rows(before, arrival_rows(system, arrivals)).select(*before.columns)
        with_new.write.parquet(f"{work}/opening/{system.name}")  # the drops it was read from are about to be replaced
        return spark.read.parquet(f"{work}/opening/{system.name}")

    def publish(system: System) -> None:
        own_arrivals = arrivals.select(DAY, F.col(system.key).alias("customer_id"), F.lit(system.name).alias("source_system"))
        if system.name == "loyalty":
            links = linked_accounts(read_table(spark, base_dir, "loyalty_links"))
            redeemed = ops.events_of(events, "loyalty", ("redemption",))
            points = points_by_day(states["loyalty"], links, states["erp"], known_purchases(events, states["erp"]), redeemed)
            first_days = own_arrivals.select(DAY, F.col("customer_id").alias(system.key))
            changed = changed_members(states["loyalty"], points, first_days)
        else:
            changed = changed_customers(system, states[system.name], ops.append_rows(events, own_arrivals))
        write_days(changed, dataset_folder(root, system.name, system.entity))

    with ThreadPoolExecutor(max_workers=len(SYSTEMS) + 1) as pool:
        states = dict(zip([s.name for s in SYSTEMS], pool.map(opening, SYSTEMS)))
        orders = pool.submit(lambda: publish_orders(known_purchases(events, states["erp"]), root))
        list(pool.map(publish, SYSTEMS))
        orders.result()
    return DailyRun(root, events, arrivals)


def _days(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(DAY))


def daily_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers touched per day and system, arrivals and orders, after running and publishing every day."""
    run = run_days(spark, base_dir)
    counts = [run.arrivals.groupBy(DAY).agg(F.count(F.lit(1)).alias("new_customers"))]
    for system in SYSTEMS:
        if system.name == "loyalty":  # its drops also hold members whose account purchased
            known = ops.events_for(run.events, spark.read.parquet(f"{run.root}/state/loyalty"), system.key, "loyalty", None)
            touched = known.select(DAY, "customer_id").unionByName(run.arrivals.select(DAY, F.col(system.key).alias("customer_id")))
            counts.append(touched.groupBy(DAY).agg(F.count_distinct("customer_id").alias(system.output)))
        else:
            drops = spark.read.parquet(dataset_folder(run.root, system.name, system.entity))
            counts.append(drops.groupBy(DAY).agg(F.count(F.lit(1)).alias(system.output)))
    counts.append(spark.read.parquet(dataset_folder(run.root, "erp", "orders")).groupBy(DAY).agg(F.count(F.lit(1)).alias("new_orders")))
    joined = reduce(lambda a, b: a.join(b, DAY, "left"), counts, _days(spark, FIRST_DAY, LAST_DAY))
    names = [*[s.output for s in SYSTEMS], "new_customers", "new_orders"]
    return joined.select(DAY, *[F.coalesce(c, F.lit(0)).alias(c) for c in names])


def loyalty_daily_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members' points, balance, tier and wallet after each day on which they redeemed or their account purchased.

    Stored by day, so the next run finds the newest values of every member.
    """
    def state(table: str, key: str, *columns: str) -> DataFrame:
        return ops.first_drop(read_table(spark, base_dir, table), key, columns=columns)

    members = state("loyalty_customers", "loyalty_customer_id", *[part.split()[0] for part in MEMBER_VALUES.split(", ")])
    accounts = state("erp_customers", "erp_customer_id", "total_spent")
    feed = read_table(spark, base_dir, "change_events")
    purchases = _dated(ops.clean_events(feed, "erp", ("purchase",), ("amount",)), FIRST_DAY, LAST_DAY)
    redeemed = _dated(ops.clean_events(feed, "loyalty", ("redemption",), ("points_requested",)), FIRST_DAY, LAST_DAY)
    links = linked_accounts(read_table(spark, base_dir, "loyalty_links"))
    found = points_by_day(members, links, accounts, purchases, redeemed)
    folder = run_folder(spark, "loyalty-points")
    write_days(found, folder)
    return spark.read.schema(found.schema).parquet(folder).select(*found.columns)


def daily_orders_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases published as order and payment drops of their day, and read back side by side."""
    accounts = ops.first_drop(read_table(spark, base_dir, "erp_customers"), "erp_customer_id", columns=())
    feed = ops.clean_events(read_table(spark, base_dir, "change_events"), "erp", ("purchase",), ("order_id", "amount"))
    root = run_folder(spark, "order-drops")
    publish_orders(known_purchases(_dated(feed, FIRST_DAY, LAST_DAY), accounts), root)
    orders, payments = (spark.read.parquet(dataset_folder(root, "erp", entity)) for entity in ("orders", "payments"))
    return ops.with_payment_id(orders).join(payments.drop("order_id"), [DAY, "payment_id"]).select(
        DAY, "order_id", "erp_customer_id", "order_status", "order_purchase_timestamp", "payment_id", "payment_value"
    )


def daily_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows published per day and dataset, and rows held after the day; also stored as the run's control records."""
    run = run_days(spark, base_dir)

    def opening(table: str, *columns: Column) -> DataFrame:
        """Distinct values in the first drop."""
        rows = read_table(spark, base_dir, table)
        first = rows.agg(F.min(path_date(LANDING_FILE))).scalar()
        return rows.filter(path_date(LANDING_FILE) == first).select(*columns).distinct()

    held = {(s.name, s.entity): opening(s.table, norm(s.key)) for s in SYSTEMS}
    held["erp", "orders"] = opening("erp_orders", F.col("order_id"))
    held["erp", "payments"] = opening("erp_payments", *[F.col(c) for c in PAYMENT_COLUMNS])
    arrived = run.arrivals.groupBy(DAY).agg(F.count(F.lit(1)).alias("gained"))
    parts = []
    for (system, entity), first in held.items():
        drops = spark.read.parquet(dataset_folder(run.root, system, entity))
        published = drops.groupBy(DAY).agg(F.count(F.lit(1)).alias("published_rows"))
        gained = arrived if entity == "customers" else published.withColumnRenamed("published_rows", "gained")
        days = _days(spark, FIRST_DAY, LAST_DAY).join(published, DAY, "left").join(gained, DAY, "left")
        parts.append(days.select("*", F.lit(f"{system}/{entity}").alias("dataset"), first.agg(F.count(F.lit(1))).scalar().alias("opening")))
    so_far = Window.partitionBy("dataset").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    found = reduce(DataFrame.unionByName, parts).select(
        DAY,
        F.date_add(DAY, 1).alias("next_date"),
        "dataset",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        (F.col("opening") + F.coalesce(F.sum("gained").over(so_far), F.lit(0))).alias("state_rows"),
    )
    write_days(found.groupBy(DAY, "next_date").pivot("dataset", [f"{s}/{e}" for s, e in held]).agg(F.first("state_rows")), f"{run.root}/load_control")
    return found
