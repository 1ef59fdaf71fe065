"""Applying change events to current-state tables.

The change feed is delivered at least once and partly late.  Events are
reduced to one row per ``event_id`` (its earliest delivery) and then applied
by event order, not arrival order: for each column the latest event by
``(event_time, event_id)`` that sets it wins.  Every rule is an aggregate
per customer with map-side combining, computed before the join to the state,
so a monitoring account that sends a tenth of all events costs no more than
any other key.  Events for customers the state does not know are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.keys import norm
from tributary.functions.paths import path_date
from tributary.functions.rules import MONEY, average, credit_limit, customer_group, payment_terms
from tributary.functions.text import join_name
from tributary.operators.selection import pick_one
from tributary.operators.sequence import assign_sequence

EVENT_ORDER = ("event_time", "event_id")
EVENT_FACTS = ("event_id", "event_time", "received_at", "event_type", "source_system", "customer_id")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: its earliest delivery, and how many deliveries it had."""
    rest = [c for c in events.columns if c != "event_id"]
    picked = events.groupBy("event_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("received_at")).alias("_row"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return picked.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in rest], "deliveries")


def clean_events(
    events: DataFrame, system: str | None = None, types: Sequence[str] = (), payload: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicated events with the type trimmed and lower-cased and the id normalised.

    With ``system``, only its events of the given ``types`` are read, and of the
    payload only the given columns.  Deliveries of one event differ in nothing
    but their time, so events can be chosen before repeated deliveries are dropped.
    """
    if system is not None:
        events = events.filter((F.col("source_system") == system) & F.lower(F.trim("event_type")).isin(list(types)))
    if payload is not None:
        events = events.select(*EVENT_FACTS, *payload)
    return (
        dedupe_events(events)
        .withColumn("event_type", F.lower(F.trim("event_type")))
        .withColumn("customer_id", norm("customer_id"))
    )


def first_drop(
    df: DataFrame, key: str, file_column: str = "landing_file", columns: Sequence[str] | None = None
) -> DataFrame:
    """State as first delivered: the rows of the earliest dated file, one per normalised id.

    With ``columns`` only those are carried, so the scan reads no other column.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key], file_column)
    dated = df.withColumn("_day", path_date(file_column))
    first = dated.agg(F.min("_day").alias("_first_day"))
    rows = dated.join(F.broadcast(first), F.col("_day") == F.col("_first_day")).drop("_first_day", "_day")
    return pick_one(rows.withColumn(key, norm(key)), [key], [F.col(file_column)])


def events_of(events: DataFrame, system: str, types: Sequence[str] | None) -> DataFrame:
    """Clean events of one system (and types) with a customer id."""
    chosen = events.filter((F.col("source_system") == system) & F.col("customer_id").isNotNull())
    if types is not None:
        chosen = chosen.filter(F.col("event_type").isin(list(types)))
    return chosen


def events_for(events: DataFrame, state: DataFrame, key: str, system: str, types: Sequence[str] | None) -> DataFrame:
    """Clean events of one system (and types) whose customer the state knows."""
    known = state.select(F.col(key).alias("customer_id"))
    return events_of(events, system, types).join(known, "customer_id", "left_semi")


def latest_event(condition: Column, *values: str) -> Column:
    """The latest event by (event_time, event_id) among those meeting ``condition``."""
    return F.max(
        F.when(condition, F.struct(*[F.col(c) for c in EVENT_ORDER], *[F.col(v).alias(v) for v in values]))
    )


def apply_contact_changes(state: DataFrame, events: DataFrame, key: str = "crm_customer_id") -> DataFrame:
    """Phone, e-mail and address from the latest events that set them, else the state's."""
    used = events_of(events, "crm", ("phone_change", "email_change", "address_change"))
    t = F.col("event_type")
    changes = used.groupBy("customer_id").agg(
        latest_event((t == "phone_change") & F.col("phone").isNotNull(), "phone").alias("_phone"),
        latest_event((t == "email_change") & F.col("email").isNotNull(), "email").alias("_email"),
        latest_event((t == "address_change") & F.col("street").isNotNull(), "street", "city", "state").alias("_addr"),
        F.count(F.lit(1)).alias("applied_events"),
    )
    joined = state.join(changes, state[key] == changes["customer_id"], "left")
    has_addr = F.col("_addr").isNotNull()
    return joined.select(
        state[key].alias(key),
        F.coalesce(F.col("_phone.phone"), state["phone"]).alias("phone"),
        F.coalesce(F.col("_email.email"), state["email"]).alias("email"),
        F.when(has_addr, F.col("_addr.street")).otherwise(state["street"]).alias("street"),
        F.when(has_addr, F.col("_addr.city")).otherwise(state["city"]).alias("city"),
        F.when(has_addr, F.col("_addr.state")).otherwise(state["state"]).alias("state"),
        F.coalesce(F.col("applied_events"), F.lit(0)).cast("long").alias("applied_events"),
    )


def apply_logins(state: DataFrame, events: DataFrame, key: str = "ecommerce_customer_id") -> DataFrame:
    """Last login, and browser or device from the latest login that gives them."""
    used = events_of(events, "ecommerce", ("login",))
    logins = used.groupBy("customer_id").agg(
        F.max("event_time").alias("_last"),
        latest_event(F.col("browser").isNotNull(), "browser").alias("_browser"),
        latest_event(F.col("device").isNotNull(), "device").alias("_device"),
        F.count(F.lit(1)).alias("logins"),
    )
    joined = state.join(logins, state[key] == logins["customer_id"], "left")
    return joined.select(
        state[key].alias(key),
        F.greatest(state["last_login"], F.col("_last")).alias("last_login"),
        F.coalesce(F.col("_browser.browser"), state["browser"]).alias("browser"),
        F.coalesce(F.col("_device.device"), state["device"]).alias("device"),
        F.coalesce(F.col("logins"), F.lit(0)).cast("long").alias("logins"),
    )


ORDER_COLUMNS = ("order_id", "erp_customer_id", "order_status", "order_purchase_timestamp")


def purchase_orders(purchases: DataFrame, *keep: str) -> DataFrame:
    """One delivered order row per purchase event, dated at the event time."""
    return purchases.select(
        *keep,
        F.col("order_id"),
        F.col("customer_id").alias("erp_customer_id"),
        F.lit("delivered").alias("order_status"),
        F.col("event_time").alias("order_purchase_timestamp"),
    )


def with_payment_id(orders: DataFrame, *order: str) -> DataFrame:
    """Add the id of the payment that belongs to each order row.

    It follows from the row itself, and a number among equal rows, so payments find their orders
    even where purchases share an order id or have none.  ``order`` numbers equal rows that differ in other columns.
    """
    number = F.row_number().over(Window.partitionBy(*ORDER_COLUMNS).orderBy(*order or [F.lit(1)]))
    facts = F.struct("order_id", "erp_customer_id", F.unix_micros("order_purchase_timestamp").alias("at"), F.col("_number"))
    return orders.withColumn("_number", number).withColumn("payment_id", F.sha2(F.to_json(facts), 256)).drop("_number")


def purchase_payments(purchases: DataFrame, *keep: str) -> DataFrame:
    """One payment row per purchase event, for the event's amount."""
    orders = with_payment_id(purchase_orders(purchases, *keep, "event_id", "amount"), "event_id")
    return orders.select(*keep, "payment_id", "order_id", F.col("amount").cast(MONEY).alias("payment_value"))


def accumulate_orders(state: DataFrame, events: DataFrame, key: str = "erp_customer_id") -> DataFrame:
    """Add each customer's purchase count and amount to the state's totals."""
    purchases = events_of(events, "erp", ("purchase",))
    added = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("amount"), F.lit(Decimal("0.00")))).alias("_amount"),
    )
    joined = state.join(added, state[key] == added["customer_id"], "left")
    new_orders = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    new_amount = F.coalesce(F.col("_amount"), F.lit(Decimal("0.00"))).cast(MONEY)
    return joined.select(
        state[key].alias(key),
        new_orders.alias("new_orders"),
        new_amount.alias("new_amount"),
        (F.coalesce(state["total_orders"].cast("long"), F.lit(0)) + new_orders).alias("total_orders"),
        (F.coalesce(state["total_spent"], F.lit(Decimal("0.00"))) + new_amount).cast(MONEY).alias("total_spent"),
        state["last_purchase"].alias("last_purchase"),
    )


def recompute_changed(accumulated: DataFrame, multiplier: Decimal = Decimal("3.0")) -> DataFrame:
    """Average ticket, segment, terms and credit for customers whose totals changed."""
    changed = accumulated.filter(F.col("new_orders") > 0)
    avg = F.coalesce(average("total_spent", "total_orders"), F.lit(Decimal("0.00")).cast(MONEY))
    return changed.select(
        "erp_customer_id",
        "total_orders",
        "total_spent",
        avg.alias("average_ticket"),
        customer_group("total_spent").alias("customer_group"),
        payment_terms("total_spent").alias("payment_terms"),
        credit_limit("total_spent", "total_orders", multiplier).alias("credit_limit"),
    )


def redeem_points(state: DataFrame, events: DataFrame, key: str = "loyalty_customer_id") -> DataFrame:
    """Move requested points from available to redeemed, never beyond the balance."""
    requests = events_of(events, "loyalty", ("redemption",))
    asked = requests.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("points_requested").cast("long"), F.lit(0))).alias("_asked")
    )
    joined = state.join(asked, state[key] == asked["customer_id"], "left")
    requested = F.coalesce(F.col("_asked"), F.lit(0)).cast("long")
    moved = F.least(F.coalesce(state["available_points"].cast("long"), F.lit(0)), requested)
    return joined.select(
        state[key].alias(key),
        requested.alias("requested"),
        state["points"].alias("points"),
        (F.coalesce(state["redeemed_points"].cast("long"), F.lit(0)) + moved).alias("redeemed_points"),
        (state["available_points"].cast("long") - moved).alias("available_points"),
    )


def changed_rows(states: Sequence[tuple[str, DataFrame, str]], events: DataFrame) -> DataFrame:
    """Per (system, customer) known to that system's state, the number of its events."""
    parts = []
    for system, state, key in states:
        counted = events_of(events, system, None).groupBy("source_system", "customer_id").agg(
            F.count(F.lit(1)).alias("events")
        )
        known = state.select(F.col(key).alias("customer_id"))
        parts.append(counted.join(known, "customer_id", "left_semi").select("source_system", "customer_id", "events"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def highest_number(ids: DataFrame, key: str, prefix: str) -> Column:
    """The greatest number among normalised ids of the form prefix + digits, as a scalar."""
    n = norm(key)
    numbers = ids.select(
        F.when(n.rlike(f"^{prefix}[0-9]+$"), F.substring(n, len(prefix) + 1, 1 << 20).cast("decimal(38,0)")).alias("n")
    )
    return numbers.agg(F.coalesce(F.max("n"), F.lit(0).cast("decimal(38,0)")).alias("s")).scalar()


def padded_id(prefix: str, number: Column, width: int = 8) -> Column:
    """Prefix plus a zero-padded number, never cut when it needs more digits."""
    text = number.cast("decimal(38,0)").cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0")))


def arrivals(events: DataFrame) -> DataFrame:
    """Sign-up events in (event_time, event_id) order, numbered 1, 2, ... without gaps."""
    signups = events.filter(F.col("event_type") == "signup")
    return assign_sequence(signups, [F.col("event_time"), F.col("event_id")])


def sequential_ids(arrived: DataFrame, existing: DataFrame, key: str, prefix: str, width: int = 8) -> DataFrame:
    """New ids that continue the existing sequence of a system."""
    base = highest_number(existing, key, prefix)
    return arrived.select("event_id", "seq", padded_id(prefix, base + F.col("seq"), width).alias(f"new_{key}"))


def onboard(arrived: DataFrame, systems: Sequence[tuple[str, DataFrame, str, str]], width: int = 8) -> DataFrame:
    """New ids in every system and a default record for each arriving customer.

    ``systems`` holds (prefix, existing ids, id column, output column).
    """
    ids = [
        padded_id(prefix, highest_number(existing, key, prefix) + F.col("seq"), width).alias(out)
        for prefix, existing, key, out in systems
    ]
    return arrived.select(
        "event_id",
        *ids,
        join_name("first_name", "middle_name", "last_name").alias("full_name"),
        "email",
        "phone",
        "city",
        F.lit("ACTIVE").alias("status"),
        F.lit("Retail").alias("customer_group"),
        F.lit("NET15").alias("payment_terms"),
        F.lit(Decimal("3000.00")).cast(MONEY).alias("credit_limit"),
        F.lit(0).cast("int").alias("total_orders"),
        F.lit("Bronze").alias("tier"),
        F.lit(0).cast("int").alias("points"),
        F.lit(True).alias("active_member"),
    )


def remap_key(rows: DataFrame, lookup: DataFrame, old: str, new: str) -> DataFrame:
    """Swap ``old`` for ``new`` through a lookup that must be many-to-one.

    The job fails if one old key maps to two new ones; unmatched rows get NULL.
    """
    checked = lookup.groupBy(old).agg(F.min(new).alias("_lo"), F.max(new).alias("_hi"))
    mapped = checked.select(
        old,
        F.when(
            F.col("_lo") != F.col("_hi"),
            F.raise_error(F.concat(F.lit(f"{old} maps to more than one {new}: "), F.col(old).cast("string"))),
        )
        .otherwise(F.col("_lo"))
        .cast("string")
        .alias(new),
    )
    return rows.join(mapped, old, "left")


def append_rows(*frames: DataFrame) -> DataFrame:
    """Union by column name, filling columns a frame lacks with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
