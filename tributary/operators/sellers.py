"""Monthly seller performance from order items and the orders' latest known facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.rules import MONEY
from tributary.functions.times import parse_utc, utc_date

LOST_STATUSES = ("canceled", "unavailable")
_MICROS_PER_DAY = 86_400_000_000


def latest_known(value: Column) -> Column:
    """Per group, the value that landed last among those that are not NULL, of equal times the greatest file's."""
    return F.max(F.when(value.isNotNull(), F.struct("landed_at", "landing_file", value.alias("value")))).getField("value")


def order_facts(orders: DataFrame) -> DataFrame:
    """Per order, its status and dates, each taken on its own from the last drop that still carried it."""
    return orders.groupBy("order_id").agg(
        latest_known(F.lower("order_status")).alias("status"),
        latest_known(parse_utc("order_purchase_timestamp")).alias("purchased_at"),
        latest_known(parse_utc("order_delivered_customer_date")).alias("delivered_at"),
        latest_known(parse_utc("order_estimated_delivery_date")).alias("expected_at"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of a whole-number column per group, the mean of the middle two if the group is even.

    Equal values are counted before they are shuffled, and the counts are summed in order, so a group is
    streamed through its task and never held in memory.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*keys).orderBy(value)
    upto = F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = counts.select(*keys, value, upto.alias("_upto"), "_n", total.alias("_total"))
    # A value covers the places after the smaller values' up to its own running count.
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holds_lower = (F.col("_upto") - F.col("_n") < lower) & (lower <= F.col("_upto"))
    holds_upper = (F.col("_upto") - F.col("_n") < upper) & (upper <= F.col("_upto"))
    middle = placed.filter(holds_lower | holds_upper)
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, lost orders, deliveries and median delivery time per seller and purchase month, with a revenue rank.

    Items are summed per seller and order before orders join, so each order counts once however many items it
    has.  Items of unknown orders are left out; orders without a readable purchase time form a month of their own.
    """
    sold = items.groupBy("seller_id", "order_id").agg(F.sum("price").alias("price"))
    lost = F.coalesce(F.col("status").isin(*LOST_STATUSES), F.lit(False))
    rows = sold.join(order_facts(orders), "order_id").select(
        "seller_id",
        F.trunc(utc_date("purchased_at"), "month").alias("month"),
        lost.alias("lost"),
        F.when(~lost, F.col("price")).alias("revenue"),
        F.col("delivered_at").isNotNull().alias("delivered"),
        F.coalesce(F.col("delivered_at") > F.col("expected_at"), F.lit(False)).alias("late"),
        (F.unix_micros("delivered_at") - F.unix_micros("purchased_at")).alias("micros"),
    )
    keys = ["seller_id", "month"]
    scores = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("lost").alias("lost_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
    )
    medians = exact_medians(rows, keys, "micros", "micros").toDF("_seller", "_month", "_micros")
    same = F.col("seller_id").eqNullSafe(F.col("_seller")) & F.col("month").eqNullSafe(F.col("_month"))
    ranked = F.rank().over(Window.partitionBy("month").orderBy(F.desc("revenue")))
    return scores.join(medians, same, "left").select(
        *scores.columns[:7], (F.col("_micros") / _MICROS_PER_DAY).alias("median_days"), ranked.alias("revenue_rank")
    )
