"""Loyalty points earned on ERP spend, day by day.

How many points a member can redeem on a day depends on the balance that the
days before left, so days must follow each other.  Events are first added up for each member
and day.  A member then has at most one entry for each day, and one pass over them in order
gives the values after every day, for all members side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.rules import MONEY, loyalty_points, loyalty_tier, wallet_balance

MEMBER_VALUES = "points bigint, redeemed_points bigint, available_points bigint, tier string, wallet_balance decimal(18,2)"


def spend_by_day(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each known account's ``total_spent`` after every day on which it purchased.

    ``accounts`` holds the opening ``total_spent``; ``purchases`` has ``customer_id``, ``run_date`` and ``amount``.
    """
    daily = purchases.groupBy(F.col("customer_id").alias("erp_customer_id"), "run_date").agg(F.sum("amount").alias("spent"))
    before = Window.partitionBy("erp_customer_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    opening = accounts.select("erp_customer_id", F.coalesce("total_spent", F.lit(0)).alias("opening"))
    total = (F.col("opening") + F.coalesce(F.sum("spent").over(before), F.lit(0))).cast(MONEY)
    return daily.join(opening, "erp_customer_id").select("erp_customer_id", "run_date", total.alias("total_spent"))


def points_by_day(members: DataFrame, links: DataFrame, accounts: DataFrame, purchases: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Every member's values after each day on which it redeemed points or its account purchased.

    ``members`` is the state before the first day, with one row per ``loyalty_customer_id``.  ``links`` names
    each member's ``erp_customer_id``; one that ``accounts`` does not know counts as none, and members may share
    one.  Redemptions never exceed the balance left by the day before.  Points, balance, tier and wallet then
    follow from the account's spend; a member without an account keeps its points, tier and wallet.
    Missing amounts, spend, redeemed and available points count as 0.
    """
    spends = spend_by_day(accounts, purchases)
    account = links.join(accounts.select("erp_customer_id", F.coalesce("total_spent", F.lit(0)).cast(MONEY).alias("opening")), "erp_customer_id")
    state = members.select("loyalty_customer_id", *[f.split()[0] for f in MEMBER_VALUES.split(", ")]).join(account, "loyalty_customer_id", "left")
    asked = redemptions.groupBy(F.col("customer_id").alias("loyalty_customer_id"), "run_date").agg(
        F.sum(F.coalesce(F.col("points_requested").cast("bigint"), F.lit(0))).alias("asked")
    )
    earned = spends.join(account.select("loyalty_customer_id", "erp_customer_id"), "erp_customer_id").select("loyalty_customer_id", "run_date", "total_spent")
    days = (
        asked.unionByName(earned, allowMissingColumns=True)
        .groupBy("loyalty_customer_id", "run_date")
        .agg(F.coalesce(F.sum("asked"), F.lit(0)).alias("asked"), F.max("total_spent").alias("total_spent"))
        .groupBy("loyalty_customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("run_date", "asked", "total_spent"))).alias("days"))
    )
    linked = F.col("erp_customer_id").isNotNull()

    def after(done, day):
        """The values after one more day, put behind those of the days before."""
        last = F.element_at(done, -1)
        spent = F.coalesce(day["total_spent"], last["total_spent"])
        points = F.when(linked, loyalty_points(spent)).otherwise(last["points"])
        redeemed = last["redeemed_points"] + F.least(last["available_points"], day["asked"])
        value = F.struct(
            day["run_date"].alias("run_date"),
            spent.alias("total_spent"),
            points.alias("points"),
            redeemed.alias("redeemed_points"),
            F.greatest(F.coalesce(points, F.lit(0)) - redeemed, F.lit(0)).cast("bigint").alias("available_points"),
            F.when(linked, loyalty_tier(points)).otherwise(last["tier"]).alias("tier"),
            F.when(linked, wallet_balance(points)).otherwise(last["wallet_balance"]).alias("wallet_balance"),
        )
        return F.concat(done, F.array(value.cast(kind)))

    kind = f"struct<run_date: date, total_spent: decimal(18,2), {MEMBER_VALUES.replace(' ', ': ').replace(',: ', ', ')}>"
    opening = F.struct(
        F.lit(None).cast("date").alias("run_date"),
        F.col("opening").alias("total_spent"),
        F.col("points"),
        F.coalesce("redeemed_points", F.lit(0)).alias("redeemed_points"),
        F.coalesce("available_points", F.lit(0)).alias("available_points"),
        F.col("tier"),
        F.col("wallet_balance"),
    )
    values = F.aggregate("days", F.array(opening.cast(kind)), after, lambda done: F.slice(done, 2, F.size("days")))
    return state.join(days, "loyalty_customer_id").select("loyalty_customer_id", "erp_customer_id", F.explode(values).alias("_day")).select(
        "_day.run_date", "loyalty_customer_id", "erp_customer_id", "_day.total_spent",
        "_day.points", "_day.redeemed_points", "_day.available_points", "_day.tier", "_day.wallet_balance",
    )
