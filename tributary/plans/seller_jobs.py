"""Seller reporting over a folder of landing extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import sellers
from tributary.sources.landing import read_table


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seller's months, ranked against the other sellers of the month."""
    return sellers.seller_scorecard(read_table(spark, base_dir, "order_items"), read_table(spark, base_dir, "erp_orders"))


def _latest(value: str) -> str:
    return f"arg_max({value}, (landed_at, landing_file)) FILTER (WHERE ({value}) IS NOT NULL)"


def _time(column: str) -> str:
    return f"coalesce(try_strptime({column}, '%Y-%m-%d %H:%M:%S'), try_strptime({column}, '%Y-%m-%dT%H:%M:%S.%f'))"


SELLER_SCORECARD_SQL = f"""
WITH o AS (
  SELECT order_id, {_latest('lower(order_status)')} AS status, {_latest(_time('order_purchase_timestamp'))} AS bought,
         {_latest(_time('order_delivered_customer_date'))} AS delivered,
         {_latest(_time('order_estimated_delivery_date'))} AS expected
  FROM erp_orders GROUP BY order_id
), i AS (
  SELECT seller_id, CAST(date_trunc('month', bought) AS DATE) AS month, order_id, price, bought, delivered, expected,
         coalesce(status IN ('canceled', 'unavailable'), false) AS lost
  FROM order_items JOIN o USING (order_id)
), s AS (
  SELECT seller_id, month, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE lost) AS lost_orders,
         CAST(coalesce(sum(price) FILTER (WHERE NOT lost), 0) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT order_id) FILTER (WHERE delivered IS NOT NULL) AS delivered_orders,
         count(DISTINCT order_id) FILTER (WHERE delivered > expected) AS late_orders
  FROM i GROUP BY seller_id, month
), d AS (
  SELECT seller_id, month, median(epoch_us(delivered) - epoch_us(bought)) / 86400000000.0 AS median_days
  FROM (SELECT DISTINCT seller_id, month, order_id, bought, delivered FROM i) GROUP BY seller_id, month
)
SELECT s.*, d.median_days, CAST(rank() OVER (PARTITION BY s.month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM s JOIN d ON s.seller_id IS NOT DISTINCT FROM d.seller_id AND s.month IS NOT DISTINCT FROM d.month
"""
