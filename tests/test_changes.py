"""Change-feed jobs against their reference SQL, plus edge cases on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators import changes as ops
from tributary.operators.sequence import assign_sequence
from tributary.operators.changes import first_drop
from tributary.plans import change_jobs, change_sql
from tributary.plans.daily_jobs import SYSTEMS, dataset_folder
from tributary.sources.landing import read_table
from tributary.sources.storage import run_folder

CASES = [
    ("change_event_dedup", change_sql.CHANGE_EVENT_DEDUP_SQL),
    ("apply_contact_changes", change_sql.APPLY_CONTACT_CHANGES_SQL),
    ("apply_logins", change_sql.APPLY_LOGINS_SQL),
    ("accumulate_orders", change_sql.ACCUMULATE_ORDERS_SQL),
    ("recompute_changed", change_sql.RECOMPUTE_CHANGED_SQL),
    ("redeem_points", change_sql.REDEEM_POINTS_SQL),
    ("changed_rows", change_sql.CHANGED_ROWS_SQL),
    ("sequential_ids", change_sql.SEQUENTIAL_IDS_SQL),
    ("onboard_customers", change_sql.ONBOARD_CUSTOMERS_SQL),
    ("remap_key", change_sql.REMAP_KEY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, sql):
    assert_same(getattr(change_jobs, name)(spark, medium), sql, medium)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(change_jobs, name)(spark, odd), sql, odd)


def test_redemption_is_capped_at_the_balance(spark):
    # made-up member and requests
    state = spark.createDataFrame([("LOY1", 1000, 0, 300)], "loyalty_customer_id string, points int, redeemed_points int, available_points int")
    events = spark.createDataFrame(
        [(1, "loyalty", "redemption", "LOY1", 200), (2, "loyalty", "redemption", "LOY1", 200), (3, "loyalty", "redemption", "LOY9", 50)],
        "event_id long, source_system string, event_type string, customer_id string, points_requested int",
    )
    row = ops.redeem_points(state, events).collect()[0]
    assert (row.requested, row.redeemed_points, row.available_points) == (400, 300, 0)


def test_remap_fails_when_lookup_is_not_many_to_one(spark):
    # made-up orders and a lookup that maps one customer to two ERP ids
    rows = spark.createDataFrame([("o1", "c1"), ("o2", "c2")], "order_id string, customer_id string")
    lookup = spark.createDataFrame([("c1", "ERP1"), ("c1", "ERP2"), ("c2", "ERP3")], "customer_id string, erp_customer_id string")
    with pytest.raises(PySparkException):
        ops.remap_key(rows, lookup, "customer_id", "erp_customer_id").collect()


def test_sequence_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    numbered = assign_sequence(df, [F.col("k")]).collect()
    assert sorted(r.seq for r in numbered) == list(range(1, 5001))
    assert all(r.seq == r.k + 1 for r in numbered)


def test_purchases_and_arrivals_are_written(spark, small):
    root = run_folder(spark, "written")
    added = change_jobs.accumulate_orders(spark, small, root).agg(F.sum("new_orders").alias("n"), F.sum("new_amount").alias("amount")).first()
    orders, payments = (spark.read.parquet(dataset_folder(root, "erp", entity)) for entity in ("orders", "payments"))
    assert orders.count() == payments.count() == added["n"] > 0
    assert payments.agg(F.sum("payment_value")).first()[0] == added["amount"]
    arrived = change_jobs.onboard_customers(spark, small, root)
    for system in SYSTEMS:
        state = spark.read.parquet(f"{root}/state/{system.name}")
        first = first_drop(read_table(spark, small, system.table), system.key).count()
        assert state.count() == first + arrived.count()
        assert state.join(arrived, system.key, "left_semi").count() == arrived.count() > 0
