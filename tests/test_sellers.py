"""Seller scorecard and the order-item link against their reference SQL, and what reruns add."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators.part_link import load_part_link
from tributary.operators.sellers import exact_medians
from tributary.plans import seller_jobs, vault_jobs, vault_sql
from tributary.plans.vault_config import ORDER_ITEMS
from tributary.sources.storage import run_folder

LINK_COLUMNS = ["order_item_hk", "order_hk", "product_hk", "seller_hk", "item_sequence_bk"]


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scorecard_matches_sql(spark, folder):
    assert_same(seller_jobs.seller_scorecard(spark, folder), seller_jobs.SELLER_SCORECARD_SQL, folder)


def test_medians_of_repeated_values(spark):
    groups = {"a": [5], "b": [1, 1, 1, 9], "c": [1, 2, 9, 9], "d": [3, 3, 4], "e": [None, 2, 5]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v bigint")
    got = {r.k: r.m for r in exact_medians(rows, ["k"], "v", "m").collect()}
    assert got == {k: statistics.median([v for v in values if v is not None]) for k, values in groups.items()}


def test_item_link_matches_sql(spark, folder):
    assert_same(vault_jobs.link_order_item_load(spark, folder), vault_sql.LINK_ORDER_ITEM_SQL, folder, LINK_COLUMNS)


def test_item_link_has_all_parents_and_reruns_add_nothing(spark, odd):
    root = run_folder(spark, "vault")
    first = vault_jobs.load_order_items(spark, odd, root)
    assert {r.name: r.rows_inserted for r in first}["link_order_item"] > 0
    link = spark.read.parquet(f"{root}/link_order_item")
    for parent in ("order", "product", "seller"):
        hub = spark.read.parquet(f"{root}/hub_{parent}")
        assert link.join(hub, f"{parent}_hk", "left_anti").isEmpty()
        assert hub.count() == hub.select(f"{parent}_hk").distinct().count()
    assert spark.read.parquet(f"{root}/sat_order_item").count() == link.count()
    assert all(r.rows_inserted == 0 for r in vault_jobs.load_order_items(spark, odd, root))


def test_changed_price_adds_a_version_and_blank_keys_are_counted(spark, tmp_path):
    columns = "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp"
    rows = [("o1", 1, "p1", "s1", 5.0, 1.0, None), (" O1 ", 1, "p1", "s1", 5.0, 1.0, None), ("o1", 2, " ", "s1", 5.0, 1.0, None)]
    items = spark.createDataFrame(rows, columns)
    results = {r.name: r for r in load_part_link(spark, items, ORDER_ITEMS, str(tmp_path))}
    assert (results["link_order_item"].rows_inserted, results["link_order_item"].rows_rejected) == (1, 1)
    cheaper = items.withColumn("price", F.lit(4.0))
    results = {r.name: r.rows_inserted for r in load_part_link(spark, cheaper, ORDER_ITEMS, str(tmp_path))}
    assert results["link_order_item"] == 0 and results["sat_order_item"] == 1
