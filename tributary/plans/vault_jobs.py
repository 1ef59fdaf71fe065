"""Vault load jobs over a folder of landing extracts.

Each job reads the landing extracts in Bronze layout, loads its objects into
a fresh target folder below the shared checkpoint root, and returns what was
stored.  Objects of one tier load concurrently: Spark schedules the jobs of
several threads side by side, so small loads do not leave the cluster idle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.part_link import load_part_link
from tributary.operators.vault import LoadResult, load
from tributary.plans.vault_config import OBJECTS, ORDER_ITEMS, PHONE_RULE, PHONE_SAME_AS, TIERS, stage_object
from tributary.sources.landing import read_bronze, read_table
from tributary.sources.storage import run_folder

log = logging.getLogger(__name__)


def bronze_reader(spark: SparkSession, base_dir: str) -> Callable[[str], DataFrame]:
    """Look up Bronze frames by table name, reading each table once per run."""
    frames: dict[str, DataFrame] = {}

    def bronze(name: str) -> DataFrame:
        if name not in frames:
            frames[name] = read_bronze(spark, base_dir, name)
        return frames[name]

    return bronze


def load_objects(
    spark: SparkSession,
    bronze: Callable[[str], DataFrame],
    target_root: str,
    names: Sequence[str] | None = None,
    parallelism: int = 8,
) -> list[LoadResult]:
    """Load vault objects tier by tier into ``target_root/<object>``."""
    wanted = set(names) if names is not None else set(OBJECTS)
    results: dict[str, LoadResult] = {}
    for tier in TIERS:
        todo = [n for n in tier if n in wanted]
        if not todo:
            continue
        staged = [stage_object(OBJECTS[n], bronze) for n in todo]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(staged)))) as pool:
            for result in pool.map(lambda s: load(spark, s, f"{target_root}/{s.name}"), staged):
                log.info("%s: %d rows inserted, %d rejected", result.name, result.rows_inserted, result.rows_rejected)
                results[result.name] = result
    order = [n for tier in TIERS for n in tier if n in wanted]
    return [results[n] for n in order]


def load_report(spark: SparkSession, results: Sequence[LoadResult], with_rejects: bool = False) -> DataFrame:
    """Rows inserted (and optionally rejected) per object, as a DataFrame."""
    fields = [T.StructField("object_name", T.StringType()), T.StructField("rows_inserted", T.LongType())]
    if with_rejects:
        fields.append(T.StructField("rows_rejected", T.LongType()))
    rows = [
        (r.name, r.rows_inserted, r.rows_rejected) if with_rejects else (r.name, r.rows_inserted) for r in results
    ]
    return spark.createDataFrame(rows, T.StructType(fields))


def load_vault(spark: SparkSession, base_dir: str, target_root: str) -> list[LoadResult]:
    """Load all fifteen objects; rerunning on the same target inserts nothing."""
    results = load_objects(spark, bronze_reader(spark, base_dir), target_root)
    load_report(spark, results, with_rejects=True).write.mode("append").parquet(f"{target_root}/_load_log")
    return results


def _load_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    target_root = run_folder(spark, "vault")
    load_objects(spark, bronze_reader(spark, base_dir), target_root, [name])
    return spark.read.parquet(f"{target_root}/{name}")


def raw_vault_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the whole vault into an empty target; rows inserted per object."""
    results = load_vault(spark, base_dir, run_folder(spark, "vault"))
    return load_report(spark, results)


def hub_customer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "hub_customer")


def hub_order_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "hub_order")


def hub_product_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "hub_product")


def hub_seller_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "hub_seller")


def link_customer_order_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "link_customer_order")


def link_order_payment_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "link_order_payment_occurrence")


def sat_customer_crm_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_customer_crm")


def sat_customer_erp_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_customer_erp")


def sat_customer_ecommerce_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_customer_ecommerce")


def sat_customer_loyalty_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_customer_loyalty")


def sat_order_erp_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_order_erp")


def sat_order_payment_erp_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_order_payment_erp")


def sat_product_ecommerce_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_product_ecommerce")


def sat_seller_ecommerce_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "sat_seller_ecommerce")


def load_order_items(spark: SparkSession, base_dir: str, target_root: str) -> list[LoadResult]:
    """Load the hubs that order items refer to, then the items' link with its satellite and any parents still missing."""
    hubs = load_objects(spark, bronze_reader(spark, base_dir), target_root, [p.hub for p in ORDER_ITEMS.parents])
    results = hubs + load_part_link(spark, read_table(spark, base_dir, "order_items"), ORDER_ITEMS, target_root)
    load_report(spark, results, with_rejects=True).write.mode("append").parquet(f"{target_root}/_load_log")
    return results


def link_order_item_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link that ties each order item to its order, product and seller."""
    target_root = run_folder(spark, "vault")
    load_order_items(spark, base_dir, target_root)
    return spark.read.parquet(f"{target_root}/{ORDER_ITEMS.name}")


def same_as_customer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_one(spark, base_dir, "same_as_link_customer")


def same_as_phone_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone evidence appended insert-only to a loaded same-as link; the phone edges it holds."""
    target_root = run_folder(spark, "vault")
    bronze = bronze_reader(spark, base_dir)
    load_objects(spark, bronze, target_root, ["same_as_link_customer"])
    load(spark, stage_object(PHONE_SAME_AS, bronze), f"{target_root}/same_as_link_customer")
    stored = spark.read.parquet(f"{target_root}/same_as_link_customer")
    return stored.filter(F.col("match_rule") == PHONE_RULE)
