"""Jobs that repair, reshape and sample customer text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import norm
from tributary.functions.text import join_name, repair_mojibake as repair_table
from tributary.operators import matching
from tributary.operators.changes import first_drop
from tributary.sources.landing import LANDED_AT, LANDING_FILE, read_table
from tributary.sources.sinks import write_landing
from tributary.functions.paths import path_date
from tributary.sources.storage import run_folder

PUBLISH_DAY = dt.date(2026, 3, 7)


def repair_mojibake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string column of the CRM extract with mis-decoded UTF-8 repaired."""
    return repair_table(read_table(spark, base_dir, "crm_customers"))


def full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, "crm_customers")
    return crm.select("crm_customer_id", "landing_file", join_name("first_name", "middle_name", "last_name").alias("full_name_built"))


def contact_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.contact_variants(read_table(spark, base_dir, "crm_customers"))


def system_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    crm = read_table(spark, base_dir, "crm_customers")
    keys = crm.select(norm("crm_customer_id").alias("crm_customer_id")).distinct()
    return matching.system_sample(keys, "crm_customer_id")


def inject_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = first_drop(
        read_table(spark, base_dir, "crm_customers"), "crm_customer_id", columns=("full_name", "middle_name", "email", "phone")
    )
    return matching.inject_defects(clean)


def landing_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one day's CRM extract as a dated landing folder and read it back."""
    crm = read_table(spark, base_dir, "crm_customers")
    day_rows = crm.filter(path_date(LANDING_FILE) == F.lit(PUBLISH_DAY))
    repaired = repair_table(day_rows.drop(LANDING_FILE, LANDED_AT))
    root = run_folder(spark, "landing")
    folder = write_landing(repaired, root, "crm", "customers", PUBLISH_DAY)
    return spark.read.parquet(folder)
