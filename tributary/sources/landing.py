"""Reading landing and Bronze tables.

A Bronze table holds the source columns of every landed file plus nine
technical columns describing where and when each row arrived.  The landing
extracts this library is usually handed carry only ``landing_file`` (the
file's path) and ``landed_at`` (its modification time); :func:`landing_as_bronze`
derives the same technical columns from those two, so every downstream
operator reads one layout whichever way the rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.paths import file_name, path_date, path_entity, path_system

# Number of the ingestion batch that brought a row; Bronze tables are partitioned by it and the source date.
BATCH = "_ingest_batch"

# The nine technical columns of a Bronze table, in table order.
TECHNICAL_COLUMNS = (
    "_rescued_data",
    "_source_file",
    "_source_file_name",
    "_source_file_size",
    "_source_file_modification_time",
    "_source_system",
    "_source_entity",
    "_source_date",
    "_ingested_at",
)

# Lineage columns of a landing extract.
LANDING_FILE = "landing_file"
LANDED_AT = "landed_at"

# The eight landing datasets as (system, entity, table name).
LANDING_DATASETS = (
    ("crm", "customers", "crm_customers"),
    ("erp", "customers", "erp_customers"),
    ("erp", "orders", "erp_orders"),
    ("erp", "payments", "erp_payments"),
    ("ecommerce", "customers", "ecommerce_customers"),
    ("ecommerce", "products", "ecommerce_products"),
    ("ecommerce", "sellers", "ecommerce_sellers"),
    ("loyalty", "customers", "loyalty_customers"),
)
LANDING_TABLES = tuple(name for _, _, name in LANDING_DATASETS)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def quote_identifier(name: str) -> str:
    """A possibly qualified catalog name with each part quoted."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, quoting each part of the name."""
    return spark.table(quote_identifier(name))


def ensure_schema(spark: SparkSession, table_name: str, location: str | None = None) -> None:
    """Create the schema (database) of a qualified table name if it does not exist."""
    parts = table_name.split(".")
    if len(parts) > 1:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier('.'.join(parts[:-1]))}{where}")


def source_columns(df: DataFrame) -> list[str]:
    """Columns that came from the source, without lineage or technical ones."""
    skip = set(TECHNICAL_COLUMNS) | {BATCH, LANDING_FILE, LANDED_AT}
    return [c for c in df.columns if c not in skip]


def landing_as_bronze(df: DataFrame, root_name: str = "landing") -> DataFrame:
    """Give a landing extract the Bronze technical columns.

    The load time is ``landed_at``; the record source is the system folder of
    ``landing_file``; the source date is its ``yyyy/MM/dd`` or NULL.
    """
    if "_ingested_at" in df.columns:
        return df
    path = F.col(LANDING_FILE)
    return df.select(
        *[F.col(c) for c in source_columns(df)],
        F.lit(None).cast("string").alias("_rescued_data"),
        path.alias("_source_file"),
        file_name(path).alias("_source_file_name"),
        F.lit(None).cast("long").alias("_source_file_size"),
        F.col(LANDED_AT).alias("_source_file_modification_time"),
        path_system(path, root_name).alias("_source_system"),
        path_entity(path, root_name).alias("_source_entity"),
        path_date(path).alias("_source_date"),
        F.col(LANDED_AT).alias("_ingested_at"),
    )


def read_bronze(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landing extract and present it in the Bronze layout."""
    return landing_as_bronze(read_table(spark, base_dir, name))
