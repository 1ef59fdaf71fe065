"""Writing tables: insert-only merge, evolving append and dated landing folders.

Tables are Parquet folders.  Plain Parquet has no transactional ``MERGE``, so
an insert-only merge is an anti-join against the stored keys followed by an
append.  It is idempotent (a rerun adds nothing and completes a partial
append) and assumes one writer per table, as the load jobs are scheduled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.sources.metrics import observed_count
from tributary.sources.storage import path_exists, run_folder

#: Vault tables are mostly hashes written as hex digits, which only entropy coding shortens.
COMPRESSION = "zstd"


def read_if_exists(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """Read a Parquet folder, or return None when nothing is stored there yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(path)
    except AnalysisException as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error) or "PATH_NOT_FOUND" in str(error):
            return None
        raise


def set_aside(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write rows that several later steps read, so they are worked out once, and read them back."""
    path = run_folder(spark, label)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        condition = term if condition is None else condition & term
    return condition


def insert_only_merge(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    label: str = "merge",
    existing: DataFrame | None = None,
    null_keys: bool = True,
) -> int:
    """Append the rows of ``df`` whose keys the target does not hold yet.

    Keys compare NULL-safely.  Stored rows are never updated, so running the
    same load twice inserts nothing the second time.  ``df`` must hold one
    row per key.  Returns the number of rows inserted, counted while the
    rows are written rather than by a second scan.  ``existing`` may pass the
    stored table when the caller has already read it.  Without ``null_keys`` no key part
    is ever NULL, and rows that are already dealt by their keys stay where they are.
    """
    if existing is None:
        existing = read_if_exists(spark, target)
    if existing is not None:
        stored = existing.select(*keys)
        df = df.join(stored, _null_safe_keys(df, stored, keys) if null_keys else list(keys), "left_anti")
    observation = Observation(f"{label}_inserted")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").parquet(target, compression=COMPRESSION)
    return observed_count(observation, "rows") or 0


def append_evolving(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Append a run's rows to a stored table, accepting new columns.

    The first append creates the table.  Later appends may add columns:
    Parquet files are self-describing, so older files simply lack them and
    read back as NULL when the folder is read with ``mergeSchema``.  Stored
    rows are never rewritten.  Columns the stored table has and this run
    lacks are written as typed NULLs so every file agrees on types.
    """
    existing = read_if_exists(spark, target, merge_schema=True)
    if existing is not None:
        stored_types = {f.name: f.dataType for f in existing.schema.fields}
        missing = [n for n in stored_types if n not in df.columns]
        df = df.select(
            *df.columns,
            *[F.lit(None).cast(stored_types[n]).alias(n) for n in missing],
        )
    df.write.mode("append").parquet(target)
    return spark.read.option("mergeSchema", "true").parquet(target)


def write_landing(
    df: DataFrame,
    root: str,
    system: str,
    entity: str,
    day,
    drop: Sequence[str] = (),
) -> str:
    """Write one day's extract of a dataset under ``root/system/entity/yyyy/MM/dd``.

    Internal columns in ``drop`` are left out.  The day's folder is replaced
    as a whole, so publishing the same day twice leaves one copy; other
    days' folders are not touched.
    """
    folder = f"{root.rstrip('/')}/{system}/{entity}/{day:%Y/%m/%d}"
    keep = [c for c in df.columns if c not in set(drop)]
    df.select(*keep).write.mode("overwrite").parquet(folder)
    return folder
