"""Reading raw extracts and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a quoted empty field while parsing, so it is not taken for NULL.
EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A header CSV extract with every column as text.

    No type is inferred.  An empty unquoted field reads as NULL and a quoted
    empty field as an empty string; quotes inside quoted fields are doubled.
    ``multiline`` allows line breaks inside quoted fields, which makes each
    file one task, so large extracts should arrive as many files.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )


def read_parquet_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file below a folder, at any depth, with the union of their columns."""
    return spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)
