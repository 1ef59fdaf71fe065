"""Compare a Spark result with reference SQL run by DuckDB on the same tables.

Both sides are reduced to plain Python values: timestamps become epoch
microseconds, decimals stay exact, doubles are rounded, and arrays become
tuples.  Rows are compared as multisets.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    selected = []
    for c in columns:
        if isinstance(types[c], T.TimestampType):
            selected.append(F.unix_micros(F.col(c)).alias(c))
        elif isinstance(types[c], T.TimestampNTZType):
            selected.append(F.unix_micros(F.to_utc_timestamp(F.col(c).cast("timestamp"), F.current_timezone())).alias(c))
        else:
            selected.append(F.col(c))
    return Counter(tuple(_plain(v) for v in row) for row in df.select(*selected).collect())


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{base_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, base_dir: str, columns: list[str]) -> Counter:
    con = duck_connection(base_dir)
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    picked = []
    for c in columns:
        if types[c].startswith("TIMESTAMP"):
            picked.append(f'epoch_us("{c}") AS "{c}"')
        else:
            picked.append(f'"{c}"')
    rows = con.sql(f"SELECT {', '.join(picked)} FROM ({sql})").fetchall()
    return Counter(tuple(_plain(v) for v in row) for row in rows)


def assert_same(df: DataFrame, sql: str, base_dir: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(sql, base_dir, columns)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"results differ: {sum(got.values())} rows from Spark, {sum(want.values())} from SQL\n"
            f"only in SQL: {missing}\nonly in Spark: {extra}"
        )
