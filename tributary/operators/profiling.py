"""Profiling landing tables: sizes, distinct counts, drops, lateness and drift.

Reports over several tables are built as one plan (a union of per-table
aggregates), so Spark scans the tables side by side in a single job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.paths import path_date
from tributary.sources.landing import LANDED_AT, LANDING_FILE, source_columns

# Sketches that the values of one group are dealt over.
SKETCH_PARTS = 4
# Parts of a stacked key tuple; keys have at most three columns.
KEY_WIDTH = 3
# Column types that cannot serve as business keys.
INELIGIBLE_TYPES = (T.BooleanType, T.FloatType, T.DoubleType, T.ArrayType, T.MapType, T.StructType)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def sketch_size(rsd: float) -> int:
    """HLL sketch size (log2 of buckets) for a relative standard error."""
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def approx_distinct(rows: DataFrame, group: Sequence[str], value: Column, rsd: float, *counts: tuple[str, Column]) -> DataFrame:
    """Estimated distinct non-NULL values per group as ``distinct_estimate``, with further exact row ``counts``.

    A sketch filled row by row estimates from the order in which values came; a union of
    sketches estimates from its registers alone.  So values are dealt over a few sketches by
    hash and these are united, which makes the estimate the same for every order and partitioning.
    """
    part = F.pmod(F.xxhash64(value), F.lit(SKETCH_PARTS))
    sketches = rows.groupBy(*group, part.alias("_part")).agg(
        F.hll_sketch_agg(value, sketch_size(rsd)).alias("_sketch"), *[count.alias(name) for name, count in counts]
    )
    return sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("distinct_estimate"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in counts],
    )


def table_summary(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row and top-level column count per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for name, df in tables
        ]
    )


def distinct_stats(columns: Sequence[tuple[str, DataFrame, str]], rsd: float | None = None) -> DataFrame:
    """Rows, distinct non-NULL values and NULL rows of one column per table.

    With ``rsd`` set, the distinct count is an HLL estimate instead.
    """
    parts = []
    for name, df, column in columns:
        c = F.col(column)
        total, nulls = F.count(F.lit(1)), F.count_if(c.isNull())
        if rsd is None:
            label = "distinct_values"
            counted = df.agg(total.alias("total_rows"), F.count_distinct(c).alias(label), nulls.alias("null_rows"))
        else:
            label = "distinct_estimate"
            counted = approx_distinct(df, [], c.cast("string"), rsd, ("total_rows", total), ("null_rows", nulls))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "total_rows", label, "null_rows")
        )
    return _union(parts)


def eligible_columns(df: DataFrame) -> list[str]:
    """Source columns whose type can hold a business key."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in source_columns(df) if not isinstance(types[c], INELIGIBLE_TYPES)]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stacked_values(df: DataFrame, keys: Sequence[Sequence[str]], extra: dict[str, str] | None = None) -> DataFrame:
    """One row per (input row, key): the key's index and its value tuple.

    The tuple is a struct of up to three text parts, padded with NULLs, so
    keys of any table and size stack into one column; the struct itself is
    never NULL, so a NULL value is a value of its own.  ``extra`` maps output
    names to SQL expressions carried along (a table name, a snapshot date).
    The stacking is one ``stack`` generator written as SQL text, which keeps
    plan building cheap however many keys are profiled.
    """
    extra = extra or {}
    width = max(KEY_WIDTH, *[len(k) for k in keys])
    entries = []
    for i, key in enumerate(keys):
        parts = [f"cast({_quoted(c)} as string)" for c in key] + ["cast(null as string)"] * (width - len(key))
        value = "named_struct(" + ", ".join(f"'p{j}', {p}" for j, p in enumerate(parts)) + ")"
        has_null = " or ".join(f"{_quoted(c)} is null" for c in key)
        entries.append(f"{i}, {value}, ({has_null})")
    generator = f"stack({len(keys)}, {', '.join(entries)}) as (key_index, value, has_null)"
    return df.selectExpr(*[f"{expr} as {_quoted(name)}" for name, expr in extra.items()], generator)


def exact_counts_of(stacked: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact rows, distinct values (NULL a value) and NULL rows per group of stacked values.

    Values are first grouped with map-side combining, so low-cardinality keys
    shrink before the shuffle; then each key's value groups are counted.
    """
    per_value = stacked.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_rows"), F.max("has_null").alias("_null"))
    return per_value.groupBy(*group).agg(
        F.sum("_rows").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.col("_null"), F.col("_rows")).otherwise(0)).alias("null_rows"),
    )


def approx_counts_of(stacked: DataFrame, group: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values (NULL a value) and exact NULL rows per group, with no shuffle of values."""
    counts = (("total_rows", F.count(F.lit(1))), ("null_rows", F.count_if(F.col("has_null"))))
    estimated = approx_distinct(stacked, group, F.to_json(F.col("value")), rsd, *counts)
    return estimated.select(*group, "total_rows", "distinct_estimate", "null_rows")


def exact_key_counts(df: DataFrame, keys: Sequence[Sequence[str]], group: Sequence[str] = ()) -> DataFrame:
    """Exact rows, distinct tuples (NULL a value) and rows with a NULL part, per key."""
    stacked = stacked_values(df, keys, {g: _quoted(g) for g in group})
    return exact_counts_of(stacked, [*group, "key_index"])


def approx_key_counts(df: DataFrame, keys: Sequence[Sequence[str]], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tuples (NULL a value) and exact NULL rows per key."""
    return approx_counts_of(stacked_values(df, keys), ["key_index"], rsd)


def column_profile(tables: Sequence[tuple[str, DataFrame]], rsd: float | None = None) -> DataFrame:
    """Per (table, eligible column): rows, distinct values (NULL a value), NULL rows.

    The values of every table are stacked into one plan and aggregated once.
    """
    parts, names = [], {}
    for name, df in tables:
        columns = eligible_columns(df)
        if columns:
            names[name] = columns
            parts.append(stacked_values(df, [[c] for c in columns], {"table_name": sql_literal(name)}))
    stacked = _union(parts)
    lookup = F.create_map(
        *[x for name, cols in names.items() for i, c in enumerate(cols) for x in (F.lit(f"{name}|{i}"), F.lit(c))]
    )
    column_name = F.element_at(lookup, F.concat_ws("|", F.col("table_name"), F.col("key_index").cast("string")))
    if rsd is None:
        counts = exact_counts_of(stacked, ["table_name", "key_index"])
        return counts.select(
            "table_name",
            column_name.alias("column_name"),
            F.col("total_rows").cast("long"),
            F.col("distinct_values").cast("long"),
            F.col("null_rows").cast("long"),
            (F.col("distinct_values") / F.col("total_rows")).alias("uniqueness_ratio"),
        )
    counts = approx_counts_of(stacked, ["table_name", "key_index"], rsd)
    return counts.select(
        "table_name",
        column_name.alias("column_name"),
        F.col("total_rows").cast("long"),
        "distinct_estimate",
        F.col("null_rows").cast("long"),
    )


def repeated_drops(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Dates delivered in more than one file, with rows and distinct rows of that date."""
    parts = []
    for name, df in tables:
        cols = source_columns(df)
        dated = df.withColumn("_day", path_date(LANDING_FILE)).filter(F.col("_day").isNotNull())
        per_day = dated.groupBy("_day").agg(
            F.count_distinct(LANDING_FILE).alias("files"), F.count(F.lit(1)).alias("row_count")
        )
        distinct = dated.select("_day", *cols).distinct().groupBy("_day").agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            per_day.filter(F.col("files") > 1)
            .join(distinct, "_day")
            .select(
                F.lit(name).alias("table_name"),
                F.col("_day").alias("source_date"),
                "files",
                "row_count",
                "distinct_rows",
            )
        )
    return _union(parts)


def delivered_files(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (table, file, landing time, path date); the list of deliveries."""
    return _union(
        [
            df.select(
                F.lit(name).alias("table_name"),
                F.col(LANDING_FILE).alias("landing_file"),
                F.col(LANDED_AT).alias("landed_at"),
                path_date(LANDING_FILE).alias("source_date"),
            ).distinct()
            for name, df in tables
        ]
    )


def late_drops(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Files that landed after a file of a later date for the same table.

    This works on the list of delivered files, one row per file, whose size
    is the number of deliveries rather than the number of rows.
    """
    files = delivered_files(tables).filter(F.col("source_date").isNotNull())
    a, b = files.alias("a"), files.alias("b")
    overtaking = a.join(
        b,
        (F.col("a.table_name") == F.col("b.table_name"))
        & (F.col("b.source_date") > F.col("a.source_date"))
        & (F.col("b.landed_at") < F.col("a.landed_at")),
    )
    return overtaking.groupBy("a.table_name", "a.landing_file", "a.source_date", "a.landed_at").agg(
        F.count(F.lit(1)).alias("overtaken_by")
    ).select(
        F.col("table_name"), F.col("landing_file"), F.col("source_date"), F.col("landed_at"), F.col("overtaken_by")
    )


def schema_drift(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Which source columns each landing file carries (holds a non-NULL value in)."""
    parts = []
    for name, df in tables:
        cols = source_columns(df)
        flags = [F.max(F.col(c).isNotNull().cast("int")).alias(f"_has_{i}") for i, c in enumerate(cols)]
        per_file = df.groupBy(LANDING_FILE).agg(F.count(F.lit(1)).alias("row_count"), *flags)
        present = F.array_sort(
            F.filter(F.array(*[F.when(F.col(f"_has_{i}") == 1, F.lit(c)) for i, c in enumerate(cols)]), lambda x: x.isNotNull())
        )
        absent = F.array_sort(
            F.filter(F.array(*[F.when(F.col(f"_has_{i}") == 0, F.lit(c)) for i, c in enumerate(cols)]), lambda x: x.isNotNull())
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("table_name"),
                F.col(LANDING_FILE).alias("landing_file"),
                path_date(LANDING_FILE).alias("source_date"),
                "row_count",
                present.alias("present"),
                absent.alias("absent"),
            )
        )
    return _union(parts)


def first_seen_counts(df: DataFrame, metric: str, values: Sequence[Column]) -> DataFrame:
    """How many distinct values are first seen on each path date."""
    dated = df.select(path_date(LANDING_FILE).alias("_day"), *[v.alias(f"_v{i}") for i, v in enumerate(values)])
    dated = dated.filter(F.col("_day").isNotNull())
    first = dated.groupBy(*[f"_v{i}" for i in range(len(values))]).agg(F.min("_day").alias("_day"))
    return first.groupBy("_day").agg(F.count(F.lit(1)).alias("n")).select(F.lit(metric).alias("metric"), "_day", "n")


def load_control(
    days: DataFrame,
    metrics: Sequence[tuple[str, DataFrame, Sequence[Column], bool]],
) -> DataFrame:
    """Per run date: cumulative distinct counts of each metric up to that date.

    ``metrics`` holds (name, table, value columns, skip rows with NULL
    values).  A value is counted on the first date it appears; running sums
    over the dates then give counts that never decrease.  Only the small
    per-date table is ordered in one partition.
    """
    counted = []
    for name, df, values, drop_nulls in metrics:
        if drop_nulls:
            df = df.filter(reduce(lambda a, b: a & b, [v.isNotNull() for v in values]))
        counted.append(first_seen_counts(df, name, values))
    names = [m[0] for m in metrics]
    per_day = _union(counted).groupBy("_day").pivot("metric", names).agg(F.sum("n"))
    grid = days.select(F.col("day").alias("_day")).distinct().join(per_day, "_day", "left")
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_number = F.unix_date("_day").cast("long")
    return grid.select(
        F.timestamp_seconds(day_number * 86400).alias("last_execution"),
        F.timestamp_seconds((day_number + 1) * 86400).alias("next_execution"),
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n) for n in names],
    )
