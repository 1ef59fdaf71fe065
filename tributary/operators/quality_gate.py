"""Checking landed rows against a data dictionary before anything builds on them.

A run checks the files that no earlier run has checked.  Each table is written
once, parted into accepted and quarantined rows; the report of failures is
written last and names the run.  Readers see only rows of reported runs, so a
run that was lost half way leaves nothing behind and its files are checked again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import is_blank, norm
from tributary.functions.text import digits
from tributary.functions.times import parse_money, parse_utc
from tributary.operators.selection import join_facts
from tributary.sources.sinks import read_if_exists

#: One '@' between texts without white space.
EMAIL = r"^[^@\s]+@[^@\s]+\z"
REPEAT, ANY, ORPHAN = "REPEAT", "ANY", "ORPHAN"
BROKEN, COPIES, ACCEPTED, RUN = "broken_rules", "copies", "accepted", "run_id"
REPORT = "_report"


@dataclass(frozen=True)
class Reference:
    """A column whose value must be the key of a row in another table, over all its files."""

    column: str
    table: str
    key: str


@dataclass(frozen=True)
class Checks:
    """What the rows of one table must satisfy: rules by name, each true for a row that breaks it, and a reference."""

    rules: tuple[tuple[str, str, Callable[[Column], Column]], ...] = ()  # (rule, column, broken)
    reference: Reference | None = None


def not_eleven_digits(c: Column) -> Column:
    return F.length(digits(c)) != 11


def not_an_email(c: Column) -> Column:
    return ~F.trim(c).rlike(EMAIL)


def outside(low: str, high: str) -> Callable[[Column], Column]:
    return lambda c: ~c.between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)"))


def not_a_time(c: Column) -> Column:
    return c.isNotNull() & parse_utc(c).isNull()


def not_an_amount(c: Column) -> Column:
    return c.isNotNull() & parse_money(c).isNull()


def _mark_orphans(rows: DataFrame, reference: Reference, parents: DataFrame) -> DataFrame:
    """Add the column ``_orphan``: whether a row's reference is missing, blank or unknown.

    Each distinct reference is looked up once, and the answers travel back safely for references that most rows share.
    """
    keyed = rows.withColumn("_key", F.coalesce(norm(reference.column), F.lit("")))
    known = parents.filter(~is_blank(reference.key)).select(norm(reference.key).alias("_key")).distinct()
    facts = (
        keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known.withColumn("_known", F.lit(True)), "_key", "left")
        .select("_key", "rows", F.col("_known").isNull().alias("_orphan"))
    )
    return join_facts(keyed, facts, ["_key"]).drop("_key")


def check_rows(rows: DataFrame, checks: Checks, parents: DataFrame | None = None) -> DataFrame:
    """Rows with the rules they break in ``broken_rules`` and how often they occur in ``copies``.

    Of rows that are equal in every column, one is judged by the other rules alone.  The rest break REPEAT
    as well and are one row with their number, so a row that was delivered very often stays small.
    NULL breaks no rule but that of a reference; a rule whose column is absent is not applied.
    """
    columns = rows.columns
    if checks.reference is not None:
        rows = _mark_orphans(rows, checks.reference, parents)
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_rule: dict[str, list[Column]] = {}
    for rule, column, broken in checks.rules:
        if column in columns:
            by_rule.setdefault(rule, []).append(F.coalesce(broken(F.col(column)), F.lit(False)))
    if checks.reference is not None:
        by_rule[ORPHAN] = [F.col("_orphan")]
    named = [F.when(reduce(lambda a, b: a | b, tests), F.lit(rule)) for rule, tests in sorted(by_rule.items())]
    own = F.array_compact(F.array(*named)) if named else F.array().cast("array<string>")
    first = F.struct(F.lit(1).cast("long").alias(COPIES), F.col("_own").alias(BROKEN))
    others = F.struct((F.col("_n") - 1).alias(COPIES), F.array_append("_own", F.lit(REPEAT)).alias(BROKEN))
    parts = F.when(F.col("_n") > 1, F.array(first, others)).otherwise(F.array(first))
    return distinct.withColumn("_own", own).select(*columns, F.inline(parts))


def failures(checked: DataFrame, rules: list[str]) -> DataFrame:
    """Rows that break each rule per landing file, and always a row for those that break any."""
    broken = {rule: F.array_contains(BROKEN, rule) for rule in rules} | {ANY: F.size(BROKEN) > 0}
    sums = [F.sum(F.when(test, F.col(COPIES)).otherwise(0)).alias(rule) for rule, test in broken.items()]
    files = checked.groupBy("landing_file").agg(*sums, F.sum(COPIES).alias("file_rows"))
    each = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed_rows")) for rule in broken])
    return files.select("landing_file", F.inline(each), "file_rows").filter((F.col("failed_rows") > 0) | (F.col("rule") == ANY))


def run_gate(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dictionary: Mapping[str, Checks],
    target_root: str,
    parallelism: int = 8,
) -> DataFrame:
    """Check the rows of all files that were not checked before; returns the report of all runs.

    References are looked up in all files present now.  Rows land in ``target_root/<table>``; read them with
    :func:`gated_rows`.
    """
    run = f"run-{uuid.uuid4().hex}"
    before = read_if_exists(spark, f"{target_root}/{REPORT}")

    def check(name: str) -> DataFrame:
        rows, checks = tables[name], dictionary[name]
        if before is not None:
            seen = before.filter((F.col("table_name") == name) & (F.col("rule") == ANY)).select("landing_file")
            rows = rows.join(seen, "landing_file", "left_anti").select(*rows.columns)
        parents = tables[checks.reference.table] if checks.reference else None
        path = f"{target_root}/{name}/{RUN}={run}"
        checked = check_rows(rows, checks, parents).withColumn(ACCEPTED, F.size(BROKEN) == 0)
        checked.write.partitionBy(ACCEPTED).parquet(path)
        rules = sorted({rule for rule, _, _ in checks.rules} | {REPEAT} | ({ORPHAN} if checks.reference else set()))
        stored = spark.read.schema(checked.schema).parquet(path)
        return failures(stored, rules).select(F.lit(name).alias("table_name"), "landing_file", "rule", "failed_rows", "file_rows")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        reports = list(pool.map(check, dictionary))
    report = reduce(DataFrame.unionByName, reports).withColumn(RUN, F.lit(run))
    report.coalesce(1).write.mode("append").parquet(f"{target_root}/{REPORT}")
    return spark.read.schema(report.schema).parquet(f"{target_root}/{REPORT}").drop(RUN)


def gated_rows(spark: SparkSession, target_root: str, table: str, accepted: bool) -> DataFrame:
    """Accepted or quarantined rows of a table, from runs that ended with a report."""
    runs = spark.read.parquet(f"{target_root}/{REPORT}").select(RUN).distinct()
    rows = spark.read.option("mergeSchema", "true").parquet(f"{target_root}/{table}").filter(F.col(ACCEPTED) == accepted)
    rows = rows.join(runs, RUN, "left_semi").drop(RUN, ACCEPTED)
    return rows.drop(BROKEN, COPIES) if accepted else rows
