"""Business-key discovery: find, score and rank minimal unique column sets.

The search follows the usual screen-then-confirm shape, with every scan done
by Spark:

1. Exact profile of every eligible single column of the analysed snapshot,
   all columns of all tables in one job (values are grouped per column with
   map-side combining, so low-cardinality columns shrink before the shuffle).
2. Composite candidates are built from the most promising columns; exact
   bounds from their parts settle many of them without a count.
3. Survivors are counted exactly; superkeys of perfect keys are dropped and
   the best candidates per table are kept.
4. Snapshot stability is measured for those finalists only, over all dated
   snapshots of the full table.

Only per-key statistics (one small row per candidate key) reach the driver,
where the search space is pruned and the result assembled; no data row does.
"""

from __future__ import annotations

import itertools
import uuid
from functools import reduce
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.paths import path_date
from tributary.operators.profiling import (
    eligible_columns,
    exact_counts_of,
    exact_key_counts,
    sql_literal,
    stacked_values,
)
from tributary.sources.landing import LANDING_FILE

# Name fragments that mark a column as identifier-like.
PREFERRED_HINTS = ("_id", "_code", "_number", "cpf", "cnpj", "email", "sku")
# Uniqueness that makes a key worth a manual review, whatever the threshold.
REVIEW_RATIO = 0.999

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("analysis_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("key_size", T.IntegerType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("distinct_values", T.LongType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("uniqueness_ratio", T.DoubleType()),
        T.StructField("snapshot_count", T.IntegerType()),
        T.StructField("stability_ratio", T.DoubleType()),
        T.StructField("classification", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("distinct_values", T.LongType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("uniqueness_ratio", T.DoubleType()),
        T.StructField("snapshot_count", T.IntegerType()),
        T.StructField("stability_ratio", T.DoubleType()),
        T.StructField("classification", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DiscoveryParams:
    max_columns: int = 2
    threshold: float = 0.999
    # Candidates kept per table, and columns that composites are built from; None keeps all.
    limit: int | None = None
    combination_limit: int | None = None
    batch_size: int = 50
    latest_only: bool = True

    def validate(self) -> None:
        if not 1 <= self.max_columns <= 3:
            raise ValueError("max_columns must be between 1 and 3")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be in (0, 1]")
        if self.combination_limit is not None and self.combination_limit < 2:
            raise ValueError("combination_limit must be at least 2")
        if (self.limit is not None and self.limit < 1) or self.batch_size < 1:
            raise ValueError("limit and batch_size must be at least 1")


def is_preferred(column: str) -> bool:
    name = column.lower()
    return any(hint in name for hint in PREFERRED_HINTS)


@dataclass
class KeyStats:
    columns: tuple[str, ...]
    total_rows: int
    distinct_values: int
    null_rows: int
    snapshot_count: int = 0
    stability: float | None = None

    @property
    def ratio(self) -> float:
        return self.distinct_values / self.total_rows if self.total_rows else 0.0

    @property
    def preferred(self) -> int:
        return sum(1 for c in self.columns if is_preferred(c))

    @property
    def size(self) -> int:
        return len(self.columns)

    @property
    def base_score(self) -> float:
        return 100 * self.ratio + 10 * self.preferred - 5 * self.size

    @property
    def score(self) -> float:
        return self.base_score + 20 * (self.stability or 0.0)

    @property
    def classification(self) -> str:
        if self.ratio == 1 and self.null_rows == 0 and (self.stability is None or self.stability == 1):
            return "STRONG"
        if self.null_rows == 0 and self.ratio >= REVIEW_RATIO:
            return "REVIEW"
        return "WEAK"

    @property
    def reason(self) -> str:
        parts = [f"{self.ratio * 100:.4f}% unique", f"{self.null_rows} null rows"]
        if self.stability is not None:
            parts.append(f"valid in {self.stability * 100:.1f}% of {self.snapshot_count} snapshots")
        if self.preferred > 0:
            parts.append("identifier-like column name")
        if self.size > 1:
            parts.append(f"composite key with {self.size} columns")
        return "; ".join(parts)


@dataclass
class TablePlan:
    name: str
    frame: DataFrame
    columns: list[str]
    snapshot_date: object = None
    analysed: DataFrame | None = None
    singles: dict[tuple[str, ...], KeyStats] = field(default_factory=dict)


def with_snapshot(df: DataFrame) -> DataFrame:
    """The rows with their snapshot date, taken from Bronze or the landing path."""
    if "_source_date" in df.columns:
        return df
    return df.withColumn("_source_date", path_date(LANDING_FILE))


def latest_snapshots(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> dict[str, object]:
    """The greatest snapshot date of every table, in one job."""
    dates = reduce(
        lambda x, y: x.unionByName(y), [df.select(F.lit(n).alias("t"), F.col("_source_date").alias("d")) for n, df in tables]
    )
    found = {r.t: r.d for r in dates.groupBy("t").agg(F.max("d").alias("d")).collect()}
    return {n: found.get(n) for n, _ in tables}


def _batches(keys: list[tuple[str, ...]], size: int) -> list[list[tuple[str, ...]]]:
    return [keys[i : i + size] for i in range(0, len(keys), size)]


def _collect_counts(
    plans: Sequence[tuple[TablePlan, list[tuple[str, ...]]]], batch_size: int,
    group: Sequence[str] = (), full: bool = False,
) -> dict[tuple[str, tuple[str, ...]], list]:
    """Counts for many keys of many tables in one job.

    Each scan stacks at most ``batch_size`` keys; the stacked values of all
    tables and batches form one plan with a single aggregation.
    """
    parts = []
    lookup: dict[tuple[str, int, int], tuple[str, ...]] = {}
    for plan, keys in plans:
        source = plan.frame if full else plan.analysed
        for b, batch in enumerate(_batches(keys, batch_size)):
            for i, k in enumerate(batch):
                lookup[(plan.name, b, i)] = k
            extra = {"t": sql_literal(plan.name), "b": str(b), **{g: f"`{g}`" for g in group}}
            parts.append(stacked_values(source, batch, extra))
    if not parts:
        return {}
    stacked = reduce(lambda x, y: x.unionByName(y), parts)
    keys_of = ["t", "b", *group, "key_index"]
    counts = exact_counts_of(stacked, keys_of).withColumnRenamed("distinct_values", "distinct")
    found: dict[tuple[str, tuple[str, ...]], list] = {}
    for r in counts.select(*keys_of, F.col("total_rows").alias("rows"), "distinct", F.col("null_rows").alias("nulls")).collect():
        found.setdefault((r.t, lookup[(r.t, r.b, r.key_index)]), []).append(r)
    return found


def prepare(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], latest_only: bool = True,
            snapshot: dict[str, object] | None = None) -> list[TablePlan]:
    """Per table: eligible columns and the analysed rows (latest snapshot, or a chosen one)."""
    dated = [(n, with_snapshot(df)) for n, df in tables]
    latest = latest_snapshots(spark, dated) if latest_only or snapshot else {}
    plans = []
    for name, df in dated:
        day = (snapshot or {}).get(name, latest.get(name)) if (latest_only or snapshot) else None
        analysed = df.filter(F.col("_source_date") == F.lit(day)) if day is not None else df
        plans.append(TablePlan(name, df, eligible_columns(df.drop("_source_date")), day, analysed))
    return plans


def stability(plans_keys, threshold: float, batch_size: int) -> dict[tuple[str, tuple[str, ...]], tuple[int, float | None]]:
    """Share of dated snapshots in which each key is NULL-free and unique enough."""
    dated = [(TablePlan(p.name, p.frame.filter(F.col("_source_date").isNotNull()), p.columns), keys) for p, keys in plans_keys]
    counts = _collect_counts(dated, batch_size, group=["_source_date"], full=True)
    result = {}
    for p, keys in plans_keys:
        for k in keys:
            rows = counts.get((p.name, k), [])
            if not rows:
                result[(p.name, k)] = (0, None)
                continue
            valid = [r.nulls == 0 and r.distinct / r.rows >= threshold for r in rows]
            result[(p.name, k)] = (len(rows), sum(valid) / len(valid))
    return result


def discover(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    params: DiscoveryParams = DiscoveryParams(),
    analysis_id: str | None = None,
    snapshot: dict[str, object] | None = None,
) -> DataFrame:
    """Ranked candidate business keys of every table."""
    params.validate()
    analysis_id = analysis_id or uuid.uuid4().hex
    plans = prepare(spark, tables, params.latest_only, snapshot)
    single_keys = [(p, [(c,) for c in p.columns]) for p in plans if p.columns]
    singles = _collect_counts(single_keys, params.batch_size)
    finalists: list[tuple[TablePlan, list[KeyStats]]] = []
    composite_plans = []
    for p in plans:
        stats = {}
        for c in p.columns:
            rows = singles.get((p.name, (c,)))
            if rows and rows[0].rows:
                r = rows[0]
                stats[(c,)] = KeyStats((c,), r.rows, int(r.distinct), r.nulls)
        p.singles = stats
        if not stats:
            continue
        perfect = {k[0] for k, s in stats.items() if s.null_rows == 0 and s.ratio == 1}
        pool = [c for c in p.columns if is_preferred(c) or stats[(c,)].ratio >= 0.01]
        pool.sort(key=lambda c: (not is_preferred(c), -stats[(c,)].ratio, c))
        pool = pool[: params.combination_limit]
        combos = []
        rows = next(iter(stats.values())).total_rows
        for size in range(2, params.max_columns + 1):
            for combo in itertools.combinations(sorted(pool), size):
                if perfect.intersection(combo):
                    continue
                # A composite holds a NULL wherever a part does, and has at most the
                # product of its parts' distinct counts: exact bounds that settle
                # many composites without counting them.
                if any(stats[(c,)].null_rows > 0 for c in combo):
                    continue
                product = 1
                for c in combo:
                    product *= stats[(c,)].distinct_values
                if product < params.threshold * rows:
                    continue
                combos.append(tuple(combo))
        composite_plans.append((p, combos))
    composites = _collect_counts([(p, ks) for p, ks in composite_plans if ks], params.batch_size)
    for p in plans:
        if not p.singles:
            continue
        candidates = [s for s in p.singles.values()]
        for (t, k), rows in composites.items():
            if t == p.name:
                r = rows[0]
                candidates.append(KeyStats(k, r.rows, int(r.distinct), r.nulls))
        kept = [s for s in candidates if s.null_rows == 0 and s.ratio >= params.threshold]
        perfect = [set(s.columns) for s in kept if s.ratio == 1]
        minimal = [s for s in kept if not any(q < set(s.columns) for q in perfect)]
        minimal.sort(key=lambda s: (-s.base_score, s.size, s.columns))
        finalists.append((p, minimal[: params.limit]))
    measured = stability([(p, [s.columns for s in keys]) for p, keys in finalists if keys], params.threshold, params.batch_size)
    rows = []
    for p, keys in finalists:
        for s in keys:
            s.snapshot_count, s.stability = measured.get((p.name, s.columns), (0, None))
        keys.sort(key=lambda s: (-s.score, s.size, s.columns))
        for rank, s in enumerate(keys, start=1):
            rows.append(
                (
                    analysis_id, p.name, p.snapshot_date, rank, "SUGGESTED", list(s.columns), s.size, s.total_rows,
                    s.distinct_values, s.null_rows, s.ratio, s.snapshot_count, s.stability, s.classification,
                    float(s.score), s.reason,
                )
            )
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def score_keys(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    keys: dict[str, Sequence[str]],
    threshold: float = REVIEW_RATIO,
    batch_size: int = 50,
) -> DataFrame:
    """Score and classify one configured key per table."""
    plans = prepare(spark, tables, latest_only=True)
    wanted = [(p, [tuple(sorted(keys[p.name]))]) for p in plans if p.name in keys]
    counts = _collect_counts(wanted, batch_size)
    measured = stability(wanted, threshold, batch_size)
    rows = []
    for p, [k] in wanted:
        got = counts.get((p.name, k))
        if not got:
            continue
        r = got[0]
        s = KeyStats(k, r.rows, int(r.distinct), r.nulls)
        s.snapshot_count, s.stability = measured[(p.name, k)]
        rows.append(
            (p.name, list(k), p.snapshot_date, s.total_rows, s.distinct_values, s.null_rows, s.ratio, s.snapshot_count,
             s.stability, s.classification, float(s.score), s.reason)
        )
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def snapshot_validity(
    tables: Sequence[tuple[str, DataFrame]], keys: dict[str, Sequence[str]], threshold: float = REVIEW_RATIO
) -> DataFrame:
    """Per (table, snapshot date): rows, distinct key tuples, NULL rows and validity."""
    parts = []
    for name, df in tables:
        dated = with_snapshot(df).filter(F.col("_source_date").isNotNull())
        counts = exact_key_counts(dated, [list(keys[name])], ["_source_date"])
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("_source_date").alias("snapshot_date"),
                F.col("total_rows").cast("long").alias("row_count"),
                F.col("distinct_values").cast("long").alias("distinct_values"),
                F.col("null_rows").cast("long").alias("null_rows"),
                ((F.col("null_rows") == 0) & (F.col("distinct_values") / F.col("total_rows") >= threshold)).alias("valid"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, most frequent first; NULLs group together."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return counted.orderBy(F.col("occurrences").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def report(candidates: DataFrame, classification: str | None = None, analysis_id: str | None = None) -> DataFrame:
    """Stored candidates of one class (and run), in table and rank order."""
    chosen = candidates
    if classification is not None:
        chosen = chosen.filter(F.col("classification") == classification)
    if analysis_id is not None:
        chosen = chosen.filter(F.col("analysis_id") == analysis_id)
    return chosen.select("table_name", "rank", "columns", "classification", "score", "reason").orderBy("table_name", "rank")
