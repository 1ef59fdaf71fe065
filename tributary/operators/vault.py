"""Raw Data Vault loaders: hubs, links, satellites and same-as links.

Each ``stage_*`` function turns Bronze frames into the rows one vault object
should hold, one row per key, as a lazy DataFrame.  :func:`load` merges those
rows insert-only into a Parquet table and reports how many were inserted and
how many source rows were rejected for a NULL or blank key part.

The loaders read only Bronze, never another vault object, so the order in
which objects load changes when parents become visible, not the results.
Parent keys are hashed from the source row rather than looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.keys import hash_key, hash_typed, is_blank, key_text, norm
from tributary.sources.landing import TECHNICAL_COLUMNS, source_columns
from tributary.sources.metrics import observed_count
from tributary.sources.sinks import insert_only_merge, read_if_exists

LOAD_TIME = "_ingested_at"
RECORD_SOURCE = "_source_system"
SOURCE_DATE = "_source_date"
#: Groups in which rows are counted to find keys that have very many.
KEY_GROUPS = 100_000


@dataclass
class Staged:
    """Rows one vault object should hold, with their key and reject counter.

    ``alike`` tells which stored rows can have the same keys, if not all of them can.
    """

    name: str
    frame: DataFrame
    keys: tuple[str, ...]
    rejected: Observation | None = None
    alike: Column | None = None


@dataclass(frozen=True)
class LoadResult:
    name: str
    rows_inserted: int
    rows_rejected: int


def _record_source(df: DataFrame, fallback: str) -> Column:
    if RECORD_SOURCE in df.columns:
        return F.coalesce(F.col(RECORD_SOURCE), F.lit(fallback))
    return F.lit(fallback)


def _load_time(df: DataFrame) -> Column:
    if LOAD_TIME in df.columns:
        return F.coalesce(F.col(LOAD_TIME), F.current_timestamp())
    return F.current_timestamp()


def _observe_rejects(df: DataFrame, blank: Column, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(f"{name}_rejected")
    observed = df.observe(observation, F.count_if(blank).alias("rejected"))
    return observed, observation


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage_hub(
    name: str, prefix: str, sources: Sequence[tuple[DataFrame, str, str]]
) -> Staged:
    """One row per (context, normalised business key) over all sources.

    ``sources`` holds (Bronze frame, key column, context).  A source lacking
    its column is skipped; if every source lacks it the load fails.  NULL and
    blank keys are rejected.  ``load_datetime`` and ``record_source`` are
    separate minima and may come from different rows.
    """
    bk, hk = f"{prefix}_bk", f"{prefix}_hk"
    parts = [
        df.select(
            norm(column).alias(bk),
            F.lit(context).alias("business_key_context"),
            _load_time(df).alias("load_datetime"),
            _record_source(df, context.lower()).alias("record_source"),
        )
        for df, column, context in sources
        if column in df.columns
    ]
    if not parts:
        raise ValueError(f"{name}: no source has its business key column")
    union, observation = _observe_rejects(_union(parts), is_blank(bk), name)
    rows = (
        union.filter(~is_blank(bk))
        .groupBy("business_key_context", bk)
        .agg(F.min("load_datetime").alias("load_datetime"), F.min("record_source").alias("record_source"))
        .select(
            hash_key("business_key_context", bk).alias(hk),
            F.col(bk),
            F.col("business_key_context"),
            F.col("load_datetime"),
            F.col("record_source"),
        )
    )
    return Staged(name, rows, (hk,), observation)


def _earliest(load_time: Column, record_source: Column) -> Column:
    """Earliest load time with the smallest record source at that time."""
    return F.min(F.struct(load_time.alias("t"), record_source.alias("s")))


def stage_link(
    name: str,
    df: DataFrame,
    order_column: str,
    order_context: str,
    roles: Sequence[tuple[str, str]],
    fallback_source: str = "erp",
) -> Staged:
    """Customer-order link: one row per distinct (customer key, order key).

    Each role (column, context) that exists contributes its rows, so a row
    with both customer columns gives two links.  A role whose id or order is
    NULL or blank is rejected.
    """
    present = [(c, ctx) for c, ctx in roles if c in df.columns]
    if not present:
        raise ValueError(f"{name}: no customer column in the source")
    role = F.explode(
        F.array(*[F.struct(F.lit(ctx).alias("ctx"), F.col(c).cast("string").alias("id")) for c, ctx in present])
    )
    exploded = df.select(
        role.alias("role"),
        F.col(order_column).alias("_order"),
        _load_time(df).alias("_t"),
        _record_source(df, fallback_source).alias("_s"),
    )
    blank = is_blank("role.id") | is_blank("_order")
    observed, observation = _observe_rejects(exploded, blank, name)
    keyed = observed.filter(~blank).select("role.ctx", norm("role.id").alias("_id"), norm("_order").alias("_order"), "_t", "_s")
    rows = (
        keyed.groupBy("ctx", "_id", "_order")
        .agg(_earliest(F.col("_t"), F.col("_s")).alias("first"))
        .select(hash_key("ctx", "_id").alias("customer_hk"), hash_key(F.lit(order_context), "_order").alias("order_hk"), "first")
        .select(
            "customer_hk",
            "order_hk",
            F.col("first.t").alias("load_datetime"),
            F.col("first.s").alias("record_source"),
            hash_key("customer_hk", "order_hk").alias("customer_order_hk"),
        )
    )
    return Staged(name, rows, ("customer_order_hk",), observation)


def stage_dependent_link(
    name: str,
    df: DataFrame,
    parent_column: str,
    parent_context: str,
    sequence_column: str,
    parent_hk: str = "order_hk",
    sequence_bk: str = "payment_sequence_bk",
    link_hk: str = "order_payment_hk",
    fallback_source: str = "erp",
) -> Staged:
    """Link keyed by a parent key plus a sequence number; both must be present."""
    if sequence_column not in df.columns or parent_column not in df.columns:
        raise ValueError(f"{name}: the source lacks {parent_column} or {sequence_column}")
    blank = is_blank(parent_column) | is_blank(sequence_column)
    observed, observation = _observe_rejects(df, blank, name)
    keyed = observed.filter(~blank).select(
        norm(parent_column).alias("_parent"),
        norm(sequence_column).alias(sequence_bk),
        _load_time(df).alias("_t"),
        _record_source(df, fallback_source).alias("_s"),
    )
    rows = (
        keyed.groupBy("_parent", sequence_bk)
        .agg(_earliest(F.col("_t"), F.col("_s")).alias("first"))
        .select(hash_key(F.lit(parent_context), "_parent").alias(parent_hk), sequence_bk, "first")
        .select(
            parent_hk,
            sequence_bk,
            F.col("first.t").alias("load_datetime"),
            F.col("first.s").alias("record_source"),
            hash_key(parent_hk, sequence_bk).alias(link_hk),
        )
    )
    return Staged(name, rows, (link_hk,), observation)


def satellite_attributes(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Attribute columns: every source column not excluded, in table order."""
    skip = set(exclude) | set(TECHNICAL_COLUMNS)
    return [c for c in source_columns(df) if c not in skip]


def satellite_rows(
    df: DataFrame,
    parent_hk: str,
    parent_key: Column,
    key_parts: Sequence[Column],
    exclude: Sequence[str],
    fallback_source: str,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Column, list[str]]:
    """Hash every Bronze row of a satellite: parent key, version key, hashdiff; columns ``keep`` stay as they are."""
    attributes = satellite_attributes(df, exclude)
    types = {f.name: f.dataType for f in df.schema.fields}
    blank = reduce(lambda a, b: a | b, [is_blank(p) for p in key_parts])
    source_date = F.col(SOURCE_DATE) if SOURCE_DATE in df.columns else F.lit(None).cast("date")
    rows = df.select(
        *keep,
        parent_key.alias(parent_hk),
        _load_time(df).alias("load_datetime"),
        _record_source(df, fallback_source).alias("record_source"),
        *[F.col(a) for a in attributes],
        hash_typed([(F.col(a), types[a]) for a in attributes]).alias("hashdiff"),
        source_date.alias(SOURCE_DATE),
        blank.alias("_blank"),
    )
    return rows, F.col("_blank"), attributes


def _part_by_rows(rows: DataFrame, keys: Sequence[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose key has few rows, and the others, among them those of every key with more than ``most`` rows.

    Rows are counted by a short hash of the key, so counting moves little and its result is small enough to broadcast.
    """
    hashed = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int").alias("_group")
    hot = rows.groupBy(hashed).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most).select("_group")
    grouped, hot = rows.select("*", hashed), F.broadcast(hot)
    return grouped.join(hot, "_group", "left_anti").drop("_group"), grouped.join(hot, "_group", "left_semi").drop("_group")


def collapse_versions(rows: DataFrame, parent_hk: str, hot_parent_rows: int = 10_000) -> DataFrame:
    """Keep one row per version key and drop consecutive repeats.

    Rows are wide, so they are shuffled once, by parent.  Only parents with more than
    ``hot_parent_rows`` rows go another way: Spark first combines their repeated rows where
    they are read, so no task gets all of them.
    """
    few, many = _part_by_rows(rows, [parent_hk], hot_parent_rows)
    return _collapse(few.repartition(parent_hk), [parent_hk]).unionByName(_collapse(many, [parent_hk]))


def _collapse(rows: DataFrame, parent: Sequence[str]) -> DataFrame:
    """One row per version key without consecutive repeats.

    Per (parent, load time, source date) the row with the smallest hashdiff
    wins.  A parent's versions, at most one per delivery,
    are then ordered by load time and source date (NULL first); the first and
    every version whose hashdiff differs from the one before remain, so
    A, B, B, A gives three versions.
    """
    version_key = [*parent, "load_datetime", SOURCE_DATE]
    rest = [c for c in rows.columns if c not in version_key]
    deduped = rows.groupBy(*version_key).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("hashdiff")).alias("_row")
    )
    versions = deduped.select(*[F.col(c) for c in rows.columns if c in version_key], *[F.col(f"_row.{c}").alias(c) for c in rest])
    versions = versions.select(*rows.columns)
    order = Window.partitionBy(*parent).orderBy(F.col("load_datetime"), F.col(SOURCE_DATE).asc_nulls_first())
    previous = F.lag("hashdiff").over(order)
    changed = previous.isNull() | (previous != F.col("hashdiff"))
    return versions.withColumn("_changed", changed).filter("_changed").drop("_changed")


def stage_satellite(
    name: str,
    df: DataFrame,
    parent_hk: str,
    parent_key: Column,
    key_parts: Sequence[Column],
    exclude: Sequence[str],
    fallback_source: str,
    columns: Sequence[str] | None = None,
    hot_parent_rows: int = 10_000,
) -> Staged:
    """Attribute history: one row per change of the attributes per parent.

    Rows are shuffled by the parent's own key as in :func:`collapse_versions`, and hashed afterwards, since
    hashes are long and do not compress.  With ``columns``, only these attributes are kept, and key columns
    if named; changes of others still make versions, so rows are then hashed first and travel without them.
    """
    own = [c for c in columns or () if c in exclude]
    parts = {f"_part_{i}": norm(p) for i, p in enumerate(key_parts)}
    blank = reduce(lambda a, b: a | b, [is_blank(p) for p in key_parts])
    observed, observation = _observe_rejects(df.withColumns(parts), blank, name)
    kept = observed.filter(~blank)

    def hashed(rows: DataFrame) -> DataFrame:
        found, _, attributes = satellite_rows(rows, parent_hk, parent_key, key_parts, [*exclude, *parts], fallback_source, (*parts, *own))
        return found.drop("_blank", *[a for a in attributes if columns is not None and a not in columns])

    few, many = _part_by_rows(kept, list(parts), hot_parent_rows)
    few = hashed(few.repartition(*parts)) if columns is None else hashed(few).repartition(*parts)
    versions = _collapse(few, list(parts)).unionByName(_collapse(hashed(many), list(parts))).drop(*parts)
    return Staged(name, versions, (parent_hk, "load_datetime", SOURCE_DATE), observation)


@dataclass(frozen=True)
class MatchRule:
    """Evidence for identity matching: an id and a value under one rule."""

    id_column: str
    context: str
    value_column: str
    rule: str
    value: Callable[[Column], Column] = norm


def _evidence_rows(
    name: str, evidence: Sequence[tuple[DataFrame, MatchRule]], fallback_source: str | None
) -> tuple[DataFrame, Observation]:
    """Each source row's identity and value under each rule, and the counter of rejected rows."""
    parts = []
    for df, rule in evidence:
        if rule.id_column not in df.columns or rule.value_column not in df.columns:
            continue
        value = rule.value(F.col(rule.value_column))
        parts.append(
            df.select(
                norm(rule.id_column).alias("_id"),
                F.lit(rule.context).alias("ctx"),
                F.lit(rule.rule).alias("rule"),
                value.alias("value"),
                is_blank(rule.id_column).alias("_blank_id"),
                _load_time(df).alias("_t"),
                _record_source(df, fallback_source or rule.context.lower()).alias("_s"),
            )
        )
    if not parts:
        raise ValueError(f"{name}: no evidence source has its columns")
    union = _union(parts)
    blank = F.col("_blank_id") | F.col("value").isNull() | (F.col("value") == "")
    observed, observation = _observe_rejects(union, blank, name)
    return observed.filter(~blank).drop("_blank_id"), observation


def _earliest_evidence(rows: DataFrame) -> DataFrame:
    """One row per (rule, value, identity) with its earliest load time."""
    return rows.groupBy("rule", "value", "_id", "ctx").agg(_earliest(F.col("_t"), F.col("_s")).alias("first"))


def match_evidence(
    name: str, evidence: Sequence[tuple[DataFrame, MatchRule]], fallback_source: str | None = None
) -> tuple[DataFrame, Observation]:
    """One row per (rule, value, identity) with its earliest load time, and the counter of rejected rows.

    Rows are grouped by the identity's own id, which is much shorter than its hash.  Each identity
    has its hash as ``hk`` and the text behind it as ``key``.
    """
    rows, observation = _evidence_rows(name, evidence, fallback_source)
    keys = hash_key("ctx", "_id").alias("hk"), key_text("ctx", "_id").alias("key")
    return _earliest_evidence(rows).select("rule", "value", *keys, "ctx", "first"), observation


def _pairs(left: DataFrame, right: DataFrame, *salt: str) -> DataFrame:
    """Pairs of identities of different contexts with a common value, the one with the smaller key on the left."""
    left, right = (side.withColumn("hk", F.unhex(hash_key("ctx", "_id"))) for side in (left, right))
    left, right = left.alias("l"), right.alias("r")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("rule", "value", *salt)]
    return left.join(right, reduce(Column.__and__, [*same, F.col("l.ctx") != F.col("r.ctx"), F.col("l.hk") < F.col("r.hk")])).select(
        F.col("l._id").alias("id_l"),
        F.col("l.ctx").alias("ctx_l"),
        F.col("r._id").alias("id_r"),
        F.col("r.ctx").alias("ctx_r"),
        F.col("l.rule").alias("match_rule"),
        F.greatest(F.col("l.first.t"), F.col("r.first.t")).alias("t"),
        F.col("l.value").alias("value"),
        F.concat_ws("+", F.col("l.first.s"), F.col("r.first.s")).alias("source"),
    )


def stage_same_as(
    name: str,
    evidence: Sequence[tuple[DataFrame, MatchRule]],
    fallback_source: str | None = None,
    hot_value_rows: int = 10_000,
) -> Staged:
    """Pair identities of different contexts that share a value under a rule.

    Evidence is deduplicated to one row per (rule, value, identity) with its
    earliest load time, then joined to itself on (rule, value).  Each pair is
    stored once with ``left < right``; per (left, right, rule) the value
    with the earliest pair time (the later side's load time), then the
    smallest value, is kept.  Identities are never merged.

    Evidence is shuffled once, by value, and paired where it lies.  Only values with more than
    ``hot_value_rows`` rows go another way: they are split into
    salt buckets; their left rows take one bucket each and their right rows are
    repeated once per bucket, so their pairs are produced by many tasks instead
    of one.  Every pair still appears exactly once.  Rows travel with the
    identities' own ids; hashes, which are longer and do not compress, are worked out
    where they are needed.
    """
    rows, observation = _evidence_rows(name, evidence, fallback_source)
    few, many = _part_by_rows(rows, ("rule", "value"), hot_value_rows)
    lone = _earliest_evidence(few.repartition("rule", "value"))
    shared = _earliest_evidence(many)
    salts = shared.groupBy("rule", "value").agg(F.ceil(F.count(F.lit(1)) / hot_value_rows).cast("int").alias("_salts"))
    salted = shared.join(salts, ["rule", "value"])
    left = salted.withColumn("_salt", F.pmod(F.xxhash64("ctx", "_id"), F.col("_salts")))
    right = salted.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    rows = (
        _pairs(lone, lone)
        .unionByName(_pairs(left, right, "_salt"))
        .repartition("ctx_l", "id_l")  # pairs of one identity side by side, where their equal keys compress
        .groupBy("ctx_l", "id_l", "ctx_r", "id_r", "match_rule")
        .agg(F.min(F.struct("t", "value", "source")).alias("pair"))
        .withColumns({f"customer_hk_{side}": hash_key(f"ctx_{side[0]}", f"id_{side[0]}") for side in ("left", "right")})
        .select(
            "customer_hk_left",
            "customer_hk_right",
            F.col("ctx_l").alias("context_left"),
            F.col("ctx_r").alias("context_right"),
            "match_rule",
            F.col("pair.value").alias("match_value"),
            F.lit(1.0).alias("match_score"),
            F.lit("AUTO_MATCHED").alias("match_status"),
            F.col("pair.t").alias("load_datetime"),
            F.col("pair.source").alias("record_source"),
            hash_key("customer_hk_left", "customer_hk_right", "match_rule").alias("same_as_customer_hk"),
        )
    )
    rules = sorted({rule.rule for _, rule in evidence})
    return Staged(name, rows, ("same_as_customer_hk",), observation, F.col("match_rule").isin(rules))


def load(spark: SparkSession, staged: Staged, target: str) -> LoadResult:
    """Merge staged rows insert-only into ``target`` and report the counts."""
    stored = read_if_exists(spark, target)
    if stored is not None and staged.alike is not None:
        stored = stored.filter(staged.alike)
    inserted = insert_only_merge(spark, staged.frame, target, staged.keys, label=staged.name, existing=stored)
    rejected = 0
    if staged.rejected is not None:
        rejected = observed_count(staged.rejected, "rejected") or 0
    return LoadResult(staged.name, inserted, rejected)
