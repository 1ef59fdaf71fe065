"""Resolving identities of other systems to one customer of a master system.

An identity may share tax ids, e-mails and phones with many customers, and one
value may be shared by very many identities on both sides.  Pairs are therefore
never made.  Customers are summed up per *evidence key*, which is a value of one
kind or a combination of values of several kinds, to the smallest and greatest
customer id that has it.  An identity looks up its own keys.  The strongest kinds
for which a key is found decide: if smallest and greatest agree there is one
candidate, else there are several.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import is_blank, norm
from tributary.functions.text import digits, phone_digits_tail
from tributary.operators.selection import join_facts
from tributary.sources.sinks import set_aside

#: Kinds of evidence with their weights; a stronger kind outweighs all weaker ones together.
KINDS = {"TAX_ID": 4, "EMAIL": 2, "PHONE": 1}
VALUE_OF: dict[str, Callable[[Column | str], Column]] = {"TAX_ID": digits, "EMAIL": norm, "PHONE": phone_digits_tail}
MATCHED, AMBIGUOUS, UNMATCHED = "MATCHED", "AMBIGUOUS", "UNMATCHED"


@dataclass(frozen=True)
class Identities:
    """One system's rows: its id column and the column of each kind of evidence that it has."""

    system: str
    rows: DataFrame
    id_column: str
    evidence: dict[str, str]


def held_values(source: Identities) -> DataFrame:
    """One row per non-blank id with all its values of each kind, over all rows, and the weights of the kinds it holds."""
    values = {}
    for kind in KINDS:
        column = source.evidence.get(kind)
        value = VALUE_OF[kind](column) if column else F.lit(None).cast("string")
        values[kind] = F.collect_set(F.nullif(value, F.lit(""))).alias(kind)
    rows = source.rows.filter(~is_blank(source.id_column))
    held = sum((F.when(F.size(kind) > 0, weight).otherwise(0) for kind, weight in KINDS.items()), F.lit(0))
    return (
        rows.groupBy(norm(source.id_column).alias("source_id"))
        .agg(*values.values())
        .select(F.lit(source.system).alias("system"), "source_id", *KINDS, held.alias("held"))
    )


def _extended(keys: Column, kind: str) -> Column:
    """Every key with every value of one more kind."""
    return F.flatten(F.transform(keys, lambda key: F.transform(kind, lambda value: F.array_append(key, value))))


def evidence_keys(held: DataFrame, groups: Sequence[tuple[str, ...]]) -> DataFrame:
    """A row per identity and evidence key; ``shared`` is the summed weight of the key's kinds."""

    def keys(kinds: tuple[str, ...]) -> Column:
        found = F.array(F.array().cast("array<string>"))
        for kind in kinds:
            found = _extended(found, kind)
        shared = F.lit(sum(KINDS[k] for k in kinds))
        return F.transform(found, lambda key: F.struct(shared.alias("shared"), key.alias("key")))

    return held.select("system", "source_id", "held", F.inline(F.concat(*[keys(g) for g in groups])))


def kind_groups(sources: Sequence[Identities]) -> list[tuple[str, ...]]:
    """Every combination of kinds that some source can hold."""
    possible = [[k for k in KINDS if k in s.evidence] for s in sources]
    return sorted({g for kinds in possible for n in range(1, len(kinds) + 1) for g in combinations(kinds, n)})


def _has(weights: Column | str, kind: str) -> Column:
    return F.col(weights).bitwiseAND(KINDS[kind]) > 0


def _only_without_tax_id() -> Column:
    """Whether an identity's key may only lead to customers without a tax id: it holds one itself but shares none."""
    return _has("held", "TAX_ID") & ~_has("shared", "TAX_ID")


def resolve(spark: SparkSession, customers: Identities, sources: Sequence[Identities], review_root: str) -> DataFrame:
    """Resolve each source identity to one customer, or leave it ambiguous or unmatched.

    Candidates share a value of any kind, unless both sides hold tax ids and share none.  Those that share a
    tax id are preferred, of these those that share an e-mail, then a phone.  ``match_score`` is the number of
    shared kinds over the number of kinds that both sides hold.

    Ambiguous identities go to ``review_root`` with their remaining candidates: each names its evidence keys
    in ``identities``, and ``candidates`` lists each key's customers.  :func:`open_candidates` joins the two.
    """
    groups = kind_groups(sources)
    known = set_aside(spark, held_values(customers), "customers")
    customer_keys = set_aside(spark, evidence_keys(known, groups), "customer-keys")
    held = held_values(sources[0])
    for source in sources[1:]:
        held = held.unionByName(held_values(source))
    held = set_aside(spark, held, "identities")
    own_keys = set_aside(spark, evidence_keys(held, groups), "identity-keys")

    without = F.when(~_has("held", "TAX_ID"), F.col("source_id"))
    ends = customer_keys.groupBy("shared", "key").agg(
        F.struct(F.min("source_id").alias("low"), F.max("source_id").alias("high")).alias("all"),
        F.struct(F.min(without).alias("low"), F.max(without).alias("high")).alias("without"),
    )
    facts = own_keys.groupBy("shared", "key").agg(F.count(F.lit(1)).alias("rows")).join(ends, ["shared", "key"])
    found = join_facts(own_keys, facts, ["shared", "key"])
    found = found.withColumn("ends", F.when(_only_without_tax_id(), F.col("without")).otherwise(F.col("all")))
    by_kinds = (
        found.filter(F.col("ends.low").isNotNull())
        .groupBy("system", "source_id", "shared")
        .agg(F.min("ends.low").alias("low"), F.max("ends.high").alias("high"))
    )
    best = by_kinds.groupBy("system", "source_id").agg(F.max(F.struct("shared", "low", "high")).alias("best"))
    one = F.col("best.low") == F.col("best.high")
    status = F.when(F.col("best").isNull(), UNMATCHED).when(one, MATCHED).otherwise(AMBIGUOUS)
    resolved = held.join(best, ["system", "source_id"], "left").select(
        "system", "source_id", "held", status.alias("status"), F.when(one, F.col("best.low")).alias("crm_customer_id"), "best.shared"
    )
    resolved = set_aside(spark, resolved, "resolved")

    unclear = resolved.filter(F.col("status") == AMBIGUOUS).select("system", "source_id", "shared")
    unclear = own_keys.join(unclear, ["system", "source_id", "shared"]).withColumn("only_without_tax_id", _only_without_tax_id())
    unclear.drop("held").write.parquet(f"{review_root}/identities")
    candidates = customer_keys.join(unclear.select("shared", "key").distinct(), ["shared", "key"], "left_semi")
    candidates.select(
        "shared", "key", F.col("source_id").alias("crm_customer_id"), _has("held", "TAX_ID").alias("has_tax_id")
    ).write.parquet(f"{review_root}/candidates")

    matched = F.col("status") == MATCHED
    methods = F.array_compact(F.array(*[F.when(matched & _has("shared", kind), F.lit(kind)) for kind in sorted(KINDS)]))
    both = F.bit_count(F.col("held").bitwiseAND(F.col("customer_held")))
    customer = known.select(F.col("source_id").alias("crm_customer_id"), F.col("held").alias("customer_held"))
    return resolved.join(customer, "crm_customer_id", "left").select(
        "system",
        "source_id",
        "status",
        "crm_customer_id",
        methods.alias("methods"),
        F.when(matched, F.bit_count("shared") / both).alias("match_score"),
    )


def open_candidates(spark: SparkSession, review_root: str) -> DataFrame:
    """Each ambiguous identity with each of its remaining candidates, for a reviewer who filters by identity."""
    identities, candidates = (spark.read.parquet(f"{review_root}/{part}") for part in ("identities", "candidates"))
    pairs = identities.join(candidates, ["shared", "key"]).filter(~(F.col("only_without_tax_id") & F.col("has_tax_id")))
    return pairs.select("system", "source_id", "crm_customer_id").distinct()


def resolve_members(members: DataFrame, links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve loyalty members through the ERP account of their latest link; without a known account they stay unmatched."""
    latest = (
        links.groupBy(norm("loyalty_customer_id").alias("source_id"))
        .agg(F.max_by(F.struct(norm("erp_customer_id").alias("account")), F.struct("linked_at", "link_id")).alias("link"))
        .select("source_id", "link.account")
    )
    ids = members.filter(~is_blank("loyalty_customer_id")).select(norm("loyalty_customer_id").alias("source_id")).distinct()
    taken = accounts.select(F.col("source_id").alias("account"), "status", "crm_customer_id", "methods", "match_score")
    return ids.join(latest, "source_id", "left").join(taken, "account", "left").select(
        F.lit("loyalty").alias("system"),
        "source_id",
        F.coalesce("status", F.lit(UNMATCHED)).alias("status"),
        "crm_customer_id",
        F.coalesce("methods", F.array().cast("array<string>")).alias("methods"),
        "match_score",
    )
