"""Links of numbered parts: an order's items, each tied to a product and a seller.

A part link is keyed by the key of its owner and the part's number, and carries
the keys of further parents.  Its source may name parents that no other source
has delivered yet; their keys join the hubs before the link is stored, so no
link lacks a parent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import hash_key, hash_typed, is_blank, norm
from tributary.operators.vault import LoadResult, Staged, load
from tributary.sources.metrics import observed_count
from tributary.sources.sinks import insert_only_merge, read_if_exists, set_aside


@dataclass(frozen=True)
class Parent:
    """A hub that the link points to, and the source column that holds its business key."""

    hub: str
    prefix: str
    column: str
    context: str


@dataclass(frozen=True)
class PartLink:
    """Configuration of a link; the first parent owns the parts."""

    name: str
    satellite: str
    link_hk: str
    parents: tuple[Parent, ...]
    number_column: str
    number_bk: str
    attributes: tuple[str, ...]
    record_source: str


def part_rows(df: DataFrame, link: PartLink) -> tuple[DataFrame, Observation]:
    """One row per part with its keys and attributes, and the counter of rows with a missing or blank key.

    Of several rows of one part, the one with the smallest parent keys stays, then the one with the smallest
    hashdiff.  The choice is an aggregate, so repeated rows are combined before they are shuffled.
    """
    owner, *others = link.parents
    blank = reduce(lambda a, b: a | b, [is_blank(c) for c in (*[p.column for p in link.parents], link.number_column)])
    rejected = Observation(f"{link.name}_rejected")
    keyed = (
        df.observe(rejected, F.count_if(blank).alias("rejected"))
        .filter(~blank)
        .select(
            *[hash_key(F.lit(p.context), p.column).alias(f"{p.prefix}_hk") for p in link.parents],
            *[norm(p.column).alias(f"{p.prefix}_bk") for p in link.parents],
            norm(link.number_column).alias(link.number_bk),
            *link.attributes,
            hash_typed([(F.col(a), df.schema[a].dataType) for a in link.attributes]).alias("hashdiff"),
        )
    )
    part = [f"{owner.prefix}_hk", link.number_bk]
    rest = [c for c in keyed.columns if c not in part]
    first = F.struct(*[f"{p.prefix}_hk" for p in others], "hashdiff")
    chosen = keyed.groupBy(*part).agg(F.min_by(F.struct(*rest), first).alias("_row"))
    return (
        chosen.select(
            hash_key(*part).alias(link.link_hk),
            *part,
            "_row.*",
            F.current_timestamp().alias("load_datetime"),
            F.lit(link.record_source).alias("record_source"),
        ),
        rejected,
    )


def load_part_link(spark: SparkSession, df: DataFrame, link: PartLink, target_root: str) -> list[LoadResult]:
    """Load missing parents, the link and its satellite into ``target_root/<object>``; a rerun inserts nothing.

    The source has no landing times, so a part gets a new satellite version when its attributes differ from
    its latest stored ones.  The rows are written aside first, so they are hashed once for all objects.
    """
    rows, rejected = part_rows(df, link)
    rows = set_aside(spark, rows, link.name)
    results = []
    for p in link.parents:
        hk, bk = f"{p.prefix}_hk", f"{p.prefix}_bk"
        keys = rows.groupBy(hk, bk).agg(F.min("load_datetime").alias("load_datetime"), F.min("record_source").alias("record_source"))
        hub = keys.select(hk, bk, F.lit(p.context).alias("business_key_context"), "load_datetime", "record_source")
        results.append(load(spark, Staged(p.hub, hub, (hk,)), f"{target_root}/{p.hub}"))
    kept = [link.link_hk, *[f"{p.prefix}_hk" for p in link.parents], link.number_bk, "load_datetime", "record_source"]
    inserted = insert_only_merge(spark, rows.select(*kept), f"{target_root}/{link.name}", [link.link_hk], link.name)
    results.append(LoadResult(link.name, inserted, observed_count(rejected, "rejected") or 0))

    target = f"{target_root}/{link.satellite}"
    stored = read_if_exists(spark, target)
    if stored is not None:
        stored = stored.groupBy(link.link_hk).agg(F.max_by("hashdiff", "load_datetime").alias("hashdiff"))
    versions = rows.select(link.link_hk, "load_datetime", "record_source", *link.attributes, "hashdiff")
    inserted = insert_only_merge(spark, versions, target, [link.link_hk, "hashdiff"], link.satellite, stored)
    results.append(LoadResult(link.satellite, inserted, 0))
    return results
