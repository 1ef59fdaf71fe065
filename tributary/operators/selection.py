"""Picking one row per key without collecting a key's rows in one place.

``pick_one`` keeps, per key, the row that is smallest under an ordering.  It
is an aggregate (``min_by`` over a struct), so Spark combines partial results
on the map side before shuffling: a key holding a third of all rows costs no
more than any other key, unlike a window over that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first(ts: Column | str) -> Column:
    """Sort key that puts the latest timestamp first in ascending order."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return -F.unix_micros(c)


def latest_date_first(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return -F.unix_date(c)


def pick_one(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column],
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    NULLs in the ordering sort first.  The key columns may be expressions;
    ``key_names`` names them in the result, which holds the key columns
    followed by every column of ``df`` not used as a key name.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names) if key_names else [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    rest = [c for c in df.columns if c not in names]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*[k.alias(n) for k, n in zip(key_cols, names)]).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")
    )
    return picked.select(*names, *[F.col(f"_row.{c}").alias(c) for c in rest])


def join_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str], hot_share: int = 1_000) -> DataFrame:
    """Join rows with the one row of facts about their key, even if one key holds most rows.

    ``facts`` must say in ``rows`` how many rows have a key.  Keys with more than one in ``hot_share`` of all
    rows number fewer than that, so their facts are sent to where the rows are; other keys are shuffled.
    """
    total = facts.agg(F.sum("rows")).scalar()
    hot = F.broadcast(facts.filter(F.col("rows") * hot_share > total).drop("rows"))
    others = facts.filter(F.col("rows") * hot_share <= total).drop("rows")
    return rows.join(hot, list(keys)).unionByName(rows.join(hot, list(keys), "left_anti").join(others, list(keys)))
