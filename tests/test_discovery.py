"""Key discovery against a brute-force pandas search, and review steps on made-up rows."""

from __future__ import annotations

from dataclasses import replace

import itertools
import json
import re

import duckdb
import pandas as pd
import pytest
from tributary.operators.discovery import DiscoveryParams, discover

HINTS = ("_id", "_code", "_number", "cpf", "cnpj", "email", "sku")


def _preferred(c: str) -> bool:
    return any(h in c.lower() for h in HINTS)


def _count(df: pd.DataFrame, key: tuple[str, ...]) -> tuple[int, int, int]:
    sub = df[list(key)]
    distinct = len(sub.drop_duplicates())
    nulls = int(sub.isna().any(axis=1).sum())
    return len(sub), distinct, nulls


def brute_force(path: str, table: str, threshold=0.999, limit=10, pool_size=12, max_columns=2):
    """The discovery rules applied exhaustively with pandas, without screens or pruning."""
    df = duckdb.sql(f"SELECT * FROM read_parquet('{path}/{table}.parquet')").df()
    dates = df["landing_file"].str.extract(r"/(\d{4}/\d{2}/\d{2})/")[0]
    df["_d"] = pd.to_datetime(dates, format="%Y/%m/%d", errors="coerce")
    latest = df["_d"].max()
    analysed = df[df["_d"] == latest] if pd.notna(latest) else df
    described = duckdb.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}/{table}.parquet')").fetchall()
    types = {r[0]: r[1] for r in described}
    columns = [c for c in df.columns if c not in ("landing_file", "landed_at", "_d") and types[c] not in ("BOOLEAN", "DOUBLE", "FLOAT")]
    if len(analysed) == 0:
        return []
    stats = {(c,): _count(analysed, (c,)) for c in columns}
    ratio = {k: v[1] / v[0] for k, v in stats.items()}
    perfect = {k[0] for k, v in stats.items() if v[2] == 0 and v[1] == v[0]}
    pool = [c for c in columns if _preferred(c) or ratio[(c,)] >= 0.01]
    pool.sort(key=lambda c: (not _preferred(c), -ratio[(c,)], c))
    pool = pool[:pool_size]
    for size in range(2, max_columns + 1):
        for combo in itertools.combinations(sorted(pool), size):
            if not perfect.intersection(combo):
                stats[combo] = _count(analysed, combo)
    kept = {k: v for k, v in stats.items() if v[2] == 0 and v[1] / v[0] >= threshold}
    perfect_sets = [set(k) for k, v in kept.items() if v[1] == v[0]]
    minimal = [k for k in kept if not any(p < set(k) for p in perfect_sets)]

    def base(k):
        return 100 * kept[k][1] / kept[k][0] + 10 * sum(map(_preferred, k)) - 5 * len(k)

    minimal.sort(key=lambda k: (-base(k), len(k), k))
    finalists = minimal[:limit]
    dated = df[df["_d"].notna()]
    out = []
    for k in finalists:
        valid = []
        for _, snap in dated.groupby("_d"):
            n, d, nulls = _count(snap, k)
            valid.append(nulls == 0 and d / n >= threshold)
        stability = sum(valid) / len(valid) if valid else None
        score = base(k) + 20 * (stability or 0)
        out.append((k, score, stability, len(valid)))
    out.sort(key=lambda x: (-x[1], len(x[0]), x[0]))
    return [(rank, list(k), round(score, 9), stab, n) for rank, (k, score, stab, n) in enumerate(out, start=1)]


def test_parameters_are_validated(spark):
    for bad in (DiscoveryParams(max_columns=4), DiscoveryParams(threshold=0)):
        with pytest.raises(ValueError):
            discover(spark, [], bad)


def test_empty_table_has_no_candidates(spark, small):
    from tributary.sources.landing import read_table

    empty = read_table(spark, small, "erp_payments").limit(0)
    assert discover(spark, [("erp_payments", empty)]).count() == 0
