"""Connected components: long chains, hubs with many edges, repeats and self-loops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.operators import graph
from tributary.operators.graph import connected_components


def found(spark, edges):
    return {r.vertex: r.component for r in connected_components(spark, edges).collect()}


def test_long_chain_settles(spark):
    keys = F.xxhash64("id")
    chain = spark.range(5000).select(keys.alias("src"), F.xxhash64(F.col("id") + 1).alias("dst"))
    smallest = spark.range(5001).agg(F.min(keys)).first()[0]
    got = found(spark, chain)
    assert len(got) == 5001 and set(got.values()) == {smallest}


def test_hub_repeats_and_loops(spark):
    edges = spark.createDataFrame(
        [("a", f"x{i}") for i in range(500)] + [("b", "c"), ("c", "b"), ("b", "c"), ("d", "d")], "src string, dst string"
    )
    got = found(spark, edges)
    assert {got[f"x{i}"] for i in range(500)} == {"a"} and got["a"] == "a"
    assert got["b"] == got["c"] == "b" and "d" not in got


def test_small_groups_settle_before_the_rounds(spark, monkeypatch):
    left, settle = [], graph._settle
    monkeypatch.setattr(graph, "_settle", lambda edges: left.append(edges.count()) or settle(edges))
    pairs = spark.range(1000).select((F.col("id") * 3).alias("src"), (F.col("id") * 3 + 1).alias("dst"))
    path = spark.createDataFrame([(9001, 9002), (9002, 9003), (9003, 9004)], pairs.schema)
    got = found(spark, pairs.unionByName(path))
    assert left == [2] and len(got) == 2004
    assert all(got[i * 3 + 1] == i * 3 for i in range(1000)) and {got[i] for i in range(9001, 9005)} == {9001}


def test_no_edges(spark):
    assert found(spark, spark.createDataFrame([], "src bigint, dst bigint")) == {}


@pytest.mark.parametrize("rows", [200_000])
def test_estimates_do_not_depend_on_layout(spark, rows):
    from tributary.operators.profiling import distinct_stats

    values = spark.range(rows).select(F.concat(F.lit("k"), "id").alias("key"))
    layouts = [values.repartition(n) for n in (1, 3, 13)] + [values.orderBy(F.desc("key")).coalesce(1)]
    estimates = {distinct_stats([("t", frame, "key")], 0.01).first()["distinct_estimate"] for frame in layouts}
    assert len(estimates) == 1 and abs(estimates.pop() / rows - 1) < 0.03
