"""Connected components of an undirected graph too large for one machine.

First every vertex is replaced by the smallest of itself and its neighbours.
Edges whose ends become the same are done, which settles most small components at
once, so the rounds that follow see only the rest.

There the edges are rewritten until every vertex points straight at the smallest
vertex of its component.  A round first links each vertex's larger neighbours
to its smallest neighbour, then links each vertex and its smaller neighbours to
the smallest of them.  Both steps keep components intact and shorten paths
geometrically, so a long chain settles in logarithmically many rounds, and
neither step makes more edges than it reads.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.storage import checkpoint_root

log = logging.getLogger(__name__)


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Each edge with the smallest vertex among ``src`` and its neighbours, as ``root``."""
    smallest = pairs.groupBy("src").agg(F.min("dst").alias("root"))
    return pairs.join(smallest, "src").withColumn("root", F.least("src", "root"))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        _smallest_neighbour(both)
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller vertex."""
    rooted = _smallest_neighbour(edges)
    sideways = rooted.filter(F.col("dst") != F.col("root")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return sideways.unionByName(rooted.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component of every vertex that has an edge.

    ``edges`` holds ``src`` and ``dst`` of one orderable type; direction,
    repeats and self-loops do not matter.  Returns ``vertex`` and ``component``.
    A vertex without an edge to another one is not listed.
    """
    checkpoint_root(spark)
    single = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    both = single.unionByName(single.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    near = both.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("near"))
    near = near.select("vertex", F.least("vertex", "near").alias("near")).checkpoint()
    rest = single
    for side in ("src", "dst"):
        rest = rest.join(near.withColumnRenamed("vertex", side), side).drop(side).withColumnRenamed("near", side)
    settled = _settle(rest.filter(F.col("src") != F.col("dst")))
    return near.join(settled.select(F.col("vertex").alias("near"), "component"), "near", "left").select(
        "vertex", F.coalesce("component", "near").alias("component")
    )


def _settle(edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component of every vertex of edges without loops."""
    current = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    fingerprint = None
    while True:
        found = current.agg(
            F.count(F.lit(1)).alias("edges"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("hash")
        ).first()
        log.info("connected components: %d edges", found["edges"])
        if found == fingerprint:
            break
        fingerprint = found
        current = _link_smaller(_link_larger(current)).checkpoint()
    roots = current.select(F.col("dst").alias("vertex"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("vertex"), F.col("dst").alias("component")).unionByName(roots)
