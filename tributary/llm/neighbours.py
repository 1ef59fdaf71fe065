"""Approximate nearest neighbours by balanced posting lists.

Vectors are kept in posting lists around centroids.  A vector near the border
between lists is put in several of them, so a query that falls just across the
border still meets it.  A graph that links each centroid to its nearest ones is
held in memory and searched from a few entry points, both to place a vector
and to find the lists for a query.  A query visits the lists whose centroids are not
much further away than the nearest one: few in a dense region, more where vectors
lie scattered.

Nearness is the inner product.  One added dimension gives all vectors the same
length, after which the largest inner product is the smallest distance.

Long lists are cut into blocks and a query visits every block, so neither a
common vector nor a crowded region ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import read_table, sample_by_hash, written

NEIGHBOURS = 20
#: Vectors that the centroids are fitted on at most. Every vector is indexed.
TRAINING_VECTORS = 20_000
LIST_VECTORS = 800
MAX_LISTS = 4_096
#: Lists that one vector is put in at most, and how much further than the nearest they may be.
COPIES, COPY_RATIO = 4, 1.1
#: How much further than the nearest centroid those of the lists that a query visits may be.
VISIT_RATIO = 1.1
GRAPH_LINKS = 24
#: Vectors of one list, and queries to it, that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 4_096


@dataclass
class CentroidGraph:
    """Centroids, the nearest other centroids of each, and where a search begins."""

    centroids: np.ndarray
    near: np.ndarray
    entries: np.ndarray

    def search(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Squared distance of each vector to the centroids found for it; infinite for all others.

        All vectors walk at once: each takes its nearest centroid that it has not
        left yet and looks at the neighbours, as long as that centroid is at most ``ratio``
        times as far as the nearest one found.  Centroids further away are left out.
        """
        norms, own = (self.centroids**2).sum(axis=1), (vectors**2).sum(axis=1)
        distance = np.full((len(vectors), len(self.centroids)), np.inf, dtype=np.float32)
        left = np.zeros(distance.shape, dtype=bool)

        def look(at: np.ndarray, to: np.ndarray) -> None:
            products = np.einsum("nd,nkd->nk", vectors[at], self.centroids[to])
            distance[at[:, None], to] = np.maximum(own[at][:, None] + norms[to] - 2 * products, 0)

        walking = np.arange(len(vectors))
        look(walking, np.broadcast_to(self.entries, (len(vectors), len(self.entries))))
        while len(walking):
            seen = distance[walking]
            reach = seen.min(axis=1) * ratio**2
            seen[left[walking]] = np.inf
            step = seen.argmin(axis=1)
            going = seen[np.arange(len(walking)), step] <= reach
            walking, step = walking[going], step[going]
            left[walking, step] = True
            if len(walking):
                look(walking, self.near[step])
        distance[distance > distance.min(axis=1, keepdims=True) * ratio**2] = np.inf
        return distance


def fit_graph(sample: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
    """Balanced k-means: a crowded centroid seems further away, in proportion to its share of vectors."""
    random = np.random.default_rng(5)
    lists = max(1, min(lists, len(sample)))
    centroids = sample[random.choice(len(sample), lists, replace=False)].astype(np.float32)
    penalty = np.zeros(lists, dtype=np.float32)
    for _ in range(rounds):
        nearest = np.empty(len(sample), dtype=np.int64)
        for start in range(0, len(sample), 2048):
            part = sample[start : start + 2048]
            far = (centroids**2).sum(axis=1) - 2 * part @ centroids.T
            nearest[start : start + 2048] = (far + penalty).argmin(axis=1)
        size = np.bincount(nearest, minlength=lists)
        sums = np.zeros((lists, sample.shape[1]))
        np.add.at(sums, nearest, sample)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids).astype(np.float32)
        spread = float(((sample - centroids[nearest]) ** 2).sum(axis=1).mean())
        penalty = (0.1 * spread * np.minimum(size * lists / len(sample), 5)).astype(np.float32)
    far = ((centroids**2).sum(axis=1) - 2 * centroids @ centroids.T).astype(np.float32)
    np.fill_diagonal(far, np.inf)
    near = far.argsort(axis=1)[:, : min(GRAPH_LINKS, max(lists - 1, 1))]
    return CentroidGraph(centroids, near, random.choice(lists, min(16, lists), replace=False))


def copies(graph: CentroidGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vector, list) places: the nearest list of each vector, and others that are nearly as near."""
    distance = graph.search(vectors, COPY_RATIO)
    order = distance.argsort(axis=1, kind="stable")[:, :COPIES]
    taken = np.isfinite(np.take_along_axis(distance, order, 1))
    return np.nonzero(taken)[0], order[taken]


def visits(graph: CentroidGraph, vectors: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, list) places of the lists that each query visits.

    ``sizes`` counts the vectors whose nearest centroid is that of the list.  A
    query whose lists hold fewer than ``least`` goes on to the next nearest ones.
    """
    chosen = np.isfinite(graph.search(vectors, VISIT_RATIO))
    for row in np.flatnonzero(chosen @ sizes < min(least, sizes.sum())):
        order = ((graph.centroids - vectors[row]) ** 2).sum(axis=1).argsort(kind="stable")
        enough = int(np.searchsorted(sizes[order].cumsum(), min(least, sizes.sum())))
        chosen[row, order[: enough + 1]] = True
    return np.nonzero(chosen)


def usable(vector: str) -> Column:
    """Whether an array column holds a vector that is not zero and whose components are all finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    column = F.col(vector)
    return column.isNotNull() & F.forall(column, finite) & F.exists(column, lambda x: x != 0)


def _stacked(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, which brings all of them to the length of the longest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest)).astype(np.float32)


def _nearest(count: int):
    def nearest(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "scores": [], "ids": []}
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            stored = np.stack([np.frombuffer(x) for x in vectors["vector"]])
            for query_id, packed in zip(queries["vec_id"], queries["vector"]):
                query = np.frombuffer(packed)
                products = stored @ query
                products[ids == query_id] = -np.inf
                if len(products) > count:  # close calls are settled by exact sums below
                    least = np.partition(products, len(products) - count)[len(products) - count]
                    kept = np.flatnonzero(products >= least - 1e-9 * (1 + abs(least)))
                else:
                    kept = np.arange(len(products))
                kept = kept[ids[kept] != query_id]
                exact = np.zeros(len(kept))
                for column, value in zip(stored[kept].T, query):  # one order of adding up, so that copies agree
                    exact += column * value
                order = np.lexsort((ids[kept], -exact))[:count]
                found["query_id"].append(query_id)
                found["scores"].append(exact[order])
                found["ids"].append(ids[kept][order])
        return pd.DataFrame(found)

    return nearest


def search(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors found for each query among all rows of ``vectors``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.  Rows
    without id, and vectors that are missing, zero, not finite or of another
    length than the most common one, take no part.
    """
    spark = vectors.sparkSession
    sound = vectors.filter(F.col("vec_id").isNotNull() & usable(vector)).select("vec_id", F.col(vector).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    shape = sound.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    common = shape.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    longest = common["longest"]
    sound = sound.filter(F.size("vector") == common["size"])
    sample = sample_by_hash(sound, "vec_id", TRAINING_VECTORS).toArrow().combine_chunks()
    lists = min(MAX_LISTS, max(1, common["n"] // LIST_VECTORS), sample.num_rows)
    graph = spark.sparkContext.broadcast(fit_graph(_lifted(_stacked(sample.column("vector").combine_chunks()), longest), lists))

    def place(sizes: np.ndarray | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    own = _stacked(part.column(1))
                    if sizes is not None:
                        lengths = np.sqrt((own**2).sum(axis=1, keepdims=True))
                        at, to = visits(graph.value, _lifted(own / lengths * longest, longest), sizes, count + 1)
                    else:
                        at, to = copies(graph.value, _lifted(own, longest))
                    packed = pa.array([x.tobytes() for x in own], pa.binary())
                    home = np.concatenate(([True], at[1:] != at[:-1])) if len(at) else at.astype(bool)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(to, pa.int64()), part.column(0).take(pa.array(at)), packed.take(pa.array(at)), pa.array(home)],
                        ["list", "vec_id", "vector", "home"],
                    )

        return run

    schema = "list bigint, vec_id bigint, vector binary, home boolean"
    index = written(spark, sound.mapInArrow(place(), schema), "posting-lists")
    sizes = np.zeros(lists, dtype=np.int64)
    for row in index.filter("home").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    queries = written(spark, sound.filter(is_query).mapInArrow(place(sizes), schema), "posting-queries")
    blocks = lambda rows, size, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    cut = blocks(index, BLOCK_VECTORS, "blocks").join(blocks(queries, BLOCK_QUERIES, "parts"), "list")
    own_block = lambda name: F.expr(f"cast(pmod(xxhash64(vec_id), {name}) as int)")
    every = lambda name: F.explode(F.expr(f"sequence(0, {name} - 1)"))
    unit = ["list", "block", "part"]
    asked = queries.join(cut, "list").select("list", every("blocks").alias("block"), own_block("parts").alias("part"), "vec_id", "vector")
    stored = index.join(cut, "list").select("list", own_block("blocks").alias("block"), every("parts").alias("part"), "vec_id", "vector")
    found = (
        asked.groupBy(*unit)
        .cogroup(stored.groupBy(*unit))
        .applyInPandas(_nearest(count), "query_id bigint, scores array<double>, ids array<bigint>")
    )
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("far"), x["ids"].alias("vec_id")))
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(pairs)))), 1, count)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best"))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
