"""Near-duplicate join: links between texts whose sets of five-word shingles overlap enough.

The similarity of two texts is the Jaccard index of their shingle sets.

1. Texts with equal shingle sets form one class; only its first document goes on.
2. MinHash values are cut into bands, and texts that agree in a band meet in a bucket.
   Every text joins the cell of the smallest document that it meets in any bucket, directly or
   through one text between them.
   Any two texts that share a bucket lie in one cell or in two cells that the bucket joins.
3. Cells are cut into blocks, and each pair of blocks is compared in one task, so each pair of
   texts is compared once, and a group of any size is spread over many tasks.
4. Within a task, pairs are compared on further MinHash values, a few at a time.  A pair
   is dropped once the posterior probability that it reaches the threshold falls below the
   tolerance.  The exact similarity decides about the rest.
5. Links are added up for each text; connected texts form a group.

No pair is ever a row: a task returns one row for each text with links.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import map_texts, read_table, written
from tributary.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 25 bands of 5 values miss a pair at the threshold with a probability of 5 in 100,000.
BANDS, BAND_VALUES = 25, 5
#: Values compared at a time, and how often, before the exact check.
STEP_VALUES, STEPS = 16, 4
TOLERANCE = 1e-6
#: Texts that a block holds, and shingles, whichever comes first; both only bound a task's memory.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_024, 600_000

#: Bytes of text whose words are hashed at a time; more only take memory.
HASHED_BYTES = 100_000
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_HASH_FACTORS = _RANDOM.integers(0, 2**64, BANDS * BAND_VALUES + STEP_VALUES * STEPS, dtype=np.uint64) | np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**64, BAND_VALUES, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
#: Odd, so that a word's hash can be divided by the power at its start and no longer depends on its place.
_BASE = int(_RANDOM.integers(0, 2**61)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of a 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(HASHED_BYTES, base, dtype=np.uint64))


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: its bytes' values, weighted by the powers of a base."""
    if len(text) > HASHED_BYTES and (space := re.compile(rb"\s").search(text, len(text) // 2)):
        return np.concatenate((_word_hashes(text[: space.start()]), _word_hashes(text[space.end() :])))
    codes = np.frombuffer(text, dtype=np.uint8)
    space = np.ones(len(codes) + 2, dtype=bool)
    space[1:-1] = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    if len(codes) > HASHED_BYTES:  # one very long word
        powers, back = (np.cumprod(np.full(len(codes), base, dtype=np.uint64)) for base in (_BASE, _BASE_INVERSE))
    else:
        powers, back = _powers(_BASE)[: len(codes)], _powers(_BASE_INVERSE)
    np.cumsum(_BYTE_VALUES[codes] * powers, out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * back[starts])


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer than five words is one shingle.

    Words are parted by white space and compared in lower case.
    """
    words = _word_hashes(text.lower().encode("utf-8", "replace"))
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        words = np.concatenate((words + np.uint64(1), np.zeros(SHINGLE_WORDS - len(words), dtype=np.uint64)))
    count = len(words) - SHINGLE_WORDS + 1
    return _distinct(_mixed(sum(words[i : i + count] * factor for i, factor in enumerate(_WORD_FACTORS))))


def minhashes(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash of a non-empty set for each factor."""
    found = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(values), 2048):
        np.minimum(found, (factors[:, None] * values[start : start + 2048]).min(axis=1), out=found)
    return found


def _signed(text: str) -> tuple[bytes | None, int, list[int]]:
    """Digest of the shingle set, its size, and a bucket key for each band; no digest without words."""
    own = shingles(text)
    if not len(own):
        return None, 0, []
    bands = minhashes(own, _HASH_FACTORS[: BANDS * BAND_VALUES]).reshape(BANDS, BAND_VALUES)
    keys = _mixed((_mixed(bands) * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    digest = np.array([len(own), own.sum(), np.bitwise_xor.reduce(_mixed(own))], dtype=np.uint64)
    return digest.tobytes(), len(own), keys.view(np.int64).tolist()


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal MinHash values after each step that leave a pair in play.

    With every similarity equally likely beforehand, the similarity after ``m``
    equal values of ``n`` follows a beta distribution, whose upper tail is a binomial sum.
    """
    bounds = []
    for n in range(STEP_VALUES, STEP_VALUES * STEPS + 1, STEP_VALUES):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of each left with each right set."""
    flat = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    return common


def links(left: list[np.ndarray], right: list[np.ndarray], threshold: float, bounds: list[int]) -> np.ndarray:
    """Which left and right shingle sets are similar enough: pruned by MinHash, then exact."""
    factors = _HASH_FACTORS[BANDS * BAND_VALUES :]
    signed_left = np.stack([minhashes(x, factors) for x in left])
    signed_right = signed_left if right is left else np.stack([minhashes(x, factors) for x in right])
    rows, columns = (x.ravel() for x in np.indices((len(left), len(right))))
    matches = np.zeros(len(rows), dtype=np.int64)
    for step, least in enumerate(bounds):
        for k in range(step * STEP_VALUES, (step + 1) * STEP_VALUES):
            matches += signed_left[rows, k] == signed_right[columns, k]
        alive = matches >= least
        rows, columns, matches = rows[alive], columns[alive], matches[alive]
    found = np.zeros((len(left), len(right)), dtype=bool)
    if len(rows):
        own_rows, at_row = np.unique(rows, return_inverse=True)
        own_columns, at_column = np.unique(columns, return_inverse=True)
        common = _overlaps([left[i] for i in own_rows], [right[i] for i in own_columns])[at_row, at_column].astype(float)
        sizes = np.array([len(x) for x in left])[rows] + np.array([len(x) for x in right])[columns]
        found[rows, columns] = common * (1 + threshold) >= threshold * sizes - 1e-6
    return found


def _compare(threshold: float, tolerance: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    bounds = least_matches(threshold, tolerance)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in block["shingles"]]
        ids, copies, second = block["rep"].to_numpy(), block["copies"].to_numpy(), block["second"].to_numpy()
        alone = block["cell"].iat[0] == block["cell_2"].iat[0] and block["block"].iat[0] == block["block_2"].iat[0]
        if not alone:
            at = np.flatnonzero(~second), np.flatnonzero(second)
            if not len(at[0]) or not len(at[1]):  # texts are dealt by hash, so a block may be empty
                return pd.DataFrame({"rep": [], "links": [], "root": []})
            found = links([sets[i] for i in at[0]], [sets[i] for i in at[1]], threshold, bounds)
        else:
            at = (np.arange(len(ids)),) * 2
            found = links(sets, sets, threshold, bounds)
            np.fill_diagonal(found, False)
        root, counted = ids.copy(), np.zeros(len(ids), dtype=np.int64)
        counted[at[0]] += found @ copies[at[1]]
        if not alone:
            counted[at[1]] += found.T @ copies[at[0]]
        before = None
        while before is None or (before != root).any():
            before = root.copy()
            for one, other, linked in ((at[0], at[1], found), (at[1], at[0], found.T)):
                nearest = np.where(linked, root[other], np.iinfo(np.int64).max).min(axis=1)
                root[one] = np.minimum(root[one], nearest)
        own = counted > 0
        return pd.DataFrame({"rep": ids[own], "links": counted[own], "root": root[own]})

    return compare


def join_near_copies(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``class_id`` is the smallest ``doc_id`` of the group that links connect, and
    ``n_links`` the number of other documents that are similar enough.  A
    document without words has no links and is a group of its own, as is a row without ``doc_id``.
    Rows that repeat a ``doc_id`` with its text count as copies.
    """
    spark = documents.sparkSession
    kinds = [("digest", pa.binary()), ("size", pa.int64()), ("bands", pa.list_(pa.int64()))]
    signed = written(spark, map_texts(documents, lambda: _signed, kinds), "shingle-signatures")
    worded = signed.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = written(
        spark,
        worded.groupBy("digest").agg(
            F.min("doc_id").alias("rep"),
            F.count(F.lit(1)).alias("copies"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        ),
        "shingle-classes",
    )

    banded = classes.select("rep", "size", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = written(spark, banded.join(shared.drop("n"), "bucket"), "shingle-buckets")
    nearest = met.groupBy("rep").agg(F.min("first").alias("cell"))
    smallest = met.join(nearest, "rep").groupBy("bucket").agg(F.min("cell").alias("cell"))
    cells = met.join(smallest, "bucket").groupBy("rep", "size").agg(F.min("cell").alias("cell"))
    cells = written(spark, cells, "shingle-cells")

    in_bucket = met.join(cells, "rep").select("bucket", "cell").distinct()
    other = in_bucket.select("bucket", F.col("cell").alias("cell_2"))
    across = in_bucket.join(other, "bucket").filter("cell < cell_2").select("cell", "cell_2").distinct()
    within = cells.select("cell", F.col("cell").alias("cell_2")).distinct()
    needed = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES))
    blocks = cells.groupBy("cell").agg(needed.cast("int").alias("blocks"))
    units = (
        across.unionByName(within)
        .join(blocks, "cell")
        .join(blocks.select(F.col("cell").alias("cell_2"), F.col("blocks").alias("blocks_2")), "cell_2")
        .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("block_2", F.explode(F.expr("sequence(if(cell = cell_2, block, 0), blocks_2 - 1)")))
        .select("cell", "block", "cell_2", "block_2")
    )
    units = written(spark, units, "shingle-units")

    def sets() -> Callable[[str], tuple]:
        return lambda text: (shingles(text).tobytes(),)

    placed = (
        cells.join(blocks, "cell")
        .join(classes.select("rep", "copies"), "rep")
        .select("rep", "copies", "cell", F.expr("cast(pmod(xxhash64(rep), blocks) as int)").alias("block"))
    )
    texts = documents.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("rep")).dropDuplicates(["rep"])
    ready = written(
        spark, map_texts(texts, sets, [("shingles", pa.binary())], ("rep", "copies", "cell", "block")), "shingle-sets"
    )
    first = ready.join(units, ["cell", "block"]).withColumn("second", F.lit(False))
    second = (
        ready.withColumnsRenamed({"cell": "cell_2", "block": "block_2"})
        .join(units.filter("cell != cell_2 or block != block_2"), ["cell_2", "block_2"])
        .withColumn("second", F.lit(True))
    )
    unit = ["cell", "block", "cell_2", "block_2"]
    compared = (
        first.unionByName(second)
        .groupBy(*unit)
        .applyInPandas(_compare(threshold, tolerance), "rep bigint, links bigint, root bigint")
    )
    compared = written(spark, compared, "shingle-links")
    groups = connected_components(spark, compared.select(F.col("rep").alias("src"), F.col("root").alias("dst")))
    linked = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (
        classes.select("digest", "rep", "copies")
        .join(linked, "rep", "left")
        .join(groups.withColumnRenamed("vertex", "rep"), "rep", "left")
        .select("digest", F.coalesce("component", "rep").alias("group"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    identified = F.col("doc_id").isNotNull()
    return (
        signed.select("doc_id", F.when(identified, F.col("digest")).alias("digest"))
        .join(found, "digest", "left")
        .select("doc_id", F.coalesce("group", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of near copies of every document."""
    return join_near_copies(read_table(spark, folder, "documents"))
