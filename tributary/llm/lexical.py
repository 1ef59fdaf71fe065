"""Ranked lexical search over bit-sliced Bloom signatures.

The index cuts documents into blocks.  A block keeps a Bloom signature of each document's terms, stored
by slices: slice ``i`` holds bit ``i`` of all signatures.  The documents that may hold a
term are the common bits of a few slices.  Further keys mark terms that occur several times,
so a document's weighted sum over the slices is an upper bound of its score and seldom far above it.

A search adds up these bounds for a whole block at a time.  Only documents whose bound reaches the
score of the tenth best document so far are scored, from their own terms; all others are provably
worse.  Each task passes on its ten best for every query, and the best of these are the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from heapq import heappush, heapreplace
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.texts import read_table, written

#: Makes each ASCII character a space, a digit or a small letter; other characters stay, so all their bytes are parts of terms.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: A block is full with so many documents or bytes of terms; both only bound a task's memory.
BLOCK_DOCUMENTS, BLOCK_BYTES = 256, 1_000_000
#: Slices for each key of a document, and bits that a key sets. About 3 in 100 absent terms seem present.
SLICES_PER_KEY, KEY_BITS = 8, 3
#: Numbers of occurrences from which on a term has a further key.
OCCURRENCES = (1, 2, 3, 5)
#: Queries that are searched in one pass over the index.
PASS_QUERIES = 1_000
TOP = 10

INDEX_SCHEMA = "ids array<bigint>, lengths array<bigint>, terms array<binary>, slices array<binary>, words array<binary>, holders array<bigint>"


def terms_of(text: str) -> list[bytes]:
    """Terms in order: runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def key_slices(hashes: np.ndarray, levels: np.ndarray, slices: int) -> np.ndarray:
    """Slices in which the key of each term and level sets a bit, ``KEY_BITS`` in a row; ``slices`` is a power of two."""
    hashes = (hashes + levels.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    steps = (hashes >> np.uint64(32) | np.uint64(1))[:, None] * np.arange(KEY_BITS, dtype=np.uint64)
    return ((hashes[:, None] + steps) & np.uint64(slices - 1)).astype(np.int64)


class Block:
    """Documents with similar numbers of keys, on their way into the index."""

    def __init__(self, slices: int):
        self.slices, self.size = slices, 0
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.terms: list[bytes] = []
        self.places: list[np.ndarray] = []
        self.holders: Counter[bytes] = Counter()

    def add(self, doc_id: int | None, terms: list[bytes], words: list[bytes], levels: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(terms))
        self.terms.append(b" ".join(terms))
        self.places.append(np.unique(key_slices(word_hashes(words), levels, self.slices)).astype(np.uint32))
        self.holders.update(words[: int(np.count_nonzero(levels == 0))])
        self.size += len(self.terms[-1])

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCUMENTS or self.size >= BLOCK_BYTES

    def row(self) -> pa.RecordBatch:
        bits = np.zeros((self.slices, len(self.ids)), dtype=bool)
        for document, places in enumerate(self.places):
            bits[places, document] = True
        slices = [row.tobytes() for row in np.packbits(bits, axis=1)]
        columns = [self.ids, self.lengths, self.terms, slices, list(self.holders), list(self.holders.values())]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
        arrays = [pa.array([column], pa.list_(kind)) for column, kind in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(arrays, names=["ids", "lengths", "terms", "slices", "words", "holders"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of a task's documents, one open block for each size of signature."""
    opened: dict[int, Block] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            terms = terms_of(text.as_py() or "")
            if not terms:
                continue
            counts = Counter(terms)
            words, levels = list(counts), [0] * len(counts)
            for level, least in enumerate(OCCURRENCES[1:], 1):
                often = [word for word, n in counts.items() if n >= least]
                words += often
                levels += [level] * len(often)
            slices = 1 << max(6, (SLICES_PER_KEY * len(words) - 1).bit_length())
            block = opened.setdefault(slices, Block(slices))
            block.add(doc_id.as_py(), terms, words, np.array(levels))
            if block.full():
                yield opened.pop(slices).row()
    for block in opened.values():
        yield block.row()


def build_index(documents: DataFrame) -> DataFrame:
    """The search index of documents with ``doc_id`` and ``text``, written and ready for any number of searches.

    Documents without terms, missing texts among them, are not in it.  Every row counts as a
    document, also when its id is missing or repeated.  Other columns are left out.
    """
    found = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_blocks, INDEX_SCHEMA)
    return written(documents.sparkSession, found, "lexical-index")


class Scorer:
    """Scores of documents for queries, in whole numbers; each query maps its terms to their weight times repeats."""

    def __init__(self, queries: Mapping[int, Mapping[bytes, int]], documents: int, terms: int):
        self.documents, self.terms, self.queries = documents, terms, queries
        self.words = sorted({word for query in queries.values() for word in query})
        self.hashes = word_hashes(self.words)
        place = {word: i for i, word in enumerate(self.words)}
        self.used = {q: np.array([place[w] for w in query]) for q, query in queries.items()}
        self.weights = {q: np.array(list(query.values()), dtype=np.int64) for q, query in queries.items()}

    def damping(self, length):
        """How much a document's length holds back the effect of repeated terms; works on numbers and arrays."""
        return 25 + 75 * length * self.documents // self.terms

    @staticmethod
    def effect(times, damping):
        return 1_000_000_000 * times // (1_000 * times + 8 * damping)

    def exact(self, query: int, counts: Mapping[bytes, int], length: int) -> int:
        damping = self.damping(length)
        return sum(w * self.effect(counts[t], damping) for t, w in self.queries[query].items() if t in counts)

    def effects(self, slices: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
        """Upper bound of each word's effect (rows) in each document of a block (columns)."""
        rows = np.frombuffer(b"".join(slices), dtype=np.uint8).reshape(len(slices), -1)
        damping, last = self.damping(lengths), np.zeros(len(lengths), dtype=np.int64)
        bound = np.zeros((len(self.words), len(lengths)), dtype=np.int64)
        for level, most in enumerate([*(n - 1 for n in OCCURRENCES[1:]), None]):
            places = key_slices(self.hashes, np.array([level]), len(slices))
            present = np.unpackbits(np.bitwise_and.reduce(rows[places], axis=1), axis=1, count=len(lengths))
            reached = self.effect(lengths if most is None else np.minimum(lengths, most), damping)
            bound += present * np.maximum(reached - last, 0)
            last = np.maximum(reached, last)
        return bound

    def best(self, batches: Iterator[pa.RecordBatch], top: int) -> dict[int, list[tuple[int, float, int | None]]]:
        """For each query the best documents of a task as (score, order among equals, id)."""
        found: dict[int, list] = {query: [] for query in self.queries}
        for batch in batches:
            for ids, lengths, terms, slices in zip(*(batch.column(i) for i in range(4))):
                ids, lengths = ids.as_py(), np.array(lengths.as_py(), dtype=np.int64)
                effects = self.effects(slices.as_py(), lengths)
                counts: dict[int, Counter[bytes]] = {}
                for query, heap in found.items():
                    bounds = self.weights[query] @ effects[self.used[query]]
                    least = heap[0][0] if len(heap) == top else 1
                    open_ = np.flatnonzero(bounds >= least)
                    for i in open_[np.argsort(-bounds[open_], kind="stable")].tolist():
                        if len(heap) == top and bounds[i] < heap[0][0]:
                            break
                        if i not in counts:
                            counts[i] = Counter(terms[i].as_py().split())
                        score = self.exact(query, counts[i], int(lengths[i]))
                        entry = (score, float("-inf") if ids[i] is None else -ids[i], ids[i] or 0)
                        if score and len(heap) < top:
                            heappush(heap, entry)
                        elif score and entry > heap[0]:
                            heapreplace(heap, entry)
        return found


def search(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item's ``text``.

    Equal scores are ranked by ``doc_id``, documents without an id last.  An item without terms that
    occur in the index has no rows.  Items are a set of queries that the caller states: they pass
    through the driver, and each task holds ``PASS_QUERIES`` of them at a time.
    """
    spark = index.sparkSession
    rows = items.select("item_id", "text").collect()
    asked = {i: Counter(terms_of(r["text"] or "")) for i, r in enumerate(rows)}
    totals = index.agg(F.sum(F.size("ids")), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    documents, terms = (value or 0 for value in totals)
    words = spark.createDataFrame([(bytearray(word),) for word in set().union(*asked.values())], "word binary")
    holders = index.select(F.explode(F.arrays_zip("words", "holders")).alias("x")).select("x.*").withColumnRenamed("words", "word")
    holders = {bytes(r["word"]): r["n"] for r in holders.join(F.broadcast(words), "word").groupBy("word").agg(F.sum("holders").alias("n")).collect()}
    weight = {word: int(1000 * log((2 * documents + 2) / (2 * n + 1))) for word, n in holders.items()}
    known = {i: {t: n * weight[t] for t, n in query.items() if t in weight} for i, query in asked.items()}
    known = {i: query for i, query in known.items() if query}
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")

    def one_pass(queries: dict[int, dict[bytes, int]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(queries)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Scorer(shared.value, documents, terms).best(batches, top)
            found = [(q, None if order == float("-inf") else i, score) for q, heap in best.items() for score, order, i in heap]
            columns = list(zip(*found)) or [(), (), ()]
            arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["query", "doc_id", "score"])

        return index.select("ids", "lengths", "terms", "slices").mapInArrow(run, "query int, doc_id bigint, score bigint")

    order = list(known)
    passes = [one_pass({i: known[i] for i in order[at : at + PASS_QUERIES]}) for at in range(0, max(len(order), 1), PASS_QUERIES)]
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = reduce(DataFrame.unionByName, passes).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
