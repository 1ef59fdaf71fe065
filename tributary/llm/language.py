"""Language identification by rank-order profiles of character n-grams.

The most frequent n-grams of a language, in order of frequency, are its
profile.  A document's own most frequent n-grams are ranked the same way, and
its distance to a language is the sum of how far each n-gram stands from its
place in the profile; one that the profile lacks counts as the full length.
The nearest language wins.

N-grams have one to three characters of lower-cased text.  Every character that is not
a letter counts as a word boundary, and runs of boundaries count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.texts import fold, map_texts, read_table

UNDETERMINED = "und"
PROFILE_LENGTH = 400
CODE_BITS = 21  # bits of a Unicode code point
SHORT_BITS = 10  # bits of a letter of the Latin, Greek and most accented alphabets; three fit into 32


@cache
def _letters() -> np.ndarray:
    """Code point of each letter, 0 for every other character."""
    points = np.arange(0x110000, dtype=np.int64)
    points[[i for i in range(0x110000) if not chr(i).isalpha()]] = 0
    return points


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams; none if the text has no letter."""
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    points = np.concatenate(([0], points, [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = CODE_BITS
    if points.max() < 1 << SHORT_BITS:  # short codes have the same order and are sorted faster
        bits, points = SHORT_BITS, points.astype(np.uint32)
    pairs = points[:-1] << bits | points[1:]
    threes = pairs[:-1] << bits | points[2:]
    codes = np.sort(np.concatenate((points[points != 0], pairs, threes)))
    edges = np.concatenate(([0], np.flatnonzero(codes[1:] != codes[:-1]) + 1, [len(codes)]))
    codes, counts = codes[edges[:-1]], edges[1:] - edges[:-1]
    if bits == CODE_BITS:
        return codes, counts
    codes, low = codes.astype(np.int64), (1 << bits) - 1
    return (codes >> 2 * bits) << 2 * CODE_BITS | (codes >> bits & low) << CODE_BITS | codes & low, counts


def _ranked(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    if len(codes) > length:
        least = np.partition(counts, len(counts) - length)[len(counts) - length]
        kept = counts >= least
        codes, counts = codes[kept], counts[kept]
    return codes[np.argsort(-counts, kind="stable")][:length]


def learn_profiles(documents: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Most frequent n-grams of each language in ``lang``, over all given documents.

    Rows without language or letters teach nothing.  Only the profiles reach
    the caller: as many codes a language as ``length``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merge(parts: list) -> list:
            codes, places = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            return [(codes, np.bincount(places, np.concatenate([n for _, n in parts])).astype(np.int64))]

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                parts = totals.setdefault(lang.as_py(), [])
                parts.append(ngram_counts(text.as_py()))
                if len(parts) > 200:
                    parts[:] = merge(parts)
        for lang, parts in totals.items():
            codes, counts = merge(parts)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"]
            )

    taught = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counted = taught.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify(
    documents: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score`` for the whole text of each row.

    ``score`` is 1 for a text that ranks its n-grams exactly as the profile does,
    0 for one that shares none.  A missing text, one without letters, or an empty
    set of profiles gives ``und`` and 0.  Ties go to the first language by name.
    """
    names = sorted(profiles)
    codes = np.unique(np.array([c for name in names for c in profiles[name]], dtype=np.int64))
    places = np.full((len(names), len(codes) + 1), -1, dtype=np.int64)
    for i, name in enumerate(names):
        places[i, np.searchsorted(codes, profiles[name])] = np.arange(len(profiles[name]))

    def prepare() -> Callable[[str], tuple]:
        def of_text(text: str) -> tuple:
            own = _ranked(*ngram_counts(text), length)
            if not len(own) or not names:
                return UNDETERMINED, 0.0
            at = np.searchsorted(codes, own)
            at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != own)] = len(codes)
            rank = places[:, at]
            distance = np.where(rank < 0, length, np.abs(rank - np.arange(len(own)))).sum(axis=1)
            best = int(np.argmin(distance))
            return names[best], float(1 - distance[best] / (length * len(own)))

        return of_text

    return map_texts(documents, prepare, [("lang_pred", pa.string()), ("score", pa.float64())], keep)


def _held_out() -> Column:
    return fold("doc_id", 4) == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    ``held_out`` marks the documents that taught nothing.
    """
    documents = read_table(spark, folder, "documents")
    profiles = learn_profiles(documents.filter(~_held_out()))
    return identify(documents, profiles).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
