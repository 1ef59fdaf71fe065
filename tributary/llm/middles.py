"""Fill-in-middle documents: a text is cut into prefix, middle and suffix, which change places.

A model trained on such texts learns to write what belongs between two given parts.  Cuts
lie between tokens: a run of ASCII letters is one token, any other character is one of its own.

Where the k-th token ends is asked of a wavelet matrix over the classes of the characters.
The classes mark where a token starts, so rank queries for them add up to the number of tokens before any position, and
a bisection on that number finds the cut.  The matrix takes two bits a character and is never unpacked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import map_texts, read_table

#: Marks before prefix, suffix and middle. A text that holds one of them is left as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
#: Of 100 texts, this many change; of 100 changed ones, this many start with the suffix.
CHANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

#: Classes of characters: not a letter, first letter of a run, further letter of a run.
OTHER, FIRST, FURTHER = range(3)
TOKEN_STARTS = (OTHER, FIRST)


class BitRanks:
    """Packed bits that tell how many of the first ``i`` are set."""

    WORD = 64  # bytes between two stored counts

    def __init__(self, bits: np.ndarray):
        self.packed = np.packbits(bits)
        counts = np.bitwise_count(self.packed)
        sums = np.add.reduceat(counts, np.arange(0, len(counts), self.WORD), dtype=np.int64) if len(counts) else counts
        self.before = np.concatenate(([0], np.cumsum(sums, dtype=np.int64)))

    def rank(self, i: int) -> int:
        block, byte, rest = i // (8 * self.WORD), i >> 3, i & 7
        found = int(self.before[block]) + int.from_bytes(self.packed[block * self.WORD : byte].tobytes()).bit_count()
        return found + (int(self.packed[byte]) >> (8 - rest)).bit_count() if rest else found


class WaveletMatrix:
    """Rank queries on a sequence of small numbers, one row of bits for each bit of a number.

    Each row holds one bit of every number; for the next row, numbers with a 0 move before those with a 1
    and keep their order otherwise.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.length, self.rows = len(values), []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.rows.append((bit, BitRanks(ones), len(values) - int(np.count_nonzero(ones))))
            values = np.concatenate((values[~ones], values[ones]))

    def rank(self, value: int, i: int) -> int:
        """How often a value occurs among the first ``i``."""
        start = 0
        for bit, ones, zeros in self.rows:
            if value >> bit & 1:
                start, i = zeros + ones.rank(start), zeros + ones.rank(i)
            else:
                start, i = start - ones.rank(start), i - ones.rank(i)
        return i - start


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = (codes | 32) - np.uint32(ord("a")) < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.where(letter, np.where(inside, FURTHER, FIRST), OTHER).astype(np.uint8)


class TokenEnds:
    """Number of tokens of a text, and where the first ``k`` of them end."""

    def __init__(self, text: str):
        self.classes = WaveletMatrix(character_classes(text), 2)
        self.count = self.started(len(text))

    def started(self, i: int) -> int:
        """Tokens that start within the first ``i`` characters."""
        return sum(self.classes.rank(value, i) for value in TOKEN_STARTS)

    def end(self, k: int) -> int:
        """Characters in the first ``k`` tokens: the longest start of the text in which no further token starts."""
        low, high = 0, self.classes.length
        while low < high:
            half = (low + high + 1) // 2
            low, high = (half, high) if self.started(half) <= k else (low, half - 1)
        return low


def rearranged(text: str, digest: str, changed_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Tokens, form, length of prefix and middle, and the new text, as the digest's first four numbers say."""
    ends = TokenEnds(text)
    one, other, change, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or change % 100 >= changed_percent:
        return ends.count, "plain", None, None, text
    first, second = sorted((one % (ends.count + 1), other % (ends.count + 1)))
    start, end = ends.end(first), ends.end(second)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first_percent:
        return ends.count, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return ends.count, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def move_middles(
    documents: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    seed: int = SEED,
    changed_percent: int = CHANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Columns ``keep``, then ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and the new text ``output``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain" for a text that
    stays as it is; then the lengths are missing.  ``seed`` and ``doc_id`` alone decide about form and cuts,
    so any run gives the same; rows without an id share one decision.  A missing text
    counts as empty and an empty one stays plain.  Columns beyond ``keep`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    kinds = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def prepare() -> Callable[[str, str], tuple]:
        return lambda text, own: rearranged(text, own, changed_percent, suffix_first_percent)

    return map_texts(documents.withColumn("_digest", digest), prepare, kinds, keep, inputs=("_digest",))


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of the new text and of the one restored from it."""
    return move_middles(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
