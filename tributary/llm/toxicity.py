"""Toxicity by multiple-instance learning: document labels teach sentence scores.

Only whole documents are labelled, yet one bad sentence makes a document toxic.
Every word carries a weight of at least zero; a sentence scores
``1 - exp(-sum of its words' weights)``, and the document is toxic if at least
one sentence is: sentence scores are combined by noisy-or.  The weights are
fitted to document labels by expectation-maximisation over the unseen number of
offences that each word causes; a word that explains less than half an offence
drops out.  The fitted model then names the sentences that offend.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import fold, map_texts, read_table, sample_by_hash

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 8_000
#: A document scoring at least this counts as toxic, and so does a sentence.
TOXIC_FROM = 0.3


@dataclass
class OffenceModel:
    """Weight of each word, by the CRC-32 of its lower-case form, and the rate of toxicity without a cause."""

    weights: dict[int, float] = field(default_factory=dict)
    leak: float = 0.0

    def sentence_weight(self, sentence: str) -> float:
        return sum(self.weights.get(crc32(w.encode()), 0.0) for w in set(WORD.findall(sentence.lower())))

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Document score, and (start, end, score) of the sentences that offend."""
        known = self.weights
        if known.keys().isdisjoint([crc32(w.encode()) for w in set(WORD.findall(text.lower()))]):
            return float(-np.expm1(-self.leak)), []
        total, offending = self.leak, []
        for match in SENTENCE.finditer(text):
            weight = self.sentence_weight(match[0])
            total += weight
            if (score := float(-np.expm1(-weight))) >= TOXIC_FROM:
                offending.append((match.start(), match.end(), score))
        return float(-np.expm1(-total)), offending


def fit(documents: list[np.ndarray], toxic: np.ndarray, rounds: int = 300) -> OffenceModel:
    """Fit word weights; each document is an array with a word's hash once for each sentence that has it."""
    if not len(documents) or not toxic.any():
        return OffenceModel()
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    words, columns = np.unique(np.concatenate(documents).astype(np.int64), return_inverse=True)
    exposure = np.bincount(columns, minlength=len(words)).astype(float)
    guilty = toxic[rows]
    rows, columns = rows[guilty], columns[guilty]  # only toxic documents have offences to explain
    weights = np.bincount(columns, minlength=len(words)) / (exposure + 1)
    leak = toxic.mean() / 2
    for _ in range(rounds):
        total = np.bincount(rows, weights[columns], len(documents)) + leak
        caused = toxic / np.maximum(-np.expm1(-total), 1e-12)
        offences = weights * np.bincount(columns, caused[rows], len(words))
        weights = np.maximum(offences - 0.5, 0) / (exposure + 1)
        leak *= caused.sum() / len(documents)
        live = weights[columns] > 0
        rows, columns = rows[live], columns[live]
    kept = np.flatnonzero(weights > 1e-3)
    return OffenceModel(dict(zip(words[kept].tolist(), weights[kept].tolist())), float(leak))


def learn(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> OffenceModel:
    """Fit the model on at most ``limit`` documents with a ``toxic`` label, chosen by a hash of ``doc_id``."""
    chosen = sample_by_hash(labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", limit)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepare() -> Callable[[str], tuple]:
        def of_text(text: str) -> tuple:
            hashes = [crc32(w.encode()) for s in SENTENCE.findall(text.lower()) for w in set(WORD.findall(s))]
            return (np.array(hashes, dtype=np.uint32).tobytes(),)

        return of_text

    rows = map_texts(sample, prepare, [("words", pa.binary())], ("toxic", "doc_id")).toArrow().sort_by("doc_id")
    words = [np.frombuffer(value.as_py(), dtype=np.uint32) for value in rows.column("words")]
    return fit(words, rows.column("toxic").to_numpy() == 1)


def score(documents: DataFrame, model: OffenceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``score`` of the whole text, and ``offending`` sentences as "start:end" in code points.

    A missing or empty text gets the rate of documents that are toxic without a
    known cause.  A model that saw no toxic document scores everything 0.
    """

    def prepare() -> Callable[[str], tuple]:
        def of_text(text: str) -> tuple:
            value, sentences = model.score(text)
            return value, [f"{start}:{end}" for start, end, _ in sentences]

        return of_text

    return map_texts(documents, prepare, [("score", pa.float64()), ("offending", pa.list_(pa.string()))], keep)


def _held_out() -> Column:
    return fold("doc_id", 4) == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    model = learn(documents, read_table(spark, folder, "labels").filter(~_held_out()))
    return score(documents, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "offending",
    )
