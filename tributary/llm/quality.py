"""Quality classifier learned from good examples and unlabelled text.

Trusted documents show what good text looks like; nothing shows what bad text
looks like, only a sample of the crawl, which mixes both.  If a share ``prior``
of the crawl is good, the risk on bad text can be written as the risk on the
crawl less ``prior`` times the risk on good text.  That difference must not fall
below zero; when it does, the model has begun to learn the sample by heart, and
the step goes the other way (non-negative risk).

The prior is estimated first: a plain classifier of trusted against unlabelled
text ranks documents, and among the top ranks, where almost everything is good,
the share of the crawl divided by the share of trusted text gives the prior.
The risk uses a little less than that.

The model sees form, not vocabulary: letter classes, symbols, word lengths,
repetition.  Each measure is cut into quantile bins, so weights can follow any curve.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import fold, map_texts, read_table, sample_by_hash

#: Trusted and unlabelled documents that the model is fitted on at most, each.
TRAINING_DOCUMENTS = 10_000
GOOD_FROM = 0.3
BINS = 12
#: Pull of the weights towards zero, as a number of trusted documents.
DECAY = 4
#: Share of the estimated prior that the risk uses. Below 1, chance in the samples cannot turn the risk on bad text negative.
CAUTION = 0.8
SYMBOLS = "#*$%&|<>{}[]\\/@_=+~^"


def measures(text: str) -> list[float]:
    """Measures of a text's form; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * MEASURES
    count, length = len(words), len(text)
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    times = Counter(words)
    lines = text.split("\n")
    repeated = sum(map(str.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(count),
        letters[65:91].sum() / length,
        letters[48:58].sum() / length,
        letters[128:].sum() / length,
        letters[[ord(c) for c in SYMBOLS]].sum() / count,
        letters[124] / count,
        letters[33] / count,
        (letters[46] + letters[63]) / count,
        letters[44] / count,
        (length - count) / count,
        len(times) / count,
        max(times.values()) / count,
        repeated / count,
        1 - pairs / max(count - 1, 1) if count > 1 else 0.0,
        1 - len(set(lines)) / len(lines),
        len(lines) / count,
        sum(map(str.isupper, times)) / len(times),
    ]


MEASURES = 17


@dataclass
class QualityModel:
    """Weight of each measure's bin; ``edges`` has a row of inner bin borders for each measure."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def logits(self, values: np.ndarray) -> np.ndarray:
        return self.weights[bins(values, self.edges)].sum(axis=1) + self.bias

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(values), -30, 30)))


def bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Index of the weight of each value."""
    width = edges.shape[1] + 1
    return np.stack([np.searchsorted(edges[j], values[:, j], "right") + j * width for j in range(len(edges))], axis=1)


def _descend(good: np.ndarray, crawl: np.ndarray, size: int, prior: float | None, rounds: int = 600) -> np.ndarray:
    """Weights that minimise the logistic risk by Adam.

    With a ``prior`` this is the non-negative risk; without, good text is told from the crawl as it is.
    """
    decay = DECAY / len(good)
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)

    def gradient(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        whole = np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), size)
        return np.append(whole, slope.sum()) / len(rows)

    for step in range(1, rounds + 1):
        on_good = weights[good].sum(axis=1) + weights[-1]
        on_crawl = weights[crawl].sum(axis=1) + weights[-1]
        called_good, called_crawl = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_crawl))
        missed = gradient(good, called_good - 1)  # good text called bad
        if prior is None:
            slope = missed + gradient(crawl, called_crawl)
        else:
            bad_risk = np.logaddexp(0, on_crawl).mean() - prior * np.logaddexp(0, on_good).mean()
            bad = gradient(crawl, called_crawl) - prior * gradient(good, called_good)
            slope = prior * missed + bad if bad_risk >= 0 else -bad
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, crawl: np.ndarray) -> float:
    """Share of good text in the crawl, from scores that rank good text higher.

    For each threshold, the share of the crawl above it over the share of good
    text above it is at most the prior plus chance; the smallest ratio, with an
    allowance for chance, is the estimate.
    """
    thresholds = np.unique(np.quantile(good, np.linspace(0, 0.9, 91)))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), thresholds, "left") / len(scores)
    of_good, of_crawl = above(good), above(crawl)
    slack = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(crawl) ** -0.5)
    best = np.argmin((of_crawl + slack) / of_good)
    return float(np.clip(of_crawl[best] / of_good[best], 0.05, 0.98))


def fit(good: np.ndarray, crawl: np.ndarray) -> QualityModel:
    """Fit on measures of trusted and of unlabelled texts; without either, everything scores one half."""
    if not len(good) or not len(crawl):
        return QualityModel(np.zeros((MEASURES, BINS - 1)), np.zeros(MEASURES * BINS), 0.0, 0.5)
    edges = np.quantile(np.concatenate((good, crawl)), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    good_bins, crawl_bins, size = bins(good, edges), bins(crawl, edges), MEASURES * BINS
    scores: list[list[np.ndarray]] = [[], []]
    for half in (0, 1) if min(len(good), len(crawl)) > 1 else ():  # each half is ranked by what the other half teaches
        plain = _descend(good_bins[half::2], crawl_bins[half::2], size, None)
        for found, rows in zip(scores, (good_bins, crawl_bins)):
            found.append(plain[rows[1 - half :: 2]].sum(axis=1))
    prior = estimate_prior(*map(np.concatenate, scores)) if scores[0] else 0.5
    weights = _descend(good_bins, crawl_bins, size, CAUTION * prior)
    return QualityModel(edges, weights[:-1], float(weights[-1]), prior)


def _measured(documents: DataFrame, chosen: DataFrame) -> np.ndarray:
    def prepare() -> Callable[[str], tuple]:
        return lambda text: (np.array(measures(text)).tobytes(),)

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
    rows = map_texts(sample, prepare, [("measures", pa.binary())]).toArrow().sort_by("doc_id")
    return np.frombuffer(b"".join(rows.column("measures").to_pylist()), dtype=float).reshape(-1, MEASURES)


def learn(documents: DataFrame, trusted: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` trusted documents and as many of all ``documents``, chosen by a hash of ``doc_id``."""
    good = sample_by_hash(trusted.select("doc_id"), "doc_id", limit)
    crawl = sample_by_hash(documents.select("doc_id"), "doc_id", limit)
    return fit(_measured(documents, good), _measured(documents, crawl))


def score(documents: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score``, the probability that the whole text is good.

    A missing text is scored as an empty one: from its measures, all zero.
    """

    def prepare() -> Callable[[str], tuple]:
        return lambda text: (float(model.score(np.array([measures(text)]))[0]),)

    return map_texts(documents, prepare, [("score", pa.float64())], keep)


def _held_out() -> Column:
    return fold("doc_id", 5) == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the model trusts four fifths of the documents labelled good."""
    documents = read_table(spark, folder, "documents")
    trusted = read_table(spark, folder, "labels").filter((F.col("quality") == 1) & ~_held_out())
    model = learn(documents.filter(~_held_out()), trusted)
    return score(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
