"""Grade how toxic documents are with a cumulative-link ordinal regression.

Every word gets evidence: the log odds of meeting it in toxic text, less those of
any word. They are estimated for its beginning first and then for longer and longer
ones up to the whole word, each drawn towards the one before, so that rare and
unseen forms have the evidence of their stem. Words with enough of it are telling.

The regression reads each document as a sparse row: how many of its telling words begin
with each stem, and how many lie in each band of evidence. Every stem and every band has
one weight, shared by all grades, and there is one threshold between each grade and the
next: the odds that a document is worse than grade k are those of its summed weights less
threshold k. The bands carry what all telling words have in common, the stems what sets
one apart. The result is the expected grade, 0 for clean text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from martlake.llm.common import labelled_sample, map_rows, plain_words, rewrite_texts, table, text_bytes

#: The most labelled documents that a model is fitted on; half of them toxic.
SAMPLE_ROWS = 4000
#: Lengths in bytes of the beginnings that forms of a word can share.
STEM_BYTES = (3, 4, 5, 6)
#: The evidence of a shorter beginning counts as much as this many places of a longer one.
PRIOR_PLACES = 10.0
#: Where the bands of evidence start; words below the first tell nothing.
BANDS = (2.0, 3.0, 4.0)
#: Sums over a text are divided by its number of different words to this power, as long texts hold more words of any band.
LENGTH_POWER = 0.25
#: Scale of the stems' counts beside those of the bands: the smaller, the more documents a stem needs for a weight of its own.
STEM_SCALE = 0.5
#: Documents with at least this expected grade are rejected.
REJECT_FROM = 0.5


def stems(word: bytes) -> list[bytes]:
    """The beginnings of a word, shortest first, and the whole word, marked by a space at its end."""
    return [*(word[:n] for n in STEM_BYTES if n < len(word)), word + b" "]


@dataclass
class SeverityModel:
    """Weights of stems, each for all words without a longer known stem, and ascending thresholds."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def weight(self, word: bytes) -> float:
        """The weight of a word's longest known stem, or 0."""
        for stem in reversed(stems(word)):
            if stem in self.weights:
                return self.weights[stem]
        return 0.0

    def severity(self, text: bytes | None) -> float:
        """The expected grade of a text."""
        words = set(plain_words(text))
        score = math.fsum(map(self.weight, words)) / max(len(words), 1) ** LENGTH_POWER
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))


def word_places(text: bytes | None) -> list[bytes]:
    """Each distinct word of a text with its neighbours where it first stands: ``word before after``."""
    words = plain_words(text)
    first = {}
    for place in zip(words, [b"", *words], [*words[1:], b""]):
        first.setdefault(place[0], b" ".join(place))
    return list(first.values())


class StemCounts:
    """How often the stems of words stand in toxic and in clean documents.

    A word between the same neighbours counts once, so copies of a document do not add weight to its rare words.
    """

    def __init__(self, places: list[list[bytes]], toxic: np.ndarray) -> None:
        sides = [
            Counter(p.split(b" ", 1)[0] for p in {p for found, t in zip(places, toxic) if t == side for p in found})
            for side in (False, True)
        ]
        self.row = {word: i for i, word in enumerate(sorted(sides[0].keys() | sides[1].keys()))}
        number: dict[bytes, int] = {}
        # The stems of each word by number; 0 fills the rows of short words and is never counted.
        self.path = np.zeros((len(self.row), len(STEM_BYTES) + 1), np.int64)
        for word, i in self.row.items():
            for level, stem in enumerate(stems(word)):
                self.path[i, level] = number.setdefault(stem, len(number) + 1)
        self.seen = np.zeros((2, len(number) + 1))
        for side, words in enumerate(sides):
            times = np.array([words[word] for word in self.row], float)
            for level in self.path.T:
                self.seen[side] += np.bincount(level, times, len(number) + 1)
        self.seen[:, 0] = 0
        self.share = sum(sides[1].values()) / sum(sum(words.values()) for words in sides)

    def bands(self, path: np.ndarray, own_side: int | None = None) -> np.ndarray:
        """The band, from 0 for none, of each stem of some words; as seen outside their own document, if its side is given."""
        seen = self.seen[:, path]
        if own_side is not None:
            _, places, times = np.unique(path, return_inverse=True, return_counts=True)
            seen[own_side] = np.maximum(seen[own_side] - times[places].reshape(path.shape), 0)
        share, found = np.full(len(path), self.share), np.zeros(path.shape, np.int64)
        for level in range(path.shape[1]):
            clean, bad = seen[:, :, level]
            share = (bad + PRIOR_PLACES * share) / (clean + bad + PRIOR_PLACES)
            evidence = np.log(share / (1 - share)) - np.log(self.share / (1 - self.share))
            found[:, level] = np.searchsorted(BANDS, evidence)
        return found


@dataclass
class SparseRows:
    """A matrix given by the places and values of its entries, for products with vectors."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    @property
    def T(self) -> SparseRows:
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


def fit_grades(
    features: np.ndarray | SparseRows, grades: np.ndarray, steps: int = 400, ridge: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for grades 0, 1, ..., by gradient descent on the likelihood."""
    above = np.arange(grades.max())
    value = np.concatenate([np.zeros(features.shape[1]), [0.0], np.zeros(len(above) - 1)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    width = features.shape[1]
    row = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.exp(value[width + 1 :])
        thresholds = value[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        worse = 1 / (1 + np.exp(np.clip(thresholds - (features @ value[:width])[:, None], -50, 50)))
        edge = np.concatenate([np.ones((len(row), 1)), worse, np.zeros((len(row), 1))], axis=1)
        chance = np.maximum(edge[row, grades] - edge[row, grades + 1], 1e-12)
        slope = edge * (1 - edge)
        by_threshold = np.zeros_like(edge)  # of the log-likelihood by each threshold
        by_threshold[row, grades] -= slope[row, grades] / chance
        by_threshold[row, grades + 1] += slope[row, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1]
        to_thresholds = by_threshold.mean(axis=0)
        tails = np.cumsum(to_thresholds[::-1])[::-1]
        ascent = np.concatenate(
            [-(features.T @ by_threshold.sum(axis=1)) / len(row) - ridge * value[:width], tails[:1], tails[1:] * gaps]
        )
        mean, square = 0.9 * mean + 0.1 * ascent, 0.99 * square + 0.01 * ascent**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value[:width], value[width] + np.concatenate([[0.0], np.cumsum(np.exp(value[width + 1 :]))])


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on at most ``rows`` documents that ``labels`` marks as toxic (1) or not (0).

    Toxic documents are grade 1, or grade 2 if they hold more telling words than the
    median toxic document. A document's words are judged by the other documents.
    Without words in documents of both labels the model finds every text clean.
    """

    def start():
        return lambda doc_id, text, label: [(label, word_places(text))]

    sample = map_rows(labelled_sample(docs, labels, "toxic", rows), "label long, places array<binary>", start).toArrow()
    toxic = np.array(sample.column("label").to_pylist(), bool)
    places = sample.column("places").to_pylist()
    if not all(any(found for found, t in zip(places, toxic) if t == side) for side in (True, False)):
        return SeverityModel({}, [50.0])
    stem_counts = StemCounts(places, toxic)
    amount, entries = np.zeros(len(places)), []
    for i, found in enumerate(places):
        path = stem_counts.path[[stem_counts.row[p.split(b" ", 1)[0]] for p in found]] if found else stem_counts.path[:0]
        band = stem_counts.bands(path, int(toxic[i]))[:, -1]
        amount[i] = (band > 0).sum()
        stem = path[band > 0]
        for numbers, first, scale in ((band[band > 0], 0, 1.0), (stem[stem > 0], len(BANDS) + 1, STEM_SCALE)):
            column, times = np.unique(numbers, return_counts=True)
            entries.append((np.full(len(column), i), first + column, scale * times / max(len(found), 1) ** LENGTH_POWER))
    grades = toxic.astype(int) + (toxic & (amount > np.median(amount[toxic])))
    features = SparseRows(*map(np.concatenate, zip(*entries)), (len(places), len(BANDS) + 1 + stem_counts.seen.shape[1]))
    fitted, thresholds = fit_grades(features, grades)
    by_band, by_stem = fitted[: len(BANDS) + 1], fitted[len(BANDS) + 1 :] * STEM_SCALE
    bands = stem_counts.bands(stem_counts.path)
    summed = np.where(bands > 0, by_band[bands] + np.cumsum(by_stem[stem_counts.path], axis=1), 0.0).round(3)
    shorter = np.concatenate([np.zeros((len(summed), 1)), summed[:, :-1]], axis=1)
    words = list(stem_counts.row)
    # A stem that weighs the same as the next shorter one needs no entry.
    weights = {stems(words[i])[level]: float(summed[i, level]) for i, level in np.argwhere(summed != shorter).tolist()}
    return SeverityModel(weights, thresholds.tolist())


def grade_toxicity(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Per document ``doc_id``, its expected grade ``severity`` and whether it is ``toxic``.

    Null and empty texts get the severity of a text without telling words, which is close to 0.
    """

    def start():
        def one(doc_id, text):
            severity = model.severity(text)
            yield doc_id, severity, severity >= reject_from

        return one

    return map_rows(text_bytes(docs), "doc_id long, severity double, toxic boolean", start)


def drop_toxic(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents below the rejected grade, unchanged."""
    return rewrite_texts(docs, lambda: lambda text: (model.severity(text) < reject_from, text))


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model fitted on labelled ones."""
    docs = table(spark, folder, "documents")
    return grade_toxicity(docs, fit_severity(docs, table(spark, folder, "labels")))
