"""Text quality by a support vector machine over naive Bayes features.

A document is the set of its n-grams, of two kinds: words, and what the text
looks like (runs of four character classes, and whether words repeat the word
before). Each indicator is scaled by the log ratio of its frequency in the
two classes, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import mix, packed, text_bytes, word_hashes
from .training import informative_features, known_positions, sample_features, sample_matrix

VOCABULARY = 4000
# Characters that form a class of their own or with others; all further signs are class 15.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!",
           "?", "|", "#$%&*", "\"'()[]{}", "-:;", "@/_"]
CLASS_OF = np.full(256, 15, np.uint16)
CLASS_OF[128:] = 14
for _number, _characters in enumerate(CLASSES):
    CLASS_OF[[ord(c) for c in _characters]] = _number


def text_ngrams(data: bytes) -> np.ndarray:
    """The distinct n-grams of a text, as 64-bit hashes."""
    words = word_hashes(data)
    found = [words]
    codes = CLASS_OF[np.frombuffer(data, np.uint8)]
    if len(codes) >= 4:
        present = np.zeros(65536, bool)
        present[codes[:-3] << 12 | codes[1:-2] << 8 | codes[2:-1] << 4 | codes[3:]] = True
        found.append(mix(np.flatnonzero(present).astype(np.uint64) + np.uint64(1 << 40)))
    if len(words) >= 5:
        same = (words[1:] == words[:-1]).astype(np.uint64)
        runs = same[:-3] * np.uint64(8) + same[1:-2] * np.uint64(4) + same[2:-1] * np.uint64(2) + same[3:]
        found.append(mix(np.unique(runs) + np.uint64(1 << 41)))
    return np.unique(np.concatenate(found))


@dataclass
class QualityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Probability-like score, 0.5 on the boundary between the classes."""
        margin = self.bias + self.weights[known_positions(text_ngrams(data), self.vocabulary)].sum()
        return float(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, size: int) -> np.ndarray:
    """For each feature the log of its share among class 1 over that among class 0, add-one smoothed."""
    counts = np.ones((2, size))
    for row, label in zip(rows, positive):
        counts[int(label), row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], scales: np.ndarray, positive: np.ndarray, cost: float = 0.1,
              epochs: int = 30, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias minimising the hinge loss, one dual variable at a time.

    Errors on either class cost the same in total, so the rarer one is not ignored.
    """
    rng = np.random.default_rng(seed)
    sign = np.where(positive, 1.0, -1.0)
    limit = cost * np.where(positive, len(rows) / (2 * max(positive.sum(), 1)),
                            len(rows) / (2 * max((~positive).sum(), 1)))
    values = [scales[row] for row in rows]
    norms = np.array([v @ v + 1 for v in values])
    dual, weights, bias = np.zeros(len(rows)), np.zeros(len(scales)), 0.0
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), limit[i])
            if change := (new - dual[i]) * sign[i]:
                weights[rows[i]] += change * values[i]
                bias += change
                moved = max(moved, abs(change))
                dual[i] = new
        if moved < 1e-4:
            break
    return weights, bias


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text") -> QualityModel:
    """Learn from ``labels`` (id, label) and the texts they name.

    Reads at most 3,000 documents of each class and keeps the 4,000 most
    telling n-grams. Without both classes every score is 0.5.
    """
    sample = sample_features(docs, labels.select(id_col, label), label, text_ngrams, id_col=id_col, text_col=text_col)
    vocabulary = informative_features(sample, label, VOCABULARY)
    if not len(vocabulary):
        return QualityModel(vocabulary, np.empty(0), 0.0)
    rows, known = sample_matrix(sample, vocabulary, [label])
    positive = known[:, 0] == 1
    scales = log_count_ratios(rows, positive, len(vocabulary))
    weights, bias = fit_hinge(rows, scales, positive)
    return QualityModel(vocabulary, weights * scales, bias)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row; a NULL text is scored as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(data) for data in text_bytes(batch.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                names=["id", "score", "predicted"])

    base = packed(docs, id_col, text_col, []).select(F.col("id").cast("long").alias("id"), "text")
    return base.mapInArrow(score, "id long, score double, predicted int")
