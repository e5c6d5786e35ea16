"""Toxicity categories by a chain of linear classifiers.

The categories are predicted in order. Each link is a logistic regression
over the words and word stems of a text and the probabilities of all earlier categories. In
training, those probabilities come from models that did not see the document
(out-of-fold), so a later link learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import packed, text_bytes
from .training import informative_features, sample_features, sample_matrix

VOCABULARY = 300
FOLDS = 5
# Letters are lower-cased and every other ASCII character parts words, so signs around a word do not hide it.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


# First bytes of a longer word that count as a feature of their own, for inflected and compound words.
STEMS = (4, 5, 6, 7)


KEPT_WORDS = 400_000


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its stems."""
    return [xxhash.xxh3_64_intdigest(x) for x in
            (word, *(word[:length] + b"-" for length in STEMS if len(word) > length))]


def letter_words(data: bytes) -> np.ndarray:
    """The distinct words of a text made of letters only, and their stems, as 64-bit hashes."""
    return np.array(sorted({x for word in set(data.translate(LETTERS).split()) for x in word_features(word)}),
                    np.uint64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights, the bias last, by Newton steps on the penalised log loss."""
    x = np.column_stack([x, np.ones(len(x))])
    shrink = np.full(x.shape[1], penalty)
    shrink[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + shrink * weights
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(shrink)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


@dataclass
class ToxicityChain:
    categories: list[str]
    vocabulary: np.ndarray
    links: list[np.ndarray]
    seen: dict[bytes, tuple[int, ...]] = field(default_factory=dict, repr=False)
    places: dict[int, int] = field(init=False, repr=False)

    def __post_init__(self):
        self.places = {feature: place for place, feature in enumerate(self.vocabulary.tolist())}

    def positions(self, data: bytes) -> tuple[np.ndarray, bool]:
        """Where the text's words and stems stand in the vocabulary, and whether it has any word.

        Most words return in other texts, so up to ``KEPT_WORDS`` are looked up once.
        """
        found: set[int] = set()
        words = set(data.translate(LETTERS).split())
        for word in words:
            at = self.seen.get(word)
            if at is None:
                if len(self.seen) >= KEPT_WORDS:
                    self.seen.clear()
                at = self.seen[word] = tuple(self.places[f] for f in word_features(word) if f in self.places)
            if at:
                found.update(at)
        return np.array(sorted(found), np.int64), bool(words)

    def predict(self, positions: np.ndarray) -> list[float]:
        """The probability of every category for a text with these words of the vocabulary."""
        found: list[float] = []
        size = len(self.vocabulary)
        for weights in self.links:
            margin = weights[positions].sum() + np.dot(weights[size:size + len(found)], found) + weights[-1]
            found.append(float(sigmoid(margin)))
        return found


def fit_chain(x: np.ndarray, labels: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """The weights of each link for word indicators ``x`` and one column of ``labels`` per category."""
    fold = np.random.default_rng(seed).permutation(len(x)) % FOLDS
    links = []
    for column in labels.T:
        links.append(fit_logistic(x, column))
        unseen = np.empty(len(x))
        for k in range(FOLDS):
            held = fold == k
            weights = fit_logistic(x[~held], column[~held]) if held.any() and not held.all() else links[-1]
            unseen[held] = sigmoid(x[held] @ weights[:-1] + weights[-1])
        x = np.column_stack([x, unseen])
    return links


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                       text_col: str = "text") -> ToxicityChain:
    """Learn the ``categories``, columns of 0 and 1 in ``labels``, in the order given.

    The last category is the overall label: at most 3,000 documents with and
    without it are read, and the 300 words and stems that tell it best are kept. A
    NULL in an earlier category counts as 0. Without examples of both kinds
    every probability is that of an uninformed guess.
    """
    overall = categories[-1]
    sample = sample_features(docs, labels.select(id_col, *categories), overall, letter_words,
                             id_col=id_col, text_col=text_col)
    vocabulary = informative_features(sample, overall, VOCABULARY)
    if not len(vocabulary):
        return ToxicityChain(categories, vocabulary, [np.zeros(i + 1) for i in range(len(categories))])
    rows, known = sample_matrix(sample, vocabulary, categories)
    x = np.zeros((len(rows), len(vocabulary)))
    for i, row in enumerate(rows):
        x[i, row] = 1
    return ToxicityChain(categories, vocabulary, fit_chain(x, known))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id``, the probability of each category and ``flagged``, for every row.

    ``flagged`` is 1 where the last category reaches the threshold. A NULL or
    empty text has no words and gets the probabilities of a text without any
    known word, but is never flagged.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, flagged = [], []
            for data in text_bytes(batch.column("text")):
                positions, words = chain.positions(data)
                found.append(chain.predict(positions))
                flagged.append(int(words and found[-1][-1] >= threshold))
            table = np.array(found, np.float64).reshape(-1, len(chain.categories))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c) for c in table.T.copy()), pa.array(flagged, pa.int32())],
                names=["id", *chain.categories, "flagged"])

    base = packed(docs, id_col, text_col, []).select(F.col("id").cast("long").alias("id"), "text")
    columns = "".join(f"`{c}` double, " for c in chain.categories)
    return base.mapInArrow(score, f"id long, {columns}flagged int")


# Words by which a document labelled toxic is told to belong to a category.
CATEGORY_WORDS = {
    "name_calling": ["idiot", "moron", "loser", "clown", "scum"],
    "contempt": ["worthless", "pathetic", "disgusting", "stupid", "trash"],
}


def categorised_labels(docs: DataFrame, labels: DataFrame, words: dict[str, list[str]] | None = None,
                       label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split one toxicity label into categories: ``id``, one column per category, and the label.

    A labelled document belongs to a category if it is toxic and has one of
    the category's words. Use it where people have only said that a text is toxic.
    """
    words = words or CATEGORY_WORDS
    known = labels.select(id_col, label).filter(F.col(label).isNotNull())
    text = F.lower(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    # Texts are searched before the join, so they are not shuffled.
    found = docs.select(id_col, *[text.rlike(r"\b(" + "|".join(w) + r")\b").alias(name)
                                  for name, w in words.items()])
    return found.join(known, id_col).select(
        id_col, *[(F.col(name) & (F.col(label) == 1)).cast("int").alias(name) for name in words], label)
