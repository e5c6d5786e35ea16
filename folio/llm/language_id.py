"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read in windows of bytes, thousands side by side, so each step of
the network is a few matrix operations. Every position gets a language
distribution from what stands before and after it, and a document's
probabilities are the mean over its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import ROWS_AT_A_TIME, packed, text_bytes
from .training import drawn_of_each

WINDOW = 48
UNITS = 8
SIDE_BY_SIDE = 2048
# Training reads this many documents of each language at most, and this many windows of each.
SAMPLE_PER_LANGUAGE = 750
SAMPLE_WINDOWS = 8
STEPS = 500
UNKNOWN = "und"
# Clean texts are at least this clear, short ones less so: by up to SPREAD over the root of their letters.
CLARITY = 0.78
SPREAD = 3.0

LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class Direction:
    """One direction's gates: byte table (update, reset, new rows), recurrent weights and new-gate bias."""

    table: np.ndarray
    recurrent: np.ndarray

    def step(self, codes: np.ndarray, h: np.ndarray):
        n = UNITS
        inputs = self.table.take(codes, axis=1)
        carried = self.recurrent @ h
        gates = inputs[:2 * n] + carried[:2 * n]
        np.tanh(gates, out=gates)  # a sigmoid of twice the argument, before scaling
        gates *= 0.5
        gates += 0.5
        new = gates[n:] * carried[2 * n:]
        new += inputs[2 * n:]
        np.tanh(new, out=new)
        return new + gates[:n] * (h - new), gates, new, carried


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (language, position, window) for windows of bytes, one per row."""
        codes = np.ascontiguousarray(windows.T)
        length, count = codes.shape
        states = np.empty((length, 2 * UNITS, count), np.float32)
        h = g = np.zeros((UNITS, count), np.float32)
        for t in range(length):
            h = self.forward.step(codes[t], h)[0]
            states[t, :UNITS] = h
            g = self.backward.step(codes[length - 1 - t], g)[0]
            states[length - 1 - t, UNITS:] = g
        scores = np.exp(np.matmul(self.output, states) + self.bias[:, None])
        scores /= scores.sum(axis=1, keepdims=True)
        return scores.transpose(1, 0, 2)

    def documents(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean probabilities over the letters of each text (document, language), how clear they are, and the letters.

        Clarity is the mean, over the letters, of the likeliest language's
        probability in their own window. It is high for a text in several
        languages too, but not for one in none.
        """
        padded = [data + b" " * (-len(data) % WINDOW or (0 if data else WINDOW)) for data in texts]
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), SIDE_BY_SIDE):
            part = windows[start:start + SIDE_BY_SIDE]
            weight = LETTER_BYTES[part].T.astype(np.float32)
            sums[start:start + SIDE_BY_SIDE] = np.einsum("ltn,tn->nl", self.positions(part), weight)
        first = np.cumsum([0] + [len(p) // WINDOW for p in padded[:-1]])
        total = np.add.reduceat(sums, first, axis=0)
        letters = np.maximum(total.sum(axis=1), 1e-9)
        return total / letters[:, None], np.add.reduceat(sums.max(axis=1), first) / letters, letters


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS,
          batch: int = 256, rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Fit the network by backpropagation through time, every letter carrying its window's label."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, *(Direction(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)) for _ in range(2)),
                          draw(len(languages), 2 * UNITS), np.zeros(len(languages), np.float32))
    values = [model.forward.table, model.forward.recurrent, model.backward.table, model.backward.recurrent,
              model.output, model.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        slopes = _slopes(model, windows[chosen], labels[chosen])
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (
                np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    codes = np.ascontiguousarray(windows.T)
    length, count = codes.shape
    order = {0: range(length), 1: range(length - 1, -1, -1)}
    states, kept = np.zeros((length, 2 * UNITS, count), np.float32), {0: [], 1: []}
    for side, direction in enumerate((model.forward, model.backward)):
        h = np.zeros((UNITS, count), np.float32)
        for t in order[side]:
            before = h
            h, gates, new, carried = direction.step(codes[t], h)
            kept[side].append((t, before, gates, new, carried))
            states[t, side * UNITS:(side + 1) * UNITS] = h
    scores = np.exp(np.matmul(model.output, states) + model.bias[:, None])
    scores /= scores.sum(axis=1, keepdims=True)
    scores[:, labels, np.arange(count)] -= 1
    weight = LETTER_BYTES[codes].astype(np.float32)
    scores *= (weight / max(weight.sum(), 1))[:, None, :]
    output = np.einsum("tln,thn->lh", scores, states)
    back = np.matmul(model.output.T, scores)
    slopes = []
    for side, direction in enumerate((model.forward, model.backward)):
        table, recurrent = np.zeros_like(direction.table), np.zeros_like(direction.recurrent)
        carry = np.zeros((UNITS, count), np.float32)
        for t, before, gates, new, carried in reversed(kept[side]):
            update, reset = gates[:UNITS], gates[UNITS:]
            carry = carry + back[t, side * UNITS:(side + 1) * UNITS]
            d_new = carry * (1 - update) * (1 - new * new)
            # The gates are 0.5 + 0.5 tanh, whose slope is 2 g (1 - g).
            d_update = carry * (before - new) * 2 * update * (1 - update)
            d_reset = d_new * carried[2 * UNITS:] * 2 * reset * (1 - reset)
            inputs = np.concatenate([d_update, d_reset, d_new])
            through = np.concatenate([d_update, d_reset, d_new * reset])
            for row in range(3 * UNITS):
                table[row] += np.bincount(codes[t], inputs[row], 256)
            recurrent += through @ before.T
            carry = carry * update + direction.recurrent.T @ through
        slopes += [table, recurrent]
    return [*slopes, output, scores.sum(axis=(0, 2))]


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       order_col: str = "doc_id") -> LanguageModel | None:
    """Train on a bounded sample of labelled documents; None if there are none.

    At most ``SAMPLE_PER_LANGUAGE`` documents of each language are drawn, by a
    hash of ``order_col``, so rare languages are learned too.
    ``SAMPLE_WINDOWS`` evenly spaced windows of each reach the training,
    whatever the size of the corpus.
    """
    text, size = F.col(f"`{text_col}`"), F.length(f"`{text_col}`")
    starts = [F.floor(size * (i / SAMPLE_WINDOWS)).cast("int") + 1 for i in range(SAMPLE_WINDOWS)]
    parts = F.array(*[F.substring(text, start, F.lit(WINDOW)) for start in starts])
    known = labelled.filter(F.col(f"`{lang_col}`").isNotNull()).select(
        F.col(f"`{order_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"),
        F.when(size > 0, parts).otherwise(F.array()).alias("parts"))
    rows = sorted(drawn_of_each(known, "lang", SAMPLE_PER_LANGUAGE).collect(), key=lambda r: (r["id"] or 0, r["lang"], r["parts"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    pairs = [(part.encode()[:WINDOW].ljust(WINDOW), languages.index(r["lang"]))
             for r in rows for part in r["parts"] if part]
    windows = np.frombuffer(b"".join(p[0] for p in pairs), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([p[1] for p in pairs]), languages)


def _has_letter(data: bytes) -> bool:
    return bool(ASCII_LETTER.search(data)) or (not data.isascii() and any(map(str.isalpha, data.decode())))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(id, text_hash, lang_pred, score)`` for every row of ``docs``, read to the end.

    ``score`` is the mean probability of the language over the letters of
    the text. A text that is NULL or has no letter is ``und`` with score 0,
    and so is every text without a model.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                texts = list(text_bytes(part.column("text")))
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if model:
                    shares = model.documents(texts)[0]
                    for i, best in enumerate(shares.argmax(axis=1).tolist()):
                        if _has_letter(texts[i]):
                            names[i], scores[i] = model.languages[best], min(float(shares[i, best]), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(names), pa.array(scores, pa.float64())],
                    names=["id", "text_hash", "lang_pred", "score"])

    base = packed(docs, id_col, text_col, []).select(F.col("id").cast("long").alias("id"), "text_hash", "text")
    return base.mapInArrow(identify, "id long, text_hash long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that are in no language, by ``model`` or one learned from ``docs``.

    A text goes if it is NULL or has no letter, or if the model is unsure of
    what language its letters are in, window by window. The fewer letters, the
    less doubt counts, so short texts stay, and so do those in several
    languages. If no model is given and no document names its language, only
    texts without letters go. Repeated rows are judged alike.
    """
    model = model or fit_language_model(docs)
    if model is None:
        return docs.filter(F.col(f"`{text_col}`").rlike(r"\p{L}"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                texts = list(text_bytes(part.column(text_col)))
                _, clarity, letters = model.documents(texts)
                clear = clarity + SPREAD / np.sqrt(np.maximum(letters, 1)) >= CLARITY
                yield part.filter(pa.array([bool(c) and _has_letter(t) for c, t in zip(clear, texts)]))

    return docs.mapInArrow(kept, docs.schema)
