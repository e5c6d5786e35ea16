"""Helpers that the text operators share: words, their hashes, result columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROWS_AT_A_TIME = 256


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, NULL as empty, a few rows in Python at a time."""
    raw = column.cast(pa.large_binary())
    for start in range(0, len(raw), ROWS_AT_A_TIME):
        for value in raw.slice(start, ROWS_AT_A_TIME).to_pylist():
            yield value or b""


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, A-Z lower-cased, in order."""
    words = data.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    runs = np.full(count, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    return mix(runs)


def packed(docs: DataFrame, id_col: str, text_col: str, results: list[str]) -> DataFrame:
    """``row`` (every column but the text and those a result replaces), ``id``, ``text``, ``text_hash``.

    The columns of the input travel inside ``row``, so their names never meet
    those an operator works with. ``id`` and ``text_hash`` together name a
    row; rows equal in both are copies and get equal results.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *results)]
    return docs.select(F.struct(*keep).alias("row"), F.col(f"`{id_col}`").alias("id"),
                       text.alias("text"), F.xxhash64(text).alias("text_hash"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``id`` and ``text_hash``, a NULL id matching a NULL id."""
    return left["id"].eqNullSafe(right["id"]) & (left["text_hash"] == right["text_hash"])
