"""Bounded training samples and vocabularies for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import packed, text_bytes

# Labelled documents that a classifier learns from, for each value of its label.
SAMPLE_PER_LABEL = 3000


def drawn(rows: DataFrame, most: int, id_col: str = "id") -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes of their id.

    The rows are counted first, and only as many as are needed, with a
    margin, enter the sort, so tasks send few rows however many there are.
    """
    count = rows.count()
    share = min(1.0, (most + 10 * most**0.5 + 20) / max(count, 1))
    draw = F.xxhash64(F.col(id_col))
    return rows.filter(F.pmod(draw, F.lit(2**40)) <= int(share * 2**40)).orderBy(draw, id_col).limit(most)


def drawn_of_each(rows: DataFrame, column: str, most: int, id_col: str = "id") -> DataFrame:
    """At most ``most`` rows for each value of ``column``, drawn like those of :func:`drawn`."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).count().collect()
    if not counts:
        return rows.limit(0)
    ends = [(r[column], int(min(1.0, (most + 10 * most**0.5 + 20) / r["count"]) * 2**40)) for r in counts]
    end = F.element_at(F.create_map(*[c for value, limit in ends for c in (F.lit(value), F.lit(limit).cast("long"))]), F.col(column))
    draw = F.xxhash64(F.col(id_col))
    place = F.row_number().over(Window.partitionBy(column).orderBy(draw, id_col))
    return rows.filter(F.pmod(draw, F.lit(2**40)) <= end).withColumn("_place", place).filter(
        F.col("_place") <= most).drop("_place")


def sample_features(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[bytes], np.ndarray],
                    per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, *labels, features)`` of at most ``per_label`` documents for each value 0 and 1 of ``label``.

    The documents are drawn by a hash of their id. Rows without an id or a
    label are left out.
    """
    known = labels.filter(F.col(label).isNotNull()).withColumnRenamed(id_col, "id").dropDuplicates(["id"])
    chosen = None
    for value in (0, 1):
        part = drawn(known.filter(F.col(label) == value), per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = packed(docs, id_col, text_col, []).select("id", "text").join(chosen, "id")
    columns = [c for c in chosen.columns if c != "id"]
    schema = ", ".join(["id long", *(f"`{c}` int" for c in columns), "features array<long>"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(data).view(np.int64) for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), *(batch.column(c).cast(pa.int32()) for c in columns),
                 pa.array(found, pa.list_(pa.int64()))], names=["id", *columns, "features"])

    return materialize(texts.mapInArrow(extract, schema), "training-sample")


def informative_features(sample: DataFrame, label: str, most: int, least_documents: int = 3) -> np.ndarray:
    """The ``most`` features whose presence differs most between the two values of ``label``, sorted."""
    sizes = {r[label]: r["count"] for r in sample.groupBy(label).count().collect()}
    one, zero = sizes.get(1, 0), sizes.get(0, 0)
    if not one or not zero:
        return np.empty(0, np.uint64)
    share_one, share_zero = F.col("ones") / one, (F.col("found") - F.col("ones")) / zero
    share = (F.col("found") + 3) / (one + zero + 6)  # a few chance finds weigh less
    gap = F.abs(share_one - share_zero) / F.sqrt(share * (1 - share) + 1e-6)
    rows = (sample.select(label, F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.count("*").alias("found"), F.sum(label).alias("ones")).filter(F.col("found") >= least_documents)
            .orderBy(gap.desc(), "feature").limit(most).select("feature").collect())
    return np.sort(np.array([r["feature"] for r in rows], np.int64).view(np.uint64))


def known_positions(found: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``vocabulary`` of those features that it holds."""
    if not len(vocabulary) or not len(found):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    return at[vocabulary[at] == found]


def sample_matrix(sample: DataFrame, vocabulary: np.ndarray, labels: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each sampled document its positions in the vocabulary, and the labels as a matrix."""
    words = sorted(np.asarray(vocabulary).view(np.int64).tolist())
    known = F.array_intersect("features", F.lit(words).cast("array<long>")) if words else F.array().cast("array<long>")
    rows = sample.select("id", *labels, known.alias("known")).orderBy("id").collect()
    found = [np.unique(known_positions(np.array(r["known"], np.int64).view(np.uint64), vocabulary)) for r in rows]
    return found, np.array([[r[c] or 0 for c in labels] for r in rows], np.int64).reshape(len(rows), len(labels))
