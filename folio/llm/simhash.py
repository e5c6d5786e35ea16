"""SimHash fingerprints and the search for all fingerprints within a Hamming radius.

Every run of words votes with its hash on each bit of the fingerprint, as
often as it occurs, and the sign of the sum is the bit. Similar texts get
fingerprints that differ in few bits. For the search a fingerprint is cut into
blocks, half as many as the radius plus one: two fingerprints within the radius
differ in at most one bit of some block, so a table per block finds them all by
equality with the block or with one of its bits turned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import mix, packed, shingle_hashes, text_bytes, word_hashes

BITS = 256
# One changed word in a text of 300 moves about 12 bits.
RADIUS = 15
BLOCKS = (RADIUS + 1) // 2
TERM_WORDS = 3
LANES = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

COLUMNS = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
EDGES = ", part int, first boolean, text string"


def fingerprint(data: bytes) -> np.ndarray:
    """The packed bits of a text's fingerprint; all 0 for a text without words."""
    terms = shingle_hashes(word_hashes(data), TERM_WORDS)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(terms), 4096):
        part = mix(terms[start:start + 4096, None] ^ LANES)
        votes += np.unpackbits(part.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(terms))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of bits on which two fingerprints agree."""
    return 1 - int(np.bitwise_count(a ^ b).sum()) / BITS


def _row(id_, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    """Results for a text, given its successor; the edited text ends as the successor begins."""
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    changed = fingerprint(edited)
    return (id_, len(text), hashlib.sha256(edited).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(),
            likeness(own, changed), likeness(own, other), None, None, None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(),
             pa.int32(), pa.bool_(), pa.string()]
    names = [c.split()[0] for c in (COLUMNS + EDGES).split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    for id_, data in zip(batch.column("id").to_pylist(), text_bytes(batch.column("text"))):
        yield id_, data.decode("utf-8", "replace"), fingerprint(data)


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose successor is in the same partition, and the texts at both of its ends."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for now in _texts(batch):
            if last is None:
                rows.append((now[0], *[None] * 6, part, True, now[1]))
            else:
                rows.append(_row(*last, *now[1:]))
            last = now
        if rows:
            yield _batch(rows)
    if last is not None:
        yield _batch([(last[0], *[None] * 6, part, False, last[1])])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited form replaces the last half of the text's characters by the
    first as many of the next document, in descending order of id; the last
    document is followed by the first. One row per row of ``docs``: ``id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``
    (hexadecimal), ``near_edited`` and ``near_next``, the shares of bits that
    agree with the edited form and with the next document.

    A NULL text is an empty one. Rows with a NULL id come last; rows with
    equal ids are ordered by a hash of their text.
    """
    base = packed(docs, id_col, text_col, []).select(F.col("id").cast("long").alias("id"), "text_hash", "text")
    order = [F.col("id").desc(), F.col("text_hash")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = base.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "text")
    found = materialize(ranged.mapInArrow(_within, COLUMNS + EDGES), "fingerprints")

    # One text stands at each end of a partition; a partition's last document is followed by the next one's first.
    ends = found.filter("part IS NOT NULL")
    heads = ends.filter("first").select("part", F.col("text").alias("next_text"))
    ring = Window.orderBy("part")
    after = heads.select("part", F.lead("part").over(ring).alias("next_part"),
                         F.first("part").over(ring).alias("start"))
    after = after.select("part", F.coalesce("next_part", "start").alias("next_part"))
    heads = heads.withColumnRenamed("part", "next_part")
    pairs = (ends.filter("NOT first").select("id", "part", "text").join(after, "part").join(heads, "next_part")
             .select("id", "text", "next_text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_row(*now, following.decode(), fingerprint(following))
                    for now, following in zip(_texts(batch), text_bytes(batch.column("next_text")))]
            if rows:
                yield _batch(rows)

    columns = [c.split()[0] for c in COLUMNS.split(", ")]
    return (found.filter("part IS NULL").select(*columns)
            .unionByName(pairs.mapInArrow(link, COLUMNS + EDGES).select(*columns)))


def _blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint as numbers."""
    width = BITS // 4 // BLOCKS
    return F.array(*[F.conv(F.substring(fingerprint, 1 + i * width, width), 16, 10).cast("long") for i in range(BLOCKS)])


def find_within_radius(queries: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """For each distinct ``fingerprint`` of ``queries`` those of ``fingerprints`` within ``RADIUS`` bits.

    Returns ``(fingerprint, other, copies)``, where ``copies`` counts the rows
    that have the fingerprint ``other``. Equal fingerprints are compared once.
    The block tables hold only a block and the fingerprint's number; the bits
    are compared for the pairs that meet.
    """
    # The numbers are written, so they stay the same in every later read.
    others = materialize(fingerprints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
                         .withColumn("other_no", F.monotonically_increasing_id()), "distinct-fingerprints")
    asked = materialize(queries.select("fingerprint").distinct().withColumn("no", F.monotonically_increasing_id()),
                        "asked-fingerprints")
    table = others.select("other_no", F.posexplode(_blocks("fingerprint")).alias("at", "block"))
    turned = F.array(*[F.lit(bit).cast("long") for bit in (0, *(1 << i for i in range(BITS // BLOCKS)))])
    keys = (asked.select("no", F.posexplode(_blocks("fingerprint")).alias("at", "block"))
            .select("no", "at", "block", F.explode(turned).alias("turned"))
            .select("no", "at", F.col("block").bitwiseXOR(F.col("turned")).alias("block")))
    # Each asked fingerprint has hundreds of rows here; written, their size is known to the join.
    met = materialize(keys, "asked-blocks").join(table, ["at", "block"]).select("no", "other_no").distinct()
    pairs = (met.join(asked, "no").join(others.withColumnRenamed("fingerprint", "other"), "other_no"))
    differ = F.zip_with(_blocks("fingerprint"), _blocks("other"), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    near = F.aggregate(differ, F.lit(0), lambda total, bits: total + bits) <= RADIUS
    return pairs.filter(near).select("fingerprint", "other", "copies")


def count_within_radius(queries: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """``(fingerprint, n_within)``: how many rows :func:`find_within_radius` finds."""
    return find_within_radius(queries, fingerprints).groupBy("fingerprint").agg(F.sum("copies").alias("n_within"))
