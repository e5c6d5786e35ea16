"""Mixing of sources to target weights.

The words of each source are laid end to end and cut into blocks of fixed
length. The mix is a sequence of slots, grouped into output shards. Every
shard draws how many of its slots each source gets, from the slots that the
sources still have to give, so totals stay on target; the slots of a source are
numbered through all shards, and a pseudorandom permutation per source and
pass turns those numbers into block indexes. So each block is used before any
is used again, and slots and blocks meet in a join on the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .texts import WORD_PATTERN, mix, packed, same_row

BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
# Shards that draw from the same slots, one after the other.
POOL_SHARDS = 1000
# Documents of a source are numbered in this many independent runs.
RUNS = 4096


def target_sizes(sizes: dict, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3) -> dict:
    """How many words of each source the mix should hold.

    Sources are sorted by code point, NULL last, and take ``weights`` in turn.
    Together they share the sum of all sizes by weight. A target stops at
    ``max_repeats`` times the source's size, and what that leaves over is
    shared again by weight among the others, until no target is above.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets: dict = {}
    left, open_ = float(sum(sizes.values())), order
    while open_:
        total = sum(weight[name] for name in open_)
        full = [name for name in open_ if left * weight[name] / total > max_repeats * sizes[name]]
        if not full:
            return targets | {name: left * weight[name] / total for name in open_}
        targets |= {name: float(max_repeats * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_ = [name for name in open_ if name not in targets]
    return targets


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
             block_words: int = BLOCK_WORDS, seed: int = 1, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each part of each document.

    One row per row of ``docs``: ``id``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` (see :func:`target_sizes`), ``taken`` (words
    the mix takes, repeats counted) and ``parts``, an array of (first, last,
    times): the words first..last, counted from 0, are taken that many times.

    The table of sources, one row each, is gathered to compute the targets.
    Reruns agree. NULL and empty texts have size 0 and are never taken; a
    NULL source is a source of its own; repeated rows are mixed as so many
    documents and share their figures evenly only if equal in position.
    """
    spark = docs.sparkSession
    sized = materialize(
        packed(docs.withColumn("_source", F.col(f"`{source_col}`").cast("string")), id_col, text_col, [])
        .select("id", "text_hash", F.col("row._source").alias("source"),
                F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")), "sizes")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(totals, weights, max_repeats)
    blocks = {name: -(-size // block_words) for name, size in totals.items()}
    slots = {name: min(round(targets[name] * blocks[name] / size), max_repeats * blocks[name]) if size else 0
             for name, size in totals.items()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sources = spark.createDataFrame(
        [(i, name, totals[name], targets[name], blocks[name]) for i, name in enumerate(names)],
        "source_no int, source string, source_size long, target double, n_blocks long")
    placed = _placed(sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop("source"))
    # The blocks grow with the corpus but take little room on disk, by which the planner would broadcast millions of them.
    used = materialize(_used_blocks(_slots(spark, [slots[name] for name in names], seed), sources, max_repeats, seed),
                       "used-blocks").hint("merge")

    first_block, last_block = (F.floor(x / block_words) for x in (F.col("start"), F.col("start") + F.col("size") - 1))
    pieces = placed.filter("size > 0").select(
        "source_no", "id", "text_hash", "start", "size", F.explode(F.sequence(first_block, last_block)).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("first")
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - 1
    parts = (pieces.join(used, ["source_no", "block"])
             .select("source_no", "start", "id", "text_hash", first, last.alias("last"), "times")
             .groupBy("source_no", "start", "id", "text_hash")
             .agg(F.sum((F.col("last") - F.col("first") + 1) * F.col("times")).alias("taken"),
                  F.sort_array(F.collect_list(F.struct("first", "last", "times"))).alias("parts"))
             .select("source_no", "start", "taken", "parts"))
    # A document with words starts where no other one of its source starts.
    key = F.when(F.col("size") > 0, F.col("start")).otherwise(-1 - F.pmod(F.col("text_hash"), F.lit(RUNS)))
    return (placed.withColumn("start", key).join(parts, ["source_no", "start"], "left")
            .select("id", "text_hash", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "parts"))


def _placed(sized: DataFrame) -> DataFrame:
    """Add ``start``: how many words of the source lie before the document.

    Running sums are taken within many runs per source, then over the runs,
    so a source that holds most of the corpus is not summed in one task.
    """
    runs = sized.withColumn("run", F.pmod(F.xxhash64("id", "text_hash"), F.lit(RUNS)))
    before = (Window.partitionBy("source_no", "run").orderBy("id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = runs.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = (runs.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
             .select("source_no", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base")))
    return (within.join(bases, ["source_no", "run"]).withColumn("start", F.col("base") + F.col("within"))
            .drop("base", "within", "run"))


def _slots(spark, slots: list[int], seed: int) -> DataFrame:
    """``(source_no, slot)``: the slots of each source, numbered through all shards.

    Each shard draws its source counts from a multinomial without replacement:
    what one shard takes of a source, later ones can't take again. Long mixes
    are first cut into pools that have their even share of every source.
    """
    pools = -(-sum(slots) // (SHARD_BLOCKS * POOL_SHARDS))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool in batch.column("id").to_pylist():
                rng = np.random.default_rng([seed, pool])
                left = np.array([n * (pool + 1) // pools - n * pool // pools for n in slots], np.int64)
                shard = 2 * POOL_SHARDS * pool
                while left.any():
                    counts = rng.multivariate_hypergeometric(left, min(SHARD_BLOCKS, left.sum()), method="marginals")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(counts), shard)), pa.array(np.arange(len(counts), dtype=np.int32)),
                         pa.array(counts)], names=["shard", "source_no", "slots"])
                    left, shard = left - counts, shard + 1

    drawn = spark.range(pools).mapInArrow(draw, "shard long, source_no int, slots long")
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0))).filter("slots > 0")
    # Dealt out anew first: otherwise all slots of a source would be made in the task that numbered them.
    return (numbered.repartition("shard", "source_no")
            .select("source_no", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)).alias("slot")))


def _used_blocks(slots: DataFrame, sources: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """``(source_no, block, times)``: how often the slots use each block."""
    # The planner takes generated rows for few and would gather and broadcast the slots, which grow
    # with the corpus. The sources are one row each.
    return (slots.join(F.broadcast(sources), "source_no").filter(F.col("slot") < max_repeats * F.col("n_blocks"))
            .select("source_no", _permuted("slot", "n_blocks", "source_no", seed).alias("block"))
            .groupBy("source_no", "block").agg(F.count("*").alias("times")))


def _permuted(slot: str, n_blocks: str, source_no: str, seed: int):
    """Block index of a slot: a permutation of the source's blocks, another one in each pass."""
    @F.pandas_udf("long")
    def permute(slots: pd.Series, counts: pd.Series, sources: pd.Series) -> pd.Series:
        count = counts.to_numpy(np.uint64)
        passes, at = np.divmod(slots.to_numpy(np.uint64), count)
        key = mix(sources.to_numpy(np.uint64) * np.uint64(1_000_003) + passes + np.uint64(seed << 40))
        return pd.Series(permuted_index(at, count, key).view(np.int64))

    return permute(F.col(slot), F.col(n_blocks), F.col(source_no))


def permuted_index(at: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Keyed permutation of 0..count-1, element by element.

    A Feistel network permutes the next power of four; results outside the
    range go through it again until they fall inside.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(count, 2))) + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = at.copy(), np.arange(len(at))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for step in range(4):
            left, right = right, left ^ (mix(right ^ (k + np.uint64(step))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= count[todo]]
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document whose blocks are all taken once comes back whole; one whose
    blocks are taken more often comes back as often, each time with the words
    taken in that pass; words that are not taken are left out. An integer
    column ``n_chars`` is brought up to date. See :func:`plan_mix`.
    """
    plan = plan_mix(docs, weights, max_repeats, block_words, seed, id_col, text_col, source_col)
    # Rows that repeat an id and a text all take the parts of the same one of them.
    plan = plan.filter("taken > 0").groupBy("id", "text_hash").agg(F.min("size").alias("size"), F.min("parts").alias("parts"))
    base = packed(docs, id_col, text_col, [])
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.array_max(F.col("parts.times")))).alias("copy")
    met = (base.join(plan, same_row(base, plan)).select("row", "text", "size", "parts", copies)
           .select("row", "text", "size", F.filter("parts", lambda p: p["times"] >= F.col("copy")).alias("parts")))
    whole = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1) == F.col("size")
    cut = met.select("row", F.when(whole, F.col("text")).otherwise(_cut("text", "parts")).alias("text"))
    return cut.select(*[F.col("text").alias(c) if c == text_col else
                        F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else
                        F.col(f"row.`{c}`").alias(c) for c in docs.columns])


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
    """The words first..last of every part, with what stands between them; parts are joined by a line feed."""
    word = regex.compile(WORD_PATTERN)
    out = []
    for text, ranges in zip(texts, parts):
        spans = [m.span() for m in word.finditer(text)]
        runs: list[list[int]] = []
        for part in ranges:
            if runs and part["first"] == runs[-1][1] + 1:
                runs[-1][1] = part["last"]
            else:
                runs.append([part["first"], part["last"]])
        out.append("\n".join(text[spans[a][0]:spans[b][1]] for a, b in runs))
    return pd.Series(out, dtype=object)
