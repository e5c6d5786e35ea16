"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Each turn becomes an id, and the ids stand side by side in columns, one per
position. One ROLLUP over these columns aggregates all prefixes together.
Conversations longer than the columns go on in further blocks of columns, each
keyed by the node that the block before ended in. A node's id is a running hash
of the turns up to it, so all blocks are rolled up in one job, however long the
longest conversation is.

A second ROLLUP sums over subtrees. For this, each node belongs to its smallest
conversation. A word that a conversation repeats from a node of another one is
saved, and a leaf counts for the conversation it belongs to, so sums over the
members of a node are sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import WORD_PATTERN

COLUMNS = 8
# Conversations that end in one node are listed in ranges of so many ids.
IDS_LISTED = 1 << 16
NAMES = [f"t{i}" for i in range(1, COLUMNS + 1)]


def _hashes(depth: Column, turn_id: Column) -> list[Column]:
    """Two hashes of a turn at its place; a node's id joins those of all turns up to it by XOR."""
    return [F.xxhash64(depth, turn_id), F.xxhash64(turn_id, depth)]


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, depth, id, words, a, b, last)``: each conversation's way through the trie, from the root at depth 0."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    told = turns.filter("conv_id IS NOT NULL").select(
        conv_id, "turn", F.md5(F.concat(F.md5(role), F.md5(text))).alias("id"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    told = told.select("conv_id", F.row_number().over(order).alias("depth"), "id", "words")
    ids = told.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id IS NOT NULL").select(conv_id))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit("").alias("id"), F.lit(0).cast("long").alias("words"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    a, b = (F.bit_xor(h).over(along.rowsBetween(Window.unboundedPreceding, 0)) for h in _hashes(F.col("depth"), F.col("id")))
    return told.unionByName(starts).select("*", a.alias("a"), b.alias("b"), F.lead("depth").over(along).isNull().alias("last"))


def _name(a: Column, b: Column) -> Column:
    return F.concat_ws("_", a, b)


def _in_columns(steps: DataFrame, *more: Column) -> DataFrame:
    """A row per conversation and block of columns. ``i`` is a step's column; the root stands before the first one."""
    block = F.greatest(F.floor((F.col("depth") - 1) / COLUMNS), F.lit(0)).cast("int")
    placed = steps.withColumn("block", block).withColumn("i", F.col("depth") - F.col("block") * COLUMNS)
    return placed.groupBy("conv_id", "block").agg(*more)


def _at(i: int, value: Column | str) -> Column:
    return F.max(F.when(F.col("i") == i, F.col(value) if isinstance(value, str) else value))


def _rolled_up(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """``aggregates`` for every node: the prefixes of each block's columns, with their ``depth`` and ``node``."""
    kept = F.lit(COLUMNS) - sum(F.grouping(name).cast("int") for name in NAMES)
    grouped = rows.rollup("key", *NAMES).agg(F.grouping("key").alias("all"), kept.alias("i"), *aggregates)
    # A block's first node is the last one of the block before, and a conversation that ends early has no further ones.
    real = (F.col("i") == 0) & (F.col("key.block") == 0) | _pick(1, *NAMES).isNotNull()
    first = F.col("key.block") * COLUMNS

    def node(length: Column) -> Column:
        turns = [[F.when(length > i, h).otherwise(0) for h in _hashes(first + i + 1, F.col(name))]
                 for i, name in enumerate(NAMES)]
        return _name(*[reduce(Column.bitwiseXOR, hashes, F.col(f"key.{side}")) for side, hashes in zip("ab", zip(*turns))])

    return (grouped.filter((F.col("all") == 0) & real).drop("all")
            .withColumns({"depth": (first + F.col("i")).cast("long"), "node": node(F.col("i")),
                          "parent": F.when(F.col("i") > 0, node(F.col("i") - 1))}))


def _pick(start: int, *names: str) -> Column:
    """The value of the column that belongs to a grouping's last position."""
    return F.coalesce(*[F.when(F.col("i") == i, F.col(name)) for i, name in enumerate(names, start)])


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; its other columns
    are ignored. Turns are ordered by ``turn``, NULL first, equal ones by a hash
    of role and text; a repeated row is a further turn. A NULL role or text is
    empty. Rows without ``conv_id`` belong to no conversation. ``conversations``
    may name further ones by ``conv_id``, which have no turns. Without any
    conversation the result is empty.

    Returns ``node`` and ``parent`` (ids; the root's parent is NULL), ``conv_id``
    (the smallest that begins this way), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that are
    stored once instead of once per conversation, in the node's subtree) and
    ``ends_sha256`` (of the ids, in order and joined by commas, of the
    conversations that end here).
    """
    steps = materialize(_steps(turns, conversations), "turns")
    before = [F.when(F.col("depth") == 0, F.col(side)).otherwise(F.col(side).bitwiseXOR(h))
              for side, h in zip("ab", _hashes(F.col("depth"), F.col("id")))]
    key = F.struct("block", *[F.max(F.when(F.col("i") <= 1, h)).alias(side) for side, h in zip("ab", before)]).alias("key")
    wide = materialize(_in_columns(steps, key, *[_at(i, "id").alias(name) for i, name in enumerate(NAMES, 1)]), "turn-columns")
    nodes = materialize(_rolled_up(wide, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                        .select("node", "parent", "depth", "conv_id", "n_convs"), "trie-nodes")

    below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = materialize(nodes.join(below, "node", "left").join(above, "parent", "left")
                        .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-edges")
    return (nodes.join(_subtrees(steps, wide, nodes), "node")
            .join(_digests(steps.filter("last").select(_name(F.col("a"), F.col("b")).alias("node"), "conv_id")), "node", "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def _subtrees(steps: DataFrame, wide: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` of every node's subtree."""
    owned = nodes.select("node", "conv_id", (F.col("n_children") == 0).alias("leaf"))
    ways = (steps.select("conv_id", "depth", "words", _name(F.col("a"), F.col("b")).alias("node"))
            .join(owned, ["node", "conv_id"], "left"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    ways = ways.select("conv_id", "depth", F.max(F.coalesce("leaf", F.lit(False)).cast("long")).over(onward).alias("leaf"),
                       F.sum(F.when(F.col("leaf").isNull(), F.col("words")).otherwise(0)).over(onward).alias("saved"))
    names = [f"s{i}" for i in range(COLUMNS + 1)]
    sums = _in_columns(ways, F.max("leaf").alias("leaf"), *[_at(i, "saved").alias(name) for i, name in enumerate(names)])
    both = wide.join(sums, ["conv_id", "block"])
    return (_rolled_up(both, F.sum("leaf").alias("n_leaves"), *[F.sum(name).alias(name) for name in names])
            .select("node", "n_leaves", _pick(0, *names).alias("saved_tokens")))


def _digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of the conversations that end in each node.

    Ids are first joined in ranges, so that no task sorts all that end in one
    node; the digest then reads the ranges in order, one at a time.
    """
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_LISTED).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            found = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
                if at == node:
                    sha.update(b",")
                else:
                    if sha:
                        found.append((node, sha.hexdigest()))
                    node, sha = at, hashlib.sha256()
                sha.update(ids.as_py().encode())
            yield _digest_rows(found)
        if sha:
            yield _digest_rows([(node, sha.hexdigest())])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)],
                                      names=["node", "ends_sha256"])
