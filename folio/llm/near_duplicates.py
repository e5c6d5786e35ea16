"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles. Documents with equal sets are folded
into one first. The others get a signature of minwise tokens, and several
independent trees branch them: a node picks one or two positions of the
signature, one over the wanted similarity on average, and its documents
part by the tokens they hold there. Nodes that stay large branch again on
other positions, so a passage that thousands of documents quote separates
within a few levels, while true near copies keep meeting. Small nodes are
compared exhaustively on the signatures, and whatever these estimates connect,
with a margin for their error, becomes a family.

Each document then goes to its family once, and the family is compared on the
whole shingle sets. Only links that join two groups leave a comparison, so what
it passes on never exceeds its documents, however many pairs are alike or miss
the similarity by little. Families too large for one comparison are cut into
blocks; then every document outside the family's largest group is compared with
all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..session import materialize
from .texts import WORD_PATTERN, mix, packed, shingle_hashes, text_bytes, word_hashes

POSITIONS = 128
TREES = 10
MAX_DEPTH = 6
SMALL_NODE = 2500
ANCHORS = 64
# Four standard deviations of a similarity estimated from the signature.
MARGIN = 0.15
# Shingles that are compared at a time.
BLOCK_SHINGLES = 1 << 20
# Up to so many rows, of 40 bytes each, the members of families are sent to the texts; beyond, both are shuffled.
SENT_ROWS = 500_000

_rng = np.random.default_rng(20240229)
MULTIPLY = _rng.integers(1, 2**31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
ADD = _rng.integers(0, 2**32, POSITIONS, dtype=np.uint32)

SKETCH = "id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary"


def group_near_duplicates(docs: DataFrame, similarity: float = 0.75, width: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are compared as sets of ``width``-word shingles with A-Z
    lower-cased; a shorter text is one shingle. Two documents are linked when
    their Jaccard similarity is at least ``similarity``. ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks that document.

    A text that is NULL or has no word has an empty set, is linked with
    nothing and stays. So does a row with a NULL id, which gets a NULL
    component. Rows that repeat an id and a text get equal results; different
    texts of one id are documents of their own.
    """
    found = _grouped(packed(docs, id_col, text_col, []), similarity, width)
    return found.select("id", "n_shingles", F.coalesce("first.id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame, similarity: float = 0.75, width: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group that :func:`group_near_duplicates` finds.

    It is the one with the smallest id; of several texts of that id the one with
    the lowest hash, and of equal rows any. Rows with a NULL id or text, or
    without words, stay.
    """
    given = [F.col(f"`{c}`").isNotNull() for c in (id_col, text_col)]
    base = packed(docs.filter(given[0] & given[1]), id_col, text_col, [])
    gone = _grouped(base, similarity, width).filter("id != first.id OR text_hash != first.text_hash")
    row = ["id", "text_hash"]
    left = base.join(gone.select(*row).distinct(), row, "left_anti")
    copy = F.row_number().over(Window.partitionBy(*row).orderBy(F.lit(1)))
    left = left.withColumn("copy", copy).filter((F.col("copy") == 1) | ~F.col("text").rlike(WORD_PATTERN))
    return left.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns]).unionByName(
        docs.filter(~(given[0] & given[1])))


def _grouped(base: DataFrame, similarity: float, width: int) -> DataFrame:
    """``(id, text_hash, n_shingles, first)`` for every row; ``first`` is the group's first ``(id, text_hash)``.

    ``first`` is NULL for a row with a NULL id or an empty set.
    """
    given = base.select(F.col("id").cast("long").alias("id"), "text_hash", "text")
    sketches = materialize(given.mapInArrow(lambda batches: _sketch(batches, width), SKETCH), "sketches")
    sets = sketches.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min(F.struct("id", "text_hash")).alias("first"), F.min("signature").alias("signature"),
        F.max("n_shingles").alias("n_shingles"))
    # The numbers are written, so they stay the same in every later read.
    sets = materialize(sets.withColumn("vertex", F.monotonically_increasing_id()), "shingle-sets")
    groups = _linked(sets, given, similarity, width)
    placed = sets.join(groups, "vertex", "left").select(
        "set_a", "set_b", "first", F.coalesce("component", "vertex").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    named = placed.drop("first").join(firsts, "component").select("set_a", "set_b", "first")
    in_group = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("first"))
    return sketches.join(named, ["set_a", "set_b"], "left").select("id", "text_hash", "n_shingles", in_group.alias("first"))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, signatures = [], [], [], []
        for data in text_bytes(batch.column("text")):
            shingles = np.unique(shingle_hashes(word_hashes(data), width))
            sizes.append(len(shingles))
            low.append(np.bitwise_xor.reduce(shingles))
            high.append(mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64))
            signatures.append(_signature(shingles).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), pa.array(signatures, pa.binary())],
            names=["id", "text_hash", "n_shingles", "set_a", "set_b", "signature"])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """At each position the smallest shingle under that position's order."""
    signature = np.full(POSITIONS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        ordered = MULTIPLY[:, None] * short[None, start:start + 1024] + ADD[:, None]
        np.minimum(signature, ordered.min(axis=1), out=signature)
    return signature


def _children(nodes: np.ndarray, signatures: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes that each (node, signature) row falls into, and the row of each.

    A node always picks one position and a second one often enough to make
    1 / similarity on average, so two documents at the wanted similarity are
    expected to share at least one child.
    """
    seeds = mix(nodes ^ np.uint64(0xA0761D6478BD642F))
    rows = np.arange(len(nodes))
    first = seeds % np.uint64(POSITIONS)
    second = (first + np.uint64(1) + (seeds >> np.uint64(20)) % np.uint64(POSITIONS - 1)) % np.uint64(POSITIONS)
    more = rows[(seeds >> np.uint64(40)) % np.uint64(10_000) < np.uint64(round(10_000 * (1 / similarity - 1)))]
    at = np.concatenate([first, second[more]])
    rows = np.concatenate([rows, more])
    tokens = signatures[rows, at.astype(np.int64)].astype(np.uint64)
    return mix(mix(nodes[rows] * np.uint64(POSITIONS) + at) ^ tokens), rows


def _branch(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows (node, id, signature) to rows (node, id), one for each child."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = _matrix(batch.column("signature"))
        nodes = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
        children, rows = _children(nodes, signatures, similarity)
        yield pa.RecordBatch.from_arrays([pa.array(children.view(np.int64)), batch.column("id").take(pa.array(rows))],
                                         names=["node", "id"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, POSITIONS)


def _linked(sets: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """``(vertex, component)`` of all sets that have a link."""
    families = connected_components(_likely_links(sets.select(F.col("vertex").alias("id"), "signature"), similarity))
    members = (families.select("vertex", F.col("component").alias("family"))
               .join(sets.select("vertex", "first", "n_shingles"), "vertex"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
                                          F.count("*").alias("size"))
    members = materialize(members.join(sizes, "family"), "families")

    def compared(rows: DataFrame) -> DataFrame:
        rows = materialize(rows.select("part", "vertex", "label", "first"), "family-parts")
        if rows.count() <= SENT_ROWS:
            rows = F.broadcast(rows)
        rows = (rows.join(texts, (F.col("first.id") == texts["id"]) & (F.col("first.text_hash") == texts["text_hash"]))
                .select("part", "vertex", "label", "text").repartition("part").sortWithinPartitions("part", "vertex"))
        return materialize(rows.mapInArrow(lambda batches: _compare_sets(batches, similarity, width), "a long, b long"),
                           "links")

    links = compared(_blocks(members))
    groups = connected_components(links)
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return groups
    return connected_components(links.unionByName(compared(_block_pairs(large, groups))))


def _blocks(members: DataFrame) -> DataFrame:
    """Families as parts of bounded size: ``part``, ``vertex`` and its ``label``, and what else ``members`` has.

    Each block of a large family also holds the family's anchors, the same few
    documents in all blocks, which tie the blocks together.
    """
    draw = F.xxhash64("vertex", "family")
    own = members.withColumn("block", F.pmod(draw, "blocks"))
    drawn = F.pmod(F.xxhash64("family", "vertex"), F.ceil(F.col("size") / ANCHORS)) == 0
    anchors = members.filter((F.col("blocks") > 1) & drawn).withColumn("block", _each("blocks"))
    return own.unionByName(anchors).withColumns({"part": F.xxhash64("family", "block"), "label": F.col("vertex")})


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _block_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Every document outside its family's largest group with all of the family's blocks, as :func:`_blocks` gives them."""
    placed = (members.join(groups, "vertex", "left").withColumn("label", F.coalesce("component", "vertex"))
              .drop("component"))
    counts = placed.groupBy("family", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    main = counts.groupBy("family").agg(F.max(F.struct("n", "label", "shingles")).alias("main"),
                                        F.sum("shingles").alias("all"))
    rest = F.col("all") - F.col("main.shingles")
    main = main.filter(rest > 0).select("family", F.col("main.label").alias("largest"),
                                        F.ceil(rest / BLOCK_SHINGLES).alias("asking_blocks"))
    placed = materialize(placed.join(main, "family"), "family-groups")
    draw = F.xxhash64("vertex", "family")
    asking = placed.filter("label != largest").withColumns({"from": F.pmod(draw, "asking_blocks"), "to": _each("blocks")})
    asked = placed.withColumn("to", F.pmod(draw, "blocks")).withColumn("from", _each("asking_blocks"))
    return asking.unionByName(asked).withColumn("part", F.xxhash64("family", "from", "to"))


def _likely_links(leaders: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)`` that connect all whose estimated similarity is within the margin, in any node."""
    nodes, large = _nodes(leaders, similarity)
    rows = (nodes.join(leaders, "id").select("node", "id", "signature")
            .repartition("node").sortWithinPartitions("node", "id"))
    links = rows.mapInArrow(lambda batches: _compare_signatures(batches, similarity - MARGIN), "a long, b long")
    if large is not None:
        # Documents that six shared tokens did not part are alike throughout.
        lowest = large.groupBy("node").agg(F.min("id").alias("a"))
        links = links.unionByName(large.join(lowest, "node").select("a", F.col("id").alias("b")))
    return materialize(links, "likely-links")


def _nodes(leaders: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame | None]:
    """Rows ``(node, id)`` of the nodes to compare, and ``(node, id, size)`` of those that stay large, if any."""
    trees = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long")))
    waiting = leaders.select(trees.alias("node"), "id", "signature")
    small, rest = [], None
    for depth in range(1, MAX_DEPTH + 1):
        members = materialize(waiting.mapInArrow(lambda rows: _branch(rows, similarity), "node long, id long"),
                              "tree-level")
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        sized = materialize(members.join(sizes, "node"), "tree-nodes")
        small.append(sized.filter(F.col("size") <= SMALL_NODE).select("node", "id"))
        large = sized.filter(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        if depth == MAX_DEPTH:
            rest = large
        else:
            waiting = large.join(leaders, "id").select("node", "id", "signature")
    members = small[0]
    for more in small[1:]:
        members = members.unionByName(more)
    # Near copies meet in most trees: equal lists of members are compared once.
    nodes = members.groupBy("node").agg(F.sort_array(F.collect_set("id")).alias("ids")).select("ids").distinct()
    return materialize(nodes.select(F.xxhash64("ids").alias("node"), F.explode("ids").alias("id")), "nodes"), rest


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it; only one key's rows are held over."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _compare_signatures(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    wanted = int(np.ceil(least * POSITIONS))
    for group in _groups(batches, "node"):
        # The last byte of each token is enough to compare.
        tokens = np.ascontiguousarray(_matrix(group.column("signature").combine_chunks()).astype(np.uint8))
        ids = group.column("id").to_numpy()
        yield _links(ids, _joining(np.arange(len(ids)), lambda i: _agreeing(tokens, tokens[i]) >= wanted))


def _compare_sets(batches: Iterator[pa.RecordBatch], similarity: float, width: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, "part"):
        # A document that stands in the input twice, or as an anchor too, is compared once.
        ids, rows = np.unique(group.column("vertex").to_numpy(), return_index=True)
        labels = np.unique(group.column("label").to_numpy()[rows], return_inverse=True)[1]
        if len(ids) > 1 and labels.any():
            texts = text_bytes(group.column("text").take(pa.array(rows)).combine_chunks())
            sets = [np.unique(shingle_hashes(word_hashes(data), width)) for data in texts]
            yield _links(ids, _joining(labels, _sharing(sets, round(100 * similarity))))


def _links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], names=["a", "b"])


def _joining(labels: np.ndarray, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that join groups until no two near rows are in different ones.

    ``labels`` numbers the group of each row, and ``near`` tells which rows a row
    is near to. Of two rows in different groups one is outside the largest group,
    so only those need to look.
    """
    labels, asked, pairs = labels.copy(), np.zeros(len(labels), bool), []
    waiting = labels != np.bincount(labels).argmax()
    while waiting.any():
        i = int(waiting.argmax())
        asked[i] = True
        others = np.flatnonzero(near(i) & (labels != labels[i]))
        if len(others):
            joined, first = np.unique(labels[others], return_index=True)
            pairs += [(i, int(j)) for j in others[first]]
            labels[np.isin(labels, joined)] = labels[i]
            waiting = ~asked & (labels != np.bincount(labels).argmax())
        else:
            waiting[i] = False
    return pairs


def _sharing(sets: list[np.ndarray], hundredths: int) -> Callable[[int], np.ndarray]:
    """A function that tells which sets reach the similarity to the i-th one, from lists of the sets that hold each member."""
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(members, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(members))])

    def near(i: int) -> np.ndarray:
        own = members[ends[i]:ends[i + 1]]
        counts = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        return 100 * shared >= hundredths * (sizes + sizes[i] - shared)

    return near


def _agreeing(tokens: np.ndarray, row: np.ndarray) -> np.ndarray:
    """On how many positions each row of one-byte tokens agrees with ``row``, summed eight at a time."""
    sums = (tokens == row).view(np.uint64).sum(axis=1, dtype=np.uint64)
    return (sums * np.uint64(0x0101010101010101)) >> np.uint64(56)
