"""Spelling variants: words one edit apart, and the common form that rare ones stand for.

An edit inserts, deletes or replaces one character. Of two words one edit apart,
the shorter one (either, if they are equally long) is cut into two disjoint
chunks, and the edit spares one of them. The longer word contributes all grams
that may be such a chunk: those that start where a chunk does, or one place
later, since an inserted letter shifts what follows. Chunks and grams meet by
equality. So that common word beginnings don't pair thousands of words, half of
the other chunk, which the edit spares as well, is part of the key. What meets
is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import text_bytes

LETTERS = r"[a-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is this many times as frequent as the words it stands for.
RATIO = 5
# A task passes its counts on when it holds so many different words.
WORDS_HELD = 200_000


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough.

    A word is a maximal run of letters from A to Z and U+00C0 to U+00FF, with
    A to Z lower-cased. NULL and empty texts have none.
    """
    find = re.compile(LETTERS).findall

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                          names=["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                counts.update(find(data.lower().decode("utf-8", "replace")))
                if len(counts) > WORDS_HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    text = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return (text.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def _keys(shorter: Column) -> Column:
    """The keys of ``word`` as it meets words of the length ``shorter``, its own or one less."""
    word, shift = F.col("word"), F.length("word") - shorter
    cut = F.floor(shorter / 2).cast("int")
    # The first chunk is `cut` long and the second one `rest`; each is halved once more.
    rest = shorter - cut
    half, rest_half = F.floor(cut / 2).cast("int"), F.floor(rest / 2).cast("int")

    def part(start: Column, length: Column) -> Column:
        return F.substring(word, start + 1, length)

    first, second = part(F.lit(0), cut), part(cut + shift, rest)
    pieces = [(first, part(cut, rest_half)), (first, part(cut + rest_half + shift, rest - rest_half)),
              (second, part(F.lit(0), half)), (second, part(half + shift, cut - half))]
    return F.array(*[F.xxhash64(F.lit(i), shorter, *piece) for i, piece in enumerate(pieces)])


def near_words(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of ``words`` (``word``, ``n``; each word once) one edit apart, once."""
    own = words.select("word", "n", F.explode(_keys(F.length("word"))).alias("key"))
    longer = words.select("word", "n", F.explode(_keys(F.length("word") - 1)).alias("key"))
    chunks = own.select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = own.unionByName(longer).select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (chunks.join(grams, "key").filter(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def group_spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                            min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every frequent word of the texts with the common form it is a variant of.

    Returns a row per word of :func:`count_words`: ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``. ``n_near`` counts the words one edit away.
    ``form`` is the most frequent of them (of equal ones the first in code-point
    order) if it occurs at least ``ratio`` times as often as the word, else NULL;
    ``form_n`` is its count. ``root`` follows the forms to the last one, and is
    the word itself if it has none. Repeated rows count as often as they stand.
    """
    words = materialize(count_words(docs, text_col, min_length, min_count), "words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"),
                                          F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), -F.col("best.col1") >= ratio * F.col("n"), "best")
    found = found.toDF("word", "n", "n_near", "stands", "best")
    found = materialize(found.select("word", "n", "n_near", F.when(F.col("stands"), F.col("best.b")).alias("form"),
                                     F.when(F.col("stands"), -F.col("best.col1")).alias("form_n")), "near-words")
    return (found.join(_roots(found), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(found: DataFrame) -> DataFrame:
    """``(word, root)`` of the words with a form.

    Counts grow with every step to a form, so no path comes back. Each round
    doubles the steps that a word has gone.
    """
    steps = materialize(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            "form-roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
