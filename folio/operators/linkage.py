"""Links between crawled volumes and library editions that share no identifier.

This is probabilistic record linkage. Records and editions that have two of
their rarest title words in common, or one of them and an author, are compared
field by field. How much an agreement counts follows from the pairs themselves:
expectation-maximisation splits the patterns of agreement into those of pairs
that are the same book and those of others. No known link is needed for it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import title_terms
from ..functions.sequence import with_dense_sequence
from ..session import materialize

RARE_WORDS = 3
# Keys that more editions have are split by year and by pages.
COMMON_KEY = 50
# Below this probability a link is left out.
LEAST_PROBABILITY = 0.5

# What a field says about a pair: nothing, that it differs, agrees in part, or agrees.
MISSING, DIFFERS, NEAR, EQUAL = -1, 0, 1, 2
FIELDS = ("title", "subtitle", "authors", "publisher", "year", "pages")


def link_records(records: DataFrame, editions: DataFrame) -> DataFrame:
    """``(no, isbn, probability)``: the edition that each record most probably is, if one is likely enough.

    Both have ``title``, ``subtitle``, ``authors`` (names), ``publisher``, ``year``
    and ``pages``; records have a unique ``no`` and editions a unique ``isbn``.
    Case, punctuation and white space don't matter. NULLs and empty lists
    neither speak for a link nor against it. The probability is that of the
    edition against all others the record was compared with, and against none.
    Of equally probable editions the one with the lowest ISBN is taken.
    """
    left = materialize(_comparable(records, "no"), "records-to-link")
    # Numbered in the order of their ISBNs, so that the lowest number stands for the lowest ISBN.
    right = materialize(with_dense_sequence(_comparable(editions, "isbn"), ["isbn"], "edition"), "editions-to-link")
    words = right.select(F.explode("title").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    asked, known = _keys(left, words, "no"), materialize(_keys(right, words, "edition"), "edition-keys")
    common = (known.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > COMMON_KEY)
              .select("key", F.lit(True).alias("common")))
    # The fields go along with the keys, so pairs are compared where they meet. Only how many editions agree
    # in each way with a record, and the first of them, is moved and written.
    offered = _at_keys(right.drop("isbn"), _split(known, common), "edition")
    offered = offered.withColumnsRenamed({f: f"other_{f}" for f in (*FIELDS, "lower")})
    first_key = ~F.arrays_overlap("lower", "other_lower")
    met = _at_keys(left, _split(asked, common), "no").join(offered, "key").filter(first_key)
    pairs = met.select("no", "edition", *[level.alias(f) for f, level in _levels().items()])
    pairs = materialize(pairs.groupBy("no", *FIELDS).agg(F.min("edition").alias("edition"), F.count("*").alias("n")), "compared-records")

    # There are at most 4 levels a field, so the patterns fit the driver however many pairs there are.
    patterns = pairs.groupBy(*FIELDS).agg(F.sum("n").alias("count")).toPandas()
    if patterns.empty:
        return left.limit(0).select("no", F.lit(None).cast("string").alias("isbn"), F.lit(None).cast("double").alias("probability"))
    patterns["odds"] = match_odds(patterns[list(FIELDS)].to_numpy(), patterns["count"].to_numpy())
    scored = pairs.join(F.broadcast(pairs.sparkSession.createDataFrame(patterns.drop(columns="count"))), list(FIELDS))
    best = scored.groupBy("no").agg(F.sum(F.col("odds") * F.col("n")).alias("all"),
                                    F.min(F.struct(-F.col("odds"), "edition")).alias("best"))
    probability = -F.col("best.col1") / (1 + F.col("all"))
    likely = best.select("no", "best.edition", probability.alias("probability")).filter(F.col("probability") >= LEAST_PROBABILITY)
    return likely.join(right.select("edition", "isbn"), "edition").select("no", "isbn", "probability")


def _comparable(rows: DataFrame, key: str) -> DataFrame:
    plain = lambda text: F.array_join(title_terms(text), " ")
    authors = F.array_distinct(F.transform("authors", plain))
    none = F.array().cast("array<string>")
    return rows.select(
        key, F.coalesce(F.array_distinct(title_terms("title")), none).alias("title"),
        F.nullif(plain("subtitle"), F.lit("")).alias("subtitle"),
        F.coalesce(F.filter(authors, lambda a: a != ""), none).alias("authors"),
        F.nullif(plain("publisher"), F.lit("")).alias("publisher"), "year", "pages")


def _keys(rows: DataFrame, words: DataFrame, name: str) -> DataFrame:
    """``(name, key, year, pages)``: pairs of a row's rarest title words, and each of them with each author."""
    order = Window.partitionBy(name).orderBy("n", "word")
    rare = (rows.select(name, F.explode("title").alias("word")).join(words, "word")
            .withColumn("at", F.row_number().over(order)).filter(F.col("at") <= RARE_WORDS)
            .groupBy(name).agg(F.sort_array(F.collect_list("word")).alias("words")))
    both = F.flatten(F.transform("words", lambda a: F.transform(
        F.filter("words", lambda b: b > a), lambda b: F.xxhash64(F.lit("words"), a, b))))
    written = F.flatten(F.transform("words", lambda w: F.transform("authors", lambda a: F.xxhash64(F.lit("author"), w, a))))
    alone = F.when(F.size("words") == 1, F.array(F.xxhash64(F.lit("word"), F.get("words", 0)))).otherwise(
        F.array().cast("array<long>"))
    return rows.join(rare, name).select(name, F.explode(F.concat(both, written, alone)).alias("key"), "year", "pages")


def _split(keys: DataFrame, common: DataFrame) -> DataFrame:
    """Keys with the common ones split, so that a frequent title doesn't pair all its books."""
    finer = F.array(F.xxhash64("key", F.lit("year"), "year"), F.xxhash64("key", F.lit("pages"), "pages"))
    return keys.join(common, "key", "left").withColumn(
        "key", F.explode(F.when(F.col("common"), finer).otherwise(F.array("key"))))


def _at_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Each row once per ``key``, with its ``lower`` keys: a pair that shares several is compared at the lowest one."""
    found = keys.groupBy(name).agg(F.collect_set("key").alias("keys"))
    at_each = rows.join(found, name).withColumn("key", F.explode("keys"))
    return at_each.withColumn("lower", F.filter("keys", lambda k: k < F.col("key"))).drop("keys")


def _levels() -> dict[str, Column]:
    """How each field of a pair agrees."""
    def level(field: str, near: Column | None = None) -> Column:
        own, other = F.col(field), F.col(f"other_{field}")
        missing = own.isNull() | other.isNull()
        if field in ("title", "authors"):
            own, other = F.sort_array(own), F.sort_array(other)
            missing = (F.size(own) == 0) | (F.size(other) == 0)
        found = F.when(missing, MISSING).when(own == other, EQUAL)
        return (found if near is None else found.when(near, NEAR)).otherwise(DIFFERS)

    shared = lambda field: F.size(F.array_intersect(field, f"other_{field}"))
    apart = lambda field: F.abs(F.col(field) - F.col(f"other_{field}"))
    whole = shared("title") == F.least(F.size("title"), F.size("other_title"))
    return {"title": level("title", whole), "subtitle": level("subtitle"), "authors": level("authors", shared("authors") > 0),
            "publisher": level("publisher"), "year": level("year", apart("year") <= 1),
            "pages": level("pages", apart("pages") * 10 <= F.col("pages"))}


def match_odds(levels: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The odds that a pair with each pattern of levels is the same book.

    Fields agree independently of each other within the pairs of one book, and
    within all others. Starting from likely frequencies of each level, both and
    the share of matches are fitted to the counts in turns.
    """
    seen = levels[:, :, None] == np.arange(3)
    same = np.tile([0.05, 0.1, 0.85], (levels.shape[1], 1))
    other = np.tile([0.85, 0.1, 0.05], (levels.shape[1], 1))
    share = 0.1
    for _ in range(rounds):
        odds = share / (1 - share) * np.exp((seen * np.log(same / other)).sum(axis=(1, 2)))
        match = counts * odds / (1 + odds)
        share = np.clip(match.sum() / counts.sum(), 1e-6, 1 - 1e-6)
        # A little of each level keeps one that was never seen from deciding alone.
        same, other = ((weight[:, None, None] * seen).sum(axis=0) + 0.1 for weight in (match, counts - match))
        same, other = (x / x.sum(axis=1, keepdims=True) for x in (same, other))
    return odds


def link_quality(links: DataFrame, editions: DataFrame) -> DataFrame:
    """One row on how good links are, by the records whose own ISBN-13 is known.

    ``links`` has ``isbn_13`` and ``linked_isbn``. ``right`` and ``wrong`` count
    links that name that ISBN or another one; ``missed`` counts records whose
    edition exists but isn't linked.
    """
    exists = editions.select(F.col("isbn").alias("isbn_13"), F.lit(True).alias("exists"))
    known = links.filter("isbn_13 IS NOT NULL").join(exists, "isbn_13", "left")
    right = F.coalesce(F.col("linked_isbn") == F.col("isbn_13"), F.lit(False))
    return known.agg(F.count_if(right).alias("right"), F.count_if(F.col("linked_isbn").isNotNull() & ~right).alias("wrong"),
                     F.count_if(F.col("exists") & ~right).alias("missed"))
