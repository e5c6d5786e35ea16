"""Stored indexes for phrases and for misspelled words.

The phrase index keeps the position of every term of a book's title, subtitle and
description. A phrase is found by moving each posting back by the term's place in
the phrase: where all of them meet, it begins.

The spelling index keeps, for every title term, the start of it with up to two
letters deleted. Two terms within two edits have such a string in common, so a
misspelled word finds its candidates by equality, whatever the number of terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import title_terms

FIELDS = ("title", "subtitle", "description")
MAX_EDITS = 2
# Letters are deleted from so many characters at the start of a term, so long terms stay cheap.
START = 10


def build_positions(books: DataFrame) -> DataFrame:
    """``(term, book_id, field, position)`` of every term, numbered from 1 in each field; NULL fields have none."""
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), title_terms(f).alias("terms")) for f in FIELDS]))
    return (books.select("book_id", fields.alias("f")).select("book_id", "f.field", F.posexplode("f.terms").alias("at", "term"))
            .select("term", "book_id", "field", (F.col("at") + 1).alias("position")))


def _asked(index: DataFrame, query: str) -> DataFrame:
    """The query's ``terms`` as one row, tokenized as titles are."""
    return index.sparkSession.createDataFrame([(query,)], "query string").withColumn("terms", title_terms("query"))


def _matches(found: DataFrame) -> DataFrame:
    return found.groupBy("query", "book_id", "field").agg(
        F.min("position").cast("int").alias("position"), F.count("*").cast("int").alias("matches"))


def search_phrase(index: DataFrame, query: str) -> DataFrame:
    """``(query, book_id, field, position, matches)`` of the fields that hold the query's terms in a row.

    ``position`` is the first place where they begin and ``matches`` the number of such
    places, which may overlap. A query without terms matches nothing.
    """
    asked = _asked(index, query)
    terms = asked.select("query", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    begins = (index.join(F.broadcast(terms), "term")
              .groupBy("query", "length", "book_id", "field", (F.col("position") - F.col("offset")).alias("position"))
              .agg(F.count("*").alias("n")))
    return _matches(begins.filter("n = length"))


def search_near(index: DataFrame, query: str, within: int) -> DataFrame:
    """The same for fields where ``within`` terms in a row hold all of the query's, in any order.

    A match begins at one of the query's terms.
    """
    terms = _asked(index, query).select("query", F.array_distinct("terms").alias("terms"))
    terms = terms.select("query", F.size("terms").alias("wanted"), F.explode("terms").alias("term"))
    ahead = Window.partitionBy("query", "book_id", "field").orderBy("position").rangeBetween(0, within - 1)
    held = index.join(F.broadcast(terms), "term").withColumn("held", F.size(F.collect_set("term").over(ahead)))
    return _matches(held.filter("held = wanted"))


def search_phrases(index: DataFrame, phrases: tuple[str, ...], near: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Every phrase, and every query of ``near`` within its number of terms, over one index."""
    found = [search_phrase(index, q) for q in phrases] + [search_near(index, q, within) for q, within in near]
    return reduce(DataFrame.unionByName, found)


def _without_letters(term: Column | str) -> Column:
    """The start of a term, and all that is left of it with one or two letters deleted."""
    def shorter(text: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))

    kept = F.array(F.substring(term, 1, START))
    every = [kept]
    for _ in range(MAX_EDITS):
        every.append(F.array_distinct(F.flatten(F.transform(every[-1], shorter))))
    return F.array_distinct(F.concat(*every))


def build_spellings(postings: DataFrame) -> DataFrame:
    """``(part, term)``: what each term of the title index has in common with terms within two edits."""
    return postings.select("term").distinct().select(F.explode(_without_letters("term")).alias("part"), "term")


def search_misspelled(spellings: DataFrame, postings: DataFrame, books: DataFrame, queries: tuple[str, ...]) -> DataFrame:
    """``(query, book_id, title, distance)`` of the books whose title has every query term within two edits.

    ``distance`` sums, over the query's terms, the edits to the closest title
    term: letters inserted, deleted or replaced.
    """
    asked = postings.sparkSession.createDataFrame([(q,) for q in queries], "query string").distinct()
    asked = asked.select("query", F.posexplode(title_terms("query")).alias("at", "asked"), F.size(title_terms("query")).alias("length"))
    parts = asked.select("*", F.explode(_without_letters("asked")).alias("part"))
    meant = (spellings.join(F.broadcast(parts), "part").select("query", "length", "at", "asked", "term").distinct()
             .withColumn("edits", F.levenshtein("asked", "term", MAX_EDITS)).filter("edits >= 0"))
    closest = postings.join(meant, "term").groupBy("query", "length", "book_id", "at").agg(F.min("edits").alias("edits"))
    found = (closest.groupBy("query", "length", "book_id").agg(F.count("*").alias("n"), F.sum("edits").cast("int").alias("distance"))
             .filter("n = length"))
    return found.join(books.select("book_id", "title"), "book_id").select("query", "book_id", "title", "distance")
