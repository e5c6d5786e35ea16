"""Which person a stored author is, told by the authors that library editions of the same books list by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import title_terms
from ..session import materialize


def _name_ends(df: DataFrame, first: str) -> DataFrame:
    """``df`` with the first and ``last`` term of ``name``, read as 'John Smith' where it is 'Smith, John'."""
    turned = F.concat(F.substring_index("name", ",", -1), F.lit(" "), F.substring_index("name", ",", 1))
    terms = title_terms(F.when(F.regexp_count("name", F.lit(",")) == 1, turned).otherwise(F.col("name")))
    return df.withColumns({first: F.get(terms, 0), "last": F.get(terms, F.size(terms) - 1)})


def _same_or_initial(a: Column, b: Column) -> Column:
    return (a == b) | (a == F.substring(b, 1, 1)) | (b == F.substring(a, 1, 1))


def identify_authors(entities: DataFrame, edges: DataFrame, books: DataFrame, editions: DataFrame,
                     details: DataFrame) -> DataFrame:
    """One row per stored author, with the author key that it meets in most books.

    An author meets a key in a book if an edition with the book's ISBN-13 lists
    the key under a name that agrees: the last terms are equal, and the first
    are equal or one is the other's initial. Ties go to the lowest key. Authors
    with the same key are one person, named after the lowest ``entity_id``.
    """
    authors = entities.filter("kind = 'author'").select("entity_id", "name")
    listed = editions.select("isbn", F.explode("authors").alias("a")).select("isbn", "a.name", F.col("a.key").alias("author_key"))
    # Many lookups list the same authors, so repeats go before the join.
    listed = _name_ends(listed.filter("author_key IS NOT NULL"), "listed_first").drop("name").distinct()
    wrote = (edges.filter("type = 'AUTHORED_BY'").select(F.col("src").alias("book_id"), F.col("dst").alias("entity_id"))
             .join(books.select("book_id", F.col("isbn13").alias("isbn")), "book_id"))
    met = (wrote.join(listed, "isbn").join(_name_ends(authors, "first"), ["entity_id", "last"])
           .filter(_same_or_initial(F.col("first"), F.col("listed_first")))
           .select("entity_id", "author_key", "book_id").distinct()
           .groupBy("entity_id", "author_key").agg(F.count("*").alias("books")))
    most = F.min_by(F.struct("author_key", "books"), F.struct(-F.col("books"), F.col("author_key")))
    keys = materialize(met.groupBy("entity_id").agg(most.alias("most")).select("entity_id", "most.*"), "author-keys")
    persons = keys.groupBy("author_key").agg(F.min("entity_id").alias("person_id"))
    return (authors.join(keys, "entity_id", "left").join(persons, "author_key", "left")
            .join(details.select("author_key", "birth_date", "death_date"), "author_key", "left")
            .select("entity_id", "name", "author_key", F.coalesce("books", F.lit(0)).alias("books"),
                    F.coalesce("person_id", "entity_id").alias("person_id"), "birth_date", "death_date"))
