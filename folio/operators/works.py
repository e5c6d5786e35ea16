"""Works: stored books that are editions of one text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import title_terms
from ..functions.components import connected_components
from ..session import materialize

# A last part in round brackets, such as '(Revised Edition)'.
REMARK = r"(?U)\([^()]*\)\s*\z"


def group_editions(books: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per book with its work, named after the lowest ``book_id`` in it.

    Books with equal titles belong together if they share an author or if
    neither has one, and so do books linked by others. Titles are compared by
    their terms, without a last remark in brackets; one without terms equals no
    other. Every book is linked to the lowest one of its title and author, so a
    title that very many books carry makes one link for each of them.
    """
    terms = title_terms(F.regexp_replace("title", REMARK, ""))
    titles = books.select("book_id", F.array_join(terms, " ").alias("same_title")).filter("same_title != ''")
    wrote = edges.filter("type = 'AUTHORED_BY'").select(F.col("src").alias("book_id"), F.col("dst").alias("author"))
    credits = materialize(titles.join(wrote, "book_id", "left"), "title-credits")
    lowest = credits.groupBy("same_title", "author").agg(F.min("book_id").alias("lowest"))
    same = credits["author"].eqNullSafe(lowest["author"]) & (credits["same_title"] == lowest["same_title"])
    works = connected_components(credits.join(lowest, same).select("book_id", "lowest"), "book_id", "lowest")
    placed = materialize(books.select("book_id", "publication_year")
                         .join(works.withColumnsRenamed({"vertex": "book_id", "component": "work_id"}), "book_id", "left")
                         .withColumn("work_id", F.coalesce("work_id", "book_id")), "book-works")
    about = placed.groupBy("work_id").agg(F.count("*").alias("editions"), F.min("publication_year").alias("first_year"))
    return placed.join(about, "work_id").select("book_id", "work_id", "editions", "first_year")
