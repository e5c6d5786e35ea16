"""Reporting views over the catalog.

Each link table is rolled up per book before it meets the book table, so
authors, categories and subjects never multiply one another's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import name_list
from ..sources.tables import Catalog

BOOK_HEAD = ("book_id", "isbn10", "isbn13", "title", "subtitle", "description",
             "language_code", "publication_year", "page_count", "maturity_rating")


# The kind of entity that each list of names holds, and what separates the names.
NAME_LISTS = {"authors": ("author", "; "), "categories": ("category", ", "), "subjects": ("subject", ", ")}


def rolled_up_names(c: Catalog, *lists: str) -> DataFrame:
    """``(book_id, *lists)``: per book, the distinct names of its linked entities, for some or all ``NAME_LISTS``.

    All lists come from one pass over the links. A list without names is NULL.
    """
    wanted = {name: NAME_LISTS[name] for name in lists or NAME_LISTS}
    of_kind = F.col("kind").isin(*[kind for kind, _ in wanted.values()])
    named = c.book_link.filter(of_kind).join(c.catalog_entity.filter(of_kind), ["entity_id", "kind"])
    return named.groupBy("book_id").agg(*[
        name_list(F.when(F.col("kind") == kind, F.col("name")), separator).alias(name)
        for name, (kind, separator) in wanted.items()])


def public_book_info(c: Catalog, names: DataFrame | None = None) -> DataFrame:
    """Books not rated mature, with their rating and their authors.

    ``names`` is the catalog's :func:`rolled_up_names`, for a caller that computes several views.
    """
    names = rolled_up_names(c, "authors") if names is None else names.select("book_id", "authors")
    books = c.book.filter(F.col("maturity_rating") == "NOT_MATURE")
    return (books.select("book_id", "title", "subtitle", "publication_year")
            .join(c.ratings.select("book_id", "avg_rating", "ratings_count"), "book_id", "left")
            .join(names, "book_id", "left")
            .select("book_id", "title", "subtitle", "publication_year",
                    "avg_rating", "ratings_count", "authors"))


def _names_sql(kind: str, separator: str, alias: str) -> str:
    return f"""(SELECT l.book_id, string_agg(DISTINCT e.name, '{separator}' ORDER BY e.name) AS {alias}
   FROM book_link l JOIN catalog_entity e ON e.entity_id = l.entity_id AND e.kind = '{kind}'
   WHERE l.kind = '{kind}' GROUP BY l.book_id)"""


PUBLIC_BOOK_INFO_SQL = f"""
SELECT b.book_id, b.title, b.subtitle, b.publication_year, r.avg_rating, r.ratings_count, a.authors
FROM book b
LEFT JOIN ratings r ON r.book_id = b.book_id
LEFT JOIN {_names_sql('author', '; ', 'authors')} a ON a.book_id = b.book_id
WHERE b.maturity_rating = 'NOT_MATURE'
"""


def admin_book_info(c: Catalog, names: DataFrame | None = None) -> DataFrame:
    """One row per book and publisher, with rating and rolled-up names.

    A publisher link whose entity is gone gives NULL publisher columns; a
    book without publisher links gives one row with NULL publisher columns.
    ``names`` is as in :func:`public_book_info`.
    """
    names = rolled_up_names(c) if names is None else names
    publishers = (c.links("publisher")
                  .join(c.entities("publisher").withColumnRenamed("entity_id", "publisher_id")
                        .withColumnRenamed("name", "publisher_name"),
                        F.col("entity_id") == F.col("publisher_id"), "left")
                  .select("book_id", "publisher_id", "publisher_name")
                  .distinct())
    return (c.book.select(*BOOK_HEAD)
            .join(c.ratings.select("book_id", "avg_rating", "ratings_count"), "book_id", "left")
            .join(publishers, "book_id", "left")
            .join(names, "book_id", "left")
            .select(*BOOK_HEAD, "avg_rating", "ratings_count", "publisher_id",
                    "publisher_name", "authors", "categories", "subjects"))


ADMIN_BOOK_INFO_SQL = f"""
SELECT b.book_id, b.isbn10, b.isbn13, b.title, b.subtitle, b.description, b.language_code,
       b.publication_year, b.page_count, b.maturity_rating, r.avg_rating, r.ratings_count,
       p.publisher_id, p.publisher_name, a.authors, c.categories, s.subjects
FROM book b
LEFT JOIN ratings r ON r.book_id = b.book_id
LEFT JOIN (SELECT DISTINCT l.book_id, e.entity_id AS publisher_id, e.name AS publisher_name
           FROM book_link l LEFT JOIN catalog_entity e
             ON e.entity_id = l.entity_id AND e.kind = 'publisher'
           WHERE l.kind = 'publisher') p ON p.book_id = b.book_id
LEFT JOIN {_names_sql('author', '; ', 'authors')} a ON a.book_id = b.book_id
LEFT JOIN {_names_sql('category', ', ', 'categories')} c ON c.book_id = b.book_id
LEFT JOIN {_names_sql('subject', ', ', 'subjects')} s ON s.book_id = b.book_id
"""


def recent_books_with_authors(c: Catalog, year: int = 2020, names: DataFrame | None = None) -> DataFrame:
    """Books published after ``year`` with their authors; ``names`` is as in :func:`public_book_info`."""
    names = rolled_up_names(c, "authors") if names is None else names.select("book_id", "authors")
    books = c.book.filter(F.col("publication_year") > year)
    return (books.select("book_id", "title", "publication_year")
            .join(names, "book_id", "left"))


RECENT_BOOKS_WITH_AUTHORS_SQL = f"""
SELECT b.book_id, b.title, b.publication_year, a.authors
FROM book b LEFT JOIN {_names_sql('author', '; ', 'authors')} a ON a.book_id = b.book_id
WHERE b.publication_year > 2020
"""


def linked_book_formats(c: Catalog) -> DataFrame:
    """Same-title physical and ebook pairs with their format details.

    The pairs are registered as a temporary view, read back and the view
    dropped; the returned DataFrame keeps the plan it was read with.
    """
    from .relational import _format_pairs

    pairs = _format_pairs(c).select(
        "title", "physical_id", "page_count", "physical_isbn10", "physical_isbn13", "format",
        "ebook_id", "ebook_isbn10", "ebook_isbn13", "ebook_url")
    spark = pairs.sparkSession
    view = f"linked_book_formats_{uuid.uuid4().hex}"
    pairs.createOrReplaceTempView(view)
    try:
        result = spark.table(view)
    finally:
        spark.catalog.dropTempView(view)
    return result


LINKED_BOOK_FORMATS_SQL = """
SELECT pb.title, pb.book_id AS physical_id, pb.page_count, pb.isbn10 AS physical_isbn10,
       pb.isbn13 AS physical_isbn13, pb.format, eb.book_id AS ebook_id,
       eb.isbn10 AS ebook_isbn10, eb.isbn13 AS ebook_isbn13, eb.ebook_url
FROM (SELECT b.*, p.format FROM book b JOIN physical_book p ON p.book_id = b.book_id) pb
JOIN (SELECT b.*, e.ebook_url FROM book b JOIN ebook e ON e.book_id = b.book_id) eb
  ON pb.title = eb.title AND pb.book_id <> eb.book_id
"""
