"""Filters, joins, division, aggregates and set operations over the catalog.

Every function takes a :class:`~folio.sources.tables.Catalog` and returns a
lazy DataFrame; Catalyst prunes columns, pushes the filters into the Parquet
scans and picks join strategies, and adaptive execution splits skewed join
keys. Beside each query stands the same question in plain SQL over the
stored tables, which the tests use as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import pad3
from ..sources.tables import Catalog


def recent_long_books(c: Catalog, year: int = 2020, pages: int = 2000) -> DataFrame:
    """Books published after ``year`` with more than ``pages`` pages."""
    b = c.book
    return (b.filter((b.publication_year > year) & (b.page_count > pages))
            .select("book_id", "title", "publication_year", "page_count"))


RECENT_LONG_BOOKS_SQL = """
SELECT book_id, title, publication_year, page_count FROM book
WHERE publication_year > 2020 AND page_count > 2000
"""


def books_after_year(c: Catalog, year: int = 2023) -> DataFrame:
    """Title and year of books published strictly after ``year``."""
    b = c.book
    return b.filter(b.publication_year > year).select("book_id", "title", "publication_year")


BOOKS_AFTER_YEAR_SQL = """
SELECT book_id, title, publication_year FROM book WHERE publication_year > 2023
"""


def books_without_description(c: Catalog) -> DataFrame:
    """Books whose description is missing; an empty description is present."""
    b = c.book
    return b.filter(b.description.isNull()).select("book_id", "title", "description")


BOOKS_WITHOUT_DESCRIPTION_SQL = """
SELECT book_id, title, description FROM book WHERE description IS NULL
"""


def books_without_rating(c: Catalog) -> DataFrame:
    """Books with no ratings row, or whose ratings row has no rating."""
    b, r = c.book.alias("b"), c.ratings.alias("r")
    return (b.join(r, F.col("b.book_id") == F.col("r.book_id"), "left")
            .filter(F.col("r.avg_rating").isNull())
            .select(F.col("b.book_id"), "b.title", "r.avg_rating", "r.ratings_count"))


BOOKS_WITHOUT_RATING_SQL = """
SELECT b.book_id, b.title, r.avg_rating, r.ratings_count
FROM book b LEFT JOIN ratings r ON b.book_id = r.book_id
WHERE r.avg_rating IS NULL
"""


def books_without_price(c: Catalog) -> DataFrame:
    """Price rows lacking an amount, plus one row per book with no price."""
    b, p = c.book.alias("b"), c.price.alias("p")
    return (b.join(p, F.col("b.book_id") == F.col("p.book_id"), "left")
            .filter(F.col("p.list_price").isNull() | F.col("p.retail_price").isNull())
            .select(F.col("b.book_id"), "b.title", "p.price_id", "p.list_price", "p.retail_price"))


BOOKS_WITHOUT_PRICE_SQL = """
SELECT b.book_id, b.title, p.price_id, p.list_price, p.retail_price
FROM book b LEFT JOIN price p ON b.book_id = p.book_id
WHERE p.list_price IS NULL OR p.retail_price IS NULL
"""


def book_authors(c: Catalog) -> DataFrame:
    """Every author link of an existing book to an existing author."""
    links = c.links("author")
    authors = c.entities("author").withColumnRenamed("entity_id", "author_id")
    return (links.withColumnRenamed("entity_id", "author_id")
            .join(c.book.select("book_id", "title"), "book_id")
            .join(authors, "author_id")
            .select("book_id", "author_id", "title", F.col("name").alias("author_name")))


BOOK_AUTHORS_SQL = """
SELECT l.book_id, l.entity_id AS author_id, b.title, e.name AS author_name
FROM book_link l
JOIN book b ON b.book_id = l.book_id
JOIN catalog_entity e ON e.entity_id = l.entity_id AND e.kind = 'author'
WHERE l.kind = 'author'
"""


def _ratings_join(c: Catalog, how: str) -> DataFrame:
    b, r = c.book.alias("b"), c.ratings.alias("r")
    # Joined on an expression, so the output keeps the book's own id.
    return (b.join(r, F.col("b.book_id") == F.col("r.book_id"), how)
            .select(F.col("b.book_id"), F.col("b.title"), F.col("r.avg_rating")))


def ratings_inner(c: Catalog) -> DataFrame:
    """Books that have a ratings row, with the rating."""
    return _ratings_join(c, "inner")


def ratings_left(c: Catalog) -> DataFrame:
    """All books, with their rating when they have one."""
    return _ratings_join(c, "left")


def ratings_right(c: Catalog) -> DataFrame:
    """All ratings rows, with their book when it exists."""
    return _ratings_join(c, "right")


def ratings_full(c: Catalog) -> DataFrame:
    """All books and all ratings rows."""
    return _ratings_join(c, "full")


_RATINGS_JOIN_SQL = """
SELECT b.book_id, b.title, r.avg_rating
FROM book b {how} JOIN ratings r ON b.book_id = r.book_id
"""
RATINGS_INNER_SQL = _RATINGS_JOIN_SQL.format(how="INNER")
RATINGS_LEFT_SQL = _RATINGS_JOIN_SQL.format(how="LEFT")
RATINGS_RIGHT_SQL = _RATINGS_JOIN_SQL.format(how="RIGHT")
RATINGS_FULL_SQL = _RATINGS_JOIN_SQL.format(how="FULL")


def above_average_books(c: Catalog) -> DataFrame:
    """Rated books strictly above the unweighted mean of all ratings.

    The comparison is exact: rating times the number of ratings is compared
    with their sum, both decimals, so no rounded mean decides a row.
    """
    r = c.ratings
    stats = r.agg(F.sum("avg_rating").alias("s"), F.count("avg_rating").alias("n"))
    total, n = stats.select("s").scalar(), stats.select("n").scalar()
    b = c.book.select("book_id", "title")
    return (b.join(r.select("book_id", "avg_rating"), "book_id")
            .filter(F.col("avg_rating") * n > total)
            .select("book_id", "title", "avg_rating",
                    (total.cast("double") / n).alias("overall_average"))
            .orderBy(F.desc("avg_rating"), "book_id"))


ABOVE_AVERAGE_BOOKS_SQL = """
WITH s AS (SELECT sum(avg_rating) AS total, count(avg_rating) AS n FROM ratings)
SELECT b.book_id, b.title, r.avg_rating, CAST(s.total AS DOUBLE) / s.n AS overall_average
FROM book b JOIN ratings r ON b.book_id = r.book_id, s
WHERE r.avg_rating * s.n > s.total
"""


def recent_authors(c: Catalog, year: int = 2020) -> DataFrame:
    """Distinct author names with the years after ``year`` they published in."""
    recent = c.book.filter(F.col("publication_year") > year).select("book_id", "publication_year")
    return (c.links("author").join(recent, "book_id")
            .join(c.entities("author"), "entity_id")
            .select(F.col("name").alias("author_name"), "publication_year")
            .distinct()
            .orderBy("author_name", "publication_year"))


RECENT_AUTHORS_SQL = """
SELECT DISTINCT e.name AS author_name, b.publication_year
FROM book b
JOIN book_link l ON l.book_id = b.book_id AND l.kind = 'author'
JOIN catalog_entity e ON e.entity_id = l.entity_id AND e.kind = 'author'
WHERE b.publication_year > 2020
"""


def top_long_books(c: Catalog, lang: str = "en", pages: int = 10000, n: int = 300) -> DataFrame:
    """The ``n`` newest books in ``lang`` with more than ``pages`` pages."""
    b = c.book
    return (b.filter((b.language_code == pad3(F.lit(lang))) & (b.page_count > pages)
                     & b.publication_year.isNotNull())
            .orderBy(F.desc("publication_year"), F.asc("book_id"))
            .limit(n)
            .select("book_id", "title", "publication_year", "language_code"))


TOP_LONG_BOOKS_SQL = """
SELECT book_id, title, publication_year, language_code FROM book
WHERE language_code = 'en ' AND page_count > 10000 AND publication_year IS NOT NULL
ORDER BY publication_year DESC, book_id ASC LIMIT 300
"""


def _linked_books(c: Catalog, kind: str) -> DataFrame:
    """Books with at least one link of ``kind``, as ``(book_id, title)``."""
    return c.book.select("book_id", "title").join(c.links(kind), "book_id", "left_semi")


def authored_and_published(c: Catalog) -> DataFrame:
    """Books with an author link and a publisher link, by INTERSECT."""
    return _linked_books(c, "author").intersect(_linked_books(c, "publisher"))


def authored_and_published_join(c: Catalog) -> DataFrame:
    """The same set as :func:`authored_and_published`, by two semi joins."""
    return (c.book.select("book_id", "title")
            .join(c.links("author"), "book_id", "left_semi")
            .join(c.links("publisher"), "book_id", "left_semi")
            .distinct())


def authored_or_published(c: Catalog) -> DataFrame:
    """Books with an author link or a publisher link, by UNION."""
    return _linked_books(c, "author").union(_linked_books(c, "publisher")).distinct()


def authored_or_published_join(c: Catalog) -> DataFrame:
    """The same set as :func:`authored_or_published`, by one semi join."""
    linked = c.book_link.filter(F.col("kind").isin("author", "publisher")).select("book_id")
    return c.book.select("book_id", "title").join(linked, "book_id", "left_semi").distinct()


def authored_not_published(c: Catalog) -> DataFrame:
    """Books with an author link and no publisher link, by EXCEPT."""
    return _linked_books(c, "author").subtract(_linked_books(c, "publisher"))


def authored_not_published_join(c: Catalog) -> DataFrame:
    """The same set as :func:`authored_not_published`, by semi and anti joins."""
    return (c.book.select("book_id", "title")
            .join(c.links("author"), "book_id", "left_semi")
            .join(c.links("publisher"), "book_id", "left_anti")
            .distinct())


_LINKED_SQL = "SELECT book_id, title FROM book WHERE book_id IN (SELECT book_id FROM book_link WHERE kind = '{kind}')"
AUTHORED_AND_PUBLISHED_SQL = (_LINKED_SQL.format(kind="author") + "\nINTERSECT\n"
                              + _LINKED_SQL.format(kind="publisher"))
AUTHORED_OR_PUBLISHED_SQL = (_LINKED_SQL.format(kind="author") + "\nUNION\n"
                             + _LINKED_SQL.format(kind="publisher"))
AUTHORED_NOT_PUBLISHED_SQL = (_LINKED_SQL.format(kind="author") + "\nEXCEPT\n"
                              + _LINKED_SQL.format(kind="publisher"))


def discounted_books(c: Catalog) -> DataFrame:
    """Price rows whose retail price differs from the list price."""
    p = c.price.filter(F.col("list_price").isNotNull() & F.col("retail_price").isNotNull()
                       & (F.col("list_price") != F.col("retail_price")))
    return (c.book.select("book_id", "title")
            .join(p.select("book_id", "price_id", "list_price", "retail_price"), "book_id")
            .select("book_id", "title", "price_id", "list_price", "retail_price"))


DISCOUNTED_BOOKS_SQL = """
SELECT b.book_id, b.title, p.price_id, p.list_price, p.retail_price
FROM book b JOIN price p ON b.book_id = p.book_id
WHERE p.list_price <> p.retail_price
"""


def duplicate_titles(c: Catalog) -> DataFrame:
    """Books whose exact title is shared with at least one other book row.

    Titles are counted by a partial aggregation and the repeated ones joined
    back, so a title held by a large share of books is never gathered into a
    single window task.
    """
    b = c.book
    repeated = b.groupBy("title").count().filter(F.col("count") > 1).select("title")
    return (b.join(repeated, "title", "left_semi")
            .select("book_id", "title", "isbn13", "publication_year")
            .orderBy("title", "book_id"))


DUPLICATE_TITLES_SQL = """
SELECT book_id, title, isbn13, publication_year FROM book
WHERE title IN (SELECT title FROM book GROUP BY title HAVING count(*) > 1)
"""


def _physical_side(c: Catalog) -> DataFrame:
    return c.book.join(c.physical_book.select("book_id", "format"), "book_id")


def _ebook_side(c: Catalog) -> DataFrame:
    return c.book.join(c.ebook.select("book_id", "ebook_url"), "book_id")


def _format_pairs(c: Catalog) -> DataFrame:
    phys = _physical_side(c).select(
        "title", F.col("book_id").alias("physical_id"), "page_count",
        F.col("isbn10").alias("physical_isbn10"), F.col("isbn13").alias("physical_isbn13"),
        "format")
    ebook = _ebook_side(c).select(
        F.col("title").alias("e_title"), F.col("book_id").alias("ebook_id"),
        F.col("isbn10").alias("ebook_isbn10"), F.col("isbn13").alias("ebook_isbn13"),
        "ebook_url")
    return phys.join(ebook, (phys.title == ebook.e_title) & (phys.physical_id != ebook.ebook_id))


def format_overlap(c: Catalog) -> DataFrame:
    """Physical books and ebooks with the same title under different ids."""
    return _format_pairs(c).select("title", "physical_id", "ebook_id")


FORMAT_OVERLAP_SQL = """
SELECT pb.title, pb.book_id AS physical_id, eb.book_id AS ebook_id
FROM (SELECT b.book_id, b.title FROM book b JOIN physical_book p ON p.book_id = b.book_id) pb
JOIN (SELECT b.book_id, b.title FROM book b JOIN ebook e ON e.book_id = b.book_id) eb
  ON pb.title = eb.title AND pb.book_id <> eb.book_id
"""


def uncovered_books(c: Catalog) -> DataFrame:
    """Books in neither the physical nor the ebook subtype (NOT EXISTS form)."""
    return (c.book.select("book_id", "title")
            .join(c.physical_book.select("book_id"), "book_id", "left_anti")
            .join(c.ebook.select("book_id"), "book_id", "left_anti"))


def uncovered_books_outer(c: Catalog) -> DataFrame:
    """:func:`uncovered_books` written with outer joins and NULL tests."""
    p = c.physical_book.select(F.col("book_id").alias("p_id")).distinct()
    e = c.ebook.select(F.col("book_id").alias("e_id")).distinct()
    b = c.book.select("book_id", "title")
    return (b.join(p, b.book_id == p.p_id, "left").join(e, b.book_id == e.e_id, "left")
            .filter(F.col("p_id").isNull() & F.col("e_id").isNull())
            .select("book_id", "title"))


UNCOVERED_BOOKS_SQL = """
SELECT book_id, title FROM book b
WHERE NOT EXISTS (SELECT 1 FROM physical_book p WHERE p.book_id = b.book_id)
  AND NOT EXISTS (SELECT 1 FROM ebook e WHERE e.book_id = b.book_id)
"""

DIVISION_SUBJECTS = ("Mathematics", "Computer science")


def books_with_all_subjects(c: Catalog, names=DIVISION_SUBJECTS) -> DataFrame:
    """Relational division: books linked to every named subject that exists.

    The divisor is the set of subject entities carrying one of the names;
    names without an entity are ignored, and an empty divisor keeps every
    book. Each book's matching links are counted once per divisor entity and
    compared with the divisor's size, so no book-by-subject product is built.
    """
    divisor = (c.entities("subject").filter(F.col("name").isin(list(names)))
               .select("entity_id").distinct())
    size = divisor.select(F.count("*")).scalar()
    matched = (c.links("subject").join(divisor, "entity_id", "left_semi")
               .distinct().groupBy("book_id").agg(F.count("*").alias("n")))
    return (c.book.select("book_id", "title").join(matched, "book_id", "left")
            .filter(F.coalesce(F.col("n"), F.lit(0)) == size)
            .select("book_id", "title"))


BOOKS_WITH_ALL_SUBJECTS_SQL = """
SELECT b.book_id, b.title FROM book b
WHERE NOT EXISTS (
  SELECT e.entity_id FROM catalog_entity e
  WHERE e.kind = 'subject' AND e.name IN ('Mathematics', 'Computer science')
  EXCEPT
  SELECT l.entity_id FROM book_link l WHERE l.kind = 'subject' AND l.book_id = b.book_id)
"""


def books_per_year(c: Catalog) -> DataFrame:
    """Books per publication year, the unknown year as its own group."""
    return (c.book.groupBy("publication_year").agg(F.count("*").alias("book_count"))
            .orderBy(F.desc_nulls_first("publication_year")))


BOOKS_PER_YEAR_SQL = """
SELECT publication_year, count(*) AS book_count FROM book
GROUP BY publication_year ORDER BY publication_year DESC NULLS FIRST
"""


def books_per_known_year(c: Catalog) -> DataFrame:
    """Books per known publication year."""
    return (c.book.filter(F.col("publication_year").isNotNull())
            .groupBy(F.col("publication_year").alias("year"))
            .agg(F.count("*").alias("number_of_books"))
            .orderBy(F.desc("year")))


BOOKS_PER_KNOWN_YEAR_SQL = """
SELECT publication_year AS year, count(*) AS number_of_books FROM book
WHERE publication_year IS NOT NULL GROUP BY publication_year
"""


def prolific_publishers(c: Catalog, more_than: int = 5) -> DataFrame:
    """Publishers with more than ``more_than`` publisher links.

    Links are counted per entity id before the join (partial aggregation
    absorbs a publisher that holds a large share of books).
    """
    counts = c.links("publisher").groupBy("entity_id").agg(F.count("*").alias("published_books"))
    return (c.entities("publisher").join(counts, "entity_id")
            .filter(F.col("published_books") > more_than)
            .select(F.col("entity_id").alias("publisher_id"), "name", "published_books"))


PROLIFIC_PUBLISHERS_SQL = """
SELECT e.entity_id AS publisher_id, e.name, count(*) AS published_books
FROM catalog_entity e JOIN book_link l ON l.entity_id = e.entity_id AND l.kind = 'publisher'
WHERE e.kind = 'publisher'
GROUP BY e.entity_id, e.name HAVING count(*) > 5
"""

PHYSICAL_FORMATS = ("Paperback", "Hardcover")


def count_by_format(c: Catalog) -> DataFrame:
    """Physical books per format, both formats reported, zero when none."""
    return _count_formats(c.physical_book)


def _count_formats(df: DataFrame) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col("format") == f).alias(f) for f in PHYSICAL_FORMATS])
    pairs = ", ".join(f"'{f}', `{f}`" for f in PHYSICAL_FORMATS)
    return counts.selectExpr(f"stack({len(PHYSICAL_FORMATS)}, {pairs}) AS (format, book_count)")


COUNT_BY_FORMAT_SQL = """
SELECT f.format, count(p.book_id) AS book_count
FROM (VALUES ('Paperback'), ('Hardcover')) f(format)
LEFT JOIN physical_book p ON p.format = f.format
GROUP BY f.format
"""


def count_ebooks(c: Catalog) -> DataFrame:
    """Rows of the ebook subtype, whatever their URL."""
    return c.ebook.agg(F.count("*").alias("ebooks"))


COUNT_EBOOKS_SQL = "SELECT count(*) AS ebooks FROM ebook"


def ebook_url_coverage(c: Catalog) -> DataFrame:
    """Ebooks with and without a download URL."""
    url_type = F.when(F.col("ebook_url").isNull(), "No URL").otherwise("Has URL")
    return c.ebook.groupBy(url_type.alias("url_type")).agg(F.count("*").alias("count"))


EBOOK_URL_COVERAGE_SQL = """
SELECT CASE WHEN ebook_url IS NULL THEN 'No URL' ELSE 'Has URL' END AS url_type, count(*) AS count
FROM ebook GROUP BY 1
"""


def price_history_summary(c: Catalog) -> DataFrame:
    """Per book and country: sale days, first and last sale date, price ranges, latest retail.

    Prices are aggregated before they meet the book table, partially on the
    map side, so a book with a price for every day costs one row per task.
    The latest retail price is the one of the latest sale date (ties: the
    highest price id), NULL when that row has none. Prices of books that no
    longer exist are left out.
    """
    latest = F.struct("on_sale_date", "price_id")
    per_book = (c.price.filter(F.col("book_id").isNotNull())
                .groupBy("book_id", "country")
                .agg(F.count("*").alias("price_rows"),
                     F.min("on_sale_date").alias("first_sale_date"),
                     F.max("on_sale_date").alias("last_sale_date"),
                     F.min("list_price").alias("min_list_price"),
                     F.max("list_price").alias("max_list_price"),
                     F.min("retail_price").alias("min_retail_price"),
                     F.max("retail_price").alias("max_retail_price"),
                     F.max_by("retail_price", latest).alias("latest_retail_price")))
    return (c.book.select("book_id", "title").join(per_book, "book_id")
            .select("book_id", "title", "country", "price_rows", "first_sale_date",
                    "last_sale_date", "min_list_price", "max_list_price", "min_retail_price",
                    "max_retail_price", "latest_retail_price"))


PRICE_HISTORY_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, country
                               ORDER BY on_sale_date DESC, price_id DESC) AS rn
  FROM price WHERE book_id IS NOT NULL),
per_book AS (
  SELECT book_id, country, count(*) AS price_rows, min(on_sale_date) AS first_sale_date,
         max(on_sale_date) AS last_sale_date, min(list_price) AS min_list_price,
         max(list_price) AS max_list_price, min(retail_price) AS min_retail_price,
         max(retail_price) AS max_retail_price,
         max(CASE WHEN rn = 1 THEN retail_price END) AS latest_retail_price
  FROM ranked GROUP BY book_id, country)
SELECT p.book_id, b.title, p.country, p.price_rows, p.first_sale_date, p.last_sale_date,
       p.min_list_price, p.max_list_price, p.min_retail_price, p.max_retail_price,
       p.latest_retail_price
FROM per_book p JOIN book b ON b.book_id = p.book_id
"""


def author_summary(c: Catalog) -> DataFrame:
    """Per author: books, first and latest publication year, rated books and mean rating.

    Links are reduced to distinct author-book pairs of existing books and
    authors, then aggregated per author with partial aggregation, so an
    author credited on a large share of books costs one row per task. The
    mean is the unweighted mean of the books' average ratings.
    """
    pairs = (c.links("author").select("book_id", "entity_id").distinct()
             .join(c.book.select("book_id", "publication_year"), "book_id")
             .join(c.ratings.select("book_id", "avg_rating"), "book_id", "left"))
    per_author = pairs.groupBy("entity_id").agg(
        F.count("*").alias("books"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
        F.count("avg_rating").alias("rated_books"),
        F.avg(F.col("avg_rating").cast("double")).alias("mean_rating"))
    return (c.entities("author").join(per_author, "entity_id")
            .select(F.col("entity_id").alias("author_id"), F.col("name").alias("author_name"),
                    "books", "first_year", "last_year", "rated_books", "mean_rating"))


AUTHOR_SUMMARY_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.book_id, l.entity_id FROM book_link l WHERE l.kind = 'author'),
per_author AS (
  SELECT p.entity_id, count(*) AS books, min(b.publication_year) AS first_year,
         max(b.publication_year) AS last_year, count(r.avg_rating) AS rated_books,
         avg(CAST(r.avg_rating AS DOUBLE)) AS mean_rating
  FROM pairs p JOIN book b ON b.book_id = p.book_id
  LEFT JOIN ratings r ON r.book_id = p.book_id
  GROUP BY p.entity_id)
SELECT e.entity_id AS author_id, e.name AS author_name, a.books, a.first_year, a.last_year,
       a.rated_books, a.mean_rating
FROM catalog_entity e JOIN per_author a ON a.entity_id = e.entity_id
WHERE e.kind = 'author'
"""
