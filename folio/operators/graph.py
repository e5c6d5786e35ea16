"""Property-graph projection of the catalog and queries over it.

Nodes are one table per label and edges one table of ``(src, type,
dst_label, dst)`` rows, every edge starting at a book. Node identity is
``(label, id)`` with the catalog's own ids, so edges are built by semi joins
against the node keys and no read query needs to traverse an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.relational import _count_formats
from ..functions.columns import pad3
from ..sources.snapshots import latest_snapshot, new_snapshot_id, read_snapshot_table, write_snapshot
from ..sources.tables import Catalog

# Entity kind, node label and edge type from a book to that entity.
ENTITY_LABELS = (
    ("publisher", "Publisher", "PUBLISHED_BY"),
    ("author", "Author", "AUTHORED_BY"),
    ("category", "Category", "CATEGORIZED_AS"),
    ("subject", "Subject", "HAS_SUBJECT"),
)
PRICE_EDGE = "PRICED_AT"
NODE_LABELS = tuple(label for _, label, _ in ENTITY_LABELS) + ("Book", "Price")
EDGE_TYPES = (PRICE_EDGE,) + tuple(edge for _, _, edge in ENTITY_LABELS)

BOOK_COLUMNS = ("isbn10", "isbn13", "title", "subtitle", "description", "language_code",
                "publication_year", "page_count", "maturity_rating", "google_books_id",
                "google_preview_link", "google_info_link", "google_canonical_link")
# What a book node takes from the tables beside the book's own.
JOINED_COLUMNS = {"ratings": ["avg_rating", "ratings_count"], "physical_book": ["format"], "ebook": ["ebook_url"]}
NODE_COLUMNS = ("id", *BOOK_COLUMNS, "avg_rating", "ratings_count", "format", "ebook_url", "is_ebook")
EDGE_SCHEMA = "src long, dst_label string, dst long, type string"


def _mapping(pairs, col: str) -> F.Column:
    expr = None
    for key, value in pairs:
        expr = (F.when(F.col(col) == key, value) if expr is None
                else expr.when(F.col(col) == key, value))
    return expr


def graph_entity_nodes(c: Catalog) -> DataFrame:
    """``(label, id, name)`` for publishers, authors, categories and subjects."""
    label = _mapping([(k, lab) for k, lab, _ in ENTITY_LABELS], "kind")
    return (c.catalog_entity.filter(F.col("kind").isin([k for k, _, _ in ENTITY_LABELS]))
            .select(label.alias("label"), F.col("entity_id").alias("id"), "name"))


def _nonzero_double(col: str, keep_zero: bool = False) -> F.Column:
    as_double = F.col(col).cast("double")
    return as_double if keep_zero else F.when(F.col(col) != 0, as_double)


def graph_book_nodes(c: Catalog, keep_zero: bool = False,
                     columns: tuple[str, ...] = NODE_COLUMNS) -> DataFrame:
    """Books with rating and both subtypes folded in, and the ebook flag.

    A zero rating becomes NULL unless ``keep_zero``, and ``is_ebook`` holds
    when the book has an ebook URL or no physical format, so a book in
    neither subtype is flagged. Only tables that ``columns`` need are joined.
    """
    needed = {*columns, *(("format", "ebook_url") if "is_ebook" in columns else ())}
    nodes = c.book
    for table, taken in JOINED_COLUMNS.items():
        if needed.intersection(taken):
            nodes = nodes.join(c.tables()[table].select("book_id", *taken), "book_id", "left")
    made = {"id": F.col("book_id"), "avg_rating": _nonzero_double("avg_rating", keep_zero),
            "is_ebook": F.col("ebook_url").isNotNull() | F.col("format").isNull()}
    return nodes.select(*[made.get(name, F.col(name)).alias(name) for name in columns])


def graph_price_nodes(c: Catalog, keep_zero: bool = False) -> DataFrame:
    """Prices without their book id, the date as text, amounts as doubles.

    A zero amount becomes NULL unless ``keep_zero``.
    """
    return c.price.select(
        F.col("price_id").alias("id"), "country",
        F.date_format("on_sale_date", "yyyy-MM-dd").alias("on_sale_date"), "saleability",
        _nonzero_double("list_price", keep_zero).alias("list_price"),
        _nonzero_double("retail_price", keep_zero).alias("retail_price"),
        "list_price_currency_code", "retail_price_currency_code", "buy_link")


def graph_price_edges(c: Catalog) -> DataFrame:
    """A PRICED_AT edge from each existing book to each of its prices."""
    return (c.price.join(c.book.select("book_id"), "book_id", "left_semi")
            .select(F.col("book_id").alias("src"), F.lit(PRICE_EDGE).alias("type"),
                    F.lit("Price").alias("dst_label"), F.col("price_id").alias("dst")))


def graph_link_edges(c: Catalog) -> DataFrame:
    """Edges from books to their entities; links to missing ends vanish."""
    kinds = [k for k, _, _ in ENTITY_LABELS]
    entities = c.catalog_entity.select("entity_id", "kind")
    # The semi join on book_id comes first: its hash partitioning on book_id
    # already groups every repeated link together, so removing repeats after
    # it needs no shuffle of its own.
    return (c.book_link.filter(F.col("kind").isin(kinds))
            .join(c.book.select("book_id"), "book_id", "left_semi")
            .distinct()
            .join(entities, ["entity_id", "kind"], "left_semi")
            .select(F.col("book_id").alias("src"),
                    _mapping([(k, e) for k, _, e in ENTITY_LABELS], "kind").alias("type"),
                    _mapping([(k, lab) for k, lab, _ in ENTITY_LABELS], "kind").alias("dst_label"),
                    F.col("entity_id").alias("dst")))


def project_graph(c: Catalog) -> dict[str, DataFrame]:
    """All node tables by label plus the edge table, as lazy DataFrames."""
    entities = graph_entity_nodes(c)
    tables = {f"nodes_{label}": entities.filter(F.col("label") == label).select("id", "name")
              for _, label, _ in ENTITY_LABELS}
    tables["nodes_Book"] = graph_book_nodes(c)
    tables["nodes_Price"] = graph_price_nodes(c)
    tables["edges"] = graph_price_edges(c).unionByName(graph_link_edges(c))
    return tables


def write_graph(c: Catalog, root: str, snapshot_id: str | None = None) -> tuple[str, DataFrame]:
    """Write the graph as a new complete version under ``root``.

    The new version replaces the previous graph for every reader, which
    always reads the newest complete version; edges are partitioned by type.
    Returns the version id and the report of rows per label and edge type.
    """
    snapshot_id = snapshot_id or new_snapshot_id()
    tables = project_graph(c)
    manifest = write_snapshot(tables, root, snapshot_id, partition_by={"edges": ["type"]})
    attempt = manifest.first()["attempt"]
    spark = c.book.sparkSession
    node_counts = [
        read_snapshot_table(spark, root, snapshot_id, f"nodes_{label}",
                            tables[f"nodes_{label}"].schema, attempt=attempt)
        .agg(F.count("*").alias("rows")).select(F.lit("node").alias("kind"),
                                                 F.lit(label).alias("name"), "rows")
        for label in NODE_LABELS]
    edges = read_snapshot_table(spark, root, snapshot_id, "edges", tables["edges"].schema, attempt=attempt)
    edge_counts = edges.groupBy("type").agg(F.count("*").alias("rows"))
    all_types = spark.createDataFrame([(t,) for t in EDGE_TYPES], "type string")
    edge_report = (all_types.join(edge_counts, "type", "left")
                   .select(F.lit("edge").alias("kind"), F.col("type").alias("name"),
                           F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    report = node_counts[0]
    for df in node_counts[1:]:
        report = report.unionByName(df)
    return snapshot_id, report.unionByName(edge_report)


def read_graph(spark: SparkSession, root: str, snapshot_id: str | None = None) -> dict[str, DataFrame]:
    """The node tables by label and the ``edges`` of a stored graph, by default the newest one."""
    snapshot_id = snapshot_id or latest_snapshot(spark, root)[0]
    graph = {label: read_snapshot_table(spark, root, snapshot_id, f"nodes_{label}") for label in NODE_LABELS}
    return graph | {"edges": read_snapshot_table(spark, root, snapshot_id, "edges", EDGE_SCHEMA)}


def graph_books_after_year(nodes: DataFrame, year: int = 2023) -> DataFrame:
    """Label scan: books published after ``year``."""
    return nodes.filter(F.col("publication_year") > year).select("id", "title", "publication_year")


def graph_count_by_format(nodes: DataFrame) -> DataFrame:
    """Book nodes per physical format, both formats reported."""
    return _count_formats(nodes)


def graph_count_ebook_urls(nodes: DataFrame) -> DataFrame:
    """Book nodes carrying an ebook URL."""
    return nodes.agg(F.count("ebook_url").alias("books"))


def graph_count_ebooks(nodes: DataFrame) -> DataFrame:
    """Book nodes flagged as ebooks, books in neither subtype included."""
    return nodes.agg(F.count_if(F.col("is_ebook")).alias("books"))


def graph_top_long_books(nodes: DataFrame, lang: str = "en", pages: int = 10000,
                         n: int = 10) -> DataFrame:
    """The ``n`` newest book nodes in ``lang`` above ``pages`` pages."""
    return (nodes.filter((F.col("language_code") == pad3(F.lit(lang)))
                         & (F.col("page_count") > pages) & F.col("publication_year").isNotNull())
            .orderBy(F.desc("publication_year"), F.asc("id"))
            .limit(n)
            .select("id", "title", "publication_year", "language_code", "page_count"))


def graph_books_per_year(nodes: DataFrame) -> DataFrame:
    """Book nodes per known publication year."""
    return (nodes.filter(F.col("publication_year").isNotNull())
            .groupBy(F.col("publication_year").alias("year"))
            .agg(F.count("*").alias("number_of_books")))


GRAPH_ENTITY_NODES_SQL = """
SELECT CASE kind WHEN 'publisher' THEN 'Publisher' WHEN 'author' THEN 'Author'
                 WHEN 'category' THEN 'Category' WHEN 'subject' THEN 'Subject' END AS label,
       entity_id AS id, name
FROM catalog_entity WHERE kind IN ('publisher', 'author', 'category', 'subject')
"""

_BOOK_NODES_SQL = """
SELECT b.book_id AS id, b.isbn10, b.isbn13, b.title, b.subtitle, b.description, b.language_code,
       b.publication_year, b.page_count, b.maturity_rating, b.google_books_id,
       b.google_preview_link, b.google_info_link, b.google_canonical_link,
       CASE WHEN r.avg_rating <> 0 THEN CAST(r.avg_rating AS DOUBLE) END AS avg_rating,
       r.ratings_count, p.format, e.ebook_url,
       (e.ebook_url IS NOT NULL OR p.format IS NULL) AS is_ebook
FROM book b
LEFT JOIN ratings r ON r.book_id = b.book_id
LEFT JOIN physical_book p ON p.book_id = b.book_id
LEFT JOIN ebook e ON e.book_id = b.book_id
"""
GRAPH_BOOK_NODES_SQL = _BOOK_NODES_SQL

GRAPH_PRICE_NODES_SQL = """
SELECT price_id AS id, country, strftime(on_sale_date, '%Y-%m-%d') AS on_sale_date, saleability,
       CASE WHEN list_price <> 0 THEN CAST(list_price AS DOUBLE) END AS list_price,
       CASE WHEN retail_price <> 0 THEN CAST(retail_price AS DOUBLE) END AS retail_price,
       list_price_currency_code, retail_price_currency_code, buy_link
FROM price
"""

GRAPH_PRICE_EDGES_SQL = """
SELECT book_id AS src, 'PRICED_AT' AS type, 'Price' AS dst_label, price_id AS dst
FROM price WHERE book_id IN (SELECT book_id FROM book)
"""

_LINK_EDGES_SQL = """
SELECT DISTINCT l.book_id AS src,
       CASE l.kind WHEN 'publisher' THEN 'PUBLISHED_BY' WHEN 'author' THEN 'AUTHORED_BY'
                   WHEN 'category' THEN 'CATEGORIZED_AS' WHEN 'subject' THEN 'HAS_SUBJECT' END AS type,
       CASE l.kind WHEN 'publisher' THEN 'Publisher' WHEN 'author' THEN 'Author'
                   WHEN 'category' THEN 'Category' WHEN 'subject' THEN 'Subject' END AS dst_label,
       l.entity_id AS dst
FROM book_link l
WHERE l.kind IN ('publisher', 'author', 'category', 'subject')
  AND l.book_id IN (SELECT book_id FROM book)
  AND EXISTS (SELECT 1 FROM catalog_entity e WHERE e.entity_id = l.entity_id AND e.kind = l.kind)
"""
GRAPH_LINK_EDGES_SQL = _LINK_EDGES_SQL

GRAPH_BOOKS_AFTER_YEAR_SQL = f"""
SELECT id, title, publication_year FROM ({_BOOK_NODES_SQL}) n WHERE publication_year > 2023
"""

GRAPH_COUNT_BY_FORMAT_SQL = f"""
SELECT f.format, count(n.id) AS book_count
FROM (VALUES ('Paperback'), ('Hardcover')) f(format)
LEFT JOIN ({_BOOK_NODES_SQL}) n ON n.format = f.format
GROUP BY f.format
"""

GRAPH_COUNT_EBOOK_URLS_SQL = f"SELECT count(ebook_url) AS books FROM ({_BOOK_NODES_SQL}) n"

GRAPH_COUNT_EBOOKS_SQL = f"SELECT count(*) FILTER (WHERE is_ebook) AS books FROM ({_BOOK_NODES_SQL}) n"

GRAPH_TOP_LONG_BOOKS_SQL = f"""
SELECT id, title, publication_year, language_code, page_count FROM ({_BOOK_NODES_SQL}) n
WHERE language_code = 'en ' AND page_count > 10000 AND publication_year IS NOT NULL
ORDER BY publication_year DESC, id ASC LIMIT 10
"""

GRAPH_BOOKS_PER_YEAR_SQL = f"""
SELECT publication_year AS year, count(*) AS number_of_books FROM ({_BOOK_NODES_SQL}) n
WHERE publication_year IS NOT NULL GROUP BY publication_year
"""

MIGRATE_TO_GRAPH_SQL = f"""
SELECT 'node' AS kind, l.label AS name, count(e.entity_id) AS rows
FROM (VALUES ('publisher', 'Publisher'), ('author', 'Author'), ('category', 'Category'),
             ('subject', 'Subject')) l(k, label)
LEFT JOIN catalog_entity e ON e.kind = l.k GROUP BY l.label
UNION ALL SELECT 'node', 'Book', count(*) FROM book
UNION ALL SELECT 'node', 'Price', count(*) FROM price
UNION ALL SELECT 'edge', 'PRICED_AT', count(*) FROM ({GRAPH_PRICE_EDGES_SQL}) p
UNION ALL
SELECT 'edge', t.type, count(x.src)
FROM (VALUES ('AUTHORED_BY'), ('PUBLISHED_BY'), ('CATEGORIZED_AS'), ('HAS_SUBJECT')) t(type)
LEFT JOIN ({_LINK_EDGES_SQL}) x ON x.type = t.type GROUP BY t.type
"""
