"""Latency of the demonstration queries on both stores, before and after clustering.

Six questions are asked of the relational catalog and of its graph
projection: books after a year, physical books per format, ebooks, the
newest long English books, books per known year, and a title search. Each
runs once on the tables as stored and once after the clustered layout has
been written (books partitioned by year and sorted by language and pages,
physical books by format, and for the graph a stored title index). A query
is executed in full on the cluster into Spark's no-op sink, so its time
covers the whole plan without moving its rows to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators import maintenance
from ..operators import search
from ..sources.tables import Catalog
from . import relational as rel

SEARCH_QUERY = "python programming"
BOOLEAN_QUERY = "python & programming"


def _relational_queries(c: Catalog) -> dict[str, Callable[[], DataFrame]]:
    return {
        "books_after_year": lambda: rel.books_after_year(c),
        "count_by_format": lambda: rel.count_by_format(c),
        "count_ebooks": lambda: rel.count_ebooks(c),
        "top_long_books": lambda: rel.top_long_books(c),
        "books_per_known_year": lambda: rel.books_per_known_year(c),
        "title_search": lambda: search.search_all_terms(c.book, BOOLEAN_QUERY),
    }


def _graph_queries(nodes: DataFrame, books: DataFrame,
                   postings: DataFrame | None) -> dict[str, Callable[[], DataFrame]]:
    return {
        "books_after_year": lambda: g.graph_books_after_year(nodes),
        "count_by_format": lambda: g.graph_count_by_format(nodes),
        "count_ebooks": lambda: g.graph_count_ebooks(nodes),
        "top_long_books": lambda: g.graph_top_long_books(nodes),
        "books_per_known_year": lambda: g.graph_books_per_year(nodes),
        "title_search": lambda: search.search_ranked(postings, books, SEARCH_QUERY),
    }


def timed(df: DataFrame) -> float:
    """Seconds to execute ``df`` in full into the no-op sink."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def clustered_catalog(c: Catalog, root: str) -> Catalog:
    """The catalog with books and physical books rewritten in the clustered layout."""
    book = maintenance.cluster_books(c.book, f"{root}/book")
    physical = maintenance.write_clustered(c.physical_book, f"{root}/physical_book",
                                           partition_by=["format"], sort_by=["book_id"])
    return c.replace(book=book, physical_book=physical)


def query_latency_benchmark(c: Catalog, root: str) -> DataFrame:
    """``(store, layout, query, seconds, rows)`` for the six questions on both stores.

    ``root`` is a new folder for the clustered tables, the stored graph
    nodes and the title index.
    """
    spark = c.book.sparkSession
    results = []

    def run(store: str, layout: str, queries: dict[str, Callable[[], DataFrame]]) -> None:
        for name, make in queries.items():
            seconds = timed(make())
            results.append((store, layout, name, round(seconds, 4), make().count()))

    run("relational", "stored", _relational_queries(c))
    nodes = g.graph_book_nodes(c)
    run("graph", "stored", _graph_queries(nodes, c.book, None))

    clustered = clustered_catalog(c, f"{root}/relational")
    run("relational", "clustered", _relational_queries(clustered))
    stored_nodes = maintenance.write_clustered(
        nodes, f"{root}/graph/nodes_Book", partition_by=["publication_year"],
        sort_by=["language_code", "page_count", "id"])
    postings = search.write_postings(search.build_postings(c.book), f"{root}/graph/postings")
    run("graph", "clustered", _graph_queries(stored_nodes, clustered.book, postings))

    schema = "store string, layout string, query string, seconds double, rows bigint"
    return spark.createDataFrame(results, schema).withColumn("rows", F.col("rows").cast("bigint"))
