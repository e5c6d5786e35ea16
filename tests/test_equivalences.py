"""Different formulations of one question give the same rows."""

import os

from pyspark.sql import functions as F

from folio.operators import graph as g
from folio.operators import maintenance
from folio.plans import relational as rel
from folio.plans.agreement import relational_graph_agreement
from folio.sources.tables import read_catalog

from .conftest import rows_of


def _catalog(spark, data_root, folder="odd"):
    return read_catalog(spark, os.path.join(data_root, folder))


def test_set_operations_equal_their_join_forms(spark, data_root):
    c = _catalog(spark, data_root)
    assert rows_of(rel.authored_and_published(c)) == rows_of(rel.authored_and_published_join(c))
    assert rows_of(rel.authored_or_published(c)) == rows_of(rel.authored_or_published_join(c))
    assert rows_of(rel.authored_not_published(c)) == rows_of(rel.authored_not_published_join(c))


def test_uncovered_books_by_anti_join_and_outer_join(spark, data_root):
    c = _catalog(spark, data_root)
    assert rows_of(rel.uncovered_books(c)) == rows_of(rel.uncovered_books_outer(c))


def test_division_with_unknown_and_no_names(spark, data_root):
    c = _catalog(spark, data_root, "sf0.01")
    known = rows_of(rel.books_with_all_subjects(c))
    assert rows_of(rel.books_with_all_subjects(c, ["Mathematics", "Computer science", "No such subject"])) == known
    assert rows_of(rel.books_with_all_subjects(c, ["No such subject"])) == rows_of(c.book.select("book_id", "title"))


def test_relational_and_graph_answers_agree(spark, data_root):
    c = _catalog(spark, data_root, "sf0.01")
    report = {r["check"]: r for r in relational_graph_agreement(c).collect()}
    assert set(report) == {"books_after_year", "count_by_format", "books_per_known_year", "top_long_books"}
    assert all(r["equal"] for r in report.values())
    nodes = g.graph_book_nodes(c)
    assert g.graph_count_ebook_urls(nodes).first()["books"] <= g.graph_count_ebooks(nodes).first()["books"]


def test_outer_joins_collapse_when_every_rating_has_its_book(spark, data_root):
    c = _catalog(spark, data_root, "sf0.01")
    kept = c.replace(ratings=c.ratings.join(c.book.select("book_id"), "book_id", "left_semi"))
    assert rows_of(rel.ratings_right(kept)) == rows_of(rel.ratings_inner(kept))
    assert rows_of(rel.ratings_full(kept)) == rows_of(rel.ratings_left(kept))
    # A rating whose book is gone separates the two forms again.
    orphan = c.ratings.limit(1).withColumn("book_id", F.lit(-1).cast("bigint"))
    broken = kept.replace(ratings=kept.ratings.unionByName(orphan))
    assert rel.ratings_right(broken).count() == rel.ratings_inner(broken).count() + 1


def test_clustered_layout_keeps_rows_and_prunes_partitions(spark, data_root, scratch):
    c = _catalog(spark, data_root, "sf0.01")
    clustered = c.replace(book=maintenance.cluster_books(c.book, f"{scratch}/clustered-books"))
    assert rows_of(clustered.book) == rows_of(c.book)
    for query in (rel.books_after_year, rel.top_long_books, rel.books_per_known_year):
        assert rows_of(query(clustered)) == rows_of(query(c))
    plan = rel.books_after_year(clustered)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(publication_year" in plan
