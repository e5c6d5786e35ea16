import os

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.operators import graph
from folio.operators import related_books as related
from folio.operators.related_books import RELATED_BOOKS_SQL, _one_by_one, related_books
from folio.sources.tables import read_catalog

from .conftest import duck, rows_of, sql_rows


@pytest.fixture(scope="module")
def stored(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    root = f"{scratch}/related-graph"
    graph.write_graph(read_catalog(spark, folder), root)
    return graph.read_graph(spark, root), sql_rows(duck(folder), RELATED_BOOKS_SQL)


@pytest.mark.parametrize("frequent", [0, 12, 75, 10_000])
def test_result_is_exact_wherever_the_line_is_drawn(stored, frequent):
    tables, expected = stored
    assert rows_of(related_books(tables["Book"], tables["edges"], frequent=frequent)) == expected


def test_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert rows_of(jobs.related_books(spark, folder)) == sql_rows(duck(folder), RELATED_BOOKS_SQL)


def test_a_feature_of_all_books_relates_nothing(spark):
    edges = spark.createDataFrame([(b, "Author", 1, "AUTHORED_BY") for b in range(4)] + [
        (b, "Subject", 1, "HAS_SUBJECT") for b in (1, 2)], graph.EDGE_SCHEMA)
    books = spark.createDataFrame([(b, f"Book {b}") for b in range(4)], "id long, title string")
    found = rows_of(related_books(books, edges, frequent=1))
    assert found == [(1, 1, 2, "Book 2", 0.693147, 2), (2, 1, 1, "Book 1", 0.693147, 2)]
    assert rows_of(related_books(books, edges.limit(0))) == []


def test_pairs_of_books_are_not_shuffled(spark):
    links = spark.createDataFrame([(b, ("HAS_SUBJECT", b % 3), False, 1.0) for b in range(9)],
                                  "src long, feature struct<type:string,dst:long>, frequent boolean, weight double")
    common = F.array().cast("array<struct<feature:struct<type:string,dst:long>,weight:double>>")
    found = _one_by_one(links, links.select("src", common.alias("common")), 2)
    after_pairing = found._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "Window" in after_pairing and "Exchange" not in after_pairing
    assert {(r.book_id, r.related_id) for r in found.collect()} == {(a, b) for a in range(9) for b in range(9) if a != b and a % 3 == b % 3}


def test_tasks_grow_with_the_pairs_of_books(spark, monkeypatch):
    links = spark.createDataFrame([(b, ("HAS_SUBJECT", b % 3), b % 3 == 2, 1.0) for b in range(90)],
                                  "src long, feature struct<type:string,dst:long>, frequent boolean, weight double")
    common = F.array().cast("array<struct<feature:struct<type:string,dst:long>,weight:double>>")
    classes = links.select("src", common.alias("common"))
    monkeypatch.setattr(related, "TASK_PAIRS", 100)
    # Two subjects of 30 books each have 1,800 pairs; the third is frequent.
    found = _one_by_one(links, classes, 2)
    assert found.rdd.getNumPartitions() == 19
    assert found.count() == 2 * 60
    assert _one_by_one(links.limit(0), classes, 2).count() == 0
