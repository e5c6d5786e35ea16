import os
from collections import defaultdict

import pytest

from folio import jobs
from folio.operators import stored_views
from folio.operators.catalog_load import read_catalog_snapshot
from folio.plans import views
from folio.sources import parts, snapshots
from folio.sources.tables import read_catalog

from .conftest import rows_of


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refreshed_views_equal_views_computed_anew(spark, data_root, tmp_path, name):
    folder, root = os.path.join(data_root, name), str(tmp_path)
    changes = {tuple(r) for r in jobs.refresh_book_views(spark, folder, root).collect()}
    loads = [read_catalog(spark, folder)] + [
        read_catalog_snapshot(spark, f"{root}/catalog", s) for s, _ in snapshots.complete_snapshots(spark, f"{root}/catalog")]
    assert len(loads) == 3
    expected = set()
    for view, compute in stored_views.BOOK_VIEWS.items():
        states = []
        for c in loads:
            books = defaultdict(set)
            for row in rows_of(compute(c)):
                books[row[0]].add(row)
            states.append(books)
        for load, (old, new) in enumerate(zip(states, states[1:]), 1):
            expected |= {(load, view, b, "added" if b not in old else "removed" if b not in new else "changed")
                         for b in old.keys() | new.keys() if old.get(b) != new.get(b)}
        assert rows_of(stored_views.read_view(loads[-1], root, view)) == rows_of(compute(loads[-1]))
    assert changes == expected and {c for *_, c in changes} >= {"added", "changed"}

    # The same catalog again changes nothing and writes nothing.
    held = {view: parts.versions(spark, f"{root}/{view}") for view in stored_views.BOOK_VIEWS}
    assert rows_of(stored_views.refresh_views(loads[-1], loads[-1], root)) == []
    assert held == {view: parts.versions(spark, f"{root}/{view}") for view in stored_views.BOOK_VIEWS}


def test_only_replaced_parts_are_written(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.range(500).selectExpr("id", "id * 2 AS twice")
    first = parts.write_parts(rows, root, "id")
    old = parts.manifest(spark, root)
    part = {r[0] for r in rows.filter("id = 77").select(parts.part_of("id")).collect()}
    new = rows.filter(parts.part_of("id").isin(part)).selectExpr("id", "-1L AS twice")
    assert parts.write_parts(new, root, "id", part) == part and part < first
    now = parts.manifest(spark, root)
    assert {p for p in now if now[p] != old[p]} == part
    found = dict(map(tuple, parts.read_parts(spark, root, rows.schema).collect()))
    changed = {r.id for r in new.collect()}
    assert found == {i: -1 if i in changed else 2 * i for i in range(500)}
    assert parts.read_parts(spark, root, rows.schema, parts.versions(spark, root)[0]).filter("twice < 0").isEmpty()

    # A part that loses all rows goes, and a table may be empty.
    parts.write_parts(new.limit(0), root, "id", part)
    assert set(parts.manifest(spark, root)) == first - part
    parts.write_parts(rows.limit(0), root, "id")
    assert parts.read_parts(spark, root, rows.schema).collect() == []


def test_changed_rows_are_found_without_shuffling_their_texts(spark):
    schema = "book_id long, title string, subtitle string"
    old = spark.createDataFrame([(1, "a", None), (2, "b", "c"), (3, "d", "e"), (4, None, None)], schema)
    new = spark.createDataFrame([(1, None, "a"), (2, "b", "c"), (4, None, None), (5, "f", None)], schema)
    found = stored_views.differing_keys(old, new, "book_id")
    assert {r[0] for r in found.collect()} == {1, 3, 5}
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    grouped = [line for line in plan if "HashAggregate(keys=" in line]
    assert grouped and not any("title" in line for line in grouped)


def test_names_of_all_kinds_come_from_one_pass_over_the_links(spark, data_root):
    c = read_catalog(spark, os.path.join(data_root, "sf0.001"))
    plan = views.admin_book_info(c)._jdf.queryExecution().executedPlan().toString().splitlines()
    links = [line for line in plan if "FileScan parquet" in line and "book_id#" in line and "entity_id#" in line]
    assert len(links) == 2  # one for the names, one for the publishers
    held = c.replace(
        catalog_entity=spark.createDataFrame([
            (1, "author", "B"), (1, "subject", "S"), (2, "author", "A"), (2, "author", "A"), (3, "author", None),
            (4, "category", "C"), (4, None, "D")], "entity_id long, kind string, name string"),
        book_link=spark.createDataFrame([
            (1, "author", 1), (1, "author", 1), (1, "author", 2), (1, "author", 3), (1, "subject", 1), (1, "category", 9),
            (2, "author", 3), (2, None, 4), (3, "subject", 4), (4, "category", 4)], "book_id long, kind string, entity_id long"))
    assert rows_of(views.rolled_up_names(held)) == [(1, "A; B", None, "S"), (2, None, None, None), (4, None, "C", None)]
    assert rows_of(views.rolled_up_names(held, "authors")) == [(1, "A; B"), (2, None)]


def test_changed_books_follow_links_and_names(spark, data_root):
    old = read_catalog(spark, os.path.join(data_root, "sf0.001"))
    link = "book_id long, kind string, entity_id long"
    entity = "entity_id long, kind string, name string"
    old = old.replace(book_link=spark.createDataFrame([(1, "author", 1), (2, "author", 2), (3, "author", 3), (3, "author", 3)], link),
                      catalog_entity=spark.createDataFrame([(1, "author", "A"), (2, "author", "B"), (3, "author", None)], entity))
    new = old.replace(book_link=spark.createDataFrame([(2, "author", 2), (3, "author", 3), (4, "author", 2), (5, "author", 4)], link),
                      catalog_entity=spark.createDataFrame([(1, "author", "A"), (2, "author", "B"), (3, "author", "C")], entity))
    # Book 1 lost a link, 4 and 5 have a new one, and the author of 3 has another name.
    assert {r[0] for r in stored_views.changed_books(old, new).collect()} == {1, 3, 4, 5}
