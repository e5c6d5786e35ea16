"""Validation and upserts against small serial models, and whole loads against each other.

Candidate keys, ISBNs and titles below are made up for the tests.
"""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions.columns import classify_format
from folio.operators import catalog_load, graph, maintenance, search, validate
from folio.plans import relational
from folio.sources import snapshots
from folio.sources.schemas import CATALOG_SCHEMAS
from folio.sources.tables import read_catalog, scan_table

from .conftest import rows_of

CANDIDATES = "seq long, isbn_13 string, isbn_10 string, google_books_id string"
STORED_KEYS = "isbn13 string, isbn10 string, google_books_id string"


def serial_unique(stored, candidates):
    """The uniqueness decision taken one record at a time, in arrival order."""
    books = list(stored)
    out = {}
    for seq, x, a, g in sorted(candidates):
        if any(b[0] == x for b in books):
            out[seq] = "update"
        elif (a is not None and any(b[1] == a for b in books)) or (
                g is not None and any(b[2] == g for b in books)):
            out[seq] = "rejected"
        else:
            out[seq] = "new"
            books.append((x, a, g))
    return out


keys = lambda prefix, n: st.sampled_from([f"{prefix}{i}" for i in range(n)])
optional = lambda s: st.one_of(st.none(), s)
candidate_lists = st.lists(st.tuples(keys("x", 4), optional(keys("a", 3)), optional(keys("g", 3))),
                           min_size=1, max_size=10)
stored_lists = st.lists(st.tuples(keys("x", 6), optional(keys("a", 4)), optional(keys("g", 4))),
                        max_size=2)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_lists, cands=candidate_lists)
def test_uniqueness_matches_the_serial_decision(spark, stored, cands):
    rows = [(i + 1, x, a, g) for i, (x, a, g) in enumerate(cands)]
    got = validate.validate_unique(spark.createDataFrame(rows, CANDIDATES),
                                   spark.createDataFrame(stored, STORED_KEYS))
    assert {r.seq: r.outcome for r in got.collect()} == serial_unique(stored, rows)


def test_rejections_chain(spark):
    # B loses its ISBN-10 to A, which leaves B's volume id free for C.
    rows = [(1, "x1", "a1", "g1"), (2, "x2", "a1", "g2"), (3, "x3", "a2", "g2"), (4, "x1", "a9", "g9")]
    got = validate.validate_unique(spark.createDataFrame(rows, CANDIDATES),
                                   spark.createDataFrame([], STORED_KEYS))
    assert {r.seq: r.outcome for r in got.collect()} == {1: "new", 2: "rejected", 3: "new", 4: "update"}


def test_repeats_of_a_clashing_record_are_settled_together(spark, monkeypatch):
    rounds = []
    write = validate.materialize
    monkeypatch.setattr(validate, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    # The second record clashes with the first and is crawled a thousand times; one repeat has a free volume id and ISBN-10.
    rows = [(1, "x1", "a1", "g1")] + [(i, "x2", "a1", "g2") for i in range(2, 1002)]
    rows += [(1002, "x2", "a2", "g2")] + [(i, "x2", "a1", "g2") for i in range(1003, 1010)] + [(2000, "x3", "a3", "g1")]
    got = validate.validate_unique(spark.createDataFrame(rows, CANDIDATES), spark.createDataFrame([], STORED_KEYS))
    assert {r.seq: r.outcome for r in got.collect()} == serial_unique([], rows)
    assert rounds.count("unique-round") <= 3


def test_long_chain_of_rejections(spark):
    # Each record shares its volume id with the one before and its ISBN-10 with the one after.
    rows = [(i, f"x{i}", f"a{i // 2}", f"g{(i + 1) // 2}") for i in range(1, 13)]
    got = validate.validate_unique(spark.createDataFrame(rows, CANDIDATES), spark.createDataFrame([], STORED_KEYS))
    outcomes = {r.seq: r.outcome for r in got.collect()}
    assert outcomes == serial_unique([], rows) and set(outcomes.values()) == {"new", "rejected"}


RECORDS = ("book_id long, seq long, isbn_10 string, isbn_13 string, language_code string, "
           "published_year int, page_count int, maturity_rating string, google_books_id string, "
           "google_preview_link string, google_info_link string, google_canonical_link string, "
           "title string, subtitle string, description string")


def serial_books(stored, records):
    """Books after applying records one at a time: titles last-wins, the rest first-wins."""
    books = {r[0]: list(r) for r in stored}
    for r in sorted(records, key=lambda r: r[1]):
        book_id, _, isbn10, isbn13, lang, year, pages, mat, gid, p, i, c, title, sub, desc = r
        lang = lang if lang is None or len(lang) >= 3 else lang.ljust(3)
        if book_id in books:
            books[book_id][3:6] = [title, sub, desc]
        else:
            books[book_id] = [book_id, isbn10, isbn13, title, sub, desc, lang, year, pages, mat,
                              gid, p, i, c]
    return sorted(tuple(b) for b in books.values())


def test_loading_in_two_batches_equals_one_load(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = read_catalog(spark, root)
    pages = scan_table(spark, root, "volume_pages")
    responses = scan_table(spark, root, "edition_responses")
    cut = pages.agg(F.median("batch_id")).first()[0]
    once, _ = catalog_load.load_batch(c, pages, responses)
    first, judged = catalog_load.load_batch(c, pages.filter(F.col("batch_id") <= cut), responses)
    offset = judged.items.count()
    twice, _ = catalog_load.load_batch(first, pages.filter(F.col("batch_id") > cut), responses,
                                       seq_offset=offset)
    for name in CATALOG_SCHEMAS:
        cols = CATALOG_SCHEMAS[name].fieldNames()
        assert rows_of(getattr(once, name).select(*cols)) == rows_of(getattr(twice, name).select(*cols)), name


def test_snapshot_round_trip_and_repeat_write(spark, data_root, scratch):
    c = read_catalog(spark, os.path.join(data_root, "odd"))
    root = f"{scratch}/snapshot-round-trip"
    report = {r.tbl: r.rows for r in maintenance.snapshot_catalog(c, root, "s1").collect()}
    back = catalog_load.read_catalog_snapshot(spark, root, "s1")
    for name, df in c.tables().items():
        assert rows_of(getattr(back, name)) == rows_of(df)
        assert report[name] == df.count()
    again = {r.tbl: r.rows for r in maintenance.snapshot_catalog(c, root, "s1").collect()}
    assert again == report
    assert len(snapshots.complete_snapshots(spark, root)) == 1


def test_a_snapshot_with_a_failed_table_stays_incomplete_until_retried(spark, scratch):
    root = f"{scratch}/snapshot-failed-table"
    good = {f"t{i}": spark.range(i + 1) for i in range(10)}
    # The failure is made up for the test: one table's job raises while the others write.
    broken = dict(good, bad=spark.range(3).select(F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(Exception):
        snapshots.write_snapshot(broken, root, "s1")
    assert snapshots.read_manifest(spark, root, "s1") is None
    assert snapshots.complete_snapshots(spark, root) == []
    report = {r.tbl: r.rows for r in snapshots.write_snapshot(good, root, "s1").collect()}
    assert report == {name: df.count() for name, df in good.items()}
    assert len(snapshots.complete_snapshots(spark, root)) == 1


def test_footprint_equals_the_files_on_disk(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {r.tbl: r for r in maintenance.catalog_footprint(read_catalog(spark, root)).collect()}
    total = 0
    for name in CATALOG_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        files = [path] if os.path.isfile(path) else [
            os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
            if not f.startswith((".", "_"))]
        size = sum(os.path.getsize(f) for f in files)
        total += size
        assert got[name].bytes == size and got[name].kib == size // 1024, name
    assert got["total"].bytes == total


def test_boolean_search_normalizes_terms(spark):
    titles = [(1, "Python Programming"), (2, "Programs in Python"), (3, "Python"),
              (4, "The programmer's python"), (5, "PROGRAMMED PYTHONS"), (6, None),
              (7, "python, programming; and more programming")]
    books = spark.createDataFrame(titles, "book_id long, title string")
    got = sorted(r.book_id for r in search.search_all_terms(books, "python & programming").collect())
    assert got == [1, 2, 5, 7]
    assert search.search_all_terms(books, "the & and").count() == 0


def test_ranked_search_with_and_without_a_stored_index(spark, scratch):
    titles = [(1, "Python Programming"), (2, "Python"), (3, "Cooking"), (4, "python python"),
              (5, "Programming Pearls and More")]
    books = spark.createDataFrame(titles, "book_id long, title string")
    stored = search.write_postings(search.build_postings(books), f"{scratch}/postings-small")
    fresh = rows_of(search.search_ranked(None, books, "python programming", k=3))
    assert fresh == rows_of(search.search_ranked(stored, books, "python programming", k=3))
    assert [r[1] for r in sorted(fresh)] == [1, 4, 2]


def test_zero_amounts_become_null_in_the_graph_unless_kept(spark, data_root):
    c = read_catalog(spark, os.path.join(data_root, "sf0.01"))
    zero_ratings = c.ratings.filter(F.col("avg_rating") == 0).join(c.book, "book_id", "left_semi").count()
    assert graph.graph_book_nodes(c).filter(F.col("avg_rating") == 0).count() == 0
    assert graph.graph_book_nodes(c, keep_zero=True).filter(F.col("avg_rating") == 0).count() == zero_ratings
    zero_prices = c.price.filter(F.col("list_price") == 0).count()
    assert graph.graph_price_nodes(c, keep_zero=True).filter(F.col("list_price") == 0).count() == zero_prices


def test_a_catalog_built_by_loading_alone_has_every_book_in_a_subtype(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    stored = read_catalog(spark, root)
    empty = stored.replace(**{name: df.limit(0) for name, df in stored.tables().items()})
    built, _ = catalog_load.load_batch(empty, scan_table(spark, root, "volume_pages"),
                                       scan_table(spark, root, "edition_responses"))
    assert built.book.count() > 0
    assert relational.uncovered_books(built).count() == 0
    assert built.price.filter(F.col("retail_price") > F.col("list_price")).count() == 0


def test_format_classification(spark):
    rows = [(True, "paperback"), (False, "paperback"), (False, "HARDCOVER"), (False, "spiral"),
            (None, None), (False, "Paperback")]
    df = spark.createDataFrame(rows, "is_ebook boolean, fmt string")
    got = [r.f for r in df.select(classify_format("is_ebook", "fmt").alias("f")).collect()]
    assert got == ["Ebook", "Paperback", "Hardcover", "Hardcover", "Hardcover", "Paperback"]


def test_replaying_a_batch_changes_nothing(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = read_catalog(spark, root)
    pages = scan_table(spark, root, "volume_pages")
    responses = scan_table(spark, root, "edition_responses")
    once, _ = catalog_load.load_batch(c, pages, responses)
    again, _ = catalog_load.load_batch(once, pages, responses)
    for name in CATALOG_SCHEMAS:
        cols = CATALOG_SCHEMAS[name].fieldNames()
        assert rows_of(getattr(once, name).select(*cols)) == rows_of(getattr(again, name).select(*cols)), name
