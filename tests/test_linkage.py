import glob
import os

import numpy as np
import pytest

from folio import jobs
from folio.operators import linkage

SCHEMA = "no long, isbn string, title string, subtitle string, authors array<string>, publisher string, year int, pages int"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_links_are_right_where_the_isbn_is_known(spark, data_root, name):
    folder = os.path.join(data_root, name)
    known = {r.isbn for r in jobs.flatten_editions(spark, folder).select("isbn").distinct().collect()}
    links = jobs.match_without_isbn(spark, folder).collect()
    assert len({r.google_books_id for r in links}) == len(links)
    findable = [r for r in links if r.isbn_13 in known]
    made = [r for r in links if r.isbn_13 and r.linked_isbn]
    assert len(findable) >= 100
    assert sum(r.isbn_13 == r.linked_isbn for r in findable) >= 0.9 * len(findable)
    assert sum(r.isbn_13 == r.linked_isbn for r in made) >= 0.95 * len(made)
    assert any(r.linked_isbn for r in links if r.isbn_13 is None)
    assert all((r.probability is None) == (r.linked_isbn is None) for r in links)


def test_written_tables_agree_with_the_links(spark, data_root):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{root}/**/folio-*", recursive=True))
    links = jobs.match_without_isbn(spark, os.path.join(data_root, "sf0.001")).collect()
    new = set(glob.glob(f"{root}/**/folio-*", recursive=True)) - before
    enriched, quality = (spark.read.parquet(next(p for p in new if name in p)).collect()
                         for name in ("volumes-enriched-by-link", "link-quality"))
    linked = {r.google_books_id: r.linked_isbn for r in links if r.isbn_13 is None}
    assert {r.google_books_id: r.linked_isbn for r in enriched} == linked
    assert not any(r.enriched for r in enriched if r.linked_isbn is None)
    assert quality[0].right == sum(r.isbn_13 is not None and r.isbn_13 == r.linked_isbn for r in links)
    assert quality[0].wrong == sum(bool(r.isbn_13 and r.linked_isbn) and r.isbn_13 != r.linked_isbn for r in links)


def test_odds_follow_the_frequencies_that_made_the_patterns():
    rng = np.random.default_rng(3)
    matches = rng.random(60_000) < 0.2
    agree = np.where(matches[:, None], rng.random((60_000, 4)) < [0.95, 0.9, 0.8, 0.7], rng.random((60_000, 4)) < [0.1, 0.02, 0.3, 0.05])
    patterns, which, counts = np.unique(agree * 2, axis=0, return_inverse=True, return_counts=True)
    odds = linkage.match_odds(patterns, counts)
    found = (odds / (1 + odds))[which.ravel()]
    share = np.bincount(which.ravel(), matches) / counts
    assert np.abs((odds / (1 + odds) - share)[counts > 500]).max() < 0.05
    assert abs(found.mean() - 0.2) < 0.01


def test_common_titles_are_told_apart_by_their_other_fields(spark, monkeypatch):
    monkeypatch.setattr(linkage, "COMMON_KEY", 3)
    rows = [(i, f"978{i}", "Collected Poems", None, [f"Poet {i % 7}"], f"Press {i % 5}", 1900 + i, 100 + 11 * i) for i in range(60)]
    rows += [(i, f"978{i}", f"Title{i} Of{i} One", None, [], None, None, 50 + i) for i in range(60, 90)]
    editions = spark.createDataFrame(rows, SCHEMA).drop("no")
    records = spark.createDataFrame([(*r[:2], f" {r[2].upper()}!", *r[3:]) for r in rows] + [
        (900, None, "Unheard", None, [], None, None, None), (901, None, None, None, None, None, None, None)], SCHEMA).drop("isbn")
    found = {r.no: r.isbn for r in linkage.link_records(records, editions).collect()}
    assert found == {i: f"978{i}" for i in range(90)}
    assert linkage.link_records(records, editions.limit(0)).collect() == []


def test_editions_that_agree_alike_are_written_once_a_record(spark):
    rows = [(i, f"978{i:02}", "Collected Poems", None, [f"Poet {i}"], None, None, None) for i in range(40)]
    editions = spark.createDataFrame(rows, SCHEMA).drop("no")
    records = spark.createDataFrame([(1, None, "Collected Poems", None, ["Nobody"], None, None, None)], SCHEMA).drop("isbn")
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{root}/**/folio-compared-records-*", recursive=True))
    linkage.link_records(records, editions)
    written, = set(glob.glob(f"{root}/**/folio-compared-records-*", recursive=True)) - before
    assert spark.read.parquet(written).count() == 1
