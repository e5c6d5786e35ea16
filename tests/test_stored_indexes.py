"""Stems, the refreshed title index, growing loads, source comparison and the author network."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.functions.columns import title_terms
from folio.functions.stemming import english_stems
from folio.operators import catalog_load, graph, ingest, search
from folio.sources.tables import read_catalog, scan_table

from .conftest import rows_of

STEMS = """consigned consign consistency consist consolingly consol conspiracy conspiraci knackeries knackeri
kneeled kneel knitting knit managing manag manage manag boxes box programming program generally general
generic generic communities communiti hopping hop hoping hope falling fall tying tie cries cri ties tie gas gas
this this agreed agre feed feed luxuriated luxuri by by say say relational relat nationalization nation
analogy analog quickly quick electrical electr adoption adopt replacement replac roll roll news news
skies sky succeeding succeed innings inning 2nd 2nd usefulness use bedding bed""".split()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_stems_of_known_words(spark):
    found = spark.createDataFrame([(STEMS[::2],)], "t array<string>").select(english_stems(F.col("t"))).first()[0]
    assert found == STEMS[1::2]


def test_a_search_finds_other_forms_of_a_word(spark):
    books = spark.createDataFrame([(1, "Managing the Boxes"), (2, "Box"), (3, None)], "book_id long, title string")
    found = lambda query: {r.book_id for r in search.search_all_terms(books, query).collect()}
    assert (found("manage"), found("box"), found("the box manager")) == ({1}, {1, 2}, {1})


def test_books_of_a_stem_count_once(spark, folder):
    books = defaultdict(set)
    found = jobs.title_word_stems(spark, folder).collect()
    stem = {r.term: r.stem for r in found}
    for book, terms in scan_table(spark, folder, "book").select("book_id", title_terms("title")).collect():
        for term in terms:
            books[stem[term]].add(book)
    assert len(stem) == len(found)
    assert all(r.books == len(books[r.stem]) for r in found)


def test_changes_turn_the_old_index_into_the_new_one(spark, folder):
    old = {tuple(r) for r in jobs.build_postings(spark, folder).collect()}
    new = {tuple(r) for r in search.build_postings(jobs.upsert_books(spark, folder)).collect()}
    changes = jobs.refresh_title_index(spark, folder).collect()
    assert {tuple(r) for r in changes} == {("removed", *r) for r in old - new} | {("added", *r) for r in new - old}


def test_later_loads_add_to_the_last_catalog(spark, folder, tmp_path):
    pages, responses = scan_table(spark, folder, "volume_pages"), scan_table(spark, folder, "edition_responses")
    stored, root = read_catalog(spark, folder), str(tmp_path)
    few = pages.filter("page_id % 2 = 0")
    _, first = catalog_load.load_new_pages(spark, few, responses, stored, root)
    before, second = catalog_load.load_new_pages(spark, pages, responses, stored, root)
    assert rows_of(before.book) == rows_of(first.book)
    expected, _ = catalog_load.load_batch(first, pages.filter("page_id % 2 != 0"), responses)
    for name, table in second.tables().items():
        assert rows_of(table) == rows_of(expected.tables()[name].select(*table.columns)), name
    again = catalog_load.count_changes(*catalog_load.load_new_pages(spark, pages, responses, stored, root)).collect()
    assert {(r.added, r.changed) for r in again} == {(0, 0)}
    report = {r.tbl: r for r in catalog_load.count_changes(first, second).collect()}
    old, new = ({r.book_id: r for r in c.book.collect()} for c in (first, second))
    assert report["book"].added == len(new.keys() - old.keys())
    assert report["book"].changed == sum(new[i] != old[i] for i in old)


def test_sources_compare_as_in_a_loop(spark, folder):
    volumes = ingest.flatten_volumes(jobs._items(spark, folder))
    ours = {r.seq: r for r in volumes.collect()}
    last = {}
    for r in jobs.enrich_records(spark, folder).filter("enriched").orderBy("seq").collect():
        last[r.isbn_13] = r

    def plain(value):
        if isinstance(value, list):
            return {x.lower().strip() for x in value if x and x.strip()} or None
        return value.lower().strip() or None if isinstance(value, str) else value

    found = {r.field: list(r)[1:] for r in jobs.compare_sources(spark, folder).collect()}
    assert len(found) == 6
    for field, counts in found.items():
        expected = [0] * 5
        for theirs in last.values():
            a, b = plain(ours[theirs.seq][field]), plain(theirs[field])
            expected[(4 if b is None else 3) if a is None else 2 if b is None else int(a != b)] += 1
        assert counts == expected, field


def test_author_network_matches_a_solved_system(spark, folder):
    by_book, weight = defaultdict(set), defaultdict(int)
    for r in graph.graph_link_edges(read_catalog(spark, folder)).filter("type = 'AUTHORED_BY'").collect():
        by_book[r.src].add(r.dst)
    for authors in by_book.values():
        for a in authors:
            for b in authors - {a}:
                weight[a, b] += 1
    ids = sorted({a for a, _ in weight})
    at, group = {a: i for i, a in enumerate(ids)}, {a: a for a in ids}
    w = np.zeros((len(ids), len(ids)))
    for (a, b), n in weight.items():
        w[at[a], at[b]] = n
    scores = np.linalg.solve(np.eye(len(ids)) - 0.85 * w / w.sum(0), np.full(len(ids), 0.15 / len(ids)))
    changed = True
    while changed:
        changed = False
        for a, b in weight:
            if group[b] < group[a]:
                group[a], changed = group[b], True
    found = {r.author_id: r for r in jobs.author_network(spark, folder).collect()}
    assert sorted(found) == ids
    for a in ids:
        assert (found[a].collaborators, found[a].group_id) == ((w[at[a]] > 0).sum(), group[a])
        assert found[a].score == pytest.approx(scores[at[a]], rel=1e-3)


def test_graph_filters_read_only_the_tables_they_need(spark, data_root):
    plan = jobs.graph_books_after_year(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
