"""Crawl reports and entity merging against plain loops over the same rows."""

import os
import re
from collections import defaultdict

import pytest

from folio import jobs
from folio.operators import entity_merge
from folio.operators.ingest import flatten_volumes, scan_volumes
from folio.sources.tables import scan_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_crawl_yield_matches_a_loop(spark, folder):
    pages = scan_table(spark, folder, "volume_pages")
    items, unreadable = scan_volumes(pages)
    term = {r.page_id: r.search_term for r in pages.select("page_id", "search_term").collect()}
    known = {r[0] for r in scan_table(spark, folder, "book").select("google_books_id").collect()}
    counts = {t: [0] * 6 for t in term.values()}
    for t in term.values():
        counts[t][0] += 1
    for r in unreadable.collect():
        counts[term[r.page_id]][1] += 1
    by_term, seen = defaultdict(set), set()
    for r in items.select("page_id", "volume_id", "seq").orderBy("seq").collect():
        t = term[r.page_id]
        counts[t][2] += 1
        by_term[t].add(r.volume_id)
        if r.volume_id not in seen:
            seen.add(r.volume_id)
            counts[t][4] += 1
            counts[t][5] += r.volume_id not in known
    for t, volumes in by_term.items():
        counts[t][3] = len(volumes)
    assert {r[0]: list(r[1:]) for r in jobs.crawl_yield(spark, folder).collect()} == counts


def test_merged_entities_match_a_loop(spark, folder):
    entities = scan_table(spark, folder, "catalog_entity").collect()
    links = scan_table(spark, folder, "book_link").collect()
    groups, books = defaultdict(list), defaultdict(set)
    for e in entities:
        name = re.sub(r"\s+", " ", (e.name or "").lower()).strip()
        groups[e.kind, name or e.entity_id].append(e.entity_id)
    for link in links:
        books[link.kind, link.entity_id].add(link.book_id)
    expected = {i: (min(ids), len(set().union(*(books[kind, j] for j in ids))))
                for (kind, _), ids in groups.items() for i in ids}
    found = jobs.merge_duplicate_entities(spark, folder).collect()
    assert len(found) == len(entities)
    assert {r.entity_id: (r.survivor_id, r.books) for r in found} == expected


def test_names_merge_by_case_and_white_space_only(spark):
    rows = [(5, "author", "Ann  Lee"), (3, "author", " ann LEE "), (1, "subject", "ann lee"),
            (7, "author", "Ann-Lee"), (8, "author", None), (9, "author", None), (10, "author", " "), (11, "author", "")]
    survivors = entity_merge.find_survivors(spark.createDataFrame(rows, "entity_id long, kind string, name string"))
    assert {r.entity_id: r.survivor_id for r in survivors.collect()} == {
        5: 3, 3: 3, 1: 1, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}
    links = spark.createDataFrame([(1, 5, "author"), (1, 3, "author"), (2, 5, "author"), (2, 99, "author")],
                                  "book_id long, entity_id long, kind string")
    moved = entity_merge.move_links(links, survivors)
    assert sorted(map(tuple, moved.collect())) == [(1, 3, "author"), (2, 3, "author"), (2, 99, "author")]
