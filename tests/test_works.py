import os
import re
from collections import defaultdict

import pytest

from folio import jobs
from folio.operators import graph, works
from folio.sources.tables import read_catalog


def group(books, links):
    """The same by plain loops over (book_id, title, year) and (book_id, author)."""
    authors, alike, work = defaultdict(set), defaultdict(list), {b: b for b, *_ in books}
    for book, author in links:
        authors[book].add(author)
    for book, title, _ in books:
        terms = tuple(re.findall(r"[^\W_]+", re.sub(r"\([^()]*\)\s*\Z", "", title or "").lower()))
        for author in (authors[book] or {None}) if terms else ():
            alike[terms, author].append(book)
    changed = True
    while changed:
        changed = False
        for members in alike.values():
            low = min(work[b] for b in members)
            for b in members:
                if work[b] != low:
                    work[b], changed = low, True
    years = defaultdict(list)
    for book, _, year in books:
        years[work[book]].append(year)
    return {(b, w, len(years[w]), min((y for y in years[w] if y is not None), default=None)) for b, w in work.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_works_equal_those_of_plain_loops(spark, data_root, name):
    folder = os.path.join(data_root, name)
    c = read_catalog(spark, folder)
    links = [(r.src, r.dst) for r in graph.graph_link_edges(c).filter("type = 'AUTHORED_BY'").collect()]
    books = [tuple(r) for r in c.book.select("book_id", "title", "publication_year").collect()]
    rows = [tuple(r) for r in jobs.group_editions(spark, folder).collect()]
    assert len(rows) == len(books) and set(rows) == group(books, links)


def test_titles_in_other_forms_and_chains_of_authors(spark):
    books = [(9, "The Sea", 1990), (2, "the sea! (Revised Edition)", None), (3, "The  Sea (2nd) (Large Print)", 1980),
             (4, "THE SEA", 1970), (5, "The Sea", 1960), (6, "The Sea ( ) ", 1950), (7, "(Poems)", 1), (8, "(Poems)", 2), (10, "?", None)]
    links = [(9, 1), (2, 1), (2, 2), (4, 2), (3, 1), (7, 1), (8, 1)]
    table = spark.createDataFrame(books, "book_id long, title string, publication_year int")
    edges = spark.createDataFrame([(*link, "AUTHORED_BY") for link in links], "src long, dst long, type string")
    found = {tuple(r) for r in works.group_editions(table, edges).collect()}
    assert found == group(books, links)
    assert {(9, 2, 3, 1970), (4, 2, 3, 1970), (3, 3, 1, 1980), (5, 5, 2, 1950), (7, 7, 1, 1), (10, 10, 1, None)} <= found
    assert works.group_editions(table.limit(0), edges).collect() == []
