import os
import re
from collections import defaultdict

import pytest

from folio import jobs
from folio.operators import author_identity, graph, ingest
from folio.sources.tables import read_catalog, scan_table


def agree(a, b):
    ends = []
    for name in (a, b):
        if name is None:
            return False
        if name.count(",") == 1:
            name = " ".join(reversed(name.split(",")))
        terms = re.findall(r"[^\W_]+", name.lower())
        if not terms:
            return False
        ends.append((terms[0], terms[-1]))
    (first, last), (other, other_last) = ends
    return last == other_last and (first == other or first == other[0] or other == first[0])


def identify(authors, links, isbns, editions):
    """The same by plain loops: entity_id to (author_key, books, person_id)."""
    writers, listed, met = defaultdict(set), defaultdict(set), defaultdict(lambda: defaultdict(set))
    for book, author in links:
        writers[book].add(author)
    for isbn, pairs in editions:
        listed[isbn] |= {tuple(p) for p in pairs}
    for book, isbn in isbns:
        for author in writers[book]:
            for name, key in listed[isbn] if isbn is not None else ():
                if key is not None and agree(authors[author], name):
                    met[author][key].add(book)
    best = {a: min((-len(books), key) for key, books in keys.items()) for a, keys in met.items()}
    person = defaultdict(list)
    for a, (_, key) in best.items():
        person[key].append(a)
    return {a: (best[a][1], -best[a][0], min(person[best[a][1]])) if a in best else (None, 0, a) for a in authors}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_authors_are_identified_as_by_plain_loops(spark, data_root, tmp_path, name):
    folder, root = os.path.join(data_root, name), str(tmp_path)
    c = read_catalog(spark, folder)
    authors = {r.entity_id: r.name for r in c.catalog_entity.filter("kind = 'author'").collect()}
    links = [(r.src, r.dst) for r in graph.graph_link_edges(c).filter("type = 'AUTHORED_BY'").collect()]
    editions = ingest.flatten_editions(ingest.scan_editions(scan_table(spark, folder, "edition_responses")))
    expected = identify(authors, links, c.book.select("book_id", "isbn13").collect(),
                        editions.select("isbn", "authors").collect())
    rows = jobs.identify_authors(spark, folder, root).collect()
    assert len(rows) == len(authors)
    assert {r.entity_id: (r.author_key, r.books, r.person_id) for r in rows} == expected
    assert any(key for key, *_ in expected.values())
    details = {r.author_key: (r.birth_date, r.death_date) for r in jobs.author_details(spark, folder).collect()}
    assert all((r.birth_date, r.death_date) == details.get(r.author_key, (None, None)) for r in rows)

    stays = {a: p for a, (*_, p) in expected.items()}
    kept = {r.entity_id for r in spark.read.parquet(f"{root}/catalog_entity").filter("kind = 'author'").collect()}
    assert kept == set(stays.values())
    moved = [tuple(r) for r in spark.read.parquet(f"{root}/book_link").select("book_id", "kind", "entity_id").collect()]
    assert len(moved) == len(set(moved)) and set(moved) == {
        (r.book_id, r.kind, stays.get(r.entity_id, r.entity_id) if r.kind == "author" else r.entity_id)
        for r in c.book_link.collect()}


def test_names_in_other_forms_are_one_person(spark):
    names = ["John Smith", "J. Smith", "Smith, John", "Jane Smith", "Smith", "Ödön Ács", "ács, ö.", None, "--", "A, B, Smith"]
    entities = spark.createDataFrame([(i, "author", n) for i, n in enumerate(names)], "entity_id long, kind string, name string")
    edges = spark.createDataFrame([(b, i, "AUTHORED_BY") for b in (1, 2) for i in range(len(names))], "src long, dst long, type string")
    books = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "book_id long, isbn13 string")
    listed = [("John Smith", "K2"), ("SMITH, J", "K2"), ("Ödön Ács", "K1"), ("Ödön Ács", "K0"), (None, "K3"), ("Jane Smith", None)]
    editions = spark.createDataFrame([("x", listed), ("x", listed[:1]), (None, listed)],
                                     "isbn string, authors array<struct<name:string,key:string>>")
    details = spark.createDataFrame([("K2", "1950", None)], "author_key string, birth_date string, death_date string")
    rows = author_identity.identify_authors(entities, edges, books, editions, details).collect()
    found = {r.entity_id: (r.author_key, r.books, r.person_id) for r in rows}
    assert found == identify(dict(enumerate(names)), [(b, i) for b in (1, 2) for i in range(len(names))],
                             [(1, "x"), (2, "x"), (3, None)], [("x", listed)])
    assert found[0] == found[1] == found[2] == ("K2", 2, 0) and found[6] == ("K0", 2, 5) and found[4] == (None, 0, 4)
