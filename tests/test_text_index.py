import os

import pytest

from folio import jobs
from folio.functions.columns import title_terms
from folio.operators import search, text_index
from folio.sources.tables import scan_table

from .conftest import rows_of


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain_phrases(fields, phrases, near):
    """A scan of every field, term by term."""
    found = set()
    for book_id, field, terms in fields:
        hits = {q: [p for p in range(len(terms)) if terms[p:p + len(q.split())] == q.split()] for q in phrases}
        for q, within in near:
            wanted = set(q.split())
            hits[q] = [p for p, t in enumerate(terms) if t in wanted and wanted <= set(terms[p:p + within])]
        found |= {(q, book_id, field, at[0] + 1, len(at)) for q, at in hits.items() if at}
    return found


def fields_of(books):
    rows = books.select("book_id", *[title_terms(f).alias(f) for f in text_index.FIELDS]).collect()
    return [(r.book_id, f, r[f]) for r in rows for f in text_index.FIELDS if r[f]]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_equal_a_scan(spark, data_root, name):
    folder = os.path.join(data_root, name)
    fields = fields_of(scan_table(spark, folder, "book"))
    phrases, near = ("python programming", "the amber lantern", "and the and"), (("data clerk", 5),)
    common = " ".join(next(terms for _, f, terms in fields if f == "description")[:2])
    assert set(rows_of(jobs.search_phrases(spark, folder))) == plain_phrases(fields, phrases, near)
    expected = plain_phrases(fields, (common,), ((common, 9),) if len(set(common.split())) < 2 else ())
    assert expected and set(rows_of(jobs.search_phrases(spark, folder, (common,), ()))) == expected


def test_overlapping_matches_and_field_borders(spark):
    books = spark.createDataFrame([(1, "And, the AND the and", "the", "and the"), (2, "b a", "a c b", None), (3, None, "", "c a x b")],
                                  "book_id long, title string, subtitle string, description string")
    index = text_index.build_positions(books)
    assert rows_of(text_index.search_phrases(index, ("and the and", "?"))) == [("and the and", 1, "title", 1, 2)]
    assert set(rows_of(text_index.search_near(index, "a b", 3))) == {
        ("a b", 2, "title", 1, 1), ("a b", 2, "subtitle", 1, 1), ("a b", 3, "description", 2, 1)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_misspelled_queries_equal_comparing_all_terms(spark, data_root, name):
    folder = os.path.join(data_root, name)
    queries = ("pyhton programing", "clrek", "amber lantrn", "histroy")
    titles = [(b, terms) for b, f, terms in fields_of(scan_table(spark, folder, "book")) if f == "title"]
    edits = {(q, t): plain_edits(q, t) for q in " ".join(queries).split() for _, terms in titles for t in terms}
    expected = set()
    for query in queries:
        for book, terms in titles:
            closest = [min(edits[q, t] for t in terms) for q in query.split()]
            if max(closest) <= 2:
                expected.add((query, book, sum(closest)))
    found = jobs.search_misspelled(spark, folder).collect()
    assert expected and len(found) == len(expected)
    assert {(r.query, r.book_id, r.distance) for r in found} == expected


def test_every_term_within_two_edits_is_found(spark):
    """Short words of few letters, and long ones that differ at their start or end, all made up for the test."""
    words = [f"{i:b}".replace("0", "é") for i in range(1, 70)] + ["a", "ab", "𝒳yz"] + [
        x + "m" * n + y for n in (9, 40) for x in ("", "a", "ab", "abc") for y in ("", "z", "zz")]
    books = spark.createDataFrame(list(enumerate(words)), "book_id long, title string")
    postings = search.build_postings(books)
    found = text_index.search_misspelled(text_index.build_spellings(postings), postings, books, tuple(words))
    expected = {(a, i, plain_edits(a, b)) for a in words for i, b in enumerate(words) if plain_edits(a, b) <= 2}
    assert {(r.query, r.book_id, r.distance) for r in found.collect()} == expected
