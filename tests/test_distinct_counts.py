import os
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from folio import jobs
from folio.operators import distinct_counts, graph
from folio.sources import parts
from folio.sources.tables import read_catalog


def exact_counts(c):
    """All levels counted with sets of ids."""
    formats, linked, found = defaultdict(set), defaultdict(set), defaultdict(lambda: (set(), set(), set()))
    for r in c.physical_book.filter("format IS NOT NULL").collect():
        formats[r.book_id].add(r.format)
    for r in c.ebook.collect():
        formats[r.book_id].add("Ebook")
    for r in graph.graph_link_edges(c).collect():
        linked[r.src, r.type].add(r.dst)
    for r in c.book.collect():
        for form, keep in product(formats[r.book_id] or {None}, product([True, False], repeat=3)):
            values = r.publication_year, r.language_code, form
            level = "+".join(n for n, k in zip(distinct_counts.GROUP, keep) if k)
            books, authors, publishers = found[level, *(v if k else None for v, k in zip(values, keep))]
            books.add(r.book_id)
            authors |= linked[r.book_id, "AUTHORED_BY"]
            publishers |= linked[r.book_id, "PUBLISHED_BY"]
    return {key: [len(s) for s in sets] for key, sets in found.items()}


def assert_close(counts, c):
    rows = counts.collect()
    found = {tuple(r)[:4]: list(r)[4:] for r in rows}
    expected = exact_counts(c)
    assert len(rows) == len(found) and found.keys() == expected.keys()
    for key, numbers in expected.items():
        assert found[key] == pytest.approx(numbers, rel=0.05), key


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_are_close_to_exact_ones_at_every_level(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_close(jobs.distinct_counts_by_group(spark, folder), read_catalog(spark, folder))


def test_refreshed_counts_follow_the_catalog(spark, data_root, tmp_path):
    c, root = read_catalog(spark, os.path.join(data_root, "sf0.001")), str(tmp_path)
    first = c.replace(book=c.book.filter("book_id % 10 != 3"))
    distinct_counts.store_counts(first, root)
    distinct_counts.refresh_counts(first, c, root)
    assert_close(distinct_counts.read_counts(spark, root), c)

    # Books leave their groups, lose authors and gain a format.
    year = F.when(F.col("book_id") % 50 == 1, 1871).otherwise(F.col("publication_year")).cast("int")
    later = c.replace(book=c.book.withColumn("publication_year", year),
                      book_link=c.book_link.filter("book_id % 40 != 2 OR kind != 'author'"),
                      ebook=c.ebook.filter("book_id % 30 != 4"))
    distinct_counts.refresh_counts(c, later, root)
    assert_close(distinct_counts.read_counts(spark, root), later)

    versions = parts.versions(spark, root)
    assert distinct_counts.refresh_counts(later, later, root) == set()
    assert parts.versions(spark, root) == versions


def test_an_empty_catalog_has_no_groups(spark, data_root, tmp_path):
    c = read_catalog(spark, os.path.join(data_root, "sf0.001"))
    distinct_counts.store_counts(c.replace(book=c.book.limit(0)), str(tmp_path))
    assert distinct_counts.read_counts(spark, str(tmp_path)).collect() == []
