"""Distinct books, authors and publishers per group of books, kept as sketches that loads add to.

Distinct counts of small groups can't be added up to those of larger ones, but
their sketches can be merged. So one sketch is stored for each combination of
year, language and format, and every coarser level is merged from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.parts import part_of, read_parts, write_parts
from ..sources.tables import Catalog
from .graph import graph_link_edges
from .stored_views import changed_books

GROUP = ["publication_year", "language_code", "format"]
COUNTED = {"books": "BOOK", "authors": "AUTHORED_BY", "publishers": "PUBLISHED_BY"}
# 2^14 registers: a standard error of 0.8 %, and at most 16 KB for each sketch.
LG_REGISTERS = 14
STORED_SCHEMA = ("group_key string, publication_year int, language_code string, format string, "
                 "books binary, authors binary, publishers binary")


def book_groups(c: Catalog) -> DataFrame:
    """The groups of every book: one for each of its formats, or one without a format."""
    formats = (c.physical_book.filter("format IS NOT NULL").select("book_id", "format")
               .unionByName(c.ebook.select("book_id", F.lit("Ebook").alias("format"))))
    groups = c.book.select("book_id", "publication_year", "language_code").join(formats, "book_id", "left")
    return groups.withColumn("group_key", F.to_json(F.struct(*GROUP)))


def _members(c: Catalog, groups: DataFrame) -> DataFrame:
    """What is counted in each group: its books and, by way of them, their authors and publishers."""
    links = graph_link_edges(c).filter(F.col("type").isin(*COUNTED.values()))
    linked = groups.join(links.select(F.col("src").alias("book_id"), "type", F.col("dst").alias("id")), "book_id")
    return groups.withColumns({"type": F.lit(COUNTED["books"]), "id": F.col("book_id")}).unionByName(linked)


def _sketches(members: DataFrame) -> DataFrame:
    return members.groupBy("group_key", *GROUP).agg(*[
        F.hll_sketch_agg(F.when(F.col("type") == kind, F.col("id")), LG_REGISTERS).alias(name)
        for name, kind in COUNTED.items()])


def store_counts(c: Catalog, root: str) -> None:
    """Write the sketches of all groups of the catalog under ``root``."""
    write_parts(_sketches(_members(c, book_groups(c))), root, "group_key")


def refresh_counts(before: Catalog, after: Catalog, root: str) -> set[int]:
    """Bring the sketches under ``root`` from one catalog to the next; return the parts rewritten.

    What a load adds is merged into the stored sketches. A sketch can't forget,
    so a group that a book or link has left is counted anew.
    """
    changed = changed_books(before, after, ("book", "physical_book", "ebook", "book_link"))
    old, new = (materialize(_members(c, book_groups(c).join(changed, "book_id", "left_semi")), "group-members")
                for c in (before, after))
    left = materialize(old.join(new, ["group_key", "book_id", "type", "id"], "left_anti")
                       .select("group_key").distinct(), "groups-left")
    recounted = _members(after, book_groups(after).join(left, "group_key", "left_semi"))
    fresh = materialize(_sketches(new.join(left, "group_key", "left_anti").unionByName(recounted)), "group-sketches")
    touched = {r[0] for r in fresh.select("group_key").unionByName(left).select(part_of("group_key")).distinct().collect()}
    if touched:
        held = read_parts(fresh.sparkSession, root, fresh.schema, only=touched).join(left, "group_key", "left_anti")
        merged = held.unionByName(fresh).groupBy("group_key", *GROUP).agg(
            *[F.hll_union_agg(name).alias(name) for name in COUNTED])
        write_parts(merged, root, "group_key", touched)
    return touched


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts at every level, from single groups to all books.

    ``level`` names the columns that a row is grouped by; the others are NULL.
    """
    level = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in GROUP])
    counts = [F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in COUNTED]
    stored = read_parts(spark, root, STORED_SCHEMA)
    return stored.cube(*GROUP).agg(level.alias("level"), *counts).select("level", *GROUP, *COUNTED)
