"""Stored copies of the book views, refreshed after a load for the books that it changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import views
from ..session import materialize
from ..sources.parts import part_of, read_parts, write_parts
from ..sources.tables import Catalog

BOOK_VIEWS = {"admin_book_info": views.admin_book_info, "public_book_info": views.public_book_info,
              "recent_books_with_authors": views.recent_books_with_authors}


def store_views(c: Catalog, root: str) -> None:
    """Write every book view of the catalog as a table under ``root``."""
    names = materialize(views.rolled_up_names(c), "book-names")
    for name, view in BOOK_VIEWS.items():
        write_parts(view(c, names=names), f"{root}/{name}", "book_id")


def read_view(c: Catalog, root: str, name: str) -> DataFrame:
    """A stored view, which has the columns of the view over ``c``."""
    return read_parts(c.book.sparkSession, f"{root}/{name}", BOOK_VIEWS[name](c).schema)


def differing_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The ``key`` of every row that only one of two tables with the same columns has.

    Rows of one key are told apart by a hash, so that texts aren't shuffled. A
    NULL leaves the hash as it is, so which values are NULL is hashed too.
    """
    content = F.xxhash64(*old.columns, *[F.isnull(c) for c in old.columns]).alias("_row")
    rows = (old.select(key, content, F.lit(1).alias("_side"))
            .unionByName(new.select(key, content, F.lit(2).alias("_side"))))
    sides = rows.groupBy(key, "_row").agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    return sides.filter("_first = _last").select(key)


def changed_books(before: Catalog, after: Catalog, tables: tuple[str, ...] = ("book", "ratings", "book_link")) -> DataFrame:
    """``book_id`` of the books with other rows in one of ``tables``, or a link to an entity with another name."""
    def differing(name: str, key: str = "book_id") -> DataFrame:
        return differing_keys(before.tables()[name], after.tables()[name], key)

    # Links that only one catalog has are found as such, so those of the new one are enough here.
    renamed = after.book_link.join(differing("catalog_entity", "entity_id"), "entity_id", "left_semi").select("book_id")
    found = [*map(differing, tables), renamed]
    return materialize(reduce(DataFrame.unionByName, found).distinct(), "changed-books")


def refresh_views(before: Catalog, after: Catalog, root: str) -> DataFrame:
    """Bring the views under ``root`` from one catalog to the next; return ``(view, book_id, change)``.

    Views are computed for changed books only, and only the parts of the stored
    tables that hold such a book are rewritten. ``change`` is ``added`` if the
    view had no row of the book, ``removed`` if it has none any more, else
    ``changed``. Books whose rows stay the same aren't listed.
    """
    changed = changed_books(before, after)
    parts = {r[0] for r in changed.select(part_of("book_id")).distinct().collect()}
    # Every view reads the rows of the changed books, so they are taken out of the catalog once.
    some = after.replace(**{name: materialize(after.tables()[name].join(changed, "book_id", "left_semi"), f"changed-{name}")
                            for name in ("book", "ratings", "book_link")})
    names = materialize(views.rolled_up_names(some), "book-names")
    reports = []
    for name, view in BOOK_VIEWS.items():
        fresh = materialize(view(some, names=names), "fresh-view-rows")
        held = read_parts(fresh.sparkSession, f"{root}/{name}", fresh.schema, only=parts)
        changes = materialize(_differences(held.join(changed, "book_id", "left_semi"), fresh), "view-changes")
        touched = {r[0] for r in changes.select(part_of("book_id")).distinct().collect()}
        if touched:
            kept = held.join(changed, "book_id", "left_anti").unionByName(fresh)
            write_parts(kept.filter(part_of("book_id").isin(touched)), f"{root}/{name}", "book_id", touched)
        reports.append(changes.select(F.lit(name).alias("view"), "book_id", "change"))
    return reduce(DataFrame.unionByName, reports)


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(book_id, change)`` of the books whose sets of rows differ."""
    rows = lambda df, name: df.groupBy("book_id").agg(F.sort_array(F.collect_set(F.struct(*df.columns))).alias(name))
    both = rows(old, "old").join(rows(new, "new"), "book_id", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed"))
    return both.select("book_id", change.alias("change")).filter("change IS NOT NULL")
