"""Merging of entities that are stored more than once under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_survivors(entities: DataFrame) -> DataFrame:
    """``entities`` with ``survivor_id``, the lowest id of the same kind and name.

    Names are compared in lower case, with outer white space removed and
    inner runs of it as one blank. A NULL or blank name equals no other.
    """
    name = F.btrim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    named = entities.withColumn("same_name", F.when(name != "", name))
    lowest = (named.filter(F.col("same_name").isNotNull()).groupBy("kind", "same_name")
              .agg(F.min("entity_id").alias("lowest_id")))
    return (named.join(lowest, ["kind", "same_name"], "left")
            .select("entity_id", "kind", "name", F.coalesce("lowest_id", "entity_id").alias("survivor_id")))


def move_links(links: DataFrame, survivors: DataFrame) -> DataFrame:
    """``links`` pointing to the surviving entities, each link once."""
    merged = survivors.filter("entity_id != survivor_id").select("entity_id", "kind", "survivor_id")
    return (links.join(merged, ["entity_id", "kind"], "left")
            .select("book_id", F.coalesce("survivor_id", "entity_id").alias("entity_id"), "kind").distinct())


def count_books(survivors: DataFrame, moved: DataFrame) -> DataFrame:
    """``survivors`` with ``books``, the number of books linked to the entity that stays."""
    books = (moved.groupBy(F.col("entity_id").alias("survivor_id"), "kind").agg(F.count("*").alias("books")))
    return (survivors.join(books, ["survivor_id", "kind"], "left")
            .select("entity_id", "kind", "name", "survivor_id", F.coalesce("books", F.lit(0)).alias("books")))
