"""Typed access to the stored catalog and the landed raw tables.

A catalog is a folder holding one Parquet table per name. Every read applies
the declared schema, so types are fixed however the files were written, and
Spark prunes columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import CATALOG_SCHEMAS, RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a catalog or landing folder."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one stored or landed table with its declared schema."""
    schema = CATALOG_SCHEMAS.get(name) or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass
class Catalog:
    """The seven stored catalog tables as DataFrames.

    ``catalog_entity`` holds publishers, authors, categories and subjects
    under a ``kind`` column and ``book_link`` all book-to-entity links.
    """

    book: DataFrame
    ratings: DataFrame
    physical_book: DataFrame
    ebook: DataFrame
    price: DataFrame
    catalog_entity: DataFrame
    book_link: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_SCHEMAS}

    def entities(self, kind: str) -> DataFrame:
        """Entities of one kind as ``(entity_id, name)``."""
        return (self.catalog_entity.filter(self.catalog_entity.kind == kind)
                .select("entity_id", "name"))

    def links(self, kind: str) -> DataFrame:
        """Links of one kind as ``(book_id, entity_id)``."""
        return (self.book_link.filter(self.book_link.kind == kind)
                .select("book_id", "entity_id"))

    def replace(self, **tables: DataFrame) -> "Catalog":
        current = self.tables()
        current.update(tables)
        return Catalog(**current)


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """Read the stored catalog under ``root``."""
    return Catalog(**{name: scan_table(spark, root, name) for name in CATALOG_SCHEMAS})
