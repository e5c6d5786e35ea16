"""Moving the catalog to and from a relational database over JDBC.

Extraction reads each table in parallel key ranges: the key's bounds are
asked of the database with one aggregate query, and Spark then opens one
connection per range, so the read scales with the executors rather than
running through a single cursor. Export appends each table with batched
inserts, parent tables before the tables whose foreign keys point at them,
and caps the number of concurrent connections with a ``coalesce`` (no
shuffle) so that a large cluster does not overwhelm the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import CATALOG_SCHEMAS
from .tables import Catalog

# Tables in an order where every foreign key points at an earlier table.
PARENTS_FIRST = ("catalog_entity", "book", "ratings", "physical_book", "ebook", "price",
                 "book_link")

# The numeric column each table is split on when extracted.
SPLIT_KEYS = {"book": "book_id", "ratings": "book_id", "physical_book": "book_id",
              "ebook": "book_id", "price": "price_id", "catalog_entity": "entity_id",
              "book_link": "book_id"}


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` of ``table``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``key``.

    The declared catalog types are applied, so the result has the same
    schema as the Parquet tables whatever types the database reports.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, num_partitions), properties=props)
    schema = CATALOG_SCHEMAS.get(table)
    if schema is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def extract_from_database(spark: SparkSession, url: str, num_partitions: int,
                          properties: dict[str, str] | None = None) -> Catalog:
    """The seven catalog tables read from a database in parallel key ranges."""
    return Catalog(**{name: scan_jdbc(spark, url, name, SPLIT_KEYS[name], num_partitions, properties)
                      for name in CATALOG_SCHEMAS})


def export_to_database(c: Catalog, url: str, max_connections: int,
                       properties: dict[str, str] | None = None, batch_size: int = 5_000,
                       mode: str = "append") -> list[str]:
    """Write the catalog's tables to a database, parents before children.

    Each table is written by at most ``max_connections`` tasks with batched
    inserts; a table is written only after the tables it references, so the
    database's foreign keys hold at every point. Returns the tables in the
    order written.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    tables = c.tables()
    written = []
    for name in PARENTS_FIRST:
        # coalesce never raises the partition count, so small tables keep theirs.
        tables[name].coalesce(max_connections).write.jdbc(url, name, mode=mode, properties=props)
        written.append(name)
    return written
