"""Catalog maintenance: key audits, snapshots, clustered layout, footprint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import snapshots
from ..sources.schemas import CATALOG_SCHEMAS
from ..sources.tables import Catalog

# Primary keys whose values must not repeat, as (table, column).
PRIMARY_KEYS = (("book", "book_id"), ("ratings", "book_id"), ("physical_book", "book_id"),
                ("ebook", "book_id"), ("price", "price_id"), ("catalog_entity", "entity_id"))
# Tables whose book_id must name an existing book.
BOOK_CHILDREN = ("ratings", "physical_book", "ebook", "price", "book_link")


def validate_catalog_keys(c: Catalog) -> DataFrame:
    """One row per repeated key or dangling reference: ``(tbl, col, value, problem, n)``."""
    tables = c.tables()
    problems = []
    for tbl, col in PRIMARY_KEYS:
        problems.append(
            tables[tbl].groupBy(col).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
            .select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"),
                    F.col(col).cast("string").alias("value"), F.lit("duplicate").alias("problem"), "n"))
    link_key = F.concat_ws("|", F.col("book_id").cast("string"), F.col("kind"),
                           F.col("entity_id").cast("string"))
    problems.append(
        c.book_link.groupBy("book_id", "kind", "entity_id").agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("book_link").alias("tbl"), F.lit("book_id|kind|entity_id").alias("col"),
                link_key.alias("value"), F.lit("duplicate").alias("problem"), "n"))
    books = c.book.select("book_id").distinct()
    for tbl in BOOK_CHILDREN:
        problems.append(
            tables[tbl].filter(F.col("book_id").isNotNull())
            .join(books, "book_id", "left_anti")
            .groupBy("book_id").agg(F.count("*").alias("n"))
            .select(F.lit(tbl).alias("tbl"), F.lit("book_id").alias("col"),
                    F.col("book_id").cast("string").alias("value"), F.lit("orphan").alias("problem"), "n"))
    entities = c.catalog_entity.select("entity_id", "kind").distinct()
    problems.append(
        c.book_link.join(entities, ["entity_id", "kind"], "left_anti")
        .groupBy("entity_id").agg(F.count("*").alias("n"))
        .select(F.lit("book_link").alias("tbl"), F.lit("entity_id").alias("col"),
                F.col("entity_id").cast("string").alias("value"), F.lit("orphan").alias("problem"), "n"))
    return reduce(DataFrame.unionByName, problems)


VALIDATE_CATALOG_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS tbl, '{k}' AS col, CAST({k} AS VARCHAR) AS value, 'duplicate' AS problem, "
     f"count(*) AS n FROM {t} GROUP BY {k} HAVING count(*) > 1" for t, k in PRIMARY_KEYS]
    + ["SELECT 'book_link', 'book_id|kind|entity_id', concat_ws('|', book_id, kind, entity_id), "
       "'duplicate', count(*) FROM book_link GROUP BY book_id, kind, entity_id HAVING count(*) > 1"]
    + [f"SELECT '{t}', 'book_id', CAST(book_id AS VARCHAR), 'orphan', count(*) FROM {t} "
       f"WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM book) GROUP BY book_id"
       for t in BOOK_CHILDREN]
    + ["SELECT 'book_link', 'entity_id', CAST(l.entity_id AS VARCHAR), 'orphan', count(*) "
       "FROM book_link l WHERE NOT EXISTS (SELECT 1 FROM catalog_entity e "
       "WHERE e.entity_id = l.entity_id AND e.kind = l.kind) GROUP BY l.entity_id"])


def snapshot_catalog(c: Catalog, root: str, snapshot_id: str | None = None) -> DataFrame:
    """Write every catalog table with its declared types as a new snapshot.

    Returns ``(tbl, rows)`` as counted from the written files.
    """
    tables = {name: df.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMAS[name].fields])
              for name, df in c.tables().items()}
    manifest = snapshots.write_snapshot(tables, root, snapshot_id or snapshots.new_snapshot_id())
    return manifest.select("tbl", "rows")


def table_counts(c: Catalog) -> DataFrame:
    """``(tbl, rows)`` for every catalog table."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("tbl"), "rows")
              for name, df in c.tables().items()]
    return reduce(DataFrame.unionByName, counts)


def write_clustered(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    sort_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` laid out for its hot filters; return it read back.

    Files are partitioned into folders by ``partition_by``, so an equality
    or range filter on those columns reads only matching folders, and rows
    are range-partitioned and sorted on the partition columns then
    ``sort_by``, so Parquet row-group statistics skip most of a file for a
    filter on the sort columns. Range partitioning splits a folder value
    that holds many rows over several tasks, where hashing on it would give
    it to one. The rows themselves are unchanged.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    order = partition_by + [c for c in sort_by if c not in partition_by]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if order else df
    writer = laid_out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def cluster_books(book: DataFrame, path: str) -> DataFrame:
    """Rewrite the book table laid out for its hot filters; return it read back.

    Files are partitioned by publication year (NULL years in their own
    partition), so a year filter reads only matching folders, and sorted
    within files by language and page count, so Parquet row-group statistics
    skip most of a file for a language-and-pages filter.
    """
    cols = CATALOG_SCHEMAS["book"].fieldNames()
    typed = book.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMAS["book"].fields])
    return write_clustered(typed, path, partition_by=["publication_year"],
                           sort_by=["language_code", "page_count"]).select(*cols)


def human_size(n: F.Column) -> F.Column:
    """Bytes as a short readable size, e.g. '12 kB' or '3.4 MB' (powers of 1024)."""
    units = [(1 << 40, "TB"), (1 << 30, "GB"), (1 << 20, "MB"), (1 << 10, "kB")]
    expr = F.concat(n.cast("string"), F.lit(" bytes"))
    for size, unit in reversed(units):
        expr = F.when(n >= size, F.concat(F.format_number(n / size, 1), F.lit(f" {unit}"))).otherwise(expr)
    return expr


def catalog_footprint(c: Catalog) -> DataFrame:
    """Size on storage and rows per table, plus a total row.

    Sizes sum the distinct data files each table scan reads, from the
    files' metadata; nothing is collected to the driver.
    """
    parts = []
    for name, df in c.tables().items():
        files = df.select(F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("s"))
        size = (files.groupBy("f").agg(F.first("s").alias("s"))
                .agg(F.coalesce(F.sum("s"), F.lit(0)).alias("bytes")))
        rows = df.agg(F.count("*").alias("rows"))
        parts.append(rows.select(F.lit(name).alias("tbl"), "rows",
                                 size.scalar().cast("bigint").alias("bytes")))
    per_table = reduce(DataFrame.unionByName, parts)
    total = per_table.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).select(
        F.lit("total").alias("tbl"), "rows", "bytes")
    out = per_table.unionByName(total)
    return out.select("tbl", F.col("rows").cast("bigint").alias("rows"),
                      F.col("bytes").cast("bigint").alias("bytes"),
                      F.floor(F.col("bytes") / 1024).cast("bigint").alias("kib"),
                      human_size(F.col("bytes")).alias("pretty"))


SNAPSHOT_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, count(*) AS rows FROM {t}" for t in CATALOG_SCHEMAS)

CLUSTER_CATALOG_SQL = "SELECT * FROM book"
