"""The catalog load: landed pages and lookups to a new catalog snapshot.

scan -> flatten -> enrich -> validate -> quarantine -> upserts -> snapshot.
The checked records and the verdicts on them are two tables that meet in a join
on ``seq``, so whoever needs a few fields of the judged records moves only those.
A load writes all tables as one new snapshot, marked complete last. Each
snapshot records the pages it was loaded from, and a load is skipped only if a
complete snapshot of the same folders holds exactly the pages now landed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import snapshots
from ..sources.schemas import CATALOG_SCHEMAS
from ..sources.tables import Catalog, read_catalog, scan_table
from . import ingest, load, validate

LOADED_PAGES = "loaded_pages"
UNREADABLE_PAGES = "unreadable_pages"
QUARANTINE_COLUMNS = ["seq", "page_id", "batch_id", "google_books_id", "isbn_13", "title", "reasons"]


@dataclass
class JudgedBatch:
    """A batch after validation: its flat items, and every record with its verdict."""

    items: DataFrame
    unreadable: DataFrame
    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.records.filter(F.col("accepted"))

    @property
    def rejected(self) -> DataFrame:
        return self.records.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def flat_editions(responses: DataFrame) -> DataFrame:
    """The flat editions that records are enriched from; a record takes one of them, so copies may stay.

    They are written once, because every enrichment reads them several times.
    """
    return materialize(ingest.flatten_editions(ingest.scan_editions(responses, copies=True)), "editions")


def judge_batch(pages: DataFrame, editions: DataFrame, stored_books: DataFrame,
                bucket_seconds: int = 900, seq_offset: int = 0) -> JudgedBatch:
    """Scan, flatten, enrich from flat ``editions`` and validate one batch of landed pages."""
    items, unreadable = ingest.scan_volumes(pages, seq_offset=seq_offset, keep=ingest.flatten_volumes)
    enriched = ingest.enrich_records(items, editions, bucket_seconds)
    return JudgedBatch(items=items, unreadable=unreadable, records=validate.quarantine_records(enriched, stored_books))


def load_batch(c: Catalog, pages: DataFrame, responses: DataFrame,
               bucket_seconds: int = 900, seq_offset: int = 0) -> tuple[Catalog, JudgedBatch]:
    """The new catalog after merging one batch, and the judged batch."""
    return merge_pages(c, pages, flat_editions(responses), bucket_seconds, seq_offset)


def merge_pages(c: Catalog, pages: DataFrame, editions: DataFrame,
                bucket_seconds: int = 900, seq_offset: int = 0) -> tuple[Catalog, JudgedBatch]:
    """As :func:`load_batch`, with the lookups given as flat editions."""
    judged = judge_batch(pages, editions, c.book, bucket_seconds, seq_offset)
    new, _ = load.merge_batch(c, judged.accepted)
    return new, judged


def write_catalog_snapshot(c: Catalog, quarantine: DataFrame, root: str,
                           snapshot_id: str, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the catalog and the quarantine as one snapshot; return ``(tbl, rows)``."""
    tables = {name: df.select(*CATALOG_SCHEMAS[name].fieldNames())
              for name, df in c.tables().items()}
    tables["quarantine"] = quarantine
    tables.update(extra or {})
    manifest = snapshots.write_snapshot(tables, root, snapshot_id)
    return catalog_report(manifest)


def catalog_report(manifest: DataFrame) -> DataFrame:
    """``(tbl, rows)`` of the catalog tables and the quarantine of a snapshot."""
    return manifest.filter(F.col("tbl").isin(*CATALOG_SCHEMAS, "quarantine")).select("tbl", "rows")


def landed_snapshot_id(pages: DataFrame, *folders: str) -> str:
    """A snapshot id that names the last crawl batch, the set of landed pages and the folders."""
    last, count, mixed = (pages.select("batch_id", "page_id").distinct().agg(
        F.max("batch_id"), F.count("*"), F.bit_xor(F.xxhash64("batch_id", "page_id"))).first())
    digest = hashlib.md5(repr((count, mixed, folders)).encode()).hexdigest()
    return f"{snapshots.batch_snapshot_id(last if last is not None else -1)}-{digest}"


def read_catalog_snapshot(spark: SparkSession, root: str, snapshot_id: str) -> Catalog:
    attempt = snapshots.attempt_of(spark, root, snapshot_id)
    return Catalog(**{name: snapshots.read_snapshot_table(spark, root, snapshot_id, name, schema,
                                                          attempt=attempt)
                      for name, schema in CATALOG_SCHEMAS.items()})


def load_catalog(spark: SparkSession, landing_dir: str, catalog_dir: str, snapshot_root: str,
                 snapshot_id: str | None = None) -> DataFrame:
    """Load everything landed in ``landing_dir`` into the catalog in ``catalog_dir``.

    The result is written as snapshot ``snapshot_id`` (by default named after
    the last crawl batch, the landed pages and the folders) under
    ``snapshot_root``; if that snapshot is already complete nothing is
    recomputed. So late pages of an older batch, more pages of the last one
    and other folders are loaded, and a repeated load is not. Unreadable pages
    are kept with the snapshot. Returns rows written per table.
    """
    pages = scan_table(spark, landing_dir, "volume_pages")
    if snapshot_id is None:
        snapshot_id = landed_snapshot_id(pages, landing_dir.rstrip("/"), catalog_dir.rstrip("/"))
    done = snapshots.read_manifest(spark, snapshot_root, snapshot_id)
    if done is not None:
        return catalog_report(done)
    c = read_catalog(spark, catalog_dir)
    new, judged = load_batch(c, pages, scan_table(spark, landing_dir, "edition_responses"))
    return write_catalog_snapshot(new, judged.rejected, snapshot_root, snapshot_id, extra={
        LOADED_PAGES: pages.select("page_id", "batch_id").distinct(), UNREADABLE_PAGES: judged.unreadable})


def load_new_pages(spark: SparkSession, pages: DataFrame, responses: DataFrame, stored: Catalog,
                   snapshot_root: str, editions: DataFrame | None = None) -> tuple[Catalog, Catalog]:
    """Merge the pages that no earlier load took into the last complete snapshot.

    The first load starts from ``stored``. Every snapshot records all pages
    loaded so far, and the records and pages that its own load rejected.
    Several loads can share the flat ``editions`` of ``responses``.
    Returns the catalog before and after; without new pages both are the last one.
    """
    last = snapshots.latest_snapshot(spark, snapshot_root)
    before, loaded = stored, pages.select("page_id", "batch_id").limit(0)
    if last:
        before = read_catalog_snapshot(spark, snapshot_root, last[0])
        loaded = snapshots.read_snapshot_table(spark, snapshot_root, last[0], LOADED_PAGES, attempt=last[1])
    new_pages = pages.join(loaded, ["page_id", "batch_id"], "left_anti").select(*pages.columns)
    if new_pages.isEmpty():
        return before, before
    after, judged = merge_pages(before, new_pages, flat_editions(responses) if editions is None else editions)
    snapshot_id = snapshots.new_snapshot_id()
    write_catalog_snapshot(after, judged.rejected, snapshot_root, snapshot_id, extra={
        LOADED_PAGES: loaded.unionByName(new_pages.select("page_id", "batch_id").distinct()),
        UNREADABLE_PAGES: judged.unreadable})
    return before, read_catalog_snapshot(spark, snapshot_root, snapshot_id)


TABLE_KEYS = {"price": ["price_id"], "catalog_entity": ["entity_id"], "book_link": ["book_id", "kind", "entity_id"]}


def count_changes(before: Catalog, after: Catalog) -> DataFrame:
    """``(tbl, rows, added, changed)`` per table: its rows, those with a new key, and those with other values.

    Values are compared by a hash, so that texts aren't shuffled. A NULL leaves
    the hash as it is, so which values are NULL is hashed too.
    """
    reports = []
    for name, new in after.tables().items():
        key = TABLE_KEYS.get(name, ["book_id"])
        other = [c for c in new.columns if c not in key]
        values = F.xxhash64(F.lit(name), *other, *[F.isnull(c) for c in other])
        old = before.tables()[name].select(*key, values.alias("old"))
        held = F.col("old").isNotNull()
        reports.append(new.select(*key, values.alias("new")).join(old, key, "left").agg(
            F.lit(name).alias("tbl"), F.count("*").alias("rows"), F.count_if(~held).alias("added"),
            F.count_if(held & (F.col("old") != F.col("new"))).alias("changed")))
    return reduce(DataFrame.unionByName, reports)
