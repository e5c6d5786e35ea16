"""Continuous loading of landed result pages with Structured Streaming.

Pages are read as a file stream with an explicit schema; every micro-batch
is handled by ``foreachBatch`` and written as one new snapshot named after
its epoch, marked complete last. Progress lives in the stream checkpoint,
so a stopped job resumes where it left off; a micro-batch that failed is
replayed from the checkpoint, and one whose snapshot is already complete is
skipped, so no micro-batch is applied twice.

Each snapshot records the pages it loaded with their item counts. A later
micro-batch drops pages already loaded (a redelivered page counts once) and
numbers its items after all earlier ones, so landing in crawl order gives the
same ``seq`` as one batch scan over everything.

A micro-batch takes pages by size, not by file: each one merges into the whole
current catalog, so one per file would cost as many merges as files landed. The
lookups are parsed once per run of the stream, not once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog_load, ingest
from ..operators import load as load_ops
from ..sources import snapshots
from ..sources.schemas import BOOK, CATALOG_SCHEMAS, VOLUME_PAGES
from ..sources.tables import Catalog, read_catalog, scan_table

LOADED_PAGES = "loaded_pages"
# Landed files that one micro-batch takes, together; a larger file is taken alone.
BATCH_BYTES = 1 << 30


def page_stream(spark: SparkSession, source: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream; ``source`` is a folder or a glob of Parquet files.

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``max_files_per_trigger`` files if given.
    """
    reader = spark.readStream.schema(VOLUME_PAGES)
    reader = (reader.option("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None
              else reader.option("maxFilesPerTrigger", max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def landed_table_stream(spark: SparkSession, root: str, name: str = "volume_pages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream over the landed table ``name`` under ``root``, a file or a folder."""
    return page_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", base_path=root,
                       max_files_per_trigger=max_files_per_trigger)


def committed_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """Union of table ``name`` over every complete snapshot under ``root``."""
    snaps = snapshots.complete_snapshots(spark, root)
    if not snaps:
        return None
    # One scan over every snapshot's folder keeps the plan the same size
    # however many micro-batches the stream has committed.
    folders = [snapshots.table_folder(root, sid, att, name) for sid, att in snaps]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders)


def _progress(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    loaded = committed_table(spark, root, LOADED_PAGES)
    if loaded is None:
        return None, 0
    total = loaded.agg(F.sum("n_items")).first()[0]
    return loaded.select("page_id"), int(total or 0)


def _new_pages(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    return batch if seen is None else batch.join(seen, "page_id", "left_anti")


def _loaded_pages(pages: DataFrame, items: DataFrame) -> DataFrame:
    counts = items.groupBy("page_id").agg(F.count("*").alias("n_items"))
    return (pages.select("page_id").distinct().join(counts, "page_id", "left")
            .select("page_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")))


def _parsed_once(responses: DataFrame) -> Callable[[], DataFrame]:
    """The flat editions of ``responses``, parsed and written when first asked for."""
    return cache(lambda: catalog_load.flat_editions(responses))


def _run(stream: DataFrame, handler, checkpoint_location: str, available_now: bool,
         processing_time: str | None):
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_scan_volumes(stream: DataFrame, out_root: str, checkpoint_location: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Scan pages micro-batch by micro-batch into item snapshots under ``out_root``.

    Each snapshot holds ``items``, ``unreadable`` (quarantined bodies) and
    the loaded pages. Returns the streaming query.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sid = snapshots.batch_snapshot_id(epoch_id)
        if snapshots.is_complete(spark, out_root, sid):
            return
        seen, offset = _progress(spark, out_root)
        pages = _new_pages(batch, seen)
        items, unreadable = ingest.scan_volumes(pages, seq_offset=offset, keep=ingest.item_places)
        snapshots.write_snapshot({
            "items": items.select(*ingest.SCAN_VOLUMES_COLUMNS),
            "unreadable": unreadable,
            LOADED_PAGES: _loaded_pages(pages, items),
        }, out_root, sid)

    return _run(stream, handle, checkpoint_location, available_now, processing_time)


def stream_upsert_books(stream: DataFrame, responses: DataFrame, stored_book: DataFrame,
                        out_root: str, checkpoint_location: str, available_now: bool = True,
                        processing_time: str | None = None):
    """Keep the book table current: each micro-batch merges its accepted records.

    Every snapshot holds the whole new ``book`` table; the newest complete one
    is the current table.
    """
    spark = stream.sparkSession
    editions = _parsed_once(responses)

    def current_book() -> DataFrame:
        latest = snapshots.latest_snapshot(spark, out_root)
        if latest is None:
            return stored_book
        sid, att = latest
        return snapshots.read_snapshot_table(spark, out_root, sid, "book", BOOK, attempt=att)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sid = snapshots.batch_snapshot_id(epoch_id)
        if snapshots.is_complete(spark, out_root, sid):
            return
        seen, offset = _progress(spark, out_root)
        pages = _new_pages(batch, seen)
        book = current_book()
        judged = catalog_load.judge_batch(pages, editions(), book, seq_offset=offset)
        accepted = judged.accepted
        records = load_ops.with_book_ids(accepted, load_ops.assign_book_ids(accepted, book))
        snapshots.write_snapshot({
            "book": load_ops.upsert_books(book, records).select(*BOOK.fieldNames()),
            LOADED_PAGES: _loaded_pages(pages, judged.items),
        }, out_root, sid)

    return _run(stream, handle, checkpoint_location, available_now, processing_time)


def latest_catalog(spark: SparkSession, out_root: str, stored: Catalog) -> Catalog:
    latest = snapshots.latest_snapshot(spark, out_root)
    if latest is None:
        return stored
    return catalog_load.read_catalog_snapshot(spark, out_root, latest[0])


def ingest_stream(stream: DataFrame, responses: DataFrame, stored: Catalog, out_root: str,
                  checkpoint_location: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Run the whole catalog load per micro-batch, one catalog snapshot each."""
    spark = stream.sparkSession
    editions = _parsed_once(responses)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sid = snapshots.batch_snapshot_id(epoch_id)
        if snapshots.is_complete(spark, out_root, sid):
            return
        seen, offset = _progress(spark, out_root)
        pages = _new_pages(batch, seen)
        if pages.select("page_id").isEmpty():
            # Only pages loaded before: the catalog is unchanged, so no copy is written.
            return
        current = latest_catalog(spark, out_root, stored)
        new, judged = catalog_load.merge_pages(current, pages, editions(), seq_offset=offset)
        catalog_load.write_catalog_snapshot(
            new, judged.rejected, out_root, sid,
            extra={LOADED_PAGES: _loaded_pages(pages, judged.items),
                   catalog_load.UNREADABLE_PAGES: judged.unreadable})

    return _run(stream, handle, checkpoint_location, available_now, processing_time)


def stream_report(spark: SparkSession, out_root: str, stored: Catalog) -> DataFrame:
    """Rows per catalog table after the stream: the newest snapshot's tables,
    and the quarantine accumulated over every micro-batch. Before any page has
    landed these are the stored tables and an empty quarantine."""
    manifests = snapshots.read_manifest(spark, out_root)
    if manifests is None:
        counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("tbl"), "rows")
                  for name, df in stored.tables().items()]
        return reduce(DataFrame.unionByName, counts, spark.createDataFrame([("quarantine", 0)], "tbl string, rows long"))
    latest = manifests.agg(F.max("snapshot_id")).first()[0]
    tables = list(CATALOG_SCHEMAS)
    current = (manifests.filter((F.col("snapshot_id") == latest) & F.col("tbl").isin(tables))
               .select("tbl", "rows"))
    quarantine = (manifests.filter(F.col("tbl") == "quarantine")
                  .agg(F.sum("rows").cast("bigint").alias("rows"))
                  .select(F.lit("quarantine").alias("tbl"), "rows"))
    return current.unionByName(quarantine)


def run_ingest_stream(spark: SparkSession, landing_dir: str, catalog_dir: str, out_root: str,
                      checkpoint_location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bounded run over what has landed; returns rows per table."""
    stream = landed_table_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    stored = read_catalog(spark, catalog_dir)
    ingest_stream(stream, scan_table(spark, landing_dir, "edition_responses"), stored, out_root, checkpoint_location)
    return stream_report(spark, out_root, stored)
