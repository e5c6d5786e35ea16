"""A stopped and restarted stream gives the same catalog as one batch load."""

import os

from pyspark.sql import functions as F

from folio.operators import catalog_load
from folio.sources import snapshots
from folio.sources.schemas import CATALOG_SCHEMAS
from folio.sources.tables import read_catalog, scan_table
from folio.streaming import ingest_stream as streams

from .conftest import rows_of


def _land(pages, folder, lo, hi):
    (pages.filter((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)).coalesce(1)
     .write.mode("append").parquet(f"{folder}/volume_pages.parquet"))


def test_restarted_stream_equals_one_batch_load(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    pages = scan_table(spark, root, "volume_pages")
    responses = scan_table(spark, root, "edition_responses")
    stored = read_catalog(spark, root)
    batches = sorted(r.batch_id for r in pages.select("batch_id").distinct().collect())
    cuts = [batches[0], batches[len(batches) // 3], batches[2 * len(batches) // 3], batches[-1] + 1]

    landing, out, ckpt = (f"{scratch}/stream-landing", f"{scratch}/stream-out",
                          f"{scratch}/stream-ckpt")
    _land(pages, landing, cuts[0], cuts[1])
    streams.ingest_stream(streams.landed_table_stream(spark, landing), responses, stored, out, ckpt)
    # The job stops here; more pages land, and it resumes from its checkpoint.
    _land(pages, landing, cuts[1], cuts[2])
    _land(pages, landing, cuts[2], cuts[3])
    streams.ingest_stream(streams.landed_table_stream(spark, landing, max_files_per_trigger=1), responses, stored, out, ckpt)

    streamed = streams.latest_catalog(spark, out, stored)
    once, _ = catalog_load.load_batch(stored, pages, responses)
    for name in CATALOG_SCHEMAS:
        cols = CATALOG_SCHEMAS[name].fieldNames()
        assert rows_of(getattr(streamed, name).select(*cols)) == \
            rows_of(getattr(once, name).select(*cols)), name
    loaded = streams.committed_table(spark, out, streams.LOADED_PAGES)
    assert loaded.count() == pages.select("page_id").distinct().count()


def test_a_micro_batch_of_pages_loaded_before_writes_nothing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    pages = scan_table(spark, root, "volume_pages")
    responses = scan_table(spark, root, "edition_responses")
    stored = read_catalog(spark, root)
    first_batch = pages.agg(F.min("batch_id")).first()[0]
    landing, out, ckpt = (f"{scratch}/redelivery-landing", f"{scratch}/redelivery-out",
                          f"{scratch}/redelivery-ckpt")
    _land(pages, landing, first_batch, first_batch + 1)
    streams.ingest_stream(streams.landed_table_stream(spark, landing), responses, stored, out, ckpt)
    # The same pages land again, as a crawler that redelivers does.
    _land(pages, landing, first_batch, first_batch + 1)
    streams.ingest_stream(streams.landed_table_stream(spark, landing), responses, stored, out, ckpt)
    assert len(snapshots.complete_snapshots(spark, out)) == 1


def test_a_micro_batch_takes_many_small_files(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    pages = scan_table(spark, root, "volume_pages")
    landing, out = f"{scratch}/small-files-landing", f"{scratch}/small-files-out"
    pages.repartition(4).write.parquet(f"{landing}/volume_pages.parquet")
    streams.stream_scan_volumes(streams.landed_table_stream(spark, landing), out, f"{scratch}/small-files-ckpt")
    assert len(snapshots.complete_snapshots(spark, out)) == 1
    loaded = streams.committed_table(spark, out, streams.LOADED_PAGES)
    assert loaded.count() == pages.select("page_id").distinct().count()
