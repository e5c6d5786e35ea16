"""Landed pages: odd bodies, repeated and growing loads, empty landings, a catalog without links."""

import json

import pytest

from folio.functions.columns import digits_year
from folio.operators import catalog_load, graph, ingest
from folio.sources import tables
from folio.streaming import ingest_stream as streams
from pyspark.sql import functions as F

from .conftest import rows_of


@pytest.fixture(scope="module")
def source(spark, data_root):
    return f"{data_root}/sf0.001"


def landing(spark, source, folder, keep=None):
    """A folder with the lookups of ``source`` and those of its pages that ``keep`` selects."""
    pages = tables.scan_table(spark, source, "volume_pages")
    (pages.filter(keep) if keep is not None else pages).write.parquet(f"{folder}/volume_pages.parquet")
    tables.scan_table(spark, source, "edition_responses").write.parquet(f"{folder}/edition_responses.parquet")
    return str(folder)


def report(df):
    return {r["tbl"]: r["rows"] for r in df.collect()}


def test_broken_pages_are_set_aside_and_odd_fields_are_not(spark):
    # Made up: one item has text where a list of authors belongs.
    body = json.dumps({"items": [{"id": "v1", "volumeInfo": {"title": "A", "authors": "One Name"}}, {"id": "v2"}]})
    bodies = [body, body + " trailing", body + "}", body[:-3], None, "[]", "{}"]
    rows = [(i, 1, "abc", i, b) for i, b in enumerate(bodies)]
    pages = (spark.createDataFrame(rows, "page_id long, batch_id long, search_term string, page_no int, body string")
             .withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp")))
    items, unreadable = ingest.scan_volumes(pages)
    assert [(r["page_id"], r["volume_id"], r["title"]) for r in items.orderBy("seq").collect()] == [
        (0, "v1", "A"), (0, "v2", None)]
    assert {r["page_id"] for r in unreadable.collect()} == {1, 2, 3, 4, 5}


def test_a_scan_writes_only_the_fields_it_is_asked_for(spark, source):
    pages = tables.scan_table(spark, source, "volume_pages")
    whole = ingest.scan_volumes(pages)[0]
    places = ingest.scan_volumes(pages, keep=ingest.item_places)[0]
    assert set(places.columns) == set(ingest.SCAN_VOLUMES_COLUMNS)
    flat = ingest.scan_volumes(pages, keep=ingest.flatten_volumes)[0]
    for narrow, same in ((places, whole), (flat, ingest.flatten_volumes(whole))):
        assert rows_of(narrow) == rows_of(same.select(*narrow.columns))


def test_a_load_takes_every_page_that_landed_since(spark, source, tmp_path):
    ids = [r[0] for r in tables.scan_table(spark, source, "volume_pages").select("page_id").distinct().collect()]
    # The last batch is among the first pages, so the others are late ones.
    first = landing(spark, source, tmp_path / "land", F.col("page_id").isin(sorted(ids)[-2:]))
    root = str(tmp_path / "snapshots")
    few = report(catalog_load.load_catalog(spark, first, source, root))
    assert report(catalog_load.load_catalog(spark, first, source, root)) == few
    tables.scan_table(spark, source, "volume_pages").filter(~F.col("page_id").isin(sorted(ids)[-2:])).write.mode(
        "append").parquet(f"{first}/volume_pages.parquet")
    spark.catalog.refreshByPath(f"{first}/volume_pages.parquet")
    everything = report(catalog_load.load_catalog(spark, first, source, root))
    assert everything == report(catalog_load.load_catalog(spark, source, source, str(tmp_path / "fresh")))
    assert everything["book"] > few["book"]


def test_an_empty_landing_reports_the_stored_catalog(spark, source, tmp_path):
    empty = landing(spark, source, tmp_path / "none", F.lit(False))
    found = report(streams.run_ingest_stream(spark, empty, source, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    stored = {n: df.count() for n, df in tables.read_catalog(spark, source).tables().items()}
    assert found == stored | {"quarantine": 0}


def test_a_graph_without_edges_reports_zeros(spark, source, tmp_path):
    c = tables.read_catalog(spark, source)
    c = c.replace(price=c.price.limit(0), book_link=c.book_link.limit(0))
    rows = graph.write_graph(c, str(tmp_path / "graph"))[1].collect()
    assert {r["rows"] for r in rows if r["kind"] == "edge"} == {0}


def test_long_digit_strings_are_years(spark):
    as_of = F.lit("2024-01-01").cast("date")
    texts = spark.createDataFrame([("0000001999",), ("99999999999",), ("1999x",)], "t string")
    assert [r[0] for r in texts.select(digits_year(F.col("t"), as_of)).collect()] == [1999, None, None]
