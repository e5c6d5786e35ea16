"""Landed responses with hand-written JSON; all bodies are made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from folio.operators import ingest
from folio.sources.schemas import AUTHOR_RESPONSES, EDITION_RESPONSES, VOLUME_PAGES
from folio.sources.tables import scan_table

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def volume(vid, title="T", ids=(("ISBN_10", "0000000001"), ("ISBN_13", "9780000000001")),
           date="2004-05-01", **extra):
    info = {"title": title, "publishedDate": date,
            "industryIdentifiers": [{"type": t, "identifier": i} for t, i in ids]}
    info.update(extra)
    return {"id": vid, "volumeInfo": info}


def page(page_id, batch, no, items, ts=T0, raw=None):
    body = raw if raw is not None else json.dumps({"kind": "books#volumes", "items": items})
    return (page_id, batch, no, "abc", ts, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, VOLUME_PAGES)


def test_scan_counts_redelivered_pages_once_and_quarantines_bad_bodies(spark):
    p1 = page(1, 10, 0, [volume("a"), {}, {"volumeInfo": {"title": "no id"}}, volume("b")])
    rows = [p1, p1,
            page(2, 10, 1, None, raw='{"kind": "x", "items": [{"id": "c"'),
            page(3, 10, 2, None, raw='{"kind": "x"}'),
            page(4, 10, 3, []),
            page(5, 11, 0, [volume("a")])]
    items, unreadable = ingest.scan_volumes(pages_df(spark, rows))
    got = [(r.page_id, r.item_pos, r.volume_id, r.seq) for r in items.orderBy("seq").collect()]
    assert got == [(1, 0, "a", 1), (1, 3, "b", 2), (5, 0, "a", 3)]
    assert [r.page_id for r in unreadable.collect()] == [2]


def test_scan_continues_numbering_after_an_offset(spark):
    items, _ = ingest.scan_volumes(pages_df(spark, [page(1, 1, 0, [volume("a"), volume("b")])]),
                                   seq_offset=40)
    assert sorted(r.seq for r in items.collect()) == [41, 42]


def test_flatten_parses_years_isbns_maturity_and_price(spark):
    vols = [
        volume("y1", date="2004-05-01"), volume("y2", date="1400"), volume("y3", date="1399"),
        volume("y4", date="2025"), volume("y5", date="199?"), volume("y6", date=""),
        volume("i1", ids=(("ISBN_13", "9780000000002"), ("ISBN_13", "9780000000003"),
                          ("OTHER", "x"))),
        volume("m1", maturityRating="mature"), volume("m2", maturityRating="MATURE"),
    ]
    vols[0]["saleInfo"] = {"isEbook": True, "listPrice": {"amount": 10.0, "currencyCode": "EUR"},
                           "retailPrice": {"amount": 8.5}, "saleability": "FOR_SALE"}
    items, _ = ingest.scan_volumes(pages_df(spark, [page(1, 1, 0, vols)]))
    flat = {r.google_books_id: r for r in ingest.flatten_volumes(items).collect()}
    years = [flat[k].published_year for k in ("y1", "y2", "y3", "y4", "y5", "y6")]
    assert years == [2004, 1400, None, None, None, None]
    assert flat["i1"].isbn_13 == "9780000000002" and flat["i1"].isbn_10 is None
    assert (flat["m1"].maturity_rating, flat["m2"].maturity_rating) == ("NOT_MATURE", "MATURE")
    y1 = flat["y1"]
    assert (y1.format, y1.list_price, y1.retail_price, y1.currency, y1.country) == (
        "Ebook", 10.0, 8.5, "EUR", "USD")
    assert y1.on_sale_date == dt.date(2024, 3, 1)
    assert flat["y2"].format == "Paperback" and flat["y2"].list_price is None
    assert flat["y2"].authors == [] and flat["y2"].categories == []


def test_identifier_map_keeps_the_last_entry_of_a_type(spark):
    vol = volume("v", ids=(("ISBN_13", "first"), ("ISBN_10", "ten"), ("ISBN_13", "last")))
    empty13 = volume("w", ids=(("ISBN_13", ""), ("ISBN_10", "ten")))
    items, _ = ingest.scan_volumes(pages_df(spark, [page(1, 1, 0, [vol, empty13, volume("z", ids=())])]))
    got = {r.google_books_id: r for r in ingest.identifier_map(items).collect()}
    assert got["v"].identifiers == {"ISBN_13": "last", "ISBN_10": "ten"}
    assert got["v"].preferred_isbn == "last"
    assert got["w"].preferred_isbn == "ten"
    assert got["z"].identifiers == {} and got["z"].preferred_isbn is None


def test_split_author_names(spark):
    vol = volume("v", authors=["Ada  Lovelace", "Plato", "  ", None, "Jean de la Fontaine"])
    items, _ = ingest.scan_volumes(pages_df(spark, [page(1, 1, 0, [vol])]))
    got = [(r.pos, r.first_name, r.last_name) for r in ingest.split_author_names(items).orderBy("pos").collect()]
    assert got == [(0, "Ada", "Lovelace"), (1, "Plato", "Plato"), (2, None, None), (3, None, None),
                   (4, "Jean", "Fontaine")]


def edition(isbn, **fields):
    return json.dumps({f"ISBN:{isbn}": fields})


def responses_df(spark, rows):
    return spark.createDataFrame(rows, EDITION_RESPONSES)


def test_scan_and_flatten_editions(spark):
    good = edition("9780000000001", title="E", publish_date="March 5, 1999",
                   publishers=[{"name": "P1"}, {"name": "P2"}],
                   authors=[{"name": "A", "key": "/authors/OL1A", "url": "https://x/authors/OL1A/A_b"}],
                   subjects=[{"name": "S1"}, {"name": "S2"}],
                   ebooks=[{"preview_url": ""}, {"preview_url": "https://e/1"}])
    rows = [("9780000000001", T0, good), ("9780000000001", T0, good),
            ("9780000000002", T0, "{}"), ("9780000000003", T0, None),
            ("9780000000004", T0, '{"ISBN:9780000000004": {}}'),
            ("9780000000005", T0, edition("9780000000005", title="No date", publishers=[])),
            ("9780000000006", T0, "not json")]
    eds = ingest.scan_editions(responses_df(spark, rows))
    assert sorted(r.isbn for r in eds.collect()) == ["9780000000001", "9780000000005"]
    flat = {r.isbn: r for r in ingest.flatten_editions(eds).collect()}
    e = flat["9780000000001"]
    assert (e.publisher, e.published_year, e.subjects, e.ebook_url, e.parse_ok) == (
        "P1", "1999", ["S1", "S2"], "https://e/1", True)
    assert [(a.name, a.key) for a in e.authors] == [("A", "OL1A")]
    bad = flat["9780000000005"]
    assert (bad.parse_ok, bad.publisher, bad.published_year) == (False, None, None)


def test_enrichment_takes_the_first_lookup_at_or_after_the_page(spark):
    later = T0 + dt.timedelta(minutes=5)
    much_later = T0 + dt.timedelta(days=2)
    items, _ = ingest.scan_volumes(pages_df(spark, [
        page(1, 1, 0, [volume("a", title="Volume", ids=(("ISBN_10", "1"), ("ISBN_13", "X1"))),
                       volume("b", ids=(("ISBN_13", "X2"),)),
                       volume("c", ids=(("ISBN_13", "X3"),)),
                       volume("d", ids=())])]))
    rows = [
        ("r0", T0 - dt.timedelta(minutes=1), edition("X1", title="Too early", publish_date="2001",
                                                     publishers=[{"name": "P"}])),
        ("r2", later, edition("X1", title="Second", publish_date="2002", publishers=[{"name": "P"}])),
        ("r1", later, edition("X1", title="First", publish_date="2003", publishers=[{"name": "P"}],
                              subjects=[{"name": "S"}])),
        ("r3", much_later, edition("X2", title="Next bucket", publish_date="1990",
                                   publishers=[{"name": "Q"}])),
        ("r4", later, edition("X3", title="Unusable", publish_date=" ")),
    ]
    editions = ingest.flatten_editions(ingest.scan_editions(responses_df(spark, rows)))
    out = {r.google_books_id: r for r in ingest.enrich_records(ingest.flatten_volumes(items), editions).collect()}
    a = out["a"]
    assert (a.title, a.published_year, a.subjects, a.enriched, a.publisher) == ("First", 2003, ["S"], True, "P")
    assert (out["b"].title, out["b"].enriched) == ("Next bucket", True)
    assert (out["c"].title, out["c"].enriched, out["c"].subjects) == ("T", False, [])
    assert out["d"].enriched is False


def test_enrichment_never_takes_a_lookup_from_before_the_page(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    isbn = "9780000000001"
    body = lambda title: json.dumps({f"ISBN:{isbn}": {"title": title, "publish_date": "2001", "publishers": [{"name": "P"}]}})
    lookups = spark.createDataFrame([(isbn, at(5), body("before")), (isbn, at(120), body("after"))], EDITION_RESPONSES)
    items, _ = ingest.scan_volumes(pages_df(spark, [page(1, 1, 0, [volume("a")], ts=at(10)),
                                                    page(2, 2, 0, [volume("b")], ts=at(130))]))
    found = ingest.enrich_records(ingest.flatten_volumes(items), ingest.flatten_editions(ingest.scan_editions(lookups)))
    assert [(r.google_books_id, r.title) for r in found.orderBy("seq").collect()] == [("a", "after"), ("b", "T")]


def test_author_details_biography_forms(spark):
    rows = [("OL1A", T0, json.dumps({"name": "x1", "bio": "plain"})),
            ("OL2A", T0, json.dumps({"name": "x2", "bio": {"type": "/type/text", "value": "inner"}})),
            ("OL3A", T0, json.dumps({"name": "x3", "bio": {"type": "/type/text"}})),
            ("OL4A", T0, json.dumps({"name": "old"})),
            ("OL4A", T0 + dt.timedelta(days=1), json.dumps({"name": "new"})),
            ("OL4A", T0 + dt.timedelta(days=2), None),
            ("OL5A", T0, "not json")]
    got = {r.author_key: r for r in ingest.author_details(spark.createDataFrame(rows, AUTHOR_RESPONSES)).collect()}
    assert (got["OL1A"].bio, got["OL2A"].bio, got["OL3A"].bio) == ("plain", "inner", None)
    assert got["OL4A"].name == "new" and "OL5A" not in got


def test_lookup_by_isbn_takes_the_earliest_item(spark):
    items, _ = ingest.scan_volumes(pages_df(spark, [
        page(1, 1, 0, [volume("a", ids=(("ISBN_13", "K"), ("ISBN_13", "K"))), volume("b", ids=(("OTHER", "K"),))]),
        page(2, 0, 0, [volume("c", ids=(("ISBN_13", "K "),))])]))
    responses = responses_df(spark, [("K", T0, "{}"), ("K ", T0, "{}"), ("missing", T0, "{}")])
    got = {r.isbn: (r.volume_id, r.n_items) for r in ingest.lookup_by_isbn(items, responses).collect()}
    assert got == {"K": ("a", 2), "K ": ("c", 1)}
    assert items.filter(F.col("volume_id") == "c").first().seq == 1
    every = sorted((r.isbn, r.volume_id) for r in ingest.lookup_by_isbn(items, responses, first=False).collect())
    assert every == [("K", "a"), ("K", "b"), ("K ", "c")]


def test_enrichment_modes_overwrite_or_coalesce(spark):
    later = T0 + dt.timedelta(minutes=5)
    items, _ = ingest.scan_volumes(pages_df(spark, [
        page(1, 1, 0, [volume("a", title="Volume", ids=(("ISBN_13", "X1"),),
                              subtitle="Kept", authors=["Volume Author"], pageCount=120)])]))
    rows = [("r1", later, edition("X1", title="Edition", publish_date="2003",
                                  publishers=[{"name": "P"}], authors=[]))]
    editions = ingest.flatten_editions(ingest.scan_editions(responses_df(spark, rows)))
    records = ingest.flatten_volumes(items)
    over = ingest.enrich_records(records, editions).first()
    assert (over.title, over.subtitle, over.authors, over.page_count) == ("Edition", None, [], None)
    kept = ingest.enrich_records(records, editions, mode="coalesce").first()
    assert (kept.title, kept.subtitle, kept.authors, kept.page_count, kept.publisher) == (
        "Edition", "Kept", ["Volume Author"], 120, "P")


def test_item_numbers_equal_a_global_row_number(spark, data_root):
    # The odd tables also run with far more partitions than pages, so most are empty.
    for folder, parts in (("sf0.01", 5), ("odd", 5), ("odd", 64)):
        pages = scan_table(spark, os.path.join(data_root, folder), "volume_pages")
        items, _ = ingest.scan_volumes(pages, num_partitions=parts, seq_offset=7)
        order = Window.orderBy("batch_id", "page_no", "page_id", "item_pos")
        # One task numbers every row here, which is affordable only for test data.
        expected = items.drop("seq").withColumn("expected", F.row_number().over(order) + 7)
        got = items.join(expected.select("page_id", "item_pos", "expected"), ["page_id", "item_pos"])
        assert got.count() == items.count() == expected.count()
        assert got.filter(F.col("seq") != F.col("expected")).count() == 0


def test_pages_are_shuffled_once_and_parsed_after_it(spark):
    pages = spark.range(3).selectExpr("id AS page_id", "id AS batch_id", "0 AS page_no", "current_timestamp() AS fetched_at",
                                      """'{"items": [{"id": "v"}]}' || repeat(' ', int(id)) AS body""")
    items = ingest._items_in_order(pages.unionByName(pages))
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "from_json" not in plan[plan.index("Exchange "):]
    assert sorted((r["page_id"], r["item_pos"]) for r in items.collect()) == [(0, 0), (1, 0), (2, 0)]
