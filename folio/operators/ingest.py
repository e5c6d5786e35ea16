"""Landed crawler and lookup responses turned into flat, enriched records.

Bodies are read as raw text and parsed with explicit nested schemas; each
step is a whole-table job of column expressions. Arrival order is the dense
``seq`` over ``(batch_id, page_no, page_id, item_pos)``, which every later
step uses to decide first and last writers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import digits_year, utc_date
from ..functions.sequence import number_sorted_partitions, range_sorted
from ..session import materialize
from ..sources.schemas import AUTHOR, EDITION, VOLUME_PAGE_BODY

ITEM_ORDER = ["batch_id", "page_no", "page_id", "item_pos"]
# Enough of a page to tell whether its body is readable.
PAGE_KIND = T.StructType([T.StructField("kind", T.StringType())])


def parse_page(body: str, schema: T.StructType = VOLUME_PAGE_BODY) -> Column:
    """A page body as ``(page, complete)``; ``page`` is NULL or ``complete`` is not 1 for broken JSON.

    The body is parsed as one field of an object that ends with a mark.
    Broken or trailing text spoils that object, while a field of an
    unexpected type becomes NULL and leaves the rest of the page whole.
    """
    wrapped = T.StructType([T.StructField("page", schema), T.StructField("complete", T.IntegerType())])
    return F.from_json(F.concat(F.lit('{"page":'), F.col(body), F.lit(',"complete":1}')), wrapped)


def _readable() -> Column:
    return F.coalesce(F.col("_body.page").isNotNull() & (F.col("_body.complete") == 1), F.lit(False))


def _items_in_order(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The items of all readable pages, range-partitioned and in the order ``ITEM_ORDER``."""
    # Pages, not items, are range-partitioned: the range sampling then reads
    # raw pages, and each body is parsed once, after the shuffle. A page's
    # items come out of the explode in item order, so the sorted pages
    # yield items in the full order ITEM_ORDER. Unreadable pages are made
    # pages without items, not filtered out: the planner would move a filter
    # below the shuffle, and the bodies would be parsed for the sampling and
    # the shuffle too. The same holds for the filter that a plain explode implies.
    # Copies of a page agree in the whole order, so they meet in one partition.
    pages_in_order = range_sorted(pages, ITEM_ORDER[:-1], num_partitions)
    unique_pages = pages_in_order.dropDuplicates(ITEM_ORDER[:-1]).sortWithinPartitions(*ITEM_ORDER[:-1])
    return (unique_pages.withColumn("_body", parse_page("body"))
            .withColumn("_items", F.when(_readable(), F.col("_body.page.items")))
            .select("page_id", "batch_id", "page_no", "fetched_at",
                    F.posexplode_outer("_items").alias("item_pos", "item"))
            .filter(F.col("item.id").isNotNull())
            .withColumn("item_pos", F.col("item_pos").cast("int")))


def scan_volumes(pages: DataFrame, num_partitions: int | None = None, seq_offset: int = 0,
                 keep: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Volume items of landed result pages, and the pages that did not parse.

    Redelivered copies of a page, which are equal, are dropped. The
    items are numbered in the total order ``(batch_id, page_no,
    page_id, item_pos)``: their pages are range-partitioned on the page
    part of that order, and a page holds a bounded number of items, so a
    crawl round or term holding a large share of the pages is spread over
    many tasks. The items are written once with their positions, so every later step reads
    numbered items without a further shuffle. Returns ``(items,
    unreadable)``: items carry the page columns, ``item_pos``, the parsed
    ``item`` struct, ``volume_id``, ``title`` and ``seq``, which starts after
    ``seq_offset``, the number of items numbered before. ``keep`` projects the
    items before they are written, so that a job which needs a few of their
    fields, such as :func:`flatten_volumes`, doesn't write the others.
    """
    unreadable = (pages.withColumn("_body", parse_page("body", PAGE_KIND)).filter(~_readable()).dropDuplicates(["page_id"])
                  .select("page_id", "batch_id", "page_no", "fetched_at",
                          F.when(F.col("body").isNull(), "missing body")
                          .otherwise("unparseable body").alias("reason")))
    named = {"volume_id": F.col("item.id"), "title": F.col("item.volumeInfo.title")}
    items = _items_in_order(pages, num_partitions)
    if keep is None:
        return number_sorted_partitions(items, "seq", seq_offset).withColumns(named), unreadable
    return number_sorted_partitions(keep(items.withColumns(named)), "seq", seq_offset), unreadable


SCAN_VOLUMES_COLUMNS = ["page_id", "batch_id", "page_no", "item_pos", "fetched_at",
                        "volume_id", "title", "seq"]


def item_places(items: DataFrame) -> DataFrame:
    """Where each item stands and what it is called: ``SCAN_VOLUMES_COLUMNS`` but for ``seq``."""
    return items.select(*[c for c in SCAN_VOLUMES_COLUMNS if c != "seq"])


def scan_editions(responses: DataFrame, copies: bool = False) -> DataFrame:
    """One row per matched edition of the ISBN lookups.

    Identical responses count once, or each for itself with ``copies``, which
    spares a shuffle of all bodies where copies don't matter. A body maps ``ISBN:<isbn>`` keys to raw
    edition objects; empty objects, NULL values and unreadable bodies are no
    match. The parsed edition is kept in the ``edition`` column.
    """
    entries = ((responses if copies else responses.dropDuplicates())
               .select("request_isbn", "fetched_at",
                       F.explode(F.from_json("body", "map<string,string>")).alias("key", "raw")))
    # Object values come back as compact JSON text, so an empty object is exactly '{}'.
    matched = entries.filter(
        F.col("key").startswith("ISBN:") & F.col("raw").startswith("{") & (F.col("raw") != "{}"))
    edition = F.from_json("raw", EDITION)
    return (matched.select("request_isbn", "fetched_at",
                           F.substring(F.col("key"), 6, 1 << 30).alias("isbn"),
                           edition.alias("edition"))
            .withColumn("title", F.col("edition.title"))
            .withColumn("url", F.col("edition.url"))
            .withColumn("publish_date", F.col("edition.publish_date"))
            .withColumn("n_authors", F.coalesce(F.size("edition.authors"), F.lit(0)).cast("int"))
            .withColumn("n_subjects", F.coalesce(F.size("edition.subjects"), F.lit(0)).cast("int")))


SCAN_EDITIONS_COLUMNS = ["request_isbn", "fetched_at", "isbn", "title", "url", "publish_date",
                         "n_authors", "n_subjects"]


def lookup_by_isbn(items: DataFrame, responses: DataFrame, first: bool = True) -> DataFrame:
    """For each looked-up ISBN, the first crawled volume carrying it, or all of them.

    Identifiers are exploded once per item. With ``first`` they are
    aggregated per ISBN with ``min_by``, whose partial aggregation absorbs an
    ISBN carried by many items, giving ``(isbn, volume_id, seq, n_items)``;
    otherwise every carrying item is returned as ``(isbn, volume_id, seq)``.
    """
    requested = responses.select(F.col("request_isbn").alias("isbn")).distinct()
    carried = (items.select("seq", "volume_id",
                            F.explode("item.volumeInfo.industryIdentifiers.identifier").alias("isbn"))
               .filter(F.col("isbn").isNotNull())
               .dropDuplicates(["isbn", "seq"]))
    wanted = carried.join(requested, "isbn", "left_semi")
    if not first:
        return wanted.select("isbn", "volume_id", "seq")
    return (wanted.groupBy("isbn")
            .agg(F.min_by("volume_id", "seq").alias("volume_id"), F.min("seq").alias("seq"),
                 F.count("*").alias("n_items")))


def _first_identifier(kind: str) -> F.Column:
    ids = F.col("item.volumeInfo.industryIdentifiers")
    return F.get(F.filter(ids, lambda x: x["type"] == kind), 0)["identifier"]


def flatten_volumes(items: DataFrame) -> DataFrame:
    """One flat book record per volume item, priced on the page's load date.

    The load date ``as_of`` is the UTC date of the page's landing time. The
    price row is always for country 'USD' on ``as_of``; only the amounts,
    currency, saleability and link come from the sale information. Items that
    aren't numbered yet give records without ``seq``.
    """
    vi, si = "item.volumeInfo", "item.saleInfo"
    as_of = utc_date("fetched_at")
    published = F.substring_index(F.col(f"{vi}.publishedDate"), "-", 1)
    is_ebook = F.col(f"{si}.isEbook").try_cast("boolean")
    return items.select(
        *[c for c in ("seq",) if c in items.columns], "fetched_at", "page_id", "batch_id",
        as_of.alias("as_of"),
        F.col("item.id").alias("google_books_id"),
        F.col(f"{vi}.title").alias("title"),
        F.col(f"{vi}.subtitle").alias("subtitle"),
        F.col(f"{vi}.description").alias("description"),
        F.coalesce(F.col(f"{vi}.authors"), F.array().cast("array<string>")).alias("authors"),
        F.col(f"{vi}.publisher").alias("publisher"),
        digits_year(published, as_of).alias("published_year"),
        _first_identifier("ISBN_10").alias("isbn_10"),
        _first_identifier("ISBN_13").alias("isbn_13"),
        F.col(f"{vi}.pageCount").try_cast("int").alias("page_count"),
        F.coalesce(F.col(f"{vi}.categories"), F.array().cast("array<string>")).alias("categories"),
        F.col(f"{vi}.language").alias("language_code"),
        F.when(F.col(f"{vi}.maturityRating") == "MATURE", "MATURE")
        .otherwise("NOT_MATURE").alias("maturity_rating"),
        F.col(f"{vi}.averageRating").try_cast("double").alias("average_rating"),
        F.col(f"{vi}.ratingsCount").try_cast("int").alias("ratings_count"),
        is_ebook.alias("is_ebook"),
        F.when(is_ebook, "Ebook").otherwise("Paperback").alias("format"),
        F.col(f"{si}.listPrice.amount").try_cast("double").alias("list_price"),
        F.col(f"{si}.retailPrice.amount").try_cast("double").alias("retail_price"),
        F.col(f"{si}.listPrice.currencyCode").alias("currency"),
        F.col(f"{si}.saleability").alias("saleability"),
        F.col(f"{si}.buyLink").alias("buy_link"),
        F.lit("USD").alias("country"),
        as_of.alias("on_sale_date"),
        F.col(f"{vi}.previewLink").alias("google_preview_link"),
        F.col(f"{vi}.infoLink").alias("google_info_link"),
        F.col(f"{vi}.canonicalVolumeLink").alias("google_canonical_link"),
    )


FLATTEN_VOLUMES_COLUMNS = [
    "seq", "google_books_id", "title", "subtitle", "description", "authors", "publisher",
    "published_year", "isbn_10", "isbn_13", "page_count", "categories", "language_code",
    "maturity_rating", "average_rating", "ratings_count", "is_ebook", "format", "list_price",
    "retail_price", "currency", "saleability", "buy_link", "country", "on_sale_date",
    "google_preview_link", "google_info_link", "google_canonical_link"]


def flatten_editions(editions: DataFrame) -> DataFrame:
    """The eight enrichment fields of each matched edition, with ``parse_ok``.

    ``parse_ok`` is false when the publication date is absent or blank, or
    the publisher list is empty; such an edition would abort enrichment, and
    its year and publisher are NULL.
    """
    e = "edition"
    date = F.col(f"{e}.publish_date")
    publishers = F.col(f"{e}.publishers")
    parse_ok = ~(date.isNull() | (F.trim(date) == "") | (F.size(publishers) == 0)).alias("parse_ok")
    ok = F.coalesce(parse_ok, F.lit(True))
    authors = F.transform(F.coalesce(F.col(f"{e}.authors"), F.array()),
                          lambda a: F.struct(a["name"].alias("name"),
                                             F.substring_index(a["key"], "/", -1).alias("key")))
    previews = F.filter(F.col(f"{e}.ebooks"),
                        lambda x: x["preview_url"].isNotNull() & (x["preview_url"] != ""))
    return editions.select(
        "request_isbn", "fetched_at", "isbn",
        F.col(f"{e}.title").alias("title"),
        F.col(f"{e}.subtitle").alias("subtitle"),
        authors.cast("array<struct<name:string,key:string>>").alias("authors"),
        F.when(ok, F.get(publishers, 0)["name"]).alias("publisher"),
        F.when(ok, F.regexp_extract(date, r"(\S+)\s*\z", 1)).alias("published_year"),
        F.col(f"{e}.number_of_pages").try_cast("int").alias("page_count"),
        F.coalesce(F.transform(F.col(f"{e}.subjects"), lambda s: s["name"]),
                   F.array().cast("array<string>")).alias("subjects"),
        F.get(previews, 0)["preview_url"].alias("ebook_url"),
        ok.alias("parse_ok"))


def next_at_or_after(left: DataFrame, right: DataFrame, key: str, left_time: str,
                     right_time: str, right_tie: str, payload: str,
                     bucket_seconds: int = 900) -> DataFrame:
    """As-of join: each left row gets the first right row of equal ``key`` at
    or after its time (ties: lowest ``right_tie``), as column ``payload``.

    Every key is split into time buckets, so a key that holds a large share
    of the rows is spread over many window partitions. Within a bucket a
    running ``last`` over descending time finds the next right row; a left
    row with none in its bucket takes the earliest right row of the next
    bucket that has one, found over the per-bucket heads (one row per key
    and bucket). All windows are running frames, linear in their rows. The
    in-bucket matches are read twice, so they are written once under the
    checkpoint folder rather than recomputed. The right rows are read twice
    too, so ``right`` should come from a written table.
    """
    width = bucket_seconds * 1_000_000
    lt, rt = F.unix_micros(F.col(left_time)), F.unix_micros(F.col(right_time))
    left_rows = left.select(
        F.col("seq").alias("_lid"), F.col(key).alias("_k"), lt.alias("_t"),
        F.floor(lt / width).alias("_b"), F.lit(0).alias("_side"),
        F.lit(None).cast("string").alias("_tie"), F.lit(None).alias("_p"))
    right_rows = right.select(
        F.lit(None).cast("bigint").alias("_lid"), F.col(key).alias("_k"), rt.alias("_t"),
        F.floor(rt / width).alias("_b"), F.lit(1).alias("_side"), F.col(right_tie).alias("_tie"),
        F.col(payload).alias("_p"))
    right_rows = right_rows.filter(F.col("_k").isNotNull())
    left_rows = left_rows.withColumn("_p", F.lit(None).cast(right_rows.schema["_p"].dataType))
    both = left_rows.filter(F.col("_k").isNotNull()).unionByName(right_rows)
    backwards = (Window.partitionBy("_k", "_b")
                 .orderBy(F.desc("_t"), F.desc("_side"), F.desc_nulls_last("_tie"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Read twice below (rows still waiting, and the final match), so written once.
    in_bucket = materialize(
        both.withColumn("_m", F.last("_p", ignorenulls=True).over(backwards))
        .filter(F.col("_side") == 0).select("_lid", "_k", "_b", "_m"), "as-of-in-bucket")
    heads = (right_rows.groupBy("_k", "_b")
             .agg(F.min_by("_p", F.struct("_t", "_tie")).alias("_h")))
    waiting = in_bucket.filter(F.col("_m").isNull()).select("_k", "_b").distinct()
    marks = (waiting.select("_k", "_b", F.lit(0).alias("_side"),
                            F.lit(None).cast(heads.schema["_h"].dataType).alias("_h"))
             .unionByName(heads.select("_k", "_b", F.lit(1).alias("_side"), "_h")))
    # A mark comes before the head of its own bucket, which is earlier than the rows that wait there.
    later = (Window.partitionBy("_k").orderBy(F.desc("_b"), "_side")
             .rowsBetween(Window.unboundedPreceding, -1))
    next_head = (marks.withColumn("_n", F.last("_h", ignorenulls=True).over(later))
                 .filter(F.col("_side") == 0).select("_k", "_b", "_n"))
    # Only the rows still waiting meet the heads; the others would carry their payload through a shuffle.
    found = in_bucket.filter(F.col("_m").isNotNull()).select(F.col("_lid").alias("seq"), F.col("_m").alias(payload))
    late = (in_bucket.filter(F.col("_m").isNull()).select("_lid", "_k", "_b").join(next_head, ["_k", "_b"])
            .filter(F.col("_n").isNotNull()).select(F.col("_lid").alias("seq"), F.col("_n").alias(payload)))
    return left.join(found.unionByName(late), "seq", "left")


EDITION_FIELDS = ["request_isbn", "title", "subtitle", "authors", "publisher", "published_year",
                  "page_count", "subjects", "ebook_url", "parse_ok"]


def enrich_records(records: DataFrame, flat_editions: DataFrame, bucket_seconds: int = 900,
                   mode: str = "overwrite") -> DataFrame:
    """Overlay volume records with their edition lookup.

    A record's edition is the earliest lookup of its ISBN-13 at or after the
    page landed. In ``overwrite`` mode a usable edition replaces all eight
    fields, even with NULL or empty values; in ``coalesce`` mode it replaces
    only the fields where it has a value (a non-empty list for lists).
    Without a usable edition the record is unchanged, with no subjects and
    no ebook URL.
    """
    editions = flat_editions.select(
        "isbn", "fetched_at", "request_isbn",
        F.struct(*EDITION_FIELDS).alias("_edition")).withColumnRenamed("isbn", "isbn_13")
    joined = next_at_or_after(records, editions, "isbn_13", "fetched_at", "fetched_at",
                              "request_isbn", "_edition", bucket_seconds)
    return overlay_edition(joined, mode)


def overlay_edition(joined: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Volume records with the edition in their column ``_edition`` laid over them, as in :func:`enrich_records`."""
    if mode not in ("overwrite", "coalesce"):
        raise ValueError(f"unknown enrichment mode {mode!r}")
    use = F.coalesce(F.col("_edition.parse_ok"), F.lit(False))
    ed = lambda name: F.col(f"_edition.{name}")
    out = joined.withColumn("enriched", use)
    on = F.col("enriched")

    def overlay(new: F.Column, old: F.Column, is_list: bool = False) -> F.Column:
        if mode == "coalesce":
            has = F.coalesce(F.size(new) > 0, F.lit(False)) if is_list else new.isNotNull()
            return F.when(on & has, new).otherwise(old)
        return F.when(on, new).otherwise(old)

    for name in ("title", "subtitle", "publisher", "page_count"):
        out = out.withColumn(name, overlay(ed(name), F.col(name)))
    return (out
            .withColumn("authors", overlay(F.transform(ed("authors"), lambda a: a["name"]),
                                           F.col("authors"), is_list=True))
            .withColumn("published_year",
                        overlay(digits_year(ed("published_year"), utc_date("fetched_at")),
                                F.col("published_year")))
            .withColumn("subjects", F.when(on, ed("subjects"))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("ebook_url", F.when(on, ed("ebook_url")))
            .drop("_edition"))


ENRICH_RECORDS_COLUMNS = ["seq", "isbn_13", "title", "subtitle", "authors", "publisher",
                          "published_year", "page_count", "subjects", "ebook_url", "enriched"]


def identifier_map(items: DataFrame) -> DataFrame:
    """Each volume's identifier map, the last entry of a repeated type winning.

    ``preferred_isbn`` is the map's ISBN-13, else its ISBN-10; an empty
    string counts as absent.
    """
    ids = F.filter(F.col("item.volumeInfo.industryIdentifiers"), lambda x: x["type"].isNotNull())
    reversed_ids = F.reverse(F.coalesce(ids, F.array()))
    # Keeping the first occurrence of each type in the reversed array keeps the last overall.
    deduped = F.aggregate(
        reversed_ids, F.array().cast("array<struct<type:string,identifier:string>>"),
        lambda acc, x: F.when(F.exists(acc, lambda y: y["type"] == x["type"]), acc)
        .otherwise(F.array_append(acc, x)))
    entries = F.transform(F.reverse(deduped), lambda x: F.struct(x["type"], x["identifier"]))
    idmap = F.map_from_entries(entries).cast("map<string,string>")
    pref = F.coalesce(F.nullif(F.element_at(idmap, F.lit("ISBN_13")), F.lit("")),
                      F.nullif(F.element_at(idmap, F.lit("ISBN_10")), F.lit("")))
    return items.select("seq", F.col("item.id").alias("google_books_id"),
                        idmap.alias("identifiers"), pref.alias("preferred_isbn"))


def split_author_names(items: DataFrame) -> DataFrame:
    """Full, first and last name of each credited author of every volume."""
    rows = items.select("seq", F.posexplode("item.volumeInfo.authors").alias("pos", "full_name"))
    tokens = F.regexp_extract_all(F.col("full_name"), F.lit(r"\S+"), 0)
    return rows.select(
        "seq", F.col("pos").cast("int").alias("pos"), "full_name",
        F.try_element_at(tokens, F.lit(1)).alias("first_name"),
        F.try_element_at(tokens, F.lit(-1)).alias("last_name"))


def volume_details(items: DataFrame) -> DataFrame:
    """A wide detail record per crawled volume.

    Volume, edition, price and access groups as structs, with reviews and
    related books kept as raw JSON text; ebook, availability and logging
    flags default to false when absent.
    """
    vi, si, ai = "item.volumeInfo", "item.saleInfo", "item.accessInfo"
    flag = lambda c: F.coalesce(F.col(c).try_cast("boolean"), F.lit(False))
    return items.select(
        "seq",
        F.col("item.id").alias("google_books_id"),
        F.struct(F.col("item.etag").alias("etag"), F.col("item.selfLink").alias("self_link"),
                 F.col(f"{vi}.title").alias("title"), F.col(f"{vi}.subtitle").alias("subtitle"),
                 F.col(f"{vi}.authors").alias("authors"),
                 F.col(f"{vi}.description").alias("description"),
                 F.col(f"{vi}.categories").alias("categories"),
                 F.col(f"{vi}.mainCategory").alias("main_category")).alias("volume"),
        F.struct(F.col(f"{vi}.publisher").alias("publisher"),
                 F.col(f"{vi}.publishedDate").alias("published_date"),
                 F.col(f"{vi}.pageCount").try_cast("int").alias("page_count"),
                 F.col(f"{vi}.printType").alias("print_type"),
                 F.col(f"{vi}.language").alias("language"),
                 F.col(f"{vi}.contentVersion").alias("content_version"),
                 F.col(f"{vi}.dimensions").alias("dimensions"),
                 flag(f"{vi}.isEbook").alias("is_ebook")).alias("edition"),
        F.struct(F.col(f"{si}.country").alias("country"),
                 F.col(f"{si}.saleability").alias("saleability"),
                 flag(f"{si}.isEbook").alias("is_ebook"),
                 F.col(f"{si}.listPrice.amount").try_cast("double").alias("list_price"),
                 F.col(f"{si}.listPrice.currencyCode").alias("list_currency"),
                 F.col(f"{si}.retailPrice.amount").try_cast("double").alias("retail_price"),
                 F.col(f"{si}.retailPrice.currencyCode").alias("retail_currency"),
                 F.col(f"{si}.buyLink").alias("buy_link")).alias("price"),
        F.struct(F.col(f"{ai}.viewability").alias("viewability"),
                 flag(f"{ai}.pdf.isAvailable").alias("pdf_available"),
                 flag(f"{ai}.epub.isAvailable").alias("epub_available"),
                 F.col(f"{ai}.webReaderLink").alias("web_reader_link"),
                 flag(f"{vi}.allowAnonLogging").alias("allow_anon_logging")).alias("access"),
        F.col(f"{vi}.averageRating").try_cast("double").alias("average_rating"),
        F.col(f"{vi}.ratingsCount").try_cast("int").alias("ratings_count"),
        F.col(f"{vi}.reviews").alias("reviews"),
        F.col(f"{vi}.relatedBooks").alias("related_books"),
    )


def edition_details(editions: DataFrame) -> DataFrame:
    """A wide detail record per matched edition; a missing publisher is fine."""
    e = "edition"
    return editions.select(
        "request_isbn", "fetched_at", "isbn",
        F.col(f"{e}.title").alias("title"),
        F.col(f"{e}.publish_date").alias("publish_date"),
        F.col(f"{e}.cover.large").alias("cover_large"),
        F.coalesce(F.col(f"{e}.identifiers"),
                   F.create_map().cast("map<string,array<string>>")).alias("identifiers"),
        F.col(f"{e}.notes").alias("notes"),
        F.col(f"{e}.url").alias("url"),
        F.get(F.col(f"{e}.publishers"), 0)["name"].alias("publisher"))


def author_details(responses: DataFrame) -> DataFrame:
    """Birth, death, biography and encyclopedia link per looked-up author.

    The latest readable response of each author is used (ties: the greatest
    body). The biography is a string, or the string ``value`` of an object.
    """
    readable = responses.filter(F.col("body").isNotNull() & F.try_parse_json("body").isNotNull())
    latest = (readable.groupBy("author_key")
              .agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body")))
    parsed = F.from_json("body", AUTHOR)
    doc = F.try_parse_json("body")
    bio = F.try_variant_get(doc, "$.bio", "variant")
    value = F.try_variant_get(doc, "$.bio.value", "variant")
    bio_text = F.coalesce(
        F.when(F.schema_of_variant(bio) == "STRING", F.try_variant_get(doc, "$.bio", "string")),
        F.when(F.schema_of_variant(value) == "STRING",
               F.try_variant_get(doc, "$.bio.value", "string")))
    return latest.select(
        "author_key", parsed["name"].alias("name"), parsed["birth_date"].alias("birth_date"),
        parsed["death_date"].alias("death_date"), bio_text.alias("bio"),
        parsed["wikipedia"].alias("wikipedia"))


def enrich_authors(editions: DataFrame, authors: DataFrame) -> DataFrame:
    """Edition authors with their details, matched by the last URL segment."""
    rows = editions.select("request_isbn", "fetched_at", "isbn",
                           F.posexplode("edition.authors").alias("pos", "a"))
    rows = rows.select("request_isbn", "fetched_at", "isbn", F.col("pos").cast("int").alias("pos"),
                       F.col("a.name").alias("name"),
                       F.substring_index(F.col("a.url"), "/", -1).alias("author_id"))
    details = authors.select(F.col("author_key").alias("author_id"), "birth_date", "death_date",
                             "bio", "wikipedia")
    return rows.join(details, "author_id", "left").select(
        "request_isbn", "fetched_at", "isbn", "pos", "name", "author_id",
        "birth_date", "death_date", "bio", "wikipedia")
