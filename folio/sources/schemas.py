"""Declared schemas of the stored catalog and of the landed raw tables."""

from __future__ import annotations

from pyspark.sql import types as T

BOOK = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("isbn10", T.StringType()),
    T.StructField("isbn13", T.StringType()),
    T.StructField("title", T.StringType(), False),
    T.StructField("subtitle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language_code", T.StringType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("maturity_rating", T.StringType()),
    T.StructField("google_books_id", T.StringType()),
    T.StructField("google_preview_link", T.StringType()),
    T.StructField("google_info_link", T.StringType()),
    T.StructField("google_canonical_link", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("avg_rating", T.DecimalType(3, 1)),
    T.StructField("ratings_count", T.IntegerType()),
])

PHYSICAL_BOOK = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("format", T.StringType()),
])

EBOOK = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("ebook_url", T.StringType()),
])

PRICE = T.StructType([
    T.StructField("price_id", T.LongType(), False),
    T.StructField("book_id", T.LongType()),
    T.StructField("country", T.StringType(), False),
    T.StructField("on_sale_date", T.DateType(), False),
    T.StructField("saleability", T.StringType()),
    T.StructField("list_price", T.DecimalType(10, 2)),
    T.StructField("retail_price", T.DecimalType(10, 2)),
    T.StructField("list_price_currency_code", T.StringType()),
    T.StructField("retail_price_currency_code", T.StringType()),
    T.StructField("buy_link", T.StringType()),
])

CATALOG_ENTITY = T.StructType([
    T.StructField("entity_id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("name", T.StringType()),
])

BOOK_LINK = T.StructType([
    T.StructField("book_id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("entity_id", T.LongType(), False),
])

CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "book": BOOK,
    "ratings": RATINGS,
    "physical_book": PHYSICAL_BOOK,
    "ebook": EBOOK,
    "price": PRICE,
    "catalog_entity": CATALOG_ENTITY,
    "book_link": BOOK_LINK,
}

# Entity kinds of the catalog, in the order parents are listed.
ENTITY_KINDS = ("publisher", "author", "category", "subject")

VOLUME_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("search_term", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

EDITION_RESPONSES = T.StructType([
    T.StructField("request_isbn", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

AUTHOR_RESPONSES = T.StructType([
    T.StructField("author_key", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "volume_pages": VOLUME_PAGES,
    "edition_responses": EDITION_RESPONSES,
    "author_responses": AUTHOR_RESPONSES,
}

# Numbers and flags inside landed JSON are read as text and cast where they are
# used, so a value of an unexpected JSON type never makes a whole body unreadable.
_PRICE_AMOUNT = T.StructType([
    T.StructField("amount", T.StringType()),
    T.StructField("currencyCode", T.StringType()),
])

_ACCESS_FORMAT = T.StructType([
    T.StructField("isAvailable", T.StringType()),
    T.StructField("acsTokenLink", T.StringType()),
])

VOLUME_INFO = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("publisher", T.StringType()),
    T.StructField("publishedDate", T.StringType()),
    T.StructField("industryIdentifiers", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("identifier", T.StringType()),
    ]))),
    T.StructField("pageCount", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("mainCategory", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("maturityRating", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("ratingsCount", T.StringType()),
    T.StructField("previewLink", T.StringType()),
    T.StructField("infoLink", T.StringType()),
    T.StructField("canonicalVolumeLink", T.StringType()),
    T.StructField("printType", T.StringType()),
    T.StructField("contentVersion", T.StringType()),
    T.StructField("allowAnonLogging", T.StringType()),
    T.StructField("isEbook", T.StringType()),
    T.StructField("dimensions", T.StringType()),
    T.StructField("reviews", T.StringType()),
    T.StructField("relatedBooks", T.StringType()),
])

SALE_INFO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("saleability", T.StringType()),
    T.StructField("isEbook", T.StringType()),
    T.StructField("onSaleDate", T.StringType()),
    T.StructField("buyLink", T.StringType()),
    T.StructField("listPrice", _PRICE_AMOUNT),
    T.StructField("retailPrice", _PRICE_AMOUNT),
])

ACCESS_INFO = T.StructType([
    T.StructField("samplePageCount", T.StringType()),
    T.StructField("viewability", T.StringType()),
    T.StructField("webReaderLink", T.StringType()),
    T.StructField("pdf", _ACCESS_FORMAT),
    T.StructField("epub", _ACCESS_FORMAT),
])

VOLUME_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("selfLink", T.StringType()),
    T.StructField("volumeInfo", VOLUME_INFO),
    T.StructField("saleInfo", SALE_INFO),
    T.StructField("accessInfo", ACCESS_INFO),
    T.StructField("searchInfo", T.StructType([T.StructField("textSnippet", T.StringType())])),
])

VOLUME_PAGE_BODY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("totalItems", T.StringType()),
    T.StructField("items", T.ArrayType(VOLUME_ITEM)),
])

EDITION = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("key", T.StringType()),
    ]))),
    T.StructField("publishers", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("publish_date", T.StringType()),
    T.StructField("number_of_pages", T.StringType()),
    T.StructField("subjects", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]))),
    T.StructField("ebooks", T.ArrayType(T.StructType([T.StructField("preview_url", T.StringType())]))),
    T.StructField("cover", T.StructType([T.StructField("large", T.StringType())])),
    T.StructField("identifiers", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])

AUTHOR = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("death_date", T.StringType()),
    T.StructField("wikipedia", T.StringType()),
])
