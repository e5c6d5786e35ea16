"""Job entry points: each takes a session and a data folder.

The folder holds the stored catalog tables and the landed raw tables as one
Parquet table per name. Every job reads them whole and returns a lazy
DataFrame, except where the job's purpose is to write (snapshots, graph,
loads), in which case it writes under the session's checkpoint folder and
returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.sequence import with_dense_sequence
from .operators import author_identity
from .operators import author_network as network
from .operators import catalog_load, crawl_reports, distinct_counts, entity_merge
from .operators import graph as graph_ops
from .operators import ingest, linkage
from .operators import load as load_ops
from .operators import maintenance
from .operators import related_books as related
from .operators import search as search_ops
from .operators import stored_views, text_index
from .operators import validate as validate_ops
from .operators import works
from .plans import benchmark
from .plans import relational as rel
from .plans import views
from .plans.agreement import relational_graph_agreement as _agreement
from .session import checkpoint_root, materialize, scratch_path
from .sources.tables import Catalog, read_catalog, scan_table
from .streaming import ingest_stream as streams


def _cat(spark: SparkSession, data_dir: str):
    return read_catalog(spark, data_dir)


def recent_long_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.recent_long_books(_cat(spark, data_dir))


def books_after_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_after_year(_cat(spark, data_dir))


def books_without_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_without_description(_cat(spark, data_dir))


def books_without_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_without_rating(_cat(spark, data_dir))


def books_without_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_without_price(_cat(spark, data_dir))


def book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.book_authors(_cat(spark, data_dir))


def ratings_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.ratings_inner(_cat(spark, data_dir))


def ratings_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.ratings_left(_cat(spark, data_dir))


def ratings_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.ratings_right(_cat(spark, data_dir))


def ratings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.ratings_full(_cat(spark, data_dir))


def above_average_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.above_average_books(_cat(spark, data_dir))


def recent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.recent_authors(_cat(spark, data_dir))


def top_long_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.top_long_books(_cat(spark, data_dir))


def authored_and_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.authored_and_published(_cat(spark, data_dir))


def authored_or_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.authored_or_published(_cat(spark, data_dir))


def authored_not_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.authored_not_published(_cat(spark, data_dir))


def discounted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.discounted_books(_cat(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.duplicate_titles(_cat(spark, data_dir))


def format_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.format_overlap(_cat(spark, data_dir))


def uncovered_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.uncovered_books(_cat(spark, data_dir))


def books_with_all_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_with_all_subjects(_cat(spark, data_dir))


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_per_year(_cat(spark, data_dir))


def books_per_known_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.books_per_known_year(_cat(spark, data_dir))


def prolific_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.prolific_publishers(_cat(spark, data_dir))


def count_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.count_by_format(_cat(spark, data_dir))


def count_ebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.count_ebooks(_cat(spark, data_dir))


def ebook_url_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.ebook_url_coverage(_cat(spark, data_dir))


def price_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.price_history_summary(_cat(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.author_summary(_cat(spark, data_dir))


def public_book_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.public_book_info(_cat(spark, data_dir))


def admin_book_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.admin_book_info(_cat(spark, data_dir))


def recent_books_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.recent_books_with_authors(_cat(spark, data_dir))


def linked_book_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.linked_book_formats(_cat(spark, data_dir))


def graph_entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_entity_nodes(_cat(spark, data_dir))


def graph_book_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_book_nodes(_cat(spark, data_dir))


def graph_price_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_price_nodes(_cat(spark, data_dir))


def graph_price_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_price_edges(_cat(spark, data_dir))


def graph_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_link_edges(_cat(spark, data_dir))


def _book_nodes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return graph_ops.graph_book_nodes(_cat(spark, data_dir), columns=columns)


def graph_books_after_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_books_after_year(_book_nodes(spark, data_dir, "id", "title", "publication_year"))


def graph_count_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_count_by_format(_book_nodes(spark, data_dir, "format"))


def graph_count_ebook_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_count_ebook_urls(_book_nodes(spark, data_dir, "ebook_url"))


def graph_count_ebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_count_ebooks(_book_nodes(spark, data_dir, "is_ebook"))


def graph_top_long_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_top_long_books(_book_nodes(spark, data_dir, "id", "title", "publication_year", "language_code", "page_count"))


def graph_books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.graph_books_per_year(_book_nodes(spark, data_dir, "publication_year"))


def relational_graph_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _agreement(_cat(spark, data_dir))


def migrate_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of the catalog in ``data_dir`` and report its rows.

    The graph root is a folder under the session's checkpoint folder; every
    run adds a new complete version there, which replaces the previous one.
    """
    root = f"{checkpoint_root(spark).rstrip('/')}/graph"
    _, report = graph_ops.write_graph(_cat(spark, data_dir), root)
    return report


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title index of the catalog and store it as a table."""
    postings = search_ops.build_postings(_cat(spark, data_dir).book)
    return search_ops.write_postings(postings, scratch_path(spark, "postings"))


def search_ranked(spark: SparkSession, data_dir: str, query: str = "python programming",
                  k: int = 5) -> DataFrame:
    """BM25 title search for ``query``; the postings of its terms are built in the plan."""
    c = _cat(spark, data_dir)
    return search_ops.search_ranked(None, c.book, query, k)


def search_ranked_queries(spark: SparkSession, data_dir: str,
                          queries: tuple[str, ...] = ("python programming", "clerk"),
                          k: int = 5) -> DataFrame:
    """BM25 title search for several queries at once; the top ``k`` of each."""
    return search_ops.search_ranked_queries(None, _cat(spark, data_dir).book, list(queries), k)


def search_all_terms(spark: SparkSession, data_dir: str,
                     query: str = "python & programming") -> DataFrame:
    """Boolean title search requiring every normalized query term."""
    return search_ops.search_all_terms(_cat(spark, data_dir).book, query)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    items, _ = ingest.scan_volumes(scan_table(spark, data_dir, "volume_pages"))
    return items


def _volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat record of every crawled item."""
    records, _ = ingest.scan_volumes(scan_table(spark, data_dir, "volume_pages"), keep=ingest.flatten_volumes)
    return records


def _editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.scan_editions(scan_table(spark, data_dir, "edition_responses"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.enrich_records(
        _volumes(spark, data_dir), catalog_load.flat_editions(scan_table(spark, data_dir, "edition_responses")))


def _judged(spark: SparkSession, data_dir: str) -> catalog_load.JudgedBatch:
    return catalog_load.judge_batch(scan_table(spark, data_dir, "volume_pages"),
                                    catalog_load.flat_editions(scan_table(spark, data_dir, "edition_responses")),
                                    _cat(spark, data_dir).book)


def scan_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume items of the landed pages; unreadable pages go to a quarantine table."""
    items, unreadable = ingest.scan_volumes(scan_table(spark, data_dir, "volume_pages"), keep=ingest.item_places)
    unreadable.write.parquet(scratch_path(spark, "unreadable-pages"))
    return items.select(*ingest.SCAN_VOLUMES_COLUMNS)


def scan_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _editions(spark, data_dir).select(*ingest.SCAN_EDITIONS_COLUMNS)


def lookup_by_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.lookup_by_isbn(_items(spark, data_dir), scan_table(spark, data_dir, "edition_responses"))


def flatten_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volumes(spark, data_dir).select(*ingest.FLATTEN_VOLUMES_COLUMNS)


def flatten_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_editions(_editions(spark, data_dir))


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select(*ingest.ENRICH_RECORDS_COLUMNS)


def identifier_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.identifier_map(_items(spark, data_dir))


def split_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.split_author_names(_items(spark, data_dir))


def volume_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.volume_details(_items(spark, data_dir))


def edition_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.edition_details(_editions(spark, data_dir))


def author_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.author_details(scan_table(spark, data_dir, "author_responses"))


def enrich_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = ingest.author_details(scan_table(spark, data_dir, "author_responses"))
    return ingest.enrich_authors(_editions(spark, data_dir), authors)


def validate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ops.validate_domains(_enriched(spark, data_dir))


def validate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ops.validate_checks(_enriched(spark, data_dir))


def require_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ops.require_isbns(_enriched(spark, data_dir))


def validate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ops.validate_price(_enriched(spark, data_dir))


def validate_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = _judged(spark, data_dir).records
    return judged.filter(F.col("outcome").isNotNull()).select("seq", "isbn_13", "outcome")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's verdict; the rejected ones are written to a quarantine table."""
    judged = _judged(spark, data_dir)
    judged.rejected.write.parquet(scratch_path(spark, "quarantine"))
    return judged.records.select("seq", "accepted", "reasons")


def _accepted(spark: SparkSession, data_dir: str, *columns: str) -> tuple[Catalog, DataFrame]:
    """The catalog, and ``columns`` of the records to load with their ``book_id``."""
    c = _cat(spark, data_dir)
    accepted = _judged(spark, data_dir).accepted.select("seq", "isbn_13", *columns)
    book_ids = materialize(load_ops.assign_book_ids(accepted, c.book), "book-ids")
    return c, materialize(load_ops.with_book_ids(accepted, book_ids), "records")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, *load_ops.ENTITY_COLUMNS)
    return load_ops.assign_ids(records, c).select("kind", "natural_key", "id", "is_new")


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, *load_ops.BOOK_RECORD_COLUMNS)
    return load_ops.upsert_books(c.book, records)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, "average_rating", "ratings_count")
    return load_ops.upsert_ratings(c.ratings, records)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, *load_ops.PRICE_RECORD_COLUMNS)
    return load_ops.upsert_prices(c.price, records)


def upsert_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, "is_ebook", "format", "ebook_url")
    return load_ops.upsert_formats(load_ops.stored_formats(c), records)


def upsert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, *load_ops.ENTITY_COLUMNS)
    return load_ops.upsert_links(c.book_link, records, load_ops.assign_ids(records, c))


def upsert_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    c, records = _accepted(spark, data_dir, *load_ops.ENTITY_COLUMNS)
    return load_ops.upsert_entities(c.catalog_entity, load_ops.assign_ids(records, c))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pages of ``data_dir`` into its stored catalog as a new snapshot."""
    root = f"{checkpoint_root(spark).rstrip('/')}/catalog-snapshots"
    return catalog_load.load_catalog(spark, data_dir, data_dir, root)


def stream_scan_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landed pages as a bounded stream; return every item written.

    Items are numbered when they are read, so ``seq`` follows the crawl order
    however the pages landed.
    """
    out, ckpt = scratch_path(spark, "stream-items"), scratch_path(spark, "stream-items-ckpt")
    streams.stream_scan_volumes(streams.landed_table_stream(spark, data_dir), out, ckpt)
    items = streams.committed_table(spark, out, "items")
    return with_dense_sequence(items.drop("seq"), ingest.ITEM_ORDER).select(*ingest.SCAN_VOLUMES_COLUMNS)


def stream_upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the book table current from the page stream; return the final table."""
    out, ckpt = scratch_path(spark, "stream-books"), scratch_path(spark, "stream-books-ckpt")
    streams.stream_upsert_books(streams.landed_table_stream(spark, data_dir),
                                scan_table(spark, data_dir, "edition_responses"),
                                _cat(spark, data_dir).book, out, ckpt)
    sid, att = streams.snapshots.latest_snapshot(spark, out)
    return streams.snapshots.read_snapshot_table(spark, out, sid, "book", attempt=att)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog load as a bounded stream; return rows per table."""
    out, ckpt = scratch_path(spark, "stream-catalog"), scratch_path(spark, "stream-catalog-ckpt")
    return streams.run_ingest_stream(spark, data_dir, data_dir, out, ckpt)


def validate_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.validate_catalog_keys(_cat(spark, data_dir))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a new typed snapshot; return rows written per table."""
    return maintenance.snapshot_catalog(_cat(spark, data_dir), scratch_path(spark, "snapshots"))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete mature-rated books and their dependent rows; write the result as a snapshot."""
    c = _cat(spark, data_dir)
    mature = c.book.filter(F.col("maturity_rating") == "MATURE").select("book_id")
    return maintenance.snapshot_catalog(load_ops.cascade_delete(c, mature),
                                        scratch_path(spark, "snapshots"))


def nullify_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ops.nullify_placeholder(_cat(spark, data_dir).ebook)


def cluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the book table in the clustered layout; return it read back."""
    return maintenance.cluster_books(_cat(spark, data_dir).book, scratch_path(spark, "clustered-book"))


def catalog_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.catalog_footprint(_cat(spark, data_dir))


def query_latency_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the six demonstration queries on both stores, before and after clustering."""
    return benchmark.query_latency_benchmark(_cat(spark, data_dir), scratch_path(spark, "latency"))


def volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title, page count and price each crawled volume showed from when to when."""
    return crawl_reports.volume_history(_volumes(spark, data_dir))


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term, how many volumes it was the first to find and how many the catalog lacks."""
    pages = scan_table(spark, data_dir, "volume_pages")
    items, unreadable = ingest.scan_volumes(pages)
    return crawl_reports.crawl_yield(pages, items, unreadable, scan_table(spark, data_dir, "book"))


def merge_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entities without duplicates and the links moved to them; return who merged into whom."""
    survivors = materialize(
        entity_merge.find_survivors(scan_table(spark, data_dir, "catalog_entity")), "entity-survivors")
    moved = materialize(
        entity_merge.move_links(scan_table(spark, data_dir, "book_link"), survivors), "merged-book_link")
    kept = survivors.filter("entity_id = survivor_id").select("entity_id", "kind", "name")
    kept.write.parquet(scratch_path(spark, "merged-catalog_entity"))
    return entity_merge.count_books(survivors, moved)


def identify_authors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find out which person each stored author is.

    The entities with one author per person and the links moved to them are
    written under ``root``.
    """
    root = root or scratch_path(spark, "identified-authors")
    c = _cat(spark, data_dir)
    found = materialize(author_identity.identify_authors(
        c.catalog_entity, graph_ops.graph_link_edges(c), c.book, ingest.flatten_editions(_editions(spark, data_dir)),
        author_details(spark, data_dir)), "author-identities")
    merged = found.filter("entity_id != person_id").select(
        "entity_id", F.lit("author").alias("kind"), F.col("person_id").alias("survivor_id"))
    c.catalog_entity.join(merged, ["entity_id", "kind"], "left_anti").select(*c.catalog_entity.columns).write.parquet(
        f"{root}/catalog_entity")
    entity_merge.move_links(c.book_link, merged).write.parquet(f"{root}/book_link")
    return found


def group_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work that each stored book is an edition of."""
    c = _cat(spark, data_dir)
    return works.group_editions(c.book, graph_ops.graph_link_edges(c))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how often a crawled volume and its edition agree."""
    volumes = _volumes(spark, data_dir)
    editions = ingest.flatten_editions(_editions(spark, data_dir))
    return crawl_reports.compare_sources(volumes, ingest.enrich_records(volumes, editions))


def title_word_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.title_word_stems(_cat(spark, data_dir).book)


def refresh_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the title index as it is after loading the landed pages; return what changed in it."""
    index = build_postings(spark, data_dir)
    c, records = _accepted(spark, data_dir, *load_ops.BOOK_RECORD_COLUMNS)
    changes = materialize(search_ops.index_changes(index, load_ops.upsert_books(c.book, records), records),
                          "index-changes")
    search_ops.write_postings(search_ops.apply_changes(index, changes), scratch_path(spark, "postings"))
    return changes


def load_new_pages(spark: SparkSession, data_dir: str,
                   until: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Load the pages landed before ``until``, then all others; report both loads per table."""
    loads = _two_loads(spark, data_dir, scratch_path(spark, "growing-catalog"), until)
    return reduce(DataFrame.unionByName, [
        catalog_load.count_changes(before, after).select(F.lit(load).alias("load"), "*") for load, before, after in loads])


def _two_loads(spark: SparkSession, data_dir: str, root: str,
               until: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> Iterator[tuple[int, Catalog, Catalog]]:
    """Load the pages landed before ``until``, then all others; the catalog before and after each load."""
    pages, responses = scan_table(spark, data_dir, "volume_pages"), scan_table(spark, data_dir, "edition_responses")
    editions = catalog_load.flat_editions(responses)
    for load, landed in enumerate([pages.filter(F.col("fetched_at") < F.lit(until)), pages], 1):
        yield load, *catalog_load.load_new_pages(spark, landed, responses, _cat(spark, data_dir), root, editions)


def refresh_book_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the book views under ``root``, refresh them after each of two loads, and return what changed in them."""
    root = root or scratch_path(spark, "book-views")
    stored_views.store_views(_cat(spark, data_dir), root)
    loads = _two_loads(spark, data_dir, f"{root}/catalog")
    return reduce(DataFrame.unionByName, [
        stored_views.refresh_views(before, after, root).select(F.lit(load).alias("load"), "*")
        for load, before, after in loads])


def author_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborators, groups and standing of authors, read from the stored graph."""
    root = scratch_path(spark, "graph")
    graph_ops.write_graph(_cat(spark, data_dir), root)
    stored = graph_ops.read_graph(spark, root)
    return network.author_network(stored["Author"], stored["edges"])


def author_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from the best-connected authors to all others, read from the stored graph."""
    root = scratch_path(spark, "graph")
    graph_ops.write_graph(_cat(spark, data_dir), root)
    return network.author_distances(graph_ops.read_graph(spark, root)["edges"])


def distinct_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of the distinct books, authors and publishers of each group; return the counts at every level."""
    root = scratch_path(spark, "distinct-counts")
    distinct_counts.store_counts(_cat(spark, data_dir), root)
    return distinct_counts.read_counts(spark, root)


def related_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five books most related to each one by shared authors and subjects, read from the stored graph."""
    root = scratch_path(spark, "graph")
    graph_ops.write_graph(_cat(spark, data_dir), root)
    stored = graph_ops.read_graph(spark, root)
    return related.related_books(stored["Book"], stored["edges"])


def match_without_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library edition that every crawled volume most probably is, told by what describes the book.

    Volumes without ISBN-13 are written enriched from their edition, and a
    table beside them counts how many links of the others were right.
    """
    latest = F.max_by(F.struct("*"), "seq").alias("latest")
    records = _volumes(spark, data_dir).groupBy("google_books_id").agg(latest).select("latest.*")
    records = materialize(records.withColumn("no", F.monotonically_increasing_id()), "latest-volumes")
    latest = F.max_by(F.struct("*"), F.struct("fetched_at", "request_isbn")).alias("latest")
    editions = materialize(ingest.flatten_editions(_editions(spark, data_dir)).groupBy("isbn").agg(latest)
                           .select("latest.*"), "latest-editions")
    year = F.regexp_extract("published_year", r"\d{4}", 0).try_cast("int")
    found = linkage.link_records(
        records.withColumnsRenamed({"published_year": "year", "page_count": "pages"}),
        editions.withColumns({"authors": F.col("authors.name"), "year": year, "pages": F.col("page_count")}))
    linked = materialize(records.join(found.withColumnRenamed("isbn", "linked_isbn"), "no", "left"), "linked-volumes")

    offered = editions.select(F.col("isbn").alias("linked_isbn"), F.struct(*ingest.EDITION_FIELDS).alias("_edition"))
    without = linked.filter("isbn_13 IS NULL").join(offered, "linked_isbn", "left")
    ingest.overlay_edition(without).write.parquet(scratch_path(spark, "volumes-enriched-by-link"))
    linkage.link_quality(linked, editions).write.parquet(scratch_path(spark, "link-quality"))
    return linked.select("google_books_id", "isbn_13", "linked_isbn", "probability")


def search_phrases(spark: SparkSession, data_dir: str,
                   phrases: tuple[str, ...] = ("python programming", "the amber lantern", "and the and"),
                   near: tuple[tuple[str, int], ...] = (("data clerk", 5),)) -> DataFrame:
    """Store where every term of titles, subtitles and descriptions stands, and find phrases and close words."""
    index = search_ops.write_postings(text_index.build_positions(_cat(spark, data_dir).book), scratch_path(spark, "positions"))
    return text_index.search_phrases(index, phrases, near)


def search_misspelled(spark: SparkSession, data_dir: str, queries: tuple[str, ...] = (
        "pyhton programing", "clrek", "amber lantrn", "histroy")) -> DataFrame:
    """Store the title index with an index of spellings, and find books by misspelled queries."""
    postings = build_postings(spark, data_dir)
    spellings = text_index.build_spellings(postings)
    path = scratch_path(spark, "spellings")
    spellings.repartitionByRange("part").sortWithinPartitions("part").write.parquet(path)
    return text_index.search_misspelled(spark.read.parquet(path), postings, _cat(spark, data_dir).book, queries)
