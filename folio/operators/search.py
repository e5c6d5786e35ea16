"""Full-text search over book titles.

The text index is an ordinary table of postings ``(term, book_id, tf,
doc_len)``, written sorted by term so that a search reads only the row
groups of its query terms (the term filter is pushed into the Parquet scan).
Ranking is BM25 (Robertson and Zaragoza, 2009) with ``k1 = 1.2`` and
``b = 0.75``; corpus statistics are global aggregates and the per-term
document frequencies are one row per query term, so the only data that
moves is the postings of the query terms. Without an index the titles are
scored in place. The boolean search compares English stems.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import title_terms
from ..functions.stemming import english_stems
from ..session import materialize

K1 = 1.2
B = 0.75


def build_postings(books: DataFrame, id_col: str = "book_id", text_col: str = "title",
                   only_terms: list[str] | None = None) -> DataFrame:
    """One posting per term and document, with term frequency and length.

    With ``only_terms`` the postings of those terms alone are built: the
    term filter runs before the aggregation, so a one-off search over a
    catalog without a stored index shuffles only its matching postings.
    """
    docs = (books.select(F.col(id_col).alias("book_id"), title_terms(text_col).alias("terms"))
            .withColumn("doc_len", F.size("terms"))
            .filter(F.col("doc_len") > 0))
    exploded = docs.select("book_id", "doc_len", F.explode("terms").alias("term"))
    if only_terms is not None:
        exploded = exploded.filter(F.col("term").isin(list(only_terms)))
    return (exploded
            .groupBy("term", "book_id", "doc_len")
            .agg(F.count("*").cast("int").alias("tf"))
            .select("term", "book_id", "tf", F.col("doc_len").cast("int").alias("doc_len")))


def write_postings(postings: DataFrame, path: str) -> DataFrame:
    """Store postings in ranges of term and book, so a common word is spread; return them read back."""
    spark = postings.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (postings.repartitionByRange(parts, "term", "book_id").sortWithinPartitions("term", "book_id")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def query_terms(spark: SparkSession, query: str, normalize=None) -> list[str]:
    """Distinct terms of a query, tokenized by the same expression as titles."""
    terms = F.array_distinct(title_terms(F.col("q")))
    if normalize is not None:
        terms = F.array_distinct(normalize(terms))
    row = spark.createDataFrame([(query,)], "q string").select(terms.alias("t")).first()
    return list(row["t"] or [])


def corpus_stats(books: DataFrame, text_col: str = "title") -> DataFrame:
    """One row: N, the documents with at least one term, and their mean length."""
    lengths = books.select(F.size(title_terms(text_col)).alias("dl")).filter(F.col("dl") > 0)
    return lengths.agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avgdl"))


def score_titles(books: DataFrame, terms: list[str]) -> DataFrame:
    """``(book_id, title, score)`` of every book by BM25, 0 where no term occurs.

    One pass counts the titles, their mean length and the titles with each
    term, which is one row; every title is then scored on its own.
    """
    docs = books.select("book_id", "title", title_terms("title").alias("terms"))
    length = F.size("terms")
    counts = docs.filter(length > 0).agg(
        F.count("*").alias("n"), F.avg(length).alias("mean"),
        *[F.count_if(F.array_contains("terms", t)).alias(f"with_{i}") for i, t in enumerate(terms)]).first()
    score = F.lit(0.0)
    for i, term in enumerate(terms):
        found = counts[f"with_{i}"]
        idf = math.log(1 + (counts["n"] - found + 0.5) / (found + 0.5))
        tf = F.size("terms") - F.size(F.array_remove("terms", term))
        score = score + idf * tf / (tf + K1 * (1 - B + B * length / (counts["mean"] or 1.0)))
    return docs.select("book_id", "title", score.alias("score"))


def search_ranked(postings: DataFrame | None, books: DataFrame, query: str, k: int = 5) -> DataFrame:
    """The ``k`` best books matching any query term, scored by BM25.

    ``postings`` is a stored index from ``build_postings``; without one the
    titles of ``books`` are scored directly.
    Returns ``(rank, book_id, title, score)``, ties broken by book id.
    """
    spark = books.sparkSession
    terms = query_terms(spark, query)
    order = Window.orderBy(F.desc("score"), F.asc("book_id"))
    if not terms:
        return spark.createDataFrame([], "rank int, book_id bigint, title string, score double")
    if postings is None:
        top = score_titles(books, terms).orderBy(F.desc("score"), F.asc("book_id")).limit(k)
        return top.filter("score > 0").select(
            F.row_number().over(order).cast("int").alias("rank"), "book_id", "title", "score")
    stats = corpus_stats(books)
    hits = postings.filter(F.col("term").isin(terms))
    df = hits.groupBy("term").agg(F.count("*").alias("df"))
    n_docs, avgdl = stats.select("n_docs").scalar(), stats.select("avgdl").scalar()
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") / (F.col("tf") + K1 * (1 - B + B * F.col("doc_len") / avgdl))
    # One row per query term, so the broadcast is bounded by the query.
    scores = (hits.join(F.broadcast(df), "term")
              .groupBy("book_id").agg(F.sum(idf * norm).alias("score")))
    top = scores.orderBy(F.desc("score"), F.asc("book_id")).limit(k)
    ranked = top.join(books.select("book_id", "title"), "book_id")
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "book_id", "title", "score")


def search_ranked_queries(postings: DataFrame | None, books: DataFrame, queries: list[str],
                          k: int = 5) -> DataFrame:
    """The ``k`` best books for each of several queries, scored by BM25, in one job.

    Each query is ranked exactly as :func:`search_ranked` ranks it alone.
    The query terms form a table bounded by the queries given, which is
    broadcast; the top ``k`` per query is a ranking window whose limit Spark
    applies within each task before the shuffle, so a query matching many
    books sends at most ``k`` rows per task. Returns ``(query_id, query,
    rank, book_id, title, score)``, ``query_id`` being the query's position.
    """
    spark = books.sparkSession
    wanted = [(i, q, t) for i, q in enumerate(queries) for t in query_terms(spark, q)]
    out_schema = ("query_id int, query string, rank int, book_id bigint, title string, "
                  "score double")
    if not wanted:
        return spark.createDataFrame([], out_schema)
    all_terms = sorted({t for _, _, t in wanted})
    if postings is None:
        postings = build_postings(books, only_terms=all_terms)
    stats = corpus_stats(books)
    hits = postings.filter(F.col("term").isin(all_terms))
    df = hits.groupBy("term").agg(F.count("*").alias("df"))
    n_docs, avgdl = stats.select("n_docs").scalar(), stats.select("avgdl").scalar()
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") / (F.col("tf") + K1 * (1 - B + B * F.col("doc_len") / avgdl))
    terms = spark.createDataFrame(wanted, "query_id int, query string, term string")
    # Both broadcast sides hold one row per query term.
    scores = (hits.join(F.broadcast(df), "term").join(F.broadcast(terms), "term")
              .groupBy("query_id", "query", "book_id").agg(F.sum(idf * norm).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("book_id"))
    top = (scores.withColumn("rank", F.row_number().over(order).cast("int"))
           .filter(F.col("rank") <= k))
    # At most k rows per query, so this side is bounded by the arguments.
    return (books.select("book_id", "title").join(F.broadcast(top), "book_id")
            .select("query_id", "query", "rank", "book_id", "title", "score"))


# English stop words removed before the boolean title search.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now"
).split()


def search_stems(terms: F.Column) -> F.Column:
    """The stems of all terms that are not stop words."""
    return english_stems(F.filter(terms, lambda t: ~t.isin(ENGLISH_STOP_WORDS)))


def search_all_terms(books: DataFrame, query: str, id_col: str = "book_id",
                     text_col: str = "title") -> DataFrame:
    """Books whose normalized title holds every normalized query term."""
    spark = books.sparkSession
    terms = query_terms(spark, query, normalize=search_stems)
    if not terms:
        return spark.createDataFrame([], "book_id bigint, title string")
    normalized = F.array_distinct(search_stems(title_terms(text_col)))
    docs = books.select(F.col(id_col).alias("book_id"), F.col(text_col).alias("title"),
                        normalized.alias("terms"))
    wanted = F.array(*[F.lit(t) for t in terms])
    return (docs.filter(F.size(F.array_intersect("terms", wanted)) == len(terms))
            .select("book_id", "title"))


def title_word_stems(books: DataFrame) -> DataFrame:
    """Every title word with its stem and the number of books whose title has a word of that stem.

    Each title counts for a stem at the first of its words that has it, so
    adding up the counts of a stem's words counts every book once.
    """
    titles = (books.select(F.array_distinct(title_terms("title")).alias("terms"))
              .withColumn("stems", english_stems(F.col("terms"))))
    words = (titles.select("stems", F.posexplode(F.arrays_zip("terms", "stems")))
             .select("col.terms", "col.stems",
                     (F.array_position("stems", F.col("col.stems")) == F.col("pos") + 1).alias("first")))
    counted = words.groupBy(F.col("terms").alias("term"), F.col("stems").alias("stem")).agg(F.count_if("first").alias("n"))
    return counted.select("term", "stem", F.sum("n").over(Window.partitionBy("stem")).alias("books"))


POSTING = ["term", "book_id", "tf", "doc_len"]


def index_changes(postings: DataFrame, books: DataFrame, loaded: DataFrame) -> DataFrame:
    """``(change, *posting)``: what a load removes from and adds to the stored index.

    ``books`` is the table after the load and ``loaded`` holds the ids of the
    books that the load named; only their titles and postings are read.
    """
    loaded = loaded.select("book_id").distinct()
    old = postings.join(loaded, "book_id", "left_semi").select(*POSTING)
    # Read for both kinds of change, so the merge behind the books runs once.
    new = materialize(build_postings(books.join(loaded, "book_id", "left_semi")), "new-postings")
    return (old.join(new, POSTING, "left_anti").select(F.lit("removed").alias("change"), *POSTING)
            .unionByName(new.join(old, POSTING, "left_anti").select(F.lit("added").alias("change"), *POSTING)))


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored index after ``changes``."""
    return (postings.join(changes.filter("change = 'removed'"), POSTING, "left_anti").select(*POSTING)
            .unionByName(changes.filter("change = 'added'").select(*POSTING)))


BM25_SQL_TEMPLATE = """
WITH postings AS ({postings_sql}),
docs AS (SELECT count(DISTINCT book_id) AS n, avg(doc_len) AS avgdl
         FROM (SELECT DISTINCT book_id, doc_len FROM postings)),
q AS (SELECT unnest({terms}) AS term),
dfs AS (SELECT term, count(*) AS df FROM postings WHERE term IN (SELECT term FROM q) GROUP BY term),
scored AS (
  SELECT p.book_id, sum(ln(1 + (docs.n - dfs.df + 0.5) / (dfs.df + 0.5))
        * p.tf / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.doc_len / docs.avgdl))) AS score
  FROM postings p JOIN dfs ON dfs.term = p.term, docs GROUP BY p.book_id)
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.book_id) AS INTEGER) AS rank,
       s.book_id, b.title, s.score
FROM scored s JOIN book b ON b.book_id = s.book_id
ORDER BY s.score DESC, s.book_id LIMIT {k}
"""

# Postings in SQL: regexp_extract_all uses RE2 classes for letters and digits.
POSTINGS_SQL = """
SELECT term, book_id, CAST(count(*) AS INTEGER) AS tf, CAST(doc_len AS INTEGER) AS doc_len
FROM (SELECT book_id, unnest(terms) AS term, len(terms) AS doc_len
      FROM (SELECT book_id, list_transform(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'),
                                           lambda x: lower(x)) AS terms FROM book)
      WHERE len(terms) > 0)
GROUP BY term, book_id, doc_len
"""
BUILD_POSTINGS_SQL = POSTINGS_SQL


def bm25_sql(terms: list[str], k: int) -> str:
    """The ranked search in SQL over ``book``, for an independent check."""
    quoted = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in terms) + "]"
    return BM25_SQL_TEMPLATE.format(postings_sql=POSTINGS_SQL, terms=quoted, k=k)


SEARCH_RANKED_SQL = bm25_sql(["python", "programming"], 5)


def bm25_queries_sql(queries: list[tuple[str, list[str]]], k: int) -> str:
    """The multi-query ranked search in SQL: one ranked block per ``(query, terms)``."""
    blocks = [f"SELECT {i} AS query_id, '{q}' AS query, r.* FROM ({bm25_sql(terms, k)}) r"
              for i, (q, terms) in enumerate(queries)]
    return "\nUNION ALL\n".join(blocks)


SEARCH_RANKED_QUERIES_SQL = bm25_queries_sql(
    [("python programming", ["python", "programming"]), ("clerk", ["clerk"])], 5)
