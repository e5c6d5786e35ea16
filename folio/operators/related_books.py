"""Related books: the best partners of every book by the authors and subjects they share.

A few authors and subjects belong to so many books that pairing all of them
would take the square of the catalog. They are called frequent here, and pairs
are found in two ways. Books that share another author or subject are paired
one by one, and what they have in common among the frequent ones is added. Books
that share frequent ones only are compared by class: all books with the same
set of frequent authors and subjects are equally good partners, so each class
offers its lowest ids, and each class looks once for all its books.

A partner that a class doesn't offer has enough better ones before it, and one
that also shares something rare comes with its whole score from the first way.
So the result is exact, and doesn't depend on where the line is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

PARTNERS = 5
# Each link is paired with at most so many others one by one.
FREQUENT = 500
# Pairs that one task adds up and ranks.
TASK_PAIRS = 500_000
EDGES = ("AUTHORED_BY", "HAS_SUBJECT")


def related_books(books: DataFrame, edges: DataFrame, partners: int = PARTNERS, frequent: int = FREQUENT) -> DataFrame:
    """``(book_id, rank, related_id, title, score, shared)``: the ``partners`` most related books of each.

    ``books`` and ``edges`` are tables of the stored graph. An author or subject
    of n out of N books weighs ln(N / n), and the score of two books is the sum
    over those they share, rounded to six decimals. Equal scores rank by id.
    Authors and subjects of more than ``frequent`` books are compared by class.
    """
    links = materialize(edges.filter(F.col("type").isin(*EDGES)).select("src", F.struct("type", "dst").alias("feature"))
                        .distinct(), "book-features")
    total = links.select("src").distinct().count()
    counts = links.groupBy("feature").agg(F.count("*").alias("n"))
    weights = counts.select("feature", "n", (F.lit(float(total)) / F.col("n")).alias("odds"))
    weights = weights.select("feature", (F.col("n") > frequent).alias("frequent"), F.ln("odds").alias("weight"))
    links = materialize(links.join(weights, "feature"), "weighted-features")

    # Every book's frequent features, an empty list if it has none.
    common = F.sort_array(F.collect_list(F.when(F.col("frequent"), F.struct("feature", "weight")))).alias("common")
    classes = materialize(links.groupBy("src").agg(common), "book-classes")
    found = _one_by_one(links, classes, partners).unionByName(_by_class(classes, partners))
    best = found.groupBy("book_id", "related_id").agg(F.max(F.struct("score", "shared")).alias("best"))
    ranked = _best(best.select("book_id", "related_id", "best.*").filter("score > 0"), "book_id", partners)
    return (ranked.join(books.select(F.col("id").alias("related_id"), "title"), "related_id")
            .select("book_id", "rank", "related_id", "title", "score", "shared"))


def _best(pairs: DataFrame, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "related_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _sum(features: Column) -> Column:
    return F.aggregate(features, F.lit(0.0), lambda total, f: total + f["weight"])


def _one_by_one(links: DataFrame, classes: DataFrame, partners: int) -> DataFrame:
    """``(book_id, related_id, score, shared)``: each book's best partners among those that share a feature that isn't frequent.

    The books of a feature go to each of them as lists, one per class, whose
    frequent features in common are added once for the whole list. Lists are
    opened only where all those of a book have met, so pairs are never moved. The
    lists are far smaller than the pairs in them, so the number of pairs, not the
    size of the lists, decides over how many tasks the books are spread.
    """
    rare = links.filter("NOT frequent").select("feature", "weight", "src").join(classes, "src")
    others = (rare.groupBy("feature", F.col("common").alias("related_common"))
              .agg(F.collect_list("src").alias("related")))
    both = F.array_intersect("common", "related_common")
    lists = (rare.join(others, "feature")
             .select(F.col("src").alias("book_id"), "weight", _sum(both).alias("more"), F.size(both).alias("n_more"), "related")
             .repartition(_tasks(links), "book_id"))
    pairs = (lists.select("book_id", "weight", "more", "n_more", F.explode("related").alias("related_id"))
             .filter("book_id != related_id").groupBy("book_id", "related_id")
             .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"), F.max("more").alias("more"), F.max("n_more").alias("n_more")))
    scored = pairs.select("book_id", "related_id", F.round(F.col("weight") + F.col("more"), 6).alias("score"),
                          (F.col("n") + F.col("n_more")).cast("int").alias("shared"))
    return _best(scored, "book_id", partners).drop("rank")


def _tasks(links: DataFrame) -> int:
    """How many tasks it takes to pair the books of all features that aren't frequent."""
    books = links.filter("NOT frequent").groupBy("feature").agg(F.count("*").alias("n"))
    pairs = books.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    return pairs // TASK_PAIRS + 1


def _by_class(classes: DataFrame, partners: int) -> DataFrame:
    """The same for the best partners of each book by frequent features alone."""
    classes = classes.filter(F.size("common") > 0)
    # One more than wanted, because a book meets itself among them.
    lowest = Window.partitionBy("common").orderBy("src")
    offered = materialize(classes.withColumn("at", F.row_number().over(lowest)).filter(F.col("at") <= partners + 1)
                          .groupBy("common").agg(F.collect_list("src").alias("offered")), "class-offers")
    one = offered.select("common", F.explode("common.feature").alias("feature"))
    other = offered.select(F.col("common").alias("other"), "offered", F.explode("common.feature").alias("feature"))
    met = one.join(other, "feature").select("common", "other", "offered").distinct()
    both = F.array_intersect("common", "other")
    scored = met.select("common", F.round(_sum(both), 6).alias("score"), F.size(both).alias("shared"),
                        F.explode("offered").alias("related_id"))
    best = _best(scored, "common", partners + 1).select("common", "related_id", "score", "shared")
    return (classes.join(best, "common").filter("src != related_id")
            .select(F.col("src").alias("book_id"), "related_id", "score", "shared"))


RELATED_BOOKS_SQL = """
WITH features AS (
    SELECT DISTINCT l.book_id, l.kind, l.entity_id FROM book_link l
    WHERE l.kind IN ('author', 'subject') AND l.book_id IN (SELECT book_id FROM book)
      AND EXISTS (SELECT 1 FROM catalog_entity e WHERE e.entity_id = l.entity_id AND e.kind = l.kind)),
weights AS (
    SELECT kind, entity_id, ln((SELECT count(DISTINCT book_id) FROM features) / count(*)) AS weight
    FROM features GROUP BY kind, entity_id),
pairs AS (
    SELECT a.book_id, b.book_id AS related_id, round(sum(weight), 6) AS score, CAST(count(*) AS INTEGER) AS shared
    FROM features a JOIN features b USING (kind, entity_id) JOIN weights USING (kind, entity_id)
    WHERE a.book_id <> b.book_id GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, related_id) AS INTEGER) AS rank
    FROM pairs WHERE score > 0)
SELECT r.book_id, r.rank, r.related_id, b.title, r.score, r.shared
FROM ranked r JOIN book b ON b.book_id = r.related_id WHERE r.rank <= 5
"""
