"""Who writes with whom: collaborators, connected groups, standing and distances of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..session import materialize, scratch_path

DAMPING = 0.85
STEPS_PER_WRITE = 6
TOLERANCE = 1e-5
LANDMARKS = 20


def _collaborations(edges: DataFrame) -> DataFrame:
    """``(a, b, w)``: two authors, in both orders, and the number of books that they share."""
    wrote = materialize(edges.filter("type = 'AUTHORED_BY'").select("src", "dst"), "authorships")
    together = (wrote.withColumnRenamed("dst", "a").join(wrote.withColumnRenamed("dst", "b"), "src")
                .filter("a != b").groupBy("a", "b").agg(F.count("*").alias("w")))
    return materialize(together, "collaborations")


def author_network(authors: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per author who shares a book with another one.

    ``authors`` and ``edges`` are tables of the stored graph. ``group_id`` is
    the lowest author that a chain of collaborators reaches, and ``score``
    the PageRank with shared books as weights; all scores add up to 1.
    """
    together = _collaborations(edges)
    totals = together.groupBy("b").agg(F.sum("w").alias("total"))
    shares = materialize(together.join(totals, "b").select("a", "b", (F.col("w") / F.col("total")).alias("share")),
                         "collaboration-shares")
    members = together.groupBy("a").agg(F.count("*").alias("collaborators"))
    return (members.join(_scores(shares), "a")
            .join(connected_components(together).withColumnRenamed("vertex", "a"), "a")
            .join(authors.select(F.col("id").alias("a"), "name"), "a")
            .select(F.col("a").alias("author_id"), "name", "collaborators", F.col("component").alias("group_id"), "score"))


def _scores(shares: DataFrame) -> DataFrame:
    """Scores by repeated passing on, until no score changes by more than the tolerance.

    Several steps run between two writes, so the plan stays short and a lost
    executor repeats only those.
    """
    n = shares.select("a").distinct().count()
    scores = shares.select("a").distinct().withColumn("score", F.lit(1.0 / max(n, 1)))
    change = 1.0
    while n and change > TOLERANCE:
        for _ in range(STEPS_PER_WRITE):
            before = scores
            scores = (shares.join(before.select(F.col("a").alias("b"), "score"), "b").groupBy("a")
                      .agg(((1 - DAMPING) / n + DAMPING * F.sum(F.col("share") * F.col("score"))).alias("score")))
        compared = materialize(scores.join(before.withColumnRenamed("score", "before"), "a"), "author-scores")
        change = compared.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        scores = compared.drop("before")
    return scores


def author_distances(edges: DataFrame, landmarks: int = LANDMARKS) -> DataFrame:
    """Steps from the authors with most collaborators to everyone they reach.

    The search starts from all landmarks at once and goes one step a round. An
    author's collaborators are at most one step nearer or further, so each round
    compares only with the two before it. Rounds are written one by one, and a
    lost executor repeats only the current one.
    """
    spark = edges.sparkSession
    together = _collaborations(edges)
    folder = scratch_path(spark, "author-distances")
    pair = "landmark_id long, author_id long"

    def write(reached: DataFrame, distance: int) -> DataFrame:
        path = f"{folder}/distance={distance}"
        reached.write.parquet(path)
        return spark.read.schema(pair).parquet(path)

    best = together.groupBy("a").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "a").limit(landmarks)
    level, distance = write(best.select(F.col("a").alias("landmark_id"), F.col("a").alias("author_id")), 0), 0
    before = level.limit(0)
    while not level.isEmpty():
        distance += 1
        next_to = together.join(level.withColumnRenamed("author_id", "a"), "a").select("landmark_id", F.col("b").alias("author_id"))
        further = next_to.distinct().join(level.unionByName(before), ["landmark_id", "author_id"], "left_anti")
        before, level = level, write(further, distance)
    return spark.read.schema(f"{pair}, distance int").parquet(folder)
