"""Cross-check of the relational catalog against its graph projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import graph as g
from ..sources.tables import Catalog
from . import relational as rel


def same_rows(check: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row comparing two results as multisets of rows.

    Both sides are counted per distinct row and full-joined with NULL-safe
    equality, so the comparison is distributed and never collects a result.
    """
    cols = left.columns
    lc = left.groupBy(*cols).agg(F.count("*").alias("_ln"))
    rc = (right.select(*cols).toDF(*[f"_r_{c}" for c in cols])
          .groupBy(*[f"_r_{c}" for c in cols]).agg(F.count("*").alias("_rn")))
    cond = reduce(lambda a, b: a & b, [lc[c].eqNullSafe(rc[f"_r_{c}"]) for c in cols])
    joined = lc.join(rc, cond, "full")
    return joined.agg(
        F.coalesce(F.sum("_ln"), F.lit(0)).cast("bigint").alias("relational_rows"),
        F.coalesce(F.sum("_rn"), F.lit(0)).cast("bigint").alias("graph_rows"),
        F.coalesce(F.bool_and(F.col("_ln").eqNullSafe(F.col("_rn"))), F.lit(True)).alias("equal"),
    ).select(F.lit(check).alias("check"), "relational_rows", "graph_rows", "equal")


def relational_graph_agreement(c: Catalog) -> DataFrame:
    """Four questions asked of both stores, with their row counts and agreement."""
    nodes = g.graph_book_nodes(c)
    as_book = lambda df: df.withColumnRenamed("id", "book_id")
    checks = [
        same_rows("books_after_year", rel.books_after_year(c),
                  as_book(g.graph_books_after_year(nodes))),
        same_rows("count_by_format", rel.count_by_format(c), g.graph_count_by_format(nodes)),
        same_rows("books_per_known_year", rel.books_per_known_year(c),
                  g.graph_books_per_year(nodes)),
        same_rows("top_long_books", rel.top_long_books(c, n=10),
                  as_book(g.graph_top_long_books(nodes, n=10))),
    ]
    return reduce(DataFrame.unionByName, checks)
