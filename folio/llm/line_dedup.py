"""Removal of lines that many documents share: menus, licences, disclaimers.

Only two hashes per line travel between tasks, and the texts move once, when
each document meets the positions of the lines it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import packed, same_row

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` documents.

    Lines are compared without the white space at their ends and with A-Z
    lower-cased; those shorter than ``min_chars`` characters after that always
    stay. A shared line goes in every document, wherever it stands, and the
    other lines stay as they were, joined by line feeds. Adds ``n_lines``
    (before) and ``n_dropped`` and replaces columns of those names.

    A NULL or empty text is one empty line and comes back empty. Rows with
    the same id count as one document; rows without an id count by text.
    """
    base = packed(docs, id_col, text_col, ["n_lines", "n_dropped"])
    keys = F.transform(F.split(F.translate("text", UPPER, LOWER), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    lines = base.select("id", "text_hash", F.posexplode(F.transform(keys, lambda key: F.when(
        F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))))))
    lines = materialize(lines.filter("col IS NOT NULL").select("id", "text_hash", "pos", "col.h1", "col.h2"), "lines")
    document = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text_hash")))
    shared = (lines.select("h1", "h2", document.alias("document")).distinct()
              .groupBy("h1", "h2").count().filter(F.col("count") >= min_documents))
    dropped = (lines.join(shared, ["h1", "h2"], "left_semi")
               .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))

    # What lies between two dropped lines is copied as one slice, so a long document takes linear time.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("dropped") + 1), lambda i: F.slice(
        F.col("lines"), F.element_at("edges", i) + 2, F.element_at("edges", i + 1) - F.element_at("edges", i) - 1)))
    met = (base.join(dropped, same_row(base, dropped), "left")
           .select("row", "text", "dropped", F.split("text", "\n").alias("lines")).withColumn("edges", edges))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return met.select(*columns, F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
