"""Credentials in texts, found by linking their parts.

A secret is worth little without the account and the service it belongs to,
and a random-looking string is only suspicious beside them. So the parts that
speak for themselves (an assigned password, an access key, a long
hexadecimal string) are always reported, while weak candidates are reported
only where complementary parts stand close by. Everything runs as column
expressions and joins; the join matches intervals through bins of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import packed, same_row

# Name, part of a credential, pattern, group whose length counts, least length.
STRONG = [
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", "secret", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]
WEAK = [
    ("user", "identifier", r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 8),
    ("random", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    ("endpoint", "endpoint", r"[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.:@_-]+", 0, 8),
]
# Parts this many characters apart or closer belong together.
SCOPE = 200
RESULTS = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]


def _matches(pattern: str, group: int) -> Column:
    """Length of the text before each match, of the match, and of its group."""
    text, regex = F.col("text"), F.lit(pattern)
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    found = F.regexp_extract_all(text, regex, F.lit(0))
    inner = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
    return F.arrays_zip(lengths(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))).alias("gap"),
                        lengths(found).alias("length"), lengths(inner).alias("counted"))


def find_parts(base: DataFrame) -> DataFrame:
    """``(id, text_hash, kind_no, kind, part, strong, start, end)`` for the parts in ``base``.

    Matches of a kind are leftmost and do not overlap; those too short are
    dropped afterwards. Positions count characters, the end exclusive.
    """
    kinds = [(name, part, pattern, group, least, strong) for strong, table in ((True, STRONG), (False, WEAK))
             for name, part, pattern, group, least in table]
    found = F.array(*[F.struct(F.lit(i).alias("kind_no"), F.lit(name).alias("kind"), F.lit(part).alias("part"),
                               F.lit(strong).alias("strong"), F.lit(least).alias("least"),
                               F.when(F.col("text").rlike(pattern), _matches(pattern, group)).alias("matches"))
                      for i, (name, part, pattern, group, least, strong) in enumerate(kinds)])
    rows = (base.select("id", "text_hash", F.explode(found).alias("k")).filter("k.matches IS NOT NULL")
            .select("id", "text_hash", "k.*").select("*", F.posexplode("matches").alias("at", "m")).drop("matches")
            .dropDuplicates(["id", "text_hash", "kind_no", "at"]))
    passed = Window.partitionBy("id", "text_hash", "kind_no").orderBy("at")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(passed)
    return (rows.withColumn("end", end).filter(F.col("m.counted") >= F.col("least"))
            .select("id", "text_hash", "kind_no", "kind", "part", "strong",
                    (F.col("end") - F.col("m.length")).alias("start"), "end"))


def linked_weak_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts with a complementary part within ``scope`` characters.

    A weak secret needs an identifier or an endpoint beside it, and the others
    need a secret. Each part lies in the bins of ``scope`` characters that it
    touches, and a weak part also looks into the bins around it, so only
    parts near each other meet.
    """
    bins = lambda before, after: F.explode(F.sequence(
        F.floor((F.col("start") - before) / scope), F.floor((F.col("end") + after) / scope))).alias("bin")
    weak = parts.filter("NOT strong").select("*", bins(scope, scope)).alias("w")
    beside = parts.select("id", "text_hash", "part", "start", "end", bins(0, 0)).alias("p")
    near = ((F.col("p.start") <= F.col("w.end") + scope) & (F.col("w.start") <= F.col("p.end") + scope)
            & ((F.col("w.part") == "secret") != (F.col("p.part") == "secret"))
            & ((F.col("p.end") <= F.col("w.start")) | (F.col("w.end") <= F.col("p.start"))))
    key = (F.col("w.id").eqNullSafe(F.col("p.id")) & (F.col("w.text_hash") == F.col("p.text_hash"))
           & (F.col("w.bin") == F.col("p.bin")))
    return weak.join(beside, key & near, "left_semi").drop("bin").distinct()


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and the spans of credentials, for every row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the strong kinds,
    ``base_sha256`` is the hash of their spans, and ``spans`` lists all spans,
    linked weak ones included. A span is ``kind:start:end``, and spans are
    sorted by start, then kind. NULL and empty texts have none.
    """
    base = packed(docs, id_col, text_col, [])
    parts = materialize(find_parts(base), "credential-parts")
    reported = parts.filter("strong").unionByName(linked_weak_parts(parts))
    span = F.struct("start", "kind_no", "end", F.concat_ws(":", "kind", "start", "end").alias("span"))
    listed = lambda only: F.array_join(F.array_sort(F.collect_list(F.when(only, span)))["span"], ",")
    counts = [F.count_if(F.col("kind") == name).alias(f"n_{name}") for name, *_ in STRONG]
    spans = (reported.groupBy("id", "text_hash")
             .agg(*counts, listed(F.col("strong")).alias("strong_spans"), listed(F.lit(True)).alias("spans")))
    rows = base.select("id", "text_hash")
    return rows.join(spans, same_row(rows, spans), "left").select(
        rows["id"], rows["text_hash"], *[F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}")
                                         for name, *_ in STRONG],
        F.sha2(F.coalesce("strong_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))
