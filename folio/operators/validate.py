"""Record validation: domain rules, value checks, and arrival-order uniqueness.

Each rule is a column expression evaluated on every record, with NULL
passing a rule as a database check does. Failed rules become labels in a
``reasons`` array, so one record's rejection carries all its causes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Whole-string patterns (\z: no trailing newline) and limits of the catalog domains.
ISBN10_PATTERN = r"^[0-9]{9}[0-9X]\z"
ISBN13_PATTERN = r"^[0-9]{13}\z"
URL_PATTERN = r"^https?://"
URL_MAX = 2048
URL_COLUMNS = ("google_preview_link", "google_info_link", "google_canonical_link",
               "buy_link", "ebook_url")
LENGTH_LIMITS = (("title", 500), ("subtitle", 500), ("language_code", 3), ("country", 3),
                 ("currency", 3), ("google_books_id", 50), ("saleability", 20),
                 ("publisher", 200))
LIST_LENGTH_LIMITS = (("authors", 100), ("categories", 100), ("subjects", 500))
MATURITY_RATINGS = ("NOT_MATURE", "MATURE")
FORMATS = ("Hardcover", "Paperback", "Ebook")


def _failed(passes: F.Column) -> F.Column:
    """A rule fails only when it evaluates to false; NULL passes."""
    return ~F.coalesce(passes, F.lit(True))


def domain_rules() -> list[tuple[str, F.Column]]:
    """``(label, failed)`` for the ISBN, URL, rating, enumeration and length rules."""
    rules = [
        ("isbn_10 pattern", _failed(F.col("isbn_10").rlike(ISBN10_PATTERN))),
        ("isbn_13 pattern", _failed(F.col("isbn_13").rlike(ISBN13_PATTERN))),
        ("rating range", _failed(F.round("average_rating", 1).between(0.0, 5.0))),
        ("maturity rating", _failed(F.col("maturity_rating").isin(*MATURITY_RATINGS))),
        ("format", _failed(F.col("format").isin(*FORMATS))),
    ]
    rules += [(f"{c} url", _failed(F.col(c).rlike(URL_PATTERN) & (F.length(c) <= URL_MAX)))
              for c in URL_COLUMNS]
    rules += [(f"{c} length", _failed(F.length(c) <= n)) for c, n in LENGTH_LIMITS]
    rules += [(f"{c} length", _failed(F.forall(F.col(c), lambda x: x.isNull() | (F.length(x) <= n))))
              for c, n in LIST_LENGTH_LIMITS]
    return rules


def check_rules() -> list[tuple[str, F.Column]]:
    """``(label, failed)`` for required fields and value checks."""
    return [
        ("title required", F.col("title").isNull()),
        ("page_count positive", _failed(F.col("page_count") > 0)),
        ("ratings_count non-negative", _failed(F.col("ratings_count") >= 0)),
        ("list_price non-negative", _failed(F.col("list_price") >= 0)),
        ("retail_price non-negative", _failed(F.col("retail_price") >= 0)),
        ("publication year range",
         _failed(F.col("published_year").between(F.lit(1400), F.year("as_of")))),
    ]


def isbn_rule() -> tuple[str, F.Column]:
    present = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    return ("both isbns required", ~(present("isbn_10") & present("isbn_13")))


def price_rule() -> tuple[str, F.Column]:
    over = F.round("retail_price", 2) > F.round("list_price", 2)
    return ("retail above list", F.coalesce(over, F.lit(False)))


def _reasons(rules: list[tuple[str, F.Column]]) -> F.Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(label)) for label, failed in rules]))


def validate_domains(records: DataFrame) -> DataFrame:
    """``(seq, domain_ok)`` for every record."""
    return records.select("seq", (F.size(_reasons(domain_rules())) == 0).alias("domain_ok"))


def validate_checks(records: DataFrame) -> DataFrame:
    """``(seq, checks_ok)`` for every record."""
    return records.select("seq", (F.size(_reasons(check_rules())) == 0).alias("checks_ok"))


def require_isbns(records: DataFrame) -> DataFrame:
    """Records carrying both ISBNs, as ``(seq, isbn_10, isbn_13)``."""
    _, failed = isbn_rule()
    return records.filter(~failed).select("seq", "isbn_10", "isbn_13")


def validate_price(records: DataFrame) -> DataFrame:
    """``(seq, price_ok)``: false when retail exceeds list after rounding to cents."""
    _, failed = price_rule()
    return records.select("seq", (~failed).alias("price_ok"))


def with_rule_reasons(records: DataFrame) -> DataFrame:
    """Add ``rule_reasons``: the labels of every failed record-level rule."""
    rules = domain_rules() + check_rules() + [isbn_rule(), price_rule()]
    return records.withColumn("rule_reasons", _reasons(rules))


def _keys_in_question(books: DataFrame, pending: DataFrame) -> DataFrame:
    """The keys of those ``books`` that share one with a pending candidate."""
    return reduce(DataFrame.unionByName, [
        books.join(pending.select(key), key, "left_semi").select("_x", "_a", "_g")
        for key in ("_x", "_a", "_g")]).distinct()


def validate_unique(candidates: DataFrame, stored_books: DataFrame) -> DataFrame:
    """Decide in arrival order which candidates create, update or are rejected.

    A candidate whose ISBN-13 belongs to a stored or earlier created book is
    an update; otherwise it is rejected when its ISBN-10 or volume id belongs
    to such a book, and creates a book if not. Rejections chain (B losing to A
    frees B's other keys for C), so the decision runs in rounds. A round rejects,
    in every group of one ISBN-13 without a book, all candidates before the
    first one whose keys are free, since none of them can create the group's
    book. That first one creates it if it is the earliest unresolved candidate
    with any of its keys, and the later ones of its group are then updates. So
    repeats of one record never take a round each, only a chain of records that
    free each other's keys does. Each round is a few keyed aggregations and
    joins; the first rounds settle nearly everything and later rounds touch
    only the conflicting remainder and the books it meets.

    ``candidates`` has ``seq, isbn_13, isbn_10, google_books_id``; returns
    ``(seq, isbn_13, outcome)``.
    """
    return candidates.select("seq", "isbn_13").join(_unique_outcomes(candidates, stored_books), "seq")


def _unique_outcomes(candidates: DataFrame, stored_books: DataFrame) -> DataFrame:
    """``(seq, outcome)`` of every candidate, as written by the rounds."""
    books = stored_books.select(F.col("isbn13").alias("_x"), F.col("isbn10").alias("_a"),
                                F.col("google_books_id").alias("_g"))
    pending = candidates.select("seq", F.col("isbn_13").alias("_x"), F.col("isbn_10").alias("_a"),
                                F.col("google_books_id").alias("_g"))
    pending = materialize(pending, "unique-pending")
    news = materialize(_keys_in_question(books, pending), "unique-news")
    decided: list[DataFrame] = []
    while True:
        groups = news.select("_x").distinct()
        updates = pending.join(groups, "_x", "left_semi").select("seq", F.lit("update").alias("outcome"))
        open_ = pending.join(groups, "_x", "left_anti")
        taken_a = news.filter(F.col("_a").isNotNull()).select("_a").distinct().withColumn("_ta", F.lit(True))
        taken_g = news.filter(F.col("_g").isNotNull()).select("_g").distinct().withColumn("_tg", F.lit(True))
        open_ = (open_.join(taken_a, "_a", "left").join(taken_g, "_g", "left")
                 .withColumn("_clash", F.coalesce("_ta", "_tg", F.lit(False))).drop("_ta", "_tg"))
        first_free = open_.groupBy("_x").agg(F.min(F.when(~F.col("_clash"), F.col("seq"))).alias("_free"))
        open_ = materialize(open_.join(first_free, "_x"), "unique-open")
        lost = F.col("_clash") & (F.col("_free").isNull() | (F.col("seq") < F.col("_free")))
        rejected = open_.filter(lost).select("seq", F.lit("rejected").alias("outcome"))
        open_ = open_.filter(~lost)
        first_on_a = (open_.filter(F.col("_a").isNotNull()).groupBy("_a")
                      .agg(F.min("seq").alias("_first_a")))
        first_on_g = (open_.filter(F.col("_g").isNotNull()).groupBy("_g")
                      .agg(F.min("seq").alias("_first_g")))
        created = (open_.filter(F.col("seq") == F.col("_free"))
                   .join(first_on_a, "_a", "left").join(first_on_g, "_g", "left")
                   .filter((F.col("_a").isNull() | (F.col("seq") == F.col("_first_a")))
                           & (F.col("_g").isNull() | (F.col("seq") == F.col("_first_g"))))
                   .select("seq", "_x", "_a", "_g"))
        # Later candidates of a group whose book was created this round are updates.
        followers = (open_.join(created.select("_x", F.col("seq").alias("_created")), "_x")
                     .filter(F.col("seq") > F.col("_created"))
                     .select("seq", F.lit("update").alias("outcome")))
        this_round = updates.unionByName(followers).unionByName(rejected).unionByName(
            created.select("seq", F.lit("new").alias("outcome")))
        # Each round's inputs are cut from the lineage of the earlier rounds;
        # without this the plan of round n would hold every earlier round.
        this_round = materialize(this_round, "unique-round")
        created = pending.join(this_round.filter("outcome = 'new'"), "seq", "left_semi")
        pending = materialize(pending.join(this_round.select("seq"), "seq", "left_anti"),
                              "unique-pending")
        decided.append(this_round)
        if pending.isEmpty():
            break
        news = materialize(_keys_in_question(news.unionByName(created.drop("seq")), pending), "unique-news")
    return reduce(DataFrame.unionByName, decided)


def quarantine_records(records: DataFrame, stored_books: DataFrame) -> DataFrame:
    """Records with ``accepted`` and ``reasons``; one failure rejects a record everywhere.

    Returns the records with all their columns plus ``outcome`` (new, update
    or rejected; NULL for records that failed a record-level rule),
    ``accepted`` and ``reasons``.
    """
    # Every round of the uniqueness decision reads the records, so they are written once.
    checked = materialize(with_rule_reasons(records), "checked-records")
    candidates = checked.filter(F.size("rule_reasons") == 0).select(
        "seq", "isbn_13", "isbn_10", "google_books_id")
    outcomes = _unique_outcomes(candidates, stored_books)
    unique_reason = F.when(F.col("outcome") == "rejected",
                           F.array(F.lit("reuses another book's isbn_10 or volume id")))
    return (checked.join(outcomes, "seq", "left")
            .withColumn("reasons", F.concat("rule_reasons",
                                            F.coalesce(unique_reason, F.array().cast("array<string>"))))
            .withColumn("accepted", F.size("reasons") == 0)
            .drop("rule_reasons"))
