"""Scalar column helpers: padding, surrogate ids, dates, term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms are maximal runs of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"

MICROS_PER_DAY = 86_400_000_000


def pad3(col: Column | str) -> Column:
    """Blank-pad a code to three characters, as a CHAR(3) column stores it."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(col) < 3, F.rpad(col, 3, " ")).otherwise(col)


def surrogate_id(natural_key: Column) -> Column:
    """Stable surrogate id: the first 15 hex digits of md5 of the key.

    Sixty bits always fit a signed bigint, the id needs no coordination
    between tasks, and replaying the same key gives the same id.
    """
    return F.conv(F.substring(F.md5(natural_key), 1, 15), 16, 10).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def title_terms(text: Column | str) -> Column:
    """Lower-cased terms of a text, in order, repeats kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def name_list(name: Column | str, separator: str) -> Column:
    """Aggregate: distinct non-NULL names in code point order, joined.

    A group without names gives NULL rather than an empty string.
    """
    name = F.col(name) if isinstance(name, str) else name
    names = F.array_sort(F.collect_set(name))
    return F.when(F.size(names) > 0, F.array_join(names, separator))


def year_in_range(year: Column, as_of: Column) -> Column:
    """Keep ``year`` when it lies in 1400..year(as_of), else NULL."""
    return F.when(year.between(F.lit(1400), F.year(as_of)), year)


def digits_year(text: Column, as_of: Column) -> Column:
    """Integer of a text made only of digits, kept in 1400..year(as_of)."""
    year = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return year_in_range(year, as_of)


# Formats a physical book may be stored with.
PHYSICAL_FORMATS = ("Paperback", "Hardcover")


def classify_format(is_ebook: Column | str, fmt: Column | str) -> Column:
    """'Ebook' for a true ebook flag; else the capitalized physical format.

    A format that is not one of the physical formats after capitalizing
    (NULL included) is stored as 'Hardcover'.
    """
    is_ebook = F.col(is_ebook) if isinstance(is_ebook, str) else is_ebook
    fmt = F.col(fmt) if isinstance(fmt, str) else fmt
    capitalized = F.initcap(fmt)
    physical = F.when(capitalized.isin(*PHYSICAL_FORMATS), capitalized).otherwise(F.lit("Hardcover"))
    return F.when(F.coalesce(is_ebook, F.lit(False)), F.lit("Ebook")).otherwise(physical)
