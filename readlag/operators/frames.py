"""Small composable table operators used around the jobs.

Each is one DataFrame transformation, so it composes with
``DataFrame.transform`` and stays inside Catalyst: filters on input
columns reach the Parquet scan, and joins are planned (broadcast or
shuffled) from table sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.dates import MAX_YEAR, MIN_YEAR
from readlag.functions.values import ENGLISH_CODES, parse_number

# Columns that never enter a model: identifiers of the text, raw text and dates.
NON_MODEL_COLUMNS = ["isbn", "isbn13", "title", "description", "date_added", "read_at",
                     "started_at", "date_updated"]


def model_columns(df: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Drop ISBNs, raw dates and text (or the given columns) before modelling; keys stay."""
    return df.drop(*(NON_MODEL_COLUMNS if drop is None else drop))


def handle_missing(df: DataFrame, subset: list[str] | None = None, how: str = "drop") -> DataFrame:
    """``drop`` rows with a null in ``subset`` (all columns by default), ``fill`` null text
    with ``""``, or ``list`` only the affected rows."""
    cols = subset or df.columns
    if how == "drop":
        return df.dropna(how="any", subset=cols)
    if how == "fill":
        text = [c for c, t in df.dtypes if t == "string" and c in cols]
        return df.fillna("", subset=text)
    if how == "list":
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        return df.filter(missing)
    raise ValueError("how must be 'drop', 'fill' or 'list'")


def coerce_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read ``yyyy-MM-dd HH:mm:ss`` text columns as wall-clock time; drop rows that fail.

    Other forms, such as a bare year, fail too.
    """
    exact = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    out = df.withColumns({c: F.when(F.col(c).rlike(exact) & F.substring(c, 1, 4).between(str(MIN_YEAR), str(MAX_YEAR)), F.col(c))
                          .try_cast("timestamp_ntz") for c in columns})
    return out.dropna(how="any", subset=columns)


def attach_books(interactions: DataFrame, books: DataFrame, key: str = "book_id") -> DataFrame:
    """Left join on the book id: unknown books keep their rows with null book columns."""
    return interactions.join(books, key, "left")


def match_books(interactions: DataFrame, books: DataFrame, key: str = "book_id") -> DataFrame:
    """Inner join on the book id; repeated interactions stay repeated."""
    return interactions.join(books, key)


def books_of_users(books: DataFrame, interactions: DataFrame, key: str = "book_id") -> DataFrame:
    """Each user's catalog books, once each: distinct (user, book) pairs joined to the books."""
    pairs = interactions.select("user_id", key).distinct()
    return pairs.join(books, key)


def lookup_rows(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; the filter is pushed to the scan."""
    return df.filter(F.col(column).isin(list(values)))


def union_parts(*parts: DataFrame) -> DataFrame:
    """UNION ALL of parts with the same columns, matched by name."""
    if not parts:
        raise ValueError("union_parts needs at least one part")
    return reduce(lambda a, b: a.unionByName(b), parts)


def filter_language(books: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Books whose language code is exactly one of ``allowed`` (English codes by default)."""
    return books.filter(F.col("language_code").isin(list(allowed or ENGLISH_CODES)))


def filter_pages(books: DataFrame, lo: float = 1, hi: float | None = None) -> DataFrame:
    """Books whose page count, read as a number, is at least ``lo`` and below ``hi``."""
    pages = parse_number("num_pages")
    cond = pages >= lo
    if hi is not None:
        cond = cond & (pages < hi)
    return books.filter(cond)


def filter_description(books: DataFrame, min_chars: int = 100) -> DataFrame:
    """Books whose description has at least ``min_chars`` code points."""
    return books.filter(F.length("description") >= min_chars)


def keep_valid(scored: DataFrame, min_score: int = 1) -> DataFrame:
    """Books whose ``validity_score`` reaches ``min_score``."""
    return scored.filter(F.col("validity_score") >= min_score)
