"""Catalog validation, cleaning and profiling.

Cleaning keeps English books with a usable page count that pass at least
one validity check, collapses exact repeats and quarantines book ids that
still hold conflicting records.  The deduplication is a single
``groupBy(book_id)`` with ``min``/``max`` of the whole record: partial
aggregation runs map-side, so a heavily repeated id costs no more than a
rare one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from readlag.functions.isbn import isbn10_valid, isbn13_valid
from readlag.functions.values import (ENGLISH_CODES, is_ascii_digits, is_english,
                                      parse_number, parse_page_count, repair_book_id)
from readlag.session import written_copy

# Description length, in code points, that passes the description check.
DESCRIPTION_MIN_CHARS = 100
DESCRIPTION_MAX_CHARS = 5000

VALIDITY_CHECKS = ["isbn10_valid", "isbn13_valid", "description_ok"]

CATALOG_COLUMNS = ["book_id", "isbn", "isbn13", "language_code", "title",
                   "description", "num_pages", "validity_score"]


def description_ok(col: str = "description") -> F.Column:
    n = F.length(F.col(col))
    return F.coalesce(n.between(DESCRIPTION_MIN_CHARS, DESCRIPTION_MAX_CHARS), F.lit(False))


def with_validity(books: DataFrame, allow_x: bool = False) -> DataFrame:
    """Add the three validity flags and their sum ``validity_score`` (0 to 3)."""
    return (books
            .withColumn("isbn10_valid", isbn10_valid("isbn", allow_x))
            .withColumn("isbn13_valid", isbn13_valid("isbn13"))
            .withColumn("description_ok", description_ok())
            .withColumn("validity_score",
                        sum(F.col(c).cast("int") for c in VALIDITY_CHECKS)))


def validity_scores(books: DataFrame, allow_x: bool = False) -> DataFrame:
    return with_validity(books, allow_x).select("book_id", *VALIDITY_CHECKS, "validity_score")


def validity_check_counts(scored: DataFrame) -> DataFrame:
    """Pass and fail counts per check, from one scan."""
    aggs = []
    for c in VALIDITY_CHECKS:
        aggs += [F.count_if(F.col(c)).alias(f"{c}_pass"), F.count_if(~F.col(c)).alias(f"{c}_fail")]
    wide = scored.agg(*aggs)
    stack = ", ".join(f"'{c}', {c}_pass, {c}_fail" for c in VALIDITY_CHECKS)
    return wide.selectExpr(f"stack({len(VALIDITY_CHECKS)}, {stack}) as (check_name, n_pass, n_fail)")


def validity_score_distribution(scored: DataFrame) -> DataFrame:
    """Rows per score 0 to 3 (zero-filled), their percent, and the passing total."""
    aggs = [F.count_if(F.col("validity_score") == s).alias(f"s{s}") for s in range(4)]
    wide = scored.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stack = ", ".join(f"{s}, s{s}" for s in range(4))
    long = wide.selectExpr("total", "s1 + s2 + s3 as n_passing",
                           f"stack(4, {stack}) as (validity_score, n_rows)")
    return long.select(
        F.col("validity_score").cast("int"), F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_rows") * 100.0, F.col("total")).alias("percent"),
        F.col("n_passing").cast("bigint"))


def repair_ids(books: DataFrame) -> DataFrame:
    """Raw id text and its numeric id, for ids that repair cleanly."""
    return (books.select(F.col("book_id").alias("raw_book_id"),
                         repair_book_id("book_id").alias("book_id"))
            .filter(F.col("book_id").isNotNull()))


@dataclass
class CleanCatalog:
    """The cleaned catalog, the quarantined ids and the funnel of row counts."""

    books: DataFrame
    quarantined: DataFrame
    funnel: Observation | None = None
    guard: Observation | None = None


def clean_catalog_parts(lenient: DataFrame, observe: bool = False) -> CleanCatalog:
    """Build the cleaned English catalog from lenient-ingested books.

    Steps: repair ids, keep English codes, keep page counts of at least 1,
    keep records passing a validity check, collapse exact repeats, and
    quarantine ids that still hold different records.
    """
    funnel = Observation("catalog_funnel") if observe else None
    staged = lenient.select(
        repair_book_id("book_id").alias("book_id"), "isbn", "isbn13",
        "language_code", "title", "description",
        parse_page_count("num_pages").alias("num_pages"),
        is_english("language_code").alias("_english"))
    staged = with_validity(staged).drop(*VALIDITY_CHECKS)
    if funnel is not None:
        staged = staged.observe(
            funnel,
            F.count(F.lit(1)).alias("all"),
            F.count_if(F.col("book_id").isNotNull()).alias("id"),
            F.count_if(F.col("book_id").isNotNull() & F.col("_english")).alias("language"),
            F.count_if(F.col("book_id").isNotNull() & F.col("_english")
                       & F.col("num_pages").isNotNull()).alias("pages"),
            F.count_if(F.col("book_id").isNotNull() & F.col("_english")
                       & F.col("num_pages").isNotNull()
                       & (F.col("validity_score") >= 1)).alias("valid"))
    kept = staged.filter(F.col("book_id").isNotNull() & F.col("_english")
                         & F.col("num_pages").isNotNull() & (F.col("validity_score") >= 1))
    guard = None
    if observe:
        guard = Observation("catalog_guard")
        kept = kept.observe(guard, F.count_if(F.col("validity_score") == 0).alias("kept_score_zero"))
    # Repeats collapse by hashing whole records; comparing records of an id would sort them all.
    distinct = written_copy(kept.select(*CATALOG_COLUMNS).distinct(), "catalog-records")
    conflicting = distinct.groupBy("book_id").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    books = distinct.join(conflicting, "book_id", "left_anti")
    quarantined = conflicting.select("book_id", F.lit("conflicting records").alias("reason"))
    return CleanCatalog(books, quarantined, funnel, guard)


def clean_catalog(lenient: DataFrame) -> DataFrame:
    return clean_catalog_parts(lenient).books


def language_values(books: DataFrame) -> DataFrame:
    """Distinct language codes (exact), each with the number of distinct codes."""
    values = books.select("language_code").distinct()
    n = values.count()
    return values.withColumn("n_values", F.lit(n).cast("bigint"))


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Rows per distinct value of ``column``, blanks included."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def language_share(books: DataFrame) -> DataFrame:
    """English (the four codes, exactly) against Other, zero-filled."""
    wide = books.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(is_english("language_code")).alias("english"))
    return wide.selectExpr(
        "stack(2, 'English', english, 'Other', total - english) as (lang_group, n_rows)",
        "total").select(
        "lang_group", F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_rows") * 100.0, F.col("total")).alias("percent"))


def id_profile(books: DataFrame, column: str = "book_id") -> DataFrame:
    """Rows per id length, with whether all ids are digits and the length range."""
    per_length = (books.groupBy(F.length(column).alias("id_length"))
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.bool_and(F.coalesce(is_ascii_digits(column), F.lit(False))).alias("_digits")))
    summary = per_length.agg(F.bool_and("_digits").alias("a"), F.min("id_length").alias("lo"),
                             F.max("id_length").alias("hi")).collect()[0]
    return per_length.select(
        F.col("id_length").cast("int"), F.col("n_rows").cast("bigint"),
        F.lit(summary["a"]).cast("boolean").alias("all_digits"),
        F.lit(summary["lo"]).cast("int").alias("min_length"),
        F.lit(summary["hi"]).cast("int").alias("max_length"))


def english_page_values(strict_books: DataFrame) -> DataFrame:
    """English strict-ingested books with ``num_pages`` read as a number."""
    return (strict_books.filter(is_english("language_code"))
            .withColumn("pages", parse_number("num_pages")))


def filter_funnel(strict_books: DataFrame, max_pages: float = 200000.0) -> DataFrame:
    """Rows left after each filter: all, language, pages, description length."""
    pages = parse_number("num_pages")
    lang = is_english("language_code")
    page_ok = (pages >= 1) & (pages < max_pages)
    desc = F.length("description") >= DESCRIPTION_MIN_CHARS
    wide = strict_books.agg(
        F.count(F.lit(1)).alias("c1"), F.count_if(lang).alias("c2"),
        F.count_if(lang & page_ok).alias("c3"),
        F.count_if(lang & page_ok & desc).alias("c4"))
    return wide.selectExpr(
        "stack(4, 1, 'all', c1, 2, 'language', c2, 3, 'pages', c3, 4, 'description', c4)"
        " as (step, filter_name, n_rows)").select(
        F.col("step").cast("int"), "filter_name", F.col("n_rows").cast("bigint"))


__all__ = ["ENGLISH_CODES", "clean_catalog", "clean_catalog_parts", "with_validity"]
