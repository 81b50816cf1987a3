"""Catalog jobs: ingest, validation audits, cleaning and catalog profiles.

Each function takes a session and the folder holding the input tables and
returns its result as a DataFrame.  Jobs that produce tables write them
under a fresh folder of the session's shared root and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.functions.isbn import isbn10_valid, isbn13_valid
from readlag.operators import catalog as cat
from readlag.operators import stats
from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder
from readlag.sources import files, ingest
from readlag.sources.reports import report_counts
from readlag.sources.tables import RAW_BOOK_COLUMNS, RAW_BOOKS_SCHEMA


def isbn10_audit(spark: SparkSession, base_dir: str, allow_x: bool = False) -> DataFrame:
    """Flag each lenient-ingested record whose ISBN-10 checksum is valid."""
    books = Pipeline(spark, base_dir).books_lenient
    return books.select("book_id", "isbn", isbn10_valid("isbn", allow_x).alias("isbn10_valid"))


def isbn13_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag each record whose ISBN-13 is valid once hyphens and spaces are removed."""
    books = Pipeline(spark, base_dir).books_lenient
    return books.select("book_id", "isbn13", isbn13_valid("isbn13").alias("isbn13_valid"))


def book_validity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three validity flags of each record and their sum."""
    return cat.validity_scores(Pipeline(spark, base_dir).books_lenient)


def validity_check_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.validity_check_counts(book_validity_scores(spark, base_dir))


def validity_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.validity_score_distribution(book_validity_scores(spark, base_dir))


def repair_book_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.repair_ids(Pipeline(spark, base_dir).books_lenient)


def ingest_books_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete catalog records, written as headed CSV and read back unchanged."""
    out = fresh_folder(spark, "books_strict")
    files.write_csv_table(Pipeline(spark, base_dir).books_strict, out)
    return files.read_csv_table(spark, out, RAW_BOOKS_SCHEMA).select(*RAW_BOOK_COLUMNS)


def ingest_books_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with a description; rejects are written to a side table, and both are counted in the reports."""
    p = Pipeline(spark, base_dir)
    root = fresh_folder(spark, "books_lenient")
    report = ingest.write_books_lenient(p.raw_books, f"{root}/accepted", f"{root}/rejected")
    report_counts(spark, "ingest_books_lenient", root, report.counts)
    return spark.read.parquet(f"{root}/accepted").select(*RAW_BOOK_COLUMNS)


def clean_catalog_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the cleaned catalog and the quarantined ids; return the filter funnel.

    Raises if a kept book scores 0, which the filters rule out.
    """
    p = Pipeline(spark, base_dir)
    parts = cat.clean_catalog_parts(p.books_lenient, observe=True)
    parts.books.write.mode("overwrite").parquet(f"{out_dir}/catalog")
    funnel = dict(parts.funnel.get)
    funnel.update(parts.guard.get)
    if funnel["kept_score_zero"]:
        raise AssertionError("a kept catalog book has validity score 0")
    parts.quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return dict(funnel)


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per repaired English book id passing a validity check; reports the rows left after each filter."""
    out = fresh_folder(spark, "clean_catalog")
    report_counts(spark, "clean_catalog", out, clean_catalog_job(spark, base_dir, out))
    return spark.read.parquet(f"{out}/catalog").select(*cat.CATALOG_COLUMNS)


def language_code_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.language_values(Pipeline(spark, base_dir).books_lenient)


def language_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.value_counts(Pipeline(spark, base_dir).books_lenient, "language_code")


def language_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.language_share(Pipeline(spark, base_dir).books_lenient)


def book_id_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.id_profile(Pipeline(spark, base_dir).books_lenient)


PAGE_LIMIT = 200000


def page_count_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """English books' page counts, before and after the page filter."""
    pages = cat.english_page_values(Pipeline(spark, base_dir).books_strict).cache()
    kept = pages.filter((F.col("pages") >= 1) & (F.col("pages") < PAGE_LIMIT))
    rows = [stats.numeric_summary(pages, "pages", "all"),
            stats.numeric_summary(kept, "pages", "filtered")]
    return stats.summaries_frame(spark, rows)


def description_length_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description length of page-filtered English books, before and after 100 characters."""
    pages = cat.english_page_values(Pipeline(spark, base_dir).books_strict)
    kept = (pages.filter((F.col("pages") >= 1) & (F.col("pages") < PAGE_LIMIT))
            .withColumn("chars", F.length("description").cast("double")).cache())
    rows = [stats.numeric_summary(kept, "chars", "all"),
            stats.numeric_summary(kept.filter(F.col("chars") >= cat.DESCRIPTION_MIN_CHARS),
                                  "chars", "long")]
    return stats.summaries_frame(spark, rows)


def catalog_filter_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.filter_funnel(Pipeline(spark, base_dir).books_strict, PAGE_LIMIT)


# Reference SQL (DuckDB dialect) over the raw input tables, stating what the
# catalog jobs above return.  The tests run both and compare the rows.

LENIENT_BOOKS_SQL = """
SELECT coalesce(book_id, '') AS book_id, coalesce(isbn, '') AS isbn,
       coalesce(isbn13, '') AS isbn13, coalesce(language_code, '') AS language_code,
       coalesce(title, '') AS title, replace(description, chr(10), ' ') AS description,
       coalesce(num_pages, '') AS num_pages
FROM raw_books WHERE description IS NOT NULL
"""

STRICT_BOOKS_SQL = """
SELECT book_id, isbn, isbn13, language_code, title, description, num_pages
FROM raw_books
WHERE coalesce(book_id, '') <> '' AND coalesce(isbn, '') <> '' AND coalesce(isbn13, '') <> ''
  AND coalesce(language_code, '') <> '' AND coalesce(title, '') <> ''
  AND coalesce(description, '') <> '' AND coalesce(num_pages, '') <> ''
"""

ISBN10_VALID_SQL_EXPR = (
    "coalesce(regexp_full_match(isbn, '[0-9]{10}') AND ("
    "10 * try_cast(substr(isbn, 1, 1) AS INT) + 9 * try_cast(substr(isbn, 2, 1) AS INT)"
    " + 8 * try_cast(substr(isbn, 3, 1) AS INT) + 7 * try_cast(substr(isbn, 4, 1) AS INT)"
    " + 6 * try_cast(substr(isbn, 5, 1) AS INT) + 5 * try_cast(substr(isbn, 6, 1) AS INT)"
    " + 4 * try_cast(substr(isbn, 7, 1) AS INT) + 3 * try_cast(substr(isbn, 8, 1) AS INT)"
    " + 2 * try_cast(substr(isbn, 9, 1) AS INT) + 1 * try_cast(substr(isbn, 10, 1) AS INT)"
    ") % 11 = 0, false)")

ISBN13_VALID_SQL_EXPR = (
    "coalesce(regexp_full_match(replace(replace(isbn13, '-', ''), ' ', ''), '[0-9]{13}') AND ("
    "list_sum(list_transform(range(1, 14), lambda i: (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)"
    " * try_cast(substr(replace(replace(isbn13, '-', ''), ' ', ''), i, 1) AS INT)))"
    ") % 10 = 0, false)")

DESCRIPTION_OK_SQL_EXPR = "coalesce(length(description) BETWEEN 100 AND 5000, false)"

VALIDITY_SCORES_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL}),
flags AS (SELECT book_id, {ISBN10_VALID_SQL_EXPR} AS isbn10_valid,
                 {ISBN13_VALID_SQL_EXPR} AS isbn13_valid,
                 {DESCRIPTION_OK_SQL_EXPR} AS description_ok FROM lenient)
SELECT book_id, isbn10_valid, isbn13_valid, description_ok,
       CAST(isbn10_valid AS INT) + CAST(isbn13_valid AS INT) + CAST(description_ok AS INT)
         AS validity_score
FROM flags
"""

ISBN10_VALIDITY_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL})
SELECT book_id, isbn, {ISBN10_VALID_SQL_EXPR} AS isbn10_valid FROM lenient
"""

ISBN13_VALIDITY_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL})
SELECT book_id, isbn13, {ISBN13_VALID_SQL_EXPR} AS isbn13_valid FROM lenient
"""

VALIDITY_CHECK_COUNTS_SQL = f"""
WITH s AS ({VALIDITY_SCORES_SQL})
SELECT 'isbn10_valid' AS check_name, count(*) FILTER (WHERE isbn10_valid) AS n_pass,
       count(*) FILTER (WHERE NOT isbn10_valid) AS n_fail FROM s
UNION ALL
SELECT 'isbn13_valid', count(*) FILTER (WHERE isbn13_valid),
       count(*) FILTER (WHERE NOT isbn13_valid) FROM s
UNION ALL
SELECT 'description_ok', count(*) FILTER (WHERE description_ok),
       count(*) FILTER (WHERE NOT description_ok) FROM s
"""

VALIDITY_SCORE_DISTRIBUTION_SQL = f"""
WITH s AS ({VALIDITY_SCORES_SQL}),
scores AS (SELECT CAST(range AS INT) AS validity_score FROM range(0, 4))
SELECT scores.validity_score,
       count(s.book_id) AS n_rows,
       100.0 * count(s.book_id) / (SELECT count(*) FROM s) AS percent,
       (SELECT count(*) FROM s WHERE validity_score >= 1) AS n_passing
FROM scores LEFT JOIN s ON s.validity_score = scores.validity_score
GROUP BY scores.validity_score
"""

REPAIRED_BOOK_IDS_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL}),
r AS (SELECT book_id AS raw_book_id, regexp_replace(book_id, 'X$', '') AS stripped FROM lenient)
SELECT raw_book_id, try_cast(stripped AS BIGINT) AS book_id FROM r
WHERE regexp_full_match(stripped, '[0-9]+') AND try_cast(stripped AS BIGINT) IS NOT NULL
"""

_CLEAN_CANDIDATES_CTE = f"""
lenient AS ({LENIENT_BOOKS_SQL}),
typed AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(book_id, 'X$', ''), '[0-9]+')
              THEN try_cast(regexp_replace(book_id, 'X$', '') AS BIGINT) END AS book_id,
         isbn, isbn13, language_code, title, description,
         try_cast(num_pages AS DOUBLE) AS pages_value,
         {ISBN10_VALID_SQL_EXPR} AS v10, {ISBN13_VALID_SQL_EXPR} AS v13,
         {DESCRIPTION_OK_SQL_EXPR} AS vd
  FROM lenient),
kept AS (
  SELECT DISTINCT book_id, isbn, isbn13, language_code, title, description,
         try_cast(trunc(pages_value) AS INTEGER) AS num_pages,
         CAST(v10 AS INT) + CAST(v13 AS INT) + CAST(vd AS INT) AS validity_score
  FROM typed
  WHERE book_id IS NOT NULL AND language_code IN ('eng', 'en-US', 'en-GB', 'en-CA')
    AND isfinite(pages_value) AND pages_value >= 1
    AND try_cast(trunc(pages_value) AS INTEGER) IS NOT NULL
    AND CAST(v10 AS INT) + CAST(v13 AS INT) + CAST(vd AS INT) >= 1)
"""

CLEAN_CATALOG_SQL = f"""
WITH {_CLEAN_CANDIDATES_CTE}
SELECT * FROM kept
WHERE book_id IN (SELECT book_id FROM kept GROUP BY book_id HAVING count(*) = 1)
"""

LANGUAGE_CODE_VALUES_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL})
SELECT DISTINCT language_code, (SELECT count(DISTINCT language_code) FROM lenient) AS n_values
FROM lenient
"""

LANGUAGE_CODE_COUNTS_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL})
SELECT language_code, count(*) AS n_rows FROM lenient GROUP BY language_code
"""

LANGUAGE_SHARE_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL}),
g AS (SELECT CASE WHEN language_code IN ('eng', 'en-US', 'en-GB', 'en-CA')
                  THEN 'English' ELSE 'Other' END AS lang_group FROM lenient),
groups AS (SELECT * FROM (VALUES ('English'), ('Other')) t(lang_group))
SELECT groups.lang_group, count(g.lang_group) AS n_rows,
       100.0 * count(g.lang_group) / (SELECT count(*) FROM lenient) AS percent
FROM groups LEFT JOIN g ON g.lang_group = groups.lang_group
GROUP BY groups.lang_group
"""

BOOK_ID_PROFILE_SQL = f"""
WITH lenient AS ({LENIENT_BOOKS_SQL})
SELECT CAST(length(book_id) AS INT) AS id_length, count(*) AS n_rows,
       (SELECT bool_and(regexp_full_match(book_id, '[0-9]+')) FROM lenient) AS all_digits,
       (SELECT CAST(min(length(book_id)) AS INT) FROM lenient) AS min_length,
       (SELECT CAST(max(length(book_id)) AS INT) FROM lenient) AS max_length
FROM lenient GROUP BY length(book_id)
"""

ENGLISH_PAGE_VALUES_SQL = f"""
SELECT *, CASE WHEN isfinite(try_cast(num_pages AS DOUBLE))
               THEN try_cast(num_pages AS DOUBLE) END AS pages
FROM ({STRICT_BOOKS_SQL}) s
WHERE language_code IN ('eng', 'en-US', 'en-GB', 'en-CA')
"""

PAGE_COUNT_SUMMARY_SQL = f"""
WITH p AS ({ENGLISH_PAGE_VALUES_SQL})
SELECT 'all' AS stage, count(*) AS n_rows, avg(pages) AS mean, median(pages) AS median,
       stddev_samp(pages) AS stddev, min(pages) AS min, max(pages) AS max FROM p
UNION ALL
SELECT 'filtered', count(*), avg(pages), median(pages), stddev_samp(pages), min(pages), max(pages)
FROM p WHERE pages >= 1 AND pages < 200000
"""

DESCRIPTION_LENGTH_SUMMARY_SQL = f"""
WITH p AS (SELECT CAST(length(description) AS DOUBLE) AS chars
           FROM ({ENGLISH_PAGE_VALUES_SQL}) e WHERE pages >= 1 AND pages < 200000)
SELECT 'all' AS stage, count(*) AS n_rows, avg(chars) AS mean, median(chars) AS median,
       stddev_samp(chars) AS stddev, min(chars) AS min, max(chars) AS max FROM p
UNION ALL
SELECT 'long', count(*), avg(chars), median(chars), stddev_samp(chars), min(chars), max(chars)
FROM p WHERE chars >= 100
"""

CATALOG_FILTER_FUNNEL_SQL = f"""
WITH s AS ({STRICT_BOOKS_SQL}),
f AS (SELECT language_code IN ('eng', 'en-US', 'en-GB', 'en-CA') AS lang,
             coalesce(isfinite(try_cast(num_pages AS DOUBLE))
                      AND try_cast(num_pages AS DOUBLE) >= 1
                      AND try_cast(num_pages AS DOUBLE) < 200000, false) AS pages_ok,
             length(description) >= 100 AS desc_ok FROM s)
SELECT 1 AS step, 'all' AS filter_name, count(*) AS n_rows FROM f
UNION ALL SELECT 2, 'language', count(*) FILTER (WHERE lang) FROM f
UNION ALL SELECT 3, 'pages', count(*) FILTER (WHERE lang AND pages_ok) FROM f
UNION ALL SELECT 4, 'description', count(*) FILTER (WHERE lang AND pages_ok AND desc_ok) FROM f
"""


def catalog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book ids dropped from the cleaned catalog because they still hold different records."""
    return cat.clean_catalog_parts(Pipeline(spark, base_dir).books_lenient).quarantined


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog records the lenient ingest rejects (null description), with the reason."""
    return ingest.books_rejected(Pipeline(spark, base_dir).raw_books)


CATALOG_QUARANTINE_SQL = f"""
WITH {_CLEAN_CANDIDATES_CTE}
SELECT book_id, 'conflicting records' AS reason FROM kept GROUP BY book_id HAVING count(*) > 1
"""

INGEST_REJECTS_SQL = """
SELECT book_id, 'null description' AS reason FROM raw_books WHERE description IS NULL
"""
