"""Catalog jobs against their reference SQL, on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from readlag.plans import catalog_queries as cq
from sqlcheck import assert_same_rows, duck

CASES = [
    (cq.isbn10_audit, cq.ISBN10_VALIDITY_SQL),
    (cq.isbn13_audit, cq.ISBN13_VALIDITY_SQL),
    (cq.book_validity_scores, cq.VALIDITY_SCORES_SQL),
    (cq.validity_check_counts, cq.VALIDITY_CHECK_COUNTS_SQL),
    (cq.validity_score_distribution, cq.VALIDITY_SCORE_DISTRIBUTION_SQL),
    (cq.repair_book_ids, cq.REPAIRED_BOOK_IDS_SQL),
    (cq.ingest_books_strict, cq.STRICT_BOOKS_SQL),
    (cq.ingest_books_lenient, cq.LENIENT_BOOKS_SQL),
    (cq.clean_catalog, cq.CLEAN_CATALOG_SQL),
    (cq.language_code_values, cq.LANGUAGE_CODE_VALUES_SQL),
    (cq.language_code_counts, cq.LANGUAGE_CODE_COUNTS_SQL),
    (cq.language_share, cq.LANGUAGE_SHARE_SQL),
    (cq.book_id_profile, cq.BOOK_ID_PROFILE_SQL),
    (cq.page_count_summary, cq.PAGE_COUNT_SUMMARY_SQL),
    (cq.description_length_summary, cq.DESCRIPTION_LENGTH_SUMMARY_SQL),
    (cq.catalog_filter_funnel, cq.CATALOG_FILTER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalog_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
