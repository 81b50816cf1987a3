"""Side reports of the ingest, cleaning and vocabulary jobs against their reference SQL."""

from __future__ import annotations

import pytest

from readlag.plans import catalog_queries as cq
from readlag.plans import interaction_queries as iq
from readlag.plans import reader_queries as rq
from readlag.plans import text_queries as tq
from sqlcheck import assert_same_rows, duck

CASES = [
    (tq.word_count_report, tq.WORD_COUNT_REPORT_SQL),
    (tq.word_vector_problems, tq.WORD_VECTOR_PROBLEMS_SQL),
    (cq.catalog_quarantine, cq.CATALOG_QUARANTINE_SQL),
    (cq.ingest_rejects, cq.INGEST_REJECTS_SQL),
    (cq.clean_catalog, cq.CLEAN_CATALOG_SQL),
    (rq.accepted_language_coverage, rq.ACCEPTED_LANGUAGE_COVERAGE_SQL),
    (rq.exact_user_split, rq.EXACT_USER_SPLIT_SQL),
    (rq.unstarted_share_curve, rq.UNSTARTED_SHARE_CURVE_SQL),
    (iq.user_delay_profile, iq.USER_DELAY_PROFILE_SQL),
    (iq.language_delay_summary, iq.LANGUAGE_DELAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
