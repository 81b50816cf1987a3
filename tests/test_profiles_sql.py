"""Delay profiles, round trips, streaming and staged jobs against their reference SQL."""

from __future__ import annotations

import pytest

from readlag.plans import catalog_queries as cq
from readlag.plans import feature_queries as fq
from readlag.plans import interaction_queries as iq
from readlag.plans import io_queries as io
from readlag.plans import streaming_queries as st
from readlag.plans import text_queries as tq
from sqlcheck import assert_same_rows, duck

CASES = [
    (iq.delay_histogram, iq.DELAY_HISTOGRAM_SQL),
    (iq.delay_box_summary, iq.DELAY_BOX_SUMMARY_SQL),
    (iq.delay_density_curve, iq.DELAY_DENSITY_CURVE_SQL),
    (io.books_csv_roundtrip, cq.STRICT_BOOKS_SQL),
    (io.vocabulary_csv_roundtrip, tq.TOKEN_VOCABULARY_SQL),
    (st.streaming_interaction_ingest, iq.STRICT_INTERACTIONS_SQL),
    (st.streaming_user_delay_stats, iq.STREAMING_USER_DELAY_STATS_SQL),
    (fq.resume_feature_build, fq.TFIDF_FEATURE_TABLE_SQL),
    (fq.raw_to_model_splits, fq.RAW_TO_MODEL_SPLITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql, digits=6)
