"""Shelf-log jobs against their reference SQL, on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from readlag.plans import interaction_queries as iq
from sqlcheck import assert_same_rows, duck

CASES = [
    (iq.standardize_event_times, iq.EVENT_TIMES_SQL),
    (iq.ingest_interactions_strict, iq.STRICT_INTERACTIONS_SQL),
    (iq.interaction_durations, iq.INTERACTION_DURATIONS_SQL),
    (iq.delay_band_rows, iq.POSITIVE_DELAY_ROWS_SQL),
    (iq.near_day_boundary_rows, iq.NEAR_DAY_BOUNDARY_SQL),
    (iq.restrict_interactions_to_catalog, iq.CATALOG_INTERACTIONS_SQL),
    (iq.split_interactions_by_user, iq.SPLIT_INTERACTIONS_SQL),
    (iq.interaction_summary, iq.INTERACTION_SUMMARY_SQL),
    (iq.user_activity_counts, iq.USER_ACTIVITY_COUNTS_SQL),
    (iq.user_mean_durations, iq.USER_MEAN_DURATIONS_SQL),
    (iq.split_mean_delay, iq.SPLIT_MEAN_DELAY_SQL),
    (iq.interaction_preview, iq.INTERACTION_PREVIEW_SQL),
    (iq.user_mean_delay, iq.USER_MEAN_DELAY_SQL),
    (iq.user_histories, iq.USER_HISTORIES_SQL),
    (iq.deduplicate_interactions, iq.LATEST_VERSIONS_SQL),
    (iq.backlog_at_shelving, iq.BACKLOG_AT_SHELVING_SQL),
    (iq.delay_summary, iq.DELAY_SUMMARY_SQL),
    (iq.user_bookshelf, iq.USER_BOOKSHELF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shelf_log_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
