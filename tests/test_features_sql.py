"""Vector and feature jobs against their reference SQL (brute-force cosines)."""

from __future__ import annotations

import pytest

from readlag.plans import feature_queries as fq
from readlag.plans import text_queries as tq
from sqlcheck import assert_same_rows, duck

CASES = [
    (tq.parse_word_vectors, fq.WORD_VECTORS_SQL),
    (tq.pooled_book_vectors, fq.POOLED_VECTORS_SQL),
    (fq.history_similarity_tfidf, fq.TFIDF_HISTORY_SIMILARITY_SQL),
    (fq.features_known_at_shelving, fq.FEATURES_KNOWN_AT_SHELVING_SQL),
    (fq.history_similarity_dense, fq.DENSE_HISTORY_SIMILARITY_SQL),
    (fq.tfidf_feature_table, fq.TFIDF_FEATURE_TABLE_SQL),
    (fq.embedding_feature_table, fq.DENSE_FEATURE_TABLE_SQL),
    (fq.sequence_training_table, fq.SEQUENCE_TRAINING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feature_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql, digits=6)
