"""Text jobs against their reference SQL, on the small tables and on the odd rows."""

from __future__ import annotations

import pytest

from readlag.plans import text_queries as tq
from sqlcheck import assert_same_rows, duck

CASES = [
    (tq.description_word_tokens, tq.WORD_TOKENS_SQL),
    (tq.description_whitespace_tokens, tq.WHITESPACE_TOKENS_SQL),
    (tq.description_ascii_tokens, tq.ASCII_TOKENS_SQL),
    (tq.lemmatized_tokens, tq.LEMMATIZED_TOKENS_SQL),
    (tq.content_tokens, tq.CONTENT_TOKENS_SQL),
    (tq.normalize_book_descriptions, tq.NORMALIZED_DESCRIPTIONS_SQL),
    (tq.normalized_queries, tq.NORMALIZED_QUERIES_SQL),
    (tq.word_counts, tq.WORD_COUNTS_SQL),
    (tq.token_vocabulary, tq.TOKEN_VOCABULARY_SQL),
    (tq.encoded_sequences, tq.ENCODED_SEQUENCES_SQL),
    (tq.tfidf_terms, tq.TFIDF_TERMS_SQL),
    (tq.tfidf_vectors, tq.TFIDF_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_text_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
