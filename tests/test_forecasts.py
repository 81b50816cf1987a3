"""Forecasts of pending records, and the forest judged without the answer in its features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from readlag.operators import models as mdl
from readlag.plans import feature_queries as fq
from readlag.plans import model_queries as mq
from sqlcheck import assert_same_rows, duck

SMALL_FOREST = mdl.ForestSettings(num_trees=5, max_depth=4)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_pending_record_has_a_forecast(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    found = mq.pending_start_forecast(spark, base, str(tmp_path), SMALL_FOREST)
    assert_same_rows(found.select("review_id", "user_id", "book_id", "date_added", "language_code", "num_pages",
                                  "tfidf_similarity", "user_avg_time_to_start"), duck(base), fq.PENDING_FEATURES_SQL, digits=6)
    least, most = fq.tfidf_feature_table(spark, base).where("split = 'train'").agg(F.min(mq.LABEL), F.max(mq.LABEL)).first()
    assert found.where(f"predicted_delay_days is null or predicted_delay_days not between {least / mdl.DAY} and {most / mdl.DAY}").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/forecasts").count() == found.count()


def test_leaks_are_judged_on_the_same_rows(spark, small_dir):
    rows = mq.leak_free_forest_report(spark, small_dir, SMALL_FOREST).collect()
    assert {(r.variant, r.split) for r in rows} == {(v, s) for v in mq.LEAK_VARIANTS for s in mdl.HELD_OUT}
    known = duck(small_dir).execute(f"""
        SELECT f.split, count(*) FROM ({fq.TFIDF_FEATURE_TABLE_SQL}) f SEMI JOIN (
          SELECT * FROM ({fq.FEATURES_KNOWN_AT_SHELVING_SQL}) k WHERE n_prior > 0) p
        ON p.review_id = f.review_id AND p.time_to_start_seconds = f.time_to_start_seconds GROUP BY ALL""").fetchall()
    for split in mdl.HELD_OUT:
        own = [r for r in rows if r.split == split]
        assert {r.n for r in own} == {dict(known).get(split, 0)}
        assert len({(r.baseline_mae_days, r.baseline_rmse_days) for r in own}) == 1
