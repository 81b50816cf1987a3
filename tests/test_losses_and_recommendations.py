"""Lost rows, changed records, recommendations and the yearly backtest."""

from __future__ import annotations

import numpy as np
import pytest

from readlag.operators import models as mdl
from readlag.operators import recommend, record_store
from readlag.plans import feature_queries as fq
from readlag.plans import model_queries as mq
from readlag.sources.reports import reported_counts
from sqlcheck import assert_same_rows, duck

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


@FOLDERS
def test_every_lost_row_has_a_reason(spark, request, folder):
    base = request.getfixturevalue(folder)
    lost = fq.model_row_losses(spark, base)
    assert_same_rows(lost, duck(base), fq.MODEL_ROW_LOSSES_SQL)
    total = spark.read.parquet(f"{base}/raw_interactions.parquet").count()
    assert lost.count() + fq.tfidf_feature_table(spark, base).count() == total
    folder_name = lost.inputFiles()[0].split("/")[-2]
    reported = reported_counts(spark, "model_row_losses").where(f"output like '%{folder_name}'")
    assert reported.where("step like '%_rows'").agg({"n": "sum"}).first()[0] == lost.count()


def test_equal_scores_keep_the_first_places():
    scores = np.array([[0.0, 3, 0, 3, 0], [-np.inf, 1, -np.inf, -np.inf, 2], [-np.inf] * 5])
    row, column = recommend.best_places(scores, 3)
    assert list(zip(row.tolist(), column.tolist())) == [(0, 0), (0, 1), (0, 3), (1, 1), (1, 4)]


@FOLDERS
def test_backtest_knows_only_the_past(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = mq.yearly_forecast_backtest(spark, base, mdl.ForestSettings(num_trees=3, max_depth=3))
    assert_same_rows(found.drop("mae_days", "rmse_days"), duck(base), mq.YEARLY_BASELINE_SQL, digits=6)
    assert found.where("(n_train = 0) != (mae_days is null)").isEmpty()


def test_changes_bring_a_stored_table_up_to_date(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "review_id string, a string, b string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), ("3", "x", "y"), ("4", None, "")], schema)
    new = spark.createDataFrame([("1", "x", ""), ("2", "x", "y"), ("4", "z", None), ("5", None, None)], schema)
    record_store.apply_changes(spark, path, record_store.changed_records(old.limit(0), old))
    changes = record_store.changed_records(record_store.stored_records(spark, path), new)
    assert sorted(map(tuple, changes.collect())) == [("1", "updated", ["b"], "x", ""), ("3", "removed", [], "x", "y"),
                                                     ("4", "updated", ["a", "b"], "z", None), ("5", "added", [], None, None)]
    changes = spark.createDataFrame(changes.collect(), changes.schema)
    for _ in range(2):  # the second time changes nothing
        record_store.apply_changes(spark, path, changes)
        stored = record_store.stored_records(spark, path)
        assert sorted(map(tuple, stored.select(*new.columns).collect())) == sorted(map(tuple, new.collect()))
        assert record_store.changed_records(stored, new).isEmpty()
