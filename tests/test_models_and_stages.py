"""Jobs whose results have no exact SQL: approximate profiles, seeded vectors,
resumable stages and models, checked against exact values, laws or held-out error."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from readlag.operators import inference
from readlag.operators import models as mdl
from readlag.plans import feature_queries as fq
from readlag.plans import interaction_queries as iq
from readlag.plans import model_queries as mq
from readlag.plans import text_queries as tq
from sqlcheck import duck


def test_approx_summary_within_five_percent(spark, small_dir):
    exact = {r["stage"]: r for r in duck(small_dir).execute(iq.INTERACTION_SUMMARY_SQL).df().to_dict("records")}
    for r in iq.approx_interaction_summary(spark, small_dir).collect():
        e = exact[r["stage"]]
        assert r["n_rows"] == e["n_rows"]
        assert abs(r["n_users"] - e["n_users"]) <= 0.05 * e["n_users"]
        assert abs(r["n_books"] - e["n_books"]) <= 0.05 * e["n_books"]


def test_approx_quantiles_are_values_of_close_rank(spark, small_dir):
    values = sorted(v for (v,) in duck(small_dir).execute(iq.YEAR_BAND_DAYS_SQL).fetchall())
    n = len(values)
    rows = sorted(iq.approx_delay_quantiles(spark, small_dir).collect())
    assert [r["quantile"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r["value"], rel_tol=1e-12)]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_embedding_matrix_rules(spark, tiny_dir):
    m = tq.embedding_matrix(spark, tiny_dir, seed=5)
    vocab = {r["word_id"]: r["word"] for r in tq.token_vocabulary(spark, tiny_dir).collect()}
    vectors = {r["word"]: list(r["vector"]) for r in tq.parse_word_vectors(spark, tiny_dir).collect()}
    rows = {r["word_id"]: r for r in m.collect()}
    assert set(rows) == set(vocab)
    assert list(rows[0]["vector"]) == [0.0] * 50
    for wid, r in rows.items():
        if wid == 0:
            continue
        if r["pretrained"]:
            assert list(r["vector"]) == vectors[r["word"]]
        else:
            assert all(-0.25 <= x <= 0.25 for x in r["vector"])
    assert rows[1]["pretrained"] is False
    again = {r["word_id"]: list(r["vector"]) for r in
             tq.embedding_matrix(spark, tiny_dir, seed=5).repartition(3).collect()}
    assert again == {k: list(v["vector"]) for k, v in rows.items()}


def test_feature_build_resumes_and_rebuilds_partial_stages(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="readlag-stages-")
    log: list = []
    first = sorted(map(tuple, fq.build_feature_stages(spark, tiny_dir, root, log).collect()))
    assert all(kind == "built" for kind, _ in log)
    log.clear()
    again = sorted(map(tuple, fq.build_feature_stages(spark, tiny_dir, root, log).collect()))
    assert again == first and all(kind == "reused" for kind, _ in log)
    # A stage folder without its completion marker counts as unfinished.
    partial = tempfile.mkdtemp(prefix="readlag-partial-")
    os.makedirs(os.path.join(partial, "features"))
    with open(os.path.join(partial, "features", "part-00000.parquet"), "w") as f:
        f.write("not a finished file")
    log.clear()
    resumed = sorted(map(tuple, fq.build_feature_stages(spark, tiny_dir, partial, log).collect()))
    assert resumed == first and ("built", f"{partial}/features") in log


def test_comparison_baseline_equals_constant_guess(spark, tiny_dir):
    table = {(r["model"], r["split"]): r for r in mq.model_comparison_table(spark, tiny_dir).collect()}
    base = {r["split"]: r for r in mq.mean_baseline_errors(spark, tiny_dir).collect()}
    assert {m for m, _ in table} == {"baseline", "forest_tfidf", "forest_dense", "text_regressor"}
    for split, r in base.items():
        t = table[("baseline", split)]
        assert (t["n"], t["mae_days"], t["rmse_days"]) == (r["n"], r["mae_days"], r["rmse_days"])


def test_text_regressor_curve_and_errors(spark, small_dir):
    curve = mq.regressor_learning_curve(spark, small_dir, epochs=30).orderBy("epoch").collect()
    assert [r["epoch"] for r in curve] == [0, 10, 20, 30]
    assert curve[-1]["train_rmse_days"] <= curve[0]["train_rmse_days"] * 1.05
    errors = {r["split"]: r for r in mq.text_delay_regressor(spark, small_dir, epochs=30).collect()}
    assert set(errors) <= {"train", "validate", "test"} and "train" in errors
    for r in errors.values():
        assert r["n"] > 0 and 0 <= r["mae_days"] <= r["rmse_days"]


def test_forest_learns_a_planted_signal(spark):
    draw = np.random.default_rng(3)
    # Made-up rows: the delay follows the page count, and the other feature is noise.
    rows = [("train" if k % 4 else "validate", p, z, (10 * p + 5) * mdl.DAY)
            for k, (p, z) in enumerate(draw.random((400, 2)).tolist())]
    table = spark.createDataFrame(rows, "split string, num_pages double, noise double, time_to_start_seconds double")
    settings = mdl.ForestSettings(num_trees=10, max_depth=5)
    guess = {r["split"]: r for r in mdl.mean_baseline(table).collect()}
    errors = {r["split"]: r for r in mdl.forest_errors(table, ["num_pages", "noise"], settings=settings)[2].collect()}
    without = mdl.forest_errors(table, ["noise"], ("validate",), settings)[2].first()
    assert errors["validate"]["rmse_days"] < 0.2 * guess["validate"]["rmse_days"]
    assert without["rmse_days"] > 3 * errors["validate"]["rmse_days"]
    assert errors["test"]["n"] == 0 and errors["test"]["rmse_days"] is None


def test_forest_finds_a_rare_kind(spark):
    # Made-up rows: only the rare kind, one in a hundred, has a long delay.
    rows = spark.range(20_000).selectExpr("CAST(id % 100 = 7 AS INT) AS kind", "CAST(id % 3000 AS DOUBLE) AS pages",
                                          f"{mdl.DAY} * (1 + 50 * CAST(id % 100 = 7 AS INT)) AS time_to_start_seconds")
    model = mdl.fit_forest(rows, ["kind", "pages"], settings=mdl.ForestSettings(num_trees=5, max_depth=3))
    assert mdl.error_metrics(model.transform(rows), "time_to_start_seconds", "prediction", []).first().rmse_days < 0.5


def test_forest_learns_from_bounded_groups_of_all_rows(spark):
    # Made-up rows: many page counts, one of them far above the others.
    rows = spark.range(20_000).selectExpr("CAST(id % 2 AS INT) AS kind", "CAST(IF(id = 77, 1e6, id % 3000) AS DOUBLE) AS pages",
                                          f"{mdl.DAY} * (id % 3000) AS time_to_start_seconds")
    bins, inputs = mdl.feature_bins(rows, ["kind", "pages"])
    assert inputs == ["kind", "pages_bin"]
    binned = bins[0].transform(rows)
    assert binned.groupBy("pages_bin").count().orderBy(F.desc("pages_bin")).first()["count"] == 1  # the extreme is alone
    groups = mdl.row_groups(binned.select("time_to_start_seconds", *inputs), inputs, "time_to_start_seconds")
    n, total, count = groups.selectExpr("sum(rows)", "sum(rows * time_to_start_seconds)", "count(*)").first()
    assert n == 20_000 and math.isclose(total, rows.agg(F.sum("time_to_start_seconds")).first()[0])
    assert count <= 2 * (mdl.BINS + 1) * mdl.GROUPS
    forest = mdl.fit_forest(rows, ["kind", "pages"], settings=mdl.ForestSettings(num_trees=3, max_depth=5)).stages[-1]
    assert " <= " in forest.toDebugString and " in {" not in forest.toDebugString  # bins are ordered, not categories


def test_text_regressor_learns_a_planted_signal(spark):
    x = np.random.default_rng(4).normal(size=(300, 3))
    y = x @ [4.0, -2.0, 0.0] + 7
    table = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double")
    fit = mdl.fit_blended_linear(table, "x", "y", 3, epochs=100)
    off = x @ fit.coefficients + fit.intercept - y
    assert np.sqrt((off**2).mean()) < 0.2 * y.std()


def test_batch_mean_is_at_most_the_true_error(spark, small_dir):
    one = mq.batch_mean_rmse(spark, small_dir).first()
    many = mq.batch_mean_rmse(spark, small_dir, size=10).first()
    assert one["n_batches"] == 1 and math.isclose(one["batch_mean_rmse_days"], one["true_rmse_days"])
    assert many["n_batches"] == -(-one["n"] // 10) and many["n"] == one["n"]
    assert math.isclose(many["true_rmse_days"], one["true_rmse_days"])
    assert many["batch_mean_rmse_days"] < many["true_rmse_days"]


def test_equal_descriptions_have_equal_embeddings(spark):
    docs = spark.createDataFrame([(1, "old sea tales"), (2, "old sea tales"), (3, "garden"), (4, None), (5, "")],
                                 "book_id long, description string")
    found = {r["book_id"]: r["embedding"] for r in
             inference.embed_documents(docs, inference.hashing_encoder_factory(16), 16).collect()}
    assert found[1] == found[2] != found[3] and found[4] == found[5] == [0.0] * 16
    assert math.isclose(sum(v * v for v in found[1]), 1, rel_tol=1e-5)


def test_forest_reports_every_split_and_variant(spark, tiny_dir):
    rows = {r["split"]: r for r in mq.forest_delay_model(spark, tiny_dir).collect()}
    assert set(rows) == {"validate", "test"}
    for r in rows.values():
        assert r["n"] == 0 or 0 <= r["mae_days"] <= r["rmse_days"]
    variants = {r["variant"] for r in mq.feature_ablation_report(spark, tiny_dir).collect()}
    assert variants == {"all", "no_similarity", "no_user_mean", "no_pages"}


def test_scored_sequences_cover_every_row_and_description(spark, tiny_dir):
    rows = fq.sequence_training_table(spark, tiny_dir).count()
    scored = mq.score_sequences(spark, tiny_dir)
    assert scored.filter(F.col("split").isNotNull()).count() == rows
    assert scored.filter(F.col("prediction").isNull()).count() == 0
    books = {r["book_id"] for r in tq.encoded_sequences(spark, tiny_dir).collect()}
    assert {r["book_id"] for r in scored.collect()} == books


def test_user_delay_quantiles_are_close_ranked_values(spark, small_dir):
    exact: dict[str, list[float]] = {}
    sql = f"SELECT user_id, days FROM ({iq.YEAR_BAND_ROWS_SQL}) d"
    for user, days in duck(small_dir).execute(sql).fetchall():
        exact.setdefault(user, []).append(days)
    got = iq.user_delay_quantiles(spark, small_dir).collect()
    assert {r["user_id"] for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r["user_id"]])
        n = len(values)
        assert r["n"] == n
        assert r["q1_days"] <= r["median_days"] <= r["q3_days"]
        for q, v in ((0.25, r["q1_days"]), (0.5, r["median_days"]), (0.75, r["q3_days"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
