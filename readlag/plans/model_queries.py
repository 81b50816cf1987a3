"""Model jobs: constant baseline, forests, text regressor, batches and error reports."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.functions.splitting import SPLITS
from readlag.functions.values import encode_language
from readlag.operators import features as feat
from readlag.operators import inference
from readlag.operators import models as mdl
from readlag.operators import vectors as vec
from readlag.operators.frames import union_parts
from readlag.operators.interactions import latest_versions
from readlag.operators.similarity import known_at_shelving
from readlag.plans.catalog_queries import CLEAN_CATALOG_SQL
from readlag.plans.feature_queries import FEATURES_KNOWN_AT_SHELVING_SQL, TFIDF_FEATURE_TABLE_SQL
from readlag.plans.interaction_queries import LABEL_ROWS_SQL
from readlag.plans.text_queries import NORMALIZED_DESCRIPTIONS_SQL
from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder, written_copy

LABEL = "time_to_start_seconds"
FOREST_FEATURES = ["language_code", "num_pages", "tfidf_similarity", "user_avg_time_to_start"]
DENSE_FOREST_FEATURES = ["language_code", "num_pages", "dense_similarity", "user_avg_time_to_start"]
ABLATIONS = [("all", None), ("no_similarity", "tfidf_similarity"),
             ("no_user_mean", "user_avg_time_to_start"), ("no_pages", "num_pages")]


def mean_baseline_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the constant guess on the rows of the model tables; which rows those are needs no similarity."""
    p = Pipeline(spark, base_dir)
    return mdl.mean_baseline(written_copy(feat.model_labels(p.splits, p.catalog), "model-labels"))


def blended_error(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    base = mean_baseline_errors(spark, base_dir)
    return base.select("split", mdl.blended(F.col("mae_days"), F.col("rmse_days"), alpha).alias("blended_days"))


BATCH_EXTRA_ORDER = ["_date_added", "_read_at", "_started_at", LABEL]


def _batch_input(p: Pipeline, split: str) -> DataFrame:
    """Sequence-table rows of one split with the source row's dates as sortable text."""
    rows = p.sequence_rows.filter(F.col("split") == split)
    return rows.select(*rows.columns, *[F.col(c).cast("string").alias(f"_{c}")
                                        for c in ("date_added", "read_at", "started_at")])


def training_batches(spark: SparkSession, base_dir: str, split: str = "test", size: int = 7000,
                     mode: str = "ordered", seed: int = 0, epoch: int = 0) -> DataFrame:
    """Positions and fixed-size batch ids over one split of the sequence table."""
    rows = _batch_input(Pipeline(spark, base_dir), split)
    batched = mdl.assign_batches(rows, size, mode, seed, epoch, BATCH_EXTRA_ORDER)
    return batched.select("review_id", "user_id", "book_id", "batch_id", "position")


def batch_mean_rmse(spark: SparkSession, base_dir: str, size: int = 7000) -> DataFrame:
    """Per-batch RMSE of the constant guess, weighted by batch size, beside the true RMSE."""
    p = Pipeline(spark, base_dir)
    mean = p.sequence_rows.filter(F.col("split") == "train").agg(F.avg(LABEL)).collect()[0][0]
    rows = _batch_input(p, "test")
    batched = mdl.assign_batches(rows, size, "ordered", extra_order=BATCH_EXTRA_ORDER)
    scored = batched.withColumn("prediction", F.lit(mean).cast("double"))
    return mdl.batch_mean_rmse(scored, LABEL, "prediction")


def forest_delay_model(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       settings: mdl.ForestSettings | None = None) -> DataFrame:
    """Forest errors per held-out split beside the constant guess; saves model and predictions."""
    out_dir = out_dir or fresh_folder(spark, "forest")
    features = Pipeline(spark, base_dir).tfidf_features
    model, predictions, metrics = mdl.forest_errors(features, FOREST_FEATURES, settings=settings)
    model.write().overwrite().save(f"{out_dir}/model")
    predictions.select("review_id", "user_id", "book_id", "split", LABEL, "prediction") \
        .write.mode("overwrite").parquet(f"{out_dir}/predictions")
    base = mdl.mean_baseline(features).select(
        "split", F.col("mae_days").alias("baseline_mae_days"),
        F.col("rmse_days").alias("baseline_rmse_days"))
    return (metrics.join(base, "split")
            .select("split", F.col("n").cast("bigint"), "mae_days", "rmse_days",
                    "baseline_mae_days", "baseline_rmse_days"))


def feature_ablation_report(spark: SparkSession, base_dir: str,
                            settings: mdl.ForestSettings | None = None) -> DataFrame:
    """Validation error of the forest with all features and without each group."""
    features = Pipeline(spark, base_dir).tfidf_features
    out = None
    for variant, dropped in ABLATIONS:
        cols = [c for c in FOREST_FEATURES if c != dropped]
        _, _, metrics = mdl.forest_errors(features, cols, ("validate",), settings)
        part = metrics.select(F.lit(variant).alias("variant"), F.col("n").cast("bigint"),
                              "mae_days", "rmse_days")
        out = part if out is None else out.unionByName(part)
    return out


#: Features without the row's own label and book, and features from earlier waits only.
OWN_FREE_FEATURES = ["language_code", "num_pages", "sim_excluding_self", "user_avg_excluding_self"]
LEAK_VARIANTS = {"own_label": FOREST_FEATURES,
                 "no_own_label": ["language_code", "num_pages", "tfidf_similarity", "user_avg_excluding_self"],
                 "past_only": ["language_code", "num_pages", "prior_similarity", "prior_mean_delay_seconds"]}


def leak_free_forest_report(spark: SparkSession, base_dir: str, settings: mdl.ForestSettings | None = None) -> DataFrame:
    """How much of the forest's success comes from features that contain the answer.

    Compares, on the same rows, the user mean with and without the row's own
    label, and features from waits that had ended when the book was shelved.
    """
    p = Pipeline(spark, base_dir)
    past = known_at_shelving(p.labels, p.packed_vectors)
    features = written_copy(feat.tfidf_feature_table(past, p.catalog, p.packed_vectors, "user_avg_excluding_self", "n_prior",
                                                     "prior_mean_delay_seconds", "prior_similarity").where("n_prior > 0"), "past-features")
    base = mdl.mean_baseline(features).select("split", F.col("mae_days").alias("baseline_mae_days"), F.col("rmse_days").alias("baseline_rmse_days"))
    found = [mdl.forest_errors(features, columns, settings=settings)[2].withColumn("variant", F.lit(name)) for name, columns in LEAK_VARIANTS.items()]
    return union_parts(*found).join(base, "split").select("variant", "split", F.col("n").cast("bigint"), "mae_days", "rmse_days",
                                                          "baseline_mae_days", "baseline_rmse_days")


PAST_FEATURES = ["language_code", "num_pages", "prior_mean_delay_seconds", "prior_similarity"]


def _past_rows(p: Pipeline) -> DataFrame:
    """Label rows of readers with earlier waits, with the features that were known at the shelving."""
    books = p.catalog.select("book_id", encode_language("language_code").alias("language_code"), F.col("num_pages").cast("double").alias("num_pages"))
    rows = known_at_shelving(p.labels, p.packed_vectors).where("n_prior > 0").join(books, "book_id").dropna(subset=PAST_FEATURES)
    return rows.select("date_added", "started_at", F.col(LABEL).cast("double").alias(LABEL), *PAST_FEATURES)


def yearly_forecast_backtest(spark: SparkSession, base_dir: str, settings: mdl.ForestSettings | None = None) -> DataFrame:
    """Replay the years: what the forest, trained at each new year, would have got wrong in that year."""
    return mdl.yearly_backtest(written_copy(_past_rows(Pipeline(spark, base_dir)), "past-rows"), PAST_FEATURES, LABEL, settings)


def pending_start_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           settings: mdl.ForestSettings | None = None) -> DataFrame:
    """How long readers will wait before they start the books they have shelved but not begun.

    The forest is trained without the row's own label and book, which a
    pending record doesn't have, saved under ``out_dir`` and loaded again to
    score; the forecasts are written beside it.
    """
    p, out_dir = Pipeline(spark, base_dir), out_dir or fresh_folder(spark, "pending_forecast")
    rows = written_copy(feat.tfidf_feature_table(p.splits, p.catalog, p.packed_vectors, "sim_excluding_self", "user_avg_excluding_self")
                        .where("split = 'train'").dropna(subset=OWN_FREE_FEATURES), "own-free-features")
    named = {"sim_excluding_self": "tfidf_similarity", "user_avg_excluding_self": "user_avg_time_to_start"}
    train = rows.select(LABEL, *(F.col(c).alias(named.get(c, c)) for c in OWN_FREE_FEATURES))
    mdl.fit_forest(train, FOREST_FEATURES, settings=settings).write().overwrite().save(f"{out_dir}/model")
    pending = feat.pending_features(feat.pending_records(latest_versions(p.raw_interactions)), p.labels, p.catalog, p.packed_vectors)
    scored = PipelineModel.load(f"{out_dir}/model").transform(pending)
    scored.select("review_id", "user_id", "book_id", "date_added", *FOREST_FEATURES, (F.col("prediction") / mdl.DAY).alias("predicted_delay_days")) \
        .write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    return spark.read.parquet(f"{out_dir}/forecasts")


def _fit_text_model(p: Pipeline, epochs: int, seed: int):
    examples = p.text_examples
    train = examples.filter(F.col("split") == "train")
    fit = mdl.fit_blended_linear(train, "vector", "delay_days", vec.VECTOR_DIM,
                                 epochs=epochs, seed=seed)
    return examples, fit


def text_delay_regressor(spark: SparkSession, base_dir: str, epochs: int = 100, seed: int = 0,
                         out_dir: str | None = None) -> DataFrame:
    """A linear model of the delay on pooled description vectors; saves its coefficients."""
    p = Pipeline(spark, base_dir)
    examples, fit = _fit_text_model(p, epochs, seed)
    out_dir = out_dir or fresh_folder(spark, "text_regressor")
    mdl.coefficient_table(spark, fit).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    scored = mdl.linear_predict(examples, "vector", fit)
    metrics = mdl.error_metrics(scored, "delay_days", "prediction", ["split"], scale=1.0)
    return mdl.every_split(metrics, SPLITS).select("split", "n", "mae_days", "rmse_days")


def regressor_learning_curve(spark: SparkSession, base_dir: str, epochs: int = 100,
                             seed: int = 0) -> DataFrame:
    p = Pipeline(spark, base_dir)
    examples, fit = _fit_text_model(p, epochs, seed)
    return mdl.learning_curve(examples, fit, "vector", "delay_days")


def score_sequences(spark: SparkSession, base_dir: str, make_model=None) -> DataFrame:
    """Apply a sequence model to every encoded description and join the labelled rows to it.

    A book without labelled interactions has one row, with its prediction and
    nulls for the interaction.  Without a model, a bag-of-ids model whose
    weights are the mean training delay (in seconds) of the books using each
    id is fitted with Spark and applied.
    """
    p = Pipeline(spark, base_dir)
    rows = p.sequence_rows
    if make_model is None:
        make_model = _bag_of_ids_model(rows)
    scored = inference.score_sequences(p.sequences, make_model)
    return (scored.join(rows, "book_id", "left")
            .select("review_id", "user_id", "book_id", "split", LABEL, "prediction"))


def _bag_of_ids_model(rows: DataFrame, size: int = 1 << 16):
    """Fit ``size`` weights; in a larger vocabulary several ids share one."""
    train = rows.filter(F.col("split") == "train")
    mean = train.agg(F.avg(LABEL)).collect()[0][0] or 0.0
    per_id = (train.select(F.explode(F.slice("encoded", 1, 200)).alias("id"), LABEL)
              .filter(F.col("id") > 1)
              .groupBy((F.col("id") % size).alias("place")).agg(F.avg(F.col(LABEL) - F.lit(mean)).alias("w")))
    weights = np.zeros(size)
    for r in per_id.collect():
        weights[r["place"]] = r["w"]
    return inference.bag_of_ids_model_factory(weights, float(mean))


def model_comparison_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           settings: mdl.ForestSettings | None = None) -> DataFrame:
    """MAE and RMSE per model and held-out split, written as one table."""
    p = Pipeline(spark, base_dir)
    tfidf_features = p.tfidf_features
    dense_features = p.dense_features
    base = mdl.mean_baseline(tfidf_features).select(
        F.lit("baseline").alias("model"), "split", "n", "mae_days", "rmse_days")
    _, _, m1 = mdl.forest_errors(tfidf_features, FOREST_FEATURES, settings=settings)
    _, _, m2 = mdl.forest_errors(dense_features, DENSE_FOREST_FEATURES, settings=settings)
    examples, fit = _fit_text_model(p, 100, 0)
    scored = mdl.linear_predict(examples, "vector", fit)
    m3 = mdl.every_split(mdl.error_metrics(scored, "delay_days", "prediction", ["split"], scale=1.0), mdl.HELD_OUT)
    table = base
    for name, m in (("forest_tfidf", m1), ("forest_dense", m2), ("text_regressor", m3)):
        table = table.unionByName(m.select(F.lit(name).alias("model"), "split", "n", "mae_days", "rmse_days"))
    table = table.select("model", "split", F.col("n").cast("bigint"), "mae_days", "rmse_days")
    out_dir = out_dir or fresh_folder(spark, "model_comparison")
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Reference SQL (DuckDB dialect) over the raw input tables, stating what the
# constant-guess and batching jobs above return.

MEAN_BASELINE_ERRORS_SQL = f"""
WITH f AS ({TFIDF_FEATURE_TABLE_SQL}),
m AS (SELECT avg(time_to_start_seconds) AS mean FROM f WHERE split = 'train'),
splits AS (SELECT * FROM (VALUES ('validate'), ('test')) t(split))
SELECT splits.split, count(f.split) AS n, any_value(m.mean) AS train_mean_seconds,
       avg(abs(m.mean - f.time_to_start_seconds)) / 86400 AS mae_days,
       sqrt(avg((m.mean - f.time_to_start_seconds) ^ 2)) / 86400 AS rmse_days
FROM splits CROSS JOIN m LEFT JOIN f ON f.split = splits.split
GROUP BY splits.split
"""

BLENDED_ERROR_SQL = f"""
SELECT split, 0.5 * rmse_days + 0.5 * mae_days AS blended_days
FROM ({MEAN_BASELINE_ERRORS_SQL}) b
"""

ORDERED_TEST_BATCHES_SQL = f"""
WITH rows AS (
  SELECT l.review_id, l.user_id, l.book_id, l.date_added, l.read_at, l.started_at,
         l.time_to_start_seconds
  FROM ({LABEL_ROWS_SQL}) l
  JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = l.book_id
  JOIN ({NORMALIZED_DESCRIPTIONS_SQL}) n ON n.book_id = l.book_id
  WHERE n.modified_description IS NOT NULL AND l.split = 'test')
SELECT review_id, user_id, book_id, CAST(floor(position / 7000) AS BIGINT) AS batch_id,
       position
FROM (SELECT *, row_number() OVER (ORDER BY user_id, review_id, book_id, date_added, read_at,
                                            started_at, time_to_start_seconds) - 1 AS position
      FROM rows) o
"""

#: The parts of the yearly backtest that don't depend on the forest.
YEARLY_BASELINE_SQL = f"""
WITH rows AS (
  SELECT k.date_added, k.time_to_start_seconds AS delay, k.date_added + to_seconds(CAST(k.time_to_start_seconds AS BIGINT)) AS started_at
  FROM ({FEATURES_KNOWN_AT_SHELVING_SQL}) k JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = k.book_id
  WHERE n_prior > 0 AND c.language_code IN ('eng', 'en-US', 'en-GB')),
years AS (SELECT DISTINCT CAST(year(date_added) AS INT) AS year FROM rows),
known AS (SELECT y.year, count(r.delay) AS n_train, avg(r.delay) AS guess
          FROM years y LEFT JOIN rows r ON r.started_at < make_timestamp(y.year, 1, 1, 0, 0, 0) GROUP BY y.year)
SELECT k.year, k.n_train, count(*) AS n_test, avg(abs(r.delay - guess)) / 86400 AS baseline_mae_days,
       sqrt(avg(pow((r.delay - guess) / 86400, 2))) AS baseline_rmse_days
FROM known k JOIN rows r ON year(r.date_added) = k.year GROUP BY k.year, k.n_train
"""
