"""What jobs report about their runs, and stages that a second call reuses."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from readlag.operators import models as mdl
from readlag.plans import catalog_queries as cq
from readlag.plans import feature_queries as fq
from readlag.plans import interaction_queries as iq
from readlag.plans.pipeline import Pipeline
from readlag.sources.reports import reported_counts
from readlag.sources.stages import finished_attempt


def _last_report(spark, job):
    rows = reported_counts(spark, job).collect()
    latest = max(r.reported_at for r in rows)
    return {r.step: r.n for r in rows if r.reported_at == latest}


def test_reports_of_ingest_and_splits(spark, tiny_dir):
    p = Pipeline(spark, tiny_dir)
    raw = p.raw_interactions.count()
    kept = iq.ingest_interactions_strict(spark, tiny_dir).count()
    assert _last_report(spark, "ingest_interactions_strict") == {"read": raw, "kept": kept, "dropped": raw - kept}
    accepted = cq.ingest_books_lenient(spark, tiny_dir).count()
    assert _last_report(spark, "ingest_books_lenient") == {"accepted": accepted, "rejected": p.raw_books.count() - accepted}
    cq.clean_catalog(spark, tiny_dir)
    funnel = _last_report(spark, "clean_catalog")
    assert funnel["all"] == accepted >= funnel["id"] >= funnel["language"] >= funnel["pages"] >= funnel["valid"] > 0 == funnel["kept_score_zero"]
    splits = iq.split_interactions_by_user(spark, tiny_dir)
    rows = {r.split: r for r in splits.groupBy("split").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users")).collect()}
    assert _last_report(spark, "split_interactions_by_user") == {
        f"{s}_{unit}": getattr(rows[s], column) if s in rows else 0 for s in ("train", "validate", "test") for unit, column in (("users", "users"), ("rows", "n"))}


def test_report_of_replaced_records(spark, tiny_dir):
    merged = iq.deduplicate_interactions(spark, tiny_dir).count()
    versions = Pipeline(spark, tiny_dir).raw_interactions.distinct().groupBy("review_id").count()
    assert _last_report(spark, "deduplicate_interactions") == {"inserted": merged, "replaced": versions.where("count > 1").count()}


def test_report_of_the_preparation_job(spark, tiny_dir):
    rows = fq.raw_to_model_splits(spark, tiny_dir).count()
    report = _last_report(spark, "raw_to_model_splits")
    assert sum(n for step, n in report.items() if step.startswith("split_")) == rows and report["catalog"] > 0


def test_second_call_reuses_stages_until_the_input_changes(spark, tiny_dir, tmp_path):
    base = str(tmp_path / "tables")
    shutil.copytree(tiny_dir, base, ignore=shutil.ignore_patterns("documents*", "lineitem*", "pages*", "events*"))
    os.chmod(base, 0o755)  # the folder of the given tables may be read-only
    first = fq.tfidf_feature_table(spark, base)
    folder = Pipeline(spark, base).folder
    attempt = finished_attempt(spark, f"{folder}/tfidf_features")
    assert attempt and fq.tfidf_feature_table(spark, base).inputFiles() == first.inputFiles()
    changed = spark.read.parquet(f"{tiny_dir}/raw_interactions.parquet").limit(700)
    shutil.move(f"{base}/raw_interactions.parquet", str(tmp_path / "before.parquet"))
    changed.write.parquet(f"{base}/raw_interactions.parquet")
    assert Pipeline(spark, base).folder != folder
    assert fq.tfidf_feature_table(spark, base).inputFiles() != first.inputFiles()


@pytest.mark.parametrize("splits", [("validate", "test"), ("train", "validate", "test")])
def test_an_empty_split_has_a_row(spark, splits):
    scored = spark.createDataFrame([("train", 1.0, 2.0)], "split string, y double, p double")
    found = {r.split: (r.n, r.mae_days) for r in mdl.every_split(mdl.error_metrics(scored, "y", "p", ["split"], 1.0), splits).collect()}
    assert found == {s: (1, 1.0) if s == "train" else (0, None) for s in splits}
