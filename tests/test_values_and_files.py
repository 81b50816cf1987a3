"""Odd numbers and texts, and inputs in several files, that once got lost or were misread."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from readlag.functions.values import parse_page_count
from readlag.operators.vectors import parse_word_vectors
from readlag.plans import interaction_queries, streaming_queries
from readlag.sources import files


def test_page_counts_are_plain_numbers(spark):
    texts = ["320", "320.0", " 7", "1e2", "320d", "320f", "0x1p3", "1,024", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", parse_page_count("t").alias("n"))
    assert [r.n for r in df.orderBy("k").collect()] == [320, 320, 7, 100, None, None, None, None, None, None]


def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "\\"), (6, "N")]
    df = spark.createDataFrame(rows, "id int, t string")
    files.write_csv_table(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, files.read_csv_table(spark, str(tmp_path / "csv"), df.schema).collect())) == rows


def test_infinite_vector_numbers_are_malformed(spark, tmp_path):
    lines = ["good " + " ".join(["0.5"] * 50), "bad 1e400 " + " ".join(["0.5"] * 49)]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "v"))
    parsed = parse_word_vectors(spark.read.parquet(str(tmp_path / "v")))
    assert [r.word for r in parsed.vectors.collect()] == ["good"] and parsed.malformed.count() == 1


def test_streams_read_a_log_of_part_files(spark, tiny_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(tiny_dir, "raw_interactions.parquet"))
    raw.repartition(3).write.parquet(str(tmp_path / "raw_interactions.parquet"))
    want = interaction_queries.ingest_interactions_strict(spark, tiny_dir)
    got = streaming_queries.streaming_interaction_ingest(spark, str(tmp_path))
    assert got.count() == want.count() > 0
    assert streaming_queries.streaming_user_delay_stats(spark, str(tmp_path)).agg(F.count("*")).first()[0] > 0


def test_json_lines_tell_absent_from_null(spark, tmp_path):
    (tmp_path / "dump.json").write_text('{"b": null, "c": "x\\n\\"", "a": " 1"}\n{"b": 2, "more": {"a": 3}}\nnot an object\n')
    got = files.read_json_text(spark, str(tmp_path), ["a", "b"]).collect()
    assert set(map(tuple, got)) == {(" 1", None), ("", "2")}
