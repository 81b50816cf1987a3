"""Operators on small hand-built rows, odd ones included.

The ids, dates and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time
from readlag.functions.isbn import isbn10_valid, isbn13_valid
from readlag.functions.splitting import split_of_user
from readlag.functions.text import ascii_tokens, word_tokens
from readlag.functions.values import parse_number, repair_book_id
from readlag.operators import interactions as inter
from readlag.operators import models as mdl
from readlag.operators import stats
from readlag.operators.ordering import with_global_index


def one_column(spark, values, dtype="string", name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_isbn10_examples(spark):
    df = one_column(spark, ["0306406152", "0306406153", "080442957X", "", None, " 306406152",
                            "030640615"])
    got = [r[0] for r in df.select(isbn10_valid("v")).collect()]
    assert got == [True, False, False, False, False, False, False]
    allow = [r[0] for r in one_column(spark, ["080442957X"]).select(isbn10_valid("v", True)).collect()]
    assert allow == [True]


def test_isbn13_examples(spark):
    df = one_column(spark, ["978-0-306-40615-7", "9780306406158", "978 0306406157", "", None])
    assert [r[0] for r in df.select(isbn13_valid("v")).collect()] == [True, False, True, False, False]


def test_event_time_parsing(spark):
    df = one_column(spark, ["Tue Oct 17 09:40:11 -0700 2017", "Sun Mar 12 02:30:00 -0800 2017",
                            "Thu Feb 30 10:00:00 -0700 2017", "Tue Oct 17 09:40:11 +0700 2017",
                            "Tue Oct 17 09:40:11 -0700 0201", "2017-10-17T09:40:11", "", None])
    got = [r[0] for r in df.select(parse_event_time("v")).collect()]
    assert got[:2] == [dt.datetime(2017, 10, 17, 9, 40, 11), dt.datetime(2017, 3, 12, 2, 30)]
    assert got[2:] == [None] * 6
    plus = df.select(parse_event_time("v", offsets="any")).collect()[3][0]
    assert plus == dt.datetime(2017, 10, 17, 9, 40, 11)


def test_book_id_repair_and_numbers(spark):
    ids = one_column(spark, ["123X", "123", "12X3", "X", "123XX", "99999999999999999999"])
    assert [r[0] for r in ids.select(repair_book_id("v")).collect()] == [123, 123, None, None, None, None]
    nums = one_column(spark, ["320", "320.0", " 7", "1,024", "unknown", "", None, "NaN"])
    assert [r[0] for r in nums.select(parse_number("v")).collect()] == [
        320.0, 320.0, 7.0, None, None, None, None, None]


def test_tokenisers_keep_the_white_space_law(spark):
    text = "Été 1984: the-end …  "
    row = one_column(spark, [text]).select(word_tokens("v").alias("w"),
                                          ascii_tokens("v").alias("a")).collect()[0]
    assert "".join(row["w"]) == "".join(ch for ch in text if not ch.isspace())
    assert row["w"] == ["Été", "1984", ":", "the", "-", "end", "…"]
    assert one_column(spark, ["Été 1984: the-end"]).select(ascii_tokens("v")).collect()[0][0] == [
        "t", "the", "end"]


def test_split_is_a_function_of_the_user(spark):
    rows = [("u1", 1), ("u1", 2), ("U1", 3), (" u1", 4)]
    df = spark.createDataFrame(rows, "user_id string, n int").withColumn("split", split_of_user("user_id"))
    by_user = {}
    for r in df.collect():
        by_user.setdefault(r["user_id"], set()).add(r["split"])
    assert all(len(s) == 1 for s in by_user.values())
    many = spark.range(20000).select(F.col("id").cast("string").alias("user_id"))
    shares = dict(many.groupBy(split_of_user("user_id").alias("s")).count().collect())
    assert abs(shares["train"] / 20000 - 0.8) < 0.02


def test_delay_bands(spark):
    df = one_column(spark, [-1, 0, 86400, 86401, 90000, 31536000, 31536001], "bigint",
                    "time_to_start_seconds")
    counts = {p: df.filter(inter.delay_condition(p)).count() for p in inter.DELAY_BANDS}
    assert counts == {"positive": 5, "nonnegative": 6, "over_day": 4, "year_band": 4}


def test_histogram_and_box_examples(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 10.0], "double")
    hist = [tuple(r) for r in stats.histogram(df, "v", 3).orderBy("bin").collect()]
    assert hist == [(1, 1.0, 4.0, 3), (2, 4.0, 7.0, 0), (3, 7.0, 10.0, 1)]
    box = stats.box_summary(df, "v").collect()[0]
    assert tuple(box) == (1.75, 2.5, 4.75, 1.0, 3.0, 1)
    same = stats.histogram(one_column(spark, [5.0, 5.0], "double"), "v", 3).collect()
    assert [tuple(r) for r in same] == [(1, 5.0, 5.0, 2)]


def test_density_integrates_to_one(spark):
    df = one_column(spark, [1.0, 2.0, 2.5, 7.0, 30.0, 31.0], "double")
    rows = stats.density_curve(df, "v", 200).orderBy("point").collect()
    step = rows[1]["x"] - rows[0]["x"]
    assert abs(sum(r["density"] for r in rows) * step - 1.0) < 0.02
    assert stats.density_curve(one_column(spark, [4.0, 4.0], "double"), "v").count() == 0


def test_error_metrics_and_blend(spark):
    df = spark.createDataFrame([(3.0 * 86400, 0.0), (-4.0 * 86400, 0.0), (0.0, 0.0)],
                               "prediction double, label double")
    row = mdl.error_metrics(df.withColumn("g", F.lit(1)), "label", "prediction", ["g"]).collect()[0]
    assert math.isclose(row["mae_days"], 7 / 3, rel_tol=1e-9)
    assert math.isclose(row["rmse_days"], math.sqrt(25 / 3), rel_tol=1e-9)
    blended = 0.5 * row["rmse_days"] + 0.5 * row["mae_days"]
    assert round(blended, 6) == 2.610042


def test_batch_mean_rmse_example(spark):
    df = spark.createDataFrame([(0, 3.0 * 86400), (0, -4.0 * 86400), (1, 0.0)],
                               "batch_id bigint, e double").withColumn("p", F.lit(0.0))
    row = mdl.batch_mean_rmse(df, "e", "p").collect()[0]
    assert round(row["batch_mean_rmse_days"], 6) == 2.357023
    assert row["batch_mean_rmse_days"] <= row["true_rmse_days"]


def test_global_index_is_dense_across_buckets(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)] + [(3, 3)] * 40, "a int, b int")
    out = with_global_index(df, ["a", "b"], "pos", start=2, rows_per_range=50)
    positions = sorted(r["pos"] for r in out.collect())
    assert positions == list(range(2, 2 + 540))
    ordered = [(r["a"], r["b"]) for r in out.orderBy("pos").collect()]
    assert ordered == sorted(ordered)


def test_upsert_in_batches_equals_one_pass(spark):
    cols = "review_id string, user_id string, book_id string, date_added string, read_at string, " \
           "started_at string, date_updated string"
    t1 = "Mon Jan 02 10:00:00 -0800 2017"
    t2 = "Tue Jan 03 10:00:00 -0800 2017"
    rows = [("r1", "u", "1", t1, "", "", t1), ("r1", "u", "1", t1, t2, t2, t2),
            ("r1", "u", "1", t1, t2, t2, t2), ("r2", "u", "2", t1, "", "", "junk"),
            ("r2", "u", "2", t2, "", "", t1), ("r3", "v", "3", None, None, None, t1)]
    whole = inter.upsert_versions(None, spark.createDataFrame(rows, cols))
    first = inter.upsert_versions(None, spark.createDataFrame(rows[:3], cols))
    second = inter.upsert_versions(first.table, spark.createDataFrame(rows[3:], cols))
    assert sorted(map(tuple, whole.table.collect())) == sorted(map(tuple, second.table.collect()))
    got = {r["review_id"]: r for r in whole.table.collect()}
    assert got["r1"]["read_at"] == t2 and got["r2"]["date_added"] == t2
    assert (second.inserted, second.replaced) == (2, 0)
    again = inter.upsert_versions(first.table, spark.createDataFrame([rows[1]], cols))
    assert again.inserted == 0


def test_user_mean_excluding_self(spark):
    rows = [("a", "train", 10.0), ("a", "train", 30.0), ("b", "train", 100.0)]
    df = spark.createDataFrame(rows, "user_id string, split string, time_to_start_seconds double")
    got = sorted(tuple(r) for r in inter.add_user_mean(df).select(
        "user_id", "time_to_start_seconds", "user_avg_time_to_start",
        "user_avg_excluding_self").collect())
    assert got == [("a", 10.0, 20.0, 30.0), ("a", 30.0, 20.0, 10.0), ("b", 100.0, 100.0, None)]
