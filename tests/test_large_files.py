"""One large CSV file or JSON array, read by several tasks, gives the rows that were written.

The texts are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from readlag.sources import files

NASTY = ["", None, "plain", 'a "quoted" word', "two\nlines", '"\n"', ",", "\n\n\n", "} {", '\\', '\\"', '{"a": [1, "}"]}', "é — ü", "\\N", " x ", "[", '"']


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    return [(k, draw.choice(NASTY), " ".join(str(draw.choice(NASTY)) for _ in range(draw.choice([1, 3, 9, 400 if k % 97 == 0 else 5])))) for k in range(900)]


@pytest.fixture
def small_ranges(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_csv_file(spark, rows, tmp_path, small_ranges):
    files.write_csv_table(spark.createDataFrame(rows, "id int, a string, b string").coalesce(1), str(tmp_path / "t"))
    table = files.read_csv_table(spark, str(tmp_path / "t"), "id int, a string, b string")
    assert Counter(map(tuple, table.collect())) == Counter(rows)
    assert table.select(F.spark_partition_id()).distinct().count() > 5


def test_large_json_array(spark, rows, tmp_path, small_ranges):
    records = [{"id": k, "a": a, "b": b, "nested": {"x": [k, {"y": 1}]}} for k, a, b in rows]
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "line.json").write_text(json.dumps(records))
    (tmp_path / "one" / "spread.json").write_text(json.dumps(records, indent=2, ensure_ascii=False))
    (tmp_path / "one" / "empty.json").write_text("[ ]\n")
    table = files.read_json_array(spark, str(tmp_path / "one"), "id int, a string, b string")
    assert Counter(map(tuple, table.collect())) == Counter(rows + rows)
    assert table.select(F.spark_partition_id()).distinct().count() > 5


def test_small_files_give_the_same_rows(spark, rows, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"id": k, "a": a, "b": b} for k, a, b in rows]))
    assert Counter(map(tuple, files.read_json_array(spark, str(tmp_path / "a.json"), "id int, a string, b string").collect())) == Counter(rows)
