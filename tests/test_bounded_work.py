"""Records are parsed, moved and written once, however large the tables are.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from readlag.operators import histories
from readlag.operators import interactions as inter
from readlag.plans.pipeline import Pipeline
from readlag.sources import ingest, ranges

NOON = "Thu Jan 01 12:00:00 -0800 2015"
RAW = ", ".join(f"{c} string" for c in inter.RAW_COLUMNS)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_times_are_parsed_once(spark, tmp_path):
    spark.createDataFrame([("a", "u", "1", NOON, NOON, NOON, NOON)], RAW).write.parquet(str(tmp_path / "log"))
    assert _plan(ingest.interactions_from_raw(spark.read.parquet(str(tmp_path / "log")))).count("regexp_extract") == 3


def test_a_version_is_moved_once(spark, tmp_path):
    spark.createDataFrame([("a", "u", "1", NOON, NOON, NOON, NOON)], RAW).write.parquet(str(tmp_path / "log"))
    grouped = next(line for line in _plan(inter.latest_versions(spark.read.parquet(str(tmp_path / "log")))).splitlines() if "Aggregate" in line)
    assert grouped.count("read_at#") == 1


def test_shelf_events_are_not_written(spark, monkeypatch):
    written, copy = [], inter.written_copy

    def counted(df, name):
        table = copy(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(inter, "written_copy", counted)
    monkeypatch.setattr(histories, "written_copy", counted)
    rows = spark.createDataFrame([(str(k), f"u{k}", "1", NOON, NOON, NOON, NOON) for k in range(50)], RAW)
    assert inter.backlog_at_shelving(rows).count() == 50
    assert sum(written) == 50


def test_readings_hold_no_copy_of_their_book_text(spark, monkeypatch):
    table = lambda row, schema: spark.createDataFrame([row], schema)
    at = dt.datetime(2015, 1, 1)
    p = Pipeline(spark, "unused")
    vars(p).update(splits=table(("a", "u", 1, at, at, at + dt.timedelta(days=2), "train"), "review_id string, user_id string, book_id long, "
                                "date_added timestamp_ntz, read_at timestamp_ntz, started_at timestamp_ntz, split string"),
                   catalog=table((1, "eng", 100), "book_id long, language_code string, num_pages int"),
                   normalized=table((1, "old sea"), "book_id long, modified_description string"),
                   sequences=table((1, [2, 3], 2), "book_id long, encoded array<int>, encoded_length int"),
                   pooled=table((1, [0.5]), "book_id long, vector array<double>"))
    monkeypatch.setattr(Pipeline, "stage", lambda self, name, *_: pytest.fail(f"{name} is written"))
    assert [(r.review_id, r.vector, r.delay_days) for r in p.text_examples.collect()] == [("a", [0.5], 2.0)]


def test_text_is_scanned_in_lots(monkeypatch):
    monkeypatch.setattr(ranges, "LOT_BYTES", 1000, raising=False)
    batch = pa.RecordBatch.from_pydict({"value": ["x" * 300] * 100, "file": ["f"] * 100, "start": [0] * 100})
    parts = [part for _, part in ranges._ranges([batch])]
    assert sum(len(part) for part in parts) == 100 and max(len(part) for part in parts) <= 4
