"""Passes over reading histories against brute force, with one reader who holds most rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from readlag.operators import histories
from readlag.operators import interactions as inter
from readlag.operators import similarity as sim

START = dt.datetime(2015, 1, 1)


@pytest.fixture(scope="module")
def labels():
    draw = random.Random(6)
    rows = []
    for k in range(500):
        user = "hot" if k % 3 else f"u{draw.randrange(30)}"
        added = START + dt.timedelta(hours=draw.randrange(24 * 60))
        delay = draw.choice([3600, 7200, 86400, 86400 * draw.randint(1, 30)])
        rows.append((f"r{k}", user, draw.randrange(60), "train", added, added + dt.timedelta(seconds=delay), delay))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(7)
    found = {}
    for book in range(50):  # the last ten books have none
        weights = {f"t{draw.randrange(25)}": draw.random() for _ in range(draw.randint(1, 8))}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        found[book] = {t: w / norm for t, w in weights.items()}
    return found


@pytest.fixture(scope="module")
def tables(spark, labels, vectors):
    schema = "review_id string, user_id string, book_id long, split string, date_added timestamp_ntz, started_at timestamp_ntz, time_to_start_seconds long"
    long = [(b, t, w) for b, own in vectors.items() for t, w in own.items()]
    return spark.createDataFrame(labels, schema), histories.pack_vectors(spark.createDataFrame(long, "book_id long, term string, weight double"))


def _cosine(vectors, a, b):
    return sum(w * vectors.get(b, {}).get(t, 0) for t, w in vectors.get(a, {}).items())


@pytest.mark.parametrize("part", [100_000, 30, 1])
def test_features_known_at_shelving(tables, labels, vectors, monkeypatch, part):
    monkeypatch.setattr(histories, "PART_EVENTS", part)
    want = []
    for review, user, book, _, added, _, _ in labels:
        prior = [r for r in labels if r[1] == user and r[5] < added]
        books = {r[2] for r in prior}
        want.append((review, len(prior), round(sum(r[6] for r in prior) / len(prior), 6) if prior else None,
                     round(sum(_cosine(vectors, book, b) for b in books) / len(books), 9) if books else 0.0))
    got = sim.known_at_shelving(*tables).collect()
    assert sorted((r.review_id, r.n_prior, r.prior_mean_delay_seconds and round(r.prior_mean_delay_seconds, 6), round(r.prior_similarity, 9))
                  for r in got) == sorted(want)


def test_later_rows_change_nothing(spark, tables, labels):
    rows, vectors = tables
    cut = START + dt.timedelta(days=30)
    early = {tuple(r) for r in sim.known_at_shelving(rows.where(rows.started_at < cut), vectors).collect()}
    all_rows = {tuple(r) for r in sim.known_at_shelving(rows, vectors).collect()}
    assert early and early <= all_rows


@pytest.mark.parametrize("part", [100_000, 7])
def test_history_similarity(tables, labels, vectors, monkeypatch, part):
    monkeypatch.setattr(histories, "PART_EVENTS", part)
    books = {}
    for r in labels:
        books.setdefault(r[1], set()).add(r[2])
    want = []
    for review, user, book, *_ in labels:
        cosines = {b: _cosine(vectors, book, b) for b in books[user]}
        others = [c for b, c in cosines.items() if b != book]
        want.append((review, round(sum(cosines.values()) / len(cosines), 9), round(sum(others) / len(others), 9) if others else 0.0))
    got = sim.history_similarity_sparse(*tables).collect()
    assert sorted((r.review_id, round(r.tfidf_similarity, 9), round(r.sim_excluding_self, 9)) for r in got) == sorted(want)


def test_no_part_of_a_long_history_is_large(spark, tables, monkeypatch):
    events = tables[0].withColumnRenamed("date_added", "time")
    parts = histories.cut_by_day(events, ["user_id"], 30).groupBy("user_id", "part").count()
    most_a_day = events.groupBy("user_id", events.time.cast("date")).count().agg({"count": "max"}).first()[0]
    assert parts.agg({"count": "max"}).first()[0] <= 30 + most_a_day
    assert parts.where("user_id = 'hot'").count() > 5


def test_empty_tables(tables):
    rows, vectors = tables
    assert sim.known_at_shelving(rows.limit(0), vectors.limit(0)).count() == 0
    assert {r.prior_similarity for r in sim.known_at_shelving(rows, vectors.limit(0)).collect()} == {0.0}
    assert sim.history_similarity_sparse(rows.limit(0), vectors).count() == 0


@pytest.mark.parametrize("part", [100_000, 2])
def test_backlog_in_parts(spark, monkeypatch, part):
    monkeypatch.setattr(histories, "PART_EVENTS", part)
    noon = lambda day: f"Thu Jan {day:02d} 12:00:00 -0800 2015"
    rows = [("a", "u", "1", noon(1), "", noon(2)), ("b", "u", "2", noon(2), None, None), ("c", "u", "3", noon(3), "", ""),
            ("d", "u", "3", noon(5), noon(4), ""), ("e", "u", "4", noon(6), "", "junk"), ("f", "u", "5", noon(7), "", ""), ("g", "v", "1", noon(7), "", "")]
    table = spark.createDataFrame(rows, "review_id string, user_id string, book_id string, date_added string, read_at string, started_at string")
    got = {r.review_id: (r.n_waiting, r.time_to_start_seconds) for r in inter.backlog_at_shelving(table).collect()}
    assert got == {"a": (0, 86400), "b": (0, None), "c": (1, None), "d": (2, None), "f": (2, None), "g": (0, None)}
