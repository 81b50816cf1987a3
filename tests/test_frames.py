"""Small table operators on hand-built rows (made-up ids and titles)."""

from __future__ import annotations

import datetime as dt

import pytest

from readlag.operators import frames


@pytest.fixture(scope="module")
def books(spark):
    rows = [(1, "eng", "320", "x" * 120, "A"), (2, "ENG", "320.0", "short", "B"),
            (3, "en-GB", "1,024", None, "C"), (4, "en-US", "0", "y" * 100, None)]
    return spark.createDataFrame(rows, "book_id bigint, language_code string, num_pages string, "
                                       "description string, title string")


def test_filters(books):
    assert sorted(r[0] for r in frames.filter_language(books).collect()) == [1, 3, 4]
    assert sorted(r[0] for r in frames.filter_pages(books).collect()) == [1, 2]
    assert sorted(r[0] for r in frames.filter_pages(books, 1, 300).collect()) == []
    assert sorted(r[0] for r in frames.filter_description(books).collect()) == [1, 4]


def test_missing_values(books):
    assert sorted(r[0] for r in frames.handle_missing(books).collect()) == [1, 2]
    assert sorted(r[0] for r in frames.handle_missing(books, how="list").collect()) == [3, 4]
    filled = {r["book_id"]: r for r in frames.handle_missing(books, how="fill").collect()}
    assert filled[3]["description"] == "" and filled[4]["title"] == ""
    with pytest.raises(ValueError):
        frames.handle_missing(books, how="guess")


def test_joins_keep_or_drop_unknown_books(spark, books):
    inter = spark.createDataFrame([("u", 1), ("u", 1), ("v", 9)], "user_id string, book_id bigint")
    attached = frames.attach_books(inter, books).collect()
    assert len(attached) == 3 and sum(r["title"] is None for r in attached) == 1
    assert len(frames.match_books(inter, books).collect()) == 2
    assert [tuple(r[:2]) for r in frames.books_of_users(books, inter).collect()] == [(1, "u")]
    assert len(frames.lookup_rows(inter, "user_id", ["v"]).collect()) == 1
    assert frames.union_parts(inter, inter).count() == 6


def test_coerce_timestamps_and_model_columns(spark):
    df = spark.createDataFrame([("2017-03-12 02:30:00", "k"), ("2017-02-30 10:00:00", "k"),
                                ("junk", "k")], "date_added string, review_id string")
    got = frames.coerce_timestamps(df, ["date_added"]).collect()
    assert [r["date_added"] for r in got] == [dt.datetime(2017, 3, 12, 2, 30)]
    assert frames.model_columns(df).columns == ["review_id"]
    assert frames.keep_valid(spark.createDataFrame([(0,), (2,)], "validity_score int")).count() == 1
