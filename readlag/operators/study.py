"""The delay-versus-similarity study over readers with enough history.

For each eligible reader, the first finished book (the anchor) is compared
with the reader's other catalog-matched rows.  The mean cosine over those
rows equals the anchor's vector dotted with the sum of their vectors,
divided by their count, so the per-user work is one aggregate and one join
on (user, term).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.dates import seconds_between
from readlag.session import written_copy

MIN_HISTORY_ROWS = 3


def users_with_history(interactions: DataFrame, catalog: DataFrame,
                       min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Catalog-matched rows (book with a description) of users with ``min_rows`` or more."""
    described = catalog.filter(F.col("description").isNotNull() & (F.col("description") != ""))
    matched = interactions.join(described.select("book_id"), "book_id", "left_semi")
    counts = written_copy(matched.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
                          .filter(F.col("n_rows") >= min_rows), "user-counts")
    return (matched.join(counts, "user_id")
            .select("review_id", "user_id", "book_id", "date_added", "read_at", "started_at",
                    F.col("n_rows").cast("bigint")))


def earliest_read(history: DataFrame, latest: bool = False) -> DataFrame:
    """One row per user: smallest ``read_at`` (ties: book, shelved, started, review)."""
    key = F.struct("read_at", "book_id", "date_added", "started_at", "review_id")
    pick = F.max(key) if latest else F.min(key)
    return (history.groupBy("user_id").agg(pick.alias("a"))
            .select("user_id", F.col("a.review_id").alias("review_id"),
                    F.col("a.book_id").alias("book_id"), F.col("a.read_at").alias("read_at"),
                    (seconds_between(F.col("a.date_added"), F.col("a.started_at")) / 86400.0)
                    .alias("delay_days")))


def capped_users(history: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` smallest eligible user ids in byte order."""
    return history.select("user_id").distinct().orderBy("user_id").limit(n)


def anchor_similarity(history: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per user with a non-negative anchor delay: the anchor and its mean cosine
    to the user's rows for other books, repeats counted (null when none)."""
    history = written_copy(history.select("review_id", "user_id", "book_id", "date_added", "read_at", "started_at"), "study-history")
    anchors = written_copy(earliest_read(history).filter(F.col("delay_days") >= 0), "anchors")
    others = (history.select("user_id", "book_id")
              .join(anchors.select("user_id", F.col("book_id").alias("_anchor")), "user_id")
              .filter(F.col("book_id") != F.col("_anchor")))
    per_book = others.groupBy("user_id", "book_id").agg(F.count(F.lit(1)).alias("c"))
    n_other = per_book.groupBy("user_id").agg(F.sum("c").alias("n_other"))
    sums = written_copy(per_book.join(vectors, "book_id")
                        .groupBy("user_id", "term").agg(F.sum(F.col("c") * F.col("weight")).alias("s")), "study-sums")
    anchor_terms = anchors.select("user_id", "book_id").join(vectors, "book_id")
    dots = (anchor_terms.join(sums, ["user_id", "term"])
            .groupBy("user_id").agg(F.sum(F.col("weight") * F.col("s")).alias("dot")))
    return (anchors.join(n_other, "user_id", "left").join(dots, "user_id", "left")
            .select("user_id", "book_id", "delay_days",
                    F.when(F.col("n_other") > 0,
                           F.coalesce("dot", F.lit(0.0)) / F.col("n_other")).alias("similarity")))


def fit_line(points: DataFrame, x: str = "delay_days", y: str = "similarity") -> DataFrame:
    """Least-squares slope and intercept of ``y`` on ``x``; null when undefined."""
    pts = points.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    return pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.var_pop(x).alias("_vx")).select(
        F.col("n").cast("bigint"),
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("slope")).alias("slope"),
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("intercept")).alias("intercept"))
