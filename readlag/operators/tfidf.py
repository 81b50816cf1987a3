"""TF-IDF term tables and unit-length document vectors, as long tables.

Vectors are stored as ``(book_id, term, weight)`` rows of non-zero
weights.  Documents are hash-partitioned by ``book_id`` once; the per-book
term counts and the per-book norm then reuse that partitioning, and the
term table (at most ``max_features`` rows) is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readlag.functions.text import tfidf_terms

MAX_FEATURES = 10000
MIN_DF = 0.01


def document_terms(docs: DataFrame, key: str = "book_id", text: str = "description",
                   stop_words: DataFrame | None = None) -> DataFrame:
    """Occurrences per (document, term)."""
    rows = (docs.repartition(key)
            .select(key, F.explode(tfidf_terms(text)).alias("term")))
    if stop_words is not None:
        rows = rows.join(F.broadcast(stop_words.select(F.col("word").alias("term"))),
                         "term", "left_anti")
    return rows.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def fit_terms(docs: DataFrame, stop_words: DataFrame | None = None, min_df: float = MIN_DF,
              max_features: int = MAX_FEATURES, key: str = "book_id",
              text: str = "description") -> DataFrame:
    """Kept terms with ``df``, ``total_count`` and ``idf = ln((1 + N) / (1 + df)) + 1``.

    ``N`` counts every document, empty ones included.  Terms need
    ``df >= min_df * N``; then the ``max_features`` most frequent terms
    (ties by term) are kept.
    """
    n_docs = docs.count()
    counts = document_terms(docs, key, text, stop_words)
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                       F.sum("count").alias("total_count"))
    kept = (stats.filter(F.col("df") >= F.lit(min_df * n_docs))
            .orderBy(F.col("total_count").desc(), F.col("term").asc())
            .limit(max_features))
    return kept.select(
        "term", F.col("df").cast("bigint"), F.col("total_count").cast("bigint"),
        (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def apply_terms(doc_terms: DataFrame, terms: DataFrame, key: str = "book_id") -> DataFrame:
    """Unit-length weights ``count * idf / norm`` per (document, kept term)."""
    raw = (doc_terms.join(F.broadcast(terms.select("term", "idf")), "term")
           .select(key, "term", (F.col("count") * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def tfidf_vectors(docs: DataFrame, terms: DataFrame, stop_words: DataFrame | None = None,
                  key: str = "book_id", text: str = "description") -> DataFrame:
    return apply_terms(document_terms(docs, key, text, stop_words), terms, key)
