"""Model tables: label, language, pages, history similarity, user mean.

Step order matters: similarity and user mean are computed over every
labelled row before rows with a missing feature are dropped, so a dropped
row (for example a book coded ``en-CA``) still feeds its reader's history
and mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time
from readlag.functions.values import encode_language, parse_long_id, present
from readlag.operators.interactions import add_user_mean, label_rows
from readlag.operators.similarity import closeness, history_similarity_dense, history_similarity_sparse
from readlag.session import written_copy

KEY_COLUMNS = ["review_id", "user_id", "book_id", "split"]
LABEL = "time_to_start_seconds"


def labelled_catalog_rows(splits: DataFrame, catalog: DataFrame) -> DataFrame:
    return label_rows(splits).join(
        catalog.select("book_id", F.col("language_code").alias("_lang"),
                       F.col("num_pages").alias("_pages")), "book_id")


def model_labels(splits: DataFrame, catalog: DataFrame) -> DataFrame:
    """``split`` and label of the rows that the model tables keep."""
    usable = encode_language("_lang").isNotNull() & F.col("_pages").isNotNull()
    return labelled_catalog_rows(splits, catalog).where(usable).select("split", F.col(LABEL).cast("double").alias(LABEL))


def _finish(df: DataFrame, similarity: str, *more: str) -> DataFrame:
    out = df.select(*KEY_COLUMNS, F.col(LABEL).cast("double").alias(LABEL),
                    encode_language("_lang").alias("language_code"),
                    F.col("_pages").cast("double").alias("num_pages"),
                    F.col(similarity).cast("double").alias(similarity),
                    F.col("user_avg_time_to_start").cast("double"), *more)
    return out.dropna(subset=[LABEL, "language_code", "num_pages", similarity,
                              "user_avg_time_to_start"])


def tfidf_feature_table(splits: DataFrame, catalog: DataFrame, vectors: DataFrame, *more: str) -> DataFrame:
    """The model table with TF-IDF similarity, and ``more`` of the columns that ``splits`` or the steps add.

    Those are ``sim_excluding_self`` and ``user_avg_excluding_self``, which don't contain the row's own book and label.
    """
    rows = labelled_catalog_rows(splits, catalog)
    return _finish(add_user_mean(history_similarity_sparse(rows, vectors, "tfidf_similarity")), "tfidf_similarity", *more)


def dense_feature_table(splits: DataFrame, catalog: DataFrame, vectors: DataFrame,
                        dim: int) -> DataFrame:
    rows = labelled_catalog_rows(splits, catalog)
    rows = history_similarity_dense(rows, vectors, dim, "dense_similarity").drop("sim_excluding_self")
    return _finish(add_user_mean(rows), "dense_similarity")


def sequence_table(splits: DataFrame, catalog: DataFrame, normalized: DataFrame,
                   sequences: DataFrame, keep_dates: bool = False) -> DataFrame:
    """Label rows of books with normalised text, with ids, length and user mean.

    ``keep_dates`` also keeps the row's shelving, finishing and start times
    (used to order rows into batches).
    """
    text = normalized.filter(F.col("modified_description").isNotNull()).select(
        "book_id", "modified_description")
    rows = (labelled_catalog_rows(splits, catalog).join(text, "book_id")
            .join(sequences, "book_id"))
    rows = add_user_mean(rows)
    return rows.select(*KEY_COLUMNS, F.col(LABEL).cast("double").alias(LABEL),
                       encode_language("_lang").alias("language_code"),
                       F.col("_pages").cast("double").alias("num_pages"),
                       "modified_description", "encoded", "encoded_length",
                       F.col("user_avg_time_to_start").cast("double"),
                       *(["date_added", "read_at", "started_at"] if keep_dates else []))


def pending_records(latest: DataFrame) -> DataFrame:
    """Shelf records that were neither started nor finished, with their id and shelving time typed; unusable ones drop."""
    return (latest.where(~present("started_at") & ~present("read_at"))
            .select("review_id", "user_id", parse_long_id("book_id").alias("book_id"), parse_event_time("date_added").alias("date_added"))
            .where("book_id is not null and date_added is not null"))


def pending_features(pending: DataFrame, labels: DataFrame, catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """The model's features for ``pending`` records, from the reader's label rows; records with a null feature drop."""
    stats = written_copy(labels.groupBy("user_id").agg(F.avg(LABEL).alias("user_avg_time_to_start")), "reader-means")
    rows = written_copy(pending.join(catalog.select("book_id", encode_language("language_code").alias("language_code"),
                                                    F.col("num_pages").cast("double").alias("num_pages")), "book_id")
                        .where("language_code is not null and num_pages is not null").join(stats, "user_id"), "pending-records")
    near = closeness(rows, labels, vectors, ["user_id"]).select("user_id", "book_id", F.col("sim_excluding_self").alias("tfidf_similarity"))
    return rows.join(near, ["user_id", "book_id"])
