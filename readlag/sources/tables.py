"""Names and schemas of the input tables, and how to load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_INTERACTION_COLUMNS = ["review_id", "user_id", "book_id", "date_added",
                           "read_at", "started_at", "date_updated"]
# The seven catalog fields of the dumps, in output order.
RAW_BOOK_COLUMNS = ["book_id", "isbn", "isbn13", "language_code", "title",
                    "description", "num_pages"]

RAW_INTERACTIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_INTERACTION_COLUMNS])
RAW_BOOKS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_BOOK_COLUMNS])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("date_added", T.TimestampNTZType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

TABLES = ("raw_interactions", "raw_books", "book_queries", "lexicon",
          "stop_words", "word_vectors")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
