"""Round trips through the exchange formats: catalog CSV and vocabulary CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder
from readlag.sources import files
from readlag.sources.tables import RAW_BOOK_COLUMNS, RAW_BOOKS_SCHEMA

VOCABULARY_SCHEMA = "word string, count bigint, word_id int"


def books_csv_roundtrip(spark: SparkSession, base_dir: str, mode: str = "overwrite",
                        out_dir: str | None = None) -> DataFrame:
    """Write the strictly ingested catalog as headed CSV and read it back by schema."""
    out_dir = out_dir or fresh_folder(spark, "books_csv")
    files.write_csv_table(Pipeline(spark, base_dir).books_strict, out_dir, mode)
    return files.read_csv_table(spark, out_dir, RAW_BOOKS_SCHEMA).select(*RAW_BOOK_COLUMNS)


def vocabulary_csv_roundtrip(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Export the vocabulary as ``word,count,word_id`` CSV and read it back."""
    out_dir = out_dir or fresh_folder(spark, "vocabulary_csv")
    files.write_csv_table(Pipeline(spark, base_dir).vocabulary, out_dir)
    return files.read_csv_table(spark, out_dir, VOCABULARY_SCHEMA)
