"""The derived tables of one data folder, built lazily and shared by the jobs.

Each property is a DataFrame built from the input tables with the library's
operators.  The stages that many jobs read (the cleaned catalog, the split
interactions, the normalised catalog, the vectors and the model tables) are written
once as Parquet under the shared folder and reused by every later job, as long
as the input files stay the same.  Everything else stays lazy until a job
runs an action.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.operators import catalog as cat
from readlag.operators import features as feat
from readlag.operators import histories
from readlag.operators import interactions as inter
from readlag.operators import sequences as seq
from readlag.operators import text
from readlag.operators import tfidf
from readlag.operators import vectors as vec
from readlag.session import path_exists
from readlag.sources import ingest
from readlag.sources.stages import materialize_stage, stage_folder
from readlag.sources.tables import TABLES, Tables, table_path


class Pipeline:
    """Derived tables over the input tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)

    @cached_property
    def folder(self) -> str:
        """Where the stages over the current input files lie."""
        inputs = [table_path(self.base_dir, name) for name in TABLES]
        return stage_folder(self.spark, "tables", [path for path in inputs if path_exists(self.spark, path)])

    def stage(self, name: str, build: Callable[[], DataFrame], *partition_by: str) -> DataFrame:
        """A derived table that is written on first use."""
        return materialize_stage(self.spark, f"{self.folder}/{name}", build, partition_by=list(partition_by))

    # inputs
    @cached_property
    def raw_interactions(self) -> DataFrame:
        return self.tables.raw_interactions

    @cached_property
    def raw_books(self) -> DataFrame:
        return self.tables.raw_books

    @cached_property
    def book_queries(self) -> DataFrame:
        return self.tables.book_queries

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.tables.lexicon

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.tables.stop_words

    # ingest and cleaning
    @cached_property
    def interactions(self) -> DataFrame:
        return ingest.interactions_from_raw(self.raw_interactions)

    @cached_property
    def books_lenient(self) -> DataFrame:
        return ingest.books_lenient(self.raw_books)

    @cached_property
    def books_strict(self) -> DataFrame:
        return ingest.books_strict(self.raw_books)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.stage("catalog", lambda: cat.clean_catalog(self.books_lenient))

    @cached_property
    def restricted(self) -> DataFrame:
        return inter.restrict_to_catalog(self.interactions, self.catalog)

    @cached_property
    def splits(self) -> DataFrame:
        return self.stage("splits", lambda: inter.split_by_user(self.restricted), "split")

    @cached_property
    def labels(self) -> DataFrame:
        return inter.label_rows(self.splits)

    # text
    @cached_property
    def normalized(self) -> DataFrame:
        return self.stage("normalized", lambda: text.normalize_descriptions(self.catalog, self.lexicon, self.stop_words))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return seq.build_vocabulary(self.normalized)

    @cached_property
    def sequences(self) -> DataFrame:
        return self.stage("sequences", lambda: seq.encode_sequences(self.normalized, self.vocabulary))

    @cached_property
    def documents(self) -> DataFrame:
        return self.catalog.select("book_id", "description")

    @cached_property
    def terms(self) -> DataFrame:
        """Term table with stop words removed (the model features)."""
        return tfidf.fit_terms(self.documents, self.stop_words)

    @cached_property
    def vectors(self) -> DataFrame:
        return self.stage("tfidf_vectors", lambda: tfidf.tfidf_vectors(self.documents, self.terms, self.stop_words))

    @cached_property
    def packed_vectors(self) -> DataFrame:
        """The TF-IDF vectors with one row per book."""
        return self.stage("packed_vectors", lambda: histories.pack_vectors(self.vectors))

    @cached_property
    def terms_all_words(self) -> DataFrame:
        """Term table with stop words kept (search and the similarity study)."""
        return tfidf.fit_terms(self.documents, None)

    @cached_property
    def vectors_all_words(self) -> DataFrame:
        return self.stage("tfidf_vectors_all_words", lambda: tfidf.tfidf_vectors(self.documents, self.terms_all_words, None))

    # word vectors
    @cached_property
    def parsed_vectors(self) -> vec.ParsedVectors:
        return vec.parse_word_vectors(self.tables.word_vectors)

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.parsed_vectors.vectors

    @cached_property
    def pooled(self) -> DataFrame:
        return self.stage("book_vectors", lambda: vec.pooled_vectors(self.normalized, self.word_vectors))

    # model tables
    @cached_property
    def tfidf_features(self) -> DataFrame:
        return self.stage("tfidf_features", lambda: feat.tfidf_feature_table(self.splits, self.catalog, self.packed_vectors), "split")

    @cached_property
    def dense_features(self) -> DataFrame:
        return self.stage("dense_features", lambda: feat.dense_feature_table(self.splits, self.catalog, self.pooled, vec.VECTOR_DIM), "split")

    @cached_property
    def sequence_rows(self) -> DataFrame:
        """The text-model table, with the dates that order its rows into batches.

        It is joined anew by each job, as every row would hold a copy of its book's text and ids.
        """
        return feat.sequence_table(self.splits, self.catalog, self.normalized, self.sequences, keep_dates=True)

    @cached_property
    def text_examples(self) -> DataFrame:
        """Sequence rows with their pooled vector; target in days."""
        pooled = self.pooled.filter(F.col("vector").isNotNull()).select("book_id", "vector")
        return (self.sequence_rows.select("review_id", "user_id", "book_id", "split",
                                          "time_to_start_seconds")
                .join(pooled, "book_id")
                .withColumn("delay_days", F.col("time_to_start_seconds") / 86400.0))
