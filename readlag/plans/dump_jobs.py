"""Jobs that start from files as delivered: JSON-lines dumps and CSV exports of the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.functions.dates import seconds_between
from readlag.functions.values import parse_long_id
from readlag.operators import catalog as cat
from readlag.operators import frames, record_store
from readlag.session import written_copy
from readlag.sources import files, ingest
from readlag.sources.reports import report_counts
from readlag.sources.tables import RAW_BOOK_COLUMNS, RAW_INTERACTION_COLUMNS, RAW_INTERACTIONS_SCHEMA


def readings_from_dumps(spark: SparkSession, log_path: str, catalog_path: str, out_dir: str) -> DataFrame:
    """Finished readings with their book's title, language and pages, from two JSON-lines dumps.

    The typed log and the cleaned catalog are written under ``out_dir``.  A
    reading whose book is not in the catalog has nulls for its details.
    """
    ingest.write_interactions(files.read_json_text(spark, log_path, RAW_INTERACTION_COLUMNS), f"{out_dir}/interactions")
    books = ingest.books_lenient(files.read_json_text(spark, catalog_path, RAW_BOOK_COLUMNS))
    cat.clean_catalog(books).write.mode("overwrite").parquet(f"{out_dir}/books")
    details = spark.read.parquet(f"{out_dir}/books").select("book_id", "title", "language_code", "num_pages")
    return (frames.attach_books(spark.read.parquet(f"{out_dir}/interactions"), details)
            .select("review_id", "user_id", "book_id", "date_added", "read_at", "started_at", "title", "language_code", "num_pages"))


def readings_from_exports(spark: SparkSession, exports: dict[str, str], catalog: DataFrame) -> DataFrame:
    """CSV exports with text dates, one path per split, as one typed table joined to its books.

    Rows without a valid shelving or start time, or whose book is not in ``catalog``, are dropped.
    """
    log = frames.union_parts(*(files.read_csv_table(spark, path, RAW_INTERACTIONS_SCHEMA).withColumn("split", F.lit(split))
                               for split, path in exports.items()))
    typed = frames.coerce_timestamps(log, ["date_added", "started_at"]).withColumn("book_id", parse_long_id("book_id"))
    return (frames.match_books(typed, catalog.select("book_id", "language_code", "num_pages"))
            .select("review_id", "user_id", "book_id", "split", seconds_between("date_added", "started_at").alias("time_to_start_seconds"),
                    "language_code", "num_pages"))


def update_stored_log(spark: SparkSession, path: str, dump: DataFrame) -> DataFrame:
    """Bring the stored shelf log at ``path`` up to date with a full new ``dump``, and return what changed.

    Both have one row per ``review_id``.  Only records that were added, updated or
    removed are written; their numbers and that of unchanged records are reported.
    """
    changes = written_copy(record_store.changed_records(record_store.stored_records(spark, path), dump), "log-changes")
    found = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    counts = {change: found.get(change, 0) for change in record_store.CHANGES}
    record_store.apply_changes(spark, path, changes)
    report_counts(spark, "update_stored_log", path, counts | {"unchanged": dump.count() - counts["added"] - counts["updated"]})
    return changes
