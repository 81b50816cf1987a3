"""Why shelf records don't reach the model table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time, seconds_between
from readlag.functions.values import encode_language, parse_long_id, present, repair_book_id
from readlag.session import written_copy

#: The reasons in the order in which they are looked for.
REASONS = ["missing_field", "bad_book_id", "bad_date", "unknown_book", "excluded_book", "not_after_shelving", "no_language_number"]
_NEEDED = ["user_id", "book_id", "date_added", "read_at", "started_at"]


def lost_rows(raw: DataFrame, raw_books: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the raw log that the model table leaves out, unchanged, with the first ``reason`` that applies.

    ``catalog`` is the cleaned one.  Repeated rows are returned as often as they occur.
    """
    listed = raw_books.select(repair_book_id("book_id").alias("_book")).where("_book is not null").distinct()
    kept = catalog.select(F.col("book_id").alias("_book"), F.lit(True).alias("_kept"), encode_language("language_code").isNotNull().alias("_numbered"))
    # Written, so that Spark can split a book that very many records name.
    books = written_copy(listed.join(kept, "_book", "left").withColumn("_listed", F.lit(True)), "book-states")
    times = {f"_{c}": parse_event_time(c) for c in ("date_added", "read_at", "started_at")}
    rows = raw.withColumns({"_book": parse_long_id("book_id"), **times}).join(books, "_book", "left")
    holds = [~reduce(lambda a, b: a & b, (present(c) for c in _NEEDED)), F.col("_book").isNull(),
             reduce(lambda a, b: a | b, (F.col(c).isNull() for c in times)), F.col("_listed").isNull(), F.col("_kept").isNull(),
             seconds_between("_date_added", "_started_at") <= 0, ~F.col("_numbered")]
    reason = F.coalesce(*(F.when(found, F.lit(name)) for name, found in zip(REASONS, holds)))
    return rows.select(*raw.columns, reason.alias("reason")).where("reason is not null")
