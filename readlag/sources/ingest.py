"""Ingest of the raw dumps into typed tables.

Strict ingest keeps only complete records; lenient ingest keeps every
record that has a description and fills the other gaps with empty text.
Both are one scan with filters and projections, so Catalyst pushes the
column selection into the file scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time
from readlag.functions.values import parse_long_id, present
from readlag.sources.tables import RAW_BOOK_COLUMNS

INTERACTION_DATES = ["date_added", "read_at", "started_at"]


def interactions_from_raw(raw: DataFrame, offsets: str = "negative") -> DataFrame:
    """Typed finished interactions: every field present, id numeric, dates parsed.

    Repeated rows and repeated ``review_id`` are all kept.
    """
    complete = F.lit(True)
    for c in ["user_id", "book_id"] + INTERACTION_DATES:
        complete = complete & present(c)
    times = F.struct(*[parse_event_time(c, offsets).alias(c) for c in INTERACTION_DATES])
    # Exploding keeps the parsed times apart, so that the filter on them doesn't parse them again.
    typed = raw.filter(complete).select(
        "review_id", "user_id",
        parse_long_id("book_id").alias("book_id"), F.explode(F.array(times)).alias("times"))
    parsed = F.col("book_id").isNotNull()
    for c in INTERACTION_DATES:
        parsed = parsed & F.col(f"times.{c}").isNotNull()
    return typed.filter(parsed).select("review_id", "user_id", "book_id", "times.*")


def standardize_event_times(raw: DataFrame, offsets: str = "negative") -> DataFrame:
    """Every raw row with its four times parsed; failures are null."""
    return raw.select(
        "review_id",
        *[parse_event_time(c, offsets).alias(c)
          for c in INTERACTION_DATES + ["date_updated"]])


def books_strict(raw_books: DataFrame) -> DataFrame:
    """Books whose seven fields are all non-null and non-empty, copied as text."""
    keep = F.lit(True)
    for c in RAW_BOOK_COLUMNS:
        keep = keep & present(c)
    return raw_books.filter(keep).select(*RAW_BOOK_COLUMNS)


def books_lenient(raw_books: DataFrame) -> DataFrame:
    """Every book with a description; other nulls become "" and line feeds in
    the description become spaces."""
    cols = []
    for c in RAW_BOOK_COLUMNS:
        if c == "description":
            cols.append(F.translate(F.col(c), "\n", " ").alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
    return raw_books.filter(F.col("description").isNotNull()).select(*cols)


def books_rejected(raw_books: DataFrame) -> DataFrame:
    """Records the lenient ingest rejects, with the reason."""
    return (raw_books.filter(F.col("description").isNull())
            .select("book_id", F.lit("null description").alias("reason")))


@dataclass
class IngestReport:
    """Where a job wrote its tables and how many rows each step saw."""

    paths: dict[str, str]
    counts: dict[str, int]


def write_interactions(raw: DataFrame, path: str, offsets: str = "negative") -> IngestReport:
    """Write the typed interactions table, counting rows read and kept in one pass."""
    seen = Observation("raw_rows")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("read"))
    kept = Observation("kept_rows")
    typed = interactions_from_raw(observed, offsets).observe(kept, F.count(F.lit(1)).alias("kept"))
    typed.write.mode("overwrite").parquet(path)
    read = int(seen.get["read"])
    written = int(kept.get["kept"])
    return IngestReport({"interactions": path},
                        {"read": read, "kept": written, "dropped": read - written})


def write_books_lenient(raw_books: DataFrame, accepted_path: str,
                        rejected_path: str) -> IngestReport:
    """Write accepted books and rejected records side by side, with counts."""
    acc = Observation("accepted")
    books_lenient(raw_books).observe(acc, F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(accepted_path)
    rej = Observation("rejected")
    books_rejected(raw_books).observe(rej, F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(rejected_path)
    return IngestReport({"accepted": accepted_path, "rejected": rejected_path},
                        {"accepted": int(acc.get["n"]), "rejected": int(rej.get["n"])})
