"""Exact duplicates by an extendible-hash index kept on shared files.

Every distinct text has one index entry, under the 64-bit hash of the text.
Entries live in buckets, and a bucket is the range of keys that begin with
the bits of its number.  A bucket with too many entries is split by one more
bit, which doubles the directory.  A task owns each bucket's range and writes
its entries in key order; different texts with the same key follow each other.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlag.session import fresh_folder, written_copy

#: Entries that a bucket holds before it is split.
BUCKET_ENTRIES = 20_000


def normalized(text: Column | str) -> Column:
    """The text with A-Z lower-cased and all else unchanged; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` bits of ``key`` as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("key"), (64 - bits).cast("int")))


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Which bucket each key prefix belongs to, and the length of those prefixes in bits.

    ``entries`` has ``key`` (long).  The directory has ``slot`` (the prefix),
    ``depth`` (how many of its bits count) and ``bucket`` (those bits).  Its
    length is a fixed multiple of the number of buckets.
    """
    depth = max(0, (8 * entries.count() // bucket_entries).bit_length())
    slots = entries.groupBy(_prefix(depth).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(slot, {depth} - depth)"))
    full = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("n"))
    fits = full.where((F.col("n") <= bucket_entries) | (F.col("depth") == depth)).select("depth", "bucket")
    return (levels.select("slot", "depth", "bucket").join(fits, ["depth", "bucket"])
            .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("at"))
            .select("slot", "at.depth", "at.bucket")), depth


def build_index(docs: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of all distinct texts of ``docs`` to ``path`` and return it.

    Grouping by the text itself compares the bytes, and copies are combined
    before anything moves, so a text with very many copies is no burden.
    Columns: ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (the largest
    id) and ``group_size``.
    """
    text = normalized("text")
    entries = written_copy(
        docs.select("doc_id", text.alias("text")).groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries")
    directory, depth = bucket_directory(entries, bucket_entries)
    (entries.withColumn("slot", _prefix(depth)).join(directory, "slot").drop("slot")
     .repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "key", "text_sha256")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    id among equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text.  Null counts as empty text.  A row without an id is kept
    only if no row with an id has its text.  Repeated rows of one id are one
    document and fare alike.
    """
    index = build_index(docs, fresh_folder(docs.sparkSession, "text-index"))
    text = normalized("text")
    keys = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return (keys.join(index.drop("depth", "bucket"), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
