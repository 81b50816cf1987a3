"""A table of records by id that is kept up to date by adding only what changed.

The table is a folder of change sets.  Each holds the records that one delivery
added, updated or removed; a record is what its latest change says.
Nothing written before is touched, and applying the same changes again has no
effect, so a job that stopped half-way can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.session import path_exists

CHANGES = ("added", "updated", "removed")


def changed_records(old: DataFrame, new: DataFrame, key: str = "review_id") -> DataFrame:
    """The records that differ between two tables with one row per ``key`` and the same columns.

    Returns ``key``, ``change`` (one of ``CHANGES``), ``changed_columns`` (in
    alphabetical order, empty unless the record was updated) and the other columns as in
    ``new``, for removed records as in ``old``.  Null and empty text differ.
    """
    columns = [c for c in new.columns if c != key]
    side = lambda df, name: df.select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))
    # Plain equality lets Spark join tables that are already grouped by the key as they lie; it leaves out null keys.
    pairs = lambda part, same: side(old.where(part), "old").join(side(new.where(part), "new"), same, "full")
    both = pairs(F.col(key).isNotNull(), F.col("old_key") == F.col("new_key")).union(
        pairs(F.col(key).isNull(), F.col("old_key").eqNullSafe(F.col("new_key"))))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "updated")
    nothing = F.array().cast("array<string>")
    return (both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"),
                        F.when(change == "updated", differing).otherwise(nothing).alias("changed_columns"), F.coalesce("new", "old").alias("_record"))
            .where("change is not null").select(key, "change", "changed_columns", "_record.*"))


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Add ``changes``, as :func:`changed_records` returns them, to the table at ``path``; the first ones create it."""
    last = spark.read.parquet(path).agg(F.max("delivery")).first()[0] if path_exists(spark, path) else None
    rows = changes.drop("changed_columns").withColumn("delivery", F.lit(0 if last is None else last + 1).cast("long"))
    rows.write.mode("append").parquet(path)


def stored_records(spark: SparkSession, path: str, key: str = "review_id") -> DataFrame:
    """The table at ``path`` as it is now, one row per ``key``."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in (key, "change", "delivery")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct("change", *columns), "delivery").alias("_record"))
    return latest.where("_record.change != 'removed'").select(key, *(f"_record.{c}" for c in columns))
