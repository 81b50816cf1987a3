"""The shelf log as an unbounded stream.

Both jobs read new files of the raw log as they arrive, keep their
progress in a checkpoint folder and use sinks that commit each micro-batch
once, so a stop and restart neither loses nor repeats rows.  No watermark
is set: a late row is still counted however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.operators.interactions import start_delay
from readlag.sources.ingest import interactions_from_raw
from readlag.sources.tables import RAW_INTERACTIONS_SCHEMA


def read_log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw shelf-log rows from the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(RAW_INTERACTIONS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_typed_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Append typed interactions to a Parquet table; returns the running query.

    The file sink records committed batches next to the data, so readers
    never see a batch twice.
    """
    typed = interactions_from_raw(read_log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (typed.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_user_delay_stats(spark: SparkSession, source_dir: str, result_dir: str,
                           checkpoint_dir: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep per-user row counts and mean start delay in a result table; returns the query.

    Running sums live in the streaming state store.  In update mode each
    micro-batch carries only the users it changed, with their new totals;
    they are written to the batch's own partition of ``result_dir``
    (``batch_id=<n>``, overwritten if the batch is replayed after a
    restart), so the work per batch follows the batch, not the number of
    readers.  ``read_user_delay_stats`` keeps each user's latest row.
    """
    typed = interactions_from_raw(read_log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    stats = (typed.withColumn("d", start_delay()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("total")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("user_id", F.col("n").cast("bigint"),
                      (F.col("total") / F.col("n")).alias("mean_time_to_start_seconds"))
         .write.mode("overwrite").parquet(f"{result_dir.rstrip('/')}/batch_id={batch_id}"))

    writer = (stats.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_user_delay_stats(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current per-user statistics: each user's row from the latest batch that changed it."""
    changes = spark.read.parquet(result_dir)
    latest = changes.groupBy("user_id").agg(
        F.max_by(F.struct("n", "mean_time_to_start_seconds"), "batch_id").alias("s"))
    return latest.select("user_id", F.col("s.n").alias("n"),
                         F.col("s.mean_time_to_start_seconds").alias("mean_time_to_start_seconds"))
