"""Streaming jobs over the raw shelf log, run until every file present has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readlag.operators.interactions import INTERACTION_COLUMNS
from readlag.session import fresh_folder, is_folder
from readlag.streaming.ingest import (read_user_delay_stats, start_typed_ingest,
                                      start_user_delay_stats)

RAW_LOG_FILE = "raw_interactions.parquet"


def _log_files(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """The folder to watch and the files in it: the log is one file or a folder of part files."""
    path = f"{base_dir.rstrip('/')}/{RAW_LOG_FILE}"
    return (path, "*.parquet") if is_folder(spark, path) else (base_dir, RAW_LOG_FILE)


def streaming_interaction_ingest(spark: SparkSession, base_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or fresh_folder(spark, "stream_ingest")
    folder, names = _log_files(spark, base_dir)
    q = start_typed_ingest(spark, folder, f"{work_dir}/interactions", f"{work_dir}/checkpoint", file_glob=names)
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/interactions").select(*INTERACTION_COLUMNS)


def streaming_user_delay_stats(spark: SparkSession, base_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or fresh_folder(spark, "stream_user_stats")
    folder, names = _log_files(spark, base_dir)
    q = start_user_delay_stats(spark, folder, f"{work_dir}/result", f"{work_dir}/checkpoint", file_glob=names)
    q.awaitTermination()
    return read_user_delay_stats(spark, f"{work_dir}/result")
