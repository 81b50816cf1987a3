"""Streaming jobs stopped and restarted between arriving files give the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from readlag.plans import interaction_queries as iq
from readlag.streaming.ingest import (read_user_delay_stats, start_typed_ingest,
                                      start_user_delay_stats)
from sqlcheck import assert_same_rows, duck


def _write_slices(base_dir: str, folder: str, slices: range, n_slices: int = 3) -> None:
    table = pq.read_table(os.path.join(base_dir, "raw_interactions.parquet"))
    size = -(-table.num_rows // n_slices)
    for i in slices:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"log-{i}.parquet"))


def test_restarted_streams_match_batch_results(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="readlag-stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    for arriving in (range(0, 2), range(2, 3)):
        _write_slices(odd_dir, source, arriving)
        start_typed_ingest(spark, source, f"{work}/typed", f"{work}/typed-ckpt",
                           max_files_per_trigger=1).awaitTermination()
        start_user_delay_stats(spark, source, f"{work}/stats", f"{work}/stats-ckpt",
                               max_files_per_trigger=1).awaitTermination()
    con = duck(odd_dir)
    assert_same_rows(spark.read.parquet(f"{work}/typed"), con, iq.STRICT_INTERACTIONS_SQL)
    assert_same_rows(read_user_delay_stats(spark, f"{work}/stats"), con,
                     iq.STREAMING_USER_DELAY_STATS_SQL, digits=6)
