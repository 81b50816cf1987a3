"""Counts that jobs report, such as rows read and dropped, kept in one table.

Each run appends its counts after its data is written, so a report exists only
for output that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.session import lasting_root

COUNTS = "job string, output string, step string, n long"


def _folder(spark: SparkSession) -> str:
    return f"{lasting_root(spark)}/readlag-reports"


def report_counts(spark: SparkSession, job: str, output: str, counts: dict[str, int]) -> None:
    """Store the counts of one run of ``job``, which wrote to ``output``."""
    rows = [(job, output, step, int(n)) for step, n in counts.items()]
    (spark.createDataFrame(rows, COUNTS).coalesce(1).withColumn("reported_at", F.current_timestamp())
     .write.mode("append").parquet(_folder(spark)))


def reported_counts(spark: SparkSession, job: str | None = None) -> DataFrame:
    """``job``, ``output``, ``step``, ``n`` and ``reported_at`` of all runs, or of those of one job."""
    found = spark.read.schema(f"{COUNTS}, reported_at timestamp").parquet(_folder(spark))
    return found if job is None else found.where(F.col("job") == job)
