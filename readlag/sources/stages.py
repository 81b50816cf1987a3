"""Costly stages written once and reused when complete.

Every attempt to build a stage writes to a new folder inside the stage's own.
An attempt is complete when its folder holds the ``_SUCCESS`` marker that
Spark's commit protocol writes after all output is in place; others are never
read, so a job that was stopped, or two that build the same stage at once, do
no harm.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import readlag
from readlag.session import folders_in, lasting_root, path_exists

MARKER = "_SUCCESS"


def stage_folder(spark: SparkSession, name: str, inputs: list[str], *settings: object) -> str:
    """A folder for a stage, named by what its result depends on.

    Those are the input files' names, sizes and times, the settings and the
    library's version.  The same inputs give the same folder in a later
    session too, if ``spark.checkpoint.dir`` is the same.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(inputs)
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    digest = hashlib.sha256(repr((readlag.__version__, *state, *settings)).encode()).hexdigest()
    return f"{lasting_root(spark)}/readlag-stages/{name}-{digest[:20]}"


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder of a complete attempt, or None."""
    return next((folder for folder in folders_in(spark, path) if path_exists(spark, f"{folder}/{MARKER}")), None)


def materialize_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                      reuse: bool = True, partition_by: list[str] | None = None,
                      log: list | None = None) -> DataFrame:
    """Return the stage at ``path``, building and writing it first unless complete."""
    found = finished_attempt(spark, path) if reuse else None
    if log is not None:
        log.append(("reused" if found else "built", path))
    if not found:
        found = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        build().write.partitionBy(*partition_by or []).parquet(found)
    return spark.read.parquet(found)
