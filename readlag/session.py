"""Session settings and shared folders.

Jobs that cut lineage or write intermediate tables need a folder every
executor can reach.  That folder is the cluster's ``spark.checkpoint.dir``;
only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library wants: adaptive execution re-plans joins
# from runtime sizes, splits skewed shuffle partitions and coalesces small
# ones; time stamps stay zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "readlag",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    Uses the checkpoint folder the session already has, then the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with
    neither gets a fresh private folder; on a cluster that is an error,
    because executors on other machines could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="readlag-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for what later sessions may use too; Spark gives each session its own checkpoint folder inside it."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/readlag-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` by name; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    Used for stages many jobs read: later plans start from a columnar scan
    with column pruning and filter pushdown instead of the whole lineage, and
    the copy survives the loss of an executor.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
