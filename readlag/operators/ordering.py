"""Global positions and running totals without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, the rows are stored once, dealt into ranges of the sort key, and
stored again with the number of their range.  Each range is ranked on its
own, and the sizes of the ranges before it give its offset.  Rows with equal
keys share a range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlag.session import written_copy

ROWS_PER_RANGE = 200_000


def _in_ranges(df: DataFrame, keys: list[str], size: Column, rows_per_range: int) -> DataFrame:
    """``df`` with ``_range``, its place in key order, and ``_before``, the total ``size`` of all ranges before it."""
    stored = written_copy(df, "unordered")
    ranges = max(1, math.ceil(stored.count() / rows_per_range))
    dealt = written_copy(stored.repartitionByRange(ranges, *keys).withColumn("_range", F.spark_partition_id()), "ordered")
    totals = dealt.groupBy("_range").agg(size.alias("_size"))
    upto = F.sum("_size").over(Window.orderBy("_range"))  # one row per range
    return dealt.join(totals.select("_range", (upto - F.col("_size")).alias("_before")), "_range")


def with_global_index(df: DataFrame, keys: list[str], name: str = "position", start: int = 0,
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add a dense position (``start``, ``start + 1``, ...) in ascending ``keys`` order."""
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    return (_in_ranges(df, keys, F.count("*"), rows_per_range)
            .withColumn(name, F.col("_before") + place - 1 + F.lit(start)).select(*df.columns, name))


def with_running_total(df: DataFrame, key: str, weight: str, name: str = "running",
                       rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the cumulative sum of ``weight`` over rows ordered by a unique ``key``."""
    inside = F.sum(weight).over(Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_in_ranges(df, [key], F.coalesce(F.sum(weight), F.lit(0)), rows_per_range)
            .withColumn(name, F.col("_before") + inside).select(*df.columns, name))
