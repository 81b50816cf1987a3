"""Summaries, quantiles, histograms, box plots and density curves.

Exact quantiles are found from the counts per distinct value and their
running total (see ``ordering``), so no task ever holds more than one
bucket of distinct values; the approximate variant uses
``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readlag.operators.ordering import with_running_total


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """Linearly interpolated quantiles (position ``p (n - 1)``) of non-null values.

    Returns ``(n, values)``; values are None when ``n`` is 0.
    """
    counts = (df.select(F.col(column).cast("double").alias("v"))
              .filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    n = counts.agg(F.sum("c")).collect()[0][0] or 0
    if n == 0:
        return 0, [None] * len(probs)
    ranks = set()
    for p in probs:
        pos = p * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    cum = with_running_total(counts, "v", "c", "cum")
    picks = cum.agg(*[F.min(F.when(F.col("cum") > r, F.col("v"))).alias(f"r{r}")
                      for r in sorted(ranks)]).collect()[0]
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = picks[f"r{lo}"], picks[f"r{hi}"]
        out.append(a + (b - a) * (pos - lo))
    return n, out


SUMMARY_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("median", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()), T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType())])


def numeric_summary(df: DataFrame, column: str, stage: str) -> dict:
    """Rows (nulls included), mean, median, sample deviation, min and max."""
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(column).alias("mean"),
                 F.stddev_samp(column).alias("stddev"), F.min(column).alias("min"),
                 F.max(column).alias("max")).collect()[0]
    _, (median,) = exact_quantiles(df, column, [0.5])
    return {"stage": stage, "n_rows": int(row["n_rows"]),
            "mean": _f(row["mean"]), "median": _f(median), "stddev": _f(row["stddev"]),
            "min": _f(row["min"]), "max": _f(row["max"])}


def _f(v):
    return None if v is None else float(v)


def summaries_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], the last bin closed.

    Every bin appears; when min equals max one bin holds everything.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(column), F.max(column)).collect()[0]
    schema = "bin int, lo double, hi double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    if lo == hi:
        n = df.filter(F.col(column).isNotNull()).count()
        return spark.createDataFrame([(1, lo, hi, n)], schema)
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = (df.filter(x.isNotNull()).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi))
        .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_summary(df: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the number of outliers."""
    spark = df.sparkSession
    schema = ("q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, n_outliers bigint")
    n, (q1, med, q3) = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    if n == 0:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col(column).cast("double")
    row = df.agg(F.min(F.when(x >= lo_fence, x)).alias("lw"),
                 F.max(F.when(x <= hi_fence, x)).alias("uw")).collect()[0]
    outliers = df.filter((x < row["lw"]) | (x > row["uw"])).count()
    return spark.createDataFrame([(q1, med, q3, _f(row["lw"]), _f(row["uw"]), outliers)], schema)


# Beyond this many bandwidths the normal density underflows to exactly 0.0.
DENSITY_REACH = 40.0


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with bandwidth ``s * n^(-1/5)`` on an even grid.

    Each distinct value adds its weight only to the grid points within
    ``DENSITY_REACH`` bandwidths of it, where the kernel is not zero; the
    result is exact and the work is bounded per value, with no join.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    x = F.col(column).cast("double")
    stats = df.filter(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("s"),
        F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    n, s = stats["n"], stats["s"]
    if n is None or n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    g0, g1 = stats["lo"] - 3 * h, stats["hi"] + 3 * h
    step = (g1 - g0) / (points - 1)
    counts = df.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    first = F.greatest(F.lit(1), F.ceil((F.col("v") - DENSITY_REACH * h - g0) / step).cast("int") + 1)
    last = F.least(F.lit(points), F.floor((F.col("v") + DENSITY_REACH * h - g0) / step).cast("int") + 1)
    near = counts.select("v", "c", F.explode(F.sequence(first, last)).alias("point"))
    gx = F.lit(g0) + (F.col("point") - 1) * F.lit(step)
    z = (gx - F.col("v")) / F.lit(h)
    contrib = (near.groupBy("point")
               .agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("k")))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (grid.join(contrib, "point", "left")
            .select("point", (F.lit(g0) + (F.col("point") - 1) * F.lit(step)).alias("x"),
                    (F.coalesce("k", F.lit(0.0)) * F.lit(norm)).alias("density")))


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` picks: actual input values, rank error about n / accuracy."""
    spark = df.sparkSession
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")).collect()[0]
    values = row["q"]
    if values is None:
        return spark.createDataFrame([], "quantile double, value double")
    return spark.createDataFrame([(float(p), float(v)) for p, v in zip(probs, values)],
                                 "quantile double, value double")
