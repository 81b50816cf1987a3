"""Shelf-log jobs: ingest, durations, restriction, splits and delay profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from readlag.functions.splitting import SPLITS
from readlag.operators import interactions as inter
from readlag.operators import stats
from readlag.plans.catalog_queries import CLEAN_CATALOG_SQL
from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder
from readlag.sources import ingest
from readlag.sources.reports import report_counts

TYPED = inter.INTERACTION_COLUMNS


def standardize_event_times(spark: SparkSession, base_dir: str, offsets: str = "negative") -> DataFrame:
    return ingest.standardize_event_times(Pipeline(spark, base_dir).raw_interactions, offsets)


def ingest_interactions_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed finished interactions, written as a table; reports rows read, kept and dropped."""
    out = fresh_folder(spark, "interactions")
    report = ingest.write_interactions(Pipeline(spark, base_dir).raw_interactions, out)
    report_counts(spark, "ingest_interactions_strict", out, report.counts)
    return spark.read.parquet(out).select(*TYPED)


def interaction_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    d = inter.with_durations(Pipeline(spark, base_dir).interactions)
    return d.select("review_id", "user_id", "book_id", "time_to_start_seconds",
                    "time_to_read_seconds")


def delay_band_rows(spark: SparkSession, base_dir: str, preset: str = "positive") -> DataFrame:
    d = inter.with_durations(Pipeline(spark, base_dir).interactions)
    return (d.filter(inter.delay_condition(preset))
            .select("review_id", "user_id", "book_id", "time_to_start_seconds"))


def near_day_boundary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = inter.near_threshold_rows(Pipeline(spark, base_dir).restricted)
    return rows.select("review_id", "user_id", "book_id", "date_added", "started_at",
                       "time_to_start_seconds")


def restrict_interactions_to_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog-restricted interactions, written as a table."""
    out = fresh_folder(spark, "restricted")
    Pipeline(spark, base_dir).restricted.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*TYPED)


def split_interactions_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restricted interactions with their user's split, written one folder per split; reports users and rows of each."""
    p = Pipeline(spark, base_dir)
    found = {r["split"]: r for r in inter.split_counts(p.splits).collect()}
    report_counts(spark, "split_interactions_by_user", f"{p.folder}/splits",
                  {f"{split}_{unit}": found[split][f"n_{unit}"] if split in found else 0 for split in SPLITS for unit in ("users", "rows")})
    return p.splits.select(*TYPED, "split")


def interaction_summary(spark: SparkSession, base_dir: str, approx: bool = False) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return (inter.interaction_summary(p.interactions, "ingested", approx)
            .unionByName(inter.interaction_summary(p.restricted, "restricted", approx)))


def approx_interaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return interaction_summary(spark, base_dir, approx=True)


def user_activity_counts(spark: SparkSession, base_dir: str, below: int | None = None) -> DataFrame:
    return inter.user_activity(Pipeline(spark, base_dir).raw_interactions, below)


def user_mean_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return inter.user_mean_durations(inter.with_durations(Pipeline(spark, base_dir).interactions))


def split_mean_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return inter.split_mean_delay(Pipeline(spark, base_dir).splits)


def interaction_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    order = ["date_added", "review_id", "user_id", "book_id", "read_at", "started_at"]
    top = inter.preview(Pipeline(spark, base_dir).interactions, order, n)
    return top.select(F.col("row_number").cast("int"), *TYPED)


def user_mean_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = inter.add_user_mean(Pipeline(spark, base_dir).labels)
    return rows.select("review_id", "user_id", "book_id", "split",
                       F.col("time_to_start_seconds").cast("double"),
                       "user_avg_time_to_start", "user_avg_excluding_self")


def user_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    return inter.user_histories(Pipeline(spark, base_dir).labels)


def deduplicate_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every raw record version into a keyed table; latest version wins.

    Reports records inserted, and those of them that a later version replaced.
    """
    out = fresh_folder(spark, "latest_versions")
    seen = Observation("versions")
    (inter.latest_versions(Pipeline(spark, base_dir).raw_interactions, "replaced")
     .observe(seen, F.count("*").alias("inserted"), F.count_if("replaced").alias("replaced")).write.parquet(out))
    report_counts(spark, "deduplicate_interactions", out, seen.get)
    return spark.read.parquet(out).select(*inter.RAW_COLUMNS)


def backlog_at_shelving(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many books each reader had waiting at every shelving."""
    return inter.backlog_at_shelving(inter.latest_versions(Pipeline(spark, base_dir).raw_interactions))


def year_band_days(p: Pipeline) -> DataFrame:
    """Start delays of catalog interactions from one day to one year, in days."""
    return year_band_rows(p).select("days")


def delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    days = year_band_days(Pipeline(spark, base_dir)).cache()
    row = days.agg(F.count(F.lit(1)).alias("n"), F.avg("days").alias("m"),
                   F.stddev_pop("days").alias("s")).collect()[0]
    _, (median,) = stats.exact_quantiles(days, "days", [0.5])
    return spark.createDataFrame([(row["n"], row["m"], row["s"], median)],
                                 "n bigint, mean_days double, stddev_days double, median_days double")


APPROX_PROBS = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_delay_quantiles(spark: SparkSession, base_dir: str,
                           probs: list[float] | None = None) -> DataFrame:
    return stats.approx_quantiles(year_band_days(Pipeline(spark, base_dir)), "days",
                                  probs or APPROX_PROBS)


def delay_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    return stats.histogram(year_band_days(Pipeline(spark, base_dir)), "days", bins)


def delay_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.box_summary(year_band_days(Pipeline(spark, base_dir)).cache(), "days")


def delay_density_curve(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    return stats.density_curve(year_band_days(Pipeline(spark, base_dir)), "days", points)


def user_bookshelf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct catalog books with title, language and interaction count."""
    p = Pipeline(spark, base_dir)
    pairs = p.restricted.groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).alias("n_interactions"))
    return (pairs.join(p.catalog.select("book_id", "title", "language_code"), "book_id")
            .select("user_id", "book_id", "title", "language_code", "n_interactions"))


# Reference SQL (DuckDB dialect) over the raw input tables, stating what the
# shelf-log jobs above return.  The tests run both and compare the rows.

def event_time_sql(column: str) -> str:
    """``Www Mmm dd HH:MM:SS -hhmm yyyy`` anywhere in the text, as wall-clock time."""
    m = (f"regexp_extract({column}, '[\\pL\\pN_]{{3}} [\\pL\\pN_]{{3}} [0-9]{{2}} "
         f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} -[0-9]{{4}} [0-9]{{4}}', 0)")
    stamp = (f"try_strptime(substr({m}, 5, 3) || ' ' || substr({m}, 9, 2) || ' ' || "
             f"substr({m}, 12, 8) || ' ' || substr({m}, 27, 4), '%b %d %H:%M:%S %Y')")
    return (f"(CASE WHEN {m} <> '' AND CAST(substr({m}, 27, 4) AS INT) BETWEEN 1678 AND 2261 "
            f"THEN {stamp} END)")


EVENT_TIMES_SQL = f"""
SELECT review_id, {event_time_sql('date_added')} AS date_added,
       {event_time_sql('read_at')} AS read_at, {event_time_sql('started_at')} AS started_at,
       {event_time_sql('date_updated')} AS date_updated
FROM raw_interactions
"""

STRICT_INTERACTIONS_SQL = f"""
SELECT review_id, user_id, book_id, date_added, read_at, started_at FROM (
  SELECT review_id, user_id,
         CASE WHEN regexp_full_match(book_id, '[0-9]+') THEN try_cast(book_id AS BIGINT) END
           AS book_id,
         {event_time_sql('date_added')} AS date_added, {event_time_sql('read_at')} AS read_at,
         {event_time_sql('started_at')} AS started_at
  FROM raw_interactions
  WHERE coalesce(user_id, '') <> '' AND coalesce(book_id, '') <> ''
    AND coalesce(date_added, '') <> '' AND coalesce(read_at, '') <> ''
    AND coalesce(started_at, '') <> '') t
WHERE book_id IS NOT NULL AND date_added IS NOT NULL AND read_at IS NOT NULL
  AND started_at IS NOT NULL
"""

INTERACTION_DURATIONS_SQL = f"""
SELECT review_id, user_id, book_id,
       CAST(epoch(started_at) - epoch(date_added) AS BIGINT) AS time_to_start_seconds,
       CAST(epoch(read_at) - epoch(started_at) AS BIGINT) AS time_to_read_seconds
FROM ({STRICT_INTERACTIONS_SQL}) s
"""

POSITIVE_DELAY_ROWS_SQL = f"""
SELECT review_id, user_id, book_id, time_to_start_seconds
FROM ({INTERACTION_DURATIONS_SQL}) d WHERE time_to_start_seconds > 0
"""

CATALOG_INTERACTIONS_SQL = f"""
SELECT * FROM ({STRICT_INTERACTIONS_SQL}) s
WHERE date_added IS NOT NULL AND started_at IS NOT NULL
  AND book_id IN (SELECT book_id FROM ({CLEAN_CATALOG_SQL}) c)
"""

NEAR_DAY_BOUNDARY_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, book_id, date_added, started_at,
         CAST(epoch(started_at) - epoch(date_added) AS BIGINT) AS time_to_start_seconds
  FROM ({CATALOG_INTERACTIONS_SQL}) r) d
WHERE time_to_start_seconds > 86400 AND time_to_start_seconds < 90000
"""

USER_SPLITS_SQL = f"""
SELECT *, CASE WHEN b < 8 THEN 'train' WHEN b = 8 THEN 'validate' ELSE 'test' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('42:' || user_id), 1, 8)) AS UBIGINT) % 10 AS b
      FROM ({CATALOG_INTERACTIONS_SQL}) r) t
"""

SPLIT_INTERACTIONS_SQL = f"""
SELECT review_id, user_id, book_id, date_added, read_at, started_at, split
FROM ({USER_SPLITS_SQL}) s
"""

INTERACTION_SUMMARY_SQL = f"""
SELECT 'ingested' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN count(*) / count(DISTINCT user_id) END AS rows_per_user
FROM ({STRICT_INTERACTIONS_SQL}) s
UNION ALL
SELECT 'restricted', count(*), count(DISTINCT user_id), count(DISTINCT book_id),
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END
FROM ({CATALOG_INTERACTIONS_SQL}) r
"""

USER_ACTIVITY_COUNTS_SQL = f"""
SELECT user_id, count(*) AS n_rows, count({event_time_sql('date_added')}) AS n_date_added,
       count({event_time_sql('started_at')}) AS n_started_at,
       count({event_time_sql('read_at')}) AS n_read_at
FROM raw_interactions GROUP BY user_id
"""

USER_MEAN_DURATIONS_SQL = f"""
SELECT user_id, count(*) AS n_rows, avg(time_to_start_seconds) AS mean_time_to_start_seconds,
       avg(time_to_read_seconds) AS mean_time_to_read_seconds
FROM ({INTERACTION_DURATIONS_SQL}) d GROUP BY user_id
"""

SPLIT_MEAN_DELAY_SQL = f"""
SELECT split, count(*) AS n_users, avg(user_mean) AS mean_user_delay_seconds FROM (
  SELECT split, user_id, avg(epoch(started_at) - epoch(date_added)) AS user_mean
  FROM ({USER_SPLITS_SQL}) s GROUP BY split, user_id) u
GROUP BY split
"""

INTERACTION_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date_added, review_id, user_id, book_id, read_at,
                                        started_at) AS INT) AS row_number,
       review_id, user_id, book_id, date_added, read_at, started_at
FROM ({STRICT_INTERACTIONS_SQL}) s
ORDER BY row_number LIMIT 20
"""

LABEL_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(epoch(started_at) - epoch(date_added) AS DOUBLE) AS time_to_start_seconds
  FROM ({USER_SPLITS_SQL}) s) t
WHERE time_to_start_seconds > 0
"""

USER_MEAN_DELAY_SQL = f"""
SELECT review_id, user_id, book_id, split, time_to_start_seconds,
       avg(time_to_start_seconds) OVER w AS user_avg_time_to_start,
       CASE WHEN count(*) OVER w > 1
            THEN (sum(time_to_start_seconds) OVER w - time_to_start_seconds)
                 / (count(*) OVER w - 1) END AS user_avg_excluding_self
FROM ({LABEL_ROWS_SQL}) l
WINDOW w AS (PARTITION BY user_id, split)
"""

USER_HISTORIES_SQL = f"""
SELECT split, user_id, list_sort(list(book_id)) AS book_ids, count(*) AS n_books,
       count(DISTINCT book_id) AS n_distinct_books
FROM ({LABEL_ROWS_SQL}) l GROUP BY split, user_id
"""

LATEST_VERSIONS_SQL = f"""
SELECT review_id, user_id, book_id, date_added, read_at, started_at, date_updated FROM (
  SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY {event_time_sql('date_updated')} DESC NULLS LAST, date_added DESC NULLS LAST,
               read_at DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC,
               book_id DESC, date_updated DESC) AS rank
  FROM (SELECT DISTINCT * FROM raw_interactions) d) r
WHERE rank = 1
"""

PENDING_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, {event_time_sql('date_added')} AS date_added,
         CASE WHEN regexp_full_match(book_id, '[0-9]+') THEN try_cast(book_id AS BIGINT) END AS book_id
  FROM ({LATEST_VERSIONS_SQL}) v
  WHERE coalesce(started_at, '') = '' AND coalesce(read_at, '') = '') p
WHERE book_id IS NOT NULL AND date_added IS NOT NULL
"""

BACKLOG_AT_SHELVING_SQL = f"""
WITH times AS (
  SELECT review_id, user_id, book_id, {event_time_sql('date_added')} AS date_added,
         {event_time_sql('started_at')} AS started, {event_time_sql('read_at')} AS finished, started_at, read_at
  FROM ({LATEST_VERSIONS_SQL}) v),
records AS (
  SELECT *, least(started, finished) AS ended FROM times
  WHERE date_added IS NOT NULL AND (started IS NOT NULL OR coalesce(started_at, '') = '')
    AND (finished IS NOT NULL OR coalesce(read_at, '') = ''))
SELECT r.review_id, r.user_id, r.book_id, r.date_added, count(o.review_id) AS n_waiting,
       CAST(epoch(any_value(r.started)) - epoch(r.date_added) AS BIGINT) AS time_to_start_seconds
FROM records r LEFT JOIN records o
  ON o.user_id = r.user_id AND o.date_added < r.date_added AND (o.ended IS NULL OR o.ended > r.date_added)
GROUP BY r.review_id, r.user_id, r.book_id, r.date_added
"""

YEAR_BAND_DAYS_SQL = f"""
SELECT (epoch(started_at) - epoch(date_added)) / 86400.0 AS days
FROM ({CATALOG_INTERACTIONS_SQL}) r
WHERE epoch(started_at) - epoch(date_added) BETWEEN 86400 AND 31536000
"""

DELAY_SUMMARY_SQL = f"""
SELECT count(*) AS n, avg(days) AS mean_days, stddev_pop(days) AS stddev_days,
       median(days) AS median_days
FROM ({YEAR_BAND_DAYS_SQL}) d
"""

USER_BOOKSHELF_SQL = f"""
SELECT r.user_id, r.book_id, c.title, c.language_code, count(*) AS n_interactions
FROM ({CATALOG_INTERACTIONS_SQL}) r JOIN ({CLEAN_CATALOG_SQL}) c ON r.book_id = c.book_id
GROUP BY r.user_id, r.book_id, c.title, c.language_code
"""

DELAY_HISTOGRAM_SQL = f"""
WITH d AS ({YEAR_BAND_DAYS_SQL}),
r AS (SELECT min(days) AS lo, max(days) AS hi, (max(days) - min(days)) / 30 AS width FROM d),
bins AS (SELECT CAST(b AS INT) AS bin FROM range(1, 31) t(b), r
         WHERE r.lo IS NOT NULL AND (r.hi > r.lo OR b = 1)),
counted AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                        ELSE least(CAST(floor((d.days - r.lo) / r.width) AS INT) + 1, 30) END
                     AS bin, count(*) AS n
            FROM d, r GROUP BY 1)
SELECT bins.bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (bins.bin - 1) * r.width END AS lo,
       CASE WHEN r.hi = r.lo OR bins.bin = 30 THEN r.hi ELSE r.lo + bins.bin * r.width END AS hi,
       coalesce(counted.n, 0) AS n
FROM bins CROSS JOIN r LEFT JOIN counted ON counted.bin = bins.bin
"""

DELAY_BOX_SUMMARY_SQL = f"""
WITH d AS ({YEAR_BAND_DAYS_SQL}),
q AS (SELECT quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median,
             quantile_cont(days, 0.75) AS q3 FROM d),
w AS (SELECT q.*, (SELECT min(days) FROM d WHERE days >= q.q1 - 1.5 * (q.q3 - q.q1))
                    AS lower_whisker,
             (SELECT max(days) FROM d WHERE days <= q.q3 + 1.5 * (q.q3 - q.q1))
               AS upper_whisker FROM q)
SELECT q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM d WHERE days < w.lower_whisker OR days > w.upper_whisker)
         AS n_outliers
FROM w
"""

DELAY_DENSITY_CURVE_SQL = f"""
WITH d AS ({YEAR_BAND_DAYS_SQL}),
s AS (SELECT count(*) AS n, min(days) AS lo, max(days) AS hi,
             stddev_samp(days) * pow(count(*), -0.2) AS h FROM d),
grid AS (SELECT CAST(p AS INT) AS point,
                (s.lo - 3 * s.h) + (p - 1) * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS x
         FROM range(1, 201) t(p), s WHERE s.n >= 2 AND s.h > 0)
SELECT grid.point, grid.x,
       avg(exp(-0.5 * ((grid.x - d.days) / s.h) ^ 2) / sqrt(2 * pi())) / s.h AS density
FROM grid, d, s GROUP BY grid.point, grid.x, s.h
"""

STREAMING_USER_DELAY_STATS_SQL = f"""
SELECT user_id, count(*) AS n, avg(time_to_start_seconds) AS mean_time_to_start_seconds
FROM ({INTERACTION_DURATIONS_SQL}) d GROUP BY user_id
"""


def year_band_rows(p: Pipeline) -> DataFrame:
    """Catalog interactions with a start delay from one day to one year, with ``days``."""
    d = p.restricted.withColumn("d", inter.start_delay())
    return (d.filter(F.col("d").between(inter.DAY_SECONDS, inter.YEAR_SECONDS))
            .withColumn("days", F.col("d") / 86400.0))


def _delay_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("days").alias("mean_days"),
        F.stddev_pop("days").alias("stddev_days"), F.min("days").alias("min_days"),
        F.max("days").alias("max_days"))


def user_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reader: count, mean, population deviation, minimum and maximum of the
    one-day-to-one-year start delays, in days (partial aggregates run map-side,
    so a reader with a large share of the log costs no single task more)."""
    return _delay_profile(year_band_rows(Pipeline(spark, base_dir)), ["user_id"])


def language_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog language code: the same delay profile, the language feature's signal alone."""
    p = Pipeline(spark, base_dir)
    rows = year_band_rows(p).join(p.catalog.select("book_id", "language_code"), "book_id")
    return _delay_profile(rows, ["language_code"])


YEAR_BAND_ROWS_SQL = f"""
SELECT user_id, book_id, (epoch(started_at) - epoch(date_added)) / 86400.0 AS days
FROM ({CATALOG_INTERACTIONS_SQL}) r
WHERE epoch(started_at) - epoch(date_added) BETWEEN 86400 AND 31536000
"""

USER_DELAY_PROFILE_SQL = f"""
SELECT user_id, count(*) AS n, avg(days) AS mean_days, stddev_pop(days) AS stddev_days,
       min(days) AS min_days, max(days) AS max_days
FROM ({YEAR_BAND_ROWS_SQL}) d GROUP BY user_id
"""

LANGUAGE_DELAY_SUMMARY_SQL = f"""
SELECT c.language_code, count(*) AS n, avg(days) AS mean_days, stddev_pop(days) AS stddev_days,
       min(days) AS min_days, max(days) AS max_days
FROM ({YEAR_BAND_ROWS_SQL}) d JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = d.book_id
GROUP BY c.language_code
"""


def user_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per reader: approximate quartiles of the one-day-to-one-year delays, in days.

    Each reader's values go into a bounded quantile sketch that merges
    map-side, so a reader holding a large share of the log never sends all
    of its values to one task.  Each reported value is one of the reader's
    delays, with a rank error of about ``n / accuracy``.
    """
    rows = year_band_rows(Pipeline(spark, base_dir))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("user_id", "n", F.col("q")[0].alias("q1_days"),
                    F.col("q")[1].alias("median_days"), F.col("q")[2].alias("q3_days")))
