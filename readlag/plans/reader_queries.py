"""Reader and catalog jobs: language coverage, an exact user split and the share of books never started."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readlag.functions.dates import parse_event_time, seconds_between
from readlag.functions.values import ENGLISH_CODES, present
from readlag.operators import interactions as inter
from readlag.operators.ordering import with_global_index
from readlag.plans.catalog_queries import CLEAN_CATALOG_SQL, LENIENT_BOOKS_SQL
from readlag.plans.interaction_queries import CATALOG_INTERACTIONS_SQL, EVENT_TIMES_SQL, LATEST_VERSIONS_SQL, TYPED
from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder, written_copy


def accepted_language_coverage(spark: SparkSession, base_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Records, books, readings and readers behind each accepted language code, zeros included."""
    p = Pipeline(spark, base_dir)
    books = p.catalog.select("book_id", "language_code")
    read = p.restricted.join(books, "book_id")
    out = spark.createDataFrame([(c,) for c in sorted(set(ENGLISH_CODES if codes is None else codes))], "language_code string")
    for part in (p.books_lenient.groupBy("language_code").agg(F.count("*").alias("n_records")),
                 books.groupBy("language_code").agg(F.count("*").alias("n_books")),
                 read.groupBy("language_code").agg(F.count("*").alias("n_interactions"), F.count_distinct("user_id").alias("n_users"))):
        out = out.join(part, "language_code", "left")
    return out.fillna(0)


def exact_user_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Catalog interactions with an 80/10/10 split by exact user count, written one folder per split.

    Users stand in the order of a seeded hash.  The first tenth is test, the
    next validate; where the numbers don't divide, held-out users are rounded up.
    """
    rows = written_copy(Pipeline(spark, base_dir).restricted, "restricted")
    users = with_global_index(rows.select("user_id").distinct().withColumn("_hash", F.md5(F.concat(F.lit(f"{seed}:"), "user_id"))),
                              ["_hash", "user_id"])
    users = written_copy(users, "user-order")
    held_out = -(-users.count() // 5)
    split = F.when(F.col("position") < -(-held_out // 2), "test").when(F.col("position") < held_out, "validate").otherwise("train")
    out = fresh_folder(spark, "exact_splits")
    rows.join(users.select("user_id", split.alias("split")), "user_id").write.partitionBy("split").parquet(out)
    # The schema is given because a folder without rows has none.
    return spark.read.schema(rows.withColumn("split", F.lit("")).schema).parquet(out).select(*TYPED, "split")


def unstarted_share_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of shelved books still unstarted after each number of days (a Kaplan-Meier curve).

    Books never started count as waiting until the log's latest update, which
    delay averages leave out.
    """
    raw = Pipeline(spark, base_dir).raw_interactions
    end = raw.agg(F.max(parse_event_time("date_updated"))).first()[0] or dt.datetime.min
    records = inter.latest_versions(raw).select(
        parse_event_time("date_added").alias("added"), parse_event_time("started_at").alias("started"),
        (~F.coalesce(present("started_at"), F.lit(False)) & ~F.coalesce(present("read_at"), F.lit(False))).alias("waiting"))
    started = F.col("started") > F.col("added")
    until = F.when(started, F.col("started")).when(F.col("waiting"), F.lit(end.isoformat(" ")).cast("timestamp_ntz"))
    waits = (records.select(F.coalesce(started, F.lit(False)).alias("started"), seconds_between("added", until).alias("seconds"))
             .where("seconds >= 0").groupBy(F.floor(F.col("seconds") / 86400).cast("int").alias("day"))
             .agg(F.count("*").alias("n"), F.count_if("started").alias("n_started")))
    # One row per day of the log from here on, so a window over all of them is small.
    at_risk = waits.withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("day")))).where("n_started > 0")
    left = F.product(1 - F.col("n_started") / F.col("n_at_risk")).over(Window.orderBy("day"))
    return at_risk.select("day", "n_at_risk", "n_started", left.alias("share_unstarted"))


# Reference SQL (DuckDB dialect) over the raw input tables.

ACCEPTED_LANGUAGE_COVERAGE_SQL = f"""
WITH codes AS (SELECT * FROM (VALUES ('eng'), ('en-US'), ('en-GB'), ('en-CA')) t(language_code)),
books AS ({CLEAN_CATALOG_SQL}),
read AS (SELECT r.user_id, b.language_code FROM ({CATALOG_INTERACTIONS_SQL}) r JOIN books b ON b.book_id = r.book_id)
SELECT language_code,
       (SELECT count(*) FROM ({LENIENT_BOOKS_SQL}) l WHERE l.language_code = c.language_code) AS n_records,
       (SELECT count(*) FROM books b WHERE b.language_code = c.language_code) AS n_books,
       (SELECT count(*) FROM read r WHERE r.language_code = c.language_code) AS n_interactions,
       (SELECT count(DISTINCT user_id) FROM read r WHERE r.language_code = c.language_code) AS n_users
FROM codes c
"""

EXACT_USER_SPLIT_SQL = f"""
WITH rows AS ({CATALOG_INTERACTIONS_SQL}),
users AS (SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS place,
                 ceil(count(*) OVER () / 5.0) AS held_out
          FROM (SELECT DISTINCT user_id FROM rows) u)
SELECT r.*, CASE WHEN place <= ceil(held_out / 2.0) THEN 'test' WHEN place <= held_out THEN 'validate' ELSE 'train' END AS split
FROM rows r JOIN users ON users.user_id = r.user_id
"""

UNSTARTED_SHARE_CURVE_SQL = f"""
WITH times AS (SELECT DISTINCT * FROM ({EVENT_TIMES_SQL.replace("SELECT review_id,", "SELECT date_added AS a, started_at AS s,")}) t),
records AS (
  SELECT ta.date_added AS added, ts.started_at AS started, coalesce(l.started_at, '') = '' AND coalesce(l.read_at, '') = '' AS waiting
  FROM ({LATEST_VERSIONS_SQL}) l
  JOIN (SELECT DISTINCT a, date_added FROM times) ta ON ta.a = l.date_added
  LEFT JOIN (SELECT DISTINCT s, started_at FROM times) ts ON ts.s = l.started_at),
waits AS (
  SELECT started > added AS started, CAST(floor(seconds / 86400) AS INT) AS day FROM (
    SELECT *, epoch(CASE WHEN started > added THEN started WHEN waiting THEN (SELECT max(date_updated) FROM times) END) - epoch(added) AS seconds
    FROM records) r WHERE seconds >= 0),
days AS (
  SELECT d.day, (SELECT count(*) FROM waits w WHERE w.day >= d.day) AS n_at_risk, d.n_started
  FROM (SELECT day, count(*) AS n_started FROM waits WHERE started GROUP BY day) d)
SELECT day, n_at_risk, n_started,
       (SELECT product(1 - e.n_started / e.n_at_risk) FROM days e WHERE e.day <= d.day) AS share_unstarted
FROM days d
"""
