"""Feature jobs: history similarity, model tables, staged builds and the preparation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.operators import catalog as cat
from readlag.operators import features as feat
from readlag.operators import histories
from readlag.operators import losses
from readlag.operators import interactions as inter
from readlag.operators import similarity as sim
from readlag.operators import text, tfidf
from readlag.operators import vectors as vec
from readlag.plans.catalog_queries import CLEAN_CATALOG_SQL
from readlag.plans.interaction_queries import LABEL_ROWS_SQL, PENDING_RECORDS_SQL, SPLIT_INTERACTIONS_SQL, event_time_sql
from readlag.plans.pipeline import Pipeline
from readlag.plans.text_queries import (ENCODED_SEQUENCES_SQL, NORMALIZED_DESCRIPTIONS_SQL,
                                        TFIDF_VECTORS_SQL, WHITESPACE_TOKENS_SQL)
from readlag.session import fresh_folder
from readlag.sources import ingest
from readlag.sources.reports import report_counts
from readlag.sources.stages import materialize_stage

TFIDF_FEATURES = ["review_id", "user_id", "book_id", "split", "time_to_start_seconds",
                  "language_code", "num_pages", "tfidf_similarity", "user_avg_time_to_start"]
DENSE_FEATURES = [c if c != "tfidf_similarity" else "dense_similarity" for c in TFIDF_FEATURES]


def history_similarity_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    rows = sim.history_similarity_sparse(p.labels, p.packed_vectors, "tfidf_similarity")
    return rows.select("review_id", "user_id", "book_id", "split", "tfidf_similarity",
                       "sim_excluding_self")


def features_known_at_shelving(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each reader's earlier waits told about a book when it was shelved, for models judged as they would be used."""
    p = Pipeline(spark, base_dir)
    rows = sim.known_at_shelving(p.labels, p.packed_vectors)
    return rows.select("review_id", "user_id", "book_id", "split", "date_added", F.col("time_to_start_seconds").cast("double"),
                       "n_prior", "prior_mean_delay_seconds", "prior_similarity")


def history_similarity_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    rows = sim.history_similarity_dense(p.labels, p.pooled, vec.VECTOR_DIM, "dense_similarity")
    return rows.select("review_id", "user_id", "book_id", "split", "dense_similarity",
                       "sim_excluding_self")


def build_feature_stages(spark: SparkSession, base_dir: str, root: str,
                         log: list | None = None) -> DataFrame:
    """The TF-IDF feature table built in stages under ``root``, each reused when complete.

    Stages: typed interactions, cleaned catalog, split interactions, term
    table, book vectors and the feature table (partitioned by split).
    """
    p = Pipeline(spark, base_dir)
    stage = lambda name, build, **kw: materialize_stage(spark, f"{root}/{name}", build, log=log, **kw)
    interactions = stage("interactions", lambda: p.interactions)
    catalog = stage("catalog", lambda: p.catalog)
    splits = stage("splits", lambda: inter.split_by_user(inter.restrict_to_catalog(interactions, catalog)),
                   partition_by=["split"])
    docs = catalog.select("book_id", "description")
    terms = stage("terms", lambda: tfidf.fit_terms(docs, p.stop_words))
    vectors = stage("vectors", lambda: histories.pack_vectors(tfidf.tfidf_vectors(docs, terms, p.stop_words)))
    features = stage("features", lambda: feat.tfidf_feature_table(splits, catalog, vectors),
                     partition_by=["split"])
    return features.select(*TFIDF_FEATURES)


def tfidf_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table; written partitioned by split and reused if already complete."""
    return Pipeline(spark, base_dir).tfidf_features.select(*TFIDF_FEATURES)


def model_row_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shelf record that never reaches the model table, with the reason; reports rows and readers per reason."""
    p, out = Pipeline(spark, base_dir), fresh_folder(spark, "model_row_losses")
    losses.lost_rows(p.raw_interactions, p.raw_books, p.catalog).select("review_id", "user_id", "book_id", "reason").write.parquet(out)
    lost = spark.read.parquet(out)
    found = {r["reason"]: r for r in lost.groupBy("reason").agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")).collect()}
    report_counts(spark, "model_row_losses", out,
                  {f"{reason}_{unit}": found[reason][unit] if reason in found else 0 for reason in losses.REASONS for unit in ("rows", "users")})
    return lost


def embedding_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table with dense similarity; it and the book vectors are written once and reused."""
    return Pipeline(spark, base_dir).dense_features.select(*DENSE_FEATURES)


SEQUENCE_COLUMNS = ["review_id", "user_id", "book_id", "split", "time_to_start_seconds",
                    "language_code", "num_pages", "modified_description", "encoded",
                    "encoded_length", "user_avg_time_to_start"]


def sequence_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text-model table, written partitioned by split and reused if already complete."""
    return Pipeline(spark, base_dir).sequence_rows.select(*SEQUENCE_COLUMNS)


def resume_feature_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run (or resume) the staged feature build; completed stages are reused."""
    return build_feature_stages(spark, base_dir, root or f"{Pipeline(spark, base_dir).folder}/feature_build")


def prepare_model_splits(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Raw dumps to typed, cleaned, restricted, split and normalised tables under ``out_dir``.

    Every table is written with overwrite, so a rerun replaces earlier
    output.  Returns row counts per stage.
    """
    p = Pipeline(spark, base_dir)
    counts = {}
    rep = ingest.write_interactions(p.raw_interactions, f"{out_dir}/interactions")
    counts.update({f"interactions_{k}": v for k, v in rep.counts.items()})
    rep = ingest.write_books_lenient(p.raw_books, f"{out_dir}/books_accepted", f"{out_dir}/books_rejected")
    counts.update({f"books_{k}": v for k, v in rep.counts.items()})
    accepted = spark.read.parquet(f"{out_dir}/books_accepted")
    parts = cat.clean_catalog_parts(accepted)
    parts.books.write.mode("overwrite").parquet(f"{out_dir}/catalog")
    parts.quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    catalog = spark.read.parquet(f"{out_dir}/catalog")
    interactions = spark.read.parquet(f"{out_dir}/interactions")
    splits = inter.split_by_user(inter.restrict_to_catalog(interactions, catalog))
    splits.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    normalized = text.normalize_descriptions(catalog, p.lexicon, p.stop_words)
    normalized.write.mode("overwrite").parquet(f"{out_dir}/normalized_catalog")
    written = spark.read.parquet(f"{out_dir}/splits")
    for r in written.groupBy("split").count().collect():
        counts[f"split_{r['split']}"] = r["count"]
    counts["catalog"] = catalog.count()
    return counts


def raw_to_model_splits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation job; returns each split row with its book's normalised text."""
    out_dir = out_dir or fresh_folder(spark, "model_splits")
    report_counts(spark, "raw_to_model_splits", out_dir, prepare_model_splits(spark, base_dir, out_dir))
    splits = spark.read.parquet(f"{out_dir}/splits")
    text_table = spark.read.parquet(f"{out_dir}/normalized_catalog").select("book_id", "modified_description")
    return (splits.join(text_table, "book_id", "left")
            .select(*inter.INTERACTION_COLUMNS, "split", "modified_description"))


# Reference SQL (DuckDB dialect) over the raw input tables, stating what the
# feature jobs above return.  Similarities are computed here by brute force,
# one cosine per pair of books in a reader's history, as an independent check
# of the summed-vector method the jobs use.

WORD_VECTORS_SQL = r"""
WITH lines AS (SELECT line, string_split(line, ' ') AS parts,
                      row_number() OVER () AS stored_order FROM word_vectors),
valid AS (
  SELECT parts[1] AS word, parts[2:51] AS numbers, stored_order FROM lines
  WHERE len(parts) = 51 AND parts[1] <> ''
    AND list_bool_and(list_transform(parts[2:51], lambda x:
          regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(CAST(x AS DOUBLE)))))
SELECT word, CAST(arg_max(numbers, stored_order) AS FLOAT[]) AS vector FROM valid GROUP BY word
"""

POOLED_VECTORS_SQL = f"""
WITH tokens AS (SELECT book_id, unnest(tokens) AS word FROM ({WHITESPACE_TOKENS_SQL}) w),
matched AS (SELECT t.book_id, v.vector FROM tokens t JOIN ({WORD_VECTORS_SQL}) v
            ON v.word = t.word),
dims AS (SELECT book_id, unnest(generate_series(1, 50)) AS i,
                unnest(CAST(vector AS DOUBLE[])) AS x FROM matched),
sums AS (SELECT book_id, count(*) / 50 AS n, list(s ORDER BY i) AS vector FROM (
           SELECT book_id, i, avg(x) AS s FROM dims GROUP BY book_id, i) d
         GROUP BY book_id),
counts AS (SELECT book_id, count(*) AS n FROM matched GROUP BY book_id)
SELECT w.book_id, CAST(coalesce(counts.n, 0) AS INT) AS n_matched, sums.vector
FROM ({WHITESPACE_TOKENS_SQL}) w LEFT JOIN counts ON counts.book_id = w.book_id
LEFT JOIN sums ON sums.book_id = w.book_id
"""

_HISTORY_SQL = f"""
SELECT DISTINCT split, user_id, book_id FROM ({LABEL_ROWS_SQL}) l
"""

TFIDF_PAIR_COSINES_SQL = f"""
SELECT a.book_id AS b, c.book_id AS h, sum(a.weight * c.weight) AS cosine
FROM ({TFIDF_VECTORS_SQL}) a JOIN ({TFIDF_VECTORS_SQL}) c ON a.term = c.term
GROUP BY a.book_id, c.book_id
"""

_DENSE_PAIR_COSINES_SQL = f"""
WITH v AS (SELECT book_id, vector, sqrt(list_dot_product(vector, vector)) AS norm
           FROM ({POOLED_VECTORS_SQL}) p WHERE vector IS NOT NULL)
SELECT a.book_id AS b, c.book_id AS h,
       CASE WHEN a.norm > 0 AND c.norm > 0
            THEN list_dot_product(a.vector, c.vector) / (a.norm * c.norm) ELSE 0 END AS cosine
FROM v a, v c
"""


def _history_similarity_sql(pair_cosines: str, name: str) -> str:
    return f"""
WITH pairs AS ({pair_cosines}),
h AS ({_HISTORY_SQL}),
scored AS (
  SELECT x.split, x.user_id, x.book_id,
         sum(coalesce(p.cosine, 0)) / count(*) AS {name},
         CASE WHEN count(*) > 1
              THEN sum(coalesce(p.cosine, 0)) FILTER (WHERE y.book_id <> x.book_id)
                   / (count(*) - 1)
              ELSE 0 END AS sim_excluding_self
  FROM h x JOIN h y ON y.split = x.split AND y.user_id = x.user_id
  LEFT JOIN pairs p ON p.b = x.book_id AND p.h = y.book_id
  GROUP BY x.split, x.user_id, x.book_id)
SELECT l.review_id, l.user_id, l.book_id, l.split, s.{name}, s.sim_excluding_self
FROM ({LABEL_ROWS_SQL}) l JOIN scored s
  ON s.split = l.split AND s.user_id = l.user_id AND s.book_id = l.book_id
"""


TFIDF_HISTORY_SIMILARITY_SQL = _history_similarity_sql(TFIDF_PAIR_COSINES_SQL, "tfidf_similarity")
DENSE_HISTORY_SIMILARITY_SQL = _history_similarity_sql(_DENSE_PAIR_COSINES_SQL, "dense_similarity")


FEATURES_KNOWN_AT_SHELVING_SQL = f"""
WITH l AS (SELECT *, row_number() OVER () AS n FROM ({LABEL_ROWS_SQL}) rows),
prior AS (SELECT x.n, y.book_id, y.time_to_start_seconds AS delay
          FROM l x JOIN l y ON y.user_id = x.user_id AND y.started_at < x.date_added),
counts AS (SELECT n, count(*) AS n_prior, avg(delay) AS mean_delay FROM prior GROUP BY n),
pairs AS ({TFIDF_PAIR_COSINES_SQL}),
sims AS (SELECT h.n, sum(coalesce(p.cosine, 0)) / count(*) AS similarity
         FROM (SELECT DISTINCT n, book_id FROM prior) h JOIN l ON l.n = h.n
         LEFT JOIN pairs p ON p.b = l.book_id AND p.h = h.book_id GROUP BY h.n)
SELECT l.review_id, l.user_id, l.book_id, l.split, l.date_added, l.time_to_start_seconds,
       coalesce(c.n_prior, 0) AS n_prior, c.mean_delay AS prior_mean_delay_seconds,
       coalesce(s.similarity, 0) AS prior_similarity
FROM l LEFT JOIN counts c ON c.n = l.n LEFT JOIN sims s ON s.n = l.n
"""


PENDING_FEATURES_SQL = f"""
WITH l AS ({LABEL_ROWS_SQL}),
rows AS (
  SELECT p.review_id, p.user_id, p.book_id, p.date_added, CAST(c.num_pages AS DOUBLE) AS num_pages,
         CASE c.language_code WHEN 'eng' THEN 0.0 WHEN 'en-US' THEN 1.0 WHEN 'en-GB' THEN 2.0 END AS language_code,
         (SELECT avg(l.time_to_start_seconds) FROM l WHERE l.user_id = p.user_id) AS user_avg_time_to_start
  FROM ({PENDING_RECORDS_SQL}) p JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = p.book_id),
pairs AS ({TFIDF_PAIR_COSINES_SQL}),
sims AS (SELECT r.review_id, sum(coalesce(x.cosine, 0)) / count(*) AS similarity
         FROM rows r JOIN (SELECT DISTINCT user_id, book_id FROM l) h ON h.user_id = r.user_id AND h.book_id <> r.book_id
         LEFT JOIN pairs x ON x.b = r.book_id AND x.h = h.book_id GROUP BY r.review_id)
SELECT r.review_id, r.user_id, r.book_id, r.date_added, r.language_code, r.num_pages,
       coalesce(s.similarity, 0) AS tfidf_similarity, r.user_avg_time_to_start
FROM rows r LEFT JOIN sims s ON s.review_id = r.review_id
WHERE r.language_code IS NOT NULL AND r.num_pages IS NOT NULL AND r.user_avg_time_to_start IS NOT NULL
"""


def _feature_table_sql(history_similarity: str, name: str) -> str:
    return f"""
WITH labels AS ({LABEL_ROWS_SQL}),
cat AS ({CLEAN_CATALOG_SQL}),
rows AS (
  SELECT l.review_id, l.user_id, l.book_id, l.split, l.time_to_start_seconds,
         CASE c.language_code WHEN 'eng' THEN 0.0 WHEN 'en-US' THEN 1.0
                              WHEN 'en-GB' THEN 2.0 END AS language_code,
         CAST(c.num_pages AS DOUBLE) AS num_pages,
         avg(l.time_to_start_seconds) OVER (PARTITION BY l.user_id, l.split)
           AS user_avg_time_to_start
  FROM labels l JOIN cat c ON c.book_id = l.book_id),
sims AS (SELECT DISTINCT split, user_id, book_id, {name} FROM ({history_similarity}) s)
SELECT r.review_id, r.user_id, r.book_id, r.split, r.time_to_start_seconds, r.language_code,
       r.num_pages, s.{name}, r.user_avg_time_to_start
FROM rows r JOIN sims s ON s.split = r.split AND s.user_id = r.user_id AND s.book_id = r.book_id
WHERE r.language_code IS NOT NULL AND r.num_pages IS NOT NULL AND s.{name} IS NOT NULL
"""


TFIDF_FEATURE_TABLE_SQL = _feature_table_sql(TFIDF_HISTORY_SIMILARITY_SQL, "tfidf_similarity")
DENSE_FEATURE_TABLE_SQL = _feature_table_sql(DENSE_HISTORY_SIMILARITY_SQL, "dense_similarity")

SEQUENCE_TRAINING_TABLE_SQL = f"""
WITH rows AS (
  SELECT l.review_id, l.user_id, l.book_id, l.split, l.time_to_start_seconds,
         CASE c.language_code WHEN 'eng' THEN 0.0 WHEN 'en-US' THEN 1.0
                              WHEN 'en-GB' THEN 2.0 END AS language_code,
         CAST(c.num_pages AS DOUBLE) AS num_pages, n.modified_description
  FROM ({LABEL_ROWS_SQL}) l JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = l.book_id
  JOIN ({NORMALIZED_DESCRIPTIONS_SQL}) n ON n.book_id = l.book_id
  WHERE n.modified_description IS NOT NULL)
SELECT r.review_id, r.user_id, r.book_id, r.split, r.time_to_start_seconds, r.language_code,
       r.num_pages, r.modified_description, e.encoded, e.encoded_length,
       avg(r.time_to_start_seconds) OVER (PARTITION BY r.user_id, r.split)
         AS user_avg_time_to_start
FROM rows r JOIN ({ENCODED_SEQUENCES_SQL}) e ON e.book_id = r.book_id
"""

RAW_TO_MODEL_SPLITS_SQL = f"""
SELECT s.review_id, s.user_id, s.book_id, s.date_added, s.read_at, s.started_at, s.split,
       n.modified_description
FROM ({SPLIT_INTERACTIONS_SQL}) s JOIN ({NORMALIZED_DESCRIPTIONS_SQL}) n ON n.book_id = s.book_id
"""


_missing = " OR ".join(f"coalesce({c}, '') = ''" for c in ("user_id", "book_id", "date_added", "read_at", "started_at"))
MODEL_ROW_LOSSES_SQL = f"""
WITH listed AS (SELECT DISTINCT try_cast(regexp_replace(book_id, 'X$', '') AS BIGINT) AS id FROM raw_books
                WHERE regexp_full_match(regexp_replace(book_id, 'X$', ''), '[0-9]+')),
rows AS (
  SELECT *, CASE WHEN regexp_full_match(book_id, '[0-9]+') THEN try_cast(book_id AS BIGINT) END AS id,
         {event_time_sql("date_added")} AS added, {event_time_sql("read_at")} AS finished, {event_time_sql("started_at")} AS started
  FROM raw_interactions),
reasons AS (
  SELECT r.review_id, r.user_id, r.book_id,
         CASE WHEN {_missing.replace("coalesce(", "coalesce(r.")} THEN 'missing_field'
              WHEN r.id IS NULL THEN 'bad_book_id'
              WHEN added IS NULL OR finished IS NULL OR started IS NULL THEN 'bad_date'
              WHEN l.id IS NULL THEN 'unknown_book'
              WHEN c.book_id IS NULL THEN 'excluded_book'
              WHEN started <= added THEN 'not_after_shelving'
              WHEN c.language_code NOT IN ('eng', 'en-US', 'en-GB') THEN 'no_language_number' END AS reason
  FROM rows r LEFT JOIN listed l ON l.id = r.id LEFT JOIN ({CLEAN_CATALOG_SQL}) c ON c.book_id = r.id)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
