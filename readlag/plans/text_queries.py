"""Text jobs: tokens, lemmas, normalised descriptions, vocabulary, TF-IDF, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.functions.text import ascii_tokens, whitespace_tokens
from readlag.operators import inference
from readlag.operators import sequences as seq
from readlag.operators import text
from readlag.operators import vectors as vec
from readlag.plans.catalog_queries import CLEAN_CATALOG_SQL
from readlag.plans.pipeline import Pipeline
from readlag.session import fresh_folder


def description_word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.description_word_tokens(Pipeline(spark, base_dir).catalog)


def description_whitespace_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return seq.normalized_tokens(Pipeline(spark, base_dir).normalized)


def description_ascii_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).catalog.select("book_id", ascii_tokens("description").alias("tokens"))


def lemmatized_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return text.lemmatized_tokens(p.catalog, p.lexicon)


def content_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return text.content_tokens(p.catalog, p.lexicon, p.stop_words)


def normalize_book_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog with ``modified_description``, written as the normalised catalog table."""
    out = fresh_folder(spark, "normalized_catalog")
    Pipeline(spark, base_dir).normalized.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("book_id", "description", "modified_description")


def normalized_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return text.normalize_queries(p.book_queries, p.lexicon, p.stop_words)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the normalised descriptions seen at least twice (report kept on the side)."""
    kept, _report = seq.word_counts(Pipeline(spark, base_dir).normalized)
    return kept.select("word", F.col("count").cast("bigint"))


def word_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words before and after dropping words seen once."""
    _, report = seq.word_counts(Pipeline(spark, base_dir).normalized)
    return report


def token_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary with explicit ids, written as a table."""
    out = fresh_folder(spark, "vocabulary")
    Pipeline(spark, base_dir).vocabulary.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("word", "count", "word_id")


def encoded_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).sequences


def tfidf_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).terms


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).vectors


def parse_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).word_vectors


def word_vector_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed lines and words with more than one valid line, as one report."""
    parsed = Pipeline(spark, base_dir).parsed_vectors
    bad = parsed.malformed.select(F.lit("malformed").alias("problem"),
                                  F.col("line").alias("detail"))
    dup = parsed.duplicates.select(F.lit("duplicate").alias("problem"),
                                   F.concat_ws(" x", "word", F.col("n_lines").cast("string")).alias("detail"))
    return bad.unionByName(dup)


def embedding_matrix(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return vec.embedding_matrix(p.vocabulary, p.word_vectors, seed)


def pooled_book_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).pooled


def document_embeddings(spark: SparkSession, base_dir: str, make_encoder=None,
                        dim: int = 64) -> DataFrame:
    """Every catalog description embedded by ``make_encoder`` (a hashing encoder by default)."""
    encoder = make_encoder or inference.hashing_encoder_factory(dim)
    return inference.embed_documents(Pipeline(spark, base_dir).catalog, encoder, dim)


def whitespace_token_lists(df: DataFrame, column: str) -> DataFrame:
    return df.select("book_id", whitespace_tokens(column).alias("tokens"))


# Reference SQL (DuckDB dialect) over the raw input tables, stating what the
# text jobs above return.  The tests run both and compare the rows.

# Word characters and white space, as in ``readlag.functions.text``.
WORD_CHARS_SQL = r"\pL\pN_"
SPACE_CHARS_SQL = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ "

LEMMA_TABLE_SQL = """
SELECT form, arg_min(lemma, CASE pos WHEN 'n' THEN 1 WHEN 'v' THEN 2 WHEN 'a' THEN 3
                                     WHEN 'r' THEN 4 END) AS lemma
FROM lexicon WHERE pos IN ('n', 'v', 'a', 'r') GROUP BY form
"""

WORD_TOKENS_SQL = f"""
SELECT book_id, regexp_extract_all(description, '[{WORD_CHARS_SQL}]+|[^{WORD_CHARS_SQL}{SPACE_CHARS_SQL}]+')
         AS tokens
FROM ({CLEAN_CATALOG_SQL}) c
"""

_LEMMA_ROWS_SQL = f"""
SELECT p.book_id, p.pos, coalesce(l.lemma, p.token) AS token
FROM (SELECT book_id, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos
      FROM ({WORD_TOKENS_SQL}) t) p
LEFT JOIN ({LEMMA_TABLE_SQL}) l ON l.form = lower(p.token)
"""

LEMMATIZED_TOKENS_SQL = f"""
SELECT t.book_id, coalesce(g.lemmas, CAST([] AS VARCHAR[])) AS lemmas
FROM ({WORD_TOKENS_SQL}) t
LEFT JOIN (SELECT book_id, list(token ORDER BY pos) AS lemmas
           FROM ({_LEMMA_ROWS_SQL}) r GROUP BY book_id) g ON g.book_id = t.book_id
"""

_CONTENT_LISTS_SQL = f"""
SELECT book_id, list(token ORDER BY pos) AS tokens FROM (
  SELECT book_id, pos, lower(token) AS token FROM ({_LEMMA_ROWS_SQL}) r) x
WHERE length(token) > 2 AND token NOT IN (SELECT word FROM stop_words)
GROUP BY book_id
"""

CONTENT_TOKENS_SQL = f"""
SELECT c.book_id, coalesce(g.tokens, CAST([] AS VARCHAR[])) AS tokens
FROM ({CLEAN_CATALOG_SQL}) c
LEFT JOIN ({_CONTENT_LISTS_SQL}) g ON g.book_id = c.book_id
"""

NORMALIZED_DESCRIPTIONS_SQL = f"""
SELECT c.book_id, c.description,
       CASE WHEN len(g.tokens) > 0 THEN array_to_string(g.tokens, ' ') END
         AS modified_description
FROM ({CLEAN_CATALOG_SQL}) c
LEFT JOIN ({_CONTENT_LISTS_SQL}) g ON g.book_id = c.book_id
"""

WHITESPACE_TOKENS_SQL = f"""
SELECT book_id, regexp_extract_all(modified_description, '[^{SPACE_CHARS_SQL}]+') AS tokens
FROM ({NORMALIZED_DESCRIPTIONS_SQL}) n WHERE modified_description IS NOT NULL
"""

ASCII_TOKENS_SQL = f"""
SELECT book_id,
       regexp_extract_all(lower(regexp_replace(description, '[^\\x{{00}}-\\x{{7F}}]+', ' ', 'g')),
                          '[a-z]+') AS tokens
FROM ({CLEAN_CATALOG_SQL}) c
"""

NORMALIZED_QUERIES_SQL = f"""
WITH tokens AS (
  SELECT query_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS token,
         unnest(generate_series(1, len(regexp_extract_all(lower(text), '[a-z]+')))) AS pos
  FROM book_queries),
kept AS (
  SELECT t.query_id, t.pos, lower(coalesce(l.lemma, t.token)) AS token
  FROM tokens t LEFT JOIN ({LEMMA_TABLE_SQL}) l ON l.form = t.token),
lists AS (
  SELECT query_id, string_agg(token, ' ' ORDER BY pos) AS normalized_text FROM kept
  WHERE length(token) > 3 AND token NOT IN (SELECT word FROM stop_words)
  GROUP BY query_id)
SELECT q.query_id, q.user_id, lists.normalized_text
FROM book_queries q LEFT JOIN lists ON lists.query_id = q.query_id
"""

_TOKEN_POSITIONS_SQL = f"""
SELECT book_id, unnest(tokens) AS word, unnest(generate_series(0, len(tokens) - 1)) AS pos
FROM ({WHITESPACE_TOKENS_SQL}) w
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM ({_TOKEN_POSITIONS_SQL}) t
GROUP BY word HAVING count(*) >= 2
"""

TOKEN_VOCABULARY_SQL = f"""
SELECT '' AS word, CAST(NULL AS BIGINT) AS count, 0 AS word_id
UNION ALL SELECT 'UNK', NULL, 1
UNION ALL
SELECT word, count, CAST(1 + row_number() OVER (ORDER BY first_book, first_pos) AS INT)
FROM (SELECT word, count(*) AS count, arg_min(book_id, (book_id, pos)) AS first_book,
             arg_min(pos, (book_id, pos)) AS first_pos
      FROM ({_TOKEN_POSITIONS_SQL}) t GROUP BY word HAVING count(*) >= 2) k
"""

ENCODED_SEQUENCES_SQL = f"""
WITH vocab AS (SELECT word, word_id FROM ({TOKEN_VOCABULARY_SQL}) v WHERE word_id > 1),
ids AS (
  SELECT t.book_id, list(coalesce(v.word_id, 1) ORDER BY t.pos) AS ids
  FROM ({_TOKEN_POSITIONS_SQL}) t LEFT JOIN vocab v ON v.word = t.word
  WHERE t.pos < 200 GROUP BY t.book_id)
SELECT w.book_id, list_resize(coalesce(ids.ids, CAST([] AS INT[])), 200, 0) AS encoded,
       CAST(least(len(w.tokens), 200) AS INT) AS encoded_length
FROM ({WHITESPACE_TOKENS_SQL}) w LEFT JOIN ids ON ids.book_id = w.book_id
"""

_TERM_ROWS_SQL = f"""
SELECT book_id, term FROM (
  SELECT book_id, unnest(regexp_extract_all(lower(description), '[{WORD_CHARS_SQL}]{{2,}}')) AS term
  FROM ({CLEAN_CATALOG_SQL}) c) t
WHERE term NOT IN (SELECT word FROM stop_words)
"""

TFIDF_TERMS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({CLEAN_CATALOG_SQL}) c),
stats AS (SELECT term, count(DISTINCT book_id) AS df, count(*) AS total_count
          FROM ({_TERM_ROWS_SQL}) t GROUP BY term)
SELECT term, df, total_count, ln((1 + n.n) / (1 + df)) + 1 AS idf
FROM stats, n WHERE df >= 0.01 * n.n
ORDER BY total_count DESC, term LIMIT 10000
"""

TFIDF_VECTORS_SQL = f"""
WITH raw AS (
  SELECT t.book_id, t.term, count(*) * any_value(terms.idf) AS w
  FROM ({_TERM_ROWS_SQL}) t JOIN ({TFIDF_TERMS_SQL}) terms ON terms.term = t.term
  GROUP BY t.book_id, t.term)
SELECT book_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY book_id)) AS weight FROM raw
"""

WORD_COUNT_REPORT_SQL = f"""
SELECT count(*) AS distinct_words, count(*) FILTER (WHERE n >= 2) AS kept_words
FROM (SELECT word, count(*) AS n FROM ({_TOKEN_POSITIONS_SQL}) t GROUP BY word) w
"""

WORD_VECTOR_PROBLEMS_SQL = r"""
WITH lines AS (SELECT line, string_split(line, ' ') AS parts FROM word_vectors),
checked AS (
  SELECT line, parts[1] AS word,
         coalesce(len(parts) = 51 AND parts[1] <> ''
           AND list_bool_and(list_transform(parts[2:51], lambda x:
                 regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(CAST(x AS DOUBLE)))), false) AS valid
  FROM lines)
SELECT 'malformed' AS problem, line AS detail FROM checked WHERE NOT valid
UNION ALL
SELECT 'duplicate', word || ' x' || CAST(count(*) AS VARCHAR) FROM checked WHERE valid
GROUP BY word HAVING count(*) > 1
"""
