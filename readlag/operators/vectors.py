"""Pretrained word vectors, pooled book vectors and the embedding matrix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlag.functions.text import whitespace_tokens
from readlag.session import written_copy

VECTOR_DIM = 50
# A finite decimal number, optionally signed, optionally with an exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass
class ParsedVectors:
    vectors: DataFrame
    malformed: DataFrame
    duplicates: DataFrame


def parse_word_vectors(lines: DataFrame, dim: int = VECTOR_DIM, column: str = "line") -> ParsedVectors:
    """Parse ``word n1 ... n<dim>`` lines split on single spaces.

    The last valid line of a word in stored order wins (file name, then row
    index within the file); malformed lines and repeated words are reported.
    """
    parts = F.split(F.col(column), " ", -1)
    numbers = F.slice(parts, 2, dim)
    valid = ((F.size(parts) == dim + 1) & (F.element_at(parts, 1) != "")
             & F.forall(numbers, lambda x: x.rlike(NUMBER) & (F.abs(x.try_cast("float")) < float("inf"))))
    tagged = lines.select(
        F.col(column).alias("line"), valid.alias("valid"),
        F.element_at(parts, 1).alias("word"), numbers.alias("numbers"),
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("order"))
    good = tagged.filter("valid")
    latest = good.groupBy("word").agg(F.max_by("numbers", "order").alias("numbers"),
                                      F.count(F.lit(1)).alias("n_lines"))
    vectors = latest.select("word", F.transform("numbers", lambda x: x.cast("float")).alias("vector"))
    malformed = tagged.filter(~F.col("valid")).select("line")
    duplicates = latest.filter(F.col("n_lines") > 1).select("word", "n_lines")
    return ParsedVectors(vectors, malformed, duplicates)


def pooled_vectors(normalized: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Element-wise mean of the vectors of each description's tokens, occurrences counted.

    Tokens are counted per (book, word) first, then joined to the vectors
    and summed per book in one aggregate of ``dim`` sums.  The vectors are
    written first: joined to a plain scan, a very frequent word can be split
    over several tasks.
    """
    vectors = written_copy(vectors, "word_vectors")
    books = normalized.filter(F.col("modified_description").isNotNull()).select("book_id")
    per_word = (normalized.filter(F.col("modified_description").isNotNull())
                .select("book_id", F.explode(whitespace_tokens("modified_description")).alias("word"))
                .groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("c")))
    matched = per_word.join(vectors, "word")
    sums = matched.groupBy("book_id").agg(
        F.sum("c").alias("n_matched"),
        *[F.sum(F.col("c") * F.col("vector")[i].cast("double")).alias(f"_v{i}") for i in range(dim)])
    vec = F.array(*[F.col(f"_v{i}") / F.col("n_matched") for i in range(dim)])
    return (books.join(sums, "book_id", "left")
            .select("book_id", F.coalesce(F.col("n_matched"), F.lit(0)).cast("int").alias("n_matched"),
                    F.when(F.col("n_matched") > 0, vec).alias("vector")))


def seeded_uniform(seed: int, word: Column, dim: int, low: float = -0.25,
                   high: float = 0.25) -> Column:
    """``dim`` values uniform in [low, high), a pure function of (seed, word, index)."""
    scale = float(2 ** 53)
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: (F.lit(low) + F.lit(high - low)
                   * F.xxhash64(F.lit(seed), word, i).bitwiseAND(F.lit(2 ** 53 - 1)).cast("double")
                   / F.lit(scale)).cast("float"))


def embedding_matrix(vocabulary: DataFrame, vectors: DataFrame, seed: int = 7,
                     dim: int = VECTOR_DIM) -> DataFrame:
    """One vector per vocabulary id: zeros for padding, pretrained if known, else seeded random."""
    joined = vocabulary.join(vectors.withColumnRenamed("vector", "_pre"), "word", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    vector = (F.when(F.col("word_id") == 0, zeros)
              .when(F.col("_pre").isNotNull() & (F.col("word") != "UNK"), F.col("_pre"))
              .otherwise(seeded_uniform(seed, F.col("word"), dim)))
    pretrained = (F.col("word_id") != 0) & F.col("_pre").isNotNull() & (F.col("word") != "UNK")
    return joined.select("word_id", "word", pretrained.alias("pretrained"),
                         vector.cast("array<float>").alias("vector"))


def parse_int_list(col: Column | str) -> Column:
    """``4,9,1`` to ``[4, 9, 1]``; any non-integer element makes the array null."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ",", -1)
    ok = F.forall(parts, lambda x: F.trim(x).rlike(r"^[+-]?[0-9]+\z"))
    return F.when(ok, F.transform(parts, lambda x: F.trim(x).try_cast("int")))


def parse_bracket_vector(col: Column | str) -> Column:
    """``[0.1 2e-05 ...]`` to an array of doubles; a non-number makes it null."""
    c = F.col(col) if isinstance(col, str) else col
    inner = F.regexp_replace(F.regexp_replace(c, r"^\s*\[", ""), r"\]\s*$", "")
    parts = F.regexp_extract_all(inner, F.lit(r"[^\s,]+"), 0)
    ok = F.forall(parts, lambda x: x.rlike(NUMBER))
    return F.when(ok, F.transform(parts, lambda x: x.cast("double")))


def format_int_list(col: str) -> Column:
    return F.array_join(F.col(col).cast("array<string>"), ",")


def format_bracket_vector(col: str) -> Column:
    return F.concat(F.lit("["), F.array_join(F.col(col).cast("array<string>"), " "), F.lit("]"))
