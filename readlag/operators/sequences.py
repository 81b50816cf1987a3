"""Word counts, the token vocabulary and fixed-length id sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.text import whitespace_tokens
from readlag.operators.ordering import with_global_index

PAD_WORD, PAD_ID = "", 0
UNKNOWN_WORD, UNKNOWN_ID = "UNK", 1
SEQUENCE_LENGTH = 200
#: More than the tokens of any text.
PLACES = 10**10


def normalized_tokens(normalized: DataFrame) -> DataFrame:
    """Whitespace tokens of each non-null ``modified_description``."""
    return (normalized.filter(F.col("modified_description").isNotNull())
            .select("book_id", whitespace_tokens("modified_description").alias("tokens")))


def token_occurrences(normalized: DataFrame) -> DataFrame:
    return normalized_tokens(normalized).select(
        "book_id", F.posexplode("tokens").alias("pos", "word"))


def word_counts(normalized: DataFrame, min_count: int = 2) -> tuple[DataFrame, DataFrame]:
    """Occurrences per word, kept at ``min_count`` or more; also the size report.

    Returns ``(counts, report)`` where ``report`` has the number of distinct
    words before and after pruning.
    """
    # One number for book and position; Spark would sort all tokens to find the smallest struct.
    place = F.col("book_id").cast("decimal(38,0)") * PLACES + F.col("pos")
    all_counts = (token_occurrences(normalized).groupBy("word")
                  .agg(F.count(F.lit(1)).alias("count"), F.min(place.cast("decimal(38,0)")).alias("first")))
    kept = all_counts.filter(F.col("count") >= min_count)
    report = all_counts.agg(F.count(F.lit(1)).alias("distinct_words"),
                            F.count_if(F.col("count") >= min_count).alias("kept_words"))
    return kept, report


def build_vocabulary(normalized: DataFrame, min_count: int = 2) -> DataFrame:
    """Padding ``""`` is 0, ``UNK`` is 1, then words by first appearance from 2.

    First appearance reads books by ascending ``book_id`` and tokens by
    position; the global order is computed bucket by bucket.
    """
    kept, _ = word_counts(normalized, min_count)
    indexed = with_global_index(kept, ["first"], "word_id", start=2)
    spark = normalized.sparkSession
    reserved = spark.createDataFrame(
        [(PAD_WORD, None, PAD_ID), (UNKNOWN_WORD, None, UNKNOWN_ID)],
        "word string, count bigint, word_id int")
    return reserved.unionByName(indexed.select(
        "word", F.col("count").cast("bigint"), F.col("word_id").cast("int")))


def encode_sequences(normalized: DataFrame, vocabulary: DataFrame,
                     length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The first ``length`` token ids (unknown is 1), right-padded with 0, and the true length."""
    tokens = normalized_tokens(normalized)
    lengths = tokens.select("book_id", F.least(F.size("tokens"), F.lit(length)).alias("encoded_length"))
    head = tokens.select("book_id", F.posexplode(F.slice("tokens", 1, length)).alias("pos", "word"))
    ids = vocabulary.filter(F.col("word_id") > UNKNOWN_ID).select("word", "word_id")
    looked = (head.join(ids, "word", "left")
              .select("book_id", "pos", F.coalesce("word_id", F.lit(UNKNOWN_ID)).alias("id")))
    grouped = (looked.groupBy("book_id")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_s"))
               .select("book_id", F.col("_s.id").alias("_ids")))
    padded = F.concat(F.col("_ids"), F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size("_ids")))
    return (lengths.join(grouped, "book_id")
            .select("book_id", padded.cast("array<int>").alias("encoded"),
                    F.col("encoded_length").cast("int")))
