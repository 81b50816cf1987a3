"""Description normalisation: tokens, lemmas, content words.

Tokenising is a regular expression per description.  Lemmatising is a join
of the exploded tokens with a lemma table derived from the lexicon (one
lemma per form, preferring noun, verb, adjective, adverb), followed by one
regroup per book in token order.  A book's tokens are bounded by its text,
so the regroup never gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.functions.text import join_tokens, query_tokens, word_tokens

# Part-of-speech preference when a form has several entries.
POS_PREFERENCE = ["n", "v", "a", "r"]

# Shortest content token kept, in code points, for descriptions and for queries.
MIN_CONTENT_CHARS = 3
MIN_QUERY_CHARS = 4


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """One lemma per form: the entry with the most preferred part of speech."""
    rank = F.array_position(F.array(*[F.lit(p) for p in POS_PREFERENCE]), F.col("pos"))
    return (lexicon.filter(rank > 0)
            .groupBy("form").agg(F.min_by("lemma", rank).alias("lemma")))


def explode_tokens(df: DataFrame, key: str, tokens: F.Column) -> DataFrame:
    """One row per token: ``key``, ``pos`` (0-based) and ``token``."""
    return df.select(key, F.posexplode(tokens).alias("pos", "token"))


def lemmatize(exploded: DataFrame, lexicon: DataFrame, lower_first: bool = False) -> DataFrame:
    """Replace ``token`` by the lemma of its lower-cased form, if the lexicon has one."""
    lemmas = lemma_table(lexicon)
    looked = exploded.withColumn("_form", F.lower("token"))
    return (looked.join(lemmas, looked["_form"] == lemmas["form"], "left")
            .withColumn("token", F.coalesce(F.col("lemma"),
                                            F.col("_form") if lower_first else F.col("token")))
            .drop("_form", "form", "lemma"))


def content_filter(exploded: DataFrame, stop_words: DataFrame, min_chars: int) -> DataFrame:
    """Lower-case, then drop stop words and tokens shorter than ``min_chars``."""
    lowered = exploded.withColumn("token", F.lower("token"))
    return (lowered.filter(F.length("token") >= min_chars)
            .join(stop_words.select(F.col("word").alias("token")), "token", "left_anti"))


def regroup(exploded: DataFrame, key: str, name: str = "tokens") -> DataFrame:
    """Tokens back into one ordered list per key."""
    return (exploded.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
            .select(key, F.col("_t.token").alias(name)))


def with_all_keys(keys: DataFrame, lists: DataFrame, key: str, name: str) -> DataFrame:
    """Give keys without any token an empty list."""
    empty = F.array().cast("array<string>")
    return (keys.join(lists, key, "left")
            .withColumn(name, F.coalesce(F.col(name), empty)))


def description_word_tokens(books: DataFrame) -> DataFrame:
    return books.select("book_id", word_tokens("description").alias("tokens"))


def lemmatized_tokens(books: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each description's word tokens replaced by their lemmas, order kept."""
    exploded = explode_tokens(books, "book_id", word_tokens("description"))
    lists = regroup(lemmatize(exploded, lexicon), "book_id", "lemmas")
    return with_all_keys(books.select("book_id"), lists, "book_id", "lemmas")


def content_token_rows(books: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    exploded = explode_tokens(books, "book_id", word_tokens("description"))
    return content_filter(lemmatize(exploded, lexicon), stop_words, MIN_CONTENT_CHARS)


def content_tokens(books: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lemmatised, lower-cased tokens without stop words or tokens of two chars or fewer."""
    lists = regroup(content_token_rows(books, lexicon, stop_words), "book_id", "tokens")
    return with_all_keys(books.select("book_id"), lists, "book_id", "tokens")


def normalize_descriptions(books: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``modified_description``: content tokens joined by spaces, null when none."""
    lists = regroup(content_token_rows(books, lexicon, stop_words), "book_id", "tokens")
    return (books.join(lists, "book_id", "left")
            .withColumn("modified_description", join_tokens(F.coalesce(
                F.col("tokens"), F.array().cast("array<string>"))))
            .drop("tokens"))


def normalize_queries(queries: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Search text as the search job cleans it: a-z words, lemmatised, content only."""
    exploded = explode_tokens(queries, "query_id", query_tokens("text"))
    kept = content_filter(lemmatize(exploded, lexicon), stop_words, MIN_QUERY_CHARS)
    lists = regroup(kept, "query_id", "tokens")
    return (queries.select("query_id", "user_id").join(lists, "query_id", "left")
            .select("query_id", "user_id",
                    join_tokens(F.coalesce(F.col("tokens"), F.array().cast("array<string>")))
                    .alias("normalized_text")))
