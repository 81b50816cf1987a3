"""Jobs over the tables of a data folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.llm import (archives, byte_pairs, embeddings, exact_duplicates, fill_in_middle, language_model, languages, lexical_search,
                         near_duplicates, packing, personal_data, repeated_passages, toxicity)
from readlag.sources.tables import load_table

#: The chain's order: whether a text is of low quality helps to tell whether it is toxic.
TOXICITY_CHAIN = ["low_quality", "toxic"]


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents with a 0-1 column per category of the chain."""
    return load_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 in 100 of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(load_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(load_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, whatever the case of A-Z."""
    return exact_duplicates.exact_duplicate_groups(load_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under the mixing model and the unigram model."""
    return language_model.score_texts(load_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all pages after a trip through WARC files."""
    return archives.archive_round_trip(load_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(load_table(spark, data_dir, "embeddings"), least=0.95)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    A span is written ``kind:start:end``; ``base_sha256`` covers those found by pattern.
    """
    docs = load_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_credentials(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    base = of_kind(*personal_data.KINDS)
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder named by the environment variable ``TOKENIZER_DIR``.
    """
    coded = byte_pairs.encode_and_decode(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be toxic, and whether it is more likely so than not."""
    docs = load_table(spark, data_dir, "documents")
    chain = toxicity.fit_chain(docs, quality_labels(spark, data_dir), TOXICITY_CHAIN)
    return toxicity.score_documents(docs.select("doc_id", "text"), chain).select(
        "doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is a repeat of 20 words or more, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    held_out = language_model.is_held_out("doc_id", of=5, part=0)
    model = languages.fit_languages(docs.where(~held_out))
    return languages.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_with_moved_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document was cut, and digests of the arranged text and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(load_table(spark, data_dir, "documents"))
    return fill_in_middle.restore_texts(arranged).drop("output", "restored")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.best_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
