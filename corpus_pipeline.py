"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, then exact copies, then near copies; personal data is
masked, and what is left is packed.  Each stage is written and read again, so
a run can be looked into and continued after any of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readlag.llm import exact_duplicates, near_duplicates, packing, personal_data, toxicity
from readlag.llm.queries import TOXICITY_CHAIN, quality_labels
from readlag.session import fresh_folder, written_copy
from readlag.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by a model of the folder's labels."""
    chain = toxicity.fit_chain(docs, quality_labels(spark, sf_dir), TOXICITY_CHAIN)
    return toxicity.score_documents(docs, chain).where("p_toxic < 0.5").select(*docs.columns)


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame], group: str, pick: Callable[[Column], Column]) -> DataFrame:
    """The row that ``pick`` takes from each group; rows are told apart by a number, as ids may be missing or repeated."""
    rows = written_copy(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = find(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    order = F.struct(F.col("doc_id").isNull() if pick is F.min else F.col("doc_id").isNotNull(), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("group").agg(pick(order).alias("at")).select("at.row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; the one with the largest id stays."""
    return _one_of_each(docs, exact_duplicates.exact_duplicate_groups, "keep_id", F.max)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 in 100 of its five-word shingles; the smallest id stays."""
    return _one_of_each(docs, near_duplicates.near_duplicate_groups, "component_id", F.min)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` brought up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_credentials(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each is written to the session's shared folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
