"""From raw documents to token ids of a deduplicated, mixed training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import bpe, exact_dedup, mixing, quality, simhash
from meterworks.llm.texts import read_table
from meterworks.session import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules. Null texts are empty and fail; repeated
    rows pass or fail alike."""
    labels = read_table(spark, folder, "labels")
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    holdout = quality.good_texts(quality.with_counts(labelled), labels)
    limits = quality.cutoffs(cut_lineage(holdout))
    return quality.judged(quality.with_counts(docs), limits).where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the smallest id, nulls last."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources by weight; documents that it takes more than once repeat.
    Documents without a source are a source of their own."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers; none for
    empty and null texts."""
    coded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", "lang", "source", bpe.n_ids(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("mix of sources", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result but the last is written
    to the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = cut_lineage(docs)
    return docs
