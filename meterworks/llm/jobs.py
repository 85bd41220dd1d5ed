"""Corpus jobs over whole tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import bpe, exact_dedup, licenses, line_chunks, mixing, personal_data, quality, sentence_spans, simhash, token_files, warc
from meterworks.llm.texts import read_table
from meterworks.session import cut_lineage, scratch_dir


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by byte-level BPE and decodes it again.

    ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian unsigned 32-bit integers)
    and ``decoded_sha256`` (of the decoded bytes).
    """
    coded = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", bpe.n_ids(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mixture(read_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=3)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays, and how many copies there are."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs from labels."""
    counted = cut_lineage(quality.with_counts(read_table(spark, folder, "documents")).drop("row"))
    limits = quality.cutoffs(quality.good_texts(counted, read_table(spark, folder, "labels")))
    return quality.judged(counted, limits).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "severity", "cutoff")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, with what was removed."""
    found = sentence_spans.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_sentences", "n_removed", "repeats_of")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    found = line_chunks.drop_repeated_chunks(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_chunks", "n_removed")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives, equal payloads once, and reads them back."""
    records = warc.archived(spark, read_table(spark, folder, "pages"))
    response = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan(read_table(spark, folder, "documents"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to binary files and reads them back."""
    target = scratch_dir(spark, "tokens")
    token_files.write(read_table(spark, folder, "documents"), target)
    return token_files.read(spark, target).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document: how many the strict patterns find of each
    kind, a hash of their places, and all places with those that the model adds."""
    found = personal_data.find(read_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
