"""Jobs over a folder of corpus tables: each reads its whole table and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.llm import (
    inner_product_join,
    neighbour_forest,
    packing,
    quality,
    repeated_text,
    secret_scan,
    shingle_join,
    simhash,
    url_rules,
    web_archive,
    word_pieces,
)
from shipmart.sources.tables import read_table


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents, with a digest of the known forms."""
    found = secret_scan.secret_spans(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans", "n_random")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document."""
    return repeated_text.repeated_text_report(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences."""
    return packing.pack(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours by cosine of every fiftieth embedding, among all."""
    return neighbour_forest.nearest_neighbours(read_table(spark, source_dir, "embeddings"))


def highest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact highest inner products of every fiftieth embedding with all others."""
    return inner_product_join.highest_products(read_table(spark, source_dir, "embeddings"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back through the merged index."""
    captures = web_archive.archive_pages(read_table(spark, source_dir, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset")


def encoded_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return word_pieces.encode_texts(read_table(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The URL rule and verdict for every page."""
    return url_rules.judge_urls(read_table(spark, source_dir, "pages"), url_rules.default_rules(spark))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return shingle_join.near_duplicates(read_table(spark, source_dir, "documents"))
