"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and reads whole tables:
``documents`` (doc_id, text), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html).  Tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm import alignment, decontamination, line_dedup, packing, personal_data, quality, resampling
from zonalytics.llm import simhash, substring_dedup, token_store, unigram, url_filter, warc
from zonalytics.session import fresh_path
from zonalytics.sources.tables import read_table

#: (verdict, host, path start)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch and place of every piece of every document, with the least padding."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.match_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged, figures = quality.judge_quality(documents)
    return judged.select("doc_id", f"{figures}.*")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written to files and read back as offsets and checksums."""
    folder = fresh_path(spark, "tokens")
    documents = read_table(spark, tables_dir, "documents")
    files = token_store.write_tokens(documents, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(files, folder).withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stay when repeated passages are removed."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line passages that occur earlier."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed_lines", "text")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record stands in compressed web archives."""
    folder = fresh_path(spark, "archives")
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(files, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule of the allow and block list decides on every page."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    return unigram.count_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document.

    ``base_sha256`` is a digest of the places of emails, addresses, cards and phones.
    """
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = personal_data.KINDS[:4]
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in base]
    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(of_base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens under two tokenizers belong together."""
    documents = read_table(spark, tables_dir, "documents")
    return alignment.align_tokens(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words look like those of the benchmark."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
