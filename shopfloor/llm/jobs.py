"""The corpus operators applied to landed tables; every job takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import licenses, line_rules, line_templates, packing, quality, repeats, simhash, vector_search, warc
from shopfloor.llm import benchmark_leaks as leaks
from shopfloor.llm import token_counts as token_counter
from shopfloor.llm.license_notices import NOTICES
from shopfloor.session import ensure_checkpoint_dir, fresh_dir
from shopfloor.sources.tables import read_table


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, source_dir, name)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents outside the held-out fold."""
    return quality.score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages as web archives, repeated payloads as revisits, and lists the records read back."""
    pages = warc.mark_revisits(_table(spark, source_dir, "pages"))
    records = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "archives")))
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "target_uri", "verified")


def line_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdicts of line-first cleaning for every document."""
    cleaned = line_rules.clean_lines(_table(spark, source_dir, "documents"), with_text=False)
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "n_failed_lines")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                    added_tokens=packing.read_added_tokens(tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal digits and the smallest doc_id among its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens under a vocabulary of 32,000 scored pieces."""
    return token_counter.count_tokens(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def license_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold notices of public licenses."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"), NOTICES)


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents, word for word or paraphrased."""
    return leaks.benchmark_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents).select("doc_id", "dropped_lines", "text")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps without strings of 50 bytes that an earlier document holds."""
    kept = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector, among all others."""
    vectors = _table(spark, source_dir, "embeddings")
    return vector_search.highest_products(vectors.where("vec_id % 50 = 0"), vectors)
