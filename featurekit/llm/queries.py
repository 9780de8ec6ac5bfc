"""Jobs for the corpus operators. Each takes a session and an input folder and returns a report."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import packing, pii, secret_scan, warc
from featurekit.llm.decontamination import find_contamination
from featurekit.llm.line_dedup import deduplicate_lines
from featurekit.llm.near_dedup import near_duplicate_groups
from featurekit.llm.quality import score_quality
from featurekit.llm.substring_dedup import deduplicate_substrings
from featurekit.sources.scratch import create_scratch_dir


def load(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read ``<table>.parquet`` from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_manifest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Assign document chunks to 2048-token sequences, with a CRC-32 of each chunk's token IDs."""
    chunks = packing.chunk_documents(docs, tokenizer_file or default_tokenizer())
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(load(spark, folder))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Match each document to the benchmark items it contains."""
    return find_contamination(load(spark, folder), load(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(load(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, learned from ``labels``, and its ``keep`` flag."""
    return score_quality(load(spark, folder), load(spark, folder, "labels"))


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ``pages`` as WARC archives, then read them back and summarise each page."""
    output_dir = output_dir or create_scratch_dir(spark, "archives")
    warc.write_archives(load(spark, folder, "pages"), output_dir)
    return warc.describe_pages(warc.read_chunks(spark, output_dir))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash, as 16 hex digits, and its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(load(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document and return a ``span_report``."""
    docs = load(spark, folder)
    return span_report(
        pii.detect_pii(docs, pii.train_corpus_tagger(docs)), pii.RULE_KINDS
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in each document and return a ``span_report``."""
    return span_report(
        secret_scan.find_secrets(load(spark, folder)), secret_scan.RULE_KINDS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document totals for duplicate spans (100+ bytes) and the kept text's SHA-256."""
    return deduplicate_substrings(load(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def span_report(detections: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Report ``n_<kind>`` per rule and all ``spans`` as ``kind:start:end,...`` for each ``doc_id``.

    ``base_sha256`` is the digest of that list for the rule-based spans only, so it is unaffected by
    model retraining.
    """

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", items)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
