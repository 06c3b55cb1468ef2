"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.llm import (
    byte_dedup,
    decontamination,
    divergence,
    language_model,
    licenses,
    main_text,
    manifest,
    near_duplicates,
    packing,
    passage_dedup,
    personal_data,
    quality,
    token_counts,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, by fixed rules and a classifier trained on the labels table."""
    return quality.quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles link at three differing bits or fewer."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def passage_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one has."""
    return passage_dedup.remove_repeated_passages(table(spark, folder, "documents"), words=50).drop("kept_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    return language_model.score_texts(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def byte_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 400-byte strings that stand anywhere else."""
    return byte_dedup.remove_repeated_bytes(table(spark, folder, "documents"), length=400).drop("kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and packed into sequences of 2048 ids, one row per piece."""
    return packing.pack_documents(table(spark, folder, "documents"), window=2048, with_ids=False).drop("ids")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof in the Merkle manifest by language, with a check that finds changed rows.

    The check is given a wrong number of characters for about a seventh of the documents, those whose id has a CRC-32 that 7
    divides: exactly these must fail it.
    """
    docs, columns = table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [(F.col(c).cast("decimal(20,0)") + 1) if c == "n_chars" else F.col(c) for c in columns]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, manifest.record_digest(*changed))
    found = manifest.manifest(docs, columns, group="lang", order="doc_id", claimed=tampered)
    proof = F.sha2(F.translate("path", "<>.", ""), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it has over 1024."""
    return token_counts.count_tokens(table(spark, folder, "documents"), limit=1024)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms mark each source."""
    return divergence.source_divergence(table(spark, folder, "documents"), least_documents=3, top_terms=200)
