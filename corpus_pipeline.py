"""Turn raw documents into packed training sequences.

Each stage reads what the one before has written. A run that was stopped goes on after its last complete stage when it is
started again with the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kredo.llm.decontamination import drop_contaminated
from kredo.llm.near_duplicates import drop_near_duplicates
from kredo.llm.packing import pack_documents
from kredo.llm.personal_data import mask_personal_data
from kredo.llm.quality import keep_good_documents
from kredo.session import scratch_path
from kredo.sources.snapshots import SnapshotTable


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces.

    Each stage's result is a table in ``store_root``, by default a new folder in the shared checkpoint folder. Stages that are
    complete there are not run again; what a stopped one has left is ignored.
    """
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), store_root or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        table = SnapshotTable(spark, root, name.replace(" ", "-"))
        docs = table.read(table.newest() or table.publish(stage(spark, docs, sf_dir), "complete"))
    return docs
