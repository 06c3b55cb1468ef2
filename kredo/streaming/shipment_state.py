"""Shipment measures while shipment versions stream in.

Versions arrive in any order.  Spark's own streaming aggregation keeps each
shipment's newest version in its state store, and every micro-batch writes
the shipments that it changed.  A result reads the newest written row per
shipment, like the batch jobs read the newest loaded version, so it stays
right when a version moves a shipment out of a day, a window or eligibility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig
from kredo.operators.activity import recent_activity
from kredo.operators.series import daily_shipment_counts
from kredo.streaming.batches import BatchFolders


def read_shipment_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Shipment versions from the Parquet files of a folder, or from a single file."""
    reader = spark.readStream.schema(schemas.SHIPMENTS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def newest_versions(stream: DataFrame) -> DataFrame:
    row = F.struct(*schemas.SHIPMENT_COLUMNS)
    # In a struct, a missing load time is the oldest and not left out.
    newest = stream.groupBy("shipment_id").agg(F.max_by(row, F.struct("updated_at")).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in schemas.SHIPMENT_COLUMNS])


def _changed_shipments(spark: SparkSession, stream: DataFrame, out_root: str) -> DataFrame:
    """Process all available versions; return every row that a micro-batch has written."""
    folders = BatchFolders(spark, f"{out_root}/changed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folders.write(batch, batch_id, newest_versions)

    query = (
        newest_versions(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return folders.read(schemas.SHIPMENTS)


def streaming_recent_activity(
    spark: SparkSession, stream: DataFrame, out_root: str, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Process all available shipment versions, then return recent activity so far.

    Restarting with the same ``out_root`` resumes from the checkpoint.
    """
    return recent_activity(_changed_shipments(spark, stream, out_root), cfg)


def streaming_daily_shipment_counts(spark: SparkSession, stream: DataFrame, out_root: str) -> DataFrame:
    """Process all available shipment versions, then return the daily series so far."""
    return daily_shipment_counts(_changed_shipments(spark, stream, out_root))
