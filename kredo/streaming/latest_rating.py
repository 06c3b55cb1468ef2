"""Keep each buyer's latest rating current while log rows stream in.

The newest row per buyer is a monotone maximum (by stamp, then rating,
NULLs lowest), so Spark's own streaming aggregation keeps it in the state
store; every micro-batch writes the buyers it changed, once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo import schemas
from kredo.streaming.batches import BatchFolders


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.HISTORY).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def latest_rows(stream: DataFrame) -> DataFrame:
    order = F.struct("updated_at", "customer_rating")
    row = F.struct(*schemas.HISTORY_COLUMNS)
    return stream.groupBy("customer_phone").agg(F.max_by(row, order).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in schemas.HISTORY_COLUMNS]
    )


def streaming_latest_rating(spark: SparkSession, stream: DataFrame, out_root: str) -> DataFrame:
    """Process all available log rows, then return the latest row per buyer."""
    folders = BatchFolders(spark, f"{out_root}/snapshots")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folders.write(batch, batch_id, latest_rows)

    query = (
        latest_rows(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_rows(folders.read(schemas.HISTORY))
