"""Ingest landed shipment lines as they arrive.

Parsing a line needs nothing but the line, so the stream is stateless:
every micro-batch is parsed, tagged valid or quarantined, and written once
per batch id.  After all lines arrive the output equals the batch ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kredo import schemas
from kredo.sources.drops import line_counts, parse_lines, quarantined_lines, valid_lines
from kredo.streaming.batches import BatchFolders

PARSED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        *[f for f in schemas.SHIPMENTS.fields if f.name != "updated_at"],
    ]
)


def read_drop_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SHIPMENT_DROPS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def streaming_drop_ingest(spark: SparkSession, stream: DataFrame, out_root: str) -> dict:
    """Process all available lines; return valid rows, quarantine and per-file counts."""
    folders = BatchFolders(spark, f"{out_root}/lines")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Every line stays; folding only puts small files together.
        folders.write(parse_lines(batch).select(*PARSED.fieldNames()), batch_id, lambda lines: lines)

    query = (
        stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lines = folders.read(PARSED)
    return {"valid": valid_lines(lines), "quarantine": quarantined_lines(lines), "counts": line_counts(lines)}
