"""Publishing the current-shipment table and merging landed shipment files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo import schemas
from kredo.operators.shipments import current_shipments
from kredo.sources.snapshots import SnapshotTable, Version

DEFAULT_LOAD_TS = dt.datetime(2024, 9, 6)


def publish_current_shipments(spark: SparkSession, shipments: DataFrame, root: str, tag: str) -> tuple[SnapshotTable, Version]:
    """Write the collapsed current shipments as a new version of ``<root>/shipments_current``."""
    table = SnapshotTable(spark, root, "shipments_current")
    return table, table.publish(current_shipments(shipments).select(*schemas.SHIPMENT_COLUMNS), tag)


def latest_landed(valid: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per shipment id, the landed row from the greatest file name, then line number."""
    newest = Window.partitionBy("shipment_id").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return (
        valid.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .withColumn("updated_at", F.lit(load_ts).cast("timestamp_ntz"))
        .select(*schemas.SHIPMENT_COLUMNS)
    )


def merge_landed(current: DataFrame, valid: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Current shipments with every landed id replaced by its newest landed row."""
    landed = latest_landed(valid, load_ts)
    kept = current.join(landed.select("shipment_id"), "shipment_id", "left_anti")
    return kept.select(*schemas.SHIPMENT_COLUMNS).unionByName(landed)


def publish_merge(spark: SparkSession, shipments: DataFrame, valid: DataFrame, root: str,
                  load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Publish the merged table as a new version; the old one stays readable meanwhile."""
    table = SnapshotTable(spark, root, "shipments")
    merged = merge_landed(current_shipments(shipments), valid, load_ts)
    version = table.publish(merged, load_ts.strftime("%Y-%m-%d"))
    return table.read(version, schemas.SHIPMENTS).select(*schemas.SHIPMENT_COLUMNS)
