"""Typed readers for the input tables.

Every read names its schema, so a drifting file fails loudly instead of
silently changing types, and Parquet only decodes the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo import schemas
from kredo.sources.snapshots import path_exists


def table_path(base_dir: str, name: str) -> str:
    """``<base_dir>/<name>.parquet``: the layout of a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_shipments(spark: SparkSession, path: str) -> DataFrame:
    """The shipment report, every loaded version, with its declared schema."""
    return spark.read.schema(schemas.SHIPMENTS).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A 34-column rating table (latest ratings or rolling log); empty before the first run has created it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.HISTORY)
    return spark.read.schema(schemas.HISTORY).parquet(path).select(*schemas.HISTORY_COLUMNS)


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Landed shipment files, one row per raw text line."""
    return spark.read.schema(schemas.SHIPMENT_DROPS).parquet(path)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
