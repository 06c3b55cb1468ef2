"""Pipe-delimited text export of a table, read back with its declared schema.

Conventions: a header line; NULL as an empty field and the empty string as
``""``; dates as yyyy-MM-dd and zone-less timestamps with microseconds;
doubles in Java's round-trip form; values holding '|', quotes or line breaks
are quoted, with quotes doubled.  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


# Stands for an unquoted empty field while parsing; a NUL character never
# occurs in the exported text columns.
READ_NULL_MARKER = "\u0000"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as pipe-delimited text files under a new folder ``path``."""
    df.write.mode("errorifexists").options(**OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read pipe-delimited files back with an explicit schema (no inference)."""
    return (
        spark.read.schema(schema)
        .options(**OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        # An unquoted empty field is NULL and a quoted one ("") is the empty
        # string.  The parser substitutes nullValue for unquoted empties and
        # emptyValue for quoted ones, so give them different markers.
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
