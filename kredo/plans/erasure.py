"""Erase buyers from every stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.functions.columns import phone_number
from kredo.sources.snapshots import SnapshotTable

DEFAULT_NUMBERS = ("9999999991",)

def typed_phone(rows: DataFrame) -> Column:
    """The buyer's phone as typed; a landed line has it in its second field."""
    return F.col("customer_phone") if "customer_phone" in rows.columns else F.get(F.split("line", r"\|"), F.lit(1))


def erase_buyers(spark: SparkSession, tables: dict[str, DataFrame], phone_numbers: Sequence[str], root: str) -> DataFrame:
    """Write each table without the rows of the listed ten-digit numbers, in whatever spelling; return what was removed.

    ``root`` must hold no tables yet, so that no earlier version of them keeps
    the buyers; the tables that were read are to be deleted once this is
    complete.  Other rows stay as they are, repeats included.
    """
    listed = F.coalesce(phone_number("_phone").isin(list(phone_numbers)), F.lit(False))
    reports = []
    for name, rows in tables.items():
        table = SnapshotTable(spark, root, name)
        if table.versions():
            raise ValueError(f"{table.path} has earlier versions, which may hold the buyers")
        marked = rows.withColumn("_phone", typed_phone(rows))
        table.publish(marked.where(~listed).drop("_phone"), "erased")
        reports.append(
            marked.select("_phone", listed.alias("_listed")).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_before"),
                F.count_if("_listed").alias("rows_removed"),
                F.count_distinct(F.when(F.col("_listed"), F.col("_phone"))).alias("spellings_removed"),
            )
        )
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report
