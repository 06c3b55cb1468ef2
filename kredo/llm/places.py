"""Number the rows of sorted groups, whatever their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.session import cut_lineage


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``place``, counted from 0 by ``order`` within their group (nulls first), and ``size``, the group's rows.

    Rows are dealt out by ranges of group and order, so a group may fill many tasks; only the number of rows that each
    task has of each group is put together. ``group`` is never null. Rows must come out alike each time that they are
    read, as after a checkpoint, and ``order`` should tell most of them apart.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    marked = cut_lineage(sorted_rows.withColumn("row", F.monotonically_increasing_id()))
    # The upper bits of such an id are the task, the lower ones count its rows.
    task = F.shiftright("row", 33).alias("task")
    runs = marked.groupBy(F.col(group), task).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("task")) - F.col("rows")
    runs = runs.select(F.col(group), "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    placed = marked.select("*", task).join(runs, [group, "task"])
    return placed.select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "size")
