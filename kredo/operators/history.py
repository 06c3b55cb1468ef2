"""Latest-rating table and rolling log maintenance, as DataFrame transforms.

The latest-rating table is a type-1 dimension: today's buyers replace their
row, everyone else keeps theirs (and its stamp) indefinitely.  The log keeps
every run's rows for 16 calendar days.  The transforms here are pure; the
publishing of snapshots lives in ``kredo.plans.daily_run``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig


def to_history_rows(ratings: DataFrame) -> DataFrame:
    """Project the 36-column scored table to the 34 stored columns."""
    return ratings.select(*schemas.HISTORY_COLUMNS)


def previous_snapshot(history: DataFrame | None, spark=None) -> DataFrame:
    """Key, rating and bin of every stored row before the run; empty when no table exists."""
    if history is None:
        return spark.createDataFrame([], schemas.PREVIOUS)
    return history.select("customer_phone", "customer_rating", "bins_rating")


def history_survivors(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose buyer is not in today's batch, unchanged (repeats included).

    A left-anti join on the buyer key, reading only the key from the batch;
    repeated batch keys cannot change an anti-join, so they are not
    de-duplicated first.
    """
    return history.join(batch.select("customer_phone"), "customer_phone", "left_anti").select(*schemas.HISTORY_COLUMNS)


def history_upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Survivors plus every batch row: each buyer rated today has exactly its batch row."""
    return history_survivors(history, batch).unionByName(batch.select(*schemas.HISTORY_COLUMNS))


def log_append(log: DataFrame, batch: DataFrame) -> DataFrame:
    """All log rows plus all batch rows, as a bag; nothing is merged."""
    return log.select(*schemas.HISTORY_COLUMNS).unionByName(batch.select(*schemas.HISTORY_COLUMNS))


def log_day() -> F.Column:
    """The stamp day a log row is filed under."""
    return F.to_date("updated_at")


def _expired(cfg: RunConfig) -> F.Column:
    """Whether a row is stamped before ``as_of - 15``; NULL without a stamp.

    Compares the stamp itself with the cutoff day's midnight, which Parquet can use to skip row groups.
    """
    return F.col("updated_at") < F.lit(dt.datetime.combine(cfg.log_cutoff, dt.time())).cast("timestamp_ntz")


def log_retention(log: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Rows stamped on or after ``as_of - 15``; rows without a stamp stay."""
    return log.where(F.col("updated_at").isNull() | ~_expired(cfg))


def log_daily_changes(log: DataFrame, batch: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """What a run changes in the log: today's rows as 'insert', expired ones as 'delete', as bags."""
    columns = schemas.HISTORY_COLUMNS
    added = batch.select(F.lit("insert").alias("change"), *columns)
    return added.unionByName(log.where(_expired(cfg)).select(F.lit("delete").alias("change"), *columns))


def newest_row_per_buyer(log: DataFrame) -> DataFrame:
    """Each buyer's row with the greatest stamp; then the greatest rating; NULLs lowest.

    Rows still tied are equal, so whichever survives is the same row.  A
    buyer's log rows are bounded by the number of runs kept, and the
    partial top-1 runs before the shuffle.
    """
    newest_first = Window.partitionBy("customer_phone").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("customer_rating").desc_nulls_last()
    )
    return (
        log.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select(*schemas.HISTORY_COLUMNS)
    )


def history_rebuild_from_log(log: DataFrame) -> DataFrame:
    """Rebuild the latest-rating table from the log: each logged buyer's newest row."""
    return newest_row_per_buyer(log)


def rating_pairs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Every previous row matched with every current row of the same buyer."""
    prev = previous.select(
        "customer_phone",
        F.col("customer_rating").alias("previous_rating"),
        F.col("bins_rating").alias("previous_bin"),
    )
    cur = current.select(
        "customer_phone",
        F.col("customer_rating").alias("current_rating"),
        F.col("bins_rating").alias("current_bin"),
    )
    return prev.join(cur, "customer_phone", "inner").select(
        "customer_phone", "previous_rating", "previous_bin", "current_rating", "current_bin"
    )


# Reference SQL (DuckDB) for the tests, over views ``rating_history`` and
# ``rating_log``.
PREVIOUS_SNAPSHOT_SQL = "SELECT customer_phone, customer_rating, bins_rating FROM rating_history"

LOG_RETENTION_SQL = """
SELECT * FROM rating_log WHERE updated_at IS NULL OR CAST(updated_at AS DATE) >= DATE '2024-08-16'
"""

HISTORY_REBUILD_FROM_LOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_phone
                               ORDER BY updated_at DESC NULLS LAST, customer_rating DESC NULLS LAST) AS rn
  FROM rating_log
) WHERE rn = 1
"""
