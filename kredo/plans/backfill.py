"""Replay the daily run over a range of past run dates, in date order.

Each day sees only what it could have seen: shipment versions loaded
before the next midnight and assigned on or before the day; the current
version is then chosen among those rows.  Each day publishes everything a
daily run does before the next day starts.  Markers record where each day
began and that it is complete, so a stopped backfill resumes after the last
complete day.

The features of the days to come are computed together: which version of a
shipment is current changes little from day to day, so the shipments are
shuffled once and not again for every day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kredo import schemas
from kredo.config import RunConfig, ScoreConfig
from kredo.functions.columns import day_of
from kredo.operators.activity import pair_totals
from kredo.operators.features import feature_windows, features_from_pairs
from kredo.operators.shipments import is_eligible
from kredo.plans.daily_run import DayResult, RatingStore, run_day
from kredo.sources.snapshots import Marker, SnapshotTable

#: Days whose features are computed together.
DAYS_TOGETHER = 7

#: Between a begun day and the number of the newest log version at that time, in a marker's name.
AFTER_LOG = "-after-log-"


def visible_on(shipments: DataFrame, day: dt.date) -> DataFrame:
    """Shipment rows a run on ``day`` could have seen."""
    next_midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    limit = F.lit(next_midnight).cast("timestamp_ntz")
    return shipments.where((F.col("updated_at") < limit) & (F.col("assigned_date_time") < limit))


def eligible_versions(shipments: DataFrame, first: dt.date, last: dt.date, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Eligible shipment versions that are current for a run on any day from ``first`` to ``last``.

    A version is current from the day ``since`` on, and no longer on the day ``until`` (NULL: to the end).
    """
    since = F.greatest(F.lit(first), day_of("updated_at"), day_of("assigned_date_time"))
    later = Window.partitionBy("shipment_id").orderBy(F.col("updated_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = visible_on(shipments, last).withColumn("since", since).withColumn("until", F.min("since").over(later))
    current = versions.where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    return current.where(is_eligible(cfg)).withColumn("day", day_of("assigned_date_time"))


def features_by_day(shipments: DataFrame, days: list[dt.date], cfg: RunConfig = RunConfig()) -> DataFrame:
    """The feature tables of several run days, each from what the day could see, with the day in ``run_day``.

    All days read one shuffle by ranges of buyer and company, which also splits very large buyers.  A day picks its versions
    inside its measures: a filter would move below that shuffle, and each day would need its own.
    """
    versions = eligible_versions(shipments, min(days), max(days), cfg).repartitionByRange("customer_phone", "company_id")

    def of_day(day: dt.date) -> DataFrame:
        current = (F.col("since") <= F.lit(day)) & (F.col("until").isNull() | (F.col("until") > F.lit(day)))
        windows, days_kept, spans = feature_windows(cfg.for_day(day))
        windows, spans = ({name: current & inside for name, inside in ranges.items()} for ranges in (windows, spans))
        return features_from_pairs(pair_totals(versions, windows, days_kept, spans), cfg.for_day(day)).withColumn("run_day", F.lit(day))

    return reduce(DataFrame.unionByName, map(of_day, days))


def _with_features(shipments: DataFrame, store: RatingStore, days: list[dt.date], cfg: RunConfig) -> Iterator[tuple[dt.date, DataFrame]]:
    """Each day with its feature rows, which are written for some days ahead."""
    ahead = SnapshotTable(store.spark, store.root, "features_ahead")
    for at in range(0, len(days), DAYS_TOGETHER):
        together = days[at : at + DAYS_TOGETHER]
        version = ahead.publish(features_by_day(shipments, together, cfg), together[-1].isoformat(), partition_by=["run_day"])
        rows = ahead.read(version, T.StructType([*schemas.FEATURES.fields, T.StructField("run_day", T.DateType())]))
        for day in together:
            yield day, rows.where(F.col("run_day") == F.lit(day)).drop("run_day")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _finished_unmarked(store: RatingStore, day: dt.date, names: set[str]) -> bool:
    """Whether a day that was begun has published its log, which a run does last, and only its marker is missing."""
    begun = [int(name.split(AFTER_LOG)[1]) for name in names if name.startswith(f"{day.isoformat()}{AFTER_LOG}")]
    return bool(begun) and any(v.day == day and v.number > min(begun) for v in store.log.versions())


def rating_backfill(
    spark: SparkSession,
    shipments: DataFrame,
    store: RatingStore,
    first_day: dt.date,
    last_day: dt.date,
    cfg: RunConfig = RunConfig(),
    sc: ScoreConfig = ScoreConfig(),
    seed_history: DataFrame | None = None,
    seed_log: DataFrame | None = None,
) -> DayResult | None:
    """Run every day from ``first_day`` to ``last_day``; return the last day's result.

    Days already marked complete in this store are skipped, so calling the
    function again after a stop resumes where it left off.
    """
    progress = Marker(spark, f"{store.root}/_backfill_progress")
    names = set(progress.names())
    result = None
    open_days = [d for d in days_between(first_day, last_day) if d.isoformat() not in names and not _finished_unmarked(store, d, names)]
    for day, features in _with_features(shipments, store, open_days, cfg):
        newest = store.log.newest()
        progress.set(f"{day.isoformat()}{AFTER_LOG}{newest.number if newest else 0}")
        result = run_day(spark, visible_on(shipments, day), store, cfg.for_day(day), sc, seed_history, seed_log, features)
        progress.set(day.isoformat())
    if result is None:
        last_history = store.history.latest()
        if last_history is None:
            return None
        return DayResult(
            last_day.isoformat(), store.read_history(last_history), store.read_log(cfg), None, None, {}
        )
    return result
