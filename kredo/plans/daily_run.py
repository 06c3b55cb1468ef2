"""The daily rating run, end to end, on versioned snapshots.

Order of work for one run date ``as_of``:

1. Build the feature table from the shipment report and publish it.
2. Score it once and publish the 36-column scored table; history, log and
   reports all read that one published copy.
3. Pick the base history: the newest complete history snapshot produced
   before ``as_of`` (or the seed tables on a first run).  ``previous`` for
   the reports is bound to that immutable snapshot, so it cannot change
   under the upsert.
4. Publish the new history (survivors plus today's batch) as a new
   snapshot; the old one stays readable until the new one is complete.
5. Publish the six report tables.
6. Add the batch to the log as a segment of its own, filed by stamp day.
   Rows stamped before ``as_of - 15`` expire with it: readers leave them
   out, and no retained row is written again.  This comes last and completes
   the attempt, so the log never holds an unfinished one.

A rerun of the same day after any stop (before, during or after
publishing) therefore starts again from the same base history and yields
the same history.  The log is an append log: each completed attempt
appends the day's batch to it again, and the repeat stays visible.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kredo import schemas
from kredo.config import RunConfig, ScoreConfig
from kredo.operators import history as hist
from kredo.operators import reports
from kredo.operators.features import customer_features
from kredo.operators.scoring import ratings_from_features
from kredo.sources.snapshots import SEED_TAG, SegmentTable, SnapshotTable, Version
from kredo.sources.tables import conform

REPORT_NAMES = (
    "customer_counts",
    "rating_histogram",
    "transition_counts",
    "transition_percent",
    "missing_ratings",
    "rating_swings",
)
#: A log row with the stamp day that it is filed under.
FILED = T.StructType([*schemas.HISTORY.fields, T.StructField("log_day", T.DateType())])


class RatingStore:
    """The tables a daily run maintains, each a versioned snapshot table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.features = SnapshotTable(spark, self.root, "features")
        self.ratings = SnapshotTable(spark, self.root, "ratings")
        self.history = SnapshotTable(spark, self.root, "history")
        self.bin_moves = SnapshotTable(spark, self.root, "bin_moves")
        self.log = SegmentTable(spark, self.root, "log")

    def report(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/reports", name)

    def read_history(self, version: Version) -> DataFrame:
        return self.history.read(version, schemas.HISTORY).select(*schemas.HISTORY_COLUMNS)

    def read_log(self, cfg: RunConfig = RunConfig()) -> DataFrame:
        """The log as it stands: all complete segments, without the days that had expired when a later one was added.

        Segment and day are partition columns, so files of expired days are not opened.  Segments whose tag is no run
        day let nothing expire.
        """
        live: dict[dt.date | None, list[str]] = {}
        cutoff = None
        for version in reversed(self.log.versions()):
            if version.day:
                cutoff = max(cutoff or dt.date.min, cfg.for_day(version.day).log_cutoff)
            live.setdefault(cutoff, []).append(version.name)
        if not live:
            return self.spark.createDataFrame([], schemas.HISTORY)
        day = F.col("log_day")
        kept = [F.col("segment").isin(names) & (day.isNull() | (day >= F.lit(since)) if since else F.lit(True)) for since, names in live.items()]
        return self.log.read_all(FILED).where(reduce(or_, kept)).select(*schemas.HISTORY_COLUMNS)

    def append_log(self, rows: DataFrame, tag: str) -> DataFrame:
        """Add rows to the log as one segment, and return them from there."""
        filed = rows.select(*schemas.HISTORY_COLUMNS).withColumn("log_day", hist.log_day())
        return self.log.read(self.log.publish(filed, tag, partition_by=["log_day"]), FILED).select(*schemas.HISTORY_COLUMNS)

    def start_log(self, seed: DataFrame | None) -> None:
        """Take over a log kept elsewhere as the first segment, unless this one has begun."""
        if seed is not None and not self.log.versions():
            self.append_log(conform(seed, schemas.HISTORY), SEED_TAG)

    def base_history(self, before, seed: DataFrame | None) -> DataFrame:
        """Newest complete history produced before ``before``.

        On a first run that is the seed table, read in place; without a seed
        an empty history table is created.
        """
        version = self.history.latest(before=before)
        if version is not None:
            return self.read_history(version)
        if seed is not None:
            return conform(seed, schemas.HISTORY)
        return self.read_history(self.history.publish(self.spark.createDataFrame([], schemas.HISTORY), SEED_TAG))


@dataclass
class DayResult:
    as_of: str
    history: DataFrame
    log: DataFrame
    ratings: DataFrame
    previous: DataFrame
    reports: dict


def run_day(
    spark: SparkSession,
    shipments: DataFrame,
    store: RatingStore,
    cfg: RunConfig = RunConfig(),
    sc: ScoreConfig = ScoreConfig(),
    seed_history: DataFrame | None = None,
    seed_log: DataFrame | None = None,
    features: DataFrame | None = None,
) -> DayResult:
    """Run one day and publish features, ratings, history, reports and log.

    ``features`` are the day's feature rows where they have been computed from ``shipments`` before.
    """
    tag = cfg.as_of.isoformat()
    features_v = store.features.publish(customer_features(shipments, cfg) if features is None else features, tag)
    features = store.features.read(features_v, schemas.FEATURES)
    ratings_v = store.ratings.publish(ratings_from_features(features, cfg, sc), tag)
    ratings = store.ratings.read(ratings_v, schemas.RATINGS).select(*schemas.RATING_COLUMNS)
    batch = hist.to_history_rows(ratings)

    base = store.base_history(cfg.as_of, seed_history)
    previous = hist.previous_snapshot(base)

    history = store.read_history(store.history.publish(hist.history_upsert(base, batch), tag))
    moves = store.bin_moves.publish(reports.bin_moves(hist.rating_pairs(previous, history)).coalesce(1), tag)
    moves = store.bin_moves.read(moves, schemas.BIN_MOVES)
    tables = {
        "customer_counts": reports.customer_counts(features, history),
        "rating_histogram": reports.rating_histogram(history),
        "transition_counts": reports.transition_counts(moves),
        "transition_percent": reports.transition_percent(moves),
        "missing_ratings": reports.missing_ratings(history),
        "rating_swings": reports.rating_swings(moves),
    }
    names = list(tables)
    targets = [store.report(name) for name in names]
    versions = _concurrently(*[
        (lambda t=t, df=tables[n]: t.publish(df.coalesce(1), tag)) for t, n in zip(targets, names)
    ])
    published = {n: t.read(v) for n, t, v in zip(names, targets, versions)}
    store.start_log(seed_log)
    store.append_log(batch, tag)
    return DayResult(tag, history, store.read_log(cfg), ratings, previous, published)


def _concurrently(*actions):
    """Run independent Spark actions from a few driver threads; results in order.

    Small jobs then share the cluster instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
