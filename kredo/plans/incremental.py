"""Ratings kept up to date from the shipment rows loaded since the last run.

Two tables hold the state.  ``current`` has every shipment's newest version,
filed by ranges of shipment ids, so that a run opens only the ranges that its
new rows touch.  ``days`` has what features need of them: totals per buyer,
company and day.  A changed shipment takes its old version out of these totals
and adds its new one, so a run writes changes only, as segments of both tables.

A third table lists the segments that belong together.  It is written last: a
run that stops earlier leaves the old state as it was, and its torn segments
are never read.  Every thirtieth run writes both tables anew as one segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kredo import schemas
from kredo.config import RunConfig
from kredo.functions.columns import day_of
from kredo.operators.activity import pair_totals_of_days
from kredo.operators.features import feature_windows, features_from_pairs
from kredo.operators.shipments import current_shipments, is_eligible
from kredo.session import cut_lineage
from kredo.sources.snapshots import SegmentTable, SnapshotTable

#: Shipment ids in a folder of the ``current`` table.
IDS_PER_RANGE = 1 << 24
#: Segments that are read together before they are merged into one.
MOST_SEGMENTS = 30

CURRENT = T.StructType([*schemas.SHIPMENTS.fields, T.StructField("id_range", T.LongType())])
COUNTS = ("rows", "returns", "prepaid", "valued")
KEYS = ("customer_phone", "company_id", "day")
DAYS = T.StructType(
    [
        T.StructField("customer_phone", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("day", T.DateType()),
        *(T.StructField(c, T.LongType()) for c in COUNTS),
        T.StructField("value", T.DecimalType(28, 4)),
    ]
)


def _summed(days: DataFrame) -> DataFrame:
    """Totals by buyer, company and day; those that changes cancel out are left out."""
    value = F.sum("value").cast("decimal(28,4)").alias("value")
    sums = days.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in COUNTS), value)
    return sums.where(" or ".join(f"{c} != 0" for c in COUNTS) + " or value != 0")


def _signed_totals(shipments: DataFrame, sign: int, cfg: RunConfig) -> DataFrame:
    """What shipments add to the daily totals, or take from them."""
    total = F.col("shipment_total")
    flags = {"rows": F.lit(True), "returns": F.col("is_return") == 1, "prepaid": F.col("cod") == 0, "valued": total.isNotNull()}
    counts = [F.when(flags[c], sign).otherwise(0).cast("long").alias(c) for c in COUNTS]
    value = (F.coalesce(total, F.lit(0)) * sign).cast("decimal(28,4)").alias("value")
    dated = shipments.where(is_eligible(cfg)).withColumn("day", day_of("assigned_date_time")).where("day is not null")
    return dated.select(*KEYS, *counts, value)


class RatingState:
    """The stored state under ``root``.  One run at a time may change it."""

    def __init__(self, spark: SparkSession, root: str, cfg: RunConfig = RunConfig()):
        self.spark, self.cfg = spark, cfg
        self.current = SegmentTable(spark, root, "current")
        self.days = SegmentTable(spark, root, "days")
        self.states = SnapshotTable(spark, root, "states")

    def segments(self) -> list[tuple[str, str]]:
        """Names of the segments of ``current`` and ``days`` that make up the newest complete state."""
        newest = self.states.newest()
        return [tuple(r) for r in self.states.read(newest, "current string, days string").collect()] if newest else []

    def _read(self, table: SegmentTable, schema: T.StructType, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema)
        return table.read_all(schema).where(F.col("segment").isin(names)).drop("segment")

    def update(self, loaded: DataFrame, tag: str) -> None:
        """Take in shipment rows, in any order, also ones that are there already; then the new state is complete."""
        held = self.segments()
        id_range = F.floor(F.col("shipment_id") / IDS_PER_RANGE).cast("long")
        fresh = cut_lineage(current_shipments(loaded.select(*schemas.SHIPMENT_COLUMNS)).withColumn("id_range", id_range))
        # One number for millions of ids: partition values that the scan of the stored table is pruned by.
        touched = [r.id_range for r in fresh.select("id_range").distinct().collect()]
        stored = self._read(self.current, CURRENT, [current for current, _ in held])
        known = stored.where(F.col("id_range").isin(touched)).join(fresh.select("shipment_id"), "shipment_id", "left_semi")
        known = current_shipments(known.select(*CURRENT.fieldNames()))
        before = known.select("shipment_id", F.struct(*schemas.SHIPMENT_COLUMNS).alias("before"))
        later = F.col("before").isNull() | (F.struct("updated_at") > F.struct(F.col("before.updated_at").alias("updated_at")))
        changed = cut_lineage(fresh.join(before, "shipment_id", "left").where(later))

        rows = changed.select(*CURRENT.fieldNames())
        replaced = changed.where("before is not null").select("before.*")
        days = _summed(_signed_totals(rows, 1, self.cfg).unionByName(_signed_totals(replaced, -1, self.cfg)))
        if len(held) >= MOST_SEGMENTS:
            rows = current_shipments(stored.unionByName(rows))
            days = _summed(self._read(self.days, DAYS, [d for _, d in held]).unionByName(days))
            held = []
        written = self.current.publish(rows, tag, partition_by=["id_range"]), self.days.publish(days, tag)
        state = self.spark.createDataFrame([*held, tuple(v.name for v in written)], "current string, days string")
        self.states.publish(state.coalesce(1), tag)

    def features(self, cfg: RunConfig | None = None) -> DataFrame:
        """The feature table for a run date, from the stored totals alone."""
        cfg = cfg or self.cfg
        days = _summed(self._read(self.days, DAYS, [d for _, d in self.segments()]))
        return features_from_pairs(pair_totals_of_days(days, *feature_windows(cfg)), cfg)
