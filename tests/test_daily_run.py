"""Daily runs on versioned snapshots: first run, next day, reruns and torn writes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators.features import customer_features
from kredo.plans.backfill import features_by_day, rating_backfill, visible_on
from kredo.plans.daily_run import RatingStore, run_day
from kredo.sources.snapshots import SnapshotTable
from tests.helpers import shipments_df

ROWS = [
    ("A", "2024-08-30 10:00", 1, 100, 0, 0, 7),
    ("A", "2024-08-29 10:00", 2, 120, 0, 0, 7),
    ("A", "2024-05-01 10:00", 2, 120, 0, 1, 7),
    ("B", "2024-08-31 09:00", 1, 50, 1, 1, 7),
    ("C", "2024-08-10 09:00", 3, 70, 0, 0, 7),
    ("C", "2024-03-10 09:00", 3, 70, 0, 0, 7),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_first_run_and_rerun(spark, workdir):
    ships = shipments_df(spark, ROWS)
    store = RatingStore(spark, os.path.join(workdir, "store"))
    cfg = RunConfig(as_of=dt.date(2024, 8, 31))
    first = run_day(spark, ships, store, cfg)
    assert first.history.count() == 3 and first.log.count() == 3
    counts = first.reports["customer_counts"].collect()[0]
    assert (counts.active_customers, counts.rated_ever) == (3, 3)
    assert sum(r.customers for r in first.reports["transition_counts"].collect()) == 0

    again = run_day(spark, ships, store, cfg)
    assert rows_of(again.history) == rows_of(first.history)
    assert again.log.count() == 6  # each completed attempt appends the day again


def test_rerun_ignores_torn_snapshot(spark, workdir):
    ships = shipments_df(spark, ROWS)
    store = RatingStore(spark, os.path.join(workdir, "store"))
    day1 = RunConfig(as_of=dt.date(2024, 8, 30))
    day2 = RunConfig(as_of=dt.date(2024, 8, 31))
    run_day(spark, ships, store, day1)
    clean = run_day(spark, ships, store, day2).history
    expected = rows_of(clean)
    # A folder without _SUCCESS stands for a publish that stopped half-way.
    torn = SnapshotTable(spark, store.root, "history")
    os.makedirs(os.path.join(torn.path, "v00000099_2024-08-31"))
    with open(os.path.join(torn.path, "v00000099_2024-08-31", "part-0.parquet"), "w") as fh:
        fh.write("partial")
    rerun = run_day(spark, ships, store, day2)
    assert rows_of(rerun.history) == expected
    prev = {r.customer_phone for r in rerun.previous.collect()}
    assert prev == {r.customer_phone for r in run_day(spark, ships, RatingStore(spark, os.path.join(workdir, "s2")), day1).history.collect()}


def test_next_day_uses_previous_history(spark, workdir):
    ships = shipments_df(spark, ROWS)
    store = RatingStore(spark, os.path.join(workdir, "store"))
    early = run_day(spark, ships, store, RunConfig(as_of=dt.date(2024, 8, 10)))
    later = run_day(spark, ships, store, RunConfig(as_of=dt.date(2024, 8, 31)))
    # Rows dated after the run date count as recent, so B is rated on 08-10 too.
    assert rows_of(later.previous) == rows_of(early.history.select("customer_phone", "customer_rating", "bins_rating"))
    assert later.history.count() == 3


def test_backfill_of_one_day_equals_run(spark, workdir):
    ships = shipments_df(spark, ROWS)
    day = dt.date(2024, 8, 30)
    bf = rating_backfill(spark, ships, RatingStore(spark, os.path.join(workdir, "bf")), day, day)
    direct = run_day(spark, visible_on(ships, day), RatingStore(spark, os.path.join(workdir, "d")), RunConfig(as_of=day))
    assert rows_of(bf.history) == rows_of(direct.history)


def test_features_of_many_days_come_from_one_shuffle_of_the_shipments(spark):
    first = shipments_df(spark, [*ROWS, (None, "2024-08-20 10:00", 1, 5, 0, 0, 7), ("D", None, 1, 5, 0, 0, 7), ("E", "2024-08-28 10:00", 1, 5, 0, 0, 8)])
    later = lambda when, **new: first.withColumns({"updated_at": F.lit(when).cast("timestamp_ntz"), **{c: F.lit(v).cast(first.schema[c].dataType) for c, v in new.items()}})
    # Cancelled by the 30th and back on the 31st, with another buyer and a later day; the last version is loaded before its day.
    ships = first.unionByName(later("2024-08-30 12:00", shipment_status_id=8).where("shipment_id in (1, 2, 5)"))
    ships = ships.unionByName(later("2024-08-31 12:00", customer_phone="F", shipment_total=9).where("shipment_id in (1, 5)"))
    ships = ships.unionByName(later("2024-08-29 23:00", assigned_date_time="2024-08-31 08:00").where("shipment_id = 6"))
    ships = ships.unionByName(ships)
    days = [dt.date(2024, 8, d) for d in (28, 29, 30, 31)]
    together = features_by_day(ships, days)
    found = together.collect()
    for day in days:
        alone = rows_of(customer_features(visible_on(ships, day), RunConfig().for_day(day)))
        assert alone and sorted((tuple(r)[:-1] for r in found if r.run_day == day), key=str) == alone
    plan = together._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert sum("Exchange rangepartitioning" in line and "Reused" not in line for line in plan) == 1


def test_backfill_resumes(spark, workdir):
    ships = shipments_df(spark, ROWS)
    store = RatingStore(spark, os.path.join(workdir, "bf"))
    rating_backfill(spark, ships, store, dt.date(2024, 8, 29), dt.date(2024, 8, 30))
    n = len(store.history.versions())
    done = rating_backfill(spark, ships, store, dt.date(2024, 8, 29), dt.date(2024, 8, 31))
    assert len(store.history.versions()) == n + 1
    assert done.history.count() == 3


def test_stacked_report_matches_report_tables(spark, workdir):
    from kredo.operators.reports import stack_reports

    ships = shipments_df(spark, ROWS)
    day = run_day(spark, ships, RatingStore(spark, os.path.join(workdir, "store")), RunConfig(as_of=dt.date(2024, 8, 31)))
    stacked = {(r.report, r.item, r.metric): r.value for r in stack_reports(day.reports).collect()}
    assert len(stacked) == 2 + 6 * 2 + 36 + 36 + 1 + 1
    counts = day.reports["customer_counts"].collect()[0]
    assert stacked[("customer_counts", "all", "active_customers")] == counts.active_customers
    for r in day.reports["rating_histogram"].collect():
        assert stacked[("rating_histogram", r.customer_rating_bucket, "count")] == r["count"]
        assert stacked[("rating_histogram", r.customer_rating_bucket, "percent")] == r.percent
    for r in day.reports["transition_counts"].collect():
        assert stacked[("transition_counts", f"{r.previous_bin} -> {r.current_bin}", "customers")] == r.customers
    assert stacked[("missing_ratings", "all", "missing")] == day.reports["missing_ratings"].collect()[0].missing
