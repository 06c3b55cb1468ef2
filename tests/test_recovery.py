"""Runs that stop half-way, first runs, and tables stored as folders."""

import datetime as dt
import os

import pytest

from kredo import jobs, schemas
from kredo.config import RunConfig
from kredo.operators.approx import approx_active_customers
from kredo.plans import daily_run
from kredo.plans.backfill import rating_backfill
from kredo.plans.daily_run import RatingStore, run_day
from kredo.sources.snapshots import SnapshotTable
from tests.helpers import shipments_df

ROWS = [
    ("A", "2024-08-20 10:00", 1, 100, 0, 0, 7),
    ("A", "2024-08-21 10:00", 2, 50, 1, 1, 9),
    ("B", "2024-08-22 09:00", 1, 10, 0, 1, 7),
    ("", "2024-08-23 09:00", 3, 10, 0, 1, 7),
]
DAY = dt.date(2024, 8, 31)


@pytest.mark.parametrize("stop", ["report", "append_log"])
def test_log_holds_complete_attempts_only(spark, workdir, monkeypatch, stop):
    ships, store = shipments_df(spark, ROWS), RatingStore(spark, os.path.join(workdir, "store"))

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(RatingStore, stop, fail)
        with pytest.raises(RuntimeError):
            run_day(spark, ships, store, RunConfig(as_of=DAY))
    result = run_day(spark, ships, store, RunConfig(as_of=DAY))
    assert result.log.count() == result.history.count() == 3
    assert run_day(spark, ships, store, RunConfig(as_of=DAY)).log.count() == 6


def test_backfill_resumes_after_a_day_without_its_marker(spark, workdir, monkeypatch):
    ships, store = shipments_df(spark, ROWS), RatingStore(spark, os.path.join(workdir, "store"))
    run = daily_run.run_day

    def run_then_stop(*args):
        run(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr("kredo.plans.backfill.run_day", run_then_stop)
        with pytest.raises(RuntimeError):
            rating_backfill(spark, ships, store, DAY, DAY)
    assert rating_backfill(spark, ships, store, DAY, DAY).log.count() == 3


def test_rerun_of_an_older_day_is_no_base_for_later_ones(spark, workdir):
    table = SnapshotTable(spark, workdir, "history")
    for tag in ("2024-08-30", "2024-08-31", "2024-08-30"):
        table.publish(spark.range(1), tag)
    assert table.latest(before=dt.date(2024, 9, 1)).day == DAY
    assert table.latest(before=DAY).number == 3
    assert table.newest().number == 3


def test_first_run_without_history_and_log(spark, workdir):
    shipments_df(spark, ROWS).write.parquet(f"{workdir}/shipments.parquet")
    previous = jobs.previous_snapshot(spark, workdir)
    assert previous.count() == 0 and len(previous.columns) == 3
    assert {r.customer_phone for r in jobs.daily_rating_run(spark, workdir).collect()} == {"A", "B", ""}


def test_streams_read_folders_of_part_files(spark, workdir):
    shipments_df(spark, ROWS * 5).repartition(4).write.parquet(f"{workdir}/shipments.parquet")
    for name in ("recent_activity", "daily_shipment_counts"):
        out = f"{workdir}/out-{name}"
        batch = sorted(map(tuple, getattr(jobs, name)(spark, workdir).collect()), key=repr)
        for _ in range(2):
            found = getattr(jobs, f"streaming_{name}")(spark, workdir, out_root=out, files_per_batch=1)
            assert sorted(map(tuple, found.collect()), key=repr) == batch != []


def test_empty_buyer_key_counts_as_a_buyer(spark):
    assert approx_active_customers(shipments_df(spark, ROWS)).first().estimate == 3.0


def test_drop_ingest_of_an_empty_table_publishes_counts(spark, workdir):
    spark.createDataFrame([], schemas.SHIPMENT_DROPS).write.parquet(f"{workdir}/shipment_drops.parquet")
    assert jobs.shipment_drop_ingest(spark, workdir, out_dir=f"{workdir}/out").count() == 0
    assert os.path.exists(f"{workdir}/out/counts/_SUCCESS")
