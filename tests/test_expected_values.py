"""Reports, log views and table checks on a few rows, with results worked out by hand."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kredo import jobs, schemas
from kredo.operators import activity, log_analytics, quality, reports, scoring, series
from kredo.plans.daily_run import RatingStore
from tests.helpers import by_key, rating_rows, shipments_df

D1, D2 = dt.datetime(2024, 8, 19, 5, 30), dt.datetime(2024, 8, 21, 5, 30)
AGAIN = D2 + dt.timedelta(hours=1)
AUG_1, AUG_20, JUL_31 = dt.date(2024, 8, 1), dt.date(2024, 8, 20), dt.date(2024, 7, 31)

SHIPMENTS = [
    ("a", "2024-08-20 10:00", 1, 100, 1, 0, 9),
    ("a", "2024-08-20 23:59", 1, 50, 0, 1, 7),
    ("a", "2024-08-01 00:00", 2, None, 0, 0, 7),
    ("b", "2024-08-20 10:00", 1, 10, 0, 1, 7),
    ("b", "2024-07-31 23:59", 1, 10, 0, 0, 7),
    ("c", "2024-08-20 10:00", 1, 5, 0, 0, 8),
    (None, "2024-08-20 10:00", None, 7, 1, 0, 7),
]


def tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def log(spark):
    return rating_rows(spark, [("A", 4.5, D1), ("A", 2.0, D2), ("A", 2.0, AGAIN), ("B", None, D1), ("B", 3.0, None), ("D", 1.0, D1)])


@pytest.fixture()
def history(spark):
    return rating_rows(spark, [("A", 2.0, AGAIN), ("B", 3.5, D1), ("C", 1.0, D1), ("C", 2.0, D2)])


def test_log_by_day(log):
    days = {r.run_day: tuple(r)[1:] for r in log_analytics.log_daily_summary(log).collect()}
    assert days == {D1.date(): (3, 3, 2.75, 1, 1, 1), D2.date(): (2, 1, 2.0, 0, 0, 2), None: (1, 1, 3.0, 0, 1, 0)}
    assert tuples(log_analytics.log_rerun_days(log)) == [(D2.date(), 1, 1)]


def test_ratings_of_a_past_day(log):
    found = by_key(log_analytics.rating_as_of(log, dt.date(2024, 8, 20)).collect())
    assert {k: (r.customer_rating, r.rating_category) for k, r in found.items()} == {"A": (4.5, "Good"), "B": (None, "Fine"), "D": (1.0, "Bad")}


def test_changes_between_logged_runs(log):
    steps = {(r.customer_phone, r.updated_at): (r.previous_rating, r.delta, r.category_changed) for r in log_analytics.rating_day_over_day(log).collect()}
    first = (None, None, False)
    assert steps == {("A", D1): first, ("A", D2): (4.5, -2.5, True), ("A", AGAIN): (2.0, 0.0, False), ("B", D1): first, ("D", D1): first}
    paths = {r.customer_phone: tuple(r)[1:] for r in log_analytics.customer_rating_trajectory(log).collect()}
    assert paths["A"] == (3, 4.5, 2.0, 2.0, 4.5, 1, D1, AGAIN)
    assert paths["B"] == (1, None, None, None, None, 0, D1, D1)


def test_history_against_log(history, log):
    found = {r.customer_phone: (r.in_history, r.in_log, r.same_rating, r.history_rows) for r in log_analytics.history_log_reconciliation(history, log).collect()}
    assert found == {"A": (True, True, True, 1), "B": (True, True, False, 1), "C": (True, False, None, 2), "D": (False, True, None, 0)}


def test_stored_table_checks(history):
    assert tuples(quality.history_duplicate_keys(history)) == [("C", 2, 2, D2)]
    wrong = history.withColumn("customer_rating", F.when(F.col("customer_phone") == "B", 4.5).otherwise(F.col("customer_rating")))
    (row,) = quality.history_label_check(wrong).collect()
    assert (row.customer_phone, row.bin_wrong, row.category_wrong, row.limit_wrong) == ("B", True, True, True)


def test_counts_of_categories_and_limits(spark, history):
    assert [tuple(r) for r in reports.rating_category_counts(history).collect()] == [("Good", 0, 0.0), ("Fine", 1, 25.0), ("Bad", 3, 75.0)]
    limits = spark.createDataFrame([(4.0, 1000.0), (4.2, 500.0), (4.3, 1000.0), (4.9, 2000.0), (3.9, None)], "customer_rating double, limit double")
    found = [tuple(r) for r in reports.limit_tier_counts(limits).collect()]
    assert found == [(1, 2, 1, 1500.0), (2, 1, 1, 1000.0), (3, 0, 0, 0.0), (4, 0, 0, 0.0), (5, 1, 1, 2000.0)]


def test_new_and_lapsed_buyers(spark, history):
    today = rating_rows(spark, [("A", 1.0, AGAIN), ("N", 4.0, AGAIN)])
    assert tuples(reports.new_rated_customers(today, history)) == [("N", 4.0, "Good", None)]
    lapsed = reports.lapsed_customers(rating_rows(spark, [("B", 3.5, D1), ("T", 3.5, None)]))
    assert {r.customer_phone: r.days_since for r in lapsed.collect()} == {"B": 12, "T": None}


def test_shipment_series(spark):
    ships = shipments_df(spark, SHIPMENTS)
    days = {(r.customer_phone, r.day): tuple(r)[2:] for r in activity.customer_daily_activity(ships).collect()}
    assert days == {
        ("a", AUG_20): (2, 1, 1, Decimal(150)),
        ("a", AUG_1): (1, 0, 1, None),
        ("b", AUG_20): (1, 0, 0, Decimal(10)),
        ("b", JUL_31): (1, 0, 1, Decimal(10)),
        (None, AUG_20): (1, 1, 1, Decimal(7)),
    }
    assert tuples(series.company_recent_reach(ships)) == [(1, 3, 2, 1, 1, Decimal(160)), (2, 1, 1, 0, 1, None)]
    assert tuples(series.top_recent_customers(ships, k=2)) == [(1, "a", 3, 0.75), (2, "b", 1, 0.25)]
    assert tuples(series.top_recent_customers(ships, k=1)) == [(1, "a", 3, 0.75)]


def test_late_rows_and_column_profile(spark):
    t0 = dt.datetime(2024, 8, 1, 10)
    late = t0 + dt.timedelta(days=3)
    ships = spark.createDataFrame(
        [(1, "A", t0, 1, None, 0, 0, 7, t0), (2, " ", t0, 1, None, 0, 1, 7, late), (3, None, None, 2, None, 0, 1, 7, late)], schemas.SHIPMENTS
    )
    assert tuples(quality.late_loaded_shipments(ships)) == [(AUG_1, 2, 1, 0.5, 3)]
    profile = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.blank) for r in quality.shipment_column_profile(ships).collect()}
    assert profile["customer_phone"] == (3, 1, 2, 1) and profile["shipment_id"] == (3, 0, 3, 0)
    assert profile["shipment_total"] == (3, 3, 0, 0) and profile["updated_at"] == (3, 0, 2, 0)


def test_overrides_of_the_blended_rating(spark):
    rows = [("one", "2024-08-25 10:00", 1, 100, 0, 0, 7)] + [("many", f"2024-08-{d} 10:00", 1, 100, 0, 0, 7) for d in (26, 27, 28, 29) for _ in range(5)]
    found = by_key(scoring.rating_override_audit(shipments_df(spark, rows)).collect())
    assert tuple(found["many"])[1:7] == (None, True, False, False, False, False)
    # Volume, recency and prepaid factors are 1, loyalty 0.5 and lifetime 0.8.
    assert found["many"].customer_rating == pytest.approx(5 * 0.25 * (1 + 1 + 0.5 + 0.8))
    assert tuple(found["one"])[1:7] == (None, True, True, True, False, False)


def test_log_changes_lead_to_the_log_of_a_run(spark, workdir):
    shipments_df(spark, SHIPMENTS).write.parquet(f"{workdir}/shipments.parquet")
    old = dt.datetime(2024, 8, 15, 23, 59)
    before = rating_rows(spark, [("a", 1.0, old), ("a", 1.0, old), ("b", 2.0, dt.datetime(2024, 8, 16)), ("z", 3.0, None)])
    before.write.parquet(f"{workdir}/rating_log.parquet")
    changes = tuples(jobs.log_daily_changes(spark, workdir, store_root=f"{workdir}/changes"))
    assert Counter(r[:2] for r in changes) == {("insert", "a"): 1, ("insert", "b"): 1, ("delete", "a"): 2}
    jobs.daily_rating_run(spark, workdir, store_root=f"{workdir}/run")
    left = Counter(map(tuple, before.collect())) - Counter(r[1:] for r in changes if r[0] == "delete") + Counter(r[1:] for r in changes if r[0] == "insert")
    logs = [Counter(map(tuple, RatingStore(spark, f"{workdir}/{name}").read_log().collect())) for name in ("changes", "run")]
    assert logs == [left, left]


def test_a_run_leaves_stored_log_rows_alone(spark, workdir):
    shipments_df(spark, SHIPMENTS).write.parquet(f"{workdir}/shipments.parquet")
    rating_rows(spark, [("z", 3.0, D1)]).write.parquet(f"{workdir}/rating_log.parquet")

    def files():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(f"{workdir}/store/log") for f in names}

    sizes = []
    for day in (30, 31):
        stored = files()
        jobs.log_daily_changes(spark, workdir, as_of=dt.date(2024, 8, day), store_root=f"{workdir}/store")
        assert stored.items() <= files().items()
        sizes.append(RatingStore(spark, f"{workdir}/store").read_log().count())
    assert sizes == [3, 5]
    # An older day that is run later expires nothing of the newer ones.
    jobs.log_daily_changes(spark, workdir, as_of=dt.date(2024, 8, 10), store_root=f"{workdir}/store")
    assert RatingStore(spark, f"{workdir}/store").read_log().count() == 7
