"""Company reports, spells and subtotals on rows with known results."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kredo.operators import activity, companies, outcomes, series, shipments
from tests.helpers import by_key, rating_rows, shipments_df

D = dt.date


def test_day_of_the_greatest_shift(spark):
    day = lambda k: f"2024-06-{k:02d} 10:00"
    # Company 1 returns nothing until the 10th and everything from then on; company 2 has one side too small; 3 never returns.
    rows = [("a", day(k), 1, 1, int(k >= 10), 0, 7) for k in range(1, 21) for _ in range(4)]
    rows += [("a", day(k), 2, 1, k % 2, 0, 7) for k in (1, 2) for _ in range(29)] + [("a", day(k), 3, 1, 0, 0, 7) for k in (1, 2) for _ in range(40)]
    rows += [("a", None, 1, 1, 1, 0, 7), ("a", day(1), None, 1, 1, 0, 7), ("a", day(1), 1, 1, 1, 0, 8)]
    (row,) = companies.company_return_shift(shipments_df(spark, rows)).collect()
    assert tuple(row) == (1, D(2024, 6, 10), 36, 0, 44, 44, 80.0)


def test_companies_that_share_buyers(spark):
    rows = lambda company, buyers: [(b, "2024-06-01 10:00", company, 1, 0, 0, 7) for b in buyers]
    own = lambda name, n: [f"{name}{i}" for i in range(n)]
    # "hot" ships with everyone, which makes no pair.
    made = rows(1, own("x", 20)) + rows(2, own("x", 20)[5:] + own("y", 4)) + rows(3, own("z", 9)) + rows(4, own("z", 4)) + rows(1, own("x", 20))
    made += [r for k in range(1, 40) for r in rows(k, ["hot", *own(f"c{k}-", 6)])]
    found = companies.shared_buyer_companies(shipments_df(spark, made)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 27, 26, 16, 16 / 37), (3, 4, 16, 11, 5, 5 / 22)]
    assert companies.shared_buyer_companies(shipments_df(spark, made), min_shared=6).count() == 1


def test_spells_of_a_buyer(spark):
    when = ["2024-01-01", "2024-01-31", "2024-01-31", "2024-03-02", "2024-03-03"]
    rows = [("a", f"{d} 10:00", 1, None if k == 3 else 2, k % 2, 0, 7) for k, d in enumerate(when)] + [("b", "2024-01-01 10:00", 1, None, 0, 0, 7), (None, "2024-01-01 10:00", 1, 1, 0, 0, 7)]
    found = sorted(tuple(r)[:7] + (r.value and int(r.value), r.pause_days) for r in activity.buyer_active_spells(shipments_df(spark, rows)).collect())
    assert found == [
        ("a", 1, D(2024, 1, 1), D(2024, 1, 31), 2, 3, 1, 6, None),
        ("a", 2, D(2024, 3, 2), D(2024, 3, 3), 2, 2, 1, 2, 31),
        ("b", 1, D(2024, 1, 1), D(2024, 1, 1), 1, 1, 0, None, None),
    ]


def test_subtotals_tell_missing_values_from_other_groupings(spark):
    rows = [("a", "2024-06-01 10:00", None, 2, 1, 0, 7), ("a", "2024-06-02 10:00", 1, None, 0, 0, 7), (None, None, 1, 3, 0, None, 7)]
    found = {(r.grouping, r.company_id, r.day, r.cod): (r.shipments, r.returns, r.buyers, r.value) for r in series.shipment_subtotals(shipments_df(spark, rows)).collect()}
    assert found["total", None, None, None] == (3, 1, 1, 5)
    assert found["company_id", None, None, None] == (1, 1, 1, 2) and found["company_id", 1, None, None] == (2, 0, 1, 3)
    assert found["company_id,cod", 1, None, None] == (1, 0, 0, 3) and found["company_id,day,cod", 1, D(2024, 6, 2), 0] == (1, 0, 1, None)
    assert {k[0] for k in found} == {"total", "company_id", "day", "cod", "company_id,day", "company_id,cod", "day,cod", "company_id,day,cod"}


def test_subtotals_do_not_multiply_rows_in_a_task(spark):
    subtotals = series.shipment_subtotals(shipments_df(spark, [("a", "2024-06-01 10:00", 1, 2, 1, 0, 7)]))
    assert "Expand" not in subtotals._jdf.queryExecution().toString()


def test_rating_held_at_a_shipment(spark):
    stamp = lambda d: dt.datetime(2024, 8, d, 5, 30)
    log = rating_rows(spark, [("a", 1.0, stamp(10)), ("a", 4.5, stamp(12)), ("a", 2.0, stamp(12)), ("a", 5.0, None), (None, 3.0, stamp(1)), ("a", None, stamp(14))])
    rows = [("a", f"2024-08-{t}", 1, 1, 0, 0, 7) for t in ("10 05:29", "10 05:30", "13 00:00", "15 00:00")] + [(None, "2024-08-20 10:00", 1, 1, 0, 0, 7), ("a", None, 1, 1, 0, 0, 7)]
    found = by_key(outcomes.shipment_rating_in_force(shipments_df(spark, rows), log).collect(), "shipment_id")
    assert [(found[i].rated_at, found[i].customer_rating, found[i].rating_category) for i in range(1, 7)] == [
        (None, None, None), (stamp(10), 1.0, "Bad"), (stamp(12), 4.5, "Good"), (stamp(14), None, "Fine"), (None, None, None), (None, None, None)
    ]


def test_drift_between_equal_days_is_zero(spark):
    rows = shipments_df(spark, [(p, f"2024-0{m}-10 10:00", 1, 100, int(p == "a"), 0, 7) for p in "abc" for m in (5, 8)] + [("d", "2024-08-11 10:00", 1, 1, 0, 0, 7)])
    day = D(2024, 8, 31)
    same = outcomes.scorecard_drift(rows, outcomes.RunConfig(as_of=day), day).collect()
    assert same and all(r.drift == 0 and r.base_buyers == r.now_buyers for r in same)
    moved = outcomes.scorecard_drift(rows, outcomes.RunConfig(as_of=day), D(2024, 5, 31)).collect()
    sums = {}
    for r in moved:
        assert r.drift is None or r.drift >= 0
        base, now = sums.get((r.horizon, r.factor), (0, 0))
        sums[r.horizon, r.factor] = base + r.base_buyers, now + r.now_buyers
    assert {v for (horizon, _), v in sums.items() if horizon == "30days"} == {(3, 4)}


@pytest.fixture()
def small_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_hot_buyer_is_split_over_several_tasks(spark, small_partitions):
    """Neither side may be broadcast, as for a cohort that is too large."""
    hot = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("b"), F.col("id")))
    when = F.lit(dt.datetime(2024, 8, 20)).cast("timestamp_ntz")
    rows = spark.range(60_000).repartition(12).select(
        F.col("id").alias("shipment_id"), hot.alias("customer_phone"), when.alias("assigned_date_time"), F.lit(1).cast("long").alias("company_id"),
        F.lit(1).cast("decimal(18,4)").alias("shipment_total"), F.lit(0).alias("is_return"), F.lit(0).alias("cod"), F.lit(7).alias("shipment_status_id"), when.alias("updated_at"),
    )
    log = rating_rows(spark, [("hot", 1.0, dt.datetime(2024, 8, 1))])
    for joined in (shipments.active_cohort(rows), outcomes.shipment_rating_in_force(rows, log)):
        tasks = Counter(r.task for r in joined.withColumn("task", F.spark_partition_id()).collect() if r.customer_phone == "hot")
        assert len(tasks) > 2 and tasks.total() == 40_000
