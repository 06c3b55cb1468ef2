"""State that is carried from run to run: ratings, closed days and erased buyers."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from kredo import jobs, schemas
from kredo.config import RunConfig
from kredo.operators import return_risk, scoring
from kredo.plans import incremental
from kredo.plans.incremental import RatingState
from kredo.streaming import closed_days, shipment_state

CFG = RunConfig()


def versions(n, seed):
    """Made-up shipment versions: moved, corrected, cancelled and repeated ones."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        for v in range(draw.choice([1, 1, 1, 2, 3])):
            day = draw.choice([None, *[dt.datetime(2024, 8, 31) - dt.timedelta(days=draw.choice([0, 3, 20, 29, 30, 31, 100, 184, 185, 300])) for _ in range(6)]])
            total = draw.choice([None, Decimal("10.2500"), Decimal("-3.0000"), Decimal("900.0000")])
            loaded = dt.datetime(2024, 9, 1) + dt.timedelta(hours=v, minutes=i)
            rows.append((i << 20, draw.choice([None, "a", "b", "c", "d"]), day, draw.choice([None, 1, 2]), total, draw.choice([None, 0, 1]), draw.choice([None, 0, 1]), draw.choice([7, 7, 7, 8, None]), loaded))
    draw.shuffle(rows)
    return rows


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("most", [30, 1])
def test_ratings_do_not_depend_on_how_rows_are_dealt_out(spark, workdir, monkeypatch, most):
    monkeypatch.setattr(incremental, "MOST_SEGMENTS", most)
    rows = versions(60, 5)
    state = RatingState(spark, workdir, CFG)
    # Later parts repeat rows, bring older versions, or bring nothing.
    for k, part in enumerate([rows[:50], rows[40:], [], rows[:20]]):
        state.update(spark.createDataFrame(part, schemas.SHIPMENTS), f"day{k}")
    whole = spark.createDataFrame(rows, schemas.SHIPMENTS)
    for cfg in (CFG, CFG.for_day(dt.date(2024, 9, 1))):
        assert same(scoring.ratings_from_features(state.features(cfg), cfg), scoring.customer_ratings(whole, cfg))


def test_a_stopped_update_leaves_the_old_state(spark, workdir, monkeypatch):
    rows = spark.createDataFrame(versions(20, 1), schemas.SHIPMENTS)
    state = RatingState(spark, workdir, CFG)
    state.update(rows, "first")
    before = sorted(map(tuple, state.features().collect()), key=repr)

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(state.states, "publish", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            state.update(spark.createDataFrame(versions(30, 2), schemas.SHIPMENTS), "second")
    assert sorted(map(tuple, state.features().collect()), key=repr) == before


def test_closed_days_by_batches_and_restarts(spark, workdir):
    at = lambda day, hour=0: dt.datetime(2024, 8, day, hour)
    row = lambda i, day, loaded, status=7, ret=0, total=10: (i, "a", at(day, 9), 1, Decimal(total), ret, 0, status, loaded)
    parts = [
        [row(1, 1, at(1, 10)), row(2, 1, at(1, 10)), row(3, 1, at(9)), row(4, 2, at(9, 23))],
        # Shipment 1 is returned after the close, 2 moves to the next day before its close, and a copy arrives again.
        [row(1, 1, at(20), ret=1), row(2, 2, at(9, 1)), row(4, 2, at(9, 23))],
        [row(4, 2, at(30), status=8)],
    ]
    for k, part in enumerate(parts):
        spark.createDataFrame(part, schemas.SHIPMENTS).write.parquet(os.path.join(workdir, f"in/part{k}"))
        stream = shipment_state.read_shipment_stream(spark, f"{workdir}/in/part*", files_per_batch=1)
        found = closed_days.streaming_closed_days(spark, stream, f"{workdir}/out")
    days = {r.day.day: tuple(r)[1:] for r in found.collect()}
    assert days == {1: (2, 0, 20, 1, 1, 1, 0), 2: (2, 0, 20, 0, 1, 0, -10)}


def test_erased_buyers_are_gone_from_every_table(spark, workdir):
    for name in ("shipments", "rating_history", "rating_log"):
        schema = schemas.SHIPMENTS if name == "shipments" else schemas.HISTORY
        # Made-up phone numbers.
        phones = ["+91 9999999991", "99999-99991.0", "9999999991", "9999999991", "9999999992", None, "NA", "NA"]
        rows = [tuple(p if f.name == "customer_phone" else 1 if f.name == "shipment_id" else None for f in schema) for p in phones]
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/in/{name}.parquet")
    lines = ["shipment_id|customer_phone", "1|9999999991|x", "bad|09999999991", "2|9999999992|9999999991", "", None]
    spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], schemas.SHIPMENT_DROPS).write.parquet(f"{workdir}/in/shipment_drops.parquet")
    found = {tuple(r) for r in jobs.buyer_erasure(spark, f"{workdir}/in", store_root=f"{workdir}/out").collect()}
    assert found == {("shipments", 8, 4, 3), ("rating_history", 8, 4, 3), ("rating_log", 8, 4, 3), ("shipment_drops", 6, 2, 2)}
    left = spark.read.parquet(f"{workdir}/out/shipments/*").collect()
    assert sorted(str(r.customer_phone) for r in left) == ["9999999992", "NA", "NA", "None"]
    with pytest.raises(ValueError, match="earlier versions"):
        jobs.buyer_erasure(spark, f"{workdir}/in", store_root=f"{workdir}/out")


def test_return_risk_is_learned_from_earlier_outcomes(spark):
    """Made-up buyers of two kinds: one returns everything, the other nothing."""
    draw, rows = random.Random(1), []
    for i in range(120):
        for k in range(14):
            when = dt.datetime(2024, 8, 30, 12) - dt.timedelta(days=9 * k, hours=draw.randint(0, 9))
            rows.append((100 * i + k, f"b{i}", when, 1, Decimal(100), int(i % 3 == 0), k % 2, 7, when + dt.timedelta(hours=1)))
    shipments = spark.createDataFrame(rows, schemas.SHIPMENTS)
    risks = {r.customer_phone: r.return_risk for r in return_risk.return_risk(shipments).collect()}
    assert len(risks) == 120 and all((risk > 0.5) == (int(name[1:]) % 3 == 0) for name, risk in risks.items())
    checked = {r.method: r for r in return_risk.return_risk_check(shipments).collect()}
    assert checked["model"].auc == 1 and checked["model"].log_loss < checked["constant"].log_loss and checked["model"].returned == 40
    none = return_risk.return_risk(shipments.where("is_return = 0")).collect()
    assert len(none) == 80 and all(r.return_risk is None for r in none)
    assert return_risk.return_risk_check(shipments.limit(0)).where("auc is null").count() == 3


def test_landed_files_change_the_ratings_of_a_run(spark, workdir):
    """Made-up tables: a landed line moves a shipment to another buyer, one is invalid, one adds a buyer."""
    when = dt.datetime(2024, 9, 1, 10)
    rows = [(i, p, when, 1, Decimal(100), 0, 0, 7, when) for i, p in ((1, "a"), (2, "b"))]
    spark.createDataFrame(rows, schemas.SHIPMENTS).write.parquet(f"{workdir}/shipments.parquet")
    lines = ["header", "1|c|2024-09-01 10:00:00|1|100.00|0|0|7", "2|d|01-09-2024|1|100.00|0|0|7", "3|e|2024-09-02 10:00:00|1|5.00|0|0|7"]
    spark.createDataFrame([("f", k, line) for k, line in enumerate(lines, 1)], schemas.SHIPMENT_DROPS).write.parquet(f"{workdir}/shipment_drops.parquet")
    history = jobs.landed_files_rating_run(spark, workdir, store_root=f"{workdir}/store").collect()
    assert sorted((r.customer_phone, r.last_30_days_shipment, r.last_30_days_value) for r in history) == [("b", 1, 100), ("c", 1, 100), ("e", 1, 5)]
    assert {r.updated_at for r in history} == {dt.datetime(2024, 9, 6, 5, 30)}
