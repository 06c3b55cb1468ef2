"""History upsert, log retention and the change reports on hand-made rows."""

import datetime as dt

import pytest

from kredo.config import RunConfig
from kredo.operators import history as hist
from kredo.operators import reports
from kredo.functions.columns import rating_bin, rating_category
from tests.helpers import rating_rows

AS_OF = dt.date(2024, 8, 31)
OLD = dt.datetime(2024, 8, 20, 5, 30)
NEW = dt.datetime(2024, 8, 31, 5, 30)


@pytest.fixture()
def before(spark):
    return rating_rows(spark, [("P", 4.5, OLD), ("Q", 2.5, OLD), ("S", 0.0, OLD), ("T", None, OLD)])


@pytest.fixture()
def batch(spark):
    return rating_rows(spark, [("P", 1.5, NEW), ("R", 4.0, NEW), ("S", 3.5, NEW)])


def test_upsert_cases(before, batch):
    after = {r.customer_phone: r for r in hist.history_upsert(before, batch).collect()}
    assert set(after) == {"P", "Q", "R", "S", "T"}
    assert after["P"].customer_rating == 1.5 and after["R"].customer_rating == 4.0
    assert after["Q"].customer_rating == 2.5 and after["Q"].updated_at == OLD
    assert after["T"].customer_rating is None


def test_upsert_is_idempotent(before, batch):
    once = hist.history_upsert(before, batch)
    twice = hist.history_upsert(once, batch)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_survivors_keep_repeats(spark, batch):
    dup = rating_rows(spark, [("Q", 2.5, OLD), ("Q", 3.0, OLD), ("P", 1.0, OLD)])
    kept = hist.history_survivors(dup, batch).collect()
    assert sorted(r.customer_rating for r in kept) == [2.5, 3.0]


def test_reports(before, batch):
    after = hist.history_upsert(before, batch)
    counts = reports.customer_counts(batch, after).collect()[0]
    assert counts.rated_ever == 5
    histo = reports.rating_histogram(after).orderBy("bin_upper").collect()
    assert [r["count"] for r in histo] == [0, 0, 1, 1, 2, 0]
    assert [r.percent for r in histo] == [0.0, 0.0, 25.0, 25.0, 50.0, 0.0]
    moves = reports.bin_moves(hist.rating_pairs(hist.previous_snapshot(before), after))
    cells = {(r.previous_bin, r.current_bin): r.customers for r in reports.transition_counts(moves).collect()}
    assert len(cells) == 36 and sum(cells.values()) == 3
    assert cells[("(4, 5]", "(1, 2]")] == 1 and cells[("(2, 3]", "(2, 3]")] == 1 and cells[("(-1, 0]", "(3, 4]")] == 1
    pct = {(r.previous_bin, r.current_bin): r.percent for r in reports.transition_percent(moves).collect()}
    assert pct[("(4, 5]", "(1, 2]")] == 33.33 and sum(1 for v in pct.values() if v) == 3
    assert reports.missing_ratings(after).collect()[0].missing == 1
    assert reports.rating_swings(moves).collect()[0].swings == 2


def test_transition_reports_on_first_run(spark, batch):
    moves = reports.bin_moves(hist.rating_pairs(hist.previous_snapshot(None, spark), batch))
    assert sum(r.customers for r in reports.transition_counts(moves).collect()) == 0
    assert all(r.percent == 0.0 for r in reports.transition_percent(moves).collect())


def test_log_retention_boundaries(spark):
    log = rating_rows(
        spark,
        [
            ("A", 1.0, dt.datetime(2024, 8, 16, 0, 0)),
            ("B", 1.0, dt.datetime(2024, 8, 15, 23, 59)),
            ("C", 1.0, None),
        ],
    )
    kept = hist.log_retention(log, RunConfig(as_of=AS_OF))
    assert sorted(r.customer_phone for r in kept.collect()) == ["A", "C"]
    again = hist.log_retention(kept, RunConfig(as_of=AS_OF))
    assert again.count() == kept.count()


def test_rebuild_from_log_tie_rules(spark):
    log = rating_rows(
        spark,
        [
            ("A", 1.0, OLD), ("A", 2.0, NEW), ("A", None, NEW),
            ("B", 3.0, None), ("B", None, None),
            ("C", 2.0, None), ("C", 1.0, OLD),
        ],
    )
    rebuilt = {r.customer_phone: r for r in hist.history_rebuild_from_log(log).collect()}
    assert rebuilt["A"].customer_rating == 2.0
    assert rebuilt["B"].customer_rating == 3.0
    assert rebuilt["C"].customer_rating == 1.0
    again = hist.history_rebuild_from_log(hist.history_rebuild_from_log(log))
    assert again.count() == 3


def test_category_and_bin_edges(spark):
    df = spark.createDataFrame([(4.0,), (3.0000000000000004,), (0.0,), (None,), (5.0,)], "r double")
    got = df.select(rating_bin("r").alias("b"), rating_category("r").alias("c")).collect()
    assert [(g.b, g.c) for g in got] == [("(3, 4]", "Good"), ("(3, 4]", "Fine"), ("(-1, 0]", "Bad"), (None, "Fine"), ("(4, 5]", "Good")]
