"""Sketch estimates and data-quality views against brute force."""

import datetime as dt
import random

from kredo import schemas
from kredo.config import RunConfig
from kredo.functions.columns import phone_number
from kredo.operators import approx, quality
from tests.helpers import shipments_df


def _rows(n_buyers, per_buyer, companies):
    rnd = random.Random(7)
    rows = []
    for b in range(n_buyers):
        for i in range(per_buyer):
            rows.append((f"9{b:09d}", "2024-08-20 10:00", rnd.randrange(companies), 10, 0, 0, 7))
    return rows


def test_approx_active_customers_exact_when_small(spark):
    df = shipments_df(spark, _rows(300, 2, 5))
    assert approx.approx_active_customers(df, RunConfig()).collect()[0].estimate == 300.0


def test_approx_company_counts_exact_up_to_100(spark):
    df = shipments_df(spark, _rows(20, 150, 120))
    exact = {}
    for phone, _, company, *_ in _rows(20, 150, 120):
        exact.setdefault(phone, set()).add(company)
    got = {r.customer_phone: r.companies for r in approx.approx_company_counts(df, RunConfig()).collect()}
    assert got == {k: float(len(v)) for k, v in exact.items()}


def test_rating_quantiles(spark):
    values = [float(i % 50) / 10 for i in range(1000)]
    hist = spark.createDataFrame([(f"b{i}", v) for i, v in enumerate(values)], "customer_phone string, customer_rating double")
    got = {r.p: r.rating for r in approx.approx_rating_quantiles(hist).collect()}
    ordered = sorted(values)
    for p, q in got.items():
        rank = ordered.index(q) + 1
        last = len(ordered) - ordered[::-1].index(q)
        assert rank - 10 <= p * len(ordered) <= last + 10
    assert list(got.values()) == sorted(got.values())
    empty = spark.createDataFrame([], "customer_phone string, customer_rating double")
    assert [r.rating for r in approx.approx_rating_quantiles(empty).collect()] == [None] * 5


def test_heavy_hitters(spark):
    rows = [("HOT", "2024-08-20 10:00", 1, 1, 0, 0, 7)] * 50 + _rows(100, 1, 3)
    got = {r.customer_phone: r.estimated_shipments for r in approx.heavy_hitter_customers(shipments_df(spark, rows)).collect()}
    assert got == {"HOT": 50.0}


def test_phone_number_rule(spark):
    # Made-up phone spellings in the shapes seen in shipment reports.
    raw = ["9999999990", "+919999999990", "09999999990", "99999-99990", "९९९९९९९९९०", "9999999990.0", "NA", "", None,
           "9000001987 / colony road 223", "+91 9000001987 12 b-road 5", "9000001987.0 \n", "9000001987.0.0", "x9000001987", "900000198 a 7", "9999999990 12.0"]
    df = spark.createDataFrame([(r,) for r in raw], "p string")
    got = [r.n for r in df.select(phone_number("p").alias("n")).collect()]
    assert got == ["9999999990"] * 6 + [None, None, None, "9000001987", "0000198712", "9000001987", "0000019870", "9000001987", "9000001987", "9999999012"]


def test_phone_spelling_groups(spark):
    rows = [("9999999990", "2024-08-20 10:00", 1, 1, 0, 0, 7), ("+919999999990", "2024-08-20 11:00", 1, 1, 0, 0, 7),
            ("+919999999990", "2024-08-21 11:00", 1, 1, 0, 0, 7), ("8000000000", "2024-08-20 10:00", 1, 1, 0, 0, 7)]
    got = quality.phone_spelling_groups(shipments_df(spark, rows)).collect()
    assert [(r.phone_number, list(r.spellings), r.rows) for r in got] == [("9999999990", ["+919999999990", "9999999990"], 3)]


def test_shipment_versions_flags(spark):
    t0 = dt.datetime(2024, 8, 1, 10)
    rows = [(1, "A", t0, 1, None, 0, 0, 7, t0), (1, "A", t0, 1, None, 0, 0, 7, t0), (1, "A", t0, 1, None, 0, 0, None, t0 + dt.timedelta(hours=1)),
            (2, "B", t0, 1, None, 0, 0, 7, t0)]
    got = quality.shipment_versions(spark.createDataFrame(rows, schemas.SHIPMENTS)).collect()
    assert [(r.shipment_id, r.rows, r.versions, r.exact_copies, r.status_changed, r.return_changed) for r in got] == [(1, 3, 2, 1, True, False)]


def test_active_customers_estimate_within_two_percent_when_large(spark):
    from pyspark.sql import functions as F

    n = 150_000
    rows = spark.range(n).select(
        F.col("id").alias("shipment_id"),
        F.format_string("9%09d", F.col("id")).alias("customer_phone"),
        F.lit(dt.datetime(2024, 8, 20, 10)).cast("timestamp_ntz").alias("assigned_date_time"),
        F.lit(1).cast("long").alias("company_id"),
        F.lit(1).cast("decimal(18,4)").alias("shipment_total"),
        F.lit(0).alias("is_return"),
        F.lit(0).alias("cod"),
        F.lit(7).alias("shipment_status_id"),
        F.lit(dt.datetime(2024, 8, 20, 11)).cast("timestamp_ntz").alias("updated_at"),
    )
    estimate = approx.approx_active_customers(rows, RunConfig()).collect()[0].estimate
    assert abs(estimate - n) <= 0.02 * n


def test_current_shipments_idempotent_and_order_free(spark):
    from kredo.operators.shipments import current_shipments

    t0 = dt.datetime(2024, 8, 1, 10)
    rows = [(1, "A", t0, 1, None, 0, 0, 7, t0), (1, "B", t0, 1, None, 0, 0, 8, t0 + dt.timedelta(hours=2)),
            (1, "B", t0, 1, None, 0, 0, 8, t0 + dt.timedelta(hours=2)), (2, None, None, None, None, None, None, None, t0)]
    df = spark.createDataFrame(rows, schemas.SHIPMENTS)
    once = sorted(map(tuple, current_shipments(df).collect()), key=repr)
    twice = sorted(map(tuple, current_shipments(current_shipments(df)).collect()), key=repr)
    shuffled = sorted(map(tuple, current_shipments(spark.createDataFrame(rows[::-1], schemas.SHIPMENTS)).collect()), key=repr)
    assert once == twice == shuffled
    assert [r[1] for r in once] == ["B", None]
