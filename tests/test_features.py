"""Feature table on hand-made shipments covering every window edge."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators import activity
from kredo.operators.features import customer_features
from kredo.operators.scoring import customer_ratings
from tests.helpers import AS_OF, by_key, shipments_df

CASES = [
    ("A", "2024-08-31 10:00", 1, 100, 0, 0, 7),
    ("A", "2024-08-31 18:00", 2, 200, 1, 1, 7),
    ("A", "2024-08-29 09:00", 1, 300, 0, 0, 7),
    ("A", "2024-08-21 09:00", 1, 50, 0, 0, 7),
    ("A", "2024-08-01 00:00", 3, 150.75, 0, 1, 7),
    ("A", "2024-02-29 09:00", 1, 400, 1, 0, 7),
    ("A", "2024-02-28 23:59", 1, 500, 0, 0, 7),
    ("A", "2024-08-30 09:00", 1, 999, 0, 0, 8),
    ("A", "2024-08-30 09:00", 1, 999, 0, 0, None),
    ("B", "2024-09-02 09:00", 1, 100, 0, 0, 7),
    ("C", "2024-07-31 23:59", 1, 100, 0, 0, 7),
    ("D", "2024-08-15 09:00", None, None, None, None, 7),
    (None, "2024-08-20 09:00", 1, 100, 0, 0, 7),
]


def test_feature_cases(spark):
    df = shipments_df(spark, CASES)
    rows = customer_features(df, RunConfig(as_of=AS_OF)).collect()
    assert len(rows) == 4
    got = by_key(rows)
    a, b, d, n = got["A"], got["B"], got["D"], got[None]
    assert (a.last_30_days_shipment, a.last_30_days_company_count, a.last_30_days_is_return_shipment, a.last_30_days_prepaid_orders) == (5, 3, 1, 3)
    assert a.last_30_days_value == Decimal("800.7500")
    assert a.last_30_days_recency == Decimal("4.00")
    assert (a.shipments_ltv, a.revenue_ltv, a.first_shipment_date) == (7, 1701, dt.date(2024, 2, 28))
    assert (a.last_5months_shipment, a.last_5months_company_count, a.last_5months_is_return_shipment, a.last_5months_prepaid_orders) == (2, 2, 1, 1)
    assert (a.last_5months_value, a.last_5months_recency) == (551, Decimal("77.00"))
    assert (a.last_5months_shipments_ltv, a.last_5months_revenue_ltv) == (3, 1051)
    assert (b.last_30_days_shipment, b.last_30_days_company_count, b.last_30_days_is_return_shipment, b.last_30_days_prepaid_orders) == (1, 1, 0, 1)
    assert b.last_30_days_recency == Decimal("-2.00")
    assert b.shipments_ltv is None and b.revenue_ltv is None and b.first_shipment_date is None
    assert b.last_5months_shipment is None
    assert (d.last_30_days_shipment, d.last_30_days_company_count, d.last_30_days_is_return_shipment, d.last_30_days_prepaid_orders) == (1, 0, 0, 0)
    assert d.last_30_days_value is None and d.last_30_days_recency == Decimal("16.00")
    assert (d.shipments_ltv, d.revenue_ltv) == (1, None)
    assert (n.last_30_days_shipment, n.last_30_days_value) == (1, Decimal("100.0000"))
    assert n.last_30_days_recency is None and n.shipments_ltv is None and n.first_shipment_date is None
    assert all(r.updated_at == dt.datetime(2024, 8, 31, 5, 30) for r in rows)


def test_dominant_buyer_with_many_companies(spark):
    day = F.expr("timestamp_ntz'2024-08-20 10:00:00' - make_dt_interval(cast(id % 5 as int))")
    ids = spark.range(20_000).select(
        F.col("id").alias("shipment_id"), F.lit("hot").alias("customer_phone"), day.alias("assigned_date_time"),
        (F.col("id") % 7_000).alias("company_id"), F.lit(1).cast("decimal(18,4)").alias("shipment_total"),
        F.lit(0).alias("is_return"), F.lit(0).alias("cod"), F.lit(7).alias("shipment_status_id"), day.alias("updated_at"),
    )
    features = customer_features(ids, RunConfig(as_of=AS_OF))
    row = features.first()
    assert (row.last_30_days_shipment, row.last_30_days_company_count) == (20_000, 7_000)
    assert row.last_30_days_recency == Decimal("12.00")
    assert "collect_set(company_id" not in features._jdf.queryExecution().toString()


def test_rated_cases(spark):
    df = shipments_df(spark, CASES)
    rows = by_key(customer_ratings(df, RunConfig(as_of=AS_OF)).collect())
    assert set(rows) == {"A", "B", "D"}
    a, b, d = rows["A"], rows["B"], rows["D"]
    assert (a.age, a.loyalty, a.last_5months_loyalty) == (185, 185, 155)
    assert abs(a.rating_30days - 3.6375) < 1e-9 and abs(a.rating_5months - 1.9125) < 1e-9
    assert abs(a.customer_rating - 3.465) < 1e-9 and a.rating_category == "Fine"
    assert abs(b.rating_30days - 0.625) < 1e-9 and b.rating_5months is None
    assert abs(b.customer_rating - 0.625) < 1e-9 and b.rating_category == "Bad"
    assert (d.age, d.loyalty, d.last_5months_loyalty) == (16, 0, None)
    assert abs(d.customer_rating - 1.25) < 1e-9 and d.rating_category == "Bad"


def test_component_jobs_agree_with_features(spark):
    df = shipments_df(spark, CASES)
    cfg = RunConfig(as_of=AS_OF)
    feats = by_key(customer_features(df, cfg).collect())
    recent = by_key(activity.recent_activity(df, cfg).collect())
    assert set(recent) == set(feats)
    for k, r in recent.items():
        assert r.last_30_days_shipment == feats[k].last_30_days_shipment
        assert r.last_30_days_value == feats[k].last_30_days_value
    life = by_key(activity.lifetime_value(df, cfg).collect())
    assert set(life) == {"A", "D"}
    prior = by_key(activity.prior_activity(df, cfg).collect())
    assert set(prior) == {"A"} and prior["A"].last_5months_value == 551
    plv = by_key(activity.prior_lifetime_value(df, cfg).collect())
    assert set(plv) == {"A"} and plv["A"].last_5months_revenue_ltv == 1051
    rr = by_key(activity.recent_recency(df, cfg).collect())
    assert rr["B"].last_30_days_recency == Decimal("-2.00") and None not in rr
    pr = by_key(activity.prior_recency(df, cfg).collect())
    assert set(pr) == {"A"} and pr["A"].last_5months_recency == Decimal("77.00")
    days = activity.latest_active_days(df, cfg).collect()
    a_recent = sorted((r.day_rank, r.day) for r in days if r.customer_phone == "A" and r.window_name == "recent")
    assert a_recent == [(1, dt.date(2024, 8, 31)), (2, dt.date(2024, 8, 29)), (3, dt.date(2024, 8, 21))]
    a_prior = sorted((r.day_rank, r.day) for r in days if r.customer_phone == "A" and r.window_name == "prior")
    assert a_prior == [(1, dt.date(2024, 8, 1)), (2, dt.date(2024, 2, 29))]
