"""Scorecard boundary cases built directly as feature rows."""

import datetime as dt
from decimal import Decimal

import pytest

from kredo import schemas
from kredo.config import RunConfig
from kredo.operators.scoring import ratings_from_features
from tests.helpers import AS_OF

TOP = (20, 1, 20, 0, 370, 60)
# case: recent (n, recency, prepaid, returns, loyalty, ltv), prior or None, age, value,
#       s30, s5, rating, category, bin, limit
CASES = {
    "G1": ((20, 1, 20, 0, 400, 80), TOP, 400, 100000, 5, 5, 5, "Good", "(4, 5]", 2000),
    "G2": ((4, 5, 4, 0, 20, 4), None, 20, 400, 3.875, None, 3.875, "Fine", "(3, 4]", None),
    "G3": ((1, 3, 1, 0, 397, 61), TOP, 400, 800, 2.5, 5, 5, "Good", "(4, 5]", 120),
    "G4": ((1, 3, 1, 1, 397, 61), TOP, 400, 800, 1.5, 5, 4, "Good", "(3, 4]", 80),
    "G5": ((1, 25, 0, 1, 350, 3), (1, 40, 0, 0, 305, 2), 375, 100, -0.1, 0.95, 0, "Bad", "(-1, 0]", None),
    "G6": ((20, 1, 20, 16, 400, 80), TOP, 400, 20000, 4, 5, 4.2, "Good", "(4, 5]", 300),
    "G7": ((20, 1, 20, 17, 400, 80), TOP, 400, 20000, 4, 5, 3.2, "Fine", "(3, 4]", None),
    "G8": ((6, 5, 6, 3, 20, 6), None, 20, 600, 2.625, None, 2.625, "Bad", "(2, 3]", None),
    "G9": ((4, 5, 4, 2, 20, 4), None, 20, 400, 3.875, None, 3.875, "Fine", "(3, 4]", None),
    "G10": ((5, 5, 5, 0, 20, 5), None, 20, 5000, 3.875, None, 3.875, "Fine", "(3, 4]", None),
    "G11": ((6, 5, 6, 0, 20, 6), None, 20, 600, 3.125, None, 3.125, "Fine", "(3, 4]", None),
    "G12": ((2, 10, 1, 0, 85, 3), (1, 60, 1, 0, 0, 1), 90, 200, 2.78125, 1.0625, 2.609375, "Bad", "(2, 3]", None),
    "G13": ((2, 10, 1, 0, 85, 3), (1, 61, 1, 0, 0, 1), 91, 200, 2.63125, 1.0625, 2.474375, "Bad", "(2, 3]", None),
    "G14": ((20, 1, 20, 0, 400, 80), TOP, 400, None, 5, 5, 5, "Good", "(4, 5]", 2000),
    "G15": ((1, 5, 1, 0, 0, 1), None, 5, 100, 1.375, None, 1.375, "Bad", "(1, 2]", None),
    "G16": ((16, 1, 16, 0, 400, 76), TOP, 400, 16000, 4.75, 5, 4.800000000000001, "Good", "(4, 5]", 700),
    "G17": ((11, 1, 11, 0, 400, 71), TOP, 400, 11000, 4.5, 5, 4.6, "Good", "(4, 5]", 500),
    "G18": ((6, 1, 6, 0, 400, 66), TOP, 400, 60000, 4.25, 5, 4.4, "Good", "(4, 5]", 1000),
    "G19": ((20, 1, 20, 0, 400, 80), (20, 1, 20, 16, 370, 60), 400, 20000, 5, 4, 4.8, "Good", "(4, 5]", 600),
    "G20": ((20, 1, 20, 0, 400, 80), (20, 1, 20, 10, 370, 60), 400, 20000, 5, 4.5, 4.9, "Good", "(4, 5]", 700),
}


def feature_row(key, recent, prior, age, value):
    n, rec, pre, ret, loy, ltv = recent
    first = AS_OF - dt.timedelta(days=age)
    row = dict.fromkeys(schemas.FEATURE_COLUMNS)
    row.update(
        customer_phone=key,
        last_assigned_date=first + dt.timedelta(days=loy),
        last_30_days_shipment=n,
        last_30_days_company_count=1,
        last_30_days_value=None if value is None else Decimal(value),
        last_30_days_is_return_shipment=ret,
        last_30_days_prepaid_orders=pre,
        shipments_ltv=ltv,
        revenue_ltv=0,
        first_shipment_date=first,
        last_30_days_recency=Decimal(rec),
        updated_at=dt.datetime(2024, 8, 31, 5, 30),
    )
    if prior is not None:
        pn, prec, ppre, pret, ploy, pltv = prior
        row.update(
            last_5months_shipment=pn,
            last_5months_last_assigned_date=first + dt.timedelta(days=ploy),
            last_5months_company_count=1,
            last_5months_value=0,
            last_5months_is_return_shipment=pret,
            last_5months_prepaid_orders=ppre,
            last_5months_shipments_ltv=pltv,
            last_5months_revenue_ltv=0,
            last_5months_recency=Decimal(prec),
        )
    return tuple(row[c] for c in schemas.FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [feature_row(k, *v[:4]) for k, v in CASES.items()]
    df = spark.createDataFrame(rows, schemas.FEATURES)
    return {r.customer_phone: r for r in ratings_from_features(df, RunConfig(as_of=AS_OF)).collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("case", sorted(CASES))
def test_golden_case(scored, case):
    s30, s5, rating, category, label, limit = CASES[case][4:]
    r = scored[case]
    assert close(r.rating_30days, s30)
    assert close(r.rating_5months, s5)
    assert close(r.customer_rating, rating)
    assert r.rating_category == category
    assert r.bins_rating == label
    assert close(r.limit, limit)


def test_float_tie_is_exact(scored):
    assert scored["G16"].customer_rating == 4.800000000000001
    assert scored["G19"].customer_rating == 4.8


def test_laws(scored):
    for r in scored.values():
        assert r.customer_rating is None or 0 <= r.customer_rating <= 5
        assert (r.limit is not None) == (r.customer_rating is not None and r.customer_rating >= 4)
