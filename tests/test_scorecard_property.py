"""Scorecard on random feature rows against a plain-Python statement of the rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kredo import schemas
from kredo.config import RunConfig
from kredo.operators.scoring import ratings_from_features

AS_OF = dt.date(2024, 8, 31)


def volume(n):
    if n is None:
        return None
    if n > 5:
        return 1.0 if n >= 20 else 0.9 if n >= 16 else 0.8 if n >= 11 else 0.7
    return 1.0 if n >= 4 else 0.75 if n >= 2 else 0.0 if n == 1 else None


def recency(r):
    if r is None:
        return None
    return 1.0 if r <= 10 else 0.8 if r <= 20 else 0.6 if r <= 30 else 0.5


def prepaid(p):
    if p is None:
        return None
    return 1.0 if p > 0.7 else 0.75 if p > 0.5 else 0.5


def loyalty(d):
    if d is None:
        return 0.5
    return 1.0 if d >= 365 else 0.8 if d >= 181 else 0.6 if d >= 91 else 0.5


def lifetime(n):
    if n is None:
        return 0.0
    return 1.0 if n >= 50 else 0.8 if n >= 20 else 0.7 if n >= 10 else 0.6 if n >= 1 else 0.0


def age_factor(age, ltv):
    if ltv is None or ltv >= 50 or age is None:
        return 1.0
    return 1.0 if age <= 90 else 0.8 if age <= 180 else 0.6 if age <= 365 else 0.4


def penalty(rto, n):
    if rto is None:
        return 0.0
    if rto >= 0.8:
        return 1.0
    return 0.5 if rto > (0.4 if n > 5 else 0.55) else 0.0


def score(n, rec, pre, ret, loy, ltv, age):
    if n is None:
        return None
    pop, rto = pre / n, ret / n
    v, r, p = volume(n), recency(rec), prepaid(pop)
    if v is None or r is None or p is None:
        return None
    lo, t, a = loyalty(loy), lifetime(ltv), age_factor(age, ltv)
    return ((v * r) * 0.25) * 5 + ((v * p) * 0.25) * 5 + ((lo * r) * 0.25) * 5 + ((t * a) * 0.25) * 5 - penalty(rto, n)


def final(s30, s5, n30, n5, rto30):
    blended = None
    if s5 is not None and s30 is not None:
        blended = s5 * 0.2 + s30 * 0.8 if n30 > 5 else s5 * 0.1 + s30 * 0.9
    r = s30 if blended is None else blended
    if n30 == 1:
        r = s5
    if n30 == 1 and (n5 is None or n5 == 1):
        r = s30
    if r is not None and r >= 4 and rto30 > 0.8:
        r = r - 1
    if r is not None and r < 0:
        r = 0.0
    return r


def horizon():
    return st.integers(1, 40).flatmap(
        lambda n: st.tuples(
            st.just(n),
            st.integers(-5, 40),
            st.integers(0, n),
            st.integers(0, n),
            st.integers(0, 500),
            st.one_of(st.none(), st.integers(0, 80)),
        )
    )


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(horizon(), st.one_of(st.none(), horizon()), st.integers(0, 600)), min_size=1, max_size=30))
def test_scores_match_rules(spark, cases):
    rows, expected = [], {}
    for i, (recent, prior, age) in enumerate(cases):
        key = f"b{i}"
        n, rec, pre, ret, loy, ltv = recent
        first = AS_OF - dt.timedelta(days=age)
        row = dict.fromkeys(schemas.FEATURE_COLUMNS)
        row.update(customer_phone=key, last_assigned_date=first + dt.timedelta(days=loy), last_30_days_shipment=n,
                   last_30_days_company_count=1, last_30_days_value=Decimal(10 * n),
                   last_30_days_is_return_shipment=ret, last_30_days_prepaid_orders=pre, shipments_ltv=ltv,
                   first_shipment_date=first, last_30_days_recency=Decimal(rec), updated_at=dt.datetime(2024, 8, 31))
        s30 = score(n, rec, pre, ret, loy, ltv, age)
        s5, n5 = None, None
        if prior is not None:
            n5, prec, ppre, pret, ploy, pltv = prior
            row.update(last_5months_shipment=n5, last_5months_last_assigned_date=first + dt.timedelta(days=ploy),
                       last_5months_company_count=1, last_5months_is_return_shipment=pret,
                       last_5months_prepaid_orders=ppre, last_5months_shipments_ltv=pltv,
                       last_5months_recency=Decimal(prec))
            s5 = score(n5, prec, ppre, pret, ploy, pltv, age - 30)
        rows.append(tuple(row[c] for c in schemas.FEATURE_COLUMNS))
        expected[key] = (s30, s5, final(s30, s5, n, n5, ret / n))
    df = spark.createDataFrame(rows, schemas.FEATURES)
    got = {r.customer_phone: r for r in ratings_from_features(df, RunConfig(as_of=AS_OF)).collect()}
    for key, (s30, s5, rating) in expected.items():
        r = got[key]
        assert (r.rating_30days, r.rating_5months, r.customer_rating) == (s30, s5, rating), key
