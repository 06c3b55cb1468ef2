"""The buyer scorecard as native Column expressions.

One parameterised expression serves both horizons: the recent 30 days and
the prior five months differ only in which columns feed it.  Everything is
evaluated in doubles in a fixed order (component by component, summed left
to right), because ties such as ``5*0.2 + 4.75*0.8 = 4.800000000000001``
decide limit tiers and bins.  No Python UDF is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kredo.config import ScoreConfig
from kredo.functions.columns import rating_bin, rating_category, safe_ratio


def _lit(x) -> Column:
    return F.lit(float(x))


@dataclass(frozen=True)
class Horizon:
    """Input columns of one scoring horizon."""

    name: str
    shipments: Column
    recency: Column
    pop: Column
    rto: Column
    loyalty: Column
    ltv: Column
    age: Column


def recent_horizon() -> Horizon:
    return Horizon(
        "30days",
        F.col("last_30_days_shipment"),
        F.col("last_30_days_recency"),
        F.col("last_30_days_pop"),
        F.col("last_30_days_rto_percentage"),
        F.col("loyalty"),
        F.col("shipments_ltv"),
        F.col("age"),
    )


def prior_horizon() -> Horizon:
    return Horizon(
        "5months",
        F.col("last_5months_shipment"),
        F.col("last_5months_recency"),
        F.col("last_5months_pop"),
        F.col("last_5months_rto_percentage"),
        F.col("last_5months_loyalty"),
        F.col("last_5months_shipments_ltv"),
        F.col("last_5months_age"),
    )


def is_heavy(n: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    return n >= F.lit(sc.heavy_min_shipments)


def segment(n: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """'heavy' above five shipments, else 'light'."""
    return F.when(is_heavy(n, sc), "heavy").otherwise("light")


def _at_least_chain(x: Column, tiers, otherwise=None) -> Column:
    """First tier whose lower bound ``x`` reaches, checked in the given order."""
    expr = None
    for low, factor in tiers:
        cond = x >= F.lit(low)
        expr = F.when(cond, _lit(factor)) if expr is None else expr.when(cond, _lit(factor))
    return expr if otherwise is None else expr.otherwise(_lit(otherwise))


def _at_most_chain(x: Column, tiers) -> Column:
    expr = None
    for high, factor in tiers:
        cond = x <= F.lit(high)
        expr = F.when(cond, _lit(factor)) if expr is None else expr.when(cond, _lit(factor))
    return expr


def volume_factor(n: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Shipment-count tier, on separate heavy and light scales; NULL count gives NULL.

    Not monotonic on purpose: five shipments rate 1.0 on the light scale and
    six rate 0.7 on the heavy one.
    """
    return F.when(is_heavy(n, sc), _at_least_chain(n, sc.heavy_volume)).otherwise(_at_least_chain(n, sc.light_volume))


def recency_factor(recency: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Mean-days tier; NULL recency gives NULL."""
    return _at_most_chain(recency, sc.recency).when(recency.isNotNull(), _lit(sc.recency_floor))


def prepaid_factor(pop: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Prepaid-share tier (strictly above each bound); NULL share gives NULL."""
    expr = None
    for bound, factor in sc.prepaid:
        cond = pop > _lit(bound)
        expr = F.when(cond, _lit(factor)) if expr is None else expr.when(cond, _lit(factor))
    return expr.when(pop.isNotNull(), _lit(sc.prepaid_floor))


def loyalty_factor(loyalty: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """First-to-last shipment span tier; short or NULL spans give 0.5."""
    return _at_least_chain(loyalty, sc.loyalty, sc.loyalty_floor)


def lifetime_factor(ltv: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Lifetime-shipment tier; none or NULL gives 0."""
    return _at_least_chain(ltv, sc.lifetime, sc.lifetime_floor)


def age_factor(age: Column, ltv: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Decay of old accounts with few lifetime shipments; 1 when exempt or unknown."""
    exempt = ltv.isNull() | (ltv >= F.lit(sc.age_exempt_ltv)) | age.isNull()
    return F.when(exempt, _lit(1.0)).otherwise(
        _at_most_chain(age, sc.age).otherwise(_lit(sc.age_floor))
    )


def return_penalty(rto: Column, n: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Points taken off for a high return share; the half-penalty bound depends on the segment."""
    half_bound = F.when(is_heavy(n, sc), _lit(sc.heavy_half_penalty_rto)).otherwise(_lit(sc.light_half_penalty_rto))
    return (
        F.when(rto >= _lit(sc.full_penalty_rto), _lit(1.0))
        .when(rto > half_bound, _lit(0.5))
        .otherwise(_lit(0.0))
    )


@dataclass(frozen=True)
class Factors:
    volume: Column
    recency: Column
    prepaid: Column
    loyalty: Column
    lifetime: Column
    age: Column
    penalty: Column


def factors(h: Horizon, sc: ScoreConfig = ScoreConfig()) -> Factors:
    return Factors(
        volume_factor(h.shipments, sc),
        recency_factor(h.recency, sc),
        prepaid_factor(h.pop, sc),
        loyalty_factor(h.loyalty, sc),
        lifetime_factor(h.ltv, sc),
        age_factor(h.age, h.ltv, sc),
        return_penalty(h.rto, h.shipments, sc),
    )


def components(f: Factors, sc: ScoreConfig = ScoreConfig()) -> tuple[Column, Column, Column, Column]:
    """The four weighted parts of a horizon score: shipment, prepaid, loyalty, lifetime."""
    w, s = _lit(sc.component_weight), _lit(sc.scale)
    return (
        ((f.volume * f.recency) * w) * s,
        ((f.volume * f.prepaid) * w) * s,
        ((f.loyalty * f.recency) * w) * s,
        ((f.lifetime * f.age) * w) * s,
    )


def score_from_parts(parts, penalty: Column) -> Column:
    a, b, c, d = parts
    return a + b + c + d - penalty


def blended_rating(s30: Column, s5: Column, n30: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Step 1: blend the horizons 80/20 for heavy buyers, 90/10 for light ones."""
    hw5, hw30 = sc.heavy_blend
    lw5, lw30 = sc.light_blend
    return F.when(n30 >= F.lit(sc.heavy_min_shipments), s5 * _lit(hw5) + s30 * _lit(hw30)).otherwise(
        s5 * _lit(lw5) + s30 * _lit(lw30)
    )


def with_rating_steps(df, s30: str, s5: str, n30: str, n5: str, rto30: str, sc: ScoreConfig = ScoreConfig()):
    """Add steps 1-6 that turn two horizon scores into the final rating, in order.

    Three projections, each referring to the previous one's columns by name:
    steps 1-4 (blend, fallback, single-shipment rules), step 5 (demotion) and
    step 6 (zero floor).  Each value is referenced as few times as possible,
    so the optimizer never copies the horizon expressions many times over.
    """
    c = F.col
    blended = blended_rating(c(s30), c(s5), c(n30), sc)
    single = F.coalesce(c(n30) == F.lit(1), F.lit(False))
    both = single & (c(n5).isNull() | (c(n5) == F.lit(1)))
    df = df.withColumns({
        "_blended": blended,
        "_no_prior_fallback": blended.isNull(),
        "_single_recent_uses_prior": single,
        "_single_both_uses_recent": both,
        "_after_single": F.when(both, c(s30)).when(single, c(s5)).otherwise(F.coalesce(blended, c(s30))),
    })
    demote = F.coalesce((c("_after_single") >= _lit(sc.good_from)) & (c(rto30) > _lit(sc.demotion_rto)), F.lit(False))
    df = df.withColumns({
        "_return_demotion": demote,
        "_after_demotion": c("_after_single") - F.when(demote, _lit(sc.demotion)).otherwise(_lit(0.0)),
    })
    floor = F.coalesce(c("_after_demotion") < _lit(0.0), F.lit(False))
    return df.withColumns({
        "_zero_floor": floor,
        "_final": F.when(floor, _lit(0.0)).otherwise(c("_after_demotion")),
    })


def category(rating: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    return rating_category(rating, sc.good_from, sc.bad_below)


def bin_label(rating: Column) -> Column:
    return rating_bin(rating)


def revenue_per_shipment(value: Column, n: Column) -> Column:
    """Recent value per recent shipment, in doubles; NULL when the value is NULL."""
    return safe_ratio(value.cast("double"), n.cast("double"))


def limit_tier(rating: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Tier number 1-5 of a rating of at least 4, by the exact double value; else NULL."""
    expr = None
    low = F.lit(sc.limit_from) <= rating
    for i, (upper, _a, _b, _cap) in enumerate(sc.limit_tiers, start=1):
        cond = low if upper is None else low & (rating <= _lit(upper))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def tier_cap(tier: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    expr = None
    for i, (_u, _a, _b, cap) in enumerate(sc.limit_tiers, start=1):
        expr = F.when(tier == i, _lit(cap)) if expr is None else expr.when(tier == i, _lit(cap))
    return expr


def benefit_limit(rating: Column, value: Column, rps: Column, sc: ScoreConfig = ScoreConfig()) -> Column:
    """Least non-NULL of ``a*value``, ``b*rps`` and the cap, by rating tier.

    NULL below 4.  ``least`` skips NULLs, so a NULL recent value earns the
    full cap.
    """
    v = value.cast("double")
    tier = limit_tier(rating, sc)
    expr = None
    for i, (_u, a, b, cap) in enumerate(sc.limit_tiers, start=1):
        amount = F.least(_lit(a) * v, _lit(b) * rps, _lit(cap))
        expr = F.when(tier == i, amount) if expr is None else expr.when(tier == i, amount)
    return expr
