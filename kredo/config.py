"""Run parameters and scorecard constants.

All tiers, weights, window lengths and caps live here, in one frozen object
per concern, so that a job never reads the clock and never hard-codes a
threshold inside an expression.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2024, 8, 31)


@dataclass(frozen=True)
class RunConfig:
    """When a run happens and which shipment days it looks at.

    ``as_of`` is the run date.  The recent window is ``day >= as_of -
    recent_days`` with no upper bound (future-dated rows count as recent);
    the prior window is ``add_months(as_of, -prior_months) <= day <= as_of -
    recent_days``.  ``run_ts`` is the run clock; rows are stamped with
    ``run_ts + stamp_offset_minutes``.
    """

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime | None = None
    recent_days: int = 30
    prior_months: int = 6
    recency_days_used: int = 3
    stamp_offset_minutes: int = 330
    log_retention_days: int = 15
    cancelled_status: int = 8

    @property
    def run_clock(self) -> dt.datetime:
        if self.run_ts is not None:
            return self.run_ts
        return dt.datetime.combine(self.as_of, dt.time())

    @property
    def stamp(self) -> dt.datetime:
        return self.run_clock + dt.timedelta(minutes=self.stamp_offset_minutes)

    @property
    def recent_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.recent_days)

    @property
    def prior_start(self) -> dt.date:
        return add_months(self.as_of, -self.prior_months)

    @property
    def log_cutoff(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.log_retention_days)

    def for_day(self, day: dt.date) -> "RunConfig":
        """The same settings for another run date, clock at its midnight."""
        return RunConfig(
            as_of=day,
            run_ts=None,
            recent_days=self.recent_days,
            prior_months=self.prior_months,
            recency_days_used=self.recency_days_used,
            stamp_offset_minutes=self.stamp_offset_minutes,
            log_retention_days=self.log_retention_days,
            cancelled_status=self.cancelled_status,
        )


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift clamped to the month end, like Spark's add_months."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


# Volume tiers: (lowest shipment count, factor), checked from the top.
HEAVY_VOLUME = ((20, 1.0), (16, 0.9), (11, 0.8), (6, 0.7))
LIGHT_VOLUME = ((4, 1.0), (2, 0.75), (1, 0.0))
# Recency tiers: (highest mean days, factor); above the last one gives 0.5.
RECENCY = ((10, 1.0), (20, 0.8), (30, 0.6))
# Prepaid-share tiers: (share strictly above, factor); otherwise 0.5.
PREPAID = ((0.70, 1.0), (0.50, 0.75))
# Loyalty tiers in days: (lowest span, factor); otherwise 0.5.
LOYALTY = ((365, 1.0), (181, 0.8), (91, 0.6))
# Lifetime-shipment tiers: (lowest count, factor); otherwise 0.
LIFETIME = ((50, 1.0), (20, 0.8), (10, 0.7), (1, 0.6))
# Account-age decay for accounts under 50 lifetime shipments:
# (highest age in days, factor); above the last one gives 0.4.
AGE = ((90, 1.0), (180, 0.8), (365, 0.6))
# Benefit-limit tiers: (upper rating bound, value share a, rps share b, cap);
# the last tier has no upper bound.
LIMIT_TIERS = (
    (4.2, 0.10, 0.30, 1000.0),
    (4.4, 0.10, 0.40, 1000.0),
    (4.6, 0.10, 0.50, 1000.0),
    (4.8, 0.15, 0.60, 2000.0),
    (None, 0.15, 0.70, 2000.0),
)


@dataclass(frozen=True)
class ScoreConfig:
    """Scorecard constants; the defaults are the production scorecard."""

    heavy_min_shipments: int = 6
    heavy_volume: tuple = HEAVY_VOLUME
    light_volume: tuple = LIGHT_VOLUME
    recency: tuple = RECENCY
    recency_floor: float = 0.5
    prepaid: tuple = PREPAID
    prepaid_floor: float = 0.5
    loyalty: tuple = LOYALTY
    loyalty_floor: float = 0.5
    lifetime: tuple = LIFETIME
    lifetime_floor: float = 0.0
    age_exempt_ltv: int = 50
    age: tuple = AGE
    age_floor: float = 0.4
    full_penalty_rto: float = 0.80
    heavy_half_penalty_rto: float = 0.40
    light_half_penalty_rto: float = 0.55
    component_weight: float = 0.25
    scale: float = 5.0
    heavy_blend: tuple = (0.2, 0.8)
    light_blend: tuple = (0.1, 0.9)
    good_from: float = 4.0
    bad_below: float = 3.0
    demotion_rto: float = 0.8
    demotion: float = 1.0
    prior_age_shift: int = 30
    limit_from: float = 4.0
    limit_tiers: tuple = field(default=LIMIT_TIERS)
