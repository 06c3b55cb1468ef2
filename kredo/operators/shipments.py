"""Current shipment versions, eligibility and the recent / prior windows.

The shipment report holds every loaded version of a shipment.  The current
version is the one with the greatest ``updated_at``; rows equal in
``shipment_id`` and ``updated_at`` are exact copies, so any of them will do.
Eligibility (status not NULL and not cancelled) is judged on the current
version only, so it cannot be pushed below the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.functions.columns import day_of
from kredo.session import cut_lineage


def current_shipments(shipments: DataFrame) -> DataFrame:
    """One row per ``shipment_id``: its latest loaded version, columns unchanged.

    A ``row_number() = 1`` window lets Catalyst prune columns through the
    de-duplication and run a partial top-1 on the map side before the
    shuffle on ``shipment_id`` (ids are near-unique, so that shuffle is not
    skewed by hot buyers or companies).
    """
    latest_first = Window.partitionBy("shipment_id").orderBy(F.col("updated_at").desc())
    return (
        shipments.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def is_eligible(cfg: RunConfig = RunConfig()) -> Column:
    """Status present and not cancelled."""
    status = F.col("shipment_status_id")
    return status.isNotNull() & (status != F.lit(cfg.cancelled_status))


def eligible_shipments(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Current, non-cancelled shipments with their shipment ``day``.

    Rows with a NULL timestamp keep a NULL day and fall in no window.
    """
    return current_shipments(shipments).where(is_eligible(cfg)).withColumn("day", day_of("assigned_date_time"))


def in_recent(cfg: RunConfig, day: str = "day") -> Column:
    """``day >= as_of - 30``; no upper bound, so future-dated rows count."""
    return F.col(day) >= F.lit(cfg.recent_start)


def in_prior(cfg: RunConfig, day: str = "day") -> Column:
    """``add_months(as_of, -6) <= day <= as_of - 30`` (the boundary day is in both windows)."""
    return (F.col(day) >= F.lit(cfg.prior_start)) & (F.col(day) <= F.lit(cfg.recent_start))


def upto(anchor, day: str = "day") -> Column:
    """``day <= anchor``: lifetime ranges with no lower bound."""
    return F.col(day) <= F.lit(anchor)


def recent_cohort(eligible: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Distinct non-NULL buyers with an eligible recent row."""
    return (
        eligible.where(in_recent(cfg) & F.col("customer_phone").isNotNull())
        .select("customer_phone")
        .distinct()
    )


def active_cohort(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every eligible current shipment, of any date, of a recently active buyer.

    The eligible shipments are written once and read by both sides of a
    left-semi join against the cohort; Catalyst picks broadcast or
    sort-merge from the cohort's measured size.  The cohort is written too:
    adaptive execution splits a hot buyer's partition only where both sides
    are shuffled for the join, not where one still is an aggregate.
    """
    eligible = cut_lineage(eligible_shipments(shipments, cfg))
    cohort = cut_lineage(recent_cohort(eligible, cfg))
    return eligible.join(cohort, "customer_phone", "left_semi").select(*shipments.columns)


# Reference SQL (DuckDB) used by the tests, over a view named ``shipments``.
# Dates are those of the default run date 2024-08-31: the recent window
# starts on 2024-08-01 and the prior window on 2024-02-29.
CURRENT_SHIPMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) AS rn
  FROM shipments
) WHERE rn = 1
"""

ELIGIBLE_SHIPMENTS_SQL = f"""
SELECT *, CAST(assigned_date_time AS DATE) AS day
FROM ({CURRENT_SHIPMENTS_SQL})
WHERE shipment_status_id IS NOT NULL AND shipment_status_id <> 8
"""

ACTIVE_COHORT_SQL = f"""
WITH e AS ({ELIGIBLE_SHIPMENTS_SQL})
SELECT * EXCLUDE (day) FROM e
WHERE customer_phone IN (
  SELECT customer_phone FROM e WHERE day >= DATE '2024-08-01' AND customer_phone IS NOT NULL
)
"""


def recent_window(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Eligible current shipments whose day falls in the recent window."""
    return eligible_shipments(shipments, cfg).where(in_recent(cfg))


def prior_window(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Eligible current shipments whose day falls in the prior window."""
    return eligible_shipments(shipments, cfg).where(in_prior(cfg))


SHIPMENTS_SCAN_SQL = "SELECT * FROM shipments"
RECENT_WINDOW_SQL = f"SELECT * FROM ({ELIGIBLE_SHIPMENTS_SQL}) WHERE day >= DATE '2024-08-01'"
PRIOR_WINDOW_SQL = f"SELECT * FROM ({ELIGIBLE_SHIPMENTS_SQL}) WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01'"
