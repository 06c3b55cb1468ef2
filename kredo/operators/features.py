"""The 21-column per-buyer feature table, built in one pass.

Recent, prior-window and lifetime measures all come from one scan of the
eligible current shipments: a de-duplication shuffle on ``shipment_id``, an
aggregation by buyer and company, and one by buyer over its totals.  Where a measure's range is empty the value is
NULL, not 0 (the prior measures of a buyer without prior activity, each
lifetime pair without rows in its range), and the NULL buyer key keeps only
its recent measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig
from kredo.functions.columns import round_half_up_long
from kredo.operators.activity import (
    LIFETIME_VALUE_SQL,
    PRIOR_ACTIVITY_SQL,
    PRIOR_LIFETIME_VALUE_SQL,
    PRIOR_RECENCY_SQL,
    RECENT_ACTIVITY_SQL,
    RECENT_RECENCY_SQL,
    mean_days_before,
    newest_of_pairs,
    pair_totals,
    window_measures,
)
from kredo.operators.shipments import eligible_shipments, in_prior, in_recent, upto

# The columns the NULL buyer key leaves NULL: everything but its recent measures.
NON_RECENT_COLUMNS = [
    "shipments_ltv",
    "revenue_ltv",
    "first_shipment_date",
    "last_30_days_recency",
    "last_5months_shipment",
    "last_5months_last_assigned_date",
    "last_5months_company_count",
    "last_5months_value",
    "last_5months_is_return_shipment",
    "last_5months_prepaid_orders",
    "last_5months_shipments_ltv",
    "last_5months_revenue_ltv",
    "last_5months_recency",
]
PRIOR_COLUMNS = [
    "last_5months_shipment",
    "last_5months_last_assigned_date",
    "last_5months_company_count",
    "last_5months_value",
    "last_5months_is_return_shipment",
    "last_5months_prepaid_orders",
    "last_5months_recency",
]


def feature_windows(cfg: RunConfig = RunConfig()) -> tuple[dict[str, Column], int, dict[str, Column]]:
    """The windows and spans that features are made of, and how many newest days each window needs."""
    windows = {"recent": in_recent(cfg), "prior": in_prior(cfg)}
    return windows, cfg.recency_days_used, {"life": upto(cfg.as_of), "prior_life": upto(cfg.recent_start)}


def features_from_eligible(eligible: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Feature rows from eligible current shipments (with a ``day`` column)."""
    return features_from_pairs(pair_totals(eligible, *feature_windows(cfg)), cfg)


def features_from_pairs(pairs: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Feature rows from the totals of each buyer and company in the feature windows."""
    n = cfg.recency_days_used
    agg = pairs.groupBy("customer_phone").agg(
        *window_measures("recent", "r", False),
        *window_measures("prior", "last_5months", True),
        newest_of_pairs("recent", n).alias("_recent_days"),
        newest_of_pairs("prior", n).alias("_prior_days"),
        F.sum("life_rows").alias("_ltv_rows"),
        round_half_up_long(F.sum("life_value")).alias("revenue_ltv"),
        F.min("life_first").alias("first_shipment_date"),
        F.sum("prior_life_rows").alias("_pltv_rows"),
        round_half_up_long(F.sum("prior_life_value")).alias("last_5months_revenue_ltv"),
    ).where(F.col("r_shipment") > 0)

    has_prior = F.col("last_5months_shipment") > 0
    has_ltv = F.col("_ltv_rows") > 0
    has_pltv = F.col("_pltv_rows") > 0
    shaped = agg.select(
        "customer_phone",
        F.col("r_last_assigned_date").alias("last_assigned_date"),
        F.col("r_shipment").alias("last_30_days_shipment"),
        F.col("r_company_count").alias("last_30_days_company_count"),
        F.col("r_value").alias("last_30_days_value"),
        F.col("r_is_return_shipment").alias("last_30_days_is_return_shipment"),
        F.col("r_prepaid_orders").alias("last_30_days_prepaid_orders"),
        F.when(has_ltv, F.col("_ltv_rows")).alias("shipments_ltv"),
        F.when(has_ltv, F.col("revenue_ltv")).alias("revenue_ltv"),
        "first_shipment_date",
        mean_days_before(cfg.as_of, F.col("_recent_days")).alias("last_30_days_recency"),
        F.when(has_prior, F.col("last_5months_shipment")).alias("last_5months_shipment"),
        "last_5months_last_assigned_date",
        F.when(has_prior, F.col("last_5months_company_count")).alias("last_5months_company_count"),
        "last_5months_value",
        F.when(has_prior, F.col("last_5months_is_return_shipment")).alias("last_5months_is_return_shipment"),
        F.when(has_prior, F.col("last_5months_prepaid_orders")).alias("last_5months_prepaid_orders"),
        F.when(has_pltv, F.col("_pltv_rows")).alias("last_5months_shipments_ltv"),
        F.when(has_pltv, F.col("last_5months_revenue_ltv")).alias("last_5months_revenue_ltv"),
        mean_days_before(cfg.recent_start, F.col("_prior_days")).alias("last_5months_recency"),
        F.lit(cfg.stamp).cast("timestamp_ntz").alias("updated_at"),
    )
    keyed = F.col("customer_phone").isNotNull()
    return shaped.select(
        *[
            F.when(keyed, F.col(c)).alias(c) if c in NON_RECENT_COLUMNS else F.col(c)
            for c in schemas.FEATURE_COLUMNS
        ]
    )


def customer_features(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The feature table for ``cfg.as_of`` from the raw shipment report."""
    return features_from_eligible(eligible_shipments(shipments, cfg), cfg)


# Reference SQL (DuckDB) for the tests: separate aggregates joined to the
# recent activity, the way the feature table was first specified, so that it
# really checks the single-pass form above.

CUSTOMER_FEATURES_SQL = f"""
SELECT a.customer_phone, a.last_assigned_date, a.last_30_days_shipment, a.last_30_days_company_count,
       a.last_30_days_value, a.last_30_days_is_return_shipment, a.last_30_days_prepaid_orders,
       l.shipments_ltv, l.revenue_ltv, l.first_shipment_date, rr.last_30_days_recency,
       p.last_5months_shipment, p.last_5months_last_assigned_date, p.last_5months_company_count,
       p.last_5months_value, p.last_5months_is_return_shipment, p.last_5months_prepaid_orders,
       pl.last_5months_shipments_ltv, pl.last_5months_revenue_ltv, pr.last_5months_recency,
       TIMESTAMP '2024-08-31 05:30:00' AS updated_at
FROM ({RECENT_ACTIVITY_SQL}) a
LEFT JOIN ({LIFETIME_VALUE_SQL}) l USING (customer_phone)
LEFT JOIN ({RECENT_RECENCY_SQL}) rr USING (customer_phone)
LEFT JOIN ({PRIOR_ACTIVITY_SQL}) p USING (customer_phone)
LEFT JOIN ({PRIOR_LIFETIME_VALUE_SQL}) pl USING (customer_phone)
LEFT JOIN ({PRIOR_RECENCY_SQL}) pr USING (customer_phone)
"""
