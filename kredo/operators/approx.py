"""Sketch-based estimates for dashboards over the whole shipment report.

Theta sketches are exact while a sketch holds fewer distinct values than
its nominal size and have a small, known error beyond it; they merge
map-side, so one hot buyer never gathers its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators.shipments import eligible_shipments, in_recent

# log2 of the nominal sketch size.  2^16 entries: exact below 65,536 distinct
# values and about 0.4% relative standard error above.
GLOBAL_SKETCH_LG = 16
# 2^14 entries per buyer: exact below 16,384 companies, about 0.8% error above.
PER_BUYER_SKETCH_LG = 14


def approx_active_customers(shipments: DataFrame, cfg: RunConfig = RunConfig(), lg_k: int = GLOBAL_SKETCH_LG) -> DataFrame:
    """Estimated number of distinct keyed buyers with an eligible recent row."""
    recent = eligible_shipments(shipments, cfg).where(in_recent(cfg) & F.col("customer_phone").isNotNull())
    # Sketches skip empty strings, and an empty phone is a buyer key like any other.
    buyer = F.concat(F.lit("k"), "customer_phone")
    return recent.agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(buyer, lg_k)).cast("double").alias("estimate")
    )


def approx_company_counts(shipments: DataFrame, cfg: RunConfig = RunConfig(), lg_k: int = PER_BUYER_SKETCH_LG) -> DataFrame:
    """Per recently active buyer (NULL key is one group), estimated distinct companies."""
    recent = eligible_shipments(shipments, cfg).where(in_recent(cfg))
    sketch = F.theta_sketch_agg(F.col("company_id"), lg_k)
    return recent.groupBy("customer_phone").agg(
        F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0)).alias("companies")
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_rating_quantiles(history: DataFrame, probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of stored ratings; rank error at most N / ``accuracy``."""
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = history.agg(F.percentile_approx("customer_rating", ps, accuracy).alias("q"))
    return q.select(F.posexplode(ps).alias("i", "p"), "q").select(
        "p", F.element_at(F.col("q"), F.col("i") + 1).cast("double").alias("rating")
    )


def heavy_hitter_customers(shipments: DataFrame, share: float = 0.01) -> DataFrame:
    """Buyers holding at least ``share`` of all eligible keyed shipments.

    Counting per buyer is one partially aggregated ``groupBy``: each map task
    sends one row per buyer it saw, so the hot buyers cost nothing extra.
    The counts are exact, which is within any approximation budget; the
    total is a scalar subquery, so no customer row reaches the driver.
    """
    keyed = eligible_shipments(shipments).where(F.col("customer_phone").isNotNull())
    total = keyed.select(F.count("*")).scalar()
    return (
        keyed.groupBy("customer_phone")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.lit(share) * total)
        .select("customer_phone", F.col("n").cast("double").alias("estimated_shipments"))
    )
