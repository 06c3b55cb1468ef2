"""What ratings mean afterwards: for companies, against later shipments, after late rows, and for split buyers.

The scored buyers are checkpointed where a report groups or compares their derived labels, so that these conditions are
not pushed into the scorecard's expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.functions.columns import phone_number
from kredo.operators.scoring import customer_ratings, scoring_factors
from kredo.operators.shipments import ELIGIBLE_SHIPMENTS_SQL, current_shipments, eligible_shipments, in_recent
from kredo.session import cut_lineage

CATEGORIES = ("Good", "Fine", "Bad")
OUTCOME_DAYS = 30


def _rated(shipments: DataFrame, cfg: RunConfig) -> DataFrame:
    return cut_lineage(customer_ratings(shipments, cfg).select("customer_phone", "customer_rating", "rating_category", "limit"))


def _midnight_after(day: dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")


def company_buyer_quality(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each company's recent shipments by the category of their buyers; those without a buyer key are unrated.

    Shipments are counted per company and buyer before the join, so a bulk buyer joins with one row per company.
    """
    recent = eligible_shipments(shipments, cfg).where(in_recent(cfg) & F.col("company_id").isNotNull())
    pairs = recent.groupBy("company_id", "customer_phone").agg(F.count("*").alias("n"))
    joined = pairs.join(_rated(shipments, cfg).select("customer_phone", "rating_category"), "customer_phone", "left")
    counts = [F.sum(F.when(F.col("rating_category") == c, F.col("n")).otherwise(0)).alias(c.lower()) for c in CATEGORIES]
    unrated = F.sum(F.when(F.col("rating_category").isNull(), F.col("n")).otherwise(0)).alias("unrated")
    return (
        joined.groupBy("company_id")
        .agg(F.sum("n").alias("shipments"), *counts, unrated)
        .withColumn("bad_share", F.col("bad") / F.col("shipments"))
    )


def rating_outcome_check(shipments: DataFrame, day: dt.date) -> DataFrame:
    """What buyers of each category, rated on ``day`` from what was loaded by then, did in the 30 days after it."""
    known = shipments.where((F.col("updated_at") < _midnight_after(day)) & (F.col("assigned_date_time") < _midnight_after(day)))
    later = F.col("day").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=OUTCOME_DAYS)))
    outcome = (
        eligible_shipments(shipments)
        .where(later)
        .groupBy("customer_phone")
        .agg(F.count("*").alias("shipments"), F.count_if(F.col("is_return") == 1).alias("returns"))
    )
    per_category = (
        _rated(known, RunConfig(as_of=day))
        .join(outcome, "customer_phone", "left")
        .groupBy("rating_category")
        .agg(
            F.count("*").alias("buyers"),
            F.count("shipments").alias("returning_buyers"),
            F.sum("shipments").alias("shipments"),
            F.sum("returns").alias("returns"),
            F.avg(F.col("returns") / F.col("shipments")).alias("mean_buyer_return_share"),
        )
    )
    every = shipments.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "rating_category string")
    counts = ("buyers", "returning_buyers", "shipments", "returns")
    return every.join(per_category, "rating_category", "left").select(
        "rating_category",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        (F.col("returns") / F.col("shipments")).alias("return_share"),
        "mean_buyer_return_share",
    )


def rating_restatement(shipments: DataFrame, day: dt.date) -> DataFrame:
    """Buyers whose rating, category or limit of ``day`` differs now that later loaded rows of that time are known."""
    now = shipments.where(F.col("assigned_date_time") < _midnight_after(day))
    then = now.where(F.col("updated_at") < _midnight_after(day))
    names = {"customer_rating": "rating", "rating_category": "category", "limit": "limit"}
    sides = {
        side: _rated(rows, RunConfig(as_of=day)).select(
            "customer_phone", *(F.col(c).alias(f"{side}_{n}") for c, n in names.items()), F.lit(True).alias(f"in_{side}")
        )
        for side, rows in (("then", then), ("now", now))
    }
    same = F.col("then_category").eqNullSafe(F.col("now_category"))
    for n in ("rating", "limit"):
        same &= F.round(f"then_{n}", 9).eqNullSafe(F.round(f"now_{n}", 9))
    change = F.when(F.col("in_then").isNull(), "added").when(F.col("in_now").isNull(), "removed").when(~same, "changed")
    return (
        sides["then"]
        .join(sides["now"], "customer_phone", "full")
        .withColumn("change", change)
        .where("change is not null")
        .select("customer_phone", "change", *(f"{side}_{n}" for n in names.values() for side in sides))
    )


def split_buyer_exposure(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Numbers rated under several spellings: the ratings and limits they hold, and the one rating they would have."""
    split = (
        _rated(shipments, cfg)
        .withColumn("phone_number", phone_number("customer_phone"))
        .where("phone_number is not null")
        .groupBy("phone_number")
        .agg(
            F.count("*").alias("rated_spellings"),
            F.sum(F.coalesce("limit", F.lit(0.0))).alias("split_limit"),
            F.min("customer_rating").alias("lowest_rating"),
            F.max("customer_rating").alias("highest_rating"),
        )
        .where("rated_spellings >= 2")
    )
    respelled = current_shipments(shipments).withColumn("customer_phone", F.coalesce(phone_number("customer_phone"), "customer_phone"))
    merged = _rated(respelled, cfg).select(
        F.col("customer_phone").alias("phone_number"),
        F.col("customer_rating").alias("merged_rating"),
        F.col("rating_category").alias("merged_category"),
        F.col("limit").alias("merged_limit"),
    )
    return split.join(merged, "phone_number")


def shipment_rating_in_force(shipments: DataFrame, log: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The rating and limit that each shipment's buyer held when it was assigned, NULL before its first logged run.

    The log has one row per buyer and run, so a buyer's whole path is a short
    array, one entry per stamp.  Shipments are joined to these arrays once
    and pick the newest entry that is not later than they are: a buyer with
    very many shipments needs no sorting, and its partition can be split.
    """
    entry = F.struct(F.col("updated_at").alias("rated_at"), "customer_rating", "limit", "rating_category")
    stamped = log.where(F.col("customer_phone").isNotNull() & F.col("updated_at").isNotNull())
    one_each = stamped.groupBy("customer_phone", "updated_at").agg(F.max(entry).alias("entry"))
    # Written, as only then both sides of the join are plain shuffles, which adaptive execution can split.
    paths = cut_lineage(one_each.groupBy("customer_phone").agg(F.collect_list("entry").alias("path")))
    rows = eligible_shipments(shipments, cfg).select("shipment_id", "customer_phone", "assigned_date_time")
    held = F.array_max(F.filter("path", lambda e: e["rated_at"] <= F.col("assigned_date_time")))
    found = rows.join(paths, "customer_phone", "left").withColumn("held", held)
    columns = [F.col(f"held.{c}").alias(c) for c in ("rated_at", "customer_rating", "rating_category", "limit")]
    return found.select(*rows.columns, *columns)


def scorecard_drift(shipments: DataFrame, cfg: RunConfig, base_day: dt.date) -> DataFrame:
    """Buyers in each tier of each scorecard factor, on ``base_day`` and now, and how much their shares moved.

    Each day sees only what was assigned and loaded by its end.  ``drift`` is
    the tier's part of the population stability index.
    """
    sides = []
    for side, day in (("base", base_day), ("now", cfg.as_of)):
        known = shipments.where((F.col("updated_at") < _midnight_after(day)) & (F.col("assigned_date_time") < _midnight_after(day)))
        factors = scoring_factors(known, cfg.for_day(day))
        names = [c for c in factors.columns if c not in ("customer_phone", "horizon", "segment")]
        tiers = factors.select("horizon", *(F.col(c).cast("double").alias(c) for c in names)).unpivot(["horizon"], names, "factor", "tier")
        counts = [F.count("*").alias(f"{s}_buyers") if s == side else F.lit(0).cast("long").alias(f"{s}_buyers") for s in ("base", "now")]
        sides.append(tiers.groupBy("horizon", "factor", "tier").agg(*counts))
    keys = ("horizon", "factor", "tier")
    both = cut_lineage(sides[0].unionByName(sides[1])).groupBy(*keys).agg(*(F.sum(f"{s}_buyers").alias(f"{s}_buyers") for s in ("base", "now")))
    whole = Window.partitionBy("horizon", "factor")
    shares = [F.try_divide(F.col(f"{s}_buyers").cast("double"), F.sum(f"{s}_buyers").over(whole)).alias(f"{s}_share") for s in ("base", "now")]
    base, now = F.col("base_share"), F.col("now_share")
    return both.select("*", *shares).withColumn("drift", F.when((base > 0) & (now > 0), (now - base) * F.ln(now / base)))


# Reference SQL (DuckDB) for the tests; see ``shipments.ELIGIBLE_SHIPMENTS_SQL``.
SHIPMENT_RATING_IN_FORCE_SQL = f"""
SELECT e.shipment_id, e.customer_phone, e.assigned_date_time, l.updated_at AS rated_at, l.customer_rating, l.rating_category, l."limit"
FROM ({ELIGIBLE_SHIPMENTS_SQL}) e
ASOF LEFT JOIN (
  SELECT * FROM rating_log WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_phone, updated_at
    ORDER BY customer_rating DESC NULLS LAST, "limit" DESC NULLS LAST, rating_category DESC NULLS LAST) = 1
) l ON e.customer_phone = l.customer_phone AND e.assigned_date_time >= l.updated_at
"""
