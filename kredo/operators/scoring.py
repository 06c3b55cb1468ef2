"""Scoring jobs: from the feature table to rated buyers.

Scoring is row-local: every job here is a chain of projections over the
feature table, so after the feature aggregation it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig, ScoreConfig
from kredo.functions import scorecard as sc_fn
from kredo.functions.columns import safe_ratio
from kredo.operators.features import CUSTOMER_FEATURES_SQL, customer_features


def with_tenure_ratios(features: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Add prepaid / return shares and account age / loyalty spans for both horizons."""
    first = F.col("first_shipment_date")
    age = F.datediff(F.lit(cfg.as_of), first).cast("long")
    return features.withColumns(
        {
            "last_30_days_pop": safe_ratio(F.col("last_30_days_prepaid_orders").cast("double"), F.col("last_30_days_shipment").cast("double")),
            "last_5months_pop": safe_ratio(F.col("last_5months_prepaid_orders").cast("double"), F.col("last_5months_shipment").cast("double")),
            "last_30_days_rto_percentage": safe_ratio(F.col("last_30_days_is_return_shipment").cast("double"), F.col("last_30_days_shipment").cast("double")),
            "last_5months_rto_percentage": safe_ratio(F.col("last_5months_is_return_shipment").cast("double"), F.col("last_5months_shipment").cast("double")),
            "age": age,
            "loyalty": F.datediff(F.col("last_assigned_date"), first).cast("long"),
            "last_5months_age": age - F.lit(sc.prior_age_shift),
            "last_5months_loyalty": F.datediff(F.col("last_5months_last_assigned_date"), first).cast("long"),
        }
    )


def rated_inputs(features: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Feature rows of keyed buyers with their tenure and ratio columns."""
    return with_tenure_ratios(features.where(F.col("customer_phone").isNotNull()), cfg, sc)


def score(inputs: DataFrame, sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Add horizon scores, the final rating, its labels, rps and the benefit limit.

    Each stage is its own projection so that the final-rating steps refer to
    named columns instead of re-expanding the horizon expressions.
    """
    scored = _steps(_with_horizon_scores(inputs, sc), sc)
    rating = F.col("customer_rating")
    scored = scored.withColumns(
        {
            "customer_rating": F.col("_final"),
            "rps": sc_fn.revenue_per_shipment(F.col("last_30_days_value"), F.col("last_30_days_shipment")),
        }
    )
    return scored.withColumns(
        {
            "limit": sc_fn.benefit_limit(rating, F.col("last_30_days_value"), F.col("rps"), sc),
            "rating_category": sc_fn.category(rating, sc),
            "bins_rating": sc_fn.bin_label(rating),
        }
    )


def _with_horizon_scores(inputs: DataFrame, sc: ScoreConfig) -> DataFrame:
    """Add ``rating_30days`` and ``rating_5months``.

    The seven factors of each horizon are projected first (as ``_v30``,
    ``_r5``, ...) and the score refers to them by name, so no factor's tier
    chain is repeated inside the score expression.  Callers select the
    columns they return.
    """
    factor_cols = {}
    for suffix, h in (("30", sc_fn.recent_horizon()), ("5", sc_fn.prior_horizon())):
        f = sc_fn.factors(h, sc)
        factor_cols.update(
            {
                f"_v{suffix}": f.volume,
                f"_r{suffix}": f.recency,
                f"_p{suffix}": f.prepaid,
                f"_l{suffix}": f.loyalty,
                f"_t{suffix}": f.lifetime,
                f"_a{suffix}": f.age,
                f"_pen{suffix}": f.penalty,
            }
        )
    with_factors = inputs.withColumns(factor_cols)

    def score_of(suffix: str, n: str):
        c = F.col
        f = sc_fn.Factors(c(f"_v{suffix}"), c(f"_r{suffix}"), c(f"_p{suffix}"), c(f"_l{suffix}"),
                          c(f"_t{suffix}"), c(f"_a{suffix}"), c(f"_pen{suffix}"))
        return F.when(c(n).isNotNull(), sc_fn.score_from_parts(sc_fn.components(f, sc), f.penalty))

    return with_factors.withColumns(
        {
            "rating_30days": score_of("30", "last_30_days_shipment"),
            "rating_5months": score_of("5", "last_5months_shipment"),
        }
    )


def ratings_from_features(features: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """The 36-column scored table from a 21-column feature table."""
    return score(rated_inputs(features, cfg, sc), sc).select(*schemas.RATING_COLUMNS)


def customer_ratings(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Score every recently active keyed buyer from the raw shipment report."""
    return ratings_from_features(customer_features(shipments, cfg), cfg, sc)


def _inputs(shipments: DataFrame, cfg: RunConfig, sc: ScoreConfig) -> DataFrame:
    return rated_inputs(customer_features(shipments, cfg), cfg, sc)


def customer_tenure_ratios(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Account age, loyalty spans and prepaid / return shares per rated buyer."""
    return _inputs(shipments, cfg, sc).select(
        "customer_phone",
        "age",
        "loyalty",
        "last_5months_age",
        "last_5months_loyalty",
        "last_30_days_pop",
        "last_30_days_rto_percentage",
        "last_5months_pop",
        "last_5months_rto_percentage",
    )


def _horizon_rows(inputs: DataFrame, sc: ScoreConfig) -> DataFrame:
    """One row per buyer and horizon with generic input columns.

    The prior horizon exists only for buyers with prior activity.
    """
    def pack(h: sc_fn.Horizon):
        return F.struct(
            F.lit(h.name).alias("horizon"),
            h.shipments.alias("n"),
            h.recency.alias("recency"),
            h.pop.alias("pop"),
            h.rto.alias("rto"),
            h.loyalty.alias("loyalty"),
            h.ltv.alias("ltv"),
            h.age.alias("age"),
        )

    both = F.array(pack(sc_fn.recent_horizon()), pack(sc_fn.prior_horizon()))
    return (
        inputs.select("customer_phone", F.explode(both).alias("h"))
        .select("customer_phone", "h.*")
        .where(F.col("n").isNotNull())
    )


def _generic_horizon() -> sc_fn.Horizon:
    c = F.col
    return sc_fn.Horizon("", c("n"), c("recency"), c("pop"), c("rto"), c("loyalty"), c("ltv"), c("age"))


def scoring_factors(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """The tier factors behind each buyer's score, one row per horizon."""
    rows = _horizon_rows(_inputs(shipments, cfg, sc), sc)
    f = sc_fn.factors(_generic_horizon(), sc)
    return rows.select(
        "customer_phone",
        "horizon",
        sc_fn.segment(F.col("n"), sc).alias("segment"),
        f.volume.alias("volume_factor"),
        f.recency.alias("recency_factor"),
        f.prepaid.alias("prepaid_factor"),
        f.loyalty.alias("loyalty_factor"),
        f.lifetime.alias("lifetime_factor"),
        f.age.alias("age_factor"),
        f.penalty.alias("return_penalty"),
    )


def score_breakdown(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Each horizon score as its four weighted components minus the return penalty."""
    rows = _horizon_rows(_inputs(shipments, cfg, sc), sc)
    f = sc_fn.factors(_generic_horizon(), sc)
    parts = sc_fn.components(f, sc)
    out = rows.select(
        "customer_phone",
        "horizon",
        parts[0].alias("shipment_part"),
        parts[1].alias("prepaid_part"),
        parts[2].alias("loyalty_part"),
        parts[3].alias("lifetime_part"),
        f.penalty.alias("return_penalty"),
    )
    return out.withColumn(
        "score",
        sc_fn.score_from_parts(
            (F.col("shipment_part"), F.col("prepaid_part"), F.col("loyalty_part"), F.col("lifetime_part")),
            F.col("return_penalty"),
        ),
    )


def _scored(shipments: DataFrame, cfg: RunConfig, sc: ScoreConfig) -> DataFrame:
    return score(_inputs(shipments, cfg, sc), sc)


def horizon_scores(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Each rated buyer's recent and prior-window scores."""
    return _scored(shipments, cfg, sc).select("customer_phone", "last_30_days_shipment", "rating_30days", "rating_5months")


def final_rating(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """The final 0-5 rating with its category and right-closed bin."""
    return _scored(shipments, cfg, sc).select("customer_phone", "customer_rating", "rating_category", "bins_rating")


def benefit_limit(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Revenue per shipment and the capped benefit limit per rated buyer."""
    return _scored(shipments, cfg, sc).select("customer_phone", "customer_rating", "rps", "limit")


def rating_override_audit(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """The blended rating and which override steps changed it, per rated buyer."""
    scored = _with_horizon_scores(_inputs(shipments, cfg, sc), sc)
    return _steps(scored, sc).select(
        "customer_phone",
        F.col("_blended").alias("blended_rating"),
        F.col("_no_prior_fallback").alias("no_prior_fallback"),
        F.col("_single_recent_uses_prior").alias("single_recent_uses_prior"),
        F.col("_single_both_uses_recent").alias("single_both_uses_recent"),
        F.col("_return_demotion").alias("return_demotion"),
        F.col("_zero_floor").alias("zero_floor"),
        F.col("_final").alias("customer_rating"),
    )


def _steps(scored: DataFrame, sc: ScoreConfig) -> DataFrame:
    return sc_fn.with_rating_steps(
        scored, "rating_30days", "rating_5months", "last_30_days_shipment", "last_5months_shipment",
        "last_30_days_rto_percentage", sc,
    )


# Reference SQL (DuckDB) for the tests: the scored table from the feature
# SQL.  Literals carry an exponent so that DuckDB reads them as doubles.
def _factor_sql(n: str, rec: str, pop: str, rto: str, loy: str, ltv: str, age: str) -> dict:
    v = (f"CASE WHEN {n} >= 6 THEN (CASE WHEN {n} >= 20 THEN 1e0 WHEN {n} >= 16 THEN 0.9e0 WHEN {n} >= 11 THEN 0.8e0 "
         f"ELSE 0.7e0 END) ELSE (CASE WHEN {n} >= 4 THEN 1e0 WHEN {n} >= 2 THEN 0.75e0 WHEN {n} >= 1 THEN 0e0 END) END")
    r = f"CASE WHEN {rec} <= 10 THEN 1e0 WHEN {rec} <= 20 THEN 0.8e0 WHEN {rec} <= 30 THEN 0.6e0 WHEN {rec} > 30 THEN 0.5e0 END"
    p = f"CASE WHEN {pop} > 0.7e0 THEN 1e0 WHEN {pop} > 0.5e0 THEN 0.75e0 WHEN {pop} <= 0.5e0 THEN 0.5e0 END"
    lo = f"CASE WHEN {loy} >= 365 THEN 1e0 WHEN {loy} >= 181 THEN 0.8e0 WHEN {loy} >= 91 THEN 0.6e0 ELSE 0.5e0 END"
    t = f"CASE WHEN {ltv} >= 50 THEN 1e0 WHEN {ltv} >= 20 THEN 0.8e0 WHEN {ltv} >= 10 THEN 0.7e0 WHEN {ltv} >= 1 THEN 0.6e0 ELSE 0e0 END"
    a = (f"CASE WHEN {ltv} IS NULL OR {ltv} >= 50 OR {age} IS NULL THEN 1e0 WHEN {age} <= 90 THEN 1e0 "
         f"WHEN {age} <= 180 THEN 0.8e0 WHEN {age} <= 365 THEN 0.6e0 ELSE 0.4e0 END")
    pen = (f"CASE WHEN {rto} >= 0.8e0 THEN 1e0 WHEN {rto} > (CASE WHEN {n} >= 6 THEN 0.4e0 ELSE 0.55e0 END) "
           f"THEN 0.5e0 ELSE 0e0 END")
    return {"V": v, "R": r, "P": p, "L": lo, "T": t, "A": a, "PEN": pen}


def _score_sql(n: str, **cols) -> str:
    f = _factor_sql(n, **cols)
    parts = [f"((({f['V']}) * ({f['R']})) * 0.25e0) * 5e0", f"((({f['V']}) * ({f['P']})) * 0.25e0) * 5e0",
             f"((({f['L']}) * ({f['R']})) * 0.25e0) * 5e0", f"((({f['T']}) * ({f['A']})) * 0.25e0) * 5e0"]
    return f"CASE WHEN {n} IS NOT NULL THEN {parts[0]} + {parts[1]} + {parts[2]} + {parts[3]} - ({f['PEN']}) END"


RATED_INPUTS_SQL = f"""
SELECT f.*,
  CAST(last_30_days_prepaid_orders AS DOUBLE) / last_30_days_shipment AS last_30_days_pop,
  CAST(last_5months_prepaid_orders AS DOUBLE) / last_5months_shipment AS last_5months_pop,
  CAST(last_30_days_is_return_shipment AS DOUBLE) / last_30_days_shipment AS last_30_days_rto_percentage,
  CAST(last_5months_is_return_shipment AS DOUBLE) / last_5months_shipment AS last_5months_rto_percentage,
  CAST(DATE '2024-08-31' - first_shipment_date AS BIGINT) AS age,
  CAST(last_assigned_date - first_shipment_date AS BIGINT) AS loyalty,
  CAST(DATE '2024-08-31' - first_shipment_date AS BIGINT) - 30 AS last_5months_age,
  CAST(last_5months_last_assigned_date - first_shipment_date AS BIGINT) AS last_5months_loyalty
FROM (SELECT * FROM ({CUSTOMER_FEATURES_SQL}) WHERE customer_phone IS NOT NULL) f
"""

CUSTOMER_RATINGS_SQL = f"""
WITH x AS ({RATED_INPUTS_SQL}),
s AS (
  SELECT x.*,
    {_score_sql("last_30_days_shipment", rec="last_30_days_recency", pop="last_30_days_pop",
                rto="last_30_days_rto_percentage", loy="loyalty", ltv="shipments_ltv", age="age")} AS rating_30days,
    {_score_sql("last_5months_shipment", rec="last_5months_recency", pop="last_5months_pop",
                rto="last_5months_rto_percentage", loy="last_5months_loyalty", ltv="last_5months_shipments_ltv",
                age="last_5months_age")} AS rating_5months
  FROM x
),
b AS (
  SELECT s.*, coalesce(CASE WHEN last_30_days_shipment > 5 THEN rating_5months * 0.2e0 + rating_30days * 0.8e0
                            ELSE rating_5months * 0.1e0 + rating_30days * 0.9e0 END, rating_30days) AS r2
  FROM s
),
c AS (
  SELECT b.*, CASE WHEN last_30_days_shipment = 1 AND (last_5months_shipment IS NULL OR last_5months_shipment = 1)
                   THEN rating_30days WHEN last_30_days_shipment = 1 THEN rating_5months ELSE r2 END AS r4
  FROM b
),
d AS (
  SELECT c.*, CASE WHEN r4 >= 4 AND last_30_days_rto_percentage > 0.8e0 THEN r4 - 1e0 ELSE r4 END AS r5 FROM c
),
e AS (
  SELECT d.*, CASE WHEN r5 < 0 THEN 0e0 ELSE r5 END AS customer_rating,
         CAST(last_30_days_value AS DOUBLE) / last_30_days_shipment AS rps
  FROM d
)
SELECT e.* EXCLUDE (r2, r4, r5, customer_rating, rps),
  customer_rating, rps,
  CASE WHEN customer_rating >= 4 AND customer_rating <= 4.2e0 THEN least(0.1e0 * CAST(last_30_days_value AS DOUBLE), 0.3e0 * rps, 1000e0)
       WHEN customer_rating > 4.2e0 AND customer_rating <= 4.4e0 THEN least(0.1e0 * CAST(last_30_days_value AS DOUBLE), 0.4e0 * rps, 1000e0)
       WHEN customer_rating > 4.4e0 AND customer_rating <= 4.6e0 THEN least(0.1e0 * CAST(last_30_days_value AS DOUBLE), 0.5e0 * rps, 1000e0)
       WHEN customer_rating > 4.6e0 AND customer_rating <= 4.8e0 THEN least(0.15e0 * CAST(last_30_days_value AS DOUBLE), 0.6e0 * rps, 2000e0)
       WHEN customer_rating > 4.8e0 THEN least(0.15e0 * CAST(last_30_days_value AS DOUBLE), 0.7e0 * rps, 2000e0)
  END AS "limit",
  CASE WHEN customer_rating >= 4 THEN 'Good' WHEN customer_rating < 3 THEN 'Bad' ELSE 'Fine' END AS rating_category,
  CASE WHEN customer_rating > -1 AND customer_rating <= 5
       THEN '(' || CAST(CAST(ceil(customer_rating) AS INTEGER) - 1 AS VARCHAR) || ', '
                || CAST(CAST(ceil(customer_rating) AS INTEGER) AS VARCHAR) || ']' END AS bins_rating
FROM e
"""

HORIZON_SCORES_SQL = f"SELECT customer_phone, last_30_days_shipment, rating_30days, rating_5months FROM ({CUSTOMER_RATINGS_SQL})"
FINAL_RATING_SQL = f"SELECT customer_phone, customer_rating, rating_category, bins_rating FROM ({CUSTOMER_RATINGS_SQL})"
BENEFIT_LIMIT_SQL = f'SELECT customer_phone, customer_rating, rps, "limit" FROM ({CUSTOMER_RATINGS_SQL})'
CUSTOMER_TENURE_RATIOS_SQL = f"""
SELECT customer_phone, age, loyalty, last_5months_age, last_5months_loyalty, last_30_days_pop,
       last_30_days_rto_percentage, last_5months_pop, last_5months_rto_percentage
FROM ({CUSTOMER_RATINGS_SQL})
"""


def volume_segments(shipments: DataFrame, cfg: RunConfig = RunConfig(), sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Each rated buyer's recent shipment count and scoring segment (heavy above five)."""
    return _inputs(shipments, cfg, sc).select(
        "customer_phone", "last_30_days_shipment", sc_fn.segment(F.col("last_30_days_shipment"), sc).alias("segment")
    )


VOLUME_SEGMENTS_SQL = f"""
SELECT customer_phone, last_30_days_shipment,
       CASE WHEN last_30_days_shipment > 5 THEN 'heavy' ELSE 'light' END AS segment
FROM ({CUSTOMER_FEATURES_SQL}) WHERE customer_phone IS NOT NULL
"""

_HORIZON_ROWS_SQL = f"""
SELECT customer_phone, '30days' AS horizon, last_30_days_shipment AS n, last_30_days_recency AS rec,
       last_30_days_pop AS pop, last_30_days_rto_percentage AS rto, loyalty AS loy, shipments_ltv AS ltv, age
FROM ({RATED_INPUTS_SQL})
UNION ALL
SELECT customer_phone, '5months', last_5months_shipment, last_5months_recency, last_5months_pop,
       last_5months_rto_percentage, last_5months_loyalty, last_5months_shipments_ltv, last_5months_age
FROM ({RATED_INPUTS_SQL}) WHERE last_5months_shipment IS NOT NULL
"""

_F = _factor_sql("n", rec="rec", pop="pop", rto="rto", loy="loy", ltv="ltv", age="age")

SCORING_FACTORS_SQL = f"""
SELECT customer_phone, horizon, CASE WHEN n > 5 THEN 'heavy' ELSE 'light' END AS segment,
       {_F['V']} AS volume_factor, {_F['R']} AS recency_factor, {_F['P']} AS prepaid_factor,
       {_F['L']} AS loyalty_factor, {_F['T']} AS lifetime_factor, {_F['A']} AS age_factor,
       {_F['PEN']} AS return_penalty
FROM ({_HORIZON_ROWS_SQL})
"""

SCORE_BREAKDOWN_SQL = f"""
WITH f AS ({SCORING_FACTORS_SQL}),
p AS (
  SELECT customer_phone, horizon,
         ((volume_factor * recency_factor) * 0.25e0) * 5e0 AS shipment_part,
         ((volume_factor * prepaid_factor) * 0.25e0) * 5e0 AS prepaid_part,
         ((loyalty_factor * recency_factor) * 0.25e0) * 5e0 AS loyalty_part,
         ((lifetime_factor * age_factor) * 0.25e0) * 5e0 AS lifetime_part,
         return_penalty
  FROM f
)
SELECT p.*, shipment_part + prepaid_part + loyalty_part + lifetime_part - return_penalty AS score FROM p
"""

RATING_OVERRIDE_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM ({CUSTOMER_RATINGS_SQL})),
b AS (
  SELECT customer_phone, rating_30days, rating_5months, last_30_days_shipment AS n30, last_5months_shipment AS n5,
         last_30_days_rto_percentage AS rto, customer_rating,
         CASE WHEN last_30_days_shipment > 5 THEN rating_5months * 0.2e0 + rating_30days * 0.8e0
              ELSE rating_5months * 0.1e0 + rating_30days * 0.9e0 END AS blended_rating
  FROM s
),
c AS (
  SELECT b.*, CASE WHEN n30 = 1 AND (n5 IS NULL OR n5 = 1) THEN rating_30days WHEN n30 = 1 THEN rating_5months
                   ELSE coalesce(blended_rating, rating_30days) END AS r4
  FROM b
)
SELECT customer_phone, blended_rating, blended_rating IS NULL AS no_prior_fallback,
       coalesce(n30 = 1, false) AS single_recent_uses_prior,
       coalesce(n30 = 1 AND (n5 IS NULL OR n5 = 1), false) AS single_both_uses_recent,
       coalesce(r4 >= 4 AND rto > 0.8e0, false) AS return_demotion,
       coalesce((CASE WHEN r4 >= 4 AND rto > 0.8e0 THEN r4 - 1e0 ELSE r4 END) < 0, false) AS zero_floor,
       customer_rating
FROM c
"""
