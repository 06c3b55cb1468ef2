"""Per-buyer activity measures over the recent, prior and lifetime ranges.

Each job here is one ``groupBy`` over eligible current shipments in which
every measure is conditional on its window, so the fact table is scanned
once and shuffled once on the buyer key after a map-side partial
aggregation (the hot buyers collapse to one row per map task before the
shuffle).  Recency needs each buyer's three newest distinct active days; a
``collect_set`` of days is bounded by the calendar (a few hundred values at
most), not by the number of shipments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.functions.columns import round_half_up_long
from kredo.operators.shipments import ELIGIBLE_SHIPMENTS_SQL, eligible_shipments, in_prior, in_recent, upto


def _when(cond: Column, value: Column | str) -> Column:
    return F.when(cond, F.col(value) if isinstance(value, str) else value)


def newest_days(cond: Column, n: int) -> Column:
    """The ``n`` newest distinct days among rows matching ``cond``, newest first."""
    return F.slice(F.sort_array(F.collect_set(_when(cond, "day")), asc=False), 1, n)


def mean_days_before(anchor, days: Column) -> Column:
    """Mean of ``anchor - day`` over an array of days, rounded half up to 2 decimals.

    NULL for an empty array.  The sum of whole days divided by the count is
    exact in decimal arithmetic before the single rounding step.
    """
    total = F.aggregate(days, F.lit(0).cast("long"), lambda acc, d: acc + F.datediff(F.lit(anchor), d))
    n = F.size(days)
    mean = total.cast("decimal(20,0)") / n.cast("decimal(10,0)")
    return F.when(n > 0, F.round(mean, 2).cast("decimal(8,2)"))


def pair_totals(
    eligible: DataFrame, windows: dict[str, Column], days_kept: int, spans: dict[str, Column] | None = None
) -> DataFrame:
    """One row per buyer and company with each window's totals and newest days, in columns ``<window>_...``.

    Of ``spans`` it has the first day, the rows and the value only.

    Aggregating by pair first turns a buyer's distinct companies into a count of
    rows, so that no task gathers the company set of a very large buyer.
    """
    totals = eligible.groupBy("customer_phone", "company_id").agg(
        *[
            column
            for name, cond in windows.items()
            for column in (
                F.max(_when(cond, "day")).alias(f"{name}_last"),
                F.count_if(cond).alias(f"{name}_rows"),
                F.sum(_when(cond, "shipment_total")).alias(f"{name}_value"),
                F.count_if(cond & (F.col("is_return") == 1)).alias(f"{name}_returns"),
                F.count_if(cond & (F.col("cod") == 0)).alias(f"{name}_prepaid"),
                *([newest_days(cond, days_kept).alias(f"{name}_days")] if days_kept else []),
            )
        ],
        *[
            column
            for name, cond in (spans or {}).items()
            for column in (
                F.min(_when(cond, "day")).alias(f"{name}_first"),
                F.count_if(cond).alias(f"{name}_rows"),
                F.sum(_when(cond, "shipment_total")).alias(f"{name}_value"),
            )
        ],
    )
    return _with_single_days(totals, windows, days_kept)


def _with_single_days(totals: DataFrame, windows: dict[str, Column], days_kept: int) -> DataFrame:
    for name in windows:
        for i in range(days_kept):
            totals = totals.withColumn(f"{name}_day{i}", F.get(f"{name}_days", F.lit(i)))
    return totals


def pair_totals_of_days(days: DataFrame, windows: dict[str, Column], days_kept: int, spans: dict[str, Column]) -> DataFrame:
    """``pair_totals`` from totals per buyer, company and day.

    ``days`` has the counts rows, returns, prepaid and valued (rows with a
    value), and the value.  Days without rows are not looked at.
    """

    def total(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, F.col(name)).otherwise(0))

    def value(cond: Column) -> Column:
        return F.sum(_when(cond & (F.col("valued") > 0), "value"))

    measures = []
    for name, cond in windows.items():
        measures += [total(cond, c).alias(f"{name}_{c}") for c in ("rows", "returns", "prepaid")]
        measures += [F.max(_when(cond, "day")).alias(f"{name}_last"), value(cond).alias(f"{name}_value")]
        measures.append(newest_days(cond, days_kept).alias(f"{name}_days"))
    for name, cond in spans.items():
        measures += [F.min(_when(cond, "day")).alias(f"{name}_first"), total(cond, "rows").alias(f"{name}_rows"), value(cond).alias(f"{name}_value")]
    totals = days.where(F.col("rows") > 0).groupBy("customer_phone", "company_id").agg(*measures)
    return _with_single_days(totals, windows, days_kept)


def newest_of_pairs(name: str, days_kept: int) -> Column:
    """A buyer's newest distinct days from those of its pairs; each set is bounded by the calendar."""
    sets = [F.collect_set(f"{name}_day{i}") for i in range(days_kept)]
    return F.slice(F.sort_array(F.array_distinct(F.concat(*sets)), asc=False), 1, days_kept)


def companies_of_pairs(name: str) -> Column:
    return F.count_if((F.col(f"{name}_rows") > 0) & F.col("company_id").isNotNull())


def window_measures(name: str, prefix: str, value_as_long: bool) -> list[Column]:
    """The six activity measures of one window from its pair totals, named with ``prefix``."""
    value = F.sum(f"{name}_value")
    return [
        F.max(f"{name}_last").alias(f"{prefix}_last_assigned_date"),
        F.sum(f"{name}_rows").alias(f"{prefix}_shipment"),
        companies_of_pairs(name).alias(f"{prefix}_company_count"),
        (round_half_up_long(value) if value_as_long else value.cast("decimal(28,4)")).alias(f"{prefix}_value"),
        F.sum(f"{name}_returns").alias(f"{prefix}_is_return_shipment"),
        F.sum(f"{name}_prepaid").alias(f"{prefix}_prepaid_orders"),
    ]


def _eligible(shipments: DataFrame, cfg: RunConfig) -> DataFrame:
    return eligible_shipments(shipments, cfg)


def recent_activity(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Who shipped in the recent window, how often, for how much, with whom.

    One row per buyer key with an eligible recent row; the NULL key is one
    group.  Only recent rows are aggregated, so the window filter is applied
    before the shuffle.
    """
    rec = in_recent(cfg)
    pairs = pair_totals(_eligible(shipments, cfg).where(rec), {"recent": F.lit(True)}, 0)
    agg = pairs.groupBy("customer_phone").agg(*window_measures("recent", "r", False))
    return agg.select(
        "customer_phone",
        F.col("r_last_assigned_date").alias("last_assigned_date"),
        F.col("r_shipment").alias("last_30_days_shipment"),
        F.col("r_company_count").alias("last_30_days_company_count"),
        F.col("r_value").alias("last_30_days_value"),
        F.col("r_is_return_shipment").alias("last_30_days_is_return_shipment"),
        F.col("r_prepaid_orders").alias("last_30_days_prepaid_orders"),
    )


def _cohort_aggregate(shipments: DataFrame, cfg: RunConfig, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` per non-NULL buyer that has an eligible recent row."""
    return (
        _eligible(shipments, cfg)
        .where(F.col("customer_phone").isNotNull())
        .groupBy("customer_phone")
        .agg(F.count_if(in_recent(cfg)).alias("_recent_rows"), *measures)
        .where(F.col("_recent_rows") > 0)
        .drop("_recent_rows")
    )


def _cohort_pairs(shipments: DataFrame, cfg: RunConfig, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` of recent and prior pair totals per non-NULL buyer that has an eligible recent row."""
    keyed = _eligible(shipments, cfg).where(F.col("customer_phone").isNotNull())
    pairs = pair_totals(keyed, {"recent": in_recent(cfg), "prior": in_prior(cfg)}, 0)
    rows = F.sum("recent_rows").alias("_recent_rows")
    return pairs.groupBy("customer_phone").agg(rows, *measures).where(F.col("_recent_rows") > 0).drop("_recent_rows")


def lifetime_value(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """First shipment day, lifetime shipments and revenue up to ``as_of``, per cohort member."""
    life = upto(cfg.as_of)
    out = _cohort_aggregate(
        shipments,
        cfg,
        F.min(_when(life, "day")).alias("first_shipment_date"),
        F.count_if(life).alias("shipments_ltv"),
        round_half_up_long(F.sum(_when(life, "shipment_total"))).alias("revenue_ltv"),
    )
    return out.where(F.col("shipments_ltv") > 0)


def prior_activity(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The six activity measures over the prior window, per cohort member with prior rows."""
    out = _cohort_pairs(shipments, cfg, *window_measures("prior", "last_5months", True))
    return out.where(F.col("last_5months_shipment") > 0).select(
        "customer_phone",
        "last_5months_last_assigned_date",
        "last_5months_shipment",
        "last_5months_company_count",
        "last_5months_value",
        "last_5months_is_return_shipment",
        "last_5months_prepaid_orders",
    )


def prior_lifetime_value(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Lifetime shipments and revenue up to ``as_of - 30``, per cohort member."""
    plife = upto(cfg.recent_start)
    out = _cohort_aggregate(
        shipments,
        cfg,
        F.count_if(plife).alias("last_5months_shipments_ltv"),
        round_half_up_long(F.sum(_when(plife, "shipment_total"))).alias("last_5months_revenue_ltv"),
    )
    return out.where(F.col("last_5months_shipments_ltv") > 0)


def recent_recency(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Mean days from each cohort member's three newest recent days to ``as_of``."""
    out = _cohort_aggregate(shipments, cfg, newest_days(in_recent(cfg), cfg.recency_days_used).alias("_days"))
    return out.select("customer_phone", mean_days_before(cfg.as_of, F.col("_days")).alias("last_30_days_recency"))


def prior_recency(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Mean days from the three newest prior-window days to ``as_of - 30``."""
    out = _cohort_aggregate(shipments, cfg, newest_days(in_prior(cfg), cfg.recency_days_used).alias("_days"))
    return out.where(F.size("_days") > 0).select(
        "customer_phone", mean_days_before(cfg.recent_start, F.col("_days")).alias("last_5months_recency")
    )


def latest_active_days(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Ranks 1-3 of each cohort member's newest distinct days, per window."""
    n = cfg.recency_days_used
    out = _cohort_aggregate(
        shipments,
        cfg,
        newest_days(in_recent(cfg), n).alias("recent"),
        newest_days(in_prior(cfg), n).alias("prior"),
    )
    pairs = F.array(
        F.struct(F.lit("recent").alias("w"), F.col("recent").alias("d")),
        F.struct(F.lit("prior").alias("w"), F.col("prior").alias("d")),
    )
    per_window = out.select("customer_phone", F.explode(pairs).alias("p")).select(
        "customer_phone", F.col("p.w").alias("window_name"), F.col("p.d").alias("days")
    )
    return per_window.select(
        "customer_phone", "window_name", F.posexplode("days").alias("pos", "day")
    ).select("customer_phone", "window_name", (F.col("pos") + 1).cast("int").alias("day_rank"), "day")


def customer_daily_activity(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per buyer and shipment day: shipments, returns, prepaid orders, value."""
    return (
        _eligible(shipments, cfg)
        .where(F.col("day").isNotNull())
        .groupBy("customer_phone", "day")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(F.col("is_return") == 1).alias("returns"),
            F.count_if(F.col("cod") == 0).alias("prepaid"),
            F.sum("shipment_total").alias("value"),
        )
    )


# Reference SQL (DuckDB) for the tests; see ``shipments.ELIGIBLE_SHIPMENTS_SQL``.
_E = ELIGIBLE_SHIPMENTS_SQL

RECENT_ACTIVITY_SQL = f"""
SELECT customer_phone,
       max(day) AS last_assigned_date,
       count(*) AS last_30_days_shipment,
       count(DISTINCT company_id) AS last_30_days_company_count,
       sum(shipment_total) AS last_30_days_value,
       count(*) FILTER (WHERE is_return = 1) AS last_30_days_is_return_shipment,
       count(*) FILTER (WHERE cod = 0) AS last_30_days_prepaid_orders
FROM ({_E}) WHERE day >= DATE '2024-08-01'
GROUP BY customer_phone
"""

_COHORT = f"""
cohort AS (SELECT DISTINCT customer_phone FROM ({_E}) WHERE day >= DATE '2024-08-01' AND customer_phone IS NOT NULL),
e AS (SELECT * FROM ({_E}) WHERE customer_phone IN (SELECT customer_phone FROM cohort))
"""

LIFETIME_VALUE_SQL = f"""
WITH {_COHORT}
SELECT customer_phone, min(day) AS first_shipment_date, count(*) AS shipments_ltv,
       CAST(round(sum(shipment_total), 0) AS BIGINT) AS revenue_ltv
FROM e WHERE day <= DATE '2024-08-31' GROUP BY customer_phone
"""

PRIOR_ACTIVITY_SQL = f"""
WITH {_COHORT}
SELECT customer_phone,
       max(day) AS last_5months_last_assigned_date,
       count(*) AS last_5months_shipment,
       count(DISTINCT company_id) AS last_5months_company_count,
       CAST(round(sum(shipment_total), 0) AS BIGINT) AS last_5months_value,
       count(*) FILTER (WHERE is_return = 1) AS last_5months_is_return_shipment,
       count(*) FILTER (WHERE cod = 0) AS last_5months_prepaid_orders
FROM e WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01'
GROUP BY customer_phone
"""

PRIOR_LIFETIME_VALUE_SQL = f"""
WITH {_COHORT}
SELECT customer_phone, count(*) AS last_5months_shipments_ltv,
       CAST(round(sum(shipment_total), 0) AS BIGINT) AS last_5months_revenue_ltv
FROM e WHERE day <= DATE '2024-08-01' GROUP BY customer_phone
"""

CUSTOMER_DAILY_ACTIVITY_SQL = f"""
SELECT customer_phone, day, count(*) AS shipments,
       count(*) FILTER (WHERE is_return = 1) AS returns,
       count(*) FILTER (WHERE cod = 0) AS prepaid,
       sum(shipment_total) AS value
FROM ({_E}) WHERE day IS NOT NULL GROUP BY customer_phone, day
"""

_RANKED_DAYS = f"""
WITH {_COHORT},
d AS (
  SELECT DISTINCT customer_phone, day, 'recent' AS window_name FROM e WHERE day >= DATE '2024-08-01'
  UNION ALL
  SELECT DISTINCT customer_phone, day, 'prior' FROM e WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01'
),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_phone, window_name ORDER BY day DESC) AS day_rank FROM d)
"""

LATEST_ACTIVE_DAYS_SQL = f"""
{_RANKED_DAYS}
SELECT customer_phone, window_name, CAST(day_rank AS INTEGER) AS day_rank, day FROM r WHERE day_rank <= 3
"""

RECENT_RECENCY_SQL = f"""
{_RANKED_DAYS}
SELECT customer_phone,
       CAST(round(sum(DATE '2024-08-31' - day) / count(*), 2) AS DECIMAL(8,2)) AS last_30_days_recency
FROM r WHERE window_name = 'recent' AND day_rank <= 3 GROUP BY customer_phone
"""

PRIOR_RECENCY_SQL = f"""
{_RANKED_DAYS}
SELECT customer_phone,
       CAST(round(sum(DATE '2024-08-01' - day) / count(*), 2) AS DECIMAL(8,2)) AS last_5months_recency
FROM r WHERE window_name = 'prior' AND day_rank <= 3 GROUP BY customer_phone
"""


def distinct_active_days(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per keyed buyer and eligible shipment day, flagged by window.

    A distinct (buyer, day) pair set: map-side de-duplication collapses a hot
    buyer's many shipments per day before the shuffle.
    """
    return (
        _eligible(shipments, cfg)
        .where(F.col("customer_phone").isNotNull() & F.col("day").isNotNull())
        .select("customer_phone", "day")
        .distinct()
        .select("customer_phone", "day", in_recent(cfg).alias("in_recent"), in_prior(cfg).alias("in_prior"))
    )


def active_day_rank(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every distinct active day of each cohort member, per window, ranked newest first.

    Ranks run over distinct days, which a calendar bounds, so even a hot
    buyer's window partition holds a few hundred rows.
    """
    days = distinct_active_days(shipments, cfg)
    per_window = days.select(
        "customer_phone",
        "day",
        F.explode(
            F.array(
                F.when(F.col("in_recent"), F.lit("recent")),
                F.when(F.col("in_prior"), F.lit("prior")),
            )
        ).alias("window_name"),
    ).where(F.col("window_name").isNotNull())
    cohort = per_window.where(F.col("window_name") == "recent").select("customer_phone").distinct()
    newest_first = Window.partitionBy("customer_phone", "window_name").orderBy(F.col("day").desc())
    return per_window.join(cohort, "customer_phone", "left_semi").select(
        "customer_phone", "window_name", F.row_number().over(newest_first).cast("int").alias("day_rank"), "day"
    )


def distinct_companies(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Exact distinct companies per cohort member, recent and prior (NULL without prior rows)."""
    return _cohort_pairs(
        shipments,
        cfg,
        companies_of_pairs("recent").alias("last_30_days_company_count"),
        F.when(F.sum("prior_rows") > 0, companies_of_pairs("prior")).alias("last_5months_company_count"),
    )


def flag_counts(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Returned and prepaid shipments per cohort member, recent and prior (NULL without prior rows)."""
    rec, pri = in_recent(cfg), in_prior(cfg)
    ret, prepaid = F.col("is_return") == 1, F.col("cod") == 0
    has_prior = F.count_if(pri) > 0
    return _cohort_aggregate(
        shipments,
        cfg,
        F.count_if(rec & ret).alias("last_30_days_is_return_shipment"),
        F.count_if(rec & prepaid).alias("last_30_days_prepaid_orders"),
        F.when(has_prior, F.count_if(pri & ret)).alias("last_5months_is_return_shipment"),
        F.when(has_prior, F.count_if(pri & prepaid)).alias("last_5months_prepaid_orders"),
    )


DISTINCT_ACTIVE_DAYS_SQL = f"""
SELECT DISTINCT customer_phone, day, day >= DATE '2024-08-01' AS in_recent,
       day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01' AS in_prior
FROM ({_E}) WHERE customer_phone IS NOT NULL AND day IS NOT NULL
"""

ACTIVE_DAY_RANK_SQL = f"""
{_RANKED_DAYS}
SELECT customer_phone, window_name, CAST(day_rank AS INTEGER) AS day_rank, day FROM r
"""

DISTINCT_COMPANIES_SQL = f"""
WITH {_COHORT}
SELECT customer_phone,
       count(DISTINCT company_id) FILTER (WHERE day >= DATE '2024-08-01') AS last_30_days_company_count,
       CASE WHEN count(*) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01') > 0
            THEN count(DISTINCT company_id) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01') END
         AS last_5months_company_count
FROM e GROUP BY customer_phone
"""

FLAG_COUNTS_SQL = f"""
WITH {_COHORT}
SELECT customer_phone,
       count(*) FILTER (WHERE day >= DATE '2024-08-01' AND is_return = 1) AS last_30_days_is_return_shipment,
       count(*) FILTER (WHERE day >= DATE '2024-08-01' AND cod = 0) AS last_30_days_prepaid_orders,
       CASE WHEN count(*) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01') > 0
            THEN count(*) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01' AND is_return = 1) END
         AS last_5months_is_return_shipment,
       CASE WHEN count(*) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01') > 0
            THEN count(*) FILTER (WHERE day BETWEEN DATE '2024-02-29' AND DATE '2024-08-01' AND cod = 0) END
         AS last_5months_prepaid_orders
FROM e GROUP BY customer_phone
"""


def buyer_active_spells(shipments: DataFrame, gap_days: int = 30, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each buyer's history in spells of steady shipping, numbered from the earliest.

    Two successive shipment days belong together if they are at most
    ``gap_days`` apart.  Shipments are summed per buyer and day first, so a
    hot buyer's windows go over one row per calendar day.
    """
    days = customer_daily_activity(shipments, cfg).where(F.col("customer_phone").isNotNull())
    buyer = Window.partitionBy("customer_phone").orderBy("day")
    pause = F.datediff("day", F.lag("day").over(buyer))
    starts = days.withColumn("pause", pause).withColumn("starts", F.col("pause").isNull() | (F.col("pause") > gap_days))
    return (
        starts.withColumn("spell", F.count_if("starts").over(buyer).cast("int"))
        .groupBy("customer_phone", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("active_days"),
            F.sum("shipments").alias("shipments"),
            F.sum("returns").alias("returns"),
            F.sum("value").cast("decimal(28,4)").alias("value"),
            F.max(F.when(F.col("starts"), F.col("pause"))).alias("pause_days"),
        )
    )


BUYER_ACTIVE_SPELLS_SQL = f"""
WITH d AS (
  SELECT *, day - lag(day) OVER (PARTITION BY customer_phone ORDER BY day) AS pause
  FROM ({CUSTOMER_DAILY_ACTIVITY_SQL}) WHERE customer_phone IS NOT NULL
),
s AS (SELECT *, CAST(sum(CASE WHEN pause <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY customer_phone ORDER BY day) AS INTEGER) AS spell FROM d)
SELECT customer_phone, spell, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days, sum(shipments) AS shipments,
       sum(returns) AS returns, sum(value) AS value, max(pause) FILTER (WHERE pause > 30) AS pause_days
FROM s GROUP BY customer_phone, spell
"""
