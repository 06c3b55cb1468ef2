"""Views over the rolling rating log: summaries, time travel and rating paths.

A buyer's log rows are bounded by the runs kept (16 days plus reruns), so
per-buyer windows here sort a few dozen rows each, even for the hot buyers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.operators.history import newest_row_per_buyer


def log_daily_summary(log: DataFrame) -> DataFrame:
    """Per run day: rows, buyers, mean rating and Good / Fine / Bad counts."""
    cat = F.col("rating_category")
    return log.groupBy(F.to_date("updated_at").alias("run_day")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("customer_phone").alias("buyers"),
        F.avg("customer_rating").alias("mean_rating"),
        F.count_if(cat == "Good").alias("good"),
        F.count_if(cat == "Fine").alias("fine"),
        F.count_if(cat == "Bad").alias("bad"),
    )


def rating_as_of(log: DataFrame, as_of_day: dt.date = dt.date(2024, 8, 20)) -> DataFrame:
    """Each buyer's latest logged rating as of the end of ``as_of_day``."""
    next_midnight = F.lit(dt.datetime.combine(as_of_day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    seen = log.where(F.col("updated_at") < next_midnight)
    return newest_row_per_buyer(seen).select(
        "customer_phone", "updated_at", "customer_rating", "rating_category", "bins_rating", "limit"
    )


def _in_order() -> Window:
    return Window.partitionBy("customer_phone").orderBy(
        F.col("updated_at").asc(), F.col("customer_rating").asc_nulls_first()
    )


def rating_day_over_day(log: DataFrame) -> DataFrame:
    """Per buyer and logged run, the change since that buyer's previous logged run."""
    w = _in_order()
    stamped = log.where(F.col("updated_at").isNotNull()).select(
        "customer_phone", "updated_at", "customer_rating", "rating_category"
    )
    prev_rating = F.lag("customer_rating").over(w)
    prev_cat = F.lag("rating_category").over(w)
    first = F.row_number().over(w) == 1
    return stamped.select(
        "customer_phone",
        "updated_at",
        "customer_rating",
        prev_rating.alias("previous_rating"),
        (F.col("customer_rating") - prev_rating).alias("delta"),
        F.when(first, F.lit(False)).otherwise(~F.col("rating_category").eqNullSafe(prev_cat)).alias("category_changed"),
    )


def customer_rating_trajectory(log: DataFrame) -> DataFrame:
    """First and last rating, range and number of changes of each logged buyer."""
    w = _in_order()
    stamped = log.where(F.col("updated_at").isNotNull()).select("customer_phone", "updated_at", "customer_rating")
    steps = stamped.select(
        "customer_phone",
        "updated_at",
        "customer_rating",
        F.row_number().over(w).alias("_seq"),
        F.when(F.row_number().over(w) > 1, ~F.col("customer_rating").eqNullSafe(F.lag("customer_rating").over(w)))
        .otherwise(F.lit(False))
        .alias("_changed"),
    )
    by_seq = F.struct("_seq", "customer_rating")
    return steps.groupBy("customer_phone").agg(
        F.count("*").alias("runs"),
        F.min(by_seq)["customer_rating"].alias("first_rating"),
        F.max(by_seq)["customer_rating"].alias("last_rating"),
        F.min("customer_rating").alias("min_rating"),
        F.max("customer_rating").alias("max_rating"),
        F.count_if("_changed").alias("changes"),
        F.min("updated_at").alias("first_stamp"),
        F.max("updated_at").alias("last_stamp"),
    )


def log_rerun_days(log: DataFrame) -> DataFrame:
    """Run days where some buyer was logged more than once."""
    per_buyer_day = (
        log.where(F.col("updated_at").isNotNull())
        .groupBy(F.to_date("updated_at").alias("run_day"), "customer_phone")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    return per_buyer_day.groupBy("run_day").agg(
        F.count("*").alias("repeated_buyers"), F.sum(F.col("n") - 1).cast("long").alias("extra_rows")
    )


def history_log_reconciliation(history: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the latest-rating table with each buyer's newest log row."""
    newest = newest_row_per_buyer(log).select(
        "customer_phone", F.col("customer_rating").alias("_lr"), F.col("updated_at").alias("_lu")
    )
    hist = history.select("customer_phone", "customer_rating", "updated_at")
    matched = hist.join(newest, "customer_phone", "inner").select(
        "customer_phone",
        (F.col("customer_rating").eqNullSafe(F.col("_lr")) & F.col("updated_at").eqNullSafe(F.col("_lu"))).alias("_same"),
    ).groupBy("customer_phone").agg(F.max(F.col("_same").cast("int")).alias("_any_same"))
    per_key = hist.groupBy("customer_phone").agg(F.count("*").alias("history_rows"))
    keys = per_key.join(newest.select("customer_phone", F.lit(True).alias("in_log")), "customer_phone", "full_outer")
    return keys.join(matched, "customer_phone", "left").select(
        "customer_phone",
        F.col("history_rows").isNotNull().alias("in_history"),
        F.coalesce(F.col("in_log"), F.lit(False)).alias("in_log"),
        F.when(F.col("history_rows").isNotNull() & F.col("in_log").isNotNull(), F.col("_any_same") == 1).alias("same_rating"),
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("long").alias("history_rows"),
    )


# Reference SQL (DuckDB) for the tests, over a view named ``rating_log``.
LOG_DAILY_SUMMARY_SQL = """
SELECT CAST(updated_at AS DATE) AS run_day, count(*) AS rows, count(DISTINCT customer_phone) AS buyers,
       avg(customer_rating) AS mean_rating,
       count(*) FILTER (WHERE rating_category = 'Good') AS good,
       count(*) FILTER (WHERE rating_category = 'Fine') AS fine,
       count(*) FILTER (WHERE rating_category = 'Bad') AS bad
FROM rating_log GROUP BY 1
"""

RATING_AS_OF_SQL = """
SELECT customer_phone, updated_at, customer_rating, rating_category, bins_rating, "limit" FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_phone
                               ORDER BY updated_at DESC, customer_rating DESC NULLS LAST) AS rn
  FROM rating_log WHERE updated_at IS NOT NULL AND CAST(updated_at AS DATE) <= DATE '2024-08-20'
) WHERE rn = 1
"""

LOG_RERUN_DAYS_SQL = """
SELECT run_day, count(*) AS repeated_buyers, sum(n - 1) AS extra_rows FROM (
  SELECT CAST(updated_at AS DATE) AS run_day, customer_phone, count(*) AS n
  FROM rating_log WHERE updated_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
) GROUP BY run_day
"""

RATING_DAY_OVER_DAY_SQL = """
SELECT customer_phone, updated_at, customer_rating,
       lag(customer_rating) OVER w AS previous_rating,
       customer_rating - lag(customer_rating) OVER w AS delta,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE rating_category IS DISTINCT FROM lag(rating_category) OVER w END AS category_changed
FROM rating_log WHERE updated_at IS NOT NULL
WINDOW w AS (PARTITION BY customer_phone ORDER BY updated_at, customer_rating NULLS FIRST)
"""

CUSTOMER_RATING_TRAJECTORY_SQL = """
WITH s AS (
  SELECT customer_phone, updated_at, customer_rating,
         row_number() OVER w AS seq, count(*) OVER (PARTITION BY customer_phone) AS n,
         CASE WHEN row_number() OVER w > 1
              THEN customer_rating IS DISTINCT FROM lag(customer_rating) OVER w ELSE false END AS changed
  FROM rating_log WHERE updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY customer_phone ORDER BY updated_at, customer_rating NULLS FIRST)
)
SELECT customer_phone, count(*) AS runs,
       max(customer_rating) FILTER (WHERE seq = 1) AS first_rating,
       max(customer_rating) FILTER (WHERE seq = n) AS last_rating,
       min(customer_rating) AS min_rating, max(customer_rating) AS max_rating,
       count(*) FILTER (WHERE changed) AS changes, min(updated_at) AS first_stamp, max(updated_at) AS last_stamp
FROM s GROUP BY customer_phone
"""

HISTORY_LOG_RECONCILIATION_SQL = """
WITH n AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_phone
                                 ORDER BY updated_at DESC NULLS LAST, customer_rating DESC NULLS LAST) AS rn
    FROM rating_log) WHERE rn = 1
),
h AS (SELECT customer_phone, count(*) AS history_rows FROM rating_history GROUP BY customer_phone),
m AS (
  SELECT r.customer_phone,
         bool_or(r.customer_rating IS NOT DISTINCT FROM n.customer_rating
                 AND r.updated_at IS NOT DISTINCT FROM n.updated_at) AS same
  FROM rating_history r JOIN n ON r.customer_phone = n.customer_phone GROUP BY r.customer_phone
),
k AS (
  SELECT coalesce(h.customer_phone, n.customer_phone) AS customer_phone,
         h.customer_phone IS NOT NULL AS in_history, n.customer_phone IS NOT NULL AS in_log,
         coalesce(h.history_rows, 0) AS history_rows
  FROM h FULL OUTER JOIN n ON h.customer_phone = n.customer_phone
)
SELECT k.customer_phone, in_history, in_log, CASE WHEN in_history AND in_log THEN m.same END AS same_rating, history_rows
FROM k LEFT JOIN m ON k.customer_phone = m.customer_phone
"""
