"""The daily rating-change report as small DataFrames.

Each report aggregates the stored tables down to a handful of rows.  Fixed
label sets (six bins, 36 transition cells, three categories, five limit
tiers) are tiny literal tables joined to the aggregates so that empty cells
show as 0 instead of disappearing; the grand totals that percentages need
are taken over those few result rows, never over customer rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig, ScoreConfig
from kredo.functions import scorecard as sc_fn
from kredo.functions.columns import percent_half_even, rating_bin_upper
from kredo.operators.features import CUSTOMER_FEATURES_SQL
from kredo.operators.scoring import CUSTOMER_RATINGS_SQL
from kredo.schemas import BIN_LABELS, CATEGORIES, HISTORY_COLUMNS



def _all_rows() -> Window:
    """A window over every row; used only over the few fixed report rows."""
    return Window.partitionBy()


def customer_counts(features: DataFrame, history: DataFrame) -> DataFrame:
    """Buyers active in the recent window (NULL key included) and buyers ever rated."""
    rated = history.select(F.count("*")).scalar()
    return features.agg(F.count("*").alias("active_customers")).select(
        "active_customers", rated.alias("rated_ever")
    )


def _bins(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(label, k) for k, label in enumerate(BIN_LABELS)], "customer_rating_bucket string, bin_upper int"
    )


def rating_histogram(history: DataFrame) -> DataFrame:
    """Count and percent of stored ratings per one-point bin, empty bins included.

    Ratings are rounded to nine decimals before binning so that double noise
    such as 3.0000000000000004 lands in the bin of 3.
    """
    spark = history.sparkSession
    upper = rating_bin_upper(F.round(F.col("customer_rating"), 9))
    counts = (
        history.where(F.col("customer_rating").isNotNull())
        .select(upper.alias("bin_upper"))
        .where(F.col("bin_upper").isNotNull())
        .groupBy("bin_upper")
        .agg(F.count("*").alias("count"))
    )
    joined = F.broadcast(_bins(spark)).join(counts, "bin_upper", "left").select(
        "customer_rating_bucket", "bin_upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
    return joined.withColumn("percent", percent_half_even(F.col("count"), F.sum("count").over(_all_rows()))).orderBy("bin_upper")


def _cells(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(itertools.product(BIN_LABELS, BIN_LABELS)), "current_bin string, previous_bin string"
    )


def bin_moves(pairs: DataFrame) -> DataFrame:
    """Pairs by current and previous bin, and how many of them moved by three points or more (exactly three counts).

    These few rows are all that the reports on rating changes need of the join behind ``pairs``.
    """
    delta = F.round(F.col("previous_rating"), 9) - F.round(F.col("current_rating"), 9)
    return pairs.groupBy("current_bin", "previous_bin").agg(
        F.count("*").alias("customers"), F.count_if(F.abs(delta) >= 3.0).alias("swings")
    )


def transition_counts(moves: DataFrame) -> DataFrame:
    """Buyers per (current bin, previous bin) over all 36 cells; NULL bins dropped."""
    return F.broadcast(_cells(moves.sparkSession)).join(moves, ["current_bin", "previous_bin"], "left").select(
        "current_bin", "previous_bin", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers")
    )


def transition_percent(moves: DataFrame) -> DataFrame:
    """The transition matrix as percentages of all kept pairs (grand total)."""
    counts = transition_counts(moves)
    return counts.select(
        "current_bin", "previous_bin", percent_half_even(F.col("customers"), F.sum("customers").over(_all_rows())).alias("percent")
    )


def missing_ratings(history: DataFrame) -> DataFrame:
    """Stored rows without a rating."""
    return history.agg(F.count_if(F.col("customer_rating").isNull()).alias("missing"))


def rating_swings(moves: DataFrame) -> DataFrame:
    """Pairs whose rating moved by three points or more."""
    return moves.agg(F.coalesce(F.sum("swings"), F.lit(0)).cast("long").alias("swings"))


def rating_category_counts(history: DataFrame) -> DataFrame:
    """Stored rows per category (Good, Fine, Bad) and each category's share."""
    spark = history.sparkSession
    cats = spark.createDataFrame([(c, i) for i, c in enumerate(CATEGORIES)], "rating_category string, _order int")
    counts = history.groupBy("rating_category").agg(F.count("*").alias("customers"))
    joined = F.broadcast(cats).join(counts, "rating_category", "left").select(
        "rating_category", "_order", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers")
    )
    return (
        joined.withColumn("percent", percent_half_even(F.col("customers"), F.sum("customers").over(_all_rows())))
        .orderBy("_order")
        .drop("_order")
    )


def limit_tier_counts(limits: DataFrame, sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Buyers per benefit-limit tier, how many sit at the cap, and the limits granted."""
    spark = limits.sparkSession
    tiers = spark.createDataFrame(
        [(i, float(t[3])) for i, t in enumerate(sc.limit_tiers, start=1)], "tier int, cap double"
    )
    tier = sc_fn.limit_tier(F.col("customer_rating"), sc)
    per_tier = (
        limits.select(tier.alias("tier"), "limit", sc_fn.tier_cap(tier, sc).alias("_cap"))
        .where(F.col("tier").isNotNull())
        .groupBy("tier")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("limit") == F.col("_cap")).alias("at_cap"),
            F.sum("limit").alias("total_limit"),
        )
    )
    return F.broadcast(tiers).join(per_tier, "tier", "left").select(
        F.col("tier").cast("int"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("at_cap"), F.lit(0)).cast("long").alias("at_cap"),
        F.coalesce(F.col("total_limit"), F.lit(0.0)).cast("double").alias("total_limit"),
    ).orderBy("tier")


def new_rated_customers(ratings: DataFrame, history_before: DataFrame) -> DataFrame:
    """Buyers rated today whose key is not in the stored table before the run."""
    return ratings.join(history_before.select("customer_phone"), "customer_phone", "left_anti").select(
        "customer_phone", "customer_rating", "rating_category", "limit"
    )


def lapsed_customers(survivors: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Stored buyers not rated today, with days since their stored stamp."""
    return survivors.select(
        "customer_phone",
        "customer_rating",
        "rating_category",
        "updated_at",
        F.datediff(F.lit(cfg.as_of), F.to_date("updated_at")).cast("int").alias("days_since"),
    )


def stack_reports(tables: dict) -> DataFrame:
    """All report tables in one long table: (report, item, metric, value).

    ``item`` names the row within its report (a bin, a transition cell, or
    'all' for one-row reports); ``metric`` is the column; ``value`` is a
    double.  Meant for one mail or dashboard that shows every report.
    """
    keys = {
        "customer_counts": None,
        "rating_histogram": F.col("customer_rating_bucket"),
        "transition_counts": F.concat_ws(" -> ", "previous_bin", "current_bin"),
        "transition_percent": F.concat_ws(" -> ", "previous_bin", "current_bin"),
        "missing_ratings": None,
        "rating_swings": None,
    }
    parts = []
    for name, df in tables.items():
        item = keys.get(name)
        item = F.lit("all") if item is None else item
        metrics = [c for c, t in df.dtypes if t in ("bigint", "int", "double") and c != "bin_upper"]
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        parts.append(
            df.select(F.lit(name).alias("report"), item.alias("item"), F.explode(cells).alias("c")).select(
                "report", "item", "c.metric", "c.value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the tests: the history after today's upsert and
# the change reports, composed from the scorecard SQL.
TODAY_BATCH_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in HISTORY_COLUMNS)} FROM ({CUSTOMER_RATINGS_SQL})"

HISTORY_SURVIVORS_SQL = f"""
SELECT * FROM rating_history WHERE customer_phone NOT IN (SELECT customer_phone FROM ({TODAY_BATCH_SQL}))
"""

CURRENT_HISTORY_SQL = f"({HISTORY_SURVIVORS_SQL}) UNION ALL ({TODAY_BATCH_SQL})"

RATING_PAIRS_SQL = f"""
SELECT p.customer_phone, p.customer_rating AS previous_rating, p.bins_rating AS previous_bin,
       c.customer_rating AS current_rating, c.bins_rating AS current_bin
FROM rating_history p JOIN ({CURRENT_HISTORY_SQL}) c USING (customer_phone)
"""

RATING_HISTOGRAM_SQL = f"""
WITH b AS (SELECT * FROM (VALUES ('(-1, 0]', 0), ('(0, 1]', 1), ('(1, 2]', 2), ('(2, 3]', 3), ('(3, 4]', 4),
                                 ('(4, 5]', 5)) t(customer_rating_bucket, bin_upper)),
r AS (SELECT round(customer_rating, 9) AS r FROM ({CURRENT_HISTORY_SQL})
      WHERE customer_rating IS NOT NULL AND round(customer_rating, 9) > -1 AND round(customer_rating, 9) <= 5),
c AS (SELECT CAST(ceil(r) AS INTEGER) AS bin_upper, count(*) AS n FROM r GROUP BY 1)
SELECT customer_rating_bucket, bin_upper, coalesce(n, 0) AS count,
       coalesce(round_even(100.0e0 * coalesce(n, 0) / (SELECT count(*) FROM r) * 100, 0) / 100, 0e0) AS percent
FROM b LEFT JOIN c USING (bin_upper)
"""

TRANSITION_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM (VALUES ('(-1, 0]'), ('(0, 1]'), ('(1, 2]'), ('(2, 3]'), ('(3, 4]'), ('(4, 5]')) t(b)),
p AS (SELECT current_bin, previous_bin, count(*) AS n FROM ({RATING_PAIRS_SQL})
      WHERE current_bin IS NOT NULL AND previous_bin IS NOT NULL GROUP BY 1, 2)
SELECT c.b AS current_bin, pr.b AS previous_bin, coalesce(p.n, 0) AS customers
FROM l c CROSS JOIN l pr LEFT JOIN p ON p.current_bin = c.b AND p.previous_bin = pr.b
"""

TRANSITION_PERCENT_SQL = f"""
WITH t AS ({TRANSITION_COUNTS_SQL})
SELECT current_bin, previous_bin,
       coalesce(round_even(100.0e0 * customers / nullif((SELECT sum(customers) FROM t), 0) * 100, 0) / 100, 0e0) AS percent
FROM t
"""

MISSING_RATINGS_SQL = f"SELECT count(*) FILTER (WHERE customer_rating IS NULL) AS missing FROM ({CURRENT_HISTORY_SQL})"

RATING_SWINGS_SQL = f"""
SELECT count(*) FILTER (WHERE previous_rating IS NOT NULL AND current_rating IS NOT NULL
  AND (round(previous_rating, 9) - round(current_rating, 9) >= 3
       OR round(previous_rating, 9) - round(current_rating, 9) <= -3)) AS swings
FROM ({RATING_PAIRS_SQL})
"""

RATING_CATEGORY_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM (VALUES ('Good'), ('Fine'), ('Bad')) t(rating_category)),
h AS (SELECT rating_category, count(*) AS n FROM ({CURRENT_HISTORY_SQL})
      WHERE rating_category IN ('Good', 'Fine', 'Bad') GROUP BY 1)
SELECT rating_category, coalesce(n, 0) AS customers,
       coalesce(round_even(100.0e0 * coalesce(n, 0) / nullif((SELECT sum(n) FROM h), 0) * 100, 0) / 100, 0e0) AS percent
FROM c LEFT JOIN h USING (rating_category)
"""

CUSTOMER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({CUSTOMER_FEATURES_SQL})) AS active_customers,
       (SELECT count(*) FROM ({CURRENT_HISTORY_SQL})) AS rated_ever
"""

NEW_RATED_CUSTOMERS_SQL = f"""
SELECT customer_phone, customer_rating, rating_category, "limit" FROM ({CUSTOMER_RATINGS_SQL})
WHERE customer_phone NOT IN (SELECT customer_phone FROM rating_history)
"""

LAPSED_CUSTOMERS_SQL = f"""
SELECT customer_phone, customer_rating, rating_category, updated_at,
       CAST(DATE '2024-08-31' - CAST(updated_at AS DATE) AS INTEGER) AS days_since
FROM ({HISTORY_SURVIVORS_SQL})
"""

LOG_APPEND_SQL = f"(SELECT * FROM rating_log) UNION ALL ({TODAY_BATCH_SQL})"

LOG_DAILY_CHANGES_SQL = f"""
SELECT 'insert' AS change, * FROM ({TODAY_BATCH_SQL})
UNION ALL SELECT 'delete', * FROM rating_log WHERE CAST(updated_at AS DATE) < DATE '2024-08-16'
"""

LIMIT_TIER_COUNTS_SQL = f"""
WITH t AS (SELECT * FROM (VALUES (1, 1000e0), (2, 1000e0), (3, 1000e0), (4, 2000e0), (5, 2000e0)) v(tier, cap)),
r AS (
  SELECT CASE WHEN customer_rating >= 4 AND customer_rating <= 4.2e0 THEN 1
              WHEN customer_rating > 4.2e0 AND customer_rating <= 4.4e0 THEN 2
              WHEN customer_rating > 4.4e0 AND customer_rating <= 4.6e0 THEN 3
              WHEN customer_rating > 4.6e0 AND customer_rating <= 4.8e0 THEN 4
              WHEN customer_rating > 4.8e0 THEN 5 END AS tier, "limit"
  FROM ({CUSTOMER_RATINGS_SQL})
)
SELECT CAST(t.tier AS INTEGER) AS tier, count(r.tier) AS customers,
       count(*) FILTER (WHERE r."limit" = t.cap) AS at_cap, coalesce(sum(r."limit"), 0e0) AS total_limit
FROM t LEFT JOIN r ON r.tier = t.tier GROUP BY t.tier
"""
