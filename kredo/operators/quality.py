"""Data-quality views of the shipment report and the stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import ScoreConfig
from kredo.functions import scorecard as sc_fn
from kredo.functions.columns import phone_number
from kredo.operators.shipments import CURRENT_SHIPMENTS_SQL, current_shipments


def shipment_versions(shipments: DataFrame) -> DataFrame:
    """Shipments loaded more than once, and how their versions differ.

    ``count(DISTINCT)`` cannot see NULL as a value, so changed status and
    return flags are detected from min / max plus a NULL count instead.
    """
    def changed(col: str):
        c = F.col(col)
        has_null = F.count_if(c.isNull()) > 0
        has_value = F.count(c) > 0
        return (F.min(c) != F.max(c)) | (has_null & has_value)

    return (
        shipments.groupBy("shipment_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("updated_at").alias("versions"),
            F.min("updated_at").alias("first_loaded"),
            F.max("updated_at").alias("last_loaded"),
            F.coalesce(changed("shipment_status_id"), F.lit(False)).alias("status_changed"),
            F.coalesce(changed("is_return"), F.lit(False)).alias("return_changed"),
        )
        .where(F.col("rows") > 1)
        .select(
            "shipment_id",
            "rows",
            "versions",
            (F.col("rows") - F.col("versions")).alias("exact_copies"),
            "first_loaded",
            "last_loaded",
            "status_changed",
            "return_changed",
        )
    )


def shipment_column_profile(shipments: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column, in one aggregation.

    Exact distinct counts of all nine columns in one pass: Spark expands each
    row once per column, de-duplicates map-side and counts after one shuffle.
    """
    cols = schemas.SHIPMENT_COLUMNS
    phone = F.col("customer_phone")
    aggs = [F.count("*").alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
    aggs.append(F.count_if(phone.rlike(r"(?U)^\s*$")).alias("blank_phone"))
    wide = shipments.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("_pos"),
                F.col("rows").alias("rows"),
                F.col(f"n_{c}").alias("nulls"),
                F.col(f"d_{c}").alias("distinct_values"),
                (F.col("blank_phone") if c == "customer_phone" else F.lit(0).cast("long")).alias("blank"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*").orderBy("_pos").drop("_pos")


def late_loaded_shipments(shipments: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per shipment day: versions, how many loaded after the run that should have seen them."""
    day = F.to_date("assigned_date_time")
    load_day = F.to_date("updated_at")
    delay = F.datediff(load_day, day)
    return (
        shipments.where(F.col("assigned_date_time").isNotNull())
        .select(day.alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") > lag_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
        .select(
            "day",
            "rows",
            "late_rows",
            (F.col("late_rows").cast("double") / F.col("rows").cast("double")).alias("late_share"),
            "max_delay_days",
        )
    )


def phone_spelling_groups(shipments: DataFrame) -> DataFrame:
    """Ten-digit numbers written in two or more raw spellings, with their rows.

    Aggregates first per raw spelling (the hot buyers collapse map-side),
    then per number; a number's spelling set is small.
    """
    per_spelling = (
        current_shipments(shipments)
        .where(F.col("customer_phone").isNotNull())
        .groupBy("customer_phone")
        .agg(F.count("*").alias("rows"))
        .withColumn("phone_number", phone_number("customer_phone"))
        .where(F.col("phone_number").isNotNull())
    )
    return (
        per_spelling.groupBy("phone_number")
        .agg(F.sort_array(F.collect_list("customer_phone")).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.size("spellings") >= 2)
        .select("phone_number", "spellings", F.col("rows").cast("long"))
    )


def history_duplicate_keys(history: DataFrame) -> DataFrame:
    """Buyers stored more than once in the latest-rating table."""
    return (
        history.groupBy("customer_phone")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("customer_rating").alias("distinct_ratings"),
            F.max("updated_at").alias("last_stamp"),
        )
        .where(F.col("rows") > 1)
    )


def history_label_check(history: DataFrame, sc: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Stored rows whose bin, category or limit presence disagrees with the rating."""
    r = F.col("customer_rating")
    bin_wrong = ~F.col("bins_rating").eqNullSafe(sc_fn.bin_label(r))
    category_wrong = ~F.col("rating_category").eqNullSafe(sc_fn.category(r, sc))
    should_have_limit = F.coalesce(r >= F.lit(sc.limit_from), F.lit(False))
    limit_wrong = should_have_limit != F.col("limit").isNotNull()
    return (
        history.select(
            "customer_phone",
            "customer_rating",
            "bins_rating",
            "rating_category",
            "limit",
            "updated_at",
            bin_wrong.alias("bin_wrong"),
            category_wrong.alias("category_wrong"),
            limit_wrong.alias("limit_wrong"),
        )
        .where(F.col("bin_wrong") | F.col("category_wrong") | F.col("limit_wrong"))
    )


# Reference SQL (DuckDB) for the tests.
SHIPMENT_VERSIONS_SQL = """
SELECT shipment_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       count(*) - count(DISTINCT updated_at) AS exact_copies,
       min(updated_at) AS first_loaded, max(updated_at) AS last_loaded,
       count(DISTINCT coalesce(CAST(shipment_status_id AS VARCHAR), 'null')) > 1 AS status_changed,
       count(DISTINCT coalesce(CAST(is_return AS VARCHAR), 'null')) > 1 AS return_changed
FROM shipments GROUP BY shipment_id HAVING count(*) > 1
"""

LATE_LOADED_SHIPMENTS_SQL = """
SELECT CAST(assigned_date_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(updated_at AS DATE) - CAST(assigned_date_time AS DATE) > 1) AS late_rows,
       CAST(count(*) FILTER (WHERE CAST(updated_at AS DATE) - CAST(assigned_date_time AS DATE) > 1) AS DOUBLE)
         / count(*) AS late_share,
       CAST(max(CAST(updated_at AS DATE) - CAST(assigned_date_time AS DATE)) AS INTEGER) AS max_delay_days
FROM shipments WHERE assigned_date_time IS NOT NULL GROUP BY 1
"""

HISTORY_DUPLICATE_KEYS_SQL = """
SELECT customer_phone, count(*) AS rows, count(DISTINCT customer_rating) AS distinct_ratings,
       max(updated_at) AS last_stamp
FROM rating_history GROUP BY customer_phone HAVING count(*) > 1
"""

HISTORY_LABEL_CHECK_SQL = """
WITH x AS (
  SELECT customer_phone, customer_rating, bins_rating, rating_category, "limit", updated_at,
    bins_rating IS DISTINCT FROM (CASE WHEN customer_rating > -1 AND customer_rating <= 5
      THEN '(' || CAST(CAST(ceil(customer_rating) AS INTEGER) - 1 AS VARCHAR) || ', '
           || CAST(CAST(ceil(customer_rating) AS INTEGER) AS VARCHAR) || ']' END) AS bin_wrong,
    rating_category IS DISTINCT FROM (CASE WHEN customer_rating >= 4 THEN 'Good'
      WHEN customer_rating < 3 THEN 'Bad' ELSE 'Fine' END) AS category_wrong,
    (coalesce(customer_rating >= 4, false)) <> ("limit" IS NOT NULL) AS limit_wrong
  FROM rating_history
)
SELECT * FROM x WHERE bin_wrong OR category_wrong OR limit_wrong
"""

SHIPMENT_COLUMN_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'shipment_id' AS column_name, count(*) AS rows, count(*) - count(shipment_id) AS nulls,
         count(DISTINCT shipment_id) AS distinct_values, 0 AS blank FROM shipments
  UNION ALL SELECT 'customer_phone', count(*), count(*) - count(customer_phone), count(DISTINCT customer_phone),
         count(*) FILTER (WHERE regexp_matches(customer_phone, '^\\s*$')) FROM shipments
  UNION ALL SELECT 'assigned_date_time', count(*), count(*) - count(assigned_date_time),
         count(DISTINCT assigned_date_time), 0 FROM shipments
  UNION ALL SELECT 'company_id', count(*), count(*) - count(company_id), count(DISTINCT company_id), 0 FROM shipments
  UNION ALL SELECT 'shipment_total', count(*), count(*) - count(shipment_total), count(DISTINCT shipment_total), 0
         FROM shipments
  UNION ALL SELECT 'is_return', count(*), count(*) - count(is_return), count(DISTINCT is_return), 0 FROM shipments
  UNION ALL SELECT 'cod', count(*), count(*) - count(cod), count(DISTINCT cod), 0 FROM shipments
  UNION ALL SELECT 'shipment_status_id', count(*), count(*) - count(shipment_status_id),
         count(DISTINCT shipment_status_id), 0 FROM shipments
  UNION ALL SELECT 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at), 0 FROM shipments
)
"""

PHONE_SPELLING_GROUPS_SQL = f"""
WITH c AS ({CURRENT_SHIPMENTS_SQL}),
s AS (SELECT customer_phone, count(*) AS rows FROM c WHERE customer_phone IS NOT NULL GROUP BY customer_phone),
d AS (SELECT customer_phone, rows,
             regexp_replace(regexp_replace(regexp_replace(translate(customer_phone, '०१२३४५६७८९', '0123456789'),
               '(?s)^((?:[^0-9]*[0-9]){{10}}\\P{{L}}*)\\p{{L}}.*$', '\\1'), '(?:\\.0)?\\s*$', ''), '[^0-9]', '', 'g') AS digits
      FROM s),
g AS (SELECT right(digits, 10) AS phone_number, customer_phone, rows FROM d WHERE length(digits) >= 10)
SELECT phone_number, list_sort(list(customer_phone)) AS spellings, sum(rows) AS rows
FROM g GROUP BY phone_number HAVING count(*) >= 2
"""
