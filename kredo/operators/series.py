"""Daily and per-company series over eligible shipments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators.shipments import ELIGIBLE_SHIPMENTS_SQL, eligible_shipments, in_recent


def daily_shipment_counts(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Per shipment day: eligible shipments, returns, prepaid orders, buyers and value."""
    return (
        eligible_shipments(shipments, cfg)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(F.col("is_return") == 1).alias("returns"),
            F.count_if(F.col("cod") == 0).alias("prepaid"),
            F.count_distinct("customer_phone").alias("buyers"),
            F.sum("shipment_total").alias("value"),
        )
    )


def company_recent_reach(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Per seller company: recent eligible shipments, distinct buyers, returns, prepaid, value.

    Companies are as skewed as buyers; the map-side partial aggregation and
    the per-(company, buyer) de-duplication keep the hot companies' shuffle
    small.
    """
    return (
        eligible_shipments(shipments, cfg)
        .where(in_recent(cfg) & F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count_distinct("customer_phone").alias("buyers"),
            F.count_if(F.col("is_return") == 1).alias("returns"),
            F.count_if(F.col("cod") == 0).alias("prepaid"),
            F.sum("shipment_total").alias("value"),
        )
    )


def top_recent_customers(shipments: DataFrame, cfg: RunConfig = RunConfig(), k: int = 100) -> DataFrame:
    """The ``k`` buyers with the most eligible recent shipments, and their share.

    Per-buyer counts are aggregated first; the global top-k then runs as a
    per-partition top-k followed by a single merge of at most ``k`` rows per
    partition (``orderBy().limit()`` plans a TakeOrderedAndProject).
    """
    recent = eligible_shipments(shipments, cfg).where(in_recent(cfg) & F.col("customer_phone").isNotNull())
    total = recent.select(F.count("*")).scalar()
    counts = recent.groupBy("customer_phone").agg(F.count("*").alias("shipments"))
    top = counts.orderBy(F.col("shipments").desc(), F.col("customer_phone").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("shipments").desc(), F.col("customer_phone").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_phone",
        "shipments",
        (F.col("shipments").cast("double") / total.cast("double")).alias("share"),
    )


# Reference SQL (DuckDB) for the tests; see ``shipments.ELIGIBLE_SHIPMENTS_SQL``.
DAILY_SHIPMENT_COUNTS_SQL = f"""
SELECT day, count(*) AS shipments, count(*) FILTER (WHERE is_return = 1) AS returns,
       count(*) FILTER (WHERE cod = 0) AS prepaid, count(DISTINCT customer_phone) AS buyers,
       sum(shipment_total) AS value
FROM ({ELIGIBLE_SHIPMENTS_SQL}) WHERE day IS NOT NULL GROUP BY day
"""

COMPANY_RECENT_REACH_SQL = f"""
SELECT company_id, count(*) AS shipments, count(DISTINCT customer_phone) AS buyers,
       count(*) FILTER (WHERE is_return = 1) AS returns, count(*) FILTER (WHERE cod = 0) AS prepaid,
       sum(shipment_total) AS value
FROM ({ELIGIBLE_SHIPMENTS_SQL}) WHERE day >= DATE '2024-08-01' AND company_id IS NOT NULL GROUP BY company_id
"""

TOP_RECENT_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT customer_phone FROM ({ELIGIBLE_SHIPMENTS_SQL})
  WHERE day >= DATE '2024-08-01' AND customer_phone IS NOT NULL
),
c AS (SELECT customer_phone, count(*) AS shipments FROM r GROUP BY customer_phone)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, customer_phone) AS INTEGER) AS rank,
       customer_phone, shipments, CAST(shipments AS DOUBLE) / (SELECT count(*) FROM r) AS share
FROM c ORDER BY shipments DESC, customer_phone LIMIT 100
"""


SUBTOTAL_COLUMNS = ("company_id", "day", "cod")


#: Each grouping and the finer one that its rows per buyer are summed from.
SUBTOTALS = {
    ("company_id", "day"): SUBTOTAL_COLUMNS,
    ("company_id", "cod"): SUBTOTAL_COLUMNS,
    ("day", "cod"): SUBTOTAL_COLUMNS,
    ("company_id",): ("company_id", "cod"),
    ("day",): ("day", "cod"),
    ("cod",): ("company_id", "cod"),
    (): ("cod",),
}


def shipment_subtotals(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Shipments, returns, distinct buyers and value by company, day and payment type, with every subtotal.

    ``grouping`` names the columns of a row's grouping ("total": none), which
    tells a missing value in the data from a column outside the grouping.
    Each grouping keeps the buyer as a key until buyers are counted, so that
    no task gathers a set of buyers.  It is summed from a finer one and not
    together with the others, so that a task never holds its rows once for
    every grouping.
    """
    measures = [F.sum(c).alias(c) for c in ("shipments", "returns", "value")]
    by_buyer = {
        SUBTOTAL_COLUMNS: eligible_shipments(shipments, cfg).groupBy(*SUBTOTAL_COLUMNS, "customer_phone").agg(
            F.count("*").alias("shipments"), F.count_if(F.col("is_return") == 1).alias("returns"), F.sum("shipment_total").alias("value")
        )
    }
    for columns, finer in SUBTOTALS.items():
        by_buyer[columns] = by_buyer[finer].groupBy(*columns, "customer_phone").agg(*measures)
    types = {name: kind for name, kind in by_buyer[SUBTOTAL_COLUMNS].dtypes}

    def counted(columns: tuple[str, ...]) -> DataFrame:
        outside = {c: F.lit(None).cast(types[c]) for c in SUBTOTAL_COLUMNS if c not in columns}
        rows = by_buyer[columns].withColumns({"grouping": F.lit(",".join(columns) or "total"), **outside})
        return rows.groupBy("grouping", *SUBTOTAL_COLUMNS).agg(
            *measures[:2], F.count("customer_phone").alias("buyers"), F.sum("value").cast("decimal(28,4)").alias("value")
        )

    return reduce(DataFrame.unionByName, map(counted, by_buyer))


SHIPMENT_SUBTOTALS_SQL = f"""
SELECT CASE grouping(company_id, day, cod)
         WHEN 0 THEN 'company_id,day,cod' WHEN 1 THEN 'company_id,day' WHEN 2 THEN 'company_id,cod' WHEN 3 THEN 'company_id'
         WHEN 4 THEN 'day,cod' WHEN 5 THEN 'day' WHEN 6 THEN 'cod' ELSE 'total' END AS "grouping",
       company_id, day, cod, count(*) AS shipments, count(*) FILTER (WHERE is_return = 1) AS returns,
       count(DISTINCT customer_phone) AS buyers, sum(shipment_total) AS value
FROM ({ELIGIBLE_SHIPMENTS_SQL}) GROUP BY CUBE (company_id, day, cod)
"""
