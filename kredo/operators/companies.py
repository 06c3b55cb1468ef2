"""Seller companies: when their return rate shifted, and which of them share their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators.shipments import ELIGIBLE_SHIPMENTS_SQL, eligible_shipments
from kredo.session import cut_lineage

#: Smallest hashes per company, two to a band.  Companies with a fifth of their buyers in common agree on a band with a
#: probability of 0.04, and on one of these 120 with 0.99.
BANDS, HASHES_PER_BAND = 120, 2


def company_return_shift(shipments: DataFrame, min_side: int = 30, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The day on which each company's return rate changed most, and how strongly.

    The strength is the chi-square statistic of returns before the day
    against returns from it on.  Shipments are summed per company and day
    first, so the running sums go over as many rows as a company has days.
    """
    daily = (
        eligible_shipments(shipments, cfg)
        .where(F.col("company_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("company_id", "day")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("is_return") == 1).alias("returns"))
    )
    company = Window.partitionBy("company_id")
    upto = company.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = daily.select(
        "company_id",
        "day",
        (F.sum("rows").over(upto) - F.col("rows")).alias("n1"),
        (F.sum("returns").over(upto) - F.col("returns")).alias("r1"),
        F.sum("rows").over(company).alias("n"),
        F.sum("returns").over(company).alias("r"),
    ).withColumns({"n2": F.col("n") - F.col("n1"), "r2": F.col("r") - F.col("r1")})
    apart = F.col("r1").cast("double") * F.col("n2") - F.col("r2").cast("double") * F.col("n1")
    spread = F.col("n1").cast("double") * F.col("n2") * F.col("r") * (F.col("n") - F.col("r"))
    strong = sides.where((F.col("n1") >= min_side) & (F.col("n2") >= min_side) & F.col("r").between(F.lit(1), F.col("n") - 1))
    strong = strong.withColumn("strength", F.round(apart * apart * F.col("n") / spread, 6))
    best = strong.withColumn("_rank", F.row_number().over(company.orderBy(F.desc("strength"), "day"))).where("_rank = 1")
    return best.select(
        "company_id",
        F.col("day").alias("shift_day"),
        F.col("n1").alias("shipments_before"),
        F.col("r1").alias("returns_before"),
        F.col("n2").alias("shipments_after"),
        F.col("r2").alias("returns_after"),
        "strength",
    )


def shared_buyer_companies(
    shipments: DataFrame, min_similarity: float = 0.2, min_shared: int = 5, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Pairs of companies that have an unusual part of their buyers in common.

    Candidates are found by MinHash: the smallest of a hash over a company's
    buyers equals that of another company with a probability of their
    similarity.  Companies that agree on both hashes of a band are compared
    exactly, so a buyer that ships with every company makes no pairs by
    itself.  Every returned figure is exact; a pair right at the minimum is
    missed with a probability of under one in a hundred.
    """
    keyed = eligible_shipments(shipments, cfg).where(F.col("company_id").isNotNull() & F.col("customer_phone").isNotNull())
    pairs = keyed.select(F.col("company_id").alias("company"), F.xxhash64("customer_phone").alias("hash"), F.col("customer_phone").alias("buyer")).distinct()
    sizes = pairs.groupBy("company").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_shared)
    pairs = cut_lineage(pairs.join(sizes, "company"))

    seeds = F.explode(F.sequence(F.lit(0), F.lit(BANDS * HASHES_PER_BAND - 1))).alias("seed")
    smallest = pairs.select("company", "buyers", "hash", seeds).groupBy("company", "buyers", "seed").agg(F.min(F.xxhash64("seed", "hash")).alias("least"))
    band = (F.col("seed") / HASHES_PER_BAND).cast("int").alias("band")
    bands = smallest.groupBy("company", "buyers", band).agg(F.sort_array(F.collect_list(F.struct("seed", "least"))).alias("key"))
    bands = cut_lineage(bands.select("company", "buyers", F.xxhash64("band", "key").alias("key")))
    # The company with fewer buyers comes first: its buyers are looked up in the other.
    small = bands.select("key", F.col("company").alias("small"), F.col("buyers").alias("small_buyers"))
    large = bands.select("key", F.col("company").alias("large"), F.col("buyers").alias("large_buyers"))
    ordered = F.struct("small_buyers", "small") < F.struct(F.col("large_buyers").alias("small_buyers"), F.col("large").alias("small"))
    # The larger set alone can make the similarity too small.
    near = F.col("small_buyers") >= F.col("large_buyers") * min_similarity
    candidates = small.join(large, "key").where(ordered & near).drop("key").distinct()

    shared = (
        candidates.join(pairs.select(F.col("company").alias("small"), "buyer"), "small")
        .join(pairs.select(F.col("company").alias("large"), "buyer"), ["large", "buyer"])
        .groupBy("small", "large", "small_buyers", "large_buyers")
        .agg(F.count("*").alias("shared_buyers"))
    )
    first = F.col("small") < F.col("large")
    similarity = F.col("shared_buyers") / (F.col("small_buyers") + F.col("large_buyers") - F.col("shared_buyers"))
    return shared.select(
        F.least("small", "large").alias("company_a"),
        F.greatest("small", "large").alias("company_b"),
        F.when(first, F.col("small_buyers")).otherwise(F.col("large_buyers")).alias("buyers_a"),
        F.when(first, F.col("large_buyers")).otherwise(F.col("small_buyers")).alias("buyers_b"),
        "shared_buyers",
        similarity.alias("similarity"),
    ).where((F.col("similarity") >= min_similarity) & (F.col("shared_buyers") >= min_shared))


# Reference SQL (DuckDB) for the tests; see ``shipments.ELIGIBLE_SHIPMENTS_SQL``.
COMPANY_RETURN_SHIFT_SQL = f"""
WITH d AS (
  SELECT company_id, day, count(*) AS k, count(*) FILTER (WHERE is_return = 1) AS x
  FROM ({ELIGIBLE_SHIPMENTS_SQL}) WHERE company_id IS NOT NULL AND day IS NOT NULL GROUP BY company_id, day
),
s AS (
  SELECT a.company_id, a.day,
         coalesce(sum(b.k) FILTER (WHERE b.day < a.day), 0) AS n1, coalesce(sum(b.x) FILTER (WHERE b.day < a.day), 0) AS r1,
         sum(b.k) FILTER (WHERE b.day >= a.day) AS n2, sum(b.x) FILTER (WHERE b.day >= a.day) AS r2
  FROM d a JOIN d b USING (company_id) GROUP BY a.company_id, a.day
),
t AS (
  SELECT *, round(CAST((n1 * n2 / (n1 + n2)) * (r1 / n1 - r2 / n2) ** 2
                       / (((r1 + r2) / (n1 + n2)) * (1 - (r1 + r2) / (n1 + n2))) AS DOUBLE), 6) AS strength
  FROM (SELECT company_id, day, CAST(n1 AS DOUBLE) AS n1, CAST(r1 AS DOUBLE) AS r1, CAST(n2 AS DOUBLE) AS n2, CAST(r2 AS DOUBLE) AS r2 FROM s)
  WHERE n1 >= 30 AND n2 >= 30 AND r1 + r2 > 0 AND r1 + r2 < n1 + n2
)
SELECT company_id, day AS shift_day, CAST(n1 AS BIGINT) AS shipments_before, CAST(r1 AS BIGINT) AS returns_before,
       CAST(n2 AS BIGINT) AS shipments_after, CAST(r2 AS BIGINT) AS returns_after, strength
FROM t QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY strength DESC, day) = 1
"""

#: All pairs; the job may miss a few of them.
SHARED_BUYER_COMPANIES_SQL = f"""
WITH p AS (SELECT DISTINCT company_id AS c, customer_phone AS b FROM ({ELIGIBLE_SHIPMENTS_SQL})
           WHERE company_id IS NOT NULL AND customer_phone IS NOT NULL),
n AS (SELECT c, count(*) AS k FROM p GROUP BY c),
s AS (SELECT x.c AS company_a, y.c AS company_b, count(*) AS shared_buyers FROM p x JOIN p y ON x.b = y.b AND x.c < y.c GROUP BY x.c, y.c)
SELECT company_a, company_b, a.k AS buyers_a, b.k AS buyers_b, shared_buyers,
       shared_buyers / (a.k + b.k - shared_buyers) AS similarity
FROM s JOIN n a ON a.c = company_a JOIN n b ON b.c = company_b
WHERE shared_buyers >= 5 AND shared_buyers / (a.k + b.k - shared_buyers) >= 0.2
"""
