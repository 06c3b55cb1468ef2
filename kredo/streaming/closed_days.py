"""Daily figures that are closed a week later, and the corrections that arrive afterwards.

The stream appends what arrives to the stored shipment versions, and repeats
are dropped as its batches are folded, so it needs no state that grows with all
shipments ever seen.  What a day looked like at its close follows from the load
times of the versions, so results don't depend on the order or the batches that
rows came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig
from kredo.functions.columns import day_of
from kredo.operators.shipments import is_eligible
from kredo.streaming.batches import BatchFolders


def closed_day_figures(versions: DataFrame, close_after: int = 7, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each shipment day's figures at its close, and how later rows changed them.

    Day d closes ``close_after`` days after its end.  A shipment counts on the
    day of its newest version: at the close, of those loaded until then; now,
    of all.  It is added to a day or removed from it where the two differ.
    """
    version = F.struct("updated_at", day_of("assigned_date_time").alias("day"), "shipment_total", "is_return", is_eligible(cfg).alias("counts"))
    # A shipment has few versions; equal ones fall together.
    shipments = versions.groupBy("shipment_id").agg(F.collect_set(version).alias("versions"))
    days = F.explode(F.array_distinct(F.transform("versions", lambda v: v["day"]))).alias("day")
    closing = F.date_add("day", close_after + 1).cast("timestamp_ntz")
    then = F.array_max(F.filter("versions", lambda v: v["updated_at"] < closing)).alias("then")
    rows = shipments.select("versions", days).where("day is not null").select("day", then, F.array_max("versions").alias("now"))

    def counts(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.counts") & (F.col(f"{side}.day") == F.col("day")), F.lit(False))

    rows = rows.select("*", counts("then").alias("closed"), counts("now").alias("stays")).where("closed or stays")
    figures = rows.groupBy("day").agg(
        F.count_if("closed").alias("closed_shipments"),
        F.count_if(F.col("closed") & (F.col("then.is_return") == 1)).alias("closed_returns"),
        F.sum(F.when(F.col("closed"), F.col("then.shipment_total"))).cast("decimal(28,4)").alias("closed_value"),
        F.count_if(F.col("stays") & ~F.col("closed")).alias("added_shipments"),
        F.count_if(F.col("closed") & ~F.col("stays")).alias("removed_shipments"),
        F.count_if(F.col("stays") & (F.col("now.is_return") == 1)).alias("returns"),
        F.sum(F.when(F.col("stays"), F.col("now.shipment_total"))).cast("decimal(28,4)").alias("value"),
    )
    none = F.lit(0).cast("decimal(28,4)")
    change = (F.coalesce("value", none) - F.coalesce("closed_value", none)).cast("decimal(28,4)").alias("value_change")
    return figures.select(
        "day",
        "closed_shipments",
        "closed_returns",
        "closed_value",
        "added_shipments",
        "removed_shipments",
        (F.col("returns") - F.col("closed_returns")).alias("returns_change"),
        change,
    )


def streaming_closed_days(spark: SparkSession, stream: DataFrame, out_root: str, close_after: int = 7, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Process all available shipment versions, then return the closed figures and corrections so far.

    Restarting with the same ``out_root`` resumes from the checkpoint; no version counts twice.
    """
    folders = BatchFolders(spark, f"{out_root}/versions")
    query = (
        stream.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(lambda batch, batch_id: folders.write(batch, batch_id, DataFrame.distinct) and None)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return closed_day_figures(folders.read(schemas.SHIPMENTS), close_after, cfg)


# Reference SQL (DuckDB) for the tests: every day is computed from the rows loaded before its close.
CLOSED_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(assigned_date_time AS DATE) AS day FROM shipments WHERE assigned_date_time IS NOT NULL),
v AS (SELECT DISTINCT shipment_id, updated_at, CAST(assigned_date_time AS DATE) AS on_day, shipment_total AS t,
             coalesce(is_return = 1, false) AS r, coalesce(shipment_status_id <> 8, false) AS ok FROM shipments),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
c AS (SELECT d.day, v.* FROM d JOIN v ON v.updated_at < d.day + INTERVAL 8 DAY
        AND v.shipment_id IN (SELECT shipment_id FROM v w WHERE w.on_day = d.day)
      QUALIFY row_number() OVER (PARTITION BY d.day, v.shipment_id ORDER BY v.updated_at DESC) = 1),
x AS (SELECT day, shipment_id, t, r FROM c WHERE ok AND on_day = day),
y AS (SELECT on_day AS day, shipment_id, t, r FROM f WHERE ok AND on_day IS NOT NULL)
SELECT day, count(x.shipment_id) AS closed_shipments, count(*) FILTER (WHERE x.r) AS closed_returns, sum(x.t) AS closed_value,
       count(*) FILTER (WHERE x.shipment_id IS NULL) AS added_shipments, count(*) FILTER (WHERE y.shipment_id IS NULL) AS removed_shipments,
       count(*) FILTER (WHERE y.r) - count(*) FILTER (WHERE x.r) AS returns_change,
       coalesce(sum(y.t), 0) - coalesce(sum(x.t), 0) AS value_change
FROM x FULL JOIN y USING (day, shipment_id) GROUP BY day
"""
