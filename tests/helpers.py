import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kredo import schemas
from kredo.functions.columns import rating_bin, rating_category

AS_OF = dt.date(2024, 8, 31)


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def shipment_rows(rows, start_id=1):
    """(phone, 'yyyy-mm-dd HH:MM', company, total, is_return, cod, status) -> shipment tuples.

    Each row is loaded an hour after its assigned time.
    """
    out = []
    for i, (phone, when, company, total, ret, cod, status) in enumerate(rows, start=start_id):
        out.append(
            (
                i,
                phone,
                ts(when) if when else None,
                company,
                None if total is None else Decimal(str(total)),
                ret,
                cod,
                status,
                ts(when) + dt.timedelta(hours=1) if when else dt.datetime(2024, 9, 1, 12, 0),
            )
        )
    return out


def shipments_df(spark, rows, start_id=1):
    return spark.createDataFrame(shipment_rows(rows, start_id), schemas.SHIPMENTS)


def by_key(rows, key="customer_phone"):
    return {r[key]: r for r in rows}


def rating_rows(spark, items):
    """(phone, rating, stamp) -> 34-column rows with labels derived from the rating."""
    base = spark.createDataFrame(items, "customer_phone string, customer_rating double, updated_at timestamp_ntz")
    filled = base.select(
        *[
            F.col(c) if c in ("customer_phone", "customer_rating", "updated_at")
            else (rating_bin(F.col("customer_rating")) if c == "bins_rating"
                  else rating_category(F.col("customer_rating")) if c == "rating_category"
                  else F.lit(None).cast(schemas.HISTORY[c].dataType)).alias(c)
            for c in schemas.HISTORY_COLUMNS
        ]
    )
    return filled.withColumn("last_30_days_shipment", F.lit(1).cast("long")).withColumn(
        "last_assigned_date", F.lit(AS_OF)
    ).select(*schemas.HISTORY_COLUMNS)
