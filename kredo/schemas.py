"""Explicit schemas and column orders of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("assigned_date_time", T.TimestampNTZType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("shipment_total", T.DecimalType(18, 4)),
        T.StructField("is_return", T.IntegerType()),
        T.StructField("cod", T.IntegerType()),
        T.StructField("shipment_status_id", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
SHIPMENT_COLUMNS = SHIPMENTS.fieldNames()

SHIPMENT_DROPS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

_L = T.LongType()
_D = T.DateType()
_F = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_REC = T.DecimalType(8, 2)
_VAL = T.DecimalType(28, 4)

FEATURES = T.StructType(
    [
        T.StructField("customer_phone", _S),
        T.StructField("last_assigned_date", _D),
        T.StructField("last_30_days_shipment", _L),
        T.StructField("last_30_days_company_count", _L),
        T.StructField("last_30_days_value", _VAL),
        T.StructField("last_30_days_is_return_shipment", _L),
        T.StructField("last_30_days_prepaid_orders", _L),
        T.StructField("shipments_ltv", _L),
        T.StructField("revenue_ltv", _L),
        T.StructField("first_shipment_date", _D),
        T.StructField("last_30_days_recency", _REC),
        T.StructField("last_5months_shipment", _L),
        T.StructField("last_5months_last_assigned_date", _D),
        T.StructField("last_5months_company_count", _L),
        T.StructField("last_5months_value", _L),
        T.StructField("last_5months_is_return_shipment", _L),
        T.StructField("last_5months_prepaid_orders", _L),
        T.StructField("last_5months_shipments_ltv", _L),
        T.StructField("last_5months_revenue_ltv", _L),
        T.StructField("last_5months_recency", _REC),
        T.StructField("updated_at", _TS),
    ]
)
FEATURE_COLUMNS = FEATURES.fieldNames()

RATING_EXTRAS = T.StructType(
    [
        T.StructField("last_30_days_pop", _F),
        T.StructField("last_5months_pop", _F),
        T.StructField("last_30_days_rto_percentage", _F),
        T.StructField("last_5months_rto_percentage", _F),
        T.StructField("age", _L),
        T.StructField("loyalty", _L),
        T.StructField("last_5months_age", _L),
        T.StructField("last_5months_loyalty", _L),
        T.StructField("rating_30days", _F),
        T.StructField("rating_5months", _F),
        T.StructField("customer_rating", _F),
        T.StructField("rps", _F),
        T.StructField("limit", _F),
        T.StructField("rating_category", _S),
        T.StructField("bins_rating", _S),
    ]
)
RATINGS = T.StructType(FEATURES.fields + RATING_EXTRAS.fields)
RATING_COLUMNS = RATINGS.fieldNames()

_BY_NAME = {f.name: f for f in RATINGS.fields}

# The stored latest-rating table and the rolling log share these 34 columns,
# in this order: the scored table without the two company counts.
HISTORY_COLUMNS = [
    "customer_phone",
    "last_assigned_date",
    "last_30_days_shipment",
    "last_30_days_value",
    "last_30_days_is_return_shipment",
    "last_30_days_prepaid_orders",
    "last_30_days_recency",
    "shipments_ltv",
    "revenue_ltv",
    "age",
    "loyalty",
    "last_5months_shipment",
    "last_5months_value",
    "last_5months_is_return_shipment",
    "last_5months_prepaid_orders",
    "last_5months_recency",
    "last_5months_shipments_ltv",
    "last_5months_revenue_ltv",
    "last_5months_age",
    "last_5months_loyalty",
    "first_shipment_date",
    "last_5months_last_assigned_date",
    "last_30_days_pop",
    "last_30_days_rto_percentage",
    "last_5months_pop",
    "last_5months_rto_percentage",
    "rps",
    "rating_30days",
    "rating_5months",
    "customer_rating",
    "bins_rating",
    "rating_category",
    "limit",
    "updated_at",
]
HISTORY = T.StructType([_BY_NAME[c] for c in HISTORY_COLUMNS])

PREVIOUS = T.StructType(
    [_BY_NAME["customer_phone"], _BY_NAME["customer_rating"], _BY_NAME["bins_rating"]]
)

# How many buyers moved between rating bins in a run.
BIN_MOVES = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("current_bin", "previous_bin")]
    + [T.StructField(name, T.LongType()) for name in ("customers", "swings")]
)

# Right-closed one-point rating bins, lowest first.
BIN_LABELS = ["(-1, 0]", "(0, 1]", "(1, 2]", "(2, 3]", "(3, 4]", "(4, 5]"]
CATEGORIES = ["Good", "Fine", "Bad"]
