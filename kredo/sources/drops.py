"""Landed shipment files: parse each raw line against the shipment schema.

A line is valid when it has exactly eight '|'-separated fields in header
order and every field parses: a required 64-bit decimal shipment id, an
empty or 'yyyy-MM-dd HH:mm:ss' timestamp, empty-or-integer ids and flags,
and an empty or plain decimal total with at most four decimals.  Nothing is
trimmed; an empty field is NULL.  Invalid lines are quarantined with the
first reason found.  Parsing is a single projection of built-in string
functions, so it runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = [
    "shipment_id",
    "customer_phone",
    "assigned_date_time",
    "company_id",
    "shipment_total",
    "is_return",
    "cod",
    "shipment_status_id",
]
# Field patterns, anchored at the absolute end (``\z``): Java's ``$`` would
# also accept a value followed by a final line break.
_INT = r"^-?[0-9]+\z"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DEC = r"^-?[0-9]+(\.[0-9]{1,4})?\z"

VALID_COLUMNS = ["file_name", "line_no", *FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _clean_line() -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _optional(field: Column, pattern: str, parsed: Column) -> tuple[Column, Column]:
    """(value, ok) of a field that may be empty: empty is NULL and fine."""
    empty = field == ""
    ok = empty | (field.rlike(pattern) & parsed.isNotNull())
    return F.when(~empty, parsed), ok


def parse_lines(drops: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its typed fields and a NULL or a reason."""
    cleaned = drops.select("file_name", "line_no", "line", _clean_line().alias("_text"))
    body = cleaned.where((F.col("line_no") != 1) & (F.col("_text") != ""))
    parts = F.split(F.col("_text"), r"\|", -1)
    with_parts = body.withColumn("_parts", parts)
    f = {name: F.get(F.col("_parts"), i) for i, name in enumerate(FIELDS)}

    sid = f["shipment_id"]
    sid_val = F.when(sid.rlike(_INT), sid.try_cast("long"))
    ts_val, ts_ok = _optional(
        f["assigned_date_time"], _TS,
        f["assigned_date_time"].try_cast("timestamp_ntz"),
    )
    company_val, company_ok = _optional(f["company_id"], _INT, f["company_id"].try_cast("long"))
    total_val, total_ok = _optional(f["shipment_total"], _DEC, f["shipment_total"].try_cast("decimal(18,4)"))
    ret_val, ret_ok = _optional(f["is_return"], _INT, f["is_return"].try_cast("int"))
    cod_val, cod_ok = _optional(f["cod"], _INT, f["cod"].try_cast("int"))
    status_val, status_ok = _optional(f["shipment_status_id"], _INT, f["shipment_status_id"].try_cast("int"))

    reason = (
        F.when(F.size("_parts") != len(FIELDS), "field_count")
        .when(sid_val.isNull(), "shipment_id")
        .when(~ts_ok, "assigned_date_time")
        .when(~company_ok, "company_id")
        .when(~total_ok, "shipment_total")
        .when(~ret_ok, "is_return")
        .when(~cod_ok, "cod")
        .when(~status_ok, "shipment_status_id")
    )
    phone = f["customer_phone"]
    return with_parts.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        sid_val.alias("shipment_id"),
        F.when(phone != "", phone).alias("customer_phone"),
        ts_val.alias("assigned_date_time"),
        company_val.alias("company_id"),
        total_val.alias("shipment_total"),
        ret_val.alias("is_return"),
        cod_val.alias("cod"),
        status_val.alias("shipment_status_id"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def line_counts(parsed: DataFrame) -> DataFrame:
    """Valid and quarantined lines per file."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"),
    )


def shipment_drop_ingest(drops: DataFrame) -> DataFrame:
    """The valid landed lines as typed shipment rows with file name and line number."""
    return valid_lines(parse_lines(drops))


def publish_ingest(drops: DataFrame, out_dir: str) -> dict:
    """Write valid rows, quarantine and per-file counts.

    The parsed lines are written once, partitioned by outcome; the valid
    rows and the quarantine are read from that output, and the counts are
    made from it and written beside it.
    """
    parsed = parse_lines(drops).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/lines")
    spark = drops.sparkSession
    lines = spark.read.schema(parsed.schema).parquet(f"{out_dir}/lines")
    line_counts(lines).write.mode("errorifexists").parquet(f"{out_dir}/counts")
    return {
        "valid": valid_lines(lines.where(F.col("outcome") == "valid")),
        "quarantine": quarantined_lines(lines.where(F.col("outcome") == "quarantined")),
        "counts": spark.read.schema(line_counts(lines).schema).parquet(f"{out_dir}/counts"),
    }


# Reference SQL (DuckDB) for the tests, over a view named ``shipment_drops``.
_INT_SQL = "'-?[0-9]+'"
SHIPMENT_DROP_INGEST_SQL = f"""
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(t0, '^\ufeff', '') ELSE t0 END AS t
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t0 FROM shipment_drops)
),
p AS (SELECT file_name, line_no, string_split(t, '|') AS f FROM c WHERE line_no <> 1 AND t <> '')
SELECT file_name, line_no,
       TRY_CAST(f[1] AS BIGINT) AS shipment_id,
       NULLIF(f[2], '') AS customer_phone,
       TRY_STRPTIME(NULLIF(f[3], ''), '%Y-%m-%d %H:%M:%S') AS assigned_date_time,
       TRY_CAST(NULLIF(f[4], '') AS BIGINT) AS company_id,
       TRY_CAST(NULLIF(f[5], '') AS DECIMAL(18,4)) AS shipment_total,
       TRY_CAST(NULLIF(f[6], '') AS INTEGER) AS is_return,
       TRY_CAST(NULLIF(f[7], '') AS INTEGER) AS cod,
       TRY_CAST(NULLIF(f[8], '') AS INTEGER) AS shipment_status_id
FROM p
WHERE len(f) = 8
  AND regexp_full_match(f[1], {_INT_SQL}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     AND TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], {_INT_SQL}) AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL))
  AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+(\\.[0-9]{{1,4}})?') AND TRY_CAST(f[5] AS DECIMAL(18,4)) IS NOT NULL))
  AND (f[6] = '' OR (regexp_full_match(f[6], {_INT_SQL}) AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
  AND (f[7] = '' OR (regexp_full_match(f[7], {_INT_SQL}) AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
  AND (f[8] = '' OR (regexp_full_match(f[8], {_INT_SQL}) AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
"""
