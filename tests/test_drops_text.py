"""Drop-file parsing, the drop merge and the pipe-delimited round trip."""

import datetime as dt
from decimal import Decimal

from kredo import schemas
from kredo.config import RunConfig
from kredo.operators.scoring import customer_ratings
from kredo.plans.shipment_tables import merge_landed
from kredo.sources import drops, text
from tests.helpers import shipments_df

HEADER = "shipment_id|customer_phone|assigned_date_time|company_id|shipment_total|is_return|cod|shipment_status_id"
# Made-up drop lines, including deliberately corrupted ones.
LINES = [
    ("f1.txt", 1, "﻿" + HEADER),
    ("f1.txt", 2, "11|9000000001|2024-08-30 10:00:00|5|12.50|0|1|7"),
    ("f1.txt", 3, "12| 9000000002 |2024-08-30 10:00:00||-3.1234|||\r"),
    ("f1.txt", 4, ""),
    ("f1.txt", 5, "13|9000000003|30/08/2024 10:00|5|12.50|0|1|7"),
    ("f1.txt", 6, "14|9000000004|2024-08-30 10:00:00|5|1,299.00|0|1|7"),
    ("f1.txt", 7, "AWB15|9000000005|2024-08-30 10:00:00|5|1.00|0|1|7"),
    ("f1.txt", 8, "16|9000000006|2024-08-30 10:00:00|5|1.00|0|1"),
    ("f1.txt", 9, "17|9000000007|2024-08-30 10:00:00|5|1.00|yes|1|7"),
    ("f1.txt", 10, "18|9000000008|2024-08-30 10:00:00|5|NaN|0|1|7"),
    ("f1.txt", 11, "19|9000000009|2024-02-30 10:00:00|5|1.00|0|1|7"),
    ("f1.txt", 12, "99999999999999999999|9|2024-08-30 10:00:00|5|1.00|0|1|7"),
    ("f1.txt", 13, "20|9000000010|2024-08-30 10:00:00|5|1.12345|0|1|7"),
    ("f1.txt", 14, "11|9000000001|2024-08-30 10:00:00|5|12.50|0|1|7"),
    ("f2.txt", 1, HEADER),
    ("f2.txt", 2, "21|||||||"),
]


def test_parse_lines(spark):
    parsed = drops.parse_lines(spark.createDataFrame(LINES, schemas.SHIPMENT_DROPS))
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert set(got) == {k for k in ((f, n) for f, n, line in LINES) if k[1] != 1 and k != ("f1.txt", 4)}
    ok = {k for k, r in got.items() if r.reason is None}
    assert ok == {("f1.txt", 2), ("f1.txt", 3), ("f1.txt", 14), ("f2.txt", 2)}
    r3 = got[("f1.txt", 3)]
    assert r3.customer_phone == " 9000000002 " and r3.company_id is None and r3.shipment_total == Decimal("-3.1234")
    assert r3.is_return is None and r3.shipment_status_id is None
    assert got[("f1.txt", 2)].assigned_date_time == dt.datetime(2024, 8, 30, 10, 0)
    reasons = {k[1]: r.reason for k, r in got.items() if k[0] == "f1.txt" and r.reason}
    assert reasons == {
        5: "assigned_date_time", 6: "shipment_total", 7: "shipment_id", 8: "field_count", 9: "is_return",
        10: "shipment_total", 11: "assigned_date_time", 12: "shipment_id", 13: "shipment_total",
    }
    empty = got[("f2.txt", 2)]
    assert empty.shipment_id == 21 and empty.customer_phone is None and empty.assigned_date_time is None
    counts = {r.file_name: (r.valid_lines, r.quarantined_lines) for r in drops.line_counts(parsed).collect()}
    assert counts == {"f1.txt": (3, 9), "f2.txt": (1, 0)}


def test_merge_landed(spark):
    current = shipments_df(spark, [("A", "2024-08-01 10:00", 1, 10, 0, 0, 7), ("B", "2024-08-02 10:00", 1, 20, 0, 0, 7)])
    landed = spark.createDataFrame(
        [("f1.txt", 2, 1, "A2", None, None, None, None, None, 9), ("f2.txt", 5, 1, "A3", None, None, None, None, None, 7),
         ("f1.txt", 3, 7, "C", None, None, None, None, None, 7)],
        "file_name string, line_no int, shipment_id bigint, customer_phone string, assigned_date_time timestamp_ntz,"
        " company_id bigint, shipment_total decimal(18,4), is_return int, cod int, shipment_status_id int",
    )
    load = dt.datetime(2024, 9, 6)
    merged = {r.shipment_id: r for r in merge_landed(current, landed, load).collect()}
    assert set(merged) == {1, 2, 7}
    assert merged[1].customer_phone == "A3" and merged[1].assigned_date_time is None and merged[1].updated_at == load
    assert merged[2].customer_phone == "B"
    twice = merge_landed(merge_landed(current, landed, load), landed, load)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, merge_landed(current, landed, load).collect()), key=str)


def test_text_round_trip_of_scored_rows(spark, workdir):
    rows = [
        # Made-up buyer keys with characters that need quoting in delimited text.
        ("plain", "2024-08-30 10:00", 1, 100, 0, 0, 7),
        ('pipe|quote"', "2024-08-29 10:00", 1, 100.5, 1, 1, 7),
        ("line\nbreak", "2024-08-28 10:00", None, None, None, None, 7),
        ("", "2024-08-27 10:00", 2, 3, 0, 0, 7),
        (" spaced ", "2024-08-26 10:00", 2, 3, 0, 1, 7),
        ("९००००००००१", "2024-08-25 10:00", 2, 3, 0, 1, 7),
    ]
    scored = customer_ratings(shipments_df(spark, rows), RunConfig(as_of=dt.date(2024, 8, 31)))
    path = f"{workdir}/export"
    text.write_delimited(scored, path)
    back = text.read_delimited(spark, path, schemas.RATINGS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, scored.collect()), key=repr)


def test_only_one_trailing_carriage_return_is_removed(spark):
    # Made-up lines: one ends in a single CR, the other in two.
    lines = [("f.txt", 1, HEADER), ("f.txt", 2, "1|a|||||0|7\r"), ("f.txt", 3, "2|a|||||0|7\r\r")]
    got = {r.line_no: r.reason for r in drops.parse_lines(spark.createDataFrame(lines, schemas.SHIPMENT_DROPS)).collect()}
    assert got == {2: None, 3: "shipment_status_id"}
