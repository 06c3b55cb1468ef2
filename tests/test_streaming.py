"""Streaming jobs equal their batch counterparts, whatever the batching, across restarts."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig
from kredo.operators import activity, series
from kredo.operators.history import history_rebuild_from_log
from kredo.sources import drops
from kredo.streaming import batches, drop_ingest, latest_rating, shipment_state
from kredo.streaming.batches import BatchFolders

T0 = dt.datetime(2024, 8, 20, 10)


def ship(i, phone, day_offset, status=7, ret=0, cod=0, total=10, company=1, loaded=0):
    assigned = T0 + dt.timedelta(days=day_offset)
    return (i, phone, assigned, company, total, ret, cod, status, T0 + dt.timedelta(days=30, hours=loaded))


# Versions of the same shipments spread over files; file 3 carries an older
# version than file 2 for shipment 1, and file 4 an exact copy.
FILES = [
    [ship(1, "A", 0), ship(2, "A", 1, company=2), ship(3, "B", 2), ship(4, None, 3)],
    [ship(1, "A", 0, status=8, loaded=5), ship(3, "C", 2, loaded=5), ship(5, "B", -60)],
    [ship(1, "A", 0, status=7, loaded=2), ship(6, "D", 5, total=None)],
    [ship(3, "C", 2, loaded=5), ship(2, "A", 1, ret=1, cod=1, loaded=9)],
]


def write_files(spark, folder, files, first=0):
    for n, rows in enumerate(files, start=first):
        df = spark.createDataFrame([(r[0], r[1], r[2], r[3], None if r[4] is None else Decimal(r[4]), *r[5:]) for r in rows], schemas.SHIPMENTS)
        df.coalesce(1).write.parquet(os.path.join(folder, f"part{n}"))


def all_rows(spark, folder):
    return spark.read.schema(schemas.SHIPMENTS).parquet(os.path.join(folder, "part*"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_recent_activity_stream_with_restart(spark, workdir):
    src = os.path.join(workdir, "src")
    out = os.path.join(workdir, "out")
    cfg = RunConfig(as_of=dt.date(2024, 8, 31))
    write_files(spark, src, FILES[:2])
    stream = shipment_state.read_shipment_stream(spark, src + "/part*", files_per_batch=1)
    shipment_state.streaming_recent_activity(spark, stream, out, cfg)
    write_files(spark, src, FILES[2:], first=2)
    stream = shipment_state.read_shipment_stream(spark, src + "/part*", files_per_batch=1)
    got = shipment_state.streaming_recent_activity(spark, stream, out, cfg)
    expected = activity.recent_activity(all_rows(spark, src), cfg)
    assert rows_of(got) == rows_of(expected)


def test_daily_counts_stream(spark, workdir):
    src = os.path.join(workdir, "src")
    write_files(spark, src, FILES)
    stream = shipment_state.read_shipment_stream(spark, src + "/part*", files_per_batch=2)
    got = shipment_state.streaming_daily_shipment_counts(spark, stream, os.path.join(workdir, "out"))
    assert rows_of(got) == rows_of(series.daily_shipment_counts(all_rows(spark, src)))


def test_latest_rating_stream(spark, workdir):
    src = os.path.join(workdir, "log")
    base = dt.datetime(2024, 8, 10, 5, 30)
    rows = [("A", 1.0, base), ("A", 2.0, base + dt.timedelta(days=1)), ("A", None, base + dt.timedelta(days=1)),
            ("B", 3.0, None), ("B", 1.0, base), ("C", None, None)]
    for n, (phone, rating, stamp) in enumerate(rows):
        df = spark.createDataFrame([(phone, rating, stamp)], "customer_phone string, customer_rating double, updated_at timestamp_ntz")
        full = df.select(*[df[c] if c in df.columns else F.lit(None).cast(schemas.HISTORY[c].dataType).alias(c) for c in schemas.HISTORY_COLUMNS])
        full.write.parquet(os.path.join(src, f"part{n}"))
    stream = latest_rating.read_log_stream(spark, src + "/part*", files_per_batch=2)
    got = latest_rating.streaming_latest_rating(spark, stream, os.path.join(workdir, "out"))
    expected = history_rebuild_from_log(spark.read.schema(schemas.HISTORY).parquet(src + "/part*"))
    assert rows_of(got) == rows_of(expected)


def test_batches_are_folded_as_a_stream_goes_on(spark, workdir, monkeypatch):
    monkeypatch.setattr(batches, "FOLDED_TOGETHER", 2)
    src, out = os.path.join(workdir, "src"), os.path.join(workdir, "out")
    for first in (0, 4):
        write_files(spark, src, FILES, first)
        stream = shipment_state.read_shipment_stream(spark, src + "/part*", files_per_batch=1)
        got = shipment_state.streaming_daily_shipment_counts(spark, stream, out)
        assert rows_of(got) == rows_of(series.daily_shipment_counts(all_rows(spark, src)))
    folders = BatchFolders(spark, os.path.join(out, "changed"))
    spans = list(folders.complete())
    last = spans[-1][1]
    assert last >= 7
    # Sizes are those of the binary digits of the number of batches, so there are few however many have come.
    assert [b - a + 1 for a, b in spans] == [1 << k for k in range(10, -1, -1) if last + 1 >> k & 1]
    assert [a for a, _ in spans] == [0, *(b + 1 for _, b in spans[:-1])]


def test_torn_fold_is_ignored_and_made_again(spark, workdir, monkeypatch):
    monkeypatch.setattr(batches, "FOLDED_TOGETHER", 2)
    folders = BatchFolders(spark, os.path.join(workdir, "b"))
    rows = [spark.createDataFrame([("a", n), (str(n), n)], "k string, n int") for n in range(2)]
    newest = lambda df: df.groupBy("k").agg(F.max("n").alias("n"))
    for n, df in enumerate(rows):
        folders.write(df, n)
    os.makedirs(os.path.join(workdir, "b", "b000000000000-000000000001_00"))
    assert list(folders.complete()) == [(0, 0), (1, 1)]
    assert folders.write(rows[1], 1, newest) is False
    assert list(folders.complete()) == [(0, 1)]
    assert rows_of(folders.read("k string, n int")) == [("0", 0), ("1", 1), ("a", 1)]
    assert folders.write(rows[0], 0, newest) is False


def test_drop_ingest_stream(spark, workdir, monkeypatch):
    monkeypatch.setattr(batches, "FOLDED_TOGETHER", 2)
    src = os.path.join(workdir, "drops")
    lines = [("f1", 1, "header"), ("f1", 2, "1|a|2024-08-30 10:00:00|1|1.00|0|1|7"), ("f1", 3, "x|a|||||||"),
             ("f2", 1, "header"), ("f2", 2, "2|b||||||")]
    for n in range(0, len(lines), 2):
        spark.createDataFrame(lines[n:n + 2], schemas.SHIPMENT_DROPS).write.parquet(os.path.join(src, f"part{n}"))
    stream = drop_ingest.read_drop_stream(spark, src + "/part*", files_per_batch=1)
    got = drop_ingest.streaming_drop_ingest(spark, stream, os.path.join(workdir, "out"))
    batch = drops.parse_lines(spark.createDataFrame(lines, schemas.SHIPMENT_DROPS))
    assert rows_of(got["valid"]) == rows_of(drops.valid_lines(batch))
    assert rows_of(got["quarantine"]) == rows_of(drops.quarantined_lines(batch))


def test_replayed_batch_is_written_once(spark, workdir):
    folders = BatchFolders(spark, os.path.join(workdir, "b"))
    df = spark.createDataFrame([(1,)], "x int")
    assert folders.write(df, 0) is True
    assert folders.write(df, 0) is False
    assert folders.read("x int").count() == 1
