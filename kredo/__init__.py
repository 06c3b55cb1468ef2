"""kredo: buyer ratings from shipment history, as Spark DataFrame jobs.

The library turns a shipment report into per-buyer features, a 0-5 rating
with a Good / Fine / Bad category and a capped benefit limit, keeps a
latest-rating table and a rolling rating log as versioned Parquet
snapshots, and reports how ratings moved.  Every job is a lazy DataFrame
plan; nothing customer-level is collected to the driver.
"""

from kredo.config import RunConfig, ScoreConfig

__all__ = ["RunConfig", "ScoreConfig"]
