"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Spark replays an unfinished micro-batch with the same batch id after a
restart.  Each attempt writes to its own folder ``b<batch id>_<attempt>``;
a batch counts once, through its first complete attempt (the one with
``_SUCCESS``), and a batch already complete is not written again.  Torn
attempts are simply ignored by readers.

Where rows of later batches replace or repeat earlier ones, every 32 batches are
folded into one folder ``b<first>-<last>_<attempt>``, every 32 of these into a larger one,
and so on.  So readers open few folders however long a stream runs, and a row
is rewritten once for each size.  Folded batches stay where they are, unread.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kredo.sources.snapshots import _FileSystem

_NAME = re.compile(r"^b(\d{12})(?:-(\d{12}))?_([0-9a-f]+)$")
#: Folders that are folded into one.
FOLDED_TOGETHER = 32


class BatchFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, root)

    def complete(self) -> dict[tuple[int, int], str]:
        """Complete folders by their first and last batch id, which hold every complete batch once; the largest there are."""
        named = [(m, f"{self.root}/{child}") for child in self._fs.children(self.root) if (m := _NAME.match(child))]
        spans = sorted((int(m[1]), -int(m[2] or m[1]), path) for m, path in named)
        found: dict[tuple[int, int], str] = {}
        covered = -1
        for first, last, path in spans:
            if first > covered and self._fs.exists(f"{path}/_SUCCESS"):
                covered = -last
                found[first, covered] = path
        return found

    def write(self, df: DataFrame, batch_id: int, keep: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Write one micro-batch unless it is already complete; True when written.

        ``keep`` reduces the rows of several batches to those that still count, and lets them be folded.
        """
        missing = not any(first <= batch_id <= last for first, last in self.complete())
        if missing:
            df.write.mode("errorifexists").parquet(self._attempt(f"{batch_id:012d}"))
        # A batch that was stopped while it folded comes again, and folds what is left to fold.
        size = FOLDED_TOGETHER
        while keep and (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            paths = [path for (start, _), path in self.complete().items() if start >= first]
            if len(paths) > 1:
                folded = keep(self.spark.read.schema(df.schema).parquet(*paths))
                folded.write.mode("errorifexists").parquet(self._attempt(f"{first:012d}-{batch_id:012d}"))
            size *= FOLDED_TOGETHER
        return missing

    def _attempt(self, batches: str) -> str:
        return f"{self.root}/b{batches}_{uuid.uuid4().hex[:12]}"

    def read(self, schema) -> DataFrame:
        """All complete batches as one DataFrame (empty when there are none)."""
        paths = list(self.complete().values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
