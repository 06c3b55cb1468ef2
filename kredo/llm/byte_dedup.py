"""Remove byte strings that stand more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kredo.llm.repeated_windows import Rule, digest, repeated

SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary()), ("kept_sha256", pa.string())]
)


def remove_repeated_bytes(docs: DataFrame, length: int = 400, prefix: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else, in the same text or another.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes that stay; cuts can fall inside
    a character) and its SHA-256. Repeats are judged on the input. Null texts count as empty; rows that repeat a text are
    copies of each other whatever their ids.
    """

    def finish(text: bytes, covered: np.ndarray | None) -> dict:
        if covered is None:
            return {"n_bytes": len(text), "n_removed": 0, "n_spans": 0, "kept": text, "kept_sha256": digest(text)}
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        spans = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
        return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept, "kept_sha256": digest(kept)}

    return repeated(docs, Rule(length, min(prefix, length), False, False), finish, SCHEMA, 4 << 20)
