"""Remove passages that an earlier document already has, by words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kredo.llm.repeated_windows import Rule, digest, repeated

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())]
)


def remove_repeated_passages(docs: DataFrame, words: int = 50, prefix: int = 25) -> DataFrame:
    """Remove every word inside a run of ``words`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, kept_text (the words that stay, joined by one space) and its SHA-256. Repeats
    are judged on the input, not on what is left. Null and empty texts keep nothing and lose nothing; a null doc_id
    counts as the largest; rows with equal ids never remove each other's words. ``prefix`` is the length of the prefixes
    that split the suffixes into groups.
    """

    def finish(symbols: list[bytes], covered: np.ndarray | None) -> dict:
        kept = symbols if covered is None else [symbols[i] for i in np.flatnonzero(~covered).tolist()]
        text = b" ".join(kept)
        removed = len(symbols) - len(kept)
        return {"n_words": len(symbols), "n_removed": removed, "kept_text": text.decode(), "kept_sha256": digest(text)}

    return repeated(docs, Rule(words, min(prefix, words), True, True), finish, SCHEMA, 8 << 20)
