"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

#: Ends every document.
END_ID = 1
#: Pieces that wait for a fitting window before a task starts to fill windows.
POOL = 4096
#: Stands for the id after the last rank, wherever a text has it.
SPECIAL = "<|endoftext|>"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.list_(pa.int32()))]
)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def fill(lengths: Iterable[int], room: int) -> list[int]:
    """Choose places in ``lengths`` whose sum comes closest to ``room`` without passing it.

    Bit s of ``reach[k]`` tells whether some of the first k lengths sum to s; the search ends as soon as one fills the
    room, and the choice is read back from the last set bit.
    """
    within, reach, tried = (1 << (room + 1)) - 1, [1], []
    for length in lengths:
        if reach[-1] >> room:
            break
        tried.append(length)
        reach.append(reach[-1] | (reach[-1] << length) & within)
    total, chosen = reach[-1].bit_length() - 1, []
    for k in reversed(range(len(tried))):
        if not reach[k] >> total & 1:
            chosen.append(k)
            total -= tried[k]
    return chosen


class Packer:
    """Fills the windows of one task. Pieces of a whole window go out at once, the rest waits in a pool."""

    def __init__(self, window: int, first_sequence: int, with_ids: bool):
        self.window, self.sequence, self.with_ids = window, first_sequence, with_ids
        self.pool: list[tuple[int, int | None, int, int, np.ndarray]] = []
        self.rows: list[tuple] = []

    def place(self, pieces: list[tuple[int, int | None, int, int, np.ndarray]]) -> None:
        offset = 0
        for length, doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset, ids if self.with_ids else None))
            offset += length
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.window):
            piece = ids[start : start + self.window]
            entry = (len(piece), doc_id, start, len(ids), piece)
            if len(piece) == self.window:
                self.place([entry])
            else:
                self.pool.append(entry)
        if len(self.pool) >= POOL:
            self.pack(POOL // 4)

    def pack(self, keep: int) -> None:
        """Fill windows, each from the longest piece on, until ``keep`` pieces are left."""
        self.pool.sort(key=lambda piece: piece[0], reverse=True)
        lengths = [-piece[0] for piece in self.pool]
        while len(self.pool) > keep:
            room = self.window + lengths[0]
            first = max(1, bisect_left(lengths, -room))
            chosen = fill((-x for x in islice(lengths, first, None)), room)
            places = [0, *(first + k for k in reversed(chosen))]
            self.place([self.pool[k] for k in places])
            for k in reversed(places):
                del self.pool[k], lengths[k]

    def taken(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(SCHEMA)
        batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, SCHEMA.types, strict=True)], schema=SCHEMA)
        self.rows = []
        return batch


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenize every text, end it with id 1, and cut and pack the ids into sequences of at most ``window``.

    One row per piece: its document, start and length there, CRC-32 of its ids as little-endian 32-bit numbers, the
    document's length, the sequence, the offset in it, and with ``with_ids`` the ids. Documents are cut only at whole
    windows. Each task packs what it reads, so nothing is shuffled and at most a few of its last sequences are short.
    ``tokenizer`` is a rank file and defaults to byte_bpe_50k.tiktoken in TOKENIZER_DIR. Null and empty texts give one
    piece with the end id alone; every row is packed, also repeated ones.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_to_numpy
        packer = Packer(window, TaskContext.get().partitionId() << 40, with_ids)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.append(ids, END_ID).astype("<u4"))
                if len(packer.rows) >= 1000:
                    yield packer.taken()
        packer.pack(0)
        yield packer.taken()

    return docs.select("doc_id", "text").mapInArrow(packed, from_arrow_schema(SCHEMA))
