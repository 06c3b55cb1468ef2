"""Corpus-wide questions about 64-bit keys, asked by blocks of documents.

Counting every n-gram of a corpus row by row costs a shuffled row for each n-gram. Here documents are dealt into
blocks of bounded size. A block reduces its keys to a sorted array without repeats, cuts it into slices by key range,
and sends each slice as one binary value. The task that owns a key range sees at most one entry per block for any key,
however often the key occurs, so a very frequent key is no hot spot. It answers every slice with an array of the same
length, and the blocks read their answers beside their documents.

A block sends at most 256 slices, however many blocks there are. The slices of up to 256 blocks are merged first, and what is
left of them goes on in the same way, cut into finer ranges. So the rows of an exchange grow with the corpus, and a task
holds 256 slices at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, in bytes. A task holds one block at a time.
BLOCK_BYTES = 8 << 20

#: Slices that a block sends, and slices that a task merges, at most, as a power of two.
FAN_BITS = 8

#: How the numbers that blocks send with a key are put together over the corpus.
SMALLEST, TOTAL = "smallest", "total"
#: Block of the rows in which each key range tells how many of its keys have a positive number.
SIZES = -1

KEY_SCHEMA = "block int, kind string, reduce string, slice long, keys binary, numbers binary"
ANSWER_SCHEMA = "block int, kind string, slice long, answer binary"


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks the documents fill; reads the text column once."""
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id and text of every row with its block; a row's block depends on nothing but the row."""
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")


def packed(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes first, then their second ones and so on: the many zero bytes of small
    values come together, and a shuffle's compression removes them."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def distinct(keys: np.ndarray, numbers: np.ndarray, reduce: str, sort: str = "quicksort") -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys without repeats, each with its smallest or total number. A stable sort is faster for sorted runs only."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys, kind=sort)
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], (np.minimum if reduce == SMALLEST else np.add).reduceat(numbers, first)


def range_bits(senders: int) -> int:
    """How many key ranges ``senders`` cut their keys into, as a power of two."""
    return min(FAN_BITS, (senders - 1).bit_length())


def slices(block: int, kind: str, reduce: str, keys: np.ndarray, numbers: np.ndarray, bits: int, inside: int = 0, depth: int = 0) -> list[dict]:
    """Rows that send a block's sorted distinct keys to the owners of 2**bits key ranges.

    A range is numbered by the first bits of its keys. All keys here begin with the ``depth`` bits of ``inside``.
    """
    first = inside << bits
    cuts = np.searchsorted(keys, np.array([first + i << 64 - depth - bits for i in range(1, 1 << bits)], np.uint64))
    edges = [0, *cuts.tolist(), len(keys)]
    # Sorted keys are sent as steps from one to the next, which are smaller.
    return [
        {
            "block": block,
            "kind": kind,
            "reduce": reduce,
            "slice": first + i,
            "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))),
            "numbers": packed(numbers[a:b]),
        }
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
        if b > a
    ]


def key_table(rows: Iterable[dict]) -> pa.Table:
    text, data = pa.string(), pa.binary()
    fields = {"block": pa.int32(), "kind": text, "reduce": text, "slice": pa.int64(), "keys": data, "numbers": data}
    return pa.Table.from_pylist(list(rows), schema=pa.schema(fields))


def _merged(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each slice, and all of them without repeats with their numbers."""
    parts = [np.cumsum(unpacked(x, np.uint64)) for x in table["keys"].to_pylist()]
    numbers = np.concatenate([unpacked(x) for x in table["numbers"].to_pylist()])
    return parts, *distinct(np.concatenate(parts), numbers, table["reduce"][0].as_py(), "stable")


def _answers(table: pa.Table, parts: list[np.ndarray], known: np.ndarray, over_all: np.ndarray) -> pa.Table:
    answers = pa.array([packed(over_all[np.searchsorted(known, part)]) for part in parts], pa.binary())
    return table.select(["block", "kind", "slice"]).append_column("answer", answers)


def _answer(table: pa.Table) -> pa.Table:
    """The owner of one key range: every block's keys with the number that holds for the whole corpus."""
    parts, known, over_all = _merged(table)
    size = int(np.count_nonzero(over_all > 0)).to_bytes(8, "big")
    found = _answers(table, parts, known, over_all)
    whole = {"block": [SIZES], "kind": [table["kind"][0]], "slice": [table["slice"][0]], "answer": [size]}
    return pa.concat_tables([found, pa.table({k: pa.array(v, found.schema.field(k).type) for k, v in whole.items()})])


def answered(keys: DataFrame, senders: int, depth: int = 0) -> DataFrame:
    """For each slice of keys, the numbers reduced over the whole corpus, in the order of the keys.

    ``senders`` blocks have cut their keys into 2**range_bits(senders) ranges, after the first ``depth`` bits.
    """
    depth, fan = depth + range_bits(senders), FAN_BITS
    if senders <= 1 << fan:
        return keys.groupBy("kind", "slice").applyInArrow(_answer, ANSWER_SCHEMA)
    groups = (senders - 1 >> fan) + 1
    bits = range_bits(groups)

    def merge(table: pa.Table) -> pa.Table:
        """The slices of one range from a group of blocks, as those of a single sender."""
        _, known, numbers = _merged(table)
        block, kind, reduce, inside = (table[c][0].as_py() for c in ("block", "kind", "reduce", "slice"))
        return key_table(slices(block >> fan, kind, reduce, known, numbers, bits, inside, depth))

    def spread(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The answers to the merged slices, dealt out to the blocks that they came from."""
        if not len(table):
            return answers  # the sizes, which no block has asked for
        parts, known, _ = _merged(table)
        return _answers(table, parts, known, answers_of(answers, answers["kind"][0].as_py()))

    dealt = keys.groupBy("kind", "slice", F.shiftright("block", fan).alias("sender"))
    further = answered(dealt.applyInArrow(merge, KEY_SCHEMA), groups, depth)
    back = further.groupBy("kind", F.shiftright("slice", bits).alias("slice_"), "block")
    return dealt.cogroup(back).applyInArrow(spread, ANSWER_SCHEMA)


def answers_of(table: pa.Table, kind: str) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted distinct keys."""
    columns = (table[c].to_pylist() for c in ("kind", "slice", "answer"))
    parts = sorted((place, answer) for k, place, answer in zip(*columns, strict=True) if k == kind)
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(x) for _, x in parts)])
