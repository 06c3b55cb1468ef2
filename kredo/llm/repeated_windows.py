"""Find every window of a fixed length that stands more than once in a corpus, and remove what such windows cover.

A window is a suffix cut off at the window length, so repeated windows are the deep internal nodes of the corpus's
suffix tree. The tree is built from the top in two levels and split by prefix ranges:

1. Each suffix is looked up by a short gram inside its window, the one with the smallest fingerprint. Equal windows
   pick equal grams, and neighbouring windows mostly share one, so this level has few keys.
2. Only suffixes whose gram repeats are followed to the full window length and looked up there.

Nodes are named by 64-bit fingerprints of the symbols on their path. Texts that are whole copies of another are settled
on the first level, and one copy stands for all of them on the second.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm import corpus_keys as ck
from kredo.llm.text import mixed, utf8, word_hashes

#: Symbols hashed at a time, so that the arrays stay in a CPU's cache; a longer document is hashed alone.
CHUNK = 1 << 17
#: Runs of windows whose grams are compared at a time.
RUNS = 1 << 10
BASE = 0x9E3779B97F4A7C15
NONE = np.zeros(0, np.uint64)
NO_ID = np.iinfo(np.int64).max
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * CHUNK)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:n], _powers["down"][:n]


class Sums:
    """Running sums over words, from which the fingerprints of windows of any width follow."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values) * up[:-1], out=self.sums[1:])

    def prints(self, width: int) -> np.ndarray:
        """Fingerprints of each ``width`` words in a row."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n] + np.uint64(width))

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the words from each first one up to its end."""
        return mixed((self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from minima to both sides of every width-th place."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


@dataclass(frozen=True)
class Rule:
    """What is a window, and when does it count as repeated.

    ``earlier_only``: it must also start in a document with a smaller id; else any second place counts.
    """

    length: int
    gram: int
    words: bool
    earlier_only: bool


class Chunk:
    """Some documents side by side, with the gram that each of their windows is looked up by."""

    def __init__(self, rule: Rule, docs: list[int], values: list[np.ndarray]):
        self.rule, self.docs, self.sizes = rule, docs, [len(v) for v in values]
        joined = np.concatenate(values)
        n = len(joined)
        up, self.down = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(joined * up[:n], out=self.sums[1:])
        self.every = self.prints(np.s_[: n - rule.gram + 1], rule.gram)
        self.least = sliding_min(self.every, rule.length - rule.gram + 1)
        self.whole = np.ones(len(self.least), bool)
        for end in np.cumsum(self.sizes)[:-1]:
            self.whole[end - rule.length + 1 : end] = False
        self.owner = np.repeat(np.array(docs, np.int32), self.sizes)[: len(self.least)]

    def prints(self, starts, length: int) -> np.ndarray:
        """Fingerprints of the symbols from each start on."""
        if isinstance(starts, slice):
            return mixed((self.sums[length:] - self.sums[:-length]) * self.down[starts])
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.down[starts])

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and number of places of each gram that windows choose."""
        same = (self.least[1:] == self.least[:-1]) & self.whole[1:] & self.whole[:-1]
        first = np.flatnonzero(self.whole & ~np.concatenate(([False], same)))
        last = np.flatnonzero(self.whole & ~np.concatenate((same, [False])))
        keys = self.least[first]
        if self.rule.earlier_only:
            return keys, np.ones(len(keys), np.int64)
        # A string can repeat by overlapping itself: the gram's first place in a run of windows is then not its last.
        inside = np.lib.stride_tricks.sliding_window_view(self.every, self.rule.length - self.rule.gram + 1)
        places = np.ones(len(keys), np.int64)
        for at in range(0, len(keys), RUNS):
            part = np.s_[at : at + RUNS]
            ahead = (inside[first[part]] == keys[part, None]).argmax(axis=1)
            behind = (inside[last[part]] == keys[part, None])[:, ::-1].argmax(axis=1)
            places[part] += first[part] + ahead < last[part] + inside.shape[1] - 1 - behind
        return keys, places

    def covered(self, repeated: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each document, which of its symbols lie in a window that starts at one of ``repeated``."""
        steps = np.zeros(len(self.sums), np.int32)
        steps[repeated] += 1
        steps[repeated + self.rule.length] -= 1
        inside = np.cumsum(steps[:-1]) > 0
        yield from zip(self.docs, np.split(inside, np.cumsum(self.sizes)[:-1]), strict=True)


class Block:
    """The documents of one block, hashed."""

    def __init__(self, rule: Rule, table: pa.Table):
        self.rule, self.number = rule, table["block"][0].as_py() if len(table) else 0
        self.ids = table["doc_id"].to_pylist()
        self.order = np.array([NO_ID if i is None else i for i in self.ids], np.int64)
        self.texts = utf8(table["text"])
        if rule.words:
            self.symbols = [text.split() for text in self.texts]
            self.whole = np.array([xxhash.xxh3_64_intdigest(b" ".join(x)) for x in self.symbols], np.uint64)
        else:
            self.symbols = self.texts
            self.whole = np.array([xxhash.xxh3_64_intdigest(x) for x in self.texts], np.uint64)
        #: Documents with at least one window.
        self.long = np.array([len(x) >= rule.length for x in self.symbols], bool)

    def values(self, docs: list[int]) -> list[np.ndarray]:
        """A random number for each symbol of these documents."""
        if self.rule.words:
            hashes, counts = word_hashes([self.texts[d] for d in docs])
            return np.split(hashes, np.cumsum(counts)[:-1])
        return [BYTE_VALUES[np.frombuffer(self.texts[d], np.uint8)] for d in docs]

    def chunks(self, take: np.ndarray) -> Iterator[Chunk]:
        docs, size = [], 0
        for i in np.flatnonzero(take):
            if docs and size + len(self.symbols[i]) > CHUNK:
                yield Chunk(self.rule, docs, self.values(docs))
                docs, size = [], 0
            docs.append(int(i))
            size += len(self.symbols[i])
        if docs:
            yield Chunk(self.rule, docs, self.values(docs))

    def suspects(self, answers: pa.Table) -> tuple[np.ndarray, list[tuple[Chunk, np.ndarray]]]:
        """From the first level's answers: which documents are covered as copies of another, and where else, in
        documents that no other stands in for, windows with a repeated gram start."""
        keys = np.unique(self.whole)
        place = np.searchsorted(keys, self.whole)
        later = ck.answers_of(answers, "first copy")[place] < self.order
        copies = later if self.rule.earlier_only else ck.answers_of(answers, "copies")[place] > 1
        chunks = list(self.chunks(self.long))
        keys = np.unique(np.concatenate([NONE, *(chunk.grams()[0] for chunk in chunks)]))
        often = ck.answers_of(answers, "grams") > 1
        found = []
        for chunk in chunks:
            at = np.flatnonzero(chunk.whole & ~later[chunk.owner])
            found.append((chunk, at[often[np.searchsorted(keys, chunk.least[at])]]))
        return copies & self.long, found

    def windows(self, found: list[tuple[Chunk, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the suspected windows, and the numbers to reduce: document ids or places."""
        prints = np.concatenate([NONE, *(chunk.prints(at, self.rule.length) for chunk, at in found)])
        if not self.rule.earlier_only:
            return prints, np.ones(len(prints), np.int64)
        return prints, np.concatenate([NONE.astype(np.int64), *(self.order[chunk.owner[at]] for chunk, at in found)])

    @property
    def reduce(self) -> str:
        return ck.SMALLEST if self.rule.earlier_only else ck.TOTAL


def repeated(
    docs: DataFrame,
    rule: Rule,
    finish: Callable[[list[bytes] | bytes, np.ndarray | None], dict],
    schema: pa.Schema,
    block_bytes: int,
) -> DataFrame:
    """One row per document: its doc_id, and what ``finish(symbols, covered)`` makes of it.

    ``covered`` marks the symbols inside repeated windows; it is None where there are none. Null ids count as larger
    than all others, and rows that repeat an id are documents of their own.
    """
    blocks = ck.block_count(docs, block_bytes)
    dealt, bits = ck.in_blocks(docs, blocks), ck.range_bits(blocks)

    def ask_first(table: pa.Table) -> pa.Table:
        block = Block(rule, table)
        grams = [chunk.grams() for chunk in block.chunks(block.long)]
        keys, places = (np.concatenate([NONE, *x]) for x in (zip(*grams, strict=True) if grams else ((), ())))
        asked = [
            ("first copy", ck.SMALLEST, block.whole, block.order),
            ("copies", ck.TOTAL, block.whole, np.ones(len(block.whole), np.int64)),
            ("grams", ck.TOTAL, keys, places.astype(np.int64)),
        ]
        return ck.key_table(r for kind, how, k, n in asked for r in ck.slices(block.number, kind, how, *ck.distinct(k, n, how), bits))

    def ask_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rule, table)
        keys, numbers = ck.distinct(*block.windows(block.suspects(answers)[1]), block.reduce)
        return ck.key_table(ck.slices(block.number, "windows", block.reduce, keys, numbers, bits))

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rule, table)
        copies, found = block.suspects(answers)
        prints, own = block.windows(found)
        over_all = ck.answers_of(answers, "windows")[np.searchsorted(np.unique(prints), prints)]
        hits = over_all < own if rule.earlier_only else over_all > 1
        covered: dict[int, np.ndarray] = {i: np.ones(len(block.symbols[i]), bool) for i in np.flatnonzero(copies).tolist()}
        for (chunk, at), hit in zip(found, np.split(hits, np.cumsum([len(at) for _, at in found])[:-1]), strict=False):
            if hit.any():
                covered = {i: inside for i, inside in chunk.covered(at[hit]) if inside.any()} | covered
        rows = [{"doc_id": i} | finish(x, covered.get(k)) for k, (i, x) in enumerate(zip(block.ids, block.symbols, strict=True))]
        return pa.Table.from_pylist(rows, schema=schema)

    first = ck.answered(dealt.groupBy("block").applyInArrow(ask_first, ck.KEY_SCHEMA), blocks).where("block >= 0")
    again = dealt.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(ask_again, ck.KEY_SCHEMA)
    answers = first.unionByName(ck.answered(again, blocks).where("block >= 0"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(settle, from_arrow_schema(schema))


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
