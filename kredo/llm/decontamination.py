"""Find documents that contain benchmark items, word for word or with their numbers and names changed.

Copies are found by the fingerprints of windows of words without case and punctuation, whatever the words are.
Numbers, names and units become typed placeholders. What is left of a run of words is its template. Items and documents
are compared by the fingerprints of template windows; where windows agree, the words behind the placeholders must map
one to one, so that an item counts as reworked only if equal values were replaced by equal values.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm.repeated_windows import Sums
from kredo.llm.text import MAX_REMEMBERED, utf8

#: Words in a window; a shorter item is compared whole.
WINDOW = 13
#: Words besides placeholders that tell a template: in a window, and in an item that is shorter than a window. A window with
#: fewer is widened twice, to double its words.
TELLING, TELLING_WHOLE = 7, 3
#: Items with fewer words are found only as the whole text of a document.
SHORTEST = 3
#: Words of benchmark text that a pass over the documents looks for; a larger benchmark takes more passes.
WORDS_A_PASS = 500_000

UNITS = set(b"kg g mg km m cm mm l ml s min h hours minutes seconds days weeks years miles feet inches pounds dollars euros cents percent %".split())
PLACEHOLDERS = {kind: np.uint64(hash_) for kind, hash_ in (("number", 0x6E756D62), ("name", 0x6E616D65), ("unit", 0x756E6974))}
EDGES, SENTENCE_ENDS = b".,;:!?\"'()[]{}*#$%&|<>-", b".!?:"
NUMBER = re.compile(rb"[0-9][0-9.,:/]*")

#: Low bits of a word's code.
NUMERIC, UNIT, CAPITAL, ENDS = (np.uint64(1 << k) for k in range(4))
FLAGS = np.uint64(15)


def bare(word: bytes) -> bytes:
    """The word without case and without punctuation around it."""
    word = word.strip(EDGES) or word
    return word.lower() if word.isascii() else word.decode(errors="surrogateescape").lower().encode(errors="surrogateescape")


class Codes(dict):
    """A fingerprint of each word without case and punctuation, with what its spelling tells in the low bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        spelled, plain = word.strip(EDGES) or word, bare(word)
        flags = 4 if plain != spelled and plain[1:] == spelled[1:] else 0
        flags |= 8 if word[-1] in SENTENCE_ENDS else 0
        if not plain.isalpha():
            flags |= bool(NUMBER.fullmatch(plain))
        if plain in UNITS:
            flags |= 2
        found = self[word] = xxhash.xxh3_64_intdigest(plain) & ~15 | flags
        return found

    def template(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints of the words, the same with placeholders, and where placeholders stand."""
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        flags, before = codes & FLAGS, np.concatenate([[ENDS], codes[:-1] & FLAGS])
        number = flags & NUMERIC > 0
        unit = (flags & UNIT > 0) & (before & NUMERIC > 0)
        name = (flags & CAPITAL > 0) & (before & ENDS == 0)
        literal = codes & ~FLAGS
        out = literal.copy()
        for kind, where in (("name", name), ("unit", unit), ("number", number)):
            out[where] = PLACEHOLDERS[kind]
        return literal, out, number | unit | name


@dataclass(frozen=True)
class Items:
    """Windows of benchmark items, as they are and as templates, sorted by fingerprint."""

    widths: list[int]
    prints: np.ndarray
    #: Item and first word of each window.
    places: np.ndarray
    words: dict[int, list[bytes]]
    #: Whether any fingerprint begins with these bits; most windows of a document need no further search.
    begun: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        codes, texts = Codes(), {}
        widths = set()
        prints, places = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int32)]

        def add(key: int, found: np.ndarray, starts: np.ndarray) -> None:
            prints.append(found)
            places.append(np.column_stack([np.full(len(starts), key, np.int32), starts.astype(np.int32)]))

        for key, (_, text) in enumerate(rows):
            words = text.encode().split()
            if not words:
                continue
            width = min(WINDOW, len(words))
            widths.add(width)
            texts[key] = words
            literal, template, slots = codes.template(words)
            add(key, *np.unique(Sums(literal).prints(width), return_index=True))
            needed, missing = TELLING if len(words) > WINDOW else TELLING_WHOLE, np.ones(len(words), bool)
            for width in sorted({min(WINDOW << k, len(words)) for k in range(3)}):
                filled = np.convolve(slots, np.ones(width, np.int64), "valid")
                # Without placeholders, the template is the window itself.
                telling = np.flatnonzero((filled > 0) & (width - filled >= needed) & missing[: len(filled)])
                missing[telling] = False
                if not len(telling):
                    continue
                widths.add(width)
                add(key, Sums(template).prints(width)[telling], telling)
                if telling[0] == 0 and words[0][:1].isupper():
                    # Inside a document's sentence, the capital that starts the item looks like a name.
                    inside = template.copy()
                    inside[0] = PLACEHOLDERS["name"]
                    add(key, Sums(inside[:width]).prints(width), np.zeros(1, np.int32))
        found = np.concatenate(prints)
        order = np.argsort(found, kind="stable")
        begun = np.zeros(1 << (16 * len(found)).bit_length(), bool)
        begun[found >> _shift(begun)] = True
        return cls(sorted(widths), found[order], np.concatenate(places)[order], texts, begun)

    def shared(self, prints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Where one of ``prints`` is a window of an item, with the item and the window's first word there."""
        at = np.flatnonzero(self.begun[prints >> _shift(self.begun)])
        first, last = (np.searchsorted(self.prints, prints[at], side) for side in ("left", "right"))
        for k in np.flatnonzero(first < last).tolist():
            for key, start in self.places[first[k] : last[k]].tolist():
                yield int(at[k]), key, start


def _shift(begun: np.ndarray) -> np.uint64:
    return np.uint64(65 - len(begun).bit_length())


def consistent(item: list[bytes], found: list[bytes]) -> bool:
    """Whether equal words in one run stand for equal words in the other."""
    pairs = {(bare(a), bare(b)) for a, b in zip(item, found, strict=True)}
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def _matches(text: bytes, items: Items, codes: Codes) -> dict[int, tuple[int, int]]:
    """Items found in a text: how many of its windows they have too, and the first word of the first."""
    words = text.split()
    if not words or not len(items.prints):
        return {}
    literal, template, slots = codes.template(words)
    kinds = [Sums(literal)] + ([Sums(template)] if slots.any() else [])
    found: dict[int, set[int]] = defaultdict(set)
    for width in items.widths:
        if SHORTEST <= width <= len(words) or width == len(words):
            for sums in kinds:
                for at, key, start in items.shared(sums.prints(width)):
                    if at not in found.get(key, ()) and consistent(items.words[key][start : start + width], words[at : at + width]):
                        found[key].add(at)
    return {key: (len(places), min(places)) for key, places in found.items()}


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = math.ceil(total / WORDS_A_PASS)
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", "item_id", "n_windows", "first_word")])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, n_windows and first_word for every benchmark item that a document contains a window of.

    Documents without benchmark text have no row. Items of up to thirteen words are found whole, those of one or two words
    only where they are a document's whole text. Reworked items are told by the words between their placeholders; one with
    fewer than three must be there word for word. Null texts on either side match nothing; repeated documents and items each
    give rows of their own.
    """
    found = docs.sparkSession.createDataFrame([], from_arrow_schema(SCHEMA))
    for rows in _passes(benchmark):
        items = Items.of(rows)

        def matched(batches: Iterator[pa.RecordBatch], items: Items = items, rows: list = rows) -> Iterator[pa.RecordBatch]:
            codes = Codes()
            for batch in batches:
                out = [
                    (doc_id, rows[key][0], count, first)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True)
                    for key, (count, first) in sorted(_matches(text, items, codes).items())
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=SCHEMA)

        found = found.union(docs.select("doc_id", "text").mapInArrow(matched, from_arrow_schema(SCHEMA)))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose texts contain no benchmark item, with all their columns."""
    for rows in _passes(benchmark):
        items = Items.of(rows)

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            codes = Codes()
            for batch in batches:
                yield batch.filter(pa.array([not _matches(text, items, codes) for text in utf8(batch["text"])], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
