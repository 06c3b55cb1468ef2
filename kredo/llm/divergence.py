"""Compare the sources of each language by the words that they use.

One pass over the texts finds the terms that enough documents of a language have. In lexicographic order they become
transducers of bounded size, which give each term its ordinal. A second pass streams the texts through them and counts
ordinals by source. Shares are whole numbers (parts of a billion), so that every figure is exact.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.llm.places import numbered
from kredo.llm.text import MAX_REMEMBERED, utf8
from kredo.llm.transducer import Transducer
from kredo.session import cut_lineage

#: Keeps letters, A-Z in lower case, and all beyond ASCII; other characters separate terms.
TERMS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Ordinals in a transducer, as a power of two, and in a part of the comparison.
SECTION_BITS, SLICE_BITS = 16, 11
#: Transducers that a pass over the texts takes along, in bytes; a larger vocabulary takes more passes.
PASS_BYTES = 32 << 20
#: Ordinals that a task collects before it counts them.
HELD = 1 << 21
NONE = -1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a language each term stands, by task."""
    found: dict[str, Counter] = defaultdict(Counter)

    def taken() -> pa.RecordBatch:
        rows = [(lang, term, n) for lang, counts in found.items() for term, n in counts.items()]
        found.clear()
        langs, terms, counts = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(counts, pa.int64())], ["lang", "term", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"]), strict=True):
            found[lang].update(set(text.translate(TERMS).split()))
        if sum(map(len, found.values())) > MAX_REMEMBERED:
            yield taken()
    yield taken()


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """lang, term (UTF-8), its ordinal ``place`` and the language's number of terms ``size``."""
    counts = _texts(docs).select("lang", "text").mapInArrow(_document_counts, "lang string, term binary, n long").groupBy("lang", "term")
    kept = cut_lineage(counts.agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term"))
    return cut_lineage(numbered(kept, "lang", ["term"]))


def _section(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    terms = table["term"].to_pylist()
    built = pickle.dumps(Transducer.of(terms))
    return pa.table({"lang": table["lang"][:1], "start": table["place"][:1], "least": pa.array(terms[:1], pa.binary()), "built": pa.array([built], pa.binary())})


def _passes(terms: DataFrame) -> Iterator[list]:
    """Transducers, in groups of bounded size."""
    sections = terms.groupBy("lang", F.shiftright("place", SECTION_BITS)).applyInArrow(_section, "lang string, start long, least binary, built binary")
    group, size = [], 0
    for row in cut_lineage(sections).toLocalIterator():
        group.append(row)
        size += len(row.built)
        if size >= PASS_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


class Ordinals(dict):
    """Ordinals of one language's terms, remembered while a task meets the same terms again."""

    def __init__(self, sections: list):
        sections = sorted(sections, key=lambda s: s.start)
        self.starts, self.least = [s.start for s in sections], [bytes(s.least) for s in sections]
        self.transducers = [pickle.loads(s.built) for s in sections]

    def __missing__(self, term: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        k = bisect_right(self.least, term) - 1
        inside = self.transducers[k].ordinal(term) if k >= 0 else NONE
        found = self[term] = NONE if inside == NONE else self.starts[k] + inside
        return found


def _recounted(docs: DataFrame, sections: list) -> DataFrame:
    """lang, source, place and n: how often each source has the terms of these transducers."""
    schema = "lang string, source string, place long, n long"

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang = defaultdict(list)
        for section in sections:
            by_lang[section.lang].append(section)
        ordinals = {lang: Ordinals(own) for lang, own in by_lang.items()}
        found, held = defaultdict(list), 0

        def taken() -> Iterator[pa.RecordBatch]:
            for (lang, source), parts in found.items():
                places, n = np.unique(np.concatenate(parts), return_counts=True)
                known = places != NONE
                names = [pa.array([name] * int(known.sum()), pa.string()) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(places[known]), pa.array(n[known])], ["lang", "source", "place", "n"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"]), strict=True):
                if lang in ordinals:
                    terms = text.translate(TERMS).split()
                    found[lang, source].append(np.fromiter(map(ordinals[lang].__getitem__, terms), np.int64, len(terms)))
                    held += len(terms)
                if held > HELD:
                    yield from taken()
                    held = 0
        yield from taken()

    counted = _texts(docs).mapInArrow(recount, schema).groupBy("lang", "source", "place")
    return cut_lineage(counted.agg(F.sum("n").alias("n")))


def billionths(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """floor(1e9 * part / whole) for 0 <= part <= whole < 9e15, by long division in three steps within 64 bits."""
    found, rest = part // whole, part % whole
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // whole, rest % whole
    return found


def _compared(counts: pa.Table, groups: pa.Table, bits: int, limit: int) -> pa.Table:
    """One slice of a language's ordinals: for each two sources the sum of their terms' differences, and for each source the
    terms that stand out most."""
    lang, sources = groups["lang"][0].as_py(), groups["source"].to_pylist()
    size, start = groups["size"][0].as_py(), groups["slice"][0].as_py() << bits
    totals = groups["total"].to_numpy()
    seen = np.zeros((len(sources), max(0, min(1 << bits, size - start))), np.int64)
    row = {source: k for k, source in enumerate(sources)}
    seen[[row[s] for s in counts["source"].to_pylist()], counts["place"].to_numpy() - start] = counts["n"].to_numpy()
    share = 1 + billionths(seen + 1, np.maximum(totals + size, 1)[:, None])
    # The language's own total counts every source, also those of other slices' rows.
    whole = 1 + billionths(seen.sum(0) + 1, max(int(totals.sum()) + size, 1))
    out = []
    for k, source in enumerate(sources):
        # Every other source against this one.
        sums = ((share - share[k]) ** 2 // share[k]).sum(1)
        out += [(other, source, None, int(value)) for j, (other, value) in enumerate(zip(sources, sums, strict=True)) if j != k]
        above = np.flatnonzero((seen[k] > 0) & (share[k] > whole))
        value = (share[k, above] - whole[above]) ** 2 // whole[above]
        top = np.argsort(-value, kind="stable")[:limit]
        out += [(source, None, start + int(place), int(v)) for place, v in zip(above[top], value[top], strict=True)]
    columns = zip(*out, strict=True) if out else [()] * 4
    types = {"source": pa.string(), "other": pa.string(), "place": pa.int64(), "value": pa.int64()}
    found = {name: pa.array(x, t) for (name, t), x in zip(types.items(), columns, strict=True)}
    return pa.table({"lang": pa.array([lang] * len(out), pa.string())} | found)


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source of a language is from the others, and by which terms.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower case; a language keeps those that at least
    ``least_documents`` of its documents have. A group's share of a term is 1 + floor(1e9 * (count + 1) / (N + V)), with N its
    occurrences of all V kept terms. A share p differs from a share q by floor((p - q)^2 / q). Part "pair" has each other
    source of the language with the sum over all kept terms; part "term" the source's terms with a higher share than in the
    whole language, the first ``top_terms`` of them. Rank follows the value from the highest, equal ones by item.

    Null lang, source and text count as ''. A language without kept terms has pairs of value 0. Repeated rows count each;
    an empty table has no rows.
    """
    terms = kept_terms(docs, least_documents)
    passes = [_recounted(docs, sections) for sections in _passes(terms)]
    counts = reduce(DataFrame.union, passes or [docs.sparkSession.createDataFrame([], "lang string, source string, place long, n long")])
    groups = _texts(docs).select("lang", "source").distinct()
    groups = groups.join(terms.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left")
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0)
    last = F.shiftright(F.greatest(F.col("size") - 1, F.lit(0)), SLICE_BITS)
    parts = groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    counts = counts.withColumn("slice", F.shiftright("place", SLICE_BITS))
    compared = counts.groupBy("lang", "slice").cogroup(parts.groupBy("lang", "slice"))
    bits = SLICE_BITS
    found = compared.applyInArrow(lambda a, b: _compared(a, b, bits, top_terms), "lang string, source string, other string, place long, value long")

    group = Window.partitionBy("lang", "source")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = found.where("place is null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.select("*", F.lit("pair").alias("part"), F.col("other").alias("item"), F.row_number().over(group.orderBy(F.desc("value"), "other")).alias("rank"))
    best = found.where("place is not null").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= top_terms)
    named = best.join(terms.select("lang", "place", F.decode("term", "UTF-8").alias("item")), ["lang", "place"]).withColumn("part", F.lit("term"))
    return pairs.select(columns).union(named.select(columns))
