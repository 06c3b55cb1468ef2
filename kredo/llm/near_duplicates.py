"""Group near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints are linked when at most three bits differ. Then one of their 32-bit halves differs in at most one bit, and
31 bits of that half are covered by the Hamming code of that length: its codewords are the anchors, and every value has
exactly one within distance one. A half is sent to its own anchor as home and to every anchor within distance two, the
covering radius plus the difference allowed there, so that linked fingerprints meet at the home of either. Equal
fingerprints are grouped before, so an anchor compares distinct ones only, and no group of copies is ever spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo.llm.text import utf8
from kredo.session import cut_lineage, scratch_path

#: A half's bits beyond the code's 31 take no part in choosing anchors.
CODE_MASK = np.uint64((1 << 31) - 1)
#: Parity checks: bit k of a position's number says whether check k reads it; positions count from 1.
CHECKS = [np.uint64(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)) for k in range(5)]
#: Bits to flip to reach every codeword within distance two, by the failed checks: one bit, or two whose numbers differ
#: by the same checks. A codeword has no other that near.
FLIPS = np.zeros((32, 16), np.uint64)
for _s in range(1, 32):
    FLIPS[_s] = [1 << (_s - 1), *((1 << (i - 1)) | (1 << ((i ^ _s) - 1)) for i in range(1, 32) if i < i ^ _s)]
#: Shingles hashed at a time.
CHUNK = 1 << 16
LAST_ID = np.iinfo(np.int64).max


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in more than half of the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, min(start + CHUNK, count))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, keep: list[str], name: str = "bits") -> DataFrame:
    """The columns ``keep`` and, as ``name``, the text's fingerprint as a signed number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in utf8(batch["text"])], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(found)], [*keep, name])

    schema = docs.select(*keep, F.lit(0).cast("long").alias(name)).schema
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(hashed, schema)


def _at_anchors(prints: DataFrame, homes: bool) -> DataFrame:
    """Each fingerprint at the anchors of both its halves: its homes, or all anchors near enough."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy(zero_copy_only=False)
            for half in (0, 1):
                value = bits.view(np.uint64) >> np.uint64(32 * half) & CODE_MASK
                failed = sum((np.bitwise_count(value & check).astype(np.int64) & 1) << k for k, check in enumerate(CHECKS))
                flips = FLIPS[failed, :1] if homes else FLIPS[failed]
                anchors = (value[:, None] ^ flips).astype(np.int64) | half << 31
                fresh = np.ones(flips.shape, bool)
                fresh[:, 1:] = flips[:, 1:] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[fresh]), pa.array(np.repeat(bits, fresh.sum(1)))], ["anchor", "home" if homes else "near"]
                )

    return prints.select("bits").mapInArrow(dealt, f"anchor long, {'home' if homes else 'near'} long")


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits, three at most."""
    if max_bits > 3:
        raise ValueError("anchors cover differences of up to three bits")
    near = (F.col("home") < F.col("near")) & (F.bit_count(F.col("home").bitwiseXOR(F.col("near"))) <= max_bits)
    pairs = _at_anchors(prints, True).join(_at_anchors(prints, False), "anchor").where(near)
    return pairs.select(F.col("home").alias("a"), F.col("near").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node in a pair, root being the smallest node that it is connected to.

    Turns by turns, the larger and the smaller neighbours of every node are linked to its smallest one, until each
    component is a star. Rounds grow with the logarithm of the nodes; every round is checkpointed. So are the smallest
    neighbours: a join splits the links of a large hub over several tasks only if its other side is no aggregate.
    """
    edges, before = cut_lineage(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = cut_lineage(larger)
        least = cut_lineage(larger.groupBy("u").agg(F.min("v").alias("m")))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.union(least).distinct())


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """bits with the component's smallest doc_id (nulls last) and the fingerprint it stands with, for each distinct
    fingerprint of ``prints``."""
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("order"), "bits", "doc_id")).alias("first")
    distinct = cut_lineage(prints.groupBy("bits").agg(first))
    rooted = distinct.join(components(links(distinct, max_bits)).withColumnRenamed("node", "bits"), "bits", "left")
    rooted = cut_lineage(rooted.withColumn("root", F.coalesce("root", "bits")))
    groups = cut_lineage(rooted.groupBy("root").agg(F.min("first").alias("group")))
    return rooted.join(groups, "root").select("bits", "group")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row: the smallest doc_id that links lead to.

    Texts without words have fingerprint zero and are linked like any other. Null ids come last: component_id is null
    only where a whole group has no id.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle_words, ["doc_id"]))
    grouped = prints.join(_grouped(prints, max_bits), "bits")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("group.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Of rows with the same id and fingerprint one stays; a group without any id keeps one row too.
    """
    bits, order = unused("bits", docs), unused("order", docs)
    marked = with_fingerprints(docs, shingle_words, docs.columns, bits).withColumn(order, F.coalesce("doc_id", F.lit(LAST_ID)))
    # Written with their texts, so that these are read and hashed once; grouping then opens two columns only.
    path = scratch_path(docs.sparkSession, "fingerprints")
    marked.write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    prints = marked.select("doc_id", F.col(bits).alias("bits"))
    firsts = _grouped(prints, max_bits).select(F.col("group.order").alias(order), F.col("group.bits").alias(bits)).distinct()
    return marked.join(firsts, [order, bits], "left_semi").dropDuplicates([order, bits]).select(docs.columns)


def unused(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name
