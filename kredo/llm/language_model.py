"""Score texts by an n-gram language model of the corpus, smoothed by deleted interpolation.

A word's probability mixes its share after the word before it, its share of all words, and an even share. How much each
counts depends on how often the word before was seen. The weights are learned by expectation-maximisation on deleted
counts: every training document is scored as if its own words had not been counted.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm import corpus_keys as ck
from kredo.llm.text import mixed, utf8, word_hashes

#: Fingerprint of the end of a text, which also stands before its first word.
END = np.uint64(0x9B8D3F1C5A7E2460)
#: Context frequencies are grouped by their binary logarithm.
BUCKETS = 40
#: Steps to an order of two in the shares that the weights are learned from.
STEPS = 4

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64())]
    + [("base_score", pa.float64()), ("score", pa.float64())]
)
CELLS = "bucket int, pair int, single int, n long"
ANSWERS = pa.schema([("block", pa.int32()), ("kind", pa.string()), ("slice", pa.int64()), ("answer", pa.binary())])


def held_out(doc_id: int | None) -> bool:
    """Every tenth document by the CRC-32 of its id is never learned from; one without an id is."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


class Block:
    """The words of one block of documents, as fingerprints in a row."""

    def __init__(self, table: pa.Table):
        self.number = table["block"][0].as_py()
        self.ids = table["doc_id"].to_pylist()
        words, counts = word_hashes([text.lower() for text in utf8(table["text"])])
        self.sizes = counts + 1
        self.words = np.insert(words, np.cumsum(counts), END)
        before = np.concatenate([[END], self.words[:-1]])
        self.pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + self.words)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.test = np.array([held_out(i) for i in self.ids], bool)
        self.learned = np.repeat(~self.test, self.sizes)

    def asked(self, bits: int) -> pa.Table:
        """Words and pairs with their training counts; those of held-out texts are asked about with count zero."""
        rows = []
        for kind, keys in (("words", self.words), ("pairs", self.pairs)):
            rows += ck.slices(self.number, kind, ck.TOTAL, *ck.distinct(keys, self.learned.astype(np.int64), ck.TOTAL), bits)
        return ck.key_table(rows)

    def counts(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts of each word, of each pair, and of the word before."""
        found = []
        for kind, keys in (("words", self.words), ("pairs", self.pairs)):
            _, place = np.unique(keys, return_inverse=True)
            found.append(ck.answers_of(answers, kind)[place])
        single, pair = found
        # As many texts begin as end.
        ends = int(single[-1])
        before = np.concatenate([[ends], single[:-1]])
        return single, pair, before

    def own(self, keys: np.ndarray) -> np.ndarray:
        """How often each key stands in its own document."""
        doc = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)
        place, _ = pd.factorize(mixed(keys + doc * np.uint64(0xD1342543DE82EF95)))
        return np.bincount(place)[place]


def _level(counts: np.ndarray, steps: int = 1) -> np.ndarray:
    return np.where(counts > 0, 1 + np.floor(steps * np.log2(np.maximum(counts, 1))), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, tokens: int, types: int, rounds: int = 60) -> np.ndarray:
    """Weights of (pair, single, even) shares by context bucket, from rows of (bucket, pair level, single level, n)."""
    bucket, pair, single, n = cells.T
    seen = np.where(single > 0, 2.0 ** ((single - 1) / STEPS), 0)
    parts = np.stack([np.where(pair > 0, 2.0 ** (-(pair - 1) / STEPS), 0), seen / max(tokens, 1), np.full(len(n), 1 / (types + 1))], 1)
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    for _ in range(rounds):
        credit = weights[bucket] * parts
        credit *= (n / credit.sum(1))[:, None]
        total = np.stack([np.bincount(bucket, credit[:, k], BUCKETS) for k in range(3)], 1) + [0.01, 0.5, 0.5]
        total[0, 0] = 0  # nothing follows a word that was never seen
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text, learned from all documents that are not held out.

    Words are cut at white space with A-Z in lower case, and an end counts as a token. n_known counts tokens that the
    training texts have, train_tokens is their number of tokens, base_score the probability by single words with 0.1
    added to each count, score that of the interpolated model. Null texts count as empty; every row gives one row.
    """
    blocks = ck.block_count(docs)
    dealt, bits = ck.in_blocks(docs, blocks), ck.range_bits(blocks)

    def ask(table: pa.Table) -> pa.Table:
        return Block(table).asked(bits)

    def tally(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Training tokens by the levels of their counts, without their own document's."""
        block = Block(table)
        single, pair, before = block.counts(answers)
        own, pairs = block.own(block.words), block.own(block.pairs)
        first = np.zeros(len(own), bool)
        first[block.starts] = True
        context = before - np.where(first, 1, np.concatenate([[1], own[:-1]]))
        pair, single = pair - pairs, single - own
        share = np.where(pair > 0, 1 + np.round(STEPS * np.log2(np.maximum(context, 1) / np.maximum(pair, 1))), 0).astype(np.int64)
        # Levels are below 2**10, so one number holds a cell.
        cells = (_level(context) << 20 | share << 10 | _level(single, STEPS))[block.learned]
        found, n = np.unique(cells, return_counts=True)
        levels = [pa.array((found >> shift & 1023).astype(np.int32)) for shift in (20, 10, 0)]
        return pa.table([*levels, pa.array(n, pa.int64())], ["bucket", "pair", "single", "n"])

    def learn(cells: pa.Table) -> pa.Table:
        """The model's weights and sizes, once for each block. The corpus comes as a bounded number of cells."""
        rows = np.stack([cells[c].to_numpy() for c in ("bucket", "pair", "single", "n")], 1)
        types, rows = int(rows[rows[:, 0] < 0, 3].sum()), rows[rows[:, 0] >= 0]
        tokens = int(rows[:, 3].sum())
        model = np.concatenate([[tokens, types], learn_weights(rows, tokens, types).ravel()]).tobytes()
        return pa.Table.from_pylist([{"block": b, "kind": "model", "slice": 0, "answer": model} for b in range(blocks)], schema=ANSWERS)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return SCHEMA.empty_table()
        block = Block(table)
        model = np.frombuffer(answers.filter(pc.equal(answers["kind"], "model"))["answer"][0].as_py(), np.float64)
        (tokens, types), weights = model[:2], model[2:].reshape(-1, 3)
        single, pair, before = block.counts(answers)
        mix = weights[_level(before)]
        share = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * single / max(tokens, 1) + mix[:, 2] / (types + 1)
        base = np.log10((single + 0.1) / (tokens + 0.1 * (types + 1)))
        sums = {name: np.add.reduceat(x, block.starts) for name, x in (("base", base), ("score", np.log10(share)), ("known", (single > 0) * 1))}
        values = [block.ids, block.test, block.sizes, sums["known"], np.full(len(block.ids), int(tokens)), sums["base"], sums["score"]]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(values, SCHEMA.types, strict=True)], schema=SCHEMA)

    by_block = dealt.groupBy("block")
    found = ck.answered(by_block.applyInArrow(ask, ck.KEY_SCHEMA), blocks)
    answers = found.where("block >= 0")
    cells = by_block.cogroup(answers.groupBy("block")).applyInArrow(tally, CELLS).groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n"))
    types = found.where((F.col("block") == ck.SIZES) & (F.col("kind") == "words")).select(F.conv(F.hex("answer"), 16, 10).cast("long").alias("n"))
    sizes = types.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(-1).alias("bucket"), F.lit(0).alias("pair"), F.lit(0).alias("single"), "n")
    every = cells.unionByName(sizes).withColumn("model", F.lit(0))
    model = every.groupBy("model").applyInArrow(learn, ck.ANSWER_SCHEMA)
    return by_block.cogroup(answers.unionByName(model).groupBy("block")).applyInArrow(score, from_arrow_schema(SCHEMA))
