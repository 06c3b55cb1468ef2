"""Quality rules: counts that any text must meet, then a classifier learned from labelled documents.

The classifier is a logistic regression over hashed n-grams: single words and word pairs, and runs of four bytes as
character n-grams. Its output is calibrated on held-out labels, so that a fixed probability decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm.text import WordHashes, utf8

#: Labelled documents of each class that the classifier is trained on, at most.
TRAINING_ROWS = 1200
#: Documents with at least this probability of good quality are kept.
KEEP_FROM = 0.5
#: Each kind of n-gram is hashed to this many buckets.
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SHIFT = np.uint64(64 - BUCKET_BITS)
SPREAD = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"

SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("quality", pa.float64())]
)


@dataclass(frozen=True)
class Classifier:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, buckets: np.ndarray, shares: np.ndarray) -> float:
        score = float((self.weights[buckets] * shares).sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30))))


def measures(text: bytes, words: list[bytes]) -> dict:
    """The counts that the fixed rules look at."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(triples)) < len(triples):
        counts, upto = Counter(triples), 0
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


def features(text: bytes, words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams, and the share that each n-gram has of its kind."""
    single = hashes.of(words)
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    runs = data[:-3] | data[1:-2] << np.uint64(8) | data[2:-1] << np.uint64(16) | data[3:] << np.uint64(24)
    kinds = [single * SPREAD, (single[1:] + single[:-1] * np.uint64(31)) * SPREAD, runs * SPREAD]
    buckets = np.concatenate([(x >> SHIFT).astype(np.int64) + k * BUCKETS for k, x in enumerate(kinds)])
    return buckets, np.repeat([1 / max(1, len(x)) for x in kinds], [len(x) for x in kinds])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed features of labelled texts."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text in utf8(batch["text"]):
            buckets, place = np.unique((found := features(text, text.split(), hashes))[0], return_inverse=True)
            rows.append((buckets.astype(np.uint32).tobytes(), np.bincount(place, found[1]).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["quality"], *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))], ["quality", "buckets", "shares"])


def _fit(design: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 150, scale: float = 30.0) -> tuple[np.ndarray, float]:
    """Weights by gradient steps sized for each weight by its past gradients."""
    buckets, shares = (np.concatenate([x[k] for x in design]) for k in (0, 1))
    row = np.repeat(np.arange(len(design)), [len(x[0]) for x in design])
    weights, seen, bias = np.zeros(3 * BUCKETS), np.full(3 * BUCKETS, 1e-8), 0.0
    for _ in range(rounds):
        score = np.bincount(row, weights[buckets] * shares, len(design)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slope = np.bincount(buckets, error[row] * shares, 3 * BUCKETS) / len(design) + 1e-7 * weights
        seen += slope**2
        weights -= scale / 30 * slope / np.sqrt(seen)
        bias -= 0.5 * error.mean()
    return weights, bias


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton steps; targets are smoothed by class size."""
    n = good.sum()
    target = np.where(good > 0, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x, beta = np.stack([score, np.ones(len(score))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (beta - [1, 0]))
        beta = beta - np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> Classifier | None:
    """Learn quality from labelled documents; None if either class has no labelled text.

    At most ``rows_per_class`` labels of each class are used, chosen by a hash of their doc_id, with
    one text for each id. A quarter of them is
    kept from the regression and calibrates it. Both classes weigh the same.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for q in (0, 1)]
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    one_each = labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    found = one_each.select("quality", "text").mapInArrow(_sparse, "quality int, buckets binary, shares binary").toArrow().to_pylist()
    found.sort(key=lambda r: (r["quality"], r["buckets"], r["shares"]))
    design = [(np.frombuffer(r["buckets"], np.uint32), np.frombuffer(r["shares"], np.float32)) for r in found]
    good = np.array([r["quality"] for r in found], float)
    held = np.arange(len(found)) % 4 == 3
    if min((good[part] == q).sum() for part in (held, ~held) for q in (0, 1)) == 0:
        return None
    weights, bias = _fit([x for x, h in zip(design, held, strict=True) if not h], good[~held])
    scores = np.array([float((weights[b] * s).sum()) + bias for (b, s), h in zip(design, held, strict=True) if h])
    return Classifier(weights.astype(np.float32), bias, *_calibrate(scores, good[held]))


def _judged(batch: pa.RecordBatch, classifier: Classifier | None, hashes: WordHashes, keep_from: float) -> list[dict]:
    rows = []
    for text in utf8(batch["text"]):
        words = text.split()
        row = measures(text, words)
        failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        quality = classifier and classifier.probability(*features(text, words, hashes))
        rows.append(row | {"base_failed": failed, "kept": not failed and (quality is None or quality >= keep_from), "quality": quality})
    return rows


def quality_rules(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every document: its counts, whether the fixed rules fail it, its probability of good quality, the verdict.

    A text fails the fixed rules with fewer than 50 words, or if more than half of its words stand in three-word runs
    that it repeats. The others are kept if the classifier gives them ``keep_from`` or more. Without labels of both
    classes the fixed rules decide alone and quality is null. Null texts have no words; every input row gives one row.
    """
    classifier = train(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = _judged(batch, classifier, hashes, keep_from)
            rows = [{"doc_id": i} | row for i, row in zip(batch["doc_id"].to_pylist(), rows, strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(judge, from_arrow_schema(SCHEMA))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows that ``quality_rules`` keeps, with all their columns."""
    classifier = train(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            yield batch.filter(pa.array([row["kept"] for row in _judged(batch, classifier, hashes, keep_from)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
