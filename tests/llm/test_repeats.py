import hashlib
import random

import numpy as np
import pyarrow.compute as pc
import pytest

from kredo.llm import corpus_keys as ck
from kredo.llm.byte_dedup import remove_repeated_bytes
from kredo.llm.passage_dedup import remove_repeated_passages


def corpus(seed):
    """Made-up documents that copy whole texts and passages from each other."""
    draw = random.Random(seed)
    shared = [" ".join(draw.choices("abcdefgh", k=draw.randint(5, 40))) for _ in range(6)]
    rows = [(i, " ".join(draw.choice(shared) if draw.random() < 0.5 else " ".join(draw.choices("stuvwxyzéß", k=9)) for _ in range(draw.randint(0, 6)))) for i in range(60)]
    rows += [(100 + i, text) for i, text in rows[:8]]
    return [*rows, (None, rows[3][1]), (7, rows[9][1]), (200, None), (201, ""), (202, "a" * 90), (203, "ab " * 40), (204, " \n\t "), (205, "i" * 31), (206, "jk" * 18), (207, "lmn" * 14)]


@pytest.fixture(params=[None, 1, 2])
def many_blocks(request, monkeypatch):
    """One block, as for all small tables, or 21 of them that merge their keys in groups of two or four."""
    if request.param:
        monkeypatch.setattr(ck, "block_count", lambda *_: 21)
        monkeypatch.setattr(ck, "FAN_BITS", request.param)


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("seed", [1])
def test_passages_match_brute_force(spark, many_blocks, seed):
    rows, size = corpus(seed), 12
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            first[window] = min(first.get(window, float("inf")), order(i))
    expected = []
    for i, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < order(i) for j in range(size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i, len(words), len(gone), sha(kept.encode())))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_passages(docs, size, 5).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert any(x[2] for x in expected)


@pytest.mark.parametrize("seed", [2])
def test_bytes_match_brute_force(spark, many_blocks, seed):
    rows, size = corpus(seed), 30
    texts = [(i, (t or "").encode()) for i, t in rows]
    places = {}
    for _, text in texts:
        for k in range(len(text) - size + 1):
            places[text[k : k + size]] = places.get(text[k : k + size], 0) + 1
    expected = []
    for i, text in texts:
        gone = {k + j for k in range(len(text) - size + 1) if places[text[k : k + size]] > 1 for j in range(size)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        expected.append((i, len(text), len(gone), sum(k - 1 not in gone for k in gone), sha(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_bytes(docs, size, 11).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("unit", ["i", "jk", "lmn", "opqr12345"])
def test_strings_that_overlap_themselves(spark, unit):
    """Made-up texts of a repeated unit, from one byte over the window length to one and a half times as long."""
    size = 30
    for n in (size + len(unit), size + 12, 45):
        text = (unit * n)[:n]
        docs = spark.createDataFrame([(1, text), (2, "Nothing here stands anywhere else in these texts.")], "doc_id long, text string")
        found = {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs, size, 11).collect()}
        assert found == {1: n, 2: 0}


def test_rows_of_a_key_exchange_grow_with_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(ck, "FAN_BITS", 2)
    draw = np.random.default_rng(3)
    for blocks in (10, 20, 40):
        own = [np.unique(draw.integers(0, 300, 50).astype(np.uint64) * np.uint64(0x0123456789ABCDEF)) for _ in range(blocks)]
        rows = [r for b, keys in enumerate(own) for r in ck.slices(b, "k", ck.TOTAL, keys, np.ones(len(keys), np.int64), ck.range_bits(blocks))]
        assert len(rows) <= 4 * blocks
        keys = spark.createDataFrame([tuple(r.values()) for r in rows], ck.KEY_SCHEMA)
        found = ck.answered(keys, blocks).toArrow()
        everywhere, counts = np.unique(np.concatenate(own), return_counts=True)
        for b, keys in enumerate(own):
            answers = ck.answers_of(found.filter(pc.equal(found["block"], b)), "k")
            assert (answers == counts[np.searchsorted(everywhere, keys)]).all()
        sizes = found.filter(pc.equal(found["block"], ck.SIZES))["answer"].to_pylist()
        assert sum(int.from_bytes(x, "big") for x in sizes) == len(everywhere)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, block int")
    assert remove_repeated_passages(docs).count() == remove_repeated_bytes(docs).count() == 0
