import math
import random
import zlib
from collections import Counter

import pytest

from kredo.llm import corpus_keys as ck
from kredo.llm.language_model import score_texts
from kredo.llm.text import word_hashes


def corpus():
    """Made-up texts in which some words often follow others."""
    draw = random.Random(3)
    follow = {w: draw.choices("abcdefghij", k=2) for w in "abcdefghij"}
    texts = []
    for _ in range(300):
        words = [draw.choice("abcdefghij")]
        for _ in range(draw.randint(0, 60)):
            words.append(draw.choice(follow.get(words[-1], "abc")) if draw.random() < 0.9 else draw.choice("abcdefghijABCXYZ"))
        texts.append(" ".join(words))
    return [*enumerate(texts), (None, "a b"), (1000, None), (1001, ""), (3, texts[3]), (1002, "never seen before")]


@pytest.mark.parametrize("blocks", [1, 7])
def test_counts_match_brute_force_and_model_beats_single_words(spark, monkeypatch, blocks):
    monkeypatch.setattr(ck, "block_count", lambda *_: blocks)
    monkeypatch.setattr(ck, "FAN_BITS", 2)
    rows = corpus()
    test = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(w for i, text in rows if not test[i] for w in tokens(text))
    total = sum(counts.values())
    expected = []
    for i, text in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(text))
        expected.append((i, test[i], len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), total, round(base, 6)))
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in found if r.doc_id is not None) == sorted(x for x in expected if x[0] is not None)
    assert len(found) == len(rows)
    assert all(r.score < 0 for r in found)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nearly_empty_tables(spark, rows):
    assert score_texts(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)


def test_words_have_equal_hashes_only_when_they_are_equal():
    draw = random.Random(5)
    # Made-up words of all lengths around the steps in which they are read, with bytes that are no white space.
    words = [bytes(draw.choices(b"ab\0\x1c\xc3", k=draw.choice([1, 2, 7, 8, 9, 16, 63, 64, 65, 130]))) for _ in range(4000)]
    texts = [b"", b" \t\r\n\v\f", b"", *(b" ".join(words[i : i + 9]) for i in range(0, len(words), 9)), b"\n tail \n", b""]
    split = [text.split() for text in texts]
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [len(x) for x in split]
    pairs = {*zip((w for x in split for w in x), hashes.tolist(), strict=True)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
