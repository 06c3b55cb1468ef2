import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from kredo.llm import divergence, jobs, manifest, token_counts
from kredo.llm.transducer import Transducer

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def corpus(n, seed=1):
    """Made-up rows with nulls, repeated rows, empty texts and columns named like internal ones."""
    draw = random.Random(seed)
    rows = [
        (i, draw.choice(["web", "books", "é", None]), draw.choice(["en"] * 5 + ["de", "", None]), draw.choice([None, i]), " ".join(draw.choices("Ab aB b c1d é x;y Éa".split(" "), k=draw.randint(0, 9))), "t", 1)
        for i in range(n)
    ]
    if n > 2:
        rows += [rows[0], (None, None, None, None, None, None, None), (None, "a", "lone", 2**63 - 1, "", None, 0), rows[2], (2**60 + 1, "web", "en", 1, "b" * 50_000, "", 2)]
    return rows


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, source, lang, n_chars, text = row[:5]
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and each node's siblings as (left, right) by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 2 * 2 : i // 2 * 2 + 2]
            way.append((run[: i % 2], run[i % 2 + 1 :]))
        nodes, at = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


def expected_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    if not rows:
        return []
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        own = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *climb([leaf(r) for r in own])
    root, above = climb([trees[lang][1] for lang in order])
    found = []
    for lang, onward in zip(order, above):
        own, subroot, ways = trees[lang]
        for row, way in zip(own, ways):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf(row, 1 if tampered else 0)
            for left, right in way + onward:
                node = h(*left, node, *right)
            proof = h(*(s for left, right in way + onward for s in left + right))
            found.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize(("n", "levels"), [(0, 12), (1, 12), (60, 12), (61, 2), (170, 1)])
def test_manifest_matches_brute_force(spark, tmp_path, monkeypatch, n, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = corpus(n)
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected_manifest(rows), key=repr)


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_whole_encodings(spark, tokenizer_dir, file):
    import sentencepiece
    import tokenizers

    path, draw = os.path.join(tokenizer_dir, file), random.Random(3)
    parts = ["über", "a", "it's", "12", "\n", "  ", "\t", " ", "\x1c", "x1", "<|endoftext|>", "日本語", "!?", "'", "\r\n", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)] + [None, "", " ", "word " * 4000]
    if file.endswith(".model"):
        whole = lambda text, model=sentencepiece.SentencePieceProcessor(model_file=path): len(model.encode(text))
    else:
        whole = lambda text, model=tokenizers.Tokenizer.from_file(path): len(model.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, path, limit=40).collect()}
    for i, text in enumerate(texts):
        n = whole(text or "")
        assert found[i] == (len((text or "").encode()), n, n > 40), text
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
    # Pieces and batches far smaller than usual.
    count, cut = token_counts.counter(path)
    assert cut == (file == "byte_bpe_50k.json")
    known = [text or "" for text in texts]
    assert token_counts.lengths(known, count, 3 if cut else None, 50) == [whole(text) for text in known]


@pytest.mark.parametrize("known_words", [5, 1000])
def test_words_that_come_again_are_not_encoded_again(tokenizer_dir, monkeypatch, known_words):
    import tokenizers

    monkeypatch.setattr(token_counts, "KNOWN_WORDS", known_words)
    tokenizer, draw, encoded = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), random.Random(4), []

    def whole(texts):
        encoded.extend(texts)
        return [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]

    # Made-up texts with white space of all kinds, beside which words must not always be cut.
    parts = [" ", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "a", "Bc", "it's", "'", "12", "x1", ".", ",", "!?", "é", "日本", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(2000)]
    count = token_counts.by_word(whole)
    assert token_counts.lengths(texts, count, 1000, 4000) == whole(texts)
    texts = ["the same few words, again and again. " * 50] * 40
    expected = whole(texts)
    encoded.clear()
    assert token_counts.lengths(texts, count, 1000) == expected
    assert len(encoded) < 20


def expected_divergence(rows, least, top):
    texts = [(r[2] or "", r[1] or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[4] or ""))) for r in rows]
    found = []
    for lang in {x[0] for x in texts}:
        own = [x for x in texts if x[0] == lang]
        documents = Counter(t for x in own for t in set(x[2]))
        kept = {t for t, n in documents.items() if n >= least}
        counts = {source: Counter(t for x in own if x[1] == source for t in x[2] if t in kept) for source in {x[1] for x in own}}
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        apart = lambda p, q: (p - q) ** 2 // q
        whole = sum(counts.values(), Counter())
        for source, c in counts.items():
            pairs = [(-sum(apart(share(c, t), share(d, t)) for t in kept), other.encode()) for other, d in counts.items() if other != source]
            terms = [(-apart(share(c, t), share(whole, t)), t.encode()) for t in c if share(c, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return found


@pytest.mark.parametrize(("n", "least", "pass_bytes"), [(0, 3, 1), (1, 3, 1), (200, 3, 32 << 20), (200, 1, 1)])
def test_source_divergence_matches_brute_force(spark, monkeypatch, n, least, pass_bytes):
    # Small parts, so that sections, slices and passes meet.
    for name, value in (("SECTION_BITS", 1), ("SLICE_BITS", 1), ("PASS_BYTES", pass_bytes)):
        monkeypatch.setattr(divergence, name, value)
    rows = corpus(n, 4)
    found = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(4), least, 3).collect()
    assert sorted(map(tuple, found)) == sorted(expected_divergence(rows, least, 3))


def test_shares_are_exact():
    draw = random.Random(1)
    import numpy as np

    for _ in range(200):
        whole = draw.randint(1, 9 * 10**15)
        part = draw.randint(0, whole)
        assert int(divergence.billionths(np.int64(part), np.int64(whole))) == 10**9 * part // whole


def test_transducer_gives_ordinals():
    draw = random.Random(1)
    for n in (0, 1, 5, 2000):
        strings = sorted({"".join(draw.choices("abcé", k=draw.randint(0, 7))).encode() for _ in range(n)})
        built = Transducer.of(strings)
        for string in strings + ["".join(draw.choices("abcéd", k=draw.randint(0, 8))).encode() for _ in range(500)]:
            assert built.ordinal(string) == (strings.index(string) if string in strings else -1)
