"""Count the tokens of texts without keeping any of them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

#: Bytes of text encoded at a time.
BATCH_BYTES = 1 << 20
#: Longer texts are cut at the next safe boundary.
PIECE_CHARS = 1 << 16
#: Byte-level tokenizers split a text before they merge bytes, and never join what stands before and after these places.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n\t\r])|(?<=[A-Za-z])(?=[0-9.,;:!?])")
#: A word with the white space before it. It ends at a boundary; white space of rarer kinds has none beside it.
WORD = re.compile(r"[ \n\t\r]*[A-Za-z]+(?=[ \n\t\r.,;:!?])|[ \n\t\r]*[^ \n\t\r]+(?:(?<!\S)[ \n\t\r]+[^ \n\t\r]*)*|[ \n\t\r]+")
#: Words whose numbers of tokens a task remembers, and the longest of them.
KNOWN_WORDS = 1 << 19
KNOWN_CHARS = 32

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


def cuttable(settings: dict) -> bool:
    """Whether a tokenizer gives a text's tokens also for its pieces: it changes nothing before it splits, splits by the
    usual pattern, and has no special token that a boundary lies in or that takes the spaces beside it."""
    plain = settings["normalizer"] is None and settings["post_processor"] is None
    split = settings["pre_tokenizer"] or {}
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    return plain and usual and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or BOUNDARY.search(t["content"]) for t in settings["added_tokens"])


def pieces(text: str, size: int) -> Iterator[str]:
    """The text in pieces that end at the first boundary after ``size`` characters."""
    at = 0
    while len(text) - at > size and (cut := BOUNDARY.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def by_word(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """The same counts, but a word that comes again is not encoded again: most of a corpus is made of few words."""
    known: dict[str, int] = {}

    def counted(texts: list[str]) -> list[int]:
        split = [WORD.findall(text) for text in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, count(new), strict=True))
        totals = [sum(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(known) > KNOWN_WORDS or len(word) > KNOWN_CHARS:
                del known[word]
        return totals

    return counted


def counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their numbers of tokens, and whether it may get texts in pieces."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    # Spark runs as many tasks as there are cores, so each task encodes on one.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return (by_word(count), True) if cuttable(json.loads(tokenizer.to_str())) else (count, False)


def lengths(texts: list[str], count: Callable[[list[str]], list[int]], size: int | None, batch_bytes: int = BATCH_BYTES) -> list[int]:
    """Tokens of each text, encoded in batches of about equal bytes."""
    totals, batch, rows, held = [0] * len(texts), [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text, size) if size else (text,):
            batch.append(piece)
            rows.append(row)
            held += len(piece.encode())
            if held >= batch_bytes:
                for k, n in zip(rows, count(batch), strict=True):
                    totals[k] += n
                batch, rows, held = [], [], 0
    for k, n in zip(rows, count(batch), strict=True):
        totals[k] += n
    return totals


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every text.

    ``tokenizer`` is a tokenizers .json or a sentencepiece .model file and defaults to byte_bpe_50k.json in TOKENIZER_DIR. No
    tokens are added; a special token's string in a text is that token. Null and empty texts have none. Every row gives one
    row, also repeated ones, and other columns are not looked at.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, cut = counter(path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            tokens = lengths(texts, count, PIECE_CHARS if cut else None)
            values = [batch["doc_id"], [len(text.encode()) for text in texts], tokens, [n > limit for n in tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(values, SCHEMA.types, strict=True)], schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(counted, from_arrow_schema(SCHEMA))
