"""Find licence notices and identifier tags in texts, and judge how far they restrict reuse."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm.text import utf8

#: Phrases whose places are counted, and the labels they stand for.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notices that give a label.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}

#: How far a licence restricts reuse, from 0 (not at all) to 1 (no reuse): by label, and for the other families of the public
#: identifier list by their identifiers without version.
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit-0": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "apache": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "bsl": 0.1,
    "ncsa": 0.1,
    "postgresql": 0.1,
    "psf": 0.1,
    "x11": 0.1,
    "ms-pl": 0.2,
    "artistic": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.4,
    "epl": 0.4,
    "cddl": 0.4,
    "ms-rl": 0.4,
    "eupl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "osl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    "cc-by-nc-sa": 0.8,
    "cc-by-nc-nd": 0.9,
    "sspl": 0.8,
    "busl": 0.9,
    "reserved": 1.0,
}
#: For identifiers of licences that the table lacks.
UNKNOWN_RESTRICTION = 0.5

#: The words of an identifier tag, and what may follow the tag up to the end of its line.
TAG = "spdx license identifier"
TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]+)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
#: What may follow a licence's name in its identifier.
VERSION = re.compile(r"(?:-v?[0-9]+(?:\.[0-9]+)*)?(?:-only|-or-later|\+)?$")
#: Identifiers that name one licence of a family.
BSD = re.compile(r"0bsd|bsd-[0-9]-clause(?:-.*)?")

#: Keeps digits, lower-case letters and all beyond ASCII; other characters separate words.
SEPARATE = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))

SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | BASE_PHRASES).items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.add_word(f" {TAG} ", (len(TAG) + 1, None, False))
    found.make_automaton()
    return found


def label_of(identifier: str) -> str:
    """The label of an identifier such as gpl-3.0-or-later: its name without version. An unknown one is its own label."""
    if BSD.fullmatch(identifier):
        return "bsd"
    name = identifier if identifier in RESTRICTION else VERSION.sub("", identifier)
    return name if name in RESTRICTION else identifier


def expression_in(line: str) -> str:
    """The licence expression that a line begins with: up to what can't go on with it, such as a comment's end or prose."""
    tokens, at, depth = [], 0, 0
    while token := TOKEN.match(line, at):
        word, joins = token[1], token[1] in PRECEDENCE or token[1] == ")"
        if joins == (not tokens or tokens[-1] in PRECEDENCE or tokens[-1] == "("):
            break
        if word == ")" and not depth:
            break
        depth += (word == "(") - (word == ")")
        tokens.append(word)
        at = token.end()
    return " ".join(tokens)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and restriction of an expression such as ``(mit or gpl-2.0) and cc-by-4.0``; None if it is malformed.

    Both sides of an ``and`` bind, an ``or`` leaves the freer side to choose, and an exception added by ``with`` takes
    back half of a licence's restriction.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, a / 2))
        else:
            values.append((left | right, max(a, b) if operator == "and" else min(a, b)))

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        if (token in PRECEDENCE or token == ")") == operand_next:
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            label = label_of(token)
            values.append(({label}, RESTRICTION.get(label, UNKNOWN_RESTRICTION)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def scan(text: bytes, notices: ahocorasick.Automaton) -> dict:
    text = text.lower()
    words = text.translate(SEPARATE).split()
    joined = b" %s " % b" ".join(words)
    starts, base, labels, restrictions, tagged = [], set(), set(), [0.0], False
    at = word = 0
    for end, (length, label, counted) in notices.iter(joined.decode("latin-1")):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        restrictions.append(RESTRICTION[label])
        if counted:
            # No base phrase lies inside another, so they start in the order that they end in.
            word += joined.count(b" ", at, end - length)
            at = end - length
            starts.append(word)
            base.add(label)
    for expression in TAGGED.findall(text) if tagged else ():
        if found := evaluate(expression_in(expression.decode())):
            labels |= found[0]
            restrictions.append(found[1])
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": max(restrictions),
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every text, and how far the strictest restricts reuse (0: no notice, or none that restricts).

    n_base counts the places of the base phrases, first_word and last_word are the first and last of them in words from
    0, null without any; base_labels are their labels, labels also those of other notices and of identifier tags. A tag
    with a malformed expression gives no label. Null and empty texts have no words and no labels.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = automaton()
        for batch in batches:
            rows = [{"doc_id": i} | scan(x, notices) for i, x in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(scanned, from_arrow_schema(SCHEMA))

