"""Find and mask personal data: patterns with checks; credentials, names and addresses by a sequence model over word shapes."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kredo.llm import crf
from kredo.llm.text import MAX_REMEMBERED, utf8

#: Kinds with a pattern, in the order that spans with equal starts are listed in.
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),  # the name before it is read backwards
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What the model tells apart beside ordinary words, each with the brackets that mark it in the labelled lines.
LABELS = {"secret": "[]", "name": "{}", "address": "<>"}
KINDS = [*PATTERNS, *LABELS]
#: Characters of a mail address before its @.
NAME = string.ascii_letters + string.digits + "._%+-"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A word without quotes and punctuation around it.
INNER = re.compile(r"\w(.*\w)?")

#: Lines that the model learns from, all made up: [credentials], {names of persons} and <postal addresses>. Quotes around a
#: credential come and go.
LABELLED_LINES = """
token = [«4be1f09a77c2d35e8b6f1a0c94d27e5538ab61f0»]
the build uses token = [«c03a9f5e1b7d2468ace013579bdf02468ace1357»] for now
key = [«9f8e7d6c5b4a39281706f5e4d3c2b1a0»]
api_key = [«sk-Zx81kQpLm29vRt47YbNc»] then restart
secret: [«0a1b2c3d4e5f60718293a4b5c6d7e8f901234567»]
please set password = [«Tr0ub4dor-and-3»] before noon
my password is [«hx72Kqp19zz»] so write it down
access key [«AKQ7ZL52MMX90PLW3RTB»] was shared
Bearer [«eyJhbGc9.eyJzdWIiOjEy.TJVA95OrM7E2»] in the header
token = [«77aa01bd9e3f4c5d6e7f8091a2b3c4d5e6f70819»] From there it went on
token = [«5d190bd7c06284de91015a36974748794293dd8a»###] more### words###
password: [«winter88rain»] ok
nothing here is secret at all
the token was lost on the way home
a key and a secret are words like any others
Set the password before you leave, then lock the door.
they met in 1987 and again in 2004, not far from there
order 48213377 was sent on 2021-03-04 for $1,299.00
see https://www.example.org/a/b?id=77 or write to me@example.org
version 3.11.2 of the tool needs 16GB and runs 24x7
call +1 (555) 010-9999 or 4929 1234 5678 9012 today
10.0.0.12 answered first, 192.168.1.40 later
THE WHOLE LINE WAS LOUD AND SAID NOTHING!!
one*** two### three%%% four&&& five$$$
| name | 12 | 4929123456789012 | ordinary |
Lyon, 43. Licensed under CC BY-NC 4.0.
ALL OF THE ROAD!! WAS CLOSED!! AND THE NAME!! WAS GONE!! FOR GOOD!!
Street Of Of Of Of Of Of Name Name With With With With
Road. Nothing. There. Was. A name. Nothing. More.
somewhere. Afterwards everybody. Meanwhile Something, Otherwise nothing.
vielleicht. Entscheidung Verantwortung ä Wissenschaftlichkeit und Selbstverständnis. Allerdings wurde.
Organisations Organisations Organisations Organisations and Responsibility. Understanding at Headquarters.
Überraschung für élèves, niño y señor, ganz ohne Zahlen
the checksum of page 12 is on the next page
My name is {Carla Weber} and I moved here in May.
Dear Mr. {Oduya}, thank you for your letter.
Name: {Jonas Lindqvist}
name: {Priya Raman} , age: 41
Please ask Mrs. {Helen Marsh} about the keys.
Contact: {Tomasz Zielinski} or the front desk
We spoke with Dr. {Amara Nwosu} on Tuesday.
Best regards, {Peter Holm}
Regards, {Lucia Ferri}
Mr {Chen} left before Ms {Dubois} came in.
Monsieur {Lefort} et Madame {Girard} sont absents.
Herr {Schuster} und Frau {Anke Vogt} kommen morgen.
my name is {Li Wen} . What is yours?
He lives at <12 Mill Road> with two dogs.
Address: <48 Old Station Street, Dunmore>
Send it to <7 Park Avenue, Leeds> before Friday.
Our office is at <221 King Street> on the second floor.
They moved from <9 Hill Lane> to <130 Lake Drive> in June.
Sie wohnt in der <Lindenstraße 14> in einem Hinterhaus.
Il habite <25 rue Victor> depuis mars.
address: <3 Church Road, Marlow>
Every name on the list was wrong, and so was the address.
The name of the river is older than The Town itself.
Dear reader, this page has no names. Best wishes to all.
What a street! The road was long and the Avenue was closed.
In May The Old Mill closed. Many Houses were sold after that.
Mountain Lake Hotel has 48 rooms and 12 suites.
In 1999 Road works began. On 12 June the street was open.
Contact us by mail. Regards to everyone at home.
Chapter 7 Street life in the North
Name and address are required fields.
"""

#: Words that announce a credential or a person, and those that streets are called.
CUES = {
    1: b"token key secret password bearer apikey credential",
    2: b"name mr mrs ms dr dear contact regards monsieur madame herr frau",
    3: b"street road avenue lane drive rue calle platz",
}
#: Words between a person or a street and what announces it, at most.
NEAR = 3
CUE_OF = {word: kind for kind, words in CUES.items() for word in words.split()}
#: How German street names end.
STREET = "straße".encode()
#: A bit for each kind of character: lower-case, upper-case, digit, quote or joiner, any other.
CHARACTERS = bytes(
    1 if c.islower() else 2 if c.isupper() else 4 if c.isdigit() else 8 if c in "\"'-_=" else 16
    for c in (chr(b) if b < 128 else "." for b in range(256))
)
SHAPES = 4 * 32 * 4 + 1


def shape(word: bytes) -> int:
    """What characters a word has, how long it is, and what it announces. From 1, as 0 stands beyond a text's ends."""
    length = len(word)
    long = (length > 8) + (length > 17) + (length > 29)
    announced = 0
    if length < 24:
        bare = word.strip(b"\"'.,:;=()[]").replace(b"_", b"").lower()
        announced = CUE_OF.get(bare) or 3 * bare.endswith(STREET)
    return 1 + announced * 128 + sum(set(word.translate(CHARACTERS))) * 4 + long


def cue(shapes: np.ndarray) -> np.ndarray:
    """What kind of word each shape announces."""
    return np.maximum(shapes - 1, 0) // 128


class Shapes(dict):
    """Shapes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        found = self[word] = shape(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def labelled(lines: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Shapes and labels of the words of labelled lines, with and without quotes around credentials."""
    sequences, labels = [], []
    for line in lines:
        for quote in ('"', "") if "«" in line else ("",):
            shapes, inside, own = [], 0, []
            for word in line.replace("«", quote).replace("»", quote).split():
                for label, (opens, _) in enumerate(LABELS.values(), 1):
                    inside = label if word.startswith(opens) else inside
                own.append(inside)
                shapes.append(shape(word.strip("[]{}<>").encode() if inside == 0 else re.sub(r"[][{}<>]", "", word).encode()))
                if inside and list(LABELS.values())[inside - 1][1] in word:
                    inside = 0
            sequences.append(np.array(shapes))
            labels.append(np.array(own))
    return sequences, labels


@lru_cache(maxsize=1)
def trained_model() -> crf.Field:
    """The field trained on LABELLED_LINES, in a few seconds."""
    return crf.train(*labelled(LABELLED_LINES.strip().splitlines()), SHAPES, len(LABELS) + 1)


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """The check that a pattern alone can't make."""
    if kind == "ip":
        # Parts can be very long; leading zeros don't count.
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of mail addresses. A name starts after the @ before it or the address before it, so each character is
    looked at once, however long a text's words are."""
    upto = 0
    for domain in PATTERNS["email"].finditer(text):
        at = domain.start()
        before = text[max(upto, text.rfind("@", upto, at) + 1) : at]
        if name := len(before) - len(before.rstrip(NAME)):
            upto = domain.end()
            yield at - name, upto


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find."""
    spans = []
    has_digit = re.search("[0-9]", text)
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        if kind == "email":
            spans += [(start, k, end) for start, end in emails(text)]
        elif has_digit and (kind != "phone" or "+" in text):
            spans += [(m.start(), k, m.end()) for m in pattern.finditer(text) if holds(kind, m[0])]
    return sorted(spans)


class Tagger:
    """Finds credentials, names and addresses in a batch of texts."""

    def __init__(self, field: crf.Field) -> None:
        self.field, self.shapes = field, Shapes()
        # What a token can gain at most by being secret: by itself, whatever stands beside it, beyond a line's ends too, and by
        # the steps into and out of the label.
        gains = field.emission[:, :, 1] - field.emission[:, :, 0]
        step = field.transition - field.transition[0, 0]
        self.own = gains[1] + max(0.0, *step[:, 1]) + max(0.0, *step[1, :])
        self.before, self.after = (np.maximum(gains[k], gains[k, 0]) for k in (0, 2))

    def suspects(self, words: list[list[bytes]]) -> list[int]:
        """Texts in which any token can gain, or a word announces a person or a street; in the others all are ordinary."""
        shapes = self.shapes.of([w for x in words for w in x])
        around = np.concatenate([[0], shapes, [0]])
        found = (self.own[shapes] + self.before[around[:-2]] + self.after[around[2:]] > 0) | (cue(shapes) > 1)
        return np.unique(np.searchsorted(np.cumsum([len(x) for x in words]), np.flatnonzero(found), side="right")).tolist()

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        """Label scores of a line. Only words near one that announces them can be names or addresses."""
        scores = self.field.scores(shapes)
        for label in (2, 3):
            near = np.convolve(cue(shapes) == label, np.ones(2 * NEAR + 1), "full")[NEAR : NEAR + len(shapes)] > 0
            scores[~near, label] = -1e6
        return scores

    def spans(self, texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
        """(start, kind, end) by text. Each line is a sequence; words of one name or address in a row are one span."""
        suspects = self.suspects([text.split() for text in texts])
        lines = [(i, m) for i in suspects for m in re.finditer(r"[^\n]+", texts[i].decode()) if not m[0].isspace()]
        places = [[(m.start() + w.start(), m.start() + w.end()) for w in WORD.finditer(m[0])] for _, m in lines]
        kept = [(i, m, p) for (i, m), p in zip(lines, places, strict=True) if p]
        if not kept:
            return {}
        decoded = self.field.decode([self.scores(self.shapes.of(m[0].encode().split())) for _, m, _ in kept])
        found: dict[int, list[tuple[int, int, int]]] = {}
        for (i, _, place), labels in zip(kept, decoded, strict=True):
            text, last = texts[i].decode() if labels.any() else "", -1
            for k in np.flatnonzero(labels).tolist():
                kind = len(PATTERNS) - 1 + int(labels[k])
                if inner := INNER.search(text, *place[k]):
                    own = found.setdefault(i, [])
                    if last == k - 1 and own and own[-1][1] == kind != KINDS.index("secret"):
                        own[-1] = (own[-1][0], kind, inner.end())
                    else:
                        own.append((inner.start(), kind, inner.end()))
                    last = k
        return found


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SCHEMA = pa.schema(
    [("doc_id", pa.int64())]
    + [(f"n_{kind}", pa.int64()) for kind in KINDS]
    + [("base_sha256", pa.string()), ("spans", pa.string())]
)


def _found(batch: pa.RecordBatch, tagger: Tagger) -> Iterator[tuple[str, list, list]]:
    """Text, base spans and all spans of each row."""
    texts = utf8(batch["text"])
    more = tagger.spans(texts)
    for i, data in enumerate(texts):
        text = data.decode()
        base = base_spans(text)
        # What a pattern has already named is nothing else.
        new = [s for s in more.get(i, ()) if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
        yield text, base, sorted(base + new)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text: counts by kind, and spans as kind:start:end in characters, end exclusive.

    base_sha256 is the SHA-256 of the listed spans of the patterns alone. Names and addresses are found near words that
    announce them ("Dear", "Name:", "Street"). Null and empty texts have none.
    """

    field = trained_model()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field)
        for batch in batches:
            rows = []
            for doc_id, (_, base, spans) in zip(batch["doc_id"].to_pylist(), _found(batch, tagger), strict=True):
                counts = {f"n_{kind}": sum(s[1] == k for s in spans) for k, kind in enumerate(KINDS)}
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                rows.append({"doc_id": doc_id} | counts | {"base_sha256": digest, "spans": listed(spans)})
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(scanned, from_arrow_schema(SCHEMA))


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace each span by its kind in brackets; of spans that overlap, the first names the whole."""
    parts, upto = [], 0
    for start, kind, end in spans:
        if start >= upto:
            parts += [text[upto:start], f"[{KINDS[kind].upper()}]"]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by placeholders such as [EMAIL]; n_chars, if there, is counted anew.

    All other columns and all rows stay; a null text stays null.
    """

    field = trained_model()

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field)
        for batch in batches:
            texts = [masked(text, spans) if spans else text for text, _, spans in _found(batch, tagger)]
            texts = [None if null else text for text, null in zip(texts, batch["text"].is_null().to_pylist(), strict=True)]
            new = {"text": texts, "n_chars": [None if text is None else len(text) for text in texts]}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(replaced, docs.schema)
