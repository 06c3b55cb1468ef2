"""Words and fingerprints of text columns, shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: Words remembered by a WordHashes table before it starts anew; bounds its memory to about 100 MB.
MAX_REMEMBERED = 600_000


class WordHashes(dict):
    """64-bit fingerprints of words, remembered while a task meets the same words again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Longer words, in bytes, are not hashed together with all others but one by one.
LONG_WORD = 64
IN_WORDS = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Keeps the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit fingerprints of the words of all texts in a row, and each text's number of words.

    Numpy reads all words at once, eight bytes a step, which is many times faster than a look-up for each word.
    """
    # The spaces around the texts let every word have both ends, and eight bytes to read from its last.
    joined = b" " + b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    inside = IN_WORDS[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = sizes.astype(np.uint64)
    for done in range(0, LONG_WORD, 8):
        rest = np.flatnonzero(sizes > done)
        read = eight[starts[rest] + done] & FIRST_BYTES[np.minimum(sizes[rest] - done, 8)]
        found[rest] = mixed(mixed(found[rest]) + read)
    for k in np.flatnonzero(sizes > LONG_WORD):
        found[k] = xxhash.xxh3_64_intdigest(joined[starts[k] : starts[k] + sizes[k]])
    ends = np.cumsum([len(text) + 1 for text in texts])
    return mixed(found), np.diff(np.searchsorted(starts, ends, "right"), prepend=0)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a text column; null texts are empty.

    ``bytes.split()`` on them gives words separated by space and the ASCII controls 9 to 13, and
    ``bytes.lower()`` changes A-Z only.
    """
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used as a random choice."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))
