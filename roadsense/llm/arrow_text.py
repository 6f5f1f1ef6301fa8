"""Words and shingles of Arrow string columns as NumPy arrays.

Whole columns are hashed at once, straight from their UTF-8 bytes; no Python
string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text taken at a time (a longer text is taken alone).
SLICE = 1 << 20

U = np.uint64
#: An odd base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column as pairs of UTF-8 bytes and text boundaries (one more than
    there are texts), about SLICE bytes each; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + SLICE, "right")) - 1)
        yield data[at[start]:at[end]], at[start:end + 1] - at[start]
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@cache
def _byte_codes() -> np.ndarray:
    """A 64-bit code for each byte; A-Z have those of a-z, blanks have 0."""
    codes = mix(np.arange(1, 257, dtype=U) * U(_BASE))
    codes[65:91] = codes[97:123]
    codes[[32, 9, 10, 11, 12, 13]] = 0
    return codes


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.ones(1, U), np.cumprod(np.full(size, base, U))])
                 for base in (U(_BASE), U(_INVERSE)))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the text that it is in.

    A word is a run of bytes other than \\x20 and \\x09 to \\x0D; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, U), np.zeros(0, np.int64)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    codes = _byte_codes()[data]
    inside = codes != 0
    sums = np.concatenate([np.zeros(1, U), np.cumsum(codes * up[:len(data)])])
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # a text's end is a word's end
    begins[edge] |= inside[edge]
    ends[edge - 1] |= inside[edge - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(at, begin, "right") - 1


def shingles(words: np.ndarray, text: np.ndarray, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of every text, sorted, one text
    after another, with their texts' numbers.

    A text of fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    counts = np.bincount(text, minlength=texts)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    pad = np.concatenate([words, np.zeros(size, U)])
    n = len(words)
    total = np.zeros(n, U)
    for k in range(size):
        total += pad[k:n + k] * U(pow(_INVERSE, k + 1, 1 << 64))
    rest = (firsts + counts)[text] - np.arange(n)  # words from here to the text's end
    full = rest >= size
    own, value = text[full], mix(total[full])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        run = words[firsts[i]:firsts[i] + counts[i]]
        whole = sum(int(w) * pow(_INVERSE, k + 1, 1 << 64) for k, w in enumerate(run)) + len(run)
        own, value = np.append(own, i), np.append(value, mix(np.array([whole % (1 << 64)], U)))
    order = np.lexsort((value, own))
    own, value = own[order], value[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (value[1:] != value[:-1])
    return value[new], own[new]
