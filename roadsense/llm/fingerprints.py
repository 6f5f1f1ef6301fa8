"""Fingerprints of texts that tell how much two of them have in common.

A fingerprint is the set of a text's shingle hashes below a fixed threshold, so
it grows with the text.  Thus a short text can be found inside a very long one,
and fingerprints of parts merge into that of the whole.  A short text would have
few hashes below the threshold; so the smallest LEAST ones always stay.  That
rule too holds for merged fingerprints.

A shingle is five words, without regard to the case of A-Z; a text of fewer words
has all of them as one shingle.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadsense.llm.arrow_text import U, shingles, text_slices, word_hashes

#: Words to a shingle.
WORDS = 5
#: Hashes have 32 bits; those below the threshold, one in 16, stay.
THRESHOLD = (1 << 32) // 16
#: Hashes that stay however large they are.
LEAST = 128

COMPARED = StructType([StructField(n, DoubleType()) for n in ("likeness", "first_in_second", "second_in_first")])


def _retained(hashes: np.ndarray) -> np.ndarray:
    """What stays of distinct ascending hashes."""
    return hashes[:max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def _written(hashes: np.ndarray) -> str:
    return b64encode(hashes.astype("<u4").tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint or ""), "<u4")


def _complete_below(hashes: np.ndarray) -> int:
    """Every hash of the text that is smaller is in its fingerprint."""
    if len(hashes) < LEAST:
        return 1 << 32
    return max(THRESHOLD, int(hashes[-1]) + 1)


def compared(a: np.ndarray, b: np.ndarray) -> tuple[float, float | None, float | None]:
    """Likeness of two fingerprints, and how much of each is in the other."""
    below = min(_complete_below(a), _complete_below(b))
    x, y = a[:np.searchsorted(a, below)], b[:np.searchsorted(b, below)]
    both = len(np.intersect1d(x, y, assume_unique=True))
    either = len(x) + len(y) - both

    def inside(seen, whole):
        return both / len(seen) if len(seen) else None if len(whole) else 1.0
    return both / either if either else float(len(a) == len(b)), inside(x, a), inside(y, b)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, as Base64.  Null, empty and blank texts
    have the empty one."""
    @F.arrow_udf(StringType())
    def make(texts: pa.Array) -> pa.Array:
        out = []
        for data, at in text_slices(texts):
            words, text_of = word_hashes(data, at)
            found, own = shingles(words, text_of, len(at) - 1, WORDS)
            found = found >> U(32)
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
            ends = np.searchsorted(own[new], np.arange(len(at)))
            out += [_written(_retained(found[new][i:j])) for i, j in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.string())
    # Counted as random, as the optimizer would repeat it for each use.
    return make.asNondeterministic()(text)


def comparison(first: Column, second: Column) -> Column:
    """Struct of ``likeness`` (shingles in both, of those in either),
    ``first_in_second`` and ``second_in_first`` (shingles of one that the other
    has too), estimated from two fingerprints; 0 to 1.

    A null fingerprint counts as that of an empty text, which is contained in
    any text and like an empty one.  Of a text of a few words none may have a hash
    that a long text's fingerprint would keep; whether it is contained there is
    unknown, thus null.
    """
    @F.arrow_udf(COMPARED)
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = [compared(_read(x), _read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.float64()) for k in range(3)], COMPARED.names)
    return compare(first, second)


def merged(fingerprints: Column) -> Column:
    """The fingerprint of all texts together, from an array of theirs."""
    @F.arrow_udf(StringType())
    def merge(rows: pa.Array) -> pa.Array:
        return pa.array([_written(_retained(np.unique(np.concatenate(
            [np.zeros(0, "<u4"), *map(_read, row or ())])))) for row in rows.to_pylist()], pa.string())
    return merge(fingerprints)
