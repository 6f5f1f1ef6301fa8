"""Sample subword segmentations of a SentencePiece vocabulary.

Training on several segmentations of the same text makes a model robust.  The
pieces that fit a text form a lattice; a segmentation is a path through it, as
likely as the product of its pieces' weights.  Forward filtering sums the
weight of all paths to every place, backward sampling then draws a path from
the end.  Draws come from a hash of the row's key, so a row gives the same
pieces in any run and on any executor.

No piece goes on past a blank or line feed after another character, so the
lattice falls into chunks (a word with the blanks before it) that are sampled
apart.  Forward sums are computed once for each distinct chunk of a batch.

Blanks stand for themselves; the vocabulary's blank mark, and any character it
lacks, is spelt in byte pieces.  So decoding gives back the exact text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from roadsense.llm.arrow_text import U, mix

#: The vocabulary's mark for a blank.
MARK = "▁"
CHUNK = re.compile(rb" +[^ \n]*|[^ \n]+|\n")
#: Bytes of text sampled at a time (a longer text is taken alone).
SLICE = 1 << 20
#: Log weight of a byte piece: taken only where no other piece fits.
BYTE_WEIGHT = -60.0


def read_pieces(model_file: str) -> list[bytes | None]:
    """The pieces of a SentencePiece model with byte fallback, by id: their
    UTF-8 bytes, or null for control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces: list[bytes | None] = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(None)
        else:
            pieces.append(piece.replace(MARK, " ").encode())
    if len({p for p in pieces if p is not None and len(p) == 1}) < 256:
        raise ValueError("the vocabulary lacks byte pieces")
    if any(CHUNK.fullmatch(p) is None for p in pieces if p):
        raise ValueError("a piece goes on past a blank or line feed")
    return pieces


class Lattice:
    """Looks up pieces in byte strings and samples paths."""

    def __init__(self, pieces: tuple[bytes | None, ...], temperature: float):
        # Pieces stand by falling frequency, so that of the r-th is about 1/r.
        nodes: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        weights = {}
        for i, piece in enumerate(pieces):
            if piece is None:
                continue
            node = 0
            for byte in piece:
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            # Byte pieces stand before any character's own piece.
            spells_byte = len(piece) == 1 and node not in ends
            weight = BYTE_WEIGHT if spells_byte else -np.log(i + 1.0)
            if node not in ends or weight > weights[node]:
                ends[node], weights[node] = i, weight
        self.next = np.zeros((len(nodes) + 1, 256), np.int32)
        for (node, byte), to in nodes.items():
            self.next[node, byte] = to
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.weight = np.zeros(len(nodes) + 1)
        self.weight[list(ends)] = np.array([weights[n] for n in ends]) / temperature

    def edges(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length and trie node of every piece in ``data``; ``end`` has
        for each byte where its chunk ends."""
        at, node, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
        length = 0
        while len(at):
            node = self.next[node, data[at + length]]
            length += 1
            hit = self.piece[node] >= 0
            found.append((at[hit], np.full(int(hit.sum()), length), node[hit]))
            going = (node > 0) & (at + length < end[at])
            at, node = at[going], node[going]
        return tuple(np.concatenate(x) for x in zip(*found))

    def sample(self, chunks: list[bytes], uses: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces for each use (an index into the distinct ``chunks``), one use
        after another, and how many each one has."""
        data = np.frombuffer(b"".join(chunks), np.uint8)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        lasts = np.cumsum(sizes)
        begin, length, node = self.edges(data, np.repeat(lasts, sizes))
        # Forward: places are numbered with one more for each chunk, its end.
        chunk = np.repeat(np.arange(len(chunks)), sizes)[begin]
        start, stop = begin + chunk, begin + chunk + length
        place = begin - (lasts - sizes)[chunk]  # within the chunk
        order = np.lexsort((length, place))
        groups = np.flatnonzero(np.diff(place[order] * 4096 + length[order], prepend=-1))
        total = np.full(len(data) + len(chunks), -np.inf)
        total[lasts - sizes + np.arange(len(chunks))] = 0
        weight = self.weight[node]
        for group in np.split(order, groups[1:]):  # one start and length: distinct stops
            total[stop[group]] = np.logaddexp(total[stop[group]], total[start[group]] + weight[group])
        # Backward: edges by stop, with their summed chances there.
        order = np.argsort(stop, kind="stable")
        start, stop, node = start[order], stop[order], node[order]
        chance = np.exp(total[start] + weight[order] - total[stop])
        summed = np.cumsum(chance)
        firsts = np.searchsorted(stop, np.arange(len(total) + 1))
        before = np.concatenate([[0], summed])[firsts]
        by_chunk = np.argsort(uses, kind="stable")
        live, here = by_chunk, (lasts + np.arange(len(chunks)))[uses[by_chunk]]
        first = (lasts - sizes + np.arange(len(chunks)))[uses]
        steps, counts = [], np.zeros(len(uses), np.int64)
        while len(live):
            draw = (mix(seeds[live] + counts[live].astype(U)) >> U(11)) / float(1 << 53)
            edge = np.searchsorted(summed, before[here] + draw * (before[here + 1] - before[here]), "right")
            edge = np.clip(edge, firsts[here], firsts[here + 1] - 1)
            steps.append((live, self.piece[node[edge]]))
            counts[live] += 1
            here = start[edge]
            going = here > first[live]
            live, here = live[going], here[going]
        tail = np.cumsum(counts)
        out = np.zeros(int(counts.sum()), np.int32)
        for step, (live, piece) in enumerate(steps):
            out[tail[live] - 1 - step] = piece
        return out, counts


@cache
def _lattice(pieces: tuple[bytes | None, ...], temperature: float) -> Lattice:
    return Lattice(pieces, temperature)


def _sampled(texts: list[bytes], keys: np.ndarray, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    known: dict[bytes, int] = {}
    uses, per_text = [], []
    for text in texts:
        # As SentencePiece does, a text that isn't empty gets a blank in front.
        found = CHUNK.findall(b" " + text) if text else []
        uses += [known.setdefault(c, len(known)) for c in found]
        per_text.append(len(found))
    if not uses:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    number = np.concatenate([np.arange(n) for n in per_text]).astype(U)
    seeds = mix(np.repeat(keys, per_text) + (number << U(20)))
    pieces, counts = lattice.sample(list(known), np.array(uses), seeds)
    ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(per_text)]
    return pieces, np.diff(ends, prepend=0)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    held, size, start = [], 0, 0
    for i, text in enumerate(texts):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= SLICE:
            yield start, held
            held, size, start = [], 0, i + 1
    if held:
        yield start, held


def sampled_pieces(text: Column, key: Column, pieces: list[bytes | None],
                   temperature: float = 1.0) -> Column:
    """Array of piece ids of a segmentation drawn for ``text``.

    ``key`` is a long that seeds the draw.  A higher temperature evens out the
    chances.  A null or empty text has no pieces.
    """
    vocabulary = tuple(pieces)

    @F.arrow_udf(ArrayType(IntegerType()))
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _as_lists([found for _, *found in _drawn(texts, keys, _lattice(vocabulary, temperature))])
    return sample(text, key)


def checked_pieces(text: Column, key: Column, pieces: list[bytes | None], temperature: float = 1.0) -> Column:
    """Struct of ``pieces``, as :func:`sampled_pieces` draws them, and
    ``lossless``, whether they spell the text."""
    vocabulary = tuple(pieces)

    @F.arrow_udf(StructType([StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())]))
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        parts, lossless = [], []
        for part, ids, counts in _drawn(texts, keys, _lattice(vocabulary, temperature)):
            spelt = [vocabulary[i] or b"" for i in ids.tolist()]
            ends = np.cumsum(counts).tolist()
            lossless += [b"".join(spelt[start:end])[1:] == text for text, start, end in zip(part, [0, *ends], ends)]
            parts.append((ids, counts))
        return pa.StructArray.from_arrays([_as_lists(parts), pa.array(lossless, pa.bool_())], ["pieces", "lossless"])
    return sample(text, key)


def _drawn(texts: pa.Array, keys: pa.Array, lattice: Lattice) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Slices of texts with their pieces and how many each text has."""
    keys = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(U)
    for at, part in _slices(texts):
        yield part, *_sampled(part, keys[at:at + len(part)], lattice)


def _as_lists(parts: list) -> pa.Array:
    counts = np.concatenate([[0], *(n for _, n in parts)])
    flat = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
    return pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), flat)


def decoded(ids: Column, pieces: list[bytes | None]) -> Column:
    """The text that an array of piece ids spells; control pieces spell nothing."""
    vocabulary = [p or b"" for p in pieces]

    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        # The blank that encoding put in front goes.
        return pa.array([b"".join(map(vocabulary.__getitem__, row.as_py() or ()))[1:].decode("utf-8", "replace")
                         for row in rows], pa.string())
    return decode(ids)
