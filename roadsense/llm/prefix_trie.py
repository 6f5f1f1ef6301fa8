"""A trie of the turns that conversations begin with.

Conversations that begin alike share work, such as a model's cached state.  A
node of the trie is a distinct sequence of first turns.

The conversations are cut into shards, each with an index of vertical bitmaps:
for every position and turn, which conversations have that turn there.  Going
down depth first, a node's bitmap and the bitmap of a next turn give a child's;
bits that are set count its conversations.  Shards hold any conversations, so a
common first turn is no burden to one of them.  Nodes that several shards found
are added up, and sums over a subtree double their reach each time, so a thread
of a thousand turns takes ten rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage

#: Conversations to a shard, and turns after which it ends early.
SHARD, SHARD_TURNS = 4096, 1_000_000
#: Nodes passed on at a time.
BATCH = 20_000


class Shard:
    """Vertical bitmaps over some conversations, numbered from 0."""

    def __init__(self, turns: list[np.ndarray]):
        """``turns``: for each conversation its turns, as 16-byte keys."""
        self.turns = turns
        self.having: dict[tuple[int, bytes], int] = {}
        self.ended: dict[int, int] = {}
        members: dict[tuple[int, bytes], list[int]] = {}
        lengths: dict[int, list[int]] = {}
        for i, keys in enumerate(turns):
            lengths.setdefault(len(keys), []).append(i)
            for at, key in enumerate(keys):
                members.setdefault((at, key), []).append(i)
        for index, lists in ((self.having, members), (self.ended, lengths)):
            for key, ids in lists.items():
                index[key] = self._bitmap(ids)

    def _bitmap(self, ids: list[int]) -> int:
        if len(ids) == 1:
            return 1 << ids[0]
        bits = np.zeros((len(self.turns) + 7) // 8 * 8, np.uint8)
        bits[ids] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def nodes(self) -> Iterator[tuple[list[bytes], int, int]]:
        """Every node, parents first: the keys of the nodes from the root to it,
        the bitmap of its conversations, and that of those that end there.

        The list is one and the same, changed from node to node.
        """
        path: list[bytes] = []
        todo = [(0, b"", (1 << len(self.turns)) - 1)]
        while todo:
            depth, turn, inside = todo.pop()
            del path[depth:]
            path.append(blake2b(path[-1] + turn if path else b"", digest_size=16).digest())
            ended = inside & self.ended.get(depth, 0)
            yield path, inside, ended
            rest = inside & ~ended
            while rest:
                lowest = (rest & -rest).bit_length() - 1
                turn = self.turns[lowest][depth]
                child = rest & self.having[depth, turn]
                todo.append((depth + 1, turn, child))
                rest &= ~child


def _members(bits: int, size: int) -> np.ndarray:
    raw = np.frombuffer(bits.to_bytes((size + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]], list[np.ndarray]]]:
    """Ids, turn keys and turn sizes of the conversations of each shard."""
    ids, keys, sizes, held = [], [], [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            flat = batch.column(1)[i].values
            raw = np.stack([np.asarray(flat.field(k)) for k in (0, 1)], axis=1).tobytes()
            ids.append(batch.column(0)[i])
            keys.append([raw[at:at + 16] for at in range(0, len(raw), 16)])
            sizes.append(np.asarray(flat.field(2)))
            held += len(flat)
            if len(ids) == SHARD or held > SHARD_TURNS:
                yield pa.array([x.as_py() for x in ids], batch.column(0).type), keys, sizes
                ids, keys, sizes, held = [], [], [], 0
    if ids:
        yield pa.array([x.as_py() for x in ids], batch.column(0).type), keys, sizes


def shard_nodes(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """The nodes that each shard finds: ``ups`` (keys of the node itself and of
    its ancestors 1, 2, 4, 8... levels up), ``depth``, ``size`` (bytes of its last
    text), ``n`` conversations, the ``first`` id of them, and ``ends``, the ids of
    those that have no further turn, ascending."""
    kind = conversations.select(id_col).schema[0].dataType.simpleString()

    def turn(t):
        role, text = (F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
        return F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                        F.octet_length(text).cast("long").alias("size"))
    none = F.array().cast("array<struct<a:bigint,b:bigint,size:bigint>>")
    rows = conversations.select(F.col(id_col).alias("id"), F.coalesce(F.transform(turns_col, turn), none).alias("turns"))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_last("id"), F.xxhash64("turns")]
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(F.asc_nulls_last("id"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, sizes in _shards(batches):
            out: list[tuple] = []

            def passed_on(ids=ids):
                ups, depth, size, n, first, ends = zip(*out)
                cuts = np.cumsum([0, *map(len, ends)]).astype(np.int32)
                ended = ids.take(pa.array(np.concatenate(ends).astype(np.int64)))
                return pa.RecordBatch.from_arrays(
                    [pa.array(ups, pa.list_(pa.binary())), pa.array(depth, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(n, pa.int64()), ids.take(pa.array(first, pa.int64())), pa.ListArray.from_arrays(cuts, ended)],
                    ["ups", "depth", "size", "n", "first", "ends"])
            for path, inside, ended in Shard(keys).nodes():
                depth = len(path) - 1
                lowest = (inside & -inside).bit_length() - 1
                ups = [path[-1], *(path[-1 - (1 << k)] for k in range(depth.bit_length()))]
                out.append((ups, depth, int(sizes[lowest][depth - 1]) if depth else 0, inside.bit_count(), lowest,
                            _members(ended, len(ids)) if ended else ()))
                if len(out) == BATCH:
                    yield passed_on()
                    out = []
            if out:
                yield passed_on()
    return rows.mapInArrow(find, f"ups array<binary>, depth long, size long, n long, first {kind}, ends array<{kind}>")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations``, one row each, with ``turns``, an array of
    structs that have ``role`` and ``text``.

    The first result has a row for each node: ``node`` (its key), ``depth``,
    ``first`` (the smallest id of its conversations), ``parent`` (that of its
    parent's; the root has none), ``n_convs``, ``n_children``, and over the subtree
    ``n_leaves`` and ``saved``, the bytes of text that need no second processing.

    The second has the ids of the conversations that end at a node, in pieces:
    ``node`` and ``ends``, ascending; pieces of a node don't overlap and sort by
    their first id.

    A null role or text counts as empty and a null array as no turns.  Rows with
    one id count each; those without an id count, but are never the first.  An
    empty table has no nodes.
    """
    found = cut_lineage(shard_nodes(conversations, id_col, turns_col))
    ends = found.where(F.size("ends") > 0).select(F.col("ups")[0].alias("node"), "ends")
    nodes = found.groupBy("ups", "depth", "size").agg(F.sum("n").alias("n_convs"), F.min("first").alias("first"))
    nodes = cut_lineage(nodes.select(F.col("ups")[0].alias("node"), "ups", "depth", "first", "n_convs",
                                     ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    children = nodes.where("depth > 0").groupBy(F.col("ups")[1].alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    nodes = cut_lineage(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    # After k turns the sums cover 2**k levels, the node's own included.
    for k in range(int(deepest).bit_length()):
        below = (nodes.where(F.size("ups") > k + 1).groupBy(F.col("ups")[k + 1].alias("node"))
                 .agg(F.sum("saved").alias("more_saved"), F.sum("n_leaves").alias("more_leaves")))
        nodes = cut_lineage(nodes.join(below, "node", "left").select(
            "node", "ups", "depth", "first", "n_convs", "n_children",
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("up"), F.col("first").alias("parent"))
    nodes = nodes.join(parents, F.try_element_at("ups", F.lit(2)) == F.col("up"), "left")
    return nodes.select("node", "depth", "first", "parent", "n_convs", "n_children", "n_leaves", "saved"), ends
