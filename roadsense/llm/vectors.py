"""Find near copies among embeddings with a flat proximity graph.

Vectors are dealt to clusters, each to its two nearest, and every cluster is
cut into shards that fit a task.  A shard links each vector to close ones in
different directions (robust pruning); the links that a vector gets in its
shards are united.  Every vector is then searched for in the clusters nearest
to it: from the medoids the search walks greedily towards it, then spreads
through all vectors in range.  Every hit's cosine is computed in double
precision, so no link is wrong; missed ones are measured on a sample by brute
force, and the search is widened until enough are found.  Every linked vector
counts alike there, and those with few links are judged apart from those with
many, so that a large group does not hide lost pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import cut_lineage
from roadsense.llm.components import components

#: Vectors to a cluster on average, and to a shard at most on average.
CLUSTER, SHARD = 500, 1000
#: Vectors that cluster centres are fitted on, and centres, at most.
SAMPLE, CENTRES = 20_000, 2_000
#: Links kept for a vector in a shard, and how much shorter a detour must be to drop one.
DEGREE, DETOUR = 24, 1.2
#: Medoids where a search starts, and how far below the threshold it still spreads.
STARTS, SLACK = 8, 0.05
#: Vectors with fewer links than this have few.
FEW = 10


def unit(vector: Column) -> Column:
    """``vector`` in double precision at length 1; null if it is null, zero or
    has a component that is null or not finite."""
    vector = vector.cast("array<double>")
    size = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))
    return F.when((size > 0) & (size < float("inf")), F.transform(vector, lambda x: x / size))


def _centres(rows: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors (k-means by cosine)."""
    draw = np.random.default_rng(0)
    centres = rows[draw.choice(len(rows), count, replace=False)]
    for _ in range(8):
        own = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _nearest(centres: np.ndarray, count: int):
    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        close = np.stack(vectors.to_numpy()) @ centres.T
        return pd.Series(list(np.argsort(-close, axis=1, kind="stable")[:, :count].astype(np.int32)))
    return nearest


def pruned_graph(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each row of ``x``: the closest first, without those that
    an earlier one is much closer to."""
    links = []
    wide = min(len(x) - 1, 3 * DEGREE)
    for begin in range(0, len(x), 512):
        close = x[begin:begin + 512] @ x.T
        close[np.arange(len(close)), np.arange(begin, begin + len(close))] = -2
        near = np.argpartition(-close, max(wide - 1, 0), axis=1)[:, :wide]
        for row, own in zip(near, close, strict=True):
            row = row[np.argsort(-own[row], kind="stable")]
            far = np.sqrt(np.maximum(2 - 2 * own[row], 0))
            between = np.sqrt(np.maximum(2 - 2 * (x[row] @ x[row].T), 0))
            kept, open_ = [], np.ones(len(row), bool)
            while open_.any() and len(kept) < DEGREE:
                i = int(open_.argmax())
                kept.append(i)
                open_ &= DETOUR * between[i] > far
                open_[i] = False
            links.append(row[kept])
    # A row may be on no list so far: its closest neighbour leads to it.
    back = [[] for _ in links]
    for i, row in enumerate(links):
        back[row[0]].append(i)
    return [np.concatenate([row, np.setdiff1d(np.array(more, int), row)]) for row, more in zip(links, back, strict=True)]


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    links = pruned_graph(np.stack(shard["vector"].to_numpy())) if len(ids) > 1 else [np.zeros(0, int)] * len(ids)
    return pd.DataFrame({"id": ids, "near": [ids[row] for row in links]})


def range_search(x: np.ndarray, near: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) with a cosine of at least ``least``.

    ``near`` has each row's neighbours, filled up with -1.  ``own`` has the row
    that each query is itself, or -1; the search spreads from there as well.
    """
    # Medoids: the rows closest to the centres of a few clusters.
    starts = np.unique((x @ _centres(x, min(STARTS, len(x))).T).argmax(0))
    hits = []
    for begin in range(0, len(queries), 256):
        q = queries[begin:begin + 256]
        seen = np.zeros((len(q), len(x)), bool)
        first = q @ x[starts].T
        at, best = starts[first.argmax(1)], first.max(1)
        walking = np.arange(len(q))
        while len(walking):  # greedily to the closest row
            step = near[at[walking]]
            close = np.where(step >= 0, np.einsum("qnd,qd->qn", x[step], q[walking]), -2)
            better = close.max(1) > best[walking]
            to = step[np.arange(len(step)), close.argmax(1)]
            walking, to, close = walking[better], to[better], close[better].max(1)
            at[walking], best[walking] = to, close
        itself = own[begin:begin + 256]
        also = np.flatnonzero((itself >= 0) & (itself != at))
        who, row = np.append(np.arange(len(q)), also), np.append(at, itself[also])
        seen[who, row] = True
        close = np.append(best, np.ones(len(also)))
        while len(who):  # then through all rows in range
            inside = close >= least
            hits.append((who[inside] + begin, row[inside]))
            # The first rows spread even out of range.
            spread = (close >= least - SLACK) | (close >= best[who])
            who, row = np.repeat(who[spread], near.shape[1]), near[row[spread]].ravel()
            new = row >= 0
            new[new] = ~seen[who[new], row[new]]
            pairs = np.unique(who[new] * len(x) + row[new])
            who, row = pairs // len(x), pairs % len(x)
            seen[who, row] = True
            close = np.concatenate([np.zeros(0), *(
                np.einsum("nd,nd->n", x[row[i:i + 65536]], q[who[i:i + 65536]]) for i in range(0, len(who), 65536))])
    return tuple(np.concatenate(part) for part in zip(*hits, strict=True))


def _all_in_range(x: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`range_search` looks for, by comparing every pair."""
    hits = [np.nonzero(queries[i:i + 256] @ x.T >= least) for i in range(0, len(queries), 256)]
    return np.concatenate([who + 256 * i for i, (who, _) in enumerate(hits)]), np.concatenate([row for _, row in hits])


def _search(least: float, every: bool):
    def search(key, shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        ids = shard["id"].to_numpy()
        x, queries = np.stack(shard["vector"].to_numpy()), np.stack(asked["target"].to_numpy())
        if every:
            who, row = _all_in_range(x, queries, least)
        else:
            place = pd.Index(ids)
            lists = [place.get_indexer(row) for row in shard["near"]]
            near = np.full((len(ids), max(1, *map(len, lists))), -1)
            for i, row in enumerate(lists):
                near[i, :len(row)] = row
            who, row = range_search(x, near, queries, place.get_indexer(asked["query"]), least)
        # A vector in two clusters is counted in its closest one, or in the
        # other if the search does not visit that.
        main = shard["main"].to_numpy()[row]
        twice = np.zeros(len(who), bool)
        for visited in np.stack(asked["visits"].to_numpy()).T:
            twice |= visited[who] == main
        counted = (~twice | (main == shard["cluster"].iloc[0])) & (asked["query"].to_numpy()[who] != ids[row])
        links = np.bincount(who, shard["copies"].to_numpy()[row] * counted, minlength=len(asked))
        # What is linked here hangs together by a link to its smallest id.
        names, flat = np.unique(np.concatenate([asked["query"], ids]), return_inverse=True)
        a, b = flat[who], flat[len(asked) + row]
        root = np.arange(len(names))
        while True:
            new = root.copy()
            np.minimum.at(new, a, root[b])
            np.minimum.at(new, b, root[a])
            new = new[new]
            if (new == root).all():
                break
            root = new
        found = pd.DataFrame({"id": asked["query"], "links": links.astype(np.int64), "root": names[root[flat[:len(asked)]]]})
        rest = pd.DataFrame({"id": ids, "links": 0, "root": names[root[flat[len(asked):]]]})
        return pd.concat([found, rest[rest["id"] != rest["root"]]])
    return search


def _brute_links(vectors: DataFrame, picked: pd.DataFrame, least: float) -> dict[int, int]:
    """Links of the ``picked`` vectors that have any, counted against all vectors."""
    ids, queries = picked["id"].to_numpy(), np.stack(picked["vector"].to_numpy())

    def count(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch[i:i + 256]
                hit = np.stack(part["vector"].to_numpy()) @ queries.T >= least
                row, who = np.nonzero(hit)
                other = part["id"].to_numpy()[row] != ids[who]
                total += np.bincount(who, part["copies"].to_numpy()[row] * other, len(ids)).astype(np.int64)
        yield pd.DataFrame({"id": ids, "links": total})[total > 0]
    rows = vectors.mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links")).collect()
    return dict(map(tuple, rows))


def _audited(vectors: DataFrame, total: int, wanted: int, least: float) -> pd.Series:
    """Links by id of sampled vectors that have any.  The sample grows until
    ``wanted`` of them have few links, or it holds all vectors."""
    place, end = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 31)), 1 << 31
    true, begin, size = {}, 0, wanted
    while begin < end and sum(n < FEW for n in true.values()) < wanted:
        to = min(end, begin + -(-size * end // total))
        picked = vectors.where((place >= begin) & (place < to)).select("id", "vector").toPandas()
        if len(picked):
            true |= _brute_links(vectors, picked, least)
        begin, size = to, min(4 * size, SAMPLE)
    return pd.Series(true, dtype="int64")


def least_recall(true: pd.Series, found: pd.Series) -> float:
    """The mean share of a vector's ``true`` links that are ``found``, for the
    vectors with few links or for the others, whichever is less."""
    share = found.reindex(true.index, fill_value=0) / true
    return share.groupby(true < FEW).mean().min() if len(true) else 1.0


def near_copies(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                least: float = 0.9, recall: float = 0.98, audit: int = 200) -> DataFrame:
    """Per vector: ``id``, ``n_links`` (other vectors with a cosine of at least
    ``least``) and ``component`` (the smallest id reachable by links).

    Vectors that :func:`unit` makes null have no links.  Equal vectors are
    searched once.  Ids are unique longs, and vectors have one length.  The
    search visits 3 clusters by their graphs.  Until it finds a share of
    ``recall`` of a vector's links on average, it compares every vector in
    them, then in twice as many clusters each time.  The share is measured on a
    sample with at least ``audit`` vectors that have few links, if there are so
    many.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), unit(F.col(vector_col)).alias("vector"))
    groups = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    vectors = cut_lineage(groups.select("id", "copies", "vector"))
    total = vectors.count()
    if not total:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    sample = np.stack(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"].to_numpy())
    centres = _centres(sample, min(max(1, total // CLUSTER), CENTRES, len(sample)))
    count, probes = len(centres), min(3, len(centres))
    true = _audited(vectors, total, audit, least)
    placed = vectors.withColumn("close", _nearest(centres, min(2, count))("vector"))
    members = placed.select("id", "copies", "vector", F.col("close")[0].alias("main"), F.explode("close").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    members = cut_lineage(members.join(sizes, "cluster").select(
        "id", "copies", "vector", "main", "cluster",
        F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard")))
    graph = members.select("id", "vector", "cluster", "shard").groupBy("cluster", "shard").applyInPandas(
        _build, "id long, near array<long>")
    united = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    members = cut_lineage(members.join(united, "id"))
    every = False
    while True:
        asked = vectors.select("id", "vector", _nearest(centres, probes)("vector").alias("visits")).select(
            "*", F.explode("visits").alias("cluster")).join(
            sizes, "cluster").select(F.col("id").alias("query"), F.col("vector").alias("target"), "visits",
                             F.col("cluster").alias("in_cluster"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("in_shard"))
        found = cut_lineage(members.groupBy("cluster", "shard").cogroup(
            asked.groupBy("in_cluster", "in_shard")).applyInPandas(
            _search(least, every), "id long, links long, root long"))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if every and probes == count or not len(true):
            break
        audited = vectors.sparkSession.createDataFrame(pd.DataFrame({"id": true.index}), "id long")
        got = links.join(F.broadcast(audited), "id").toPandas()
        if least_recall(true, got.set_index("id")["links"]) >= recall:
            break
        # The walk may miss lone pairs: compare all in the clusters first, then visit more.
        every, probes = True, min(2 * probes, count) if every else probes
    joined = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    done = (vectors.join(links, "id").join(joined, "id", "left")
            .select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
    return rows.join(done, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
