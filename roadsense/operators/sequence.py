"""Ordered per-key sequences that stay balanced when one key is huge.

The detectors look at each vehicle's reports in order: the previous report,
the last four reports, running counts of visits.  The textbook plan,
``Window.partitionBy(key).orderBy(time)``, sends every row of a key to one
task.  A shared default vehicle id can hold a large share of all rows, so that
task would hold it all.

Here a key's sequence is cut into *chunks* instead:

1. ``repartitionByRange`` over ``(key..., order...)`` samples the data and
   cuts the total order into partitions of about equal size, splitting a hot
   key across as many partitions as its size needs.  The partition number
   becomes the ``_chunk`` column; a ``(key, _chunk)`` group is a contiguous
   stretch of the key's sequence no larger than one partition.
2. Windows run over ``partitionBy(key, _chunk)``, so no task holds more than
   one partition's rows.
3. What a chunk needs from the chunks before it -- their row count, their
   last few rows, the running total of a column -- is a per-chunk summary.
   Chunks follow the order of the keys, so only a chunk's first and last key
   can go on from or into another chunk, and the summary has at most two keys
   for each chunk, however many vehicles there are.  A window over it carries
   it forward, and a broadcast join attaches it to the rows.

The windowed rows are checkpointed to the session's checkpoint folder before
the summary is taken, so the scan and both shuffles run once: the summary and
the rows read the same materialised partitions, and the checkpoint keeps
their hash partitioning on ``(key, _chunk)``, so attaching the summary moves
only the summary.  The checkpoint also cuts the lineage, so a lost executor
costs a re-read, not a re-sort.

The results are exact: ranks, previous rows and running totals equal those of
a single ordered pass over the key.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.session import checkpoint_root

CHUNK = "_chunk"
# Whether a row's key is the first or last one of its chunk.
EDGE = "_edge"


def _n_parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return int(parts)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


_paused = threading.Lock()


@contextmanager
def _adaptive_off(spark):
    """Adaptive execution off; one caller at a time, so that each finds and
    restores the session's own setting."""
    key = "spark.sql.adaptive.enabled"
    with _paused:
        old = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            yield
        finally:
            spark.conf.set(key, old)


def _checkpoint_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder.

    A checkpoint records the plan's output partitioning only when the plan
    is not adaptive, so adaptive execution is paused for this one job.  Its
    exchanges have fixed partition counts, which adaptive execution would
    keep anyway.
    """
    checkpoint_root(df.sparkSession)
    with _adaptive_off(df.sparkSession):
        return df.checkpoint(eager=True)


def _by_key(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _edge_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the first and the last key of each chunk.  The table of these
    keys has one row for each chunk, so it is sent to every task."""
    key = F.struct(F.lit(0), *keys)
    ends = df.groupBy(CHUNK).agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    return (df.join(F.broadcast(ends), CHUNK)
              .where((key == F.col("_first_key")) | (key == F.col("_last_key"))))


def _attach(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``summary`` for their key (nulls match) and
    chunk, or nulls.  The summary has at most two keys for each chunk, so it is
    sent to every task and the rows stay where they are."""
    names = [*keys, CHUNK]
    other = summary.withColumnsRenamed({c: f"_s_{c}" for c in names})
    match = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in names])
    return rows.join(F.broadcast(other), match, "left").drop(*[f"_s_{c}" for c in names])


def range_chunks(df: DataFrame,keys: Sequence[str], order: Sequence[str],
                 parts: int | None = None) -> DataFrame:
    """Range-partition rows on ``(keys, order)`` and tag each with its chunk."""
    cols = [F.col(c) for c in (*keys, *order)]
    return (df.repartitionByRange(_n_parts(df, parts), *cols)
              .withColumn(CHUNK, F.spark_partition_id()))


def chunked_checkpoint(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       parts: int | None = None) -> DataFrame:
    """Range chunks of ``df``, hash-partitioned on ``(keys, _chunk)`` and
    checkpointed, ready for :func:`running`."""
    n = _n_parts(df, parts)
    chunked = range_chunks(df, keys, order, n).repartition(n, *keys, CHUNK)
    return _checkpoint_keeping_partitioning(chunked)


def tied_chunks(df: DataFrame, keys: Sequence[str], order: str,
                parts: int | None = None) -> DataFrame:
    """Chunks for :func:`running` in which rows of a key that tie on ``order``
    are never apart, so that ``strictly_before`` is exact for them."""
    chunks = chunked_checkpoint(df, keys, [order], parts)
    edges = _edge_keys(chunks, keys).select(*keys, CHUNK).distinct().withColumn(EDGE, F.lit(True))
    return _attach(chunks, edges, keys).withColumn(EDGE, F.coalesce(EDGE, F.lit(False)))


def keyed_history(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], depth: int = 1,
                  parts: int | None = None) -> DataFrame:
    """Number each row within its key and attach the rows just before it.

    Adds ``rank`` (1-based position of the row in its key when ordered by
    ``order``) and, for ``k`` in ``1..depth`` and each column ``c`` of
    ``cols``, a column ``_p<k>_<c>`` holding ``c`` of the row ranked
    ``rank - k`` (null when there is none); read them with
    :func:`previous`.  The ``_chunk`` column is kept so that later steps can
    reuse the partitioning (see :func:`running`).

    ``order`` must make rows distinct within a key, except for rows that are
    exact copies, whose relative order cannot matter.
    """
    n = _n_parts(df, parts)
    # An explicit hash exchange with a fixed count, so the checkpoint below
    # records the partitioning and later steps on (key, _chunk) reuse it.
    chunked = range_chunks(df, keys, order, n).repartition(n, *keys, CHUNK)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = (chunked.withColumn("_lrn", F.row_number().over(w))
             .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    for k in range(1, depth + 1):
        for c in cols:
            local = local.withColumn(f"_l{k}_{c}", F.lag(c, k).over(w))
    local = _checkpoint_keeping_partitioning(local)

    # Per chunk: its row count and its last `depth` rows, newest first.  The
    # last row of a chunk knows them: its rank in the chunk, itself and its
    # own lags.
    def row_at(k):
        return F.struct(*[(F.col(c) if k == 0 else F.col(f"_l{k}_{c}")).alias(c) for c in cols])
    summary = _edge_keys(local.where(F.col("_last")), keys).select(
        *keys, CHUNK, F.col("_lrn").alias("_cnt"),
        F.slice(F.array(*[row_at(k) for k in range(depth)]), 1,
                F.least(F.col("_lrn"), F.lit(depth)).cast("int")).alias("_tail"))
    tail = F.col("_tail")
    ws = _by_key(keys).orderBy(CHUNK)
    summary = summary.select(
        *keys, CHUNK,
        F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_off"),
        # Every chunk holds at least one row, so `depth` chunks back suffice;
        # the carry lists the rows before the chunk, newest first.
        F.slice(F.flatten(F.reverse(F.collect_list(tail).over(ws.rowsBetween(-depth, -1)))),
                1, depth).alias("_carry"))

    joined = _attach(local, summary, keys).withColumn(EDGE, F.col("_off").isNotNull())
    out = joined.withColumn("rank", F.coalesce("_off", F.lit(0)) + F.col("_lrn"))
    for k in range(1, depth + 1):
        # The k-th row back lies in an earlier chunk when k >= the local rank.
        carried = F.try_element_at(F.col("_carry"), F.lit(k + 1) - F.col("_lrn").cast("int"))
        for c in cols:
            out = out.withColumn(f"_p{k}_{c}", F.when(F.col("_lrn") > k, F.col(f"_l{k}_{c}"))
                                 .otherwise(carried[c]))
    drop = ["_lrn", "_last", "_off", "_carry"] + [f"_l{k}_{c}" for k in range(1, depth + 1)
                                                   for c in cols]
    return out.drop(*drop)


def previous(field: str, k: int = 1) -> Column:
    """``field`` of the row ``k`` places before, from :func:`keyed_history`;
    null when there is none."""
    return F.col(f"_p{k}_{field}")


_RUNNING = {
    "sum": (F.sum, lambda prev, cur: F.coalesce(prev, F.lit(0)) + F.coalesce(cur, F.lit(0))),
    "max": (F.max, lambda prev, cur: F.greatest(prev, cur)),
    "min": (F.min, lambda prev, cur: F.least(prev, cur)),
}


def running(df: DataFrame, keys: Sequence[str], order: str, value: Column,
            name: str, how: str = "sum", strictly_before: bool = False,
            part_keys: Sequence[str] | None = None) -> DataFrame:
    """Running aggregate of ``value`` within each key along ``order``.

    ``df`` holds rows of :func:`keyed_history`, or of :func:`chunked_checkpoint`
    if there are no keys, with chunks following ``order`` within a key.  By
    default the row itself is included; with ``strictly_before`` only rows
    with a smaller ``order`` value count (rows tied on ``order`` then see
    the same value); with no such row a sum is 0 and a maximum or minimum
    is null.

    ``part_keys`` names the leading part of ``keys`` that ``df`` is
    partitioned on with ``_chunk`` (all of ``keys`` by default).  The other
    keys then stay out of the join that attaches the carried totals: each
    ``(part_keys, _chunk)`` gets one small map from the remaining keys to
    their totals, so the rows are never shuffled again.
    """
    part = list(part_keys) if part_keys is not None else list(keys)
    extra = [k for k in keys if k not in part]
    agg, combine = _RUNNING[how]
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    frame = (w.rangeBetween(Window.unboundedPreceding, -1) if strictly_before
             else w.rowsBetween(Window.unboundedPreceding, 0))
    tmp = df.withColumn("_val", value)
    local = tmp.withColumn("_lrun", agg("_val").over(frame))
    edges = tmp.where(EDGE) if EDGE in df.columns else tmp
    summary = edges.groupBy(*keys, CHUNK).agg(agg("_val").alias("_ctot"))
    ws = _by_key(keys).orderBy(CHUNK)
    summary = summary.select(
        *keys, CHUNK,
        agg("_ctot").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_cprev"))
    if extra:
        packed = summary.groupBy(*part, CHUNK).agg(F.map_from_entries(F.collect_list(
            F.struct(F.struct(*extra), F.col("_cprev")))).alias("_cmap"))
        out = _attach(local, packed, part).withColumn(
            "_cprev", F.try_element_at(F.col("_cmap"), F.struct(*extra))).drop("_cmap")
    else:
        out = _attach(local, summary, keys)
    return (out.withColumn(name, combine(F.col("_cprev"), F.col("_lrun")))
               .drop("_val", "_lrun", "_cprev"))
