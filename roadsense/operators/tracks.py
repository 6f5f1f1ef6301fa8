"""Tell apart vehicles that report under one shared id.

Transponders keep a factory-default id until someone sets it, so reports of
many vehicles interleave under that id.  A report continues an earlier one if
the vehicle could have driven from there to here at about the speed it reports.
Reports joined in this way are a *track*.

Reports are dealt by id, road and stretch of time, so the shared id is spread over
tasks.  Those within a step of a border go to both sides of it.  So a task sees all
that can precede or follow its reports and settles their links without a join of
candidates.  Under a busy id, it looks up each second's reports by the positions
that the speed allows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions.columns import MPH_PER_METRE_PER_SECOND
from roadsense.operators.trajectory import TRAJECTORY_KEY
from roadsense.session import checkpoint_root

#: Longest time from one report of a track to the next, seconds.
MAX_STEP_S = 31
#: How far the reported speed may be from the one that two positions imply.
TOLERANCE_MPH = 5
#: Length of the stretches of time in which links are found, seconds.
STRETCH_S = 20 * MAX_STEP_S
#: Earlier reports within a step that are all compared; more are looked up by position.
FEW = 64
#: Stands for a missing speed; no two positions imply it.
NO_SPEED = -10**9

LINK = ("xway long, dir long, seq_a long, time_a long, at_a long, seq_b long, time_b long, at_b long, "
        "start long, hops long, near_end boolean")


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _in_stretches(reports: DataFrame) -> DataFrame:
    """Reports with ``stretch``, once for each stretch that they lie in or within
    a step of, and ``at``, metres in the direction of travel."""
    def stretch(time):
        return F.floor(time / F.lit(STRETCH_S))
    ahead = F.when(F.col("dir") == 1, -F.col("pos").cast("long")).otherwise(F.col("pos"))
    time = F.col("time").cast("long")
    return reports.dropna(subset=[*TRAJECTORY_KEY, "time", "pos", "seq"]).select(
        *[F.col(c).cast("long").alias(c) for c in TRAJECTORY_KEY],
        F.explode(F.sequence(stretch(time - MAX_STEP_S), stretch(time + MAX_STEP_S))).alias("stretch"),
        time.alias("time"), ahead.alias("at"), F.coalesce(F.col("spd").cast("long"), F.lit(NO_SPEED)).alias("spd"), "seq")


def _pairs(group: np.ndarray, since: np.ndarray, at: np.ndarray, spd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of earlier and later reports that may fit.  Rows are sorted by
    group, time and position; ``since`` is the time from the group's beginning."""
    low, width = at.min(), at.max() - at.min() + 2
    slots = STRETCH_S + 2 * MAX_STEP_S + 1
    place = (group * slots + since) * width + at - low
    first = np.searchsorted(place, (group * slots + np.maximum(since - MAX_STEP_S, 0)) * width)
    last = np.searchsorted(place, (group * slots + since) * width)
    few = np.flatnonzero(last - first <= FEW)
    ranges = [(few, first[few], last[few])]
    many = np.flatnonzero((last - first > FEW) & (spd >= -TOLERANCE_MPH))
    for step in range(1, MAX_STEP_S + 1):
        many = many[since[many] >= step]
        if not len(many):
            break
        second = (group[many] * slots + since[many] - step) * width
        metres = step / MPH_PER_METRE_PER_SECOND
        # One metre more on either side than the speeds give, against rounding.
        farthest = np.ceil((spd[many] + TOLERANCE_MPH) * metres).astype(np.int64) + 1
        nearest = np.maximum(np.floor((spd[many] - TOLERANCE_MPH) * metres).astype(np.int64) - 1, 0)
        ends = [second + np.clip(at[many] - low - x, 0, width - 1) for x in (farthest, nearest - 1)]
        ranges.append((many, *(np.searchsorted(place, end) for end in ends)))
    later, first, last = (np.concatenate(x) for x in zip(*ranges))
    count = np.maximum(last - first, 0)
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count), np.repeat(later, count)


def _links(rows: np.ndarray) -> pa.RecordBatch:
    """Links to the reports of whole stretches, see :func:`_linked_reports`."""
    # Copies of a report lie side by side; one stays.
    rows = rows[:, np.append(True, (np.diff(rows[[0, 1, 2, 3, 4, 5, 7]]) != 0).any(0))]
    _, xway, direction, stretch, time, at, spd, seq = rows
    group = np.cumsum((np.diff(rows[:4], prepend=rows[:4, :1]) != 0).any(0))
    since = time - stretch * STRETCH_S + MAX_STEP_S
    a, b = _pairs(group, since, at, spd)
    step, metres = time[b] - time[a], at[b] - at[a]
    miss = np.abs(spd[b] - metres / step * MPH_PER_METRE_PER_SECOND)
    fits = np.flatnonzero((metres >= 0) & (miss <= TOLERANCE_MPH))
    fits = fits[np.lexsort((seq[b[fits]], seq[a[fits]], step[fits], miss[fits]))]
    a, b = a[fits], b[fits]
    best = np.intersect1d(*(np.unique(end, return_index=True)[1] for end in (a, b)))
    best = best[(since[b[best]] >= MAX_STEP_S) & (since[b[best]] < MAX_STEP_S + STRETCH_S)]
    a, b = a[best], b[best]
    start, hops = np.arange(len(time)), np.zeros(len(time), np.int64)
    start[b], hops[b] = a, 1
    while (start[start] != start).any():
        start, hops = start[start], hops + hops[start]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (xway[b], direction[b], seq[a], time[a], at[a], seq[b], time[b], at[b],
                               seq[start[b]], hops[b], since[b] >= STRETCH_S)],
        [field.split()[0] for field in LINK.split(", ")])


def _links_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros((8, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        # The last stretch may go on in the next batch.
        whole = rows.shape[1] - int((rows[:4] == rows[:4, -1:]).all(0).sum())
        held, rows = rows[:, whole:], rows[:, :whole]
        if whole:
            yield _links(rows)
    if held.shape[1]:
        yield _links(held)


def _linked_reports(reports: DataFrame) -> DataFrame:
    """Links as in :func:`track_links`, and how far each later report's track goes
    back in its stretch of time: ``start``, the ``seq`` it reaches, which may lie just
    before the stretch, and ``hops``, the links up to there.  ``near_end`` tells
    whether a report of the next stretch may link to it."""
    group = [*TRAJECTORY_KEY, "stretch"]
    return (_in_stretches(reports).repartition(*group).sortWithinPartitions(*group, "time", "at", "seq")
            .mapInArrow(_links_in_task, LINK))


def track_links(reports: DataFrame) -> DataFrame:
    """Each report and the next one of its track: ``xway, dir`` and the structs
    ``a`` and ``b`` with ``seq, time, pos``.

    Reports that are equal in ``seq`` must be copies, and count once.  Of all pairs
    that fit, those with the smallest difference in speed come first, then the shortest in time, then
    the smallest ``seq``.  A pair is a link if it is the first one for both of
    its reports.
    """
    def report(end):
        at = F.col(f"at_{end}")
        return F.struct(F.col(f"seq_{end}").alias("seq"), F.col(f"time_{end}").cast("int").alias("time"),
                        F.when(F.col("dir") == 1, -at).otherwise(at).cast("int").alias("pos")).alias(end)
    return _linked_reports(reports).select(F.col("xway").cast("int"), F.col("dir").cast("int"), report("a"), report("b"))


def shared_id_tracks(reports: DataFrame) -> DataFrame:
    """Every report with its track: ``vid, xway, dir, time, pos, seq,
    track_seq`` (``seq`` of the track's first report) and ``n``, its place in
    the track from 1.  A report without links is a track of its own.

    Each report points back to where its track enters its stretch of time.  Only
    the reports at the ends of stretches are then followed further back.  Every turn
    doubles the distance, so a track over a thousand stretches takes ten turns.
    """
    back = _stored(_linked_reports(reports).select(F.col("seq_b").alias("seq"), F.col("start").alias("to"), "hops", "near_end"))

    def followed(rows, ends):
        on = ends.select(F.col("seq").alias("to"), F.col("to").alias("_to"), F.col("hops").alias("_hops"))
        return rows.join(on, "to", "left").select(
            "seq", F.coalesce("_to", "to").alias("to"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), F.col("_to").isNotNull().alias("moved"))
    ends = back.where("near_end")
    while True:
        ends = _stored(followed(ends, ends))
        if not ends.where("moved").take(1):
            break
    return reports.join(followed(back, ends).drop("moved"), "seq", "left").select(
        *TRAJECTORY_KEY, "time", "pos", "seq", F.coalesce("to", "seq").alias("track_seq"),
        (F.coalesce("hops", F.lit(0)) + 1).alias("n"))


def flow_and_density(links: DataFrame, segment_m: int = 1609, width_s: int = 300) -> DataFrame:
    """Flow, density and mean speed for each segment and window of ``width_s``
    seconds, from the ways that vehicles drove between two reports.

    ``links`` is the result of :func:`track_links`.  A vehicle is taken to drive
    evenly from one report to the next; its time and metres are shared out among
    the segments and windows that it passes.  Returns ``xway, dir, seg,
    window_start, vehicle_s, vehicle_m, flow_veh_h, density_veh_km, mean_mph``.
    Cells with no more than 0.0001 s, which only rounding makes, are left out.
    """
    t1, t2, p1, p2 = (F.col(c) for c in ("a.time", "b.time", "a.pos", "b.pos"))

    def numbers(first, last, width):
        return F.explode(F.sequence(F.floor(first / width).cast("int"), F.floor(last / width).cast("int")))
    cells = (links.withColumn("seg", numbers(F.least(p1, p2), F.greatest(p1, p2), segment_m))
             .withColumn("window_no", numbers(t1, t2, width_s))
             .withColumn("window_start", F.col("window_no") * width_s))

    def passes(border):
        return t1 + (border - p1) / (p2 - p1) * (t2 - t1)
    lower, upper = passes(F.col("seg") * segment_m), passes((F.col("seg") + 1) * segment_m)
    # One that stands still is in its only segment all the time.
    enters = F.when(p1 == p2, t1).otherwise(F.least(lower, upper))
    leaves = F.when(p1 == p2, t2).otherwise(F.greatest(lower, upper))
    seconds = (F.least(leaves, t2, F.col("window_start") + width_s)
               - F.greatest(enters, t1, F.col("window_start")))
    km = segment_m / 1000
    return (cells.withColumn("s", seconds).where("s > 0")
            .groupBy("xway", "dir", "seg", "window_start")
            .agg(F.sum("s").alias("vehicle_s"), F.sum(F.col("s") * F.abs(p2 - p1) / (t2 - t1)).alias("vehicle_m"))
            .where("vehicle_s > 0.0001")
            .select("*", (F.col("vehicle_m") / segment_m * (3600 / width_s)).alias("flow_veh_h"),
                    (F.col("vehicle_s") / width_s / km).alias("density_veh_km"),
                    (F.col("vehicle_m") / F.col("vehicle_s") * MPH_PER_METRE_PER_SECOND).alias("mean_mph")))
