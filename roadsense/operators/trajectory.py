"""Per-vehicle trajectories and sliding count windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.operators.sequence import keyed_history, previous, running

# Key of a trajectory: one vehicle on one expressway in one direction.
TRAJECTORY_KEY = ("vid", "xway", "dir")
# Key of a stop window: the trajectory key plus the segment.
STOP_KEY = ("vid", "xway", "seg", "dir")
# Event-time order; the arrival number breaks ties on time.
EVENT_ORDER = ("time", "seq")
# Arrival order, the order in which reports were received.
ARRIVAL_ORDER = ("seq",)


def vehicle_trajectories(reports: DataFrame, keys: Sequence[str] = TRAJECTORY_KEY,
                         order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Every report numbered within its key and paired with its predecessor.

    Columns: the key, ``n`` (1-based rank), ``time, seq, seg, pos`` and
    ``prev_time, prev_seg, prev_pos`` (null for the first report).
    """
    cols = list(dict.fromkeys([*keys, *order, "time", "seq", "seg", "pos"]))
    h = keyed_history(reports.select(*cols), keys, order, ["time", "seg", "pos"], depth=1)
    return h.select(*keys, F.col("rank").alias("n"), "time", "seq", "seg", "pos",
                    previous("time").alias("prev_time"),
                    previous("seg").alias("prev_seg"),
                    previous("pos").alias("prev_pos"))


def last_n_reports(reports: DataFrame, n: int = 4, keys: Sequence[str] = STOP_KEY,
                   order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Sliding count window: each report with up to ``n - 1`` reports before it.

    Columns: the key, ``rank``, ``time``, ``first_time`` (time of the
    window's first report), ``n_in_window`` and ``min_pos``/``max_pos`` over
    the window.  A window is full when ``n_in_window = n``.
    """
    if n < 2:
        raise ValueError("a window needs at least two reports")
    cols = list(dict.fromkeys([*keys, *order, "time", "pos"]))
    h = keyed_history(reports.select(*cols), keys, order, ["time", "pos"], depth=n - 1)
    back = range(n - 1, 0, -1)
    positions = [previous("pos", k) for k in back] + [F.col("pos")]
    return h.select(
        *keys, "rank", "time",
        F.coalesce(*[previous("time", k) for k in back], F.col("time")).alias("first_time"),
        F.least(F.col("rank"), F.lit(n)).cast("int").alias("n_in_window"),
        F.least(*positions).alias("min_pos"),
        F.greatest(*positions).alias("max_pos"))


def trips(reports: DataFrame, max_gap_s: int = 90) -> DataFrame:
    """Every trip: a maximal run of a trajectory's reports without a silence of
    more than ``max_gap_s`` seconds.  Columns: the key, ``trip_no``,
    ``from_seg``, ``to_seg`` (as first and last reported), ``start_time`` and
    ``end_time``."""
    base = reports.select(*TRAJECTORY_KEY, *EVENT_ORDER, "seg")
    h = keyed_history(base, TRAJECTORY_KEY, EVENT_ORDER, ["time"])
    starts = F.coalesce(F.col("time") - previous("time") > max_gap_s, F.lit(True)).cast("int")
    return (running(h, TRAJECTORY_KEY, "rank", starts, "trip_no").groupBy(*TRAJECTORY_KEY, "trip_no")
            .agg(F.min_by("seg", "rank").alias("from_seg"), F.max_by("seg", "rank").alias("to_seg"),
                 F.min("time").alias("start_time"), F.max("time").alias("end_time")))
