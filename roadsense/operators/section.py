"""Section control: average speed between the two boundary segments of a zone.

A *visit* is a maximal run of consecutive reports of one key (vehicle,
expressway, direction) inside a zone, in which no report comes more than
``max_gap_s`` seconds after the previous one.  A report outside the zone ends
the visit; so does a longer silence.  Within a visit the *entry* is the first
report on either boundary segment and the *exit* the last later report on the
other boundary (on the same segment when the zone has only one).  The average
speed comes from their positions and times, never from the reported speed.

All zones are handled in one pass.  The key's sequence is numbered once (see
:mod:`roadsense.operators.sequence`); whether a report opens a visit of a zone
depends only on the report just before it in the key, which every zone shares.
Reports meet their zones in a join on the segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import MPH_PER_METRE_PER_SECOND
from roadsense.operators.sequence import keyed_history, previous, running
from roadsense.operators.trajectory import EVENT_ORDER, TRAJECTORY_KEY

# The standard control section: segments 52 to 56, 60 mph, visits split by
# more than 31 s of silence.
SECTION_LO = 52
SECTION_HI = 56
SECTION_LIMIT_MPH = 60.0
SECTION_MAX_GAP_S = 31

SECTION_ALERT_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]


@dataclass(frozen=True)
class Zone:
    """One control section.  ``xway=None`` applies it on every expressway;
    ``max_gap_s=None`` lets only an outside report or the end of input close
    a visit."""

    zone_id: int
    lo_seg: int
    hi_seg: int
    limit_mph: float = SECTION_LIMIT_MPH
    max_gap_s: int | None = SECTION_MAX_GAP_S
    xway: int | None = None


STANDARD_ZONE = Zone(1, SECTION_LO, SECTION_HI)


#: Zones as a list or as a table with the columns ``zone_id, xway, lo_seg,
#: hi_seg, limit_mph, max_gap_s``.
Zones = Sequence[Zone] | DataFrame


def zone_array(zones: Sequence[Zone]) -> Column:
    """The zones as an array of structs ``(zone_id, xway, lo, hi, limit, gap)``."""
    if not zones:
        return F.array().cast("array<struct<zone_id:bigint,xway:int,lo:int,hi:int,"
                              "limit:double,gap:int>>")

    def lit(v, t):
        return F.lit(None).cast(t) if v is None else F.lit(v).cast(t)
    return F.array(*[F.struct(lit(z.zone_id, "long").alias("zone_id"),
                              lit(z.xway, "int").alias("xway"),
                              lit(z.lo_seg, "int").alias("lo"),
                              lit(z.hi_seg, "int").alias("hi"),
                              lit(z.limit_mph, "double").alias("limit"),
                              lit(z.max_gap_s, "int").alias("gap")) for z in zones])


def covered_segments(spark: SparkSession, zones: Zones) -> DataFrame:
    """Each zone, as the struct ``z`` of :func:`zone_array`, once for every
    segment ``_zone_seg`` in it."""
    if isinstance(zones, DataFrame):
        table = zones.select(
            F.col("zone_id").cast("long"), F.col("xway").cast("int"), F.col("lo_seg").cast("int").alias("lo"),
            F.col("hi_seg").cast("int").alias("hi"), F.col("limit_mph").cast("double").alias("limit"),
            F.col("max_gap_s").cast("int").alias("gap"))
    else:
        table = spark.range(1).select(F.inline(zone_array(zones)))
    return table.where("lo <= hi").select(
        F.struct("*").alias("z"), F.explode(F.sequence("lo", "hi")).alias("_zone_seg"))


def in_zones(rows: DataFrame, zones: Zones) -> DataFrame:
    """Each of ``rows`` (with ``seg`` and ``xway``) once for every zone that it
    lies in, the zone as the struct ``z`` of :func:`zone_array`.

    An equi-join on the segment, so the cost follows the matches; Spark sends
    the zones to every task if they are small.
    """
    covered = covered_segments(rows.sparkSession, zones)
    on_road = F.col("z.xway").isNull() | (F.col("z.xway") == F.col("xway"))
    return rows.join(covered, (F.col("seg") == F.col("_zone_seg")) & on_road).drop("_zone_seg")


def tag_zone(reports: DataFrame, lo: int = SECTION_LO, hi: int = SECTION_HI) -> DataFrame:
    """Add ``inside`` (``lo <= seg <= hi``) and ``boundary`` (``seg`` is
    ``lo`` or ``hi``).  Both flags are false, never null, for a null seg."""
    seg = F.col("seg")
    return (reports
            .withColumn("inside", F.coalesce(seg.between(lo, hi), F.lit(False)))
            .withColumn("boundary", F.coalesce(seg.isin(lo, hi), F.lit(False))))


def _zone_visit_rows(reports: DataFrame, zones: Zones,
                     order: Sequence[str]) -> DataFrame:
    """Inside reports, one row per (report, zone), each with its visit number."""
    keys = list(TRAJECTORY_KEY)
    base = reports.select(*dict.fromkeys([*keys, *order, "time", "seg", "pos"]))
    seq = keyed_history(base, keys, order, ["time", "seg"], depth=1)

    rows = in_zones(seq, zones).withColumn("zone_id", F.col("z.zone_id"))

    prev_seg, prev_time = previous("seg"), previous("time")
    prev_inside = prev_seg.isNotNull() & prev_seg.between(F.col("z.lo"), F.col("z.hi"))
    close_enough = F.col("z.gap").isNull() | ((F.col("time") - prev_time) <= F.col("z.gap"))
    starts = (~(prev_inside & close_enough)).cast("int")
    return running(rows, [*keys, "zone_id"], "rank", starts, "visit_no",
                   part_keys=keys).withColumn("visit_no", F.col("visit_no").cast("long"))


def _visit_parts(rows: DataFrame) -> DataFrame:
    """One row per visit with what later reports of it can add to.

    Columns: ``zone_id``, the key, ``visit_no``, ``start_time``, ``end_time``,
    ``n_reports``, ``first_rank``, ``last_rank``, ``z`` and the structs
    ``entry`` (the first boundary report, with its ``seg``), ``last_lo`` and
    ``last_hi`` (the last report on each boundary), each null if there is none.
    """
    seg, rank = F.col("seg"), F.col("rank")
    on_lo, on_hi = seg == F.col("z.lo"), seg == F.col("z.hi")

    # Plain-typed aggregates only, so partial aggregation stays hash based.
    def pick(choose, name: str, cond: Column, values: Sequence[str]) -> list[Column]:
        return [choose(F.when(cond, F.col(v)), F.when(cond, rank)).alias(f"_{name}_{v}") for v in values]

    def packed(name: str, values: Sequence[str]) -> Column:
        held = F.struct(*[F.col(f"_{name}_{v}").alias(v) for v in values])
        return F.when(F.col(f"_{name}_rank").isNotNull(), held).alias(name)

    at, keys = ["time", "pos", "rank"], ["zone_id", *TRAJECTORY_KEY, "visit_no"]
    visits = rows.groupBy(*keys).agg(
        F.min_by("time", "rank").alias("start_time"),
        F.max_by("time", "rank").alias("end_time"),
        F.count(F.lit(1)).alias("n_reports"),
        F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"),
        F.max("z.lo").alias("_lo"), F.max("z.hi").alias("_hi"),
        F.max("z.limit").alias("_limit"), F.max("z.gap").alias("_gap"),
        *pick(F.min_by, "entry", on_lo | on_hi, ["seg", *at]),
        *pick(F.max_by, "last_lo", on_lo, at), *pick(F.max_by, "last_hi", on_hi, at))
    zone = F.struct(*[F.col(f"_{c}").alias(c) for c in ("lo", "hi", "limit", "gap")])
    return visits.select(*keys, "start_time", "end_time", "n_reports", "first_rank", "last_rank",
                         zone.alias("z"), packed("entry", ["seg", *at]), packed("last_lo", at), packed("last_hi", at))


def _with_exit(parts: DataFrame) -> DataFrame:
    """Visits of :func:`_visit_parts` with ``entry_seg``, ``exit`` and ``limit``."""
    opposite = F.when(F.col("entry.seg") == F.col("z.lo"), F.col("last_hi")).otherwise(F.col("last_lo"))
    return parts.select("*", F.col("entry.seg").alias("entry_seg"), F.col("z.limit").alias("limit"),
                        F.when(opposite["rank"] > F.col("entry.rank"), opposite).alias("exit"))


def zone_visit_summary(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                       order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One row per visit of every zone, with its entry and exit.

    Columns: ``zone_id, vid, xway, dir, visit_no, start_time, end_time,
    n_reports, entry_seg, entry, exit, limit`` where ``entry`` and ``exit``
    are structs with ``time``, ``pos`` and ``rank`` (``exit`` null when the
    visit has no later report on the opposite boundary).
    """
    return _with_exit(_visit_parts(_zone_visit_rows(reports, zones, order))).select(
        "zone_id", *TRAJECTORY_KEY, "visit_no", "start_time", "end_time", "n_reports",
        "entry_seg", "entry", "exit", "limit")


def continued_visits(reports: DataFrame, saved: DataFrame | None, load_end: int | None,
                     zones: Zones = (STANDARD_ZONE,),
                     order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Visits of one load of reports, those left open by the loads before
    carried on.

    ``saved`` holds the rows that the load before returned as ``open``; no
    earlier report is read.  A visit stays open if no report of its key follows
    in this load and one at ``load_end``, the first second after the load, could
    still continue it.  With no ``load_end`` this is the last load and all close.
    Loads must follow one another in event time.  Returns the columns of the
    saved rows: the visit, its boundary reports and ``open``.
    """
    parts = _visit_parts(_zone_visit_rows(reports, zones, order)).drop("visit_no")
    if saved is not None:
        parts = _carried_on(saved.drop("open"), parts)
    if load_end is None:
        return parts.withColumn("open", F.lit(False))
    gap = F.col("z.gap")
    in_reach = gap.isNull() | (F.col("end_time") + gap >= load_end)
    # The rank of a key's last report is the number of its reports.
    ends = reports.groupBy(*[F.col(k).alias(f"_{k}") for k in TRAJECTORY_KEY]).agg(F.count(F.lit(1)).alias("_n"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TRAJECTORY_KEY])
    parts = parts.join(ends, same_key & in_reach, "left").withColumn(
        "open", in_reach & (F.col("last_rank") == F.coalesce("_n", F.lit(0))))
    # Ranks count back from the last report, so that those of the next load follow.
    def back(name: str) -> Column:
        held = F.col(name)
        return F.when(held.isNotNull(), held.withField("rank", held["rank"] - F.col("last_rank")))
    return (parts.withColumns({name: back(name) for name in ("entry", "last_lo", "last_hi")})
            .withColumns({"first_rank": F.col("first_rank") - F.col("last_rank"), "last_rank": F.lit(0).cast("long")})
            .drop("_n", *[f"_{k}" for k in TRAJECTORY_KEY]))


def _carried_on(saved: DataFrame, parts: DataFrame) -> DataFrame:
    """Saved visits and those of the next load; a visit that opens its key's
    load within reach of the saved one is the same visit."""
    old, new = saved.alias("old"), parts.alias("new")
    keys = ["zone_id", *TRAJECTORY_KEY]
    gap = F.col("old.z.gap")
    same = (reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
            & (F.col("new.first_rank") == 1)
            & (gap.isNull() | (F.col("new.start_time") - F.col("old.end_time") <= gap)))
    first = ["zone_id", *TRAJECTORY_KEY, "start_time", "first_rank", "z", "entry"]

    def either(name: str) -> Column:
        sides = ("old", "new") if name in first else ("new", "old")
        return F.coalesce(*[F.col(f"{side}.{name}") for side in sides]).alias(name)
    reports = F.coalesce("old.n_reports", F.lit(0)) + F.coalesce("new.n_reports", F.lit(0))
    return old.join(new, same, "full").select(
        *[reports.alias(c) if c == "n_reports" else either(c) for c in parts.columns])


def visit_alerts(visits: DataFrame, *more: str) -> DataFrame:
    """The columns ``more`` and those of an alert, for visits of
    :func:`continued_visits` with an average speed above the limit."""
    speeds = _speeds(_traversals(_with_exit(visits)))
    return speeds.where(F.col("over_limit")).select(*more, *SECTION_ALERT_COLUMNS)


def zone_visits(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Visits: ``zone_id, vid, xway, dir, visit_no, start_time, end_time,
    n_reports, entry_seg`` (null when the visit touches no boundary)."""
    return zone_visit_summary(reports, zones, order).select(
        "zone_id", *TRAJECTORY_KEY, "visit_no", "start_time", "end_time", "n_reports",
        "entry_seg")


def zone_traversals(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                    order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Visits with both an entry and an exit: ``zone_id, vid, xway, dir,
    visit_no, entry_seg, time1, pos1, time2, pos2, limit``."""
    return _traversals(zone_visit_summary(reports, zones, order)).select(
        "zone_id", *TRAJECTORY_KEY, "visit_no", "entry_seg", "time1", "pos1", "time2", "pos2", "limit")


def _traversals(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("exit").isNotNull()).select(
        "*", F.col("entry.time").alias("time1"), F.col("entry.pos").alias("pos1"),
        F.col("exit.time").alias("time2"), F.col("exit.pos").alias("pos2"))


def average_speed_mph(pos1: Column, pos2: Column, time1: Column, time2: Column) -> Column:
    """``|pos2 - pos1| / (time2 - time1)`` metres per second, in mph.

    Divides first, then multiplies, in double precision; null unless time
    advances.
    """
    dt = time2.cast("long") - time1.cast("long")
    dist = F.abs(pos2.cast("long") - pos1.cast("long")).cast("double")
    return F.when(dt > 0, dist / dt.cast("double") * F.lit(MPH_PER_METRE_PER_SECOND))


def traversal_speeds(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                     order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Traversals whose time advances, with ``avg_spd`` (mph, unrounded) and
    ``over_limit`` (``avg_spd`` above the zone's limit)."""
    return _speeds(zone_traversals(reports, zones, order))


def _speeds(t: DataFrame) -> DataFrame:
    spd = average_speed_mph(F.col("pos1"), F.col("pos2"), F.col("time1"), F.col("time2"))
    return (t.where(F.col("time2") > F.col("time1"))
             .withColumn("avg_spd", spd)
             .withColumn("over_limit", F.col("avg_spd") > F.col("limit")))


def section_alerts(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                   order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One alert per traversal whose average speed is above its zone's limit
    (compared before any rounding): ``zone_id, time1, time2, vid, xway, dir,
    avg_spd``."""
    return (traversal_speeds(reports, zones, order).where(F.col("over_limit"))
            .select("zone_id", *SECTION_ALERT_COLUMNS))


def incomplete_traversals(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                          order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Visits that give no average speed, with the reason: ``no_entry`` (no
    boundary report), ``no_exit`` (no later report on the opposite boundary)
    or ``no_time`` (the exit is not later in time than the entry)."""
    v = zone_visit_summary(reports, zones, order)
    reason = (F.when(F.col("entry_seg").isNull(), F.lit("no_entry"))
               .when(F.col("exit").isNull(), F.lit("no_exit"))
               .when(F.col("exit.time") <= F.col("entry.time"), F.lit("no_time")))
    return (v.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select("zone_id", *TRAJECTORY_KEY, "visit_no", "start_time", "end_time", "reason"))


def visit_durations(reports: DataFrame, zones: Zones = (STANDARD_ZONE,),
                    order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Every visit of every zone with how long it lasted and what it gave:
    ``zone_id, vid, xway, dir, visit_no, start_time, end_time, duration_s,
    n_reports, outcome`` where ``outcome`` is ``speed`` for a traversal with
    an average speed, else the reason of :func:`incomplete_traversals`.
    Long visits that give no speed point at congestion or stopped traffic
    rather than speeding."""
    v = zone_visit_summary(reports, zones, order)
    outcome = (F.when(F.col("entry_seg").isNull(), F.lit("no_entry"))
                .when(F.col("exit").isNull(), F.lit("no_exit"))
                .when(F.col("exit.time") <= F.col("entry.time"), F.lit("no_time"))
                .otherwise(F.lit("speed")))
    return v.select("zone_id", *TRAJECTORY_KEY, "visit_no", "start_time", "end_time",
                    (F.col("end_time") - F.col("start_time")).alias("duration_s"),
                    "n_reports", outcome.alias("outcome"))
