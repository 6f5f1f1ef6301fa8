"""Traffic and alert reports built on the detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions.columns import render_section, render_speed, render_stop
from roadsense.operators.speed import SPEED_LIMIT_MPH

TRAFFIC_WINDOW_S = 300
ALERT_WINDOW_S = 900
SECTION_QUANTILES = (0.50, 0.85, 0.95)


def _window_start(time_col: str, width_s: int):
    return (F.floor(F.col(time_col) / F.lit(width_s)) * F.lit(width_s)).cast("int")


def segment_traffic_counts(reports: DataFrame, width_s: int = TRAFFIC_WINDOW_S) -> DataFrame:
    """Reports and distinct vehicles per expressway, direction, segment and
    fixed window of ``width_s`` seconds."""
    return (reports.groupBy("xway", "dir", "seg", _window_start("time", width_s)
                            .alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.countDistinct("vid").alias("vehicles")))


def approx_segment_traffic(reports: DataFrame, width_s: int = TRAFFIC_WINDOW_S,
                           rsd: float = 0.02) -> DataFrame:
    """Like :func:`segment_traffic_counts` but with a HyperLogLog estimate of
    the distinct vehicles, which merges in fixed memory per group."""
    return (reports.groupBy("xway", "dir", "seg", _window_start("time", width_s)
                            .alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.approx_count_distinct("vid", rsd).alias("approx_vehicles")))


# Reported speed meaning a sensor fault rather than a measurement.
SENSOR_FAULT_SPEEDS = (255,)


def segment_speed_profile(reports: DataFrame, width_s: int = TRAFFIC_WINDOW_S,
                          fault_speeds: tuple[int, ...] = SENSOR_FAULT_SPEEDS) -> DataFrame:
    """Flow speed per expressway, direction, segment and window: reports,
    usable speeds (not null, not a fault code), their mean and largest
    value, and how many reports were speeding (above 90 mph)."""
    spd = F.col("spd")
    usable = spd.isNotNull() & ~spd.isin(*fault_speeds)
    return (reports.groupBy("xway", "dir", "seg", _window_start("time", width_s)
                            .alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("reports"),
                        F.count(F.when(usable, spd)).alias("speeds"),
                        F.avg(F.when(usable, spd)).alias("mean_spd"),
                        F.max(F.when(usable, spd)).alias("max_spd"),
                        F.count(F.when(usable & (spd > SPEED_LIMIT_MPH), spd)).alias("speeding")))


def speeding_hotspots(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports, speeding reports and missing speeds per expressway, direction
    and segment, with the speeding share."""
    speeding = F.sum(F.when(F.col("spd") > limit, 1).otherwise(0)).cast("long")
    nulls = F.sum(F.when(F.col("spd").isNull(), 1).otherwise(0)).cast("long")
    return (reports.groupBy("xway", "dir", "seg")
                   .agg(F.count(F.lit(1)).alias("reports"), speeding.alias("speeding"),
                        nulls.alias("null_spd"))
                   .withColumn("share", F.col("speeding") / F.col("reports").cast("double")))


def traversal_speed_quantiles(speeds: DataFrame,
                              quantiles: tuple[float, ...] = SECTION_QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of traversal speed per expressway and direction
    (``p50, p85, p95`` by default) from the rows of ``traversal_speeds``."""
    q = F.percentile_approx("avg_spd", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (speeds.groupBy("xway", "dir")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                  .select("xway", "dir", "n",
                          *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def section_speed_stats(speeds: DataFrame, limit: float = 60.0) -> DataFrame:
    """Traversal count, alert count, mean and largest speed per expressway and
    direction, from the rows of ``traversal_speeds``."""
    return (speeds.groupBy("xway", "dir")
                  .agg(F.count(F.lit(1)).alias("traversals"),
                       F.sum(F.when(F.col("avg_spd") > limit, 1).otherwise(0))
                       .cast("long").alias("alerts"),
                       F.avg("avg_spd").alias("mean_spd"),
                       F.max("avg_spd").alias("max_spd")))


def tagged_alerts(speed: DataFrame, section: DataFrame, stop: DataFrame) -> DataFrame:
    """The three alert kinds in one frame: ``kind, vid, xway, time`` where
    ``time`` is the alert's event time (exit or last report for section and
    stop alerts)."""
    return (speed.select(F.lit("speed").alias("kind"), "vid", "xway", "time")
            .unionByName(section.select(F.lit("section").alias("kind"), "vid", "xway",
                                        F.col("time2").alias("time")))
            .unionByName(stop.select(F.lit("stop").alias("kind"), "vid", "xway",
                                     F.col("time2").alias("time"))))


def vehicle_offence_summary(alerts: DataFrame) -> DataFrame:
    """Per vehicle, its speed, section and stop alert counts, from
    :func:`tagged_alerts`."""
    def count(kind):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("long")
    return alerts.groupBy("vid").agg(count("speed").alias("speed_alerts"),
                                     count("section").alias("section_alerts"),
                                     count("stop").alias("stop_alerts"))


def alert_counts_by_window(alerts: DataFrame, width_s: int = ALERT_WINDOW_S) -> DataFrame:
    """Alerts per expressway, kind and event-time window, from
    :func:`tagged_alerts`."""
    return (alerts.groupBy("xway", "kind", _window_start("time", width_s).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("alerts")))


def render_alert_lines(speed: DataFrame, section: DataFrame, stop: DataFrame) -> DataFrame:
    """Every alert as one headerless comma-separated line: ``kind, line``."""
    return (speed.select(F.lit("speed").alias("kind"), render_speed().alias("line"))
            .unionByName(tracked_alert_lines(section, stop)))


def tracked_alert_lines(section: DataFrame, stop: DataFrame) -> DataFrame:
    """The lines of the alerts that come from several reports of a vehicle."""
    return (section.select(F.lit("section").alias("kind"), render_section().alias("line"))
            .unionByName(stop.select(F.lit("stop").alias("kind"), render_stop().alias("line"))))


def corrections(given: DataFrame, right: DataFrame) -> DataFrame:
    """What turns the rows ``given`` into the ``right`` ones, both with the same
    columns and repeated rows counting each.

    Adds ``change`` (``add`` or ``withdraw``) and ``copies``, how many of the
    row.  One grouping of signed counts; equal rows cancel out before the
    shuffle as far as they meet in a task.
    """
    signed = given.withColumn("_n", F.lit(-1)).unionByName(right.withColumn("_n", F.lit(1)))
    return (signed.groupBy(*given.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
            .withColumn("change", F.when(F.col("_n") > 0, F.lit("add")).otherwise(F.lit("withdraw")))
            .withColumn("copies", F.abs("_n")).drop("_n"))


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Trips and their mean duration for each pair of segments: ``xway, dir,
    from_seg, to_seg, trips, mean_duration_s``."""
    return (trips.groupBy("xway", "dir", "from_seg", "to_seg")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("end_time") - F.col("start_time")).alias("mean_duration_s")))
