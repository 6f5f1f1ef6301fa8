"""Named reports over a folder of stored tables.

Each function takes a session and the folder holding ``position_reports``,
``report_lines`` and ``section_zones`` (one parquet table each) and returns
its result as a DataFrame.  Reports whose job is to produce a table write it
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.operators import quality, traffic
from roadsense.operators.section import (
    SECTION_ALERT_COLUMNS,
    STANDARD_ZONE,
    Zone,
    incomplete_traversals as _incomplete,
    section_alerts,
    tag_zone,
    traversal_speeds as _traversal_speeds,
    visit_durations,
    zone_traversals as _zone_traversals,
    zone_visits as _zone_visits,
)
from roadsense.operators.speed import speed_alerts as _speed_alerts
from roadsense.operators.stops import stop_alerts as _stop_alerts
from roadsense.operators.stops import stop_episode_zones as _stop_episode_zones
from roadsense.operators.stops import stop_incidents as _stop_incidents
from roadsense.operators.stops import stop_episodes as _stop_episodes
from roadsense.operators.trajectory import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    last_n_reports as _last_n_reports,
    trips,
    vehicle_trajectories as _vehicle_trajectories,
)
from roadsense.operators.jams import traffic_jams as _traffic_jams
from roadsense.operators.tracks import flow_and_density, track_links
from roadsense.operators.tracks import shared_id_tracks as _shared_id_tracks
from roadsense.plans.jobs import publish_alerts, published_alerts, section_control_load, section_load_alerts
from roadsense.session import work_path
from roadsense.sources.ingest import file_summary, invalid_lines, parse_lines
from roadsense.sources.sink import read_alert_files, write_alerts
from roadsense.sources.tables import read_report_lines, read_reports, read_zones
from roadsense.functions.columns import ALERT_PREFIXES, REPORT_COLUMNS

# Seconds of event time in one load of reports.
LOAD_S = 3600

TRAVERSAL_KEY = ["vid", "xway", "dir", "visit_no"]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- Detectors ---------------------------------------------------------------

def speed_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Speed radar: every report above 90 mph."""
    return _speed_alerts(read_reports(spark, tables))


def speed_alerts_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Speed radar over distinct reports, so a copy does not alert twice.

    Filtering on speed before deduplicating gives the same rows (speed is
    part of a report's identity) and shuffles only the fast reports.
    """
    fast = read_reports(spark, tables).where(F.col("spd") > 90).select(*REPORT_COLUMNS)
    return _speed_alerts(fast.distinct())


def stop_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stop detection: four consecutive equal positions of a key."""
    return _stop_alerts(read_reports(spark, tables))


def stop_alerts_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Stop detection over distinct reports, each at its first arrival."""
    return _stop_alerts(quality.dedup_reports(read_reports(spark, tables)))


def stop_alerts_arrival_order(spark: SparkSession, tables: str) -> DataFrame:
    """Stop detection taking each key's reports in arrival order."""
    return _stop_alerts(read_reports(spark, tables), order=ARRIVAL_ORDER)


def stop_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Maximal runs of at least four equal positions, one row each."""
    return _stop_episodes(read_reports(spark, tables))


def stop_episode_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Stop episodes inside a control zone of the zone table."""
    zones = read_zones(spark, tables)
    return _stop_episode_zones(read_reports(spark, tables), zones)


def stop_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Stops that overlap in time on one stretch of road, merged to incidents."""
    return _stop_incidents(read_reports(spark, tables))


def section_speed_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Section control over segments 52 to 56: traversals above 60 mph."""
    return section_alerts(read_reports(spark, tables)).select(*SECTION_ALERT_COLUMNS)


def section_speed_alerts_arrival_order(spark: SparkSession, tables: str) -> DataFrame:
    """Section control taking each key's reports in arrival order."""
    return section_alerts(read_reports(spark, tables), order=ARRIVAL_ORDER).select(
        *SECTION_ALERT_COLUMNS)


def section_speed_alerts_no_gap_limit(spark: SparkSession, tables: str) -> DataFrame:
    """Section control where only an outside report or the end of input
    closes a visit."""
    zone = Zone(STANDARD_ZONE.zone_id, STANDARD_ZONE.lo_seg, STANDARD_ZONE.hi_seg,
                STANDARD_ZONE.limit_mph, max_gap_s=None)
    return section_alerts(read_reports(spark, tables), zones=[zone]).select(
        *SECTION_ALERT_COLUMNS)


def section_control_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Section control over loads of one hour each, taken one after the other.
    Visits open at the end of a load are continued in the next, and no load
    reads the reports of another."""
    root = work_path(spark, "section_loads")
    reports = read_reports(spark, tables)
    first, last = reports.agg(F.min("time"), F.max("time")).first()
    if first is not None:
        for load_no in range(first // LOAD_S, last // LOAD_S + 1):
            start, end = load_no * LOAD_S, (load_no + 1) * LOAD_S
            section_control_load(spark, root, reports.where(F.col("time").between(start, end - 1)), load_no,
                                 end if end <= last else None)
    return section_load_alerts(spark, root)


def zone_section_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Section control for every zone of the zone table."""
    zones = read_zones(spark, tables)
    return section_alerts(read_reports(spark, tables), zones=zones)


def zone_traversal_speeds(spark: SparkSession, tables: str) -> DataFrame:
    """Average traversal speed for every zone, alerting or not."""
    zones = read_zones(spark, tables)
    return _traversal_speeds(read_reports(spark, tables), zones=zones).select(
        "zone_id", "vid", "xway", "dir", "time1", "pos1", "time2", "pos2", "avg_spd",
        "over_limit")


def zone_visit_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Duration, report count and outcome of every visit of every zone."""
    zones = read_zones(spark, tables)
    return visit_durations(read_reports(spark, tables), zones=zones)


# --- Building blocks ---------------------------------------------------------

def zone_tagged_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Every report flagged as inside section 52-56 and as on its boundary."""
    return tag_zone(read_reports(spark, tables))


def vehicle_trajectories(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle, expressway and direction: reports numbered in order,
    each with its predecessor."""
    return _vehicle_trajectories(read_reports(spark, tables))


def last_n_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The window of the last four reports of each report's stop key."""
    return _last_n_reports(read_reports(spark, tables))


def zone_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of section 52-56 per vehicle, expressway and direction."""
    return _zone_visits(read_reports(spark, tables)).drop("zone_id")


def zone_traversals(spark: SparkSession, tables: str) -> DataFrame:
    """Entry and exit of every visit of section 52-56 that has both."""
    return _zone_traversals(read_reports(spark, tables)).select(
        *TRAVERSAL_KEY, "entry_seg", "time1", "pos1", "time2", "pos2")


def traversal_speeds(spark: SparkSession, tables: str) -> DataFrame:
    """Average speed of every traversal of section 52-56."""
    return _traversal_speeds(read_reports(spark, tables)).select(
        *TRAVERSAL_KEY, "time1", "time2", "pos1", "pos2", "avg_spd")


def incomplete_traversals(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of section 52-56 that give no speed, with the reason."""
    return _incomplete(read_reports(spark, tables)).drop("zone_id")


def shared_id_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct report with the track of the vehicle that sent it, also
    where many vehicles share one id."""
    return _shared_id_tracks(_distinct_reports(spark, tables, "shared_id_tracks"))


def _distinct_reports(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return _written(quality.dedup_reports(read_reports(spark, tables)), work_path(spark, name))


# --- Data quality ------------------------------------------------------------

def duplicate_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Reports received more than once."""
    return quality.duplicate_reports(read_reports(spark, tables))


def dedup_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct reports at their first arrival, written as a table."""
    return _distinct_reports(spark, tables, "dedup_reports")


def late_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Reports received after one more than 30 s later in event time."""
    return quality.late_reports(read_reports(spark, tables))


def seg_pos_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Reports whose segment disagrees with their position."""
    return quality.seg_pos_mismatch(read_reports(spark, tables))


def report_gap_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of gaps between consecutive reports, per expressway."""
    return quality.report_gap_profile(read_reports(spark, tables))


def speed_sensor_check(spark: SparkSession, tables: str) -> DataFrame:
    """How far each vehicle's reported speeds are from those that its
    positions imply."""
    return quality.speed_sensor_check(read_reports(spark, tables))


def report_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, nulls, distinct values and range of every report column."""
    return quality.report_quality_profile(read_reports(spark, tables))


def top_reporting_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vehicle ids with the most reports."""
    return quality.top_reporting_vehicles(read_reports(spark, tables))


# --- Traffic and alert reports -----------------------------------------------

def segment_traffic_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Reports and distinct vehicles per segment and 5-minute window."""
    return traffic.segment_traffic_counts(read_reports(spark, tables))


def approx_segment_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Reports and estimated distinct vehicles per segment and 5-minute window."""
    return traffic.approx_segment_traffic(read_reports(spark, tables))


def segment_speed_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and top usable speed per segment and 5-minute window."""
    return traffic.segment_speed_profile(read_reports(spark, tables))


def traffic_flow_density(spark: SparkSession, tables: str) -> DataFrame:
    """Flow, density and mean speed per segment and 5-minute window, from how
    vehicles move between reports."""
    return flow_and_density(track_links(read_reports(spark, tables)))


def traffic_jams(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of slow traffic that hang together in space and time."""
    return _traffic_jams(read_reports(spark, tables))


def origin_destination_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Trips from each segment to each other, and how long they take."""
    return traffic.origin_destination_matrix(trips(read_reports(spark, tables)))


def speeding_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Reports and speeding reports per expressway, direction and segment."""
    return traffic.speeding_hotspots(read_reports(spark, tables))


def traversal_speed_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 85th and 95th percentile traversal speed."""
    return traffic.traversal_speed_quantiles(_traversal_speeds(read_reports(spark, tables)))


def section_speed_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Traversal count, alerts, mean and top speed per expressway and direction."""
    return traffic.section_speed_stats(_traversal_speeds(read_reports(spark, tables)))


def _all_alerts(spark: SparkSession, tables: str):
    reports = read_reports(spark, tables)
    return (_speed_alerts(reports), section_alerts(reports).select(*SECTION_ALERT_COLUMNS),
            _stop_alerts(reports))


def vehicle_offence_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle, how many alerts of each kind it raised."""
    return traffic.vehicle_offence_summary(traffic.tagged_alerts(*_all_alerts(spark, tables)))


def alert_counts_by_window(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per expressway, kind and 15-minute window."""
    return traffic.alert_counts_by_window(traffic.tagged_alerts(*_all_alerts(spark, tables)))


def render_alert_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every alert of the three kinds as a comma-separated line."""
    return traffic.render_alert_lines(*_all_alerts(spark, tables))


def alert_correction_job(spark: SparkSession, tables: str) -> DataFrame:
    """Alert lines to add to those raised in arrival order, and lines to
    withdraw, now that late reports are in their place in event time."""
    reports = read_reports(spark, tables)
    live, final = (traffic.tracked_alert_lines(
        section_alerts(reports, order=order), _stop_alerts(reports, order=order))
        for order in (ARRIVAL_ORDER, EVENT_ORDER))
    return traffic.corrections(live, final)


def alert_publication_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all alerts, one window of 15 minutes after the other, and return
    what readers see after the last."""
    root = work_path(spark, "publications")
    alerts = {kind: _written(rows, f"{root}/alerts/{kind}")
              for kind, rows in zip(("speed", "section", "stop"), _all_alerts(spark, tables))}
    last = read_reports(spark, tables).agg(F.max("time")).first()[0]
    for start in range(0, (last if last is not None else -1) + 1, traffic.ALERT_WINDOW_S):
        publish_alerts(spark, f"{root}/published", alerts, start)
    return published_alerts(spark, f"{root}/published")


def alert_sink_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the three alert kinds as prefixed CSV part files, each kind in
    its own folder, and read every written line back."""
    root = work_path(spark, "alerts")
    frames = dict(zip(("speed", "section", "stop"), _all_alerts(spark, tables)))
    back = None
    for kind, alerts in frames.items():
        folder = write_alerts(alerts, f"{root}/{ALERT_PREFIXES[kind]}", kind)
        part = read_alert_files(spark, folder).select(F.lit(kind).alias("kind"), "prefix", "line")
        back = part if back is None else back.unionByName(part)
    return back


# --- Report lines ------------------------------------------------------------

def ingest_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Strict typed ingest of the landed lines: files holding an invalid line
    are rejected whole and listed; accepted rows are written as a table."""
    root = work_path(spark, "ingest_reports")
    parsed = _written(parse_lines(read_report_lines(spark, tables)), f"{root}/parsed")
    files = _written(file_summary(parsed), f"{root}/files")
    accepted = files.where(F.col("accepted")).select("src_file")
    files.where(~F.col("accepted")).select("src_file", "first_invalid_line").write.parquet(
        f"{root}/rejected")
    rows = parsed.join(accepted, "src_file", "left_semi")
    return _written(rows.select("src_file", "line_no", *REPORT_COLUMNS), f"{root}/accepted")


def validate_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line the typed ingest rejects, with the reason."""
    return invalid_lines(read_report_lines(spark, tables))


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient ingest: valid lines of every file become typed rows; invalid
    lines are written to a quarantine table unchanged."""
    root = work_path(spark, "quarantine")
    parsed = _written(parse_lines(read_report_lines(spark, tables)), f"{root}/parsed")
    parsed.where(~F.col("valid")).select("src_file", "line_no", "value").write.parquet(f"{root}/quarantine")
    return _written(parsed.where("valid").select("src_file", "line_no", *REPORT_COLUMNS), f"{root}/valid")


def file_validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: valid and invalid lines, first bad line, verdict and
    time range; written beside the accepted typed rows."""
    root = work_path(spark, "file_validation")
    parsed = _written(parse_lines(read_report_lines(spark, tables)), f"{root}/parsed")
    summary = _written(file_summary(parsed), f"{root}/summary")
    accepted = summary.where(F.col("accepted")).select("src_file")
    parsed.join(accepted, "src_file", "left_semi").select(
        "src_file", "line_no", *REPORT_COLUMNS).write.parquet(f"{root}/accepted")
    return summary
