"""Relations between reports that must hold on any data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadsense.operators.quality import dedup_reports
from roadsense.plans import reports
from roadsense.sources.tables import read_reports

FOLDERS = ["sf0.001", "odd"]


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_laws(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    alerts = reports.zone_section_alerts(spark, path)
    speeds = reports.zone_traversal_speeds(spark, path)
    cols = ["zone_id", "time1", "time2", "vid", "xway", "dir", "avg_spd"]
    assert _bag(speeds.where("over_limit"), cols) == _bag(alerts, cols)
    standard = cols[1:]
    assert _bag(alerts.where(F.col("zone_id") == 1), standard) == _bag(
        reports.section_speed_alerts(spark, path), standard)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visits_split_into_speeds_and_incomplete(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    key = ["vid", "xway", "dir", "visit_no"]
    visits = _bag(reports.zone_visits(spark, path), key)
    done = _bag(reports.traversal_speeds(spark, path), key)
    failed = _bag(reports.incomplete_traversals(spark, path), key)
    assert done + failed == visits
    assert not (set(done) & set(failed))


@pytest.mark.parametrize("folder", FOLDERS)
def test_no_gap_limit_keeps_alerts_of_visits_without_long_gaps(spark, data_dir, folder):
    """An alert whose visit neither starts nor ends at a silence above 31 s
    is also an alert when silences never split visits."""
    path = f"{data_dir}/{folder}"
    cols = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
    unlimited = _bag(reports.section_speed_alerts_no_gap_limit(spark, path), cols)
    visits = {(r.vid, r.xway, r.dir, r.visit_no): (r.start_time, r.end_time)
              for r in reports.zone_visits(spark, path).collect()}
    inside = "BETWEEN 52 AND 56"
    pairs = (reports.vehicle_trajectories(spark, path)
             .where(f"seg {inside} AND prev_seg {inside} AND time - prev_time > 31").collect())
    starts = {(r.vid, r.xway, r.dir, r.time) for r in pairs}
    ends = {(r.vid, r.xway, r.dir, r.prev_time) for r in pairs}
    alerts = reports.traversal_speeds(spark, path).where("avg_spd > 60.0").collect()
    checked = 0
    for a in alerts:
        start, end = visits[(a.vid, a.xway, a.dir, a.visit_no)]
        if (a.vid, a.xway, a.dir, start) in starts or (a.vid, a.xway, a.dir, end) in ends:
            continue
        assert unlimited[(a.time1, a.time2, a.vid, a.xway, a.dir, a.avg_spd)] >= 1
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stop_and_quality_laws(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    episodes = reports.stop_episodes(spark, path)
    total = episodes.agg(F.sum("n_alerts")).first()[0] or 0
    assert total == reports.stop_alerts(spark, path).count()
    raw = read_reports(spark, path)
    once = dedup_reports(raw)
    assert _bag(dedup_reports(once)) == _bag(once)
    keys = raw.select("vid", "xway", "dir").distinct().count()
    pairs = reports.report_gap_profile(spark, path).agg(F.sum("pairs")).first()[0] or 0
    assert pairs == raw.count() - keys
    every = _bag(reports.speed_alerts(spark, path))
    distinct = _bag(reports.speed_alerts_deduplicated(spark, path))
    assert set(every) == set(distinct)
    assert all(distinct[k] <= every[k] for k in distinct)


@pytest.mark.parametrize("folder", FOLDERS)
def test_accepted_files_are_the_ingested_ones(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    summary = reports.file_validation_summary(spark, path)
    accepted = {r.src_file for r in summary.where("accepted").collect()}
    ingested = {r.src_file for r in reports.ingest_reports(spark, path).select("src_file")
                .distinct().collect()}
    assert accepted == ingested
    good = reports.quarantine_bad_lines(spark, path).count()
    bad = reports.validate_report_lines(spark, path).count()
    assert good + bad == spark.read.parquet(f"{path}/report_lines.parquet").count()
