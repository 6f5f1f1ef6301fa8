"""Vehicles that share one id are told apart; the reports are made up."""

import pytest

from roadsense.operators.tracks import _in_stretches, flow_and_density, shared_id_tracks, track_links
from tests.conftest import reports_df

MPH = 2.2369362920544


def drive(speed, start, pos, reports, dir_=0, step=30):
    """Reports of a vehicle with the default id 0 at an even speed."""
    ahead = -1 if dir_ else 1
    return [(start + i * step, 0, speed, 0, 1, dir_, 0, pos + ahead * round(speed / MPH * step * i)) for i in range(reports)]


def test_interleaved_vehicles_get_tracks_of_their_own(spark):
    vehicles = [drive(60, 0, 1000, 70), drive(90, 7, 1000, 50), drive(0, 3, 5000, 9), drive(60, 0, 90000, 33, dir_=1)]
    rows = [(*r, 1000 * v + i) for v, rs in enumerate(vehicles) for i, r in enumerate(rs)]
    rows += [(9000, 0, None, 0, 1, 0, 0, 10, 9001), (9010, 0, None, 0, 1, 0, 0, 10, 9002)]
    got = {r.seq: (r.track_seq, r.n) for r in shared_id_tracks(reports_df(spark, rows)).collect()}
    want = {1000 * v + i: (1000 * v, i + 1) for v, rs in enumerate(vehicles) for i in range(len(rs))}
    assert got == want | {9001: (9001, 1), 9002: (9002, 1)}


def test_many_vehicles_under_one_id_over_several_stretches_of_time(spark):
    # More of them within a step than are compared one by one.
    vehicles = [drive(60, v % 30, 5000 * v, 50) for v in range(150)]
    reports = reports_df(spark, [(*r, 1000 * v + i) for v, rs in enumerate(vehicles) for i, r in enumerate(rs)])
    got = {r.seq: (r.track_seq, r.n) for r in shared_id_tracks(reports).collect()}
    assert got == {1000 * v + i: (1000 * v, i + 1) for v in range(150) for i in range(50)}
    # Few reports go to two tasks.
    assert _in_stretches(reports).count() < 1.2 * reports.count()


def test_time_and_way_are_shared_out(spark):
    # From 100 m before a border to 300 m after it, over the end of a window.
    rows = [(290, 5, 45, 0, 1, 0, 0, 1509), (310, 5, 45, 0, 1, 0, 1, 1909), (320, 5, 0, 0, 1, 0, 1, 1909)]
    got = {(r.seg, r.window_start): r for r in flow_and_density(track_links(reports_df(spark, rows))).collect()}
    seconds = {(0, 0): 5, (1, 0): 5, (1, 300): 20}
    assert {cell: r.vehicle_s for cell, r in got.items()} == pytest.approx(seconds)
    assert got[1, 300].vehicle_m == pytest.approx(200) and got[1, 300].mean_mph == pytest.approx(10 * MPH)


def test_time_under_a_busy_id_adds_up(spark):
    reports = reports_df(spark, [r for v in range(150) for r in drive(60, v % 30, 5000 * v, 30)])
    cells = flow_and_density(track_links(reports))
    assert sum(r.vehicle_s for r in cells.collect()) == pytest.approx(150 * 29 * 30)


def test_copies_of_a_report_count_once(spark):
    reports = reports_df(spark, drive(60, 0, 5000, 60))
    links = track_links(reports.union(reports).union(reports.where("seq % 7 = 0")))
    assert sorted(links.collect()) == sorted(track_links(reports).collect()) and links.count() == 59


def test_no_reports(spark):
    none = reports_df(spark, [])
    assert shared_id_tracks(none).count() == 0
    assert flow_and_density(track_links(none)).count() == 0
