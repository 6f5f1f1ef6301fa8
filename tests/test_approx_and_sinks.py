"""Queries without exact SQL: approximate counts and quantiles are checked
against exact brute force; the alert sink must round-trip every line."""

import math
from collections import Counter

import pytest

from roadsense.plans import reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_segment_traffic_close_to_exact(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    exact = {tuple(r[:4]): (r.reports, r.vehicles)
             for r in reports.segment_traffic_counts(spark, path).collect()}
    approx = {tuple(r[:4]): (r.reports, r.approx_vehicles)
              for r in reports.approx_segment_traffic(spark, path).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for k, (n, v) in exact.items():
        a_n, a_v = approx[k]
        assert a_n == n and a_v >= 1
        close += abs(a_v - v) <= max(1, 0.05 * v)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traversal_speed_quantiles_within_rank_error(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    groups = {}
    for r in reports.traversal_speeds(spark, path).collect():
        groups.setdefault((r.xway, r.dir), []).append(r.avg_spd)
    got = {(r.xway, r.dir): r for r in reports.traversal_speed_quantiles(spark, path).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.n == n and row.p50 <= row.p85 <= row.p95
        for q, v in ((0.50, row.p50), (0.85, row.p85), (0.95, row.p95)):
            r = max(1, math.ceil(q * n))
            slack = max(1, 0.01 * n)
            ok = [j for j in range(1, n + 1) if values[j - 1] == v and abs(j - r) <= slack]
            assert ok, (k, q, v)


def test_alert_sink_roundtrip(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    prefix = {"speed": "radar", "section": "radarTramo", "stop": "accidente"}
    expected = Counter((r.kind, prefix[r.kind], r.line)
                       for r in reports.render_alert_lines(spark, path).collect())
    got = Counter(tuple(r) for r in reports.alert_sink_roundtrip(spark, path).collect())
    assert got == expected
