"""Section control over several thousand zones, against a plain pass."""

import random

from roadsense.operators.section import zone_visits
from tests.conftest import reports_df


def test_thousands_of_zones_match_brute_force(spark):
    draw = random.Random(5)
    zones = [(i, draw.choice([None, 0, 1]), lo := draw.randrange(90), lo + draw.randrange(-1, 4), 60.0, 31)
             for i in range(4000)]
    rows = [(30 * t, vid, 50, vid % 2, 1, 0, 10 * vid + t // 2, 0) for vid in range(6) for t in range(12)]
    table = spark.createDataFrame(
        zones, "zone_id long, xway int, lo_seg int, hi_seg int, limit_mph double, max_gap_s int")
    got = {(r.zone_id, r.vid, r.start_time, r.end_time, r.n_reports)
           for r in zone_visits(reports_df(spark, rows), table).collect()}
    want = set()
    for zone, xway, lo, hi, _, _ in zones:
        for vid in range(6):  # segments only grow, so a zone is visited once
            times = [r[0] for r in rows if r[1] == vid and lo <= r[6] <= hi and xway in (None, r[3])]
            if times:
                want.add((zone, vid, times[0], times[-1], len(times)))
    assert got == want
