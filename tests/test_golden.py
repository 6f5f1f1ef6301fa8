"""Hand-derived cases for the three detectors."""


from roadsense.functions.columns import render_section, render_speed
from roadsense.operators.section import section_alerts
from roadsense.operators.speed import speed_alerts
from tests.conftest import case_rows, reports_df

SECTION_CASES = {
    1: ([(0, 51, 83000), (30, 52, 84000), (60, 52, 85000), (90, 54, 87000), (120, 56, 90200),
         (150, 56, 91000), (180, 57, 92000)], ["30,150,1,0,0,130.49"]),
    2: ([(0, 56, 91000), (30, 54, 88000), (60, 52, 85000)], ["0,60,2,0,0,223.69"]),
    3: ([(0, 52, 84000), (30, 54, 87000), (60, 55, 89000), (90, 57, 92000)], []),
    4: ([(0, 52, 84000), (30, 56, 84804)], []),
    5: ([(0, 52, 84000), (17, 56, 84456)], ["0,17,5,0,0,60.00"]),
    6: ([(0, 52, 84000), (31, 56, 85000)], ["0,31,6,0,0,72.16"]),
    7: ([(0, 52, 84000), (32, 56, 85000)], []),
    8: ([(0, 54, 87000), (30, 52, 85000), (60, 56, 91000)], ["30,60,8,0,0,447.39"]),
    9: ([(0, 52, 84000), (30, 56, 90200), (60, 52, 84500)], ["0,30,9,0,0,462.30"]),
    10: ([(0, 52, 84000), (10, 51, 83000), (20, 56, 91000)], []),
    11: ([(0, 52, 84000), (0, 56, 91000)], []),
    12: ([(0, 52, 84000), (30, 56, 85000), (60, 57, 92000), (90, 56, 91000), (120, 52, 89000)],
         ["0,30,12,0,0,74.56", "90,120,12,0,0,149.13"]),
    13: ([(0, 52, 84000), (30, 56, 91000), (60, 56, 90200)], ["0,60,13,0,0,231.15"]),
}

STOP_CASES = {
    1: ([(0, 10, 16500), (30, 10, 16500), (60, 10, 16500)], []),
    2: ([(0, 10, 16500), (30, 10, 16500), (60, 10, 16500), (90, 10, 16500)],
        ["0,90,2,0,10,0,16500"]),
    3: ([(t, 10, 16500) for t in (0, 30, 60, 90, 120, 150)],
        ["0,90,3,0,10,0,16500", "30,120,3,0,10,0,16500", "60,150,3,0,10,0,16500"]),
    4: ([(0, 10, 16500), (30, 10, 16501), (60, 10, 16500), (90, 10, 16500)], []),
    5: ([(0, 10, 16500), (30, 10, 16500), (60, 10, 16500), (9000, 10, 16500)],
        ["0,9000,5,0,10,0,16500"]),
    6: ([(0, 10, 16500), (30, 10, 16500), (60, 11, 18000), (90, 10, 16500), (120, 10, 16500)],
        ["0,120,6,0,10,0,16500"]),
    7: ([(0, 10, 16500)] * 4, ["0,0,7,0,10,0,16500"]),
}


def _lines(df, render):
    return sorted(r[0] for r in df.select(render.alias("l")).collect())


def test_speed_radar(spark):
    rows = [(0, 1, 90, 0, 1, 0, 10, 16100), (30, 1, 91, 0, 1, 0, 10, 17300),
            (60, 1, 100, 2, 1, 0, 11, 18600), (60, 1, 100, 2, 1, 0, 11, 18600),
            (90, 1, None, 2, 1, 0, 11, 18600)]
    got = _lines(speed_alerts(reports_df(spark, rows)), render_speed())
    assert got == ["30,1,0,91", "60,1,2,100", "60,1,2,100"]


def test_section_cases(spark):
    rows, expected = [], []
    for vid, (points, lines) in SECTION_CASES.items():
        rows += case_rows(vid, points)
        expected += lines
    # A last report with another direction neither ends nor extends a visit.
    rows += [(0, 14, 50, 0, 1, 0, 52, 84000), (30, 14, 50, 0, 1, 1, 56, 91000)]
    got = _lines(section_alerts(reports_df(spark, rows)), render_section())
    assert got == sorted(expected)


def test_section_cases_with_small_chunks(spark):
    """Splitting every key into many chunks gives the same alerts."""
    rows, expected = [], []
    for vid, (points, lines) in SECTION_CASES.items():
        rows += case_rows(vid, points)
        expected += lines
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = _lines(section_alerts(reports_df(spark, rows)), render_section())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == sorted(expected)


def test_no_zones_gives_no_alerts(spark):
    rows = case_rows(1, SECTION_CASES[1][0])
    assert section_alerts(reports_df(spark, rows), zones=[]).count() == 0


def test_single_segment_and_reversed_zones(spark):
    """A one-segment zone exits on a later report of that segment; a zone
    with lo above hi has no inside."""
    from roadsense.operators.section import Zone
    rows = case_rows(1, [(0, 30, 48300), (30, 30, 49000), (60, 30, 49500), (90, 31, 50000)])
    zones = [Zone(7, 30, 30, limit_mph=10.0), Zone(8, 31, 30, limit_mph=0.0)]
    got = sorted(tuple(r) for r in section_alerts(reports_df(spark, rows), zones=zones)
                 .select("zone_id", "time1", "time2").collect())
    assert got == [(7, 0, 60)]
