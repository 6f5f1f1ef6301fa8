"""Incidents, corrections and predecessors against plain computations on
made-up reports, cut into many chunks."""

import random
from collections import Counter

import pytest

from roadsense.operators.quality import speed_sensor_check
from roadsense.operators.traffic import corrections
from tests.conftest import reports_df


@pytest.fixture
def many_chunks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_reports_at_one_time_share_their_predecessor(spark, many_chunks):
    draw = random.Random(7)
    rows = [(draw.randrange(40) * 10, draw.choice([0, 0, 0, 5]), draw.choice([None, 40, 255]), 0, 1, 0, 10, draw.randrange(9000), i)
            for i in range(400)]
    rows += rows[:20]
    want = {}
    for time, vid, spd, *_, pos, _ in rows:
        before = [r for r in rows if r[1] == vid and r[0] < time]
        last = max(before, key=lambda r: (r[0], r[8]), default=None)
        if last and spd is not None and time - last[0] <= 31:
            want.setdefault(vid, []).append(abs(spd - abs(pos - last[7]) / (time - last[0]) * 2.2369362920544))
    got = {r.vid: r for r in speed_sensor_check(reports_df(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for vid, diffs in want.items():
        assert got[vid].compared == len(diffs) and got[vid].max_diff == pytest.approx(max(diffs))
        assert got[vid].mean_diff == pytest.approx(sum(diffs) / len(diffs))


def test_corrections_turn_one_side_into_the_other(spark):
    draw = random.Random(9)
    given, right = ([(draw.choice("ab"), str(draw.randrange(12))) for _ in range(60)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "kind string, line string") for rows in (given, right)]
    held = Counter(given)
    for r in corrections(*frames).collect():
        assert r.copies > 0
        held[r.kind, r.line] += r.copies if r.change == "add" else -r.copies
    assert +held == Counter(right)
    assert corrections(frames[0], frames[0]).count() == 0
