"""Jams against a flood fill over made-up reports."""

import random

import pytest

from roadsense.operators.jams import traffic_jams
from tests.conftest import reports_df


def filled(slow):
    """Groups of cells (minute, seg) that touch."""
    left, groups = set(slow), []
    while left:
        group, edge = [], [left.pop()]
        while edge:
            m, s = edge.pop()
            group.append((m, s))
            near = {(m + 1, s), (m - 1, s), (m, s + 1), (m, s - 1)} & left
            left -= near
            edge += near
        groups.append(sorted(group))
    return groups


def test_jams_are_slow_cells_that_touch(spark):
    draw = random.Random(2)
    slow = {(m, s): draw.randrange(45) for m in range(30) for s in range(30) if draw.random() < 0.55}
    # A long way round: one jam whose ends meet only through all of it.
    for turn in range(0, 20, 2):
        slow |= {(100 + turn, s): 10 for s in range(12)} | {(101 + turn, 11 if turn % 4 == 0 else 0): 20}
    rows = [(m * 60 + 5, 1, spd, 0, 1, 0, s, 0) for (m, s), spd in slow.items()]
    rows += [(m * 60 + 9, 2, spd, 0, 1, 0, s, 0) for m, s in slow for spd in (None, 255)]
    rows += [(m * 60, 3, 45, 0, 1, 0, s, 0) for m in range(30) for s in range(30) if (m, s) not in slow]
    groups = filled(slow)
    want = {(g[0][0] * 60, g[0][1], g[-1][0] * 60 + 60, min(s for _, s in g), max(s for _, s in g), len(g)):
            sum(slow[c] for c in g) / len(g) for g in groups}
    got = {tuple(r)[2:8]: r.mean_spd for r in traffic_jams(reports_df(spark, rows)).collect()}
    assert len(want) > 10 and max(w[5] for w in want) > 100
    assert got == pytest.approx(want)


def test_no_reports_no_jams(spark):
    assert traffic_jams(reports_df(spark, [])).count() == 0
