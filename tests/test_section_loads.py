"""Section control over loads equals section control over all reports at once.
The reports are made up: vehicles go to and fro around the section, so many
visits run across the end of a load."""

import random

import pytest

from roadsense.operators.section import SECTION_ALERT_COLUMNS, Zone, continued_visits, section_alerts, visit_alerts
from roadsense.plans.jobs import section_control_load, section_load_alerts
from tests.conftest import reports_df


def wandering(seed, vehicles=60, reports=40):
    draw = random.Random(seed)
    rows = []
    for vid in range(vehicles):
        time, seg = draw.randrange(60), draw.choice([50, 52, 56])
        for _ in range(reports):
            rows.append((time, vid // 2, 50, 0, 1, 0, seg, seg * 1609 + draw.randrange(1609)))
            time += draw.choice([10, 30, 30, 31, 32])
            seg = min(58, max(50, seg + draw.choice([-1, 1, 1, 2])))
    return rows


def alerts(df):
    return sorted(map(tuple, df.select(*SECTION_ALERT_COLUMNS).collect()))


@pytest.mark.parametrize("gap", [31, None])
def test_visits_go_on_over_loads(spark, gap):
    reports = reports_df(spark, wandering(3))
    zones = [Zone(1, 52, 56, 60.0, gap)]
    whole = alerts(section_alerts(reports, zones))
    borders = [0, 250, 280, 700, 5000, 6000]  # one load shorter than a visit, one without reports
    saved, found, carried = None, [], 0
    for start, end in zip(borders, borders[1:]):
        load = reports.where(f"time >= {start} AND time < {end}")
        visits = continued_visits(load, saved, end if end < borders[-1] else None, zones).checkpoint()
        found += alerts(visit_alerts(visits.where("NOT open")))
        saved = visits.where("open")
        carried += saved.count()
    assert carried > 5 and len(whole) > 5
    assert sorted(found) == whole


def test_a_failed_load_runs_again(spark, tmp_path):
    reports = reports_df(spark, wandering(4))
    loads = [(no, reports.where(f"time >= {no * 400} AND time < {no * 400 + 400}")) for no in range(4)]
    root = str(tmp_path / "loads")
    section_control_load(spark, root, loads[0][1], 0, 400)
    with pytest.raises(ValueError):
        section_control_load(spark, root, loads[2][1], 2, 1200)
    with pytest.raises(Exception):  # fails while it writes
        section_control_load(spark, root, loads[1][1].withColumn("pos", reports.pos + (reports.vid / 0).cast("int")), 1, 800)
    for no, load in loads:
        section_control_load(spark, root, load, no, no * 400 + 400 if no < 3 else None)
    first = section_load_alerts(spark, root).collect()
    assert not section_control_load(spark, root, loads[3][1], 3, None)
    assert sorted(section_load_alerts(spark, root).collect()) == sorted(first)
    assert alerts(section_load_alerts(spark, root)) == alerts(section_alerts(reports.where("time < 1600")))
