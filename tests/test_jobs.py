"""The jobs over landed files, end to end, with made-up files that raise alerts
of all three kinds, and one file that must be rejected."""

import os

import pytest

from roadsense.plans import jobs
from roadsense.streaming import files
from tests.conftest import case_rows
from tests.test_golden import SECTION_CASES, STOP_CASES

FAST = [(5, 900, 91, 3, 1, 0, 10, 16100), (35, 900, 90, 3, 1, 0, 11, 17800), (65, 900, 255, 3, 1, 0, 12, 19400)]


def landed_reports():
    rows = list(FAST)
    for vid, (points, _) in SECTION_CASES.items():
        rows += case_rows(vid, points)
    for vid, (points, _) in STOP_CASES.items():
        rows += case_rows(100 + vid, points, xway=1)
    return sorted(rows, key=lambda r: r[0])


EXPECTED = {
    "speed": ["5,900,3,91", "65,900,3,255"],
    "section": sorted(line for _, lines in SECTION_CASES.values() for line in lines),
    "stop": sorted(",".join([*f[:2], str(100 + int(f[2])), "1", *f[4:]])
                   for _, lines in STOP_CASES.values() for f in (line.split(",") for line in lines)),
}
PREFIXES = {"speed": "radar", "section": "radarTramo", "stop": "accidente"}


def land(folder, name, rows, mtime):
    path = folder / name
    path.write_text("".join(",".join(map(str, r)) + "\n" for r in rows))
    os.utime(path, (mtime, mtime))


@pytest.fixture
def landed(tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    rows = landed_reports()
    for i, cut in enumerate((rows[:30], rows[30:55], rows[55:])):
        land(folder, f"{i}.csv", cut, 1_700_000_000 + i)
    # Its alerts must not appear, as the file has a line that doesn't parse.
    land(folder, "bad.csv", [(0, 901, 120, 0, 1, 0, 1, 1), ("time",)], 1_700_000_010)
    return folder


def written(folder, kind):
    paths = [p for p in folder.rglob("*.csv") if p.name.startswith(PREFIXES[kind] + "-")]
    return sorted(line for p in paths for line in p.read_text().splitlines())


@pytest.mark.parametrize("job,kinds", [
    ("speed_radar_job", ["speed"]), ("section_control_job", ["section"]), ("stop_detection_job", ["stop"]),
    ("all_detectors_job", ["speed", "section", "stop"])])
def test_job_writes_and_returns_its_alerts(spark, landed, tmp_path, job, kinds):
    out = tmp_path / "out"
    got = getattr(jobs, job)(spark, str(landed), str(out)).collect()
    for kind in kinds:
        lines = sorted(r.line for r in got if len(kinds) == 1 or r.kind == kind)
        assert lines == written(out / PREFIXES[kind], kind) == EXPECTED[kind]
    assert [r.src_file for r in spark.read.parquet(str(out / "rejected")).collect()] == ["bad.csv"]


@pytest.mark.parametrize("kind", ["section", "stop"])
def test_stream_job_gives_the_same_alerts_across_a_restart(spark, landed, tmp_path, kind):
    out, alerts = tmp_path / "ingest", tmp_path / "alerts"
    late = [landed / "1.csv", landed / "2.csv"]
    held = [(p.name, p.read_text()) for p in late]
    for path in late:
        path.unlink()

    def run():
        files.start_file_ingest(spark, str(landed), str(out), str(tmp_path / "ck1"), files_per_batch=1).awaitTermination()
        files.start_landed_detector(spark, str(out), str(alerts), str(tmp_path / "ck2"), kind).awaitTermination()
    run()
    for i, (name, text) in enumerate(held):
        (landed / name).write_text(text)
        os.utime(landed / name, (1_700_000_020 + i,) * 2)
    # Far later reports outside the section move event time past all visits.
    for i in range(2):
        land(landed, f"z{i}.csv", [(100_000 + i, -1, 0, 0, 0, 0, -1, -1)], 1_700_000_030 + i)
        run()
    assert written(alerts, kind) == EXPECTED[kind]
    assert sorted(r.line for r in files.read_committed(spark, f"{alerts}/alerts", "line string").collect()) == EXPECTED[kind]
