"""Strict line validation and the text scan, on lines made up for the test."""

import os
import tempfile

from roadsense.sources.ingest import file_summary, invalid_lines, parse_lines, strict_ingest
from roadsense.sources.text import scan_lines

GOOD = [
    ("1,2,3,4,5,6,7,8,x", (1, 2, 3, 4, 5, 6, 7, 8)),
    ("1, 2,3,4,5,6,7,8", (1, 2, 3, 4, 5, 6, 7, 8)),
    ("\t1,2 ,3,4,5,6,7,8\r", (1, 2, 3, 4, 5, 6, 7, 8)),
    ("+1,-2,03,4,5,6,7,8", (1, -2, 3, 4, 5, 6, 7, 8)),
    ("1,2,3,4,5,6,7,8,", (1, 2, 3, 4, 5, 6, 7, 8)),
    ("2147483647,-2147483648,0,0,0,0,0,0", (2147483647, -2147483648, 0, 0, 0, 0, 0, 0)),
    ("1,2,3,4,5,6,7,8," + "junk," * 1200, (1, 2, 3, 4, 5, 6, 7, 8)),
]

BAD = [
    ("time,vid,spd,xway,lane,dir,seg,pos", "bad_field", 0),
    ("", "blank", None),
    (" \t ", "blank", None),
    ("1,2,3", "too_few_fields", None),
    ("1,,3,4,5,6,7,8", "bad_field", 1),
    ("1,2,3.5,4,5,6,7,8", "bad_field", 2),
    ('"1",2,3,4,5,6,7,8', "bad_field", 0),
    ("1,2,95,4,x,6,7,8", "bad_field", 4),
    ("1,2,3,4,5,6,7,2147483648", "bad_field", 7),
    ("1,2,3,4,5,6,７,8", "bad_field", 6),
    ("1,2,3,4,5,6,7", "too_few_fields", None),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "src_file string, line_no bigint, value string")


def test_valid_lines_parse(spark):
    rows = [("a.csv", i + 1, v) for i, (v, _) in enumerate(GOOD)]
    got = parse_lines(_lines(spark, rows)).orderBy("line_no").collect()
    assert all(r.valid for r in got)
    assert [tuple(r[c] for c in ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"))
            for r in got] == [t for _, t in GOOD]


def test_invalid_lines_have_reasons(spark):
    rows = [("b.csv", i + 1, v) for i, (v, _, _) in enumerate(BAD)]
    got = invalid_lines(_lines(spark, rows)).orderBy("line_no").collect()
    assert [(r.reason, r.bad_field) for r in got] == [(r, f) for _, r, f in BAD]


def test_strict_ingest_rejects_whole_files(spark):
    rows = ([("good.csv", 1, GOOD[0][0]), ("good.csv", 2, GOOD[1][0])]
            + [("bad.csv", 1, GOOD[0][0]), ("bad.csv", 2, BAD[3][0]), ("bad.csv", 3, BAD[1][0])])
    result = strict_ingest(_lines(spark, rows))
    assert sorted((r.src_file, r.line_no) for r in result.rows.collect()) == [
        ("good.csv", 1), ("good.csv", 2)]
    assert [(r.src_file, r.first_invalid_line) for r in result.rejected.collect()] == [
        ("bad.csv", 2)]
    summary = {r.src_file: r for r in file_summary(parse_lines(_lines(spark, rows))).collect()}
    assert summary["bad.csv"].invalid_lines == 2 and not summary["bad.csv"].accepted
    assert summary["good.csv"].lines == 2 and summary["good.csv"].accepted


def test_scan_keeps_every_character_and_numbers_lines(spark):
    # Made-up file contents: padding, tabs, carriage returns, long and
    # non-ASCII lines, empty lines and repeated lines.
    files = {
        "in/a.csv": ["1,2,3,4,5,6,7,8", "", " 1,2,3,4,5,6,7,8\t", "x" * 7000, "1,2,3,4,5,6,7,8"],
        "in/sub/b.csv": ["dir\rinside", "ünï,cödé", "trailing\r"],
        "c.csv": ["only"],
    }
    root = tempfile.mkdtemp(prefix="roadsense-scan-")
    for rel, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(v + "\n" for v in lines))
    got = sorted(tuple(r) for r in scan_lines(spark, root).collect())
    expected = sorted((f, i + 1, v) for f, lines in files.items() for i, v in enumerate(lines))
    assert got == expected


def test_fail_fast_ingest_stops_on_a_bad_line(spark):
    import pytest
    from roadsense.sources.ingest import fail_fast_ingest
    good = _lines(spark, [("a.csv", 1, GOOD[0][0]), ("a.csv", 2, GOOD[3][0])])
    assert fail_fast_ingest(good).select("time").count() == 2
    bad = _lines(spark, [("a.csv", 1, GOOD[0][0]), ("a.csv", 2, BAD[7][0])])
    with pytest.raises(Exception, match="invalid report line a.csv:2"):
        fail_fast_ingest(bad).select("time").collect()
