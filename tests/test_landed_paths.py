import threading

import pytest

from roadsense.operators import sequence
from roadsense.sources.ingest import parse_lines
from roadsense.sources.text import scan_lines
from roadsense.streaming import files


def test_carriage_return_inside_a_field_is_no_number(spark):
    rows = [("1,2\r,3,4,5,6,7,8",), ("1,2,3,4,5,6,7,8\r,x",), ("1,2,3,4,5,6,7,8\r",)]
    got = parse_lines(spark.createDataFrame(rows, "value string")).select("valid").collect()
    assert [r.valid for r in got] == [False, False, True]


def test_source_paths_keep_special_characters(spark, tmp_path):
    root = tmp_path / "my dir"
    for name in ("x y/a b%20+.csv", "s/c.csv"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("1\n2\n")
    got = {(r.src_file, r.line_no) for r in scan_lines(spark, str(root)).collect()}
    assert got == {(n, i) for n in ("x y/a b%20+.csv", "s/c.csv") for i in (1, 2)}


class NoRename:
    """A file system on which every rename fails."""

    def __init__(self, fs):
        self.exists, self.mkdirs = fs.exists, fs.mkdirs

    def rename(self, src, target):
        return False


def test_failed_rename_stops_the_batch(spark, tmp_path, monkeypatch):
    real = files._hadoop_path
    with monkeypatch.context() as patch:
        patch.setattr(files, "_hadoop_path", lambda s, path: (real(s, path)[0], NoRename(real(s, path)[1])))
        with pytest.raises(OSError):
            files.commit_batch(spark, str(tmp_path / "out"), 0, spark.range(3).write.parquet)
    assert files.commit_batch(spark, str(tmp_path / "out"), 0, spark.range(3).write.parquet)
    assert not files.commit_batch(spark, str(tmp_path / "out"), 0, spark.range(3).write.parquet)
    assert spark.read.parquet(str(tmp_path / "out" / "batch=0")).count() == 3


def test_overlapping_pauses_leave_adaptive_execution_on(spark):
    key, inside = "spark.sql.adaptive.enabled", threading.Barrier(2, timeout=5)
    before = spark.conf.get(key)

    def pause():
        inside.wait()
        with sequence._adaptive_off(spark):
            assert spark.conf.get(key) == "false"
    threads = [threading.Thread(target=pause) for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert spark.conf.get(key) == before
