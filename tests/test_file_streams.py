"""Streaming ingest of landed files: each file once, whole, restartable,
and a retried batch writes nothing twice.  File contents are made up for
the test."""

import os
import tempfile

from roadsense.streaming import files

GOOD_A = ["0,1,95,0,1,0,10,16500", "30,1,50,0,1,0,10,16500"]
GOOD_B = ["60,2,99,1,1,0,11,18000", " 90,2,99,1,1,0,11,18000 ,extra"]
BAD_C = ["120,3,50,0,1,0,12,19400", "time,vid,spd,xway,lane,dir,seg,pos"]


def _land(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + "\n" for v in lines))
    os.utime(path, (mtime, mtime))


def _run(spark, landed, out, ck):
    files.start_file_ingest(spark, landed, out, ck, radar=True, files_per_batch=1) \
        .awaitTermination()


def test_ingest_stream_restart_and_relanding(spark):
    root = tempfile.mkdtemp(prefix="roadsense-filestream-")
    landed, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    os.makedirs(landed)
    _land(landed, "a.csv", GOOD_A, 1_700_000_000)
    _land(landed, "c.csv", BAD_C, 1_700_000_001)
    _run(spark, landed, out, ck)
    _land(landed, "b.csv", GOOD_B, 1_700_000_002)
    # The same name landing again is not picked up a second time.
    _land(landed, "a.csv", GOOD_A, 1_700_000_003)
    _run(spark, landed, out, ck)
    rows = files.read_committed(spark, f"{out}/reports", files.TYPED_LINE_SCHEMA).collect()
    assert sorted((r.src_file, r.line_no, r.time) for r in rows) == [
        ("a.csv", 1, 0), ("a.csv", 2, 30), ("b.csv", 1, 60), ("b.csv", 2, 90)]
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/rejected")
    assert [(r.src_file, r.first_invalid_line) for r in rejected.collect()] == [("c.csv", 2)]
    alerts = files.read_committed(spark, f"{out}/alerts",
                                  "src_file string, line_no bigint, line string").collect()
    assert sorted(r.line for r in alerts) == ["0,1,0,95", "60,2,1,99", "90,2,1,99"]
    radar = spark.read.option("recursiveFileLookup", "true").text(f"{out}/radar")
    assert sorted(r.value for r in radar.collect()) == ["0,1,0,95", "60,2,1,99", "90,2,1,99"]


def test_commit_batch_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="roadsense-commit-")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert files.commit_batch(spark, root, 7, lambda p: df.write.parquet(p))
    # A retry of the same batch finds it committed and writes nothing.
    assert not files.commit_batch(spark, root, 7, lambda p: df.write.parquet(p))
    assert spark.read.option("recursiveFileLookup", "true").parquet(root).count() == 2
