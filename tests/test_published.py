"""Publications appear whole or not at all."""

import pytest

from roadsense.plans.jobs import publish_alerts, published_alerts
from roadsense.sources.published import publication, publications, publish


def test_a_failed_writer_leaves_nothing_to_see(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(5)

    def fails(folder):
        rows.write.parquet(f"{folder}/a")
        raise OSError("made up for the test")
    with pytest.raises(OSError):
        publish(spark, root, "one", fails)
    assert publications(spark, root) == []
    assert publish(spark, root, "one", lambda p: rows.write.parquet(f"{p}/a"), {"top": 3})
    assert not publish(spark, root, "one", fails)  # it is there, so nothing is written
    assert publication(spark, root, "one").notes == {"top": 3}
    assert spark.read.parquet(*publication(spark, root, "one").files).count() == 5


def test_a_manifest_cut_short_counts_as_absent(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, "one", lambda p: spark.range(2).write.parquet(p))
    manifest = tmp_path / "_manifests" / "one.json"
    (tmp_path / "_manifests" / ".one.json.crc").unlink()
    manifest.write_text(manifest.read_text()[:-5])
    assert publications(spark, root) == []
    assert publish(spark, root, "one", lambda p: spark.range(3).write.parquet(p))
    assert spark.read.parquet(*publications(spark, root)[0].files).count() == 3


def test_alert_windows(spark, tmp_path):
    speed = spark.createDataFrame([(899, 1, 0, 95), (900, 1, 0, 99), (900, 1, 0, 99)], "time int, vid int, xway int, spd int")
    stop = spark.createDataFrame([(10, 900, 2, 0, 10, 0, 16500)], "time1 int, time2 int, vid int, xway int, seg int, dir int, pos int")
    for start in (0, 900, 0, 900):
        publish_alerts(spark, str(tmp_path), {"speed": speed, "stop": stop}, start)
    assert sorted(map(tuple, published_alerts(spark, str(tmp_path)).collect())) == [
        (0, "speed", "899,1,0,95"), (900, "speed", "900,1,0,99"), (900, "speed", "900,1,0,99"),
        (900, "stop", "10,900,2,0,10,0,16500")]
    assert published_alerts(spark, str(tmp_path / "none")).collect() == []
