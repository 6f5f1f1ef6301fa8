"""Streaming jobs over report files landing in a folder.

Stage one, :func:`start_file_ingest`, picks up each new file once (the file
source records processed files in its checkpoint, so a restart or a file
landing again under a processed name adds nothing).  A micro-batch holds
whole files, so strict validation can reject a file whole.  Each batch
writes its accepted typed rows to ``<out>/reports``, its rejected files to
``<out>/rejected`` and, for the radar, its alerts, every output under a
``batch=<id>`` folder that is committed by one rename: a retried batch
finds its folder committed and writes nothing twice.

Stage two, :func:`start_landed_detector`, streams the committed typed rows
into a stateful detector (section control or stop detection) and commits
its alerts the same way.  In production both stages run continuously.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import ALERT_PREFIXES, render_section, render_speed, render_stop
from roadsense.operators.section import STANDARD_ZONE
from roadsense.sources.ingest import TYPED_LINE_COLUMNS, file_summary, parse_lines
from roadsense.sources.sink import alert_fields
from roadsense.sources.text import number_lines, raw_lines
from roadsense.streaming import detectors

TYPED_LINE_SCHEMA = ("src_file string, line_no bigint, time int, vid int, spd int, xway int, "
                     "lane int, dir int, seg int, pos int")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit_batch(spark: SparkSession, root: str, batch_id: int,
                 write: Callable[[str], None]) -> bool:
    """Write one batch's output to ``<root>/batch=<id>`` exactly once.

    ``write`` fills a fresh attempt folder, which one rename then makes the
    batch folder.  When the batch folder already exists an earlier attempt
    committed the same output, and nothing is written.  A failed rename
    raises, so that the query stops before its checkpoint moves on.  Attempt folders
    start with ``_`` so readers skip any left by a failed attempt.
    """
    target, fs = _hadoop_path(spark, f"{root}/batch={batch_id}")
    if fs.exists(target):
        return False
    attempt = f"{root}/_attempt-{batch_id}-{uuid.uuid4().hex[:8]}"
    write(attempt)
    src, _ = _hadoop_path(spark, attempt)
    fs.mkdirs(target.getParent())
    if fs.rename(src, target):
        return True
    if fs.exists(target):  # another attempt was faster
        return False
    raise OSError(f"cannot rename {attempt} to {target}")


def _ingest_batch(input_dir: str, output_dir: str, radar: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(number_lines(batch, input_dir)).persist()
        try:
            files = file_summary(parsed)
            commit_batch(spark, f"{output_dir}/rejected", batch_id, lambda p: (
                files.where(~F.col("accepted"))
                .select("src_file", "first_invalid_line", "invalid_lines").write.parquet(p)))
            accepted = (parsed.join(files.where(F.col("accepted")).select("src_file"),
                                    "src_file", "left_semi").select(*TYPED_LINE_COLUMNS))
            commit_batch(spark, f"{output_dir}/reports", batch_id,
                         lambda p: accepted.write.parquet(p))
            if radar:
                alerts = accepted.where(F.col("spd") > 90)
                commit_batch(spark, f"{output_dir}/{ALERT_PREFIXES['speed']}", batch_id,
                             lambda p: alert_fields(alerts, "speed").write.option(
                                 "mapreduce.output.basename", ALERT_PREFIXES["speed"]).csv(p))
                commit_batch(spark, f"{output_dir}/alerts", batch_id, lambda p: alerts.select(
                    "src_file", "line_no", render_speed().alias("line")).write.parquet(p))
        finally:
            parsed.unpersist()
    return handle


def start_file_ingest(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                      radar: bool = False, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Start strict typed ingest of files landing in ``input_dir``.

    With ``radar``, each batch also writes its speed alerts as
    ``radar-*.csv`` part files and as rows ``src_file, line_no, line`` under
    ``<out>/alerts``.  Returns the streaming query.
    """
    stream = raw_lines(spark, input_dir, streaming=True, files_per_batch=files_per_batch)
    writer = (stream.writeStream.foreachBatch(_ingest_batch(input_dir, output_dir, radar))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landed_reports(spark: SparkSession, output_dir: str, streaming: bool = True):
    """The committed typed rows of :func:`start_file_ingest`."""
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(TYPED_LINE_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(f"{output_dir}/reports"))


def _tie(df: DataFrame) -> DataFrame:
    # File, then line: a string that sorts like the pair.
    return df.withColumn("_tie", F.concat(F.col("src_file"), F.lit("\u0000"),
                                          F.lpad(F.col("line_no").cast("string"), 19, "0")))


def _alerts_batch(output_dir: str, kind: str):
    render = {"section": render_section, "stop": render_stop}[kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_batch(spark, f"{output_dir}/{ALERT_PREFIXES[kind]}", batch_id,
                     lambda p: alert_fields(batch, kind).write.option(
                         "mapreduce.output.basename", ALERT_PREFIXES[kind]).csv(p))
        commit_batch(spark, f"{output_dir}/alerts", batch_id,
                     lambda p: batch.select(render().alias("line")).write.parquet(p))
    return handle


def start_landed_detector(spark: SparkSession, ingest_dir: str, output_dir: str,
                          checkpoint: str, kind: str, lateness: str = "2 hours",
                          available_now: bool = True):
    """Stream the typed rows committed under ``ingest_dir`` into section
    control (``kind="section"``, event-time order, ties by file and line)
    or stop detection (``kind="stop"``, arrival order: file, then line), and
    commit ``radarTramo``/``accidente`` part files and alert lines per
    batch under ``output_dir``."""
    reports = _tie(read_landed_reports(spark, ingest_dir))
    if kind == "section":
        alerts = detectors.zone_alerts_stream(reports, [STANDARD_ZONE], lateness,
                                              order_col="_tie").drop("zone_id")
    else:
        alerts = detectors.stop_alerts_stream(reports, order_col="_tie")
    writer = (alerts.writeStream.foreachBatch(_alerts_batch(output_dir, kind))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything committed under ``root`` (attempt folders are skipped)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
