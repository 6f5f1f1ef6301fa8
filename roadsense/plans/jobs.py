"""End-to-end detector jobs over a folder of landed report files.

Each job takes an input folder of comma-separated report files and an output
folder.  It reads the files once, validates every line strictly, rejects
whole every file holding an invalid line (listing it with its first bad
line under ``<output>/rejected``), and writes the alerts as headerless CSV
part files: ``<output>/radar`` (``radar-*.csv``), ``<output>/radarTramo``
and ``<output>/accidente``.  The accepted typed reports are written once to
``<output>/reports`` and every detector reads them from there.

Within a key, the landed reports are taken in event-time order, ties broken
by file and line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import (
    ALERT_PREFIXES,
    REPORT_COLUMNS,
    render_section,
    render_speed,
    render_stop,
)
from roadsense.operators.section import continued_visits, section_alerts, visit_alerts
from roadsense.operators.speed import speed_alerts
from roadsense.operators.stops import stop_alerts
from roadsense.operators.traffic import ALERT_WINDOW_S
from roadsense.sources.ingest import TYPED_LINE_COLUMNS, file_summary, parse_lines
from roadsense.sources.published import publication, publications, publish
from roadsense.sources.sink import write_alerts
from roadsense.sources.text import scan_lines

# Order of landed reports within a key: event time, then file and line.
LANDED_ORDER = ("time", "src_file", "line_no")


@dataclass
class Landed:
    """Validated landed files: accepted typed reports and rejected files."""

    reports: DataFrame
    rejected: DataFrame


def validate_landed(spark: SparkSession, input_dir: str, output_dir: str) -> Landed:
    """Read and validate every landed file once.

    Writes the per-file verdicts to ``<output>/files``, the rejected files to
    ``<output>/rejected`` and the accepted typed rows to ``<output>/reports``.
    """
    staged_path = f"{output_dir}/lines"
    parse_lines(scan_lines(spark, input_dir)).select(
        "src_file", "line_no", "valid", *REPORT_COLUMNS).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    file_summary(staged).write.parquet(f"{output_dir}/files")
    files = spark.read.parquet(f"{output_dir}/files")
    (files.where(~F.col("accepted")).select("src_file", "first_invalid_line", "invalid_lines")
     .write.parquet(f"{output_dir}/rejected"))
    accepted = files.where(F.col("accepted")).select("src_file")
    (staged.join(accepted, "src_file", "left_semi").select(*TYPED_LINE_COLUMNS)
     .write.parquet(f"{output_dir}/reports"))
    return Landed(reports=spark.read.parquet(f"{output_dir}/reports"),
                  rejected=spark.read.parquet(f"{output_dir}/rejected"))


def _speed(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("spd") > 90).select("src_file", "line_no", "time", "vid", "xway",
                                                   "spd")


def _section(reports: DataFrame) -> DataFrame:
    return section_alerts(reports, order=LANDED_ORDER)


def _stop(reports: DataFrame) -> DataFrame:
    return stop_alerts(reports, order=LANDED_ORDER)


def speed_radar_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Speed radar: alerts above 90 mph as ``radar-*.csv`` part files.

    Returns ``src_file, line_no, line`` for every alert.
    """
    landed = validate_landed(spark, input_dir, output_dir)
    alerts = _speed(landed.reports)
    write_alerts(speed_alerts(alerts), f"{output_dir}/{ALERT_PREFIXES['speed']}", "speed")
    return alerts.select("src_file", "line_no", render_speed().alias("line"))


def section_control_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Section control over segments 52 to 56 as ``radarTramo-*.csv`` part
    files.  Returns ``line`` for every alert."""
    landed = validate_landed(spark, input_dir, output_dir)
    alerts = _section(landed.reports)
    write_alerts(alerts, f"{output_dir}/{ALERT_PREFIXES['section']}", "section")
    return alerts.select(render_section().alias("line"))


def stop_detection_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stop detection as ``accidente-*.csv`` part files.  Returns ``line``
    for every alert."""
    landed = validate_landed(spark, input_dir, output_dir)
    alerts = _stop(landed.reports)
    write_alerts(alerts, f"{output_dir}/{ALERT_PREFIXES['stop']}", "stop")
    return alerts.select(render_stop().alias("line"))


def all_detectors_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """All three detectors from one read and validation of the input, each
    kind in its own folder.  Returns ``kind, line`` for every alert."""
    landed = validate_landed(spark, input_dir, output_dir)
    reports = landed.reports
    speed, section, stop = _speed(reports), _section(reports), _stop(reports)
    write_alerts(speed_alerts(speed), f"{output_dir}/{ALERT_PREFIXES['speed']}", "speed")
    write_alerts(section, f"{output_dir}/{ALERT_PREFIXES['section']}", "section")
    write_alerts(stop, f"{output_dir}/{ALERT_PREFIXES['stop']}", "stop")
    return (speed.select(F.lit("speed").alias("kind"), render_speed().alias("line"))
            .unionByName(section.select(F.lit("section").alias("kind"),
                                        render_section().alias("line")))
            .unionByName(stop.select(F.lit("stop").alias("kind"), render_stop().alias("line"))))


def publish_alerts(spark: SparkSession, root: str, alerts: dict[str, DataFrame], window_start: int,
                   width_s: int = ALERT_WINDOW_S) -> bool:
    """Publish the alerts of one window of event time as headerless CSV part
    files that readers see all at once.

    ``alerts`` maps kinds to alerts; those of one report count by its time, the
    others by the time of their last report.  A window that is published already
    is left as it is.
    """
    def write(folder: str) -> None:
        for kind, rows in alerts.items():
            at = F.col("time" if kind == "speed" else "time2")
            write_alerts(rows.where(at.between(window_start, window_start + width_s - 1)),
                         f"{folder}/{ALERT_PREFIXES[kind]}", kind)
    return publish(spark, root, f"window-{window_start:012d}", write)


def published_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every line that readers see: ``window_start, kind, line``."""
    kinds = {prefix: kind for kind, prefix in ALERT_PREFIXES.items()}
    files = [f for p in publications(spark, root) for f in p.files]
    lines = (spark.read.text(files).select("value", F.col("_metadata.file_path").alias("path"))
             if files else spark.createDataFrame([], "value string, path string"))
    prefix = F.regexp_extract("path", r"/([^/-]+)-[^/]*$", 1)
    return lines.select(F.regexp_extract("path", r"/window-([0-9]+)/", 1).cast("int").alias("window_start"),
                        F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[prefix].alias("kind"),
                        F.col("value").alias("line"))


def section_control_load(spark: SparkSession, root: str, reports: DataFrame, load_no: int,
                         load_end: int | None) -> bool:
    """Section control over one load of reports, published under ``root``.

    ``reports`` holds the load's own rows only.  Visits that the load before left
    open come from what it published, and those open at ``load_end`` (see
    :func:`~roadsense.operators.section.continued_visits`) are saved for the next.
    Visits over and open are published together, so a load that failed can be run
    again, and one that is published already is left as it is.
    """
    before = publication(spark, root, _load_name(load_no - 1))
    if not before and any(p.name < _load_name(load_no) for p in publications(spark, root)):
        raise ValueError(f"load {load_no - 1} is not published yet")
    saved = spark.read.parquet(*before.files).where("open") if before else None
    return publish(spark, root, _load_name(load_no),
                   lambda folder: continued_visits(reports, saved, load_end).write.parquet(folder))


def _load_name(load_no: int) -> str:
    return f"load-{load_no:08d}"


def section_load_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of all published loads: ``load_no``, the load in which the visit
    was known to be over, and the columns of a section alert."""
    files = [f for p in publications(spark, root) for f in p.files]
    if not files:
        return spark.createDataFrame([], "load_no int, time1 int, time2 int, vid int, xway int, dir int, avg_spd double")
    load_no = F.regexp_extract(F.col("_metadata.file_path"), r"/load-([0-9]+)/", 1).cast("int")
    return visit_alerts(spark.read.parquet(*files).where("NOT open").withColumn("load_no", load_no), "load_no")
