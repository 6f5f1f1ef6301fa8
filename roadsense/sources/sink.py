"""Writing alerts as headerless CSV part files named by alert kind, and
reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import ALERT_PREFIXES

_ALERT_FIELDS = {
    "speed": ["time", "vid", "xway", "spd"],
    "section": ["time1", "time2", "vid", "xway", "dir", "avg_spd"],
    "stop": ["time1", "time2", "vid", "xway", "seg", "dir", "pos"],
}


def alert_fields(alerts: DataFrame, kind: str) -> DataFrame:
    """The written columns of an alert kind; ``avg_spd`` as text with two
    decimals, everything else as plain integers."""
    cols = [F.format_string("%.2f", F.col(c)).alias(c) if c == "avg_spd" else F.col(c)
            for c in _ALERT_FIELDS[kind]]
    return alerts.select(*cols)


def write_alerts(alerts: DataFrame, path: str, kind: str, mode: str = "errorifexists") -> str:
    """Write alerts of one kind as headerless ``<prefix>-*.csv`` part files.

    The prefix is ``radar``, ``radarTramo`` or ``accidente``.  Fields hold
    only digits, a sign and a decimal point, so no value is quoted.
    """
    (alert_fields(alerts, kind).write.mode(mode)
     .option("header", "false")
     .option("mapreduce.output.basename", ALERT_PREFIXES[kind])
     .csv(path))
    return path


def read_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every written alert file under ``folder``: ``prefix``
    (the file name up to its first ``-``) and ``line``."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv").text(folder)
            .select(F.regexp_extract(F.col("_metadata.file_name"), r"^([^-]+)-", 1)
                    .alias("prefix"), F.col("value").alias("line")))
