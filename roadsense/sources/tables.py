"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import REPORT_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed position reports: the eight report fields and ``seq``."""
    return read_table(spark, folder, "position_reports").select(*REPORT_COLUMNS, "seq")


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed report lines: ``src_file, line_no, value``."""
    return read_table(spark, folder, "report_lines").select("src_file", "line_no", "value")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Average-speed control sections."""
    return read_table(spark, folder, "section_zones").select(
        F.col("zone_id").cast("long"), "name", F.col("xway").cast("int"),
        F.col("lo_seg").cast("int"), F.col("hi_seg").cast("int"),
        F.col("limit_mph").cast("double"), F.col("max_gap_s").cast("int"))
