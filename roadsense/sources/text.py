"""Scanning a folder of landed report text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(col):
    return F.regexp_replace(col, _SCHEME, "")


def raw_lines(spark: SparkSession, folder: str, streaming: bool = False,
              files_per_batch: int | None = None) -> DataFrame:
    """Every line under ``folder`` with its file path and split start.

    Only a line feed ends a line, so a value keeps blanks, tabs, inner
    carriage returns and any other character; a carriage return before the
    line feed stays on the value.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if streaming:
        # However late a file lands, it is read.
        reader = reader.option("maxFileAge", "36500d")
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(folder).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"))


def number_lines(raw: DataFrame, folder: str) -> DataFrame:
    """``src_file, line_no, value`` from :func:`raw_lines` output (batch).

    ``src_file`` is the path relative to ``folder`` and ``line_no`` the
    1-based line number within the file.  Within a task, rows of one file
    split arrive in file order with consecutive row ids, so a line's number
    is its offset in the split plus the line count of the file's earlier
    splits -- a small per-split summary, not a per-file sort, so a large
    file is still read by many tasks.
    """
    rows = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_block").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    # Spark gives file paths as encoded URIs, so the folder is made one too.
    spark = raw.sparkSession
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    inside = F.substring(_strip_scheme(F.col("_path")),
                         F.length(_strip_scheme(F.lit(root.toUri().toString().rstrip("/")))) + 2, F.length("_path"))
    # A plus sign is itself in a path; url_decode would make it a blank.
    rel = F.url_decode(F.replace(inside, F.lit("+"), F.lit("%2B")))
    return (rows.join(splits, ["_path", "_block"])
            .select(rel.alias("src_file"),
                    (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "value"))


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``src_file, line_no, value``.

    Files are read splittably, as text, so a large file is spread over many
    tasks; see :func:`number_lines` for the line numbers.
    """
    return number_lines(raw_lines(spark, folder), folder)
