"""Typed ingest of report lines.

A line is valid when, after trimming blanks, tabs and carriage returns at
both ends, it splits on commas into at least eight fields and each of the
first eight, trimmed of its own blanks and tabs, is an optional sign and
ASCII digits whose value fits a 32-bit signed integer.  Later fields are
ignored.

Strict ingest treats each file as one input and rejects a file holding any
invalid line, as a job failing on its first bad line would.  Lenient ingest
keeps every valid line and sets the invalid ones aside.  Both are plain
column expressions plus one per-file aggregate, so they scale with the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.functions.columns import REPORT_COLUMNS

_LINE_PAD = r"^[ \t\r]+|[ \t\r]+\z"
_FIELD_PAD = r"^[ \t]+|[ \t]+\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the verdict and the typed fields to each line.

    Adds ``reason`` (null for a valid line, else ``blank``,
    ``too_few_fields`` or ``bad_field``), ``bad_field`` (0-based index of the
    first bad field, for ``bad_field`` only), ``valid`` and the eight report
    columns (null unless the line is valid).  Each line is trimmed and split
    once; the fields are checked as one array.
    """
    n = len(REPORT_COLUMNS)
    base = lines.columns
    # At most n + 1 parts: the fields and whatever follows them.
    parts = (lines.withColumn("_line", F.regexp_replace(F.col("value"), _LINE_PAD, ""))
             .withColumn("_parts", F.split(F.col("_line"), ",", n + 1)))
    fields = parts.withColumn("_f", F.transform(F.slice(F.col("_parts"), 1, n),
                                                lambda x: F.regexp_replace(x, _FIELD_PAD, "")))
    values = fields.withColumn("_v", F.transform(
        F.col("_f"), lambda x: F.when(x.rlike(_INTEGER), x.try_cast("int"))))
    first_bad = F.array_position(F.transform(F.col("_v"), lambda v: v.isNull()), F.lit(True))
    reason = (F.when(F.col("_line") == F.lit(""), F.lit("blank"))
               .when(F.size("_parts") < n, F.lit("too_few_fields"))
               .when(first_bad > 0, F.lit("bad_field")))
    judged = (values.withColumn("reason", reason)
              .withColumn("bad_field", F.when(F.col("reason") == "bad_field",
                                              (first_bad - 1).cast("int")))
              .withColumn("valid", F.col("reason").isNull()))
    typed = [F.when(F.col("valid"), F.col("_v")[i]).alias(c) for i, c in enumerate(REPORT_COLUMNS)]
    return judged.select(*base, "reason", "bad_field", "valid", *typed)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line the typed ingest rejects: ``src_file, line_no, value,
    reason, bad_field``."""
    return (parse_lines(lines).where(~F.col("valid"))
            .select("src_file", "line_no", "value", "reason", "bad_field"))


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per file: ``lines, valid_lines, invalid_lines, first_invalid_line,
    accepted, min_time, max_time`` from :func:`parse_lines` output.

    One grouping aggregate; partial aggregation keeps a very large file from
    landing whole on one task.
    """
    valid = F.col("valid")
    return (parsed.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(valid, 1).otherwise(0)).cast("long").alias("valid_lines"),
                 F.sum(F.when(valid, 0).otherwise(1)).cast("long").alias("invalid_lines"),
                 F.min(F.when(~valid, F.col("line_no"))).alias("first_invalid_line"),
                 F.min(F.when(valid, F.col("time"))).alias("min_time"),
                 F.max(F.when(valid, F.col("time"))).alias("max_time"))
            .withColumn("accepted", F.col("invalid_lines") == 0)
            .select("src_file", "lines", "valid_lines", "invalid_lines", "first_invalid_line",
                    "accepted", "min_time", "max_time"))


@dataclass
class StrictIngest:
    """Result of strict ingest: accepted typed rows and the per-file verdicts."""

    rows: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """Rejected files with their first invalid line."""
        return (self.files.where(~F.col("accepted"))
                .select("src_file", "first_invalid_line", "invalid_lines"))


TYPED_LINE_COLUMNS = ["src_file", "line_no", *REPORT_COLUMNS]


def strict_ingest(lines: DataFrame) -> StrictIngest:
    """Typed rows of every file without an invalid line, plus file verdicts."""
    parsed = parse_lines(lines)
    files = file_summary(parsed)
    accepted = files.where(F.col("accepted")).select("src_file")
    rows = parsed.join(accepted, "src_file", "left_semi").select(*TYPED_LINE_COLUMNS)
    return StrictIngest(rows=rows, files=files)


def fail_fast_ingest(lines: DataFrame) -> DataFrame:
    """Typed rows of all lines; the job fails on the first invalid line it
    meets, naming its file, line number and reason.

    For feeds where one bad line must stop processing.  The check sits in
    the same projection as the typed columns, so it runs for every line
    even when later steps use only some of the columns.
    """
    parsed = parse_lines(lines)
    message = F.concat(F.lit("invalid report line "), F.col("src_file"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                       F.lit(")"))
    guarded = parsed.withColumn("_ok", F.when(F.col("valid"), F.lit(True))
                                .otherwise(F.raise_error(message)))
    return guarded.where(F.col("_ok")).select(*TYPED_LINE_COLUMNS)


def lenient_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines of every file as typed rows, and the invalid lines
    (``src_file, line_no, value``) for quarantine."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("valid")).select(*TYPED_LINE_COLUMNS)
    bad = parsed.where(~F.col("valid")).select("src_file", "line_no", "value")
    return good, bad
