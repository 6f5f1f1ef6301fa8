"""Data-quality audits of typed reports: copies, late arrivals, bad segments,
reporting rhythm and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.columns import REPORT_COLUMNS, SEGMENT_METRES
from roadsense.operators.section import SECTION_MAX_GAP_S, average_speed_mph
from roadsense.operators.sequence import chunked_checkpoint, keyed_history, previous, running, tied_chunks
from roadsense.operators.trajectory import EVENT_ORDER, TRAJECTORY_KEY

LATE_ALLOWANCE_S = 30


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report (all eight fields equal, nulls equal to
    nulls), with ``seq`` = its first arrival.

    A plain grouping aggregate: partial aggregation collapses copies before
    the shuffle, so even a report copied millions of times costs one row per
    task.
    """
    return reports.groupBy(*REPORT_COLUMNS).agg(F.min("seq").alias("seq"))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports received more than once: the eight fields, ``copies`` (rows
    holding the report) and ``distinct_seq`` (distinct arrival numbers)."""
    per_seq = reports.groupBy(*REPORT_COLUMNS, "seq").agg(F.count(F.lit(1)).alias("_n"))
    return (per_seq.groupBy(*REPORT_COLUMNS)
                   .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_seq"))
                   .where(F.col("copies") >= 2))


def late_reports(reports: DataFrame, allowance_s: int = LATE_ALLOWANCE_S) -> DataFrame:
    """Reports received after a report whose event time is more than
    ``allowance_s`` later.

    ``max_seen`` is the largest event time among rows with a smaller arrival
    number, over the whole table.  That is a running maximum in arrival
    order; it is computed per arrival-order chunk and carried across chunks,
    so no task sees more than one chunk.
    """
    base = reports.select("seq", "time", "vid", "xway", "dir")
    chunks = chunked_checkpoint(base, [], ["seq"])
    seen = running(chunks, [], "seq", F.col("time"), "max_seen", how="max", strictly_before=True)
    return (seen.where(F.col("time") < F.col("max_seen") - allowance_s)
                .select("seq", "time", "vid", "xway", "dir", "max_seen",
                        (F.col("max_seen") - F.col("time")).alias("lateness_s")))


def seg_pos_mismatch(reports: DataFrame) -> DataFrame:
    """Reports whose segment is not ``floor(pos / 1609)``."""
    expected = F.floor(F.col("pos") / F.lit(SEGMENT_METRES)).cast("int")
    return (reports.withColumn("expected_seg", expected)
                   .where(~F.col("seg").eqNullSafe(F.col("expected_seg")))
                   .select("seq", "time", "vid", "xway", "dir", "seg", "pos", "expected_seg"))


def report_gap_profile(reports: DataFrame) -> DataFrame:
    """How many consecutive report pairs of a trajectory are ``gap_s``
    seconds apart, per expressway."""
    base = reports.select(*TRAJECTORY_KEY, "time", "seq")
    h = keyed_history(base, TRAJECTORY_KEY, EVENT_ORDER, ["time"], depth=1)
    return (h.where(previous("time").isNotNull())
             .groupBy("xway", (F.col("time") - previous("time")).alias("gap_s"))
             .agg(F.count(F.lit(1)).alias("pairs")))


def speed_sensor_check(reports: DataFrame, max_gap_s: int = SECTION_MAX_GAP_S) -> DataFrame:
    """Per vehicle, how far its reported speeds are from those that its
    positions imply: ``vid, compared, mean_diff, max_diff`` (mph).

    A report is compared with the last one of its trajectory at an earlier
    time, if that is at most ``max_gap_s`` before it; reports at one time share
    that predecessor.  Reports without a speed are not compared.
    """
    base = reports.select(*TRAJECTORY_KEY, "time", "seq", "pos", "spd")
    before = running(tied_chunks(base, TRAJECTORY_KEY, "time"), TRAJECTORY_KEY, "time",
                     F.struct("time", "seq", "pos"), "before", how="max", strictly_before=True)
    implied = average_speed_mph(F.col("before.pos"), F.col("pos"), F.col("before.time"), F.col("time"))
    return (before.where(F.col("spd").isNotNull() & (F.col("time") - F.col("before.time") <= max_gap_s))
            .select("vid", F.abs(F.col("spd") - implied).alias("diff"))
            .groupBy("vid").agg(F.count(F.lit(1)).alias("compared"), F.avg("diff").alias("mean_diff"),
                                F.max("diff").alias("max_diff")))


def report_quality_profile(reports: DataFrame) -> DataFrame:
    """Per column of the report table: rows, nulls, distinct non-null values,
    smallest and largest value.

    Each row is unpivoted to (column, value) pairs and counted per pair
    first, so the distinct counts need no per-column pass.
    """
    cols = [*REPORT_COLUMNS, "seq"]
    pairs = reports.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(c).cast("long").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    per_value = pairs.groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("col_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def top_reporting_vehicles(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicle ids with the most reports, with their share of all
    rows.  Ranked by count, then smaller id; the top-k is taken per task
    before the final merge."""
    total = reports.select(F.count(F.lit(1))).scalar()
    counts = reports.groupBy("vid").agg(F.count(F.lit(1)).alias("reports"))
    top = counts.orderBy(F.col("reports").desc(), F.col("vid").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("vid").asc()))
        .cast("int").alias("rnk"),
        "vid", "reports", (F.col("reports") / total.cast("double")).alias("share"))
