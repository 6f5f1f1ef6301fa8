"""Speed radar: alerts for reports above a speed limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPEED_LIMIT_MPH = 90

# Every report strictly above 90 mph, speed after expressway.
SPEED_ALERTS_SQL = """
SELECT time, vid, xway, spd FROM position_reports WHERE spd > 90
"""


def speed_alerts(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One alert per report with ``spd > limit``: ``time, vid, xway, spd``.

    Stateless, so it runs unchanged on a streaming DataFrame.  A null speed
    never alerts; repeated reports alert once per row.  The filter reaches
    the parquet scan as a pushed predicate.
    """
    return reports.where(F.col("spd") > F.lit(limit)).select("time", "vid", "xway", "spd")
