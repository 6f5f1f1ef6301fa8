"""Constants and column expressions used across the package."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight fields of a position report, in file order.
REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

# Typed reports as stored in tables: the eight fields plus the arrival number.
REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType(), True) for c in REPORT_COLUMNS]
    + [T.StructField("seq", T.LongType(), True)])

# Metres per second to miles per hour, the factor section control multiplies by.
MPH_PER_METRE_PER_SECOND = 2.2369362920544

# Length of one expressway segment, metres.
SEGMENT_METRES = 1609

# File-name prefixes of the written alert files, by alert kind.
ALERT_PREFIXES = {"speed": "radar", "section": "radarTramo", "stop": "accidente"}


def _plain(c: str) -> Column:
    return F.col(c).cast("string")


def render_speed() -> Column:
    """Speed alert line: ``time,vid,xway,spd``."""
    return F.concat_ws(",", *[_plain(c) for c in ("time", "vid", "xway", "spd")])


def render_section() -> Column:
    """Section alert line: ``time1,time2,vid,xway,dir,avg_spd`` with two decimals.

    ``format_string`` rounds half up on the exact decimal value of the double,
    so 60.003 prints as ``60.00``.
    """
    return F.concat_ws(",", *[_plain(c) for c in ("time1", "time2", "vid", "xway", "dir")],
                       F.format_string("%.2f", F.col("avg_spd")))


def render_stop() -> Column:
    """Stop alert line: ``time1,time2,vid,xway,seg,dir,pos``."""
    return F.concat_ws(",", *[_plain(c) for c in
                              ("time1", "time2", "vid", "xway", "seg", "dir", "pos")])
