"""Traffic jams: slow cells of road and time that hang together.

A cell is one segment in one minute.  The reports are reduced to cells first, so
everything after that grows with road and time, however many vehicles report.
Slow minutes of a segment in a row form a *spell*; spells of neighbouring
segments that share a minute belong to one jam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.operators.traffic import SENSOR_FAULT_SPEEDS
from roadsense.session import checkpoint_root

#: Mean speed below which a cell is slow: half the limit of the speed radar.
JAM_MPH = 45


def slow_spells(reports: DataFrame, below_mph: float = JAM_MPH) -> DataFrame:
    """Slow cells: ``xway, dir, seg, minute, speeds`` (usable ones), ``total``
    (their sum) and ``spell``, a struct of the road, the spell's first minute
    and the segment."""
    usable = reports.where(F.col("spd").isNotNull() & ~F.col("spd").isin(*SENSOR_FAULT_SPEEDS))
    slow = (usable.groupBy("xway", "dir", "seg", F.floor(F.col("time") / 60).cast("int").alias("minute"))
            .agg(F.count("spd").alias("speeds"), F.sum("spd").alias("total"))
            .where(F.col("total") < F.col("speeds") * below_mph))
    # Minutes in a row keep their distance from their place in the segment's list.
    segment = Window.partitionBy("xway", "dir", "seg")
    placed = slow.withColumn("_base", F.col("minute") - F.row_number().over(segment.orderBy("minute")))
    first = F.min("minute").over(Window.partitionBy("xway", "dir", "seg", "_base"))
    return (placed.withColumn("first", first).withColumn("spell", F.struct("xway", "dir", "first", "seg"))
            .drop("_base", "first"))


def traffic_jams(reports: DataFrame, below_mph: float = JAM_MPH) -> DataFrame:
    """One row per jam: ``xway, dir, start_time, start_seg, end_time, min_seg,
    max_seg, cells, mean_spd``.

    A jam starts in its first minute at the smallest segment that is slow then.
    Every spell takes the earliest spell that it or a neighbour knows of, and
    then the one that this one knows of, until nothing changes.
    """
    checkpoint_root(reports.sparkSession)
    cells = slow_spells(reports, below_mph).checkpoint()
    beside = cells.select("xway", "dir", (F.col("seg") + 1).alias("seg"), "minute", F.col("spell").alias("near"))
    pairs = cells.join(beside, ["xway", "dir", "seg", "minute"]).select("spell", "near").distinct()
    pairs = pairs.unionByName(pairs.select(F.col("near").alias("spell"), F.col("spell").alias("near"))).checkpoint()
    jams = cells.select("spell", F.col("spell").alias("jam")).distinct()
    changed = True
    while changed:
        known = jams.select(F.col("spell").alias("near"), F.col("jam").alias("heard"))
        heard = pairs.join(known, "near").groupBy("spell").agg(F.min("heard").alias("heard"))
        nearer = jams.join(heard, "spell", "left").select(
            "spell", F.col("jam").alias("old"), F.least("jam", "heard").alias("jam")).checkpoint()
        onward = nearer.select(F.col("spell").alias("jam"), F.col("jam").alias("next"))
        moved = nearer.join(onward, "jam").select("spell", "old", F.col("next").alias("jam")).checkpoint()
        changed = bool(moved.where("jam <> old").take(1))
        jams = moved.drop("old")
    return (cells.join(jams, "spell").groupBy("jam")
            .agg(F.max("minute").alias("last"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"),
                 F.count(F.lit(1)).alias("cells"), (F.sum("total") / F.sum("speeds")).alias("mean_spd"))
            .select("jam.xway", "jam.dir", (F.col("jam.first") * 60).alias("start_time"),
                    F.col("jam.seg").alias("start_seg"), (F.col("last") * 60 + 60).alias("end_time"),
                    "min_seg", "max_seg", "cells", "mean_spd"))
