"""Tables that a stream keeps up to date, batch by batch.

Each micro-batch is published under its number (see
:mod:`roadsense.sources.published`), so a batch that runs again after a restart
changes nothing, and readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions.columns import REPORT_SCHEMA
from roadsense.sources.published import publications, publish

#: Batches after which a current table is written anew as a whole.
MERGE_EVERY = 20

LATE_COUNTS = "batch_no int, xway int, watermark_time int, reports bigint, late_reports bigint"


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row for each key: the last one in ``order``.  Rows that tie are
    alike, or either may stand."""
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return last.select(*keys, "_last.*").select(*rows.columns)


def _name(kind: str, batch_id: int) -> str:
    return f"{kind}-{batch_id:012d}"


def current_rows(spark: SparkSession, root: str, schema=REPORT_SCHEMA, keys: Sequence[str] = ("vid",),
                 order: Sequence[str] = ("time", "seq")) -> DataFrame:
    """The table under ``root``: one row for each key, as of the last batch."""
    found = publications(spark, root)
    whole = max((p for p in found if p.name.startswith("whole-")), key=lambda p: p.name, default=None)
    since = whole.name.removeprefix("whole-") if whole else ""
    files = (whole.files if whole else []) + [
        f for p in found if p.name.startswith("batch-") and p.name.removeprefix("batch-") > since for f in p.files]
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return newest(rows, keys, order)


def start_current_table(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str] = ("vid",),
                        order: Sequence[str] = ("time", "seq"), merge_every: int = MERGE_EVERY,
                        available_now: bool = True):
    """Keep the newest row of each key of ``stream`` in a table under ``root``.

    By default these are vehicles' latest positions.  A batch adds the newest row
    of each of its keys, so it costs what came in, not what the table holds; every
    ``merge_every`` batches the table is written as a whole, which readers then
    start from.  A late row never replaces a newer one, since
    :func:`current_rows` compares them.  Keys never expire.
    """
    schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish(spark, root, _name("batch", batch_id), lambda p: newest(batch, keys, order).write.parquet(p))
        if (batch_id + 1) % merge_every == 0:
            publish(spark, root, _name("whole", batch_id),
                    lambda p: current_rows(spark, root, schema, keys, order).write.parquet(p))
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_late_counts(stream: DataFrame, root: str, checkpoint: str, allowance_s: int = 0,
                      period_s: int = 900, available_now: bool = True):
    """Publish for every micro-batch how many reports of each expressway came too
    late for event-time detectors.

    A report is late if its time is before the largest one of all earlier batches
    less ``allowance_s``; that of the first batch never is.  ``batch_no`` counts
    periods of event time: the one that the batch has got to.  The largest time so
    far is noted with each batch, so a restart goes on from there.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, _name("batch", batch_id)
        tops = [p.notes["top"] for p in publications(spark, root) if p.name < name]
        reached = max(tops, default=None)
        watermark = F.lit(None if reached is None else reached - allowance_s).cast("int")
        counts = batch.groupBy("xway").agg(
            F.count(F.lit(1)).alias("reports"), F.count(F.when(F.col("time") < watermark, 1)).alias("late_reports"),
            F.max("time").alias("top")).persist()
        try:
            here = counts.agg(F.max("top")).first()[0]
            if here is None:  # a batch without reports
                return
            top = max(here, *tops) if tops else here
            rows = counts.select(F.lit(top // period_s).cast("int").alias("batch_no"), "xway",
                                 watermark.alias("watermark_time"), "reports", "late_reports")
            publish(spark, root, name, lambda p: rows.write.parquet(p), {"top": top})
        finally:
            counts.unpersist()
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts that :func:`start_late_counts` has published so far."""
    files = [f for p in publications(spark, root) for f in p.files]
    return spark.read.schema(LATE_COUNTS).parquet(*files) if files else spark.createDataFrame([], LATE_COUNTS)
