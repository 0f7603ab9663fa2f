"""Location activity that corrects a window's totals when late orders arrive.

A window's totals are published when the watermark passes its end, and again
whenever a later batch brings orders for it, until the allowed lateness is over.
The last publication of a window counts.  Orders later than that are set aside.

The watermark of a batch is the greatest event time of the batches before it,
less the allowed disorder, so it does not depend on the order of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import window_end_millis
from marketlens.operators.activity import WINDOW_MS, order_events
from marketlens.streaming.carried import BatchTables, start_carried

_COUNTS = "location string, date long, seller_id string, orders long, late long, arrived long"


def start_corrected_activity(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    window_ms: int = WINDOW_MS,
    disorder_ms: int = WINDOW_MS,
    lateness_ms: int = 3_600_000,
    quarantine: bool = False,
) -> StreamingQuery:
    """Publish closed windows and their corrections under ``path/published``, and
    orders that come too late, with partition and offset, under ``path/too_late``.

    Between batches stay the counts per window and seller of the windows that
    can still change.  An unusable message fails the query, or with
    ``quarantine`` is left out, as in the streaming job.
    """
    end = window_end_millis(F.unix_millis("event_time"), window_ms)
    events = order_events(records, strict=not quarantine).select(
        "partition", "offset", "location", "seller_id", F.unix_millis("event_time").alias("at"), end.alias("date"))

    def update(batch: DataFrame, tables: BatchTables) -> None:
        earlier, latest = tables.advance(batch.agg(F.max("at")).first()[0])
        if latest is None:
            earlier = latest = -(2**62)
        opened = F.lit(None if earlier is None else earlier - disorder_ms).cast("long")
        closed = F.lit(latest - disorder_ms).cast("long")
        late = F.coalesce(F.col("date") <= opened, F.lit(False))
        too_late = F.coalesce(F.col("date") + lateness_ms <= opened, F.lit(False))
        tables.write("too_late", batch.where(too_late).select("partition", "offset", "location", "date"))

        one = F.lit(1).cast("long")
        fresh = batch.where(~too_late).select("location", "date", "seller_id", one.alias("orders"), late.cast("long").alias("late"), one.alias("arrived"))
        held = tables.before("counts", _COUNTS).where(~too_late).withColumn("arrived", F.lit(0).cast("long"))
        counts = tables.write("counts", held.unionByName(fresh).groupBy("location", "date", "seller_id").agg(
            *[F.sum(c).alias(c) for c in ("orders", "late", "arrived")]))

        windows = counts.where(F.col("date") <= closed).groupBy("location", "date").agg(
            F.count(F.lit(1)).alias("seller_count"), F.sum("orders").alias("product_count"),
            F.sum("late").alias("late_count"), F.sum("arrived").alias("arrived"))
        changed = windows.where(~late | (F.col("arrived") > 0))
        tables.write("published", changed.select("seller_count", "product_count", "location", "date", "late_count"))

    return start_carried(events, path, checkpoint, update, trigger)


def read_corrected_activity(spark: SparkSession, path: str) -> DataFrame:
    """The last published totals of every window: ``seller_count``, ``product_count``, ``location``, ``date``, ``late_count``."""
    totals = F.struct("seller_count", "product_count", "late_count")
    last = spark.read.parquet(f"{path}/published").groupBy("location", "date").agg(F.max_by(totals, "batch").alias("t"))
    return last.select("t.seller_count", "t.product_count", "location", "date", "t.late_count")
