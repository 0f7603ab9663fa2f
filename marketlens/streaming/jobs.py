"""Streaming queries over the order topic.

* ``start_activity_job`` -- the streaming job: order messages in, one activity
  record per closed (location, 5-minute window) out, as JSON on topic
  ``output``.  By default a malformed message or an unreadable order date
  fails the query; with ``quarantine=True`` such records are left out and a
  second query (``start_quarantine``) lists them.
* ``start_window_stream`` -- the same windows as rows (location, window start
  and end, seller and order counts) for table sinks.
* ``start_product_totals`` -- running net and gross sales per product, kept
  across restarts by the checkpoint and published as an upserted table.
* ``start_category_sales`` -- live sales per product category and window, the
  stream joined to the catalog.

Every query needs a checkpoint folder on shared storage: it records consumed
offsets, the watermark and the aggregation state, so a restarted query
resumes where it stopped, drops rows whose window it already closed, and
publishes no window twice (exactly once for file sinks).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import activity as ACT
from marketlens.operators.categories import category_windows
from marketlens.operators.sales import product_sales_partials
from marketlens.functions.money import to_amount
from marketlens.schemas import ACTIVITY_SCHEMA
from marketlens.sources.files import folder_names
from marketlens.sources.topic import activity_records, write_stream


def activity_stream(
    records: DataFrame,
    quarantine: bool = False,
    approx_rsd: float | None = None,
    window: str = ACT.WINDOW,
    watermark_delay: str = ACT.WATERMARK_DELAY,
) -> DataFrame:
    """Streaming activity rows (seller_count, product_count, location, date)."""
    events = ACT.order_events(records, strict=not quarantine)
    return ACT.location_activity(events, window, watermark_delay, approx_rsd)


def start_activity_job(
    records: DataFrame,
    checkpoint: str,
    sink_format: str = "kafka",
    sink_path: str | None = None,
    sink_options: Mapping[str, str] | None = None,
    quarantine: bool = False,
    approx_rsd: float | None = None,
    trigger: Mapping[str, object] | None = None,
    window: str = ACT.WINDOW,
    watermark_delay: str = ACT.WATERMARK_DELAY,
) -> StreamingQuery:
    """Publish each closed window's activity record, in append mode."""
    activity = activity_stream(records, quarantine, approx_rsd, window, watermark_delay)
    return write_stream(activity_records(activity), checkpoint, sink_format, sink_path, sink_options, trigger=trigger)


def start_window_stream(
    records: DataFrame,
    checkpoint: str,
    sink_format: str,
    sink_path: str | None = None,
    quarantine: bool = False,
    trigger: Mapping[str, object] | None = None,
    window: str = ACT.WINDOW,
    watermark_delay: str = ACT.WATERMARK_DELAY,
) -> StreamingQuery:
    """Write closed windows as rows: location, window_start, window_end,
    seller_count, product_count."""
    events = ACT.order_events(records, strict=not quarantine)
    windows = ACT.activity_windows(events, window, watermark_delay).select(
        "location",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "seller_count",
        "product_count",
    )
    return write_stream(windows, checkpoint, sink_format, sink_path, trigger=trigger)


def start_category_sales(
    records: DataFrame,
    products: DataFrame,
    checkpoint: str,
    sink_format: str,
    sink_path: str | None = None,
    trigger: Mapping[str, object] | None = None,
    window: str = "1 hour",
    watermark_delay: str = "15 minutes",
) -> StreamingQuery:
    """Publish each closed window's sales per category: ``categoryname,
    product_count, gross_sales_price, net_sales_price, date``.

    Unusable messages are left out; ``start_quarantine`` lists them.  The
    watermark follows all usable orders, also those for unlisted products.
    """
    windows = category_windows(ACT.order_events(records, strict=False), products, window, watermark_delay)
    return write_stream(windows, checkpoint, sink_format, sink_path, trigger=trigger)


def start_quarantine(
    records: DataFrame,
    checkpoint: str,
    sink_format: str,
    sink_path: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """List unusable records (partition, offset, reason, raw value)."""
    rejected = ACT.validate_order_messages(records, with_value=True)
    return write_stream(rejected, checkpoint, sink_format, sink_path, trigger=trigger)


def read_published_activity(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Activity rows decoded from the records a file sink published."""
    published = spark.read.format(fmt).load(path)
    parsed = F.from_json(F.col("value").cast("string"), ACTIVITY_SCHEMA)
    return published.select(parsed.alias("r")).select(*[F.col(f"r.{f.name}").alias(f.name) for f in ACTIVITY_SCHEMA.fields])


#: Micro-batches between two snapshots of the running product totals.
SNAPSHOT_BATCHES = 50


# --- running product totals ---------------------------------------------------------

def product_totals_stream(records: DataFrame) -> DataFrame:
    """Running totals per product over well-formed messages (order dates are
    not needed and not checked)."""
    orders = ACT.decode_orders(records)
    partials = product_sales_partials(orders)
    return partials.select(
        "product_id",
        F.coalesce(F.col("net_n"), F.lit(0)).cast("long").alias("net_sales_amount"),
        to_amount(F.coalesce(F.col("net_price"), F.lit(0))).alias("net_sales_price"),
        F.col("gross_n").cast("long").alias("gross_sales_amount"),
        to_amount("gross_price").alias("gross_sales_price"),
    )


def start_product_totals(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Keep running totals in the checkpoint's state; each micro-batch writes
    the products it changed under ``batch=<id>`` (overwritten if the batch is
    replayed after a failure, so the table is exactly-once).

    Every ``SNAPSHOT_BATCHES`` batches the latest totals of all products are
    also written under ``snapshot=<id>``, so a read never needs more than one
    snapshot and the batches after it."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        if batch_id % SNAPSHOT_BATCHES == SNAPSHOT_BATCHES - 1:
            # From the snapshot before: a replay may be overwriting this one.
            totals = _totals_from(batch.sparkSession, total_folders(batch.sparkSession, table_path, before=batch_id))
            totals.write.mode("overwrite").parquet(f"{table_path}/snapshot={batch_id}")

    writer = (
        product_totals_stream(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**(dict(trigger) if trigger else {"availableNow": True}))
    )
    return writer.start()


def total_folders(spark: SparkSession, table_path: str, before: int | None = None) -> dict[int, str]:
    """The folders that hold the latest totals, by batch id: the last complete
    snapshot (older than ``before``, if given) and the batches after it."""
    ids: dict[str, list[int]] = {"batch": [], "snapshot": []}
    for name in folder_names(spark, table_path):
        kind, _, number = name.partition("=")
        if kind in ids and number.isdigit():
            ids[kind].append(int(number))
    complete = (i for i in sorted(ids["snapshot"], reverse=True)
                if (before is None or i < before) and "_SUCCESS" in folder_names(spark, f"{table_path}/snapshot={i}"))
    start = next(complete, -1)
    folders = {i: f"{table_path}/batch={i}" for i in ids["batch"] if i > start}
    return folders | ({start: f"{table_path}/snapshot={start}"} if start >= 0 else {})


def _totals_from(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    parts = [spark.read.parquet(path).withColumn("_batch", F.lit(i)) for i, path in sorted(folders.items())]
    versions = reduce(DataFrame.unionByName, parts)
    cols = [c for c in versions.columns if c not in ("product_id", "_batch")]
    latest = versions.groupBy("product_id").agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("t"))
    return latest.select("product_id", *[F.col(f"t.{c}").alias(c) for c in cols])


def read_product_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest totals per product from the upserted table."""
    return _totals_from(spark, total_folders(spark, table_path))
