"""A stored table with every order at its latest state, kept up to date by loads.

The table lies in buckets by order id.  A load rewrites only the buckets that its
orders fall into, in a folder of its own, and then writes a new version: the
list of buckets with the load that holds each.  Readers take the last complete
version, so a load that fails, or is still running, changes nothing for them.

Which of an order's rows is the latest follows from the rows alone.  Loads may
therefore arrive in any order, overlap or be repeated, and give the same table.
One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import event_time_millis, sql_event_millis
from marketlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from marketlens.sources.files import complete_versions, folder_names

#: Buckets of a new table.  Choose them so that one holds about a gigabyte.
BUCKETS = 64
#: Slices of a bucket that a load merges apart from each other, and so the most files that it writes for one.
SLICES = 32
#: The columns that decide between rows of the same time, in this order.
_TIES = ("status", "customer_id", "location", "seller_id", "order_date", "price", "product_id")


def latest_states(orders: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per non-null ``order_id``: the one with the greatest time.

    Rows without a readable ``order_date`` come before all others.  Of rows
    with equal times the greatest by ``status``, ``customer_id``, ``location``,
    ``seller_id``, ``order_date``, ``price`` and ``product_id`` counts, nulls
    lowest.  ``dealt_by`` names columns that follow from ``order_id`` and by
    which the rows are partitioned already: they stay, and no row moves again.
    """
    state = F.struct(event_time_millis("order_date").alias("at"), *_TIES)
    latest = orders.where(F.col("order_id").isNotNull()).groupBy(*dealt_by, "order_id").agg(F.max(state).alias("state"))
    return latest.select(*dealt_by, *[F.col(c) if c == "order_id" else F.col(f"state.{c}").alias(c) for c in ORDER_COLUMNS])


def _layout(spark: SparkSession, path: str, version: int) -> dict[int, str]:
    """The folder of each bucket in a version; a table has a fixed number of buckets."""
    return {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{path}/versions/{version}").collect()}


def _rows(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ORDER_SCHEMA).select(*ORDER_COLUMNS)
    return spark.read.schema(ORDER_SCHEMA).parquet(*[f"{path}/{f}" for f in folders]).select(*ORDER_COLUMNS)


def create_order_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
    """Write the first, empty version of a table to the new folder ``path``."""
    empty = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(None).cast("string").alias("folder"))
    empty.coalesce(1).write.parquet(f"{path}/versions/0")


def load_orders(orders: DataFrame, path: str) -> int:
    """Bring the table at ``path`` up to date with newly landed order rows; returns its new version.

    Fails, and leaves the table as it was, if another load ends first, or if
    ``orders``, which are read twice, have other buckets the second time.
    """
    spark = orders.sparkSession
    version = complete_versions(spark, path)[-1]
    layout = _layout(spark, path, version)
    slices = F.pmod(F.xxhash64("order_id"), F.lit(len(layout) * SLICES)).cast("int")
    bucket = F.pmod("slice", F.lit(len(layout))).alias("bucket")

    arrived = orders.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    touched = {r["bucket"] for r in arrived.select(slices.alias("slice")).select(bucket).distinct().collect()}
    held = _rows(spark, path, [layout[b] for b in sorted(touched) if layout[b]])
    # One shuffle serves both the merge and the files: a slice lies in one bucket.
    rows = held.unionByName(arrived).withColumn("slice", slices).repartition("slice")
    folder = f"loads/{uuid.uuid4().hex}"
    latest_states(rows, "slice").select(*ORDER_COLUMNS, bucket).write.partitionBy("bucket").parquet(f"{path}/{folder}/merged")
    if {f"bucket={b}" for b in touched} != {n for n in folder_names(spark, f"{path}/{folder}/merged") if n.startswith("bucket=")}:
        raise RuntimeError("The order rows changed while they were loaded; load them again.")

    layout |= {b: f"{folder}/merged/bucket={b}" for b in touched}
    listed = spark.createDataFrame(sorted(layout.items()), "bucket int, folder string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{path}/versions/{version + 1}")
    return version + 1


def read_order_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table's rows, one per order, in its last or a given ``version``."""
    number = complete_versions(spark, path)[-1] if version is None else version
    return _rows(spark, path, sorted(f for f in _layout(spark, path, number).values() if f))


def unused_loads(spark: SparkSession, path: str, keep_versions: int = 2) -> list[str]:
    """Folders of loads that none of the last ``keep_versions`` versions reads, for clearing old files."""
    kept = {f.split("/")[1] for v in complete_versions(spark, path)[-keep_versions:] for f in _layout(spark, path, v).values() if f}
    names = folder_names(spark, f"{path}/loads") if "loads" in folder_names(spark, path) else []
    return sorted(f"{path}/loads/{name}" for name in names if name not in kept)


CURRENT_ORDERS_SQL = f"""
SELECT customer_id, location, seller_id, order_date, order_id, price, product_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {sql_event_millis('order_date')} DESC NULLS LAST,
    status DESC NULLS LAST, customer_id DESC NULLS LAST, location DESC NULLS LAST, seller_id DESC NULLS LAST,
    order_date DESC NULLS LAST, price DESC NULLS LAST, product_id DESC NULLS LAST) AS r
  FROM purchases WHERE order_id IS NOT NULL) WHERE r = 1
"""
