"""A stored product report, brought up to date by each load of new order rows.

Beside the report lie the counts that it follows from: orders per product,
location and recent day, in buckets by product.  A load adds its own counts to
those of the buckets it touches; earlier order rows are never read again.

The report keeps each product's recent days, and takes their average when it is
read.  A load that moves the latest selling day therefore leaves the products
that it has no rows for as they are stored.

Every load writes folders of its own and ends with a new version, which names
the folder of each bucket and the loads it holds.  A load that fails changes
nothing for readers and can be tried again.  One load runs at a time.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.catalog import catalog_listings
from marketlens.operators.recent import DEFAULT_LOOKBACK_DAYS
from marketlens.plans.report import SUMS, order_counts, product_lines, report_rows
from marketlens.sources.files import complete_versions, folder_names

_SUM_FIELDS = "gross_n long, gross_price decimal(38,9), net_n long, net_price decimal(38,9)"
_COUNTS = f"product_id string, location string, day date, {_SUM_FIELDS}"
_LINES = f"product_id string, top_selling_location string, days array<struct<day: date, n: long>>, {_SUM_FIELDS}"
_VERSION = "last_day date, lookback_days int, zone string, loads array<string>, folders array<string>"


def _write_version(spark: SparkSession, path: str, number: int, version: Row | dict) -> None:
    row = version.asDict() if isinstance(version, Row) else version
    values = [row[c] for c in ("last_day", "lookback_days", "zone", "loads", "folders")]
    spark.createDataFrame([values], _VERSION).coalesce(1).write.mode("errorifexists").parquet(f"{path}/versions/{number}")


def _current(spark: SparkSession, path: str) -> tuple[int, Row]:
    number = complete_versions(spark, path)[-1]
    return number, spark.read.schema(_VERSION).parquet(f"{path}/versions/{number}").first()


def _stored(spark: SparkSession, path: str, folders: list[str | None], part: str, schema: str) -> DataFrame:
    paths = [f"{path}/{folder.replace('*', part)}" for folder in folders if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create_report(
    products: DataFrame, path: str, buckets: int = 64, lookback_days: int = DEFAULT_LOOKBACK_DAYS, zone: str = "UTC", dedup_catalog: bool = False
) -> None:
    """Start the report of a catalog, without any orders, in the new folder ``path``."""
    spark = products.sparkSession
    catalog_listings(products, dedup_catalog).write.parquet(f"{path}/catalog")
    _write_version(spark, path, 0, dict(last_day=None, lookback_days=lookback_days, zone=zone, loads=[], folders=[None] * buckets))


def load_into_report(orders: DataFrame, path: str, name: str) -> int:
    """Add a load of order rows to the report at ``path``; returns the report's version.

    Equal rows count each time, but a load whose ``name`` the report already
    holds changes nothing.
    """
    spark = orders.sparkSession
    number, held = _current(spark, path)
    if name in held["loads"]:
        return number
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(len(held["folders"]))).cast("int")
    folder = f"loads/{uuid.uuid4().hex}"

    listed = spark.read.parquet(f"{path}/catalog").select("product_id")
    arrived = order_counts(orders, held["zone"]).join(listed, "product_id", "left_semi")
    arrived.write.parquet(f"{path}/{folder}/arrived")
    arrived = spark.read.schema(_COUNTS).parquet(f"{path}/{folder}/arrived")
    found = arrived.agg(F.max("day").alias("day"), F.collect_set(bucket).alias("touched")).first()
    last_day = max((d for d in (held["last_day"], found["day"]) if d is not None), default=None)

    folders = list(held["folders"])
    if found["touched"]:
        cutoff = F.lit(last_day and last_day - datetime.timedelta(days=held["lookback_days"])).cast("date")
        before = _stored(spark, path, [folders[b] for b in found["touched"]], "counts", _COUNTS)
        counts = before.unionByName(arrived).withColumn("day", F.when(F.col("day") >= cutoff, F.col("day")))
        counts = counts.groupBy("product_id", "location", "day").agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("bucket", bucket)
        counts.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}/counts")
        lines = product_lines(spark.read.schema(f"{_COUNTS}, bucket int").parquet(f"{path}/{folder}/counts"))
        lines.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}/lines")
        for b in found["touched"]:
            folders[b] = f"{folder}/*/bucket={b}"

    # A load that broke off may have left an incomplete version behind.
    new = 1 + max(int(n) for n in folder_names(spark, f"{path}/versions") if n.isdigit())
    if complete_versions(spark, path)[-1] != number:
        raise RuntimeError(f"another load changed the report at {path}; load {name!r} was not applied")
    _write_version(spark, path, new, held.asDict() | dict(last_day=last_day, loads=[*held["loads"], name], folders=folders))
    return new


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report over all loads so far, as ``product_report`` gives it."""
    _, held = _current(spark, path)
    cutoff = F.lit(held["last_day"] and held["last_day"] - datetime.timedelta(days=held["lookback_days"])).cast("date")
    lines = _stored(spark, path, held["folders"], "lines", _LINES)
    return report_rows(spark.read.parquet(f"{path}/catalog"), lines, cutoff)
