"""Batch file I/O with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA


#: Keeps the microseconds that Spark's default format cuts off.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines under ``path`` with a declared schema (no inference pass).

    Absent fields are null; text is returned exactly as stored.  Files are
    split by Spark into tasks of ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").option("timestampFormat", JSON_TIMESTAMP).json(path)


def read_orders_json(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from JSON files, with the declared order schema."""
    return read_json_lines(spark, path, ORDER_SCHEMA)


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows from JSON files, with the declared product schema."""
    return read_json_lines(spark, path, PRODUCT_SCHEMA)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table stored in a self-describing format such as Parquet."""
    return spark.read.format(fmt).load(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    fill_nulls: object | None = None,
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` with save ``mode``.

    With ``overwrite`` the folder's previous contents are replaced, so a rerun
    leaves the same rows, not twice as many.  JSON output omits null fields
    (Spark's default); pass ``fill_nulls`` to write a value in their place.
    """
    out = df if fill_nulls is None else df.na.fill(fill_nulls)
    writer = out.write.format(fmt).mode(mode)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``, in any store Spark can read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in store.listStatus(folder)]


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written versions of the stored table at ``path``, oldest first."""
    if "versions" not in folder_names(spark, path):
        return []
    numbers = sorted(int(name) for name in folder_names(spark, f"{path}/versions") if name.isdigit())
    return [n for n in numbers if "_SUCCESS" in folder_names(spark, f"{path}/versions/{n}")]
