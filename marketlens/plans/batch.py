"""The batch job: order and product JSON in, product report and price changes
out, each overwriting its JSON folder.

Run it with ``spark-submit``, shipping the package with ``--py-files``::

    spark-submit --py-files marketlens.zip marketlens/plans/batch.py \\
        ORDERS_JSON PRODUCTS_JSON REPORT_OUT CHANGES_OUT

or call ``run_batch_job`` from Python.  Days are UTC days unless ``zone`` is
given; text is never trimmed or case-folded.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.pricing import price_changes
from marketlens.plans.report import product_report
from marketlens.schemas import PRICE_CHANGE_SCHEMA, REPORT_SCHEMA
from marketlens.session import run_folder
from marketlens.sources.files import read_json_lines, read_orders_json, read_products_json, write_table


def run_batch_job(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    report_path: str,
    changes_path: str,
    zone: str = "UTC",
) -> tuple[DataFrame, DataFrame]:
    """Compute and write both results; returns them read back from disk.

    JSON has to be read in full for any column, so each input is read once and
    kept as Parquet in the job's own folder; both results then read only the
    columns they need.
    """
    staged = run_folder(spark, "batch-inputs")
    read_orders_json(spark, orders_path).write.parquet(f"{staged}/orders")
    read_products_json(spark, products_path).write.parquet(f"{staged}/products")
    orders, products = spark.read.parquet(f"{staged}/orders"), spark.read.parquet(f"{staged}/products")
    write_table(product_report(orders, products, zone=zone), report_path, "json", "overwrite")
    write_table(price_changes(orders, products), changes_path, "json", "overwrite")
    report = read_json_lines(spark, report_path, REPORT_SCHEMA)
    changes = read_json_lines(spark, changes_path, PRICE_CHANGE_SCHEMA)
    return report, changes


def main(argv: list[str]) -> int:
    if len(argv) != 4:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName("marketlens-batch").getOrCreate()
    run_batch_job(spark, *argv)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
