"""Results do not depend on how the input is partitioned, and the plans stay
inside the JVM (no Python evaluation) except where a Unicode helper runs once
per distinct location."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.activity import late_message_audit, location_activity, order_events
from marketlens.operators.pricing import price_changes
from marketlens.operators.sales import sales_totals
from marketlens.plans import tables as TB
from marketlens.plans.report import product_report
from marketlens.testing.compare import normalise, spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=n))


def test_batch_results_ignore_partitioning(spark, folder):
    orders, products = TB.purchases(spark, folder), TB.catalog(spark, folder)
    for op in (sales_totals, product_report, price_changes):
        base = normalise(spark_rows(op(orders, products)))
        for n in (1, 5):
            assert normalise(spark_rows(op(_shuffled(orders, n), _shuffled(products, n)))) == base, op.__name__


def test_topic_results_ignore_partitioning(spark, folder):
    records = TB.order_messages(spark, folder)
    base_activity = normalise(spark_rows(location_activity(order_events(records, strict=False), watermark_delay=None)))
    base_late = normalise(spark_rows(late_message_audit(records)))
    for n in (1, 6):
        shuffled = _shuffled(records, n)
        assert normalise(spark_rows(location_activity(order_events(shuffled, strict=False), watermark_delay=None))) == base_activity
        assert normalise(spark_rows(late_message_audit(shuffled, rows_per_chunk=50))) == base_late


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "product_report",
        "price_changes",
        "catalog_orders",
        "sales_totals",
        "top_selling_location",
        "avg_daily_sales",
        "activity_backfill",
        "late_message_audit",
        "decode_orders",
        "order_date_formats",
        "product_price_history",
    ],
)
def test_no_python_in_plan(spark, folder, name):
    df = getattr(TB, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
