"""The batch results on nine hand-checked orders of two products."""

from pyspark.sql import functions as F

from marketlens.operators.locations import top_selling_location
from marketlens.operators.pricing import price_changes
from marketlens.operators.recent import avg_daily_sales
from marketlens.operators.sales import sales_totals
from marketlens.plans.report import product_report
from marketlens.schemas import REPORT_SCHEMA
from tests.fixtures import GOLDEN_ORDERS, golden


def test_sales_totals(spark):
    orders, products = golden(spark)
    got = {tuple(r) for r in sales_totals(orders, products).collect()}
    assert got == {("1", 1, 21.5, 5, 64.0), ("2", 3, 350.49, 4, 450.48)}


def test_recent_average_uses_global_latest_day(spark):
    orders, products = golden(spark)
    got = [tuple(r) for r in avg_daily_sales(orders, products).collect()]
    assert got == [("1", 1.25)]


def test_top_location_counts_every_status(spark):
    orders, products = golden(spark)
    got = {tuple(r) for r in top_selling_location(orders, products).collect()}
    assert got == {("1", "Ankara"), ("2", "Bursa"), ("2", "Van")}


def test_price_labels_look_forward(spark):
    orders, products = golden(spark)
    got = {(r.price, r.change) for r in price_changes(orders, products).collect()}
    assert got == {(price, label) for _, _, _, _, _, price, label in GOLDEN_ORDERS}


def test_price_labels_do_not_depend_on_partitioning(spark):
    orders, products = golden(spark)
    base = sorted(tuple(r) for r in price_changes(orders, products).collect())
    for n in (1, 3, 7):
        shuffled = orders.repartition(n, F.rand(seed=n))
        assert sorted(tuple(r) for r in price_changes(shuffled, products).collect()) == base


def test_report(spark):
    orders, products = golden(spark)
    report = product_report(orders, products)
    assert [(f.name, f.dataType) for f in report.schema] == [(f.name, f.dataType) for f in REPORT_SCHEMA]
    got = {tuple(r) for r in report.collect()}
    assert got == {
        ("1", 1, 21.5, 5, 64.0, 1.25, "Ankara"),
        ("2", 3, 350.49, 4, 450.48, None, "Bursa"),
        ("2", 3, 350.49, 4, 450.48, None, "Van"),
    }
