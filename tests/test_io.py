"""JSON files in and out: declared schemas, nulls omitted, overwrite."""

import os

from marketlens.operators.reconcile import table_diff
from marketlens.schemas import ORDER_SCHEMA
from marketlens.sources.files import read_orders_json, read_products_json, write_table
from tests.fixtures import orders_df, products_df


def test_round_trip_keeps_text_and_nulls(spark, scratch):
    rows = [
        dict(customer_id="c", location="İstanbul ", order_date="2024-03-05T14:07:09.412+03:00", order_id="1", price=9.785, product_id="AB", status="Created "),
        dict(location=None, order_id=None, price=None, product_id="x"),
        dict(location="İstanbul ", order_id="1", price=9.785, product_id="AB", status="Created ", customer_id="c", order_date="2024-03-05T14:07:09.412+03:00"),
    ]
    orders = orders_df(spark, rows)
    path = os.path.join(scratch, "orders")
    write_table(orders, path, "json", "overwrite")
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert "null" not in text and '"0"' not in text
    back = read_orders_json(spark, path)
    assert back.schema == ORDER_SCHEMA
    assert table_diff(back, orders).count() == 0


def test_overwrite_replaces_folder(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("old",)], "z string").write.json(path)
    orders = orders_df(spark, [dict(order_id="1", product_id="p")])
    write_table(orders, path)
    write_table(orders, path)
    assert spark.read.schema(ORDER_SCHEMA).json(path).count() == 1


def test_fill_nulls_writes_a_value(spark, scratch):
    path = os.path.join(scratch, "f")
    df = spark.createDataFrame([("p", None)], "product_id string, avg double")
    write_table(df, path, fill_nulls=0)
    assert spark.read.schema("product_id string, avg double").json(path).collect()[0].avg == 0.0


def test_products_read_as_stored(spark, scratch):
    products = products_df(spark, [" ab", "AB", "ab", "ab", None])
    path = os.path.join(scratch, "p")
    write_table(products, path)
    assert table_diff(read_products_json(spark, path), products).count() == 0


def test_table_diff_counts_copies(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", None), ("z", 2)], "k string, v int")
    e = spark.createDataFrame([("x", 1), ("y", None), ("w", 3)], "k string, v int")
    got = {tuple(r) for r in table_diff(a, e).collect()}
    assert got == {("x", 1, "actual_only", 1), ("z", 2, "actual_only", 1), ("w", 3, "expected_only", 1)}
    assert table_diff(a, a).count() == 0
