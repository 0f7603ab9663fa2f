"""The sketch-based top location equals the exact one while products have
fewer locations than the sketch tracks, and stays close when they have more."""

import os

from pyspark.sql import functions as F

from marketlens.operators.locations import approx_top_selling_location, location_order_counts, top_selling_location
from marketlens.plans import tables as TB
from tests.fixtures import orders_df, products_df


def test_equals_exact_when_sketch_holds_every_location(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        orders, products = TB.purchases(spark, path), TB.catalog(spark, path)
        # Products whose rows all lack an order id have no counted rows; the
        # exact ranking ties all their locations at 0.
        uncounted = orders.groupBy("product_id").agg(F.count("order_id").alias("n")).where("n = 0")
        exact = top_selling_location(orders, products).join(uncounted, "product_id", "left_anti")
        approx = approx_top_selling_location(orders, products).join(uncounted, "product_id", "left_anti")
        assert sorted(map(tuple, exact.collect()), key=repr) == sorted(
            ((r.product_id, r.top_selling_location) for r in approx.collect()), key=repr
        )


def test_counts_and_ties_and_unsold(spark):
    rows = [dict(order_id=str(i), product_id="p", location=loc) for i, loc in enumerate(["X", "X", "Y", "Y", None, "Z"])]
    got = {tuple(r) for r in approx_top_selling_location(orders_df(spark, rows), products_df(spark, ["p", "p", "q"])).collect()}
    assert got == {("p", "X", 4), ("p", "Y", 4), ("q", None, 0)}


def test_close_when_locations_exceed_sketch(spark):
    # 600 locations for one product, one of them clearly ahead.
    rows = [dict(order_id=f"{i}", product_id="p", location=f"L{i % 600}") for i in range(6000)]
    rows += [dict(order_id=f"x{i}", product_id="p", location="L7") for i in range(500)]
    orders = orders_df(spark, rows)
    got = approx_top_selling_location(orders, products_df(spark, ["p"]), max_items_tracked=64).collect()
    exact = {r.location: r.order_count for r in location_order_counts(orders, products_df(spark, ["p"])).collect()}
    assert [r.top_selling_location for r in got] == ["L7"]
    assert abs(got[0].approx_order_count - exact["L7"]) <= 0.1 * exact["L7"]
