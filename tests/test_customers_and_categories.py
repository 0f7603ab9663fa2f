"""Baskets, cohorts and category sales against brute force, with one very large customer."""

import itertools
import random
from collections import defaultdict

import pytest
from marketlens.operators.categories import monthly_category_brand_sales
from marketlens.streaming import jobs as SJ
from tests.fixtures import orders_df
from tests.test_streaming import Topic, _order

CATALOG = "brandname string, categoryname string, productid string, productname string"


def test_an_order_counts_once_in_every_group(spark):
    listings = [("b1", "c1", "p", "x"), ("b1", "c1", "p", "other name"), ("b2", "c1", "p", None), (None, None, "p", None), ("b1", "c2", "q", None)]
    orders = [dict(product_id=p, order_id="o", price=1.0, status="Created", order_date="2024-02-29T23:59:00Z") for p in "ppq"]
    rows = monthly_category_brand_sales(orders_df(spark, orders), spark.createDataFrame(listings, CATALOG)).collect()
    assert {(r.level, r.categoryname, r.brandname): r.gross_sales_amount for r in rows} == {
        ("brand", "c1", "b1"): 2, ("brand", "c1", "b2"): 2, ("brand", None, None): 2, ("brand", "c2", "b1"): 1,
        ("category", "c1", None): 2, ("category", None, None): 2, ("category", "c2", None): 1, ("month", None, None): 3}


@pytest.mark.parametrize("hours,delay", [(1, 15), (2, 90)])
def test_category_windows_follow_all_orders_and_restart(spark, scratch, hours, delay):
    topic, products = Topic(spark, scratch), spark.createDataFrame(
        [("b", "c1", "p", "x"), ("b2", "c1", "p", "y"), ("b", None, "p", "z"), ("b", "c2", "q", "n"), ("b", "c3", None, "n")], CATALOG)
    rng = random.Random(hours)

    def run():
        SJ.start_category_sales(topic.stream(), products, f"{scratch}/ck", "parquet", f"{scratch}/out",
                                window=f"{hours} hours", watermark_delay=f"{delay} minutes").awaitTermination()
        return sorted((str(r.categoryname), r.date, r.product_count, r.gross_sales_price) for r in spark.read.parquet(f"{scratch}/out").collect())

    sent = [(rng.randrange(0, 8 * 60), rng.choice("pqr")) for _ in range(80)]
    orders = [_order(f"{m // 60:02}:{m % 60:02}:00", "l", "s", product_id=p, day="2021-01-02") for m, p in sent]
    # The latest order has no product, and still moves the watermark.
    topic.send(orders + [_order("12:00:00", "l", "s", product_id=None, day="2021-01-02"), b"not an order"])
    midnight, counts = 1609534800000, defaultdict(int)  # 2021-01-02 at +03:00
    for m, p in sent:
        at = midnight + m * 60_000
        end = at - at % (hours * 3_600_000) + hours * 3_600_000
        for category in {"p": ["c1", "None"], "q": ["c2"], "r": []}[p]:
            counts[category, end] += 1
    closed = midnight + (12 * 60 - delay) * 60_000
    want = sorted((c, end, n, float(n)) for (c, end), n in counts.items() if end <= closed)
    assert want and run() == want
    assert run() == want
    topic.send([_order("23:00:00", "l", "s", product_id="r", day="2021-01-02"), orders[0]])
    assert run() == want
