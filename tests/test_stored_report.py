"""The stored report equals the report over all rows loaded so far, whatever the loads."""

import os
import random

import pytest

from marketlens.plans import stored_report as STORED
from marketlens.plans.report import product_report
from tests.fixtures import orders_df, products_df

DAYS = ["2024-05-01", "2024-05-02", "2024-05-06", "2024-05-07", "2024-05-20"]
LISTED = ["p1", "p2", "p2", "p3", "unsold", None]


def made_up_rows(n, seed, days=DAYS):
    rng = random.Random(seed)
    return [dict(order_id=rng.choice(["o", None]), order_date=rng.choice([None, "N/A", *[f"{d}T12:00:00.000+03:00" for d in days]]),
                 status=rng.choice(["Created", "Returned", "Shipped", None]), price=rng.choice([None, 1.5, 0.1, 20.005]),
                 location=rng.choice([None, "Van", "İzmir", "Bursa"]), seller_id="s", customer_id="c",
                 product_id=rng.choice(["p1", "p1", "p2", "p3", "unlisted", None])) for _ in range(n)]


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_full_report_after_every_load(spark, scratch, seed):
    products = products_df(spark, LISTED)
    STORED.create_report(products, scratch, buckets=3)
    assert rows_of(STORED.read_report(spark, scratch)) == rows_of(product_report(orders_df(spark, []), products))
    # Early days, then late ones, which move the latest day, then early ones again.
    loads = [made_up_rows(25, seed, DAYS[:3]), made_up_rows(4, seed + 10, DAYS[4:]), made_up_rows(25, seed + 20), []]
    loaded = []
    for i, load in enumerate(loads):
        STORED.load_into_report(orders_df(spark, load), scratch, f"load {i}")
        loaded += load
        assert rows_of(STORED.read_report(spark, scratch)) == rows_of(product_report(orders_df(spark, loaded), products))


def test_a_moved_day_rewrites_only_products_with_new_rows(spark, scratch):
    products = products_df(spark, ["p1", "p2"])
    STORED.create_report(products, scratch, buckets=64)
    first = [dict(product_id=p, order_id="o", order_date="2024-05-01T12:00:00.000Z", location="Van") for p in ("p1", "p2")]
    later = [dict(first[0], order_date="2024-05-30T12:00:00.000Z")]
    STORED.load_into_report(orders_df(spark, first), scratch, "first")
    before = STORED._current(spark, scratch)[1]["folders"]
    STORED.load_into_report(orders_df(spark, later), scratch, "later")
    after = STORED._current(spark, scratch)[1]["folders"]
    assert sum(a != b for a, b in zip(before, after)) == 1
    averages = {r["product_id"]: r["avarage_sales_amount_of_last_5_selling_days"] for r in STORED.read_report(spark, scratch).collect()}
    assert averages == {"p1": 1.0, "p2": None}


def test_repeated_and_failed_loads(spark, scratch):
    products, rows = products_df(spark, LISTED), made_up_rows(30, 5)
    STORED.create_report(products, scratch, buckets=2)
    STORED.load_into_report(orders_df(spark, rows), scratch, "monday")
    assert STORED.load_into_report(orders_df(spark, rows), scratch, "monday") == 1
    # As a load leaves it that broke off while writing its version.
    os.makedirs(f"{scratch}/versions/2")
    assert rows_of(STORED.read_report(spark, scratch)) == rows_of(product_report(orders_df(spark, rows), products))
    STORED.load_into_report(orders_df(spark, rows), scratch, "tuesday")
    assert rows_of(STORED.read_report(spark, scratch)) == rows_of(product_report(orders_df(spark, rows + rows), products))
