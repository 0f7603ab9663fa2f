"""The clean order table, demand forecasts and recommendations.  All orders are made up for the tests."""

import math
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning as CLEAN
from marketlens.operators import forecast as AHEAD
from marketlens.plans import tables as TB
from tests.fixtures import orders_df, products_df

AT = "2024-05-01T10:00:00.1239+03:00"


def test_spellings_ids_and_unusable_rows(spark, scratch):
    rows = [dict(order_id=str(i), order_date=AT, location=place, product_id=pid, status=status) for i, (place, pid, status) in enumerate([
        ("İzmir", "ab", "Created"), ("izmir ", "AB", "created"), ("İzmir", " cd", "Created "), ("Izmır", "ef", None), (None, "EF", "Created"),
        ("Muğla", "zz", "Sent"), ("Muğla", None, "sent")])]
    rows += [dict(rows[0]), dict(order_id=None, order_date=AT, location="Muğla"), dict(order_id="9", order_date="N/A", location="IZMIR"),
             dict(order_id="9", order_date=None, location="IZMIR"), dict(order_id=None, order_date="", location="IZMIR")]
    # "EF" and "ef " both differ from "ef" only in case or white space, so "ef" stays.
    products = products_df(spark, ["ab", "ab", "cd", "EF", "ef ", None])
    orders = orders_df(spark, rows).withColumn("reason", F.lit("an extra column"))
    got = CLEAN.write_clean_orders(orders, products, f"{scratch}/clean", f"{scratch}/aside")
    assert got.columns == list(CLEAN.CLEAN_COLUMNS)
    assert sorted((r.order_id, r.location, r.product_id, r.status) for r in got.collect()) == [
        ("0", "IZMIR", "ab", "Created"), ("1", "IZMIR", "ab", "Created"), ("2", "IZMIR", "cd", "Created"), ("3", "IZMIR", "ef", None),
        ("4", None, "EF", "Created"), ("5", "Muğla", "zz", "Sent"), ("6", "Muğla", None, "Sent")]
    assert {r[0] for r in got.select(F.unix_micros("order_time")).collect()} == {1714546800123000}
    aside = [(r.order_date, r.location, r.reason) for r in spark.read.parquet(f"{scratch}/aside").collect()]
    assert sorted(aside, key=str) == sorted([(AT, "Muğla", CLEAN.NO_ORDER_ID), ("", "IZMIR", CLEAN.NO_ORDER_ID),
                                             ("N/A", "IZMIR", CLEAN.BAD_DATE), (None, "IZMIR", CLEAN.BAD_DATE)], key=str)


def test_no_task_holds_its_input_to_find_equal_rows(spark):
    plan = CLEAN.clean_orders(orders_df(spark, []), products_df(spark, []))._jdf.queryExecution().executedPlan().toString()
    compared, moved = plan.split("Exchange", 1)
    whole_rows = r"HashAggregate\(keys=\[[^\n]*order_time#"
    assert re.search(whole_rows, compared) and not re.search(whole_rows, moved)


def test_clean_orders_of_nothing(spark):
    assert CLEAN.clean_orders(orders_df(spark, []), products_df(spark, [])).count() == 0


def _sales(spark, counts):
    """One order row per sale, from {(product, day): number}."""
    rows = [dict(order_id="o", product_id=p, status="Created", order_date=f"{day}T12:00:00Z") for (p, day), n in counts.items() for _ in range(n)]
    return orders_df(spark, rows)


def test_forecast_follows_level_and_weekdays(spark):
    first, counts = date(2024, 6, 3), {}
    for back in range(-28, 200):
        day = first - timedelta(days=back)
        counts["steady", day] = 12 if day.weekday() == 5 else 4
        if back > 190:
            counts["old", day] = 1
        if back <= 0:
            counts["later", day] = 50
    orders = _sales(spark, counts)
    forecast = AHEAD.forecast_product_demand(orders, first, days=14)
    got = {(r.product_id, r.day): r.expected_orders for r in forecast.collect()}
    assert len(got) == 28 and {p for p, _ in got} == {"steady", "old"}
    assert all(math.isfinite(x) and x >= 0 for x in got.values())
    for (p, day), x in got.items():
        assert p == "old" or x == pytest.approx(12 if day.weekday() == 5 else 4, rel=0.06)
    # Later sales change nothing, and errors cover the days whose sales are known.
    early = _sales(spark, {k: n for k, n in counts.items() if k[1] < first})
    assert {(r.product_id, r.day): r.expected_orders for r in AHEAD.forecast_product_demand(early, first, days=14).collect()} == got
    known = _sales(spark, {k: n for k, n in counts.items() if k[1] < first + timedelta(days=3)})
    errors = {r.day: r for r in AHEAD.forecast_errors(forecast, known).collect()}
    assert sorted(errors) == [first + timedelta(days=i) for i in range(3)]
    assert errors[first].actual_orders == 4 and errors[first].squared_error == pytest.approx(
        (got["steady", first] - 4) ** 2 + got["old", first] ** 2)


def test_forecast_of_short_or_no_history(spark):
    first = date(2024, 6, 3)
    assert AHEAD.forecast_product_demand(_sales(spark, {}), first).count() == 0
    rows = AHEAD.forecast_product_demand(_sales(spark, {("p", first - timedelta(days=1)): 3, ("p", first): 9}), first, days=2).collect()
    assert len(rows) == 2 and all(math.isfinite(r.expected_orders) and r.expected_orders > 0 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_four_weeks(spark, data_root, folder):
    orders = TB.purchases(spark, f"{data_root}/{folder}")
    for first in (date(2024, 12, 3), date(2024, 7, 2)):
        forecast = AHEAD.forecast_product_demand(orders, first)
        recent = AHEAD.daily_sales(orders).where((F.col("day") < F.lit(first)) & (F.col("day") >= F.lit(first - timedelta(days=28))))
        mean = recent.groupBy("product_id").agg((F.sum("sold") / 28).alias("mean"))
        plain = forecast.drop("expected_orders").join(mean, "product_id", "left").withColumn("expected_orders", F.coalesce("mean", F.lit(0.0)))
        ours, theirs = (AHEAD.forecast_errors(f, orders).agg(F.sum("squared_error")).first()[0] for f in (forecast, plain))
        assert ours <= theirs


def _purchase(rng, customer):
    """A product that fits the customer's taste, one of eight, or sometimes any."""
    taste = rng.randrange(8) if rng.random() < .3 else customer % 8
    return f"p{taste}-{min(int(rng.expovariate(.4)), 9)}"


def _baskets(rng):
    """What customers bought, a few of them very much."""
    return {f"c{c:04}": {_purchase(rng, c) for _ in range(rng.randint(2, 5) if c % 900 else 70)} for c in range(2000)}
