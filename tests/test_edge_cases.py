"""Edge cases of the batch semantics: status text, null ids, unsold and
unknown products, repeated listings, the lookback bounds, ties and exact sums."""

from decimal import Decimal

import pytest

from marketlens.functions.money import price_sum
from marketlens.operators.catalog import catalog_orders
from marketlens.operators.locations import location_order_counts, rank_locations, top_selling_location
from marketlens.operators.pricing import price_changes
from marketlens.operators.recent import avg_daily_sales, last_selling_day, recent_orders
from marketlens.operators.sales import sales_totals
from tests.fixtures import orders_df, products_df


def _o(oid, pid, date, status="Created", price=10.0, location="L"):
    return dict(order_id=oid, product_id=pid, order_date=date, status=status, price=price, location=location)


D = "2024-03-05T12:00:00.000+03:00"


def test_net_counts_exact_status_text(spark):
    orders = orders_df(spark, [_o("a", "p", D, "Returned", 10.0), _o("b", "p", D, "Shipped", 20.0), _o("c", "p", D, "created", 30.0)])
    got = [tuple(r) for r in sales_totals(orders, products_df(spark, ["p"])).collect()]
    assert got == [("p", -1, -10.0, 3, 60.0)]


def test_null_order_id_is_not_counted_but_priced(spark):
    orders = orders_df(spark, [_o(None, "p", D, "Created", 10.0)])
    got = [tuple(r) for r in sales_totals(orders, products_df(spark, ["p"])).collect()]
    assert got == [("p", 0, 10.0, 0, 10.0)]


def test_unsold_product_and_unknown_orders(spark):
    orders = orders_df(spark, [_o("a", "p", D), _o("b", "zzz", "2024-03-09T12:00:00.000+03:00")])
    products = products_df(spark, ["p", "q"])
    totals = {tuple(r) for r in sales_totals(orders, products).collect()}
    assert ("q", 0, 0.0, 0, None) in totals and len(totals) == 2
    assert [r.last_sold_day.isoformat() for r in last_selling_day(orders, products).collect()] == ["2024-03-05"]
    tops = {tuple(r) for r in top_selling_location(orders, products).collect()}
    assert ("q", None) in tops
    changes = [tuple(r) for r in price_changes(orders, products).where("product_id = 'q'").collect()]
    assert changes == [("q", None, None, "fall")]


def test_repeated_listing_multiplies_orders(spark):
    orders = orders_df(spark, [_o("a", "p", D, price=2.5)])
    products = products_df(spark, ["p", "p"])
    assert [tuple(r) for r in sales_totals(orders, products).collect()] == [("p", 2, 5.0, 2, 5.0)]
    assert catalog_orders(orders, products).count() == 2
    assert [tuple(r) for r in sales_totals(orders, products, dedup_catalog=True).collect()] == [("p", 1, 2.5, 1, 2.5)]


def test_null_catalog_id_gives_an_empty_row(spark):
    orders = orders_df(spark, [_o("a", "p", D)])
    products = products_df(spark, ["p", None])
    joined = catalog_orders(orders, products)
    assert joined.where("product_id IS NULL").count() == 1
    assert {tuple(r) for r in sales_totals(orders, products).collect()} == {("p", 1, 10.0, 1, 10.0), (None, 0, 0.0, 0, None)}


def test_lookback_bounds_inclusive(spark):
    days = ["2024-03-10", "2024-03-05", "2024-03-04"]
    orders = orders_df(spark, [_o(str(i), "p", f"{d}T12:00:00.000Z") for i, d in enumerate(days)])
    got = sorted(r.order_date.isoformat() for r in recent_orders(orders, products_df(spark, ["p"])).collect())
    assert got == ["2024-03-05", "2024-03-10"]


def test_no_dated_order_gives_no_rows(spark):
    orders = orders_df(spark, [_o("a", "p", "junk")])
    assert recent_orders(orders, products_df(spark, ["p"])).count() == 0
    assert avg_daily_sales(orders, products_df(spark, ["p"])).count() == 0


def test_average_over_days_present(spark):
    rows = [_o(str(i), "p", "2024-03-10T10:00:00.000Z") for i in range(3)] + [_o("x", "p", "2024-03-08T10:00:00.000Z")]
    got = [tuple(r) for r in avg_daily_sales(orders_df(spark, rows), products_df(spark, ["p"])).collect()]
    assert got == [("p", 2.0)]


def test_tied_locations_both_reported(spark):
    orders = orders_df(spark, [_o("a", "p", D, location="X"), _o("b", "p", D, location="Y"), _o("c", "p", D, location="Z"), _o("d", "p", D, location="Z")])
    ranked = {(r.location, r.rank) for r in rank_locations(location_order_counts(orders, products_df(spark, ["p"]))).collect()}
    assert ranked == {("Z", 1), ("X", 2), ("Y", 2)}
    orders2 = orders_df(spark, [_o("a", "p", D, location="X"), _o("b", "p", D, location="Y")])
    assert {r.top_selling_location for r in top_selling_location(orders2, products_df(spark, ["p"])).collect()} == {"X", "Y"}


def test_price_label_equal_and_next(spark):
    rows = [_o("1", "p", "2024-03-05T10:00:00Z", price=10.0), _o("2", "p", "2024-03-05T11:00:00Z", price=10.0), _o("3", "p", "2024-03-05T12:00:00Z", price=12.0)]
    got = [r.change for r in price_changes(orders_df(spark, rows), products_df(spark, ["p"])).orderBy("order_date").collect()]
    assert got == ["fall", "rise", "fall"]


def test_price_label_tie_break_on_order_id(spark):
    for rows in ([_o("a", "p", D, price=5.0), _o("b", "p", D, price=9.0)], [_o("b", "p", D, price=9.0), _o("a", "p", D, price=5.0)]):
        got = {(r.price, r.change) for r in price_changes(orders_df(spark, rows), products_df(spark, ["p"])).collect()}
        assert got == {(5.0, "rise"), (9.0, "fall")}


def test_exact_decimal_sums(spark):
    rows = [_o("a", "p", D, price=0.1), _o("b", "p", D, price=0.2)]
    got = sales_totals(orders_df(spark, rows), products_df(spark, ["p"])).collect()[0]
    assert got.gross_sales_price == 0.3 and got.net_sales_price == 0.3


def test_reversal_needs_an_earlier_row_of_the_same_order(spark):
    from marketlens.operators.sales import product_reversal_rate

    # Made-up orders: (order_id, status, day of March 2024, or None for an unreadable time).
    rows = [("a", "Created", 1), ("a", "Cancelled", 2), ("b", "Returned", 3), ("c", "Returned", 1), ("c", "Created", 2),
            ("d", "Created", None), ("d", "Cancelled", 5), (None, "Created", 1), (None, "Cancelled", 2)]
    orders = spark.createDataFrame(
        [("p", o, s, f"2024-03-{d:02d}T10:00:00.000+03:00" if d else "N/A") for o, s, d in rows],
        "product_id string, order_id string, status string, order_date string")
    products = spark.createDataFrame([("p",), ("p",), ("q",), (None,)], "productid string")
    got = {tuple(r) for r in product_reversal_rate(orders, products).collect()}
    assert got == {("p", 4, 1, 0.25), ("q", 0, 0, None), (None, 0, 0, None)}


def test_prices_too_large_for_an_exact_sum_fail(spark):
    orders = orders_df(spark, [dict(product_id="p", price=9e17), dict(product_id="p", price=0.001), dict(product_id="q", price=float("nan"))])
    sums = {r.product_id: r.s for r in orders.groupBy("product_id").agg(price_sum("price").alias("s")).collect()}
    assert sums == {"p": Decimal("900000000000000000.001"), "q": None}
    with pytest.raises(Exception, match="no exact sum"):
        orders_df(spark, [dict(price=1e18)]).agg(price_sum("price")).collect()
