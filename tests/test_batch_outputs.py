"""The batch job's two written results, read back from disk."""

from marketlens.operators.catalog import near_match_product_ids
from marketlens.operators.pricing import price_changes
from marketlens.plans.batch import run_batch_job
from marketlens.plans.report import product_report
from tests.fixtures import golden, order_row, orders_df, products_df
from marketlens.schemas import ORDER_SCHEMA


def test_written_results_equal_the_computed_ones(spark, scratch):
    orders, products = golden(spark)
    precise = spark.createDataFrame([order_row(order_id="p", product_id="1", price=3.0, status="Created",
                                               order_date="2022-03-06T10:00:00.123456Z")], ORDER_SCHEMA)
    orders = orders.union(precise)
    orders.write.json(f"{scratch}/orders")
    products.write.json(f"{scratch}/products")
    report, changes = run_batch_job(spark, f"{scratch}/orders", f"{scratch}/products", f"{scratch}/r", f"{scratch}/c")
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in product_report(orders, products).collect()}
    written = {tuple(r) for r in changes.collect()}
    assert written == {tuple(r) for r in price_changes(orders, products).collect()}
    assert any(getattr(v, "microsecond", 0) == 123456 for row in written for v in row)


def test_near_match_ignores_all_white_space(spark):
    got = near_match_product_ids(orders_df(spark, [dict(order_id="1", product_id="AB\t")]), products_df(spark, ["ab"])).collect()
    assert len(got) == 1
