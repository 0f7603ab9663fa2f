"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA, PRODUCT_SCHEMA

# Nine orders of two products at +03:00, made up for the tests: (order_id,
# product_id, time, location, status, price, expected price label).
GOLDEN_ORDERS = [
    ("a1", "1", "2022-03-01T09:00:00", "Ankara", "Created", 10.25, "rise"),
    ("a2", "1", "2022-03-01T09:30:00", "Bursa", "Created", 12.5, "fall"),
    ("a3", "1", "2022-03-04T18:00:00", "Ankara", "Cancelled", 12.5, "fall"),
    ("a4", "1", "2022-03-05T08:00:00", "Ankara", "Returned", 8.75, "rise"),
    ("a5", "1", "2022-03-06T12:00:00", "İzmir", "Created", 20.0, "fall"),
    ("b1", "2", "2022-02-20T10:00:00", "Bursa", "Created", 100.0, "fall"),
    ("b2", "2", "2022-02-21T10:00:00", "Van", "Created", 99.99, "fall"),
    ("b3", "2", "2022-02-22T10:00:00", "Van", "Shipped", 99.99, "rise"),
    ("b4", "2", "2022-02-23T10:00:00", "Bursa", "Created", 150.5, "fall"),
]


def order_row(**kw) -> tuple:
    base = dict.fromkeys(ORDER_COLUMNS)
    base.update(kw)
    return tuple(base[c] for c in ORDER_COLUMNS)


def orders_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([order_row(**r) for r in rows], ORDER_SCHEMA)


def products_df(spark: SparkSession, ids: list[str | None]) -> DataFrame:
    return spark.createDataFrame([("b", "c", i, "n") for i in ids], PRODUCT_SCHEMA)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    rows = [
        dict(
            customer_id="c",
            location=loc,
            seller_id="s",
            order_date=f"{t}.000+03:00",
            order_id=oid,
            price=price,
            product_id=pid,
            status=status,
        )
        for oid, pid, t, loc, status, price, _ in GOLDEN_ORDERS
    ]
    return orders_df(spark, rows), products_df(spark, ["1", "2"])
