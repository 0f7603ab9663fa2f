"""Order-to-order price movement per product.

Within a product, rows are ordered by the order time (plain ISO cast reader),
then ``order_id``, then ``price``, ascending with nulls first: a total order,
so labels do not depend on input order or partitioning.  ``rise`` means the
product's *next* order costs more; equal prices, a null price on either side
and each product's last order are ``fall``.  No row is filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of, parse_order_time, sql_cast_time
from marketlens.operators.catalog import catalog_listings, matched_orders, unsold_catalog_rows
from marketlens.operators.ordered import DEFAULT_ROWS_PER_CHUNK, next_in_order


def next_order_price(
    orders: DataFrame, products: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Joined rows with ``lag_price``: the price of the product's next order.

    Only order rows go through the ordered window.  The rows of unsold
    products (all order columns null) have no next order and are added
    afterwards with a null ``lag_price``, so the window's passes do not repeat
    the anti-join that finds them.
    """
    cols = ["product_id", "order_id", "price", parse_order_time("order_date").alias("order_date")]
    sold = matched_orders(orders, products).select(*cols)
    with_next = next_in_order(
        sold, "product_id", "order_date", ("order_id", "price"), "price", "lag_price", rows_per_chunk
    )
    unsold = unsold_catalog_rows(orders, products).select(*cols).withColumn("lag_price", F.lit(None).cast("double"))
    out = ["product_id", "order_id", "price", "order_date", "lag_price"]
    return with_next.select(*out).unionByName(unsold.select(*out))


def price_changes(
    orders: DataFrame, products: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Every joined row labelled ``rise`` or ``fall`` against the next order."""
    nxt = next_order_price(orders, products, rows_per_chunk)
    change = F.when(F.col("price") < F.col("lag_price"), F.lit("rise")).otherwise(F.lit("fall"))
    return nxt.select("product_id", "price", "order_date", change.alias("change"))



def product_price_history(orders: DataFrame, products: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per catalog product and calendar day of its order times (plain ISO
    reader, ``zone`` days): ``order_rows`` (one per catalog listing, as in
    every batch result), ``min_price``, ``max_price``, and ``first_price`` and
    ``last_price`` in the same total order as ``price_changes``.  Rows without
    a readable time have no day and are left out.

    Aggregated per (product, day) before the catalog join, so a hot product
    costs one partial row per task and day.
    """
    ts = parse_order_time("order_date")
    rows = orders.select("product_id", "order_id", "price", ts.alias("ts")).where(F.col("ts").isNotNull())
    order_key = F.struct("ts", "order_id", "price")
    per_day = rows.groupBy("product_id", day_of(F.col("ts"), zone).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("price", order_key).alias("first_price"),
        F.max_by("price", order_key).alias("last_price"),
    )
    return per_day.join(catalog_listings(products), "product_id", "inner").select(
        "product_id",
        "day",
        (F.col("n") * F.col("listings")).cast("long").alias("order_rows"),
        "min_price",
        "max_price",
        "first_price",
        "last_price",
    )

# Reference SQL (DuckDB): the same total order, as one window.
NEXT_ORDER_PRICE_SQL = f"""
WITH j AS (
  SELECT c.productid AS product_id, p.order_id, p.price, {sql_cast_time('p.order_date')} AS order_date
  FROM catalog c LEFT JOIN purchases p ON p.product_id = c.productid)
SELECT product_id, order_id, price, order_date,
  lead(price) OVER (PARTITION BY product_id
                    ORDER BY order_date ASC NULLS FIRST, order_id ASC NULLS FIRST, price ASC NULLS FIRST) AS lag_price
FROM j
"""

PRICE_CHANGES_SQL = f"""
SELECT product_id, price, order_date,
  CASE WHEN price < lag_price THEN 'rise' ELSE 'fall' END AS change
FROM ({NEXT_ORDER_PRICE_SQL})
"""


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH j AS (
  SELECT p.product_id, p.order_id, p.price, {sql_cast_time('p.order_date')} AS ts
  FROM purchases p JOIN catalog c ON c.productid = p.product_id),
d AS (SELECT *, CAST(ts AS DATE) AS day,
        row_number() OVER (PARTITION BY product_id, CAST(ts AS DATE)
                           ORDER BY ts ASC NULLS FIRST, order_id ASC NULLS FIRST, price ASC NULLS FIRST) AS up,
        row_number() OVER (PARTITION BY product_id, CAST(ts AS DATE)
                           ORDER BY ts DESC NULLS LAST, order_id DESC NULLS LAST, price DESC NULLS LAST) AS down
      FROM j WHERE ts IS NOT NULL)
SELECT product_id, day, count(*) AS order_rows, min(price) AS min_price, max(price) AS max_price,
       max(CASE WHEN up = 1 THEN price END) AS first_price, max(CASE WHEN down = 1 THEN price END) AS last_price
FROM d GROUP BY product_id, day
"""
