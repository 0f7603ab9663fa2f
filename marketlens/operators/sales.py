"""Net and gross sales per catalog product.

"Amount" is a row count (the orders carry no quantity).  Gross covers every
status; net is sales minus reversals by exact status text, so it can be
negative and is not gross minus reversals.  Counts skip a null ``order_id`` and
never deduplicate.  Money is summed exactly (see ``functions.money``).

The orders are aggregated per product before they meet the catalog: the shuffle
carries one partial row per product and task instead of every order, and a
product holding a large share of all orders costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import event_time_millis, order_day, sql_day, sql_event_millis
from marketlens.functions.money import price_sum, times, to_amount
from marketlens.functions.status import DEFAULT_REVERSALS, DEFAULT_SALES, sale_sign
from marketlens.operators.catalog import catalog_listings


def classify_status(
    orders: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
) -> DataFrame:
    """``order_id``, ``status`` and ``sale_sign`` (1 sale, -1 reversal, 0 other)."""
    return orders.select("order_id", "status", sale_sign("status", sales, reversals).alias("sale_sign"))


def product_sales_partials(
    orders: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Per order ``product_id``, or other ``keys``: gross and net counts and price sums, one pass."""
    sign = sale_sign("status", sales, reversals)
    counted = F.col("order_id").isNotNull()
    return orders.groupBy(*keys).agg(
        F.count("order_id").alias("gross_n"),
        price_sum("price").alias("gross_price"),
        F.sum(F.when(counted, sign)).alias("net_n"),
        price_sum("price", sign).alias("net_price"),
    )


def total_amounts() -> list[Column]:
    """The four totals of a product from its partial sums and its ``listings``."""
    k = F.col("listings")
    return [
        F.coalesce(k * F.col("net_n"), F.lit(0)).cast("long").alias("net_sales_amount"),
        to_amount(F.coalesce(times(k, "net_price"), F.lit(0))).alias("net_sales_price"),
        F.coalesce(k * F.col("gross_n"), F.lit(0)).cast("long").alias("gross_sales_amount"),
        to_amount(times(k, "gross_price")).alias("gross_sales_price"),
    ]


def sales_totals(
    orders: DataFrame,
    products: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
    dedup_catalog: bool = False,
) -> DataFrame:
    """One row per distinct catalog id: net and gross counts and price sums.

    Unsold products give (0, 0.0, 0, null).  With ``dedup_catalog`` an id
    listed several times counts its orders once.
    """
    partials = product_sales_partials(orders, sales, reversals)
    joined = catalog_listings(products, dedup_catalog).join(partials, "product_id", "left")
    return joined.select("product_id", *total_amounts())


def gross_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog id: order rows and price sum over every status."""
    return sales_totals(orders, products).select(
        "product_id", "gross_sales_amount", "gross_sales_price"
    )


def net_sales(
    orders: DataFrame,
    products: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
) -> DataFrame:
    """Per catalog id: sales minus reversals, as a row count and a price sum."""
    return sales_totals(orders, products, sales, reversals).select(
        "product_id", "net_sales_amount", "net_sales_price"
    )



def seller_location_activity(
    orders: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
    zone: str = "UTC",
) -> DataFrame:
    """Per seller and order day (fixed millisecond pattern, ``zone`` days; rows
    without a readable day are left out): ``order_rows`` (non-null
    ``order_id``, every status), ``locations`` (distinct exact location values,
    null counted as one) and net sales as a count and an exact price sum.

    Two-stage aggregation: per (seller, day, location) first, then per
    (seller, day), so a large seller's locations spread over all partitions.
    """
    sign = sale_sign("status", sales, reversals)
    counted = F.col("order_id").isNotNull()
    dated = orders.withColumn("day", order_day("order_date", zone)).where(F.col("day").isNotNull())
    per_location = dated.groupBy("seller_id", "day", "location").agg(
        F.count("order_id").alias("n"),
        F.sum(F.when(counted, sign)).alias("net_n"),
        price_sum("price", sign).alias("net_price"),
    )
    per_day = per_location.groupBy("seller_id", "day").agg(
        F.sum("n").alias("order_rows"),
        F.count(F.lit(1)).alias("locations"),
        F.sum("net_n").alias("net_n"),
        F.sum("net_price").alias("net_price"),
    )
    return per_day.select(
        "seller_id",
        "day",
        F.col("order_rows").cast("long").alias("order_rows"),
        F.col("locations").cast("long").alias("locations"),
        F.coalesce(F.col("net_n"), F.lit(0)).cast("long").alias("net_sales_amount"),
        to_amount(F.coalesce(F.col("net_price"), F.lit(0))).alias("net_sales_price"),
    )


def product_reversal_rate(
    orders: DataFrame, products: DataFrame, reversals: Sequence[str] = DEFAULT_REVERSALS
) -> DataFrame:
    """Per distinct catalog id: ``order_ids``, how many of them were reversed
    later, and their share (null without orders), to rank products by reversals.

    An order id is reversed when one of its rows has a reversal status and a
    later time than another of its rows.  Rows without a readable time count
    toward ``order_ids`` only.  Orders shrink to one row per order id, then to
    one per product, before they meet the catalog.
    """
    ms = event_time_millis(F.col("order_date"))
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("product_id", "order_id").agg(
        F.min(ms).alias("first"), F.max(F.when(F.col("status").isin(*reversals), ms)).alias("reversed_at")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_ids"), F.count_if(F.col("reversed_at") > F.col("first")).alias("reversed_order_ids")
    )
    return catalog_listings(products).join(per_product, "product_id", "left").select(
        "product_id",
        F.coalesce("order_ids", F.lit(0)).cast("long").alias("order_ids"),
        F.coalesce("reversed_order_ids", F.lit(0)).cast("long").alias("reversed_order_ids"),
        (F.col("reversed_order_ids") / F.col("order_ids")).alias("reversal_rate"),
    )


# Reference SQL (DuckDB): the catalog left-joined to orders, then one grouped
# pass; sums go through DECIMAL so they are exact.
SALES_TOTALS_SQL = """
WITH j AS (
  SELECT c.productid AS product_id, p.order_id, p.price, p.status
  FROM catalog c LEFT JOIN purchases p ON p.product_id = c.productid)
SELECT product_id,
  CAST(count(CASE WHEN status = 'Created' THEN order_id END)
     - count(CASE WHEN status IN ('Cancelled', 'Returned') THEN order_id END) AS BIGINT) AS net_sales_amount,
  CAST(coalesce(sum(CASE WHEN status = 'Created' THEN CAST(price AS DECIMAL(38,9))
                         WHEN status IN ('Cancelled', 'Returned') THEN -CAST(price AS DECIMAL(38,9)) END), 0)
       AS DOUBLE) AS net_sales_price,
  CAST(count(order_id) AS BIGINT) AS gross_sales_amount,
  CAST(sum(CAST(price AS DECIMAL(38,9))) AS DOUBLE) AS gross_sales_price
FROM j GROUP BY product_id
"""

GROSS_SALES_SQL = f"SELECT product_id, gross_sales_amount, gross_sales_price FROM ({SALES_TOTALS_SQL})"
NET_SALES_SQL = f"SELECT product_id, net_sales_amount, net_sales_price FROM ({SALES_TOTALS_SQL})"

CLASSIFY_STATUS_SQL = """
SELECT order_id, status,
  CAST(CASE WHEN status = 'Created' THEN 1 WHEN status IN ('Cancelled', 'Returned') THEN -1 ELSE 0 END AS INTEGER)
  AS sale_sign
FROM purchases
"""

SELLER_LOCATION_ACTIVITY_SQL = f"""
WITH d AS (SELECT *, {sql_day('order_date')} AS day FROM purchases)
SELECT seller_id, day, CAST(count(order_id) AS BIGINT) AS order_rows,
  CAST(count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS locations,
  CAST(count(CASE WHEN status = 'Created' THEN order_id END)
     - count(CASE WHEN status IN ('Cancelled', 'Returned') THEN order_id END) AS BIGINT) AS net_sales_amount,
  CAST(coalesce(sum(CASE WHEN status = 'Created' THEN CAST(price AS DECIMAL(38,9))
                         WHEN status IN ('Cancelled', 'Returned') THEN -CAST(price AS DECIMAL(38,9)) END), 0)
       AS DOUBLE) AS net_sales_price
FROM d WHERE day IS NOT NULL GROUP BY seller_id, day
"""

PRODUCT_REVERSAL_RATE_SQL = f"""
WITH p AS (SELECT product_id, order_id, status, {sql_event_millis('order_date')} AS ms
           FROM purchases WHERE order_id IS NOT NULL),
r AS (SELECT DISTINCT a.product_id, a.order_id FROM p a JOIN p b
      ON a.product_id = b.product_id AND a.order_id = b.order_id AND a.ms > b.ms
      WHERE a.status IN ('Cancelled', 'Returned')),
o AS (SELECT product_id, count(DISTINCT order_id) AS order_ids FROM p GROUP BY product_id),
v AS (SELECT product_id, count(*) AS reversed FROM r GROUP BY product_id)
SELECT c.product_id, coalesce(order_ids, 0) AS order_ids, coalesce(reversed, 0) AS reversed_order_ids,
       CASE WHEN order_ids > 0 THEN coalesce(reversed, 0) / order_ids END AS reversal_rate
FROM (SELECT DISTINCT productid AS product_id FROM catalog) c
LEFT JOIN o ON o.product_id = c.product_id LEFT JOIN v ON v.product_id = c.product_id
"""
