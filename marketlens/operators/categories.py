"""Sales by product category and brand, over a catalog that lists products more than once.

A product may be listed under several categories and brands.  An order then
counts once in each of these groups, never twice in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of, event_time, sql_event_millis
from marketlens.functions.money import price_sum, to_amount
from marketlens.functions.status import DEFAULT_REVERSALS, DEFAULT_SALES, sale_sign


def monthly_category_brand_sales(
    orders: DataFrame,
    products: DataFrame,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
) -> DataFrame:
    """Net and gross sales per month and brand of a category, category, and month.

    ``level`` is ``brand``, ``category`` or ``month``; columns below the level
    are null.  ``month`` is the first day of the order's UTC month, null where
    the date cannot be read.  Orders for unlisted products are left out.

    Orders shrink to one row per product and month first, and meet each group
    of their product once: all three levels come out of one pass.
    """
    sign = sale_sign("status", sales, reversals)
    month = F.trunc(day_of(event_time("order_date")), "month").alias("month")
    sums = orders.where(F.col("product_id").isNotNull()).groupBy("product_id", month).agg(
        F.count("order_id").alias("gross_n"), price_sum("price").alias("gross_price"),
        F.sum(F.when(F.col("order_id").isNotNull(), sign)).alias("net_n"), price_sum("price", sign).alias("net_price"))

    none = F.lit(None).cast("string")
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), category.alias("categoryname"), brand.alias("brandname"))
        for level, category, brand in (("brand", F.col("categoryname"), F.col("brandname")),
                                       ("category", F.col("categoryname"), none), ("month", none, none))])).alias("g")
    groups = products.where(F.col("productid").isNotNull()).select(F.col("productid").alias("product_id"), levels).select("product_id", "g.*").distinct()
    totals = groups.join(sums, "product_id").groupBy("level", "month", "categoryname", "brandname").agg(
        *[F.sum(c).alias(c) for c in ("gross_n", "gross_price", "net_n", "net_price")])
    return totals.select(
        "level", "month", "categoryname", "brandname",
        F.coalesce("net_n", F.lit(0)).cast("long").alias("net_sales_amount"),
        to_amount(F.coalesce("net_price", F.lit(0))).alias("net_sales_price"),
        F.col("gross_n").cast("long").alias("gross_sales_amount"), to_amount("gross_price").alias("gross_sales_price"))


def category_windows(events: DataFrame, products: DataFrame, window: str = "1 hour", watermark_delay: str | None = "15 minutes") -> DataFrame:
    """Per category and event-time window: orders of every status, gross and net sales.

    ``events`` is a stream or a table of orders with ``event_time``.  An order
    counts in every category that lists its product.  The join compares ids
    null-safely, although no listing has a null id: a plain comparison would let
    the optimizer drop orders without product ahead of the watermark, which
    follows all orders.  ``date`` is the window's end in epoch milliseconds.
    """
    sign = sale_sign("status")
    listed = (products.where(F.col("productid").isNotNull()).select(F.col("productid").alias("listed_id"), "categoryname").distinct())
    timed = events.withWatermark("event_time", watermark_delay) if watermark_delay else events
    totals = timed.join(listed, F.col("product_id").eqNullSafe(F.col("listed_id"))).groupBy(
        "categoryname", F.window("event_time", window).alias("window")).agg(
        F.count(F.lit(1)).alias("product_count"), price_sum("price").alias("gross"), price_sum("price", sign).alias("net"))
    return totals.select("categoryname", "product_count", to_amount("gross").alias("gross_sales_price"),
                         to_amount(F.coalesce("net", F.lit(0))).alias("net_sales_price"), F.unix_millis(F.col("window.end")).alias("date"))


_SUMS_SQL = """
  CAST(count(CASE WHEN status = 'Created' THEN order_id END)
     - count(CASE WHEN status IN ('Cancelled', 'Returned') THEN order_id END) AS BIGINT) AS net_sales_amount,
  CAST(coalesce(sum(CASE WHEN status = 'Created' THEN CAST(price AS DECIMAL(38,9))
                         WHEN status IN ('Cancelled', 'Returned') THEN -CAST(price AS DECIMAL(38,9)) END), 0)
       AS DOUBLE) AS net_sales_price,
  CAST(count(order_id) AS BIGINT) AS gross_sales_amount,
  CAST(sum(CAST(price AS DECIMAL(38,9))) AS DOUBLE) AS gross_sales_price"""

MONTHLY_CATEGORY_BRAND_SALES_SQL = f"""
WITH o AS (SELECT *, CAST(date_trunc('month', make_timestamp({sql_event_millis('order_date')} * 1000)) AS DATE) AS month FROM purchases),
g AS (SELECT DISTINCT productid, 'brand' AS level, categoryname, brandname FROM catalog
      UNION ALL SELECT DISTINCT productid, 'category', categoryname, NULL FROM catalog
      UNION ALL SELECT DISTINCT productid, 'month', NULL, NULL FROM catalog)
SELECT level, month, categoryname, brandname, {_SUMS_SQL}
FROM o JOIN g ON o.product_id = g.productid GROUP BY level, month, categoryname, brandname
"""
