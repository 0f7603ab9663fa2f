"""The product report: one row per catalog product and top-selling location.

One pass counts the orders per product, location and recent day.  Totals, recent
average and top locations all follow from these counts, which ``stored_report``
also keeps between loads.  A second, narrow pass before it finds the latest
selling day.  Tied top locations give one row each, so summing the report
double-counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import order_day, sql_day
from marketlens.operators.catalog import catalog_listings
from marketlens.operators.recent import DEFAULT_LOOKBACK_DAYS, lookback_cutoff
from marketlens.operators.sales import product_sales_partials, total_amounts
from marketlens.schemas import REPORT_COLUMNS

SUMS = ("gross_n", "gross_price", "net_n", "net_price")


def order_counts(orders: DataFrame, zone: str = "UTC", cutoff: Column | None = None) -> DataFrame:
    """Counts and price sums per product, location and order ``day``.

    Days before ``cutoff`` count together, under a null day, as do unreadable ones.
    """
    day = order_day("order_date", zone)
    dated = orders.where(F.col("product_id").isNotNull()).withColumn("day", day)
    if cutoff is not None:
        dated = dated.withColumn("day", F.when(F.col("day") >= cutoff, F.col("day")))
    return product_sales_partials(dated, keys=("product_id", "location", "day"))


def product_lines(counts: DataFrame) -> DataFrame:
    """Per product and top-selling location: the product's sums, and ``days``, its order rows on each recent day."""
    parts = counts.groupingSets([["product_id", "location"], ["product_id", "day"]], "product_id", "location", "day").agg(
        (F.grouping("day") == 1).alias("is_place"), *[F.sum(c).alias(c) for c in SUMS])
    product = Window.partitionBy("product_id")
    place = F.col("is_place")
    on_day = F.when(~place & F.col("day").isNotNull(), F.struct("day", F.col("gross_n").alias("n")))
    ranked = parts.select(
        "product_id", "location", "is_place", F.col("gross_n").alias("n"),
        F.max(F.when(place, F.col("gross_n"))).over(product).alias("most"),
        F.collect_list(on_day).over(product).alias("days"),
        *[F.sum(F.when(place, F.col(c))).over(product).alias(c) for c in SUMS])
    return ranked.where(place & (F.col("n") == F.col("most"))).select("product_id", F.col("location").alias("top_selling_location"), "days", *SUMS)


def report_rows(listings: DataFrame, lines: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """The report over ``catalog_listings`` and ``product_lines``; only days from ``cutoff`` on enter the average."""
    days = F.col("days") if cutoff is None else F.filter("days", lambda d: d["day"] >= cutoff)
    orders = F.aggregate(days, F.lit(0).cast("long"), lambda total, d: total + d["n"])
    average = F.when(F.size(days) > 0, (orders * F.col("listings")).cast("double") / F.size(days))
    return listings.join(lines, "product_id", "left").select(
        "product_id", *total_amounts(), average.alias("avarage_sales_amount_of_last_5_selling_days"), "top_selling_location"
    ).select(*REPORT_COLUMNS)


def product_report(
    orders: DataFrame,
    products: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    zone: str = "UTC",
    dedup_catalog: bool = False,
) -> DataFrame:
    """Net and gross counts and values, recent average daily orders and the
    top-selling location per catalog product (ties kept).  With
    ``dedup_catalog`` each id joins the orders once however often it is
    listed."""
    cutoff = lookback_cutoff(orders, products, lookback_days, zone).select("cutoff_day").scalar()
    return report_rows(catalog_listings(products, dedup_catalog), product_lines(order_counts(orders, zone, cutoff)))


def _report_sql(catalog_source: str) -> str:
    return f"""
WITH cat AS ({catalog_source}),
j AS (
  SELECT c.productid AS product_id, p.order_id, p.price, p.status, p.location,
         {sql_day('p.order_date')} AS day
  FROM cat c LEFT JOIN purchases p ON p.product_id = c.productid),
totals AS (
  SELECT product_id,
    CAST(count(CASE WHEN status = 'Created' THEN order_id END)
       - count(CASE WHEN status IN ('Cancelled', 'Returned') THEN order_id END) AS BIGINT) AS net_sales_amount,
    CAST(coalesce(sum(CASE WHEN status = 'Created' THEN CAST(price AS DECIMAL(18,3))
                           WHEN status IN ('Cancelled', 'Returned') THEN -CAST(price AS DECIMAL(18,3)) END), 0)
         AS DOUBLE) AS net_sales_price,
    CAST(count(order_id) AS BIGINT) AS gross_sales_amount,
    CAST(sum(CAST(price AS DECIMAL(18,3))) AS DOUBLE) AS gross_sales_price
  FROM j GROUP BY product_id),
last AS (SELECT max(day) AS d FROM j),
daily AS (SELECT product_id, day, count(order_id) AS n FROM j, last
          WHERE day BETWEEN last.d - 5 AND last.d GROUP BY product_id, day),
avg5 AS (SELECT product_id, CAST(avg(n) AS DOUBLE) AS a FROM daily GROUP BY product_id),
loc AS (SELECT product_id, location, count(order_id) AS n FROM j GROUP BY product_id, location),
top AS (SELECT product_id, location FROM (
          SELECT *, rank() OVER (PARTITION BY product_id ORDER BY n DESC) AS r FROM loc) WHERE r = 1)
SELECT t.product_id, t.net_sales_amount, t.net_sales_price, t.gross_sales_amount, t.gross_sales_price,
       a.a AS avarage_sales_amount_of_last_5_selling_days, top.location AS top_selling_location
FROM totals t LEFT JOIN avg5 a ON a.product_id = t.product_id
LEFT JOIN top ON top.product_id = t.product_id
"""


# Reference SQL (DuckDB) of the report, and of its variant over a catalog
# reduced to one row per id.
PRODUCT_REPORT_SQL = _report_sql("SELECT productid FROM catalog")
PRODUCT_REPORT_DEDUP_CATALOG_SQL = _report_sql("SELECT DISTINCT productid FROM catalog")
