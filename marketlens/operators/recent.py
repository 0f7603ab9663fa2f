"""Recent sales: the latest selling day, the lookback period before it, and the
average daily order count of each product over that period.

Days come from ``order_day`` (fixed millisecond pattern, UTC by default).  The
latest day is global, over the orders of catalog products; the period is
``[latest - lookback_days, latest]``, both ends included, so the default of 5
spans six calendar days.  The average divides by the days on which the product
has rows, not by the length of the period.

Plan: the latest day is a max per order product (partial aggregation), reduced
over catalog ids to one value that the later filter reads as a scalar
subquery.  The period filter runs on the raw orders before any shuffle, so only
recent rows are aggregated and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import order_day, sql_day
from marketlens.operators.catalog import catalog_listings

DEFAULT_LOOKBACK_DAYS = 5


def _dated(orders: DataFrame, zone: str) -> DataFrame:
    return orders.select("product_id", order_day("order_date", zone).alias("order_date"), "order_id")


def last_selling_day(orders: DataFrame, products: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row: ``last_sold_day``, the greatest order day over catalog products
    (null when no such order has a readable day)."""
    per_product = _dated(orders, zone).groupBy("product_id").agg(F.max("order_date").alias("day"))
    ids = catalog_listings(products).select("product_id")
    return per_product.join(ids, "product_id", "left_semi").agg(F.max("day").alias("last_sold_day"))


def lookback_cutoff(
    orders: DataFrame,
    products: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    zone: str = "UTC",
) -> DataFrame:
    """One row: ``last_sold_day`` and ``cutoff_day``, ``lookback_days`` earlier."""
    last = last_selling_day(orders, products, zone)
    return last.select("last_sold_day", F.date_sub("last_sold_day", lookback_days).alias("cutoff_day"))


def _recent_rows(orders: DataFrame, products: DataFrame, lookback_days: int, zone: str) -> DataFrame:
    # One scalar subquery and one comparison, so the day is parsed once per
    # row.  No upper bound is needed: the latest day is the maximum over
    # catalog products, so a later day belongs to an unknown product, which
    # every caller's catalog join drops.
    cutoff = lookback_cutoff(orders, products, lookback_days, zone).select("cutoff_day").scalar()
    return _dated(orders, zone).where(F.col("order_date") >= cutoff)


def recent_orders(
    orders: DataFrame,
    products: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    zone: str = "UTC",
) -> DataFrame:
    """Order rows of catalog products dated within the lookback period:
    ``product_id``, the day as ``order_date`` and ``order_id``, one row per
    catalog listing of the product."""
    ids = products.select(F.col("productid").alias("product_id"))
    recent = _recent_rows(orders, products, lookback_days, zone)
    return recent.join(ids, "product_id", "inner").select("product_id", "order_date", "order_id")


def daily_order_counts(
    orders: DataFrame,
    products: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    zone: str = "UTC",
) -> DataFrame:
    """Per product and recent day: ``sales_amount_of_day``, its order rows
    (non-null ``order_id``, every status; 0 when all ids are null)."""
    recent = _recent_rows(orders, products, lookback_days, zone)
    per_day = recent.groupBy("product_id", "order_date").agg(F.count("order_id").alias("n"))
    return per_day.join(catalog_listings(products), "product_id", "inner").select(
        "product_id",
        "order_date",
        (F.col("n") * F.col("listings")).cast("long").alias("sales_amount_of_day"),
    )


def avg_daily_sales(
    orders: DataFrame,
    products: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    zone: str = "UTC",
    dedup_catalog: bool = False,
) -> DataFrame:
    """Per product with recent rows: the mean of its daily order counts over
    the days present.  Listing an id ``k`` times multiplies every daily count
    by ``k``; the counts are multiplied before averaging, so the mean is the
    exact quotient of their sum."""
    recent = _recent_rows(orders, products, lookback_days, zone)
    per_day = recent.groupBy("product_id", "order_date").agg(F.count("order_id").alias("n"))
    listings = catalog_listings(products, dedup_catalog)
    daily = per_day.join(listings, "product_id", "inner").select(
        "product_id", (F.col("n") * F.col("listings")).alias("count_of_day")
    )
    return daily.groupBy("product_id").agg(
        F.avg("count_of_day").cast("double").alias("avarage_sales_amount_of_last_5_selling_days")
    )


# Reference SQL (DuckDB).  ``{lookback}`` is the number of days before the
# latest day that still count.
_DATED_SQL = f"""
WITH j AS (
  SELECT c.productid AS product_id, p.order_id, {sql_day('p.order_date')} AS day
  FROM catalog c LEFT JOIN purchases p ON p.product_id = c.productid),
last AS (SELECT max(day) AS last_sold_day FROM j)"""

LAST_SELLING_DAY_SQL = _DATED_SQL + "\nSELECT last_sold_day FROM last"

LOOKBACK_CUTOFF_SQL = _DATED_SQL + "\nSELECT last_sold_day, CAST(last_sold_day - 5 AS DATE) AS cutoff_day FROM last"

_RECENT_SQL = _DATED_SQL + """,
recent AS (SELECT j.product_id, j.day AS order_date, j.order_id FROM j, last
           WHERE j.day BETWEEN last.last_sold_day - {lookback} AND last.last_sold_day)"""

RECENT_ORDERS_SQL = _RECENT_SQL.replace("{lookback}", "5") + "\nSELECT product_id, order_date, order_id FROM recent"

DAILY_ORDER_COUNTS_SQL = _RECENT_SQL.replace("{lookback}", "5") + """
SELECT product_id, order_date, count(order_id) AS sales_amount_of_day FROM recent GROUP BY product_id, order_date"""

_AVG_SQL = _RECENT_SQL + """,
daily AS (SELECT product_id, order_date, count(order_id) AS n FROM recent GROUP BY product_id, order_date)
SELECT product_id, CAST(avg(n) AS DOUBLE) AS avarage_sales_amount_of_last_5_selling_days FROM daily GROUP BY product_id"""

AVG_DAILY_SALES_SQL = _AVG_SQL.replace("{lookback}", "5")
AVG_DAILY_SALES_BY_LOOKBACK_SQL = _AVG_SQL.replace("{lookback}", "365")
