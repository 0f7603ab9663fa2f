"""Where each product sells: order counts per product and location, their
ranking, and the top-selling location with ties kept.

Locations compare as exact text (case, trailing spaces and Unicode form make
separate places; null is a place of its own).  Counts cover every status.
Orders are counted per (product, location) before the catalog join, and the
ranking window then sees one row per location of a product, never one per
order, so a hot product costs no more than its number of locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.catalog import catalog_listings


def location_order_counts(orders: DataFrame, products: DataFrame, dedup_catalog: bool = False) -> DataFrame:
    """Per catalog product and location: ``order_count``, its order rows.
    An unsold product gives one row with a null location and count 0."""
    per_location = orders.groupBy("product_id", "location").agg(F.count("order_id").alias("n"))
    joined = catalog_listings(products, dedup_catalog).join(per_location, "product_id", "left")
    return joined.select(
        "product_id",
        "location",
        F.coalesce(F.col("n") * F.col("listings"), F.lit(0)).cast("long").alias("order_count"),
    )


def rank_locations(counts: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 plus the number of the product's locations with a
    strictly greater count (ties share a rank: 1, 1, 3)."""
    w = Window.partitionBy("product_id").orderBy(F.col("order_count").desc())
    return counts.withColumn("rank", F.rank().over(w))


def top_selling_location(orders: DataFrame, products: DataFrame, dedup_catalog: bool = False) -> DataFrame:
    """Each catalog product with every location holding its highest count.
    Filtering on rank 1 lets Spark plan a per-partition group limit ahead of
    the window's shuffle."""
    ranked = rank_locations(location_order_counts(orders, products, dedup_catalog))
    return ranked.where(F.col("rank") == 1).select(
        "product_id", F.col("location").alias("top_selling_location")
    )



def approx_top_selling_location(
    orders: DataFrame,
    products: DataFrame,
    max_items_tracked: int = 1024,
) -> DataFrame:
    """Top-selling location per catalog product from approximate counts.

    Each product keeps a frequent-items sketch of its locations (``approx_top_k``,
    at most ``max_items_tracked`` items), merged map-side like any partial
    aggregate, so memory per product stays bounded however many locations and
    orders its history holds.  Counts are exact while a product has fewer
    distinct locations than the sketch tracks, and otherwise estimates with a
    bounded error.  Every tracked location whose estimate equals the
    product's highest estimate is returned (ties kept, so the sketch is read
    out in full) with ``approx_order_count``.  Products without counted
    orders (unsold, or every order id null) give a null location and 0.
    """
    counted = orders.where(F.col("order_id").isNotNull())
    sketched = counted.groupBy("product_id").agg(
        F.call_function("approx_top_k", F.col("location"), F.lit(max_items_tracked), F.lit(max_items_tracked)).alias("top")
    )
    best = F.col("top")[0]["count"]
    leaders = sketched.select(
        "product_id", F.explode(F.filter("top", lambda item: item["count"] == best)).alias("leader")
    )
    joined = catalog_listings(products).join(leaders, "product_id", "left")
    return joined.select(
        "product_id",
        F.col("leader.item").alias("top_selling_location"),
        F.coalesce(F.col("leader.count") * F.col("listings"), F.lit(0)).cast("long").alias("approx_order_count"),
    )

# Reference SQL (DuckDB).
LOCATION_ORDER_COUNTS_SQL = """
SELECT c.productid AS product_id, p.location, count(p.order_id) AS order_count
FROM catalog c LEFT JOIN purchases p ON p.product_id = c.productid
GROUP BY c.productid, p.location
"""

RANK_LOCATIONS_SQL = f"""
SELECT product_id, location, order_count,
  CAST(rank() OVER (PARTITION BY product_id ORDER BY order_count DESC) AS INTEGER) AS rank
FROM ({LOCATION_ORDER_COUNTS_SQL})
"""

TOP_SELLING_LOCATION_SQL = f"""
SELECT product_id, location AS top_selling_location FROM ({RANK_LOCATIONS_SQL}) WHERE rank = 1
"""
