"""The catalog side: renaming its key, joining it to orders, and the audits of
ids that do not line up (orphan orders, unsold products, repeated listings,
near misses).

Ids match by exact text: case, spaces and Unicode form matter and null matches
nothing.  The catalog is not deduplicated: an id listed ``k`` times pairs each
of its orders ``k`` times, in every batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import ORDER_COLUMNS

_ORDER_SIDE = [c for c in ORDER_COLUMNS if c != "product_id"]
CATALOG_ORDER_COLUMNS = (
    "product_id",
    "brandname",
    "categoryname",
    "productname",
    *_ORDER_SIDE,
)


def rename_product_key(products: DataFrame) -> DataFrame:
    """Catalog with ``productid`` renamed to ``product_id``, the order key."""
    return products.withColumnRenamed("productid", "product_id")


def catalog_listings(products: DataFrame, dedup: bool = False) -> DataFrame:
    """One row per distinct catalog id (null included) with ``listings``, the
    number of catalog rows naming it (1 for every id when ``dedup``).

    Aggregated measures are computed per order product first and multiplied by
    ``listings`` afterwards, which equals joining every catalog row to every
    order row but never materialises the multiplied rows.
    """
    ids = products.select(F.col("productid").alias("product_id"))
    listings = F.lit(1).cast("long") if dedup else F.count(F.lit(1))
    return ids.groupBy("product_id").agg(listings.alias("listings"))


def matched_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows of catalog products with their catalog columns, one copy per
    catalog row listing the product (inner join; the catalog is the small
    side, broadcast when Spark measures it below its threshold)."""
    return orders.join(rename_product_key(products), "product_id", "inner").select(*CATALOG_ORDER_COLUMNS)


def unsold_catalog_rows(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows whose id no order names (null ids included), with null
    order columns.  The orders contribute only their distinct ids, reduced
    map-side before the shuffle."""
    sold_ids = orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    unsold = rename_product_key(products).join(sold_ids, "product_id", "left_anti")
    for name in _ORDER_SIDE:
        dtype = "double" if name == "price" else "string"
        unsold = unsold.withColumn(name, F.lit(None).cast(dtype))
    return unsold.select(*CATALOG_ORDER_COLUMNS)


def catalog_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog left-joined to orders, catalog preserved.

    Planned as the inner join plus the unsold catalog rows: the catalog can
    then be the broadcast side (a left join preserving the catalog could only
    broadcast the orders), and a hot product never funnels all its orders
    through one shuffle partition.
    """
    return matched_orders(orders, products).unionByName(unsold_catalog_rows(orders, products))


def orphan_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows whose product id equals no catalog id (null ids included)."""
    ids = products.select(F.col("productid").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    return orders.join(ids, "product_id", "left_anti").select(*ORDER_COLUMNS)


def unsold_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Non-null catalog ids that no order names, with their catalog row count."""
    listed = (
        products.where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )
    sold = orders.select(F.col("product_id").alias("productid")).where(F.col("productid").isNotNull()).distinct()
    return listed.join(sold, "productid", "left_anti")


def duplicate_catalog_ids(products: DataFrame) -> DataFrame:
    """Ids listed by two or more catalog rows, with the number of rows and of
    distinct rows among them (nulls equal to nulls)."""
    per_row = products.groupBy("productid", "brandname", "categoryname", "productname").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_row.groupBy("productid")
        .agg(F.sum("copies").alias("catalog_rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("catalog_rows") >= 2)
    )


def _loose_id(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+\z", ""))


def near_match_product_ids(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order ids that miss the catalog but equal a catalog id after removing
    white space around them and lower-casing both, with the catalog spelling and the number of
    order rows carrying the id."""
    order_ids = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    catalog_ids = products.select(F.col("productid").alias("catalog_productid")).where(
        F.col("catalog_productid").isNotNull()
    ).distinct()
    misses = order_ids.join(
        catalog_ids, order_ids["product_id"] == catalog_ids["catalog_productid"], "left_anti"
    )
    keyed_catalog = catalog_ids.withColumn("loose", _loose_id("catalog_productid"))
    return (
        misses.withColumn("loose", _loose_id("product_id"))
        .join(keyed_catalog, "loose", "inner")
        .select("product_id", "catalog_productid", "order_rows")
    )


# Reference SQL (DuckDB) over the tables ``purchases`` and ``catalog``.
RENAME_PRODUCT_KEY_SQL = """
SELECT brandname, categoryname, productid AS product_id, productname FROM catalog
"""

CATALOG_ORDERS_SQL = """
SELECT c.productid AS product_id, c.brandname, c.categoryname, c.productname,
       p.customer_id, p.location, p.seller_id, p.order_date, p.order_id, p.price, p.status
FROM catalog c LEFT JOIN purchases p ON p.product_id = c.productid
"""

ORPHAN_ORDERS_SQL = """
SELECT customer_id, location, seller_id, order_date, order_id, price, product_id, status
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.productid = p.product_id)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT productid, count(*) AS catalog_rows
FROM catalog c
WHERE productid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.product_id = c.productid)
GROUP BY productid
"""

DUPLICATE_CATALOG_IDS_SQL = """
SELECT productid, count(*) AS catalog_rows,
       count(DISTINCT (brandname, categoryname, productid, productname)) AS variants
FROM catalog GROUP BY productid HAVING count(*) >= 2
"""

NEAR_MATCH_PRODUCT_IDS_SQL = """
WITH misses AS (
  SELECT product_id, count(*) AS order_rows FROM purchases p
  WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.productid = p.product_id)
  GROUP BY product_id),
ids AS (SELECT DISTINCT productid FROM catalog WHERE productid IS NOT NULL)
SELECT m.product_id, i.productid AS catalog_productid, m.order_rows
FROM misses m JOIN ids i ON lower(trim(m.product_id)) = lower(trim(i.productid))
"""
