"""A clean order table from order rows as they landed.

The reports compare ids, statuses and locations as exact text, so one place
written in three ways is three places.  Here every text gets the spelling that
most rows use, and rows that no report can place in time are set aside.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import event_time, sql_event_millis
from marketlens.operators.catalog import near_match_product_ids
from marketlens.schemas import ORDER_COLUMNS

NO_ORDER_ID = "no order id"
BAD_DATE = "unreadable order date"
CLEAN_COLUMNS = tuple("order_time" if c == "order_date" else c for c in ORDER_COLUMNS)


def unusable_orders(orders: DataFrame) -> DataFrame:
    """The rows that ``clean_orders`` leaves out, unchanged, each with its ``reason``."""
    reason = F.when(F.col("order_id").isNull(), NO_ORDER_ID).when(event_time("order_date").isNull(), BAD_DATE)
    return orders.select(*ORDER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def respelled(orders: DataFrame, column: str) -> DataFrame:
    """Texts of ``column`` that are to be written otherwise: the text and its ``spelling``.

    Texts are alike if they differ only in case, white space around them,
    Unicode form or the dots of the letter i, which Turkish and other keyboards
    set differently.  The spelling that most rows have wins; of equally
    frequent ones, the least by its UTF-8 bytes.  Python sees each distinct text once.
    """
    # Defined here so that workers need nothing but pandas and the standard library.
    def letters(values: pd.Series) -> pd.Series:
        lower = values.map(lambda text: unicodedata.normalize("NFC", text).strip().lower())
        # A dotted capital I lowers to an i with a combining dot; a dotless i is a letter of its own.
        return lower.str.replace("i\u0307", "i", regex=False).str.replace("\u0131", "i", regex=False)

    texts = orders.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    alike = texts.withColumn("letters", F.pandas_udf(letters, T.StringType())(column))
    groups = alike.groupBy("letters").agg(
        F.min(F.struct((-F.col("rows")).alias("order"), F.col(column).alias("spelling"))).alias("first"), F.collect_list(column).alias("texts"))
    return (groups.where(F.size("texts") > 1).select(F.explode("texts").alias(column), "first.spelling")
            .where(F.col(column) != F.col("spelling")))


def clean_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Usable order rows with real times, one spelling per location and status,
    and product ids as the catalog writes them; equal rows appear once.

    A product id that the catalog lacks is replaced if exactly one catalog id
    differs from it only in case or white space around it.  Spellings are
    counted over all rows, unusable and repeated ones included.  Only the texts that
    change are joined to the orders, so these joins stay small.  Equal rows are
    brought together before they are compared: a task that compared its part of
    the input first would hold nearly all of it in memory.
    """
    clean = orders.select(*ORDER_COLUMNS).withColumn("order_date", event_time("order_date")).withColumnRenamed("order_date", "order_time")
    clean = clean.where(F.col("order_id").isNotNull() & F.col("order_time").isNotNull())
    near = near_match_product_ids(orders, products).groupBy("product_id").agg(
        F.min("catalog_productid").alias("spelling"), F.count(F.lit(1)).alias("ids")).where(F.col("ids") == 1).drop("ids")
    for column, changes in (("location", respelled(orders, "location")), ("status", respelled(orders, "status")), ("product_id", near)):
        clean = clean.join(changes, column, "left").withColumn(column, F.coalesce("spelling", column)).drop("spelling")
    return clean.select(*CLEAN_COLUMNS).repartition("order_id", "order_time", "product_id").distinct()


def write_clean_orders(orders: DataFrame, products: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the clean order table and, apart from it, the unusable rows; returns the table read back."""
    unusable_orders(orders).write.mode("overwrite").parquet(quarantine_path)
    clean_orders(orders, products).write.mode("overwrite").parquet(path)
    return orders.sparkSession.read.parquet(path)


def _sql_spelling(column: str) -> str:
    letters = f"replace(replace(lower(trim(nfc_normalize({column}), ' \t\n\r')), 'i' || chr(775), 'i'), chr(305), 'i')"
    return f"""(SELECT {column}, first_value({column}) OVER (PARTITION BY {letters} ORDER BY count(*) DESC, {column}) AS spelling
      FROM purchases WHERE {column} IS NOT NULL GROUP BY {column})"""


CLEAN_ORDERS_SQL = f"""
WITH ids AS (SELECT DISTINCT productid FROM catalog WHERE productid IS NOT NULL),
near AS (SELECT p.product_id, min(productid) AS spelling
  FROM (SELECT DISTINCT product_id FROM purchases WHERE product_id NOT IN (SELECT productid FROM ids)) p
  JOIN ids ON lower(trim(productid)) = lower(trim(p.product_id)) GROUP BY 1 HAVING count(*) = 1)
SELECT DISTINCT customer_id, l.spelling AS location, seller_id, make_timestamp({sql_event_millis('order_date')} * 1000) AS order_time,
  order_id, price, coalesce(near.spelling, p.product_id) AS product_id, s.spelling AS status
FROM purchases p LEFT JOIN {_sql_spelling('location')} l ON l.location = p.location
LEFT JOIN {_sql_spelling('status')} s ON s.status = p.status LEFT JOIN near ON near.product_id = p.product_id
WHERE order_id IS NOT NULL AND {sql_event_millis('order_date')} IS NOT NULL
"""
