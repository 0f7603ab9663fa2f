"""Audits of the order data: values that the reports treat literally and that
therefore split, drop or double rows without an error.

Each audit is one grouped aggregation (partial aggregation first), so its cost
is one scan and a shuffle of distinct values.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import (
    event_time_millis,
    order_day,
    parse_order_time,
    sql_cast_time,
    sql_day,
    sql_event_millis,
)
from marketlens.functions.status import sale_sign
from marketlens.schemas import ORDER_COLUMNS


def status_vocabulary(orders: DataFrame) -> DataFrame:
    """Every exact status value (null included), its row count and the
    ``sale_sign`` the sales measures give it."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("status", "row_count", sale_sign("status").alias("sale_sign"))
    )


def order_date_formats(orders: DataFrame) -> DataFrame:
    """Row counts per combination of which date readers accept ``order_date``."""
    d = F.col("order_date")
    return orders.groupBy(
        parse_order_time(d).isNotNull().alias("cast_ok"),
        order_day(d).isNotNull().alias("pattern_ok"),
        event_time_millis(d).isNotNull().alias("zoned_ok"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def repeated_order_lines(orders: DataFrame) -> DataFrame:
    """Distinct order rows occurring two or more times, with ``copies``."""
    cols = list(ORDER_COLUMNS)
    return (
        orders.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_order_messages(records: DataFrame) -> DataFrame:
    """Topic values (byte for byte) held by two or more records, with
    ``copies`` and the earliest broker timestamp among them."""
    return (
        records.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"))
        .where(F.col("copies") >= 2)
    )


def location_variants(orders: DataFrame) -> DataFrame:
    """Normal forms shared by two or more exact location spellings, with the
    number of spellings and of order rows carrying any of them.

    Locations are counted per exact value first; the normal form is then
    computed once per distinct value, not once per order row.
    """
    per_value = (
        orders.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    # Defined here so the function travels to the Python workers by value and
    # they need nothing but the standard library and pandas.
    def normal_forms(values: pd.Series) -> pd.Series:
        """NFC, surrounding white space removed, Unicode default lower case
        (no locale: dotted and dotless i stay apart)."""
        return values.map(lambda text: None if text is None else unicodedata.normalize("NFC", text).strip().lower())

    normal_location = F.pandas_udf(normal_forms, T.StringType())
    return (
        per_value.withColumn("norm_location", normal_location("location"))
        .groupBy("norm_location")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("row_count"))
        .where(F.col("variants") >= 2)
    )


# Reference SQL (DuckDB).
STATUS_VOCABULARY_SQL = """
SELECT status, count(*) AS row_count,
  CAST(CASE WHEN status = 'Created' THEN 1 WHEN status IN ('Cancelled', 'Returned') THEN -1 ELSE 0 END AS INTEGER)
  AS sale_sign
FROM purchases GROUP BY status
"""

ORDER_DATE_FORMATS_SQL = f"""
SELECT coalesce({sql_cast_time('order_date')} IS NOT NULL, false) AS cast_ok,
       coalesce({sql_day('order_date')} IS NOT NULL, false) AS pattern_ok,
       coalesce({sql_event_millis('order_date')} IS NOT NULL, false) AS zoned_ok,
       count(*) AS row_count
FROM purchases GROUP BY ALL
"""

REPEATED_ORDER_LINES_SQL = """
SELECT customer_id, location, seller_id, order_date, order_id, price, product_id, status, count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_ORDER_MESSAGES_SQL = """
SELECT value, count(*) AS copies, make_timestamp(epoch_us(min("timestamp"))) AS first_timestamp
FROM order_messages GROUP BY value HAVING count(*) >= 2
"""
