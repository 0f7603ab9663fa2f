"""Declared schemas for the inputs and outputs.

Inputs are read with these schemas, never inferred: inference costs a full
extra pass over the files and lets one odd file change a column's type.
"""

from pyspark.sql import types as T

_S = T.StringType()

# Order line, as landed from JSON order files and as carried in topic messages.
ORDER_COLUMNS = (
    "customer_id",
    "location",
    "seller_id",
    "order_date",
    "order_id",
    "price",
    "product_id",
    "status",
)
ORDER_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else _S, True)
        for name in ORDER_COLUMNS
    ]
)

# Product catalog row.
PRODUCT_COLUMNS = ("brandname", "categoryname", "productid", "productname")
PRODUCT_SCHEMA = T.StructType([T.StructField(name, _S, True) for name in PRODUCT_COLUMNS])

# A record of the order topic, with the columns a Kafka source yields.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", _S, True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Per-product report written by the batch job.  The misspelled average column
# name is part of the published output format.
AVG_COLUMN = "avarage_sales_amount_of_last_5_selling_days"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", _S, True),
        T.StructField("net_sales_amount", T.LongType(), True),
        T.StructField("net_sales_price", T.DoubleType(), True),
        T.StructField("gross_sales_amount", T.LongType(), True),
        T.StructField("gross_sales_price", T.DoubleType(), True),
        T.StructField(AVG_COLUMN, T.DoubleType(), True),
        T.StructField("top_selling_location", _S, True),
    ]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

PRICE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", _S, True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("order_date", T.TimestampType(), True),
        T.StructField("change", _S, True),
    ]
)

# Location activity record published by the streaming job.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("seller_count", T.LongType(), True),
        T.StructField("product_count", T.LongType(), True),
        T.StructField("location", _S, True),
        T.StructField("date", T.LongType(), True),
    ]
)
ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY_SCHEMA.fields)
