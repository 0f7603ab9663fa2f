"""Readers and writers at the edges of the jobs: JSON order and product files,
tables in any Spark format, and the order and activity topics."""

from marketlens.sources.files import (
    read_orders_json,
    read_products_json,
    read_table,
    write_table,
)
from marketlens.sources.topic import (
    activity_records,
    read_order_topic,
    write_stream,
)

__all__ = [
    "read_orders_json",
    "read_products_json",
    "read_table",
    "write_table",
    "activity_records",
    "read_order_topic",
    "write_stream",
]
