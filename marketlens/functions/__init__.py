"""Column expressions: status classification, date readers, exact money sums,
and the JSON codecs of the order and activity messages.  All are built-in
Spark expressions, so they run inside whole-stage code generation."""

from marketlens.functions.status import DEFAULT_REVERSALS, DEFAULT_SALES, sale_sign
from marketlens.functions.dates import (
    day_of,
    event_time,
    event_time_millis,
    order_day,
    parse_order_time,
    window_end_millis,
)
from marketlens.functions.money import price_sum, to_amount

__all__ = [
    "DEFAULT_REVERSALS",
    "DEFAULT_SALES",
    "sale_sign",
    "day_of",
    "event_time",
    "event_time_millis",
    "order_day",
    "parse_order_time",
    "window_end_millis",
    "price_sum",
    "to_amount",
]
