"""JSON codecs of the order topic and the activity topic.

Decoding uses ``from_json`` with the declared order schema in PERMISSIVE mode
and a corrupt-record field, so one malformed message is a row to set aside (or
a deliberate failure), never a silently shifted column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import ACTIVITY_COLUMNS, ORDER_COLUMNS, ORDER_SCHEMA

CORRUPT_FIELD = "_corrupt_record"
# The value is parsed as the only element of a list: text after the object, or a
# second object, then breaks the list instead of passing unseen.
_DECODE_SCHEMA = T.StructType([T.StructField("orders", T.ArrayType(ORDER_SCHEMA), True),
                               T.StructField(CORRUPT_FIELD, T.StringType(), True)])
_TWICE_SCHEMA = T.StructType([T.StructField("orders", T.ArrayType(T.ArrayType(ORDER_SCHEMA)), True),
                              T.StructField(CORRUPT_FIELD, T.StringType(), True)])
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                   "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_value(value: Column | str) -> Column:
    """The parsed message, for ``is_malformed`` and ``order_fields``.

    The value is UTF-8 bytes (or text) of one JSON object.  Unknown keys are
    ignored, absent keys give null, escaped and literal non-ASCII letters decode
    alike.
    """
    listed = F.concat(F.lit('{"orders":['), _col(value).cast("string"), F.lit("]}"))
    return F.from_json(listed, _DECODE_SCHEMA, _DECODE_OPTIONS)


# Spark's JSON reader turns a number or boolean in a text field into text.  This
# pattern finds the messages that may hold one, in any object; only they are
# parsed again, with their types.
_CLOSES_LIST = r"\}\s*\]"  # may close the list around the message
_TEXT_KEYS = [c for c in ORDER_COLUMNS if c != "price"]
_SUSPECT = rf'("({"|".join(_TEXT_KEYS)})"|\\[^"]*")\s*:\s*+(?!"|null\b)'  # a key may be written with escapes


def _has_wrong_types(value: Column) -> Column:
    """True unless the value is an object whose text fields hold strings or null."""
    typed = F.try_parse_json(value)
    fields = [F.coalesce(F.schema_of_variant(F.variant_get(typed, f"$.{key}", "variant")), F.lit("VOID")) for key in _TEXT_KEYS]
    wrong = typed.isNull()
    for field in fields:
        wrong = wrong | ~field.isin("STRING", "VOID")
    return wrong


def is_malformed(parsed: Column, value: Column | str) -> Column:
    """True unless the message is valid UTF-8 text of one JSON object whose
    order fields, where present, have their declared types or are null."""
    text, orders = _col(value).cast("string"), parsed.getField("orders")
    whole = parsed.getField(CORRUPT_FIELD).isNull() & (F.size(orders) == 1) & F.get(orders, F.lit(0)).isNotNull()
    usable = F.coalesce(whole & F.is_valid_utf8(text), F.lit(False))
    # Text that closes one list around it by its own brackets cannot also close two.
    twice = F.from_json(F.concat(F.lit('{"orders":[['), text, F.lit("]]}")), _TWICE_SCHEMA, _DECODE_OPTIONS)
    return (F.when(~usable, True)
            .when(text.rlike(_CLOSES_LIST) & twice.getField(CORRUPT_FIELD).isNotNull(), True)
            .when(text.rlike(_SUSPECT), _has_wrong_types(text)).otherwise(False))


def order_fields(parsed: Column) -> list[Column]:
    """The eight order columns of a parsed message, in declared order."""
    order = F.get(parsed.getField("orders"), F.lit(0))
    return [order.getField(name).alias(name) for name in ORDER_COLUMNS]


def encode_activity_value(
    seller_count: Column | str = "seller_count",
    product_count: Column | str = "product_count",
    location: Column | str = "location",
    date: Column | str = "date",
) -> Column:
    """One compact JSON object with keys seller_count, product_count, location,
    date, in that order.  A null location is omitted from the object."""
    cols = [seller_count, product_count, location, date]
    return F.to_json(
        F.struct(*[_col(c).alias(name) for c, name in zip(cols, ACTIVITY_COLUMNS)])
    )
