"""The three readers of the ``order_date`` text, and window arithmetic.

Order times are ISO-8601 text, mostly with milliseconds and an offset.  Three
readers exist because three consumers read the column differently:

* ``parse_order_time`` -- plain ISO-8601 cast rules (price changes);
* ``order_day``        -- one fixed pattern, then a calendar day (recent sales);
* ``event_time``       -- zoned ISO date-time, as the streaming job reads it.

Each reader first checks the text against the grammar it accepts, then parses
it with ``try_to_timestamp``; bad text gives null, never an error.  None of them
depends on the session time zone: text without an offset is read as UTC and
days are taken in an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of the plain cast reader: a date, or a date, 'T' or a space, a time
# with seconds, an optional fraction and an optional offset.
_CAST_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_CAST_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"

# Fixed pattern of the day reader: exactly three fraction digits and an offset.
DAY_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_DAY_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})\z"

# Zoned reader: minutes required, seconds and a 1-9 digit fraction optional, a
# required offset, then an optional bracketed zone id that does not change the
# instant.
ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
_ZONED_TEXT = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})(\[[^\[\]]+\])?\z"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(text: Column | str) -> Column:
    """Timestamp by plain ISO-8601 cast rules; text without an offset is UTC."""
    t = _col(text)
    normalized = F.when(t.rlike(_CAST_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z"))).when(
        t.rlike(_CAST_DATE_TIME),
        F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z"))),
    )
    return F.try_to_timestamp(normalized)


def day_of(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar day of an instant in ``zone``, whatever the session zone is."""
    t = _col(ts)
    local = t if zone.upper() in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(t, zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(local) / F.lit(_MICROS_PER_DAY)).cast("int"))


def order_day(text: Column | str, zone: str = "UTC") -> Column:
    """Day of ``order_date`` read with the fixed millisecond pattern, in ``zone``."""
    t = _col(text)
    ts = F.when(t.rlike(_DAY_TEXT), F.try_to_timestamp(t, F.lit(DAY_PATTERN)))
    return day_of(ts, zone)


def event_time(text: Column | str) -> Column:
    """Instant of zoned ISO-8601 text, truncated to milliseconds; else null."""
    t = _col(text)
    ts = F.when(
        t.rlike(_ZONED_TEXT),
        F.try_to_timestamp(F.substring_index(t, "[", 1), F.lit(ZONED_PATTERN)),
    )
    return F.timestamp_millis(F.unix_millis(ts))


def event_time_millis(text: Column | str) -> Column:
    """Epoch milliseconds of zoned ISO-8601 text; null when it does not parse."""
    return F.unix_millis(event_time(text))


def window_end_millis(millis: Column | str, length_ms: int = 300_000) -> Column:
    """Exclusive end of the epoch-aligned window ``[end - length, end)``."""
    m = _col(millis)
    return m - F.pmod(m, F.lit(length_ms).cast("long")) + F.lit(length_ms).cast("long")


# DuckDB forms of the three readers, for reference SQL over the same tables.
# ``{c}`` is the text column.
SQL_CAST_READER = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') "
    r"THEN try_cast({c} || 'T00:00:00Z' AS TIMESTAMPTZ) "
    r"WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?') "
    r"THEN try_cast(CASE WHEN regexp_matches({c}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ) END"
)
SQL_DAY_READER = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}(Z|[+-]\d{{2}}:\d{{2}})') "
    r"THEN DATE '1970-01-01' + CAST(floor(epoch_ms(try_cast({c} AS TIMESTAMPTZ)) / 86400000) AS INTEGER) END"
)
SQL_ZONED_MILLIS = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:\d{{2}})(\[[^\[\]]+\])?') "
    r"THEN epoch_ms(try_cast(regexp_replace({c}, '\[[^\[\]]+\]$', '') AS TIMESTAMPTZ)) END"
)


def sql_cast_time(c: str) -> str:
    """Naive UTC timestamp of the plain cast reader, in DuckDB."""
    return f"make_timestamp(epoch_us({SQL_CAST_READER.format(c=c)}))"


def sql_day(c: str) -> str:
    return SQL_DAY_READER.format(c=c)


def sql_event_millis(c: str) -> str:
    return SQL_ZONED_MILLIS.format(c=c)


PARSE_ORDER_TIME_SQL = f"SELECT order_date, {sql_cast_time('order_date')} AS order_ts FROM purchases"
ORDER_DAY_SQL = f"SELECT order_date, {sql_day('order_date')} AS day FROM purchases"
EVENT_TIME_MILLIS_SQL = f"SELECT order_date, {sql_event_millis('order_date')} AS event_time_ms FROM purchases"
WINDOW_END_MILLIS_SQL = (
    f"SELECT ms AS event_time_ms, ms - (ms % 300000 + 300000) % 300000 + 300000 AS window_end_ms "
    f"FROM (SELECT {sql_event_millis('order_date')} AS ms FROM purchases)"
)
