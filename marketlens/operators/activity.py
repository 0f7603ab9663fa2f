"""Location activity: orders and distinct sellers per location in 5-minute
event-time windows, over the order topic, as a stream or as a bounded table.

The same functions serve batch and streaming input.  Event time is the order's
own ``order_date`` (zoned ISO reader), never the broker timestamp.  Windows are
epoch-aligned and half-open, ``[end - 5 min, end)``, labelled by their end in
epoch milliseconds.  ``product_count`` counts rows (every status, repeated
messages each time); ``seller_count`` counts distinct ``seller_id`` values with
a null or missing seller counted as one value.

Exact distinct sellers are computed in two stages: rows are first counted per
(location, window, seller), then those groups are counted per (location,
window).  A hot location's sellers are thus spread over all shuffle partitions
instead of one set in one task, and a null seller is simply one more group.
In a stream both stages are append-mode stateful aggregations under one
watermark; each window is published once, when the watermark passes its end,
and its state is then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.codecs import is_malformed, order_fields, parse_order_value
from marketlens.functions.dates import event_time, sql_event_millis, window_end_millis
from marketlens.operators.ordered import running_max_before
from marketlens.schemas import ORDER_COLUMNS
from marketlens.session import run_folder

WINDOW = "5 minutes"
WINDOW_MS = 300_000
WATERMARK_DELAY = "5 minutes"
DEFAULT_RSD = 0.01

MALFORMED = "malformed"
BAD_ORDER_DATE = "bad_order_date"


# --- decoding --------------------------------------------------------------

def decode_messages(records: DataFrame) -> DataFrame:
    """Every record with ``partition``, ``offset`` and ``timestamp`` (those
    present), the raw ``value``, the eight order fields and ``reason`` (null,
    ``malformed`` or ``bad_order_date``)."""
    keep = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    # The parsed struct comes out of a one-element explode.  Were it a plain
    # projection, the optimizer would copy the JSON parser into every filter
    # that reads a decoded field (filters move below projections, not below
    # generators), parsing each message several times.
    parsed = F.explode(F.array(parse_order_value(F.col("value")))).alias("_o")
    staged = records.select(*keep, "value", parsed)
    bad = is_malformed(F.col("_o"), F.col("value"))
    decoded = staged.select(*keep, "value", bad.alias("_bad"), *order_fields(F.col("_o")))
    reason = F.when(F.col("_bad"), F.lit(MALFORMED)).when(
        event_time(F.col("order_date")).isNull(), F.lit(BAD_ORDER_DATE)
    )
    return decoded.withColumn("reason", reason).drop("_bad")


def decode_orders(records: DataFrame) -> DataFrame:
    """Well-formed records as order rows with their ``partition`` and ``offset``;
    malformed records are left out (see ``validate_order_messages``)."""
    decoded = decode_messages(records)
    return decoded.where(F.col("reason").isNull() | (F.col("reason") != MALFORMED)).select(
        "partition", "offset", *ORDER_COLUMNS
    )


def validate_order_messages(records: DataFrame, with_value: bool = False) -> DataFrame:
    """Records the streaming job cannot use: ``partition``, ``offset``,
    ``reason`` and, with ``with_value``, the raw ``value`` for inspection."""
    cols = ["partition", "offset", "reason"] + (["value"] if with_value else [])
    return decode_messages(records).where(F.col("reason").isNotNull()).select(*cols)


def write_quarantine(records: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write the unusable records (partition, offset, reason and the raw value)
    to ``path`` for inspection, replacing what it held; returns the written
    table read back."""
    spark = records.sparkSession
    validate_order_messages(records, with_value=True).write.format(fmt).mode("overwrite").save(path)
    return spark.read.format(fmt).load(path)


def order_events(records: DataFrame, strict: bool = True) -> DataFrame:
    """Usable orders with ``event_time``.

    With ``strict`` a malformed message or an unreadable ``order_date`` fails
    the query, as the streaming job requires; otherwise such records are left
    out (and can be listed with ``validate_order_messages``).
    """
    decoded = decode_messages(records)
    if strict:
        guard = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unusable order message ("), F.col("reason"), F.lit(") at partition "),
                                   F.col("partition").cast("string"), F.lit(" offset "), F.col("offset").cast("string"))),
        )
        decoded = decoded.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")
    else:
        decoded = decoded.where(F.col("reason").isNull())
    return decoded.withColumn("event_time", event_time(F.col("order_date"))).drop("reason", "value", "timestamp")


def project_orders(orders: DataFrame) -> DataFrame:
    """``seller_id``, ``product_id``, ``location`` and parsed ``event_time``."""
    return orders.select("seller_id", "product_id", "location", event_time(F.col("order_date")).alias("event_time"))


# --- windows ---------------------------------------------------------------

def _watermarked(events: DataFrame, watermark_delay: str | None) -> DataFrame:
    return events.withWatermark("event_time", watermark_delay) if watermark_delay else events


def activity_windows(
    events: DataFrame,
    window: str = WINDOW,
    watermark_delay: str | None = WATERMARK_DELAY,
) -> DataFrame:
    """Per location and window: ``window`` (start, end), exact ``seller_count``
    and ``product_count``.  On a bounded table every window is returned; on a
    stream, windows are emitted once the watermark passes their end."""
    w = F.window("event_time", window).alias("window")
    per_seller = (
        _watermarked(events, watermark_delay)
        .groupBy("location", w, "seller_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_seller.groupBy("location", "window").agg(
        F.count(F.lit(1)).alias("seller_count"), F.sum("n").cast("long").alias("product_count")
    )


def approx_activity_windows(
    events: DataFrame,
    window: str = WINDOW,
    watermark_delay: str | None = WATERMARK_DELAY,
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """As ``activity_windows`` but with a HyperLogLog++ seller count
    (relative standard deviation ``rsd``): one fixed-size sketch per window
    instead of one state row per seller.  A null seller adds one."""
    w = F.window("event_time", window).alias("window")
    has_null = F.max(F.col("seller_id").isNull().cast("long"))
    return (
        _watermarked(events, watermark_delay)
        .groupBy("location", w)
        .agg(
            (F.approx_count_distinct("seller_id", rsd) + has_null).cast("long").alias("seller_count"),
            F.count(F.lit(1)).cast("long").alias("product_count"),
        )
    )


def activity_rows(windows: DataFrame) -> DataFrame:
    """Window results as activity rows: seller_count, product_count, location,
    date (window end, epoch milliseconds)."""
    return windows.select(
        F.col("seller_count").cast("long").alias("seller_count"),
        F.col("product_count").cast("long").alias("product_count"),
        "location",
        F.unix_millis(F.col("window.end")).alias("date"),
    )


def location_activity(
    events: DataFrame,
    window: str = WINDOW,
    watermark_delay: str | None = WATERMARK_DELAY,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Activity rows, exact or (with ``approx_rsd``) approximate."""
    if approx_rsd is None:
        return activity_rows(activity_windows(events, window, watermark_delay))
    return activity_rows(approx_activity_windows(events, window, watermark_delay, approx_rsd))


def closed_windows(activity: DataFrame, events: DataFrame, delay_ms: int = WINDOW_MS) -> DataFrame:
    """Activity rows whose window end is at most the greatest event time minus
    ``delay_ms``: the windows a stream over the same events has published."""
    watermark = events.agg((F.max(F.unix_millis("event_time")) - F.lit(delay_ms)).alias("wm")).scalar()
    return activity.where(F.col("date") <= watermark)


# --- lateness in arrival order -------------------------------------------------

def late_message_audit(
    records: DataFrame,
    delay_ms: int = WINDOW_MS,
    window_ms: int = WINDOW_MS,
    rows_per_chunk: int = 1_000_000,
    max_buckets: int = 200_000,
) -> DataFrame:
    """Usable records that reach the topic after their window closed.

    Records are ordered by broker ``timestamp``, ``partition``, ``offset``; a
    record's ``watermark_ms`` is the greatest event time among strictly
    earlier records minus ``delay_ms``.  Rows with ``window_end_ms <=
    watermark_ms`` are late.

    The running maximum never sends all records to one task; see
    ``ordered.running_max_before``.
    """
    late = _late_rows(records, delay_ms, window_ms, rows_per_chunk, max_buckets)
    return late.select("partition", "offset", "window_end_ms", "watermark_ms")


def late_rows_by_window(
    records: DataFrame,
    delay_ms: int = WINDOW_MS,
    window_ms: int = WINDOW_MS,
    rows_per_chunk: int = 1_000_000,
    max_buckets: int = 200_000,
) -> DataFrame:
    """Per location and window end: ``late_rows``, the usable messages that
    arrived after the window closed (as in ``late_message_audit``), and
    ``max_lateness_ms``, how far the watermark had passed the window's end
    when the latest of them arrived.  A measure for sizing the watermark delay:
    a delay larger by more than ``max_lateness_ms`` would have counted them."""
    late = _late_rows(records, delay_ms, window_ms, rows_per_chunk, max_buckets)
    return late.groupBy("location", "window_end_ms").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.col("watermark_ms") - F.col("window_end_ms")).alias("max_lateness_ms"),
    )


def _late_rows(records: DataFrame, delay_ms: int, window_ms: int, rows_per_chunk: int, max_buckets: int) -> DataFrame:
    decoded = decode_messages(records).where(F.col("reason").isNull())
    rows = decoded.select(
        "partition",
        "offset",
        "location",
        F.unix_micros("timestamp").alias("_ts"),
        F.unix_millis(event_time(F.col("order_date"))).alias("_ev"),
    )
    # The passes below read these narrow rows instead of parsing every message again.
    spark = records.sparkSession
    path = run_folder(spark, "lateness")
    rows.write.parquet(path)
    flagged = running_max_before(
        spark.read.parquet(path), ["_ts", "partition", "offset"], "_ts", "_ev", "_prior", rows_per_chunk, max_buckets
    )
    late = flagged.select(
        "partition",
        "offset",
        "location",
        window_end_millis(F.col("_ev"), window_ms).alias("window_end_ms"),
        (F.col("_prior") - F.lit(delay_ms)).alias("watermark_ms"),
    )
    return late.where(F.col("window_end_ms") <= F.col("watermark_ms"))

# Reference SQL (DuckDB) over ``order_messages``: which records decode, their
# fields, and the results built on them.
_STRING_FIELDS = ("customer_id", "location", "seller_id", "order_date", "order_id", "product_id", "status")
_WELL_FORMED = "coalesce(CASE WHEN json_valid(s) THEN " + " AND ".join(
    ["json_type(s) = 'OBJECT'"]
    + [f"coalesce(json_type(s, '$.{f}'), 'NULL') IN ('VARCHAR', 'NULL')" for f in _STRING_FIELDS]
    + ["coalesce(json_type(s, '$.price'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')"]
) + " END, false)"
_FIELDS = ", ".join(
    [f"CASE WHEN ok THEN json_extract_string(s, '$.{f}') END AS {f}" for f in _STRING_FIELDS]
    + ["CASE WHEN ok THEN CAST(json_extract(s, '$.price') AS DOUBLE) END AS price"]
)
_MESSAGES_SQL = f"""
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM order_messages),
d AS (SELECT "partition", "offset", "timestamp", {_WELL_FORMED} AS ok, s FROM m),
o AS (SELECT "partition", "offset", "timestamp", {_FIELDS} FROM d WHERE ok),
e AS (SELECT *, {sql_event_millis('order_date')} AS ms FROM o)"""

DECODE_ORDERS_SQL = _MESSAGES_SQL + """
SELECT "partition", "offset", customer_id, location, seller_id, order_date, order_id, price, product_id, status FROM o"""

VALIDATE_ORDER_MESSAGES_SQL = _MESSAGES_SQL + """
SELECT "partition", "offset", 'malformed' AS reason FROM d WHERE NOT ok
UNION ALL
SELECT "partition", "offset", 'bad_order_date' AS reason FROM e WHERE ms IS NULL"""

ACTIVITY_BACKFILL_SQL = _MESSAGES_SQL + """
SELECT CAST(count(DISTINCT seller_id) + max(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS seller_count,
       CAST(count(*) AS BIGINT) AS product_count, location,
       ms - (ms % 300000 + 300000) % 300000 + 300000 AS date
FROM e WHERE ms IS NOT NULL GROUP BY location, date"""

_LATE_SQL = _MESSAGES_SQL + """,
late AS (
  SELECT * FROM (
  SELECT "partition", "offset", location, ms - (ms % 300000 + 300000) % 300000 + 300000 AS window_end_ms,
         max(ms) OVER (ORDER BY "timestamp", "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000 AS watermark_ms
  FROM e WHERE ms IS NOT NULL)
  WHERE window_end_ms <= watermark_ms)"""

LATE_MESSAGE_AUDIT_SQL = _LATE_SQL + """
SELECT "partition", "offset", window_end_ms, watermark_ms FROM late"""

LATE_ROWS_BY_WINDOW_SQL = _LATE_SQL + """
SELECT location, window_end_ms, count(*) AS late_rows, max(watermark_ms - window_end_ms) AS max_lateness_ms
FROM late GROUP BY location, window_end_ms"""

PROJECT_ORDERS_SQL = f"""
SELECT seller_id, product_id, location, make_timestamp({sql_event_millis('order_date')} * 1000) AS event_time
FROM purchases
"""

# The activity record as JSON text: keys in order, a null location omitted.
_ACTIVITY_JSON = """'{"seller_count":' || seller_count || ',"product_count":' || product_count
       || CASE WHEN location IS NULL THEN '' ELSE ',"location":' || to_json(location) END
       || ',"date":' || date || '}'"""

ENCODE_ACTIVITY_SQL = f"""
SELECT location, date, {_ACTIVITY_JSON} AS value FROM ({ACTIVITY_BACKFILL_SQL})"""
