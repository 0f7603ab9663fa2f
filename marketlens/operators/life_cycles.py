"""Which sequences of statuses orders go through, and which steps should not happen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import event_time_millis, sql_event_millis
from marketlens.functions.status import DEFAULT_REVERSALS, DEFAULT_SALES


def order_states(orders: DataFrame) -> DataFrame:
    """``order_id, at, status, before``: where an order enters a state, and the state that it leaves (null at first).

    Rows without id, status or readable date are left out.  Equal times are in
    the order of their status text.  Repeated rows go before anything is sorted.
    """
    rows = orders.select("order_id", event_time_millis("order_date").alias("at"), "status")
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("at", "status"))
    entered = rows.dropna().distinct().withColumn("before", before)
    return entered.where(F.col("before").isNull() | (F.col("before") != F.col("status")))


def _forbidden(before: Column, after: Column, never_into: Sequence[str], never_out_of: Sequence[str]) -> Column:
    return before.isNotNull() & (after.isin(*never_into) | F.coalesce(before.isin(*never_out_of), F.lit(False)))


def forbidden_steps(orders: DataFrame, never_into: Sequence[str] = DEFAULT_SALES, never_out_of: Sequence[str] = DEFAULT_REVERSALS) -> DataFrame:
    """``order_id, before, status, at_ms``: every step into or out of a state that should not happen."""
    wrong = _forbidden(F.col("before"), F.col("status"), never_into, never_out_of)
    return order_states(orders).where(wrong).select("order_id", "before", "status", F.col("at").alias("at_ms"))


def order_life_cycles(orders: DataFrame, never_into: Sequence[str] = DEFAULT_SALES, never_out_of: Sequence[str] = DEFAULT_REVERSALS) -> DataFrame:
    """Per path of states, as ``A > B > C``: orders, forbidden steps in it, and mean hours from first to last state."""
    wrong = _forbidden(F.col("before"), F.col("status"), never_into, never_out_of)
    paths = order_states(orders).groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "status"))).alias("states"),
        F.count_if(wrong).cast("int").alias("forbidden_steps"), (F.max("at") - F.min("at")).alias("lasted"))
    return paths.groupBy(F.array_join("states.status", " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("forbidden_steps").alias("forbidden_steps"),
        (F.sum("lasted") / F.count(F.lit(1)) / F.lit(3_600_000.0)).alias("mean_hours"))


ORDER_LIFE_CYCLES_SQL = f"""
WITH r AS (SELECT DISTINCT order_id, status, {sql_event_millis('order_date')} AS ms FROM purchases WHERE order_id IS NOT NULL AND status IS NOT NULL),
l AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY ms, status) AS before FROM r WHERE ms IS NOT NULL),
s AS (SELECT * FROM l WHERE before IS NULL OR before <> status),
o AS (SELECT order_id, string_agg(status, ' > ' ORDER BY ms, status) AS path, max(ms) - min(ms) AS lasted,
        count(CASE WHEN before IS NOT NULL AND (status = 'Created' OR before IN ('Cancelled', 'Returned')) THEN 1 END) AS wrong
      FROM s GROUP BY order_id)
SELECT path, count(*) AS orders, CAST(max(wrong) AS INTEGER) AS forbidden_steps,
  CAST(sum(lasted) AS DOUBLE) / count(*) / 3600000.0 AS mean_hours FROM o GROUP BY path
"""
