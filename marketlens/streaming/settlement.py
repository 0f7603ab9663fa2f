"""Settle each sale of the order stream: reversed, or final once its reversal period has passed.

A sale is an order id with a product id; it starts with its earliest row of a sale
status.  A later cancellation or return within the period reverses it, which is
published at once.  Without one it becomes final when the watermark (the greatest
time so far, less the allowed disorder) reaches the end of the period.

Between batches stay the rows of open sales, and one row for each reversed sale
until its period is over, so that no sale is published twice.  A sale row that
arrives after its own period has passed is too late and has no part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import event_time_millis, sql_event_millis
from marketlens.functions.status import DEFAULT_REVERSALS, DEFAULT_SALES
from marketlens.streaming.carried import BatchTables, start_carried

DAY_MS = 86_400_000
_OPEN = "order_id string, product_id string, kind string, at long"


def start_settlement(
    orders: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    period_ms: int = 14 * DAY_MS,
    disorder_ms: int = DAY_MS,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
) -> StreamingQuery:
    """Publish every settled sale of a stream of order rows once, under ``path/settled``."""
    status = F.col("status")
    kind = F.when(status.isin(*sales), "sale").when(status.isin(*reversals), "reversal")
    rows = orders.select("order_id", "product_id", kind.alias("kind"), event_time_millis("order_date").alias("at")).where(F.col("at").isNotNull())

    def update(batch: DataFrame, tables: BatchTables) -> None:
        earlier, latest = tables.advance(batch.agg(F.max("at")).first()[0])
        watermark = F.lit(None if latest is None else latest - disorder_ms).cast("long")
        fresh = batch.where(F.col("kind").isNotNull() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        if earlier is not None:
            fresh = fresh.where((F.col("kind") != "sale") | (F.col("at") + period_ms > earlier - disorder_ms))
        facts = tables.before("open", _OPEN).unionByName(fresh).distinct()

        sale = Window.partitionBy("order_id", "product_id")
        follows = (F.col("kind") == "reversal") & (F.col("at") > F.col("sale_at")) & (F.col("at") <= F.col("sale_at") + period_ms)
        judged = (
            facts.withColumn("sale_at", F.min(F.when(F.col("kind") == "sale", F.col("at"))).over(sale))
            .withColumn("settled_at", F.max(F.when(F.col("kind") == "settled", F.col("at"))).over(sale))
            .withColumn("reversed_at", F.min(F.when(follows, F.col("at"))).over(sale))
        )
        outcome = F.when(F.col("reversed_at").isNotNull(), "reversed").when(F.col("sale_at") + period_ms <= watermark, "final")
        judged = tables.write("judged", judged.withColumn("outcome", F.when(F.col("settled_at").isNull(), outcome)))

        first = (F.col("kind") == "sale") & (F.col("at") == F.col("sale_at"))
        tables.write("settled", judged.where(first & F.col("outcome").isNotNull()).select(
            "order_id", "product_id", F.timestamp_millis("sale_at").alias("sale_time"), "outcome",
            F.timestamp_millis("reversed_at").alias("reversal_time")))

        # Of a settled sale one row stays until its period is over; of an open one all rows;
        # of a reversal without a sale those that a sale may still precede.
        is_open = F.col("settled_at").isNull() & F.col("outcome").isNull() & (F.col("sale_at").isNotNull() | (F.col("at") > watermark))
        settled = (F.col("kind") == "settled") | (first & (F.col("outcome") == "reversed"))
        kept = judged.where(is_open | (settled & (F.col("at") + period_ms > watermark)))
        tables.write("open", kept.select("order_id", "product_id", F.when(is_open, F.col("kind")).otherwise("settled").alias("kind"), "at"))

    return start_carried(rows, path, checkpoint, update, trigger)


def read_settled_sales(spark: SparkSession, path: str) -> DataFrame:
    """All sales settled so far: ``order_id``, ``product_id``, ``sale_time``, ``outcome``, ``reversal_time``."""
    return spark.read.parquet(f"{path}/settled").drop("batch")


# Reference SQL (DuckDB), for all order rows at once.
SETTLED_SALES_SQL = f"""
WITH p AS (SELECT order_id, product_id, status, {sql_event_millis('order_date')} AS ms FROM purchases),
s AS (SELECT order_id, product_id, min(ms) AS sale_at FROM p
      WHERE status = 'Created' AND order_id IS NOT NULL AND product_id IS NOT NULL AND ms IS NOT NULL GROUP BY order_id, product_id),
r AS (SELECT s.order_id, s.product_id, s.sale_at, min(p.ms) AS reversed_at FROM s LEFT JOIN p
      ON p.order_id = s.order_id AND p.product_id = s.product_id AND p.status IN ('Cancelled', 'Returned')
      AND p.ms > s.sale_at AND p.ms <= s.sale_at + 14 * 86400000 GROUP BY s.order_id, s.product_id, s.sale_at)
SELECT order_id, product_id, make_timestamp(sale_at * 1000) AS sale_time,
  CASE WHEN reversed_at IS NULL THEN 'final' ELSE 'reversed' END AS outcome, make_timestamp(reversed_at * 1000) AS reversal_time
FROM r WHERE reversed_at IS NOT NULL OR sale_at + 14 * 86400000 <= (SELECT max(ms) FROM p) - 86400000
"""
