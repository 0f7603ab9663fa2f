"""Land the order topic as order files by day, which the batch job reads.

Producers repeat messages, sometimes much later, so lines are compared with
everything landed before.  The landed files themselves are the memory: equal
lines have the same day, so a batch reads only the days that it has lines for,
and no state grows with the history.

Every micro-batch writes partitions of its own, named after the query and the
batch, and compares with those of all others.  A batch that runs again after a
failure therefore writes the same files again.  A query that starts over from
the first offset, with a new checkpoint, finds its lines landed already.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import day_of, event_time
from marketlens.operators.activity import MALFORMED, decode_messages
from marketlens.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from marketlens.sources.files import folder_names

_LANDED = T.StructType(ORDER_SCHEMA.fields + [T.StructField("order_day", T.DateType()), T.StructField("landed_by", T.StringType())])


def read_landed_orders(spark: SparkSession, path: str) -> DataFrame:
    """Landed order lines with their ``order_day`` and ``landed_by``, the batch that wrote them."""
    return spark.read.schema(_LANDED).json(path)


def land_batch(records: DataFrame, path: str, quarantine_path: str, name: str) -> None:
    """Land the new lines of ``records`` under ``path``, and set malformed records aside.

    ``name`` tells this batch from all others; landing it again replaces what it wrote.
    """
    spark = records.sparkSession
    decoded = decode_messages(records).persist()
    try:
        rejected = decoded.where(F.col("reason") == MALFORMED).select("partition", "offset", "value")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/landed_by={name}")
        lines = decoded.where(F.col("reason").isNull() | (F.col("reason") != MALFORMED)).select(*ORDER_COLUMNS).distinct()
        lines = lines.withColumn("order_day", day_of(event_time("order_date")))
        days = [r["order_day"] for r in lines.select("order_day").distinct().collect()]
        if not days:
            return
        if any(folder.startswith("order_day=") for folder in folder_names(spark, path)):
            known = [d for d in days if d is not None]
            same_days = F.col("order_day").isin(known) if known else F.lit(False)
            if None in days:
                same_days = same_days | F.col("order_day").isNull()
            landed = read_landed_orders(spark, path).where(same_days & (F.col("landed_by") != name))
            landed = landed.select(*[F.col(c).alias(f"landed_{c}") for c in ORDER_COLUMNS])
            lines = lines.join(landed, [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in ORDER_COLUMNS], "left_anti")
        (lines.withColumn("landed_by", F.lit(name)).hint("rebalance", "order_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_day", "landed_by").json(path))
    finally:
        decoded.unpersist()


def start_landing(
    records: DataFrame, path: str, quarantine_path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Land every well-formed message of the topic once, as JSON lines in ``path/order_day=.../``.

    Lines that are equal in all eight order fields are one line, however far
    apart they arrive.  Lines whose date cannot be read land without a day.
    ``quarantine_path`` receives the malformed records with partition, offset
    and raw value.  Each batch reads the days it touches, so prefer triggers of
    minutes to seconds.
    """
    records.sparkSession.range(0).write.mode("ignore").json(path)  # a first batch finds an empty folder

    def land(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_batch(batch, path, quarantine_path, f"{query}-{batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return writer.trigger(**(dict(trigger) if trigger else {"availableNow": True})).start()

