"""Tables that a stream carries from one micro-batch to the next.

Some jobs decide on more than one batch, in ways that a single stateful
aggregation cannot express: they publish again, or wait for a counterpart.  Each
batch then writes what the next one needs as a part of a table, and reads the part
of the batch before.  A batch that runs again after a failure finds the same part
and replaces only its own, so a restart neither loses nor repeats a result.

Only the last part of a carried table is read again; older ones may be cleared.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class BatchTables:
    """The tables under ``path``, as batch ``number`` sees them."""

    def __init__(self, spark: SparkSession, path: str, number: int) -> None:
        self.spark, self.path, self.number = spark, path, number

    def before(self, name: str, schema: str) -> DataFrame:
        """What the batch before wrote to the table; nothing for the first batch."""
        if self.number == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/batch={self.number - 1}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write this batch's part of the table; returns it as stored."""
        part = f"{self.path}/{name}/batch={self.number}"
        rows.write.mode("overwrite").parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def advance(self, latest: int | None) -> tuple[int | None, int | None]:
        """The greatest event time (milliseconds) before this batch, and with it; ``latest`` is the batch's own."""
        row = self.before("progress", "latest long").first()
        earlier = row["latest"] if row else None
        now = max((t for t in (earlier, latest) if t is not None), default=None)
        self.write("progress", self.spark.createDataFrame([(now,)], "latest long").coalesce(1))
        return earlier, now


def start_carried(
    rows: DataFrame, path: str, checkpoint: str, update: Callable[[DataFrame, BatchTables], None], trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Run ``update`` on every micro-batch, with the tables under ``path``.  A new checkpoint needs a new ``path``."""

    def run(batch: DataFrame, number: int) -> None:
        kept = batch.persist()
        try:
            update(kept, BatchTables(batch.sparkSession, path, number))
        finally:
            kept.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**(dict(trigger) if trigger else {"availableNow": True})).start()
