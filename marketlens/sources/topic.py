"""The order topic (source) and the activity topic (sink) of the streaming job.

In production the transport is Kafka (``format="kafka"`` with the
``spark-sql-kafka-0-10`` package on the classpath).  Any streaming file format
holding the same record columns (``value`` bytes, ``partition``, ``offset``,
``timestamp``) works the same way, which is how the jobs are exercised without
a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.codecs import encode_activity_value
from marketlens.schemas import TOPIC_RECORD_SCHEMA

ORDERS_TOPIC = "orders"
OUTPUT_TOPIC = "output"


def read_order_topic(
    spark: SparkSession,
    fmt: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    topic: str = ORDERS_TOPIC,
) -> DataFrame:
    """Stream the records of the order topic from the earliest offset.

    For Kafka, pass ``kafka.bootstrap.servers`` in ``options``; the topic is
    subscribed from the earliest offset of every partition and consumed
    offsets are recorded in the query's checkpoint (the consumer group is left
    to Spark).  For a file format, ``path`` is a folder of record files; files
    seen are recorded in the checkpoint the same way.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        reader = reader.option("failOnDataLoss", "true")
    else:
        reader = reader.schema(TOPIC_RECORD_SCHEMA)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path is not None else reader.load()


def activity_records(activity: DataFrame, topic: str = OUTPUT_TOPIC) -> DataFrame:
    """Activity rows as topic records: ``topic``, a null ``key`` and the JSON
    ``value`` (keys seller_count, product_count, location, date)."""
    return activity.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_activity_value().alias("value"),
    )


def write_stream(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    output_mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming write with a checkpoint.

    File sinks are exactly-once (their metadata log ignores a re-run batch);
    Kafka is at-least-once, with ``(location, date)`` as the key to
    deduplicate on.  ``trigger`` defaults to ``availableNow``: process what
    the source holds, then stop.
    """
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = writer.trigger(**(dict(trigger) if trigger else {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path) if path is not None else writer.start()

