"""The streaming job as a program: order topic in, activity topic out.

Run it with ``spark-submit`` (add the Kafka package for Kafka transport)::

    spark-submit --py-files marketlens.zip marketlens/plans/stream.py \\
        --checkpoint s3://bucket/ck/activity \\
        --source-format kafka --source-option kafka.bootstrap.servers=broker:9092 \\
        --sink-format kafka --sink-option kafka.bootstrap.servers=broker:9092 \\
        --sink-option topic=output

By default a malformed message or an unreadable order date stops the job; with
``--quarantine PATH`` such records are written to PATH instead (by a second
query on the same source) and the job carries on.  The query runs until
stopped, publishing each closed window once; restarting it on the same
checkpoint resumes where it stopped.  ``--available-now`` processes what the
topic holds and exits, keeping the checkpoint for the next run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.operators.activity import WATERMARK_DELAY, WINDOW
from marketlens.sources.topic import read_order_topic
from marketlens.streaming.jobs import start_activity_job, start_quarantine


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="marketlens.plans.stream", description=__doc__.splitlines()[0])
    parser.add_argument("--checkpoint", required=True, help="shared folder for the query checkpoints")
    parser.add_argument("--source-format", default="kafka")
    parser.add_argument("--source-path")
    parser.add_argument("--source-option", action="append", default=[])
    parser.add_argument("--sink-format", default="kafka")
    parser.add_argument("--sink-path")
    parser.add_argument("--sink-option", action="append", default=[])
    parser.add_argument("--quarantine", help="folder for unusable records; without it they stop the job")
    parser.add_argument("--window", default=WINDOW, help="length of the activity windows")
    parser.add_argument("--watermark-delay", default=WATERMARK_DELAY, help="how long a window waits for late orders")
    parser.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    parser.add_argument(
        "--available-now",
        action="store_true",
        help="process what the topic holds now, then stop (a backfill or catch-up run)",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("marketlens-stream").getOrCreate()
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.trigger}

    def source():
        return read_order_topic(spark, args.source_format, args.source_path, _options(args.source_option))

    queries = [
        start_activity_job(
            source(),
            f"{args.checkpoint.rstrip('/')}/activity",
            args.sink_format,
            args.sink_path,
            _options(args.sink_option),
            quarantine=args.quarantine is not None,
            trigger=trigger,
            window=args.window,
            watermark_delay=args.watermark_delay,
        )
    ]
    if args.quarantine:
        queries.append(
            start_quarantine(source(), f"{args.checkpoint.rstrip('/')}/quarantine", "parquet", args.quarantine, trigger=trigger)
        )
    if args.available_now:
        for q in queries:
            q.awaitTermination()
        return 0
    spark.streams.awaitAnyTermination()
    for q in queries:
        q.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
