"""Streaming activity from file-backed topic folders: window closing, late
rows, restart from a checkpoint, quarantine and running totals."""

import datetime as dt
import json
import os

import pytest

from marketlens.operators.activity import location_activity, order_events
from marketlens.schemas import TOPIC_RECORD_SCHEMA
from marketlens.sources.topic import read_order_topic
from marketlens.streaming import jobs as SJ

# Made-up orders of 2021-01-01 at +03:00, in time order: (time, location, seller).
EVENTS = [
    ("00:00:12", "harbour", "anna"),
    ("00:01:05", "harbour", "ben"),
    ("00:01:05", "harbour", "anna"),
    ("00:02:30", "market", "carl"),
    ("00:04:59", "station", "anna"),
    ("00:05:00", "market", "carl"),
    ("00:07:45", "market", "dora"),
    ("00:09:10", "station", "ben"),
    ("00:12:20", "harbour", "dora"),
    ("00:12:21", "harbour", "dora"),
]
ALL_WINDOWS = {
    (2, 3, "harbour", 1609448700000),
    (1, 1, "market", 1609448700000),
    (1, 1, "station", 1609448700000),
    (2, 2, "market", 1609449000000),
    (1, 1, "station", 1609449000000),
    (1, 2, "harbour", 1609449300000),
}


class Topic:
    """A folder standing in for the order topic; each ``send`` adds one file."""

    def __init__(self, spark, root):
        self.spark, self.path, self.offset, self.n = spark, os.path.join(root, "topic"), 0, 0

    def send(self, messages):
        rows = []
        for m in messages:
            value = m if isinstance(m, bytes) else json.dumps(m).encode()
            rows.append((None, value, "orders", 0, self.offset, dt.datetime(2021, 1, 1), 0))
            self.offset += 1
        self.n += 1
        df = self.spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return read_order_topic(self.spark, "parquet", self.path)


def _order(time, location, seller, day="2021-01-01", **kw):
    base = dict(customer_id="c", location=location, seller_id=seller, order_date=f"{day}T{time}.000+03:00",
                order_id="o", price=1.0, product_id="p", status="Created")
    base.update(kw)
    return base


def _run(topic, base, **kw):
    SJ.start_activity_job(topic.stream(), f"{base}/ck", "parquet", f"{base}/out", **kw).awaitTermination()
    return {tuple(r) for r in SJ.read_published_activity(topic.spark, f"{base}/out").collect()}


def test_unflushed_stream_emits_closed_windows_only(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order(*e) for e in EVENTS])
    got = _run(topic, scratch)
    assert got == {r for r in ALL_WINDOWS if r[3] == 1609448700000}


def test_far_future_row_flushes_every_window(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order(*e) for e in EVENTS])
    assert len(_run(topic, scratch)) == 3
    topic.send([_order("00:00:00", "flush", "x", day="2030-01-01")])
    assert _run(topic, scratch) == ALL_WINDOWS


def test_bounded_input_gives_every_window(spark):
    rows = [(None, json.dumps(_order(*e)).encode(), "orders", 0, i, dt.datetime(2021, 1, 1), 0) for i, e in enumerate(EVENTS)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = {tuple(r) for r in location_activity(order_events(records), watermark_delay=None).collect()}
    assert got == ALL_WINDOWS


def test_window_closes_exactly_at_watermark(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order("00:01:00", "L", "a"), _order("00:09:59", "L", "b")])
    assert _run(topic, scratch) == set()
    topic.send([_order("00:03:00", "L", "c"), _order("00:10:00", "L", "d")])
    # The 00:10:00 event moves the watermark to 00:05:00, closing [00:00, 00:05).
    assert _run(topic, scratch) == {(2, 2, "L", 1609448700000)}
    # A row for the closed window is late: dropped, and the window is not re-published.
    topic.send([_order("00:04:00", "L", "e")])
    assert _run(topic, scratch) == {(2, 2, "L", 1609448700000)}


def test_null_and_repeated_sellers(spark):
    rows = [(None, json.dumps(_order("00:01:00", "L", s)).encode(), "orders", 0, i, dt.datetime(2021, 1, 1), 0)
            for i, s in enumerate(["a", "a", None])]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = [tuple(r) for r in location_activity(order_events(records), watermark_delay=None).collect()]
    assert got == [(2, 3, "L", 1609448700000)]


def test_strict_job_fails_on_bad_message(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order(*EVENTS[0]), b"ping"])
    with pytest.raises(Exception, match="unusable order message"):
        _run(topic, scratch)


def test_strict_job_fails_on_unreadable_date(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order(*EVENTS[0]), _order("x", "L", "a", day="junk")])
    with pytest.raises(Exception, match="unusable order message"):
        _run(topic, scratch)


def test_quarantine_sets_bad_records_aside(spark, scratch):
    topic = Topic(spark, scratch)
    # Made-up corrupt messages for the test: plain text, a truncated object, a quoted price.
    topic.send([_order(*e) for e in EVENTS] + [b"ping", b'{"customer_id":"c","loc', json.dumps(_order("00:02:00", "L", "a", price="1.5")).encode(),
                                               json.dumps(_order("00:02:00", "L", "a", order_date="2021-01-01 00:02:00")).encode()])
    SJ.start_quarantine(topic.stream(), f"{scratch}/ckq", "parquet", f"{scratch}/q").awaitTermination()
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["bad_order_date", "malformed", "malformed", "malformed"]
    got = _run(topic, scratch, quarantine=True)
    assert got == {r for r in ALL_WINDOWS if r[3] == 1609448700000}


def test_running_product_totals_survive_restart(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order("00:01:00", "L", "a", order_id="1", status="Created", price=10.0),
                _order("00:02:00", "L", "a", order_id="2", status="Cancelled", price=4.0)])
    SJ.start_product_totals(topic.stream(), f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    topic.send([_order("00:03:00", "L", "a", order_id=None, status="Shipped", price=1.0), b"ping"])
    SJ.start_product_totals(topic.stream(), f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    got = [tuple(r) for r in SJ.read_product_totals(spark, f"{scratch}/t").collect()]
    assert got == [("p", 0, 6.0, 2, 15.0)]


def test_snapshots_bound_what_a_read_of_totals_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(SJ, "SNAPSHOT_BATCHES", 2)
    topic = Topic(spark, scratch)
    for n in range(5):
        topic.send([_order("00:01:00", "L", "a", order_id=str(n), price=1.5, product_id=f"p{n % 2}")])
        SJ.start_product_totals(topic.stream(), f"{scratch}/t", f"{scratch}/ck").awaitTermination()
    assert len(SJ.total_folders(spark, f"{scratch}/t")) <= 2
    got = sorted(tuple(r) for r in SJ.read_product_totals(spark, f"{scratch}/t").collect())
    assert got == [("p0", 3, 4.5, 3, 4.5), ("p1", 2, 3.0, 2, 3.0)]


def test_longer_delay_publishes_fewer_windows(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order(*e) for e in EVENTS])
    usual = _run(topic, f"{scratch}/a")
    assert _run(topic, f"{scratch}/b", watermark_delay="10 minutes") < usual
    assert {r[3] for r in _run(topic, f"{scratch}/c", window="1 minute")} > {r[3] for r in usual}


def test_stream_program_runs_and_resumes(spark, scratch):
    from marketlens.plans.stream import main

    topic = Topic(spark, scratch)
    topic.send([_order(*e) for e in EVENTS])
    args = ["--checkpoint", f"{scratch}/ck", "--source-format", "parquet", "--source-path", topic.path,
            "--sink-format", "parquet", "--sink-path", f"{scratch}/out", "--available-now",
            "--quarantine", f"{scratch}/q"]
    assert main(args) == 0
    topic.send([_order("00:00:00", "flush", "x", day="2030-01-01"), b"ping"])
    assert main(args) == 0
    got = {tuple(r) for r in SJ.read_published_activity(spark, f"{scratch}/out").collect()}
    assert got == ALL_WINDOWS
    assert [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()] == ["malformed"]
