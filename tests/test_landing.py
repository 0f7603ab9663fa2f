"""The order topic landed as files by day: restarts, replays and small batches change no line."""

import datetime as dt
import json

from marketlens.plans.batch import run_batch_job
from marketlens.schemas import ORDER_COLUMNS
from marketlens.streaming import landing as LAND
from tests.test_streaming import Topic, _order


def landed(spark, base):
    return sorted(str(tuple(r)) for r in LAND.read_landed_orders(spark, f"{base}/orders").select("order_id", "order_date", "price", "order_day").collect())


def run(topic, base, checkpoint="ck"):
    LAND.start_landing(topic.stream(), f"{base}/orders", f"{base}/bad", f"{base}/{checkpoint}").awaitTermination()
    return landed(topic.spark, base)


def test_lines_land_once_however_far_apart(spark, scratch):
    topic = Topic(spark, scratch)
    first, other = _order("10:00:00", "harbour", "anna", order_id="1"), _order("02:00:00", "harbour", "anna", order_id="2")
    undated = _order("10:00:00", "market", "ben", order_id="3") | {"order_date": "N/A"}
    topic.send([first, first, other, undated, b"not an order", {**first, "price": 1, "channel": "web"}])
    want = sorted([str(("1", first["order_date"], 1.0, dt.date(2021, 1, 1))), str(("2", other["order_date"], 1.0, dt.date(2020, 12, 31))),
                   str(("3", "N/A", 1.0, None))])
    assert run(topic, scratch) == want
    # A later batch repeats lines, written otherwise; one line is new.
    escaped = json.dumps(first, ensure_ascii=True).replace("harbour", "\\u0068arbour").encode()
    topic.send([escaped, undated, {k: v for k, v in other.items()}, {**first, "status": "Returned"}])
    again = run(topic, scratch)
    assert len(again) == 4 and set(want) <= set(again)
    # A new checkpoint reads the topic from its start.
    assert run(topic, scratch, "ck2") == again
    bad = spark.read.parquet(f"{scratch}/bad").select("offset", "value").distinct().collect()
    assert [(r.offset, bytes(r.value)) for r in bad] == [(4, b"not an order")]


def test_a_batch_that_runs_again_writes_the_same_lines(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order("10:00:00", "harbour", "anna", order_id=str(i % 5)) for i in range(9)])
    records = spark.read.parquet(topic.path)
    spark.range(0).write.json(f"{scratch}/orders")
    LAND.land_batch(records.where("offset < 3"), f"{scratch}/orders", f"{scratch}/bad", "q-0")
    for _ in range(2):
        LAND.land_batch(records.where("offset >= 2"), f"{scratch}/orders", f"{scratch}/bad", "q-1")
        assert len(landed(spark, scratch)) == 5
    LAND.land_batch(records.where("offset < 0"), f"{scratch}/orders", f"{scratch}/bad", "q-2")
    assert len(landed(spark, scratch)) == 5


def test_the_batch_job_reads_landed_orders(spark, scratch):
    topic = Topic(spark, scratch)
    topic.send([_order("10:00:00", "harbour", "anna", order_id=str(i), price=2.5) for i in range(4)])
    assert len(run(topic, scratch)) == 4
    spark.createDataFrame([("b", "c", "p", "n")], "brandname string, categoryname string, productid string, productname string").write.json(f"{scratch}/products")
    report, changes = run_batch_job(spark, f"{scratch}/orders", f"{scratch}/products", f"{scratch}/report", f"{scratch}/changes")
    row = report.collect()[0]
    assert (row.gross_sales_amount, row.gross_sales_price, row.top_selling_location) == (4, 10.0, "harbour")
    assert changes.count() == 4 and set(ORDER_COLUMNS) & set(changes.columns)
