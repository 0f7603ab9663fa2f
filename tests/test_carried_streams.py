"""Streams that carry tables between batches: corrected windows and settled sales.
Every run below restarts the query from its checkpoint."""

import random

import pytest

from marketlens.schemas import ORDER_SCHEMA
from marketlens.streaming import corrections as CORRECT
from marketlens.streaming import settlement as SETTLE
from tests.fixtures import orders_df
from tests.test_streaming import Topic, _order

MINUTE, DAY = 60_000, 86_400_000
START = 1_609_448_400_000  # 2021-01-01 at +03:00


def made_up_orders(rng, n, first, last):
    """Orders between two minutes of the day: (minute, location, seller)."""
    return [(rng.randint(first, last), rng.choice(["harbour", "market", None]), rng.choice(["anna", "ben", "carl", None])) for _ in range(n)]


def corrected(batches):
    """Plain computation of the last totals and of the orders that come too late."""
    watermark, latest, counted, too_late = None, 0, {}, 0
    for batch in batches:
        for minute, location, seller in batch:
            end = (minute // 5 + 1) * 5
            if watermark is not None and end + 60 <= watermark:
                too_late += 1
            else:
                counted.setdefault((location, end), []).append((seller, watermark is not None and end <= watermark))
        latest = max([latest, *[m for m, _, _ in batch]])
        watermark = latest - 5
    totals = [(len({s for s, _ in rows}), len(rows), location, START + end * MINUTE, sum(late for _, late in rows))
              for (location, end), rows in counted.items() if end <= watermark]
    return sorted(map(str, totals)), too_late


@pytest.mark.parametrize("seed", [1, 2])
def test_late_orders_correct_closed_windows(spark, scratch, seed):
    rng = random.Random(seed)
    batches = [made_up_orders(rng, 12, 60, 90), made_up_orders(rng, 12, 40, 130), made_up_orders(rng, 12, 0, 200), made_up_orders(rng, 6, 100, 210)]
    topic = Topic(spark, scratch)
    for i, batch in enumerate(batches):
        topic.send([_order(f"{m // 60:02}:{m % 60:02}:00", location, seller) for m, location, seller in batch])
        CORRECT.start_corrected_activity(topic.stream(), f"{scratch}/activity", f"{scratch}/ck").awaitTermination()
        totals, too_late = corrected(batches[: i + 1])
        assert sorted(str(tuple(r)) for r in CORRECT.read_corrected_activity(spark, f"{scratch}/activity").collect()) == totals
        assert spark.read.parquet(f"{scratch}/activity/too_late").select("partition", "offset").distinct().count() == too_late
    assert too_late > 0


def iso(millis):
    import datetime as dt

    return dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def settled(rows):
    """Plain computation: the outcome of each sale, by pair of ids."""
    latest, result = max(at for _, _, at in rows), []
    for pair in {p for p, _, _ in rows if p[0] is not None}:
        sales = [at for p, status, at in rows if p == pair and status == "Created"]
        if not sales:
            continue
        undone = [at for p, status, at in rows if p == pair and status in ("Cancelled", "Returned") and min(sales) < at <= min(sales) + 14 * DAY]
        if undone or min(sales) + 14 * DAY <= latest - DAY:
            result.append(str((*pair, iso(min(sales)), "reversed" if undone else "final", iso(min(undone)) if undone else None)))
    return sorted(result)


@pytest.mark.parametrize("runs", [1, 4])
def test_sales_settle_once(spark, scratch, runs):
    rng, rows = random.Random(runs), []
    for i in range(40):
        pair, start = (rng.choice([f"o{i}", f"o{i}", None]), rng.choice("pq")), START + rng.randint(0, 30) * DAY
        rows += [(pair, "Created", start)] * rng.randint(0, 2)
        rows += [(pair, rng.choice(["Cancelled", "Returned", "Shipped", "cancelled"]), start + gap * DAY) for gap in rng.sample([0, 1, 13, 14, 15, 20], 2)]
    rows.sort(key=lambda r: r[2])
    size = -(-len(rows) // runs)
    for end in range(size, len(rows) + size, size):
        part = [dict(order_id=p[0], product_id=p[1], status=s, order_date=iso(at)) for p, s, at in rows[end - size:end]]
        orders_df(spark, part + [dict(order_id="x", product_id="p", status="Created", order_date="N/A")]).coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(f"{scratch}/orders")
        SETTLE.start_settlement(stream, f"{scratch}/sales", f"{scratch}/ck").awaitTermination()
        found = SETTLE.read_settled_sales(spark, f"{scratch}/sales").selectExpr(
            "order_id", "product_id", "unix_millis(sale_time) s", "outcome", "unix_millis(reversal_time) r").collect()
        assert sorted(str((r.order_id, r.product_id, iso(r.s), r.outcome, r.r and iso(r.r))) for r in found) == settled(rows[:end])
    assert spark.read.parquet(f"{scratch}/sales/open").where(f"batch = {runs - 1}").count() < len(rows)
