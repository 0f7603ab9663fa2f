"""Life cycles against a plain loop, and price quantiles against sorted prices."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import life_cycles as LIFE
from marketlens.operators import price_range as RANGE
from tests.fixtures import orders_df


def test_life_cycles_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [dict(order_id=rng.choice([*"abcdefgh", None]), status=rng.choice(["Created", "Shipped", "Returned", "Cancelled", None]),
                 order_date=rng.choice([f"2024-01-0{rng.randint(1, 9)}T0{rng.randint(0, 3)}:00:00Z", "N/A"] + [None] * (rng.random() < 0.1)))
            for _ in range(60)]
    orders = defaultdict(list)
    for r in rows:
        if None not in r.values() and r["order_date"] != "N/A":
            day, hour = int(r["order_date"][8:10]), int(r["order_date"][11:13])
            orders[r["order_id"]].append((day * 24 + hour, r["status"]))
    want, wrong = defaultdict(list), []
    for order, events in orders.items():
        states, steps = [], 0
        for at, status in sorted(events):
            if states and states[-1][1] == status:
                continue
            if states and (status == "Created" or states[-1][1] in ("Returned", "Cancelled")):
                steps += 1
                wrong.append((order, states[-1][1], status))
            states.append((at, status))
        want[" > ".join(s for _, s in states), steps].append(states[-1][0] - states[0][0])
    frame = orders_df(spark, rows + rows[:20])
    got = {(r.path, r.forbidden_steps): (r.orders, r.mean_hours) for r in LIFE.order_life_cycles(frame).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in want.items()}
    assert sorted(tuple(r)[:3] for r in LIFE.forbidden_steps(frame).collect()) == sorted(wrong)


def test_daily_summaries_merge_to_any_period(spark):
    rng = random.Random(4)
    rows = [dict(product_id="hot", price=round(rng.lognormvariate(3, 1), 2), order_date=f"2024-0{rng.randint(1, 3)}-{rng.randint(1, 28):02}T10:00:00Z") for _ in range(40_000)]
    rows += [dict(product_id="same", price=7.25, order_date=f"2024-01-{d:02}T10:00:00Z") for d in range(1, 20)]
    rows += [dict(product_id="same", price=p, order_date=t) for p, t in ((float("nan"), "2024-01-01T10:00:00Z"), (None, "2024-01-01T10:00:00Z"), (9.0, "N/A"))]
    summaries = RANGE.daily_price_summaries(orders_df(spark, rows))
    prices = defaultdict(list)
    for r in rows[:40_000]:
        prices[r["order_date"][:7]].append(r["price"])
    got = {(r.product_id, str(r.month)[:7]): r for r in RANGE.price_quantiles(summaries, F.trunc("day", "month")).collect()}
    assert len(got) == 4 and tuple(got["same", "2024-01"])[2:] == (19, 7.25, 7.25, 7.25)
    for month, values in prices.items():
        values.sort()
        row = got["hot", month]
        assert row.prices == len(values) and row.p10 <= row.p50 <= row.p90
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert bisect_left(values, value) / len(values) <= q + 0.01 and bisect_right(values, value) / len(values) >= q - 0.01
