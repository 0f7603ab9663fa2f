"""The stored order table: any split, order or repetition of loads gives the same rows."""

import os
import random

import pytest

from marketlens.operators import order_table as OT
from marketlens.schemas import ORDER_COLUMNS
from tests.fixtures import orders_df

TIMES = [None, "N/A", "2024-05-01T10:00:00.000+03:00", "2024-05-01T07:00:00Z", "2024-05-01T10:00:00.001+03:00", "2023-01-01T00:00:00.000+03:00"]


def made_up_rows(n, seed):
    rng = random.Random(seed)
    return [dict(order_id=rng.choice([None, *"abcdefghij"]), order_date=rng.choice(TIMES), status=rng.choice([None, "Created", "Returned", "created"]),
                 price=rng.choice([None, float("nan"), 1.5, 2.0]), location=rng.choice([None, "İzmir", "Zara"]),
                 customer_id=rng.choice(["x", None]), seller_id="s", product_id=rng.choice(["p", "q"])) for _ in range(n)]


def millis(text):
    return {TIMES[2]: 1714546800000, TIMES[3]: 1714546800000, TIMES[4]: 1714546800001, TIMES[5]: 1672520400000}.get(text)


def rank(row):
    def key(value):
        if value is None:
            return (0, 0)
        if value != value:
            return (2, 0)
        return (1, value.encode() if isinstance(value, str) else value)

    return [key(millis(row["order_date"]))] + [key(row[c]) for c in ("status", "customer_id", "location", "seller_id", "order_date", "price", "product_id")]


def expected(rows):
    best = {}
    for row in rows:
        if row["order_id"] is not None and (row["order_id"] not in best or rank(row) > rank(best[row["order_id"]])):
            best[row["order_id"]] = row
    return sorted(str([r[c] for c in ORDER_COLUMNS]) for r in best.values())


def held(spark, path, version=None):
    return sorted(str(list(r)) for r in OT.read_order_table(spark, path, version).select(*ORDER_COLUMNS).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_loads_in_any_order_and_repeated(spark, scratch, seed):
    rows = made_up_rows(120, seed)
    OT.create_order_table(spark, scratch, buckets=3)
    assert held(spark, scratch) == []
    loads = [rows[:50], rows[30:90], rows[90:], rows[:10]]
    random.Random(seed).shuffle(loads)
    for load in loads:
        OT.load_orders(orders_df(spark, load), scratch)
    assert held(spark, scratch) == expected(rows)
    OT.load_orders(orders_df(spark, loads[0]), scratch)
    assert held(spark, scratch) == expected(rows)
    assert held(spark, scratch, version=1) == expected(loads[0])


def test_a_load_rewrites_only_its_buckets(spark, scratch):
    OT.create_order_table(spark, scratch, buckets=16)
    OT.load_orders(orders_df(spark, made_up_rows(80, 3)), scratch)
    before = OT._layout(spark, scratch, 1)
    OT.load_orders(orders_df(spark, [dict(order_id="a", order_date="2025-01-01T00:00:00Z")]), scratch)
    after = OT._layout(spark, scratch, 2)
    assert sum(before[b] != after[b] for b in before) == 1
    assert OT.load_orders(orders_df(spark, [dict(order_id=None)]), scratch) == 3 and OT._layout(spark, scratch, 3) == after
    assert len(OT.unused_loads(spark, scratch, keep_versions=1)) == 1


def test_a_load_writes_each_order_once(spark, scratch):
    OT.create_order_table(spark, scratch, buckets=2)
    OT.load_orders(orders_df(spark, made_up_rows(60, 5)), scratch)
    (load,) = os.listdir(f"{scratch}/loads")
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/loads/{load}").count() == len(held(spark, scratch))


def test_a_failed_load_changes_nothing(spark, scratch):
    rows = made_up_rows(60, 4)
    OT.create_order_table(spark, scratch, buckets=2)
    OT.load_orders(orders_df(spark, rows), scratch)
    # As a load leaves it that broke off while writing the new version.
    os.makedirs(f"{scratch}/versions/2")
    assert held(spark, scratch) == expected(rows)
    with pytest.raises(Exception, match="(?i)exists"):
        OT.load_orders(orders_df(spark, [dict(order_id="a", order_date="2025-01-01T00:00:00Z")]), scratch)
    assert held(spark, scratch) == expected(rows)
