"""The chunked per-key ``lead`` equals a brute-force lead, however small the
chunks, with hot keys, ties, null times and null keys."""

import datetime as dt
import random

import pytest

from marketlens.operators.ordered import hot_ranges, next_in_order, running_max_before


def _rows(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randint(0, 50))
        oid = rnd.choice([None, f"o{rnd.randint(0, 30)}"])
        price = rnd.choice([None, float(rnd.randint(1, 5))])
        rows.append((key, ts, oid, price))
    rows += rows[:20]  # repeated rows
    return rows


def _brute(rows):
    def sk(r):
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))

    out = []
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=sk)
        for i, r in enumerate(group):
            out.append(r + (group[i + 1][3] if i + 1 < len(group) else None,))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows_per_chunk,max_hot_keys", [(1, 100), (7, 100), (7, 1), (50, 100), (1_000_000, 100)])
def test_next_in_order_matches_brute_force(spark, rows_per_chunk, max_hot_keys):
    rows = _rows(rows_per_chunk)
    df = spark.createDataFrame(rows, "k string, ts timestamp, oid string, price double").repartition(5)
    got = next_in_order(df, "k", "ts", ("oid", "price"), "price", "nxt", rows_per_chunk, max_hot_keys)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute(rows)


def test_ranges_split_a_burst_and_rows_without_time(spark):
    from pyspark.sql import functions as F

    # Half of the rows have no time, most others fall into one second.
    df = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.timestamp_micros(F.when(F.col("id") < 3800, F.col("id")).otherwise(F.col("id") * 10**9))).alias("ts"),
        F.col("id").cast("string").alias("oid"),
    )
    order = [F.col("ts").asc_nulls_first(), F.col("oid").asc_nulls_first()]
    sizes = [r["count"] for r in hot_ranges(df, order, 10).groupBy("_chunk").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 800


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000), None if rnd.random() < 0.1 else rnd.randint(0, 10**6)) for i in range(300)]
    df = spark.createDataFrame(rows, "pos long, ts long, v long")
    for per_chunk, buckets in ((1, 10**5), (13, 10**5), (13, 7), (10**6, 10**5)):
        got = {r.pos: r.prior for r in running_max_before(df, ["ts", "pos"], "ts", "v", "prior", per_chunk, buckets).collect()}
        ordered = sorted(rows, key=lambda r: (r[1], r[0]))
        best = None
        for pos, _, v in ordered:
            assert got[pos] == best, (per_chunk, pos)
            if v is not None:
                best = v if best is None else max(best, v)


def test_balanced_chunks_spread_a_burst(spark):
    from marketlens.operators.ordered import balanced_chunks

    # 900 rows within 1% of the time span, 100 rows over the rest: ten equal
    # time slices would put the whole burst in one chunk.
    rows = [(i, 1_000_000 + i * 1_000) for i in range(900)] + [(900 + i, 2_000_000 + i * 864_000) for i in range(100)]
    df = spark.createDataFrame(rows, "pos long, ts long")
    sizes = [r["count"] for r in balanced_chunks(df, "ts", rows_per_chunk=100, max_buckets=100_000).groupBy("_chunk").count().collect()]
    assert len(sizes) >= 9 and max(sizes) <= 200
    ordered = balanced_chunks(df, "ts", rows_per_chunk=100, max_buckets=100_000).orderBy("ts").collect()
    assert [r._chunk for r in ordered] == sorted(r._chunk for r in ordered)
