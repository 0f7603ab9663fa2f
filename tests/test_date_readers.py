"""The three order_date readers accept exactly their grammar, whatever the
session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import event_time_millis, order_day, parse_order_time, window_end_millis

CASES = [
    # text, cast reader (UTC iso), day reader, zoned millis
    ("2022-03-01T00:30:00.000+03:00", "2022-02-28T21:30:00", "2022-02-28", 1646083800000),
    ("2022-03-01T00:30:00+03:00", "2022-02-28T21:30:00", None, 1646083800000),
    ("2022-03-01T00:30:00.123456789Z", "2022-03-01T00:30:00.123456", None, 1646094600123),
    ("2022-03-01T00:30+03:00", None, None, 1646083800000),
    ("2022-03-01T00:30:00+03:00[Europe/Istanbul]", None, None, 1646083800000),
    ("2022-03-01T00:30:00", "2022-03-01T00:30:00", None, None),
    ("2022-03-01 00:30:00", "2022-03-01T00:30:00", None, None),
    ("2022-03-01", "2022-03-01T00:00:00", None, None),
    ("2022-03-01T00:30:00.41+03:00", "2022-02-28T21:30:00.410000", None, 1646083800410),
    ("2023-02-30T10:00:00.000+03:00", None, None, None),
    ("31/12/2023 14:05", None, None, None),
    ("N/A", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_readers(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
        got = df.select(
            "s",
            F.date_format(F.to_utc_timestamp(parse_order_time("s"), zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("cast"),
            order_day("s").alias("day"),
            event_time_millis("s").alias("ms"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    by_text = {r.s: r for r in got}
    for text, cast, day, ms in CASES:
        r = by_text[text]
        want_cast = None if cast is None else dt.datetime.fromisoformat(cast).strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert r.cast == want_cast, text
        assert (r.day.isoformat() if r.day else None) == day, text
        assert r.ms == ms, text


def test_day_in_another_zone(spark):
    df = spark.createDataFrame([("2022-03-01T00:30:00.000+03:00",)], "s string")
    r = df.select(order_day("s").alias("utc"), order_day("s", "Europe/Istanbul").alias("ist")).collect()[0]
    assert (r.utc.isoformat(), r.ist.isoformat()) == ("2022-02-28", "2022-03-01")


def test_window_end_is_exclusive(spark):
    df = spark.createDataFrame([(0,), (299_999,), (300_000,), (1_609_448_499_000,)], "ms long")
    got = [r.e for r in df.select(window_end_millis("ms").alias("e")).collect()]
    assert got == [300_000, 300_000, 600_000, 1_609_448_700_000]


def test_a_final_newline_is_not_part_of_a_date(spark):
    from marketlens.functions.dates import event_time, order_day, parse_order_time

    df = spark.createDataFrame([("2024-03-05T10:00:00.000Z\n",)], "t string")
    assert tuple(df.select(parse_order_time("t"), order_day("t"), event_time("t")).first()) == (None, None, None)
