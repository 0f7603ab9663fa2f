"""Typical prices of products in any period, from stored daily summaries.

A summary is a KLL sketch: it has limited size, answers any quantile within a
known error, and merges.  The prices of a product are read once, on the day they
arrive; months and other periods come from the days' summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of, event_time

#: Size of a sketch: ranks are right to about half a percent, 99 times in 100.
SKETCH_SIZE = 800


def daily_price_summaries(orders: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``product_id, day, prices, summary`` over all statuses, by UTC day.

    Rows without product, price or readable date have no part.
    """
    priced = orders.select("product_id", day_of(event_time("order_date")).alias("day"), "price").where(~F.isnan("price")).dropna()
    return priced.groupBy("product_id", "day").agg(
        F.count(F.lit(1)).alias("prices"), F.kll_sketch_agg_double("price", F.lit(sketch_size)).alias("summary"))


def price_quantiles(summaries: DataFrame, period: Column, quantiles: Sequence[float] = (0.1, 0.5, 0.9), name: str = "month") -> DataFrame:
    """Quantiles ``p10``, ``p50``, ... per product and ``period`` of ``day``, such as its month.

    Filter ``summaries`` by ``day`` for any range of days.
    """
    merged = summaries.groupBy("product_id", period.alias(name)).agg(
        F.sum("prices").alias("prices"), F.kll_merge_agg_double("summary").alias("summary"))
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(float(q))).alias(f"p{round(q * 100)}") for q in quantiles]
    return merged.select("product_id", name, "prices", *values)
