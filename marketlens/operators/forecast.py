"""Daily sales of each product in the days to come, from its order history.

A product's demand is forecast from its mean daily sales over a few periods
before the first forecast day: short ones follow changes, long ones even out
chance.  How much each period counts is learned from the history itself, by
forecasting past spans of the same length whose sales are known.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of, event_time
from marketlens.functions.status import DEFAULT_SALES
from marketlens.session import run_folder

#: Days before the forecast whose mean sales are compared; whole weeks, so that weekdays weigh alike.
PERIODS = (28, 91, 364)
#: Past spans that are forecast to learn how much each period counts.
TRIALS = 6


def daily_sales(orders: DataFrame, sales: Sequence[str] = DEFAULT_SALES) -> DataFrame:
    """Number of sales rows (``sold``) per product and UTC day, for days with any."""
    sold = orders.where(F.col("status").isin(*sales) & F.col("product_id").isNotNull())
    return (sold.select("product_id", day_of(event_time("order_date")).alias("day")).where(F.col("day").isNotNull())
            .groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("sold")))


def _mean_sales(start: date, end: date) -> Column:
    """A product's mean daily sales from ``start`` up to, but without, ``end``."""
    inside = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))
    return F.coalesce(F.sum(F.when(inside, F.col("sold"))), F.lit(0)) / F.lit(float((end - start).days))


def _weights(products: np.ndarray, target: np.ndarray) -> list[float]:
    """Weights of at least 0 with the least squared error, from the sums of products of the periods' means."""
    best, least = [1.0] + [0.0] * (len(target) - 1), 0.0
    for size in range(1, len(target) + 1):
        for chosen in map(list, combinations(range(len(target)), size)):
            part = np.linalg.lstsq(products[np.ix_(chosen, chosen)], target[chosen], rcond=1e-9)[0]
            error = part @ products[np.ix_(chosen, chosen)] @ part - 2 * part @ target[chosen]
            if (part >= 0).all() and error < least:
                best, least = [0.0] * len(target), error
                for i, w in zip(chosen, part):
                    best[i] = float(w)
    return best


def _weekday_factors(sold: Sequence[float]) -> list[float]:
    """Sales of each weekday against the average day, drawn towards 1 by what chance alone would explain."""
    mean = sum(sold) / 7
    if not mean:
        return [1.0] * 7
    spread = sum((n - mean) ** 2 for n in sold) / mean
    certain = max(0.0, 1 - 6 / spread) if spread else 0.0
    return [1 + certain * (n / mean - 1) for n in sold]


def forecast_product_demand(orders: DataFrame, first_day: date, days: int = 28, sales: Sequence[str] = DEFAULT_SALES) -> DataFrame:
    """``expected_orders`` per product and day, for ``days`` days from ``first_day``.

    Every product with a sale before ``first_day`` has a row for each day;
    later sales are not looked at.  The orders are read once and shrink to one
    row per product, which is stored under the shared checkpoint folder; the
    driver sees only sums over all products.
    """
    spark = orders.sparkSession
    history = daily_sales(orders, sales).where(F.col("day") < F.lit(first_day))
    spans = [first_day - timedelta(days=days * k) for k in range(TRIALS + 1)]
    means = [_mean_sales(start - timedelta(days=p), start).alias(f"mean_{k}_{p}") for k, start in enumerate(spans) for p in PERIODS]
    actual = [_mean_sales(start, start + timedelta(days=days)).alias(f"actual_{k}") for k, start in enumerate(spans) if k]
    year = F.col("day") >= F.lit(first_day - timedelta(days=364))
    weekdays = [F.sum(F.when(year & (F.weekday("day") == w), F.col("sold"))).alias(f"weekday_{w}") for w in range(7)]
    path = run_folder(spark, "demand-history")
    history.groupBy("product_id").agg(F.min("day").alias("since"), *means, *actual, *weekdays).write.parquet(path)
    products = spark.read.parquet(path)

    since = products.agg(F.min("since")).first()[0] or first_day

    def mean(k: int, period: int) -> Column:
        """Mean daily sales before span ``k``, over the part of the period that the history covers."""
        known = min(period, max((spans[k] - since).days, 1))
        return F.col(f"mean_{k}_{period}") * F.lit(period / known)

    trials = [k for k in range(1, TRIALS + 1) if spans[k] > since]
    n, cells = len(PERIODS), []
    for i, p in enumerate(PERIODS):
        cells += [sum((mean(k, p) * mean(k, q) for k in trials), F.lit(0.0)) for q in PERIODS]
        cells.append(sum((mean(k, p) * F.col(f"actual_{k}") for k in trials), F.lit(0.0)))
    sums = products.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in cells], *[F.coalesce(F.sum(f"weekday_{w}"), F.lit(0)) for w in range(7)]).first()
    table = np.array(sums[:n * (n + 1)], dtype=float).reshape(n, n + 1)
    weights, factors = _weights(table[:, :n], table[:, n]), _weekday_factors(sums[n * (n + 1):])

    level = sum((F.lit(w) * mean(0, p) for w, p in zip(weights, PERIODS)), F.lit(0.0))
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))).alias("day")
    factor = F.element_at(F.array(*[F.lit(f) for f in factors]), F.weekday("day") + 1)
    return products.select("product_id", level.alias("level"), ahead).select("product_id", "day", (F.col("level") * factor).alias("expected_orders"))


def forecast_errors(forecast: DataFrame, orders: DataFrame, sales: Sequence[str] = DEFAULT_SALES) -> DataFrame:
    """Per forecast day whose sales are known: expected and actual orders, and the sum of squared differences.

    Days are known up to the latest day with a sale; a product without a sale on such a day sold 0.
    """
    actual = daily_sales(orders, sales)
    last = actual.agg(F.max("day").alias("last_day"))
    both = forecast.join(F.broadcast(last), F.col("day") <= F.col("last_day")).join(actual, ["product_id", "day"], "left")
    sold = F.coalesce("sold", F.lit(0))
    return both.groupBy("day").agg(
        F.count(F.lit(1)).alias("products"), F.sum("expected_orders").alias("expected_orders"), F.sum(sold).alias("actual_orders"),
        F.sum((F.col("expected_orders") - sold) ** 2).alias("squared_error"))
