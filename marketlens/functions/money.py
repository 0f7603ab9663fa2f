"""Exact sums of prices.

Summing doubles gives results whose last bits depend on row order, so two
runs, or Spark and another engine, can disagree.  Nearly all prices have at most
three decimals: those are summed as 64-bit counts of thousandths, which is exact
and fast inside generated code.  All other prices are summed as wide decimals
with nine decimals.  The sum turns into a double once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prices with more decimals than this are rounded to it.
SCALE = 9
_SUM = f"decimal(38,{SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_sum(price: Column | str, sign: Column | None = None) -> Column:
    """Aggregate: the exact sum of the prices, each taken with ``sign`` (-1, 0 or 1) if given.

    Null prices and those that are not finite have no part in the sum; a sum
    without any part is null.  A price with sign 0 has no part either.  A price
    of 10**18 or more, which no sum could hold exactly, fails the query.
    """
    p = _col(price)
    thousandths = F.rint(p * F.lit(1000.0))
    small = (F.abs(p) < F.lit(1e9)) & (thousandths / F.lit(1000.0) == p)
    fast = F.when(small, thousandths.cast("long"))
    too_large = (F.abs(p) >= F.lit(1e18)) & (F.abs(p) < F.lit(float("inf")))
    wide = F.when(~small, F.when(too_large, F.raise_error(F.lit("a price of 10^18 or more has no exact sum")))
                  .otherwise(p.try_cast(f"decimal(27,{SCALE})")))
    if sign is not None:
        fast = F.when(sign != 0, fast * sign)
        wide = F.when(sign > 0, wide).when(sign < 0, -wide)
    fast = F.sum(fast).cast("decimal(20,0)") * F.lit(Decimal("0.001"))
    wide = F.sum(wide)
    return F.coalesce(fast + wide, fast, wide).cast(_SUM)


def times(count: Column | str, amount: Column | str) -> Column:
    """``amount``, a price sum, taken ``count`` times; exact."""
    return _col(amount).cast(f"decimal(29,{SCALE})") * _col(count).cast("decimal(8,0)")


def to_amount(amount: Column | str) -> Column:
    """A price sum as the nearest double."""
    return _col(amount).cast("double")
