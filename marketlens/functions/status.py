"""Classify an order status as a sale, a reversal or neither."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values that count as a sale and as a reversal of one.  Comparison is
# exact text: 'created' or 'Created ' are neither.
DEFAULT_SALES: tuple[str, ...] = ("Created",)
DEFAULT_REVERSALS: tuple[str, ...] = ("Cancelled", "Returned")


def sale_sign(
    status: Column | str,
    sales: Sequence[str] = DEFAULT_SALES,
    reversals: Sequence[str] = DEFAULT_REVERSALS,
) -> Column:
    """1 for a sale, -1 for a reversal, 0 for anything else (null included)."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isin(list(sales)), F.lit(1))
        .when(s.isin(list(reversals)), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )
