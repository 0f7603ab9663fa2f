"""Multiset difference of two tables, for reconciling actual against expected
results.  Each side is first reduced to one row per distinct row with its copy
count (partial aggregation), so the comparison shuffles distinct rows, not
copies, and a row repeated many times costs one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose copy counts differ: ``side`` is ``actual_only`` (copies
    a - e) or ``expected_only`` (copies e - a).  Nulls equal nulls; identical
    tables give no rows."""
    cols = list(columns) if columns is not None else list(actual.columns)
    a = actual.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    # The expected side's columns are renamed so the join stays unambiguous
    # when both sides derive from the same table.
    e = (
        expected.select(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_e"))
        .select(*[F.col(c).alias(f"_e_{i}") for i, c in enumerate(cols)], "_e")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_e_{i}")) for i, c in enumerate(cols)]
    joined = a.join(e, cond, "full_outer").select(
        *[F.coalesce(F.col(c), F.col(f"_e_{i}")).alias(c) for i, c in enumerate(cols)],
        F.coalesce(F.col("_a"), F.lit(0)).alias("_a"),
        F.coalesce(F.col("_e"), F.lit(0)).alias("_e"),
    )
    diff = F.col("_a") - F.col("_e")
    return joined.where(diff != 0).select(
        *cols,
        F.when(diff > 0, F.lit("actual_only")).otherwise(F.lit("expected_only")).alias("side"),
        F.abs(diff).cast("long").alias("copies"),
    )
