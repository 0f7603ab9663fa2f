"""Per-key ordered operations that stay balanced when one key is hot.

``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in one task.
When one product holds a large share of all orders that task holds that share
of the data.  ``next_in_order`` therefore treats keys with more than
``rows_per_chunk`` rows apart:

1. their rows are sorted into ranges along the key and the whole order, so a
   range holds about ``rows_per_chunk`` rows however the values are spread: a
   burst of sales, or many rows without a time, fill several ranges;
2. the first row of every range is copied, as a sentinel sorting after all
   real rows, into the key's previous range;
3. ``lead`` runs per (range, key); sentinels are dropped afterwards.

The last real row of a range thus sees the first row of the next one, and the
result equals the plain window exactly.  All other keys go through the plain
window.

``running_max_before`` is the same idea for a running maximum over one global
order (no key): a window without ``partitionBy`` would run in a single task,
so rows are cut into ``balanced_chunks`` -- ranges of equal row count, not of
equal time, so a burst is spread over many chunks -- each chunk computes its
own running maximum and the maxima of all earlier chunks are carried in from
a small table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import run_folder

DEFAULT_ROWS_PER_CHUNK = 1_000_000
DEFAULT_MAX_HOT_KEYS = 100_000
DEFAULT_MAX_BUCKETS = 200_000

_CHUNK = "_chunk"
_SENTINEL = "_sentinel"


def next_in_order(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_cols: Sequence[str],
    value_col: str,
    out_col: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Adds ``out_col``: ``value_col`` of the next row of the same ``key`` when
    rows are ordered by ``time_col`` then ``tie_cols``, ascending, nulls first
    (null for each key's last row).  Rows with a null key form one group.

    Counting the keys runs at once.  A key is hot above ``rows_per_chunk`` rows
    and above total rows / ``max_hot_keys``, so at most ``max_hot_keys`` keys
    are hot and their list can be broadcast.
    """
    order = [F.col(c).asc_nulls_first() for c in (time_col, *tie_cols)]
    following = F.lead(value_col)
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    large = F.when(F.col("_n") > rows_per_chunk, F.col("_n"))
    total, in_large = counts.agg(F.sum("_n"), F.sum(large)).first()
    plain = Window.partitionBy(key).orderBy(*order)
    if not in_large:
        return df.withColumn(out_col, following.over(plain))

    threshold = max(rows_per_chunk, math.ceil(total / max_hot_keys))
    hot = F.broadcast(counts.where(F.col("_n") > threshold).select("_key"))
    is_hot = F.col(key).eqNullSafe(F.col("_key"))
    usual = df.join(hot, is_hot, "left_anti").withColumn(out_col, following.over(plain))
    ranged = hot_ranges(df.join(hot, is_hot, "left_semi"), [F.col(key).asc_nulls_first(), *order],
                        math.ceil(in_large / rows_per_chunk))

    place = F.struct(time_col, *tie_cols)
    heads = ranged.groupBy(key, _CHUNK).agg(F.min_by(F.col(value_col), place).alias("_head"))
    sentinels = (
        heads.withColumn("_prev", F.lag(_CHUNK).over(Window.partitionBy(key).orderBy(_CHUNK)))
        .where(F.col("_prev").isNotNull())
        .select(F.col(key), F.col("_prev").alias(_CHUNK), F.col("_head").alias(value_col))
    )
    padded = ranged.withColumn(_SENTINEL, F.lit(False)).unionByName(
        sentinels.withColumn(_SENTINEL, F.lit(True)), allowMissingColumns=True
    )
    within = Window.partitionBy(_CHUNK, key).orderBy(F.col(_SENTINEL).asc(), *order)
    bridged = padded.withColumn(out_col, following.over(within)).where(~F.col(_SENTINEL)).drop(_SENTINEL, _CHUNK)
    return usual.unionByName(bridged)


def hot_ranges(rows: DataFrame, order: Sequence[Column], ranges: int) -> DataFrame:
    """``rows`` with ``_chunk``: their range, of ``ranges`` about equal ones along ``order``.

    Written to a folder of this run, since the range of a row must not change
    between the passes over it.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "ranges")
    rows.repartitionByRange(ranges, *order).withColumn(_CHUNK, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def balanced_chunks(
    df: DataFrame,
    time_col: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
) -> DataFrame:
    """Adds ``_chunk``: consecutive ranges of ``time_col`` (a non-null long)
    holding about ``rows_per_chunk`` rows each, however unevenly the values
    are spread in time.

    The range of ``time_col`` is cut into at most ``max_buckets`` equal
    buckets; their row counts (a partial aggregation) are accumulated in
    bucket order -- one small window over at most ``max_buckets`` rows -- and
    a new chunk starts whenever the count before a bucket passes another
    multiple of ``rows_per_chunk``.  The bucket-to-chunk table has at most
    ``max_buckets`` rows, a proven bound, and is broadcast.  Only a single
    bucket holding more than ``rows_per_chunk`` rows makes a larger chunk.
    """
    t = F.col(time_col)
    # One scalar subquery for both bounds (identical subqueries are computed once).
    bounds = df.agg(F.struct(F.min(t).alias("lo"), F.max(t).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    bucket = F.floor(
        (t - lo).cast("double") * F.lit(float(max_buckets)) / (hi - lo + F.lit(1)).cast("double")
    ).cast("long")
    counts = df.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(
        F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    mapping = counts.select("_bucket", F.floor(before / F.lit(rows_per_chunk)).cast("long").alias(_CHUNK))
    return df.withColumn("_bucket", bucket).join(F.broadcast(mapping), "_bucket", "left").drop("_bucket")


def running_max_before(
    df: DataFrame,
    order_cols: Sequence[str],
    time_col: str,
    value_col: str,
    out_col: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows strictly earlier
    in the global order ``order_cols`` (ascending; null when there is none).

    ``time_col`` is a non-null long that leads ``order_cols``.  Rows are cut
    into ``balanced_chunks``; each chunk computes its running maximum in its
    own task, and the maxima of all earlier chunks (one row per chunk, at most
    ``max_buckets`` rows, so broadcast) are carried in.
    """
    chunked = balanced_chunks(df, time_col, rows_per_chunk, max_buckets)
    before = Window.partitionBy(_CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_within", F.max(value_col).over(before))
    earlier = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        chunked.groupBy(_CHUNK)
        .agg(F.max(value_col).alias("_cmax"))
        .withColumn("_carry", F.max("_cmax").over(earlier))
        .select(_CHUNK, "_carry")
    )
    return (
        within.join(F.broadcast(carry), _CHUNK, "left")
        .withColumn(out_col, F.greatest(F.col("_within"), F.col("_carry")))
        .drop(_CHUNK, "_within", "_carry")
    )
