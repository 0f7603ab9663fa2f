"""Mix sources to target weights.

Every source has a weight and may be repeated at most ``max_epochs`` times.
Capped water-filling shares the corpus size by weight, stops sources at their
cap and reshares the excess until none is above it.  A source's target is then
taken as whole repetitions of all its documents plus one more copy of a seeded
sample of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each source's documents fall into this many equal parts by seeded hash, so
#: that only one part of a source ever needs sorting.
SAMPLE_PARTS = 4096
#: Sources whose plan every worker may hold, and copies of the plan of each beyond that.
BROADCAST_SOURCES = 100_000
PLAN_COPIES = 16


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """One row per source: ``source, source_size, target, whole`` and the sample's end.

    ``sized`` has ``doc_id, source, size``.  Sources in code point order, null
    last, take the weights in turn.  ``whole`` is the number of copies that
    every document gets; documents whose place in the seeded order is at most
    ``last`` get one more.  A source without words has target 0.
    """
    sized = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sources = _in_order(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    turn = F.pmod(F.col("position"), F.lit(len(weights))).cast("int")
    sources = sources.select("source", "source_size",
                             F.array(*[F.lit(float(w)) for w in weights])[turn].alias("weight"),
                             (F.col("source_size") * float(max_epochs)).alias("cap")).checkpoint()
    target = F.least(F.col("cap"), F.col("weight") * F.lit(_water_level(sources)))
    whole = F.floor(F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0))
    plan = sources.select("source", "source_size", target.alias("target"), whole.alias("whole"),
                          (target - whole * F.col("source_size")).alias("rest"))
    return _with_sample_end(sized, plan, seed)


def copies(plan_last: Column, plan_whole: Column, doc_id: Column, seed: int = 17) -> Column:
    """How often the mix takes a document, beside its source's plan."""
    return plan_whole + F.coalesce((_place(doc_id, seed) <= plan_last).cast("long"), F.lit(0).cast("long"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """``docs`` with ``size, source_size, target`` and ``copies`` of each row's document.

    ``docs`` needs ``doc_id`` and ``source``; a null ``source`` is a source of
    its own.  Existing columns of the added names are replaced.  Rows that
    repeat a ``doc_id`` within a source are taken equally often.  Nothing is
    dropped: a row may have 0 copies.  Equal input and seed give equal output.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    row = docs.select(F.struct(*kept).alias("row"), size.alias("size"))
    sized = row.select("row.doc_id", "row.source", "size").checkpoint()
    plan = mixing_plan(sized, weights, max_epochs, seed).withColumnRenamed("source", "planned")
    taken = copies(F.col("last"), F.col("whole"), F.col("row.doc_id"), seed)
    if sized.select("source").distinct().count() <= BROADCAST_SOURCES:
        plan, part = F.broadcast(plan), F.lit(True)
    else:
        # A source may hold a large share of the rows; they are dealt over copies of its plan.
        plan = plan.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(PLAN_COPIES - 1))))
        part = F.pmod(F.xxhash64("row.doc_id"), F.lit(PLAN_COPIES)) == F.col("copy")
    return (row.join(plan, F.col("row.source").eqNullSafe(F.col("planned")) & part)
            .select("row.*", "size", "source_size", "target", taken.alias("copies")))


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in its source's seeded order."""
    return F.struct(F.xxhash64(doc_id, F.lit(seed)).alias("hash"), doc_id.cast("string").alias("id"))


def _in_order(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in code point order, null last, over sorted ranges."""
    null_last = F.col("source").isNull()
    ranged = (sources.repartitionByRange(null_last, "source")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(null_last, "source"))
    return (ranged.withColumn("within", within).join(starts, "range")
            .select("source", "source_size", (F.col("start") + F.col("within") - 1).alias("position")))


def _water_level(sources: DataFrame) -> float:
    """Words per unit of weight, once the sources above their cap stand at it."""
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, n_capped = 0.0, -1
    left, held = float(total or 0), 0
    while free and held != n_capped:
        n_capped, level = held, left / free
        capped = F.col("cap") <= F.col("weight") * F.lit(level)
        used, free, held = sources.agg(
            F.coalesce(F.sum(F.when(capped, F.col("cap"))), F.lit(0.0)),
            F.sum(F.when(~capped, F.col("weight"))),
            F.count(F.when(capped, 1))).first()
        left = float(total or 0) - used
    return level


def _with_sample_end(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Find where each source's sampled documents end, so that their words come nearest to ``rest``."""
    sized = sized.withColumn("place", _place(F.col("doc_id"), seed))
    part = F.floor((F.col("place.hash") / 2.0**64 + 0.5) * SAMPLE_PARTS)
    parts = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size"))
    upto = F.sum("part_size").over(Window.partitionBy("source").orderBy("part"))
    cut = (parts.withColumn("upto", upto).withColumnRenamed("source", "of")
           .join(plan.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
           .where((F.col("rest") > 0) & (F.col("upto") - F.col("part_size") < F.col("rest")))
           .groupBy("source").agg(F.max(F.struct("part", (F.col("rest") - F.col("upto") + F.col("part_size")).alias("need"))).alias("cut"))
           .select(F.col("source").alias("of"), "cut.part", "cut.need"))
    words = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    nearest = F.col("words") - F.col("size") / 2 <= F.col("need")
    last = (sized.withColumn("in_part", part)
            .join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_part") == F.col("part")))
            .withColumn("words", words)
            .groupBy("source", "part")
            .agg(F.max(F.when(nearest, F.col("place"))).alias("found"))
            # With no document of this part, the sample ends with the part before it.
            .select(F.col("source").alias("of"), F.coalesce("found", F.struct(
                F.floor((F.col("part") / SAMPLE_PARTS - 0.5) * 2.0**64).cast("long").alias("hash"),
                F.lit("").alias("id"))).alias("last")))
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "last")
