"""Mine hard negatives: rows of another label that score nearly as high as true matches.

Every row keeps its angles to a few reference directions.  For two vectors, the
difference and the sum of their angles to the same direction bound the angle
between them, hence their cosine; times their lengths, this bounds their score.
The bounds are widened by more than rounding can move them, and only windows of
rows whose bounds overlap the wanted scores are scored, in whole numbers.

Rows with the same nearest direction form a cell.  The same bounds decide which
cells an anchor is sent to, so its cost depends on how many rows could match.
Cells and anchors are dealt out in parts of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a cell, and anchors, that one task holds at a time; rows scored at once.
PART_ROWS = 20_000
PART_ANCHORS = 20_000
WINDOW_ROWS = 256
#: Directions that every row stores its angle to, and rows that the directions are drawn from.
STORED_ANGLES = 8
SAMPLE_ROWS = 4_096
MOST_CELLS = 256
#: Angles are right to well within this.
ANGLE_SLACK = 1e-6

_LOW, _HIGH = -(2**62), 2**62
_PLACED = "vec_id long, label int, vector array<double>, length int, cell int, norm double, angles array<double>"
_FOUND = "anchor_id long, wanted int, vec_id long, score long"


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit directions; a right angle for vectors of length 0, whose scores are 0."""
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1.0)[:, None], -1, 1))


def choose_directions(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` unit directions, each the sample row farthest in angle from those before."""
    norms = np.linalg.norm(sample, axis=1)
    sample = sample[norms > 0] / norms[norms > 0][:, None]
    if not len(sample):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < n and nearest.min() < 1 - 1e-9:
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def score_bounds(anchor_norms: np.ndarray, anchor_angles: np.ndarray, norm_low: np.ndarray, norm_high: np.ndarray,
                 angle_low: np.ndarray, angle_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any row of each window.

    A window's rows have norms and angles (to each direction) within the given limits.
    """
    shape = len(anchor_norms), len(norm_low)
    nearest, farthest = np.zeros(shape), np.full(shape, np.pi)
    for k in range(anchor_angles.shape[1]):
        a, low, high = anchor_angles[:, k:k + 1], angle_low[:, k], angle_high[:, k]
        nearest = np.maximum(nearest, np.maximum(a - high, low - a))
        # The sum of the angles bounds from above; past a half turn the way round the other side is shorter.
        farthest = np.minimum(farthest, np.minimum(a + high, 2 * np.pi - a - low))
    top, bottom = np.cos(np.maximum(nearest - ANGLE_SLACK, 0)), np.cos(np.minimum(farthest + ANGLE_SLACK, np.pi))
    norms = anchor_norms[:, None]
    highest = np.where(top > 0, norms * norm_high, norms * norm_low) * top
    lowest = np.where(bottom > 0, norms * norm_low, norms * norm_high) * bottom
    return lowest - 1 - 1e-9 * np.abs(lowest), highest + 1 + 1e-9 * np.abs(highest)


def _limits(angles: np.ndarray, norms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    return (np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts),
            np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts))


def _best(key: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The places of each key's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, key))
    sorted_key = key[order]
    new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]) if len(key) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return order[np.arange(len(key)) - first < k]


def search_part(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """For each anchor and each of its wanted score ranges, the ``k`` highest scores among ``rows`` inside it."""
    columns = ["anchor_id", "wanted", "vec_id", "score"]
    if not len(anchors) or not len(rows):
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
    low, high = np.stack(anchors["low"]).astype(float), np.stack(anchors["high"]).astype(float)
    asked, asked_label, asked_id = np.stack(anchors["vector"]), anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
    angles = np.stack(rows["angles"])
    order = np.lexsort(tuple(angles.T[::-1]))
    angles, held = angles[order], np.stack(rows["vector"])[order]
    label, ids, norms = (rows[c].to_numpy()[order] for c in ("label", "vec_id", "norm"))
    starts = np.arange(0, len(rows), WINDOW_ROWS)
    least, greatest = score_bounds(anchors["norm"].to_numpy(), np.stack(anchors["angles"]), *_limits(angles, norms, starts))
    ranges = low.shape[1]
    worst = np.where(low <= high, low, np.inf)  # a range's k-th score so far; no score enters below it
    key, found_id, found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for w in np.argsort(-greatest.max(0), kind="stable"):
        here = slice(starts[w], starts[w] + WINDOW_ROWS)
        overlaps = (greatest[:, w, None] >= worst) & (least[:, w, None] <= high)
        active = np.flatnonzero(overlaps.any(1))
        if not len(active):
            continue
        score = asked[active] @ held[here].T
        fits = ((asked_label[active, None] == label[here]) == same_label) & (asked_id[active, None] != ids[here])
        for j in range(ranges):
            inside = np.where(fits & (score <= high[active, j, None]), score, -np.inf)
            if inside.shape[1] >= k:
                worst[active, j] = np.maximum(worst[active, j], np.partition(inside, -k, axis=1)[:, -k])
            i, at = np.nonzero((inside >= worst[active, j, None]) & (inside > -np.inf))
            new = active[i] * ranges + j
            key, found_id = np.concatenate([key, new]), np.concatenate([found_id, ids[here][at]])
            found = np.concatenate([found, inside[i, at]])
        keep = _best(key, found_id, found, k)
        key, found_id, found = key[keep], found_id[keep], found[keep]
        names, first, held_now = np.unique(key, return_index=True, return_counts=True)
        full = held_now == k
        flat = worst.reshape(-1)
        flat[names[full]] = np.maximum(flat[names[full]], found[first[full] + k - 1])
    return pd.DataFrame({"anchor_id": asked_id[key // ranges], "wanted": key % ranges, "vec_id": found_id, "score": found.astype(np.int64)})


class Cells:
    """The rows by nearest direction, with each cell's limits."""

    def __init__(self, vectors: DataFrame):
        self.spark = vectors.sparkSession
        rows = vectors.where(F.col("vector").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
            F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("length"))
        n = rows.count()
        order = F.xxhash64("vec_id", F.lit(1))
        drawn = rows.where(order / 2.0**64 + 0.5 <= min(1.0, 4 * SAMPLE_ROWS / max(1, n))).orderBy(order, "vec_id").limit(SAMPLE_ROWS)
        sample = drawn.select("vector", "length").toPandas()
        cells = min(MOST_CELLS, max(STORED_ANGLES, n // PART_ROWS * 4))
        self.directions = {int(length): choose_directions(np.stack(part["vector"]), cells)
                           for length, part in sample.groupby("length") if length}
        directions = self.directions

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, part in batch.groupby("length"):
                    held = np.stack(part["vector"]).astype(float).reshape(len(part), length)
                    # Lengths that the sample missed are rare; one direction serves them.
                    to = directions.get(length, np.eye(1, max(1, length))[:, :length])
                    norms = np.linalg.norm(held, axis=1)
                    angles = _angles(held, norms, to)
                    stored = np.pad(angles[:, :STORED_ANGLES], ((0, 0), (0, max(0, STORED_ANGLES - angles.shape[1]))),
                                    constant_values=np.pi / 2)  # a right angle to both bounds nothing
                    yield part.assign(cell=np.argmin(angles, 1), norm=norms, angles=list(stored))

        self.rows = rows.mapInPandas(place, _PLACED).checkpoint()
        low, high = ([f(F.col("angles")[k]) for k in range(STORED_ANGLES)] for f in (F.min, F.max))
        self.limits = self.rows.groupBy("length", "cell").agg(
            F.count(F.lit(1)).alias("n"), F.min("norm").alias("norm_low"), F.max("norm").alias("norm_high"),
            F.array(*low).alias("angle_low"), F.array(*high).alias("angle_high")).toPandas()

    def search(self, anchors: DataFrame, same_label: bool, k: int, home: bool | None = None) -> DataFrame:
        """``anchor_id, wanted, vec_id, score``: for each range of ``low`` and ``high``, the ``k`` highest scores inside it.

        With ``home`` only the anchors' own cells are searched, or, if false, only the others.
        """
        cells = {length: part.reset_index(drop=True) for length, part in self.limits.groupby("length")}

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, part in batch.groupby("length"):
                    to = cells[length]
                    least, greatest = score_bounds(part["norm"].to_numpy(), np.stack(part["angles"]), to["norm_low"].to_numpy(),
                                                   to["norm_high"].to_numpy(), np.stack(to["angle_low"]), np.stack(to["angle_high"]))
                    low, high = np.stack(part["low"]), np.stack(part["high"])
                    able = ((greatest[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None]) & (low <= high)[:, None]).any(2)
                    if home is not None:
                        able &= (part["cell"].to_numpy()[:, None] == to["cell"].to_numpy()) == home
                    i, at = np.nonzero(able)
                    parts = -(-to["n"].to_numpy()[at] // PART_ROWS)
                    i, at = np.repeat(i, parts), np.repeat(at, parts)
                    number = np.arange(len(i)) - np.repeat(np.cumsum(parts) - parts, parts)
                    yield part.iloc[i].assign(cell=to["cell"].to_numpy()[at], part=number)

        parts = self.spark.createDataFrame(self.limits[["length", "cell"]].assign(parts=-(-self.limits["n"] // PART_ROWS)),
                                           "length int, cell int, parts long") if len(self.limits) else None
        if parts is None:
            return self.spark.createDataFrame([], _FOUND + ", rank int")
        blocks = max(1, -(-anchors.count() // PART_ANCHORS))
        schema = _PLACED + ", low array<long>, high array<long>"
        sent = anchors.mapInPandas(send, schema + ", part long").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        keys = ["length", "cell", "part", "block"]
        rows = self.rows.join(F.broadcast(parts), ["length", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        if blocks > 1:
            # Rows go only to the blocks of anchors that can reach them.
            reached = sent.select(*[F.col(c).alias(f"to_{c}") for c in keys]).distinct()
            rows = rows.join(reached, [F.col(c) == F.col(f"to_{c}") for c in keys[:3]]).withColumnRenamed("to_block", "block")
        else:
            rows = rows.withColumn("block", F.lit(0).cast("long"))

        def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            return search_part(asked, held, same_label, k)

        found = sent.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, _FOUND)
        return best_of(found, k)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each anchor and range, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _hundredths(x: Column) -> Column:
    """Whole ``x / 100``, rounded down."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has unique ``vec_id``, ``label`` and whole-numbered ``vector``;
    rows where one of the last two is null take no part, other columns are
    ignored, and vectors of different length never meet.  An anchor's positives
    are the ``n_positives`` other rows of its label with the highest inner
    products.  For each, the ``n_negatives`` highest rows of other labels
    between ``least_percent`` and ``most_percent`` of the positive's score are
    returned; ties go to the smaller ``vec_id``.  A positive without such rows,
    as any with a negative score, gives none.  Products are exact below 2^52.
    """
    cells = Cells(vectors)
    anchors = cells.rows.where(is_anchor)
    lowest, highest = (F.array(F.lit(x).cast("long")) for x in (_LOW, _HIGH))
    # The anchor's own cell sets the score that rows elsewhere must reach.
    near = cells.search(anchors.withColumn("low", lowest).withColumn("high", highest), True, n_positives, home=True).checkpoint()
    reached = near.where(F.col("rank") == n_positives).select(F.col("anchor_id").alias("vec_id"), F.array("score").alias("low"))
    others = anchors.join(reached, "vec_id", "left").withColumn("low", F.coalesce("low", lowest)).withColumn("high", highest)
    others = others.select(*anchors.columns, "low", "high")
    positives = best_of(near.drop("rank").unionByName(cells.search(others, True, n_positives, home=False).drop("rank")), n_positives).checkpoint()

    score = F.col("score")
    ranges = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    # Whole numbers n with least * p <= 100 n <= most * p; unused places hold an empty range.
    places = F.sequence(F.lit(0), F.lit(n_positives - 1))
    low = F.transform(places, lambda j: F.coalesce(-_hundredths(-F.get("p.score", j) * least_percent), F.lit(1)))
    high = F.transform(places, lambda j: F.coalesce(_hundredths(F.get("p.score", j) * most_percent), F.lit(0)))
    asked = anchors.join(ranges, "vec_id").select(*anchors.columns, low.alias("low"), high.alias("high"))
    negatives = cells.search(asked, False, n_negatives)
    return negatives.select("anchor_id", (F.col("wanted") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), score.alias("negative_score")).join(
        positives.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"), score.alias("positive_score")),
        ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
