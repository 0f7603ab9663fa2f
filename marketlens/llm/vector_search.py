"""Exact top-k search by inner product with a paged M-tree.

The vectors lie in pages of a tree: every page has a routing vector, a covering
radius and its members' distances to the routing vector; every page but the
root's children also keeps its own distance to the parent's routing vector.
A search visits the pages with the smallest possible distance first.  The
triangle inequality over the stored distances rules out pages, and members of
visited pages, before their distances are computed.

Inner products become distances by one more coordinate that gives all indexed
vectors the same length: the largest product is then the nearest vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one subtree and queries in one block: what one task holds at a time.
SUBTREE_VECTORS = 20_000
BLOCK_QUERIES = 2_000
PAGE_VECTORS = 256


def whole_components(embedding: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of every component; null for vectors that are null, empty or not finite."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(embedding) > 0) & usable, F.transform(wide, lambda x: F.floor(x * scale)))


class Page:
    """A node of the tree: a routing vector over members or over further pages."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, route: np.ndarray, to_parent: float):
        self.route, self.to_parent = route, to_parent
        distance = np.linalg.norm(vectors - route, axis=1)
        self.radius = distance.max()
        self.pages: list[Page] = []
        if len(ids) > PAGE_VECTORS and self.radius > 0:
            # Routing vectors of the next level: spread evenly over the distances to this one.
            fan = min(16, -(-len(ids) // PAGE_VECTORS) * 2)
            routes = vectors[np.argsort(distance, kind="stable")[np.linspace(0, len(ids) - 1, fan).astype(int)]]
            near = np.argmin((routes**2).sum(1) - 2 * vectors @ routes.T, axis=1)
            parts = [np.flatnonzero(near == k) for k in range(fan)]
            if max(map(len, parts)) < len(ids):
                self.pages = [Page(vectors[p], ids[p], routes[k], float(np.linalg.norm(routes[k] - route)))
                              for k, p in enumerate(parts) if len(p)]
        if not self.pages:
            order = np.argsort(distance, kind="stable")
            self.vectors, self.ids, self.distance = vectors[order], ids[order], distance[order]


def search(root: Page, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the k nearest members for each query, ties to the smaller id."""
    n = len(queries)
    ids, squared = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), np.inf)
    slack = 1e-6 * (1 + np.abs(queries).max(initial=0))
    lengths = (queries**2).sum(1)

    def to(route: np.ndarray, active: np.ndarray) -> np.ndarray:
        return np.linalg.norm(queries[active] - route, axis=1)

    everyone = np.arange(n)
    waiting = [(0.0, 0, root, everyone, to(root.route, everyone))]
    pushed = 0
    while waiting:
        _, _, page, active, distance = heapq.heappop(waiting)
        worst = np.sqrt(squared[active, -1])
        near = distance - page.radius <= worst + slack
        active, distance, worst = active[near], distance[near], worst[near]
        if not len(active):
            continue
        for child in page.pages:
            # |d(query, page) - d(child, page)| bounds the distance to the child before it is computed.
            able = np.abs(distance - child.to_parent) - child.radius <= worst + slack
            if able.any():
                reach = to(child.route, active[able])
                pushed += 1
                heapq.heappush(waiting, (float((reach - child.radius).min()), pushed, child, active[able], reach))
        if page.pages:
            continue
        low = np.searchsorted(page.distance, (distance - worst - slack).min())
        high = np.searchsorted(page.distance, (distance + worst + slack).max(), "right")
        members, vectors = page.ids[low:high], page.vectors[low:high]
        found = lengths[active, None] + (vectors**2).sum(1) - 2 * queries[active] @ vectors.T
        found = np.where(members == query_ids[active, None], np.inf, np.rint(found))
        found = np.concatenate([squared[active], found], 1)
        names = np.concatenate([ids[active], np.broadcast_to(members, (len(active), len(members)))], 1)
        best = np.lexsort((names, found), axis=1)[:, :k]
        squared[active], ids[active] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
    return ids, squared


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has unique ``vec_id`` and whole-numbered ``vector``; rows with a
    null vector take no part, and vectors of different length never meet.  A
    query's own row is no candidate.  Ties go to the smaller ``vec_id``; a query
    with fewer candidates returns them all.  Products are exact below 2^52.
    """
    rows = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector", is_query.alias("is_query")).checkpoint()
    size = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    n, n_queries, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1)), F.coalesce(F.max(size), F.lit(0))).first()
    subtrees, blocks = max(1, -(-n // SUBTREE_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    length = F.size("vector").alias("length")

    def dealt(part: str, parts: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(part), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    members = rows.select("vec_id", "vector", length, *dealt("subtree", subtrees, "block", blocks))
    queries = rows.where("is_query").select("vec_id", "vector", length, *dealt("block", blocks, "subtree", subtrees))
    limit = float(longest)

    def search_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        held_vectors, asked_vectors = np.stack(held["vector"]).astype(float), np.stack(asked["vector"]).astype(float)
        lift = np.sqrt(limit - (held_vectors**2).sum(1))
        tree = np.column_stack([held_vectors, lift])
        ids, squared = search(Page(tree, held["vec_id"].to_numpy(), tree.mean(0), 0.0),
                              np.column_stack([asked_vectors, np.zeros(len(asked))]), asked["vec_id"].to_numpy(), k)
        found = np.isfinite(squared)
        score = np.rint(((asked_vectors**2).sum(1)[:, None] + limit - squared) / 2)
        return pd.DataFrame({"query_id": np.repeat(asked["vec_id"].to_numpy(), found.sum(1)), "vec_id": ids[found],
                             "score": score[found].astype(np.int64)})

    keys = ["length", "subtree", "block"]
    found = queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(search_block, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
