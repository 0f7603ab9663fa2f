"""Near copies of documents, by weighted MinHash over TF-IDF word shingles.

Each shingle of five words weighs its count in the document times a smoothed
inverse document frequency over the whole corpus.  Improved consistent weighted
sampling draws one shingle from each of a document's hashed parts; two
documents draw the same one with a probability near their weighted Jaccard
similarity.  Bands of draws name buckets.  Within a bucket every text meets the
most central one, and then every other text that it is not yet connected to,
unless their distances to the central one differ too much for the two to be
similar.  A link needs the exact weighted Jaccard similarity of the whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import MIX, WordHashes, spread, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Buckets per document, and draws that name a bucket: texts at the limit of
#: similarity share a bucket with probability 0.9997.
BANDS, BAND_DRAWS = 20, 5
#: Counters for document frequencies.  Shingles that share one are mistaken for
#: more frequent ones by about words per document / counters, at any corpus size.
COUNTERS = 1 << 18
#: Share of all documents added to each frequency: only passages that a good
#: part of the corpus shares weigh less than others.
SMOOTHING = 0.05
#: Shingles of the texts that one task compares with each other; each text counts for at least a few.
BLOCK_SHINGLES, TEXT_SHINGLES = 100_000, 100


def shingles(texts: list[str | None], known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle of the texts, ordered by text.

    A text of fewer words is one shingle, and so is one without words.
    """
    words = [words_of(x) for x in texts]
    lengths = np.array([len(w) for w in words])
    pad = [b" "] * SHINGLE_WORDS
    hashes = known.of([x for w in words for x in (*w, *pad)])
    rolled = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * MIX + spread(hashes[k:len(rolled) + k])
    n = np.maximum(1, lengths - SHINGLE_WORDS + 1)
    text = np.repeat(np.arange(len(texts)), n)
    starts = np.concatenate([[0], np.cumsum(lengths + SHINGLE_WORDS)[:-1]])
    within = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    # 44 bits of hash below 20 bits of text number sort both at once.
    keys = (text.astype(np.uint64) << np.uint64(44)) | (spread(rolled[np.repeat(starts, n) + within]) >> np.uint64(20))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(44)).astype(int), keys & np.uint64((1 << 44) - 1), counts


def _some_texts(frames: Iterator[pd.DataFrame], chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows in frames of about so many characters, at least one row each."""
    for frame in frames:
        size = frame["text"].str.len().fillna(0).cumsum()
        for _, rows in frame.groupby((size // chars).astype(int), sort=False):
            yield rows


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by ``hash % COUNTERS``, from all texts."""
    pieces = 64

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = WordHashes(), np.zeros(COUNTERS, np.int64)
        for frame in _some_texts(frames):
            held += np.bincount((shingles(frame["text"].tolist(), known)[1] % np.uint64(COUNTERS)).astype(int), minlength=COUNTERS)
        yield pd.DataFrame({"piece": range(pieces), "counts": [x.tobytes() for x in np.split(held, pieces)]})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"piece": [key[0]], "counts": [sum(np.frombuffer(x, np.int64) for x in rows["counts"]).tobytes()]})

    schema = "piece int, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).groupBy("piece").applyInPandas(add, schema).orderBy("piece").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]) if rows else np.zeros(COUNTERS)
    n = max(1, docs.count())
    return np.log(1 + n / (counts + SMOOTHING * n)).astype(np.float32)


def _uniform(hashes: np.ndarray, number: int) -> np.ndarray:
    return ((spread(hashes + np.uint64(number * int(MIX) % 2**64)) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def draw(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, draws: int) -> np.ndarray:
    """Consistent weighted samples: one row of ``draws`` hashes for each text.

    A part of a text without shingles repeats the draw of another part, chosen alike in all texts.
    """
    r = -np.log(_uniform(shingle, 1) * _uniform(shingle, 2))
    c = -np.log(_uniform(shingle, 3) * _uniform(shingle, 4))
    beta = _uniform(shingle, 5)
    t = np.floor(np.log(weight) / r + beta)
    a = np.log(c) - r * (t - beta) - r
    cell = text * draws + (spread(shingle) % np.uint64(draws)).astype(int)
    # The least value of each cell comes first; squeezed into (0, 1), one sort orders both.
    order = np.argsort(cell + 0.5 + np.arctan(a) / 3.2)
    first = order[np.r_[True, np.diff(cell[order]) > 0]]
    drawn = np.zeros(n_texts * draws, np.uint64)
    drawn[cell[first]] = spread(shingle[first] * MIX + t[first].astype(np.int64).view(np.uint64)) | np.uint64(1)
    drawn = drawn.reshape(n_texts, draws)
    filled = drawn.copy()
    attempt = 0
    while not filled.all():
        attempt += 1
        other = (spread(np.arange(draws, dtype=np.uint64) + np.uint64(attempt * 1_000_003)) % np.uint64(draws)).astype(int)
        filled = np.where(filled == 0, drawn[:, other], filled)
    return filled


def bucket_keys(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, digest, size, buckets``: SHA-256 and distinct shingles of each text, and the names of its buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in _some_texts(frames):
            text, shingle, count = shingles(frame["text"].tolist(), known)
            weight = count * shared.value[(shingle % np.uint64(COUNTERS)).astype(int)]
            drawn = draw(text, shingle, weight, len(frame), BANDS * BAND_DRAWS).reshape(len(frame), BANDS, BAND_DRAWS)
            names = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(frame), 0)
            for k in range(BAND_DRAWS):
                names = spread(names * MIX + drawn[:, :, k])
            digests = [hashlib.sha256((x or "").encode("utf-8", "replace")).digest() for x in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "digest": digests, "size": np.bincount(text, minlength=len(frame)),
                                "buckets": list(names.view(np.int64))})

    return docs.select("doc_id", "text").mapInPandas(keys, "doc_id long, digest binary, size long, buckets array<long>")


def distances(pairs: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``pairs`` (``doc_id, centre``) with the ``distance`` of their whole texts: 1 less the similarity."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, last = WordHashes(), (None, None)

        def weighted(text: str) -> tuple[np.ndarray, np.ndarray]:
            _, shingle, count = shingles([text], known)
            return shingle, count * shared.value[(shingle % np.uint64(COUNTERS)).astype(int)].astype(float)

        for frame in frames:
            found = []
            for text, centre in zip(frame["text"], frame["centre_text"]):
                if last[0] != centre:
                    last = centre, weighted(centre)
                (a, x), (b, y) = weighted(text), last[1]
                _, i, j = np.intersect1d(a, b, True, True)
                both = np.minimum(x[i], y[j]).sum()
                found.append(1 - both / (x.sum() + y.sum() - both))
            yield frame[["doc_id", "centre"]].assign(distance=np.array(found, float))

    # A centre may have very many pairs: by a key of its own, Spark can split them.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    centres = (texts.join(pairs.select(F.col("centre").alias("doc_id")).distinct(), "doc_id")
               .select(F.xxhash64("doc_id").alias("key"), F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")))
    return (pairs.join(texts, "doc_id").withColumn("key", F.xxhash64("centre")).join(centres, ["key", "centre"])
            .select("doc_id", "centre", "text", "centre_text").mapInPandas(compare, "doc_id long, centre long, distance double"))


def _unmet(members: DataFrame) -> DataFrame:
    """``bucket, low, high, block, doc_id, distance, group``: the texts that still have to meet, in pairs of blocks.

    ``members`` are the texts of each bucket but its centre.  Those connected to
    the centre (``main``) need not meet each other, only the others, and only
    where the triangle inequality leaves room for a similar pair.
    """
    main, distance, reach = F.col("main"), F.col("distance"), 1 - SIMILARITY + 1e-6
    others = members.where(~main).groupBy("bucket").agg(F.min("distance").alias("nearest"), F.max("distance").alias("farthest"))
    members = (members.join(others, "bucket")
               .where(~main | distance.between(F.col("nearest") - reach, F.col("farthest") + reach)).drop("nearest", "farthest"))
    size = F.col("size") + TEXT_SHINGLES
    buckets = (members.groupBy("bucket").agg(F.sum(F.when(main, size).otherwise(0)).alias("main_size"), F.sum(size).alias("size"),
                                             (F.min("group") < F.max("group")).alias("open"))
               .where("open").select(
                   "bucket", F.ceil((F.col("size") - F.col("main_size")) / BLOCK_SHINGLES).alias("blocks"),
                   F.when(F.col("size") > BLOCK_SHINGLES, F.ceil(F.col("main_size") / BLOCK_SHINGLES)).otherwise(0).alias("main_blocks")))
    dealt, blocks, main_blocks = F.xxhash64("doc_id"), F.col("blocks"), F.col("main_blocks")
    block = F.when(main & (main_blocks > 0), blocks + F.pmod(dealt, F.greatest(main_blocks, F.lit(1)))).otherwise(F.pmod(dealt, blocks))
    last = F.when(F.col("block") < blocks, blocks + main_blocks - 1).otherwise(blocks - 1)
    return (members.drop("size").join(buckets, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "doc_id", "distance", "group"))


def _block_links(unmet: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, centre``: links between similar texts of different groups, from rows of ``_unmet`` with ``buckets`` and ``text``."""
    shared = unmet.sparkSession.sparkContext.broadcast(weights)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bucket, low, high = key
        ids, block, distance = (rows[c].to_numpy() for c in ("doc_id", "block", "distance"))
        group, buckets = np.unique(rows["group"], return_inverse=True)[1], np.stack(rows["buckets"])
        vectors, links = None, []
        for i in range(len(rows) - 1):
            rest = np.arange(i + 1, len(rows))
            rest = rest[(group[rest] != group[i]) & (np.abs(distance[rest] - distance[i]) <= 1 - SIMILARITY + 1e-6)
                        & ((low == high) | (block[rest] != block[i]))]
            # A pair meets in the first bucket that it shares.
            rest = rest[buckets[i][(buckets[rest] == buckets[i]).argmax(1)] == bucket]
            if not len(rest):
                continue
            if vectors is None:
                text, shingle, count = shingles(rows["text"].tolist(), WordHashes())
                weight = count * shared.value[(shingle % np.uint64(COUNTERS)).astype(int)].astype(float)
                names, place = np.unique(shingle, return_inverse=True)
                vectors, total = np.searchsorted(text, np.arange(len(rows) + 1)), np.bincount(text, weight)
            own, mine = np.zeros(len(names)), slice(vectors[i], vectors[i + 1])
            own[place[mine]] = weight[mine]
            after = slice(vectors[i + 1], None)
            both = np.bincount(text[after], np.minimum(own[place[after]], weight[after]), len(rows))[rest]
            for k in rest[both >= SIMILARITY * (total[i] + total[rest] - both) - 1e-9]:
                if group[k] != group[i]:
                    links.append((ids[i], ids[k]))
                    group[group == group[k]] = group[i]
        return pd.DataFrame(links, columns=["doc_id", "centre"])

    return unmet.groupBy("bucket", "low", "high").applyInPandas(compare, "doc_id long, centre long")


def _links(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, centre``: verified links that connect each group of near copies."""
    keys = bucket_keys(docs, weights).checkpoint()
    firsts = keys.groupBy("digest").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n")).checkpoint()
    copies = keys.join(firsts.where("n > 1"), "digest").where("doc_id <> centre").select("doc_id", "centre")
    # Of equal texts, one goes on.
    keys = keys.join(firsts.select(F.col("centre").alias("doc_id")), "doc_id", "left_semi").drop("digest")
    rows = keys.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(shared, "bucket")
    # The least edited text of a group shares the fullest buckets.
    central = rows.groupBy("doc_id").agg(F.sum(F.log2("n")).alias("weight"))
    rows = rows.drop("n").join(central, "doc_id").checkpoint()
    texts = docs.select("doc_id", "text").join(rows.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    centres = rows.groupBy("bucket").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("centre"))
    rows = rows.drop("weight").join(centres, "bucket").where("doc_id <> centre")
    met = distances(rows.select("doc_id", "centre").distinct(), texts, weights).checkpoint()
    groups = connected(met.where(F.col("distance") <= 1 - SIMILARITY + 1e-9).select("doc_id", "centre"))
    group, centre_group = F.coalesce("group", "doc_id"), F.coalesce("centre_group", "centre")
    met = (met.join(groups.toDF("doc_id", "group"), "doc_id", "left").join(groups.toDF("centre", "centre_group"), "centre", "left")
           .select("doc_id", "centre", "distance", group.alias("group"), (group == centre_group).alias("main")))
    unmet = _unmet(rows.join(met, ["doc_id", "centre"]).drop("centre").checkpoint())
    found = _block_links(unmet.join(keys.select("doc_id", "buckets"), "doc_id").join(texts, "doc_id"), weights)
    return copies.union(groups).union(found)


def connected(links: DataFrame) -> DataFrame:
    """``doc_id, group_id`` of all documents in links; the least id of a group names it."""
    both = links.select("doc_id", F.col("centre").alias("other"))
    both = both.union(both.select("other", "doc_id")).distinct().checkpoint()
    groups = both.groupBy("doc_id").agg(F.least(F.min("other"), F.col("doc_id")).alias("group_id")).checkpoint()
    while True:
        near = both.join(groups.withColumnRenamed("doc_id", "other"), "other").groupBy("doc_id").agg(F.min("group_id").alias("near"))
        step = groups.join(near, "doc_id").select("doc_id", F.least("group_id", "near").alias("to"), "group_id")
        # Follow the new name to the name of that document's own group.
        named = groups.select(F.col("doc_id").alias("to"), F.col("group_id").alias("further"))
        step = step.join(named, "to").select("doc_id", F.least("to", "further").alias("group_id"),
                                             (F.least("to", "further") < F.col("group_id")).alias("moved")).checkpoint()
        groups = step.select("doc_id", "group_id")
        if step.where("moved").isEmpty():
            return groups


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, group_id, group_size, kept``.

    ``docs`` needs unique ``doc_id`` and ``text``.  Documents linked directly or
    through others form a group; its least ``doc_id`` names it and is kept.
    Null texts count as empty, and equal texts, also empty ones, are copies.
    """
    groups = connected(_links(docs, shingle_weights(docs)))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    named = groups.join(sizes, "group_id")
    group = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id").join(named, "doc_id", "left").select(
        "doc_id", group.alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (group == F.col("doc_id")).alias("kept"))
