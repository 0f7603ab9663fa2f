"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

A pair seen c times is stored as the members (pair, 1) ... (pair, 1 + log2 c),
so its count comes back, rounded to a power of two, from repeated membership
probes.  The filter is built in slices on the executors and sent to all
workers; a corpus with more pairs than one filter may hold is scored in several
passes, each with the pairs of a part of all first words.

The filter also tells how often a word starts a pair.  The share of single words
is exact: the counts of the most frequent words travel with the filter, and the
few remaining ones meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import MIX, WordHashes, spread, words_of
from marketlens.llm.text import word_count

#: Bits of filter for each member: about 2 in 100 probes for absent pairs succeed.
BITS_PER_MEMBER = 8
PROBES = 4
#: Bits of one filter; a filter never has more members than its training words.
FILTER_BITS = 1 << 30
#: Words whose exact counts every worker holds.
FREQUENT_WORDS = 200_000
#: Training words whose pairs one task merges.
SLICE_WORDS = 1_000_000
#: Weight of the single-word distribution, in occurrences of the first word.
SMOOTHING = 100.0

_END = b" "  # the end of a text; no word holds a space
_COUNTS = "kind int, part int, slice int, hashes binary, counts binary"
_SUMS = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>, pairs array<double>"


def _token_batches(texts: Iterator[str | None], known: WordHashes, most: int = 500_000) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Token hashes of some whole texts, each with its end, after one leading end; and each text's number of tokens."""
    first = known.of([_END])
    tokens, lengths, held = [first], [], 0
    for text in texts:
        # Only hashes wait for the batch to fill; the words themselves go at once.
        tokens.append(known.of([*words_of(text), _END]))
        lengths.append(len(tokens[-1]))
        held += lengths[-1]
        if held > most:
            yield np.concatenate(tokens), lengths
            tokens, lengths, held = [first], [], 0
    if lengths:
        yield np.concatenate(tokens), lengths


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return spread(tokens[:-1] * MIX + tokens[1:])


def _positions(keys: np.ndarray, level: int, bits: np.ndarray) -> Iterator[np.ndarray]:
    """The bits, from 0, of the members (key, level) in filters of ``bits`` bits."""
    step = spread(keys + np.uint64(level * int(MIX) % 2**64))
    for k in range(PROBES):
        yield ((step * np.uint64(2 * k + 1) + np.uint64(k)) >> np.uint64(16)) % bits


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def _filter_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A log-frequency Bloom filter, as bytes."""
    levels = 1 + np.log2(counts).astype(int)
    bits = np.uint64(max(64, -(-int(levels.sum()) * BITS_PER_MEMBER // 64) * 64))
    held = np.zeros(int(bits), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _positions(keys[levels >= level], level, bits):
            held[at] = True
    return np.packbits(held, bitorder="little")


class PairCounts:
    """The filter's slices side by side, with the frequent words' exact counts."""

    def __init__(self, slices: list[bytes], words: np.ndarray, counts: np.ndarray, total: int):
        self.filter = np.frombuffer(b"".join(slices), np.uint8)
        self.bits = np.array([len(x) * 8 for x in slices], np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.bits[:-1])]).astype(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.total = total

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Exact counts of the frequent words; 0 for others."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], 0)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Counts as the filter remembers them: the middle of their power of two."""
        level, part = np.zeros(len(keys), int), (keys % np.uint64(len(self.bits))).astype(int)
        found, n = np.arange(len(keys)), 0
        while len(found):
            level[found], n = n, n + 1
            start, bits, of = self.starts[part[found]], self.bits[part[found]], keys[found]
            inside = np.ones(len(found), bool)
            for at in _positions(of, n, bits):
                at += start
                inside &= (self.filter[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            found = found[inside]
        return np.where(level > 1, 0.7 * 2.0**level, level)


def count_tokens(docs: DataFrame, parts: int, slices: int) -> DataFrame:
    """Merged word counts (kind 0) and filter slices of pair counts (kind 1) of the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for tokens, _ in _token_batches((x for b in batches for x in b["text"]), known, 2_000_000):
            first = spread(tokens[:-1])
            # A first word's own count lies with its pairs.
            for kind, keys, part in ((0, tokens[1:], 0), (1, _pairs(tokens), first % np.uint64(parts)),
                                     (1, first, first % np.uint64(parts))):
                place = keys % np.uint64(slices) + part * np.uint64(slices)
                keys, where, counts = np.unique(keys, return_index=True, return_counts=True)
                place = place[where]
                order = np.argsort(place, kind="stable")
                names, starts = np.unique(place[order], return_index=True)
                yield pd.DataFrame({
                    "kind": kind, "part": (names // np.uint64(slices)).astype(int), "slice": (names % np.uint64(slices)).astype(int),
                    "hashes": [x.tobytes() for x in np.split(keys[order], starts[1:])],
                    "counts": [x.astype(np.uint32).tobytes() for x in np.split(counts[order], starts[1:])]})

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(np.concatenate([np.frombuffer(x, np.uint64) for x in rows["hashes"]]),
                               np.concatenate([np.frombuffer(x, np.uint32) for x in rows["counts"]]))
        held = (keys.tobytes(), counts.tobytes()) if key[0] == 0 else (_filter_slice(keys, counts).tobytes(), None)
        return pd.DataFrame([(*key, *held)], columns=["kind", "part", "slice", "hashes", "counts"])

    return docs.select("text").mapInPandas(count, _COUNTS).groupBy("kind", "part", "slice").applyInPandas(merge, _COUNTS)


def _word_table(counted: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, counts in zip(batch["hashes"], batch["counts"]):
                yield pd.DataFrame({"word": np.frombuffer(hashes, np.int64), "n": np.frombuffer(counts, np.int64)})

    return counted.where("kind = 0").select("hashes", "counts").mapInPandas(unpack, "word long, n long")


def score_texts(docs: DataFrame, training: DataFrame, filter_bits: int = FILTER_BITS, smoothing: float = SMOOTHING) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of those of ``training``.

    Both have ``doc_id`` and ``text``; words are split at white space, with A-Z
    lower-cased.  Returns ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score``: ``base_score`` is that of single words with add-one smoothing,
    ``score`` that of the pair model.  A null text counts as empty: it has only
    its end.  Rows that share a ``doc_id`` are scored together as one text.
    """
    words = training.agg(F.coalesce(F.sum(word_count(F.col("text")) + 1), F.lit(0))).first()[0]
    parts = max(1, -(-words * BITS_PER_MEMBER // filter_bits))
    slices = max(64, words // SLICE_WORDS // parts)
    counted = count_tokens(training, parts, slices).checkpoint()
    table = _word_table(counted)
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = table.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    frequent = frequent if len(frequent) else pd.DataFrame({"word": [0], "n": [0]})
    sums = [_score_part(docs, counted, part, parts, slices, frequent, total, smoothing) for part in range(parts)]
    rare = sums[0].select("doc_id", "rare", "pairs")
    for part in sums[1:]:
        rare = rare.union(part.select("doc_id", "rare", "pairs"))
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    single = F.greatest(n, F.lit(1)) / (total + 1)
    rare = (rare.select("doc_id", F.explode(F.arrays_zip("rare", "pairs")).alias("x"))
            .groupBy("doc_id", F.col("x.rare").alias("word"), F.col("x.pairs").alias("pair")).agg(F.count(F.lit(1)).alias("times"))
            .join(table, "word", "left").select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.when(n > 0, times).otherwise(0).alias("n_known"),
                                                (times * F.log10(n + 1)).alias("base"),
                                                (times * F.log10(F.col("pair") + smoothing * single)).alias("score")))
    for part in sums:
        rare = rare.unionByName(part.drop("rare", "pairs"))
    text = rare.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    return text.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def _score_part(docs: DataFrame, counted: DataFrame, part: int, parts: int, slices: int, frequent: pd.DataFrame,
                total: int, smoothing: float) -> DataFrame:
    """Each text's sums over the pairs whose first word lies in ``part``; part 0 also sums single words.

    Pairs that end in a word outside ``frequent`` lack its share; ``rare`` and ``pairs`` list these words and the pairs' counts.
    """
    rows = counted.where((F.col("kind") == 1) & (F.col("part") == part)).select("slice", "hashes").collect()
    held = {r["slice"]: r["hashes"] for r in rows}
    del rows
    model = PairCounts([held.pop(k, bytes(8)) for k in range(slices)], frequent["word"].to_numpy(np.int64).view(np.uint64),
                       frequent["n"].to_numpy(np.int64), total)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, known = object.__new__(PairCounts), WordHashes()
        vars(model).update(shared.value)
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for tokens, lengths in _token_batches(iter(batch["text"]), known):
                exact = model.exact(tokens)
                first = spread(tokens[:-1])
                here = np.flatnonzero(first % np.uint64(parts) == part)
                starting, of = np.unique(first[here], return_inverse=True)  # frequent words take many probes
                before = model.probe(starting)[of]
                pair = np.minimum(model.probe(_pairs(tokens)[here]), before)
                single, is_rare = exact[here + 1] / (model.total + 1), exact[here + 1] == 0
                score = np.zeros(len(first))
                score[here] = np.log10(np.where(is_rare, 1.0, pair + smoothing * single) / (before + smoothing))
                exact, starts = exact[1:], np.concatenate([[0], np.cumsum(lengths)[:-1]])
                scores = np.add.reduceat(score, starts)
                end = done + len(lengths)
                ends = np.searchsorted(here[is_rare], starts[1:])
                frame = pd.DataFrame({"doc_id": ids[done:end], "n_tokens": 0, "n_known": 0, "base": 0.0, "score": scores,
                                      "rare": np.split(tokens[here[is_rare] + 1].view(np.int64), ends), "pairs": np.split(pair[is_rare], ends)})
                if part == 0:
                    frame = frame.assign(n_tokens=lengths, n_known=np.add.reduceat(exact > 0, starts, dtype=np.int64),
                                         base=np.add.reduceat(np.log10(exact + 1.0), starts))
                yield frame
                done = end

    return docs.select("doc_id", "text").mapInPandas(score, _SUMS).checkpoint()
