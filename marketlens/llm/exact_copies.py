"""Exact copies of documents, found by counting quotient filters.

Every partition packs its text fingerprints into a counting quotient filter:
the high bits (quotient) name a block, the low bits (remainder) are kept sorted
with a count.  Blocks of equal quotient merge without loss by merging their
sorted remainders.  Only texts whose fingerprint counts above one are compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints a merged filter block holds on average, at most.
BLOCK_ROWS = 50_000
_FILTER = "block long, remainders binary, counts binary"


def count_fingerprints(fingerprints: DataFrame, block_bits: int) -> DataFrame:
    """``fingerprint, copies`` of the 64-bit fingerprints that occur more than once."""
    low = np.uint64(64 - block_bits)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
            held, counts = _merge(np.concatenate([held, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
            if len(held) >= 1_000_000:  # keeps a long partition's filter small
                yield _blocks(held, counts, low)
                held, counts = held[:0], counts[:0]
        yield _blocks(held, counts, low)

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = _merge(np.concatenate([np.frombuffer(x, np.uint64) for x in blocks["remainders"]]),
                                    np.concatenate([np.frombuffer(x, np.int64) for x in blocks["counts"]]))
        many = counts > 1
        found = (np.uint64(key[0]) << low) | remainders[many]
        return pd.DataFrame({"fingerprint": found.view(np.int64), "copies": counts[many]})

    filters = fingerprints.mapInPandas(build, _FILTER)
    return filters.groupBy("block").applyInPandas(merge, "fingerprint long, copies long")


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _blocks(keys: np.ndarray, counts: np.ndarray, low: np.uint64) -> pd.DataFrame:
    quotients, starts = np.unique(keys >> low, return_index=True)
    remainders = keys & ((np.uint64(1) << low) - np.uint64(1))
    return pd.DataFrame({
        "block": quotients.astype(np.int64),
        "remainders": [x.tobytes() for x in np.split(remainders, starts[1:])] if len(keys) else [],
        "counts": [x.tobytes() for x in np.split(counts, starts[1:])] if len(keys) else [],
    })


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, and empty texts are copies of each other.  Of equal
    texts the largest ``doc_id`` stays; should that id be repeated, all its
    rows are marked as kept.  The job fails rather than join two texts that
    share both their fingerprint and their SHA-256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"),
                        F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    keys = texts.drop("text").checkpoint()
    block_bits = max(10, int(np.ceil(np.log2(max(1, keys.count()) / BLOCK_ROWS))))
    repeated = count_fingerprints(keys.select("fingerprint"), block_bits).select("fingerprint")
    same_bytes = F.when(F.min("text") == F.max("text"), F.max("doc_id")).otherwise(
        F.raise_error(F.lit("different texts share a fingerprint and a SHA-256")))
    groups = (texts.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text_sha256")
              .agg(same_bytes.alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    keep = F.coalesce("keep_id", "doc_id")
    return keys.join(groups, ["fingerprint", "text_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")
