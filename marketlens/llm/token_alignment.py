"""Align the tokens of two tokenizers, and count which of their tokens go together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls into groups, and the two tokens that end there are linked.
One token's bytes then end the other's, so the vocabularies alone bound the
number of different linked pairs: by the sum of all their tokens' lengths, a few
hundred thousand for the usual ones, however large the corpus is.

A minimal perfect hash gives every pair that occurs a place of its own in an
array.  Each task sums its links in such an array; the arrays are added up as a
tree.  A second pass over the documents aligns them again and looks their links
up; every place also keeps its pair, which is compared.  Both passes read the
tokens from storage, so each text is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import MIX, spread
from marketlens.session import run_folder

#: Texts that a worker encodes at a time, and arrays that one task adds up.
BATCH_TEXTS = 256
TREE_FAN = 16

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, by hash and displace.

    Keys fall into buckets; the largest buckets first look for a displacement
    that takes all their keys to free places.  ``place`` of a key outside the
    set is some place as well, so callers compare ``keys`` there.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.size, self.buckets = n, max(1, n // 4)
        self.shift = np.zeros(self.buckets, np.uint64)
        self.keys = np.zeros(n, np.uint64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        names, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
        taken = np.zeros(n, bool)
        for k in np.argsort(-sizes, kind="stable"):
            members = keys[order[starts[k]:starts[k] + sizes[k]]]
            first = 0
            while True:
                # Several displacements at a time; the first that fits wins.
                tries = np.arange(first, first + (32 if first == 0 else 1024), dtype=np.uint64)
                places = self._at(members[None, :], tries[:, None])
                fits = ~taken[places].any(1)
                if len(members) > 1:
                    inside = np.sort(places, axis=1)
                    fits &= (inside[:, 1:] != inside[:, :-1]).all(1)
                if fits.any():
                    won = int(np.argmax(fits))
                    self.shift[names[k]] = tries[won]
                    taken[places[won]] = True
                    self.keys[places[won]] = members
                    break
                first += len(tries)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (spread(keys) % np.uint64(self.buckets)).astype(np.int64)

    def _at(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (spread(keys * MIX + spread(shift + np.uint64(1))) % np.uint64(self.size)).astype(np.int64)

    def place(self, keys: np.ndarray) -> np.ndarray:
        return self._at(keys, self.shift[self._bucket(keys)])


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Pair:
    """The two tokenizers, with the bytes of all their tokens."""

    def __init__(self, byte_level_json: str, piece_model: str):
        import sentencepiece
        import tiktoken
        import tokenizers

        with open(byte_level_json, encoding="utf-8") as file:
            described = json.load(file)
        letters = _byte_letters()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        # The fast encoder fails on very long runs of white space; those texts go to the slower one.
        self.runs_of_space = re.compile(r"\s{1000}")
        self.a_slow = tokenizers.Tokenizer.from_file(byte_level_json)
        self.a_slow.encode_special_tokens = True
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(pieces)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Each text's ids; none for texts that are null, empty or changed by a tokenizer."""
        coded = iter(self.b.encode([t for t in texts if t], num_threads=1))
        for text in texts:
            if not text:
                yield [], []
                continue
            b, text = next(coded), " " + text
            whole = text.encode()
            if self.runs_of_space.search(text):
                a = self.a_slow.encode(text, add_special_tokens=False).ids
            else:
                a = self.a.encode_ordinary(text)
            same = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if same else ([], [])


class Aligned:
    """The tokens of some texts one after another, and where tokens of both kinds end together."""

    def __init__(self, rows: pd.DataFrame, a_length: np.ndarray, b_length: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(rows[c]), np.int32) for c in ("a", "b"))
        self.n_a, self.n_b = (rows[c].str.len().to_numpy(np.int64) // 4 for c in ("a", "b"))
        ends_a, ends_b = np.cumsum(a_length[self.a]), np.cumsum(b_length[self.b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        ends = np.zeros((2, size), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        # Both tokenizers end every text, so no group reaches into the next text.
        self.in_a, self.in_b = np.flatnonzero(ends[1, ends_a]), np.flatnonzero(ends[0, ends_b])
        self.keys = (self.a[self.in_a].astype(np.uint64) << np.uint64(32)) | self.b[self.in_b].astype(np.uint64)
        self.text = np.repeat(np.arange(len(rows)), self.n_a)[self.in_a]  # each group's text

    def groups(self, names: Names) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.in_a], last_b[self.in_b] = True, True
        before = np.concatenate([[0], self.in_b[:-1] + 1]) if len(self.in_b) else self.in_b
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.repeat(before, np.diff(self.in_a, prepend=-1))] = names.a(self.a, last_a)
        order[np.arange(len(self.b)) + np.repeat(self.in_a + 1, np.diff(self.in_b, prepend=-1))] = names.b(self.b, last_b)
        parts = list(map(names.written.__getitem__, order.tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


class Names:
    """All ids as text, each with the sign that follows it: inside a group's half, and at its end."""

    def __init__(self, n_a: int, n_b: int):
        self.n_a, self.n_b = n_a, n_b
        self.written = [f"{k}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for sign in signs for k in range(n)]

    def a(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return ids + last * self.n_a

    def b(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return ids + last * self.n_b + 2 * self.n_a


def tokenize(docs: DataFrame, byte_level_json: str, piece_model: str) -> DataFrame:
    """``doc_id, a, b``: each text's ids under both tokenizers, as 32-bit numbers, stored under the shared folder."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = Pair(byte_level_json, piece_model)
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[start:start + BATCH_TEXTS]
                ids = [[np.array(x, np.int32).tobytes() for x in both] for both in pair.encode(part["text"].tolist())]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "a": [x[0] for x in ids], "b": [x[1] for x in ids]})

    path = run_folder(docs.sparkSession, "tokens")
    docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, a binary, b binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_links(tokens: DataFrame, a_length: np.ndarray, b_length: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
    """The hash of all linked pairs and, by its places, how many links of ``tokens`` hold each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                new, times = np.unique(Aligned(batch.iloc[start:start + BATCH_TEXTS], a_length, b_length).keys, return_counts=True)
                keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        yield pd.DataFrame({"keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    counted = tokens.select("a", "b").mapInPandas(count, "keys binary, counts binary").checkpoint()

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys in batch["keys"]:
                yield pd.DataFrame({"key": np.frombuffer(keys, np.int64)})

    # Distinct pairs are few whatever the corpus: see the top of this file.
    distinct = counted.select("keys").mapInPandas(unpack, "key long").distinct().toPandas()["key"].to_numpy(np.int64)
    index = PerfectHash(np.sort(distinct.view(np.uint64)))
    shared = tokens.sparkSession.sparkContext.broadcast(vars(index))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = object.__new__(PerfectHash)
        vars(index).update(shared.value)
        total = np.zeros(index.size, np.int64)
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                total[index.place(np.frombuffer(keys, np.uint64))] += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(index_size, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"counts": [total.tobytes()]})

    index_size, arrays = index.size, counted.rdd.getNumPartitions()
    sums = counted.mapInPandas(place, "counts binary")
    while arrays > TREE_FAN:
        arrays = -(-arrays // TREE_FAN)
        # Partition numbers deal the arrays out evenly.
        sums = (sums.withColumn("branch", F.spark_partition_id() % arrays).groupBy("branch")
                .applyInPandas(add, "counts binary").checkpoint())
    total = np.zeros(index_size, np.int64)
    for row in sums.toLocalIterator():
        total += np.frombuffer(row["counts"], np.int64)
    return index, total


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows count each time.  The first tokenizer reads a space and the text, the
    second adds the space itself.  ``groups`` lists the groups' ids as
    ``a1,a2|b1;a3|b2,b3``; ``count_sum`` adds up how often the corpus holds each
    of the text's links, and ``n_best`` counts the links that are their second
    token's most frequent ones, ties included.  Null and empty texts, and texts
    that one of the tokenizers normalises to other bytes, have no tokens.

    The ids of the first vocabulary must follow the order of its merges.  The
    two paths must be readable on every worker.
    """
    pair = Pair(byte_level_json, piece_model)
    lengths = [np.array([len(x) for x in held], np.int64) for held in (pair.a_bytes, pair.b_bytes)]
    del pair
    tokens = tokenize(docs, byte_level_json, piece_model)
    index, counts = count_links(tokens, *lengths)
    second = (index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(len(lengths[1]), np.int64)
    np.maximum.at(most, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((vars(index), counts, counts == most[second]))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts, is_most = shared.value
        index, names = object.__new__(PerfectHash), Names(*map(len, lengths))
        vars(index).update(held)
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[start:start + BATCH_TEXTS]
                found, n = Aligned(part, *lengths), len(part)
                at = index.place(found.keys)
                if (index.keys[at] != found.keys).any():
                    raise ValueError("a link is missing from the counts")
                n_groups = np.bincount(found.text, minlength=n)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_a": found.n_a, "n_b": found.n_b, "n_groups": n_groups, "n_links": n_groups,
                    "n_best": np.bincount(found.text, is_most[at], n).astype(np.int64),
                    "count_sum": np.bincount(found.text, counts[at], n).astype(np.int64), "groups": found.groups(names)})

    return tokens.mapInPandas(look_up, _ALIGNED)
