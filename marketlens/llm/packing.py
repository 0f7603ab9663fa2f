"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best fit: the longest pieces go first, each into the open
sequence that it fills best.  Where none has room, a new one is opened.  Its
length is the one that costs least per word, counting the words that it could
take from the pieces still to come.  Long sequences cost more per word, as every
word attends to all others; short ones leave more room unused.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
#: What one more sequence costs, in words, and the length at which attention costs as much as all else.
SEQUENCE_COST = 32
ATTENTION_LENGTH = 16_384
#: Pieces and characters packed together by one task, about; more of either make more groups.
GROUP_PIECES = 20_000
GROUP_CHARS = 16_000_000

_PIECES = "doc_id long, piece int, length int, text string"
_SEQUENCES = ("sequence string, sequence_length int, n_words long, doc_ids array<long>, texts array<string>, "
              "pieces array<int>, starts array<int>")


def sequence_cost(length: int) -> float:
    """The cost of training on a sequence of ``length`` words, in words."""
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def best_fit(lengths: list[int], permitted: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """For each length: its sequence's number and its start there; then the sequences' final lengths."""
    order = sorted(range(len(lengths)), key=lambda i: lengths[i])
    ascending = [lengths[i] for i in order]
    before = [0]  # words in all shorter pieces
    for length in ascending:
        before.append(before[-1] + length)

    def filled(free: int, end: int) -> int:
        """Words that ``free`` could take from the pieces before ``end``, longest first."""
        taken = 0
        while end := bisect_right(ascending, free - taken, 0, end):
            start = bisect_left(before, before[end] - (free - taken), 0, end)
            taken += before[end] - before[start]
            end = start
        return taken

    room: list[tuple[int, int]] = []  # (free words, sequence), sorted
    used: list[int] = []
    sequence, starts = [0] * len(lengths), [0] * len(lengths)
    for left in range(len(order) - 1, -1, -1):
        i, need = order[left], ascending[left]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            k = len(used)
            free = min((c for c in permitted if c >= need), key=lambda c: (sequence_cost(c) / (need + filled(c - need, left)), c))
            used.append(0)
        sequence[i], starts[i] = k, used[k]
        used[k] += need
        if free > need:
            insort(room, (free - need, k))
    return sequence, starts, [min(c for c in permitted if c >= u) for u in used]


def cut_texts(docs: DataFrame, longest: int) -> DataFrame:
    """``doc_id, piece, length, text``: texts longer than ``longest`` words become full pieces and a rest.

    A document's pieces joined together are its text, white space included.
    Null texts and texts without words have no piece.
    """
    words = re.compile(r"[^\x20\x09-\x0D]+")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                starts = [m.start() for m in words.finditer(text or "")]
                cuts = [0, *starts[longest::longest], len(text or "")]
                rows += [(doc_id, k, min(longest, len(starts) - k * longest), text[a:b])
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if starts]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "length", "text"])

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES)


def sequences(docs: DataFrame, permitted: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per packed sequence: ``sequence, sequence_length, n_words, doc_ids, texts, pieces, starts``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows are packed each on their own.  ``texts`` holds the pieces in
    their order in the sequence, ``doc_ids`` their documents, ``pieces`` their
    numbers there and ``starts`` their first words' places.  Null texts and
    texts without words are in no sequence.

    Pieces are dealt out by hash into groups that are packed independently, each
    by one task that also puts the texts together; a group wastes at most the
    free end of its last sequences.
    """
    permitted = tuple(sorted(permitted))
    n, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    groups = max(1, -(-n // GROUP_PIECES), -(-chars // GROUP_CHARS))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "text"], ignore_index=True)
        numbers, rows["start"], final = best_fit(rows["length"].tolist(), permitted)
        packed = rows.assign(number=numbers).sort_values(["number", "start"]).groupby("number")
        return pd.DataFrame({"sequence": f"{key[0]}-{k}", "sequence_length": final[k], "n_words": part["length"].sum(),
                             "doc_ids": part["doc_id"].tolist(), "texts": part["text"].tolist(),
                             "pieces": part["piece"].tolist(), "starts": part["start"].tolist()} for k, part in packed)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("packed_in")
    return cut_texts(docs, max(permitted)).select("*", group).groupBy("packed_in").applyInPandas(
        lambda key, rows: pack(key, rows.drop(columns="packed_in")), _SEQUENCES)
